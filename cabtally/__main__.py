"""CLI entry point. Run ``python -m cabtally`` or pass this file to ``spark-submit``."""

from cabtally.cli import main

if __name__ == "__main__":
    main()
