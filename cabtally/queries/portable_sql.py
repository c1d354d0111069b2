"""DuckDB SQL equivalents of the exact queries, for cross-checking results on a single machine.

Each file in ``sql/`` is named after its query. It may reference the input tables as views, and the
cleaning CTEs defined in ``sql/cleaning_steps.sql``. A CTE's prefix selects its source: no prefix
for ``trips``, ``feed_`` for the feed's trip columns, ``merged_`` for the union of both, and
``record_`` for the feed's distinct rows with all columns.
"""

import re
from importlib.resources import files
from string import Template

from cabtally import columns as c
from cabtally import schemas

_SQL_DIR = files("cabtally.queries") / "sql"
_CLEANING_STEPS_NAME = "cleaning_steps"

_FEED_RECORDS_SQL = f"SELECT {', '.join(schemas.TRIPS.names)} FROM trip_feed"
_SOURCES = {
    "": "trips",
    "feed_": f"({_FEED_RECORDS_SQL})",
    "merged_": f"(SELECT * FROM trips UNION ALL {_FEED_RECORDS_SQL})",
    "record_": "(SELECT DISTINCT * FROM trip_feed)",
}


def load_statements() -> dict[str, str]:
    """Return the rendered statement for each query that has a SQL file, keyed by query name."""
    templates = {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in _SQL_DIR.iterdir()
        if file.name.endswith(".sql")
    }
    cte_template = templates.pop(_CLEANING_STEPS_NAME)
    return {
        name: _render_statement(templates[name], cte_template)
        for name in sorted(templates)
    }


def _render_statement(body: str, cte_template: str) -> str:
    """Prepend the cleaning CTEs for each source that ``body`` uses and substitute ``$key``."""
    ctes = [
        Template(cte_template).safe_substitute(p=prefix, source=source)
        for prefix, source in _SOURCES.items()
        if re.search(rf"\b{prefix}(judged|ranked|best|silver)\b", body)
    ]
    sql = f"WITH {', '.join(ctes)} SELECT * FROM (\n{body})" if ctes else body
    return Template(sql).substitute(key=", ".join(c.TRIP_KEY))
