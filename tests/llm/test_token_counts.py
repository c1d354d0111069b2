"""Round-trip tests for counting tokens by scanning binary files for document separators."""

import numpy as np
import pytest

from cabtally.llm.token_counts import count_tokens

END_TOKEN_ID = 258


def write(path, lengths, dtype, tail=b""):
    """Write documents of token IDs whose bytes would match the separator on a misaligned read."""
    tokens = [token for length in lengths for token in [*[513] * length, END_TOKEN_ID]]
    path.parent.mkdir(exist_ok=True)
    path.write_bytes(np.array(tokens, dtype).tobytes() + tail)


def counts(spark, directory, **options):
    rows = count_tokens(spark, str(directory), END_TOKEN_ID, **options).collect()
    return sorted((row.file.rpartition("/")[2], *row[1:]) for row in rows)


@pytest.mark.parametrize(
    "dtype, block_tokens", [("<u2", 1), ("<u2", 64), ("<u4", 10**6)]
)
def test_document_lengths_are_independent_of_block_size(
    spark, tmp_path, dtype, block_tokens
):
    files = {"a.bin": [0, 0, 61, 63, 64, 500, 1, 0], "b.bin": [7], "copy.bin": [7]}
    for name, lengths in files.items():
        write(tmp_path / name, lengths, dtype)

    assert counts(spark, tmp_path, dtype=dtype, block_tokens=block_tokens) == [
        (name, doc_index, sum(lengths[:doc_index]) + doc_index, length, True)
        for name, lengths in files.items()
        for doc_index, length in enumerate(lengths)
    ]


def test_handles_truncated_files_empty_files_and_special_path_characters(
    spark, tmp_path
):
    # These files are deliberately truncated mid-document or mid-token.
    write(tmp_path / "part 1%20é" / "cut.bin", [2], "<u2", tail=bytes(11))
    write(tmp_path / "half.bin", [3], "<u2", tail=bytes(1))
    write(tmp_path / "none.bin", [], "<u2", tail=bytes(18))
    write(tmp_path / "empty.bin", [], "<u2")

    assert counts(spark, tmp_path, block_tokens=4) == [
        ("cut.bin", 0, 0, 2, True),
        ("cut.bin", 1, 3, 5, False),
        ("half.bin", 0, 0, 3, True),
        ("none.bin", 0, 0, 9, False),
    ]


def test_empty_directory_returns_no_documents(spark, tmp_path):
    assert counts(spark, tmp_path) == []
