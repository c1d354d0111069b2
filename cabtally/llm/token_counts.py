"""Per-document token counts for flat, unindexed token files.

Each file is a raw array of token ids with an end-of-document id after every document. Files are
split into blocks, which tasks scan for that id. A document can span many blocks, so a prefix scan
over one summary row per block gives the number of preceding documents and the offset where the
last one ended. Every byte is read once.
"""

from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from cabtally.llm.frames import get_shuffle_partitions
from cabtally.sources.scratch import materialize

BLOCK_TOKENS = 8 << 20


def resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified, unescaped Spark path to an Arrow filesystem and path."""
    return FileSystem.from_uri(quote(path.replace("s3a://", "s3://", 1), safe=":/@"))


def count_tokens(
    spark: SparkSession,
    path: str,
    eod_token_id: int,
    dtype: str = "<u2",
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return one row per document in the token files at ``path``, a directory or glob pattern.

    The columns are ``file``, ``document`` (zero-based index in the file), ``start`` (token offset),
    ``n_tokens`` (excluding the separator) and ``terminated``. ``dtype`` is the ids' numpy dtype.

    Consecutive separators produce a document of 0 tokens. Tokens after a file's last separator
    form a document with ``terminated`` set to false. Empty files and directories produce no rows,
    and trailing bytes that do not form a complete token id are ignored.
    """
    id_type = np.dtype(dtype)
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    blocks = (
        files.selectExpr(
            "path AS file", f"length div {id_type.itemsize} AS file_tokens"
        )
        .filter("file_tokens > 0")
        .selectExpr(
            "*", f"explode(sequence(0L, file_tokens - 1, {block_tokens}L)) AS first"
        )
        .repartition(get_shuffle_partitions(spark), "file", "first")
    )

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, block in enumerate(batch.to_pylist()):
                ends = _find_document_ends(eod_token_id, id_type, block_tokens, **block)
                yield batch.slice(row, 1).append_column(
                    "ends", pa.array([ends], pa.list_(pa.int64()))
                )

    scanned = blocks.mapInArrow(
        scan, "file string, file_tokens long, first long, ends array<long>"
    )
    summarized = scanned.selectExpr(
        "*", "size(ends) AS documents", "array_max(ends) AS last_end"
    )
    scanned = materialize(summarized.filter("documents > 0"), "separators")

    window = (
        Window.partitionBy("file")
        .orderBy("first")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets = scanned.select(
        "file",
        "first",
        coalesce(F.sum("documents").over(window), lit(0)).alias("documents_before"),
        coalesce(F.max("last_end").over(window), lit(-1)).alias("end_before"),
    )
    starts = "transform(ends, (end, i) -> coalesce(get(ends, i - 1), end_before) + 1) AS starts"
    return (
        scanned.join(block_offsets, ["file", "first"])
        .selectExpr("file", "file_tokens", "documents_before", "ends", starts)
        .selectExpr("*", "posexplode(arrays_zip(starts, ends)) AS (place, bounds)")
        .selectExpr(
            "file",
            "documents_before + place AS document",
            "bounds.starts AS start",
            "bounds.ends - bounds.starts AS n_tokens",
            "bounds.ends < file_tokens AS terminated",
        )
    )


def _find_document_ends(
    eod_token_id: int,
    id_type: np.dtype,
    block_tokens: int,
    file: str,
    file_tokens: int,
    first: int,
) -> np.ndarray:
    """Return a block's document end offsets: its separators, plus EOF if unterminated."""
    num_tokens = min(block_tokens, file_tokens - first)
    filesystem, fs_path = resolve_filesystem(file)
    with filesystem.open_input_file(fs_path) as stream:
        data = stream.read_at(num_tokens * id_type.itemsize, first * id_type.itemsize)
    tokens = np.frombuffer(data, id_type, num_tokens)
    ends = first + np.flatnonzero(tokens == eod_token_id)
    is_unterminated = first + num_tokens == file_tokens and tokens[-1] != eod_token_id
    return np.append(ends, file_tokens) if is_unterminated else ends
