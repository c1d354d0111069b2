"""Helpers for processing whole texts with NumPy and Arrow in size-bounded chunks."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

CHUNK_BYTES = 1 << 20

# Odd Fibonacci hashing multiplier (2**64 / golden ratio) that mixes a value into the high bits.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def to_valid_utf8(text: Column | str) -> Column:
    """Convert text to valid UTF-8, replacing null with an empty string."""
    return make_valid_utf8(coalesce(text, lit("")))


def iter_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Iterate over row slices smaller than ``chunk_bytes``, not counting each one's last text."""
    lengths = pc.binary_length(texts).to_numpy().astype(np.int64)
    chunk_ids = (np.cumsum(lengths) - lengths) // chunk_bytes
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(texts)]))


def map_texts(
    function: Callable[[pa.Array], Iterable],
    result_type: str,
    text: Column | str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``function`` to a text column as an Arrow UDF. It must return one value per text.

    It never receives a null, an empty array or a partial text. Task memory scales with
    ``chunk_bytes`` and the longest text, not with partition size.
    """
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        results = [
            pa.array(function(texts[rows]), arrow_type)
            for rows in iter_chunks(texts, chunk_bytes)
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its result.
    return arrow_udf(apply_in_chunks, spark_type).asNondeterministic()(
        to_valid_utf8(text)
    )


def prefilter_texts(texts: pa.Array, pattern: str) -> list[str | None]:
    """Return the texts as strings, with None where Arrow's fast regex search finds no match."""
    matches = pc.match_substring_regex(texts, pattern).to_pylist()
    return [text.as_py() if match else None for text, match in zip(texts, matches)]


def packed_bytes(data: bytes) -> np.ndarray:
    """Read eight bytes at each offset as a zero-padded integer that preserves sort order."""
    return np.ndarray(len(data), ">u8", data + bytes(8), strides=(1,))


def leading_bytes(packed: np.ndarray, num_bytes: int) -> np.ndarray:
    """Keep the first ``num_bytes`` bytes (at most eight) of each :func:`packed_bytes` value."""
    values = packed.astype(np.uint64, copy=False)
    return values >> np.uint64(8 * (8 - num_bytes)) if num_bytes < 8 else values


def concat_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Concatenate half-open integer ranges into one array."""
    sizes = ends - starts
    return np.arange(sizes.sum()) + np.repeat(ends - np.cumsum(sizes), sizes)


def pack_binary_arrays(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Split ``values`` into binary blobs of ``counts`` elements each, without copying.

    Shuffling a few blobs is much cheaper in Spark than shuffling one row per element.
    """
    offsets = np.append(0, np.cumsum(counts) * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values.view(np.uint8))]
    return pa.Array.from_buffers(pa.binary(), len(counts), buffers)


def unpack_binary_arrays(
    blobs: Iterable[pa.BinaryScalar], dtype: np.dtype
) -> np.ndarray:
    """Decode blobs from :func:`pack_binary_arrays` into one concatenated array."""
    return np.frombuffer(b"".join(blob.as_buffer() for blob in blobs), dtype)


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged
