"""Minimizer-based prefilter that excludes text with no possible duplicates from the suffix sort.

A window's anchor (its minimizer) is the minimum hash of its half-length substrings. Identical
windows have the same anchor, and adjacent windows usually share one. A run of windows whose anchor
is unique in the corpus has no duplicates. This step only prunes candidates: the suffix sort
determines which remaining windows are duplicates and which occurrence comes first.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list

from cabtally.llm.batches import (
    HASH_MULTIPLIER,
    iter_chunks,
    leading_bytes,
    pack_binary_arrays,
    packed_bytes,
    unpack_binary_arrays,
)
from cabtally.llm.frames import get_shuffle_partitions
from cabtally.llm.spans import merged_spans, span

# Small enough for one chunk's arrays to fit in the CPU cache.
_CHUNK_BYTES = 1 << 15

# Maximum bytes of text whose anchors are compared in one bucket.
_BUCKET_TEXT_BYTES = 16 << 20

_RUN_DTYPE = np.dtype(
    [("anchor", "i8"), ("repeats", "?"), ("key", "i8"), ("start", "i4"), ("end", "i4")]
)


def find_repeat_candidates(texts: DataFrame, window_bytes: int) -> DataFrame:
    """Return the offset ranges (``stretches``) of ``data`` that may repeat, for each ``key``.

    The ranges cover the start of every ``window_bytes``-byte window that occurs more than once,
    within or across texts. Texts with no candidates are omitted. ``size`` is each text's length.
    """
    total_bytes = texts.agg(F.sum("size")).first()[0] or 0
    num_buckets = max(
        math.ceil(total_bytes / _BUCKET_TEXT_BYTES),
        2 * get_shuffle_partitions(texts.sparkSession),
    )
    runs_df = texts.select("key", "data").mapInArrow(
        lambda batches: _partition_runs(batches, window_bytes, num_buckets),
        "bucket long, runs binary",
    )
    candidates_df = runs_df.groupBy("bucket").applyInArrow(
        _select_candidate_runs, "key long, start int, end int"
    )
    run_span = span(col("start"), col("end"))
    grouped_df = candidates_df.groupBy("key").agg(collect_list(run_span).alias("runs"))
    return grouped_df.select("key", merged_spans(col("runs")).alias("stretches"))


def _partition_runs(
    batches: Iterator[pa.RecordBatch], window_bytes: int, num_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Bucket each batch's runs by anchor. Only one run keeps an anchor duplicated in the batch."""
    for batch in batches:
        batch = batch.filter(
            pc.greater_equal(pc.binary_length(batch["data"]), window_bytes)
        )
        if not len(batch):
            continue
        chunk_runs = [
            _compute_anchor_runs(batch[rows], window_bytes)
            for rows in iter_chunks(batch["data"], _CHUNK_BYTES)
        ]
        anchors, keys, starts, ends = map(np.concatenate, zip(*chunk_runs))

        # Redundant runs are already known candidates, so spread them across buckets to avoid skew.
        is_duplicate, is_redundant = _duplicate_masks(anchors)
        anchors[is_redundant] = keys[is_redundant] ^ starts[is_redundant]
        # Merge adjacent redundant runs: a text of one repeated character has a run for every byte.
        can_merge = is_redundant[1:] & is_redundant[:-1] & (starts[1:] == ends[:-1])
        is_first, is_last = np.append(True, ~can_merge), np.append(~can_merge, True)
        fields = [
            values[is_first] for values in (anchors, is_duplicate, keys, starts)
        ] + [ends[is_last]]

        bucket_ids = (fields[0] % num_buckets).astype(np.min_scalar_type(num_buckets))
        order = np.argsort(bucket_ids, kind="stable")
        runs = np.rec.fromarrays([values[order] for values in fields], _RUN_DTYPE)
        unique_buckets, counts = np.unique(bucket_ids, return_counts=True)
        yield pa.record_batch(
            {
                "bucket": unique_buckets.astype(np.int64),
                "runs": pack_binary_arrays(runs, counts),
            }
        )


def _select_candidate_runs(bucket: pa.Table) -> pa.Table:
    runs = unpack_binary_arrays(bucket["runs"], _RUN_DTYPE)
    rows = np.flatnonzero(runs["repeats"] | _duplicate_masks(runs["anchor"].copy())[0])
    return pa.table({name: runs[name][rows] for name in ("key", "start", "end")})


def _duplicate_masks(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: all occurrences of duplicated values, and all but one of each."""
    order = np.argsort(values)
    duplicate_positions = np.flatnonzero(np.diff(values[order]) == 0)
    is_redundant = np.zeros(len(values), bool)
    is_redundant[order[duplicate_positions + 1]] = True
    is_duplicate = is_redundant.copy()
    is_duplicate[order[duplicate_positions]] = True
    return is_duplicate, is_redundant


def _compute_anchor_runs(
    texts: pa.RecordBatch, window_bytes: int
) -> tuple[np.ndarray, ...]:
    """Return the anchor, text key, start offset and end offset of each run of windows."""
    sizes = pc.binary_length(texts["data"]).to_numpy()
    text_ends = np.cumsum(sizes)
    text_starts = text_ends - sizes
    hash_width = (window_bytes + 1) // 2
    hashes = _rolling_hashes(b"".join(texts["data"].to_pylist()), hash_width)
    anchors = _sliding_minimum(hashes, window_bytes - hash_width + 1)

    # A run also ends when its anchor leaves the window and an equal hash replaces it. Each window
    # in a run therefore has its first anchor at a different offset, so no two are identical.
    anchor_leaves = hashes[: len(anchors) - 1] == anchors[:-1]
    is_run_start = np.append(True, (anchors[1:] != anchors[:-1]) | anchor_leaves)
    is_run_start[text_starts] = True
    starts = np.flatnonzero(is_run_start)
    rows = np.searchsorted(text_ends, starts, "right")
    ends = np.minimum(
        np.append(starts[1:], len(anchors)), text_ends[rows] - window_bytes + 1
    )
    starts, ends, rows = (values[starts < ends] for values in (starts, ends, rows))
    return (
        anchors[starts].view(np.int64),
        texts["key"].to_numpy()[rows],
        (starts - text_starts[rows]).astype(np.int32),
        (ends - text_starts[rows]).astype(np.int32),
    )


def _rolling_hashes(data: bytes, width: int) -> np.ndarray:
    """Hash every ``width``-byte substring by repeatedly combining hashes of shorter substrings."""
    current_width = min(width, 8)
    hashes = (
        leading_bytes(
            packed_bytes(data)[: len(data) - current_width + 1], current_width
        )
        * HASH_MULTIPLIER
    )
    while current_width < width:
        step = min(current_width, width - current_width)
        left = hashes[:-step]
        hashes = (left ^ (left >> np.uint64(29))) * HASH_MULTIPLIER + hashes[step:]
        current_width += step
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
