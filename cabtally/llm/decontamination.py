"""Benchmark contamination detection using Wu-Manber search for word windows (n-grams).

The windows are sent to the executors, so the corpus is scanned without a shuffle. A benchmark too
large to send at once is split into shards, each of which needs its own scan.
"""

import math
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    array_union,
    col,
    concat,
    concat_ws,
    lit,
    octet_length,
    pmod,
    size,
    struct,
    xxhash64,
)

from cabtally.llm.batches import map_texts, merge_spans, to_valid_utf8
from cabtally.llm.frames import unique_column_name, with_struct_fields
from cabtally.llm.spans import SPANS_SCHEMA, merged_spans
from cabtally.llm.words import NORMALIZATION_TABLE
from cabtally.llm.wu_manber import WuManber
from cabtally.sources.scratch import materialize, release

WINDOW_WORDS = 10

# Bytes of benchmark text matched per scan. The matcher's tables take about nine times as much.
SHARD_BYTES = 16 << 20

_RESULT_FIELDS = ("n_words", "hit_spans", "item_ids")
_RESULT_SCHEMA = (
    f"struct<n_words: long, hit_spans: {SPANS_SCHEMA}, item_ids: array<string>>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Add ``n_words``, the ``hit_spans`` that match benchmark windows, and their ``item_ids``.

    A window is ``window_words`` consecutive words of a ``benchmark`` item (``item_id``, ``text``),
    or the whole item if it is shorter. Spans are merged, half-open ranges of zero-based word
    indices. Ids are deduplicated and sorted as strings.

    Null text in either input has no words. Items with a null id produce spans but are not listed,
    and items sharing an id count as one. Existing columns with the output names are overwritten.
    """
    items_df = benchmark.select(
        col("item_id").cast("string"), to_valid_utf8("text").alias("text")
    )
    item_bytes = octet_length(concat_ws(" ", "item_id", "text"))
    num_shards = max(
        1, math.ceil((items_df.agg(F.sum(item_bytes)).first()[0] or 0) / shard_bytes)
    )

    def search_shard(shard: int) -> Column:
        shard_df = items_df.filter(
            pmod(xxhash64("item_id", "text"), lit(num_shards)) == shard
        )
        return map_texts(
            _BenchmarkWindows(shard_df.distinct().toArrow(), window_words).search,
            _RESULT_SCHEMA,
            "text",
        )

    result_col = unique_column_name(docs, "found")
    shard_col = unique_column_name(docs, "latest")
    result_df = docs.withColumn(result_col, search_shard(0))
    checkpoints = []
    for shard in range(1, num_shards):
        # Materialize between scans so that each task holds only one shard's tables in memory.
        checkpoints.append(materialize(result_df, "searched"))
        release(*checkpoints[:-1])
        merged = _merge_shard_results(col(result_col), col(shard_col))
        result_df = checkpoints[-1].withColumn(shard_col, search_shard(shard))
        result_df = result_df.withColumn(result_col, merged).drop(shard_col)
    return with_struct_fields(result_df, col(result_col), *_RESULT_FIELDS).drop(
        result_col
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop rows that contain a benchmark window, leaving the other rows unchanged."""
    wrapped_df = docs.select("text", struct("*").alias("row"))
    annotated_df = find_contamination(wrapped_df, benchmark, window_words)
    return annotated_df.filter(size("hit_spans") == 0).select("row.*")


def _merge_shard_results(left: Column, right: Column) -> Column:
    spans = merged_spans(concat(left["hit_spans"], right["hit_spans"]))
    ids = array_sort(array_union(left["item_ids"], right["item_ids"]))
    return left.withField("hit_spans", spans).withField("item_ids", ids)


def _tokenize(texts: pa.Array) -> list[list[bytes]]:
    return [
        text.translate(NORMALIZATION_TABLE).split()
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]


def _to_padded_line(words: list[bytes]) -> bytes:
    """Join and pad words with spaces, then append a newline so no match can span two texts."""
    return b" ".join([b"", *words, b"\n"])


class _BenchmarkWindows:
    """Matcher for benchmark windows, stored as patterns that start and end with a space."""

    def __init__(self, items: pa.Table, window_words: int):
        self._item_ids = items["item_id"].to_pylist()
        lines, windows, offset = [], [np.empty((0, 4), np.int32)], 0
        for item_index, words in enumerate(_tokenize(items["text"])):
            if not words:
                continue
            line, width = _to_padded_line(words), min(window_words, len(words))
            space_offsets = list(
                accumulate((len(word) + 1 for word in words), initial=0)
            )
            unique_windows = {
                line[start : end + 1]: (
                    offset + start,
                    offset + end + 1,
                    item_index,
                    width,
                )
                for start, end in zip(space_offsets, space_offsets[width:])
            }
            windows.append(np.array(list(unique_windows.values()), np.int32))
            lines.append(line)
            offset += len(line)
        starts, ends, self._items, self._widths = np.concatenate(windows).T.copy()
        self._matcher = WuManber(b"".join(lines), starts, ends)

    def search(self, texts: pa.Array) -> list[tuple]:
        """Return the word count, matched spans and matched item ids for each text."""
        tokenized = _tokenize(texts)
        results = [(len(words), [], []) for words in tokenized]
        joined = b"".join(map(_to_padded_line, tokenized))
        matches = np.fromiter(
            self._matcher.occurrences(joined), np.dtype((np.int64, 2))
        )
        if not len(matches):
            return results

        # A line of n words has n + 1 spaces, so a space's index gives both the row and word index.
        offsets, window_ids = matches.T
        space_indices = np.searchsorted(
            np.flatnonzero(np.frombuffer(joined, np.uint8) == ord(" ")), offsets
        )
        first_space_indices = np.cumsum([0, *(len(words) + 1 for words in tokenized)])
        rows = np.searchsorted(first_space_indices, space_indices, "right") - 1
        starts = space_indices - first_space_indices[rows]
        hits = np.stack(
            [rows, starts, starts + self._widths[window_ids], self._items[window_ids]],
            axis=1,
        )

        spans, ids = defaultdict(set), defaultdict(set)
        for row, start, end, item_index in hits.tolist():
            spans[row].add((start, end))
            ids[row].add(self._item_ids[item_index])
        for row in spans:
            results[row] = (
                len(tokenized[row]),
                merge_spans(spans[row]),
                sorted(ids[row] - {None}),
            )
        return results
