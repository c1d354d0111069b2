"""Exact substring deduplication with a suffix array (based on Lee et al., 2022)."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    inline,
    isnull,
    least,
    lit,
    sequence,
    sha2,
    size,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from cabtally.llm.anchors import find_repeat_candidates
from cabtally.llm.frames import join_lookup, unique_column_name
from cabtally.llm.spans import (
    SPANS_SCHEMA,
    extract_span_bytes,
    remove_spans,
    merged_spans,
    span,
)
from cabtally.llm.suffix_sort import BLOCK_BYTES, find_repeated_windows
from cabtally.sources.scratch import materialize, release

PASSAGE_BYTES = 100

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def remove_repeated_passages(
    docs: DataFrame, length: int = PASSAGE_BYTES, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Add ``removed_spans`` (maximal duplicate spans in ``text``) and ``kept`` (remaining bytes).

    A byte is removed if it lies in a substring of ``length`` bytes that also starts earlier: in a
    document with a smaller id, or earlier in the same one. Substrings are matched against the
    original input and never cross documents. ``kept`` is binary, because a span can end inside a
    multi-byte character.

    Null text is treated as empty. Rows with the same id and text count as one document and get the
    same result; other rows that share an id are ordered by a hash of their text, and null ids sort
    last. Existing ``removed_spans`` and ``kept`` columns are replaced.
    """
    text_bytes = coalesce("text", lit("")).cast("binary")
    with _shuffle_file_cleanup(docs.sparkSession):
        # Deduplicate identical texts so each is sorted once, at its first occurrence.
        texts = (
            docs.select("doc_id", text_bytes.alias("data"))
            .filter(F.length("data") >= length)
            .groupBy(xxhash64("data").alias("key"), "data")
            .agg(F.min("doc_id").alias("doc_id"), count("*").alias("rows"))
            .withColumns({"digest": _digest(col("data")), "size": F.length("data")})
        )
        texts = materialize(texts, "texts")
        duplicate_texts = materialize(
            texts.filter("rows > 1").select("digest", "doc_id"), "copied"
        )
        candidates = materialize(find_repeat_candidates(texts, length), "stretches")
        chunks = materialize(
            _extract_candidate_chunks(
                texts.join(candidates, "key"), length, block_bytes
            ),
            "pieces",
        )
        release(texts, candidates)
        runs = find_repeated_windows(chunks, length, block_bytes)

    first_window_start = col("place.offset") + col("start")
    last_window_start = col("place.offset") + col("end") - 1
    spans = runs.select(
        "place.digest",
        "place.doc_id",
        span(first_window_start, last_window_start + length).alias("span"),
    )
    temp_col = unique_column_name(docs, "original")
    originals = (
        spans.unionByName(duplicate_texts, allowMissingColumns=True)
        .groupBy("digest", "doc_id")
        .agg(collect_list("span").alias("spans"))
        .withColumn("spans", merged_spans(col("spans")))
        .select(col("digest").alias("key"), struct("doc_id", "spans").alias(temp_col))
    )
    original = col(temp_col)
    row_bytes = 64 + 32 * size(original["spans"])
    joined_df = join_lookup(
        docs, _digest(text_bytes), originals, col("doc_id"), row_bytes
    )
    removed_spans = (
        when(original.isNull(), array().cast(SPANS_SCHEMA))
        .when(original["doc_id"].eqNullSafe(col("doc_id")), original["spans"])
        .otherwise(array(span(lit(0), F.length(text_bytes))))
    )
    annotated_df = joined_df.withColumn("removed_spans", removed_spans).drop(temp_col)
    return annotated_df.withColumn(
        "kept", remove_spans(text_bytes, col("removed_spans"))
    )


def _digest(data: Column) -> Column:
    return unhex(sha2(data, 256))


def _extract_candidate_chunks(
    texts: DataFrame, length: int, block_bytes: int
) -> DataFrame:
    """Extract the bytes of the ``stretches`` spans, splitting long ones into overlapping chunks."""
    step = max(1, block_bytes // 4)

    def split_candidate(candidate: Column) -> Column:
        def build_chunk_span(offset: Column) -> Column:
            return span(offset, least(offset + step, candidate["end"]) + (length - 1))

        offsets = sequence(
            candidate["start"], candidate["end"] - 1, lit(step).cast("long")
        )
        return transform(offsets, build_chunk_span)

    chunk_spans = flatten(transform("stretches", split_candidate))
    chunk_data = extract_span_bytes(col("data"), chunk_spans)
    chunks_with_offsets = arrays_zip(
        chunk_spans["start"].alias("offset"), chunk_data.alias("piece")
    )
    chunks = texts.select("doc_id", "digest", inline(chunks_with_offsets))
    sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", "digest", "offset")
    return chunks.filter(F.length("piece") >= length).select(
        sort_key.alias("place"), "piece"
    )


@contextmanager
def _shuffle_file_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete a query's shuffle files when it ends, not at the next GC."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
