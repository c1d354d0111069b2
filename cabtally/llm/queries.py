"""Queries that run each operator on a full table, as ``(spark, data_dir) -> DataFrame``.

Long outputs such as texts and span lists are reported as SHA-256 digests, so that two runs can be
compared without transferring the corpus.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
)

from cabtally.llm import personal_data, quality, secret_scan
from cabtally.llm.decontamination import find_contamination
from cabtally.llm.labels import is_held_out, training_examples
from cabtally.llm.mixing import assign_cyclic_weights, mix_sources, word_count
from cabtally.llm.neighbours import build_index, nearest_neighbours
from cabtally.llm.passages import remove_repeated_passages
from cabtally.llm.simhash import near_duplicate_groups
from cabtally.llm.spans import total_span_length, format_spans
from cabtally.llm.toxicity import fit_toxicity, score_toxicity
from cabtally.queries.inputs import load
from cabtally.sources.scratch import materialize

QUERY_STRIDE = 50
NUM_NEIGHBOURS = 5

# Mixing defaults: round-robin source weights, budget as a multiple of total words, and epoch limit.
SOURCE_WEIGHTS = (3, 1, 2)
BUDGET_SHARE = 1.5
MAX_EPOCHS = 2

TOXICITY_THRESHOLD = 0.5


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest other embeddings by cosine similarity for every id divisible by 50."""
    embeddings = load(spark, data_dir, "embeddings")
    queries = embeddings.filter(col("vec_id") % QUERY_STRIDE == 0)
    return nearest_neighbours(
        build_index(embeddings, NUM_NEIGHBOURS), queries, NUM_NEIGHBOURS
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, with its source's size and target."""
    docs = load(spark, data_dir, "documents")
    doc_sizes = materialize(
        docs.select("doc_id", "source", word_count("text").alias("size")), "sizes"
    )
    return mix_with_defaults(doc_sizes, col("size")).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(load(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics from removing duplicate passages of 100 bytes or more."""
    return remove_repeated_passages(load(spark, data_dir, "documents")).select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        total_span_length("removed_spans").alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic, fitting on the training split."""
    docs = load(spark, data_dir, "documents")
    model = fit_toxicity(
        training_examples(docs, load(spark, data_dir, "labels"), "toxic")
    )
    return _build_predictions(
        score_toxicity(docs, model), col("score"), TOXICITY_THRESHOLD
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of each document's words fall in benchmark n-grams, and which items match."""
    contamination_df = find_contamination(
        load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark")
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        total_span_length("hit_spans").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("hit_spans") > 0).alias("contaminated"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the credentials in each document: counts of the three base kinds, and all spans."""
    docs = load(spark, data_dir, "documents")
    findings_df = secret_scan.find_secrets(
        docs, secret_scan.find_common_identifiers(docs)
    )
    return _build_span_report(findings_df, secret_scan.BASE_KINDS, "novelty")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, fitting on the training split."""
    score = train_quality_model(spark, data_dir).score("text")
    return _build_predictions(
        load(spark, data_dir, "documents"), score, quality.MIN_QUALITY_SCORE
    )


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the personal data in each document: counts of the four base kinds, and all spans."""
    findings_df = personal_data.find_personal_data(load(spark, data_dir, "documents"))
    return _build_span_report(findings_df, personal_data.BASE_KINDS, "score")


def train_quality_model(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    """Train the classifier on a bounded sample of the ``quality`` labels in ``data_dir``."""
    docs = load(spark, data_dir, "documents")
    labels = load(spark, data_dir, "labels")
    return quality.fit_quality(
        training_examples(docs, labels, "quality", quality.MAX_EXAMPLES)
    )


def mix_with_defaults(docs: DataFrame, size: Column) -> DataFrame:
    """Call :func:`mix_sources` with this module's default weights, budget and epoch limit."""
    return mix_sources(
        docs,
        assign_cyclic_weights(docs, SOURCE_WEIGHTS),
        size,
        BUDGET_SHARE,
        MAX_EPOCHS,
    )


def _build_predictions(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored_df = docs.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _build_span_report(
    findings_df: DataFrame, base_kinds: Sequence[str], metric: str
) -> DataFrame:
    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    return findings_df.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
        array_max(f"findings.{metric}").alias(f"max_{metric}"),
    )
