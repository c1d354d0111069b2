"""Five-stage pipeline that turns raw documents into a training mix.

Each stage takes ``(spark, docs, sf_dir)`` and processes the previous stage's full output.
``sf_dir`` is the directory containing the ``documents``, ``labels`` and ``benchmark`` tables. All
stages except the last preserve their input columns, regardless of name. Null text is treated as
empty, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from cabtally.llm.decontamination import drop_contaminated
from cabtally.llm.mixing import repeat_rows, word_count
from cabtally.llm.personal_data import mask_personal_data
from cabtally.llm.quality import drop_low_quality
from cabtally.llm.queries import train_quality_model, mix_with_defaults
from cabtally.llm.simhash import drop_near_duplicates
from cabtally.queries.inputs import load
from cabtally.sources.scratch import materialize, release


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Keep all if there are no labels."""
    return drop_low_quality(docs, train_quality_model(spark, sf_dir))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate each SimHash group to a single row with the lowest ID, even if the ID repeats."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item."""
    return drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def mask_people(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and update ``n_chars`` if present. No documents are dropped."""
    masked = mask_personal_data(docs)
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn(
        "n_chars", coalesce(length("text").cast("long"), "n_chars")
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the mix weights, adding ``copy`` and the mix columns."""
    return repeat_rows(mix_with_defaults(docs, word_count("text")))


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("personal_data", mask_people),
    ("mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each output as Parquet for the next stage."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir), name)
        release(previous_docs)
    return docs
