"""Labelled examples for the classifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, xxhash64

from cabtally.llm.batches import to_valid_utf8
from cabtally.llm.frames import join_lookup

FOLDS = 5


def is_held_out(doc_id: str = "doc_id") -> Column:
    """Return true for the one fifth of ids held out for evaluation; false for a null id."""
    return (crc32(col(doc_id).cast("string").cast("binary")) % FOLDS).eqNullSafe(0)


def training_examples(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int | None = None
) -> DataFrame:
    """Return distinct pairs of ``text`` and 0/1 ``label``, excluding held-out documents.

    Null labels and labels with no matching document are ignored; conflicting labels for an id
    resolve to 1. Duplicate texts count once. If ``max_examples`` is set, only that many ids are
    used, chosen by lowest hash so that the sample is deterministic.
    """
    valid_df = labels.filter(col(label_col).cast("int").isin(0, 1) & ~is_held_out())
    doc_labels_df = (
        valid_df.groupBy("doc_id")
        .agg(F.max(col(label_col).cast("int")).alias("label"))
        .filter("doc_id IS NOT NULL")
    )
    if max_examples is not None:
        matched_df = doc_labels_df.join(docs.select("doc_id").distinct(), "doc_id")
        doc_labels_df = matched_df.orderBy(xxhash64("doc_id"), "doc_id").limit(
            max_examples
        )
    doc_id = col("doc_id")
    texts_df = docs.select("doc_id", "text")
    labelled_df = join_lookup(
        texts_df, doc_id, doc_labels_df.withColumnRenamed("doc_id", "key"), col("text")
    )
    examples_df = labelled_df.filter("label IS NOT NULL").select(
        to_valid_utf8("text").alias("text"), "label"
    )
    return examples_df.distinct()
