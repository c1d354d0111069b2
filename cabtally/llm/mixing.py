"""Weighted source mixing using hash-based sampling, without sorting documents.

Each document's ``draw`` is a hash of its id. A source is repeated for as many full epochs as fit
its target, and documents with a draw below a threshold get one extra copy. The threshold comes from
a histogram of sizes by source and hash prefix, refining only the bucket that contains the
boundary. Thresholds increase with the target, so smaller budgets yield subsets of larger ones.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    octet_length,
    regexp_count,
    sequence,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
)

from cabtally.functions.numbers import array_literal
from cabtally.llm.frames import join_lookup, unique_column_name, with_struct_fields
from cabtally.operators.joins import join_on
from cabtally.operators.running import add_running_totals
from cabtally.sources.scratch import materialize

_DRAW_BITS = 60
_BUCKET_BITS = 12


def word_count(text: Column | str) -> Column:
    """Count words separated by ASCII whitespace; 0 for null."""
    num_words = regexp_count(text, lit(r"[^\x20\x09-\x0D]+"))
    return coalesce(num_words, lit(0)).cast("long")


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with null last."""
    order = [asc_nulls_last("source")]
    sources_df = docs.select("source").distinct().repartitionByRange(*order)
    partitioned_df = sources_df.select(
        "source", spark_partition_id().alias("slice"), lit(1).alias("one")
    )
    numbered_df = add_running_totals(
        materialize(partitioned_df, "sources"), [], order, ["one"], col("slice")
    )
    weight_index = ((col("one_so_far") - 1) % len(weight_cycle)).cast("int")
    weights = array_literal([float(weight) for weight in weight_cycle], "double")
    return numbered_df.select("source", get(weights, weight_index).alias("weight"))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    budget_share: float = 1.0,
    max_epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Add ``source_size``, the source's ``target``, and each row's number of ``copies`` in the mix.

    The budget is ``budget_share`` of the total ``size``. It is allocated by ``weights``
    (``source``, ``weight``), with each source capped at ``max_epochs`` times its size. Each
    source's sampled size is within half a document of its target, regardless of partitioning.

    Null is treated as a regular source, sources without a weight are not sampled, and a null or
    negative size counts as 0. Rows sharing an id, including null, get the same number of copies.
    Existing columns with the output names are overwritten.
    """
    doc_hash = shiftrightunsigned(xxhash64(lit(seed), "doc_id"), 64 - _DRAW_BITS)
    size = greatest(size.cast("long"), lit(0))
    doc_hashes_df = materialize(
        docs.select("source", doc_hash.alias("draw"), size.alias("size")), "draws"
    )

    sizes_df = doc_hashes_df.groupBy("source").agg(F.sum("size").alias("source_size"))
    weights = weights.groupBy("source").agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources_df = materialize(join_on(sizes_df, weights, ["source"], "left"), "sources")
    plans_df = budget_thresholds(
        doc_hashes_df, source_targets(sources_df, budget_share, max_epochs)
    )

    plan_col = unique_column_name(docs, "plan")
    lookup_df = plans_df.select(col("source").alias("key"), struct("*").alias(plan_col))
    key_bytes = 2 * coalesce(octet_length(col("key").cast("string")), lit(0))
    joined_df = join_lookup(docs, col("source"), lookup_df, col("doc_id"), key_bytes)
    plan = col(plan_col)
    result = plan.withField(
        "copies", plan["epochs"] + (doc_hash < plan["threshold"]).cast("int")
    )
    return with_struct_fields(
        joined_df, result, "source_size", "target", "copies"
    ).drop(plan_col)


def repeat_rows(df: DataFrame) -> DataFrame:
    """Repeat each row from :func:`mix_sources` ``copies`` times, with a 1-based ``copy`` index."""
    return df.filter("copies > 0").withColumn(
        "copy", explode(sequence(lit(1), "copies"))
    )


def source_targets(
    sources: DataFrame, budget_share: float, max_epochs: float
) -> DataFrame:
    """Compute a ``target`` size for each ``source`` from its ``source_size`` and ``weight``.

    Excess budget from capped sources is redistributed by weight until no source exceeds its cap.
    """
    weight = greatest("weight", lit(0.0))
    cap = col("source_size") * float(max_epochs)
    total_size, total_weight = sources.agg(F.sum("source_size"), F.sum(weight)).first()
    budget = budget_share * (total_size or 0)

    allocation = lit(0.0)
    remaining_budget = budget
    uncapped_weight = total_weight
    prev_num_capped = 0
    while uncapped_weight:
        allocation = weight * remaining_budget / uncapped_weight
        exceeds_cap = allocation > cap
        num_capped, capped_size, uncapped_weight = sources.agg(
            count_if(exceeds_cap),
            F.sum(when(exceeds_cap, cap)),
            F.sum(when(~exceeds_cap, weight)),
        ).first()
        if num_capped <= prev_num_capped:
            break
        remaining_budget = budget - capped_size
        prev_num_capped = num_capped
    return sources.select(
        "source", "source_size", least(allocation, cap).alias("target")
    )


def budget_thresholds(doc_hashes: DataFrame, targets: DataFrame) -> DataFrame:
    """Add each target's full ``epochs`` and the hash ``threshold`` for its final partial epoch.

    ``doc_hashes`` has each document's ``source``, ``draw`` and ``size``. ``targets`` has
    ``source``, ``source_size`` and ``target``, and may contain several distinct targets per source.
    """
    full_epochs = coalesce(floor(try_divide("target", "source_size")), lit(0)).cast(
        "int"
    )
    plans_df = targets.select(
        "source", "source_size", "target", full_epochs.alias("epochs")
    )
    output_columns = plans_df.columns
    plans_df = plans_df.selectExpr(
        "*", "target - epochs * source_size AS wanted", "0L AS parent"
    )
    resolved_dfs = [
        plans_df.filter("wanted <= 0").select(
            *output_columns, lit(0).cast("long").alias("threshold")
        )
    ]

    pending_df = plans_df.filter("wanted > 0")
    cumulative_window = Window.partitionBy("source", "target").orderBy("bucket")
    for shift in range(_DRAW_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
        candidates_df = doc_hashes.filter("size > 0").withColumn(
            "parent", shiftright("draw", shift + _BUCKET_BITS)
        )
        if shift + _BUCKET_BITS < _DRAW_BITS:
            candidates_df = join_on(
                candidates_df,
                pending_df.select("source", "parent"),
                ["source", "parent"],
                "left_semi",
            )
        bucket = shiftright("draw", shift).alias("bucket")
        histogram_df = candidates_df.groupBy("source", "parent", bucket).agg(
            F.sum("size").alias("size"),
            F.min("draw").alias("low"),
            F.max("draw").alias("high"),
        )
        boundaries_df = (
            join_on(histogram_df, pending_df, ["source", "parent"])
            .withColumn(
                "wanted",
                col("wanted") - (F.sum("size").over(cumulative_window) - col("size")),
            )
            .filter("wanted > 0 AND wanted <= size")
        )
        boundaries_df = materialize(boundaries_df, "boundaries")

        # Include a single-hash bucket if that gets at least as close to the target as excluding it.
        threshold = expr("low + int(2 * wanted >= size) AS threshold")
        resolved_dfs.append(
            boundaries_df.filter("low = high").select(*output_columns, threshold)
        )
        pending_df = boundaries_df.filter("low < high").selectExpr(
            *output_columns, "wanted", "bucket AS parent"
        )
        if pending_df.isEmpty():
            break
    return reduce(DataFrame.union, resolved_dfs)
