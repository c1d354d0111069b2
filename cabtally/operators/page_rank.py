"""Weighted PageRank by power iteration, with edges and scores both kept in DataFrames."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, expr, lit

from cabtally.sources.scratch import materialize, release

# Materializing scores costs more than an iteration on a small graph, so batch several per query.
_PASSES_PER_QUERY = 6


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` from ``source``, ``target``, ``weight`` edges.

    The random walk always teleports from dangling nodes. Stops when an iteration changes the
    scores by less than ``tolerance`` in L1 norm.
    """
    edges = materialize(edges, "edges")
    endpoints = edges.selectExpr(
        "stack(2, source, weight, target, 0 * weight) AS (source, weight)"
    )
    nodes = endpoints.groupBy("source").agg(F.sum("weight").alias("outflow"))
    # Add a zero-probability self-loop to each node so that it appears in every iteration.
    transitions = materialize(
        edges.join(nodes, "source")
        .selectExpr("source", "target", "weight / outflow", "false", "true")
        .union(nodes.selectExpr("source", "source", "0D", "true", "outflow > 0"))
        .toDF("source", "target", "share", "stays", "walks"),
        "steps",
    )
    self_loops = transitions.filter("stays")
    node_count, non_dangling_mass = self_loops.selectExpr(
        "count(*)", "avg(int(walks))"
    ).first()
    scores = self_loops.select("source", lit(1 / max(node_count, 1)).alias("score"))

    # Each iteration shrinks the delta by at least the damping factor, so this many always suffice.
    max_iterations = math.ceil(math.log(tolerance / 2, damping)) + 1
    checkpoint = edges
    for _ in range(0, max_iterations if node_count else 0, _PASSES_PER_QUERY):
        # Any constant teleport term gives the right proportions; this one also gives a sum of 1.
        teleport = (1 - damping * non_dangling_mass) / node_count
        for _ in range(_PASSES_PER_QUERY):
            scores = (
                transitions.join(scores.select("source", "score"), "source")
                .groupBy(col("target").alias("source"))
                .agg(
                    (teleport + damping * expr("sum(score * share)")).alias("score"),
                    expr("sum(IF(stays, score, 0)) AS before"),
                    bool_and("walks").alias("walks"),
                )
            )
        previous = checkpoint
        checkpoint = materialize(scores, "scores")
        release(previous)
        total, non_dangling_mass, delta = checkpoint.selectExpr(
            "sum(score)",
            "sum(IF(walks, score, 0)) / sum(score)",
            "sum(abs(score - before))",
        ).first()
        scores = checkpoint.withColumn("score", col("score") / total)
        if delta < tolerance:
            break
    return scores.selectExpr("source AS node", "score")
