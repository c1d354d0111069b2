"""Graph algorithms implemented as iterative joins. Edges have ``source`` and ``target`` columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, zeroifnull

from cabtally.operators.joins import join_on
from cabtally.sources.scratch import materialize, release


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, the smallest node ID it is connected to.

    That root node itself is omitted. Alternating large-star and small-star steps (Kiveris et al.,
    "Connected Components in MapReduce and Beyond", 2014) turn every component into a star, so a
    chain of n nodes takes about log n iterations rather than n.
    """
    links = edges.selectExpr(
        "greatest(source, target) AS node", "least(source, target) AS parent"
    )
    links = materialize(links.filter("node != parent").distinct(), "links")
    while not _is_all_stars(links):
        previous = links
        links = materialize(_small_star(_large_star(links)), "links")
        release(previous)
    return links.withColumnRenamed("parent", "component")


def _find_min_parents(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(links: DataFrame) -> DataFrame:
    """Attach each node's children to that node's smallest parent."""
    grandparents = _find_min_parents(links).withColumnRenamed("node", "parent")
    return join_on(links, grandparents, ["parent"], "left").selectExpr(
        "node", "coalesce(least, parent) AS parent"
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Attach each node and its other parents to its smallest parent."""
    return (
        join_on(links, _find_min_parents(links), ["node"])
        .selectExpr("IF(parent = least, node, parent) AS node", "least AS parent")
        .distinct()
    )


def _is_all_stars(links: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    endpoints = links.selectExpr("stack(2, node, 1, parent, 0) AS (node, parents)")
    degrees = endpoints.groupBy("node").agg(
        expr("sum(parents) > 0 AND count(*) > 1 AS inner_node")
    )
    return degrees.filter("inner_node").isEmpty()


def rank_linked_lists(links: DataFrame, length_sql: str = "1L") -> DataFrame:
    """Add the list ``head`` and the ``distance`` to it for each ``node`` with a ``previous``.

    Uses pointer jumping, so a list of n nodes takes about log n iterations. ``length_sql`` is the
    column name or SQL expression for the distance from a node to its ``previous``.
    """
    ranks = links.selectExpr(
        "*", "previous AS head", f"{length_sql} AS distance", "false AS done"
    )
    while not ranks.filter("NOT done").isEmpty():
        pointers = ranks.selectExpr(
            "node AS head", "struct(head, distance, done) AS ahead"
        )
        updates = {
            "head": coalesce("ahead.head", "head"),
            "distance": col("distance") + zeroifnull("ahead.distance"),
            "done": coalesce("ahead.done", lit(True)),
        }
        updated = (
            ranks.filter("NOT done").join(pointers, "head", "left").withColumns(updates)
        )
        combined = ranks.filter("done").unionByName(updated.drop("ahead"))
        previous = ranks
        ranks = materialize(combined, "ranks")
        release(previous)
    return ranks.drop("done")


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Compute all-pairs shortest paths by total ``cost``, breaking ties by fewest ``hops``.

    Edges must be unique, with positive integer costs. A shortest path of up to 2h hops either has
    at most h hops or starts with a shortest path of exactly h. Each iteration therefore extends
    only the h-hop paths and doubles h, stopping when there are none.
    """
    paths = edges.filter("source != target").selectExpr(
        "source", "target", "cost", "1 AS hops"
    )
    paths = materialize(paths, "paths")
    num_partitions = edges.sparkSession.sparkContext.defaultParallelism
    max_hops = 1
    while not (frontier := paths.filter(f"hops = {max_hops}")).isEmpty():
        # The join fans out, so repartition even a small input across all cores.
        extended = (
            frontier.repartition(num_partitions, "source")
            .alias("head")
            .join(paths.alias("tail"), expr("head.target = tail.source"))
            .filter("head.source != tail.target")
            .selectExpr(
                "head.source",
                "tail.target",
                "head.cost + tail.cost",
                "head.hops + tail.hops",
            )
        )
        max_hops *= 2
        # Pack cost and hops into one number so Spark can use its fast hash aggregation.
        scale = max_hops + 1
        packed = expr(f"min(cost * {scale}L + hops) AS best")
        shortest = paths.union(extended).groupBy("source", "target").agg(packed)
        unpacked = shortest.selectExpr(
            "source",
            "target",
            f"best div {scale} AS cost",
            f"int(best % {scale}) AS hops",
        )
        previous = paths
        paths = materialize(unpacked, "paths")
        release(previous)
    return paths
