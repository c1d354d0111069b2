"""Graph analytics with zones as nodes and the routes of silver trips as edges."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cabtally import columns as c
from cabtally.operators.communities import refine_communities
from cabtally.operators.graphs import shortest_paths
from cabtally.operators.page_rank import page_rank
from cabtally.operators.quantiles import MEDIAN, exact_quantiles
from cabtally.sources.scratch import materialize


def flow_graph(silver: DataFrame) -> DataFrame:
    """Build an edge list with one edge per directed route, weighted by trip count."""
    return silver.groupBy(*c.ROUTE).count().toDF("source", "target", "weight")


def flow_rank(silver: DataFrame) -> DataFrame:
    """Compute each zone's PageRank: its share of visits by a cab following passenger flows."""
    return page_rank(flow_graph(silver)).toDF(c.ZONE, "score")


def fastest_paths(silver: DataFrame, min_trips: int = 3) -> DataFrame:
    """Find the shortest path by travel time between every pair of connected zones.

    Edges are routes with at least ``min_trips`` trips, weighted by median duration. Costs are
    summed as integer hundredths of a minute, so floating-point error cannot break ties.
    """
    interzone_trips = silver.filter(col(c.ORIGIN) != col(c.DESTINATION))
    medians = exact_quantiles(
        interzone_trips, c.ROUTE, c.MINUTES, {"median": MEDIAN}, few_values=True
    )
    edges = materialize(
        medians.filter(col("value_count") >= min_trips)
        .selectExpr(*c.ROUTE, "bigint(rint(median * 100))", "median")
        .toDF("source", "target", "cost", "direct_minutes"),
        "legs",
    )
    return (
        shortest_paths(edges)
        .join(edges.drop("cost"), ["source", "target"], "left")
        .selectExpr(
            "source AS from_locationid",
            "target AS to_locationid",
            "cost / 100 AS total_minutes",
            "hops AS leg_count",
            "direct_minutes",
        )
    )


def service_areas(silver: DataFrame, zones: DataFrame) -> DataFrame:
    """Detect communities of zones with an unusually high share of internal trips.

    Boroughs are the initial communities, and the result never scores worse than they do.
    """
    boroughs = zones.select(c.ZONE, "borough")
    communities = refine_communities(flow_graph(silver), boroughs.toDF("node", "label"))
    with_boroughs = communities.toDF(c.ZONE, "community_id").join(
        boroughs, c.ZONE, "left"
    )
    return with_boroughs.select(c.ZONE, "borough", "community_id")
