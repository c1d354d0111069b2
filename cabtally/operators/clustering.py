"""Weighted k-means with caller-supplied initial centroids.

MLlib's DataFrame API supports neither custom initial centroids nor convergence based on the
fraction of reassigned points, and its random initialization wastes clusters on a few outliers.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc, expr, lit

Point = tuple[float, ...]


@dataclass(frozen=True)
class Cluster:
    """Total weight and weighted mean of the points assigned to ``centre``."""

    centre: Point
    size: int
    mean: Point


def nearest_centroid(feature_cols: Sequence[str], centroids: Sequence[Point]) -> Column:
    """Return the 1-based index of the nearest centroid, breaking ties by lowest index."""
    distances = _squared_distances_sql(feature_cols, centroids)
    return expr(f"int(array_position({distances}, array_min({distances})))")


def k_means(
    points: DataFrame,
    feature_cols: Sequence[str],
    weight_col: str,
    centroids: Sequence[Point],
    unsettled: float = 0.01,
) -> list[Cluster]:
    """Run Lloyd's algorithm, with one aggregation over the points per iteration.

    Converges when the fraction of total weight that changes cluster is at most ``unsettled``. An
    empty cluster is reinitialized at the point farthest from its nearest centroid, so fewer
    clusters than ``centroids`` are returned only if there are too few distinct points.
    """
    k = len(centroids)
    clusters: list[Cluster] = []
    while True:
        previous_id = (
            nearest_centroid(feature_cols, [x.centre for x in clusters])
            if clusters
            else lit(0)
        )
        rows = sorted(
            points.withColumns(
                {
                    "_cluster": nearest_centroid(feature_cols, centroids),
                    "_before": previous_id,
                }
            )
            .groupBy("_cluster")
            .agg(
                expr(f"sum({weight_col}) AS size"),
                expr(f"sum(IF(_cluster = _before, 0, {weight_col})) AS moved"),
                *(
                    expr(f"sum({weight_col} * {name}) / sum({weight_col}) AS {name}")
                    for name in feature_cols
                ),
            )
            .collect()
        )
        if sum(row.moved for row in rows) <= unsettled * sum(row.size for row in rows):
            return clusters
        clusters = [
            Cluster(
                centroids[row["_cluster"] - 1],
                row.size,
                tuple(row[name] for name in feature_cols),
            )
            for row in rows
        ]
        centroids = [cluster.mean for cluster in clusters]
        if len(centroids) < k and (
            farthest := _find_farthest_point(points, feature_cols, centroids)
        ):
            centroids, clusters = [*centroids, farthest], []


def _squared_distances_sql(
    feature_cols: Sequence[str], centroids: Sequence[Point]
) -> str:
    def squared_distance(centroid: Point) -> str:
        offsets = (
            f"({name} - {float(value)!r}D)"
            for name, value in zip(feature_cols, centroid)
        )
        return " + ".join(f"{offset} * {offset}" for offset in offsets)

    return f"array({', '.join(map(squared_distance, centroids))})"


def _find_farthest_point(
    points: DataFrame, feature_cols: Sequence[str], centroids: Sequence[Point]
) -> Point | None:
    """Return the point farthest from its nearest centroid.

    Returns None if every point coincides with a centroid, within floating-point error.
    """
    distances = points.selectExpr(
        f"array_min({_squared_distances_sql(feature_cols, centroids)}) AS gap",
        *feature_cols,
    )
    squared_distance, *point = distances.orderBy(desc("gap"), *feature_cols).first()
    return tuple(point) if squared_distance > 1e-20 else None
