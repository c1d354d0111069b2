"""Trip segmentation by clustering on distance, duration and fare."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, element_at, lit, log, rint

from cabtally import columns as c
from cabtally.functions.numbers import is_positive
from cabtally.operators.clustering import k_means, nearest_centroid
from cabtally.reporting import log_metrics
from cabtally.sources.scratch import materialize

_FEATURE_COLUMNS = (c.DISTANCE, c.MINUTES, c.FARE)

# Grid cells per standard deviation in the first, coarse fit.
_GRID_RESOLUTION = 16


def segment_trips(silver: DataFrame, k: int = 6) -> DataFrame:
    """Assign each paid trip a ``segment_no``, numbered from 1 by ascending typical trip distance.

    Runs k-means on the three standardized log features. Most iterations run on a grid of weighted
    cells, whose size barely grows with the trip count; only the last few scan individual trips.
    """
    paid = materialize(
        silver.filter(is_positive(c.FARE)).select(*c.TRIP_KEY, *_FEATURE_COLUMNS),
        "trips",
    )
    feature_stats = paid.selectExpr(
        *(
            f"struct(zeroifnull(avg(ln({x}))), IF(min({x}) < max({x}), stddev_pop(ln({x})), 1))"
            for x in _FEATURE_COLUMNS
        )
    ).first()
    points = paid.withColumns(
        {
            x: (log(x) - mean) / stddev
            for x, (mean, stddev) in zip(_FEATURE_COLUMNS, feature_stats)
        }
    ).withColumn("count", lit(1))
    cell_cols = [
        (rint(col(x) * _GRID_RESOLUTION) / _GRID_RESOLUTION).alias(x)
        for x in _FEATURE_COLUMNS
    ]
    cells = materialize(points.groupBy(cell_cols).count(), "cells")

    # The features are positively correlated, so initialize the centroids along the diagonal.
    seeds = [(4.2 * ((i + 0.5) / k - 0.5),) * len(_FEATURE_COLUMNS) for i in range(k)]
    centroids = [
        cluster.mean for cluster in k_means(cells, _FEATURE_COLUMNS, "count", seeds)
    ]
    clusters = k_means(
        points,
        _FEATURE_COLUMNS,
        "count",
        centroids + seeds[len(centroids) :],
        unsettled=0.02,
    )
    if not clusters:
        return paid.select(*c.TRIP_KEY, lit(1).alias("segment_no"))

    sorted_clusters = sorted(clusters, key=lambda cluster: cluster.mean)
    for segment_no, cluster in enumerate(sorted_clusters, 1):
        unscaled_centroid = {
            x: round(math.exp(mean + value * stddev), 2)
            for x, value, (mean, stddev) in zip(
                _FEATURE_COLUMNS, cluster.mean, feature_stats
            )
        }
        log_metrics(
            f"Segment {segment_no}", {"trips": cluster.size} | unscaled_centroid
        )
    segment_numbers = lit([sorted_clusters.index(cluster) + 1 for cluster in clusters])
    position = nearest_centroid(
        _FEATURE_COLUMNS, [cluster.centre for cluster in clusters]
    )
    return points.select(
        *c.TRIP_KEY, element_at(segment_numbers, position).alias("segment_no")
    )
