"""Community detection on weighted graphs by modularity optimization.

Edges and labels both stay in DataFrames. Each iteration finds the best move per node, or the best
merge per community, and applies a batch of them that is guaranteed to increase modularity.
"""

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, max_by, xxhash64

from cabtally.sources.scratch import materialize, release


def refine_communities(
    edges: DataFrame, initial_labels: DataFrame, min_gain: float = 1e-4
) -> DataFrame:
    """Assign each integer ``node`` to a ``community``, identified by its smallest node ID.

    ``edges`` has ``source``, ``target`` and ``weight``; direction and self-loops are ignored.
    ``initial_labels`` gives each node its initial ``label``; unlabelled nodes share one community.
    If that assignment is no better than random, starting from singleton communities is also tried.
    Modularity increases monotonically until no node move or community merge gains more than
    ``min_gain``.
    """
    symmetric_edges = edges.filter("source != target").selectExpr(
        "stack(2, source, target, target, source) AS (source, target)", "weight"
    )
    weights = symmetric_edges.groupBy("source", "target").agg(
        F.sum("weight").alias("weight")
    )
    graph = _Graph(materialize(weights, "edges"), min_gain)
    nodes = graph.links.groupBy(col("source").alias("node")).agg(
        F.sum("weight").alias("degree")
    )

    labelled_nodes = nodes.join(initial_labels, "node", "left").withColumn(
        "label", xxhash64("label")
    )
    labels = materialize(labelled_nodes, "labels")
    if graph.total:
        initial_modularity = graph.modularity(labels)
        if initial_modularity <= min_gain:
            restart_labels = graph.improve(nodes.withColumn("label", xxhash64("node")))
            labels = (
                restart_labels
                if graph.modularity(restart_labels) > initial_modularity
                else labels
            )
        labels = graph.improve(labels)
    community_ids = labels.groupBy("label").agg(F.min("node").alias("community"))
    return labels.join(community_ids, "label").select("node", "community")


class _Graph:
    """A symmetric edge list with methods to optimize (``node``, ``degree``, ``label``) rows."""

    def __init__(self, links: DataFrame, min_gain: float):
        self.links = links
        self.min_gain = min_gain
        self.total = float(links.agg(F.sum("weight")).first()[0] or 0)

    def modularity(self, labels: DataFrame) -> float:
        """Return the fraction of edge weight within communities minus that expected at random."""
        excess_sql = f"sum(weight * (int(home = other) - home_volume / {self.total}D))"
        return (
            self._labelled_links(labels).selectExpr(excess_sql).first()[0] / self.total
        )

    def improve(self, labels: DataFrame) -> DataFrame:
        """Move nodes, or merge communities if no move helps, until no gain exceeds ``min_gain``."""
        for iteration in count():
            changes = materialize(self._best_changes(labels, iteration), "changes")
            move_count, change_count = changes.agg(
                F.count("node"), F.count("*")
            ).first()
            if not change_count:
                return labels
            join_key, candidates = (
                ("node", changes.dropna(subset="node"))
                if move_count
                else ("label", changes)
            )
            accepted = self._compatible(candidates).withColumnRenamed("home", "label")
            updated = labels.join(
                accepted.select(join_key, "other"), join_key, "left"
            ).selectExpr("node", "degree", "coalesce(other, label) AS label")
            previous = labels
            labels = materialize(updated, "labels")
            release(previous, changes)

    def _labelled_links(self, labels: DataFrame) -> DataFrame:
        """Add each edge's source (``home``) and target (``other``) communities and volumes."""
        volumes = labels.groupBy("label").agg(
            F.sum("degree").cast("double").alias("volume")
        )
        members = labels.join(volumes, "label").select(
            "node", "label", "volume", "degree"
        )
        sources = members.toDF("source", "home", "home_volume", "degree")
        targets = members.drop("degree").toDF("target", "other", "other_volume")
        return self.links.join(sources, "source").join(targets, "target")

    def _gain(self, volume_shift: Column | int = 0) -> Column:
        """Return a change's modularity gain, given the ``volume_shift`` from other changes."""
        volume_diff = (
            col("other_volume") - col("home_volume") + col("degree") + volume_shift
        )
        return 2 * (col("pull") - col("degree") * volume_diff / self.total) / self.total

    def _best_changes(self, labels: DataFrame, iteration: int) -> DataFrame:
        """Find each node's best move, including to a new community, and each community's best merge.

        A merge moves a whole community and has a null ``node``. ``pull`` is the net change in
        intra-community edge weight: the weight that becomes internal minus the weight that is cut.
        """
        candidates = self._labelled_links(labels).selectExpr(
            "home",
            "home_volume",
            f"""stack(3,
                source, double(degree), other, other_volume, weight,
                source, double(degree), xxhash64(source, {iteration}), 0D, 0 * weight,
                NULL, home_volume, other, other_volume, IF(home = other, 0, weight)
            ) AS (node, degree, other, other_volume, weight)""",
        )
        group_cols = ["node", "home", "home_volume", "degree"]
        cut_weight_sql = (
            "sum(IF(other = home, weight, 0)) OVER (PARTITION BY node, home)"
        )
        return (
            candidates.groupBy(*group_cols, "other", "other_volume")
            .agg(F.sum("weight").alias("weight"))
            .selectExpr("*", f"weight - {cut_weight_sql} AS pull")
            .withColumn("gain", self._gain())
            .filter(f"other != home AND gain > {self.min_gain}")
            .groupBy(group_cols)
            .agg(expr("max(struct(gain, other, other_volume, pull)) AS best"))
            .select(*group_cols, "best.*")
        )

    def _compatible(self, changes: DataFrame) -> DataFrame:
        """Select changes that are guaranteed to increase modularity when applied together.

        The best change is always included. Each community either loses or gains members, as decided
        by its best change, so no change reduces another's ``pull``. A change must also still gain
        after all higher-ranked changes to its two communities have been applied.
        """
        ranked = changes.withColumn(
            "rank", expr("struct(gain, xxhash64(node, home) AS tie)")
        )
        roles = ranked.selectExpr(
            "stack(2, home, true, other, false) AS (label, gives)", "rank"
        )
        roles = roles.groupBy("label").agg(max_by("gives", "rank").alias("gives"))
        allowed = (
            ranked.join(roles.toDF("home", "home_gives"), "home")
            .join(roles.toDF("other", "other_gives"), "other")
            .filter("home_gives AND NOT other_gives")
        )
        volume_shift = sum(
            F.sum("degree").over(Window.partitionBy(side).orderBy(desc("rank")))
            - col("degree")
            for side in ("home", "other")
        )
        worst_case = allowed.withColumn("gain", self._gain(volume_shift))
        return worst_case.filter(f"gain > {self.min_gain / 2}")
