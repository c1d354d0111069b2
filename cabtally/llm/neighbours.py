"""Approximate nearest neighbour search by cosine similarity, using learned partitions.

The k-NN graph of a bounded sample is split into balanced partitions, and a small classifier is
trained to predict them. It assigns every row to one partition and routes each query to its most
probable partitions, whose rows are reranked exactly. The number of partitions to probe is
calibrated against a brute-force search of the whole table, using held-out rows as queries.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    desc,
    exists,
    explode,
    forall,
    get,
    isnotnull,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from cabtally.functions.numbers import array_literal
from cabtally.llm.graph_partition import Router, partition_graph, fit_router
from cabtally.operators.ordering import top_k_per_group
from cabtally.sources.scratch import materialize

SAMPLE_ROWS = 16_384
TARGET_RECALL = 0.98
BLOCK_ROWS = 8192

_GRAPH_NEIGHBOURS = 10
_MIN_SAMPLE_ROWS_PER_PARTITION = 48
_CALIBRATION_QUERIES = 256
_QUERY_BATCH_SIZE = 256

# Well above the rounding error of a matrix product, which can differ between identical rows.
_ROUNDING_TOLERANCE = 1e-9

_MATCHES_SCHEMA = "query_id long, vec_id long, score double, part int"


@dataclass(frozen=True)
class NeighbourIndex:
    """The indexed ``rows`` with their partition id (``part``), partition sizes and query router.

    ``recall`` is measured on the calibration queries when probing ``probes`` partitions.
    """

    rows: DataFrame
    sizes: np.ndarray
    router: Router
    probes: int
    recall: float


def build_index(
    vectors: DataFrame,
    k: int,
    target_recall: float = TARGET_RECALL,
    sample_rows: int = SAMPLE_ROWS,
    seed: int = 0,
) -> NeighbourIndex:
    """Build an index over rows of ``vec_id`` and ``embedding`` for top-``k`` searches.

    Only the partitioning and its classifier are fitted on a sample, of at most ``sample_rows``
    rows. A row is skipped if its id is null, or its vector is null, is zero, has a null or
    non-finite component, or does not have the most common dimension. Rows that share an id count
    as one neighbour, scored by the closest of them.
    """
    valid_df = _filter_valid_vectors(vectors)
    length_counts = valid_df.groupBy(size("vector").alias("length")).count()
    dimensions, num_rows = length_counts.orderBy(desc("count"), "length").first() or (
        1,
        0,
    )
    valid_df = valid_df.filter(size("vector") == dimensions)

    sample = (
        valid_df.orderBy(xxhash64(lit(seed), "vec_id", "vector"))
        .limit(sample_rows)
        .toArrow()
    )
    calibration_queries = sample.slice(0, min(_CALIBRATION_QUERIES, len(sample) // 4))
    points = _normalize_rows(
        _to_scaled_matrix(sample["vector"][len(calibration_queries) :], dimensions)
    )
    points = np.unique(points.astype(np.float32), axis=0)
    num_partitions = max(
        1, min(math.isqrt(num_rows), len(points) // _MIN_SAMPLE_ROWS_PER_PARTITION)
    )

    rng = np.random.default_rng(seed)
    labels = np.zeros((len(points), 1), np.int64)
    if num_partitions > 1:
        graph = _build_knn_graph(vectors.sparkSession, points)
        partition_ids = partition_graph(points, graph, num_partitions, rng)
        labels = np.column_stack([partition_ids, partition_ids[graph]])
    router = fit_router(points, labels, num_partitions, rng)

    @arrow_udf("int")
    def predict_partition(vectors: pa.Array) -> pa.Array:
        logits = router.logits(_normalize_rows(_to_scaled_matrix(vectors, dimensions)))
        return pa.array(logits.argmax(axis=1), pa.int32())

    indexed_df = materialize(
        valid_df.withColumn("part", predict_partition("vector")), "index"
    )
    probes, recall = _calibrate_probes(
        indexed_df, router, calibration_queries, k, target_recall
    )
    return NeighbourIndex(
        indexed_df, _partition_sizes(indexed_df, num_partitions), router, probes, recall
    )


def nearest_neighbours(
    index: NeighbourIndex, queries: DataFrame, k: int, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return the top ``k`` matches per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    ``queries`` has the same columns as the indexed table, and invalid rows are skipped by the same
    rules. Rows with the query's own id are excluded. ``score`` is the cosine similarity in double
    precision, ranks start at 1, and ties go to the smaller id. A query gets fewer than ``k`` rows
    only if no more exist.

    Each task processes about ``block_rows`` rows and as many queries at a time, regardless of skew
    in partition sizes or query routing.
    """
    router = index.router
    sizes = index.sizes
    probes = index.probes

    @arrow_udf("array<int>")
    def select_partitions(vectors: pa.Array) -> pa.Array:
        ranking = router.ranking(
            _normalize_rows(_to_scaled_matrix(vectors, router.dimensions))
        )
        rows_before = np.cumsum(sizes[ranking], axis=1) - sizes[ranking]
        probe_mask = ((np.arange(router.parts) < probes) | (rows_before <= k)) & (
            sizes[ranking] > 0
        )
        offsets = np.append(0, np.cumsum(probe_mask.sum(axis=1))).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, ranking[probe_mask].astype(np.int32))

    valid_queries = _filter_valid_vectors(queries).filter(
        size("vector") == router.dimensions
    )
    routed_df = materialize(
        valid_queries.withColumn("parts", select_partitions("vector")), "routes"
    )
    probes_df = routed_df.select("vec_id", "vector", explode("parts").alias("part"))

    def count_blocks(row_counts: np.ndarray) -> Column:
        num_blocks = (
            np.maximum(np.ceil(row_counts / block_rows), 1).astype(int).tolist()
        )
        return get(array_literal(num_blocks, "int"), "part")

    block_counts = {
        "row_block": count_blocks(sizes),
        "query_block": count_blocks(_partition_sizes(probes_df, router.parts)),
    }

    def group_by_block_pair(
        df: DataFrame, salt_col: str, replica_col: str
    ) -> GroupedData:
        salted_df = df.withColumn(
            salt_col, pmod(F.hash("vec_id", "vector"), block_counts[salt_col])
        )
        replicated_df = salted_df.withColumn(
            replica_col, explode(sequence(lit(0), block_counts[replica_col] - 1))
        )
        return replicated_df.groupBy("part", *block_counts)

    matches = (
        group_by_block_pair(probes_df, "query_block", "row_block")
        .cogroup(group_by_block_pair(index.rows, "row_block", "query_block"))
        .applyInArrow(
            lambda query_block, row_block: _rerank(
                query_block, row_block, router.dimensions, k
            ),
            _MATCHES_SCHEMA,
        )
    )
    return _top_k_matches(matches, k).select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(
        col("vec_id").cast("long"),
        col("embedding").cast("array<double>").alias("vector"),
    )
    is_finite = forall("vector", lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    return df.filter(
        isnotnull("vec_id") & is_finite & exists("vector", lambda x: x != 0)
    )


def _partition_sizes(df: DataFrame, num_partitions: int) -> np.ndarray:
    sizes = dict(df.groupBy("part").count().collect())
    return np.array(
        [sizes.get(partition_id, 0) for partition_id in range(num_partitions)]
    )


def _top_k_matches(matches: DataFrame, k: int) -> DataFrame:
    deduplicated_df = matches.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score"), F.min("part").alias("part")
    )
    return top_k_per_group(
        deduplicated_df, ["query_id"], [desc("score"), "vec_id"], k, "rank"
    )


def _build_knn_graph(spark: SparkSession, points: np.ndarray) -> np.ndarray:
    """Build the k-NN graph of the sample, without self-loops, splitting the points across tasks."""

    def find_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in batch["id"].to_pylist():
                nodes = np.arange(start, min(start + _QUERY_BATCH_SIZE, len(points)))
                similarities = points[nodes] @ points.T
                similarities[nodes - start, nodes] = -np.inf
                neighbours = np.argpartition(similarities, -_GRAPH_NEIGHBOURS)[
                    :, -_GRAPH_NEIGHBOURS:
                ]
                yield pa.record_batch(
                    {"node": nodes, "neighbours": np.sort(neighbours).tolist()}
                )

    batch_starts = spark.range(0, len(points), _QUERY_BATCH_SIZE)
    graph = batch_starts.mapInArrow(
        find_neighbours, "node long, neighbours array<long>"
    ).toArrow()
    return np.array(graph.sort_by("node")["neighbours"].to_pylist())


def _calibrate_probes(
    indexed_df: DataFrame,
    router: Router,
    queries: pa.Table,
    k: int,
    target_recall: float,
) -> tuple[int, float]:
    """Return the fewest probes that reach ``target_recall`` on ``queries``, and that recall."""
    if router.parts == 1:
        return 1, 1.0
    # Copy the rows, because serializing a slice would send the whole sample to the tasks.
    queries = queries.take(np.arange(len(queries)))

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _rerank(
                queries, pa.table(batch), router.dimensions, k
            ).to_batches()

    ground_truth = (
        _top_k_matches(indexed_df.mapInArrow(brute_force_search, _MATCHES_SCHEMA), k)
        .select("query_id", "part")
        .collect()
    )
    partition_ranks = router.ranking(
        _normalize_rows(_to_scaled_matrix(queries["vector"], router.dimensions))
    ).argsort(axis=1)
    ranks_by_query = dict(zip(queries["vec_id"].to_pylist(), partition_ranks))
    required_probes = np.array(
        [
            ranks_by_query[query_id][partition_id] + 1
            for query_id, partition_id in ground_truth
        ]
        or [router.parts]
    )
    probes = int(np.quantile(required_probes, target_recall, method="higher"))
    return probes, float(np.mean(required_probes <= probes))


def _to_scaled_matrix(
    vectors: pa.Array | pa.ChunkedArray, dimensions: int
) -> np.ndarray:
    """Stack vectors as rows, scaling each exactly by a power of two so squares cannot overflow."""
    values = pc.list_flatten(vectors).to_numpy().reshape(-1, dimensions)
    _, exponents = np.frexp(np.abs(values).max(axis=1, keepdims=True))
    return np.ldexp(values, -exponents)


def _row_norms(matrix: np.ndarray) -> np.ndarray:
    return np.sqrt((matrix * matrix).sum(axis=1))


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / _row_norms(matrix)[:, None]


def _positions_within_groups(groups: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position among the equal values of a sorted array."""
    return np.arange(len(groups)) - np.searchsorted(groups, groups)


def _rerank(queries: pa.Table, rows: pa.Table, dimensions: int, k: int) -> pa.Table:
    """Return each query's exact ``k`` nearest neighbours among ``rows``."""
    ids, row_vectors = rows["vec_id"].to_numpy(), _to_scaled_matrix(
        rows["vector"], dimensions
    )
    query_ids = queries["vec_id"].to_numpy()
    query_vectors = _to_scaled_matrix(queries["vector"], dimensions)

    # Ties go to the smaller id, so keep k + 1 ids per distinct vector; one may be the query's own.
    _, vector_groups = np.unique(
        row_vectors.view(f"V{8 * dimensions}").ravel(), return_inverse=True
    )
    pairs, first_idx = np.unique(
        np.column_stack([vector_groups, ids]), axis=0, return_index=True
    )
    candidate_idx = first_idx[_positions_within_groups(pairs[:, 0]) <= k]
    ids, row_vectors = ids[candidate_idx], row_vectors[candidate_idx]
    num_duplicate_ids = len(ids) - len(np.unique(ids))

    query_idx, row_idx = _shortlist_candidates(
        _normalize_rows(query_vectors),
        _normalize_rows(row_vectors),
        min(k + 1 + num_duplicate_ids, len(ids)),
    )
    query_idx, row_idx = (
        idx[query_ids[query_idx] != ids[row_idx]] for idx in (query_idx, row_idx)
    )
    scores = _dot_products(query_vectors, query_idx, row_vectors, row_idx) / (
        _row_norms(query_vectors)[query_idx] * _row_norms(row_vectors)[row_idx]
    )
    order = np.lexsort([ids[row_idx], -scores, query_idx])
    order = order[_positions_within_groups(query_idx[order]) < k + num_duplicate_ids]
    return pa.table(
        {
            "query_id": query_ids[query_idx[order]],
            "vec_id": ids[row_idx[order]],
            "score": scores[order],
            "part": rows["part"].to_numpy()[candidate_idx[row_idx[order]]],
        }
    )


def _shortlist_candidates(
    query_vectors: np.ndarray, row_vectors: np.ndarray, k: int
) -> np.ndarray:
    """Return (query, row) index pairs in each query's top ``k``, within the rounding tolerance."""
    pairs = [np.empty((0, 2), np.int64)]
    for start in range(0, len(query_vectors) if k else 0, _QUERY_BATCH_SIZE):
        similarities = query_vectors[start : start + _QUERY_BATCH_SIZE] @ row_vectors.T
        thresholds = np.partition(similarities, -k)[:, -k, None]
        pairs.append(
            np.argwhere(similarities >= thresholds - _ROUNDING_TOLERANCE) + (start, 0)
        )
    return np.concatenate(pairs).T


def _dot_products(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute dot products, summing in component order so identical pairs tie in any batch."""
    products = np.zeros(len(left_rows))
    for left_col, right_col in zip(left.T, right.T):
        products += left_col[left_rows] * right_col[right_rows]
    return products
