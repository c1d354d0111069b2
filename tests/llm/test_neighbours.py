"""Tests for the learned nearest-neighbour index against a brute-force search."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from cabtally.llm.graph_partition import MAX_IMBALANCE, partition_graph
from cabtally.llm.neighbours import build_index, nearest_neighbours
from cabtally.llm.queries import embedding_neighbours
from tests.llm.corpus import table

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def pairwise_cosine_similarities(vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return unit_vectors @ unit_vectors.T - 3 * np.eye(len(vectors))


def check_against_brute_force(rows, vectors, query_ids):
    """Assert that scores are exact and correctly ranked, and return recall@5."""
    similarities = pairwise_cosine_similarities(vectors)
    assert [row[:2] for row in rows] == [
        (query_id, rank) for query_id in query_ids for rank in range(1, 6)
    ]
    assert rows == sorted(rows, key=lambda row: (row.query_id, -row.score, row.vec_id))
    assert [x.score for x in rows] == pytest.approx(
        [similarities[x[0], x[2]] for x in rows], abs=1e-12
    )
    top5_cutoffs = np.sort(similarities, axis=1)[:, -5]
    return np.mean([row.score >= top5_cutoffs[row.query_id] - 1e-12 for row in rows])


def make_clustered_vectors(num_vectors, seed=0):
    rng = np.random.default_rng(seed)
    centroids = rng.standard_normal((40, 24))
    return centroids[rng.integers(40, size=num_vectors)] + 0.5 * rng.standard_normal(
        (num_vectors, 24)
    )


def test_recall_on_sample_embeddings(spark, sample_dir):
    embeddings = pq.read_table(f"{sample_dir}/embeddings.parquet").sort_by("vec_id")
    vectors = np.array(embeddings["embedding"].to_pylist())

    rows = sorted(embedding_neighbours(spark, sample_dir).collect())

    assert check_against_brute_force(rows, vectors, range(0, len(vectors), 50)) >= 0.9


def test_clustered_vectors_need_few_probes_and_skewed_partition_is_split(spark):
    vectors = make_clustered_vectors(3600)
    vectors[::3] = vectors[0]
    embeddings = table(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)

    index = build_index(embeddings, 5, sample_rows=2500)
    rows = sorted(
        nearest_neighbours(index, embeddings.filter("vec_id % 20 = 0"), 5, 50).collect()
    )

    assert index.sizes.sum() == len(vectors)
    assert index.probes <= len(index.sizes) / 4
    assert check_against_brute_force(rows, vectors, range(0, len(vectors), 20)) >= 0.9
    assert [row.vec_id for row in rows if row.query_id == 0] == [3, 6, 9, 12, 15]
    assert [row.vec_id for row in rows if row.query_id == 60] == [0, 3, 6, 9, 12]


def test_graph_partitions_are_balanced_with_small_edge_cut():
    points = make_clustered_vectors(1000)
    knn_graph = np.argsort(-pairwise_cosine_similarities(points), axis=1)[:, :10]

    partition_ids = partition_graph(points, knn_graph, 7, np.random.default_rng(0))

    assert np.bincount(partition_ids).max() <= math.ceil(MAX_IMBALANCE * 1000 / 7)
    assert np.mean(partition_ids[knn_graph] != partition_ids[:, None]) < 0.1


def test_skips_invalid_vectors_and_returns_all_neighbours_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0],
    ]
    valid_rows = [
        (1, [1.0, 0.0]),
        (3, [0.0, 1e-200]),
        (2, [0.0, 1e200]),
        (2, [0.0, 1e200]),
    ]
    rows = [
        *valid_rows,
        (4, [-3.0, 4.0]),
        (None, [1.0, 1.0]),
        *enumerate(invalid_vectors, 10),
    ]
    embeddings = table(spark, rows, VECTOR_SCHEMA).selectExpr(
        "*", "'x' AS part", "'y' AS vector"
    )

    neighbours = nearest_neighbours(build_index(embeddings, 5), embeddings, 5).collect()

    assert len(neighbours) == 4 * 3
    assert sorted(map(tuple, neighbours))[:3] == [
        (1, 1, 2, 0.0),
        (1, 2, 3, 0.0),
        (1, 3, 4, -0.6),
    ]


def test_empty_input_returns_no_neighbours(spark):
    empty_df = table(spark, [], VECTOR_SCHEMA)

    assert nearest_neighbours(build_index(empty_df, 5), empty_df, 5).collect() == []
