"""Tests for the lookup join shared by the operators."""

import pytest
from pyspark.sql.functions import col

from cabtally.llm import frames
from cabtally.llm.mixing import word_count
from cabtally.llm.queries import mix_with_defaults
from cabtally.llm.simhash import drop_near_duplicates
from tests.comparison import get_executed_plan, collect_sorted_tuples
from tests.llm.corpus import (
    assert_clashing_columns_kept,
    generate_prose,
    table,
    with_clashing_columns,
)
from tests.metrics import measure


@pytest.fixture
def no_broadcasts(spark, monkeypatch):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", 0)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    return session


def build_attached_df(spark):
    df = spark.range(9000).selectExpr(
        "id", "IF(id % 3 = 0, NULL, id % 1000) AS k", "0 AS VALUE"
    )
    lookup_df = table(
        spark,
        [(None, -1), *((key, 2 * key) for key in range(900))],
        "key long, value long",
    )
    return frames.join_lookup(with_clashing_columns(df), col("k"), lookup_df, col("id"))


def assert_attached_rows(rows):
    assert sorted(row.id for row in rows) == list(range(9000))
    assert all(
        x.value == (-1 if x.k is None else 2 * x.k if x.k < 900 else None) for x in rows
    )
    assert_clashing_columns_kept(rows)


def test_small_lookup_table_is_broadcast(spark):
    result = build_attached_df(spark)

    assert_attached_rows(result.collect())
    assert "BroadcastHashJoin" in get_executed_plan(result)


def test_shuffle_join_spreads_skewed_key_across_tasks(no_broadcasts):
    result = build_attached_df(no_broadcasts)
    rows = []

    metrics = measure(no_broadcasts, lambda: rows.extend(result.collect()))

    assert_attached_rows(rows)
    assert "Broadcast" not in get_executed_plan(result)
    assert metrics.heaviest_task < 9000 / 9


def test_operators_return_same_rows_without_broadcast(spark, monkeypatch):
    rows = [
        (doc_id, generate_prose(40, doc_id % 5), f"s{doc_id % 3}")
        for doc_id in range(12)
    ]
    docs = table(
        spark,
        [*rows, rows[0], (None, None, None)],
        "doc_id long, text string, source string",
    )

    def run_operators():
        return collect_sorted_tuples(drop_near_duplicates(docs)), collect_sorted_tuples(
            mix_with_defaults(docs, word_count("text"))
        )

    broadcast_results = run_operators()
    monkeypatch.setattr(frames, "BROADCAST_BYTES", 0)
    assert run_operators() == broadcast_results
