"""Test table storage, metadata files and scratch directories."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import expr, lit, xxhash64
from pyspark.sql.types import StringType, StructField

from cabtally import Warehouse
from cabtally.plans.compaction import compact, get_file_stats
from cabtally.plans.upserts import append_new_keys
from cabtally.sources import files, scratch, tables
from tests.comparison import get_data_file_mtimes, collect_sorted_tuples
from tests.records import table

MAY_1, MAY_2 = date(2024, 5, 1), date(2024, 5, 2)


@pytest.fixture
def dated(spark):
    return lambda *rows: table(spark, list(rows), "day date, n long")


def simulate_restart(warehouse):
    """Drop table `t` from the catalog and reopen the same storage to simulate a new session."""
    warehouse.spark.sql(f"DROP TABLE {warehouse.catalog_name('t')}")
    return Warehouse(warehouse.spark, warehouse.namespace, warehouse.location)


def test_catalog_tables_are_replaced_and_dropped(spark, warehouse, dated):
    name = warehouse.catalog_name("plain")
    tables.replace_table(dated((MAY_1, 1)), name, "orc")
    tables.overwrite_table(spark.range(2), name)
    assert collect_sorted_tuples(tables.scan_table(spark, name)) == [(0,), (1,)]

    tables.drop_tables(spark, [name, warehouse.catalog_name("never_built")])
    assert not spark.catalog.tableExists(name)


def test_replace_removes_old_rows_columns_and_partitions(spark, warehouse, dated):
    warehouse.replace("t", dated((MAY_1, 1)), partition_by="day")
    simulate_restart(warehouse).replace("t", spark.range(1))

    assert collect_sorted_tuples(warehouse.read("t")) == [(0,)]
    assert not any("day=" in file for file in get_data_file_mtimes(warehouse.path("t")))


@pytest.mark.parametrize("table_format", ["parquet", "orc"])
def test_partitions_update_independently_and_persist_after_restart(
    warehouse, dated, table_format
):
    warehouse.table_format = table_format
    warehouse.replace("t", dated(), partition_by="day")
    assert simulate_restart(warehouse).read("t").columns == ["day", "n"]

    warehouse.append("t", dated((MAY_1, 1), (MAY_2, 2), (None, 3)), "day")
    warehouse.overwrite_partitions("t", dated((None, 4)), "day")
    warehouse.overwrite_partition("t", dated(), "day", MAY_2)
    warehouse.add_columns(
        "t", [StructField("N", StringType()), StructField("note", StringType())]
    )
    assert collect_sorted_tuples(simulate_restart(warehouse).read("t")) == [
        (None, 4, None),
        (MAY_1, 1, None),
    ]


def test_failed_replace_preserves_previous_table_state(spark, warehouse):
    failing_df = spark.range(5).filter("id < 4 OR raise_error('disk full') IS NULL")
    with pytest.raises(Exception, match="disk full"):
        warehouse.replace("t", failing_df)
    assert not warehouse.exists("t")
    with pytest.raises(LookupError):
        warehouse.read("t")

    for row_count in (2, 3):
        warehouse.replace("t", spark.range(row_count))
        with pytest.raises(Exception, match="disk full"):
            warehouse.replace("t", failing_df)
        assert spark.table(warehouse.catalog_name("t")).count() == row_count
        assert simulate_restart(warehouse).read("t").count() == row_count


def test_replace_can_read_from_target_table(warehouse, dated):
    warehouse.replace("t", dated((MAY_1, 1)))
    for _ in range(3):
        warehouse.replace(
            "t", warehouse.read("t").withColumn("n", expr("n + 1")), "day"
        )

    assert collect_sorted_tuples(warehouse.read("t")) == [(MAY_1, 4)]


def test_next_writer_completes_partially_committed_revision(
    warehouse, dated, monkeypatch
):
    def move_then_fail(*args):
        files.move(*args)
        raise OSError("power cut")

    warehouse.replace(
        "t", dated((MAY_1, 1), (MAY_1, 2), (MAY_2, 3), (MAY_2, 4), (None, 5)), "day"
    )
    retained_df = warehouse.read("t").filter("n IN (1, 3)")
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr("cabtally.sources.warehouse.move", move_then_fail)
        warehouse.revise("t", retained_df, dated((MAY_1, 6)), [MAY_2])

    append_new_keys(warehouse, "t", dated((MAY_2, 7)), ["n"], "day")
    assert collect_sorted_tuples(warehouse.read("t"), "n") == [
        (1,),
        (3,),
        (5,),
        (6,),
        (7,),
    ]


def test_compaction_preserves_rows_and_rewrites_only_fragmented_partitions(
    spark, warehouse, dated, monkeypatch
):
    def truncate_then_fail(name, df, partition_col, *_):
        warehouse.overwrite_partition(name, df.limit(0), partition_col, MAY_1)
        raise OSError("power cut")

    fragmented_df = (
        spark.range(0, 8000, 1, 16).select(lit(MAY_1), xxhash64("id")).toDF("day", "n")
    )
    warehouse.replace("t", fragmented_df.union(dated((MAY_2, 0))), "day", gather=False)
    rows_before = collect_sorted_tuples(warehouse.read("t"))
    mtimes_before = get_data_file_mtimes(f"{warehouse.path('t')}/day={MAY_2}")
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(warehouse, "_write_partitions", truncate_then_fail)
        compact(warehouse, "t", small_file_bytes=16_000)

    compact(warehouse, "t", small_file_bytes=16_000)
    assert collect_sorted_tuples(warehouse.read("t")) == rows_before
    assert collect_sorted_tuples(get_file_stats(warehouse, "t"), "day", "files") == [
        (MAY_1, 3),
        (MAY_2, 1),
    ]
    assert mtimes_before == get_data_file_mtimes(f"{warehouse.path('t')}/day={MAY_2}")
    assert compact(warehouse, "t", small_file_bytes=16_000) == 0


def test_append_new_keys_is_idempotent(warehouse, dated):
    for df in (dated((None, 1), (MAY_1, 2)), dated((None, None)), dated((None, None))):
        append_new_keys(warehouse, "each", df.union(df), ["n"], "day")

    assert collect_sorted_tuples(warehouse.read("each")) == [
        (None, None),
        (None, 1),
        (MAY_1, 2),
    ]


def test_append_does_not_commit_orphaned_task_output(warehouse, dated):
    append_new_keys(warehouse, "t", dated((MAY_1, 1)), ["n"], "day")
    orphaned_task_dir = (
        f"{warehouse.path('t')}/_temporary/0/task_202401010000_0001_m_000000"
    )
    dated((MAY_2, 2)).write.parquet(orphaned_task_dir, partitionBy="day")

    append_new_keys(warehouse, "t", dated((MAY_2, 2)), ["n"], "day")
    assert collect_sorted_tuples(warehouse.read("t")) == [(MAY_1, 1), (MAY_2, 2)]


def test_append_retry_detects_rows_written_before_catalog_update_failed(
    warehouse, dated, monkeypatch
):
    def fail_partition_recovery(_):
        raise OSError("power cut")

    append_new_keys(warehouse, "t", dated((MAY_1, 1)), ["n"], "day")
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(
            warehouse.spark.catalog, "recoverPartitions", fail_partition_recovery
        )
        append_new_keys(warehouse, "t", dated((MAY_2, 2)), ["n"], "day")

    append_new_keys(warehouse, "t", dated((MAY_2, 2)), ["n"], "day")
    assert collect_sorted_tuples(warehouse.read("t")) == [(MAY_1, 1), (MAY_2, 2)]


def test_truncated_metadata_file_is_treated_as_missing(warehouse, tmp_path):
    # Synthetic JSON, deliberately truncated to simulate a partial write.
    (tmp_path / "warehouse" / "_notes").mkdir()
    (tmp_path / "warehouse" / "_notes" / "torn.json").write_text('{"attempt": ')

    assert warehouse.note("torn") == warehouse.note("never_written") == {}


@pytest.mark.parametrize("name", ["", "..", "a/b", "_notes"])
def test_rejects_table_names_that_resolve_to_other_directories(spark, warehouse, name):
    with pytest.raises(ValueError):
        warehouse.replace(name, spark.range(1))


def test_scratch_tables_are_dropped_from_persistent_catalog_at_exit(spark, monkeypatch):
    def fake_conf_get(key, *default, original_get=spark.conf.get):
        return (
            "hive"
            if key == "spark.sql.catalogImplementation"
            else original_get(key, *default)
        )

    exit_handlers = []
    monkeypatch.setattr(spark.conf, "get", fake_conf_get)
    monkeypatch.setattr("atexit.register", exit_handlers.append)
    warehouse = Warehouse.scratch(spark)
    warehouse.replace("t", spark.range(1))

    exit_handlers.pop()()
    assert not spark.catalog.databaseExists(warehouse.namespace)


def test_scratch_data_is_stored_in_checkpoint_dir_until_released(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    materialized_df = scratch.materialize(spark.range(0, 10, 1, 1))
    (file_uri,) = materialized_df.inputFiles()
    assert file_uri.startswith(checkpoint_uri)

    scratch.release(materialized_df.select("id"), spark.read.parquet(file_uri))
    assert materialized_df.count() == 10
    scratch.release(materialized_df)
    assert not Path(file_uri.removeprefix("file://")).exists()
