"""Test full refresh reporting, resume behavior and CLI commands."""

import pyarrow.parquet as pq
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import array

from cabtally import schemas
from cabtally.analytics.cleaning import deduplicate_trips, filter_valid_records
from cabtally.analytics.quality import quality_report
from cabtally.cli import main
from cabtally.plans.bronze import BRONZE, build_bronze
from cabtally.plans.gold import DAILY, build_gold
from cabtally.plans.reconciliation import ReconciliationError, reconcile_layers
from cabtally.plans.refresh import BUILD_ORDER, full_refresh, build_inventory
from cabtally.plans.silver import SILVER, build_silver
from cabtally.queries.audits import dedup_trips
from tests.comparison import get_data_file_mtimes, collect_sorted_tuples
from tests.metrics import measure
from tests.records import (
    make_legacy_trip,
    to_arrow_table,
    timestamp_at,
    to_dataframe,
    generate_valid_trips,
    make_feed_record,
    make_trip,
)

RECORDS = [
    make_trip(),
    make_trip(),
    make_trip(timestamp_at(days=1), passenger_count=None),
    make_trip(timestamp_at(hours=1), fare=-1.0),
    make_trip(timestamp_at(hours=2), miles=777.0),
]


@pytest.fixture
def write(tmp_path):
    def write_parquet(name, rows, schema=schemas.TRIPS):
        path = tmp_path / name
        path.parent.mkdir(exist_ok=True)
        pq.write_table(to_arrow_table(rows, schema), path)
        return str(path)

    return write_parquet


def test_bronze_and_silver_log_data_quality_metrics(warehouse, write, reports):
    build_bronze(warehouse, write("raw", RECORDS))
    removed_counts = build_silver(warehouse)

    assert removed_counts == {"duplicate": 1, "missing": 0, "invalid": 1, "outlier": 1}
    for line in (
        "Repeated trip keys: keys=1, records=2, keys_not_explained_by_refunds=1",
        "Shape: rows=5, columns=19",
        "Amounts: all_positive_rows=4, unexplained_negative_rows=1",
        "Bronze written: rows=5",
        "Nulls after deduplication: passenger_count=1, extra=4",
        "Stage outlier: removed=1, remaining=2",
    ):
        assert line in reports.text
    assert "passenger_count 1 1.0 0.0 1 1" in " ".join(reports.text.split())
    assert "777.0" in reports.text.split("Sample of outliers")[1]


def test_silver_shuffles_bronze_once_and_gold_scans_silver_twice(spark, warehouse):
    row_count = 20_000
    warehouse.replace(BRONZE, generate_valid_trips(spark, row_count))

    silver_metrics = measure(spark, lambda: build_silver(warehouse))
    assert silver_metrics.rows_shuffled == pytest.approx(row_count, 0.01)
    # Spark's metrics treat the logged row count as a third scan, though it only reads file footers.
    assert measure(spark, lambda: build_gold(warehouse)).rows_read == pytest.approx(
        3 * row_count, 0.01
    )


def test_bronze_scans_input_four_times_and_deduplication_shuffles_once(
    spark, warehouse, tmp_path
):
    row_count = 100_000
    source_path = str(tmp_path / "trips.parquet")
    generate_valid_trips(spark, row_count).union(
        to_dataframe(spark, RECORDS)
    ).write.parquet(source_path)

    assert (
        measure(spark, lambda: build_bronze(warehouse, source_path)).rows_read
        < 4.2 * row_count
    )
    metrics = measure(spark, lambda: dedup_trips(spark, str(tmp_path)).count())
    assert metrics.rows_shuffled < 1.01 * row_count


@pytest.mark.parametrize("outliers", [10, 30])
def test_reports_ten_outlier_examples_when_available(
    spark, warehouse, reports, outliers
):
    duplicate_trips = [make_trip(), make_trip(total=1.0, miles=888.0)]
    df = to_dataframe(
        spark,
        [make_trip(timestamp_at(hours=1 + n), miles=777.0) for n in range(outliers)]
        + duplicate_trips,
    )
    warehouse.replace(BRONZE, df)

    build_silver(warehouse)
    assert reports.text.split("Sample of outliers")[1].count("777.0") == 10
    assert (
        len(
            quality_report(filter_valid_records(deduplicate_trips(df))).first().examples
        )
        == 10
    )


def test_mllib_works_after_silver_build(spark, warehouse):
    warehouse.replace(BRONZE, to_dataframe(spark, RECORDS))
    build_silver(warehouse)

    features = array_to_vector(array("label"))
    train_df = spark.range(0, 2, 1, 1).toDF("label").withColumn("features", features)
    assert (
        len(LogisticRegression(maxIter=1).fit(train_df).transform(train_df).collect())
        == 2
    )


@pytest.mark.parametrize("rows", [[], [make_trip(miles=0.0)]])
def test_silver_is_empty_without_valid_rows(spark, warehouse, rows):
    warehouse.replace(BRONZE, to_dataframe(spark, rows))

    assert sum(build_silver(warehouse).values()) == len(rows)
    assert warehouse.read(SILVER).isEmpty()


def test_resume_skips_completed_tables_and_rebuilds_missing_table(
    spark, warehouse, write
):
    refresh_args = (
        spark,
        write("raw", RECORDS),
        warehouse.namespace,
        warehouse.location,
    )
    full_refresh(*refresh_args, stop_after="popular_routes")
    warehouse.drop("popular_routes")
    mtimes_before = {
        table: get_data_file_mtimes(warehouse.path(table)) for table in BUILD_ORDER[:4]
    }

    full_refresh(*refresh_args, resume=True)
    attempts = dict(
        collect_sorted_tuples(build_inventory(warehouse), "table_name", "attempt")
    )
    assert [attempts[table] for table in BUILD_ORDER] == [1, 1, 1, 1, 2, 2, 2, 2, 2]
    assert all(mtimes_before.values())
    assert mtimes_before == {
        table: get_data_file_mtimes(warehouse.path(table)) for table in mtimes_before
    }

    other_source_args = (spark, write("other", RECORDS[:1]), *refresh_args[2:])
    full_refresh(*other_source_args, resume=True, stop_after=SILVER)
    assert collect_sorted_tuples(
        build_inventory(warehouse), "attempt", "row_count"
    ) == [(1, 1), (1, 1)]
    with pytest.raises(ReconciliationError, match=r"2024-01-02 \(gold 1, silver 0\)"):
        reconcile_layers(warehouse)


def test_cli_end_to_end(warehouse, write, tmp_path, sample_dir, reports):
    def run_cli(*command):
        main(
            [
                *command,
                "--namespace",
                warehouse.namespace,
                "--location",
                warehouse.location,
            ]
        )
        return sum(
            trip_count
            for (trip_count,) in collect_sorted_tuples(
                warehouse.read(DAILY), "total_trips"
            )
        )

    archive_path = write(
        "archive", [make_legacy_trip(), make_legacy_trip("n/a")], schemas.ARCHIVE
    )
    write(
        "arrivals/1",
        [make_feed_record(1, timestamp_at(days=9), make_trip(timestamp_at(days=8)))],
        schemas.FEED,
    )

    with pytest.raises(SystemExit, match="has not been built"):
        run_cli("reconcile")
    assert run_cli("refresh", write("raw", RECORDS)) == 2
    assert run_cli("backfill", archive_path, f"{sample_dir}/trip_codes.parquet") == 2
    assert run_cli("rebuild") == run_cli("reconcile") == 3
    assert (
        run_cli(
            "merge", write("late", [make_trip(timestamp_at(days=7))]), "--label", "late"
        )
        == 4
    )
    assert run_cli("stream", "daily-gold", str(tmp_path / "arrivals")) == 5
    assert run_cli("rebuild") == run_cli("reconcile") == 5
    assert (
        run_cli("withdraw", "late")
        == run_cli("compact", "silver")
        == run_cli("report")
        == 4
    )
    assert "Layers agree: bronze_rows=6, silver_rows=3" in reports.text
    assert "Layers agree: bronze_rows=8, silver_rows=5" in reports.text
    assert "Most trips start in the hour from 12:00: 3." in reports.text

    warehouse.replace(BRONZE, warehouse.read(BRONZE).limit(0))
    with pytest.raises(SystemExit, match="bronze lacks trips of silver"):
        run_cli("reconcile")


def test_cli_lists_and_runs_queries(spark, write, tmp_path, capsys):
    write("trips.parquet", RECORDS)
    main(["list"])
    main(
        [
            "query",
            "audit_duplicate_keys",
            str(tmp_path),
            "--output",
            str(tmp_path / "out"),
        ]
    )

    assert "audit_duplicate_keys" in capsys.readouterr().out
    assert collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "out")), "count"
    ) == [(2,)]
