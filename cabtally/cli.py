"""Command-line interface. Cluster settings come from ``spark-submit`` or ``spark-defaults.conf``."""

import argparse
import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import SparkSession

from cabtally import columns as c
from cabtally import schemas
from cabtally.plans.backfill import backfill_archive
from cabtally.plans.bronze import (
    BRONZE,
    DELIVERY,
    FIRST_DELIVERY,
    add_delivery,
    read_bronze_records,
)
from cabtally.plans.compaction import compact
from cabtally.plans.gold import build_gold, build_gold_report, refresh_gold
from cabtally.plans.merges import build_mergeable_silver, merge_into_silver
from cabtally.plans.reconciliation import ReconciliationError, reconcile_layers
from cabtally.plans.refresh import full_refresh, build_inventory
from cabtally.plans.rollback import roll_back_delivery
from cabtally.plans.silver import SILVER, build_silver
from cabtally.queries.catalog import discover_queries
from cabtally.reporting import log, log_metrics
from cabtally.sources.tables import scan_parquet
from cabtally.sources.warehouse import MissingTableError, Warehouse
from cabtally.streaming import demand, flows, layers, monitors

# Streaming jobs by name. All read with the feed schema, a superset of the raw trip file schema.
_STREAMING_JOBS = {
    "bronze": layers.land_feed,
    "silver": layers.maintain_silver,
    "daily-gold": layers.maintain_daily_gold,
    "popular-routes": demand.rank_weekly_routes,
    "borough-demand": demand.follow_borough_demand,
    "busy-spells": demand.detect_busy_spells,
    "hourly-receipts": monitors.publish_hourly_receipts,
    "quality": monitors.monitor_quality,
    "reversals": monitors.match_reversals,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested command, logging to standard error."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.run(args)
    except (MissingTableError, ReconciliationError) as exc:
        raise SystemExit(f"cabtally: {exc}") from exc


def _get_spark_session() -> SparkSession:
    return SparkSession.builder.appName("cabtally").getOrCreate()


def _get_warehouse(args: argparse.Namespace) -> Warehouse:
    return Warehouse(_get_spark_session(), args.namespace, args.location, args.format)


def _refresh(args: argparse.Namespace) -> None:
    """Rebuild bronze, silver and gold from raw Parquet files."""
    job_args = (_get_spark_session(), args.source, args.namespace, args.location)
    build_inventory(
        full_refresh(*job_args, table_format=args.format, resume=args.resume)
    ).show()


def _rebuild(args: argparse.Namespace) -> None:
    """Rebuild silver and gold from the stored bronze table, as after a backfill."""
    warehouse = _get_warehouse(args)
    build_silver(warehouse)
    build_gold(warehouse)


def _backfill(args: argparse.Namespace) -> None:
    """Add records in the older layout to bronze."""
    warehouse = _get_warehouse(args)
    archive, codes = (
        scan_parquet(warehouse.spark, path) for path in (args.archive, args.codes)
    )
    log_metrics(
        "Backfill",
        {"added": backfill_archive(warehouse, archive, codes, args.label).count()},
    )


def _merge(args: argparse.Namespace) -> None:
    """Add late records to bronze, merge them into silver, and bring gold up to date."""
    warehouse = _get_warehouse(args)
    records = scan_parquet(warehouse.spark, args.records)
    _ensure_silver_partitioned(warehouse)
    if warehouse.partition_column(BRONZE) == DELIVERY and args.label not in (
        None,
        FIRST_DELIVERY,
    ):
        roll_back_delivery(warehouse, args.label)
    if warehouse.exists(BRONZE):
        log_metrics(
            "Added to bronze", {"label": add_delivery(warehouse, records, args.label)}
        )
    affected_days = merge_into_silver(warehouse, records)
    log_metrics("Merged", {"days": len(affected_days)})
    refresh_gold(warehouse, warehouse.read(SILVER), affected_days)


def _withdraw(args: argparse.Namespace) -> None:
    """Take a labelled delivery back out of bronze, silver and gold."""
    warehouse = _get_warehouse(args)
    _ensure_silver_partitioned(warehouse)
    log_metrics("Withdrawn", {"rows": roll_back_delivery(warehouse, args.label)})


def _compact(args: argparse.Namespace) -> None:
    """Merge the small files of a table that is stored by day."""
    log_metrics("Compacted", {"days": compact(_get_warehouse(args), args.table)})


def _report(args: argparse.Namespace) -> None:
    """Show the chart data and the insights, from the stored gold tables alone."""
    build_gold_report(_get_warehouse(args)).show(1000, truncate=False)


def _ensure_silver_partitioned(warehouse: Warehouse) -> None:
    """Rebuild silver with date partitions if needed, as on the first merge after a refresh."""
    if warehouse.exists(BRONZE) and warehouse.partition_column(SILVER) != c.DATE:
        build_mergeable_silver(warehouse, read_bronze_records(warehouse))


def _reconcile(args: argparse.Namespace) -> None:
    """Check that bronze, silver and daily gold account for each other."""
    metrics = reconcile_layers(_get_warehouse(args)).drop(c.DATE)
    log_metrics(
        "Layers agree", metrics.groupBy().sum().toDF(*metrics.columns).first().asDict()
    )


def _stream(args: argparse.Namespace) -> None:
    """Run a streaming job on the Parquet files that arrive in a folder."""
    job = _STREAMING_JOBS[args.job]
    if job is demand.follow_borough_demand:
        if not args.zones:
            raise SystemExit(f"{args.job} needs --zones")
        job = partial(job, zones=scan_parquet(_get_spark_session(), args.zones))
    warehouse = _get_warehouse(args)
    if job in (layers.maintain_silver, layers.maintain_daily_gold):
        _ensure_silver_partitioned(warehouse)
    job_flows = job(
        flows.read_parquet_stream(warehouse.spark, args.folder, schemas.FEED), warehouse
    )
    if not args.every:
        flows.run_until_caught_up(job_flows, warehouse)
        return
    for flow in job_flows:
        flows.start(flow, warehouse, args.every)
    warehouse.spark.streams.awaitAnyTermination()


def _query(args: argparse.Namespace) -> None:
    """Run a named query on a folder of input tables."""
    result = discover_queries()[args.name](_get_spark_session(), args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


def _list_queries(_: argparse.Namespace) -> None:
    """List the named queries."""
    for name, query in discover_queries().items():
        print(f"{name:36}{query.__doc__.splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cabtally")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler, uses_warehouse: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        if uses_warehouse:
            subparser.add_argument(
                "--namespace", required=True, help="the tables' namespace"
            )
            subparser.add_argument(
                "--location", help="their folder; by default the namespace's own"
            )
            subparser.add_argument(
                "--format", default="parquet", help="format of new tables"
            )
        return subparser

    refresh = add_command("refresh", _refresh)
    refresh.add_argument("source", help="Parquet file or folder of raw trips")
    refresh.add_argument(
        "--resume", action="store_true", help="keep the finished tables"
    )

    add_command("rebuild", _rebuild)

    backfill = add_command("backfill", _backfill)
    backfill.add_argument("archive", help="Parquet file or folder in the older layout")
    backfill.add_argument("codes", help="Parquet file or folder of the code lists")
    backfill.add_argument(
        "--label", default="archive", help="names this delivery within bronze"
    )

    merge = add_command("merge", _merge)
    merge.add_argument("records", help="Parquet file or folder of late records")
    merge.add_argument(
        "--label", help="names the delivery, and replaces one of that name"
    )

    add_command("withdraw", _withdraw).add_argument(
        "label", help="the delivery's name within bronze"
    )
    add_command("compact", _compact).add_argument(
        "table", help="such as silver or feed_bronze"
    )
    add_command("reconcile", _reconcile)
    add_command("report", _report)

    stream = add_command("stream", _stream)
    stream.add_argument("job", choices=_STREAMING_JOBS)
    stream.add_argument("folder", help="where the files arrive")
    stream.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )
    stream.add_argument("--zones", help="Parquet file or folder of the zone lookup")

    query = add_command("query", _query, uses_warehouse=False)
    query.add_argument("name", choices=discover_queries(), metavar="name")
    query.add_argument(
        "data_dir", help="folder that holds trips.parquet and the other inputs"
    )
    query.add_argument(
        "--output", help="write the result to this new folder instead of showing it"
    )
    query.add_argument("--rows", type=int, default=20, help="how many rows to show")

    add_command("list", _list_queries, uses_warehouse=False)
    return parser
