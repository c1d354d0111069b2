"""Shared fixtures. ``TEST_DATA_DIR`` must point to the directory containing the sample datasets."""

import logging
import os
import uuid
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from cabtally import Warehouse, schemas
from tests.comparison import TABLES
from tests.records import (
    to_arrow_table,
    generate_edge_case_feed,
    generate_edge_case_trips,
    generate_partial_outage_trips,
)

# These settings only reduce the overhead of running thousands of tiny jobs.
SHORT_JOB_CONFIG = {
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m -XX:+UseParallelGC"
    ),
    "spark.broadcast.blockSize": "64k",
    "spark.buffer.pageSize": "1m",
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
    "spark.sql.ui.explainMode": "simple",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local SparkSession in a time zone with DST, which must not affect any result."""
    config = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.sql.session.timeZone": "America/Chicago",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
    }
    builder = SparkSession.builder.master("local[*]").config(
        map=config | SHORT_JOB_CONFIG
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, f"test_{uuid.uuid4().hex}", str(tmp_path / "warehouse"))


@pytest.fixture
def reports(caplog):
    """Capture job logs at INFO level and above."""
    caplog.set_level(logging.INFO, logger="cabtally")
    return caplog


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to a sample of about 31,000 trips, enough to test sketch and model accuracy."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Write the smallest sample dataset plus synthetic records with ties and edge-case values."""
    output_dir = tmp_path_factory.mktemp("awkward")
    edge_case_tables = {
        "trips": to_arrow_table(
            generate_edge_case_trips(1200, seed=1) + generate_partial_outage_trips()
        ),
        "trip_feed": to_arrow_table(generate_edge_case_feed(600, seed=2), schemas.FEED),
    }
    for name in TABLES:
        table = pq.read_table(
            Path(os.environ["TEST_DATA_DIR"]) / "sf0.001" / f"{name}.parquet"
        )
        if name in edge_case_tables:
            table = pa.concat_tables([table, edge_case_tables[name].cast(table.schema)])
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)
