"""Read and write tables by path or catalog name."""

import json
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read the Parquet data at ``path``, inferring the schema from the files."""
    return spark.read.parquet(path)


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a catalog table by name."""
    return spark.read.table(name)


def replace_table(
    df: DataFrame,
    name: str,
    table_format: str | None = "parquet",
    path: str | None = None,
    partition_by: str | None = None,
) -> None:
    """Replace a table's data and schema, creating the table if it does not exist.

    ``table_format`` may be any data source installed on the cluster, such as ``delta``. With a
    ``path``, the write also succeeds when the table's files exist but its catalog entry is missing.
    """
    writer = df.write.options(overwriteSchema="true", partitionOverwriteMode="static")
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(name, table_format, "overwrite", partition_by)


def overwrite_table(df: DataFrame, name: str, path: str | None = None) -> None:
    """Replace a table using the session's default format."""
    replace_table(df, name, table_format=None, path=path)


def get_table_format(spark: SparkSession, name: str) -> str:
    """Return the table's format as recorded in the catalog, in lowercase."""
    details = spark.sql(
        "DESCRIBE EXTENDED IDENTIFIER(:name) AS JSON", args={"name": name}
    )
    return json.loads(details.first()[0])["provider"].lower()


def drop_tables(spark: SparkSession, names: Iterable[str]) -> None:
    """Drop each table from the catalog if it exists."""
    for name in names:
        spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:name)", args={"name": name})
