"""A catalog namespace of tables that jobs can safely rebuild, append to and update."""

from __future__ import annotations

import atexit
import re
import secrets
import uuid
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date
from itertools import accumulate
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    element_at,
    lit,
    monotonically_increasing_id,
)
from pyspark.sql.types import StructField, StructType

from cabtally.functions.names import quoted
from cabtally.sources.files import (
    qualify_path,
    get_data_file_sizes,
    move,
    read_json,
    write_json,
)
from cabtally.sources.scratch import scratch_folder
from cabtally.sources.tables import (
    drop_tables,
    overwrite_table,
    replace_table,
    scan_table,
)

# Formats whose partitions are plain directories that can be modified independently.
_PLAIN_FORMATS = ("parquet", "orc")


class MissingTableError(LookupError):
    """Raised when a required table has not been fully written by an upstream job."""


class Warehouse:
    """Manages the tables of one namespace, each in its own directory under ``location``.

    Each table has a JSON metadata file, written only after its data is complete. This prevents
    reads of partially written tables and lets a new session rediscover the tables even without a
    persistent catalog. Each table supports only one writer at a time.

    Each table alternates between two directories. A replacement is written to the inactive one, so
    the existing data stays readable until the write completes and can even be its input. New tables
    are written in ``table_format``; None means the session's default format.
    """

    def __init__(
        self,
        spark: SparkSession,
        namespace: str,
        location: str | None = None,
        table_format: str | None = "parquet",
    ):
        self.spark = spark
        self.namespace = namespace
        self.table_format = table_format
        create_sql = "CREATE NAMESPACE IF NOT EXISTS IDENTIFIER(:name)"
        if location:
            location = qualify_path(spark, location)
            spark.sql(
                f"{create_sql} LOCATION :folder",
                args={"name": namespace, "folder": location},
            )
        else:
            spark.sql(create_sql, args={"name": namespace})
            location = spark.catalog.getDatabase(namespace).locationUri
        self.location = location.rstrip("/")

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse on shared storage that is deleted on application exit."""
        namespace = f"cabtally_{uuid.uuid4().hex}"

        def drop_namespace() -> None:
            if SparkSession.getActiveSession():
                spark.sql(f"DROP NAMESPACE IF EXISTS {namespace} CASCADE")

        if spark.conf.get("spark.sql.catalogImplementation") != "in-memory":
            atexit.register(drop_namespace)
        return cls(spark, namespace, scratch_folder(spark, "warehouse"))

    def in_session(self, spark: SparkSession) -> Warehouse:
        """Return a warehouse for the same tables, bound to another session."""
        return Warehouse(spark, self.namespace, self.location, self.table_format)

    def catalog_name(self, table: str) -> str:
        """Return the namespace-qualified table name for use in SQL."""
        return f"{self.namespace}.{table}"

    def path(self, table: str) -> str:
        """Return the table's active data directory."""
        return self._folder(table, self._layout(table).get("second", False))

    def note(self, name: str) -> dict[str, Any]:
        """Read the named JSON metadata file. Return ``{}`` if it does not exist."""
        return read_json(self.spark, f"{self.location}/_notes/{name}.json")

    def set_note(self, name: str, content: dict[str, Any]) -> None:
        """Overwrite the named JSON metadata file."""
        if content or self.note(name):
            write_json(self.spark, f"{self.location}/_notes/{name}.json", content)

    def exists(self, table: str) -> bool:
        """Return whether the table has been fully written and not dropped since."""
        return bool(self._layout(table))

    def partition_column(self, table: str) -> str | None:
        """Return the table's partition column, if any."""
        return self._layout(table).get("partition_by")

    def read(self, table: str) -> DataFrame:
        """Read the table through the catalog, preserving the column order it was written with."""
        metadata = self._layout(table)
        if not metadata:
            raise MissingTableError(f"{self.catalog_name(table)} has not been built")
        if not self.spark.catalog.tableExists(self.catalog_name(table)):
            self._register(table, metadata)
        elif metadata.get("catalog_may_lag"):
            self.spark.catalog.recoverPartitions(self.catalog_name(table))
        df = scan_table(self.spark, self.catalog_name(table))
        if not metadata["partition_by"]:
            return df
        return df.selectExpr(
            *(quoted(field["name"]) for field in metadata["schema"]["fields"])
        )

    def replace(
        self,
        table: str,
        df: DataFrame,
        partition_by: str | None = None,
        gather: bool = True,
    ) -> None:
        """Replace the table's data and schema, creating the table if it does not exist.

        ``gather`` rebalances by the partition column so tasks do not each write a small file to
        every partition. With only a few partitions, disable it to avoid the shuffle.
        """
        self._create(
            table,
            _rebalance_partitions(df, partition_by) if gather else df,
            partition_by,
        )

    def append(self, table: str, df: DataFrame, partition_by: str) -> None:
        """Append rows to a partitioned table, creating it if it does not exist."""
        self._write_partitions(table, df, partition_by, "append")

    def overwrite_partitions(
        self, table: str, df: DataFrame, partition_by: str
    ) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        self._write_partitions(table, df, partition_by, "overwrite")

    def overwrite_partition(
        self, table: str, df: DataFrame, column: str, value: date | str
    ) -> None:
        """Overwrite the partition where ``column`` equals ``value``, even if ``df`` is empty."""
        if not re.fullmatch(r"[\w.-]+", str(value), re.ASCII):
            raise ValueError(f"not a plain partition value: {value!r}")
        if not self.exists(table):
            self._create(table, df.withColumn(column, lit(value)), column)
            return
        rows = df.to(self.read(table).drop(column).schema)
        with self._changing_partitions(table, column) as table_format:
            rows.write.save(
                f"{self.path(table)}/{column}={value}", table_format, "overwrite"
            )

    def add_columns(self, table: str, fields: Collection[StructField]) -> None:
        """Add any missing ``fields`` to the table's schema. They are null in existing rows."""
        metadata = self._layout(table)
        name = self.catalog_name(table)
        schema = self.read(table).schema
        # Check the catalog and metadata file separately, in case a run failed between the updates.
        if missing_fields := _find_missing_fields(
            scan_table(self.spark, name).schema, fields
        ):
            alter_sql = (
                f"ALTER TABLE IDENTIFIER(:name) ADD COLUMNS ({missing_fields.toDDL()})"
            )
            self.spark.sql(alter_sql, args={"name": name})
        merged_schema = StructType(
            [*schema, *_find_missing_fields(schema, fields)]
        ).jsonValue()
        if merged_schema != metadata["schema"]:
            self.set_note(f"tables/{table}", metadata | {"schema": merged_schema})

    def revise(
        self,
        table: str,
        retained_df: DataFrame,
        added_df: DataFrame,
        delete_only_partitions: Sequence[date] = (),
        files: Mapping[date | None, int] | None = None,
    ) -> None:
        """Rewrite the affected partitions with the rows of ``retained_df`` and ``added_df``.

        The affected partitions are those in ``added_df`` plus ``delete_only_partitions``.
        ``retained_df`` is written once, without a shuffle. Both inputs are fully staged before
        anything is overwritten, so :meth:`finish_revision` can resume an interrupted rewrite.
        ``files`` optionally sets the number of output files for each partition's added rows.
        """
        staging_dir = self._stage(table)
        metadata = self._layout(table)
        column = metadata["partition_by"]
        schema = StructType.fromJson(metadata["schema"])
        writer = retained_df.to(schema).write.option("partitionOverwriteMode", "static")
        writer.save(f"{staging_dir}/kept", metadata["format"], "overwrite", column)
        added_df.to(schema).write.parquet(f"{staging_dir}/added", "overwrite")
        file_counts = {str(value): count for value, count in (files or {}).items()}
        partitions_to_clear = list(map(str, delete_only_partitions))
        self.set_note(
            f"pending/{table}", {"emptied": partitions_to_clear, "files": file_counts}
        )
        self.finish_revision(table)

    def finish_revision(self, table: str) -> None:
        """Commit a staged partition rewrite, if any. Writers call this before reading the table."""
        pending = self.note(f"pending/{table}")
        if not pending:
            return
        staging_dir = self._stage(table)
        metadata = self._layout(table)
        column = metadata["partition_by"]
        table_dir = self.path(table)
        if not pending.get("overwritten"):
            schema = StructType.fromJson(metadata["schema"])
            added_df = self.spark.read.schema(schema).parquet(f"{staging_dir}/added")
            for value in pending["emptied"]:
                self.overwrite_partition(table, added_df.limit(0), column, value)
            if pending["files"]:
                self._write_partitions(
                    table, added_df, column, "overwrite", pending["files"]
                )
            else:
                self.overwrite_partitions(table, added_df, column)
            self.set_note(f"pending/{table}", {"overwritten": True})
        with self._changing_partitions(table, column):
            for file in get_data_file_sizes(self.spark, f"{staging_dir}/kept"):
                move(self.spark, f"{staging_dir}/kept/{file}", f"{table_dir}/{file}")
        self.set_note(f"pending/{table}", {})

    def drop(self, *tables: str) -> None:
        """Drop the tables if they exist. Their data files remain until the tables are rebuilt."""
        for table in tables:
            self.set_note(f"pending/{table}", {})
            self.set_note(f"tables/{table}", {})
        drop_tables(self.spark, map(self.catalog_name, tables))

    def _layout(self, table: str) -> dict[str, Any]:
        return self.note(f"tables/{table}")

    def _folder(self, table: str, use_secondary: bool) -> str:
        if not table.isidentifier() or table.startswith("_"):
            raise ValueError(f"not a plain table name: {table!r}")
        return f"{self.location}/{table}{'.2' if use_secondary else ''}"

    def _stage(self, table: str) -> str:
        return f"{self.location}/_staged/{table}"

    def _create(self, table: str, df: DataFrame, partition_by: str | None) -> None:
        if partition_by and self.table_format not in _PLAIN_FORMATS:
            raise ValueError(
                f"partitioned tables must be in one of the formats {_PLAIN_FORMATS}"
            )
        old_metadata = self._layout(table)
        metadata = {
            "schema": df.schema.toNullable().jsonValue(),
            "format": self.table_format
            or df.sparkSession.conf.get("spark.sql.sources.default"),
            "partition_by": partition_by,
            "second": bool(old_metadata) and not old_metadata.get("second"),
        }
        name = self.catalog_name(table)
        table_dir = self._folder(table, metadata["second"])
        target_name = f"{name}__next" if old_metadata else name
        if self.table_format:
            replace_table(df, target_name, self.table_format, table_dir, partition_by)
        else:
            overwrite_table(df, target_name, table_dir)

        # Discard any staged rewrite, since it applies to the old data. While the catalog entry is
        # missing, the metadata file is the source of truth.
        self.set_note(f"pending/{table}", {})
        drop_tables(self.spark, [name] if old_metadata else [])
        self.set_note(f"tables/{table}", metadata)
        if old_metadata:
            rename_sql = (
                "ALTER TABLE IDENTIFIER(:successor) RENAME TO IDENTIFIER(:name)"
            )
            self.spark.sql(rename_sql, args={"successor": target_name, "name": name})

    def _register(self, table: str, metadata: dict[str, Any]) -> None:
        schema_ddl = StructType.fromJson(metadata["schema"]).toDDL()
        column = metadata["partition_by"]
        partition_clause = f"PARTITIONED BY ({quoted(column)})" if column else ""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({schema_ddl}) USING {metadata['format']} "
            f"{partition_clause} LOCATION :folder",
            args={"name": self.catalog_name(table), "folder": self.path(table)},
        )
        if column:
            self.spark.catalog.recoverPartitions(self.catalog_name(table))

    @contextmanager
    def _changing_partitions(self, table: str, column: str) -> Iterator[str]:
        """Yield the table's format, then register any new partitions in the catalog."""
        metadata = self._layout(table)
        if metadata["partition_by"] != column:
            raise ValueError(
                f"{self.catalog_name(table)} is not partitioned by {column}"
            )
        self.set_note(f"tables/{table}", metadata | {"catalog_may_lag": True})
        yield metadata["format"]
        self.spark.catalog.recoverPartitions(self.catalog_name(table))
        self.set_note(f"tables/{table}", metadata | {"catalog_may_lag": False})

    def _write_partitions(
        self,
        table: str,
        df: DataFrame,
        partition_by: str,
        mode: str,
        files: Mapping[str, int] | None = None,
    ) -> None:
        if not self.exists(table):
            self.replace(table, df, partition_by)
            return
        rows = df.to(self.read(table).schema)
        rows = (
            _repartition_by_file_counts(rows, partition_by, files)
            if files
            else _rebalance_partitions(rows, partition_by)
        )
        # A killed job leaves task output in a pending directory named after the attempt ID. Use a
        # random ID so this job does not commit those stale files along with its own.
        attempt_options = {
            "mapreduce.job.application.attempt.id": str(secrets.randbits(31))
        }
        writer = rows.write.options(partitionOverwriteMode="dynamic", **attempt_options)
        with self._changing_partitions(table, partition_by) as table_format:
            writer.save(self.path(table), table_format, mode, partition_by)


def _rebalance_partitions(df: DataFrame, partition_by: str | None) -> DataFrame:
    """Rebalance by the partition column to avoid small files. Spark splits skewed partitions."""
    return df.hint("rebalance", partition_by) if partition_by else df


def _repartition_by_file_counts(
    df: DataFrame, partition_by: str, files: Mapping[str, int]
) -> DataFrame:
    """Assign one task per output file. ``files`` maps partition value strings to file counts."""
    partition_value = coalesce(col(partition_by).cast("string"), lit(str(None)))
    *offsets, num_tasks = accumulate(files.values(), initial=0)
    index = array_position(lit(list(files)), partition_value).cast("int")
    offset, count = (
        element_at(lit(values), index) for values in (offsets, [*files.values()])
    )
    task_id = (offset + monotonically_increasing_id() % count).cast("int")
    return (
        df.withColumn("_task", task_id)
        .repartitionById(num_tasks, "_task")
        .drop("_task")
    )


def _find_missing_fields(
    schema: StructType, fields: Collection[StructField]
) -> StructType:
    existing = {name.lower() for name in schema.names}
    return StructType(
        [field for field in fields if field.name.lower() not in existing]
    ).toNullable()
