"""Helpers for comparing Spark results with DuckDB or other Spark results, ignoring row order."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

TABLES = ("trips", "trip_feed", "trip_archive", "zones", "trip_codes")


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement against the tables in ``data_dir`` and return the result."""
    with duckdb.connect() as connection:
        for table in TABLES:
            # Copy the data into DuckDB: Parquet statistics omit NaN, which breaks filter pushdown.
            connection.register("source", pq.read_table(f"{data_dir}/{table}.parquet"))
            connection.execute(f"CREATE TABLE {table} AS SELECT * FROM source")
            connection.unregister("source")
        return pa.table(connection.sql(statement))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, including duplicates.

    Floats are compared with a tolerance to allow for differences in summation order.
    """
    actual, expected = _sort_table(actual), _sort_table(expected)
    assert [(x.name, x.type) for x in actual.schema] == [
        (x.name, x.type) for x in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-9, err_msg=name
            )
        elif not actual_col.equals(expected_col):
            pairs = zip(actual_col.to_pylist(), expected_col.to_pylist())
            raise AssertionError(f"{name}: {next((a, b) for a, b in pairs if a != b)}")


def _sort_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data if isinstance(data, pa.Table) else data.toArrow()
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples sorted with nulls first, optionally selecting only ``columns``."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(map(tuple, rows), key=lambda row: [(x is not None, x) for x in row])


def get_executed_plan(df: DataFrame) -> str:
    """Return the physical plan. Once ``df`` has been collected, this is the final adaptive plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_data_file_mtimes(path: str) -> dict[str, int]:
    """Return the modification time of each Parquet file under ``path``, keyed by relative path."""
    path = path.removeprefix("file:")
    files = Path(path).rglob("*.parquet")
    return {str(file.relative_to(path)): file.stat().st_mtime_ns for file in files}
