"""DataFrame shape, schema and column statistics. Each function scans a column at most once."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    avg,
    col,
    count,
    explode,
    expr,
    lit,
    map_from_arrays,
    posexplode,
    stddev,
    struct,
)
from pyspark.sql.types import DataType, DoubleType, NumericType, StringType

from cabtally.functions.names import quoted
from cabtally.functions.numbers import fingerprint, finite_or_null

# 2**14 registers per HyperLogLog sketch: at most 8 KiB, for a standard error of 0.8%.
SKETCH_PRECISION = 14

# KLL sketch size at which the rank error rarely exceeds 0.02% of the row count.
QUANTILE_SKETCH_SIZE = 16384


def describe_schema(df: DataFrame) -> DataFrame:
    """List each column's 1-based ``ordinal``, ``column_name``, ``data_type`` and ``is_nullable``."""
    rows = [
        struct(
            *map(
                lit,
                (ordinal, field.name, field.dataType.simpleString(), field.nullable),
            )
        )
        for ordinal, field in enumerate(df.schema, 1)
    ]
    schema_df = df.sparkSession.tvf.inline(array(rows))
    return schema_df.toDF("ordinal", "column_name", "data_type", "is_nullable")


def get_table_shape(df: DataFrame) -> DataFrame:
    """Return one row with ``row_count`` and ``column_count``."""
    return df.selectExpr(*_shape_expressions(df))


def count_nulls(df: DataFrame, with_shape: bool = False) -> DataFrame:
    """Return one row with each column's null count, under that column's name."""
    counts = [f"count(*) - count({name}) AS {name}" for name in map(quoted, df.columns)]
    return df.selectExpr(*(_shape_expressions(df) if with_shape else []), *counts)


def count_non_nulls(df: DataFrame) -> DataFrame:
    """Return the table's ``row_count`` and the ``non_null_count`` for each ``column_name``."""
    return _aggregate_per_column(
        df, df.columns, "count(*) AS row_count, count({0}) AS non_null_count"
    )


def find_columns_with_nulls(df: DataFrame) -> DataFrame:
    """Return ``column_name`` and ``null_count`` for the columns that contain nulls."""
    null_counts = count_non_nulls(df).selectExpr(
        "column_name", "row_count - non_null_count AS null_count"
    )
    return null_counts.filter("null_count > 0")


def describe_columns(df: DataFrame) -> DataFrame:
    """Return Spark's wide string summary; see :func:`compute_column_statistics` for typed output."""
    return df.describe()


def compute_column_statistics(df: DataFrame) -> DataFrame:
    """Return count, mean, sample stddev, min and max, with one row per numeric or string column."""
    numeric_cols = _columns_of_type(df, NumericType)
    values = array([expr(f"double({quoted(name)})") for name in numeric_cols]).cast(
        "array<double>"
    )
    # Aggregating unpivoted values is faster than a wide aggregate, whose generated code is too large
    # for the JVM to compile. A row of nulls makes every column appear even if the table is empty.
    null_row = array_repeat(lit(None).cast("double"), len(numeric_cols))
    numeric_stats = (
        df.select(posexplode(values))
        .union(df.sparkSession.tvf.posexplode(null_row))
        .groupBy("pos")
        .agg(
            lit(numeric_cols).cast("array<string>")[col("pos")].alias("column_name"),
            count("col").alias("value_count"),
            avg("col").alias("mean_value"),
            stddev("col").alias("stddev_value"),
            F.min("col").alias("min_value"),
            F.max("col").alias("max_value"),
            expr("string(NULL) AS min_text"),
            expr("string(NULL) AS max_text"),
        )
        .drop("pos")
    )
    if not (string_cols := _columns_of_type(df, StringType)):
        return numeric_stats
    string_stats = _aggregate_per_column(
        df,
        string_cols,
        "count({0}) AS value_count, min({0}) AS min_text, max({0}) AS max_text",
    )
    return numeric_stats.unionByName(string_stats, allowMissingColumns=True)


def build_profile_aggregate(df: DataFrame) -> Column:
    """Build an aggregate of null counts and statistics that can share a scan with other aggregates.

    It yields an array with one struct per column, with the minimum and maximum cast to strings.
    """
    numeric_cols = _columns_of_type(df, NumericType)
    string_cols = _columns_of_type(df, StringType)

    def profile_column(name: str) -> Column:
        column = quoted(name)
        numeric_sql = column if name in numeric_cols else "double(NULL)"
        orderable_sql = column if name in numeric_cols + string_cols else "double(NULL)"
        agg_exprs = (
            f"count(*) - count({column}) AS nulls",
            f"double(avg({numeric_sql})) AS mean",
            f"stddev({numeric_sql}) AS stddev",
            f"string(min({orderable_sql})) AS min",
            f"string(max({orderable_sql})) AS max",
        )
        return struct(lit(name).alias("column_name"), *map(expr, agg_exprs))

    return array(*map(profile_column, df.columns))


def compute_five_number_summary(df: DataFrame) -> DataFrame:
    """Compute the minimum, quartiles and maximum of the finite values in each double column.

    The quartiles come from a KLL sketch. They are actual data values, but may vary between runs.
    """
    double_cols = _columns_of_type(df, DoubleType)
    summaries = _aggregate_per_column(
        df.select(*(finite_or_null(quoted(name)).alias(name) for name in double_cols)),
        double_cols,
        "count({0}) AS value_count, min({0}) AS min_value, max({0}) AS max_value, "
        f"kll_sketch_agg_double({{0}}, {QUANTILE_SKETCH_SIZE}) AS sketch",
    )
    quartiles = (
        f"IF(value_count > 0, kll_sketch_get_quantile_double(sketch, {quantile}D), NULL) AS {name}"
        for name, quantile in (
            ("q1_value", 0.25),
            ("median_value", 0.5),
            ("q3_value", 0.75),
        )
    )
    return summaries.selectExpr(
        "column_name", "value_count", "min_value", *quartiles, "max_value"
    )


def estimate_distinct_counts(
    df: DataFrame, combinations: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Estimate distinct counts per column (excluding nulls) and combination (including nulls)."""
    hashes = df.select(
        *(
            expr(f"IF({x} IS NULL, NULL, xxhash64({x})) AS {x}")
            for x in map(quoted, df.columns)
        ),
        *(fingerprint(*columns).alias(name) for name, columns in combinations.items()),
    )
    return _aggregate_per_column(
        hashes,
        hashes.columns,
        "count({0}) AS value_count, "
        f"hll_sketch_estimate(hll_sketch_agg({{0}}, {SKETCH_PRECISION})) AS approx_distinct",
    )


def _shape_expressions(df: DataFrame) -> list[str]:
    return ["count(*) AS row_count", f"{len(df.columns)} AS column_count"]


def _columns_of_type(df: DataFrame, data_type: type[DataType]) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, data_type)]


def _aggregate_per_column(
    df: DataFrame, columns: Sequence[str], agg_template: str
) -> DataFrame:
    """Aggregate all ``columns`` in one pass, returning one row per column.

    ``agg_template`` is SQL with ``{0}`` as the placeholder for the column name.
    """
    structs = [expr(f"struct({agg_template.format(quoted(name))})") for name in columns]
    stats_by_name = map_from_arrays(lit(list(columns)), array(structs))
    entries = df.agg(stats_by_name.alias("columns")).select(explode("columns"))
    return entries.selectExpr("key AS column_name", "value.*")
