"""Helpers for adding result columns to a DataFrame while handling name collisions and data skew."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from cabtally.sources.scratch import materialize

# Maximum lookup table size for a broadcast join.
BROADCAST_BYTES = 32 << 20

# Estimated size of a hash table row with a few numeric columns.
ROW_BYTES = 96


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while (name := f"_{name}") in existing_names:
        continue
    return name


def with_struct_fields(df: DataFrame, struct: Column, *names: str) -> DataFrame:
    """Evaluate ``struct`` once and add the named fields as columns, overwriting existing ones."""
    struct_col = names[0]
    return df.withColumn(struct_col, struct).withColumns(
        {name: col(struct_col)[name] for name in names}
    )


def join_lookup(
    rows: DataFrame,
    key: Column,
    table: DataFrame,
    salt_by: Column,
    extra_bytes: Column | int = 0,
) -> DataFrame:
    """Left join ``table``, matching ``key`` to its unique ``key`` column, to add its other columns.

    The join is null-safe, unmatched rows get nulls, and columns with the same name are overwritten.
    The table is broadcast if its estimated size is small; ``extra_bytes`` is the per-row size of
    its strings and arrays. Otherwise rows are salted on ``salt_by`` to spread hot keys across
    tasks, and each lookup row is replicated only to the salts that occur for its key.
    """
    table = materialize(table, "lookup")
    table_bytes = table.agg(F.sum(lit(ROW_BYTES) + extra_bytes)).first()[0] or 0
    lookup_key = unique_column_name(rows, "key")
    lookup_salt = unique_column_name(rows, "salt")
    aliases = {
        name: unique_column_name(rows, f"new_{name}")
        for name in table.columns
        if name != "key"
    }
    table = table.withColumnsRenamed({"key": lookup_key} | aliases)

    join_condition = key.eqNullSafe(col(lookup_key))
    if table_bytes <= BROADCAST_BYTES:
        joined_df = rows.join(broadcast(table), join_condition, "left")
    else:
        salt = pmod(xxhash64(salt_by), lit(get_shuffle_partitions(rows.sparkSession)))
        key_salts_df = rows.select(
            key.alias("wanted"), salt.alias(lookup_salt)
        ).distinct()
        replicated_df = table.join(
            key_salts_df, col("wanted").eqNullSafe(col(lookup_key))
        ).drop("wanted")
        joined_df = rows.join(
            replicated_df, join_condition & (salt == col(lookup_salt)), "left"
        )
    renamed_df = joined_df.withColumns(
        {name: col(alias) for name, alias in aliases.items()}
    )
    return renamed_df.drop(lookup_key, lookup_salt, *aliases.values())
