"""Helpers for building small test corpora. All text is synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = "an be ch de en fi go hu in ja ke lo mü ne ño pa que ré st th un ve".split()

# Column names that collide with the operators' internal columns.
CLASHING_COLUMNS = "key _key salt _salt size draw rows row plan _plan found data stays _stays a.b".split()


def generate_prose(num_words: int, seed: int) -> str:
    """Generate sentences of synthetic words. Different seeds share no long passage."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return " ".join(word + rng.choice([""] * 8 + [",", "."]) for word in words)


def make_documents(spark: SparkSession, texts) -> DataFrame:
    """Create a documents DataFrame from texts (numbered from 0) or ``(doc_id, text)`` pairs."""
    rows = [
        x if isinstance(x, tuple) else (doc_id, x) for doc_id, x in enumerate(texts)
    ]
    return table(spark, rows, "doc_id long, text string")


def table(spark: SparkSession, rows, schema: str) -> DataFrame:
    """Create a DataFrame of up to two partitions, using Arrow to avoid starting a Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(arrow_table, schema).coalesce(2)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add each of ``CLASHING_COLUMNS`` with its own name as a literal value."""
    return df.withColumns({name: lit(name) for name in CLASHING_COLUMNS})


def assert_clashing_columns_kept(rows) -> None:
    assert rows
    assert all(row[name] == name for row in rows for name in CLASHING_COLUMNS)
