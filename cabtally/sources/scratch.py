"""Scratch storage for intermediate results that must survive executor loss."""

import tempfile
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from cabtally.sources.files import resolve_hadoop_path

# Maps each DataFrame returned by materialize() to its scratch directory.
_MATERIALIZED_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def scratch_folder(spark: SparkSession, label: str) -> str:
    """A new folder beneath ``spark.checkpoint.dir`` that lasts until the application ends."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.gettempdir()
    path = f"{root.rstrip('/')}/cabtally-{label}-{uuid.uuid4().hex}"
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def materialize(df: DataFrame, label: str = "rows") -> DataFrame:
    """Write ``df`` to scratch Parquet and read it back, so it is computed only once.

    This truncates the lineage like ``checkpoint()``, but also allows downstream column pruning and
    gives the planner an accurate size for choosing broadcast joins.
    """
    spark = df.sparkSession
    scratch_dir = scratch_folder(spark, label)
    df.write.parquet(f"{scratch_dir}/data")
    materialized_df = spark.read.schema(df.schema).parquet(f"{scratch_dir}/data")
    _MATERIALIZED_PATHS[materialized_df] = scratch_dir
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the files backing :func:`materialize` results that are no longer needed.

    Other DataFrames are ignored, including those derived from a materialized result.
    """
    for df in dfs:
        if df in _MATERIALIZED_PATHS:
            fs, hadoop_path = resolve_hadoop_path(
                df.sparkSession, _MATERIALIZED_PATHS.pop(df)
            )
            fs.delete(hadoop_path, True)
