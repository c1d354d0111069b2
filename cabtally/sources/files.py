"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import json
from typing import Any

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, so the catalog and writers resolve the same location."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def write_json(spark: SparkSession, path: str, content: dict[str, Any]) -> None:
    """Write a small JSON document, overwriting any existing file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(json.dumps(content).encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read a file written by :func:`write_json`. Return ``{}`` if it is missing or truncated."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return {}
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except json.JSONDecodeError:
        return {}
    finally:
        stream.close()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, destination: str) -> None:
    """Move a file or directory to a path that does not exist yet."""
    fs, source_path = resolve_hadoop_path(spark, source)
    if not fs.rename(source_path, resolve_hadoop_path(spark, destination)[1]):
        raise OSError(f"could not move {source} to {destination}")


def get_data_file_sizes(spark: SparkSession, path: str) -> dict[str, int]:
    """Return the size in bytes of each data file in a partitioned table, keyed by relative path."""
    fs, _ = resolve_hadoop_path(spark, path)
    sizes = {}
    for subdir in list_subfolders(spark, path):
        partition = subdir.rpartition("/")[2]
        for status in (
            fs.listStatus(resolve_hadoop_path(spark, subdir)[1])
            if "=" in partition
            else ()
        ):
            name = status.getPath().getName()
            if not name.startswith(("_", ".")):
                sizes[f"{partition}/{name}"] = status.getLen()
    return sizes


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Return the paths of the immediate subdirectories, sorted by name."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    statuses = fs.listStatus(hadoop_path)
    return sorted(
        status.getPath().toString() for status in statuses if status.isDirectory()
    )
