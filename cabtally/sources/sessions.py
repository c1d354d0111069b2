"""Isolated Spark sessions for work that must not modify the caller's session."""

from pyspark.sql import SparkSession


def clone_session(spark: SparkSession) -> SparkSession:
    """Create a session on the same cluster and catalog, with a copy of the current config."""
    new_session = spark.newSession()
    inherited_conf = new_session.conf.getAll
    for key, value in spark.conf.getAll.items():
        if inherited_conf.get(key) != value:
            new_session.conf.set(key, value)
    return new_session
