"""Query discovery for the command-line interface."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cabtally.queries import (
    audits,
    deliveries,
    gold,
    insights,
    layers,
    models,
    profiles,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in (
            layers,
            gold,
            profiles,
            audits,
            deliveries,
            insights,
            models,
            streams,
        )
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
