"""Memoization of large column expressions."""

from collections.abc import Callable
from functools import lru_cache, wraps
from typing import TypeVar

from pyspark import SparkContext

Builder = TypeVar("Builder", bound=Callable)


def reusable(build: Builder) -> Builder:
    """Cache the expressions returned by ``build``. Its arguments must be hashable.

    Each column operator makes several JVM calls, which for the cleaning rules adds up to a third
    of a second per query or micro-batch. Columns are immutable and hold no data, so they can be
    reused for the lifetime of their JVM.
    """

    @lru_cache(maxsize=64)
    def cached_build(_gateway, *args, **kwargs):
        return build(*args, **kwargs)

    @wraps(build)
    def wrapper(*args, **kwargs):
        return cached_build(SparkContext._gateway, *args, **kwargs)

    return wrapper
