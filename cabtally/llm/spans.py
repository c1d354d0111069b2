"""Column expressions over arrays of half-open spans, each a struct with ``start`` and ``end``."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    concat_ws,
    get,
    length,
    lit,
    sort_array,
    struct,
    transform,
    zip_with,
)

SPANS_SCHEMA = "array<struct<start: long, end: long>>"


def span(start: Column, end: Column) -> Column:
    """Build a span struct from ``start`` and ``end``."""
    return struct(start.cast("long").alias("start"), end.cast("long").alias("end"))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating or copying ``value`` once instead of per array element."""
    return transform(array(value), func)[0]


def total_span_length(spans: Column | str) -> Column:
    """Sum the lengths of the spans, which must not overlap."""
    return aggregate(
        spans, lit(0).cast("long"), lambda acc, x: acc + x["end"] - x["start"]
    )


def merged_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans and return them in sorted order.

    With starts and ends sorted independently, there is a gap wherever a start exceeds the
    previous end.
    """

    def merge_sorted_bounds(bounds: Column) -> Column:
        starts, ends = bounds["starts"], bounds["ends"]
        run_starts = F.filter(
            starts, lambda x, i: coalesce(x > get(ends, i - 1), lit(True))
        )
        run_ends = F.filter(
            ends, lambda x, i: coalesce(get(starts, i + 1) > x, lit(True))
        )
        return zip_with(run_starts, run_ends, span)

    starts = sort_array(spans["start"])
    ends = sort_array(spans["end"])
    return bind_once(
        struct(starts.alias("starts"), ends.alias("ends")), merge_sorted_bounds
    )


def extract_span_bytes(data: Column, spans: Column) -> Column:
    """Return an array with the slice of binary ``data`` for each span."""

    def slice_bytes(buffer: Column, bounds: Column) -> Column:
        start = bounds["start"].cast("int")
        end = bounds["end"].cast("int")
        return buffer.substr(start + 1, end - start)

    return bind_once(
        data, lambda buffer: transform(spans, lambda x: slice_bytes(buffer, x))
    )


def remove_spans(data: Column, spans: Column) -> Column:
    """Remove ``spans`` from binary ``data``. The spans must be sorted and disjoint."""
    starts = array_prepend(spans["end"], lit(0).cast("long"))
    ends = array_append(spans["start"], length(data).cast("long"))
    segments = extract_span_bytes(data, zip_with(starts, ends, span))
    # array_join only accepts strings; Spark's casts between binary and string are lossless.
    return array_join(segments.cast("array<string>"), "").cast("binary")


def format_spans(spans: Column) -> Column:
    """Format spans that have a ``kind`` field as ``kind:start:end,kind:start:end``."""
    formatted = transform(
        spans, lambda x: concat_ws(":", x["kind"], x["start"], x["end"])
    )
    return array_join(formatted, ",")
