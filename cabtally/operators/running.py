"""Running aggregates over groups that are too large for one task.

A regular window sends a whole group to one task. Here the caller splits groups into slices by a
coarse expression that is non-decreasing in the sort order, such as a timestamp truncated to the
hour. The group-wide window runs over just one summary row per slice. Each result is prepended to
its slice as a seed row holding the aggregate for the rest of the group, and the row-level window
runs within each slice.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    col,
    collect_list,
    desc,
    element_at,
    expr,
    greatest,
    inline,
    least,
    lit,
    sort_array,
    struct,
    when,
    zip_with,
)

from cabtally.functions.names import columns_except
from cabtally.operators.joins import join_on
from cabtally.operators.ordering import Ordering
from cabtally.sources.scratch import materialize

_RUN_ROWS = 64


def add_running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Ordering,
    sum_cols: Sequence[str],
    slice_by: Column | None,
) -> DataFrame:
    """Add a running total and a group total for each column ``x`` in ``sum_cols``.

    ``x_so_far`` sums up to and including the current row and its ties; ``x_overall`` sums the whole
    group. ``slice_by`` may be None if groups are known to be small.
    """
    group_window = Window.partitionBy(*group_by)
    if slice_by is None:
        running_totals = {
            f"{x}_so_far": F.sum(x).over(group_window.orderBy(*order_by))
            for x in sum_cols
        }
        return df.withColumns(
            running_totals
            | {f"{x}_overall": F.sum(x).over(group_window) for x in sum_cols}
        )

    sliced = df.withColumn("_slice", slice_by)
    slice_key = ["_slice", *group_by]
    earlier_slices = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    seeds = (
        sliced.groupBy(slice_key)
        .agg(*(F.sum(x).alias(x) for x in sum_cols))
        .select(
            *slice_key,
            *(F.sum(x).over(earlier_slices).alias(x) for x in sum_cols),
            *(F.sum(x).over(group_window).alias(f"{x}_overall") for x in sum_cols),
        )
    )
    slice_window = Window.partitionBy(slice_key).orderBy("_real", *order_by)
    running_totals = {f"{x}_so_far": F.sum(x).over(slice_window) for x in sum_cols}
    group_totals = {
        f"{x}_overall": F.max(f"{x}_overall").over(slice_window) for x in sum_cols
    }
    return _apply_seeded_windows(sliced, seeds, running_totals | group_totals)


def find_next_marked_position(
    df: DataFrame,
    group_by: Sequence[str],
    position_col: str,
    marker_col: str,
    slice_by: Column,
    output_col: str,
) -> DataFrame:
    """Perform a forward as-of lookup without a self-join.

    ``output_col`` is the group's smallest position at or after the current row's where
    ``marker_col`` is true, or null if there is none. The lookahead is unbounded.
    """
    sliced = df.withColumns(
        {"_slice": slice_by, output_col: when(col(marker_col), col(position_col))}
    )
    slice_key = ["_slice", *group_by]
    later_slices = (
        Window.partitionBy(*group_by)
        .orderBy(desc("_slice"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seeds = (
        sliced.groupBy(slice_key)
        .agg(F.min(output_col).alias(output_col))
        .withColumn(output_col, F.min(output_col).over(later_slices))
    )
    slice_window = Window.partitionBy(slice_key).orderBy("_real", desc(position_col))
    return _apply_seeded_windows(
        sliced, seeds, {output_col: F.min(output_col).over(slice_window)}
    )


def running_clamp(df: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Compute a running value, initially 0, that each row floors at ``low``, then caps at ``high``.

    ``step`` must number each group's rows consecutively from 0. Adds ``before``, the value before
    the row's clamp is applied. Consecutive clamps compose into a single clamp, so each short run of
    rows is reduced to one summary and the summaries are processed recursively.
    """
    fields = struct("step", *columns_except(df, ["step", *group_by]))
    runs = df.groupBy(*group_by, expr(f"step div {_RUN_ROWS} AS step"))
    runs = materialize(runs.agg(sort_array(collect_list(fields)).alias("rows")), "runs")

    def clamp(value: Column, row: Column) -> Column:
        return least(greatest(value, row["low"]), row["high"])

    def append_clamped(acc: Column, row: Column) -> Column:
        return array_append(acc, clamp(element_at(acc, -1), row))

    if runs.filter("step > 0").isEmpty():
        seeded_runs = runs.withColumn("before", lit(0).cast("long"))
    else:
        low, high = (aggregate("rows", lit(sign * 2**62), clamp) for sign in (-1, 1))
        summaries = runs.select(*group_by, "step", low.alias("low"), high.alias("high"))
        seeded_runs = join_on(
            runs, running_clamp(summaries, group_by), ["step", *group_by]
        )
    values = aggregate("rows", array("before"), append_clamped)
    rows = zip_with("rows", values, lambda row, value: row.withField("before", value))
    return seeded_runs.select(*group_by, inline(array_compact(rows)))


def _apply_seeded_windows(
    sliced: DataFrame, seeds: DataFrame, window_exprs: dict[str, Column]
) -> DataFrame:
    """Evaluate ``window_exprs`` with temporary seed rows, whose null ``_real`` sorts them first."""
    combined = sliced.withColumn("_real", lit(True)).unionByName(
        seeds, allowMissingColumns=True
    )
    return combined.withColumns(window_exprs).filter("_real").drop("_real", "_slice")
