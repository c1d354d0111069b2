"""Data quality reports on the cleaning stages and the impact of late-arriving records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    isnull,
    least,
    lit,
    posexplode,
    struct,
    to_date,
    when,
    zeroifnull,
)

from cabtally import columns as c
from cabtally.analytics.cleaning import (
    STAGE,
    deduplicate_trips,
    prune_columns,
    filter_outlier_rows,
    filter_plausible_records,
    filter_valid_records,
    with_rejection_stage,
)
from cabtally.functions import checks
from cabtally.functions.clock import month_label, month_start
from cabtally.functions.names import columns_except, quoted
from cabtally.operators.joins import filter_by_keys
from cabtally.operators.ordering import select_columns
from cabtally.rules import DEFAULT_RULES, STAGES, CleaningRules
from cabtally.sources.scratch import materialize

# Row limit and columns for outlier examples.
MAX_EXAMPLES = 10
OUTLIER_COLUMNS = (c.DISTANCE, c.MINUTES, c.SPEED, c.TOTAL)


def cleaning_funnel(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Count input, removed and output rows for each of the four stages, deduplicating only once."""
    classified = with_rejection_stage(
        deduplicate_trips(prune_columns(raw, *rules.required)), rules
    )
    # Number of stages each row passed; the raw row count is added separately as passed = 0.
    passed = coalesce(
        array_position(lit(list(STAGES)), col(STAGE)) - 1, lit(len(STAGES))
    )
    stage_counts = classified.groupBy(passed.alias("passed")).count()
    stage_counts = stage_counts.union(raw.selectExpr("0 AS passed", "count(*)"))
    remaining_exprs = ["sum(IF(passed = 0, count, 0))"] + [
        f"sum(IF(passed >= {step}, count, 0))" for step in range(1, len(STAGES) + 1)
    ]
    return (
        stage_counts.selectExpr(f"array({', '.join(remaining_exprs)}) AS remaining")
        .select("remaining", posexplode(lit(list(STAGES))).alias("index", "stage"))
        .selectExpr(
            "index + 1 AS step",
            "stage",
            "remaining[index] AS rows_in",
            "remaining[index] - remaining[index + 1] AS rows_removed",
            "remaining[index + 1] AS rows_out",
        )
    )


def quality_report(
    enriched: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return one row of outlier counts, overall and per threshold, with up to ten ``examples``.

    ``enriched`` is evaluated once: all non-outliers are aggregated into a single row, which is
    materialized together with the outliers' metrics.
    """
    metrics = when(checks.is_outlier(rules), struct(*OUTLIER_COLUMNS)).alias("figures")
    grouped = materialize(enriched.groupBy(metrics).count(), "issues")
    is_outlier = isnotnull("figures")

    def count_trips(condition: Column) -> Column:
        return zeroifnull(F.sum(when(condition, col("count"))))

    repeated = array_repeat("figures", least("count", lit(MAX_EXAMPLES)).cast("int"))
    examples = (
        grouped.filter(is_outlier)
        .select(explode(repeated).alias("trip"))
        .limit(MAX_EXAMPLES)
    )
    counts = grouped.select("*", "figures.*").agg(
        count_trips(lit(True)).alias("rows_before"),
        count_trips(is_outlier).alias("issues"),
        count_trips(~is_outlier).alias("rows_after"),
        *(
            count_trips(cond).alias(name)
            for name, cond in checks.outlier_conditions(rules).items()
        ),
    )
    return counts.withColumn("examples", examples.agg(collect_list("trip")).scalar())


def outlier_examples(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Return the metrics of up to ten outlier trips.

    Only trips with at least one outlier record are deduplicated.
    """
    records = prune_columns(raw, *rules.required)
    candidate_keys = (
        filter_outlier_rows(filter_valid_records(records, rules), rules)
        .groupBy(*c.SHUFFLE_KEY)
        .count()
    )
    deduplicated = deduplicate_trips(
        filter_by_keys(records, candidate_keys, c.SHUFFLE_KEY)
    )
    outliers = filter_outlier_rows(filter_valid_records(deduplicated, rules), rules)
    return outliers.select(*OUTLIER_COLUMNS).limit(MAX_EXAMPLES)


def quality_scorecard(
    raw: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Compute violation counts and pass rate per provider and pickup month.

    A record can count toward several violations.
    """
    group_cols = [c.VENDOR, month_start(c.PICKUP).alias("month")]
    violations = {
        "missing_rows": ~checks.is_complete(raw, rules.required),
        "negative_rows": checks.any_amount_negative(),
        "no_distance_rows": col(c.DISTANCE) <= 0,
        "bad_time_rows": col(c.DROPOFF) <= col(c.PICKUP),
    }
    record_counts = raw.groupBy(group_cols).agg(
        count("*").alias("row_count"),
        *(count_if(cond).alias(name) for name, cond in violations.items()),
    )
    trip_counts = (
        with_rejection_stage(
            deduplicate_trips(prune_columns(raw, *rules.required)), rules
        )
        .groupBy(group_cols)
        .agg(count("*").alias("keys"), count_if(isnull(STAGE)).alias("silver_rows"))
    )
    return (
        record_counts.unionByName(trip_counts, allowMissingColumns=True)
        .groupBy(c.VENDOR, month_label("month").alias(c.MONTH))
        .agg(
            F.sum("row_count").alias("row_count"),
            expr("sum(row_count) - sum(keys) AS surplus_rows"),
            *(F.sum(name).alias(name) for name in (*violations, "silver_rows")),
            expr("sum(silver_rows) / sum(row_count) AS pass_rate"),
        )
    )


def rebuild_diff(
    raw: DataFrame, updates: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return the silver trips that a rebuild including ``updates`` would add, remove or change.

    Only pickup dates present in ``updates`` can differ, so only those dates are cleaned.
    """
    updates = select_columns(updates, raw.columns)
    day = to_date(c.PICKUP).alias("_day")
    affected = filter_by_keys(
        raw.select("*", day), updates.groupBy(day).count(), ["_day"]
    ).drop("_day")
    value_cols = columns_except(raw, c.TRIP_KEY)

    def build_snapshot(deduplicated: DataFrame, alias: str) -> DataFrame:
        return filter_plausible_records(deduplicated, rules).select(
            struct(*c.SHUFFLE_KEY).alias("key"),
            struct(*map(quoted, value_cols)).alias(alias),
        )

    before = deduplicate_trips(affected)
    after = deduplicate_trips(before.union(updates))
    joined = build_snapshot(before, "old").join(
        build_snapshot(after, "new"), "key", "full"
    )
    changed_cols = (
        when(expr(f"NOT (old.{quoted(name)} <=> new.{quoted(name)})"), name)
        for name in value_cols
    )
    change_type = (
        when(isnull("old"), "added").when(isnull("new"), "removed").otherwise("changed")
    )
    return joined.filter("NOT (old <=> new)").select(
        *(f"key.{name}" for name in c.TRIP_KEY),
        change_type.alias("change_type"),
        when(change_type == "changed", concat_ws(",", *changed_cols)).alias(
            "changed_columns"
        ),
        col(f"old.{c.TOTAL}").alias("old_total"),
        col(f"new.{c.TOTAL}").alias("new_total"),
    )
