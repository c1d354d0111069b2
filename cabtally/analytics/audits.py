"""Data quality audits that report problems in the raw records without removing any rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    lit,
    struct,
    when,
    zeroifnull,
)

from cabtally import columns as c
from cabtally.functions import checks
from cabtally.functions.names import columns_except, quoted
from cabtally.functions.numbers import cents, finite_or_null, is_finite
from cabtally.operators.dedup import find_duplicate_keys
from cabtally.operators.joins import filter_by_keys
from cabtally.rules import DEFAULT_RULES, CleaningRules


def duplicate_keys_excluding_refund_vendor(
    raw: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return duplicate trip keys from known vendors that do not record refunds."""
    return find_duplicate_keys(
        raw.filter(checks.is_non_refund_vendor(rules)), c.TRIP_KEY
    )


def positive_money_count(raw: DataFrame) -> DataFrame:
    """Return a single-row count of records whose fare, tip and total are all positive."""
    return raw.agg(count_if(checks.all_amounts_positive()).alias("all_positive_rows"))


def find_negative_amount_rows(
    raw: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Records with a negative fare, tip or total from a known provider that books no refunds."""
    return raw.filter(checks.is_non_refund_vendor(rules) & checks.any_amount_negative())


def amount_sign_counts_by_vendor(raw: DataFrame) -> DataFrame:
    """Count each vendor's records with all amounts positive and with any amount negative."""
    return raw.groupBy(c.VENDOR).agg(
        count("*").alias("row_count"),
        count_if(checks.all_amounts_positive()).alias("all_positive_rows"),
        count_if(checks.any_amount_negative()).alias("any_negative_rows"),
    )


def duplicate_conflicts(raw: DataFrame) -> DataFrame:
    """Classify each duplicate trip key and list the columns in which its records differ.

    ``kind`` is ``identical`` for exact duplicates, ``reversal`` when a charge and its exact
    negative both occur, and ``conflict`` otherwise. Every step supports partial aggregation before
    the shuffle, so a key's records are never collected into a list.
    """
    value_cols = columns_except(raw, c.TRIP_KEY)
    duplicates = filter_by_keys(raw, find_duplicate_keys(raw, c.TRIP_KEY), c.TRIP_KEY)
    variants = duplicates.groupBy(*c.SHUFFLE_KEY, *map(quoted, value_cols)).agg(
        count("*").alias("_copies")
    )
    # Wrap each column in a struct so that min and max do not ignore nulls.
    wrapped = [struct(quoted(name)) for name in value_cols]
    indices = range(len(value_cols))
    by_amount = variants.groupBy(*c.SHUFFLE_KEY, F.abs(finite_or_null(c.TOTAL))).agg(
        F.sum("_copies").alias("row_count"),
        count("*").alias("distinct_rows"),
        (F.min(finite_or_null(c.TOTAL)) < F.max(finite_or_null(c.TOTAL))).alias(
            "reversed"
        ),
        *(F.min(wrapped[i]).alias(f"least_{i}") for i in indices),
        *(F.max(wrapped[i]).alias(f"greatest_{i}") for i in indices),
    )
    diffs = (
        when(expr(f"min(least_{i}) < max(greatest_{i})"), value_cols[i])
        for i in indices
    )
    kind = (
        when(F.sum("distinct_rows") == 1, "identical")
        .when(bool_or("reversed"), "reversal")
        .otherwise("conflict")
    )
    return by_amount.groupBy(*c.TRIP_KEY).agg(
        F.sum("row_count").alias("row_count"),
        F.sum("distinct_rows").alias("distinct_rows"),
        concat_ws(",", *diffs).alias("differing_columns"),
        kind.alias("kind"),
    )


def total_mismatches(raw: DataFrame) -> DataFrame:
    """Reconcile totals with the sum of their components, in cents, by vendor and payment type."""
    gap = cents(c.TOTAL) - sum(zeroifnull(cents(name)) for name in c.TOTAL_COMPONENTS)
    return (
        raw.filter(is_finite(c.TOTAL))
        .select(c.VENDOR, c.PAYMENT, gap.alias("gap"))
        .groupBy(c.VENDOR, c.PAYMENT)
        .agg(
            count("*").alias("checked_rows"),
            count_if(col("gap") != 0).alias("mismatched_rows"),
            F.sum("gap").alias("net_gap_cents"),
            F.max(F.abs("gap")).alias("max_gap_cents"),
        )
    )


def unknown_codes(raw: DataFrame, zones: DataFrame, codes: DataFrame) -> DataFrame:
    """Return zone ids and codes missing from the lookup tables, with first and last pickups."""
    code_cols = (c.VENDOR, c.RATE_CODE, c.PAYMENT)
    observed_codes = (
        raw.unpivot(c.PICKUP, [*c.ROUTE, *code_cols], "column_name", "code_value")
        .filter("code_value IS NOT NULL")
        .groupBy("column_name", "code_value")
        .agg(
            count("*").alias("row_count"),
            F.min(c.PICKUP).alias("first_pickup"),
            F.max(c.PICKUP).alias("last_pickup"),
        )
    )
    known_codes = (
        codes.filter(col("code_field").isin(*code_cols))
        .select(col("code_field").alias("column_name"), "code_value")
        .union(zones.select(explode(lit(list(c.ROUTE))), c.ZONE))
    )
    return observed_codes.join(known_codes, ["column_name", "code_value"], "left_anti")
