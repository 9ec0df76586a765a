"""Yearly household summaries by category and month, and maintenance of the category lookup.

Everything here is derived from `monthly_pivot`. Categories are free text, so their cardinality may be high even within
a single household and year.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    grouping,
    isnotnull,
    length,
    levenshtein,
    lit,
    lower,
    month,
    nullif,
    sequence,
    struct,
    substr,
    try_sum,
    when,
)

from hearthbook.functions import formats
from hearthbook.functions.numbers import (
    from_cents,
    null_if_any_null,
    to_cents,
    total,
    sum_cents_as_money,
)
from hearthbook.operators.transactions import HOUSEHOLD_YEAR_KEY, build_type_lookup
from hearthbook.rules import EXPENSE, INCOME, NO_CATEGORY, TRANSFER, UNMAPPED
from hearthbook.toolkit.frames import first_per_key, union_by_name
from hearthbook.toolkit.joins import join_lookup
from hearthbook.toolkit.ranking import add_row_number_per_key
from hearthbook.toolkit.scratch import materialize

MONTHS = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)
_LEADING_TYPES = (EXPENSE, INCOME, TRANSFER)


def monthly_pivot(transactions: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Pivot amounts by month into one row per household, year, type and category, with any `extra_aggs`.

    The month columns, `total` and `in_year_count` cover the transactions dated in the year. `txn_count` and
    `net` cover all lines of the export, so a category seen only in other years has zeros for every month.
    """
    with_month = transactions.withColumns(
        {"month": when(col("in_year"), month("txn_date")), "cents": to_cents("amount")}
    )

    def sum_where(condition: Column) -> Column:
        return sum_cents_as_money(when(condition, col("cents")).otherwise(0))

    return with_month.groupBy(*HOUSEHOLD_YEAR_KEY, "txn_type", "category").agg(
        *[
            sum_where(col("month") == month_no).alias(name)
            for month_no, name in enumerate(MONTHS, 1)
        ],
        sum_where(col("in_year")).alias("total"),
        count_if("in_year").alias("in_year_count"),
        count("*").alias("txn_count"),
        sum_cents_as_money("cents").alias("net"),
        *extra_aggs,
    )


def add_monthly_subtotals(pivot: DataFrame) -> DataFrame:
    """Add a subtotal row per type and a grand total row; `level` is `category`, `type` or `total`.

    An amount that overflows the money type is null, and the null propagates to every total that includes it.
    """
    keys = [*HOUSEHOLD_YEAR_KEY, "txn_type"]
    amount_cols = (*MONTHS, "total", "net")
    cents = {name: when(isnotnull(name), to_cents(name)) for name in amount_cols}
    sums = [null_if_any_null(name, try_sum(name)).alias(name) for name in amount_cols]
    level = when(grouping("txn_type") == 1, "total").otherwise("type").alias("level")
    subtotals = (
        pivot.withColumns(cents)
        .groupingSets([keys, keys[:-1]], *keys)
        .agg(level, *sums)
    )
    return union_by_name(
        pivot.select(*keys, "category", lit("category").alias("level"), *amount_cols),
        subtotals.withColumns({name: from_cents(col(name)) for name in amount_cols}),
    )


def order_summary(
    subtotals: DataFrame, year_line_counts: DataFrame | None = None
) -> DataFrame:
    """Assign `row_no` in report display order.

    Expense, Income and Transfer come first, then the other types alphabetically, then the grand total. Each
    type's subtotal precedes its categories, which are sorted by absolute net amount, descending.
    """
    type_rank = nullif(
        array_position(lit(list(_LEADING_TYPES)), col("txn_type")), lit(0)
    )
    report_order = [
        col("level") == "total",
        type_rank.asc_nulls_last(),
        "txn_type",
        col("level") == "category",
        F.abs("net").desc(),
        "category",
    ]
    numbered = add_row_number_per_key(
        subtotals, HOUSEHOLD_YEAR_KEY, report_order, "row_no", year_line_counts
    )
    return numbered.select(
        *HOUSEHOLD_YEAR_KEY, "row_no", "level", "txn_type", "category", *MONTHS, "total"
    )


def monthly_summary(
    pivot: DataFrame, year_line_counts: DataFrame | None = None
) -> DataFrame:
    """Build the yearly report: categories by month, with subtotals, in display order.

    `year_line_counts` holds the `line_count` per household and year. If it is omitted, the pivot is scanned
    a second time to compute the counts.
    """
    return order_summary(add_monthly_subtotals(pivot), year_line_counts)


def format_report(summary: DataFrame) -> DataFrame:
    """Format `monthly_summary` for display: one label per row, and whole dollars with negatives in parentheses."""
    label = coalesce("category", "txn_type", lit("Grand Total")).alias("label")
    formatted_cols = [
        formats.format_accounting_dollars(col(name)).alias(name)
        for name in (*MONTHS, "total")
    ]
    return summary.select(
        *HOUSEHOLD_YEAR_KEY, "row_no", "level", label, *formatted_cols
    )


def unmapped_categories(pivot: DataFrame) -> DataFrame:
    """Return the categories missing from the lookup, with counts and totals that include out-of-year transactions."""
    unmapped = pivot.filter(col("txn_type") == UNMAPPED)
    return unmapped.select(
        *HOUSEHOLD_YEAR_KEY, "category", "txn_count", col("net").alias("total")
    )


def add_year_totals(unmapped: DataFrame) -> DataFrame:
    """Add the category count and overall total per household and year to each `unmapped_categories` row."""
    materialized = materialize(unmapped)
    year_totals = materialized.groupBy(*HOUSEHOLD_YEAR_KEY).agg(
        count("*").alias("category_count"), total("total").alias("overall_total")
    )
    return join_lookup(materialized, year_totals, HOUSEHOLD_YEAR_KEY)


def mapping_change_impact(pivot: DataFrame, household_types: DataFrame) -> DataFrame:
    """Return the categories whose type changes when a household's own lookup replaces the shared one."""
    household_ids = household_types.select("household_id").distinct()
    affected = join_lookup(
        pivot, household_ids, ["household_id"], "left_semi"
    ).withColumnRenamed("txn_type", "old_type")
    new_types = household_types.withColumnRenamed("txn_type", "new_type")
    remapped = join_lookup(affected, new_types, ["household_id", "category"]).fillna(
        {"new_type": UNMAPPED}
    )
    return remapped.filter(col("old_type") != col("new_type")).select(
        *HOUSEHOLD_YEAR_KEY,
        "category",
        "old_type",
        "new_type",
        "txn_count",
        col("net").alias("total"),
    )


def _explode_range(first: int, last: int) -> Column:
    return explode(sequence(lit(first), lit(last)))


def _name_segment(col_name: str, num_segments: int, shift: Column | int = 0) -> Column:
    """Extract segment `piece_no` of the lowercased column, offset by `shift`.

    Segment boundaries are those of a string of `length` characters split into `num_segments` parts.
    """
    start, end = (
        floor(col("length") * (col("piece_no") + offset) / num_segments).cast("int")
        for offset in (0, 1)
    )
    return when(
        start + shift >= 0, substr(lower(col_name), start + shift + 1, end - start)
    )


def suggest_category_matches(
    pivot: DataFrame, category_types: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Fuzzy-match each unmapped category to the closest mapped one within `max_distance` edits, ignoring case.

    Each mapped name is split into `max_distance + 1` segments, so any match contains at least one segment
    unchanged, near its original position (Li et al., "Pass-Join", 2011). Joining on the segments finds every
    match without a cross join.
    """
    unmapped = materialize(
        unmapped_categories(pivot)
        .filter(~col("category").isin(NO_CATEGORY, ""))
        .groupBy("category")
        .agg(
            F.sum("txn_count").alias("txn_count"),
            count_distinct("household_id").alias("households"),
        )
    )
    num_segments = max_distance + 1
    mapped_segments = (
        build_type_lookup(category_types)
        .filter((col("category") != "") & (col("txn_type") != UNMAPPED))
        .withColumnsRenamed({"category": "suggestion", "txn_type": "suggested_type"})
        .withColumn("length", length(lower("suggestion")))
        .withColumn("piece_no", _explode_range(0, max_distance))
        .withColumn("piece", _name_segment("suggestion", num_segments))
    )
    probe_segments = (
        unmapped.select(
            "category", _explode_range(-max_distance, max_distance).alias("length_gap")
        )
        .withColumn("length", length(lower("category")) + col("length_gap"))
        .withColumn("piece_no", _explode_range(0, max_distance))
        .withColumn("shift", _explode_range(-max_distance, max_distance))
        .withColumn("piece", _name_segment("category", num_segments, col("shift")))
    )
    distance = levenshtein(lower("category"), lower("suggestion"), max_distance).alias(
        "distance"
    )
    matches = (
        probe_segments.join(mapped_segments, ["length", "piece_no", "piece"])
        .select("category", "suggestion", "suggested_type", distance)
        .filter(col("distance") >= 0)
    )
    return unmapped.join(
        first_per_key(matches, ["category"], struct("distance", "suggestion")),
        "category",
        "left",
    )
