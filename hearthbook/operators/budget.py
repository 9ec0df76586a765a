"""Map a year's category totals to budget lines. The ledger stores actuals, with expenses as positive amounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_set,
    count,
    isnotnull,
    isnull,
    lit,
    lower,
    struct,
    when,
)

from hearthbook.functions.numbers import (
    as_money,
    null_if_any_null,
    coalesce_to_zero,
    total,
)
from hearthbook.operators.lookups import get_latest_entries
from hearthbook.operators.transactions import HOUSEHOLD_YEAR_KEY
from hearthbook.rules import BUDGET_TYPES, DEFAULT_BUDGET_LINE, EXPENSE
from hearthbook.sources.budget_sheets import unpivot_budget_lines
from hearthbook.toolkit.frames import union_by_name
from hearthbook.toolkit.joins import join_lookup

LEDGER_CELL_KEY = ("household_id", "txn_type", "row_no", "year")
_SHEET_KEY = ("household_id", "txn_type")
UNBUDGETED_MATCH_TYPES = ("others", "unplaced")


def resolve_budget_lines(
    pivot: DataFrame,
    lines: DataFrame,
    budget_aliases: DataFrame,
    alias_overrides: DataFrame | None = None,
    default_line: str = DEFAULT_BUDGET_LINE,
) -> DataFrame:
    """Assign each of the year's categories to a line in the sheet for its type, if the household has that sheet.

    `matched_by` records the first rule that applies: the category's `alias` or `name` matches a label
    case-insensitively; the sheet has a default line (`others`); or nothing matches (`unplaced`). Duplicate labels
    resolve to the lowest row number. A household with entries in `alias_overrides` uses only those aliases.
    """
    aliases = get_latest_entries(
        budget_aliases, "category", "budget_line", ["household_id"]
    ).drop("line_no")
    if alias_overrides is not None:
        override_households = alias_overrides.select("household_id").distinct()
        aliases = join_lookup(
            aliases, override_households, ["household_id"], "left_anti"
        ).unionByName(alias_overrides)
    alias_labels = aliases.select(
        "household_id", "category", lower("budget_line").alias("label")
    )

    line = struct("row_no", "budget_line")
    sheets = lines.groupBy(*_SHEET_KEY).agg(
        F.min(when(col("budget_line") == default_line, line)).alias("others")
    )
    labels = lines.groupBy(*_SHEET_KEY, lower("budget_line").alias("label")).agg(
        F.min(line).alias("line")
    )
    label_key = [*_SHEET_KEY, "label"]

    active_categories = pivot.filter(
        col("txn_type").isin(*BUDGET_TYPES) & (col("in_year_count") > 0)
    )
    candidates = (
        active_categories.select(
            *HOUSEHOLD_YEAR_KEY, "txn_type", "category", "total", "in_year_count"
        )
        .transform(join_lookup, sheets, _SHEET_KEY, "inner")
        .transform(join_lookup, alias_labels, ["household_id", "category"])
        .transform(join_lookup, labels.withColumnRenamed("line", "alias"), label_key)
        .withColumn("label", lower("category"))
        .transform(join_lookup, labels.withColumnRenamed("line", "name"), label_key)
    )
    match_priority = ("alias", "name", "others")
    matched_by = coalesce(
        *[when(isnotnull(match_type), match_type) for match_type in match_priority],
        lit("unplaced"),
    )
    resolved = candidates.withColumns(
        {"matched_by": matched_by, "line": coalesce(*match_priority)}
    )
    return resolved.select(
        *HOUSEHOLD_YEAR_KEY,
        "txn_type",
        "category",
        "total",
        "matched_by",
        "line.*",
        "in_year_count",
    )


def find_unbudgeted_categories(resolved: DataFrame) -> DataFrame:
    """Return the categories without a dedicated budget line. Totals keep the bank's sign convention."""
    unbudgeted = resolved.filter(col("matched_by").isin(*UNBUDGETED_MATCH_TYPES))
    return unbudgeted.select(
        *HOUSEHOLD_YEAR_KEY, "txn_type", "category", "total", "matched_by"
    )


def to_budget_amounts(rows: DataFrame, amount: str) -> DataFrame:
    """Filter to Expense and Income rows and convert the `amount` column to the ledger's sign convention.

    Expenses are negated rather than made absolute, so that refunds reduce spending.
    """
    signed_amount = when(col("txn_type") == EXPENSE, -col(amount)).otherwise(
        col(amount)
    )
    return rows.filter(col("txn_type").isin(*BUDGET_TYPES)).withColumn(
        amount, signed_amount
    )


def fill_budget_lines(
    lines: DataFrame, years: DataFrame, actuals: DataFrame
) -> DataFrame:
    """Return a row for every line in each of its household's `years`, with the amount from `actuals` or 0 if absent."""
    labels = lines.select(*_SHEET_KEY, "row_no", "budget_line")
    cells = join_lookup(
        labels, years.select(*HOUSEHOLD_YEAR_KEY), ["household_id"], "inner"
    )
    return cells.join(actuals, list(LEDGER_CELL_KEY), "left").select(
        *HOUSEHOLD_YEAR_KEY,
        "txn_type",
        "row_no",
        "budget_line",
        when(isnull("categories"), 0).otherwise(col("amount")).alias("amount"),
        coalesce_to_zero("categories", "bigint").alias("categories"),
    )


def budget_rollup(resolved: DataFrame, lines: DataFrame, years: DataFrame) -> DataFrame:
    """Aggregate the yearly amount and the number of contributing `categories` for every budget line."""
    amount = null_if_any_null("total", total("total"))
    actuals = (
        to_budget_amounts(resolved.dropna(subset="row_no"), "total")
        .groupBy(*LEDGER_CELL_KEY)
        .agg(amount.alias("amount"), count("*").alias("categories"))
    )
    return fill_budget_lines(lines, years, actuals)


def upsert_budget_year(
    lines: DataFrame, rollup: DataFrame, years: DataFrame
) -> DataFrame:
    """Upsert the given `years` into the ledger of budget lines. `updated` flags the cells that come from `rollup`.

    The rollup has a cell for every line in these years, so whole years are replaced without a cell-level join.
    """
    upsert_years = years.groupBy("household_id").agg(
        collect_set("year").alias("booked")
    )
    cells = unpivot_budget_lines(
        join_lookup(lines, upsert_years, ["household_id"]), "booked"
    )
    unchanged_cells = cells.filter(
        ~array_contains("booked", col("year")).eqNullSafe(True)
    ).drop("booked")
    return union_by_name(
        unchanged_cells.withColumn("updated", lit(False)),
        rollup.select(*unchanged_cells.columns, lit(True).alias("updated")),
    )


def budget_update_review(ledger: DataFrame, rollup: DataFrame) -> DataFrame:
    """Return the cells that an upsert would add, set to zero or otherwise change."""
    old_amount = col("old_amount")
    new_amount = col("new_amount")
    joined = rollup.withColumnRenamed("amount", "new_amount").join(
        ledger.select(*LEDGER_CELL_KEY, col("amount").alias("old_amount")),
        list(LEDGER_CELL_KEY),
        "left",
    )
    status = (
        when(old_amount.isNull(), "added")
        .when(new_amount == 0, "zeroed")
        .otherwise("changed")
        .alias("status")
    )
    difference = as_money(new_amount - coalesce_to_zero(old_amount)).alias("difference")
    return joined.filter(~old_amount.eqNullSafe(new_amount)).select(
        *LEDGER_CELL_KEY, "budget_line", status, old_amount, new_amount, difference
    )
