"""Consolidate positions into holdings and classify them by account type and asset class."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    desc,
    isnotnull,
    lit,
    lower,
    nullif,
    when,
)

from hearthbook.functions.numbers import QUANTITY, total
from hearthbook.functions.text import contains_any, strip_to_null, title_case
from hearthbook.operators.income import estimate_income
from hearthbook.operators.lookups import get_latest_entries, add_lookup_value
from hearthbook.rules import CASH, PORTFOLIO_RULES, PRIMARY, PortfolioRules
from hearthbook.toolkit.ranking import add_global_row_number

HOLDING_KEY = ("household_id", "symbol", "account_name", "description")
HOLDING_COLUMNS = (
    "household_id",
    "symbol",
    "description",
    "allocation",
    "account_name",
    "account_type",
    "quantity",
    "market_value",
    "cost_basis",
    "annual_income",
)
# The NaN placeholder that spreadsheet tools write for an empty label cell, after title-casing.
_MISSING_LABEL = "Nan"


def consolidate_holdings(positions: DataFrame) -> DataFrame:
    """Sum the lots of both brokers by `HOLDING_KEY`. `reported_income` includes only the primary broker's income."""
    return positions.groupBy(*HOLDING_KEY).agg(
        total("quantity", QUANTITY).alias("quantity"),
        total("market_value").alias("market_value"),
        total("cost_basis").alias("cost_basis"),
        F.sum("annual_income").alias("annual_income"),
        F.sum(
            when(col("broker") == PRIMARY, col("annual_income")).otherwise(0.0)
        ).alias("reported_income"),
    )


def classify_accounts(
    holdings: DataFrame, rules: PortfolioRules = PORTFOLIO_RULES
) -> DataFrame:
    """Add the `account_type` of the first rule whose substring occurs in the account name."""
    account_type = reduce(
        lambda acc, rule: when(
            contains_any("account_name", [rule[0]]), rule[1]
        ).otherwise(acc),
        reversed(rules.account_types),
        lit(rules.default_account_type),
    )
    return holdings.withColumn("account_type", account_type)


def normalize_allocation(df: DataFrame) -> DataFrame:
    """Trim and title-case `allocation` so that `bond` and ` BOND` match. Blank and NaN labels become null."""
    title_cased = df.withColumn("allocation", title_case(strip_to_null("allocation")))
    return title_cased.withColumn(
        "allocation", nullif("allocation", lit(_MISSING_LABEL))
    )


def build_allocation_lookup(allocation_map: DataFrame) -> DataFrame:
    """Deduplicate the shared map to one row per symbol, with its normalized label and source `line_no`."""
    return normalize_allocation(
        get_latest_entries(allocation_map, "symbol", "allocation")
    )


def attach_allocation(
    holdings: DataFrame,
    allocation_map: DataFrame,
    own_allocations: DataFrame | None = None,
    rules: PortfolioRules = PORTFOLIO_RULES,
) -> DataFrame:
    """Add each symbol's `allocation`. Cash always gets `rules.cash_allocation`, regardless of the map."""
    household_lookup = (
        None if own_allocations is None else normalize_allocation(own_allocations)
    )
    labelled = add_lookup_value(
        holdings,
        "symbol",
        "allocation",
        build_allocation_lookup(allocation_map),
        household_lookup,
    )
    label = coalesce("allocation", lit(rules.default_allocation))
    return labelled.withColumn(
        "allocation",
        when(col("symbol") == CASH, rules.cash_allocation).otherwise(label),
    )


def build_holdings(
    positions: DataFrame,
    account_income: DataFrame,
    allocation_map: DataFrame,
    own_allocations: DataFrame | None = None,
    rules: PortfolioRules = PORTFOLIO_RULES,
) -> DataFrame:
    """Build classified holdings from conformed positions. Expects one export per household and broker."""
    return (
        estimate_income(positions, account_income, rules)
        .transform(consolidate_holdings)
        .transform(classify_accounts, rules)
        .transform(attach_allocation, allocation_map, own_allocations, rules)
        .select(*HOLDING_COLUMNS, "reported_income")
    )


def unmapped_symbols(
    holdings: DataFrame,
    allocation_map: DataFrame,
    rules: PortfolioRules = PORTFOLIO_RULES,
) -> DataFrame:
    """Return the held symbols without an asset class, with a `reason` and a `priority` ranked by market value."""
    unmapped = (
        holdings.filter(col("allocation") == rules.default_allocation)
        .groupBy("symbol")
        .agg(
            count_distinct("household_id").alias("households"),
            total("market_value").alias("market_value"),
        )
    )
    listed = build_allocation_lookup(allocation_map).select(
        "symbol", lit(True).alias("is_listed")
    )
    listed_lower = listed.select(lower("symbol").alias("spelling")).distinct()
    joined = unmapped.join(listed, "symbol", "left").join(
        listed_lower, lower("symbol") == col("spelling"), "left"
    )
    reason = (
        when(col("is_listed"), "no_label")
        .when(isnotnull("spelling"), "other_case")
        .otherwise("not_listed")
    )
    with_reason = joined.select(*unmapped.columns, reason.alias("reason"))
    return add_global_row_number(
        with_reason, [desc("market_value"), "symbol"], "priority"
    )
