"""Clean and conform raw broker position lines into a single typed table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, lower, when

from hearthbook.functions.numbers import (
    MONEY,
    QUANTITY,
    as_money,
    clean_money,
    coalesce_to_zero,
    total,
)
from hearthbook.functions.text import contains_any, strip
from hearthbook.rules import CASH, PORTFOLIO_RULES, PRIMARY, SECONDARY, PortfolioRules
from hearthbook.toolkit.joins import join_lookup

POSITION_EXPORT_KEY = ("household_id", "broker", "exported_at")
POSITION_COLUMNS = (
    *POSITION_EXPORT_KEY,
    "line_no",
    "account_name",
    "symbol",
    "description",
    "quantity",
    "market_value",
    "cost_basis",
)


def filter_by_broker(lines: DataFrame, *brokers: str) -> DataFrame:
    """Keep only the lines from the given brokers."""
    return lines.filter(col("broker").isin(*brokers))


def _by_broker(primary_expr: Column, secondary_expr: Column) -> Column:
    """Select the expression for the row's broker, or null if the broker is unknown."""
    return when(col("broker") == PRIMARY, primary_expr).when(
        col("broker") == SECONDARY, secondary_expr
    )


def _is_holding(rules: PortfolioRules) -> Column:
    return isnotnull("account_name") & _by_broker(
        col("symbol") != rules.total_symbol,
        ~contains_any("account_name", rules.footnote_account_fragments)
        & ~contains_any("symbol", rules.pending_symbol_fragments),
    )


def drop_non_holdings(
    lines: DataFrame, rules: PortfolioRules = PORTFOLIO_RULES
) -> DataFrame:
    """Drop totals, footnotes, pending activity, and lines without an account or from an unknown broker."""
    return lines.filter(_is_holding(rules))


def _join_allow_list(
    lines: DataFrame, account_filters: DataFrame, how: str
) -> DataFrame:
    allow_list = account_filters.select(
        "household_id", lower("fragment").alias("fragment")
    ).distinct()
    is_allowed = lower(strip("account_name")).contains(col("fragment"))
    return join_lookup(lines, allow_list, ["household_id"], how, where=is_allowed)


def filter_accounts(lines: DataFrame, account_filters: DataFrame) -> DataFrame:
    """Keep lines whose account name contains a substring from the household's allow-list (case-insensitive)."""
    return _join_allow_list(lines, account_filters, "left_semi")


def union_positions(
    primary_lines: DataFrame, secondary_lines: DataFrame | None = None
) -> DataFrame:
    """Union both brokers' lines without deduplicating. The secondary broker is optional."""
    return (
        primary_lines
        if secondary_lines is None
        else primary_lines.unionByName(secondary_lines)
    )


def canonicalize_cash(
    lines: DataFrame, rules: PortfolioRules = PORTFOLIO_RULES
) -> DataFrame:
    """Normalize all broker-specific cash symbols to CASH."""
    is_cash = _by_broker(
        col("symbol").isin(*rules.primary_cash_symbols),
        isnull("symbol")
        | strip("symbol").isin(*rules.secondary_cash_symbols)
        | contains_any("symbol", rules.secondary_cash_fragments),
    )
    return lines.withColumn("symbol", when(is_cash, CASH).otherwise(col("symbol")))


def clean_labels(lines: DataFrame) -> DataFrame:
    """Trim the secondary broker's padded text columns and replace null descriptions with an empty string."""
    trimmed_columns = {
        name: _by_broker(col(name), strip(name))
        for name in ("account_name", "symbol", "description")
    }
    return lines.withColumns(trimmed_columns).fillna({"description": ""})


def parse_amounts(lines: DataFrame) -> DataFrame:
    """Parse quantity, market value and cost basis as numbers. Unknown values become null."""
    column_types = {"quantity": QUANTITY, "market_value": MONEY, "cost_basis": MONEY}
    return lines.withColumns(
        {name: clean_money(col(name), dtype) for name, dtype in column_types.items()}
    )


def zero_unknown_amounts(positions: DataFrame) -> DataFrame:
    """Replace null quantities and market values with 0."""
    return positions.withColumns(
        {
            "quantity": coalesce_to_zero("quantity", QUANTITY),
            "market_value": coalesce_to_zero("market_value"),
        }
    )


def backfill_cost_basis(positions: DataFrame) -> DataFrame:
    """Default a null cost basis to market value, giving zero gain. An actual 0 (e.g. granted shares) is preserved."""
    return positions.withColumn("cost_basis", coalesce("cost_basis", "market_value"))


def filter_position_lines(
    lines: DataFrame,
    account_filters: DataFrame,
    rules: PortfolioRules = PORTFOLIO_RULES,
) -> DataFrame:
    """Filter raw lines to holdings in allowed accounts. The allow-list applies to the secondary broker only."""
    holdings = drop_non_holdings(lines, rules)
    allowed_secondary = filter_accounts(
        filter_by_broker(holdings, SECONDARY), account_filters
    )
    return union_positions(filter_by_broker(holdings, PRIMARY), allowed_secondary)


def _typed(lines: DataFrame, rules: PortfolioRules) -> DataFrame:
    return (
        lines.transform(canonicalize_cash, rules)
        .transform(clean_labels)
        .transform(parse_amounts)
        .transform(zero_unknown_amounts)
        .transform(backfill_cost_basis)
    )


def conform_positions(
    lines: DataFrame,
    account_filters: DataFrame,
    rules: PortfolioRules = PORTFOLIO_RULES,
) -> DataFrame:
    """Filter, clean and parse `position_lines`. Extra columns pass through unchanged."""
    return _typed(filter_position_lines(lines, account_filters, rules), rules)


def parse_position_lines(
    lines: DataFrame, rules: PortfolioRules = PORTFOLIO_RULES
) -> DataFrame:
    """Clean and parse all lines without filtering, and add an `is_holding` flag."""
    return _typed(
        lines.withColumn("is_holding", _is_holding(rules).eqNullSafe(True)), rules
    )


def split_valid_and_rejected(
    parsed_lines: DataFrame, account_filters: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split the output of `parse_position_lines` into valid rows (those `conform_positions` keeps) and rejected rows.

    Rejected rows have a `reason`: `no_holding` for non-holdings, or `not_listed` for accounts not on the allow-list.
    """
    primary_lines, secondary_lines = (
        filter_by_broker(parsed_lines.filter("is_holding"), broker)
        for broker in (PRIMARY, SECONDARY)
    )
    non_holdings = parsed_lines.filter(~col("is_holding")).withColumn(
        "reason", lit("no_holding")
    )
    unlisted = _join_allow_list(
        secondary_lines, account_filters, "left_anti"
    ).withColumn("reason", lit("not_listed"))
    return union_positions(
        primary_lines, filter_accounts(secondary_lines, account_filters)
    ), non_holdings.unionByName(unlisted)


def reconcile_position_totals(
    lines: DataFrame, rules: PortfolioRules = PORTFOLIO_RULES
) -> DataFrame:
    """Reconcile the summed market value of each primary broker account against its reported total line."""
    parsed_lines = zero_unknown_amounts(
        parse_amounts(filter_by_broker(lines, PRIMARY).dropna(subset="account_name"))
    )
    is_total = col("symbol") == rules.total_symbol
    account_totals = parsed_lines.groupBy(
        "household_id", "exported_at", "account_name"
    ).agg(
        as_money(F.sum(when(is_total, col("market_value")))).alias("reported"),
        total(when(~is_total, col("market_value"))).alias("computed"),
    )
    difference = as_money(col("computed") - col("reported"))
    status = (
        when(isnull("reported"), "no_total")
        .when(difference == 0, "match")
        .otherwise("mismatch")
    )
    return account_totals.withColumns({"difference": difference, "status": status})
