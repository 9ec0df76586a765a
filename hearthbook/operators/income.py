"""Projected annual income: reported by the primary broker, and imputed from its yields for the secondary."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lit,
    min_by,
    struct,
    when,
)

from hearthbook.functions.numbers import clean_income_amount, safe_ratio, total
from hearthbook.functions.text import account_key
from hearthbook.operators.positions import filter_by_broker, union_positions
from hearthbook.rules import CASH, PORTFOLIO_RULES, PRIMARY, SECONDARY, PortfolioRules
from hearthbook.toolkit.joins import join_lookup
from hearthbook.toolkit.scratch import materialize

_ACCOUNT_SYMBOL_KEY = ["household_id", "account_key", "symbol"]


def _parse_payments(income_lines: DataFrame, rules: PortfolioRules) -> DataFrame:
    is_cash = col("symbol").isin(*rules.income_cash_symbols)
    return income_lines.withColumns(
        {
            "symbol": when(is_cash, CASH).otherwise(col("symbol")),
            "amount": clean_income_amount("amount"),
            "account_key": account_key("account_name"),
        }
    )


def clean_payments(
    income_lines: DataFrame, rules: PortfolioRules = PORTFOLIO_RULES
) -> DataFrame:
    """Drop payments with a null account or symbol, parse amounts, normalize cash symbols and add `account_key`."""
    return _parse_payments(
        income_lines.dropna(subset=["account_name", "symbol"]), rules
    )


def aggregate_payments(
    income_lines: DataFrame, rules: PortfolioRules = PORTFOLIO_RULES
) -> DataFrame:
    """Aggregate like `income_by_account`, but keep payments with a null account or symbol, which match no position."""
    return (
        _parse_payments(income_lines, rules)
        .groupBy(*_ACCOUNT_SYMBOL_KEY)
        .agg(count("*").alias("payments"), total("amount").alias("annual_income"))
    )


def income_by_account(
    income_lines: DataFrame, rules: PortfolioRules = PORTFOLIO_RULES
) -> DataFrame:
    """Sum payments by household, account and symbol. Expects one export per household."""
    return aggregate_payments(
        income_lines.dropna(subset=["account_name", "symbol"]), rules
    )


def find_unmatched_income(account_income: DataFrame, positions: DataFrame) -> DataFrame:
    """Return the rows of `aggregate_payments` that match no primary position."""
    holdings = filter_by_broker(positions, PRIMARY).withColumn(
        "account_key", account_key("account_name")
    )
    return account_income.join(
        holdings.select(*_ACCOUNT_SYMBOL_KEY).distinct(),
        _ACCOUNT_SYMBOL_KEY,
        "left_anti",
    )


def match_income(primary_positions: DataFrame, account_income: DataFrame) -> DataFrame:
    """Return one row per account and symbol held at the primary broker, with its market value and reported income.

    An account may hold a symbol in several lots. To avoid double counting, `line_no` identifies the single lot
    credited with the income: the first by description, then by highest market value, then by file order.
    """
    lot_order = struct("description", -col("market_value"), "line_no")
    holdings = (
        primary_positions.withColumn("account_key", account_key("account_name"))
        .groupBy(*_ACCOUNT_SYMBOL_KEY)
        .agg(
            total("market_value").alias("market_value"),
            min_by("line_no", lot_order).alias("line_no"),
        )
    )
    return holdings.join(
        account_income.select(*_ACCOUNT_SYMBOL_KEY, "annual_income"),
        _ACCOUNT_SYMBOL_KEY,
        "left",
    )


def attach_income(primary_positions: DataFrame, matched_income: DataFrame) -> DataFrame:
    """Add the `annual_income` from `match_income` to each primary position, defaulting to 0."""
    income_by_line = matched_income.dropna(subset="annual_income").select(
        "household_id", "line_no", col("annual_income").cast("double")
    )
    with_income = primary_positions.join(
        income_by_line, ["household_id", "line_no"], "left"
    ).fillna({"annual_income": 0.0})
    return with_income.select(*primary_positions.columns, "annual_income")


def implied_yields(matched_income: DataFrame) -> DataFrame:
    """Compute income per dollar of market value for each household and symbol, across all primary accounts."""
    totals = matched_income.groupBy("household_id", "symbol").agg(
        total("market_value").alias("market_value"),
        total("annual_income").alias("annual_income"),
    )
    return totals.withColumn(
        "implied_yield", safe_ratio(col("annual_income"), col("market_value"), 0.0)
    )


def impute_income(
    secondary_positions: DataFrame,
    yields: DataFrame,
    rules: PortfolioRules = PORTFOLIO_RULES,
) -> DataFrame:
    """Add `annual_income` to secondary positions: market value times the household's yield for the symbol.

    Cash uses the proxy fund's yield, or the fallback rate if there is none. Other symbols without a yield get 0.
    """
    is_cash = col("symbol") == CASH
    lookup_symbol = when(is_cash, rules.cash_proxy_symbol).otherwise(col("symbol"))
    yield_lookup = yields.select(
        "household_id", col("symbol").alias("lender"), "implied_yield"
    )
    with_yield = join_lookup(
        secondary_positions.withColumn("lender", lookup_symbol),
        yield_lookup,
        ["household_id", "lender"],
    )
    rate = coalesce(
        "implied_yield", when(is_cash, rules.fallback_cash_yield).otherwise(0.0)
    )
    # A short position with zero yield produces -0.0; adding 0.0 normalizes it.
    return with_yield.select(
        *secondary_positions.columns,
        (col("market_value") * rate + 0.0).alias("annual_income")
    )


def estimate_income(
    positions: DataFrame,
    account_income: DataFrame,
    rules: PortfolioRules = PORTFOLIO_RULES,
) -> DataFrame:
    """Add `annual_income` to conformed positions. Expects one export per household and broker."""
    primary_positions = filter_by_broker(positions, PRIMARY)
    matched_income = materialize(match_income(primary_positions, account_income))
    imputed = impute_income(
        filter_by_broker(positions, SECONDARY), implied_yields(matched_income), rules
    )
    return union_positions(attach_income(primary_positions, matched_income), imputed)


def unmatched_income(
    primary_positions: DataFrame, account_income: DataFrame
) -> DataFrame:
    """Return the reported income that matches no primary position, with a `reason` column."""
    holdings = materialize(
        primary_positions.select(
            "household_id", account_key("account_name").alias("account_key"), "symbol"
        ).distinct()
    )
    accounts = holdings.select(
        "household_id", "account_key", lit(True).alias("knows_account")
    ).distinct()
    households = holdings.select(
        "household_id", lit(True).alias("has_positions")
    ).distinct()
    unmatched = account_income.join(holdings, _ACCOUNT_SYMBOL_KEY, "left_anti")
    with_flags = join_lookup(
        join_lookup(unmatched, accounts, ["household_id", "account_key"]),
        households,
        ["household_id"],
    )
    reason = (
        when(isnull("has_positions"), "no_positions")
        .when(isnull("knows_account"), "unknown_account")
        .otherwise("symbol_not_held")
    )
    return with_flags.select(*account_income.columns, reason.alias("reason"))
