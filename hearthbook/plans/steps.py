"""Intermediate steps of the larger jobs, exposed as standalone queries for debugging their results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from hearthbook.functions import numbers
from hearthbook.functions.text import account_key
from hearthbook.operators import (
    allocation,
    budget,
    cash_flow,
    categories,
    dividends,
    holdings,
    income,
    positions,
    transactions,
)
from hearthbook.plans.books import Budgets, Market, PortfolioPipeline, Sheets, Spending
from hearthbook.rules import CASH, PRIMARY, SECONDARY
from hearthbook.sources.tables import read_table
from hearthbook.toolkit.frames import union_by_name


def drop_non_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter totals, footnotes and pending activity out of the position lines."""
    return positions.drop_non_holdings(read_table(spark, data_dir, "position_lines"))


def filter_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the secondary broker's lines by each household's account allow-list."""
    pipeline = PortfolioPipeline(spark, data_dir)
    return positions.filter_accounts(
        pipeline.lines(SECONDARY), pipeline.table("account_filters")
    )


def canonicalize_cash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines classified as cash, by broker and raw symbol."""
    pipeline = PortfolioPipeline(spark, data_dir)
    lines = positions.filter_position_lines(
        pipeline.table("position_lines"), pipeline.table("account_filters")
    )
    cash_lines = positions.canonicalize_cash(
        lines.withColumn("written", col("symbol"))
    ).filter(col("symbol") == CASH)
    return cash_lines.groupBy("broker", "written").agg(count("*").alias("line_count"))


def clean_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the numeric columns of each position line, using null for unknown values."""
    return positions.parse_amounts(read_table(spark, data_dir, "position_lines"))


def backfill_cost_basis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return positions that show no gain because their missing cost basis was backfilled with their market value."""
    pipeline = PortfolioPipeline(spark, data_dir)
    return pipeline.conform(
        pipeline.table("position_lines").filter(
            numbers.clean_money(col("cost_basis")).isNull()
        )
    )


def clean_income_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each projected payment with its parsed amount and account key."""
    return income.clean_payments(read_table(spark, data_dir, "income_lines"))


def account_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct primary broker account name with the join key that matches income to positions."""
    pipeline = PortfolioPipeline(spark, data_dir)
    lines = union_by_name(pipeline.lines(PRIMARY), pipeline.table("income_lines"))
    account_names = lines.select("household_id", "account_name").dropna().distinct()
    return account_names.withColumn("account_key", account_key("account_name"))


def classify_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account in the holdings with its type and total market value."""
    classified_positions = holdings.classify_accounts(
        PortfolioPipeline(spark, data_dir).current_positions
    )
    total_value = numbers.total("market_value").alias("market_value")
    return classified_positions.groupBy(
        "household_id", "account_name", "account_type"
    ).agg(total_value)


def normalize_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's asset class and the allocation map line that determines it."""
    return holdings.build_allocation_lookup(
        read_table(spark, data_dir, "allocation_map")
    )


def unrealized_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each holding with its unrealised gain."""
    return allocation.add_unrealized_gain(PortfolioPipeline(spark, data_dir).holdings)


def allocation_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset class's share of its household's value and income."""
    return allocation.allocation_shares(PortfolioPipeline(spark, data_dir).holdings)


def calendar_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loaded transaction's parsed date fields, to help locate the line that invalidates an export."""
    return transactions.extract_calendar_fields(Spending(spark, data_dir).lines)


def monthly_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each household's category amounts by month, without subtotals."""
    return Spending(spark, data_dir).pivot.drop("in_year_count", "txn_count", "net")


def format_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the monthly summary for display, in whole dollars with outflows in parentheses."""
    pipeline = Spending(spark, data_dir)
    return categories.format_report(
        categories.monthly_summary(pipeline.pivot, pipeline.year_sizes)
    )


def budget_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert expense and income transactions to the ledger's sign convention, where spending is positive."""
    return budget.to_budget_amounts(Spending(spark, data_dir).tagged, "amount")


def unbudgeted_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find categories that have neither an alias nor a budget line with the same name."""
    return budget.find_unbudgeted_categories(Budgets(spark, data_dir).resolved)


def ledger_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each sheet's lines by year."""
    return cash_flow.ledger_totals(Sheets(spark, data_dir).ledger)


def recent_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the ledger to the latest five years of each sheet."""
    return cash_flow.keep_recent_years(
        Sheets(spark, data_dir).ledger, ["household_id", "txn_type", "row_no"]
    )


def ledger_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the years that are among the latest five in either of a household's sheets."""
    return cash_flow.cash_flow(Sheets(spark, data_dir).ledger).select(
        "household_id", "year"
    )


def cash_flow_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the sheets' yearly income, expense and net to long format for charting."""
    return cash_flow.cash_flow_series(
        cash_flow.cash_flow(Sheets(spark, data_dir).ledger)
    )


def scan_dividends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full dividend history of the watched symbols."""
    market = Market(spark, data_dir)
    return dividends.scan_dividends(market.dividend_payments, market.universe)
