"""Queries on the budget sheets, on their own and combined with the loaded transactions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hearthbook.models import outlook
from hearthbook.operators import allocation, budget, valuation
from hearthbook.operators import cash_flow as flows
from hearthbook.plans.books import Budgets, Market, PortfolioPipeline, Sheets
from hearthbook.rules import DEFAULT_AS_OF
from hearthbook.sources import budget_sheets
from hearthbook.toolkit.frames import run_concurrently


def validate_budget_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find issues in each budget sheet that would block an update or misallocate amounts."""
    pipeline = Sheets(spark, data_dir)
    return budget_sheets.validate_budget_sheets(pipeline.sheets, pipeline.layouts)


def cash_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute income, expense, net and savings rate for the latest five years of the sheets."""
    return flows.cash_flow(Sheets(spark, data_dir).ledger)


def ledger_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each budget line's latest five years into columns."""
    return flows.ledger_by_year(Sheets(spark, data_dir).ledger)


def resolve_budget_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each category to its budget line, with the reason for the match."""
    return Budgets(spark, data_dir).resolved.drop("in_year_count")


def budget_rollup(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    household_id: int | None = None,
) -> DataFrame:
    """Aggregate transaction amounts by year and budget line."""
    return Budgets(
        spark, data_dir, store_dir=store_dir, household_id=household_id
    ).rollup


def budget_update_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger cells that an update would change, for review before the sheets are replaced."""
    pipeline = Budgets(spark, data_dir)
    return budget.budget_update_review(
        *run_concurrently(spark, lambda: pipeline.ledger, lambda: pipeline.rollup)
    )


def updated_budget_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a copy of `budget_sheets` with every loaded year filled in, to replace the working copy after review."""
    pipeline = Budgets(spark, data_dir, reused=["rollup"])
    return budget_sheets.apply_rollup_to_sheets(
        pipeline.sheets, pipeline.layouts, pipeline.rollup
    )


def latest_year_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each household's cash flow for the latest year of its updated ledger."""
    return flows.latest_year_review(
        flows.cash_flow(Budgets(spark, data_dir).updated_ledger)
    )


def household_overview(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compare each household's portfolio value and income with its spending in the last full year."""
    portfolio_pipeline = PortfolioPipeline(spark, data_dir)
    budget_pipeline = Budgets(spark, data_dir)
    holdings, ledger = run_concurrently(
        spark,
        lambda: portfolio_pipeline.holdings,
        lambda: budget_pipeline.updated_ledger,
    )
    return flows.household_overview(
        allocation.portfolio_kpis(holdings), ledger, as_of.year - 1
    )


def portfolio_outlook(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Estimate the probability that each portfolio covers the last full year's spending for up to ten years."""
    portfolio_pipeline = PortfolioPipeline(spark, data_dir, reused=["holdings"])
    budget_pipeline = Budgets(spark, data_dir)
    market = Market(spark, data_dir, as_of=as_of)
    holdings, ledger, recent_returns = run_concurrently(
        spark,
        lambda: portfolio_pipeline.holdings,
        lambda: budget_pipeline.updated_ledger,
        lambda: market.recent_returns,
    )
    overview = flows.household_overview(
        allocation.portfolio_kpis(holdings), ledger, as_of.year - 1
    )
    return outlook.portfolio_outlook(
        overview, valuation.portfolio_returns(holdings, recent_returns)
    )
