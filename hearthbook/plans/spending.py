"""Queries on the loaded bank transactions.

Queries that accept a `store_dir` can read from the bucketed table that `bucket_transactions` writes there. Passing a
`household_id` filters to one household and reads only its bucket of that table.
"""

from pyspark.sql import DataFrame, SparkSession

from hearthbook.models import anomalies
from hearthbook.operators import (
    cash_flow,
    categories,
    charges,
    outliers,
    peers,
    transactions,
)
from hearthbook.plans.books import Spending
from hearthbook.sources.mapping_files import TYPES, own_lookup, read_mapping
from hearthbook.toolkit.scratch import materialize


def infer_target_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the budget year of each loaded export and whether the export is valid."""
    return Spending(spark, data_dir).exports


def export_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each export against the one it superseded, reporting additions and removals."""
    pipeline = Spending(spark, data_dir, reused=["exports"])
    return transactions.export_revisions(pipeline.lines, pipeline.exports)


def monthly_summary(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    household_id: int | None = None,
) -> DataFrame:
    """Summarise each household's year by type, category and month, with subtotals, in report order."""
    pipeline = Spending(
        spark,
        data_dir,
        store_dir=store_dir,
        household_id=household_id,
        reused=["pivot"],
    )
    return categories.monthly_summary(pipeline.pivot, pipeline.year_sizes)


def unmapped_categories(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    household_id: int | None = None,
) -> DataFrame:
    """Find categories missing from the type lookup, with their transaction counts and amounts."""
    pipeline = Spending(spark, data_dir, store_dir=store_dir, household_id=household_id)
    return categories.add_year_totals(categories.unmapped_categories(pipeline.pivot))


def suggest_category_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match each unmapped category name to the most likely mapped category."""
    pipeline = Spending(spark, data_dir)
    return categories.suggest_category_matches(
        pipeline.pivot, pipeline.table("category_types")
    )


def mapping_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the transactions whose type would change under a household's category override file."""
    pipeline = Spending(spark, data_dir)
    mapping_entries = materialize(read_mapping(pipeline.table("inbox_files"), [TYPES]))
    return categories.mapping_change_impact(
        pipeline.pivot, own_lookup(mapping_entries, TYPES)
    )


def abnormal_transactions(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    household_id: int | None = None,
) -> DataFrame:
    """Find expense and income transactions that are unusually large for their category, ranked largest first."""
    pipeline = Spending(spark, data_dir, store_dir=store_dir, household_id=household_id)
    abnormal = outliers.find_abnormal_transactions(
        pipeline.tagged, year_sizes=pipeline.year_sizes
    )
    return outliers.rank_outliers(abnormal, pipeline.year_sizes)


def approx_outlier_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's outlier threshold from an approximate median."""
    return outliers.approx_outlier_bounds(Spending(spark, data_dir).tagged)


def monthly_cash_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute income, expense and savings rate by month, with a trailing twelve-month rate."""
    return cash_flow.monthly_cash_flow(Spending(spark, data_dir).tagged)


def year_to_date_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each category's year-to-date spending with the same period of the prior year."""
    return charges.year_to_date_comparison(Spending(spark, data_dir).tagged)


def duplicate_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find charges that appear more than once on the same day."""
    return charges.duplicate_charges(Spending(spark, data_dir).tagged)


def recurring_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each household's monthly bills and subscriptions."""
    return charges.recurring_charges(Spending(spark, data_dir).tagged)


def match_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each outgoing transfer to the incoming transfer in another account, if there is one."""
    return charges.match_transfers(Spending(spark, data_dir).tagged)


def peer_spending_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each household's spending per category against all households."""
    return peers.peer_spending_ranks(Spending(spark, data_dir).tagged)


def approx_spending_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of charge amounts per category across all households."""
    return peers.approx_spending_percentiles(Spending(spark, data_dir).tagged)


def approx_category_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of households and descriptions per category."""
    return peers.approx_category_reach(Spending(spark, data_dir).tagged)


def learn_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each transaction's anomaly score within its household, based on payee, timing and amount."""
    return anomalies.compute_anomaly_scores(Spending(spark, data_dir).tagged)


def compare_alert_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall of the median rule and the anomaly score, using household reviews as labels."""
    pipeline = Spending(spark, data_dir)
    verdicts = anomalies.get_latest_verdicts(
        pipeline.table("transaction_reviews"), pipeline.years
    )
    abnormal = outliers.find_abnormal_transactions(
        pipeline.tagged, year_sizes=pipeline.year_sizes
    )
    return anomalies.compare_alert_rules(
        verdicts, abnormal, anomalies.compute_anomaly_scores(pipeline.tagged)
    )
