"""Model training jobs. Each returns its predictions and records evaluation metrics on held-out data."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hearthbook.jobs.outputs import MODEL_QUALITY, SEGMENT_CENTRES
from hearthbook.models import (
    budget_aliases,
    category_types,
    forecast,
    segments,
    symbol_allocations,
    transaction_categories,
)
from hearthbook.models.evaluation import ModelResult
from hearthbook.operators import cash_flow, prices
from hearthbook.plans.books import Budgets, Market, Spending
from hearthbook.rules import DEFAULT_AS_OF
from hearthbook.sources.tables import read_table
from hearthbook.toolkit.frames import create_local_df
from hearthbook.toolkit.scratch import resolve_output_folder

_logger = logging.getLogger(__name__)


def _report_model_quality(
    model_name: str, result: ModelResult, output_dir: str | None
) -> DataFrame:
    spark = result.quality.sparkSession
    metrics_row = (model_name, *result.quality.first())
    _logger.info(
        "%s: %s on %s held-out rows is %s, against %s for the baseline.", *metrics_row
    )
    MODEL_QUALITY.merge(
        resolve_output_folder(spark, output_dir),
        create_local_df(spark, [metrics_row], MODEL_QUALITY.schema),
    )
    return result.predictions


def learn_transaction_categories(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Predict a category for each current-year transaction, using a model trained on prior years."""
    result = transaction_categories.predict_transaction_categories(
        Spending(spark, data_dir).tagged, as_of.year
    )
    return _report_model_quality("transaction_categories", result, output_dir)


def learn_category_types(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify each household's categories as Expense, Income or Transfer, primarily to label unmapped ones."""
    result = category_types.predict_category_types(Spending(spark, data_dir).tagged)
    return _report_model_quality("category_types", result, output_dir)


def suggest_budget_aliases(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Suggest a budget line for each unbudgeted category, based on other households' aliases."""
    pipeline = Budgets(spark, data_dir)
    result = budget_aliases.suggest_budget_aliases(
        pipeline.resolved, pipeline.budget_lines
    )
    return _report_model_quality("budget_aliases", result, output_dir)


def learn_symbol_allocations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Predict an asset class for each watchlist symbol, primarily to label unmapped ones."""
    pipeline = Market(spark, data_dir, as_of=as_of)
    result = symbol_allocations.learn_symbol_allocations(
        prices.daily_returns(pipeline.panel, as_of),
        pipeline.monthly,
        read_table(spark, data_dir, "allocation_map"),
    )
    return _report_model_quality("symbol_allocations", result, output_dir)


def forecast_monthly_spending(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Forecast each household's spending for the first half of the current year and return it alongside actuals."""
    cash_flow_df = cash_flow.monthly_cash_flow(Spending(spark, data_dir).tagged)
    return _report_model_quality(
        "monthly_spending",
        forecast.forecast_monthly_spending(cash_flow_df, as_of.year),
        output_dir,
    )


def spending_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster households by spending mix, write each segment's centroid and size, and return the assignments."""
    segmentation = segments.spending_segments(Spending(spark, data_dir).tagged)
    SEGMENT_CENTRES.replace(
        resolve_output_folder(spark, output_dir), segmentation.centres
    )
    return segmentation.members
