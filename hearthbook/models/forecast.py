"""Forecast monthly spending as a household's median month multiplied by a seasonal index shared by all households.

Both are estimated with medians, so they are robust to a single exceptional purchase.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    broadcast,
    col,
    collect_list,
    count,
    get,
    lit,
    median,
    percentile_approx,
    posexplode,
    size,
    sort_array,
    struct,
)

from hearthbook.models.evaluation import ModelResult
from hearthbook.toolkit.scratch import materialize

# Household count at which the seasonal index gets half weight. With few households the index is mostly noise.
_SHRINKAGE_HOUSEHOLDS = 20


def forecast_monthly_spending(
    monthly_flow_df: DataFrame, year: int, months: int = 6
) -> ModelResult:
    """Forecast the first `months` of `year` for households with spending in every month of the prior year.

    The forecast uses only data from the prior year. The naive baseline carries that year's December forward.
    """
    expenses_df = materialize(
        monthly_flow_df.select("household_id", "month", "expense")
    )
    expense_history = sort_array(
        collect_list(struct("month", col("expense").cast("double").alias("spent")))
    )["spent"]
    history_df = (
        expenses_df.filter((F.year("month") == year - 1) & (col("expense") > 0))
        .groupBy("household_id")
        .agg(expense_history.alias("history"), median("expense").alias("level"))
        .filter(size("history") == 12)
    )
    household_months_df = history_df.select(
        "household_id",
        "level",
        get("history", 11).alias("december"),
        posexplode(F.slice("history", 1, months)).alias("months_ahead", "year_before"),
    )
    seasonal_weight = count("*") / (count("*") + _SHRINKAGE_HOUSEHOLDS)
    median_ratio = percentile_approx(col("year_before") / col("level"), 0.5)
    # Safe to broadcast: at most one row per calendar month.
    seasonality_df = broadcast(
        household_months_df.groupBy("months_ahead").agg(
            F.pow(median_ratio, seasonal_weight).alias("season")
        )
    )
    forecasts_df = materialize(
        household_months_df.join(seasonality_df, "months_ahead")
        .withColumn("month", add_months(lit(date(year, 1, 1)), "months_ahead"))
        .join(
            expenses_df.withColumnRenamed("expense", "actual"),
            ["household_id", "month"],
            "left",
        )
        .select(
            "household_id",
            "month",
            (col("level") * col("season")).alias("forecast"),
            "actual",
            "december",
        )
    )
    metrics_df = forecasts_df.agg(
        lit("median_absolute_error").alias("metric"),
        count("actual").alias("held_out"),
        percentile_approx(F.abs(col("forecast") - col("actual")), 0.5).alias("score"),
        percentile_approx(F.abs(col("december") - col("actual")), 0.5).alias(
            "baseline"
        ),
    )
    return ModelResult(forecasts_df.drop("december"), metrics_df)
