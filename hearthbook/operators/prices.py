"""Build a panel of closing prices on a shared trading calendar from raw price downloads.

Downloads are first deduplicated to one row per symbol and day (or month). After that, the row count per symbol
and the calendar size are bounded by the requested period, regardless of input size.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    date_sub,
    explode,
    isnull,
    lag,
    last,
    last_day,
    lead,
    lit,
    max_by,
    sequence,
    struct,
    trunc,
    when,
)

from hearthbook.functions.dates import month_starts
from hearthbook.functions.numbers import is_finite, simple_return
from hearthbook.toolkit.frames import create_local_df, union_by_name
from hearthbook.toolkit.joins import join_lookup
from hearthbook.toolkit.scratch import materialize


def filter_valid_prices(downloads: DataFrame) -> DataFrame:
    """Keep rows with a finite close, so that an invalid value never overwrites an earlier close."""
    return downloads.filter(is_finite("close"))


def merge_price_updates(downloads: DataFrame) -> DataFrame:
    """Deduplicate to one row per symbol and day, keeping the most recently fetched valid close.

    `versions` counts the day's valid rows, so drop exact duplicates first if that count matters.
    """
    return (
        filter_valid_prices(downloads)
        .groupBy("symbol", "price_date")
        .agg(
            max_by("close", "fetched_at").alias("close"),
            F.max("fetched_at").alias("fetched_at"),
            count("*").alias("versions"),
        )
    )


def latest_close_by_month(downloads: DataFrame) -> DataFrame:
    """Return the last valid close per symbol and month, using the latest fetch. Supports streaming input."""
    latest = F.max(struct("price_date", "fetched_at", "close")).alias("latest")
    monthly_closes = (
        filter_valid_prices(downloads)
        .groupBy("symbol", last_day("price_date").alias("month_end"))
        .agg(latest)
    )
    return monthly_closes.select("symbol", "month_end", "latest.*")


def get_watched_symbols(watchlists: DataFrame) -> DataFrame:
    """Return the symbol universe: the distinct symbols across all watchlists, without normalization."""
    return watchlists.select("symbol").dropna().distinct()


def _filter_to_period(downloads: DataFrame, start: date, as_of: date) -> DataFrame:
    return downloads.filter((col("price_date") >= start) & (col("price_date") < as_of))


def scan_prices(
    downloads: DataFrame, universe: DataFrame, start: date, as_of: date
) -> DataFrame:
    """Build the price panel: one close per watched symbol and day, from `start` (inclusive) to `as_of` (exclusive).

    The watchlist semi join runs first. If it needs a shuffle, the daily aggregation and any downstream window
    by symbol reuse that partitioning.
    """
    watched_prices = _filter_to_period(downloads, start, as_of).join(
        universe, "symbol", "left_semi"
    )
    return merge_price_updates(watched_prices).select("symbol", "price_date", "close")


def get_prices_as_of(closes: DataFrame, symbol_dates: DataFrame) -> DataFrame:
    """As-of join each distinct (symbol, day) to its `price`: the latest positive close on or before it, or null."""
    positive_closes = closes.filter(col("close") > 0).select(
        "symbol", col("price_date").alias("day"), "close"
    )
    timeline = union_by_name(
        positive_closes, symbol_dates.distinct().withColumn("is_asked", lit(True))
    )
    as_of_window = Window.partitionBy("symbol").orderBy("day", "is_asked")
    priced = timeline.withColumn(
        "price", last("close", ignorenulls=True).over(as_of_window)
    )
    return priced.filter("is_asked").select("symbol", "day", "price")


def _forward_fill_closes(panel: DataFrame, as_of: date) -> DataFrame:
    """Forward-fill each close over the trading calendar, keeping its original date in `close_date`."""
    date_window = Window.partitionBy("symbol").orderBy("close_date")
    closes = panel.withColumnRenamed("price_date", "close_date").withColumns(
        {
            "previous_close": lag("close").over(date_window),
            "next_date": lead("close_date").over(date_window),
        }
    )
    fill_dates = sequence("close_date", date_sub(coalesce("next_date", lit(as_of)), 1))
    # Safe to broadcast: at most one row per day of the period. The dropna removes nothing, but referencing `close`
    # gives both join branches the same scan and shuffle, so Spark reuses the exchange.
    calendar = broadcast(panel.dropna(subset="close").select("price_date").distinct())
    return closes.withColumn("price_date", explode(fill_dates)).join(
        calendar, "price_date", "left_semi"
    )


def daily_returns(panel: DataFrame, as_of: date) -> DataFrame:
    """Compute daily returns on the panel's calendar. Missing closes are forward-filled (`carried`) with a return of 0."""
    is_forward_filled = col("price_date") != col("close_date")
    previous_close = when(is_forward_filled, col("close")).otherwise(
        col("previous_close")
    )
    daily_return = simple_return("close", previous_close).alias("daily_return")
    return _forward_fill_closes(panel, as_of).select(
        "symbol",
        "price_date",
        "close",
        is_forward_filled.alias("carried"),
        daily_return,
    )


def price_gaps(panel: DataFrame, as_of: date) -> DataFrame:
    """Find runs of consecutive trading days on which a symbol has no close. `still_open` flags ongoing gaps."""
    return (
        _forward_fill_closes(panel, as_of)
        .filter(col("price_date") != col("close_date"))
        .groupBy("symbol", "close_date", isnull("next_date").alias("still_open"))
        .agg(
            F.min("price_date").alias("gap_start"),
            F.max("price_date").alias("gap_end"),
            count("*").alias("missing_days"),
        )
        .select("symbol", "gap_start", "gap_end", "missing_days", "still_open")
    )


def month_end_prices(
    downloads: DataFrame, universe: DataFrame, start: date, as_of: date
) -> DataFrame:
    """Resample to one row per watched symbol and month, from the symbol's first close to the panel's last month.

    `anchor_date` is the panel's last trading day on or before month end. `close` is the symbol's close on that
    day, forward-filled from the previous month if missing. `own_close` is the symbol's latest close regardless of
    the anchor date, which suits panels that mix exchanges with different holidays.
    """
    monthly_closes = latest_close_by_month(
        _filter_to_period(downloads, start, as_of)
    ).drop("fetched_at")
    watched_closes = materialize(
        join_lookup(monthly_closes, universe, ["symbol"], "left_semi")
    )
    # Safe to collect: at most one date per month of the period.
    anchor_dates = sorted(
        day
        for _, day in watched_closes.groupBy("month_end")
        .agg(F.max("price_date"))
        .collect()
    )
    last_date = max(anchor_dates, default=start)
    anchor_end_dates = [
        day.replace(day=1) - timedelta(days=1) for day in anchor_dates[1:]
    ] + [last_date]
    anchors = create_local_df(
        watched_closes.sparkSession,
        zip(anchor_dates, anchor_end_dates),
        "anchor_date date, until date",
    )
    anchor_by_month = anchors.select(
        "anchor_date", explode(month_starts("anchor_date", "until")).alias("month")
    )

    next_close_date = lead("price_date").over(
        Window.partitionBy("symbol").orderBy("price_date")
    )
    symbol_months = (
        watched_closes.withColumn(
            "until",
            coalesce(date_sub(trunc(next_close_date, "month"), 1), lit(last_date)),
        )
        .withColumn("month", explode(month_starts("price_date", "until")))
        .join(broadcast(anchor_by_month), "month")
    )
    anchor_close = when(col("price_date") == col("anchor_date"), col("close"))
    filled_close = last(anchor_close, ignorenulls=True).over(
        Window.partitionBy("symbol").orderBy("month")
    )
    resampled = symbol_months.withColumns(
        {
            "month_end": last_day("month"),
            "own_close": col("close"),
            "close": filled_close,
        }
    )
    return resampled.select("symbol", "month_end", "anchor_date", "close", "own_close")


def max_drawdown(panel: DataFrame, tolerance: float = 1e-12) -> DataFrame:
    """Compute each symbol's maximum drawdown with its peak, trough and recovery dates.

    Drawdowns within `tolerance` of the maximum are treated as ties, and the earliest is reported.
    """
    symbol_window = Window.partitionBy("symbol")
    cumulative_window = symbol_window.orderBy("price_date").rowsBetween(
        Window.unboundedPreceding, 0
    )
    # Running maximum of the close, with ties broken by earliest date.
    peak = F.min(struct((-col("close")).alias("order"), "price_date", "close")).over(
        cumulative_window
    )
    is_trough = (col("drawdown") < 0) & (col("fall") - col("drawdown") <= tolerance)
    drawdowns = (
        panel.filter(col("close") > 0)
        .withColumn("peak", peak)
        .withColumn("fall", col("close") / col("peak.close") - 1)
        .withColumn("drawdown", F.min("fall").over(symbol_window))
        .withColumn(
            "trough",
            F.min(when(is_trough, struct("price_date", "peak"))).over(symbol_window),
        )
    )
    trough_date = col("trough.price_date")
    has_recovered = (col("price_date") > trough_date) & (
        col("close") >= col("trough.peak.close")
    )
    return drawdowns.groupBy(
        "symbol",
        "drawdown",
        col("trough.peak.price_date").alias("peak_date"),
        trough_date.alias("trough_date"),
    ).agg(F.min(when(has_recovered, col("price_date"))).alias("recovery_date"))
