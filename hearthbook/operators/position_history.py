"""Portfolio value, position changes and performance over time, derived from successive broker exports."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    get,
    greatest,
    isnotnull,
    isnull,
    lag,
    last,
    lead,
    least,
    lit,
    max_by,
    product,
    sequence,
    sort_array,
    struct,
    to_date,
    when,
)

from hearthbook.functions.dates import from_weekday_index, to_weekday_index
from hearthbook.functions.numbers import (
    QUANTITY,
    as_money,
    safe_ratio,
    coalesce_to_zero,
    total,
)
from hearthbook.operators.allocation import add_unrealized_gain
from hearthbook.operators.exports import number_exports, align_consecutive_exports
from hearthbook.operators.positions import POSITION_EXPORT_KEY, filter_by_broker
from hearthbook.operators.prices import get_prices_as_of
from hearthbook.rules import CASH, PRIMARY, SECONDARY
from hearthbook.toolkit.frames import repartition_by_keys, union_by_name
from hearthbook.toolkit.joins import join_lookup, join_salted
from hearthbook.toolkit.scratch import materialize, materialize_all

_WEEKDAYS_PER_BLOCK = 20


def position_exports(lines: DataFrame) -> DataFrame:
    """Return one row per export in `position_lines`, including exports that contain no holdings."""
    return (
        filter_by_broker(lines, PRIMARY, SECONDARY)
        .groupBy(*POSITION_EXPORT_KEY)
        .agg(count("*").alias("line_count"))
    )


def _get_last_export_per_day(exports: DataFrame) -> DataFrame:
    return exports.groupBy(
        "household_id", "broker", to_date("exported_at").alias("day")
    ).agg(
        F.max("exported_at").alias("exported_at"),
        max_by("line_count", "exported_at").alias("line_count"),
    )


def portfolio_value_history(positions: DataFrame, exports: DataFrame) -> DataFrame:
    """Return the reported portfolio value on each export date, using each broker's latest export as of that date."""
    export_totals = positions.groupBy(*POSITION_EXPORT_KEY).agg(
        total("market_value").alias("market_value"),
        total("cost_basis").alias("cost_basis"),
    )
    totals_struct = struct(
        coalesce_to_zero("market_value").alias("market_value"),
        coalesce_to_zero("cost_basis").alias("cost_basis"),
    )
    daily_totals = (
        _get_last_export_per_day(exports)
        .join(export_totals, list(POSITION_EXPORT_KEY), "left")
        .groupBy("household_id", col("day").alias("snapshot_date"))
        .agg(
            *[
                F.max(when(col("broker") == broker, totals_struct)).alias(broker)
                for broker in (PRIMARY, SECONDARY)
            ]
        )
    )
    # There is one row per day, so each window partition is bounded by the number of calendar days.
    date_window = Window.partitionBy("household_id").orderBy("snapshot_date")
    forward_filled = daily_totals.withColumns(
        {
            broker: last(broker, True).over(date_window)
            for broker in (PRIMARY, SECONDARY)
        }
    )
    combined_totals = [
        as_money(
            coalesce_to_zero(f"{PRIMARY}.{name}")
            + coalesce_to_zero(f"{SECONDARY}.{name}")
        ).alias(name)
        for name in ("market_value", "cost_basis")
    ]
    history = add_unrealized_gain(
        forward_filled.select("household_id", "snapshot_date", *combined_totals)
    )
    return history.withColumn(
        "value_change",
        as_money(col("market_value") - lag("market_value").over(date_window)),
    )


def position_changes(positions: DataFrame, exports: DataFrame) -> DataFrame:
    """Return the positions opened, closed, increased or reduced between a broker's consecutive exports."""
    partition_keys = ["household_id", "broker"]
    numbered_exports = materialize(
        number_exports(exports, partition_keys, ["exported_at"])
    )
    securities = positions.filter(col("symbol") != CASH)
    is_later = col("is_later")
    quantity = col("quantity")
    compared = (
        align_consecutive_exports(
            join_salted(securities, numbered_exports, POSITION_EXPORT_KEY)
        )
        .groupBy(*partition_keys, "export_no", "account_name", "symbol")
        .agg(
            F.sum(when(~is_later, quantity)).alias("old"),
            F.sum(when(is_later, quantity)).alias("new"),
        )
    )
    old_quantity = col("old")
    new_quantity = col("new")
    export_timestamps = numbered_exports.select(
        *partition_keys, "export_no", "exported_at", "previous_at"
    )
    changed = join_lookup(
        compared.filter(~old_quantity.eqNullSafe(new_quantity)),
        export_timestamps,
        [*partition_keys, "export_no"],
    )
    movement = (
        when(old_quantity.isNull(), "opened")
        .when(new_quantity.isNull(), "closed")
        .when(new_quantity > old_quantity, "increased")
    )
    return changed.select(
        *POSITION_EXPORT_KEY,
        "account_name",
        "symbol",
        "previous_at",
        movement.otherwise("reduced").alias("movement"),
        coalesce_to_zero(old_quantity, QUANTITY).alias("old_quantity"),
        coalesce_to_zero(new_quantity, QUANTITY).alias("new_quantity"),
    )


def _revalue_previous_holdings(
    previous_holdings: DataFrame, closes: DataFrame
) -> DataFrame:
    """For each export, value the previous holdings as reported (`start_value`) and at export-date prices (`held_value`)."""
    holdings = previous_holdings.withColumns(
        {"start_day": to_date("previous_at"), "end_day": to_date("exported_at")}
    )
    boundary_dates = explode(array("start_day", "end_day")).alias("day")
    prices = materialize(
        get_prices_as_of(
            closes,
            holdings.filter(col("symbol") != CASH).select("symbol", boundary_dates),
        )
    )
    for boundary in ("start", "end"):
        holdings = join_lookup(
            holdings,
            prices.toDF("symbol", f"{boundary}_day", f"{boundary}_price"),
            ["symbol", f"{boundary}_day"],
        )
    held_value = col("value").cast("double") * coalesce(
        col("end_price") / col("start_price"), lit(1.0)
    )
    return holdings.groupBy(*POSITION_EXPORT_KEY).agg(
        F.sum("value").alias("start_value"), F.sum(held_value).alias("held_value")
    )


def portfolio_performance(
    positions: DataFrame, exports: DataFrame, closes: DataFrame
) -> DataFrame:
    """Decompose the value change between a broker's consecutive exports into market return and net cash flow.

    `held_value` is the buy-and-hold value of the previous positions; cash and unpriced symbols keep their reported
    value. `net_flow` is the remaining change, including dividends. `growth` compounds the market return over all
    periods to date, skipping periods without a positive starting value.
    """
    partition_keys = ["household_id", "broker"]
    periods, symbol_values = materialize_all(
        number_exports(exports, partition_keys, ["exported_at"])
        .select(*POSITION_EXPORT_KEY, "previous_at")
        .dropna(),
        positions.groupBy(*POSITION_EXPORT_KEY, "symbol").agg(
            F.sum("market_value").alias("value")
        ),
    )
    previous_values = symbol_values.withColumnRenamed("exported_at", "previous_at")
    start_totals = _revalue_previous_holdings(
        join_lookup(
            previous_values, periods, [*partition_keys, "previous_at"], "inner"
        ),
        closes,
    )
    end_totals = symbol_values.groupBy(*POSITION_EXPORT_KEY).agg(
        F.sum("value").alias("end_value")
    )
    start_value = coalesce_to_zero("start_value")
    end_value = coalesce_to_zero("end_value")
    held_value = coalesce_to_zero("held_value", "double")
    cumulative_window = Window.partitionBy(*partition_keys).orderBy("exported_at")
    return (
        periods.join(start_totals, list(POSITION_EXPORT_KEY), "left")
        .join(end_totals, list(POSITION_EXPORT_KEY), "left")
        .select(
            *POSITION_EXPORT_KEY,
            "previous_at",
            start_value.alias("start_value"),
            end_value.alias("end_value"),
            held_value.alias("held_value"),
            (end_value - held_value).alias("net_flow"),
            product(safe_ratio(held_value, start_value, otherwise=1.0))
            .over(cumulative_window)
            .alias("growth"),
        )
    )


def _weekday_block(weekday_index: Column) -> Column:
    return floor(weekday_index / _WEEKDAYS_PER_BLOCK).cast("int")


def _add_validity_end(
    df: DataFrame, partition_keys: list[str], end_index: Column
) -> DataFrame:
    """Add `until`, the last weekday before the next row's `since` or `end_index`, and drop empty intervals."""
    next_since = lead("since").over(Window.partitionBy(*partition_keys).orderBy("day"))
    return df.withColumn("until", least(next_since, end_index) - 1).filter(
        col("since") <= col("until")
    )


def _build_close_blocks(
    closes: DataFrame, symbol_start_indexes: DataFrame, end_index: Column
) -> DataFrame:
    """Collect forward-filled positive `closes` into one array per symbol and block, by weekday from `priced_since`."""
    positive_closes = closes.filter(col("close") > 0).select(
        "symbol", col("price_date").alias("day"), "close"
    )
    valid_from = greatest(to_weekday_index("day"), "needed_since")
    price_intervals = _add_validity_end(
        positive_closes.join(symbol_start_indexes, "symbol").withColumn(
            "since", valid_from
        ),
        ["symbol"],
        end_index,
    )
    daily_closes = price_intervals.select(
        "symbol", "close", explode(sequence("since", "until")).alias("weekday")
    )
    return daily_closes.groupBy(
        "symbol", _weekday_block(col("weekday")).alias("block")
    ).agg(
        F.min("weekday").alias("priced_since"),
        sort_array(collect_list(struct("weekday", "close")))["close"].alias("closes"),
    )


def daily_portfolio_value(
    positions: DataFrame, exports: DataFrame, closes: DataFrame, as_of: date
) -> DataFrame:
    """Value each portfolio on every weekday before `as_of`, using point-in-time positions and closes.

    Cash, lines without a quantity and symbols with no close to date keep their reported value. Positions are
    joined to prices in four-week blocks and exploded to daily rows only after the last shuffle, so the
    position-by-day rows are never shuffled.
    """
    end_index = to_weekday_index(lit(as_of))
    effective_exports = _get_last_export_per_day(exports).withColumn(
        "since", to_weekday_index("day")
    )
    export_intervals = materialize(
        _add_validity_end(effective_exports, ["household_id", "broker"], end_index)
    )
    can_be_priced = (col("symbol") != CASH) & (col("quantity") != 0)
    holdings = materialize(
        join_salted(positions, export_intervals, POSITION_EXPORT_KEY)
        .groupBy(
            "household_id",
            "since",
            "until",
            when(can_be_priced, col("symbol")).alias("symbol"),
        )
        .agg(
            F.sum("quantity").cast("double").alias("quantity"),
            F.sum("market_value").cast("double").alias("reported"),
            count("*").alias("lines"),
        )
    )
    blocks = explode(
        sequence(_weekday_block(col("since")), _weekday_block(col("until")))
    )
    securities = holdings.dropna(subset="symbol")
    symbol_start_indexes = securities.groupBy("symbol").agg(
        F.min("since").alias("needed_since")
    )
    price_blocks = _build_close_blocks(
        closes.filter(col("price_date") < as_of), symbol_start_indexes, end_index
    )
    priced = join_lookup(
        securities.withColumn("block", blocks), price_blocks, ["symbol", "block"]
    )
    # Union the export intervals so that days whose effective exports have no holdings still get a row.
    unpriced = union_by_name(
        holdings.filter(isnull("symbol")),
        export_intervals.select("household_id", "since", "until"),
    )

    block_start = col("block") * _WEEKDAYS_PER_BLOCK
    weekdays = sequence(
        greatest("since", block_start),
        least("until", block_start + _WEEKDAYS_PER_BLOCK - 1),
    )
    daily_holdings = (
        repartition_by_keys(
            union_by_name(priced, unpriced.withColumn("block", blocks)),
            "household_id",
            "block",
        )
        .withColumn("weekday", explode(weekdays))
        .withColumn("close", get("closes", col("weekday") - col("priced_since")))
    )
    daily_values = daily_holdings.groupBy("household_id", "block", "weekday").agg(
        total(coalesce(col("quantity") * col("close"), "reported"), "double").alias(
            "portfolio_value"
        ),
        total(when(isnotnull("close"), col("lines")), "bigint").alias("priced_lines"),
        total(when(isnull("close"), col("lines")), "bigint").alias("unpriced_lines"),
    )
    value_date = from_weekday_index(col("weekday")).alias("value_date")
    return daily_values.select(
        "household_id", value_date, "portfolio_value", "priced_lines", "unpriced_lines"
    )
