"""Lots and realized gains, inferred from changes in each position's holding between consecutive exports.

With a position's shares numbered in purchase order, each lot is an interval of share numbers. Under FIFO, so is each
sale, and the quantity a sale takes from a lot is the overlap of their intervals. A single sweep over the interval
endpoints finds every overlap without joining lots to sales. Lines are aggregated first, so a window partition holds at
most one row per export, and a large account is partitioned by symbol.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    desc,
    explode,
    greatest,
    isnotnull,
    isnull,
    lag,
    last,
    lead,
    least,
    lit,
    struct,
    to_date,
    try_divide,
    unix_date,
    when,
    year,
)

from hearthbook.functions.numbers import QUANTITY
from hearthbook.operators.positions import POSITION_EXPORT_KEY
from hearthbook.operators.prices import get_prices_as_of
from hearthbook.operators.splits import adjust_quantities_for_splits
from hearthbook.rules import CASH
from hearthbook.toolkit.frames import union_by_name
from hearthbook.toolkit.joins import join_lookup, join_salted
from hearthbook.toolkit.ranking import add_row_number_per_key
from hearthbook.toolkit.scratch import materialize

POSITION_KEY = ("household_id", "broker", "account_name", "symbol")
LONG_TERM_MONTHS = 12
WASH_SALE_DAYS = 30

_OWNER_KEY = POSITION_KEY[:2]
_HALF_CENT = 0.005


def _build_holding_history(positions: DataFrame, exports: DataFrame) -> DataFrame:
    """Return each position's `holding` and `cost_basis` for every export that lists it, and the next that does not."""
    numbered_exports = materialize(
        add_row_number_per_key(exports, _OWNER_KEY, ["exported_at"], "export_no")
    )
    lines = join_salted(
        positions.filter(col("symbol") != CASH), numbered_exports, POSITION_EXPORT_KEY
    )
    aggregates = struct(
        F.sum("quantity").alias("quantity"),
        F.sum("cost_basis").alias("cost_basis"),
        bool_or(col("quantity") == 0).alias("is_unknown"),
    )
    position_totals = lines.groupBy(
        *POSITION_KEY, col("export_no").alias("listed_in")
    ).agg(aggregates.alias("figures"))
    current_export_no = col("listed_in")
    next_export_no = col("listed_in") + 1
    snapshots = (
        position_totals.withColumn(
            "export_no", explode(array(current_export_no, next_export_no))
        )
        .groupBy(*POSITION_KEY, "export_no")
        .agg(
            F.max(when(col("export_no") == current_export_no, col("figures"))).alias(
                "figures"
            )
        )
        .filter(~col("figures.is_unknown").eqNullSafe(True))
    )
    with_export_time = join_lookup(
        snapshots, numbered_exports, [*_OWNER_KEY, "export_no"], "inner"
    )
    holding = greatest("figures.quantity", lit(0)).alias("holding")
    return with_export_time.select(
        *POSITION_KEY, "exported_at", holding, "figures.cost_basis"
    )


def infer_trades(
    positions: DataFrame,
    exports: DataFrame,
    closes: DataFrame,
    splits: DataFrame | None = None,
) -> DataFrame:
    """Return every `change` in a holding, with its `price` per share (null if unknown).

    A short or absent position counts as a holding of 0. An export is skipped for a position if any of the position's
    lines has an unknown (zero) quantity. An opening purchase is priced from the broker's reported cost basis. Any other
    trade uses the symbol's latest positive close as of the export date.

    If `splits` is given, `closes` must be split-adjusted, and all holdings are converted to post-split shares. A split
    then does not register as a trade, and lots keep their acquisition date and cost.
    """
    holdings = _build_holding_history(positions, exports)
    if splits is not None:
        holdings = adjust_quantities_for_splits(
            holdings, splits, "holding", to_date("exported_at")
        )
    previous_holding = lag("holding", default=0).over(
        Window.partitionBy(*POSITION_KEY).orderBy("exported_at")
    )
    changes = holdings.withColumn("change", col("holding") - previous_holding)
    trades = materialize(
        changes.filter(col("change") != 0).withColumn("day", to_date("exported_at"))
    )
    with_prices = join_lookup(
        trades,
        get_prices_as_of(closes, trades.select("symbol", "day")),
        ["symbol", "day"],
    )
    cost_per_share = try_divide(
        col("cost_basis").cast("double"), col("holding").cast("double")
    )
    price = when(col("change") == col("holding"), cost_per_share).otherwise(
        col("price")
    )
    return with_prices.select(
        *POSITION_KEY, "exported_at", "change", price.alias("price")
    )


def _match_lots_fifo(trades: DataFrame) -> DataFrame:
    """Split shares at every lot and sale endpoint. Each segment has a `quantity`, a `lot`, and a `sale` if sold."""
    change = col("change")
    is_purchase = col("change") > 0
    cumulative_window = (
        Window.partitionBy(*POSITION_KEY)
        .orderBy("exported_at")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    total_bought, total_sold = (
        F.sum(greatest(shares, lit(0))).over(cumulative_window)
        for shares in (change, -change)
    )
    endpoints = trades.withColumn(
        "end", when(is_purchase, total_bought).otherwise(total_sold)
    )

    descending_window = Window.partitionBy(*POSITION_KEY).orderBy(
        desc("end"), "exported_at"
    )

    def find_covering_trade(condition: Column) -> Column:
        trade = when(condition, struct("exported_at", "price"))
        return last(trade, ignorenulls=True).over(
            descending_window.rowsBetween(Window.unboundedPreceding, 0)
        )

    quantity = col("end") - lead("end", default=0).over(descending_window)
    segments = endpoints.select(
        *POSITION_KEY,
        quantity.try_cast(QUANTITY).alias("quantity"),
        find_covering_trade(is_purchase).alias("lot"),
        find_covering_trade(~is_purchase).alias("sale"),
    )
    return segments.filter(~col("quantity").eqNullSafe(0))


def _trade_value(trade_col: str) -> Column:
    return col("quantity").cast("double") * col(f"{trade_col}.price")


def realized_gains(trades: DataFrame) -> DataFrame:
    """Return one row per sale and FIFO-matched lot. An amount is null if a price it depends on is null."""
    return (
        _match_lots_fifo(trades)
        .filter(isnotnull("sale"))
        .select(
            *POSITION_KEY,
            col("sale.exported_at").alias("sold_at"),
            col("lot.exported_at").alias("acquired_at"),
            "quantity",
            _trade_value("lot").alias("cost"),
            _trade_value("sale").alias("proceeds"),
            (_trade_value("sale") - _trade_value("lot")).alias("gain"),
        )
    )


def open_lots(trades: DataFrame) -> DataFrame:
    """Return the remaining quantity and cost of each lot after all sales."""
    unsold = _match_lots_fifo(trades).filter(isnull("sale"))
    acquired_at = col("lot.exported_at").alias("acquired_at")
    return unsold.select(
        *POSITION_KEY, acquired_at, "quantity", _trade_value("lot").alias("cost")
    )


def aggregate_gains_by_year(gains: DataFrame) -> DataFrame:
    """Aggregate `realized_gains` by household, year of sale and `term`, which is long for lots held over a year.

    Matches with a null gain are counted as `unpriced` and excluded from all sums.
    """
    is_long_term = to_date("sold_at") > add_months(
        to_date("acquired_at"), LONG_TERM_MONTHS
    )
    term = when(is_long_term, "long").otherwise("short").alias("term")
    priced_amounts = {
        name: when(isnotnull("gain"), col(name)).otherwise(0.0)
        for name in ("cost", "proceeds", "gain")
    }
    return gains.groupBy("household_id", year("sold_at").alias("year"), term).agg(
        count("*").alias("matches"),
        count_if(isnull("gain")).alias("unpriced"),
        *[F.sum(amount).alias(name) for name, amount in priced_amounts.items()],
    )


def wash_sales(trades: DataFrame, window_days: int = WASH_SALE_DAYS) -> DataFrame:
    """Find sales at a loss where the household bought the same symbol, in any account, within `window_days`.

    `quantity` and `loss` cover only the lots sold at a loss, excluding unpriced lots. `replaced` counts the shares
    bought within the window, excluding those sold in this sale, capped at `quantity`. `loss_at_risk` is their prorated
    share of the loss. Each sale is evaluated independently, so one purchase may count against several sales.

    Purchases are summed by day and then over a sliding window, which avoids joining individual purchases to sales.
    `trades` is read more than once.
    """
    household_symbol_key = ["household_id", "symbol"]
    is_loss = col("gain") < -_HALF_CENT
    is_recent = datediff("sold_at", "acquired_at") <= window_days
    sales = (
        realized_gains(trades)
        .groupBy(*POSITION_KEY, "sold_at")
        .agg(
            F.sum(when(is_loss, col("quantity"))).alias("quantity"),
            F.sum(when(is_loss, -col("gain"))).alias("loss"),
            F.sum(when(is_recent, col("quantity")).otherwise(0)).alias("resold"),
        )
    )
    losses = materialize(
        sales.filter(isnotnull("loss")).withColumn("day", unix_date(to_date("sold_at")))
    )
    purchases = trades.filter(col("change") > 0).withColumn(
        "day", unix_date(to_date("exported_at"))
    )
    daily_purchases = (
        union_by_name(purchases, losses)
        .groupBy(*household_symbol_key, "day")
        .agg(F.sum("change").alias("bought"))
    )
    sliding_window = (
        Window.partitionBy(*household_symbol_key)
        .orderBy("day")
        .rangeBetween(-window_days, window_days)
    )
    rolling_purchases = daily_purchases.withColumn(
        "bought", F.sum("bought").over(sliding_window)
    )

    flagged_sales = join_lookup(
        losses,
        rolling_purchases,
        [*household_symbol_key, "day"],
        "inner",
        where=col("bought") > col("resold"),
    )
    replaced = least(col("bought") - col("resold"), col("quantity"))
    return flagged_sales.select(
        *POSITION_KEY,
        "sold_at",
        col("quantity").try_cast(QUANTITY).alias("quantity"),
        "loss",
        replaced.try_cast(QUANTITY).alias("replaced"),
        (col("loss") * replaced.cast("double") / col("quantity").cast("double")).alias(
            "loss_at_risk"
        ),
    )
