"""Test split detection with injected splits and lot matching against a reference FIFO queue.

All prices and holdings are synthetic.
"""

import math
import random
from collections import deque
from datetime import date, datetime, timedelta
from itertools import product

import pytest

from hearthbook.jobs import market, outputs
from hearthbook.operators import lots, splits
from hearthbook.plans import portfolio
from hearthbook.toolkit.frames import create_local_df
from tests.support import assert_same_rows, make_input_df, collect_rows, write_tables

FIRST_DAY = date(2024, 1, 1)
TRADES_SCHEMA = (
    "household_id bigint, broker string, account_name string, symbol string, "
    "exported_at timestamp_ntz, change bigint, price double"
)


def closes(symbol, prices):
    return [
        (symbol, FIRST_DAY + timedelta(day), price, "2026-01-01")
        for day, price in enumerate(prices)
    ]


def test_adjusts_injected_splits_but_not_spikes_or_crashes(spark):
    rng, rows, expected = random.Random(1), [], []
    ratios = [ratio**power for ratio in splits.SPLIT_RULES.ratios for power in (1, -1)]
    for symbol in map(str, range(30)):
        injected_splits = dict(zip(range(20, 400, 60), rng.sample(ratios, 7)))
        spike_factors = {0: 2, 1: 2, 40: 0.5, 50: 10, 100: 0.25, 101: 0.25, 399: 0.5}
        base_price, prices = 100.0, []
        for day in range(400):
            base_price *= (
                math.exp(rng.gauss(0, 0.015))
                * (0.8 if day == 170 else 1)
                / injected_splits.get(day, 1)
            )
            prices.append(base_price * spike_factors.get(day, 1))
            adjustment_factor = math.prod(
                ratio for split_day, ratio in injected_splits.items() if split_day > day
            )
            expected.append(
                (
                    symbol,
                    FIRST_DAY + timedelta(day),
                    prices[-1],
                    injected_splits.get(day, 1),
                    prices[-1] / adjustment_factor,
                )
            )
        rows += closes(symbol, prices)
    edge_case_rows = closes("short", [8, 0, -1, 4])
    expected += [(*row[:3], 1, row[2]) for row in edge_case_rows if row[2] > 0]
    assert_same_rows(
        splits.adjust_for_splits(
            make_input_df(spark, "daily_prices", rows + edge_case_rows)
        ),
        expected,
    )


def test_split_is_recorded_and_not_counted_as_loss(spark, tmp_path, out):
    data_dir = write_tables(
        tmp_path,
        daily_prices=closes("AAA", [50] * 45 + [25] * 15),
        watchlists=[(1, "AAA")],
    )
    assert set(
        collect_rows(
            market.split_adjusted_prices(spark, data_dir, out), "adjusted_close"
        )
    ) == {(25,)}
    assert collect_rows(outputs.SPLITS.read(spark, out)) == [
        ("AAA", date(2024, 2, 15), 2)
    ]
    statistics_df = market.market_statistics(spark, data_dir, adjust_splits=True)
    assert collect_rows(statistics_df.filter("statistic = 'mean'"), "value") == [(0,)]


def test_sales_consume_lots_in_fifo_order_including_long_histories(spark):
    rng = random.Random(1)
    trades = []
    expected_gains = []
    expected_open_lots = []
    for symbol, num_trades in enumerate([20_000, *range(1, 60)]):
        position, queue = (1, "primary", "Joint", str(symbol)), deque()
        for step in range(num_trades):
            traded_at = datetime(2020, 1, 1) + timedelta(hours=step)
            price = rng.uniform(1, 9)
            change = (
                max(rng.choice([-9, -3, -1, 1, 2, 3, 4]), -sum(lot[0] for lot in queue))
                or 1
            )
            trades.append((*position, traded_at, change, price))
            if change > 0:
                queue.append([change, traded_at, price])
            while change < 0:
                sold_qty, (_, acquired_at, cost) = min(-change, queue[0][0]), queue[0]
                expected_gains.append(
                    (
                        *position,
                        traded_at,
                        acquired_at,
                        sold_qty,
                        sold_qty * cost,
                        sold_qty * price,
                        sold_qty * (price - cost),
                    )
                )
                change, queue[0][0] = change + sold_qty, queue[0][0] - sold_qty
                if not queue[0][0]:
                    queue.popleft()
        expected_open_lots += [
            (*position, acquired_at, shares, shares * cost)
            for shares, acquired_at, cost in queue
        ]
    trades_df = create_local_df(spark, trades, TRADES_SCHEMA)
    assert_same_rows(lots.realized_gains(trades_df), expected_gains)
    assert_same_rows(lots.open_lots(trades_df), expected_open_lots)


def test_realized_gains_match_hand_computed_example(spark, tmp_path):
    # Buy 10 for a total of 50, buy 5 at 20, skip an export with no quantity, sell 12 at 40, then sell the rest at 50.
    snapshots = [
        ("AAA", "10"),
        ("AAA", "15"),
        ("AAA", "--"),
        ("AAA", "3"),
        ("BBB", "-1"),
    ]
    lines = [
        (1, "primary", f"2024-01-0{day}", 1, "Joint", symbol, None, quantity, "1", "50")
        for day, (symbol, quantity) in enumerate(snapshots, 1)
    ]
    data_dir = write_tables(
        tmp_path, position_lines=lines, daily_prices=closes("AAA", [10, 20, 30, 40, 50])
    )
    gains = collect_rows(
        portfolio.realized_gains(spark, data_dir),
        "sold_at",
        "acquired_at",
        "quantity",
        "gain",
    )
    assert sorted(
        (sold_at.day, acquired_at.day, shares, gain)
        for sold_at, acquired_at, shares, gain in gains
    ) == [
        (4, 1, 10, pytest.approx(350)),
        (4, 2, 2, pytest.approx(40)),
        (5, 2, 3, pytest.approx(90)),
    ]


def test_splits_preserve_lot_acquisition_date_and_cost_basis(spark, tmp_path):
    # 10 shares cost 500. They split 2:1 on the 8th and 1:4 on the 16th, and then 2 of the 5 are sold at 120.
    shares_by_day = {1: "10", 7: "10", 8: "20", 17: "5", 20: "3"}
    lines = [
        (
            1,
            "primary",
            f"2024-01-{day:02}",
            line_no,
            "Joint",
            symbol,
            None,
            quantity,
            "1",
            "500",
        )
        for day, shares in shares_by_day.items()
        for line_no, (symbol, quantity) in enumerate(
            [("AAA", shares), ("UNPRICED", "7")]
        )
    ]
    data_dir = write_tables(
        tmp_path,
        position_lines=lines,
        daily_prices=closes("AAA", [60] * 7 + [30] * 8 + [120] * 8),
    )
    gains_df = portfolio.realized_gains(spark, data_dir, adjust_splits=True)
    acquired_at = datetime(2024, 1, 1)
    sold_at = datetime(2024, 1, 20)
    assert_same_rows(
        gains_df.drop(*lots.POSITION_KEY),
        [(sold_at, acquired_at, 2, 200.0, 240.0, 40.0)],
    )
    open_lots_df = portfolio.open_lots(spark, data_dir, adjust_splits=True).select(
        "symbol", "acquired_at", "quantity", "cost"
    )
    assert_same_rows(
        open_lots_df,
        [("AAA", acquired_at, 3, 300.0), ("UNPRICED", acquired_at, 7, 500.0)],
    )


def test_wash_sales_match_per_share_reference_implementation(spark):
    rng = random.Random(2)
    trades = []
    shares = []
    sales = []
    for position in product(
        range(3), ["primary"], ["Joint", "IRA", None], ["AAA", "BBB"]
    ):
        queue, traded_at = deque(), datetime(2020, 1, 1)
        for _ in range(60):
            traded_at += timedelta(
                days=rng.choice([0, 5, 30, 31, 90, 200]), hours=rng.randint(1, 5)
            )
            change, price = max(
                rng.choice([-7, -2, 1, 3, 6]), -len(queue)
            ) or 2, rng.choice([None, 2.0, 3.0, 5.0])
            trades.append((*position, traded_at, change, price))
            for _ in range(change):
                shares.append((len(shares), position, traded_at, price))
                queue.append(shares[-1])
            if change < 0:
                sales.append(
                    (
                        position,
                        traded_at,
                        price,
                        [queue.popleft() for _ in range(-change)],
                    )
                )
    expected = []
    for position, traded_at, price, sold_shares in sales:
        losses = [
            cost - price for *_, cost in sold_shares if cost and price and cost > price
        ]
        household_symbol_shares = [
            share
            for share in shares
            if (share[1][0], share[1][3]) == (position[0], position[3])
        ]
        replacement_shares = [
            share
            for share in household_symbol_shares
            if abs((share[2].date() - traded_at.date()).days) <= 30
            and share not in sold_shares
        ]
        if replaced_qty := min(len(replacement_shares), len(losses)):
            expected.append(
                (
                    *position,
                    traded_at,
                    len(losses),
                    sum(losses),
                    replaced_qty,
                    sum(losses) * replaced_qty / len(losses),
                )
            )
    assert 20 < len(expected) < len(sales)
    assert_same_rows(
        lots.wash_sales(create_local_df(spark, trades, TRADES_SCHEMA)), expected
    )
    assert lots.wash_sales(create_local_df(spark, [], TRADES_SCHEMA)).isEmpty()
