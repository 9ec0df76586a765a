"""Test the iterative and approximate market models against dense linear algebra references."""

from collections import defaultdict
from datetime import date

import numpy as np
import pytest

from hearthbook.models import clusters, factors, minimum_variance, substitutes
from hearthbook.operators import dividends
from hearthbook.plans import market
from hearthbook.toolkit.frames import create_local_df
from tests.support import (
    assert_same_rows,
    make_input_df,
    collect_rows,
    run_sql_definition,
    read_table_rows,
)

RIDGE = 1e-4


def generate_returns(num_symbols, seed=0):
    """Generate 24 monthly returns per symbol from three common factors plus substantial noise."""
    rng = np.random.default_rng(seed)
    matrix = rng.normal(0, 1, (num_symbols, 3)) @ rng.normal(
        0, 0.02, (3, 24)
    ) + rng.normal(0, 0.04, (num_symbols, 24))
    return {f"S{index:04}": series for index, series in enumerate(matrix)}


def make_returns_df(spark, returns):
    rows = [(symbol, list(series)) for symbol, series in returns.items()]
    return create_local_df(spark, rows, "symbol string, returns array<double>")


@pytest.fixture(scope="module")
def sample_returns(sample_dir):
    returns = defaultdict(list)
    for symbol, _, value in sorted(run_sql_definition(sample_dir, "recent_returns")):
        returns[symbol].append(value)
    return {symbol: np.array(series) for symbol, series in returns.items()}


def check_peers(result_df, returns):
    symbols = sorted(symbol for symbol, series in returns.items() if np.ptp(series) > 0)
    symbol_index = {symbol: index for index, symbol in enumerate(symbols)}
    exact_corr = np.corrcoef([returns[symbol] for symbol in symbols])
    np.fill_diagonal(exact_corr, -np.inf)
    num_peers = min(5, len(symbols) - 1)
    peers_by_symbol = defaultdict(list)
    for symbol, peer_no, peer, correlation in sorted(collect_rows(result_df)):
        assert correlation == pytest.approx(
            exact_corr[symbol_index[symbol], symbol_index[peer]], abs=1e-9
        )
        assert peer_no == len(peers_by_symbol[symbol]) + 1
        peers_by_symbol[symbol].append((-correlation, peer))
    assert sorted(peers_by_symbol) == symbols
    assert all(
        peers == sorted(set(peers)) and len(peers) == num_peers
        for peers in peers_by_symbol.values()
    )
    cutoffs = np.sort(exact_corr, axis=1)[:, -num_peers]
    assert (
        np.mean(
            [
                -neg_corr >= cutoffs[symbol_index[symbol]] - 0.01
                for symbol in symbols
                for neg_corr, _ in peers_by_symbol[symbol]
            ]
        )
        >= 0.95
    )


def test_correlated_peers_on_sample_data(spark, sample_dir, sample_returns):
    check_peers(market.approx_correlated_peers(spark, sample_dir), sample_returns)


def test_correlated_peers_with_many_duplicate_series(spark, monkeypatch):
    monkeypatch.setattr(substitutes, "SYMBOLS_PER_TILE", 200)
    returns = generate_returns(1_200)
    returns |= {f"COPY{index:03}": returns["S0000"] for index in range(600)} | {
        "FLAT": np.full(24, 0.01)
    }
    check_peers(
        substitutes.approx_correlated_peers(make_returns_df(spark, returns)), returns
    )


def test_correlated_peers_on_independent_series_in_approximate_and_exact_modes(spark):
    matrix = np.random.default_rng(0).normal(0, 0.04, (1_500, 24))
    returns = {f"S{index:04}": series for index, series in enumerate(matrix)}
    check_peers(
        substitutes.approx_correlated_peers(make_returns_df(spark, returns)), returns
    )
    exact_df = substitutes.approx_correlated_peers(
        make_returns_df(spark, returns), reach=1
    )
    expected_peers = np.argsort(-np.corrcoef(matrix), axis=1)[:, 1:6]
    assert [
        int(row[2][1:]) for row in sorted(collect_rows(exact_df))
    ] == expected_peers.ravel().tolist()


def test_correlated_peers_with_fewer_than_five_candidates(spark):
    returns = generate_returns(3)
    check_peers(
        substitutes.approx_correlated_peers(make_returns_df(spark, returns)), returns
    )
    assert substitutes.approx_correlated_peers(
        make_returns_df(spark, generate_returns(1))
    ).isEmpty()


def check_factors(result_df, returns, num_factors):
    covariance = np.atleast_2d(np.cov([returns[symbol] for symbol in sorted(returns)]))
    eigenvalues = np.linalg.eigvalsh(covariance)[::-1]
    rows = sorted(collect_rows(result_df))
    assert [row[:2] for row in rows] == [
        (n, symbol) for n in range(1, num_factors + 1) for symbol in sorted(returns)
    ]
    loadings = np.reshape([row[2] for row in rows], (num_factors, -1))
    assert loadings @ loadings.T == pytest.approx(np.eye(num_factors), abs=1e-9)
    assert loadings @ covariance == pytest.approx(
        eigenvalues[:num_factors, None] * loadings, abs=1e-9
    )
    for factor, _, _, eigenvalue, variance_ratio in rows:
        assert (eigenvalue, variance_ratio) == pytest.approx(
            (eigenvalues[factor - 1], eigenvalue / covariance.trace())
        )


def test_return_factors_on_sample_data(spark, sample_dir, sample_returns):
    check_factors(market.return_factors(spark, sample_dir), sample_returns, 3)


def test_zero_variance_factors_are_excluded(spark):
    returns = generate_returns(1) | {"FLAT": np.zeros(24)}
    check_factors(factors.return_factors(make_returns_df(spark, returns)), returns, 1)


def check_weights(result_df, watchlists, returns):
    """Check the KKT conditions: held symbols have equal marginal variance, and no other symbol's is lower."""
    rows_by_household = defaultdict(list)
    for household_id, *row in sorted(collect_rows(result_df)):
        rows_by_household[household_id].append(row)
    expected_keys = {
        (household_id, symbol)
        for household_id, symbol in watchlists
        if symbol in returns
    }
    assert [
        (household_id, row[0])
        for household_id, rows in rows_by_household.items()
        for row in rows
    ] == sorted(expected_keys)
    for rows in rows_by_household.values():
        symbols, weights, variances = map(np.array, zip(*rows))
        covariance = np.atleast_2d(
            np.cov([returns[symbol] for symbol in symbols])
        ) + RIDGE * np.eye(len(rows))
        variance = weights @ covariance @ weights
        assert weights.min() >= 0 and weights.sum() == pytest.approx(1, abs=1e-12)
        assert variances == pytest.approx(variance, rel=1e-8)
        assert (covariance @ weights).min() >= variance * (1 - 1e-6)


def test_minimum_variance_on_sample_data(spark, sample_dir, sample_returns):
    watchlists = read_table_rows(sample_dir, "watchlists")
    check_weights(
        market.minimum_variance_weights(spark, sample_dir), watchlists, sample_returns
    )


def test_minimum_variance_with_degenerate_and_oversized_watchlists(spark, monkeypatch):
    monkeypatch.setattr(minimum_variance, "SYMBOLS_PER_BLOCK", 16)
    returns = generate_returns(150)
    returns |= {
        "FLAT": np.zeros(24),
        "TWIN": returns["S0001"],
        "HEDGE": -returns["S0001"],
        "WILD": returns["S0002"] * 500,
    }
    symbol_lists = [
        ["WILD"],
        ["FLAT", "S0000", "S0000", None, "NOPRICE"],
        ["S0001", "TWIN"],
        ["S0001", "HEDGE", "WILD"],
    ]
    symbol_lists += [["NOPRICE"], list(returns)[:60], list(returns)]
    watchlists = [
        (household_id, symbol)
        for household_id, symbols in enumerate(symbol_lists)
        for symbol in symbols
    ]
    result_df = minimum_variance.minimum_variance_weights(
        make_input_df(spark, "watchlists", watchlists), make_returns_df(spark, returns)
    )
    check_weights(result_df, watchlists, returns)


def test_connected_components_on_path_and_star_graphs(spark):
    path_nodes = [f"C{index:02}" for index in np.random.default_rng(0).permutation(40)]
    leaves = [f"H{index:02}" for index in range(30)]
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *[("HUB", leaf) for leaf in leaves],
        ("X", "X"),
        ("Y", "Z"),
        ("Z", "Y"),
    ]
    expected = [
        (node, min(component))
        for component in (path_nodes, [*leaves, "HUB"], "YZ")
        for node in component
        if node != min(component)
    ]
    assert_same_rows(
        clusters.connected_components(
            create_local_df(spark, edges, "a string, b string")
        ),
        expected,
    )


def check_internal_rates(result_df, prices, payments):
    closes = defaultdict(list)
    for symbol, day, close in sorted(prices):
        closes[symbol] += [(day, close)] * (close > 0)
    eligible_closes = {
        symbol: rows
        for symbol, rows in closes.items()
        if rows and (rows[-1][0] - rows[0][0]).days >= 365
    }
    rows = collect_rows(result_df)
    assert sorted(row[0] for row in rows) == sorted(eligible_closes)
    for symbol, first_date, last_date, total_dividends, growth_factor in rows:
        (purchase_date, purchase_price), sale = (
            eligible_closes[symbol][0],
            eligible_closes[symbol][-1],
        )
        cash_flows = [
            (day, x)
            for payment_symbol, day, x in payments
            if payment_symbol == symbol
            and (x or 0) > 0
            and purchase_date < day <= sale[0]
        ]
        assert (first_date, last_date, total_dividends) == (
            purchase_date,
            sale[0],
            sum(amount for _, amount in cash_flows),
        )
        present_value = sum(
            float(amount) / growth_factor ** ((day - purchase_date).days / 365)
            for day, amount in [*cash_flows, sale]
        )
        assert present_value == pytest.approx(purchase_price, rel=1e-11)


def test_money_weighted_return_on_sample_data(spark, sample_dir):
    prices = run_sql_definition(sample_dir, "scan_prices")
    payments = read_table_rows(sample_dir, "dividend_payments")
    check_internal_rates(
        market.money_weighted_return(spark, sample_dir), prices, payments
    )


def test_money_weighted_return_with_extreme_price_histories(spark):
    start = date(2004, 1, 1)
    next_day = date(2004, 1, 2)
    end = date(2026, 1, 1)
    histories = {
        "BUST": (100.0, 1e-9),
        "BOOM": (0.001, 5e4),
        "PAID_OUT": (10.0, 0.01),
        "ZERO": (0.0, 5.0),
    }
    prices = [
        (symbol, day, close)
        for symbol, closes in histories.items()
        for day, close in zip((start, end), closes)
    ]
    prices += [("SHORT", start, 1.0), ("SHORT", date(2004, 12, 30), 2.0)]
    payments = [
        ("PAID_OUT", day, amount)
        for day, amount in [
            (start, 5),
            (next_day, 4),
            (next_day, 4),
            (end, 1),
            (end, None),
        ]
    ]
    payments += [("BUST", date(2005, 1, 1), 1), ("BUST", date(2006, 1, 1), -1)]
    result_df = dividends.money_weighted_return(
        create_local_df(spark, prices, "symbol string, price_date date, close double"),
        make_input_df(spark, "dividend_payments", payments),
    )
    check_internal_rates(result_df, prices, payments)
