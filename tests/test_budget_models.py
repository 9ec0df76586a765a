"""Check alias suggestions against reference counts, and the portfolio outlook against exact and Monte Carlo results."""

from collections import Counter, defaultdict
from decimal import Decimal

import numpy as np
import pytest

from hearthbook.jobs import learning, outputs
from hearthbook.models.outlook import portfolio_outlook
from hearthbook.plans import budget
from hearthbook.toolkit.frames import create_local_df
from tests.support import collect_rows, run_sql_definition


def check_suggestions(rows, data_dir):
    labels = defaultdict(set)
    support = Counter()
    candidate_counts = Counter()
    for household_id, txn_type, _, label in run_sql_definition(
        data_dir, "budget_lines"
    ):
        labels[household_id, txn_type].add(label)
    cases = {
        (
            household_id,
            txn_type,
            category,
            budget_line,
            (
                "suggest"
                if match_type != "alias"
                else "train" if household_id % 5 else "test"
            ),
        )
        for household_id, _, txn_type, category, _, match_type, _, budget_line in run_sql_definition(
            data_dir, "resolve_budget_lines"
        )
        if match_type != "name"
    }
    for household_id, txn_type, category, budget_line, split in cases:
        if split == "train":
            support[txn_type, category, budget_line.lower()] += 1
            candidate_counts.update(
                {
                    (txn_type, category, label.lower())
                    for label in labels[household_id, txn_type]
                }
            )
    assert Counter(row[:5] for row in rows) == Counter(cases)
    for household_id, txn_type, category, _, _, suggested, *metrics in rows:
        rules = {
            label: (txn_type, category, label.lower())
            for label in labels[household_id, txn_type]
        }
        metrics_by_label = {
            label: [n, n / candidate_counts[rule]]
            for label, rule in rules.items()
            if (n := support[rule])
        }
        assert metrics == metrics_by_label.get(suggested, [None, None])
        assert (suggested in metrics_by_label) == any(
            confidence >= 0.25 for _, confidence in metrics_by_label.values()
        )


def test_alias_suggestions_outperform_catch_all_baseline_on_held_out_data(
    spark, large_sample_dir, out
):
    rows = collect_rows(learning.suggest_budget_aliases(spark, large_sample_dir, out))
    check_suggestions(rows, large_sample_dir)
    hits = [
        budget_line.lower() == (suggested or "").lower()
        for *_, budget_line, split, suggested, _, _ in rows
        if split == "test"
    ]
    ((held_out, score, baseline),) = collect_rows(
        outputs.MODEL_QUALITY.read(spark, out), "held_out", "score", "baseline"
    )
    assert (held_out, score) == (len(hits), pytest.approx(np.mean(hits)))
    assert held_out >= 100 and score >= 0.9 and baseline < 0.5


def test_outlook_matches_exact_results_for_zero_and_binomial_returns(spark):
    returns = {1: [0.0] * 24, 2: [0.1, -0.1] * 12, 3: [0.0] * 24}
    amounts = [
        (1, Decimal(350), Decimal(100)),
        (2, Decimal(100), Decimal(90)),
        (3, Decimal(9), Decimal(0)),
    ]
    outlook_df = portfolio_outlook(
        create_local_df(
            spark,
            amounts,
            "household_id bigint, market_value decimal(18,2), expense decimal(18,2)",
        ),
        create_local_df(
            spark, returns.items(), "household_id bigint, returns array<double>"
        ),
    )
    actual = {row[:2]: row[4:] for row in collect_rows(outlook_df)}
    assert len(actual) == 20
    for year in range(1, 11):
        assert actual[1, year] == pytest.approx(
            (float(year < 4), max(350 - 100 * year, 0))
        )
    balances = np.array([100.0])
    for _ in range(12):
        balances = np.maximum(np.outer(balances, [1.1, 0.9]).ravel() - 7.5, 0)
    assert actual[2, 1][0] == pytest.approx((balances > 0).mean(), abs=0.03)
    assert np.quantile(balances, 0.47) <= actual[2, 1][1] <= np.quantile(balances, 0.53)


def test_outlook_matches_monte_carlo_reference_on_sample_data(spark, sample_dir):
    returns_by_symbol = defaultdict(list)
    holdings = defaultdict(Counter)
    for symbol, _, monthly_return in sorted(
        run_sql_definition(sample_dir, "recent_returns")
    ):
        returns_by_symbol[symbol].append(monthly_return)
    for household_id, symbol, *_, value, _, _ in run_sql_definition(
        sample_dir, "build_holdings"
    ):
        if symbol in returns_by_symbol and symbol != "CASH":
            holdings[household_id][symbol] += value
    actual = {
        row[:2]: row[2:]
        for row in collect_rows(budget.portfolio_outlook(spark, sample_dir))
    }
    rng, n_checked = np.random.default_rng(1), 0
    for household_id, value, _, expense, *_ in run_sql_definition(
        sample_dir, "household_overview"
    ):
        if (
            (positive_holdings := +holdings[household_id])
            and value > 0
            and (expense or 0) > 0
        ):
            returns = np.average(
                [returns_by_symbol[symbol] for symbol in positive_holdings],
                0,
                list(map(float, positive_holdings.values())),
            )
            balances = np.full(20_000, float(value))
            for year in range(1, 11):
                for _ in range(12):
                    balances = np.maximum(
                        balances * (1 + rng.choice(returns, len(balances)))
                        - float(expense) / 12,
                        0,
                    )
                low, high = np.quantile(balances, [0.45, 0.55])
                assert actual[household_id, year][:3] == (
                    value,
                    expense,
                    pytest.approx((balances > 0).mean(), abs=0.04),
                )
                assert (
                    low * (1 - 1e-9)
                    <= actual[household_id, year][3]
                    <= high * (1 + 1e-9)
                )
                n_checked += 1
    assert n_checked == len(actual) > 0
