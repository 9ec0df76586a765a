"""Evaluate the ML models on held-out data and check approximate aggregations against exact results."""

import math
from collections import Counter, defaultdict, namedtuple
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from hearthbook.jobs import learning, outputs
from hearthbook.models import (
    anomalies,
    category_types,
    forecast,
    segments,
    symbol_allocations,
    transaction_categories,
)
from hearthbook.plans import spending
from hearthbook.toolkit.frames import create_local_df
from tests import household as worked
from tests.support import collect_rows, run_sql_definition, write_tables

TAGGED_SCHEMA = (
    "household_id bigint, year int, line_no bigint, txn_date date, in_year boolean, account string, "
    "description string, category string, txn_type string, amount decimal(18,2)"
)
Line = namedtuple("Line", [field.split()[0] for field in TAGGED_SCHEMA.split(", ")])


def make_tagged_df(spark, rows):
    """Build a tagged transactions DataFrame from (household, date, description, category, type, amount) tuples."""
    full_rows = [
        (
            household,
            day.year,
            line_no,
            day,
            True,
            None,
            *labels,
            None if amount is None else Decimal(amount),
        )
        for line_no, (household, day, *labels, amount) in enumerate(rows, 1)
    ]
    return create_local_df(spark, full_rows, TAGGED_SCHEMA)


@pytest.fixture(scope="module")
def tagged(sample_dir):
    return [Line(*row) for row in run_sql_definition(sample_dir, "tag_transactions")]


@pytest.fixture(scope="module")
def dated(tagged):
    return [line for line in tagged if line.in_year]


@pytest.fixture(scope="module")
def charged(dated):
    return [
        line for line in dated if line.txn_type == "Expense" and (line.amount or 0) < 0
    ]


def read_model_quality(spark, output_dir):
    return tuple(
        outputs.MODEL_QUALITY.read(spark, output_dir)
        .select("score", "baseline")
        .first()
    )


def compute_accuracies(training_labels, test_pairs):
    """Return the model accuracy and majority-class baseline accuracy for (label, prediction) pairs."""
    majority_label = Counter(training_labels).most_common(1)[0][0]
    assert {prediction for _, prediction in test_pairs} <= set(training_labels)
    return tuple(
        np.mean(
            [
                (label == prediction, label == majority_label)
                for label, prediction in test_pairs
            ],
            axis=0,
        )
    )


def compute_accuracies_by_split(rows):
    """Apply `compute_accuracies` to rows whose last three fields are label, split and prediction."""
    training_labels = [label for *_, label, split, _ in rows if split == "train"]
    return compute_accuracies(
        training_labels,
        [
            (label, prediction)
            for *_, label, split, prediction in rows
            if split == "test"
        ],
    )


def test_transaction_categories_beat_majority_class_baseline(
    spark, sample_dir, dated, out
):
    rows = collect_rows(learning.learn_transaction_categories(spark, sample_dir, out))
    test_lines = {
        (line.household_id, line.line_no, line.category): line
        for line in dated
        if line.year == 2026
    }
    assert sorted(row[:3] for row in rows) == sorted(test_lines)
    assert all(0 <= confidence <= 1 for *_, confidence in rows)
    score, baseline = compute_accuracies(
        [
            line.category
            for line in dated
            if line.year < 2026 and line.txn_type != "UNMAPPED"
        ],
        [row[2:4] for row in rows if test_lines[row[:3]].txn_type != "UNMAPPED"],
    )
    assert score >= baseline + 0.3
    assert read_model_quality(spark, out) == pytest.approx((score, baseline))


def test_transaction_categories_exclude_prediction_year_from_training(spark):
    train_date = date(2025, 5, 1)
    test_date = date(2026, 5, 1)
    train_rows = [(1, train_date, "Corner Bakery 12", "Food", "Expense", "-5")] * 3
    train_rows += [(1, train_date, "Gym", "Sport", "Expense", "-900")]
    test_rows = [(2, test_date, "GYM #7", "Food", "Expense", "-40")] * 9 + [
        (3, test_date, None, "nan", "UNMAPPED", None)
    ]
    fitted = transaction_categories.predict_transaction_categories(
        make_tagged_df(spark, train_rows + test_rows), 2026
    )
    assert set(
        collect_rows(fitted.predictions, "household_id", "predicted_category")
    ) == {(2, "Sport"), (3, "Food")}

    untrained = transaction_categories.predict_transaction_categories(
        make_tagged_df(spark, test_rows), 2026
    )
    assert set(
        collect_rows(untrained.predictions, "predicted_category", "confidence")
    ) == {(None, None)}


def test_category_types_halve_majority_class_error_rate(spark, sample_dir, dated, out):
    rows = collect_rows(learning.learn_category_types(spark, sample_dir, out))
    types = ("Expense", "Income", "Transfer", "UNMAPPED")
    expected = {
        (line.household_id, line.category, line.txn_type)
        for line in dated
        if line.txn_type in types
    }
    assert sorted(row[:3] for row in rows) == sorted(expected)
    for household, _, txn_type, split, predicted in rows:
        assert split == (
            "suggest"
            if txn_type == "UNMAPPED"
            else "train" if household % 5 else "test"
        )
        assert predicted in types[:3]
    score, baseline = compute_accuracies_by_split(rows)
    assert 1 - score <= (1 - baseline) / 2
    assert read_model_quality(spark, out) == pytest.approx((score, baseline))


def test_category_types_handle_empty_or_single_class_training_set(spark):
    unmapped = (1, date(2026, 1, 1), None, "New", "UNMAPPED", None)
    for train_rows, expected in [
        ([], None),
        ([(1, date(2026, 1, 1), "Shop", "Food", "Expense", "-5")], "Expense"),
    ]:
        fitted = category_types.predict_category_types(
            make_tagged_df(spark, [unmapped, *train_rows])
        )
        assert set(collect_rows(fitted.predictions, "predicted_type")) == {(expected,)}


def test_category_types_train_on_two_classes_after_session_uses_observation(spark):
    spark.range(1).observe(Observation(), F.count("*")).collect()
    day = date(2026, 1, 1)
    train_rows = [
        (1, day, "Shop", "Food", "Expense", "-5"),
        (1, day, "Employer", "Pay", "Income", "900"),
    ]
    fitted = category_types.predict_category_types(make_tagged_df(spark, train_rows))
    predicted = collect_rows(fitted.predictions, "predicted_type")
    assert len(predicted) == 2 and set(predicted) <= {("Expense",), ("Income",)}


def test_symbol_allocations_beat_majority_class_baseline(spark, large_sample_dir, out):
    rows = collect_rows(learning.learn_symbol_allocations(spark, large_sample_dir, out))
    eligible_symbols = [
        symbol
        for symbol, months, *_ in run_sql_definition(
            large_sample_dir, "return_statistics"
        )
        if months >= 12
    ]
    assert sorted(row[0] for row in rows) == sorted(eligible_symbols)
    assert all(
        (label == "Other/Unmapped") == (split == "suggest") and predicted
        for _, label, split, predicted in rows
    )
    score, baseline = compute_accuracies_by_split(rows)
    assert score >= baseline + 0.15
    assert read_model_quality(spark, out) == pytest.approx((score, baseline))


def get_suggested_classes(spark, index_returns, symbol_returns):
    """Return the predicted class number for each row of `symbol_returns`.

    Each class has one training symbol. NaN marks a missing return.
    """
    days = np.busday_offset("2025-01-01", np.arange(index_returns.shape[1])).tolist()
    series = {f"T{n:04}": row for n, row in enumerate(index_returns.tolist())}
    mapping_rows = [
        (symbol, f"Class {symbol[1:]}", 5 * n + 1) for n, symbol in enumerate(series)
    ]
    series |= {f"U{n:04}": row for n, row in enumerate(symbol_returns.tolist())}
    daily_rows = [
        (name, day, False, x)
        for name, row in series.items()
        for day, x in zip(days, row)
        if not math.isnan(x)
    ]
    fitted = symbol_allocations.learn_symbol_allocations(
        create_local_df(
            spark,
            daily_rows,
            "symbol string, price_date date, carried boolean, daily_return double",
        ),
        create_local_df(
            spark,
            [(symbol, 0.0) for symbol in series] * 12,
            "symbol string, monthly_return double",
        ),
        create_local_df(
            spark, mapping_rows, "symbol string, allocation string, line_no bigint"
        ),
    )
    suggested = collect_rows(
        fitted.predictions.filter("split = 'suggest'"), "symbol", "predicted_allocation"
    )
    return [int(label.split()[1]) for _, label in sorted(suggested)]


def brute_force_nearest_classes(index_returns, symbol_returns):
    """Compute the expected result of `get_suggested_classes` by brute force.

    Falls back to class 0 when no correlation is defined, matching the majority-class tie-break.
    """

    def compute_similarity(symbol_series, index_series):
        overlap_mask = ~np.isnan(symbol_series + index_series)
        a = symbol_series[overlap_mask]
        b = index_series[overlap_mask]
        num_days = overlap_mask.sum()
        if num_days < 2 or a.min() == a.max() or b.min() == b.max():
            return -np.inf
        a, b = a - a.mean(), b - b.mean()
        return round(
            a @ b / math.sqrt((a @ a) * (b @ b)) * num_days / (num_days + 20), 9
        )

    return [
        int(np.argmax([compute_similarity(series, index) for index in index_returns]))
        for series in symbol_returns
    ]


@pytest.mark.parametrize("classes", [31, 1_023])
def test_symbol_is_assigned_most_correlated_class(spark, classes):
    rng = np.random.default_rng(1)
    true_classes = [n % classes for n in range(100)]
    index_returns = rng.normal(0, 0.01, (classes, 250))
    symbol_returns = 0.7 * index_returns[true_classes] + math.sqrt(
        1 - 0.7**2
    ) * rng.normal(0, 0.01, (100, 250))
    assert (
        get_suggested_classes(spark, index_returns, symbol_returns)
        == brute_force_nearest_classes(index_returns, symbol_returns)
        == true_classes
    )


@pytest.mark.parametrize("block", [2, 256])
def test_symbol_allocations_handle_gaps_ties_and_constant_series_at_any_block_size(
    spark, monkeypatch, block
):
    monkeypatch.setattr(symbol_allocations, "SERIES_PER_BLOCK", block)
    rng = np.random.default_rng(2)
    daily_returns = np.where(
        rng.random((40, 60)) < 0.3, np.nan, rng.normal(0, 0.01, (40, 60))
    )
    index_returns = daily_returns[:12]
    symbol_returns = daily_returns[12:]
    index_returns[7] = index_returns[9] = symbol_returns[0] = index_returns[3]
    index_returns[1], symbol_returns[1], symbol_returns[2, 1:], symbol_returns[3] = (
        0.03,
        0.07,
        np.nan,
        np.nan,
    )
    # Two symbols have zero or near-zero variance only on the days when the indices have returns.
    index_returns[:, 25:] = np.nan
    symbol_returns[4:6, 25:] = rng.normal(0, 0.01, (2, 35))
    symbol_returns[4, :25], symbol_returns[5, :25] = (
        0.07,
        0.07 + 1e-8 * index_returns[5, :25],
    )
    expected = brute_force_nearest_classes(index_returns, symbol_returns)
    assert expected[:6] == [3, 0, 0, 0, 0, 5]
    assert get_suggested_classes(spark, index_returns, symbol_returns) == expected


@pytest.mark.parametrize("folder", ["sample_dir", "large_sample_dir"])
def test_forecast_beats_naive_last_value_baseline(spark, request, folder, out):
    data_dir = request.getfixturevalue(folder)
    expenses = {
        (household, month): expense
        for household, month, _, expense, *_ in run_sql_definition(
            data_dir, "monthly_cash_flow"
        )
    }
    eligible_households = {
        h
        for h, _ in expenses
        if all(expenses.get((h, date(2025, month, 1)), 0) > 0 for month in range(1, 13))
    }
    rows = collect_rows(learning.forecast_monthly_spending(spark, data_dir, out))
    assert sorted(row[:2] for row in rows) == [
        (h, date(2026, month, 1))
        for h in sorted(eligible_households)
        for month in range(1, 7)
    ]
    assert all(
        0 <= predicted < math.inf and actual == expenses.get((h, month))
        for h, month, predicted, actual in rows
    )
    errors = [
        (
            abs(predicted - float(actual)),
            float(abs(expenses[h, date(2025, 12, 1)] - actual)),
        )
        for h, _, predicted, actual in rows
        if actual is not None
    ]
    score, baseline = np.median(errors, axis=0)
    assert score <= baseline
    assert read_model_quality(spark, out) == pytest.approx((score, baseline), rel=0.05)


def test_forecast_excludes_prediction_year_from_training(spark):
    history = [
        (household, date(2025, month, 1), Decimal(100))
        for household in (1, 2)
        for month in range(household, 13)
    ]
    cash_flow_df = create_local_df(
        spark,
        [*history, (1, date(2026, 1, 1), Decimal(9_999))],
        "household_id bigint, month date, expense decimal(18,2)",
    )
    predictions_df = forecast.forecast_monthly_spending(cash_flow_df, 2026).predictions
    assert set(collect_rows(predictions_df, "household_id", "forecast")) == {(1, 100)}


def check_segments(members_df, charges):
    """Validate segment assignments against (household, category, amount) rows.

    Return the ratio of the within-cluster sum of squares to the total sum of squares.
    """
    households, categories = (
        sorted({row[index] for row in charges}) for index in (0, 1)
    )
    spend_totals = Counter()
    for household, category, amount in charges:
        spend_totals[household, category] -= amount
    profiles = np.array(
        [
            [float(spend_totals[household, category]) for category in categories]
            for household in households
        ]
    )
    profiles /= profiles.sum(axis=1, keepdims=True)
    actual_households, top_categories, labels, distances = map(
        np.array, zip(*sorted(collect_rows(members_df)))
    )
    assert list(actual_households) == households
    assert list(top_categories) == [
        categories[index] for index in profiles.argmax(axis=1)
    ]
    assert set(labels) == set(range(1, min(6, len(np.unique(profiles, axis=0))) + 1))
    centroids = np.array(
        [profiles[labels == label].mean(axis=0) for label in sorted(set(labels))]
    )
    centroid_distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert distances == pytest.approx(
        centroid_distances[np.arange(len(labels)), labels - 1], abs=1e-9
    )
    assert np.mean(distances <= centroid_distances.min(axis=1) + 1e-9) >= 0.95
    return (
        np.square(distances).sum() / np.square(profiles - profiles.mean(axis=0)).sum()
    )


def test_segments_on_sample_data(spark, sample_dir, charged, out):
    members_df = learning.spending_segments(spark, sample_dir, out)
    assert (
        check_segments(
            members_df,
            [(line.household_id, line.category, line.amount) for line in charged],
        )
        <= 0.6
    )
    centroid_totals_df = (
        outputs.SEGMENT_CENTRES.read(spark, out)
        .groupBy("segment", "households")
        .sum("share")
    )
    sizes = Counter(segment for segment, in collect_rows(members_df, "segment"))
    assert sorted(collect_rows(centroid_totals_df)) == [
        (segment, sizes[segment], pytest.approx(1)) for segment in range(1, 7)
    ]


@pytest.mark.parametrize("different", [2, 6])
def test_segments_handle_mostly_identical_spending_profiles(spark, different):
    charges = [(household, "Rent", Decimal(-100)) for household in range(200)]
    charges += [
        (household, "Food", Decimal(-household) / 100)
        for household in range(1, different)
    ]
    rows = [
        (household, date(2026, 1, 1), None, category, "Expense", amount)
        for household, category, amount in charges
    ]
    assert check_segments(
        segments.spending_segments(make_tagged_df(spark, rows)).members, charges
    ) == pytest.approx(0)


def test_segments_handle_high_cardinality_categories(spark):
    charges = [(number % 24, f"Rare {number}", Decimal(-1)) for number in range(20_000)]
    charges += [
        (household, f"Main {household % 6}", Decimal(-5_000)) for household in range(24)
    ]
    rows = [
        (household, date(2026, 1, 1), None, category, "Expense", amount)
        for household, category, amount in charges
    ]
    assert (
        check_segments(
            segments.spending_segments(make_tagged_df(spark, rows)).members, charges
        )
        < 0.01
    )


def test_segments_reseed_empty_kmeans_clusters(spark, monkeypatch):
    single_cluster_df = spark.range(10).selectExpr("id AS household_id", "1 AS segment")
    monkeypatch.setattr(segments, "_clustered", lambda *_: single_cluster_df)
    charges = [
        (household, f"Main {household % 3}", Decimal(-5)) for household in range(10)
    ]
    rows = [
        (household, date(2026, 1, 1), None, category, "Expense", amount)
        for household, category, amount in charges
    ]
    assert check_segments(
        segments.spending_segments(make_tagged_df(spark, rows)).members, charges
    ) == pytest.approx(0)


def test_anomaly_scores_rank_injected_anomalies_highest(spark):
    rng = np.random.default_rng(0)
    rent = [
        (date(2025, month, 2), f"Landlord {month}", "Rent", "-900")
        for month in range(1, 13)
    ]
    food = [
        (
            date(2025, 1, 1) + timedelta(3 * n),
            "Grocer",
            "Food",
            f"{-rng.uniform(40, 80):.2f}",
        )
        for n in range(120)
    ]
    injected_anomalies = {
        "amount": (date(2025, 6, 3), "GROCER", "Food", "-600"),
        "payee": (date(2025, 6, 3), "Stranger", "Food", "-60"),
        "timing": (date(2025, 6, 20), "Landlord", "Rent", "-900"),
    }
    rows = [
        (1, day, text, category, "Expense", amount)
        for day, text, category, amount in [*injected_anomalies.values(), *rent, *food]
    ]
    rows += [
        (2, date(2025, 1, 1), None, "nan", "UNMAPPED", None),
        (3, date(2025, 1, 1), "Only", "Food", "Expense", "0"),
    ]
    scored = collect_rows(
        anomalies.compute_anomaly_scores(make_tagged_df(spark, rows)),
        "score",
        "line_no",
        "main_reason",
    )
    assert len(scored) == len(rows) and all(
        0 <= score < math.inf for score, *_ in scored
    )
    assert sorted(row[1:] for row in sorted(scored)[-3:]) == list(
        enumerate(injected_anomalies, 1)
    )


def test_alert_rules_are_evaluated_against_latest_verdict_per_current_line(
    spark, tmp_path
):
    # The median rule flags lines 5 and 10. The last review refers to a superseded export.
    reviews = [
        (5, 2, "fine"),
        (5, 3, "unusual"),
        (5, 4, None),
        (10, 2, "fine"),
        (13, 2, "unusual"),
        (99, 2, "fine"),
    ]
    rows = [
        (1, "transactions.csv", "2026-04-01", line, f"2026-04-0{day}", verdict)
        for line, day, verdict in reviews
    ]
    rows += [
        rows[1],
        (1, "transactions.csv", "2026-03-01", 10, "2026-04-09", "unusual"),
    ]
    transactions = worked.loaded_export(1) + worked.loaded_export(1, "2026-03-01")
    data_dir = write_tables(
        tmp_path,
        bank_transactions=transactions,
        transaction_reviews=rows,
        **worked.build_reference_tables(),
    )
    median_rule_metrics, *score_rule_metrics = sorted(
        collect_rows(spending.compare_alert_rules(spark, data_dir))
    )
    assert median_rule_metrics == ("median", None, 3, 2, 1, 0.5, 0.5)
    scores = dict(
        collect_rows(spending.learn_anomaly_scores(spark, data_dir), "line_no", "score")
    )
    assert [row[3:5] for row in score_rule_metrics] == [
        tuple(
            sum(scores[line] >= threshold for line in lines)
            for lines in [(5, 10, 13), (5, 13)]
        )
        for threshold in anomalies.SCORE_THRESHOLDS
    ]


def is_within_rank_tolerance(value, sorted_values, quantile, tolerance):
    min_rank = max(1, math.floor((quantile - tolerance) * len(sorted_values)))
    max_rank = min(
        len(sorted_values), math.ceil((quantile + tolerance) * len(sorted_values)) + 1
    )
    return sorted_values[min_rank - 1] <= value <= sorted_values[max_rank - 1]


def test_approximate_outlier_bounds(spark, sample_dir, tagged):
    groups = defaultdict(list)
    for line in tagged:
        if line.txn_type in ("Expense", "Income"):
            groups[line.household_id, line.year, line.category].append(line.amount)
    rows = collect_rows(spending.approx_outlier_bounds(spark, sample_dir))
    assert sorted(row[:4] for row in rows) == sorted(
        (*key, len(amounts)) for key, amounts in groups.items()
    )
    for *key, count, median, bound in rows:
        abs_amounts = sorted(
            float(abs(amount)) for amount in groups[tuple(key)] if amount is not None
        )
        assert (
            is_within_rank_tolerance(median, abs_amounts, 0.5, 0.01)
            if abs_amounts
            else median is None
        )
        assert bound == (max(2000, 8 * median) if count >= 5 and abs_amounts else 2000)


def test_approximate_spending_percentiles(spark, sample_dir, charged):
    groups = defaultdict(list)
    for line in charged:
        groups[line.year, line.category].append(float(-line.amount))
    rows = collect_rows(spending.approx_spending_percentiles(spark, sample_dir))
    assert sorted(row[:3] for row in rows) == sorted(
        (*key, len(amounts)) for key, amounts in groups.items()
    )
    for year, category, _, *estimates in rows:
        for estimate, quantile in zip(estimates, (0.5, 0.9, 0.99)):
            assert is_within_rank_tolerance(
                estimate, sorted(groups[year, category]), quantile, 0.002
            )


def test_approximate_category_reach(spark, sample_dir, dated):
    groups = defaultdict(list)
    for line in dated:
        for period in (str(line.year), "all"):
            groups[line.category, period, line.txn_type].append(
                (line.household_id, line.description)
            )
    rows = collect_rows(spending.approx_category_reach(spark, sample_dir))
    assert sorted(row[:4] for row in rows) == sorted(
        (*key, len(records)) for key, records in groups.items()
    )
    for *key, _, households, descriptions in rows:
        exact_counts = [
            len(set(values) - {None}) for values in zip(*groups[tuple(key)])
        ]
        assert [households, descriptions] == pytest.approx(
            exact_counts, rel=0.05, abs=2
        )
