"""Test square matrix file I/O and the nearest correlation matrix solver."""

import csv
from collections import defaultdict
from itertools import product
from pathlib import Path

import numpy as np
import pytest

from hearthbook.models.valid_covariance import nearest_correlation
from hearthbook.plans import market
from hearthbook.sources.matrix_files import (
    MARKET_MATRICES,
    read_matrices,
    write_matrices,
)
from hearthbook.toolkit.frames import create_local_df
from tests.support import collect_rows, run_sql_definition


def reference_alternating_projections(matrix, max_iterations=3_000):
    """Compute the nearest correlation matrix by alternating projections with a full Dykstra correction matrix."""
    current = matrix.copy()
    correction = np.zeros_like(matrix)
    for _ in range(max_iterations):
        eigenvalues, eigenvectors = np.linalg.eigh(corrected := current - correction)
        current = eigenvectors * eigenvalues.clip(0) @ eigenvectors.T
        correction = current - corrected
        if np.allclose(current.diagonal(), 1, rtol=0, atol=1e-11):
            break
        np.fill_diagonal(current, 1)
    return current


def test_nearest_correlation_matches_published_example_and_preserves_valid_matrix():
    repaired = nearest_correlation(np.array([[1.0, 1, 0], [1, 1, 1], [0, 1, 1]]))
    assert repaired[0] == pytest.approx([1, 0.7607, 0.1573], abs=1e-4)
    assert (nearest_correlation(np.ones((4, 4))) == 1).all()


@pytest.mark.parametrize("data", ["rough_dir", "large_sample_dir"])
def test_repair_covariance_returns_nearest_valid_matrix_per_watchlist(
    spark, request, data
):
    data_dir = request.getfixturevalue(data)
    symbols_by_household = defaultdict(set)
    repaired_count = 0
    corr_by_pair = {
        (a, b): correlation
        for a, b, _, correlation, _ in run_sql_definition(data_dir, "return_pair_stats")
    }
    volatility = {
        row[0]: row[-1] for row in run_sql_definition(data_dir, "return_statistics")
    }
    for household_id, symbol, _ in run_sql_definition(data_dir, "watchlist_pairs"):
        if corr_by_pair[symbol, symbol] is not None:
            symbols_by_household[household_id].add(symbol)
    rows = collect_rows(market.repair_covariance(spark, data_dir))
    actual = {row[:3]: row[3:] for row in rows}
    assert len(rows) == sum(
        len(symbols) ** 2 for symbols in symbols_by_household.values()
    )
    for household_id, symbols in symbols_by_household.items():
        pairs, shape = list(product(symbols, repeat=2)), (len(symbols), len(symbols))
        input_corr = np.array([corr_by_pair[pair] for pair in pairs], float).reshape(
            shape
        )
        reported_corr, repaired_corr, covariance = np.array(
            [actual[household_id, *pair] for pair in pairs], float
        ).T.reshape(3, *shape)
        np.testing.assert_allclose(reported_corr, input_corr, atol=1e-9)
        np.testing.assert_allclose(
            repaired_corr,
            reference_alternating_projections(np.nan_to_num(input_corr)),
            atol=1e-6,
        )
        scales = np.reshape([volatility[a] * volatility[b] for a, b in pairs], shape)
        np.testing.assert_allclose(covariance, repaired_corr * scales)
        assert (
            np.linalg.eigvalsh(repaired_corr)[0] > -1e-8
            and np.abs(repaired_corr.diagonal() - 1).max() < 1e-9
        )
        repaired_count += np.linalg.eigvalsh(np.nan_to_num(input_corr))[0] < -1e-6
    assert repaired_count or data == "rough_dir"


def test_matrix_files_are_square_preserve_symbols_and_are_replaced_on_rerun(spark, out):
    symbols = sorted(
        [
            "",
            " padded ",
            'a "quote", a comma',
            "two\r\nlines",
            "ends\r",
            "﻿marked",
            "😀",
            "\\",
        ]
    )
    values = {
        pair: None if "" in pair else 1e-7 / (3 + n)
        for n, pair in enumerate(product(symbols, repeat=2))
    }
    schema = "household_id bigint, symbol_a string, symbol_b string, correlation double"
    for rows in (
        [(1, "OLD", "OLD", 1.0), (2, "OLD", "OLD", 1.0)],
        [(1, *pair, values[pair]) for pair in values],
    ):
        write_matrices(
            create_local_df(spark, rows[::-1], schema), {"corr": "correlation"}, out
        )

    with Path(
        out, MARKET_MATRICES, "version=2/statistic=corr/household_id=1/corr.csv"
    ).open(newline="") as file:
        header, *records = csv.reader(file)
    assert header[1:] == [record[0] for record in records] == symbols
    assert [
        float(cell) if cell else None for record in records for cell in record[1:]
    ] == list(values.values())
    expected = [
        (1, "corr", symbols.index(a) + 1, symbols.index(b) + 1, a, b, values[a, b])
        for a, b in values
    ]
    assert sorted(collect_rows(read_matrices(spark, out))) == expected
