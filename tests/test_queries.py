"""Test every query with an exact result against its SQL definition or the brute-force inbox reference model."""

import re
from concurrent.futures import ThreadPoolExecutor
from contextvars import ContextVar

import pytest

from hearthbook import definitions
from hearthbook.catalog import get_entry_points
from hearthbook.toolkit.scratch import materialize
from tests import inbox_model
from tests.support import assert_same_rows, run_sql_definition, watching_actions

QUERIES = get_entry_points()
EXACT_MATCH_QUERIES = sorted(
    name
    for name in QUERIES
    if name in definitions.names() or hasattr(inbox_model, name)
)
# Together, these jobs exercise every reader and every core business rule.
END_TO_END_JOBS = [
    "portfolio_sync",
    "close_budget_year",
    "market_statistics",
    "portfolio_dashboard",
    "cash_flow_dashboard",
]
CASES = [("sample", name) for name in END_TO_END_JOBS] + [
    ("rough", name) for name in EXACT_MATCH_QUERIES
]
# Match Python UDFs, joins without a join key, and single-partition shuffles of anything but global partial aggregates.
UNSCALABLE_OPERATOR_PATTERN = re.compile(
    r"EvalPython|InArrow|InPandas|CartesianProduct|BroadcastNestedLoopJoin"
    r"|- Exchange SinglePartition.*\n(?!.*Aggregate\(keys?=\[\])"
)

_unscalable_operators = ContextVar("bad_steps")


def note_bad_steps(frame):
    _unscalable_operators.get([]).extend(
        UNSCALABLE_OPERATOR_PATTERN.findall(
            frame._jdf.queryExecution().executedPlan().toString()
        )
    )


def find_unscalable_operators(func):
    """Return the unscalable operators in all plans `func` executes. Requires `watching_actions(note_bad_steps)`."""
    _unscalable_operators.set([])
    func()
    return _unscalable_operators.get()


def check_query(spark, folder, name):
    """Assert that a query returns the expected rows without unscalable operators, and return the row count."""
    expected = (
        getattr(inbox_model, name)(folder)
        if hasattr(inbox_model, name)
        else run_sql_definition(folder, name)
    )
    assert (
        find_unscalable_operators(
            lambda: assert_same_rows(QUERIES[name](spark, folder), expected)
        )
        == []
    )
    return len(expected)


def test_plan_check_detects_operators_upstream_of_materialization(spark):
    numbers_df = spark.range(9)
    with watching_actions(note_bad_steps):
        assert find_unscalable_operators(
            lambda: materialize(numbers_df.crossJoin(numbers_df.toDF("other")))
        )
        assert find_unscalable_operators(
            lambda: materialize(
                numbers_df.selectExpr("rank() OVER (ORDER BY -id) AS place")
            )
        )
        assert not find_unscalable_operators(
            lambda: materialize(numbers_df.selectExpr("sum(id) AS total"))
        )


@pytest.fixture(scope="module")
def checks(request, spark, sample_dir, rough_dir):
    """Yield a future per selected case. Cases run concurrently because one small query leaves most cores idle."""
    data_dirs = {"sample": sample_dir, "rough": rough_dir}
    selected_cases = [
        test.callspec.params["case"]
        for test in request.session.items
        if "checks" in test.fixturenames
    ]
    with watching_actions(note_bad_steps), ThreadPoolExecutor(4) as pool:
        yield {
            (dataset, name): pool.submit(check_query, spark, data_dirs[dataset], name)
            for dataset, name in selected_cases
        }
        pool.shutdown(cancel_futures=True)
