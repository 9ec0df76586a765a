"""Single entry point that runs the portfolio and budget jobs for all drop folders."""

import logging
from collections.abc import Sequence
from datetime import date
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hearthbook.jobs.budget import close_budget_year
from hearthbook.jobs.outputs import HOUSEHOLD_ACCOUNTS, JOB_STATUS
from hearthbook.jobs.portfolio import portfolio_sync
from hearthbook.jobs.status import DONE
from hearthbook.operators.conservation import METRIC_COLUMNS
from hearthbook.rules import DEFAULT_AS_OF
from hearthbook.toolkit.frames import run_concurrently, union_by_name
from hearthbook.toolkit.scratch import resolve_output_folder, scratch_scope

JOBS = {
    "portfolio": portfolio_sync,
    "budget": partial(close_budget_year, store_result=False),
}

_logger = logging.getLogger(__name__)


class HouseholdsFailedError(Exception):
    """Raised when some households have missing or invalid input. The rest are refreshed; `outcomes` lists both."""

    def __init__(self, failures: int, outcomes: DataFrame) -> None:
        super().__init__(f"{failures} household jobs had missing or invalid input.")
        self.failures = failures
        self.outcomes = outcomes


def refresh_households(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    jobs: Sequence[str] = tuple(JOBS),
    run_id: str | None = None,
    strict: bool = False,
    by_household: bool = False,
    drop_dir: str | None = None,
) -> DataFrame:
    """Run the selected jobs concurrently, and return the status of each household in each job.

    If one job fails, the other still finishes before the error is raised. Rerunning with the same `run_id` skips
    completed jobs. Household failures are logged or, with `strict`, raised as `HouseholdsFailedError` after all
    outputs are written. A job whose totals do not reconcile publishes nothing and raises `ReconciliationError`;
    `by_household` also records the reconciliation totals per household. With `drop_dir`, files are read directly
    from that directory and do not need to be imported.
    """
    if not jobs or not set(jobs) <= set(JOBS):
        raise ValueError(
            f"Choose one or more of the jobs {sorted(JOBS)}, not {list(jobs)}."
        )
    root = resolve_output_folder(spark, output_dir)
    resolved_run_id = run_id or uuid4().hex

    def read_job_status(job: str) -> DataFrame:
        return (
            JOB_STATUS[job].read(spark, root).filter(col("run_id") == resolved_run_id)
        )

    def run_if_incomplete(job: str) -> DataFrame:
        if read_job_status(job).isEmpty():
            with scratch_scope():
                JOBS[job](
                    spark,
                    data_dir,
                    root,
                    as_of,
                    run_id=resolved_run_id,
                    by_household=by_household,
                    drop_dir=drop_dir,
                )
        return read_job_status(job)

    job_statuses = run_concurrently(
        spark, *[partial(run_if_incomplete, job) for job in dict.fromkeys(jobs)]
    )
    outcomes = union_by_name(*job_statuses).select(
        "household_id", "job", "status", "failed_kind", "output_rows"
    )
    if failure_count := outcomes.filter(col("status") != DONE).count():
        error = HouseholdsFailedError(failure_count, outcomes)
        if strict:
            raise error
        _logger.warning("%s See %s/job_status.", error, root)
    return outcomes


def reconcile_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    run_id: str | None = None,
    drop_dir: str | None = None,
) -> DataFrame:
    """Refresh all households, and return reconciled line counts and amounts for those that succeeded.

    Each household has one row per flow: market `value` and reported `income` into the holdings, and transactions into
    the `report` and the `ledger`. Input must equal excluded plus output, with each total measured independently.
    """
    root = resolve_output_folder(spark, output_dir)
    resolved_run_id = run_id or uuid4().hex
    refresh_households(
        spark,
        data_dir,
        root,
        as_of,
        run_id=resolved_run_id,
        by_household=True,
        drop_dir=drop_dir,
    )
    household_totals = union_by_name(
        *[table.read(spark, root) for table in HOUSEHOLD_ACCOUNTS.values()]
    )
    return household_totals.filter(col("run_id") == resolved_run_id).select(
        "household_id", "flow", *METRIC_COLUMNS
    )
