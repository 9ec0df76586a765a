"""Control-total reconciliation that a job must pass before publishing its outputs."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from hearthbook.jobs.outputs import HOUSEHOLD_ACCOUNTS, RUN_TOTALS
from hearthbook.operators.conservation import Audit
from hearthbook.sources.versions import published_together
from hearthbook.toolkit.frames import create_local_df
from hearthbook.toolkit.scratch import materialize


class ReconciliationError(Exception):
    """Raised when a job's input and output amounts differ. Its outputs are not published; earlier ones stay current."""


def check_balance(
    root: str,
    job: str,
    audit: Audit,
    done: DataFrame,
    as_of: date | None = None,
    run_id: str | None = None,
    by_household: bool = False,
) -> None:
    """Record the run's control totals and raise `ReconciliationError` if any household fails to reconcile.

    Per-household totals are computed and recorded for the households in `done` if `by_household` is set or the
    run-level totals differ. They determine the outcome, because observed metrics are double-counted when Spark retries
    a stage, and because an overflow in one household's sum must not block the others. Both audit records are
    published whether or not the check passes.
    """
    totals, failure_count = audit.totals(), 0
    with published_together():
        rows = [(as_of, run_id, *metrics) for metrics in totals]
        RUN_TOTALS[job].merge(
            root,
            create_local_df(done.sparkSession, rows, RUN_TOTALS[job].schema).coalesce(
                1
            ),
        )
        if by_household or not all(is_balanced for *_, is_balanced in totals):
            accounts_df = materialize(audit.accounts(done))
            HOUSEHOLD_ACCOUNTS[job].merge(
                root,
                accounts_df.withColumns({"as_of": lit(as_of), "run_id": lit(run_id)}),
            )
            failure_count = accounts_df.filter(~col("balanced")).count()
    if failure_count:
        raise ReconciliationError(
            f"{failure_count} accounts do not add up. See {root}/{HOUSEHOLD_ACCOUNTS[job].name}."
        )
