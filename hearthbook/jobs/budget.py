"""Jobs that update the multi-year budget ledgers. The households' source sheets are never modified."""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from hearthbook.jobs import outputs, reports
from hearthbook.jobs.balance import check_balance
from hearthbook.jobs.loading import quarantine
from hearthbook.jobs.status import get_household_status, write_status
from hearthbook.operators import line_identity
from hearthbook.operators.cash_flow import ledger_totals
from hearthbook.operators.conservation import (
    Audit,
    backfill_control_totals,
    budget_control_totals,
)
from hearthbook.operators.line_identity import SHEET_KEY, SHEET_YEAR_KEY
from hearthbook.plans.books import (
    Budgets,
    DownloadedBudgetPipeline,
    ParsedSheets,
    Sheets,
)
from hearthbook.rules import DEFAULT_AS_OF, OUTLIER_RULES, OutlierRules
from hearthbook.sources import inbox
from hearthbook.sources.versions import published_together
from hearthbook.toolkit.frames import run_concurrently, union_by_name
from hearthbook.toolkit.joins import join_lookup
from hearthbook.toolkit.scratch import (
    materialize,
    resolve_output_folder,
    scratch_scope,
    tidy_scratch,
)


def set_aside_sheets(root: str, sheets: Sheets) -> None:
    """Record the rejected sheets and their rejection reasons."""
    outputs.REJECTED_SHEETS.merge(
        root, sheets.layouts.filter(col("status") != inbox.OK), scope=sheets.layouts
    )


def _read_booked_years(root: str, sheets: Sheets) -> DataFrame:
    """Read the years booked by previous runs, filtered to currently valid sheets."""
    valid_keys_df = sheets.layouts.filter(col("status") == inbox.OK).select(*SHEET_KEY)
    return join_lookup(
        outputs.BOOKED_YEARS.read(sheets.spark, root),
        valid_keys_df,
        SHEET_KEY,
        "left_semi",
    )


def _build_ledger_writers(
    root: str, sheets: Sheets, ledger_df: DataFrame, scope_df: DataFrame
) -> list[Callable[[], None]]:
    """Build writers that overwrite the in-scope households' ledgers, mapping previously booked years to current lines.

    `scope_df` must contain every household in `sheets`, which guarantees that all written rows are in scope.
    """
    writers = []
    if outputs.BOOKED_YEARS.exists(sheets.spark, root):
        # Materialize the scope because, after the first run, every writer records these households.
        scope_df = materialize(scope_df.select("household_id").distinct())
        updated_keys_df = ledger_df.filter("updated").select(*SHEET_YEAR_KEY).distinct()
        history_df = materialize(
            join_lookup(
                _read_booked_years(root, sheets),
                updated_keys_df,
                SHEET_YEAR_KEY,
                "left_anti",
            )
        )
        affected_keys_df = history_df.select(*SHEET_KEY).distinct()
        lines_df = materialize(
            join_lookup(
                sheets.budget_lines.drop("amounts"),
                affected_keys_df,
                SHEET_KEY,
                "left_semi",
            )
        )
        aligned_df = materialize(line_identity.align_lines(history_df, lines_df))
        ledger_df = line_identity.carry_booked_years(ledger_df, aligned_df, lines_df)
        writers.append(
            partial(
                outputs.LEFT_OVER_LINES.merge,
                root,
                line_identity.left_over_lines(aligned_df),
                scope_df,
            )
        )
    return [
        *writers,
        partial(outputs.LEDGER.merge, root, ledger_df, scope_df, rows_in_scope=True),
        partial(
            outputs.LEDGER_TOTALS.merge,
            root,
            ledger_totals(ledger_df),
            scope_df,
            rows_in_scope=True,
        ),
    ]


def write_budget_ledger(root: str, book: Budgets) -> DataFrame:
    """Merge this run's years into the stored ledger and totals. Return the sheets with only those years booked.

    The stored ledger also retains years booked by previous runs. It is overwritten for every household with a sheet
    or a year in `book`, so a sheet that is currently missing or rejected has no rows until it is fixed.
    """
    # Materialize only the updated cells; the rest come directly from the stored budget lines.
    booked_df = book.audit.store(
        "updated_ledger", book.updated_ledger.filter("updated")
    )
    ledger_df = union_by_name(book.updated_ledger.filter(~col("updated")), booked_df)
    scope_df = union_by_name(
        book.sheets.select("household_id"), book.years.select("household_id")
    )
    write_booked_years = partial(outputs.BOOKED_YEARS.merge, root, booked_df)
    run_concurrently(
        book.spark,
        write_booked_years,
        *_build_ledger_writers(root, book, ledger_df, scope_df),
    )
    return ledger_df


@scratch_scope()
def carry_booked_years(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    follow_renames: bool = False,
) -> DataFrame:
    """Sync the stored ledgers with edited sheets, preserving each line's booked years, and return the ledgers.

    Transactions are not read. A deleted line's amounts are reassigned to another line with the same label, falling
    back to Others and then to an unlabeled row 0. `LEFT_OVER_LINES` records the reassignment, which is reversed if
    the line is restored. With `follow_renames`, a line that replaces a deleted one permanently inherits its booked
    years.
    """
    root = resolve_output_folder(spark, output_dir)
    sheets = Sheets(spark, data_dir)
    if follow_renames:
        booked_df = materialize(_read_booked_years(root, sheets))
        outputs.BOOKED_YEARS.merge(
            root, line_identity.relabel_renamed_lines(booked_df, sheets.budget_lines)
        )
    writers = _build_ledger_writers(
        root, sheets, sheets.ledger.withColumn("updated", lit(False)), sheets.sheets
    )
    with published_together():
        run_concurrently(spark, *writers, partial(set_aside_sheets, root, sheets))
    return outputs.LEDGER.read(spark, root).withColumnRenamed("updated", "booked")


@tidy_scratch
def read_budget_ledger(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the budget sheets as one row per line and year, and write the budget lines and rejected sheets."""
    root = resolve_output_folder(spark, output_dir)
    sheets = Sheets(spark, data_dir)
    run_concurrently(
        spark,
        partial(
            outputs.BUDGET_LINES.merge, root, sheets.budget_lines, scope=sheets.layouts
        ),
        partial(set_aside_sheets, root, sheets),
    )
    return sheets.ledger


def backfill(root: str, book: Budgets) -> DataFrame:
    """Run `write_budget_ledger` and record the rejected exports and sheets."""
    writers = (write_budget_ledger, reports.set_aside_exports, set_aside_sheets)
    return run_concurrently(
        book.spark, *[partial(writer, root, book) for writer in writers]
    )[0]


@tidy_scratch
def backfill_budget_years(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the ledgers from all loaded transaction years, publish them if they reconcile, and return them."""
    root = outputs.get_loaded_dir(spark, output_dir)
    audit = Audit(backfill_control_totals())
    book = Budgets(
        spark, data_dir, audit=audit, reused=["exports", "pivot", "resolved"]
    )
    with published_together():
        ledger_df = backfill(root, book)
        check_balance(root, "budget", audit, book.years)
    return ledger_df


@tidy_scratch
def close_budget_year(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    outlier_rules: OutlierRules = OUTLIER_RULES,
    run_id: str | None = None,
    by_household: bool = False,
    drop_dir: str | None = None,
    store_result: bool = True,
    parsed_sheets: ParsedSheets | None = None,
) -> DataFrame:
    """Write each household's annual report, alert log and ledger from its latest transactions download.

    Returns all households' sheets with that year booked. If a household's download is missing or invalid, its ledger
    is left unchanged and the reason is recorded in the job's status table. Outputs are published only if
    reconciliation passes; see `check_balance`. If `drop_dir` is set, files are read from there with no size limit.
    Set `store_result=False` to skip materializing the returned rows when only the outputs are needed. Pass
    `parsed_sheets` to reuse an existing parse of the same sheets.
    """
    root = resolve_output_folder(spark, output_dir)
    audit = Audit(budget_control_totals())
    reused_steps = ["pivot", "resolved"]
    book = DownloadedBudgetPipeline(
        spark,
        data_dir,
        outlier_rules,
        drop_dir=drop_dir,
        audit=audit,
        reused=reused_steps,
        parsed_sheets=parsed_sheets,
    )
    with published_together():
        ledger_df, *_ = run_concurrently(
            spark,
            partial(write_budget_ledger, root, book),
            partial(reports.write_logs, root, book, as_of),
            lambda: outputs.ALERTS.merge(root, book.alerts),
            *reports.build_report_writers(root, book),
            partial(set_aside_sheets, root, book),
            lambda: quarantine(root, book.files, book.checked),
        )
        status_df = get_household_status(
            book.files, book.checked, required=[inbox.TRANSACTIONS]
        )
        run_concurrently(
            spark,
            partial(
                check_balance,
                root,
                "budget",
                audit,
                book.years,
                as_of,
                run_id,
                by_household,
            ),
            partial(
                write_status,
                root,
                "budget",
                status_df,
                ledger_df.filter("updated"),
                run_id,
            ),
        )
    return materialize(ledger_df) if store_result else ledger_df
