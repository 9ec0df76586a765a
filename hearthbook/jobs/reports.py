"""The yearly report of each household: lookup, register, monthly summary, alerts and the alert log."""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from hearthbook.jobs import outputs
from hearthbook.operators import categories, transactions
from hearthbook.plans.books import Budgets, ParsedSheets, Spending
from hearthbook.rules import DEFAULT_AS_OF
from hearthbook.sources import alert_logs
from hearthbook.sources.mapping_files import TYPES
from hearthbook.toolkit.frames import run_concurrently, union_by_name
from hearthbook.toolkit.joins import join_lookup
from hearthbook.toolkit.scratch import (
    materialize,
    resolve_output_folder,
    scratch_scope,
    tidy_scratch,
)

SHARED = "shared"


def set_aside_exports(root: str, spending: Spending) -> None:
    """Record the unusable exports and the reason each was rejected."""
    outputs.UNUSABLE_EXPORTS.merge(
        root, transactions.unusable_exports(spending.exports), scope=spending.exports
    )


def write_lookup(root: str, spending: Spending) -> None:
    """Write the category type lookups used for each year: one copy of the shared lookup, plus per-household ones."""
    # Safe to collect: at most one value per four-digit year.
    years = [row.year for row in spending.years.select("year").distinct().collect()]
    shared_columns = {
        "owner": lit(SHARED),
        "year": explode(lit(years).cast("array<int>")),
    }
    entries = transactions.build_type_lookup(
        spending.table("category_types")
    ).withColumns(shared_columns)
    owners = spending.years.select(
        "household_id", "year", col("household_id").cast("string").alias("owner")
    )
    if (household_types := spending.own_lookup(TYPES)) is not None:
        entries = union_by_name(
            entries, join_lookup(household_types, owners, ["household_id"], "inner")
        )
    outputs.CATEGORY_LOOKUP.merge(
        root, entries.repartition("year", "owner"), scope=owners
    )


def write_logs(root: str, book: Budgets, as_of: date) -> DataFrame:
    """Write a text alert log for each household and year in the pipeline, and return the log lines."""
    lines = alert_logs.render_alert_log(book.alerts, as_of)
    run_id = alert_logs.write_log_lines(lines, root, book.years.count())
    outputs.LOGGED_EXPORTS.merge(root, book.years.withColumn("run", lit(run_id)))
    return lines


def scan_logs(root: str, logs: DataFrame) -> DataFrame:
    """Scan the log lines of the runs referenced by the given `LOGGED_EXPORTS` rows, or of all runs if any is null."""
    # Safe to collect: at most one value per run.
    run_ids = [run_id for (run_id,) in logs.select("run").distinct().collect()]
    return alert_logs.scan_log_lines(
        logs.sparkSession, root, None if None in run_ids else run_ids
    )


def build_report_writers(root: str, book: Spending) -> list[Callable[[], None]]:
    """Return writers for the lookup, register and monthly summary. Each overwrites only the given household-years."""

    def write_register() -> None:
        outputs.REGISTER.merge(
            root,
            transactions.build_transaction_register(book.tagged, book.year_sizes),
            book.years,
        )

    def write_summary() -> None:
        summary = categories.monthly_summary(book.pivot, book.year_sizes)
        outputs.MONTHLY_SUMMARY.merge(
            root, book.audit.watch("summary", summary), book.years
        )

    return [partial(write_lookup, root, book), write_register, write_summary]


@tidy_scratch
def tag_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each household's current transactions per year, tagged by type. Unusable exports are quarantined."""
    spending = Spending(spark, data_dir, reused=["exports"])
    quarantine_exports = partial(
        set_aside_exports, outputs.get_loaded_dir(spark, output_dir), spending
    )
    return run_concurrently(spark, lambda: spending.tagged, quarantine_exports)[0]


@scratch_scope()
def bucket_transactions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    merged_dir: str | None = None,
) -> DataFrame:
    """Store the current tagged transactions bucketed by household, and return their pivot, which needs no shuffle.

    Transactions come from the loaded exports or, if `merged_dir` is set, from the `merge_transaction_exports` output
    in that directory. Other household-years already in the store are preserved. Pass `output_dir` as a query's
    `store_dir` to run it against the stored snapshot.
    """
    root = resolve_output_folder(spark, output_dir)
    pipeline = Spending(spark, data_dir)
    if merged_dir is None:
        lines = transactions.get_current_lines(pipeline.lines, pipeline.years)
        years = pipeline.years
    elif outputs.CURRENT_TRANSACTIONS.exists(spark, merged_dir):
        lines = outputs.CURRENT_TRANSACTIONS.read(spark, merged_dir)
        years = materialize(transactions.merged_exports(lines))
    else:
        raise FileNotFoundError(f"No transactions have been merged into {merged_dir}.")
    store = outputs.TAGGED_TRANSACTIONS
    tagged = transactions.tag_merged_transactions(
        lines, pipeline.table("category_types")
    )
    if store.exists(spark, root):
        exclude_updated = partial(
            join_lookup,
            lookup=years,
            keys=transactions.HOUSEHOLD_YEAR_KEY,
            how="left_anti",
        )
        unchanged = store.per_household(spark, root, exclude_updated)
        tagged = union_by_name(tagged, unchanged)
        years = union_by_name(years, transactions.merged_exports(unchanged))
    store.replace(root, tagged, years)
    return Spending(spark, data_dir, store_dir=root).pivot.drop(
        "in_year_count", "txn_count", "net"
    )


@tidy_scratch
def alert_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the unmapped categories, unbudgeted categories and abnormal transactions of every year."""
    alerts = Budgets(spark, data_dir).alerts
    outputs.ALERTS.merge(outputs.get_loaded_dir(spark, output_dir), alerts)
    return alerts


@scratch_scope()
def write_transaction_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Write the four datasets of every household's yearly report, and return the register read back from storage."""
    root = outputs.get_loaded_dir(spark, output_dir)
    pipeline = Budgets(
        spark,
        data_dir,
        store_dir=store_dir,
        reused=["pivot"] if store_dir else ["tagged", "pivot"],
    )
    run_concurrently(
        spark,
        *build_report_writers(root, pipeline),
        lambda: outputs.ALERTS.merge(root, pipeline.alerts),
    )
    return outputs.REGISTER.read(spark, root)


@tidy_scratch
def write_alert_log(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    parsed_sheets: ParsedSheets | None = None,
) -> DataFrame:
    """Write each household's yearly alerts as a text file dated `as_of`, and return the lines."""
    pipeline = Budgets(spark, data_dir, parsed_sheets=parsed_sheets)
    return write_logs(outputs.get_loaded_dir(spark, output_dir), pipeline, as_of)


@tidy_scratch
def read_alert_logs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Update the alert log archive, then parse all its files into items by section."""
    root = outputs.get_loaded_dir(spark, output_dir)
    write_logs(root, Budgets(spark, data_dir), as_of)
    return alert_logs.parse_log_lines(
        scan_logs(root, outputs.LOGGED_EXPORTS.read(spark, root))
    )
