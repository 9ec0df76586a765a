"""Build the portfolio and cash-flow dashboard pages from the saved outputs of other jobs."""

from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, struct, when

from hearthbook.functions.numbers import coalesce_to_zero
from hearthbook.jobs import outputs, reports
from hearthbook.jobs.budget import backfill, close_budget_year
from hearthbook.jobs.portfolio import build_holdings
from hearthbook.operators import alerts, allocation, cash_flow
from hearthbook.plans.books import Budgets, ParsedSheets, Sheets, step
from hearthbook.rules import DEFAULT_AS_OF
from hearthbook.sources import alert_logs, csv_outputs
from hearthbook.toolkit.frames import run_concurrently, union_by_name
from hearthbook.toolkit.joins import join_lookup
from hearthbook.toolkit.scratch import (
    materialize,
    resolve_output_folder,
    scratch_scope,
    tidy_scratch,
)

# The `PageTables` steps that can be requested individually.
PAGES = (
    "overview",
    "portfolio",
    "allocation",
    "account_types",
    "cash_flow",
    "yearly",
    "ledger_by_year",
    "alert_panel",
)


@dataclass(frozen=True)
class PageTables(Sheets):
    """Dashboard tables built from the outputs in `root` and the data folder's budget sheets, modifying neither."""

    root: str

    @step
    def snapshot_dates(self) -> DataFrame:
        """Return each household's last successful sync date, so a failed sync falls back to the previous snapshot."""
        return materialize(csv_outputs.get_latest_snapshot_dates(self.spark, self.root))

    @step
    def class_totals(self) -> DataFrame:
        return materialize(
            allocation.class_totals(
                csv_outputs.read_dated_holdings(self.root, self.snapshot_dates)
            )
        )

    @step
    def portfolio(self) -> DataFrame:
        return allocation.format_portfolio_page(self.class_totals)

    @step
    def allocation(self) -> DataFrame:
        return allocation.allocation_summary(self.class_totals)

    @step
    def account_types(self) -> DataFrame:
        return allocation.account_type_summary(self.class_totals)

    @step
    def stored_ledger(self) -> DataFrame:
        return outputs.LEDGER.read(self.spark, self.root, reused=True)

    @step
    def stored_totals(self) -> DataFrame:
        return materialize(
            cash_flow.ledger_totals(
                self.stored_ledger, bool_or("updated").alias("updated")
            )
        )

    @step
    def sheets(self) -> DataFrame:
        """Return the sheets of households with no stored ledger. Other sheets are not displayed, so are not parsed."""
        stored_households = materialize(
            self.stored_totals.select("household_id").distinct()
        )
        return materialize(
            join_lookup(
                self.all_sheets(), stored_households, ["household_id"], "left_anti"
            )
        )

    @step
    def saved_ledger(self) -> DataFrame:
        """Return the stored ledger, falling back to the budget sheets for households without one."""
        return union_by_name(self.stored_ledger, self.ledger)

    @step
    def saved_totals(self) -> DataFrame:
        """Return `saved_ledger` aggregated by sheet and year, for tables that need no line-level detail."""
        return union_by_name(self.stored_totals, cash_flow.ledger_totals(self.ledger))

    @step
    def ledger_by_year(self) -> DataFrame:
        return cash_flow.ledger_by_year(self.saved_ledger)

    @step
    def yearly(self) -> DataFrame:
        return materialize(cash_flow.cash_flow(self.saved_totals))

    @step
    def log_lines(self) -> DataFrame:
        return reports.scan_logs(
            self.root, outputs.LOGGED_EXPORTS.read(self.spark, self.root)
        )

    @step
    def alert_items(self) -> DataFrame:
        return materialize(alert_logs.parse_log_lines(self.log_lines))

    @step
    def cash_flow(self) -> DataFrame:
        return cash_flow.format_cash_flow_page(
            *run_concurrently(self.spark, lambda: self.yearly, lambda: self.alert_items)
        )

    @step
    def alert_panel(self) -> DataFrame:
        """Return the alerts in each household's latest log. Drop-folder logs always override loaded-export logs."""

        def union_with_priority(dfs: list[DataFrame]) -> DataFrame:
            return union_by_name(
                *[
                    df.withColumn("archive", lit(priority))
                    for priority, df in enumerate(dfs)
                ]
            )

        loaded_dir = f"{self.root}/{outputs.LOADED_SUBDIR}"
        logs = [
            outputs.LOGGED_EXPORTS.read(self.spark, folder)
            for folder in (loaded_dir, self.root)
        ]
        loaded_lines, inbox_alerts = run_concurrently(
            self.spark,
            partial(reports.scan_logs, loaded_dir, logs[0]),
            lambda: self.alert_items,
        )
        latest_log_col = F.max(struct("archive", "exported_at", "year")).alias("log")
        latest_logs = materialize(
            union_with_priority(logs)
            .groupBy("household_id")
            .agg(latest_log_col)
            .select("household_id", "log.*")
        )

        def filter_to_latest_log(df: DataFrame, priority: int) -> DataFrame:
            return join_lookup(
                df,
                latest_logs.filter(col("archive") == priority),
                ["household_id", "year"],
                "left_semi",
            )

        latest_alerts = union_by_name(
            alert_logs.parse_log_lines(filter_to_latest_log(loaded_lines, 0)),
            filter_to_latest_log(inbox_alerts, 1),
        )
        return alerts.alert_panel(self.saved_totals, latest_logs, latest_alerts)

    @step
    def overview(self) -> DataFrame:
        """Return one row per household with the KPIs of both pages and their data sources."""
        totals, yearly = run_concurrently(
            self.spark, lambda: self.class_totals, lambda: self.yearly
        )
        kpis = allocation.portfolio_kpis(
            union_by_name(totals, self.snapshot_dates)
        ).select(
            "household_id",
            "market_value",
            "gain",
            coalesce_to_zero("annual_income", "double").alias("annual_income"),
        )
        source_col = (
            when(bool_or("updated"), "updated").otherwise("input").alias("ledger_from")
        )
        ledger_sources = self.saved_totals.groupBy("household_id").agg(source_col)
        budgets = ledger_sources.join(
            cash_flow.latest_year_review(yearly), "household_id"
        )
        return self.snapshot_dates.join(kpis, "household_id").join(
            budgets, "household_id", "full"
        )


def publish_portfolio_page(pages: PageTables, folder: str) -> DataFrame:
    """Publish the portfolio KPIs, both summaries and chart data to `<folder>/pages`, and return the formatted page."""
    run_concurrently(
        pages.spark,
        partial(outputs.PORTFOLIO_PAGE.replace, folder, pages.portfolio),
        partial(
            outputs.ALLOCATION_SHARES.replace,
            folder,
            allocation.allocation_shares(pages.class_totals),
        ),
    )
    return outputs.PORTFOLIO_PAGE.read(pages.spark, folder)


def publish_cash_flow_page(pages: PageTables, folder: str) -> DataFrame:
    """Publish the yearly KPIs, chart data, ledgers and alerts to `<folder>/pages`, and return the yearly KPIs."""
    run_concurrently(
        pages.spark,
        lambda: outputs.CASH_FLOW_PAGE.replace(folder, pages.cash_flow),
        lambda: outputs.CASH_FLOW_SERIES.replace(
            folder, cash_flow.cash_flow_series(pages.yearly)
        ),
        lambda: outputs.RECENT_LEDGERS.replace(folder, pages.ledger_by_year),
        lambda: outputs.ALERT_ITEMS.replace(folder, pages.alert_items),
        lambda: outputs.ALERT_PANEL.replace(folder, pages.alert_panel),
    )
    return outputs.CASH_FLOW_PAGE.read(pages.spark, folder)


@tidy_scratch
def open_saved_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    page: str = "overview",
    pages_dir: str | None = None,
) -> DataFrame:
    """Return one dashboard table from the latest saved outputs, without running a job or modifying those outputs.

    Only the budget sheets are read from the data folder. With `pages_dir`, all tables of both pages are also
    published to that directory. If no outputs exist yet, the pages are built from the sheets alone.
    """
    if page not in PAGES:
        raise ValueError(f"Choose one of the pages {list(PAGES)}, not {page!r}.")
    pages = PageTables(spark, data_dir, resolve_output_folder(spark, output_dir))
    if pages_dir:
        publishers = (publish_portfolio_page, publish_cash_flow_page)
        run_concurrently(
            spark, *[partial(publish, pages, pages_dir) for publish in publishers]
        )
    return getattr(pages, page)


@scratch_scope()
def portfolio_dashboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Write a holdings snapshot from the loaded exports, then publish and return the formatted portfolio page."""
    root = resolve_output_folder(spark, output_dir)
    build_holdings(spark, data_dir, root, as_of)
    loaded_dir = outputs.get_loaded_dir(spark, root)
    return publish_portfolio_page(PageTables(spark, data_dir, loaded_dir), loaded_dir)


@scratch_scope()
def cash_flow_dashboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Update the ledgers and alert logs from the loaded transactions, then publish the cash-flow page."""
    loaded_dir = outputs.get_loaded_dir(spark, output_dir)
    pipeline = Budgets(spark, data_dir, reused=["exports"])
    run_concurrently(
        spark,
        partial(reports.write_logs, loaded_dir, pipeline, as_of),
        partial(backfill, loaded_dir, pipeline),
    )
    return publish_cash_flow_page(PageTables(spark, data_dir, loaded_dir), loaded_dir)


@tidy_scratch
def current_alert_panel(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Write alert logs for the loaded exports, close the drop-folder budget years, and return the alert panel.

    The panel shows each household's latest log. To skip these jobs, call `open_saved_pages` with `page="alert_panel"`.
    """
    root = resolve_output_folder(spark, output_dir)
    sheet_pipeline = Sheets(spark, data_dir)
    parsed_sheets = ParsedSheets(sheet_pipeline.layouts, sheet_pipeline.budget_lines)
    jobs = (reports.write_alert_log, partial(close_budget_year, store_result=False))
    run_concurrently(
        spark,
        *[
            partial(job, spark, data_dir, root, as_of, parsed_sheets=parsed_sheets)
            for job in jobs
        ],
    )
    return open_saved_pages(spark, data_dir, root, "alert_panel")
