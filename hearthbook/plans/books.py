"""The steps that queries and jobs share, one book per subject.

A step is built when it is first asked for, so a query touches only the tables that it needs. Steps that are always
read several times are materialized; a job names any others that it will read again in `reused`.
"""

from collections.abc import Callable, Collection
from dataclasses import dataclass, field
from datetime import date
from functools import wraps
from threading import Lock
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when

from hearthbook.jobs.outputs import TAGGED_TRANSACTIONS
from hearthbook.operators import (
    alerts,
    budget,
    categories,
    exports,
    holdings,
    income,
    outliers,
    pairs,
    positions,
    prices,
    returns,
    splits,
    transactions,
)
from hearthbook.operators.conservation import Audit
from hearthbook.rules import (
    DEFAULT_AS_OF,
    HISTORY_START,
    OUTLIER_RULES,
    PORTFOLIO_RULES,
    PRIMARY,
    SECONDARY,
    OutlierRules,
    PortfolioRules,
)
from hearthbook.sources import (
    budget_sheets,
    drop_folders,
    inbox,
    mapping_files,
    transaction_files,
)
from hearthbook.sources.inbox import INCOME_REPORT
from hearthbook.sources.tables import IMPORTED_FILES, has_table, read_table
from hearthbook.toolkit.frames import run_concurrently, union_by_name
from hearthbook.toolkit.ranking import find_skewed_keys
from hearthbook.toolkit.scratch import materialize


@dataclass(frozen=True)
class Book:
    """The input tables of one data folder, and the steps built from them so far. `audit` sees those it stores."""

    spark: SparkSession
    data_dir: str
    reused: Collection[str] = field(default=(), kw_only=True)
    audit: Audit = field(default_factory=Audit, kw_only=True)
    _built: dict[str, DataFrame] = field(default_factory=dict, init=False, repr=False)
    _locks: dict[str, Lock] = field(default_factory=dict, init=False, repr=False)

    def __post_init__(self) -> None:
        if unknown := [name for name in self.reused if not hasattr(type(self), name)]:
            raise ValueError(f"{type(self).__name__} has no steps {unknown}.")

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)


def step(build: Callable[..., DataFrame]) -> property:
    """A property of a book that is built only once, even if several threads ask for it."""
    name = build.__name__

    @wraps(build)
    def built_once(book: Book) -> DataFrame:
        with book._locks.setdefault(name, Lock()):
            if name not in book._built:
                book._built[name] = (
                    book.audit.store(name, build(book))
                    if name in book.reused
                    else build(book)
                )
            return book._built[name]

    return property(built_once)


@dataclass(frozen=True)
class PortfolioPipeline(Book):
    """The loaded broker exports. `sources` are the kinds of export whose newest will be asked for."""

    rules: PortfolioRules = PORTFOLIO_RULES
    sources: Collection[str] = inbox.BROKER_KINDS

    def lines(self, source: str) -> DataFrame:
        if source == INCOME_REPORT:
            return self.table("income_lines")
        return positions.filter_by_broker(self.table("position_lines"), source)

    @step
    def newest(self) -> DataFrame:
        """Per household, the time of its newest export of each source."""
        return materialize(
            exports.get_latest_exports(
                **{source: self.lines(source) for source in self.sources}
            )
        )

    def newest_lines(self, source: str) -> DataFrame:
        return exports.filter_to_latest_exports(self.lines(source), self.newest, source)

    def conform(self, lines: DataFrame) -> DataFrame:
        conformed = positions.conform_positions(
            lines, self.table("account_filters"), self.rules
        )
        return conformed.select(*positions.POSITION_COLUMNS)

    @step
    def complete_households(self) -> DataFrame:
        """The rows of `newest` that have both positions and income from the primary broker."""
        return self.newest.dropna(subset=[PRIMARY, INCOME_REPORT])

    @step
    def current_positions(self) -> DataFrame:
        """Both brokers' newest positions, of the complete households."""
        complete = self.complete_households
        lines = [
            exports.filter_to_latest_exports(self.lines(broker), complete, broker)
            for broker in (PRIMARY, SECONDARY)
        ]
        return self.audit.store(
            "current_positions", self.conform(positions.union_positions(*lines))
        )

    @step
    def account_income(self) -> DataFrame:
        return income.income_by_account(self.newest_lines(INCOME_REPORT), self.rules)

    @step
    def holdings(self) -> DataFrame:
        inputs = run_concurrently(
            self.spark, lambda: self.current_positions, lambda: self.account_income
        )
        return holdings.build_holdings(
            *inputs, self.table("allocation_map"), rules=self.rules
        ).drop("reported_income")

    @step
    def incomplete_households(self) -> DataFrame:
        """The households that get no holdings, with the first required export that is `missing`."""
        missing = when(isnull(PRIMARY), PRIMARY).when(
            isnull(INCOME_REPORT), INCOME_REPORT
        )
        return self.newest.select("household_id", missing.alias("missing")).dropna()


@dataclass(frozen=True)
class Spending(Book):
    """The loaded bank transactions, of all households or of the one that `household_id` names.

    With a `store_dir`, the current and tagged transactions are those that `bucket_transactions` last stored there.
    """

    store_dir: str | None = field(default=None, kw_only=True)
    household_id: int | None = field(default=None, kw_only=True)

    def in_store(
        self, within_households: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        return TAGGED_TRANSACTIONS.per_household(
            self.spark, self.store_dir, within_households, self.household_id
        )

    def own_lookup(self, lookup: str) -> DataFrame | None:
        """The households' own entries that replace a lookup table. Loaded transactions use none."""
        return None

    def pivot_measures(self) -> list[Column]:
        """Further aggregates that the pivot takes along, to spare a later step its own pass over the lines."""
        return []

    @step
    def lines(self) -> DataFrame:
        lines = transactions.parse_lines(self.table("bank_transactions"))
        return (
            lines
            if self.household_id is None
            else lines.filter(col("household_id") == self.household_id)
        )

    @step
    def line_counts(self) -> DataFrame:
        return transactions.count_lines(self.lines)

    @step
    def exports(self) -> DataFrame:
        return transactions.infer_target_year(self.line_counts)

    @step
    def years(self) -> DataFrame:
        """The current export of each household and year."""
        if self.store_dir:
            return materialize(self.in_store(transactions.merged_exports))
        return materialize(transactions.get_current_exports(self.exports))

    @step
    def year_sizes(self) -> DataFrame:
        """The years with very many lines, which spares later rankings from counting their input again."""
        return find_skewed_keys(
            self.years.select(*transactions.HOUSEHOLD_YEAR_KEY, "line_count")
        )

    @step
    def tagged(self) -> DataFrame:
        if self.store_dir:
            return self.in_store(
                lambda stored: stored.select(*transactions.TAGGED_COLUMNS)
            )
        return transactions.tag_transactions(
            self.lines, self.years, self.table("category_types")
        )

    @step
    def pivot(self) -> DataFrame:
        def pivoted(tagged: DataFrame) -> DataFrame:
            return categories.monthly_pivot(tagged, *self.pivot_measures())

        return self.in_store(pivoted) if self.store_dir else pivoted(self.tagged)

    @step
    def category_totals(self) -> DataFrame:
        """The pivot without its months, which is all that budgets and alerts need."""
        totals = self.pivot.drop(*categories.MONTHS)
        return totals if "pivot" in self.reused else materialize(totals)


class ParsedSheets(NamedTuple):
    """The stored steps of `Sheets`, which several jobs on one data folder can share."""

    layouts: DataFrame
    budget_lines: DataFrame


class Sheets(Book):
    """The households' budget sheets."""

    def has_real_folders(self) -> bool:
        return IMPORTED_FILES.exists(self.spark, self.data_dir)

    @step
    def files(self) -> DataFrame:
        return self.table("inbox_files")

    def all_sheets(self) -> DataFrame:
        """The table of sheets. Without one, real drop folders supply the sheets that were saved there as CSV."""
        if self.has_real_folders() and not has_table(
            self.spark, self.data_dir, "budget_sheets"
        ):
            return budget_sheets.read_sheet_files(self.files)
        return self.table("budget_sheets")

    @step
    def sheets(self) -> DataFrame:
        return self.all_sheets()

    @step
    def layouts(self) -> DataFrame:
        return materialize(budget_sheets.sheet_layouts(self.sheets))

    @step
    def budget_lines(self) -> DataFrame:
        return materialize(budget_sheets.budget_lines(self.sheets, self.layouts))

    @step
    def ledger(self) -> DataFrame:
        return budget_sheets.unpivot_budget_lines(self.budget_lines)


@dataclass(frozen=True)
class Budgets(Spending, Sheets):
    """The loaded transactions booked against the budget sheets. With `parsed_sheets`, these are not parsed again."""

    outlier_rules: OutlierRules = OUTLIER_RULES
    parsed_sheets: ParsedSheets | None = field(default=None, kw_only=True)

    def __post_init__(self) -> None:
        super().__post_init__()
        if self.parsed_sheets:
            self._built.update(self.parsed_sheets._asdict())

    def pivot_measures(self) -> list[Column]:
        return outliers.small_amount_aggregates(self.outlier_rules)

    @step
    def resolved(self) -> DataFrame:
        totals, lines = run_concurrently(
            self.spark, lambda: self.category_totals, lambda: self.budget_lines
        )
        own_aliases = self.own_lookup(mapping_files.ALIASES)
        return budget.resolve_budget_lines(
            totals, lines, self.table("budget_aliases"), own_aliases
        )

    @step
    def rollup(self) -> DataFrame:
        return budget.budget_rollup(self.resolved, self.budget_lines, self.years)

    @step
    def updated_ledger(self) -> DataFrame:
        lines, rollup = run_concurrently(
            self.spark, lambda: self.budget_lines, lambda: self.rollup
        )
        return budget.upsert_budget_year(lines, rollup, self.years)

    @step
    def abnormal(self) -> DataFrame:
        """Takes one pass over the lines, for the large ones. What it needs of the others is in the pivot."""
        large, totals = run_concurrently(
            self.spark,
            lambda: materialize(
                outliers.large_transactions(self.tagged, self.outlier_rules)
            ),
            lambda: self.category_totals,
        )
        return outliers.find_abnormal_transactions(
            large, self.outlier_rules, self.year_sizes, totals
        )

    @step
    def alerts(self) -> DataFrame:
        unbudgeted, abnormal = run_concurrently(
            self.spark,
            lambda: budget.find_unbudgeted_categories(self.resolved),
            lambda: self.abnormal,
        )
        unmapped = categories.unmapped_categories(self.category_totals)
        return materialize(
            alerts.build_alert_feed(
                self.years, unmapped, unbudgeted, abnormal, self.year_sizes
            )
        )


@dataclass(frozen=True)
class DownloadedBudgetPipeline(Budgets):
    """`Budgets` of each household's newest transactions download and its own lookup files.

    They are those of the data folder, or with a `drop_dir` the real files there.
    """

    drop_dir: str | None = field(default=None, kw_only=True)

    def has_real_folders(self) -> bool:
        return bool(self.drop_dir) or super().has_real_folders()

    @step
    def files(self) -> DataFrame:
        if not self.drop_dir:
            return self.table("inbox_files")
        lookups = [lookup.file_name for lookup in mapping_files.MAPPING_FILES.values()]
        is_hand_kept = col("file_name").isin(
            *lookups, *budget_sheets.SHEET_FILES.values()
        )
        return drop_folders.read_drop_folders(
            self.spark, self.drop_dir, lambda listed: listed.filter(is_hand_kept)
        )

    @step
    def records(self) -> DataFrame:
        """The only stored copy of the transactions. It holds their types, so later steps need just one join.

        The downloads are parted before they are read, so only those with a lookup of their own are shuffled to it.
        """
        kinds = [inbox.TRANSACTIONS]
        own_types, latest = run_concurrently(
            self.spark,
            lambda: self.own_lookup(mapping_files.TYPES),
            lambda: materialize(
                inbox.latest_snapshot(self.files, kinds).select(
                    "household_id", "file_id", "kind"
                )
            ),
        )
        owners = own_types.select("household_id").distinct()

        def typed(how: str, own: DataFrame | None) -> DataFrame:
            files = inbox.get_selected_files(
                self.files, kinds, latest.join(owners, "household_id", how)
            )
            parsed = transaction_files.parse_records(files, self.drop_dir)
            return transactions.attach_types(parsed, self.table("category_types"), own)

        return materialize(
            union_by_name(typed("left_anti", None), typed("left_semi", own_types))
        )

    @step
    def checked(self) -> DataFrame:
        return self.audit.store(
            "checked", transaction_files.validate_transaction_files(self.records)
        )

    @step
    def lines(self) -> DataFrame:
        """The lines of valid and invalid files alike. Only those of valid ones find their export in `years`."""
        return inbox.with_export_time(self.records.filter(col("line_no") > 0))

    @step
    def years(self) -> DataFrame:
        """Each household's download if it is valid. One without records books a year of zeros."""
        valid = inbox.with_export_time(self.checked.filter(col("status") == inbox.OK))
        return valid.select(*transactions.EXPORT_KEY, "year", "line_count")

    @step
    def tagged(self) -> DataFrame:
        """A household has one download, so if this join shuffles, the steps within households need not do so again."""
        return transactions.get_current_lines(
            self.lines, self.years, ["household_id"]
        ).select(*transactions.TAGGED_COLUMNS)

    @step
    def own_entries(self) -> DataFrame:
        return materialize(
            mapping_files.read_mapping(
                self.files, [mapping_files.TYPES, mapping_files.ALIASES]
            )
        )

    def own_lookup(self, lookup: str) -> DataFrame:
        return mapping_files.own_lookup(self.own_entries, lookup)


@dataclass(frozen=True)
class Market(Book):
    """Prices of the watched symbols, from `start` up to but excluding `as_of`, with splits undone if asked."""

    start: date = HISTORY_START
    as_of: date = DEFAULT_AS_OF
    adjust_splits: bool = False

    @step
    def watchlists(self) -> DataFrame:
        return self.table("watchlists")

    @step
    def dividend_payments(self) -> DataFrame:
        return self.table("dividend_payments")

    @step
    def universe(self) -> DataFrame:
        return prices.get_watched_symbols(self.watchlists)

    @step
    def downloads(self) -> DataFrame:
        delivered = self.table("daily_prices")
        if not self.adjust_splits:
            return delivered
        panel = prices.scan_prices(delivered, self.universe, self.start, self.as_of)
        return splits.to_daily_prices(splits.adjust_for_splits(panel))

    @step
    def panel(self) -> DataFrame:
        return prices.scan_prices(self.downloads, self.universe, self.start, self.as_of)

    @step
    def month_ends(self) -> DataFrame:
        return prices.month_end_prices(
            self.downloads, self.universe, self.start, self.as_of
        )

    @step
    def monthly(self) -> DataFrame:
        return returns.monthly_returns(self.month_ends)

    @step
    def recent_returns(self) -> DataFrame:
        return returns.recent_returns(self.monthly)

    @step
    def listed_pairs(self) -> DataFrame:
        return pairs.watchlist_pairs(self.watchlists)

    @step
    def pair_stats(self) -> DataFrame:
        """One triangle of the statistics of all pairs that share a watchlist."""
        return pairs.compute_pair_statistics(
            self.listed_pairs, materialize(returns.collect_return_series(self.monthly))
        )
