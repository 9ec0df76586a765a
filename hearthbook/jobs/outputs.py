"""Parquet tables that the jobs write to their output folder. Read one with `<TABLE>.read(spark, folder)`."""

from pyspark.sql import SparkSession

from hearthbook.operators.categories import MONTHS
from hearthbook.rules import YEARS_SHOWN
from hearthbook.sources.buckets import BucketedTable
from hearthbook.sources.versions import BY_PRICE_MONTH, Table
from hearthbook.toolkit.scratch import resolve_output_folder

LOADED_SUBDIR = "loaded"


def get_loaded_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return the directory for the loaded exports' outputs, kept separate to avoid overwriting drop-folder outputs."""
    return f"{resolve_output_folder(spark, output_dir)}/{LOADED_SUBDIR}"


_HOUSEHOLD_KEY = ("household_id",)
_HOUSEHOLD_YEAR_KEY = ("household_id", "year")
_YEAR_KEY = ("year",)
_JOB_NAMES = ("portfolio", "budget")

HOLDINGS_SCHEMA = (
    "household_id bigint, symbol string, description string, allocation string, account_name string, "
    "account_type string, quantity decimal(24,6), market_value decimal(18,2), cost_basis decimal(18,2), "
    "annual_income double"
)
STATUS_SCHEMA = "household_id bigint, status string, failed_kind string, reason string"

# Rejected input and rejection reasons.
QUARANTINED_FILES = Table(
    "quarantined_files",
    "file_id bigint, kind string, household_id bigint, file_name string, status string, content string",
    key=("file_id", "kind"),
)
UNREADABLE_POSITION_FILES = Table(
    "unreadable_position_files",
    "file_id bigint, household_id bigint, file_name string, reason string",
    ("file_id",),
)
INCOMPLETE_HOUSEHOLDS = Table(
    "incomplete_households", "household_id bigint, missing string", _HOUSEHOLD_KEY
)
UNUSABLE_EXPORTS = Table(
    "unusable_exports",
    "household_id bigint, file_name string, exported_at timestamp_ntz, txn_count bigint, bad_dates bigint, "
    "reason string",
    _HOUSEHOLD_KEY,
)
REJECTED_SHEETS = Table(
    "rejected_sheets",
    "household_id bigint, txn_type string, status string",
    _HOUSEHOLD_KEY,
)
UNUSABLE_PRICES = Table(
    "unusable_prices",
    "symbol string, price_date date, close double, fetched_at timestamp_ntz",
    key=("symbol", "price_date", "fetched_at"),
)

# Per-household status of each job that reads from the drop folders.
JOB_STATUS = {
    job: Table(
        f"job_status/{job}",
        f"{STATUS_SCHEMA}, job string, output_rows bigint, run_id string",
        _HOUSEHOLD_KEY,
    )
    for job in _JOB_NAMES
}

# Reconciliation totals (input, excluded and output) for each flow of those jobs, per run and per household.
_FLOW_SCHEMA_TEMPLATE = (
    "as_of date, run_id string, flow string, lines_in bigint, amount_in {0}, lines_left_out bigint, "
    "amount_left_out {0}, amount_out {0}, balanced boolean"
)
_RUN_KEY = ("as_of", "run_id")
RUN_TOTALS = {
    job: Table(
        f"run_totals/{job}", _FLOW_SCHEMA_TEMPLATE.format("decimal(38,2)"), _RUN_KEY
    )
    for job in _JOB_NAMES
}
HOUSEHOLD_ACCOUNTS = {
    job: Table(
        f"household_accounts/{job}",
        f"household_id bigint, {_FLOW_SCHEMA_TEMPLATE.format('decimal(18,2)')}",
        _RUN_KEY,
    )
    for job in _JOB_NAMES
}
LEFT_OUT_OF_HOLDINGS = Table(
    "left_out_of_holdings",
    "household_id bigint, flow string, account string, symbol string, reason string, lines bigint, "
    "amount decimal(18,2)",
    _HOUSEHOLD_KEY,
)

# Portfolios.
HOLDINGS = Table(
    "holdings",
    f"{HOLDINGS_SCHEMA}, snapshot_date date, downloaded_at timestamp_ntz",
    _HOUSEHOLD_KEY,
)

# Transactions and the yearly report.
CURRENT_TRANSACTIONS = Table(
    "current_transactions",
    "household_id bigint, year int, origin string, file_name string, exported_at timestamp_ntz, line_no bigint, "
    "txn_date date, account string, description string, category string, amount decimal(18,2)",
    _HOUSEHOLD_YEAR_KEY,
    partition_by=_YEAR_KEY,
)
TAGGED_TRANSACTIONS = BucketedTable(
    "tagged_transactions",
    "household_id bigint, year int, line_no bigint, txn_date date, in_year boolean, account string, "
    "description string, category string, txn_type string, amount decimal(18,2), file_name string, "
    "exported_at timestamp_ntz",
    sort_by=("year", "line_no"),
)
CATEGORY_LOOKUP = Table(
    "category_lookup",
    "year int, owner string, category string, txn_type string",
    key=("year", "owner"),
    partition_by=_YEAR_KEY,
    sort_by=("owner", "category"),
)
REGISTER = Table(
    "register",
    "household_id bigint, year int, register_no bigint, line_no bigint, txn_date date, account string, "
    "description string, category string, txn_type string, amount decimal(18,2)",
    _HOUSEHOLD_YEAR_KEY,
    partition_by=_YEAR_KEY,
    sort_by=("household_id", "register_no"),
)
MONTHLY_SUMMARY = Table(
    "monthly_summary",
    "household_id bigint, year int, row_no bigint, level string, txn_type string, category string, "
    + ", ".join(f"`{name}` decimal(18,2)" for name in (*MONTHS, "total")),
    _HOUSEHOLD_YEAR_KEY,
    partition_by=_YEAR_KEY,
    sort_by=("household_id", "row_no"),
)
ALERTS = Table(
    "alerts",
    "household_id bigint, year int, alert_no bigint, kind string, txn_type string, category string, "
    "txn_count bigint, amount decimal(18,2), txn_date date, account string, description string, reason string",
    _HOUSEHOLD_YEAR_KEY,
    partition_by=_YEAR_KEY,
    sort_by=("household_id", "alert_no"),
)
# The source export and run of each current text log. The export time identifies a household's latest log.
LOGGED_EXPORTS = Table(
    "logged_exports",
    "household_id bigint, year int, exported_at timestamp_ntz, run int",
    _HOUSEHOLD_YEAR_KEY,
)

# Budgets.
BUDGET_LINES = Table(
    "budget_lines",
    "household_id bigint, txn_type string, row_no bigint, budget_line string",
    _HOUSEHOLD_KEY,
    sort_by=("household_id", "txn_type", "row_no"),
)
LEDGER = Table(
    "ledger",
    "household_id bigint, txn_type string, row_no bigint, year int, budget_line string, amount decimal(18,2), "
    "updated boolean",
    _HOUSEHOLD_KEY,
    partition_by=_YEAR_KEY,
)
# All years posted by any run. The ledger is built from this table and the sheets, so an invalid sheet loses no history.
BOOKED_YEARS = Table(
    "booked_years", LEDGER.schema, key=("household_id", "txn_type", "year")
)
LEFT_OVER_LINES = Table(
    "left_over_lines",
    "household_id bigint, txn_type string, year int, old_row_no bigint, old_line string, amount decimal(18,2), "
    "placed_by string, row_no bigint, budget_line string",
    _HOUSEHOLD_KEY,
)
LEDGER_TOTALS = Table(
    "ledger_totals",
    "household_id bigint, txn_type string, year int, amount decimal(18,2)",
    _HOUSEHOLD_KEY,
)

# Prices: the full history of distinct valid rows, and the current closing price for each symbol and day.
PRICE_VERSIONS = Table(
    "price_versions",
    "symbol string, price_date date, close double, fetched_at timestamp_ntz",
    shard_by=BY_PRICE_MONTH,
)
PRICES = Table(
    "prices",
    "symbol string, price_date date, close double, fetched_at timestamp_ntz, versions bigint",
    key=("symbol", "price_date"),
    shard_by=BY_PRICE_MONTH,
)
SPLITS = Table("splits", "symbol string, price_date date, split_ratio double")
# Tracks which `daily_prices` files have already been merged.
MERGED_PRICE_FILES = Table(
    "merged_price_files", "file_path string, file_size bigint, modified bigint"
)

# Serving tables for the two dashboard pages.
PORTFOLIO_PAGE = Table(
    "pages/portfolio",
    "household_id bigint, section string, account_type string, allocation string, market_value string, "
    "gain string, annual_income string, gain_pct string, yield_pct string, weight_pct string",
)
ALLOCATION_SHARES = Table(
    "pages/allocation_shares",
    "household_id bigint, allocation string, market_value decimal(18,2), annual_income double, "
    "weight_pct double, income_pct double",
)
CASH_FLOW_PAGE = Table(
    "pages/cash_flow",
    "household_id bigint, year int, is_latest boolean, income string, expense string, net string, "
    "savings_rate string, unmapped_alerts bigint, others_alerts bigint, abnormal_alerts bigint",
)
CASH_FLOW_SERIES = Table(
    "pages/cash_flow_series",
    "household_id bigint, year int, type string, amount decimal(18,2)",
)
RECENT_LEDGERS = Table(
    "pages/recent_ledgers",
    "household_id bigint, txn_type string, row_no bigint, budget_line string, "
    + ", ".join(
        f"year_{n} int, amount_{n} decimal(18,2)" for n in range(1, YEARS_SHOWN + 1)
    ),
    partition_by=("txn_type",),
    sort_by=("household_id", "row_no"),
)
ALERT_ITEMS = Table(
    "pages/alert_items",
    "household_id bigint, year int, line_no bigint, kind string, message string",
)
ALERT_PANEL = Table(
    "pages/alert_panel",
    "household_id bigint, line_no bigint, run_label string, kind string, message string",
)

# Models.
MODEL_QUALITY = Table(
    "model_quality",
    "model string, metric string, held_out bigint, score double, baseline double",
    key=("model",),
)
SEGMENT_CENTRES = Table(
    "segment_centres", "segment int, households bigint, category string, share double"
)
