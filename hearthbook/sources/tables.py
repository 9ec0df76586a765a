"""Input table schemas and readers. Each table is a Parquet file or directory at `<data_dir>/<table>.parquet`.

A data directory populated by `import_drop_folders` contains `IMPORTED_FILES` instead of `inbox_files`.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from hearthbook.sources.versions import Table
from hearthbook.toolkit.files import Location
from hearthbook.toolkit.frames import create_local_df

SCHEMAS = {
    # One row per line of an export. Each export is a full snapshot of its period, never a delta.
    "bank_transactions": (
        "household_id bigint, file_name string, exported_at timestamp_ntz, line_no bigint, txn_date string, "
        "account string, description string, category string, amount decimal(18,2)"
    ),
    "position_lines": (
        "household_id bigint, broker string, exported_at timestamp_ntz, line_no bigint, account_name string, "
        "symbol string, description string, quantity string, market_value string, cost_basis string"
    ),
    "income_lines": (
        "household_id bigint, exported_at timestamp_ntz, line_no bigint, account_name string, symbol string, "
        "amount string"
    ),
    # Raw exports and lookup files still in the households' drop folders, with their full content.
    "inbox_files": (
        "file_id bigint, household_id bigint, file_name string, modified_at timestamp_ntz, content string"
    ),
    # Maintained by each household.
    "budget_sheets": "household_id bigint, sheet string, row_no bigint, cells array<string>",
    "budget_aliases": "household_id bigint, line_no bigint, category string, budget_line string",
    "account_filters": "household_id bigint, fragment string",
    "transaction_reviews": (
        "household_id bigint, file_name string, exported_at timestamp_ntz, line_no bigint, "
        "reviewed_at timestamp_ntz, verdict string"
    ),
    "watchlists": "household_id bigint, symbol string",
    # Shared by all households.
    "category_types": "category string, txn_type string, line_no bigint",
    "allocation_map": "symbol string, allocation string, line_no bigint",
    "daily_prices": "symbol string, price_date date, close double, fetched_at timestamp_ntz",
    "dividend_payments": "symbol string, ex_date date, amount decimal(18,6)",
}
OPTIONAL_TABLES = (
    "budget_sheets",
    "budget_aliases",
    "account_filters",
    "category_types",
    "allocation_map",
)
IMPORTED_FILES = Table(
    "imported_files",
    f"{SCHEMAS['inbox_files']}, size_bytes bigint, digest string, import_no bigint",
    key=("file_id",),
)

_log = logging.getLogger(__name__)


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    return Location(spark, f"{data_dir}/{name}.parquet").exists()


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema. A missing optional table is read as an empty DataFrame."""
    if name == "inbox_files" and IMPORTED_FILES.exists(spark, data_dir):
        return IMPORTED_FILES.read(spark, data_dir).drop(
            "size_bytes", "digest", "import_no"
        )
    path = f"{data_dir}/{name}.parquet"
    if (
        name in OPTIONAL_TABLES
        and not has_table(spark, data_dir, name)
        and Location(spark, data_dir).exists()
    ):
        _log.warning("There is no %s; going on without it.", path)
        return create_local_df(spark, [], SCHEMAS[name])
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a streaming file source.

    An imported file appears once per version, and a higher `import_no` indicates a later version.
    """
    # By default Spark ignores files that are a week older than the newest one it has seen.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if name == "inbox_files" and IMPORTED_FILES.exists(spark, data_dir):
        return reader.schema(IMPORTED_FILES.schema).parquet(
            f"{data_dir}/{IMPORTED_FILES.name}/version=*/rows"
        )
    # A literal path must be an existing directory, while a glob may match a single file or nothing yet.
    path = f"{data_dir}/{name}.parquet"
    glob_path = f"{data_dir}/{{{name}.parquet}}"
    return reader.schema(SCHEMAS[name]).parquet(
        path if Location(spark, path).is_folder() else glob_path
    )
