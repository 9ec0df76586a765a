"""Validate and ingest downloaded files. Invalid input is quarantined with a rejection reason."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    lit,
    sha2,
    struct,
    unix_micros,
    when,
)

from hearthbook.functions.dates import latest_first_ordering
from hearthbook.functions.numbers import is_finite, total
from hearthbook.jobs import outputs
from hearthbook.operators import prices, transactions
from hearthbook.operators.transactions import EXPORT_KEY, HOUSEHOLD_YEAR_KEY
from hearthbook.rules import DEFAULT_AS_OF, SECONDARY
from hearthbook.sources import broker_files, drop_folders, inbox, transaction_files
from hearthbook.sources.tables import IMPORTED_FILES, SCHEMAS, has_table, read_table
from hearthbook.toolkit.frames import (
    first_per_key,
    create_local_df,
    run_concurrently,
    union_by_name,
)
from hearthbook.toolkit.joins import join_lookup
from hearthbook.toolkit.scratch import (
    materialize,
    resolve_output_folder,
    scratch_scope,
    tidy_scratch,
)

STORED = "stored"
INBOX = "inbox"


@tidy_scratch
def import_drop_folders(spark: SparkSession, data_dir: str, drop_dir: str) -> DataFrame:
    """Take the new and changed files of `<drop_dir>/household_id=<n>/` into the data folder, however often it is run.

    A file has changed if its time or size has; no other file is opened, and one that was removed stays imported.
    Returns every imported file with this run's `outcome`, and whether it `is_newest` of any kind of download.
    """
    if has_table(spark, data_dir, "inbox_files"):
        raise ValueError(
            f"{data_dir} already has a table inbox_files, which imported files would hide."
        )
    file_state = struct("modified_at", "size_bytes")
    existing = IMPORTED_FILES.read(spark, data_dir)
    previous_state = existing.select("file_id", file_state.alias("was"))
    listing = drop_folders.list_files(spark, drop_dir).join(
        previous_state, "file_id", "left"
    )
    outcome = when(isnull("was"), "added").when(col("was") != file_state, "changed")
    changes = materialize(
        listing.withColumn("outcome", outcome).dropna(subset="outcome")
    )
    if not (changes.isEmpty() and IMPORTED_FILES.exists(spark, data_dir)):
        import_no = lit((existing.agg(F.max("import_no")).first()[0] or 0) + 1)
        files = drop_folders.read_files(changes, drop_dir)
        IMPORTED_FILES.merge(
            data_dir,
            files.withColumns({"digest": sha2("content", 256), "import_no": import_no}),
        )

    files = IMPORTED_FILES.read(spark, data_dir)
    latest_files = (
        inbox.latest_snapshot(files)
        .select("file_id", lit(True).alias("is_newest"))
        .distinct()
    )
    return (
        files.join(changes.select("file_id", "outcome"), "file_id", "left")
        .join(latest_files, "file_id", "left")
        .fillna({"outcome": "kept", "is_newest": False})
        .select(
            "household_id",
            "file_name",
            "modified_at",
            "size_bytes",
            "digest",
            "outcome",
            "is_newest",
        )
    )


def quarantine(root: str, files: DataFrame, checked: DataFrame) -> None:
    """Upsert files that failed validation into the quarantine table with their status, and remove any that now pass."""
    failed = checked.filter(~col("status").isin(inbox.OK, inbox.IGNORED)).select(
        "file_id", "kind", "status"
    )
    outputs.QUARANTINED_FILES.merge(root, files.join(failed, "file_id"), scope=checked)


def validate_files(files: DataFrame) -> DataFrame:
    """Return one row per file and kind, with the validation `status` from that kind's reader."""
    classified = inbox.classify_files(files)
    return union_by_name(
        broker_files.validate_broker_files(
            classified.filter(col("kind").isin(*inbox.BROKER_KINDS))
        ),
        transaction_files.validate_transaction_files(
            transaction_files.parse_records(files)
        ),
        classified.filter(col("kind") == inbox.OTHER).withColumn(
            "status", lit(inbox.IGNORED)
        ),
    ).select("file_id", "kind", "household_id", "file_name", "status")


def validate_inbox_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate every inbox file, quarantine the invalid ones, and return each file's status."""
    files = read_table(spark, data_dir, "inbox_files")
    file_statuses = materialize(validate_files(files))
    quarantine(resolve_output_folder(spark, output_dir), files, file_statuses)
    return file_statuses


def read_flat_positions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read all of the secondary broker's position files, and record those that lack the required headers."""
    files = inbox.filter_files_by_kind(
        read_table(spark, data_dir, "inbox_files"), SECONDARY
    )
    unreadable = broker_files.find_unreadable_flat_files(files)
    outputs.UNREADABLE_POSITION_FILES.merge(
        resolve_output_folder(spark, output_dir), unreadable, scope=files
    )
    return broker_files.read_flat_positions(files)


def _load_transaction_files(
    spark: SparkSession, data_dir: str, drop_dir: str | None
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Parse the transaction files once, and return the files, all their records, and each file's status."""
    files = (
        drop_folders.read_drop_folders(spark, drop_dir)
        if drop_dir
        else read_table(spark, data_dir, "inbox_files")
    )
    records = materialize(transaction_files.parse_records(files, drop_dir))
    return (
        files,
        records,
        materialize(transaction_files.validate_transaction_files(records)),
    )


@tidy_scratch
def read_transactions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    drop_dir: str | None = None,
) -> DataFrame:
    """Return typed transactions from every valid file in the drop folders, and quarantine the invalid files.

    With `drop_dir`, files are read directly, with no import or size limit, and are quarantined without their content.
    """
    files, records, file_statuses = _load_transaction_files(spark, data_dir, drop_dir)
    valid_records, _ = run_concurrently(
        spark,
        partial(transaction_files.accepted_records, records, file_statuses),
        partial(
            quarantine, resolve_output_folder(spark, output_dir), files, file_statuses
        ),
    )
    return valid_records.select(
        "file_id", "line_no", "household_id", *transaction_files.TRANSACTION_HEADERS
    )


def merge_exports(root: str, lines: DataFrame, origin: str) -> None:
    """Upsert each valid export in the parsed `lines` by household and year, unless the table has a newer one.

    Ties are broken by smallest file name, then in favor of the `STORED` origin, so merge order does not matter.
    """
    spark = lines.sparkSession
    table = outputs.CURRENT_TRANSACTIONS
    incoming = transactions.get_current_exports(
        transactions.infer_target_year(transactions.count_lines(lines))
    )
    existing = table.read(spark, root).select(*EXPORT_KEY, "year", "origin").distinct()
    candidates = union_by_name(
        existing.withColumn("is_new", lit(False)),
        incoming.withColumns({"origin": lit(origin), "is_new": lit(True)}),
    )
    ordering = latest_first_ordering(
        "exported_at", "file_name", col("origin") != STORED, "is_new"
    )
    exports_to_upsert = materialize(
        first_per_key(candidates, HOUSEHOLD_YEAR_KEY, ordering).filter("is_new")
    )
    table.merge(root, transactions.get_current_lines(lines, exports_to_upsert))


@scratch_scope()
def merge_transaction_exports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    drop_dir: str | None = None,
) -> DataFrame:
    """Merge the loaded exports and the drop-folder files into the current-transactions table.

    Returns the current export for each household and year, with its transaction count and total amount.
    With `drop_dir`, files are read directly from that directory and do not need to be imported.
    """
    root = resolve_output_folder(spark, output_dir)
    loaded_lines = transactions.parse_lines(
        read_table(spark, data_dir, "bank_transactions")
    )
    _, (files, records, statuses) = run_concurrently(
        spark,
        partial(merge_exports, root, loaded_lines, STORED),
        partial(_load_transaction_files, spark, data_dir, drop_dir),
    )
    # Deduplicate files: the same name and modification time identify the same download.
    downloads = first_per_key(
        statuses, ["household_id", "file_name", "modified_at", "status"], col("file_id")
    )
    inbox_lines = inbox.with_export_time(
        transaction_files.accepted_records(records, downloads)
    )
    run_concurrently(
        spark,
        partial(merge_exports, root, inbox_lines, INBOX),
        partial(quarantine, root, files, statuses),
    )
    return (
        outputs.CURRENT_TRANSACTIONS.read(spark, root)
        .groupBy(*HOUSEHOLD_YEAR_KEY, "origin", "file_name", "exported_at")
        .agg(count("*").alias("txn_count"), total("amount").alias("total"))
    )


@scratch_scope()
def merge_downloads(root: str, downloads: DataFrame) -> None:
    """Upsert price downloads into the price table, rewriting only the days that have a new version.

    Only the months present in `downloads` are read. Closing prices are written before the new versions are recorded,
    so the merge is idempotent even after a failure between the two writes.
    """
    spark = downloads.sparkSession
    price_key = ["symbol", "price_date"]
    existing = outputs.PRICE_VERSIONS.read_shards_of(root, downloads)
    new_versions = materialize(
        prices.filter_valid_prices(downloads)
        .distinct()
        .join(existing, [*price_key, "fetched_at"], "left_anti")
    )
    versions = new_versions.unionByName(
        join_lookup(
            existing, new_versions.select(*price_key).distinct(), price_key, "left_semi"
        )
    )
    run_concurrently(
        spark,
        partial(outputs.PRICES.merge, root, prices.merge_price_updates(versions)),
        partial(
            outputs.UNUSABLE_PRICES.merge,
            root,
            downloads.filter(~is_finite("close")).distinct(),
        ),
    )
    outputs.PRICE_VERSIONS.merge(root, new_versions)


def _list_unmerged_price_files(
    spark: SparkSession, data_dir: str, root: str
) -> list[Row]:
    """List new or changed `daily_prices` files. Holds one row per file on the driver, as planning any scan does."""
    listing = spark.read.format("binaryFile").load(f"{data_dir}/daily_prices.parquet")
    modified = unix_micros("modificationTime").alias("modified")
    files = listing.select(
        col("path").alias("file_path"), col("length").alias("file_size"), modified
    )
    return files.join(
        outputs.MERGED_PRICE_FILES.read(spark, root), files.columns, "left_anti"
    ).collect()


def merge_price_updates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Upsert late-arriving rows and corrections, and return the price table with one close per symbol and day.

    The load is incremental: only `daily_prices` files that no earlier run has merged are read. If the table does not
    exist, it is first built from the downloads fetched before `as_of`, and later downloads are then merged into it.
    """
    root = resolve_output_folder(spark, output_dir)
    if files := _list_unmerged_price_files(spark, data_dir, root):
        reader = spark.read.schema(SCHEMAS["daily_prices"]).option("basePath", data_dir)
        downloads = reader.parquet(*[file.file_path for file in files])
        if not outputs.PRICE_VERSIONS.exists(spark, root):
            is_historical = col("fetched_at") < lit(as_of).cast("timestamp_ntz")
            merge_downloads(root, downloads.filter(is_historical))
            downloads = downloads.filter(~is_historical)
        merge_downloads(root, downloads)
        outputs.MERGED_PRICE_FILES.merge(
            root, create_local_df(spark, files, outputs.MERGED_PRICE_FILES.schema)
        )
    return outputs.PRICES.read(spark, root)
