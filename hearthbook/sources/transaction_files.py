"""Parse and validate bank transaction exports. A single unparseable date or amount rejects the whole file."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    get,
    isnotnull,
    isnull,
    lit,
    mode,
    when,
    year,
)

from hearthbook.functions import csv
from hearthbook.functions.dates import parse_date, extract_year_from_file_name
from hearthbook.functions.numbers import plain_number, total
from hearthbook.functions.text import clean_category
from hearthbook.sources import csv_files, drop_folders
from hearthbook.sources.inbox import (
    EMPTY,
    FILE_COLUMNS,
    MISSING_COLUMN,
    OK,
    TRANSACTIONS,
    explode_and_repartition_records,
    filter_files_by_kind,
)
from hearthbook.toolkit.frames import union_by_name
from hearthbook.toolkit.joins import join_salted
from hearthbook.toolkit.scratch import materialize

# Maps output column names to the bank's CSV headers.
TRANSACTION_HEADERS = {
    "txn_date": "Date",
    "account": "Account",
    "description": "Description",
    "category": "Category",
    "amount": "Amount",
}


def _with_column_positions(files: DataFrame) -> DataFrame:
    with_positions = files.withColumn(
        "positions", csv.column_positions("names", TRANSACTION_HEADERS.values())
    )
    header_error = when(isnull("names"), EMPTY).when(
        ~csv.all_found("positions"), MISSING_COLUMN
    )
    return with_positions.withColumn("header_fault", header_error).drop("names")


def _read_records_from_content(files: DataFrame) -> DataFrame:
    with_positions = (
        files.withColumn(
            "records", csv.split_records(csv.decode_file_content(col("content")))
        )
        .withColumn("names", csv.header_names(get("records", 0)))
        .transform(_with_column_positions)
    )
    return explode_and_repartition_records(
        with_positions.select(*FILE_COLUMNS, "header_fault", "positions", "records")
    )


def _read_records_from_folders(files: DataFrame, drop_dir: str) -> DataFrame:
    reader = csv_files.build_record_reader(files.sparkSession)
    join_keys = ["file_id"]
    records = drop_folders.scan_files(files, drop_dir, reader, csv_files.placed_records)
    headers = files.select(*FILE_COLUMNS).join(
        csv_files.extract_file_headers(records, join_keys), join_keys, "left"
    )
    with_positions = materialize(_with_column_positions(headers))
    empty_files = with_positions.filter(col("header_fault") == EMPTY).withColumn(
        "line_no", lit(0)
    )
    return union_by_name(
        csv_files.join_headers(records, with_positions, join_keys), empty_files
    )


def parse_records(files: DataFrame, drop_dir: str | None = None) -> DataFrame:
    """Parse transaction files into one typed row per record, valid or not, with a 1-based `line_no`.

    Records are read from the `content` column by default. If `drop_dir` is set, `files` is its listing and the files
    are streamed directly from storage, which scales to any file size. In both cases very large files are parsed in
    parallel.

    Each file also yields a row with `line_no` 0 that holds its `header_fault`, so that files without
    records still appear in the output.
    """
    exports = filter_files_by_kind(files, TRANSACTIONS)
    records = (
        _read_records_from_folders(exports, drop_dir)
        if drop_dir
        else _read_records_from_content(exports)
    )
    raw_fields = csv.with_parsed_cells(
        records,
        when(col("line_no") > 0, col("record")),
        "positions",
        TRANSACTION_HEADERS,
    )
    typed = raw_fields.withColumns(
        {"day": parse_date(col("txn_date")), "number": plain_number("amount")}
    )
    return typed.select(
        *FILE_COLUMNS,
        "line_no",
        col("day").alias("txn_date"),
        "account",
        "description",
        clean_category("category").alias("category"),
        col("number").alias("amount"),
        "header_fault",
        (isnotnull("txn_date") & isnull("day")).alias("bad_date"),
        (isnotnull("amount") & isnull("number")).alias("bad_amount"),
    )


def validate_transaction_files(records: DataFrame) -> DataFrame:
    """Validate the output of `parse_records`, returning one row per file with its first error or `ok` as `status`.

    The budget `year` comes from the file name, falling back to the most frequent transaction year (earliest on a tie).
    """
    file_stats = records.groupBy(*FILE_COLUMNS, "header_fault").agg(
        bool_or("bad_date").alias("bad_date"),
        bool_or("bad_amount").alias("bad_amount"),
        coalesce(
            extract_year_from_file_name("file_name"),
            mode(year("txn_date"), deterministic=True),
        ).alias("year"),
        count("*").alias("line_count"),
        total("amount").alias("amount"),
    )
    content_status = (
        when(col("bad_date"), "bad_date")
        .when(col("bad_amount"), "bad_amount")
        .when(isnull("year"), "no_year")
        .otherwise(OK)
    )
    status = coalesce("header_fault", content_status).alias("status")
    return file_stats.select(
        *FILE_COLUMNS,
        lit(TRANSACTIONS).alias("kind"),
        status,
        "year",
        "line_count",
        "amount",
    )


def accepted_records(records: DataFrame, checked: DataFrame) -> DataFrame:
    """Return the transactions from files that passed `validate_transaction_files`."""
    valid_files = checked.filter(col("status") == OK).select("file_id", "line_count")
    valid_records = join_salted(
        records.filter(col("line_no") > 0), valid_files, ["file_id"]
    )
    return valid_records.select(
        *FILE_COLUMNS, "line_no", *TRANSACTION_HEADERS, "bad_date"
    )
