"""Classify the files in each household's drop folder and select the latest of each kind."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    explode_outer,
    floor,
    greatest,
    lit,
    posexplode,
    posexplode_outer,
    sequence,
    size,
    transform,
    when,
)

from hearthbook.functions.dates import latest_first_ordering
from hearthbook.functions.text import matches_glob
from hearthbook.rules import PRIMARY, SECONDARY
from hearthbook.toolkit.frames import first_per_key

INCOME_REPORT = "income"
TRANSACTIONS = "transactions"
OTHER = "other"

# Glob patterns for the file names of broker and bank exports.
FILE_PATTERNS = {
    PRIMARY: "All-Accounts-Positions-*-*-*.csv",
    INCOME_REPORT: "XXXX*_InvestmentIncome_*-*.CSV",
    SECONDARY: "Portfolio_Positions*",
    TRANSACTIONS: "*transactions*.csv",
}
BROKER_KINDS = (PRIMARY, INCOME_REPORT, SECONDARY)
FILE_COLUMNS = ("file_id", "household_id", "file_name", "modified_at")

OK = "ok"
IGNORED = "ignored"
EMPTY = "empty"
MISSING_COLUMN = "missing_column"

LINES_PER_RUN = 16_384


def matches_file_kind(*kinds: str) -> Column:
    """Return a predicate that is true if `file_name` matches the pattern of any of the given kinds."""
    return matches_glob("file_name", *[FILE_PATTERNS[kind] for kind in kinds])


def filter_files_by_kind(files: DataFrame, kind: str) -> DataFrame:
    """Return the files whose name matches the pattern for `kind`."""
    return files.filter(matches_file_kind(kind))


def classify_files(
    files: DataFrame, kinds: Sequence[str] = tuple(FILE_PATTERNS)
) -> DataFrame:
    """Return one row per file and matching `kind`. Files that match no pattern get kind `other`."""
    matches = [when(matches_file_kind(kind), kind) for kind in kinds]
    return files.withColumn(
        "kind", explode_outer(array_compact(array(*matches)))
    ).fillna({"kind": OTHER})


def latest_snapshot(
    files: DataFrame, kinds: Sequence[str] = tuple(FILE_PATTERNS)
) -> DataFrame:
    """Return the most recently modified file per household and kind, breaking ties by ascending file name.

    `candidates` is the number of files in the group. Content is not read, so an empty file may be selected.
    """
    classified = classify_files(files.select(*FILE_COLUMNS), kinds).filter(
        col("kind") != OTHER
    )
    ordering = latest_first_ordering("modified_at", "file_name", "file_id")
    return first_per_key(
        classified, ["household_id", "kind"], ordering, candidates=count("*")
    )


def get_latest_files(files: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Return the files selected by `latest_snapshot`, with their `kind` and content."""
    return get_selected_files(files, kinds, latest_snapshot(files, kinds))


def get_selected_files(
    files: DataFrame, kinds: Sequence[str], selected: DataFrame
) -> DataFrame:
    """Like `get_latest_files`, but restricted to `selected`, a subset of the rows of `latest_snapshot`."""
    return files.filter(matches_file_kind(*kinds)).join(
        selected.select("file_id", "kind"), "file_id"
    )


def with_export_time(rows: DataFrame) -> DataFrame:
    """Rename `modified_at` to `exported_at`, treating a file's modification time as its export time."""
    return rows.withColumnRenamed("modified_at", "exported_at")


def repartition_lines(lines: DataFrame, line_no: str) -> DataFrame:
    """Repartition lines by file and chunk (`run`), so that very large files are parsed in parallel."""
    return lines.withColumn("run", floor(col(line_no) / LINES_PER_RUN)).repartition(
        "file_id", "run"
    )


def explode_and_repartition_records(files: DataFrame) -> DataFrame:
    """Explode `records` into one row per `record`, with a 0-based `line_no`. An empty file yields one null record.

    Partitions the data like `repartition_lines`, but shuffles each chunk as a single row.
    """
    file_columns = [name for name in files.columns if name != "records"]
    chunk_starts = sequence(
        lit(1), greatest(size("records"), lit(1)), lit(LINES_PER_RUN)
    )
    chunks = transform(
        chunk_starts, lambda start: F.slice("records", start, LINES_PER_RUN)
    )
    chunked = files.select(
        *file_columns, posexplode(chunks).alias("run", "records")
    ).repartition("file_id", "run")
    records = chunked.select(
        *file_columns, "run", posexplode_outer("records").alias("at", "record")
    )
    line_no = col("run").cast("bigint") * LINES_PER_RUN + coalesce("at", lit(0))
    return records.select(*file_columns, line_no.alias("line_no"), "record")
