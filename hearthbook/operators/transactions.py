"""Select each household's current transactions per budget year and tag them by type."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    greatest,
    isnotnull,
    last_day,
    least,
    lit,
    min_by,
    struct,
    to_date,
    trunc,
    when,
)

from hearthbook.functions.dates import (
    latest_first_ordering,
    parse_date,
    extract_year_from_file_name,
)
from hearthbook.functions.numbers import total
from hearthbook.functions.text import clean_category
from hearthbook.operators.exports import number_exports, align_consecutive_exports
from hearthbook.operators.lookups import get_latest_entries, add_lookup_value
from hearthbook.rules import EXPENSE, UNMAPPED
from hearthbook.toolkit.frames import first_per_key
from hearthbook.toolkit.joins import join_salted
from hearthbook.toolkit.ranking import add_row_number_per_key
from hearthbook.toolkit.scratch import materialize

EXPORT_KEY = ("household_id", "file_name", "exported_at")
HOUSEHOLD_YEAR_KEY = ("household_id", "year")
TRANSACTION_DETAIL_COLUMNS = (
    "account",
    "description",
    "category",
    "txn_type",
    "amount",
)
TAGGED_COLUMNS = (
    *HOUSEHOLD_YEAR_KEY,
    "line_no",
    "txn_date",
    "in_year",
    *TRANSACTION_DETAIL_COLUMNS,
)


def parse_lines(bank_transactions: DataFrame) -> DataFrame:
    """Parse the date and clean the category. `bad_date` flags non-null dates that fail to parse."""
    parsed_date = parse_date(col("txn_date"))
    return bank_transactions.withColumns(
        {
            "txn_date": parsed_date,
            "bad_date": isnotnull("txn_date") & parsed_date.isNull(),
            "category": clean_category("category"),
        }
    )


def extract_calendar_fields(lines: DataFrame) -> DataFrame:
    """Return each parsed line's date, year and month boundaries, plus the year extracted from its file name."""
    return lines.select(
        *EXPORT_KEY,
        "line_no",
        "txn_date",
        "bad_date",
        F.year("txn_date").alias("line_year"),
        trunc("txn_date", "month").alias("month_start"),
        last_day("txn_date").alias("month_end"),
        extract_year_from_file_name("file_name").alias("named_year"),
    )


def count_lines(lines: DataFrame) -> DataFrame:
    """Count parsed lines by export and transaction year."""
    return lines.groupBy(*EXPORT_KEY, F.year("txn_date").alias("line_year")).agg(
        count("*").alias("txn_count"), count_if("bad_date").alias("bad_dates")
    )


def infer_target_year(line_counts: DataFrame) -> DataFrame:
    """Aggregate the output of `count_lines` to one row per export, with its budget `year` and a `usable` flag.

    The year comes from the period in the file name, falling back to the most frequent transaction year (the
    earliest on a tie). Any unparseable date makes the export unusable.
    """
    frequency_order = when(
        isnotnull("line_year"), struct(-col("txn_count"), "line_year")
    )
    exports = line_counts.groupBy(*EXPORT_KEY).agg(
        min_by("line_year", frequency_order).alias("commonest_year"),
        F.sum("txn_count").alias("txn_count"),
        F.sum("bad_dates").alias("bad_dates"),
    )
    file_name_year = extract_year_from_file_name("file_name")
    year = coalesce(file_name_year, "commonest_year")
    return exports.select(
        *EXPORT_KEY,
        year.alias("year"),
        when(file_name_year.isNotNull(), "name")
        .when(year.isNotNull(), "data")
        .alias("year_from"),
        "txn_count",
        "bad_dates",
        (year.isNotNull() & (col("bad_dates") == 0)).alias("usable"),
    )


def _filter_usable_exports(exports: DataFrame) -> DataFrame:
    return exports.filter("usable").select(
        *EXPORT_KEY, "year", col("txn_count").alias("line_count")
    )


def get_current_exports(exports: DataFrame) -> DataFrame:
    """Return the latest usable export per household and year, breaking ties by ascending file name."""
    return first_per_key(
        _filter_usable_exports(exports),
        HOUSEHOLD_YEAR_KEY,
        latest_first_ordering("exported_at", "file_name"),
    )


def unusable_exports(exports: DataFrame) -> DataFrame:
    """Return the unusable exports with their rejection `reason`."""
    reason = when(col("bad_dates") > 0, "bad_date").otherwise("no_year")
    return exports.filter(~col("usable")).select(
        *EXPORT_KEY, "txn_count", "bad_dates", reason.alias("reason")
    )


def _add_in_year_flag(lines: DataFrame) -> DataFrame:
    return lines.withColumn("in_year", F.year("txn_date").eqNullSafe(col("year")))


def get_current_lines(
    lines: DataFrame, current_exports: DataFrame, join_keys: Sequence[str] = EXPORT_KEY
) -> DataFrame:
    """Return the lines of the current exports, with their budget `year` and an `in_year` flag.

    `join_keys` lists the columns that identify each line's export.
    """
    return _add_in_year_flag(
        join_salted(
            lines,
            current_exports.drop(*set(EXPORT_KEY).difference(join_keys)),
            join_keys,
        )
    )


def build_type_lookup(category_types: DataFrame) -> DataFrame:
    """Deduplicate the shared category mapping to one row per category, with a nullable `txn_type`."""
    return get_latest_entries(category_types, "category", "txn_type").drop("line_no")


def attach_types(
    lines: DataFrame, category_types: DataFrame, type_overrides: DataFrame | None = None
) -> DataFrame:
    """Look up `txn_type` by exact match on the cleaned category, defaulting to UNMAPPED."""
    with_types = add_lookup_value(
        lines, "category", "txn_type", build_type_lookup(category_types), type_overrides
    )
    return with_types.fillna({"txn_type": UNMAPPED})


def tag_transactions(
    lines: DataFrame, current_exports: DataFrame, category_types: DataFrame
) -> DataFrame:
    """Return the parsed lines of the current exports, tagged with their transaction type.

    Types are attached first so that a downstream filter on the type can be pushed down before the shuffle.
    """
    return get_current_lines(
        attach_types(lines, category_types), current_exports
    ).select(*TAGGED_COLUMNS)


def tag_merged_transactions(merged: DataFrame, category_types: DataFrame) -> DataFrame:
    """Like `tag_transactions`, for lines that are already current and have a budget `year`. Keeps the export key."""
    return _add_in_year_flag(attach_types(merged, category_types)).select(
        *TAGGED_COLUMNS, "file_name", "exported_at"
    )


def merged_exports(merged: DataFrame) -> DataFrame:
    """Like `get_current_exports`, but derived from lines that are already current and have a budget `year`."""
    return merged.groupBy(*HOUSEHOLD_YEAR_KEY, "file_name", "exported_at").agg(
        count("*").alias("line_count")
    )


def in_year(transactions: DataFrame, *txn_types: str) -> DataFrame:
    """Keep transactions dated within their budget year, optionally restricted to the given types."""
    in_year_transactions = transactions.filter("in_year")
    return (
        in_year_transactions.filter(col("txn_type").isin(*txn_types))
        if txn_types
        else in_year_transactions
    )


def charges(transactions: DataFrame) -> DataFrame:
    """Return in-year expenses with a negative amount, which excludes refunds."""
    return in_year(transactions, EXPENSE).filter(col("amount") < 0)


def build_transaction_register(
    transactions: DataFrame, year_row_counts: DataFrame | None = None
) -> DataFrame:
    """Number the transactions within each household and year, ordered by date (nulls last), then by line number."""
    numbered = add_row_number_per_key(
        transactions,
        HOUSEHOLD_YEAR_KEY,
        [asc_nulls_last("txn_date"), "line_no"],
        "register_no",
        year_row_counts,
    )
    return numbered.select(
        *HOUSEHOLD_YEAR_KEY,
        "register_no",
        "line_no",
        "txn_date",
        *TRANSACTION_DETAIL_COLUMNS,
    )


def export_revisions(lines: DataFrame, exports: DataFrame) -> DataFrame:
    """Count the transactions kept, added and removed in each usable export relative to the previous one.

    Transactions have no ID, so they are matched on date, account, description and amount, counting duplicates.
    `late` counts late-arriving transactions: added rows dated before the previous export's date.
    """
    numbered_exports = materialize(
        number_exports(
            _filter_usable_exports(exports),
            HOUSEHOLD_YEAR_KEY,
            ["exported_at", desc("file_name")],
        )
    )
    revision_keys = [*HOUSEHOLD_YEAR_KEY, "export_no"]
    is_later = col("is_later")
    occurrence_counts = (
        align_consecutive_exports(join_salted(lines, numbered_exports, EXPORT_KEY))
        .groupBy(*revision_keys, "txn_date", "account", "description", "amount")
        .agg(
            count_if(is_later).alias("later"),
            count_if(~is_later).alias("earlier"),
            bool_or(is_later & (col("txn_date") < to_date("previous_at"))).alias(
                "is_old"
            ),
        )
    )
    count_delta = col("later") - col("earlier")
    added_count = greatest(count_delta, lit(0))
    revisions = occurrence_counts.groupBy(*revision_keys).agg(
        F.sum(least("later", "earlier")).alias("kept"),
        F.sum(added_count).alias("added"),
        F.sum(added_count - count_delta).alias("removed"),
        F.sum(when(col("is_old"), added_count).otherwise(0)).alias("late"),
        total(count_delta * col("amount")).alias("net_change"),
    )
    exports_with_revisions = numbered_exports.join(revisions, revision_keys)
    return exports_with_revisions.select(
        *EXPORT_KEY,
        "year",
        "previous_at",
        "kept",
        "added",
        "removed",
        "late",
        "net_change",
    )
