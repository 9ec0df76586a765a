"""Parsing of bank date formats and calendar arithmetic. All functions are independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_add,
    datediff,
    expr,
    floor,
    instr,
    least,
    lit,
    locate,
    nullif,
    octet_length,
    pmod,
    regexp_extract,
    regexp_replace,
    sequence,
    struct,
    trunc,
    when,
)

from hearthbook.functions.text import last_byte_in_range, strip

_ISO_DATE_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d(?: (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)?\z"
)
_US_DATE_PATTERN = r"\A(\d\d?)/(\d\d?)/(?!0000)(\d{4})\z"
# Matches the date range in a transactions download's file name and captures the start year.
_FILE_PERIOD_PATTERN = r"(\d{4})-\d{2}-\d{2}_thru_\d{4}-\d{2}-\d{2}"
_REFERENCE_MONDAY = date(1970, 1, 5)


def _has_iso_date_format(text: Column) -> Column:
    """Check for the yyyy-MM-dd layout, strictly enough that a cast then succeeds only for valid dates in that format."""
    has_separators = (instr(text, "-") == 5) & (locate("-", text, 6) == 8)
    return (
        (octet_length(text) == 10)
        & text.between("1000", "9999")
        & has_separators
        & last_byte_in_range(text, b"0", b"9")
    )


def parse_date(text: Column) -> Column:
    """Parse yyyy-MM-dd, yyyy-MM-dd HH:mm:ss or M/d/yyyy as a date. Invalid dates return null."""
    stripped = strip(text)
    normalized = (
        # Fast path: most dates take the first branch, which is much cheaper than stripping and regex matching.
        when(_has_iso_date_format(text), text)
        .when(stripped.rlike(_ISO_DATE_PATTERN), stripped)
        .when(
            stripped.rlike(_US_DATE_PATTERN),
            regexp_replace(stripped, _US_DATE_PATTERN, "$3-$1-$2"),
        )
    )
    return normalized.try_cast("date")


def extract_year_from_file_name(file_name: Column | str) -> Column:
    """The start year of a name like `2026-01-01_thru_2026-03-31_transactions.csv`, else null."""
    return nullif(regexp_extract(file_name, _FILE_PERIOD_PATTERN, 1), lit("")).cast(
        "int"
    )


def latest_first_ordering(timestamp_col: str, *tie_breakers: Column | str) -> Column:
    """Build a `min_by` sort key that orders by timestamp descending, then by the tie breakers ascending."""
    negated_timestamp = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") - col(timestamp_col)
    return struct(negated_timestamp, *tie_breakers)


def month_starts(start_date: Column | str, end_date: Column | str) -> Column:
    """Return an array with the first day of each month from `start_date` to `end_date`, inclusive."""
    return sequence(
        trunc(start_date, "month"), trunc(end_date, "month"), expr("INTERVAL 1 MONTH")
    )


def to_weekday_index(day: Column | str) -> Column:
    """Convert a date to a consecutive Monday-to-Friday index. Weekend dates roll forward to the next Monday."""
    day_offset = datediff(day, lit(_REFERENCE_MONDAY))
    return (floor(day_offset / 7) * 5 + least(pmod(day_offset, 7), lit(5))).cast("int")


def from_weekday_index(index: Column) -> Column:
    """Convert an index from `to_weekday_index` back to its Monday-to-Friday date."""
    return date_add(
        lit(_REFERENCE_MONDAY), (floor(index / 5) * 7 + pmod(index, 5)).cast("int")
    )
