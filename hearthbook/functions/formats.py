"""Number formatting for display.

Values are first rounded to six decimal places to remove floating-point noise and negative zero, then rounded
half to even at the display precision.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    bround,
    call_function,
    concat,
    format_number,
    length,
    lit,
    lpad,
    rpad,
    when,
)


def _round_half_even(value: Column, scale: int) -> Column:
    return bround(value.try_cast("decimal(37,6)"), scale)


def _plus_sign(value: Column) -> Column:
    return when(value >= 0, "+").otherwise("")


def format_dollars(amount: Column) -> Column:
    """Format an amount as `$1,234` or `$-1,234`."""
    return concat(lit("$"), format_number(_round_half_even(amount, 0), 0))


def format_signed_dollars(amount: Column) -> Column:
    """Format an amount as `+$1,234` or `$-1,234`."""
    return concat(_plus_sign(amount), format_dollars(amount))


def format_accounting_dollars(amount: Column) -> Column:
    """Format an amount as `$1,234` or `($1,234)`."""
    return call_function(
        "format_number", _round_half_even(amount, 0), lit("$#,##0;($#,##0)")
    )


def format_with_cents(amount: Column) -> Column:
    """Format an amount as `1,234.50` or `-1,234.50`."""
    return format_number(_round_half_even(amount, 2), 2)


def percent(value: Column) -> Column:
    """Format a value as `12.34%` or `-12.34%`. The input must already be a percentage."""
    return concat(_round_half_even(value, 2).cast("string"), lit("%"))


def format_signed_percent(value: Column) -> Column:
    """Format a percentage as `+12.34%` or `-12.34%`."""
    return concat(_plus_sign(_round_half_even(value, 2)), percent(value))


def align_left(text: Column, width: int) -> Column:
    """Right-pad to `width` characters without truncating longer text."""
    return when(length(text) < width, rpad(text, width, " ")).otherwise(text)


def align_right(text: Column, width: int) -> Column:
    """Left-pad to `width` characters without truncating longer text."""
    return when(length(text) < width, lpad(text, width, " ")).otherwise(text)
