"""Parsing and arithmetic for monetary amounts.

Amounts are summed as decimals so that totals do not depend on partitioning; ratios are doubles. A value that
overflows its type becomes null instead of failing the run for all other households, and downstream sums
ignore it like any other null.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    every,
    isnotnull,
    lit,
    nullif,
    regexp_extract,
    replace,
    translate,
    try_divide,
    try_sum,
    when,
)

from hearthbook.functions.text import last_byte_in_range

MONEY = "decimal(18,2)"
QUANTITY = "decimal(24,6)"
PER_SHARE = "decimal(18,6)"

_PADDED_TEMPLATE = r"\A\p{IsWhite_Space}*+(%s)\p{IsWhite_Space}*+\z"
_NUMBER_PATTERN = _PADDED_TEMPLATE % r"[+-]?(?:\d++\.?\d*+|\.\d++)"
_PARENTHESIZED_PATTERN = _PADDED_TEMPLATE % r"\([^()]*+\)"
_SYMBOLS_ONLY_PATTERN = _PADDED_TEMPLATE % r"[$,]*+-?[$,]*+|\([$,]*+\)"


def _strip_currency_symbols(text: Column | str) -> Column:
    return replace(replace(text, lit("$")), lit(","))


def plain_number(text: Column | str, dtype: str = MONEY) -> Column:
    """Parse an optionally signed decimal number. Any other format, including `1e3`, returns null."""
    return nullif(regexp_extract(text, _NUMBER_PATTERN, 1), lit("")).try_cast(dtype)


def clean_money(text: Column, dtype: str = MONEY) -> Column:
    """Parse a broker-formatted amount such as `$1,234.50` or `($7.00)`. A single dash is 0; `--` and `N/A` are null."""
    normalized = (
        # Fast path: most values end in a digit and can skip both regex checks.
        when(last_byte_in_range(text, b"0", b"9"), text)
        .when(text.rlike(_SYMBOLS_ONLY_PATTERN), "0")
        .when(text.rlike(_PARENTHESIZED_PATTERN), translate(text, "()", "-"))
        .otherwise(text)
    )
    return plain_number(_strip_currency_symbols(normalized), dtype)


def clean_income_amount(text: Column | str) -> Column:
    """Parse a projected payment. Unlike in positions, parentheses do not mean negative and invalid values become 0."""
    return coalesce_to_zero(plain_number(_strip_currency_symbols(text)))


def as_money(amount: Column) -> Column:
    """Cast the result of decimal arithmetic to `MONEY`, returning null on overflow."""
    return amount.try_cast(MONEY)


def coalesce_to_zero(amount: Column | str, dtype: str = MONEY) -> Column:
    """Replace null with 0 and cast to `dtype`."""
    return coalesce(amount, lit(0)).try_cast(dtype)


def total(amount: Column | str, dtype: str = MONEY) -> Column:
    """Aggregate function: sum the non-null amounts, returning 0 if there are none."""
    return coalesce_to_zero(F.sum(amount), dtype)


def null_if_any_null(amount: Column | str, sum_expr: Column) -> Column:
    """Aggregate function: return `sum_expr`, or null if any amount is null (e.g. an upstream sum overflowed)."""
    return when(every(isnotnull(amount)), sum_expr)


def to_cents(amount: Column | str) -> Column:
    """Convert to integer cents, treating null as 0. Integers are several times faster when a row feeds many sums."""
    return (coalesce(amount, lit(0)) * 100).cast("bigint")


def from_cents(cents: Column) -> Column:
    """Convert integer cents to `MONEY`."""
    return as_money(cents * Decimal("0.01"))


def sum_cents_as_money(cents: Column | str) -> Column:
    """Aggregate function: sum a column produced by `to_cents` and convert the result to `MONEY`."""
    return from_cents(try_sum(cents))


def safe_ratio(
    numerator: Column, denominator: Column, otherwise: float | None = None
) -> Column:
    """Return `numerator / denominator` if the denominator is positive, else `otherwise`."""
    return when(
        denominator > 0,
        try_divide(numerator.cast("double"), denominator.cast("double")),
    ).otherwise(otherwise)


def safe_percent(
    numerator: Column, denominator: Column, otherwise: float | None = None
) -> Column:
    """Return `100 * numerator / denominator` if the denominator is positive, else `otherwise`."""
    return safe_ratio(numerator.cast("double") * 100, denominator, otherwise)


def is_finite(value: Column | str) -> Column:
    """Return false for null, NaN and infinite values. Relies on Spark ordering NaN above infinity."""
    return isnotnull(value) & (F.abs(value) < float("inf"))


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), value)


def simple_return(price: Column | str, previous_price: Column | str) -> Column:
    """Compute the relative change between two prices, or null if `previous_price` is null or 0."""
    return finite_or_null(try_divide(price, previous_price) - 1)
