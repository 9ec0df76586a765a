"""Normalization and matching of manually entered text."""

import re
from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    col,
    initcap,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    rlike,
    transform,
    translate,
    trim,
    when,
)

from hearthbook.rules import NO_CATEGORY

# All characters with the Unicode White_Space property. Spark's built-in trim only removes ASCII spaces.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def last_byte_in_range(text: Column, lower_bound: bytes, upper_bound: bytes) -> Column:
    """Return true if the last byte is within the inclusive bounds. Casting to binary avoids scanning the string."""
    return F.substring(text.cast("binary"), -1, 1).between(lower_bound, upper_bound)


def strip_if_padded(column: Column | str) -> Column:
    """Apply `strip`, skipping values that start and end with visible ASCII. Intended for the largest tables."""
    text = col(column) if isinstance(column, str) else column
    return when(
        text.between("!", "~") & last_byte_in_range(text, b"!", b"~"), text
    ).otherwise(strip(text))


def strip_to_null(text: Column | str) -> Column:
    """Strip whitespace and convert empty strings to null."""
    return nullif(strip_if_padded(text), lit(""))


def is_blank(column: Column | str) -> Column:
    """Return true for null, empty or whitespace-only text. Skips the regex if the text starts with visible ASCII."""
    text = col(column) if isinstance(column, str) else column
    return coalesce(
        ~(text.between("!", "~") | text.rlike(r"\P{IsWhite_Space}")), lit(True)
    )


def contains_any(text: Column | str, substrings: Iterable[str]) -> Column:
    """Return true if the text contains any of the literal substrings, ignoring case. Null returns false."""
    lowercase_text = lower(text)
    has_match = reduce(
        or_,
        (lowercase_text.contains(substring.lower()) for substring in substrings),
        lit(False),
    )
    return coalesce(has_match, lit(False))


def matches_glob(name: Column | str, *patterns: str) -> Column:
    """Return true if the entire name matches any of the case-sensitive glob patterns. `*` is the only wildcard."""
    regex = "|".join(
        ".*".join(map(re.escape, pattern.split("*"))) for pattern in patterns
    )
    return rlike(name, lit(rf"(?s)\A(?:{regex})\z"))


def title_case(text: Column | str) -> Column:
    """Capitalize each sequence of letters: `us/intl large-cap` becomes `Us/Intl Large-Cap`."""
    tokens = regexp_extract_all(text, lit(r"\p{L}+|\P{L}+"), 0)
    return array_join(transform(tokens, initcap), "")


def account_key(account_name: Column | str) -> Column:
    """Normalize an account name into a key: `Roth IRA` and `roth_ira` both become `rothira`."""
    return translate(lower(strip_if_padded(account_name)), " _", "")


def clean_category(category: Column | str) -> Column:
    """Strip a category and default null to `NO_CATEGORY`, so that uncategorized transactions appear in reports."""
    return coalesce(strip_if_padded(category), lit(NO_CATEGORY))


def payee(description: Column | str) -> Column:
    """Normalize a description to lowercase words, removing the store and order numbers that vary per charge."""
    return trim(regexp_replace(lower(description), r"\P{L}+", " "))


def replace_line_breaks(text: Column | str) -> Column:
    """Replace each line break character with a space."""
    return translate(text, "\r\n", "  ")
