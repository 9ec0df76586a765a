"""Parsing of CSV text stored in a string column.

Spark's CSV reader assumes one column order for an entire scan, and `from_csv` requires a fixed number of columns.
Here each file has its own header, so records and cells are split with regular expressions and selected by
position. Possessive quantifiers prevent backtracking, which keeps matching linear in the cell length.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    coalesce,
    col,
    concat,
    contains,
    explode,
    forall,
    get,
    length,
    lit,
    locate,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substr,
    transform,
    when,
)

from hearthbook.functions.text import is_blank

_BYTE_ORDER_MARK = "\ufeff"
_CELL_PATTERN = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n))*+'
_WELL_FORMED_CELL_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+'


def decode_file_content(content: Column) -> Column:
    """Return the file content without a leading byte-order mark, or an empty string if it is null."""
    text = when(
        content.startswith(_BYTE_ORDER_MARK), substr(content, lit(2))
    ).otherwise(content)
    return coalesce(text, lit(""))


def split_lines(text: Column) -> Column:
    """Split text into an array of lines, including blank lines."""
    # Splitting on a single character avoids regex matching.
    return when(text.contains("\r"), split(text, r"\r?\n")).otherwise(split(text, "\n"))


def split_records(text: Column) -> Column:
    """Split text into an array of non-blank CSV records. Line breaks inside quotes do not end a record."""

    def is_complete_record(line: Column) -> Column:
        return ~line.contains('"') | line.rlike(
            rf"\A{_WELL_FORMED_CELL_PATTERN}(?:,{_WELL_FORMED_CELL_PATTERN})*+\z"
        )

    def try_lines_as_records(lines: Column) -> Column:
        return when(forall(lines, is_complete_record), lines)

    # Fast path: most files have one record per line. Binding the lines to a lambda argument evaluates the split once.
    line_records = when(
        ~text.contains("\r"),
        get(transform(array(split(text, "\n")), try_lines_as_records), 0),
    )
    records = coalesce(
        line_records,
        regexp_extract_all(
            text, lit(rf"\G({_CELL_PATTERN}(?:,{_CELL_PATTERN})*+)(?:\r?\n|\z)"), 1
        ),
    )
    return F.filter(records, lambda record: ~is_blank(record))


def _split_cells(record: Column | str) -> Column:
    """Split a record into an array of raw cells, preserving their quotes."""
    quote_aware_split = regexp_extract_all(
        concat(record, lit(",")), lit(rf"\G({_CELL_PATTERN}),"), 1
    )
    return when(contains(record, lit('"')), quote_aware_split).otherwise(
        split(record, ",")
    )


def _unquote(cell: Column) -> Column:
    unquoted = (
        when(~cell.startswith('"'), cell)
        # Fast path: most quoted cells contain no embedded quotes, so no regex is needed.
        .when(locate('"', cell, 2) == length(cell), replace(cell, lit('"'))).otherwise(
            regexp_replace(cell, r'\A"|"\z|"(")', "$1")
        )
    )
    return when(~cell.isin("", '""'), unquoted)


def quoted(text: Column) -> Column:
    """Format text as a quoted CSV cell, escaping embedded quotes."""
    return concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))


def header_names(record: Column | str) -> Column:
    """Parse a header record into an array of column names."""
    return transform(_split_cells(record), _unquote)


def column_positions(header: Column | str, column_names: Iterable[str]) -> Column:
    """Return the 1-based position of each column's first occurrence in the header, or 0 if it is missing."""
    return array(*[array_position(header, name).cast("int") for name in column_names])


def all_found(positions: Column | str) -> Column:
    """Return true if `column_positions` found every column, and false if any column or the header is missing."""
    return coalesce(array_min(positions) > 0, lit(False))


def with_parsed_cells(
    df: DataFrame, record: Column | str, positions: str, column_names: Iterable[str]
) -> DataFrame:
    """Add the record's cells at its file's `column_positions` as named columns. Empty or missing cells are null.

    A single-row `explode` acts as a predicate pushdown barrier. Without it, Catalyst would inline the split
    expression into every downstream filter on a parsed cell. Cells are extracted individually because
    higher-order functions do not support codegen.
    """
    index_by_name = {name: index for index, name in enumerate(column_names)}
    raw_cells = {
        f"_cell_{index}": get("_cells", get(positions, index) - 1)
        for index in index_by_name.values()
    }
    unquoted_cells = array(*[_unquote(col(cell)) for cell in raw_cells])
    split_df = df.withColumn("_cells", _split_cells(record)).withColumns(raw_cells)
    exploded_df = split_df.withColumn("_picked", explode(array(unquoted_cells)))
    output_columns = {
        name: get("_picked", index) for name, index in index_by_name.items()
    }
    return exploded_df.withColumns(output_columns).drop("_cells", "_picked", *raw_cells)
