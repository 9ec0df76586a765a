"""Readers for the three broker export formats. Values are left as strings; `operators.positions` casts them.

Each reader takes rows of `inbox_files`, selects the files of its kind by file name and resolves columns from each
file's own header. `line_no` is the line number within the source file.
"""

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    flatten,
    forall,
    get,
    isnotnull,
    last,
    lit,
    lower,
    max_by,
    posexplode_outer,
    size,
    struct,
    substring_index,
    transform,
    translate,
    when,
)

from hearthbook.functions import csv
from hearthbook.functions.text import is_blank, strip, strip_if_padded
from hearthbook.rules import CASH, PORTFOLIO_RULES, PRIMARY, SECONDARY
from hearthbook.sources import inbox
from hearthbook.sources.inbox import (
    EMPTY,
    INCOME_REPORT,
    MISSING_COLUMN,
    OK,
    repartition_lines,
    filter_files_by_kind,
)

# Maps output column names to the primary broker's headers.
SECTIONED_HEADERS = {
    "symbol": "Symbol",
    "description": "Description",
    "quantity": "Qty (Quantity)",
    "market_value": "Mkt Val (Market Value)",
    "cost_basis": "Cost Basis",
}
INCOME_HEADERS = {
    "account_name": "Account Name",
    "symbol": "Symbol",
    "amount": "Transaction Amount",
}
# The secondary broker often renames its headers, so they are matched by keyword.
FLAT_KEYWORDS = {
    "account_name": "account name",
    "symbol": "symbol",
    "description": "description",
    "quantity": "quantity",
    "market_value": "value",
    "cost_basis": "cost basis",
}
_ACCOUNT_NUMBER_MARKER = "..."
_INCOME_TITLE_LINES = 1
_LINE_COLUMNS = ("file_id", "line_no", "household_id")
_CONTEXT_COLUMNS = ("account_name", "positions")


def split_into_lines(files_df: DataFrame) -> DataFrame:
    """Replace `content` with a `lines` array. The readers accept either form, so a job only needs to split a file once."""
    if "content" not in files_df.columns:
        return files_df
    return files_df.withColumn(
        "lines", csv.split_lines(csv.decode_file_content(col("content")))
    ).drop("content")


def _explode_lines(lines: Column | str) -> Column:
    return posexplode_outer(lines).alias("line_index", "line")


def _extract_columns(rows_df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Add `line_no` and one column per name, parsed from the cells of `line` at `positions`."""
    numbered_df = rows_df.withColumn("line_no", col("line_index").cast("bigint") + 1)
    return csv.with_parsed_cells(numbered_df, "line", "positions", names)


def _is_account_header(line: Column) -> Column:
    return line.contains(_ACCOUNT_NUMBER_MARKER) & ~line.startswith('"')


def _is_column_header(line: Column) -> Column:
    return line.contains(f'"{SECTIONED_HEADERS["symbol"]}"') & ~_is_account_header(line)


def _with_context_changes(lines_df: DataFrame) -> DataFrame:
    """Strip each line. Set `account_name` on account headers, and `positions` on column headers and blank lines."""
    line = col("line")
    names = when(_is_column_header(line), csv.header_names(line))
    header_positions = when(
        isnotnull("names"), csv.column_positions("names", SECTIONED_HEADERS.values())
    )
    changes = {
        "account_name": when(
            _is_account_header(line),
            strip(substring_index(line, _ACCOUNT_NUMBER_MARKER, 1)),
        ),
        "positions": header_positions.when(line == "", array()),
    }
    return (
        lines_df.withColumn("line", strip_if_padded(line))
        .withColumn("names", names)
        .withColumns(changes)
    )


def _get_context_before_chunks(files_df: DataFrame) -> DataFrame:
    """Return the account and column positions in effect `before` each chunk (`run`) of a long file, except the first."""
    long_files_df = files_df.filter(size("lines") > inbox.LINES_PER_RUN)
    lines_df = _with_context_changes(
        repartition_lines(
            long_files_df.select("file_id", _explode_lines("lines")), "line_index"
        )
    )
    last_changes = [
        max_by(name, when(isnotnull(name), col("line_index"))).alias(name)
        for name in _CONTEXT_COLUMNS
    ]
    file_window = Window.partitionBy("file_id").orderBy("run")
    context = struct(
        *[
            last(name, ignorenulls=True).over(file_window).alias(name)
            for name in _CONTEXT_COLUMNS
        ]
    )
    chunks_df = lines_df.groupBy("file_id", "run").agg(*last_changes)
    return chunks_df.select(
        "file_id", (col("run") + 1).alias("run"), context.alias("before")
    )


def read_sectioned_positions(files_df: DataFrame) -> DataFrame:
    """Read the primary broker's positions. Each section has an account header, a column header and quoted data rows.

    Both headers are forward-filled onto the rows below them; a blank line resets the column header. Long files are
    processed in chunks, each of which inherits the context from the preceding chunks.
    """
    line = col("line")
    primary_df = split_into_lines(filter_files_by_kind(files_df, PRIMARY))
    lines_df = repartition_lines(
        primary_df.select("file_id", "household_id", _explode_lines("lines")),
        "line_index",
    )
    chunk_window = (
        Window.partitionBy("file_id", "run")
        .orderBy("line_index")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    filled_df = (
        _with_context_changes(lines_df)
        .withColumns(
            {
                name: last(name, ignorenulls=True).over(chunk_window)
                for name in _CONTEXT_COLUMNS
            }
        )
        .join(_get_context_before_chunks(primary_df), ["file_id", "run"], "left")
        .withColumns(
            {name: coalesce(name, f"before.{name}") for name in _CONTEXT_COLUMNS}
        )
    )
    rows_df = filled_df.filter(
        line.startswith('"')
        & ~_is_column_header(line)
        & isnotnull("account_name")
        & (size("positions") > 0)
    )
    return _extract_columns(rows_df, SECTIONED_HEADERS).select(
        *_LINE_COLUMNS, "account_name", *SECTIONED_HEADERS
    )


def _find_header_index(lines: Column, title_lines: int) -> Column:
    """Return the index of the first non-blank line after the title, or -1 if there is none."""
    candidates = transform(
        lines, lambda line, index: (index >= title_lines) & ~is_blank(line)
    )
    first_non_blank_index = array_position(candidates, True).cast("int") - 1
    return when(is_blank(get(lines, title_lines)), first_non_blank_index).otherwise(
        title_lines
    )


def _extract_data_rows(
    files_df: DataFrame,
    title_lines: int,
    locate: Callable[[Column], Column],
    readable: Callable[[Column], Column],
) -> DataFrame:
    """Return the non-blank lines below each file's single header, with the column `positions` resolved by `locate`."""
    with_positions_df = (
        split_into_lines(files_df)
        .withColumn("header_index", _find_header_index(col("lines"), title_lines))
        .withColumn("names", csv.header_names(get("lines", "header_index")))
        .withColumn("positions", locate(col("names")))
    )
    readable_lines = when(readable(col("positions")), col("lines"))
    lines_df = with_positions_df.select(
        "file_id",
        "household_id",
        "header_index",
        "positions",
        _explode_lines(readable_lines),
    )
    return repartition_lines(
        lines_df.filter((col("line_index") > col("header_index")) & ~is_blank("line")),
        "line_index",
    )


def _find_income_positions(names: Column) -> Column:
    return csv.column_positions(names, INCOME_HEADERS.values())


def read_income_report(files_df: DataFrame) -> DataFrame:
    """Read the primary broker's projected payments. Files missing a required column produce no rows."""
    reports_df = filter_files_by_kind(files_df, INCOME_REPORT)
    rows_df = _extract_data_rows(
        reports_df, _INCOME_TITLE_LINES, _find_income_positions, csv.all_found
    )
    payments_df = _extract_columns(rows_df, INCOME_HEADERS).select(
        *_LINE_COLUMNS, *INCOME_HEADERS
    )
    return payments_df.withColumn("account_name", strip_if_padded("account_name"))


def _find_keyword_positions(names: Column, keywords: Iterable[str]) -> Column:
    """Return the 1-based position of the first header containing each keyword, or 0. Ignores case and quotes."""
    normalized_names = transform(names, lambda name: lower(translate(name, "\"'", "")))
    return transform(
        lit([keyword.lower() for keyword in keywords]),
        lambda keyword: array_position(
            transform(normalized_names, lambda name: name.contains(keyword)), True
        ).cast("int"),
    )


def _has_flat_column(positions: Column, name: str) -> Column:
    return get(positions, list(FLAT_KEYWORDS).index(name)) > 0


def read_flat_positions(
    files_df: DataFrame, keywords: Mapping[str, str] = FLAT_KEYWORDS
) -> DataFrame:
    """Read the secondary broker's positions, including footnote rows. `keywords` can override individual columns.

    Files missing the account or symbol column produce no rows. A missing description column falls back to the
    symbol, and a missing numeric column defaults to 0.
    """
    rows_df = _extract_data_rows(
        filter_files_by_kind(files_df, SECONDARY),
        title_lines=0,
        locate=lambda names: _find_keyword_positions(
            names, {**FLAT_KEYWORDS, **keywords}.values()
        ),
        readable=lambda positions: _has_flat_column(positions, "account_name")
        & _has_flat_column(positions, "symbol"),
    )
    symbol = strip("symbol")
    defaults = {
        "description": when(
            ~symbol.isin(*PORTFOLIO_RULES.secondary_cash_symbols), symbol
        ).otherwise(CASH),
        "quantity": "0",
        "market_value": "0",
        "cost_basis": "0",
    }
    filled_columns = {
        name: when(_has_flat_column(col("positions"), name), col(name)).otherwise(
            default
        )
        for name, default in defaults.items()
    }
    return (
        _extract_columns(rows_df, FLAT_KEYWORDS)
        .withColumns(filled_columns)
        .select(*_LINE_COLUMNS, *FLAT_KEYWORDS)
    )


def _with_header_names(files_df: DataFrame) -> DataFrame:
    """Add `names`: the column names from a file's header, or from all of its headers for the sectioned format."""
    lines = col("lines")
    title_lines = when(col("kind") == INCOME_REPORT, _INCOME_TITLE_LINES).otherwise(0)
    section_headers = F.filter(transform(lines, strip_if_padded), _is_column_header)
    single_header = array(get(lines, _find_header_index(lines, title_lines)))
    headers = when(col("kind") == PRIMARY, section_headers).otherwise(single_header)
    return split_into_lines(files_df).withColumn(
        "names", flatten(transform(headers, csv.header_names))
    )


def validate_broker_files(files_df: DataFrame) -> DataFrame:
    """Validate broker files that have a `kind`, replacing `content` with `lines` and a `status`.

    A secondary file without an account column is valid: the broker exports one for customers with no
    positions, and it produces no rows.
    """
    names = col("names")
    flat_positions = _find_keyword_positions(names, FLAT_KEYWORDS.values())
    is_missing_column = (
        when(
            col("kind") == PRIMARY,
            ~csv.all_found(csv.column_positions(names, SECTIONED_HEADERS.values())),
        )
        .when(
            col("kind") == INCOME_REPORT, ~csv.all_found(_find_income_positions(names))
        )
        .otherwise(
            _has_flat_column(flat_positions, "account_name")
            & ~_has_flat_column(flat_positions, "symbol")
        )
    )
    status = when(forall("lines", is_blank), EMPTY).when(
        is_missing_column, MISSING_COLUMN
    )
    return (
        _with_header_names(files_df)
        .withColumn("status", status.otherwise(OK))
        .drop("names")
    )


def find_unreadable_flat_files(files_df: DataFrame) -> DataFrame:
    """Return the secondary files that produce no rows because of a missing header, identified in `reason`."""
    flat_positions = _find_keyword_positions(col("names"), FLAT_KEYWORDS.values())
    has_account, has_symbol = (
        coalesce(_has_flat_column(flat_positions, name), lit(False))
        for name in ("account_name", "symbol")
    )
    reason = when(~has_account, "no_account_header").when(
        ~has_symbol, "no_symbol_header"
    )
    with_headers_df = _with_header_names(
        filter_files_by_kind(files_df, SECONDARY).withColumn("kind", lit(SECONDARY))
    )
    return with_headers_df.select(
        "file_id", "household_id", "file_name", reason.alias("reason")
    ).dropna(subset="reason")
