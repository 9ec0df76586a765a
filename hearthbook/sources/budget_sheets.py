"""Manually maintained budget sheets: a header of years, one row per budget line, and usually a Total row.

The sheet's own total is never used, and rows below it are excluded from the budget.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    get,
    greatest,
    inline_outer,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    map_from_entries,
    map_keys,
    octet_length,
    posexplode,
    posexplode_outer,
    sequence,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from hearthbook.functions import csv
from hearthbook.functions.numbers import (
    MONEY,
    null_if_any_null,
    coalesce_to_zero,
    plain_number,
    total,
)
from hearthbook.functions.text import is_blank, strip, strip_to_null
from hearthbook.rules import BUDGET_TYPES, DEFAULT_BUDGET_LINE
from hearthbook.sources.inbox import OK
from hearthbook.toolkit.frames import union_by_name
from hearthbook.toolkit.joins import join_lookup, join_salted

SHEET_KEY = ("household_id", "txn_type")
# Expected CSV file name for each sheet in a household's drop folder.
SHEET_FILES = {sheet: f"budget_{sheet.lower()}.csv" for sheet in BUDGET_TYPES}
_HEADER_ROW = 1
_TOTAL_LABEL = "total"
# Matches an empty string, or a number guaranteed to fit the money type.
_SIMPLE_AMOUNT_PATTERN = r"(?:-?\d{1,15}+(?:\.\d{1,15}+)?+)?+"


def read_sheet_files(files_df: DataFrame) -> DataFrame:
    """Parse the drop folder files named in `SHEET_FILES` into the `budget_sheets` schema."""
    sheet = coalesce(
        *[when(col("file_name") == name, sheet) for sheet, name in SHEET_FILES.items()]
    )
    records = posexplode(
        csv.split_records(csv.decode_file_content(col("content")))
    ).alias("at", "record")
    sheet_files_df = files_df.filter(col("file_name").isin(*SHEET_FILES.values()))
    rows_df = sheet_files_df.select("household_id", sheet.alias("sheet"), records)
    row_no = (col("at") + 1).cast("bigint").alias("row_no")
    return rows_df.select(
        "household_id", "sheet", row_no, csv.header_names("record").alias("cells")
    )


def _extract_labelled_rows(sheets: DataFrame) -> DataFrame:
    """Return the rows of the Expense and Income sheets. `label` is null for the header and for unlabelled rows."""
    label = when(col("row_no") > _HEADER_ROW, strip_to_null(get("cells", 0)))
    return sheets.filter(col("sheet").isin(*BUDGET_TYPES)).select(
        "household_id",
        col("sheet").alias("txn_type"),
        "row_no",
        "cells",
        label.alias("label"),
    )


def _is_above_total(row_no: str) -> Column:
    return isnotnull(row_no) & (isnull("total_row") | (col(row_no) < col("total_row")))


def _cells_to_validate() -> Column:
    """Return a row's cells, or just the first for a data row whose amounts all pass a single regex check."""
    amounts = F.slice("cells", 2, greatest(size("cells"), lit(0)))
    all_simple = array_join(amounts, ",").rlike(
        rf"\A{_SIMPLE_AMOUNT_PATTERN}(?:,{_SIMPLE_AMOUNT_PATTERN})*+\z"
    )
    is_parseable = (
        (col("row_no") > _HEADER_ROW)
        & all_simple
        & ~array_join(amounts, "").contains(",")
    )
    return when(is_parseable, F.slice("cells", 1, 1)).otherwise(col("cells"))


def sheet_layouts(sheets: DataFrame) -> DataFrame:
    """Return one row per sheet with its `status`, `year_columns` and first `total_row`.

    A sheet is rejected if it has no header row, has a duplicate year, or has a non-numeric value in a year
    column of a budget line.
    """
    row_no, cell = col("row_no"), col("cell")
    cells_df = _extract_labelled_rows(sheets).select(
        *SHEET_KEY,
        "row_no",
        isnotnull("label").alias("is_labelled"),
        (lower("label") == _TOTAL_LABEL).alias("is_total"),
        _cells_to_validate().alias("cells"),
    )
    is_year = (
        (row_no == _HEADER_ROW)
        & (col("column_no") > 0)
        & strip(cell).rlike(r"\A\d{4}\z")
    )
    is_unparseable = (
        col("is_labelled")
        & (col("column_no") > 0)
        & plain_number(cell).isNull()
        & ~is_blank(cell)
    )
    column_stats_df = (
        cells_df.select("*", posexplode_outer("cells").alias("column_no", "cell"))
        # Valid amounts do not affect the layout, and the first cell is enough to represent each row.
        .filter(
            (row_no == _HEADER_ROW)
            | (coalesce("column_no", lit(0)) == 0)
            | is_unparseable
        )
        .groupBy(*SHEET_KEY, "column_no")
        .agg(
            F.max(when(is_year, strip(cell).try_cast("int"))).alias("year"),
            F.min(when(is_unparseable, row_no)).alias("unreadable_row"),
            F.min(when(col("is_total"), row_no)).alias("total_row"),
            bool_or(row_no == _HEADER_ROW).alias("has_header"),
            count("*").alias("line_count"),
        )
    )
    has_year = isnotnull("year")
    layouts_df = column_stats_df.groupBy(*SHEET_KEY).agg(
        collect_list(when(has_year, struct("year", "column_no"))).alias("year_columns"),
        F.min(when(has_year, col("unreadable_row"))).alias("unreadable_row"),
        F.min("total_row").alias("total_row"),
        bool_or("has_header").alias("has_header"),
        F.max("line_count").alias("line_count"),
    )
    status = (
        when(~col("has_header"), "no_header")
        .when(
            size(array_distinct("year_columns.year")) < size("year_columns"),
            "repeated_year",
        )
        .when(_is_above_total("unreadable_row"), "bad_amount")
        .otherwise(OK)
    )
    return layouts_df.select(
        *SHEET_KEY, status.alias("status"), "year_columns", "total_row", "line_count"
    )


def _filter_valid_sheet_rows(sheets: DataFrame, layouts_df: DataFrame) -> DataFrame:
    labelled_df = _extract_labelled_rows(sheets).dropna(subset="label")
    return join_salted(
        labelled_df, layouts_df.filter(col("status") == OK), SHEET_KEY, line_no="row_no"
    )


def budget_lines(sheets: DataFrame, layouts_df: DataFrame) -> DataFrame:
    """Return the labelled rows above the Total row of each valid sheet, with `amounts` as (year, amount) structs."""

    def build_year_amount(year: Column, cell: Column) -> Column:
        # Cells in a valid sheet are blank or plain numbers. A cast ignores ASCII padding, but failed casts are slow.
        is_directly_castable = cell.between("!", "~") & (
            octet_length(cell) == length(cell)
        )
        amount = coalesce_to_zero(
            when(is_directly_castable, cell)
            .when(~is_blank(cell), strip(cell))
            .try_cast(MONEY)
        )
        return struct(year.alias("year"), amount.alias("amount"))

    lines_df = _filter_valid_sheet_rows(sheets, layouts_df).filter(
        _is_above_total("row_no")
    )
    cells = transform(
        "year_columns.column_no", lambda column_no: get("cells", column_no)
    )
    amounts = zip_with("year_columns.year", cells, build_year_amount).alias("amounts")
    return lines_df.select(
        *SHEET_KEY, "row_no", col("label").alias("budget_line"), amounts
    )


def unpivot_budget_lines(lines: DataFrame, *extra_columns: str) -> DataFrame:
    """Unpivot the output of `budget_lines` to one row per line and year, retaining any `extra_columns`."""
    unpivoted_df = lines.select(
        *SHEET_KEY, "row_no", "budget_line", *extra_columns, inline_outer("amounts")
    ).dropna(subset="year")
    return unpivoted_df.select(
        *SHEET_KEY, "row_no", "year", "budget_line", "amount", *extra_columns
    )


def validate_budget_sheets(
    sheets: DataFrame, layouts_df: DataFrame, default_line: str = DEFAULT_BUDGET_LINE
) -> DataFrame:
    """Report the status of each household's two sheets, plus issues that could misallocate amounts in a valid sheet."""
    is_budget_line = _is_above_total("row_no")
    label_counts_df = (
        _filter_valid_sheet_rows(sheets, layouts_df)
        .groupBy(*SHEET_KEY, lower("label"))
        .agg(
            count_if(is_budget_line).alias("lines"),
            count_if(is_budget_line & (col("label") == default_line)).alias(
                "catch_alls"
            ),
            count_if(col("row_no") > col("total_row")).alias("below_total"),
        )
    )
    sheet_counts_df = label_counts_df.groupBy(*SHEET_KEY).agg(
        F.sum("lines").alias("lines"),
        count_if(col("lines") > 0).alias("labels"),
        F.sum("catch_alls").alias("catch_alls"),
        F.sum("below_total").alias("below_total"),
    )
    expected_sheets_df = (
        sheets.select("household_id")
        .distinct()
        .withColumn("txn_type", explode(lit(list(BUDGET_TYPES))))
    )
    summary_df = (
        expected_sheets_df.join(layouts_df, list(SHEET_KEY), "left")
        .join(sheet_counts_df, list(SHEET_KEY), "left")
        .fillna(
            {
                "status": "missing",
                "lines": 0,
                "labels": 0,
                "catch_alls": 0,
                "below_total": 0,
            }
        )
    )
    metrics = {
        "line_count": col("lines"),
        "year_count": size("year_columns").cast("bigint"),
        "has_total": isnotnull("total_row"),
        "has_others": col("catch_alls") > 0,
        "repeated_labels": col("lines") - col("labels"),
        "lines_below_total": col("below_total"),
    }
    metric_columns = [
        when(col("status") == OK, metric).alias(name)
        for name, metric in metrics.items()
    ]
    return summary_df.select(*SHEET_KEY, "status", *metric_columns)


def apply_rollup_to_sheets(
    sheets: DataFrame, layouts_df: DataFrame, rollup_df: DataFrame
) -> DataFrame:
    """Return the sheets with the amounts in `rollup_df` and their totals written to the matching year columns.

    New years are appended after the last column used by any row, whether or not it has a header. Formula totals
    are preserved, as are all cells outside the updated year columns.
    """
    used_columns = transform(
        "cells", lambda cell, column_no: when(~is_blank(cell), column_no)
    )
    last_column = coalesce(F.max(array_max(used_columns)), lit(0)).alias("last_column")
    widths_df = _extract_labelled_rows(sheets).groupBy(*SHEET_KEY).agg(last_column)
    existing_column_no = get(
        F.filter("year_columns", lambda column: column["year"] == col("year")), 0
    )["column_no"]
    new_year_offset = count_if(isnull("column_no")).over(
        Window.partitionBy(*SHEET_KEY).orderBy("year")
    )
    years_df = (
        rollup_df.groupBy(*SHEET_KEY, "year")
        .agg(null_if_any_null("amount", total("amount")).alias("total"))
        .join(layouts_df, list(SHEET_KEY))
        .join(widths_df, list(SHEET_KEY))
        .withColumn("column_no", existing_column_no)
        .withColumn(
            "column_no",
            coalesce("column_no", (col("last_column") + new_year_offset).cast("int")),
        )
    )

    def build_cell_updates(
        df: DataFrame, row_no: Column, value_column: str
    ) -> DataFrame:
        return df.select(
            *SHEET_KEY,
            row_no.alias("row_no"),
            "column_no",
            col(value_column).cast("string").alias("text"),
        )

    amounts_df = join_lookup(
        rollup_df,
        years_df.select(*SHEET_KEY, "year", "column_no"),
        [*SHEET_KEY, "year"],
        "inner",
    )
    row_updates_df = (
        union_by_name(
            build_cell_updates(amounts_df, col("row_no"), "amount"),
            build_cell_updates(years_df, lit(_HEADER_ROW), "year"),
            build_cell_updates(years_df, col("total_row"), "total"),
        )
        .groupBy("household_id", col("txn_type").alias("sheet"), "row_no")
        .agg(map_from_entries(collect_list(struct("column_no", "text"))).alias("edits"))
    )

    def apply_cell_update(column_no: Column) -> Column:
        original = get("cells", column_no)
        return when(strip(original).startswith("="), original).otherwise(
            coalesce(col("edits")[column_no], original)
        )

    column_indices = sequence(
        lit(0), greatest(size("cells") - 1, array_max(map_keys("edits")))
    )
    updated_cells = transform(column_indices, apply_cell_update)
    return sheets.join(
        row_updates_df, ["household_id", "sheet", "row_no"], "left"
    ).select(
        "household_id",
        "sheet",
        "row_no",
        when(isnull("edits"), col("cells")).otherwise(updated_cells).alias("cells"),
    )
