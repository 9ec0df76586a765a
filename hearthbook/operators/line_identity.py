"""Remap booked years to the current budget lines after a household edits its sheet.

Row numbers are not stable when lines are inserted, deleted or moved, so a line is keyed by its case-insensitive label
and the occurrence number of that label. Each booked year is aligned with the current sheet independently, since each
may have been booked against a different version of the sheet.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    lower,
    struct,
    when,
)

from hearthbook.functions.numbers import null_if_any_null, total
from hearthbook.operators.budget import LEDGER_CELL_KEY
from hearthbook.rules import DEFAULT_BUDGET_LINE
from hearthbook.toolkit.frames import run_concurrently, union_by_name
from hearthbook.toolkit.joins import join_lookup
from hearthbook.toolkit.ranking import add_row_number_per_key
from hearthbook.toolkit.scratch import materialize

SHEET_KEY = ("household_id", "txn_type")
SHEET_YEAR_KEY = (*SHEET_KEY, "year")
# Sentinel row, with a null label, for booked amounts that match no line in the current sheet.
UNPLACED_ROW = 0
SAME_LINE = "same_line"

_LINE_KEY = ("label", "occurrence")


def _add_line_key(lines: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    labelled = lines.withColumn("label", coalesce(lower("budget_line"), lit("")))
    return add_row_number_per_key(
        labelled, [*partition_cols, "label"], ["row_no"], "occurrence"
    )


def _expand_to_booked_years(lines: DataFrame, booked: DataFrame) -> DataFrame:
    years = booked.select(*SHEET_YEAR_KEY).distinct()
    return join_lookup(
        lines.select(*SHEET_KEY, "row_no", "budget_line"), years, SHEET_KEY, "inner"
    )


def align_lines(
    booked: DataFrame, lines: DataFrame, default_line: str = DEFAULT_BUDGET_LINE
) -> DataFrame:
    """Map each booked cell to its current `row_no` and `budget_line`, keeping `old_row_no` and `old_line`.

    `placed_by` records the first rule that matches: `same_line` (label and occurrence), `same_label` (label only),
    `others` (the default line) or `unplaced` (no match). If several lines match, the lowest `row_no` is used.
    """
    old_lines, new_lines = run_concurrently(
        booked.sparkSession,
        lambda: _add_line_key(
            booked.select(*LEDGER_CELL_KEY, "budget_line", "amount"), SHEET_YEAR_KEY
        ),
        lambda: materialize(
            _add_line_key(lines.select(*SHEET_KEY, "row_no", "budget_line"), SHEET_KEY)
        ),
    )
    line = struct("row_no", "budget_line")
    line_lookup = new_lines.select(*SHEET_KEY, *_LINE_KEY, line.alias(SAME_LINE))
    label_lookup = new_lines.filter(col("occurrence") == 1).select(
        *SHEET_KEY, "label", line.alias("same_label")
    )
    default_lookup = (
        new_lines.filter(col("budget_line") == default_line)
        .groupBy(*SHEET_KEY)
        .agg(F.min(line).alias("others"))
    )
    unplaced_line = struct(lit(UNPLACED_ROW), lit(None)).cast(
        "struct<row_no: bigint, budget_line: string>"
    )
    candidates = (
        old_lines.withColumnsRenamed(
            {"row_no": "old_row_no", "budget_line": "old_line"}
        )
        .transform(join_lookup, line_lookup, [*SHEET_KEY, *_LINE_KEY])
        .transform(join_lookup, label_lookup, [*SHEET_KEY, "label"])
        .transform(join_lookup, default_lookup, SHEET_KEY)
        .withColumn("unplaced", unplaced_line)
    )
    match_priority = (SAME_LINE, "same_label", "others", "unplaced")
    placed_by = coalesce(
        *[when(isnotnull(match_type), match_type) for match_type in match_priority]
    )
    aligned = candidates.withColumns(
        {"placed_by": placed_by, "line": coalesce(*match_priority)}
    )
    return aligned.select(
        *SHEET_YEAR_KEY, "old_row_no", "old_line", "amount", "placed_by", "line.*"
    )


def left_over_lines(aligned: DataFrame) -> DataFrame:
    """Return the booked cells whose original line no longer exists, with the line they were remapped to."""
    return aligned.filter(col("placed_by") != SAME_LINE)


def carry_booked_years(
    ledger: DataFrame, aligned: DataFrame, lines: DataFrame
) -> DataFrame:
    """Overwrite the ledger's rows for each aligned year, preserving that year's booked total per sheet.

    Every line gets a row in those years, with 0 if no amount maps to it. `UNPLACED_ROW` is omitted if its amount is 0.
    """
    zero_rows = _expand_to_booked_years(lines, aligned).withColumn("amount", lit(0))
    updates = materialize(
        union_by_name(zero_rows, aligned.select(*zero_rows.columns))
        .groupBy(*LEDGER_CELL_KEY, "budget_line")
        .agg(
            null_if_any_null("amount", total("amount")).alias("amount"),
            lit(True).alias("updated"),
        )
        .filter((col("row_no") != UNPLACED_ROW) | ~col("amount").eqNullSafe(0))
    )
    return join_lookup(
        ledger, aligned.select(*SHEET_YEAR_KEY).distinct(), SHEET_YEAR_KEY, "left_anti"
    ).unionByName(updates)


def _find_gaps(lines: DataFrame, row_no_col: str, other_row_no_col: str) -> DataFrame:
    """Return lines found on one side only, with their gap's `anchor` (preceding shared line), `length` and `offset`."""
    side_lines = lines.dropna(subset=row_no_col).withColumn(
        "is_shared", isnotnull(other_row_no_col)
    )
    numbered = materialize(
        add_row_number_per_key(side_lines, SHEET_YEAR_KEY, [row_no_col], "place")
    )
    ranked = materialize(
        add_row_number_per_key(
            numbered, [*SHEET_YEAR_KEY, "is_shared"], [row_no_col], "rank"
        )
    )
    gap_key = [*SHEET_YEAR_KEY, "shared_above"]
    anchors = (
        ranked.filter("is_shared")
        .select(*SHEET_YEAR_KEY, "rank", "old_row_no")
        .toDF(*gap_key, "anchor")
    )
    unmatched = ranked.filter(~col("is_shared")).withColumn(
        "shared_above", col("place") - col("rank")
    )
    gaps = unmatched.groupBy(*gap_key).agg(
        F.min("rank").alias("first"), count("*").alias("length")
    )
    with_gaps = join_lookup(
        unmatched, gaps.join(anchors, gap_key, "left").fillna({"anchor": 0}), gap_key
    )
    return with_gaps.withColumn("offset", col("rank") - col("first"))


def relabel_renamed_lines(booked: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the booked cells, updating the label of those whose line was renamed.

    Lines present in both the old and the new sheet serve as anchors. If the same number of lines was removed and added
    directly below an anchor, or at the top of the sheet, they are paired in order and treated as renames.
    """
    join_key = [*SHEET_YEAR_KEY, *_LINE_KEY]
    old_lines = _add_line_key(booked, SHEET_YEAR_KEY).select(
        *join_key, col("row_no").alias("old_row_no")
    )
    joined = materialize(
        old_lines.join(
            _add_line_key(_expand_to_booked_years(lines, booked), SHEET_YEAR_KEY),
            join_key,
            "full",
        )
    )
    gap_position_key = [*SHEET_YEAR_KEY, "anchor", "length", "offset"]
    removed, added = run_concurrently(
        booked.sparkSession,
        lambda: _find_gaps(joined, "old_row_no", "row_no").select(
            *gap_position_key, col("old_row_no").alias("row_no")
        ),
        lambda: _find_gaps(joined, "row_no", "old_row_no").select(
            *gap_position_key, col("budget_line").alias("new_line")
        ),
    )
    relabelled = booked.join(
        removed.join(added, gap_position_key), list(LEDGER_CELL_KEY), "left"
    )
    return relabelled.withColumn(
        "budget_line", coalesce("new_line", "budget_line")
    ).select(*booked.columns)
