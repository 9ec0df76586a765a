"""Read the two-column lookup files that households edit by hand."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    get,
    lit,
    max_by,
    posexplode_outer,
    struct,
    transform,
    when,
)

from hearthbook.functions import csv
from hearthbook.functions.text import strip, strip_to_null
from hearthbook.sources.inbox import repartition_lines

TYPES = "types"
ALIASES = "aliases"
ALLOCATIONS = "allocations"


class MappingFileSpec(NamedTuple):
    file_name: str
    key_header: str
    value_header: str


# File name, key header and value header for each lookup.
MAPPING_FILES = {
    TYPES: MappingFileSpec("category_type_mapping.csv", "Category", "Type"),
    ALIASES: MappingFileSpec("budget_category_aliases.csv", "Category", "BudgetRow"),
    ALLOCATIONS: MappingFileSpec(
        "asset_allocation_mapping.csv", "Symbol", "Allocation"
    ),
}
_TABLE_COLUMNS = {
    TYPES: ("category", "txn_type"),
    ALIASES: ("category", "budget_line"),
    ALLOCATIONS: ("symbol", "allocation"),
}


def _get_lookup_layout(lookup: str) -> Column:
    """Return a struct of the lookup's name and column positions, or null if `file_name` does not match."""
    file_name, *headers = MAPPING_FILES[lookup]
    layout = struct(
        lit(lookup).alias("lookup"),
        csv.column_positions("names", headers).alias("positions"),
    )
    return when(col("file_name") == file_name, layout)


def read_mapping(
    files: DataFrame, lookups: Sequence[str] = tuple(MAPPING_FILES)
) -> DataFrame:
    """Return one row per household, lookup and key, with the key's last value and its number of `occurrences`.

    Keys and values are trimmed, and empty values become null. Files missing a required column yield no rows.
    """
    with_layout = (
        files.filter(
            col("file_name").isin(
                [MAPPING_FILES[lookup].file_name for lookup in lookups]
            )
        )
        .withColumn(
            "records", csv.split_records(csv.decode_file_content(col("content")))
        )
        .withColumn("names", transform(csv.header_names(get("records", 0)), strip))
        .withColumn(
            "layout", coalesce(*[_get_lookup_layout(lookup) for lookup in lookups])
        )
    )
    valid_records = when(csv.all_found("layout.positions"), col("records"))
    records = with_layout.select(
        "household_id",
        "modified_at",
        "file_id",
        "layout.*",
        posexplode_outer(valid_records).alias("at", "record"),
    ).filter(col("at") > 0)
    entry_columns = ("entry_key", "entry_value")
    return (
        csv.with_parsed_cells(
            repartition_lines(records, "at"), "record", "positions", entry_columns
        )
        .withColumns({name: strip_to_null(name) for name in entry_columns})
        .dropna(subset="entry_key")
        .groupBy("household_id", "lookup", "entry_key")
        .agg(
            max_by("entry_value", struct("modified_at", "file_id", "at")).alias(
                "entry_value"
            ),
            count("*").alias("occurrences"),
        )
    )


def own_lookup(entries: DataFrame, lookup: str) -> DataFrame:
    """Select one lookup from the output of `read_mapping`, using the column names of the table it overrides."""
    lookup_entries = entries.filter(col("lookup") == lookup).select(
        "household_id", "entry_key", "entry_value"
    )
    return lookup_entries.toDF("household_id", *_TABLE_COLUMNS[lookup])
