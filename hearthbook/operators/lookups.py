"""Manually maintained lookup tables, with per-household overrides of a shared table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, when

from hearthbook.functions.text import strip, strip_to_null
from hearthbook.toolkit.joins import join_lookup


def get_latest_entries(
    entries: DataFrame, key_col: str, value_col: str, partition_cols: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate by stripped key, keeping the entry with the highest `line_no` even if its value is null.

    Keys are unique within `partition_cols`, so joining to the result cannot duplicate rows.
    """
    return (
        entries.dropna(subset=key_col)
        .groupBy(*partition_cols, strip(key_col).alias(key_col))
        .agg(
            strip_to_null(max_by(value_col, "line_no")).alias(value_col),
            F.max("line_no").alias("line_no"),
        )
    )


def add_lookup_value(
    facts: DataFrame,
    key_col: str,
    value_col: str,
    shared: DataFrame,
    overrides: DataFrame | None = None,
) -> DataFrame:
    """Look up `value_col` by `key_col`, or null if unmatched. A household with any `overrides` ignores `shared`."""
    with_shared = join_lookup(facts, shared.select(key_col, value_col), [key_col])
    if overrides is None:
        return with_shared
    override_households = (
        overrides.select("household_id").distinct().withColumn("_has_own", lit(True))
    )
    override_values = overrides.select(
        "household_id", key_col, col(value_col).alias("_own")
    )
    with_overrides = join_lookup(
        join_lookup(with_shared, override_households, ["household_id"]),
        override_values,
        ["household_id", key_col],
    )
    resolved_value = when(col("_has_own"), col("_own")).otherwise(col(value_col))
    return with_overrides.withColumn(value_col, resolved_value).drop("_has_own", "_own")
