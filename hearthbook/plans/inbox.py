"""Queries on the files in the drop folders."""

from pyspark.sql import DataFrame, SparkSession

from hearthbook.sources import broker_files, inbox, mapping_files
from hearthbook.sources.tables import read_table


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest download for each household and file kind."""
    return inbox.latest_snapshot(read_table(spark, data_dir, "inbox_files"))


def read_sectioned_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the lines of all position files from the primary broker."""
    return broker_files.read_sectioned_positions(
        read_table(spark, data_dir, "inbox_files")
    )


def read_income_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the projected payments in all income reports from the primary broker."""
    return broker_files.read_income_report(read_table(spark, data_dir, "inbox_files"))


def read_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the entries of the households' lookup override files."""
    return mapping_files.read_mapping(read_table(spark, data_dir, "inbox_files"))
