"""Helpers for reading the corpus tables in a data directory and building document keys."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the Parquet tables `documents`, `labels`, `benchmark`, `pages` or `conversations`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def coalesce_to_empty(text: Column | str) -> Column:
    """Replace null text with an empty string."""
    return coalesce(text, lit(""))


def select_document_texts(documents: DataFrame) -> DataFrame:
    """Select `doc_id` and a non-null `text`."""
    return documents.select(
        col("doc_id").cast("bigint"), coalesce_to_empty("text").alias("text")
    )


def document_key(documents: DataFrame) -> Column:
    """Build a non-null key for joining results back to their rows, even when ids are null or duplicated."""
    text_hash = xxhash64(coalesce_to_empty(documents["text"]))
    return struct(
        documents["doc_id"].cast("bigint").alias("doc_id"), text_hash.alias("text_hash")
    )


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select the `document_key` as `key`, and a non-null `text`."""
    return documents.select(
        document_key(documents).alias("key"), coalesce_to_empty("text").alias("text")
    )
