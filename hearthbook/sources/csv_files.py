"""Read CSV files as numbered records with Spark's CSV source, without loading a whole file into one cell or memory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    min_by,
    monotonically_increasing_id,
)

from hearthbook.functions import csv
from hearthbook.functions.text import is_blank
from hearthbook.toolkit.joins import join_salted

# Each file has its own header, but a scan supports only one column order. The schema therefore declares a single dummy
# boolean that no tabular record matches: Spark finds the record boundaries and puts the raw text in the corrupt record column.
_RAW_RECORD_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "record",
    "multiLine": True,
    "escape": '"',
    "lineSep": "\n",
    "emptyValue": '""',
    "maxColumns": 1 << 18,
}


def build_record_reader(spark: SparkSession) -> DataFrameReader:
    """Build the reader for `placed_records`. One task streams each file, since quoted fields may contain newlines."""
    return (
        spark.read.format("csv")
        .schema("flag boolean, record string")
        .options(**_RAW_RECORD_OPTIONS)
    )


def placed_records(scanned: DataFrame) -> DataFrame:
    """Return each non-blank raw `record` with a `place` ID that increases within its file. Materialize the result once."""
    records_df = scanned.withColumn(
        "record", coalesce("record", col("flag").cast("string"))
    ).drop("flag")
    return records_df.filter(
        ~is_blank(csv.decode_file_content(col("record")))
    ).withColumn("place", monotonically_increasing_id())


def extract_file_headers(records_df: DataFrame, file_keys: Sequence[str]) -> DataFrame:
    """Return the header `names`, `header_place` and `line_count` of each file in the output of `placed_records`."""
    first_records_df = records_df.groupBy(*file_keys).agg(
        min_by("record", "place").alias("header"),
        F.min("place").alias("header_place"),
        count("*").alias("line_count"),
    )
    return first_records_df.withColumn(
        "names", csv.header_names(csv.decode_file_content(col("header")))
    ).drop("header")


def join_headers(
    records_df: DataFrame, headers_df: DataFrame, file_keys: Sequence[str]
) -> DataFrame:
    """Join each record to its file's row from `extract_file_headers` and add `line_no`, which is 0 for the header."""
    joined_df = join_salted(records_df, headers_df, file_keys, line_no="place")
    return joined_df.withColumn("line_no", col("place") - col("header_place")).drop(
        "place", "header_place"
    )
