"""Read and write watchlist statistics as symbol-by-symbol CSV matrices that open directly in a spreadsheet."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    get,
    inline,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
)

from hearthbook.functions import csv
from hearthbook.sources import csv_files
from hearthbook.sources.versions import list_active_versions, new_version
from hearthbook.toolkit.files import (
    NO_CHECKSUM_OPTIONS,
    Location,
    extract_partition_value,
)
from hearthbook.toolkit.frames import repartition_by_keys
from hearthbook.toolkit.scratch import materialize

MARKET_MATRICES = "market_matrices"

_FILE_KEY = ("household_id", "statistic")
_INDEX_HEADER = "symbol"


def _build_csv_records(
    pair_stats: DataFrame, statistics: Mapping[str, str]
) -> DataFrame:
    """Return (household_id, statistic, symbol, record) rows, including one header per matrix with a null symbol."""
    cells = sort_array(collect_list(struct("symbol_b", *statistics.values()))).alias(
        "cells"
    )
    symbol = col("symbol_a")
    column_symbols = col("cells.symbol_b")

    def build_entry(
        statistic: str, label: Column, values: Column, row_symbol: Column
    ) -> Column:
        record = concat(
            label,
            lit(","),
            array_join(values.cast("array<string>"), ",", null_replacement=""),
        )
        return struct(
            lit(statistic).alias("statistic"),
            row_symbol.alias("symbol"),
            record.alias("record"),
        )

    header = (
        lit(_INDEX_HEADER),
        transform(column_symbols, csv.quoted),
        lit(None).cast("string"),
    )
    entries = array(
        *[
            when(symbol == get(column_symbols, 0), build_entry(name, *header))
            for name in statistics
        ],
        *[
            build_entry(name, csv.quoted(symbol), col("cells")[column], symbol)
            for name, column in statistics.items()
        ],
    )
    matrix_rows = pair_stats.groupBy("household_id", "symbol_a").agg(cells)
    return matrix_rows.select("household_id", inline(array_compact(entries)))


def write_matrices(
    pair_stats: DataFrame, statistics: Mapping[str, str], root: str
) -> None:
    """Write `statistic=<name>/household_id=<n>/<name>.csv` for each name, from the column that it stands for.

    `pair_rows` has every ordered pair of each household's symbols. The files replace the previous run's all together.
    """
    spark = pair_stats.sparkSession
    partition_columns = _FILE_KEY[::-1]
    sorted_records = (
        repartition_by_keys(
            _build_csv_records(pair_stats, statistics), *partition_columns
        )
        .sortWithinPartitions(*partition_columns, "symbol")
        .drop("symbol")
    )
    with new_version(spark, f"{root}/{MARKET_MATRICES}") as version_dir:
        sorted_records.write.options(
            maxRecordsPerFile=0, **NO_CHECKSUM_OPTIONS
        ).partitionBy(*partition_columns).text(version_dir)
        # Spark generates the part file names, so rename the files before the version is committed.
        for name in statistics:
            Location(spark, f"{version_dir}/statistic={name}").name_lone_files(
                f"{name}.csv"
            )


def read_matrices(spark: SparkSession, root: str) -> DataFrame:
    """Read the committed matrices as one row per value, with both symbols and 1-based `row_no` and `column_no`."""
    version_dirs = list_active_versions(spark, f"{root}/{MARKET_MATRICES}")
    raw_records = csv_files.build_record_reader(spark).load(
        version_dirs, recursiveFileLookup=True
    )
    partition_values = {
        "household_id": extract_partition_value("household_id").cast("bigint"),
        "statistic": extract_partition_value("statistic"),
    }
    records = materialize(
        csv_files.placed_records(raw_records.withColumns(partition_values))
    )
    rows = csv_files.join_headers(
        records,
        materialize(csv_files.extract_file_headers(records, _FILE_KEY)),
        _FILE_KEY,
    )
    parsed_rows = rows.filter(col("line_no") > 0).withColumn(
        "cells", csv.header_names("record")
    )
    cells = parsed_rows.withColumn("symbol_a", get("cells", 0)).select(
        *_FILE_KEY,
        "line_no",
        "symbol_a",
        posexplode(arrays_zip("names", "cells")).alias("column_no", "cell"),
    )
    return cells.filter(col("column_no") > 0).select(
        *_FILE_KEY,
        col("line_no").cast("int").alias("row_no"),
        "column_no",
        coalesce("symbol_a", lit("")).alias("symbol_a"),
        coalesce("cell.names", lit("")).alias("symbol_b"),
        col("cell.cells").cast("double").alias("value"),
    )
