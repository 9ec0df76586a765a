"""Correlation and covariance for the symbols that share a watchlist.

A household's matrix has one cell per pair of symbols on its watchlist, so only those pairs are generated. Each
distinct pair is computed once, in the upper triangle, regardless of how many households list it.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    arrays_zip,
    ceil,
    col,
    collect_list,
    count,
    covar_samp,
    explode,
    inline_outer,
    isnotnull,
    least,
    lit,
    map_from_entries,
    pmod,
    sequence,
    signum,
    sqrt,
    struct,
    try_divide,
    try_element_at,
    var_samp,
    when,
    xxhash64,
)

from hearthbook.functions.numbers import finite_or_null
from hearthbook.toolkit.frames import repartition_by_keys
from hearthbook.toolkit.joins import join_lookup

PAIR_KEY = ("symbol_a", "symbol_b")
SYMBOLS_PER_TILE = 128
# Approximate number of return series packed into one row for the shuffle: about 1 MB for 25 years of data.
SERIES_PER_BLOCK = 512


def watchlist_pairs(watchlists: DataFrame) -> DataFrame:
    """Return the upper triangle of each household's matrix: the pairs with `symbol_a <= symbol_b`.

    The matrix of a large watchlist is split into square tiles to spread the self-join across tasks. A typical
    watchlist fits in a single tile.
    """
    entries = watchlists.dropna(subset="symbol").distinct()
    bucket_counts = entries.groupBy("household_id").agg(
        ceil(count("*") / SYMBOLS_PER_TILE).alias("strips")
    )
    replicated = join_lookup(entries, bucket_counts, ["household_id"], "inner").select(
        "household_id",
        "symbol",
        pmod(xxhash64("symbol"), col("strips")).alias("own_strip"),
        explode(sequence(lit(0), col("strips") - 1)).alias("other_strip"),
    )
    tile_key = ["household_id", "tile_row", "tile_column"]
    left = replicated.toDF("household_id", "symbol_a", "tile_row", "tile_column")
    right = replicated.toDF("household_id", "symbol_b", "tile_column", "tile_row")
    # Spark's size estimate ignores the exploded rows, so force a sort-merge join to prevent a broadcast.
    pairs = repartition_by_keys(left, *tile_key).join(
        repartition_by_keys(right, *tile_key).hint("merge"), tile_key
    )
    return pairs.filter(col("symbol_a") <= col("symbol_b")).select(
        "household_id", *PAIR_KEY
    )


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Expand a triangle to the full symmetric matrix by repeating each off-diagonal row with its symbols swapped."""
    symbol_a, symbol_b = (col(name) for name in PAIR_KEY)
    exploded = pairs.withColumn(
        "_first", explode(array_distinct(array(symbol_a, symbol_b)))
    )
    second_symbol = when(col("_first") == symbol_a, symbol_b).otherwise(symbol_a)
    return exploded.withColumns(
        {"symbol_a": col("_first"), "symbol_b": second_symbol}
    ).drop("_first")


def pivot_to_matrix(
    pair_stats: DataFrame, symbols: Sequence[str], statistic: str
) -> DataFrame:
    """Pivot one statistic from `symmetrize_pairs` output into a square matrix over the given symbols."""
    filtered = pair_stats.filter(
        col("symbol_a").isin(*symbols) & col("symbol_b").isin(*symbols)
    )
    return filtered.groupBy("symbol_a").pivot("symbol_b", list(symbols)).max(statistic)


def _is_non_constant(col_name: str) -> Column:
    return F.min(col_name) < F.max(col_name)


def _join_return_series(pairs: DataFrame, series: DataFrame) -> DataFrame:
    """Return each distinct pair with the `block` of `symbol_b` and the two return series, `a` and `b`.

    To avoid shuffling a series per pair, each `symbol_a` series is sent once to every block containing one of its
    partners, and each block holds the series of all its symbols. Pairs are exploded back into rows only after the join.
    """
    n_blocks = series.count() // SERIES_PER_BLOCK + 1

    def hash_to_block(symbol_col: str) -> Column:
        return pmod(xxhash64(symbol_col), lit(n_blocks)).alias("block")

    entries = collect_list(struct("symbol", "returns"))
    blocks = series.groupBy(hash_to_block("symbol")).agg(
        map_from_entries(entries).alias("returns_of")
    )
    distinct_pairs = repartition_by_keys(
        pairs.select(*PAIR_KEY, hash_to_block("symbol_b")).distinct(),
        "symbol_a",
        "block",
    )
    partners = distinct_pairs.groupBy("symbol_a", "block").agg(
        collect_list("symbol_b").alias("partners")
    )
    joined = join_lookup(
        join_lookup(partners, series.toDF("symbol_a", "a"), ["symbol_a"]),
        blocks,
        ["block"],
    )
    exploded = joined.withColumn("symbol_b", explode("partners"))
    return exploded.select(
        *PAIR_KEY,
        "block",
        "a",
        try_element_at("returns_of", col("symbol_b")).alias("b")
    )


def compute_pair_statistics(pairs: DataFrame, series: DataFrame) -> DataFrame:
    """Compute each distinct pair's correlation and sample covariance over the `months` in which both have a return.

    Both are null with fewer than two months. If either series is constant, the covariance is 0 and the correlation is
    null. Returns are shuffled as one array per symbol and exploded only in the task that aggregates them.
    """
    with_returns = _join_return_series(pairs, series)
    overlap_length = least(array_size("a"), array_size("b"))
    exploded = with_returns.withColumns(
        {name: F.slice(name, 1, overlap_length) for name in "ab"}
    ).select(*PAIR_KEY, "block", inline_outer(arrays_zip("a", "b")))
    both_not_null = isnotnull("a") & isnotnull("b")
    moments = (
        exploded.withColumns({name: when(both_not_null, col(name)) for name in "ab"})
        .groupBy(*PAIR_KEY, "block")
        .agg(
            count("a").alias("months"),
            covar_samp("a", "b").alias("covariance"),
            sqrt(var_samp("a") * var_samp("b")).alias("scale"),
            (_is_non_constant("a") & _is_non_constant("b")).alias("both_vary"),
        )
    )
    raw_corr = finite_or_null(try_divide("covariance", "scale"))
    correlation = when(
        col("both_vary"),
        when(F.abs(raw_corr) > 1, signum(raw_corr)).otherwise(raw_corr),
    )
    covariance = when(col("both_vary"), finite_or_null(col("covariance"))).when(
        col("months") >= 2, 0.0
    )
    return moments.select(
        *PAIR_KEY,
        "months",
        correlation.alias("correlation"),
        covariance.alias("covariance")
    )
