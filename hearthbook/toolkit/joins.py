"""Many-to-one joins that handle skewed join keys.

Spark broadcasts the "one" side only if its estimated size is below the session's broadcast threshold. Above that,
these joins shuffle in a way that spreads a hot key across many tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

LINES_PER_SALT = 50_000
MAX_SALTS = 4_096
MAX_SALTED_KEYS = 1_000


def join_salted(
    lines: DataFrame, parents: DataFrame, keys: Sequence[str], line_no: str = "line_no"
) -> DataFrame:
    """Inner-join lines to their parent export, file or sheet, salting hot keys based on the parent's `line_count`.

    The largest parents are salted in proportion to that count: their lines are distributed by a hash of the line
    number, and the parent row is replicated once per salt. Any large parent left unsalted holds under 0.1% of the
    lines. `parents` is read twice.
    """
    num_salts = least(ceil(col("line_count") / LINES_PER_SALT), lit(MAX_SALTS))
    large_parents = parents.filter(col("line_count") > LINES_PER_SALT).select(
        *keys, "line_count"
    )
    top_parents = (
        large_parents.orderBy(desc("line_count")).limit(MAX_SALTED_KEYS + 1).toArrow()
    )
    if not top_parents.num_rows:
        return lines.join(parents.drop("line_count"), list(keys))

    cutoff = (
        top_parents["line_count"][-1].as_py()
        if top_parents.num_rows > MAX_SALTED_KEYS
        else 0
    )
    num_salts = when(col("line_count") > cutoff, num_salts).otherwise(1)
    hot_keys = lines.sparkSession.createDataFrame(
        top_parents, large_parents.schema
    ).select(*keys, num_salts.alias("_salts"))
    salt = coalesce(pmod(xxhash64(line_no), col("_salts")), lit(0))
    salted_lines = lines.join(broadcast(hot_keys), list(keys), "left").withColumn(
        "_salt", salt
    )
    salted_parents = parents.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_lines.join(salted_parents, [*keys, "_salt"]).drop(
        "_salt", "_salts", "line_count"
    )


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    where: Column | None = None,
) -> DataFrame:
    """Equi-join on `keys`, and on `where` if given, in a way that allows AQE skew join optimization.

    Spark splits a skewed partition only if both sides come directly from a shuffle and no later step relies
    on the join's partitioning. A lookup that was just grouped by the keys breaks the first condition, and a
    downstream `groupBy` breaks the second. Also joining on the keys' hash restores both without changing the result.
    """
    fact_schema = facts.schema
    lookup_keys = [f"_lookup_{key}" for key in keys]
    renamed_lookup = lookup.select(
        *[
            col(key).cast(fact_schema[key].dataType).alias(lookup_key)
            for key, lookup_key in zip(keys, lookup_keys)
        ],
        *[name for name in lookup.columns if name not in keys],
    )
    conditions = [
        col(key) == col(lookup_key) for key, lookup_key in zip(keys, lookup_keys)
    ]
    conditions.append(xxhash64(*keys) == xxhash64(*lookup_keys))
    if where is not None:
        conditions.append(where)
    return facts.join(renamed_lookup, conditions, how).drop(*lookup_keys)
