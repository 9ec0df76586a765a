"""Vector operations on small `array<double>` columns."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    lit,
    size,
    sqrt,
    transform,
    try_divide,
    zip_with,
)


def dot(left: Column | str, right: Column | str) -> Column:
    """Compute the dot product of two vectors."""
    return aggregate(
        zip_with(left, right, lambda a, b: a * b), lit(0.0), lambda acc, x: acc + x
    )


def mean_center(vector: Column | str) -> Column:
    """Subtract the vector's mean from each element."""
    return aggregate(
        vector,
        lit(0.0),
        lambda acc, x: acc + x,
        lambda vector_sum: transform(vector, lambda x: x - vector_sum / size(vector)),
    )


def l2_normalize(vector: Column | str) -> Column:
    """Scale the vector to unit L2 norm."""
    return aggregate(
        vector,
        lit(0.0),
        lambda acc, x: acc + x * x,
        lambda sum_of_squares: transform(
            vector, lambda x: try_divide(x, sqrt(sum_of_squares))
        ),
    )
