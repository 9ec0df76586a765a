"""Principal component analysis (PCA) of monthly returns across all watched symbols."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, get, inline, lit, posexplode, struct

from hearthbook.functions import vectors
from hearthbook.operators.returns import RECENT_MONTHS
from hearthbook.toolkit.scratch import materialize

_MIN_EIGENVALUE = 1e-12
_LOADINGS_SCHEMA = (
    "array<struct<factor:int,loading:double,eigenvalue:double,explained_share:double>>"
)


def return_factors(
    recent_returns_df: DataFrame, num_factors: int = 3, months: int = RECENT_MONTHS
) -> DataFrame:
    """Compute each symbol's `loading` on the leading eigenvectors of the symbols' covariance matrix.

    The covariance matrix is never built. It has the same non-zero eigenvalues as the months-by-months Gram matrix of
    the same returns, which Spark aggregates over all symbols and which is small enough to decompose on the driver.
    """
    centered_df = materialize(
        recent_returns_df.select(
            "symbol", vectors.mean_center("returns").alias("deviations")
        )
    )
    gram_df = (
        centered_df.select(
            "deviations", posexplode("deviations").alias("month", "deviation")
        )
        .groupBy("month")
        .agg(
            *[
                F.sum(col("deviation") * get("deviations", other_month))
                for other_month in range(months)
            ]
        )
    )
    gram_matrix = np.zeros((months, months))
    for month, *sums in gram_df.collect():
        gram_matrix[month] = sums
    eigenvalues, eigenvectors = np.linalg.eigh(gram_matrix / (months - 1))

    loadings = []
    for factor in range(1, num_factors + 1):
        eigenvalue = eigenvalues[-factor]
        eigenvector = eigenvectors[:, -factor]
        if eigenvalue < _MIN_EIGENVALUE:
            break
        # An eigenvector's sign is arbitrary, so normalise it to make results reproducible.
        sign = np.sign(eigenvector[np.abs(eigenvector).argmax()])
        month_weights = sign * eigenvector / np.sqrt(eigenvalue * (months - 1))
        loading = vectors.dot("deviations", lit(month_weights.tolist()))
        explained_share = eigenvalue / eigenvalues.sum()
        loadings.append(
            struct(
                lit(factor),
                loading,
                lit(float(eigenvalue)),
                lit(float(explained_share)),
            )
        )
    loadings_df = centered_df.select(
        "symbol", inline(array(*loadings).cast(_LOADINGS_SCHEMA))
    )
    return loadings_df.select(
        "factor", "symbol", "loading", "eigenvalue", "explained_share"
    )
