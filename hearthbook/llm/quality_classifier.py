"""Document quality classifier: kernel ridge regression on document statistics, calibrated to a probability.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, which reduces the fit to one linear
system of fixed size. Each partition computes partial sums of that system, so all labelled rows are used and only
aggregates of bounded size are collected. Isotonic regression then maps ridge scores to probabilities. The calibration
curve and the kernel bandwidth are chosen using leave-one-out scores, which have a closed form for ridge regression,
so no validation set is needed.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    log1p,
    stddev_pop,
)

from hearthbook.llm.text_statistics import (
    RATIOS,
    bind_once,
    statistic,
    compute_text_counts,
)
from hearthbook.toolkit.joins import join_lookup
from hearthbook.toolkit.scratch import materialize, scratch_scope

STATISTICS = ("n_words", *RATIOS)
# Ridge scores are binned into this many steps between 0 and 1 before calibration.
CALIBRATION_STEPS = 1_000

_ROWS_PER_BATCH = 2_048


@dataclass(frozen=True)
class KernelConfig:
    """Candidate Gaussian kernel `bandwidths` (in standard deviations), Fourier feature count and ridge penalty."""

    bandwidths: tuple[float, ...] = (2.0, 4.0, 8.0)
    features: int = 256
    ridge: float = 0.1
    seed: int = 1


@dataclass(frozen=True)
class FourierMap:
    """Maps statistics to features whose inner products approximate the kernel, plus a constant intercept feature."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, kernel: KernelConfig, bandwidth: float, means: np.ndarray, stds: np.ndarray
    ) -> "FourierMap":
        """Sample the random features, with standardisation folded into their frequencies and phases."""
        rng = np.random.default_rng(kernel.seed)
        frequencies = rng.normal(size=(len(means), kernel.features)) / (
            bandwidth * stds[:, None]
        )
        return cls(
            frequencies,
            rng.uniform(0, 2 * np.pi, kernel.features) - means @ frequencies,
        )

    def __call__(self, statistics: pa.ListArray) -> np.ndarray:
        inputs = statistics.flatten().to_numpy().reshape(-1, len(self.frequencies))
        cosine_features = np.sqrt(2 / len(self.phases)) * np.cos(
            inputs @ self.frequencies + self.phases
        )
        return np.column_stack([cosine_features, np.ones(len(inputs))])


@dataclass(frozen=True)
class QualityModel:
    """Ridge `weights` over Fourier features, their leave-one-out `error`, and the monotonic calibration curve."""

    features: FourierMap
    weights: np.ndarray
    error: float
    ridge_scores: np.ndarray
    probabilities: np.ndarray

    def score(self, statistics: DataFrame) -> DataFrame:
        """Return `doc_id` and a `score` from 0 to 1 for each row of `compute_document_statistics`."""

        def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in _split_batches(batches):
                ridge_scores = self.features(batch["statistics"]) @ self.weights
                scores = np.interp(
                    ridge_scores, self.ridge_scores, self.probabilities
                ).clip(0, 1)
                yield pa.record_batch({"doc_id": batch["doc_id"], "score": scores})

        return statistics.mapInArrow(predict, "doc_id bigint, score double")


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS_PER_BATCH):
            yield batch.slice(start, _ROWS_PER_BATCH)


def compute_document_statistics(documents: DataFrame) -> DataFrame:
    """Return `doc_id` and the log-scaled `statistics` of the full text for each (doc_id, text) row."""

    def build_vector(counts: Column) -> Column:
        return array(*[log1p(statistic(counts, name)) for name in STATISTICS])

    statistics = bind_once(compute_text_counts(col("text")), build_vector)
    return documents.select(
        col("doc_id").cast("bigint"), statistics.alias("statistics")
    )


def _compute_mean_and_std(examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean and standard deviation of each statistic. Constant statistics get a standard deviation of 1."""
    columns = [col("statistics")[index] for index in range(len(STATISTICS))]
    aggregates = [
        coalesce(agg_fn(column), lit(0.0))
        for agg_fn in (avg, stddev_pop)
        for column in columns
    ]
    means, stds = np.reshape(examples.agg(*aggregates).first(), (2, -1))
    return means, np.where(stds > 1e-9, stds, 1.0)


def _compute_normal_equations(
    examples: DataFrame, feature_map: FourierMap
) -> tuple[np.ndarray, np.ndarray]:
    """Compute Z'Z and Z'y over all examples. Each partition emits partial sums, one row per upper-triangle cell."""
    size = len(feature_map.phases) + 2

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        products = np.zeros((size, size))
        for batch in _split_batches(batches):
            augmented = np.column_stack(
                [feature_map(batch["statistics"]), batch["label"].to_numpy()]
            )
            products += augmented.T @ augmented
        cells = np.flatnonzero(np.triu(products))
        yield pa.record_batch({"cell": cells, "product": products.flat[cells]})

    partial_sums = examples.mapInArrow(
        compute_partial_sums, "cell bigint, product double"
    )
    totals = (
        partial_sums.groupBy("cell").agg(F.sum("product").alias("product")).toArrow()
    )
    upper = np.zeros((size, size))
    upper.flat[totals["cell"].to_numpy()] = totals["product"].to_numpy()
    symmetric = upper + np.triu(upper, 1).T
    return symmetric[:-1, :-1], symmetric[:-1, -1]


def isotonic_fit(means: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the non-decreasing sequence closest to the weighted means, using the pool adjacent violators algorithm."""
    pools: list[tuple[float, float, int]] = []
    for mean, weight in zip(means, weights):
        size = 1
        while pools and pools[-1][0] > mean:
            last_mean, last_weight, last_size = pools.pop()
            mean = (mean * weight + last_mean * last_weight) / (weight + last_weight)
            weight, size = weight + last_weight, size + last_size
        pools.append((mean, weight, size))
    return np.array([mean for mean, _, size in pools for _ in range(size)])


def _fit(examples: DataFrame, feature_map: FourierMap, ridge: float) -> QualityModel:
    gram, correlations = _compute_normal_equations(examples, feature_map)
    # Avoid `inv` and `solve`: OpenBLAS's threaded LU can deadlock after a fork, and starting the JVM forks the process.
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    inverse = eigenvectors / (eigenvalues.clip(0) + ridge) @ eigenvectors.T
    weights = inverse @ correlations

    def predict_leave_one_out(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            features = feature_map(batch["statistics"])
            labels = batch["label"].to_numpy()
            leverage = np.einsum("ij,ij->i", features @ inverse, features)
            yield pa.record_batch(
                {
                    "score": (features @ weights - leverage * labels) / (1 - leverage),
                    "label": labels,
                }
            )

    score_bin = (
        F.round(least(greatest("score", lit(0.0)), lit(1.0)) * CALIBRATION_STEPS)
        / CALIBRATION_STEPS
    )
    scored = examples.mapInArrow(predict_leave_one_out, "score double, label double")
    squared_error = F.sum(F.pow(col("score") - col("label"), 2))
    bins = sorted(
        scored.groupBy(score_bin).agg(avg("label"), count("*"), squared_error).collect()
    )
    scores, means, counts, errors = np.array(bins or [(0.5, 0.5, 1, 0)]).T
    return QualityModel(
        feature_map,
        weights,
        errors.sum() / counts.sum(),
        scores,
        isotonic_fit(means, counts),
    )


@scratch_scope()
def fit_quality_model(
    statistics: DataFrame, labels: DataFrame, kernel: KernelConfig = KernelConfig()
) -> QualityModel:
    """Fit a model on every row of `compute_document_statistics` that has a label.

    `labels` is (doc_id, quality), with 1 for good and 0 for bad. Null labels and ids are ignored, and multiple labels
    for one document are averaged. If all labels are equal, every document gets that score; with no labels, it gets 0.5.
    """
    valid_labels = labels.filter(col("quality").isNotNull())
    mean_labels = valid_labels.groupBy("doc_id").agg(
        avg(col("quality").cast("double")).alias("label")
    )
    examples = materialize(
        join_lookup(statistics, mean_labels, ["doc_id"], "inner").select(
            "statistics", "label"
        )
    )
    means, stds = _compute_mean_and_std(examples)
    candidates = (
        FourierMap.draw(kernel, bandwidth, means, stds)
        for bandwidth in kernel.bandwidths
    )
    return min(
        (_fit(examples, feature_map, kernel.ridge) for feature_map in candidates),
        key=lambda model: model.error,
    )


def score_quality(
    documents: DataFrame, labels: DataFrame, kernel: KernelConfig = KernelConfig()
) -> DataFrame:
    """Return `doc_id` and `score`, the probability of the text being labelled good, for each (doc_id, text) row.

    Scores depend only on the text, and a null text is treated as empty. Null and duplicate ids pass through.
    Texts are never truncated, and empty input returns no rows. See `fit_quality_model` for the label format.
    """
    statistics = materialize(compute_document_statistics(documents))
    return fit_quality_model(statistics, labels, kernel).score(statistics)
