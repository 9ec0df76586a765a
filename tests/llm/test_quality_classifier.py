import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from hearthbook.llm.quality_classifier import (
    STATISTICS,
    FourierMap,
    KernelConfig,
    fit_quality_model,
    isotonic_fit,
    score_quality,
)
from hearthbook.llm.queries import quality_scores
from hearthbook.toolkit.frames import create_local_df
from tests.llm.texts import ODD_TEXTS, documents, generate_prose
from tests.support import collect_rows, read_table_rows


def labels(spark, rows):
    return create_local_df(
        spark,
        [(*row, 7, 7) for row in rows],
        "doc_id bigint, quality int, label int, statistics int",
    )


def test_fourier_features_approximate_the_gaussian_kernel():
    points = np.random.default_rng(1).normal(size=(20, 3))
    stddevs = np.array([1.0, 2.0, 0.5])
    features = FourierMap.draw(KernelConfig(features=20_000), 2, np.ones(3), stddevs)(
        pa.array(points.tolist())
    )
    squared_distances = np.square((points[:, None] - points) / stddevs).sum(axis=2)
    assert features @ features.T - 1 == pytest.approx(
        np.exp(-squared_distances / 8), abs=0.04
    )


def test_isotonic_fit_pools_adjacent_violators_by_weight():
    fitted = isotonic_fit(
        np.array([0.2, 0.6, 0.8, 0.1, 0.9]), np.array([1, 1, 1, 2, 5])
    )
    assert fitted == pytest.approx([0.2, 0.4, 0.4, 0.4, 0.9])


def test_distributed_fit_matches_dense_fit_with_explicit_leave_one_out(spark):
    rng = np.random.default_rng(1)
    config = KernelConfig(bandwidths=(3.0,), features=16)
    points = rng.normal(size=(120, len(STATISTICS)))
    targets = (points[:, 0] + rng.normal(size=len(points)) > 0).astype(int)
    statistics_df = create_local_df(
        spark, enumerate(points.tolist()), "doc_id bigint, statistics array<double>"
    )
    model = fit_quality_model(
        statistics_df.repartition(3), labels(spark, enumerate(targets.tolist())), config
    )

    features = FourierMap.draw(config, 3.0, points.mean(axis=0), points.std(axis=0))(
        pa.array(points.tolist())
    )
    penalty = np.sqrt(config.ridge) * np.eye(features.shape[1])

    def fit_ridge(rows):
        return np.linalg.lstsq(
            np.vstack([features[rows], penalty]),
            np.append(targets[rows], 0 * penalty[0]),
        )[0]

    all_rows = np.arange(len(points))
    loo_predictions = np.array(
        [features[row] @ fit_ridge(all_rows != row) for row in all_rows]
    )
    bins, bin_indices, bin_counts = np.unique(
        loo_predictions.clip(0, 1).round(3), return_inverse=True, return_counts=True
    )
    expected = np.interp(
        features @ fit_ridge(all_rows),
        bins,
        isotonic_fit(np.bincount(bin_indices, targets) / bin_counts, bin_counts),
    )
    assert model.error == pytest.approx(np.mean((loo_predictions - targets) ** 2))
    assert [
        score for _, score in sorted(collect_rows(model.score(statistics_df)))
    ] == pytest.approx(expected, abs=1e-6)


def test_held_out_documents_are_scored_accurately_without_label_leakage(
    spark, sample_dir, tmp_path
):
    scores = {
        row[0]: row[1:] for row in collect_rows(quality_scores(spark, sample_dir))
    }
    true_labels = {
        doc_id: quality for doc_id, quality, _ in read_table_rows(sample_dir, "labels")
    }
    held_out_ids = {
        doc_id for doc_id in scores if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    assert all(
        row == (doc_id in held_out_ids, row[1], row[1] >= 0.3)
        for doc_id, row in scores.items()
    )
    eval_ids = held_out_ids & true_labels.keys()
    assert (
        np.mean([scores[doc_id][2] == true_labels[doc_id] for doc_id in eval_ids])
        >= 0.97
    )
    assert (
        np.mean([(scores[doc_id][1] - true_labels[doc_id]) ** 2 for doc_id in eval_ids])
        < 0.02
    )

    flipped_labels = {
        "doc_id": list(true_labels),
        "quality": [
            quality ^ (doc_id in held_out_ids)
            for doc_id, quality in true_labels.items()
        ],
    }
    pq.write_table(pa.table(flipped_labels), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    rerun_scores = dict(
        collect_rows(quality_scores(spark, str(tmp_path)), "doc_id", "score")
    )
    assert rerun_scores == pytest.approx(
        {doc_id: row[1] for doc_id, row in scores.items()}, abs=1e-6
    )


def test_learns_nonlinear_decision_boundary_and_scores_edge_cases(spark):
    lengths = [(6, 60, 600)[doc_id % 3] + doc_id % 5 for doc_id in range(150)]
    rows = [
        (doc_id, generate_prose(doc_id, length))
        for doc_id, length in enumerate(lengths)
    ]
    rows += [
        *enumerate(ODD_TEXTS, 1_000),
        (None, "no id"),
        rows[0],
        (2_000, generate_prose(1, 400_000)),
    ]
    label_rows = [(doc_id, int(doc_id % 3 == 1)) for doc_id in range(120)] + [
        (0, 0),
        (5, None),
        (None, 1),
        (9_999, 1),
    ]
    scores = collect_rows(
        score_quality(documents(spark, rows), labels(spark, label_rows))
    )
    assert len(scores) == len(rows) and all(0 <= score <= 1 for _, score in scores)
    assert all(
        (dict(scores)[doc_id] > 0.5) == (doc_id % 3 == 1) for doc_id in range(120, 150)
    )


@pytest.mark.parametrize("marks, score", [([], 0.5), ([(0, 1), (1, 1)], 1.0)])
def test_scores_are_constant_with_fewer_than_two_classes(spark, marks, score):
    scores_df = score_quality(
        documents(spark, enumerate([generate_prose(1), generate_prose(2), None])),
        labels(spark, marks),
    )
    assert collect_rows(scores_df, "score") == [(score,)] * 3


def test_empty_input_returns_no_scores(spark):
    assert score_quality(documents(spark, []), labels(spark, [(1, 1)])).isEmpty()
