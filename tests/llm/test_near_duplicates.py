import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from hearthbook.llm import near_duplicates, overlaps
from hearthbook.llm.components import connected_components
from hearthbook.llm.minhash import MinHash
from hearthbook.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from hearthbook.llm.queries import NEAR_DUPLICATE_MINHASH, near_duplicate_groups
from hearthbook.toolkit.frames import create_local_df
from tests.llm.texts import (
    ODD_TEXTS,
    documents,
    edited,
    split_lowercase_words,
    generate_prose,
)
from tests.support import assert_same_rows, collect_rows

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components[left] |= components[right]
            components.update(dict.fromkeys(components[right], components[left]))
    return {node: min(component) for node, component in components.items()}


def brute_force_duplicate_groups(texts, shingle_size=3, threshold_percent=85):
    shingles = {}
    for doc_id, text in texts.items():
        words = split_lowercase_words(text)
        shingles[doc_id] = {
            tuple(words[i : i + shingle_size])
            for i in range(max(1, len(words) - shingle_size + 1))
        } - {()}

    def is_similar(left, right):
        overlap = len(left & right)
        return overlap and 100 * overlap >= threshold_percent * (
            len(left) + len(right) - overlap
        )

    component_ids = reference_connected_components(
        shingles,
        [
            (a, b)
            for a, b in combinations(shingles, 2)
            if is_similar(shingles[a], shingles[b])
        ],
    )
    return [
        (
            doc_id,
            len(shingles[doc_id]),
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for doc_id in shingles
    ]


@pytest.fixture
def tile_rows(monkeypatch):
    """Record the number of rows assigned to tiles in each near-duplicate search."""
    counts = []
    original_tiles = near_duplicates._tiles

    def spy_tiles(*dfs):
        tiles_df = original_tiles(*dfs)
        counts.append(tiles_df.count())
        return tiles_df

    monkeypatch.setattr(near_duplicates, "_tiles", spy_tiles)
    return counts


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(1)
    path = rng.sample(range(-100, 100), 200)
    edges = [*zip(path, path[1:]), *[(900, node) for node in range(500, 1_000)]]
    edges += [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(120)]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    components_df = connected_components(
        create_local_df(
            spark, edges * 2 + [(5, None), (None, None)], "a bigint, b bigint"
        )
    )
    assert_same_rows(
        components_df, [(node, root) for node, root in expected.items() if node != root]
    )


def test_minhash_signatures_estimate_jaccard_similarity():
    minhash = MinHash()
    errors_by_edit_count = defaultdict(list)
    for seed in range(90):
        text = generate_prose(seed, 200)
        n_edits = (1, 5, 20)[seed % 3]
        shingles = minhash.shingle_sets(pa.array([text, edited(text, seed, n_edits)]))
        left, right = minhash.minima(shingles)
        errors_by_edit_count[n_edits].append(
            np.mean(left == right)
            - len(np.intersect1d(*shingles)) / len(np.union1d(*shingles))
        )
    assert all(
        abs(np.mean(errors)) < 0.015 and np.std(errors) < 0.045
        for errors in errors_by_edit_count.values()
    )
    assert (1 - 0.8**minhash.band_rows) ** minhash.bands <= minhash.miss_rate
    with pytest.raises(ValueError):
        MinHash(percent=0)


def test_sample_data_matches_brute_force(spark, sample_dir, sample_texts):
    assert_same_rows(
        near_duplicate_groups(spark, sample_dir),
        brute_force_duplicate_groups(sample_texts),
    )


def test_handles_skewed_buckets_chains_threshold_boundary_and_edge_cases(
    spark, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "BLOCK_SETS", 16)
    base_text = generate_prose(1, 400)
    # Every cluster shares LSH buckets with all the others, but has no edges to them.
    cluster_bases = [edited(base_text, cluster, 7) for cluster in range(60)]
    texts = [
        *cluster_bases,
        *[edited(text, 100 + seed, 9) for seed, text in enumerate(cluster_bases)],
    ]
    chain = [generate_prose(2, 150)]
    for seed in range(12):
        chain.append(edited(chain[-1], seed, 3))
    random.Random(1).shuffle(chain)
    first = generate_prose(3, 22).split()
    second = generate_prose(4, 22).split()
    at_threshold = [
        " ".join(words) for words in (first, first[:19], second, second[:18])
    ]
    copies = [generate_prose(5)] * 300 + [
        generate_prose(5).upper().replace(" ", "\n\t")
    ]
    texts_by_id = dict(enumerate(texts + chain + at_threshold + copies + ODD_TEXTS * 2))
    expected = brute_force_duplicate_groups(texts_by_id)
    assert [kept for *_, kept in expected[133:137]] == [True, False, True, True]
    assert_same_rows(
        find_near_duplicates(
            documents(spark, texts_by_id.items()), NEAR_DUPLICATE_MINHASH
        ).select(*RESULT_COLUMNS),
        expected,
    )


def test_finds_near_duplicates_among_pages_sharing_a_template(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SETS", 8)
    # The shared template makes the last five near-duplicates. The others have longer suffixes and match nothing.
    texts = {
        doc_id: f"{generate_prose(0, 200)} {generate_prose(doc_id, 35 if doc_id <= 60 else 12)}"
        for doc_id in range(1, 66)
    }
    expected = brute_force_duplicate_groups(texts)
    assert [component for _, _, component, _ in expected] == [*range(1, 61), *[61] * 5]
    assert_same_rows(
        find_near_duplicates(
            documents(spark, texts.items()), NEAR_DUPLICATE_MINHASH
        ).select(*RESULT_COLUMNS),
        expected,
    )


def test_tiles_find_edges_missed_by_pivots(spark, monkeypatch, tile_rows):
    monkeypatch.setattr(near_duplicates, "BLOCK_SETS", 8)
    # Each long suffix also appears once as a prefix of the template. Those pages have so little unique text that they
    # become the pivots of every bucket in which the five short-suffix pages collide.
    texts = {
        doc_id: f"{generate_prose(0, 200)} {generate_prose(doc_id, 35 if doc_id <= 60 else 12)}"
        for doc_id in range(1, 66)
    }
    texts |= {
        100 + doc_id: f"{generate_prose(doc_id, 35)} {generate_prose(0, 200)}"
        for doc_id in range(1, 61)
    }
    expected = brute_force_duplicate_groups(texts)
    assert [component for _, _, component, _ in expected] == [
        *range(1, 61),
        *[61] * 5,
        *range(1, 61),
    ]
    assert_same_rows(
        find_near_duplicates(
            documents(spark, texts.items()), NEAR_DUPLICATE_MINHASH
        ).select(*RESULT_COLUMNS),
        expected,
    )
    assert tile_rows != [0]


def test_clusters_whose_original_has_the_largest_id_need_no_tiles(spark, tile_rows):
    original = generate_prose(1, 300)
    template = generate_prose(0, 200)
    variants = [*(edited(original, seed, 6) for seed in range(1_000)), original]
    pages = [
        *(f"{template} {generate_prose(seed, 25)}" for seed in range(2, 1_002)),
        template,
    ]
    groups_df = find_near_duplicates(
        documents(spark, enumerate(variants + pages)), NEAR_DUPLICATE_MINHASH
    )
    assert_same_rows(
        groups_df.groupBy("component_id").count(),
        [(0, len(variants)), (len(variants), len(pages))],
    )
    assert tile_rows == [0]


def test_near_miss_cluster_is_searched_once_without_losing_edges(spark, tile_rows):
    # The original is absent, so the variants collide in many buckets but only a few are near-duplicates.
    variants = [
        edited(generate_prose(1, 300), seed, 6 + seed % 3) for seed in range(600)
    ]
    texts = dict(
        enumerate(
            variants
            + [edited(text, 1_000 + seed, 1) for seed, text in enumerate(variants[:40])]
        )
    )
    expected = brute_force_duplicate_groups(texts)
    assert 300 < sum(kept for *_, kept in expected) <= len(variants)
    assert_same_rows(
        find_near_duplicates(
            documents(spark, texts.items()), NEAR_DUPLICATE_MINHASH
        ).select(*RESULT_COLUMNS),
        expected,
    )
    assert 0 < tile_rows[0] < 4 * len(texts)


@pytest.mark.parametrize("cells", [0, 500, 100_000])
def test_overlap_bounds_never_underestimate_and_are_exact_when_all_elements_fit(
    monkeypatch, cells
):
    monkeypatch.setattr(overlaps, "MATRIX_CELLS", cells)
    rng = np.random.default_rng(1)
    sets = [np.unique(rng.zipf(1.3, size)) for size in range(1, 51)]
    left = np.arange(0, 50, 2)
    right = np.arange(1, 50, 2)
    exact_overlaps = np.array(
        [[len(np.intersect1d(sets[i], sets[j])) for j in right] for i in left]
    )
    bounds = overlaps.compute_overlap_upper_bounds(sets, left, right)
    assert (bounds >= exact_overlaps).all()
    assert (bounds == exact_overlaps).all() == (cells == 100_000)


def test_documents_that_share_only_boilerplate_are_never_compared(spark, monkeypatch):
    monkeypatch.setattr(MinHash, "are_alike", None)
    rows = [
        (doc_id, f"{generate_prose(0, 200)} {generate_prose(doc_id, 60)}")
        for doc_id in range(1, 300)
    ]
    assert find_near_duplicates(documents(spark, rows)).filter("kept").count() == len(
        rows
    )


def test_deduplication_keeps_one_row_per_group_and_all_columns(spark):
    text = generate_prose(1, 300)
    rows = [
        (7, text),
        (3, edited(text, 1, 2)),
        (3, edited(text, 1, 2)),
        (9, text),
        (4, None),
        (5, None),
    ]
    df = documents(
        spark, [*rows, (6, generate_prose(2)), (6, generate_prose(3)), (None, text)]
    )
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "kept"),
        [(doc_id, "kept") for doc_id in (3, 4, 5, 6, None)],
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(drop_near_duplicates(documents(spark, []))) == []
