"""Test ranked search against a brute-force reference that scores every document for every query."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from hearthbook.llm import k2_treap, lexical_search
from hearthbook.llm.lexical_search import index_documents, search
from hearthbook.llm.queries import benchmark_neighbours
from tests.llm.texts import LOWER_ASCII, ODD_TEXTS, documents, generate_prose
from tests.support import assert_same_rows, run_sql_definition


def count_terms(text):
    return Counter(
        re.findall(
            r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+",
            (text or "").translate(LOWER_ASCII),
        )
    )


def brute_force_search(rows, queries, k=20):
    doc_stats = [
        (doc_id, terms, terms.total())
        for doc_id, text in rows
        if (terms := count_terms(text))
    ]
    n_docs = len(doc_stats)
    total_length = sum(length for _, _, length in doc_stats)
    doc_freqs = Counter(term for _, terms, _ in doc_stats for term in terms)
    idf = {
        term: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * count + 1)))
        for term, count in doc_freqs.items()
    }

    def bm25_score(query_terms, terms, length):
        length_norm = 75 + 25 * length * n_docs // total_length
        shared_terms = query_terms.keys() & terms.keys()
        return sum(
            query_terms[t]
            * idf[t]
            * (10**9 * terms[t] // (1000 * terms[t] + 12 * length_norm))
            for t in shared_terms
        )

    for item_id, text in queries:
        query_terms = count_terms(text)
        scores = [
            (bm25_score(query_terms, terms, length), doc_id)
            for doc_id, terms, length in doc_stats
        ]
        ranked_hits = sorted(
            (hit for hit in scores if hit[0] > 0),
            key=lambda hit: (-hit[0], hit[1] is None, hit[1] or 0),
        )
        yield from (
            (item_id, rank, doc_id, score)
            for rank, (score, doc_id) in enumerate(ranked_hits[:k], 1)
        )


def make_queries_df(spark, queries):
    extra_columns = {name: lit(name) for name in ("item_no", "rank", "term", "doc_id")}
    return (
        documents(spark, queries)
        .withColumnRenamed("doc_id", "item_id")
        .withColumns(extra_columns)
    )


def generate_treap(seed, n_rows, n_columns, density):
    rng = np.random.default_rng(seed)
    grid = rng.integers(1, 6, (n_rows, n_columns)) * (
        rng.random((n_rows, n_columns)) < density
    )
    grid[0, 0] = 3
    rows, columns = np.nonzero(grid)
    impacts, impact_ranks = np.unique(grid[rows, columns], return_inverse=True)
    height = k2_treap.grid_height(n_rows, n_columns)
    return grid, k2_treap.K2Treap(
        k2_treap.build_levels(rows, columns, impact_ranks, height), height, impacts
    )


GRIDS = [
    (1, 1, 1),
    (1, 70, 0.5),
    (70, 1, 0.5),
    (16, 16, 1),
    (300, 41, 0.02),
    (33, 700, 0.2),
]


@pytest.mark.parametrize("shape", GRIDS)
def test_treap_stores_each_point_once_in_max_heap_order(shape):
    grid, treap = generate_treap(1, *shape)
    rebuilt_grid = np.zeros_like(grid)
    np.add.at(rebuilt_grid, (treap.rows[1:], treap.columns[1:]), treap.impacts[1:])
    assert (rebuilt_grid == grid).all()
    assert (treap.impacts[treap.children] <= treap.impacts.repeat(4)).all()


@pytest.mark.parametrize("shape", GRIDS)
@pytest.mark.parametrize(
    ("per_step", "open_paths"), [(256, 1 << 22), (1, 1 << 22), (256, 8)]
)
def test_treap_search_returns_top_k_columns(monkeypatch, shape, per_step, open_paths):
    monkeypatch.setattr(k2_treap, "RANGES_PER_STEP", per_step)
    monkeypatch.setattr(k2_treap, "MAX_OPEN_PATHS", open_paths)
    (grid, treap), rng = generate_treap(2, *shape), np.random.default_rng(3)
    for k, min_score in [(1, 1), (5, 1), (5, 20), (1_000, 1)]:
        rows = rng.permutation(len(grid))[:6].astype(np.int32)
        weights = rng.integers(1, 4, len(rows))
        column_scores = weights @ grid[rows]
        expected = [
            column
            for column in np.argsort(-column_scores, kind="stable")
            if column_scores[column] >= min_score
        ][:k]
        columns, scores = treap.best_columns(rows, weights, k, min_score)
        assert (columns.tolist(), scores.tolist()) == (
            expected,
            column_scores[expected].tolist(),
        )


def test_benchmark_neighbours_match_brute_force(spark, sample_dir, sample_texts):
    queries = zip(
        *pq.read_table(f"{sample_dir}/benchmark.parquet", columns=["item_id", "text"])
        .to_pydict()
        .values()
    )
    expected = sorted(brute_force_search(sample_texts.items(), queries))
    assert sorted(run_sql_definition(sample_dir, "benchmark_neighbours")) == expected
    assert_same_rows(benchmark_neighbours(spark, sample_dir), expected)


def test_handles_ties_and_edge_cases_across_shards_and_blocks(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(lexical_search, "SHARD_BYTES", 20_000)
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", 50_000)
    rng = random.Random(1)
    rows = [(rng.randrange(500), generate_prose(n % 9, 30)) for n in range(300)] + [
        (None, generate_prose(1, 30))
    ] * 2
    rows += [*enumerate(ODD_TEXTS), (-1, generate_prose(99, 500_000))]
    queries = [
        *enumerate(ODD_TEXTS),
        (None, generate_prose(1, 5).upper()),
        *[(3, generate_prose(2, 9))] * 2,
        (4, generate_prose(99, 9_000)),
    ]
    index_documents(documents(spark, rows)).write.parquet(f"{tmp_path}/index")
    index_df = spark.read.parquet(f"{tmp_path}/index")
    assert index_df.count() > 8
    assert_same_rows(
        search(index_df, make_queries_df(spark, queries), k=35),
        brute_force_search(rows, queries, k=35),
    )


def test_empty_inputs_return_no_hits(spark):
    non_empty_rows = [(1, "a few words")]
    for rows, queries in [
        ([], non_empty_rows),
        ([(1, None)], non_empty_rows),
        (non_empty_rows, []),
    ]:
        assert search(
            index_documents(documents(spark, rows)), make_queries_df(spark, queries)
        ).isEmpty()
