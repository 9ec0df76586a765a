"""Test source mixing: targets against a reference, the sampler against its distribution, and blocks by round trip."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from hearthbook.llm import mixing
from hearthbook.llm.mixing import (
    MixConfig,
    build_block_texts,
    mix_sources,
    count_sampled_words,
)
from hearthbook.llm.queries import source_mix
from hearthbook.llm.splitting_tree import (
    Node,
    sample_multivariate_hypergeometric,
    permute_indices,
)
from hearthbook.session import changed_settings
from hearthbook.toolkit.frames import create_local_df
from tests.llm.texts import ODD_TEXTS, split_on_whitespace
from tests.support import collect_rows


def make_corpus_df(spark, rows, partitions=3):
    df = create_local_df(
        spark, rows, "doc_id bigint, source string, text string"
    ).repartition(partitions)
    return df.withColumns(
        {
            name: lit(name)
            for name in ("key", "origin", "size", "start", "target", "weight")
        }
    )


def reference_targets(source_sizes):
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[n % 3] for n, source in enumerate(sources)}
    targets = {}
    while True:
        remaining_words, remaining_weight = sum(source_sizes.values()) - sum(
            targets.values()
        ), sum(weights.values())
        allocations = {
            source: remaining_words * weight / remaining_weight
            for source, weight in weights.items()
        }
        if not (
            capped_sources := [
                source
                for source in allocations
                if allocations[source] > 3 * source_sizes[source]
            ]
        ):
            return targets | allocations
        for source in capped_sources:
            targets[source] = 3 * source_sizes[source]
            del weights[source]


def check_report(report_df, rows):
    actual = collect_rows(report_df)
    source_sizes = Counter()
    sampled_by_source = Counter()
    expected = [
        (doc_id, len(split_on_whitespace(text)), source)
        for doc_id, source, text in rows
    ]
    assert Counter(
        (doc_id, size, source) for doc_id, size, *_, source in actual
    ) == Counter(expected)
    for _, size, _, _, sampled_words, source in actual:
        source_sizes[source] += size
        sampled_by_source[source] += sampled_words
    targets = reference_targets(source_sizes)
    for _, size, source_size, target, sampled_words, source in actual:
        assert (source_size, target) == (
            source_sizes[source],
            pytest.approx(targets[source]),
        )
        epochs = sampled_by_source[source] / max(source_size, 1)
        assert (
            math.floor(epochs) * size
            <= sampled_words
            <= min(math.ceil(epochs), 3) * size
        )
    assert all(
        abs(sampled_by_source[source] - target) <= 0.5 + 1e-6
        for source, target in targets.items()
    )


def test_samples_follow_multivariate_hypergeometric_distribution():
    counts = np.array([3, 0, 2, 4])
    rng = np.random.default_rng(1)
    trials = 10_000
    frequencies = Counter(
        tuple(sample_multivariate_hypergeometric(counts, 4, rng)) for _ in range(trials)
    )
    for sample, frequency in frequencies.items():
        probability = math.prod(map(math.comb, counts, sample)) / math.comb(9, 4)
        assert sum(sample) == 4 and abs(
            frequency / trials - probability
        ) < 4 * math.sqrt(probability / trials)
    large_sample = sample_multivariate_hypergeometric(
        np.array([10**12, 3 * 10**12]), 10**12, rng
    )
    assert large_sample.sum() == 10**12 and large_sample[0] == pytest.approx(
        0.25e12, rel=1e-4
    )


@pytest.mark.parametrize("size", [0, 1, 2, 5, 64, 1_000])
def test_different_keys_give_different_permutations(size):
    indices = np.arange(size + 1)
    sizes = np.full(size + 1, size)
    first, second = (
        permute_indices(indices, sizes, np.full(size + 1, key, np.uint64))
        for key in (1, 2)
    )
    assert sorted(first) == sorted(second) == list(indices) and first[-1] == size
    assert size < 64 or (first == second).mean() < 0.2


def test_splitting_tree_fills_each_position_once_and_meets_quotas():
    quotas = [np.array([6_000, 0, 1]), np.array([3_000, 1_002])]
    totals = np.array([quota.sum() for quota in quotas])
    roots = [
        Node(0, 13, n, totals, 10 * n + np.arange(len(q)), 0 * q, q)
        for n, q in enumerate(quotas)
    ]
    leaves = [leaf for root in roots for leaf in root.descendants(9, seed=5)]
    draws = [
        (leaf.first_shard, *draw)
        for leaf in leaves
        for draw in zip(*leaf.shuffled_draws(seed=5))
    ]
    expected = [
        (source, n)
        for root in roots
        for source, count in zip(root.sources, root.counts)
        for n in range(count)
    ]
    assert sorted(draw[1:3] for draw in draws) == expected
    for shard in range(13):
        positions, sources = zip(
            *sorted(
                (pos, source)
                for draw_shard, source, _, pos in draws
                if draw_shard == shard
            )
        )
        assert list(positions) == list(range(len(sources))) and len(sources) in (
            769,
            770,
        )
        assert 0.45 < sources[:200].count(0) / 200 < 0.75


def test_sample_data_sources_meet_targets(spark, sample_dir):
    table = pq.read_table(
        f"{sample_dir}/documents.parquet", columns=["doc_id", "source", "text"]
    )
    check_report(source_mix(spark, sample_dir), list(zip(*table.to_pydict().values())))


def test_handles_edge_cases_and_exhausted_sources(spark):
    rows = [
        (n % 4 or None, [None, "", "é", "😀", "Z"][n % 5], text)
        for n, text in enumerate(ODD_TEXTS * 2)
    ]
    rows += [
        (1, "wordless", None),
        (2, "large", "word " * 1_000_000),
        (3, "a", "twice over"),
        (3, "a", "twice over"),
    ]
    check_report(
        count_sampled_words(mix_sources(make_corpus_df(spark, rows), (5, 2, 1))), rows
    )
    assert count_sampled_words(
        mix_sources(make_corpus_df(spark, []), (5, 2, 1))
    ).isEmpty()


def test_blocks_match_reported_word_counts_regardless_of_partitioning(
    spark, monkeypatch
):
    monkeypatch.setattr(mixing, "SOURCES_PER_GROUP", 2)
    rng = random.Random(1)
    config = MixConfig(share=1.5, block_words=16, blocks_per_shard=20)
    rows = [
        (
            n,
            rng.choice("aaabcd"),
            "\t".join(f"{n}:{w}" for w in range(rng.randrange(60))),
        )
        for n in range(200)
    ]
    weights_df = create_local_df(
        spark, zip("abccx", [1.0, 1.0, 0.5, 9.0, 1.0]), "source string, weight double"
    )
    mix = mix_sources(make_corpus_df(spark, rows), weights_df, config)
    blocks = sorted(collect_rows(build_block_texts(mix, make_corpus_df(spark, rows))))
    report = collect_rows(count_sampled_words(mix))

    word_counts = Counter(word for *_, text in blocks for word in text.split())
    assert Counter(int(word.split(":")[0]) for word in word_counts.elements()) == {
        row[0]: row[4] for row in report if row[4]
    }
    assert max(word_counts.values()) == 3 and {
        source for _, _, source, _, _ in blocks
    } == set("abc")
    assert word_counts.total() == pytest.approx(
        1.5 * sum(row[1] for row in report), abs=1.5
    )
    assert all(len(text.split()) == n_words <= 16 for *_, n_words, text in blocks)
    assert set(Counter(shard for shard, *_ in blocks).values()) <= {19, 20}

    monkeypatch.setattr(mixing, "LEVELS_PER_STAGE", 2)
    with changed_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        repartitioned_df = make_corpus_df(spark, rows[::-1], partitions=5)
        assert (
            sorted(
                collect_rows(
                    build_block_texts(
                        mix_sources(repartitioned_df, weights_df, config),
                        repartitioned_df,
                    )
                )
            )
            == blocks
        )
