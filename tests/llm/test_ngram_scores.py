import math
import random
from collections import Counter

import numpy as np

from hearthbook.llm import ngram_scores
from hearthbook.llm.ngram_scores import BackoffConfig, score_documents
from hearthbook.llm.queries import language_model_scores
from tests.llm.texts import ODD_TEXTS, documents, split_lowercase_words
from tests.support import assert_same_rows


def count_ngrams(text, order):
    words = split_lowercase_words(text)
    return Counter(
        tuple(words[i : i + n])
        for n in range(order + 1)
        for i in range(len(words) - max(n, 1) + 1)
    )


def reference_leave_one_out_scores(rows, order=3, backoff_factor=0.4):
    corpus_counts = Counter()
    for _, text in rows:
        corpus_counts.update(count_ngrams(text, order))
    for doc_id, text in rows:
        words = split_lowercase_words(text)
        doc_counts = count_ngrams(text, order)
        log_score = 0.0
        n_unknown = 0
        n_backoffs = 0
        for end in range(1, len(words) + 1):
            ngram = tuple(words[max(0, end - order) : end])
            weight = 1
            while ngram and corpus_counts[ngram] == doc_counts[ngram]:
                ngram, weight = ngram[1:], weight * backoff_factor
            ngram_count = corpus_counts[ngram] - doc_counts[ngram] if ngram else 1
            log_score += math.log(
                weight
                * ngram_count
                / max(1, corpus_counts[ngram[:-1]] - doc_counts[ngram[:-1]])
            )
            n_unknown = n_unknown + (not ngram)
            n_backoffs = n_backoffs + (weight < 1)
        yield doc_id, len(words), n_unknown, n_backoffs, log_score, (
            math.exp(-log_score / len(words)) if words else None
        )


def test_score_against_separate_corpus_matches_hand_calculation(spark):
    corpus_df = documents(spark, [(1, "a b c a b d"), (2, "b c")])
    # P(a) = 2/8, P(b | a) = 2/2, P(c | a b) = 1/2. d backs off twice, to 1/8. z is unknown and backs off three times.
    log_score = math.log(2 / 8 * 1 * 1 / 2 * (0.4**2 / 8) * (0.4**3 / 8))
    scores_df = score_documents(
        documents(spark, [(5, "A b c d z")]), corpus_df, BackoffConfig(passes=1)
    )
    assert_same_rows(scores_df, [(5, 5, 1, 2, log_score, math.exp(-log_score / 5))])


def test_matches_reference_across_blocks_shards_and_edge_cases(spark, monkeypatch):
    monkeypatch.setattr(ngram_scores, "SLICE_BYTES", 300)
    monkeypatch.setattr(ngram_scores, "SHARD_NGRAMS", 2_000)
    rng = random.Random(1)
    texts = [
        " ".join(rng.choices("abcdefgH", [40, 9, 5, 3, 2, 1, 1, 1], k=length))
        for length in range(70)
    ]
    rows = [*enumerate(texts + ODD_TEXTS), (30, texts[30]), (None, "a h a")]
    scores_df = score_documents(
        documents(spark, rows), model=BackoffConfig(order=4, factor=0.5, passes=2)
    )
    assert_same_rows(scores_df, reference_leave_one_out_scores(rows, 4, 0.5))


def test_matches_reference_with_multi_level_fan_out(spark, monkeypatch):
    monkeypatch.setattr(ngram_scores, "SLICE_BYTES", 100)
    monkeypatch.setattr(ngram_scores, "FAN_OUT", 2)
    rng = random.Random(2)
    rows = [(length, " ".join(rng.choices("abcdef", k=length))) for length in range(60)]
    assert_same_rows(
        score_documents(documents(spark, rows), model=BackoffConfig(passes=2)),
        reference_leave_one_out_scores(rows),
    )


def test_sample_data_matches_reference(spark, sample_dir, sample_texts):
    assert_same_rows(
        language_model_scores(spark, sample_dir),
        reference_leave_one_out_scores(sample_texts.items()),
    )


def test_handles_empty_tables_and_null_text(spark):
    empty_df = documents(spark, [])
    single_pass_config = BackoffConfig(passes=1)
    assert score_documents(empty_df, model=single_pass_config).isEmpty()
    scores_df = score_documents(
        documents(spark, [(1, None), (2, "a")]), empty_df, single_pass_config
    )
    assert_same_rows(
        scores_df, [(1, 0, 0, 0, 0.0, None), (2, 1, 1, 1, math.log(0.4), 2.5)]
    )


def test_hash_sort_is_stable_when_only_low_bits_differ():
    rng = np.random.default_rng(1)
    sparse_hashes = rng.choice(rng.integers(0, 2**63 - 8, 300), 5_000)
    for hashes in (
        sparse_hashes,
        sparse_hashes + rng.integers(0, 8, 5_000),
        np.array([2**63 - 1, 1, 0]),
        sparse_hashes[:0],
    ):
        sorted_hashes, indices = ngram_scores._sort_ngram_hashes(hashes)
        assert list(zip(sorted_hashes, indices)) == sorted(
            (ngram_hash, i) for i, ngram_hash in enumerate(hashes)
        )
