import random
import re
from collections import defaultdict
from difflib import SequenceMatcher
from hashlib import sha256

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from hearthbook.llm import batches, decontamination
from hearthbook.llm.decontamination import drop_contaminated, find_contamination
from hearthbook.llm.queries import benchmark_overlap
from hearthbook.llm.quotations import BenchmarkNgramMatches, Shard
from hearthbook.llm.suffix_array import build_suffix_array
from hearthbook.llm.words import PUNCTUATION_TRANSLATION, split_words
from hearthbook.toolkit.frames import create_local_df
from hearthbook.toolkit.scratch import materialize
from tests.llm.texts import LOWER_ASCII, ODD_TEXTS, documents, generate_prose
from tests.support import assert_same_rows, collect_rows, read_table_rows


def benchmark(spark, rows):
    return create_local_df(
        spark,
        [(*row, 0, 0) for row in rows],
        "item_id bigint, text string, size int, key int",
    )


def tokenize_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER_ASCII)
    )


def reference_overlap(rows, items, ngram_size):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(bool(words), len(words) - ngram_size + 1)):
            ngram_index[tuple(words[start : start + ngram_size])].add(str(item_id))
    sizes = set(map(len, ngram_index))
    for doc_id, text in rows:
        words = tokenize_words(text)
        hit_positions = set()
        matched_ids = set()
        for size in sizes:
            for start in range(len(words) - size + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + size])):
                    hit_positions.update(range(start, start + size))
                    matched_ids |= item_ids
        yield doc_id, len(words), len(hit_positions), sorted(
            matched_ids - {"None"}
        ), bool(hit_positions)


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(0, 2), max_size=60))
def test_suffix_array_is_sorted(symbols):
    symbols = [*symbols, 3]
    assert build_suffix_array(np.array(symbols)).tolist() == sorted(
        range(len(symbols)), key=lambda i: symbols[i:]
    )


def test_matches_report_full_length_and_document_and_item_offsets(spark):
    item_words = [f"w{n}" for n in range(30)]
    rows = [
        (
            1,
            f"x y {', '.join(item_words[5:22]).upper()}! z {' '.join(item_words[:10])}",
        ),
        (2, " ".join(item_words[:9])),
    ]
    # The item's text is split across adjacent documents 2 and 3; matches must not cross that boundary.
    df = (
        documents(spark, [*rows, (3, " ".join(item_words[9:18]))])
        .coalesce(1)
        .sortWithinPartitions("doc_id")
    )
    result_df = find_contamination(df, benchmark(spark, [(7, " ".join(item_words))]))
    assert sorted(
        (row.doc_id, row.n_hit, row.longest_match, row.matches)
        for row in result_df.collect()
    ) == [
        (1, 27, 17, [(2, 17, "7", 5)]),
        (2, 0, 0, []),
        (3, 0, 0, []),
    ]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    *[st.lists(st.text("aab", max_size=25), min_size=1, max_size=4)] * 2,
    st.integers(1, 4),
)
def test_each_match_is_longest_common_substring(texts, items, ngram_size):
    item_words = split_words(pa.array(map(" ".join, items)), PUNCTUATION_TRANSLATION)
    shard = Shard.of(pa.array(map(" ".join, texts)))
    matches_per_text = BenchmarkNgramMatches(
        shard, item_words, ngram_size
    ).longest_matches(pa.array(range(len(items))))
    for text, matches in zip(texts, matches_per_text.to_pylist(), strict=True):
        match_lengths = [
            SequenceMatcher(None, text, item, autojunk=False).find_longest_match().size
            for item in items
        ]
        expected = [
            (n, size)
            for n, size in enumerate(match_lengths)
            if size >= min(ngram_size, len(items[n])) > 0
        ]
        assert (
            sorted((match["item_id"], match["length"]) for match in matches) == expected
        )
        for start, length, item_id, item_start in map(dict.values, matches):
            assert (
                text[start : start + length]
                == items[item_id][item_start : item_start + length]
            )


def test_large_repetitive_document_matches_many_repetitive_items(spark):
    items = [(n, f"item {n} " + "0 " * (10 + n)) for n in range(1, 201)]
    (row,) = find_contamination(
        documents(spark, [(1, "0 " * 1_000_000 + "end")]), benchmark(spark, items)
    ).collect()
    assert (row.n_words, row.n_hit) == (1_000_001, 1_000_000)
    assert sorted(match.length for match in row.matches) == list(range(11, 211))


def test_matches_reference_with_multiple_shards_and_benchmark_blocks(
    spark, monkeypatch
):
    monkeypatch.setattr(batches, "SLICE_BYTES", 400)
    monkeypatch.setattr(decontamination, "BENCHMARK_BLOCK_BYTES", 700)
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(["a ", "B-", "é\n"], k=length)) for length in range(80)
    ]
    rows = [
        *enumerate(texts + ODD_TEXTS),
        (40, texts[40]),
        (40, texts[41]),
        (None, texts[12]),
    ]
    items = [
        *enumerate(texts[3:20]),
        (9, texts[12]),
        (9, "ONE"),
        (30, None),
        (31, "?!"),
        (32, "echo " * 40),
    ]
    items.append((None, "two words"))
    result_df = find_contamination(
        documents(spark, rows), benchmark(spark, items), window_words=6
    )
    columns = "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    assert_same_rows(result_df.select(*columns), reference_overlap(rows, items, 6))


def test_sample_overlap_matches_reference(spark, sample_dir, sample_texts):
    overlap = reference_overlap(
        sample_texts.items(), read_table_rows(sample_dir, "benchmark"), 10
    )
    expected = [
        (*row, len(ids), sha256(",".join(ids).encode()).hexdigest(), contaminated)
        for *row, ids, contaminated in overlap
    ]
    assert any(row[-1] for row in expected)
    assert_same_rows(
        benchmark_overlap(spark, sample_dir).drop("longest_match"), expected
    )


def test_drops_only_contaminated_rows(spark):
    contaminated_text = f"{generate_prose(1)} {generate_prose(9, 12)}"
    benchmark_df = benchmark(spark, [(1, generate_prose(9))])
    df = documents(
        spark,
        [
            (1, contaminated_text),
            (1, generate_prose(2)),
            (None, contaminated_text),
            (None, generate_prose(3)),
            (4, None),
        ],
    )
    clean_df = drop_contaminated(df, benchmark_df)
    assert clean_df.columns == df.columns
    assert_same_rows(
        clean_df.select("doc_id", "text"),
        [(1, generate_prose(2)), (None, generate_prose(3)), (4, None)],
    )
    assert drop_contaminated(df, benchmark(spark, [])).count() == 5
    assert collect_rows(drop_contaminated(documents(spark, []), benchmark_df)) == []


def test_single_block_drop_avoids_shuffle_and_matches_multi_block_result(
    spark, monkeypatch
):
    items = [(f"item {n}", generate_prose(n, 30)) for n in range(3)]
    benchmark_df = create_local_df(spark, items, "item_id string, text string")
    contaminated_texts = [
        f"{generate_prose(10 + n)} {text}" for n, (_, text) in enumerate(items)
    ]
    df = materialize(
        documents(
            spark, enumerate([*ODD_TEXTS, generate_prose(20), *contaminated_texts])
        )
    )
    expected = list(enumerate([*ODD_TEXTS, generate_prose(20)]))
    single_block_df = drop_contaminated(df, benchmark_df)
    assert (
        "Exchange"
        not in single_block_df._jdf.queryExecution().executedPlan().toString()
    )
    monkeypatch.setattr(decontamination, "BENCHMARK_BLOCK_BYTES", 1)
    for clean_df in (single_block_df, drop_contaminated(df, benchmark_df)):
        assert clean_df.columns == df.columns
        assert_same_rows(clean_df.select("doc_id", "text"), expected)
