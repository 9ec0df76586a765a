import random
from collections import Counter

from hearthbook.llm.quality_rules import (
    Threshold,
    drop_low_quality,
    evaluate_quality_rules,
)
from hearthbook.llm.queries import quality_verdicts
from hearthbook.llm.tables import read_table
from tests.llm.texts import ODD_TEXTS, documents, generate_prose, split_on_whitespace
from tests.support import assert_same_rows, collect_rows

COUNT_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def reference_counts(text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_reference_on_edge_cases_and_repetitive_texts(spark):
    rng = random.Random(1)
    repetitive_texts = [
        "".join(rng.choices(["a ", "b ", "a\n", "<a>\t"], [9, 4, 2, 1], k=length))
        for length in range(150)
    ]
    rows = [*enumerate(ODD_TEXTS + repetitive_texts), (3, "one"), (None, "no id")]
    assert_same_rows(
        evaluate_quality_rules(documents(spark, rows)).select(*COUNT_COLUMNS),
        [(doc_id, *reference_counts(text)) for doc_id, text in rows],
    )


def test_each_rule_flags_only_its_own_violation(spark):
    words = generate_prose(1).split()
    # Synthetic texts, each deliberately corrupted to fail one rule.
    cases = {
        "too_short": " ".join(words[:19]),
        "repeated_passages": " ".join(words + words[:40]),
        "odd_word_length": " ".join(
            word * 4 if len(word) > 4 else word for word in words
        ),
        "few_letters": " ".join(
            f"{word} {index:07}" for index, word in enumerate(words)
        ),
        "shouting": " ".join(words).upper(),
        "many_symbols": " ".join(word + "#" * (len(word) > 6) for word in words),
        "few_stop_words": " ".join(word for word in words if len(word) > 4),
        "stuttering": " ".join(f"{word} {word}" for word in words),
        "repeated_lines": " ".join(words) + "\nread more" * 4,
        "short_lines": "\n".join(words),
    }
    result_df = evaluate_quality_rules(
        documents(spark, enumerate([*cases.values(), generate_prose(1)]))
    )
    expected = [(index, [name], False) for index, name in enumerate(cases)] + [
        (len(cases), [], True)
    ]
    assert sorted(collect_rows(result_df, "doc_id", "failed_rules", "kept")) == expected


def test_threshold_bounds_are_inclusive(spark):
    passage = generate_prose(2, 15)
    rows = enumerate(
        [
            generate_prose(1, 20),
            f"{passage} {generate_prose(3, 70)} {passage}",
            f"{passage} {generate_prose(3, 69)} {passage}",
        ]
    )
    assert sorted(collect_rows(drop_low_quality(documents(spark, rows)), "doc_id")) == [
        (0,),
        (1,),
    ]


def test_filtering_keeps_all_columns_and_accepts_custom_thresholds(spark):
    df = documents(
        spark, [(1, "a b"), (1, "a b"), (None, "c d"), (2, None), (3, "a b c")]
    )
    filtered_df = drop_low_quality(df, [Threshold("two_words", "n_words", 2, 2)])
    assert filtered_df.columns == df.columns
    assert_same_rows(filtered_df.select("doc_id"), [(1,), (1,), (None,)])
    assert drop_low_quality(df, []).count() == 5
    assert evaluate_quality_rules(documents(spark, [])).isEmpty()


def test_sample_data_is_evaluated_in_one_scan_without_shuffles_or_udfs(
    spark, sample_dir, sample_texts, capsys
):
    result_df = quality_verdicts(spark, sample_dir)
    result_df.explain()
    plan = capsys.readouterr().out
    assert not any(node in plan for node in ("Exchange", "Python", "Arrow", "Generate"))
    counts_by_id = {
        doc_id: reference_counts(text) for doc_id, text in sample_texts.items()
    }
    expected = [
        (doc_id, *counts, counts[0] < 20 or 100 * counts[4] > 30 * counts[0])
        for doc_id, counts in counts_by_id.items()
    ]
    assert_same_rows(result_df.select(*COUNT_COLUMNS, "base_failed"), expected)
    labelled_df = result_df.join(read_table(spark, sample_dir, "labels"), "doc_id")
    labelled_rows = collect_rows(labelled_df, "base_failed", "quality", "kept")
    label_matches = [
        quality == kept
        for base_failed, quality, kept in labelled_rows
        if not base_failed
    ]
    assert sum(label_matches) >= 0.99 * len(label_matches)
