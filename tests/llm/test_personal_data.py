"""Test PII detection and redaction. All addresses and numbers in these tests are synthetic."""

import random
import re
import time
from collections import defaultdict
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hearthbook.llm import batches
from hearthbook.llm.identifiers import KINDS, find_mentions
from hearthbook.llm.personal_data import (
    BootstrapConfig,
    find_personal_data,
    redact_personal_data,
)
from hearthbook.llm.queries import personal_data_spans
from tests.llm.texts import ODD_TEXTS, documents, generate_prose
from tests.support import assert_same_rows, collect_rows

CARD_NUMBER = "4111 1111 1111 1111"
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"a é @ . _ - + ( 1 255 256 0007 1.2. b.c x@y.z".split(),
    " ",
    "+1 555 ",
    CARD_NUMBER,
]


def is_valid(kind, value):
    digits = re.findall("[0-9]", value)
    if kind == "ip":
        return max(map(int, value.split("."))) <= 255
    if kind == "card":
        luhn_digits = "".join(
            str(int(digit) * (1 + i % 2)) for i, digit in enumerate(reversed(digits))
        )
        return 14 <= len(digits) <= 19 and sum(map(int, luhn_digits)) % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def reference_seeds(text):
    matches = [
        (kind, match)
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text)
    ]
    return sorted(
        ((kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])),
        key=lambda s: s[1],
    )


@settings(max_examples=1_500, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_seeds_are_the_valid_leftmost_matches(text):
    seeds = [
        (mention["seed_kind"], mention["start"], mention["end"])
        for mention in find_mentions(text)
        if mention["seed_kind"]
    ]
    assert sorted(seeds) == sorted(reference_seeds(text))


def test_long_runs_are_searched_in_linear_time():
    start_time = time.process_time()
    for fragment in ("a", "1", "1.", "1 ", "a@", "+1", " @a.b", "(1) "):
        find_mentions(fragment * 60_000 + "@")
    assert time.process_time() - start_time < 20


def test_sample_data_seeds_match_reference_and_clean_documents_have_no_spans(
    spark, sample_dir, sample_texts
):
    for doc_id, *counts, digest, spans in collect_rows(
        personal_data_spans(spark, sample_dir)
    ):
        seeds = reference_seeds(sample_texts[doc_id])
        labels = [":".join(map(str, seed)) for seed in seeds]
        assert counts == [sum(seed[0] == kind for seed in seeds) for kind in PATTERNS]
        assert digest == sha256(",".join(labels).encode()).hexdigest()
        assert set(labels) <= set(spans.split(",")) and bool(spans) == bool(seeds)


def test_bootstrapping_discovers_new_format_by_context_then_by_shape(spark):
    def wrap_in_prose(seed, phrase):
        return f"{generate_prose(seed, 8)} {phrase} {generate_prose(seed + 1_000, 8)}"

    phrases = [f"call me on +1 555 010 {2_000 + n}" for n in range(240)]
    phrases += [f"call me on 0171/55{n:03}" for n in range(26)]
    phrases += [f"host 10.0.0.{n}" for n in range(200)] + [
        f"order AB{70_000 + n}" for n in range(2_000)
    ]
    texts = [
        wrap_in_prose(seed, phrase)
        for seed, phrase in enumerate([*phrases, "0171/99999", "host 10.0.0.999"])
    ]

    def find_non_seed_values(rounds):
        result_rows = find_personal_data(
            documents(spark, enumerate(texts)), BootstrapConfig(rounds=rounds)
        ).collect()
        spans = [
            (row.doc_id, span)
            for row in result_rows
            for span in row.spans
            if not span.is_seed
        ]
        return {
            (span.kind, texts[doc_id][span.start : span.end]) for doc_id, span in spans
        }

    context_matches = {("phone", f"0171/55{n:03}") for n in range(26)}
    assert find_non_seed_values(rounds=1) == context_matches
    assert find_non_seed_values(rounds=3) == context_matches | {("phone", "0171/99999")}


def reference_voting_rounds(mentions, config):
    """Return the confidence and kind of each labelled value, running the voting rounds on in-memory sets."""
    values_by_pattern = defaultdict(set)
    excluded_kinds = {mention["value"]: mention["ruled_out"] for mention in mentions}
    for mention in mentions:
        for pattern in mention["patterns"]:
            values_by_pattern[pattern].add(mention["value"])
    labelled = {
        mention["value"]: (1.0, mention["seed_kind"])
        for mention in mentions
        if mention["seed_kind"]
    }
    priors = {
        kind: list(labelled.values()).count((1.0, kind)) / (len(excluded_kinds) + 1)
        for kind in KINDS
    }
    for _ in range(config.rounds):
        votes = []
        for values in values_by_pattern.values():
            for kind, prior in priors.items():
                support = sum(
                    labelled[value][0]
                    for value in values & labelled.keys()
                    if labelled[value][1] == kind
                )
                confidence = (support / (len(values) + config.doubt) - prior) / (
                    1 - prior
                )
                candidates = [
                    value
                    for value in values - labelled.keys()
                    if kind not in excluded_kinds[value]
                ]
                votes += [
                    (value, (confidence, kind))
                    for value in candidates
                    if confidence >= config.min_confidence
                ]
        labelled |= dict(sorted(votes))
    return labelled


def test_bootstrapping_matches_reference_on_random_corpus(spark):
    rng = random.Random(1)
    config = BootstrapConfig(min_confidence=0.05)
    # Synthetic identifiers. Each context uses two adjacent formats, so confidence must propagate along the list.
    formats = [
        "u{}@example.com",
        "u{}@intranet",
        "ticket-{}",
        "code:{}",
        "host/{}",
        "10.0.1.{}",
    ]
    texts = []
    for n in range(250):
        context_idx = rng.randrange(5)
        value = rng.choices(
            formats[context_idx : context_idx + 2],
            [3, 1] if context_idx < 3 else [1, 3],
        )[0].format(n)
        texts.append(f"{'abcde'[context_idx] * 4} {value}")
    mentions = [
        (n, mention) for n, text in enumerate(texts) for mention in find_mentions(text)
    ]
    labelled = reference_voting_rounds([mention for _, mention in mentions], config)
    expected = {
        n: labelled[mention["value"]]
        for n, mention in mentions
        if mention["value"] in labelled
    }
    spans_df = find_personal_data(
        documents(spark, enumerate(texts)), config
    ).selectExpr("doc_id", "inline(spans)")
    rows = collect_rows(spans_df, "doc_id", "confidence", "kind")
    assert {
        n: (pytest.approx(confidence, abs=1e-5), kind) for n, confidence, kind in rows
    } == expected
    assert len(set(expected.values())) > 4 and len(expected) < len(texts)


def test_redaction_replaces_spans_and_keeps_every_row_and_column(spark):
    cases = [
        (1, "😀 jo@mail.example.com or 10.1.2.3.", "😀 [EMAIL] or [IP]."),
        (1, f"same id {CARD_NUMBER}", "same id [CARD]"),
        (1, f"same id {CARD_NUMBER}", "same id [CARD]"),
        (
            None,
            "overlap root@10.1.2.3 and +1 (555) 010-9999",
            "overlap [EMAIL] and [PHONE]",
        ),
        (2, "version 2.0 of 4111 1111 1111 1112", "version 2.0 of 4111 1111 1111 1112"),
        *[(doc_id, text, text) for doc_id, text in enumerate(ODD_TEXTS, 10)],
    ]
    df = documents(spark, [case[:2] for case in cases])
    redacted_df = redact_personal_data(df)
    assert redacted_df.columns == df.columns
    assert_same_rows(
        redacted_df.select("doc_id", "text", "spans"),
        [(doc_id, expected, "spans") for doc_id, _, expected in cases],
    )
    assert find_personal_data(df).count() == len(cases)


def test_empty_input_returns_no_spans(spark):
    assert find_personal_data(documents(spark, [])).isEmpty()


def test_corpus_without_digits_or_at_signs_is_unchanged(spark):
    rows = [*enumerate(ODD_TEXTS), (None, generate_prose(1)), (None, generate_prose(1))]
    assert_same_rows(
        redact_personal_data(documents(spark, rows)).select("doc_id", "text"), rows
    )


def test_every_slice_of_a_batch_is_redacted(spark, monkeypatch):
    monkeypatch.setattr(batches, "SLICE_BYTES", 500)
    texts = [f"{'中' * (n % 40)} write to user{n}@example.org" for n in range(200)]
    redacted_df = redact_personal_data(
        documents(spark, enumerate(texts)).coalesce(1)
    ).select("doc_id", "text")
    assert_same_rows(
        redacted_df, [(n, f"{'中' * (n % 40)} write to [EMAIL]") for n in range(200)]
    )


def test_batch_slicing_does_not_split_multibyte_characters(spark, monkeypatch):
    monkeypatch.setattr(batches, "SLICE_BYTES", 500)
    texts = [f"{'😀' * (10 + n * 37 % 300)} 10.0.0.{n}" for n in range(200)]
    spans_df = find_personal_data(documents(spark, enumerate(texts)).coalesce(1))
    assert sorted(collect_rows(spans_df.select("doc_id", "spans.end"))) == [
        (n, [len(text)]) for n, text in enumerate(texts)
    ]


def test_counts_and_digests_are_correct_across_batch_slices(spark, tmp_path):
    filler = "plain words " * (batches.SLICE_BYTES // 600)
    texts = [
        f"u{n}@example.org, 10.0.0.{n}, {CARD_NUMBER}, +1 555 010 {2_000 + n} {filler}"
        for n in range(120)
    ]
    documents(spark, enumerate(texts)).coalesce(1).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    def compute_digest(text):
        labels = [
            ":".join(map(str, seed))
            for seed in reference_seeds(text.removesuffix(filler))
        ]
        return sha256(",".join(labels).encode()).hexdigest()

    result_df = personal_data_spans(spark, str(tmp_path)).drop("spans")
    assert_same_rows(
        result_df,
        [(n, 1, 1, 1, 1, compute_digest(text)) for n, text in enumerate(texts)],
    )
