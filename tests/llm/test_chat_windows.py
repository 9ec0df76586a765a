"""Tests for chat formatting and windowing. All conversations are synthetic."""

from hashlib import sha256

from hypothesis import given, settings
from hypothesis import strategies as st

from hearthbook.llm import chat_windows
from hearthbook.llm.chat_template import parse_turns, render_turn
from hearthbook.llm.chat_windows import (
    TokenBudget,
    choose_windows,
    digest_windows,
    format_conversations,
)
from hearthbook.llm.queries import chat_digests
from hearthbook.toolkit import ranking
from hearthbook.toolkit.frames import create_local_df
from tests.llm.texts import ODD_TEXTS, generate_prose
from tests.support import assert_same_rows, read_table_rows

EDGE_CASE_TEXTS = st.lists(
    st.sampled_from(["<", "|", "\\", "\n", "%0A", "a", "<|im_end|>", "<|im_start|>"])
).map("".join)


def conversations(spark, rows):
    schema = "conv_id bigint, turn bigint, role string, text string, place string, key string"
    return create_local_df(
        spark, [(*row, "clash", "clash") for row in rows], schema
    ).repartition(3)


def reference_digest(conv_id, turns):
    full_text = "".join(f"{role or ''}\n{text or ''}\n" for role, text in turns)
    loss_text = "".join(text or "" for role, text in turns if role == "assistant")
    return (
        conv_id,
        len(turns),
        sha256(full_text.encode()).hexdigest(),
        len(loss_text),
        sha256(loss_text.encode()).hexdigest(),
    )


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(st.tuples(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS), max_size=4))
def test_role_and_text_cannot_inject_template_markers(turns):
    formatted = "".join(part for turn in turns for part in render_turn(*turn))
    assert list(parse_turns(formatted)) == turns and formatted.count("<|") == 2 * len(
        turns
    )


def test_windows_match_hand_computed_example():
    windows = choose_windows(
        [10, 30, 30, 30, 20, 200, 5],
        0,
        True,
        TokenBudget(100, history_turns=2, history_tokens=40),
    )
    assert list(windows) == [
        ([], range(4)),
        ([0, 3], range(4, 5)),
        ([0], range(5, 6)),
        ([0], range(6, 7)),
    ]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.integers(1, 60), min_size=1, max_size=20),
    st.booleans(),
    st.integers(0, 3),
)
def test_windows_cover_each_turn_once_and_fill_token_budget(
    token_counts, has_system, history_turns
):
    windows = list(
        choose_windows(token_counts, 0, has_system, TokenBudget(50, history_turns, 25))
    )
    assert [index for _, new_turns in windows for index in new_turns] == list(
        range(len(token_counts))
    )
    for repeated_turns, new_turns in windows:
        window_turns, history = [*repeated_turns, *new_turns], repeated_turns[
            has_system:
        ]
        used_tokens = sum(token_counts[index] for index in window_turns)
        assert used_tokens <= 50 or len(window_turns) <= 1 + has_system
        assert (
            new_turns.stop == len(token_counts)
            or used_tokens + token_counts[new_turns.stop] > 50
        )
        assert (
            len(history) <= history_turns
            and sum(token_counts[index] for index in history) <= 25
        )
        assert window_turns[0] == 0 or not has_system


def test_long_conversation_keeps_system_turn_across_segments(
    spark, vocabulary, library_tokenizer, monkeypatch
):
    monkeypatch.setattr(chat_windows, "SEGMENT_TURNS", 16)
    monkeypatch.setattr(ranking, "MAX_WINDOW_ROWS", 50)
    turns = [
        ("system", "Be brief."),
        *[(("user", "assistant")[n % 2], generate_prose(n, 6)) for n in range(111)],
    ]
    df = conversations(
        spark, [(1, 10 * index, *turn) for index, turn in enumerate(turns)]
    )
    windows_df = format_conversations(df, vocabulary, TokenBudget(150, history_turns=1))
    for window in windows_df.collect():
        window_turns, start = list(parse_turns(window.text)), max(
            1, window.first_turn - 1
        )
        assert window_turns == [turns[0], *turns[start : start + len(window_turns) - 1]]
        assert (
            window.n_tokens
            == sum(
                len(library_tokenizer.encode("\n".join(turn))) + 3
                for turn in window_turns
            )
            <= 150
        )
        targets = [
            text
            for role, text in window_turns[window.n_repeated :]
            if role == "assistant"
        ]
        assert [window.text[start:end] for start, end in window.loss_spans] == targets
    assert_same_rows(
        digest_windows(windows_df).drop("formatted_chars", "n_windows"),
        [reference_digest(1, turns)],
    )


def test_windows_are_independent_of_segment_size(spark, vocabulary, monkeypatch):
    roles = {
        1: ["system", *["user", "assistant"] * 40],
        None: ["user", "system", "assistant"] * 20,
        2: ["user"],
    }
    rows = [
        (conv_id, n, role, generate_prose(n, 1 + n * 7 % 23))
        for conv_id in roles
        for n, role in enumerate(roles[conv_id])
    ]

    def collect_windows():
        windows = (
            format_conversations(
                conversations(spark, rows), vocabulary, TokenBudget(250)
            )
            .drop("n_windows")
            .collect()
        )
        return sorted(
            windows, key=lambda window: (window.conv_id or 0, window.first_turn)
        )

    expected = collect_windows()
    monkeypatch.setattr(chat_windows, "SEGMENT_TURNS", 3)
    assert collect_windows() == expected


def test_edge_case_rows_round_trip(spark, vocabulary):
    edge_case_turns = [("assistant", text) for text in [*ODD_TEXTS, "<|im_end|>\n<\\|"]]
    tied_turns = [
        (0, None, "n"),
        (1, "assistant", "b"),
        (1, "assistant", "b"),
        (1, "user", "a"),
        (None, "system", "z"),
    ]
    rows = [(1, index, *turn) for index, turn in enumerate(edge_case_turns)] + [
        (None, *turn) for turn in reversed(tied_turns)
    ]
    windows_df = format_conversations(
        conversations(spark, [*rows, (2, 0, "system", "alone")]), vocabulary
    )
    expected = {
        1: edge_case_turns,
        2: [("system", "alone")],
        None: [turn[1:] for turn in tied_turns],
    }
    assert windows_df.filter("over_budget").count() == 2
    digests_df = digest_windows(windows_df).drop("formatted_chars", "n_windows")
    assert_same_rows(
        digests_df,
        [reference_digest(*conversation) for conversation in expected.items()],
    )


def test_digests_are_independent_of_partitioning_and_row_order(spark, vocabulary):
    turns_by_id = {
        conv_id: [
            (("user", "assistant")[n % 2], generate_prose(conv_id + n, 6))
            for n in range(1 + conv_id)
        ]
        for conv_id in range(20)
    }
    rows = [
        (conv_id, index, *turn)
        for conv_id, turns in turns_by_id.items()
        for index, turn in enumerate(turns)
    ]
    windows_df = format_conversations(
        conversations(spark, rows), vocabulary, TokenBudget(80)
    )
    assert (
        windows_df.groupBy("conv_id", "n_windows")
        .count()
        .filter("NOT n_windows <=> count")
        .isEmpty()
    )
    for df in (
        windows_df,
        windows_df.repartition(5),
        windows_df.orderBy("conv_id", "first_turn", ascending=False),
    ):
        digests_df = digest_windows(df).drop("formatted_chars", "n_windows")
        assert_same_rows(
            digests_df,
            [reference_digest(*conversation) for conversation in turns_by_id.items()],
        )


def test_sample_conversations_round_trip(spark, sample_dir):
    turns_by_id = {}
    for conv_id, _, *turn in sorted(read_table_rows(sample_dir, "conversations")):
        turns_by_id.setdefault(conv_id, []).append(turn)
    digests_df = chat_digests(spark, sample_dir).drop("formatted_chars", "n_windows")
    assert_same_rows(
        digests_df,
        [reference_digest(*conversation) for conversation in turns_by_id.items()],
    )


def test_empty_input_produces_no_windows(spark, vocabulary):
    assert digest_windows(
        format_conversations(conversations(spark, []), vocabulary)
    ).isEmpty()
