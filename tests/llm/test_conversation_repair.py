"""Test conversation repair against reference implementations. All turns are synthetic."""

import random

import pytest
from pyspark.sql.functions import lit

from hearthbook.llm import conversation_repair
from hearthbook.llm.conversation_repair import repair_conversations, summarize_repairs
from hearthbook.llm.derivations import Deduction, iter_finalized_items
from hearthbook.llm.queries import conversation_repairs
from hearthbook.llm.turn_edits import EditCosts
from hearthbook.toolkit.frames import create_local_df
from tests.llm.repair_model import summarize_conversations
from tests.llm.texts import ODD_TEXTS
from tests.support import assert_same_rows, collect_rows, read_table_rows

ROLES = ["user", "assistant"] * 3 + ["system", "tool", "agent", "User", "", None]


def conversations(spark, rows):
    df = create_local_df(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    ).repartition(3)
    return df.withColumns(
        {
            name: lit(name)
            for name in ("key", "segment", "cost", "audit", "line_count", "goal")
        }
    )


def generate_turns(conv_id, length):
    rng = random.Random(conv_id)

    def generate_text():
        unique_texts = [f"{rng.random()}{suffix}" for suffix in (".", "! \t", "?", "")]
        return rng.choice(["", " \n", None, "Again.", "cut off", *unique_texts * 2])

    return [
        (
            conv_id,
            rng.choice([None, *range(2 * length)]),
            rng.choice(ROLES),
            generate_text(),
        )
        for _ in range(length)
    ]


def test_item_is_finalized_after_both_premises():
    a, b, goal = ("a",), ("b",), ("goal",)
    deductions = [
        Deduction(goal, (a, b), 1, "x"),
        Deduction(goal, (a,), 9),
        Deduction(a, (), 2),
        Deduction(b, (a,), 1),
    ]
    assert list(iter_finalized_items(deductions)) == [
        (a, (2, "")),
        (b, (3, "")),
        (goal, (6, "x")),
    ]


def test_repair_matches_hand_computed_example(spark):
    turns = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Hello!"),
        (1, 2, "user", "Hello!"),
        (1, 5, "user", "Hi, how can I help?"),
        (1, 6, "user", "What is a ledger?"),
        (1, 7, "assistant", " "),
    ]
    (repair,) = repair_conversations(conversations(spark, turns)).collect()
    assert (
        repair.gaps,
        repair.blank,
        repair.duplicate,
        repair.illegal,
        repair.cost,
    ) == (2, 1, 1, 3, 14)
    # KKDRKDI has the same cost, but ties are broken lexicographically.
    assert repair.audit == "KKDIKRD"
    assert [tuple(turn) for turn in repair.turns[2:]] == [
        (None, "assistant", "", "I"),
        (5, "user", "Hi, how can I help?", "K"),
        (6, "assistant", "What is a ledger?", "R"),
    ]


@pytest.mark.parametrize("segment_steps", [1_024, 4])
def test_repairs_have_minimum_cost_regardless_of_segment_size(
    spark, monkeypatch, segment_steps
):
    monkeypatch.setattr(conversation_repair, "SEGMENT_STEPS", segment_steps)
    rows = [
        row
        for conv_id in range(400)
        for row in generate_turns(conv_id, 1 + conv_id % 17)
    ] + generate_turns(-1, 150)
    assert_same_rows(
        summarize_repairs(repair_conversations(conversations(spark, rows))),
        summarize_conversations(rows),
    )


def test_handles_edge_case_rows_and_empty_conversations(spark):
    texts = [*ODD_TEXTS, "long " * 1_000_000 + "."]
    rows = [
        (conv_id, n // 2, "user", text)
        for conv_id in (None, 1, 1)
        for n, text in enumerate(texts)
    ]
    expected_ids_df = create_local_df(
        spark, [(1,), (7,), (7,), (None,)], "conv_id bigint"
    )
    repairs_df = repair_conversations(conversations(spark, rows))
    assert_same_rows(
        summarize_repairs(repairs_df, expected_ids_df),
        summarize_conversations(rows, [7]),
    )
    assert summarize_repairs(repair_conversations(conversations(spark, []))).isEmpty()


def test_sample_repairs_match_reference(spark, sample_dir):
    assert_same_rows(
        conversation_repairs(spark, sample_dir),
        summarize_conversations(read_table_rows(sample_dir, "conversations")),
    )


def test_edit_costs_determine_delete_or_insert(spark):
    single_turn_df = conversations(spark, [(1, 0, "user", "Anyone?")])
    assert collect_rows(repair_conversations(single_turn_df), "audit") == [("KI",)]
    assert collect_rows(
        repair_conversations(single_turn_df, EditCosts(insert=5)), "audit"
    ) == [("D",)]
    with pytest.raises(ValueError):
        EditCosts(insert=0)
