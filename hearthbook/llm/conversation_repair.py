"""Detect faults in conversations and repair their structure with the minimum-cost edits from `turn_edits`.

Long conversations are split into segments. Each segment is collapsed to its shortest path between every pair of
dialogue states, and the same search over the collapsed segments gives each one its entry and goal state. This spreads
the work across tasks while producing the same edits as a single search over the whole conversation.
"""

import hashlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby, pairwise
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    explode,
    expr,
    lit,
    sequence,
    sha2,
    sort_array,
    struct,
    transform,
    when,
)

from hearthbook.llm import turn_edits
from hearthbook.llm.batches import map_rows
from hearthbook.llm.tables import coalesce_to_empty
from hearthbook.llm.turn_edits import (
    BLANK,
    CLOSED,
    DUPLICATE,
    EMPTY,
    FAULTS,
    TRUNCATED,
    EditCosts,
    Move,
    Step,
)
from hearthbook.toolkit.frames import repartition_by_keys, union_by_name
from hearthbook.toolkit.joins import join_lookup
from hearthbook.toolkit.ranking import add_row_number_per_key
from hearthbook.toolkit.scratch import materialize, tidy_scratch

# Maximum number of turns or segments covered by a single search. Does not affect the result.
SEGMENT_STEPS = 1_024
COUNT_COLUMNS = ("gaps", *FAULTS, "illegal", "cost")

_WHITE_SPACE = " \t\n\v\f\r"
_SENTENCE_ENDS = (".", "!", "?")
_VALID_ROLE_TRANSITIONS = ("su", "ua", "au")
_COUNTS_SCHEMA = ", ".join(f"{name} bigint" for name in COUNT_COLUMNS)
_SEGMENT_SCHEMA = "key struct<conv_id: bigint>, segment bigint"
_STEPS_SCHEMA = f"{_SEGMENT_SCHEMA}, moves array<struct<source: int, target: int, cost: bigint, mark: string>>"
_REPAIRS_SCHEMA = (
    f"conv_id bigint, segment bigint, is_last boolean, {_COUNTS_SCHEMA}, audit string, "
    "turns array<struct<turn: bigint, role: string, text: string, edit: string>>"
)

# One (role initial, fault) pair per turn, which is all the search needs to know about a turn.
Outline = tuple[tuple[str, str | None], ...]


def _build_outline(turns: list[dict]) -> Outline:
    outline, seen = [], set()
    for turn in turns:
        content = (turn["role"], turn["text"])
        trimmed = turn["text"].rstrip(_WHITE_SPACE)
        if not trimmed:
            fault = BLANK
        elif turn["seen_before"] or content in seen:
            fault = DUPLICATE
        else:
            fault = None if trimmed.endswith(_SENTENCE_ENDS) else TRUNCATED
        seen.add(content)
        outline.append((turn["role"][:1], fault))
    return tuple(outline)


def _build_steps(outline: Outline, is_last: bool, costs: EditCosts) -> list[Step]:
    steps = [
        turn_edits.build_turn_step(initial, fault, costs) for initial, fault in outline
    ]
    return [*steps, turn_edits.CLOSING_MOVES] if is_last else steps


def _apply_edits(turns: list[dict], path: Move) -> Iterator[dict]:
    state, remaining_turns = path.source, iter(turns)
    for edit in path.mark:
        turn = (
            {"turn": None, "text": ""}
            if edit == turn_edits.INSERT
            else next(remaining_turns)
        )
        if edit != turn_edits.DELETE:
            role = (
                turn["role"]
                if edit == turn_edits.KEEP
                else turn_edits.EXPECTED_ROLE[state]
            )
            state = turn_edits.STATE_TRANSITIONS[state, role[0]]
            yield {
                "turn": turn["turn"],
                "role": role,
                "text": turn["text"],
                "edit": edit,
            }


def _count_violations(turns: list[dict]) -> dict[str, int]:
    turn_numbers = [turn["turn"] for turn in turns if turn["turn"] is not None]
    initials = [turn["role"][:1] for turn in turns]
    return {
        "gaps": sum(max(curr - prev - 1, 0) for prev, curr in pairwise(turn_numbers)),
        "illegal": sum(
            prev + curr not in _VALID_ROLE_TRANSITIONS
            for prev, curr in pairwise(initials)
        ),
    }


def _partition_by_segment(turns: DataFrame) -> DataFrame:
    sort_cols = desc("is_context"), "turn", "role", "text", "seen_before"
    return repartition_by_keys(turns, "key", "segment").sortWithinPartitions(
        "key", "segment", *sort_cols
    )


def _iter_segments(rows: Iterator[dict]) -> Iterator[tuple[list[dict], list[dict]]]:
    """Yield each `_partition_by_segment` segment's turns, without and with the previous segment's last turn."""
    for _, group in groupby(rows, itemgetter("key", "segment")):
        turns_with_context = list(group)
        yield [
            turn for turn in turns_with_context if not turn["is_context"]
        ], turns_with_context


def _split_into_segments(
    turns: DataFrame, sizes_df: DataFrame, length: int
) -> DataFrame:
    """Split the conversations in `sizes_df` into segments and flag duplicate turns as `seen_before`."""
    selected_df = join_lookup(turns, sizes_df, ["key"], "inner")
    content_hash = sha2(concat_ws(":", F.length("role"), "role", "text"), 256)
    numbered_df = add_row_number_per_key(
        selected_df, ["key"], ["turn", "role", "text"], "number", sizes_df
    )
    numbered_df = materialize(numbered_df.withColumn("content", content_hash))
    first_seen_df = numbered_df.groupBy("key", "content").agg(
        F.min("number").alias("first")
    )
    own_segment, next_turn_segment = (
        expr(f"({number} - 1) DIV {length}")
        for number in ("number", "least(number + 1, line_count)")
    )
    joined_df = join_lookup(numbered_df, first_seen_df, ["key", "content"])
    return joined_df.withColumn(
        "segment", explode(sequence(own_segment, next_turn_segment))
    ).select(
        *turns.columns,
        "segment",
        (col("segment") > own_segment).alias("is_context"),
        (col("number") > col("first")).alias("seen_before"),
        ((col("segment") + 1) * length >= col("line_count")).alias("is_last"),
    )


def _compute_segment_steps(segmented_df: DataFrame, costs: EditCosts) -> DataFrame:
    def collapse_segments(rows: Iterator[dict]) -> Iterator[dict]:
        for turns, _ in _iter_segments(rows):
            steps = _build_steps(_build_outline(turns), turns[0]["is_last"], costs)
            moves = turn_edits.collapse_steps(
                steps, turn_edits.build_insertion_moves(costs)
            )
            yield {
                "key": turns[0]["key"],
                "segment": turns[0]["segment"],
                "moves": moves,
            }

    return map_rows(
        _partition_by_segment(segmented_df), collapse_segments, _STEPS_SCHEMA
    )


def _compute_boundary_states(
    steps_df: DataFrame, max_steps: int, length: int
) -> DataFrame:
    """Compute each segment's `entry` and `goal` state, collapsing groups recursively if one search is not enough."""

    def parse_steps(group: dict) -> list[Step]:
        return [
            [Move(**move) for move in member["moves"]] for member in group["members"]
        ]

    def collapse_groups(groups: Iterator[dict]) -> Iterator[dict]:
        for group in groups:
            moves = turn_edits.collapse_steps(parse_steps(group), ())
            yield {"key": group["key"], "segment": group["segment"], "moves": moves}

    def expand_groups(groups: Iterator[dict]) -> Iterator[dict]:
        for group in groups:
            moves = turn_edits.trace_path_moves(
                parse_steps(group), group.get("entry", EMPTY), group.get("goal", CLOSED)
            )
            for member, move in zip(group["members"], moves):
                yield {
                    "key": group["key"],
                    "segment": member["segment"],
                    "entry": move.source,
                    "goal": move.target,
                }

    members = sort_array(collect_list(struct("segment", "moves"))).alias("members")
    groups_df = materialize(
        steps_df.groupBy("key", expr(f"segment DIV {length}").alias("segment")).agg(
            members
        )
    )
    if max_steps > length:
        group_states_df = _compute_boundary_states(
            map_rows(groups_df, collapse_groups, _STEPS_SCHEMA),
            -(-max_steps // length),
            length,
        )
        groups_df = groups_df.join(group_states_df, ["key", "segment"])
    return map_rows(groups_df, expand_groups, f"{_SEGMENT_SCHEMA}, entry int, goal int")


def _segment_conversations(
    conversations: DataFrame, costs: EditCosts, length: int
) -> DataFrame:
    """Add the segment and its boundary states to each turn. Single-segment conversations need no extra shuffle."""
    turns_df = conversations.select(
        struct(col("conv_id").cast("bigint").alias("conv_id")).alias("key"),
        col("turn").cast("bigint"),
        *[coalesce_to_empty(name).alias(name) for name in ("role", "text")],
    )
    defaults = {
        "segment": 0,
        "is_context": False,
        "seen_before": False,
        "is_last": True,
        "entry": EMPTY,
        "goal": CLOSED,
    }
    unsplit_df = turns_df.withColumns(
        {name: lit(value) for name, value in defaults.items()}
    )
    sizes_df = turns_df.groupBy("key").agg(count("*").alias("line_count"))
    oversized_df = materialize(sizes_df.filter(col("line_count") > length))
    max_turns = oversized_df.agg(F.max("line_count")).first()[0]
    if max_turns is None:
        return unsplit_df
    segmented_df = materialize(_split_into_segments(turns_df, oversized_df, length))
    boundaries_df = _compute_boundary_states(
        _compute_segment_steps(segmented_df, costs), -(-max_turns // length), length
    )
    return union_by_name(
        join_lookup(unsplit_df, oversized_df, ["key"], "left_anti"),
        segmented_df.join(boundaries_df, ["key", "segment"]),
    )


@tidy_scratch
def repair_conversations(
    conversations: DataFrame, costs: EditCosts = EditCosts()
) -> DataFrame:
    """Repair the turns (conv_id, turn, role, text), returning one row per `segment` of up to `SEGMENT_STEPS` turns.

    Each turn gets the first fault that applies: `blank`, `duplicate` (same role and text as an earlier turn), or
    `truncated` (does not end in `.`, `!` or `?`). `gaps` counts missing turn numbers, and `illegal` counts invalid
    role transitions between adjacent turns. Roles are identified by their first letter.

    `audit` encodes the edits by their initials: Keep, Rerole, Delete and Insert. The edits minimize `cost`, with ties
    broken by the lexicographically smallest audit. `turns` holds the repaired turns; inserted turns have a null number
    and empty text. To combine a conversation's segments, sum the counts and concatenate the audits and turns.

    Turns are ordered by `turn` (nulls first), then by role and text, so a repeated row counts as a duplicate. A null
    role or text is treated as empty, and rows with a null id form one conversation. Texts are compared and returned
    in full, regardless of length. Other columns are ignored, and empty input returns no rows.
    """

    def repair_partition(rows: Iterator[dict]) -> Iterator[dict]:
        @lru_cache(maxsize=4_096)
        def find_path(outline: Outline, entry: int, goal: int) -> Move:
            steps = _build_steps(outline, goal == CLOSED, costs)
            return turn_edits.find_shortest_path(
                steps, turn_edits.build_insertion_moves(costs), entry, goal
            )

        for turns, turns_with_context in _iter_segments(rows):
            first_turn, outline = turns[0], _build_outline(turns)
            # Only short outlines tend to repeat, so long ones bypass the cache.
            path = (find_path if len(outline) <= 16 else find_path.__wrapped__)(
                outline, first_turn["entry"], first_turn["goal"]
            )
            faults = [fault for _, fault in outline]
            yield {
                "conv_id": first_turn["key"]["conv_id"],
                "segment": first_turn["segment"],
                "is_last": first_turn["is_last"],
                **{fault: faults.count(fault) for fault in FAULTS},
                **_count_violations(turns_with_context),
                "cost": path.cost,
                "audit": path.mark,
                "turns": list(_apply_edits(turns, path)),
            }

    segments_df = _partition_by_segment(
        _segment_conversations(conversations, costs, SEGMENT_STEPS)
    )
    return map_rows(
        segments_df,
        repair_partition,
        _REPAIRS_SCHEMA,
        weigh=lambda row: sum(len(turn["text"]) + 64 for turn in row["turns"]),
    )


def _aggregate_segments(segments: Iterator[dict]) -> Iterator[dict]:
    for conv_id, group in groupby(segments, itemgetter("conv_id")):
        counts = Counter(dict.fromkeys(COUNT_COLUMNS, 0))
        audits = []
        hasher = hashlib.sha256()
        separator = b""
        precomputed_digest = None
        for segment in (row for row in group if row["segment"] is not None):
            counts.update({name: segment[name] for name in COUNT_COLUMNS})
            audits.append(segment["audit"])
            precomputed_digest = segment["digest"]
            if segment["transcript"]:
                hasher.update(separator + segment["transcript"].encode())
                separator = b"\n"
        yield {
            "conv_id": conv_id,
            **counts,
            "audit": "".join(audits),
            "repaired_sha256": precomputed_digest or hasher.hexdigest(),
        }


def summarize_repairs(
    repairs_df: DataFrame, expected_df: DataFrame | None = None
) -> DataFrame:
    """Aggregate `repair_conversations` output per conversation: counts, full `audit` and SHA-256 of `role:text` lines.

    A conv_id in `expected_df` that has no turns gets zero counts, an empty audit and the digest of the empty string.
    Hashing is sequential, so the segments of a long conversation stream through a single task, one at a time. No other
    text is shuffled.
    """
    lines = transform("turns", lambda turn: concat_ws(":", turn["role"], turn["text"]))
    transcript = array_join(lines, "\n")
    is_single_segment = col("is_last") & (col("segment") == 0)
    segments_df = repairs_df.select(
        "conv_id",
        "segment",
        *COUNT_COLUMNS,
        "audit",
        when(is_single_segment, sha2(transcript, 256)).alias("digest"),
        when(~is_single_segment, transcript).alias("transcript"),
    )
    if expected_df is not None:
        segments_df = union_by_name(
            segments_df, expected_df.select(col("conv_id").cast("bigint")).distinct()
        )
    sorted_df = segments_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "segment"
    )
    return map_rows(
        sorted_df,
        _aggregate_segments,
        f"conv_id bigint, {_COUNTS_SCHEMA}, audit string, repaired_sha256 string",
    )
