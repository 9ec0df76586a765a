"""Split conversations into training windows that fit a token budget, with a loss mask over the assistant messages."""

import hashlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, groupby, islice
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, floor, lit, lower, struct

from hearthbook.llm.batches import SLICE_BYTES, batch_by_weight, map_rows
from hearthbook.llm.bpe import Vocabulary
from hearthbook.llm.chat_template import TURN_START, parse_turns, render_turn, unescape
from hearthbook.llm.tables import coalesce_to_empty
from hearthbook.toolkit.frames import repartition_by_keys, union_by_name
from hearthbook.toolkit.joins import join_lookup
from hearthbook.toolkit.ranking import add_row_number_per_key
from hearthbook.toolkit.scratch import materialize

SYSTEM = "system"
ASSISTANT = "assistant"
# Conversations with more turns than this are split across tasks. This does not affect the resulting windows.
SEGMENT_TURNS = 1_024

# The two markers and the trailing newline count as one token each.
_TEMPLATE_TOKENS = 3
_TURN_OVERHEAD_BYTES = 128
_WINDOW_SCHEMA = (
    "conv_id bigint, first_turn bigint, n_repeated int, n_tokens bigint, over_budget boolean, text string, "
    "loss_spans array<struct<start: int, end: int>>, n_windows int"
)
_DIGEST_TYPE = (
    "struct<n_turns: bigint, turns_sha256: binary, loss_chars: bigint, loss_sha256: binary, "
    "formatted_chars: bigint, n_windows: bigint>"
)


@dataclass(frozen=True)
class TokenBudget:
    """Per-window limits on total tokens, and on the turns and tokens of history repeated as context."""

    tokens: int = 2_048
    history_turns: int = 2
    history_tokens: int = 512

    def __post_init__(self) -> None:
        if self.tokens < 1 or min(self.history_tokens, self.history_turns) < 0:
            raise ValueError(f"Out of range: {self}")


def choose_windows(
    token_counts: list[int], start: int, has_system: bool, budget: TokenBudget
) -> Iterator[tuple[list[int], range]]:
    """Split the turns from `start` onward into windows, yielding each one's context turn and new turn indices."""
    prefix_sums = list(accumulate(token_counts, initial=0))
    dialogue_start = int(has_system)
    available_tokens = budget.tokens - prefix_sums[dialogue_start]
    while start < len(token_counts):
        first_new = max(start, dialogue_start)
        min_end = min(first_new + 1, len(token_counts))
        min_history_start = bisect_left(
            prefix_sums,
            max(
                prefix_sums[first_new] - budget.history_tokens,
                prefix_sums[min_end] - available_tokens,
            ),
        )
        history_start = min(
            first_new,
            max(dialogue_start, first_new - budget.history_turns, min_history_start),
        )
        end = max(
            min_end,
            bisect_right(prefix_sums, prefix_sums[history_start] + available_tokens)
            - 1,
        )
        yield [*range(min(dialogue_start, start)), *range(history_start, start)], range(
            start, end
        )
        start = end


def _render_turns(turns: Iterator[dict], vocabulary: Vocabulary) -> Iterator[dict]:
    """Add the `rendered` form and the token count (`cost`) to each turn. Turns are tokenized in batches."""
    for batch in batch_by_weight(
        turns, lambda turn: len(turn["text"]) + _TURN_OVERHEAD_BYTES, SLICE_BYTES
    ):
        rendered = [render_turn(turn["role"], turn["text"]) for turn in batch]
        contents = [
            prefix.removeprefix(TURN_START) + body for prefix, body, _ in rendered
        ]
        token_counts = (
            vocabulary.encode(contents, match_specials=False)
            .value_lengths()
            .to_pylist()
        )
        for turn, pieces, n_tokens in zip(batch, rendered, token_counts):
            yield {**turn, "rendered": pieces, "cost": n_tokens + _TEMPLATE_TOKENS}


def _build_segment_windows(
    turns: list[dict], first_position: int, budget: TokenBudget
) -> Iterator[dict]:
    """Build one segment's windows. Turns before `first_position` belong to earlier segments and are context only."""
    rendered, token_counts = (
        [turn[name] for turn in turns] for name in ("rendered", "cost")
    )
    positions = [
        index if turn["place"] is None else turn["place"]
        for index, turn in enumerate(turns)
    ]
    has_system = (positions[0], turns[0]["role"]) == (0, SYSTEM)
    windows = list(
        choose_windows(
            token_counts, bisect_left(positions, first_position), has_system, budget
        )
    )
    for context_indices, new_indices in windows:
        turn_indices = [*context_indices, *new_indices]
        pieces = [piece for index in turn_indices for piece in rendered[index]]
        end_offsets = list(accumulate(map(len, pieces)))
        loss_turns = [
            i
            for i, index in enumerate(turn_indices)
            if index in new_indices and turns[index]["role"] == ASSISTANT
        ]
        n_tokens = sum(token_counts[index] for index in turn_indices)
        yield {
            "conv_id": turns[0]["conv_id"],
            "first_turn": positions[new_indices.start],
            "n_repeated": len(context_indices),
            "n_tokens": n_tokens,
            "over_budget": n_tokens > budget.tokens,
            "text": "".join(pieces),
            "loss_spans": [
                {"start": end_offsets[3 * i], "end": end_offsets[3 * i + 1]}
                for i in loss_turns
            ],
            "n_windows": len(windows) if turns[0]["place"] is None else None,
        }


def _stream_windows(
    turns: Iterator[dict], budget: TokenBudget, chunk_size: int
) -> Iterator[tuple[int, list[int]]]:
    """Run `choose_windows` over a conversation of any length, yielding (first new position, all positions) per window.

    Turns are read `chunk_size` at a time. The last window may still grow, so it is recomputed with the next chunk.
    """
    buffer, start = list(islice(turns, chunk_size)), 0
    dialogue_start = int(buffer[0]["is_system"])
    while True:
        next_chunk = list(islice(turns, chunk_size))
        windows = list(
            choose_windows(
                [turn["cost"] for turn in buffer], start, bool(dialogue_start), budget
            )
        )
        for context_indices, new_indices in windows[:-1] if next_chunk else windows:
            yield buffer[new_indices.start]["place"], [
                buffer[index]["place"] for index in (*context_indices, *new_indices)
            ]
        if not next_chunk:
            return
        start = windows[-1][1].start
        n_evicted = max(start - budget.history_turns - dialogue_start, 0)
        buffer, start = [
            *buffer[:dialogue_start],
            *buffer[dialogue_start + n_evicted :],
            *next_chunk,
        ], start - n_evicted


def _assign_turns_to_windows(
    indexed_turns: DataFrame,
    vocabulary: Vocabulary,
    budget: TokenBudget,
    chunk_size: int,
) -> DataFrame:
    """Return (key, segment, place) for every turn of every window.

    Tokens are counted in parallel, and only the counts are shuffled to a single task per conversation.
    """

    def count_tokens(rows: Iterator[dict]) -> Iterator[dict]:
        for turn in _render_turns(rows, vocabulary):
            yield {
                **{name: turn[name] for name in ("key", "place", "cost")},
                "is_system": turn["role"] == SYSTEM,
            }

    def assign_windows(rows: Iterator[dict]) -> Iterator[dict]:
        for key, turns in groupby(rows, itemgetter("key")):
            for first_position, positions in _stream_windows(turns, budget, chunk_size):
                yield {"key": key, "segment": first_position, "shown": positions}

    key_ddl = "key struct<conv_id: bigint>"
    partitioned = repartition_by_keys(
        indexed_turns, "key", floor(col("place") / chunk_size)
    )
    token_counts = map_rows(
        partitioned,
        count_tokens,
        f"{key_ddl}, place bigint, cost bigint, is_system boolean",
    )
    sorted_counts = token_counts.repartition("key").sortWithinPartitions("key", "place")
    windows = materialize(
        map_rows(
            sorted_counts,
            assign_windows,
            f"{key_ddl}, segment bigint, shown array<bigint>",
        )
    )
    return windows.select("key", "segment", explode("shown").alias("place"))


def _segment_conversations(
    conversations: DataFrame, vocabulary: Vocabulary, budget: TokenBudget
) -> DataFrame:
    """Return (conv_id, segment, place, role, text), partitioned by segment and sorted in turn order.

    A short conversation is a single segment and is shuffled only once. In a long conversation, each turn gets a
    position (`place`), and each window becomes a segment identified by the position of its first new turn.
    """
    key = struct(col("conv_id").cast("bigint").alias("conv_id")).alias("key")
    turns = conversations.select(
        key,
        "turn",
        coalesce_to_empty("role").alias("role"),
        coalesce_to_empty("text").alias("text"),
    )
    sort_columns = [col("turn").isNull(), col("turn"), col("role"), col("text")]
    turn_counts = turns.groupBy("key").agg(count("*").alias("line_count"))
    long_conversations = materialize(
        turn_counts.filter(col("line_count") > SEGMENT_TURNS)
    )
    segments = turns.withColumns({"segment": lit(0), "place": lit(None).cast("bigint")})
    if not long_conversations.isEmpty():
        numbered = add_row_number_per_key(
            join_lookup(turns, long_conversations, ["key"], "left_semi"),
            ["key"],
            sort_columns,
            "place",
            long_conversations,
        )
        indexed_turns = materialize(numbered.withColumn("place", col("place") - 1))
        long_segments = join_lookup(
            _assign_turns_to_windows(indexed_turns, vocabulary, budget, SEGMENT_TURNS),
            indexed_turns,
            ["key", "place"],
        )
        segments = union_by_name(
            join_lookup(segments, long_conversations, ["key"], "left_anti"),
            long_segments,
        )
    partitioned = repartition_by_keys(segments, "key", "segment").sortWithinPartitions(
        "key", "segment", "place", *sort_columns
    )
    return partitioned.select("key.conv_id", "segment", "place", "role", "text")


def format_conversations(
    conversations: DataFrame,
    vocabulary: Vocabulary,
    budget: TokenBudget = TokenBudget(),
) -> DataFrame:
    """Split (conv_id, turn, role, text) rows into windows of whole turns, rendered with `chat_template`.

    Each window has a `conv_id`, `text` and `n_tokens`. Its first `n_repeated` turns are context: the conversation's
    leading system turn and recent history. The rest are new, starting at the zero-based index `first_turn`.
    `loss_spans` holds the code point offsets of the new assistant messages, so each is trained on exactly once.
    Nothing is truncated: a turn that does not fit gets its own window, flagged `over_budget`.
    `n_windows` is the conversation's window count, or null if it has more than `SEGMENT_TURNS` turns.

    Turns are ordered by `turn`, nulls last, with role and text as tiebreakers. Duplicate rows count as separate turns.
    A null role or text is treated as empty, and rows with a null id form one conversation. Empty input returns no
    windows.
    """

    def build_windows(rows: Iterator[dict]) -> Iterator[dict]:
        for (_, segment), turns in groupby(
            _render_turns(rows, vocabulary), itemgetter("conv_id", "segment")
        ):
            yield from _build_segment_windows(list(turns), segment, budget)

    segments = _segment_conversations(conversations, vocabulary, budget)
    return map_rows(
        segments,
        build_windows,
        _WINDOW_SCHEMA,
        weigh=lambda window: len(window["text"]),
    )


def _digest_conversation(conv_id: int | None, windows: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars", "n_windows"), 0)
    for window in windows:
        counts["n_windows"] += 1
        counts["formatted_chars"] += len(window["text"])
        for role, text in islice(
            parse_turns(window["text"]), window["n_repeated"], None
        ):
            counts["n_turns"] += 1
            turns_hash.update(f"{role}\n{text}\n".encode())
        for span in window["loss_spans"]:
            target = unescape(window["text"][span["start"] : span["end"]])
            counts["loss_chars"] += len(target)
            loss_hash.update(target.encode())
    return {
        "conv_id": conv_id,
        "digest": {
            "turns_sha256": turns_hash.digest(),
            "loss_sha256": loss_hash.digest(),
            **counts,
        },
    }


def _digest_complete_conversations(windows: Iterator[dict]) -> Iterator[dict]:
    """Replace consecutive windows that form a complete conversation with its digest, and pass the rest through."""
    for (conv_id, n_windows), group in groupby(
        windows, itemgetter("conv_id", "n_windows")
    ):
        if n_windows is None:
            yield from group
        elif (
            len(sorted_windows := sorted(group, key=itemgetter("first_turn")))
            == n_windows
        ):
            yield _digest_conversation(conv_id, sorted_windows)
        else:
            yield from sorted_windows


def _digest_remaining_conversations(rows: Iterator[dict]) -> Iterator[dict]:
    for (conv_id, has_digest), group in groupby(
        rows, lambda row: (row["conv_id"], row["digest"] is not None)
    ):
        yield from group if has_digest else [_digest_conversation(conv_id, group)]


def digest_windows(windows: DataFrame) -> DataFrame:
    """Compute per-conversation checksums from the windows, to verify that no turn was lost, changed or trained on twice.

    `turns_sha256` hashes each turn's role and text, both followed by a newline. `loss_sha256` hashes the unescaped
    text covered by the loss mask. Windows may arrive in any order. If a conversation's windows are contiguous within
    a partition, they are hashed map-side and their text is not shuffled. Hashing is sequential, so the windows of any
    other conversation are streamed through a single task, one at a time.
    """
    pre_aggregated = map_rows(
        windows,
        _digest_complete_conversations,
        f"{_WINDOW_SCHEMA}, digest {_DIGEST_TYPE}",
    )
    sorted_rows = pre_aggregated.repartition("conv_id").sortWithinPartitions(
        "conv_id", "first_turn"
    )
    digests = map_rows(
        sorted_rows,
        _digest_remaining_conversations,
        f"conv_id bigint, digest {_DIGEST_TYPE}",
    ).select("conv_id", "digest.*")
    return digests.withColumns(
        {name: lower(F.hex(name)) for name in ("turns_sha256", "loss_sha256")}
    )
