"""Reference conversation repair: exhaustive search for short conversations, dynamic programming for longer ones."""

import re
from hashlib import sha256
from itertools import pairwise
from operator import add

DIALOGUE_PATTERN = re.compile(r"(s?(ua)+)?")
DIALOGUE_PREFIX_PATTERN = re.compile(r"s?(ua)*u?")


def find_turn_errors(turns):
    for index, (_, role, text) in enumerate(turns):
        non_whitespace = re.findall(r"[^\x20\x09-\x0D]", text)
        if not non_whitespace:
            yield "blank"
        elif (role, text) in [turn[1:] for turn in turns[:index]]:
            yield "duplicate"
        else:
            yield None if non_whitespace[-1] in ".!?" else "truncated"


def get_role_initials(turns):
    return "".join(role[:1] or "?" for role, _ in turns)


def expand_with_inserts(repairs):
    """Extend each repair with up to two inserted turns. Three are never needed, since two form a full exchange."""
    for cost, audit, turns in repairs:
        for roles in (
            [],
            ["user"],
            ["assistant"],
            ["user", "assistant"],
            ["assistant", "user"],
        ):
            yield cost + 3 * len(roles), audit + "I" * len(roles), turns + [
                (role, "") for role in roles
            ]


def find_min_cost_repair(turns, exhaustive):
    repairs = [(0, "", [])]
    for (_, role, text), error in zip(turns, find_turn_errors(turns)):
        edits = [(4, "D", [])]
        if error in (None, "truncated"):
            penalty = 3 if error else 0
            edits += [
                (penalty, "K", [(role, text)]),
                *[
                    (3 + penalty, "R", [(new_role, text)])
                    for new_role in ("user", "assistant")
                ],
            ]
        candidates = [
            tuple(map(add, repair, edit))
            for repair in expand_with_inserts(repairs)
            for edit in edits
        ]
        repairs = [
            repair
            for repair in candidates
            if DIALOGUE_PREFIX_PATTERN.fullmatch(get_role_initials(repair[2]))
        ]
        if not exhaustive:
            repairs = list(
                {
                    get_role_initials(repair[2][-1:]): repair
                    for repair in sorted(repairs, reverse=True)
                }.values()
            )
    return min(
        repair
        for repair in expand_with_inserts(repairs)
        if DIALOGUE_PATTERN.fullmatch(get_role_initials(repair[2]))
    )


def summary(conv_id, rows):
    """Return the expected repair summary for one conversation's (turn, role, text) rows."""
    normalized_rows = [(turn, role or "", text or "") for turn, role, text in rows]
    turns = sorted(
        normalized_rows, key=lambda row: (row[0] is not None, row[0] or 0, row[1:])
    )
    turn_numbers = {turn for turn, _, _ in turns} - {None}
    errors = list(find_turn_errors(turns))
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    illegal_transitions = sum(
        a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in pairwise(turns)
    )
    cost, audit, repaired_turns = find_min_cost_repair(
        turns, exhaustive=len(turns) <= 4
    )
    digest = sha256(
        "\n".join(f"{role}:{text}" for role, text in repaired_turns).encode()
    ).hexdigest()
    return (
        conv_id,
        gaps,
        *map(errors.count, ("blank", "duplicate", "truncated")),
        illegal_transitions,
        cost,
        audit,
        digest,
    )


def summarize_conversations(rows, expected_ids=()):
    turns_by_id = {conv_id: [] for conv_id in expected_ids}
    for conv_id, *row in rows:
        turns_by_id.setdefault(conv_id, []).append(row)
    return [summary(conv_id, turns) for conv_id, turns in turns_by_id.items()]
