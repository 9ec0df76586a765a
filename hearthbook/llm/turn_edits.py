"""Find the minimum-cost edits that make a dialogue valid: an optional system turn, then user and assistant pairs.

A *step* lists the moves (state transitions) that consume one turn, or a whole run of turns. Repairs are derived by
weighted deduction over two kinds of item: that a state is reachable after the first n steps, and that a step has a
given move.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from hearthbook.llm.derivations import Deduction, iter_finalized_items

# The dialogue states, and the transitions between them keyed by (state, first letter of the role).
EMPTY, INSTRUCTED, ASKED, ANSWERED, CLOSED = range(5)
STATE_TRANSITIONS = {
    (EMPTY, "s"): INSTRUCTED,
    (EMPTY, "u"): ASKED,
    (INSTRUCTED, "u"): ASKED,
    (ASKED, "a"): ANSWERED,
    (ANSWERED, "u"): ASKED,
}
# The role given to a turn that is inserted or has its role reassigned in each state.
EXPECTED_ROLE = {
    EMPTY: "user",
    INSTRUCTED: "user",
    ASKED: "assistant",
    ANSWERED: "user",
}

DELETE, INSERT, KEEP, REROLE = "DIKR"
BLANK, DUPLICATE, TRUNCATED = FAULTS = ("blank", "duplicate", "truncated")

_REACHED, _MOVE = range(2)


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit. Keeping a turn is free, but a truncated turn adds `truncated` unless it is deleted."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self) -> None:
        if self.insert < 1 or min(self.rerole, self.delete, self.truncated) < 0:
            raise ValueError(
                f"Inserting must cost something, and no cost may be negative: {self}"
            )


class Move(NamedTuple):
    source: int
    target: int
    cost: int
    mark: str


Step = Sequence[Move]
# The step that follows a conversation's last turn.
CLOSING_MOVES = (Move(EMPTY, CLOSED, 0, ""), Move(ANSWERED, CLOSED, 0, ""))


def _build_expected_role_moves(cost: int, mark: str) -> tuple[Move, ...]:
    return tuple(
        Move(state, STATE_TRANSITIONS[state, role[0]], cost, mark)
        for state, role in EXPECTED_ROLE.items()
    )


def build_insertion_moves(costs: EditCosts) -> Step:
    """Return the insertion moves, which may be applied any number of times before a turn or before the end."""
    return _build_expected_role_moves(costs.insert, INSERT)


def build_turn_step(role_initial: str, fault: str | None, costs: EditCosts) -> Step:
    """Return the moves that consume one turn. A blank or duplicate turn can only be deleted."""
    delete_moves = tuple(
        Move(state, state, costs.delete, DELETE) for state in EXPECTED_ROLE
    )
    if fault in (BLANK, DUPLICATE):
        return delete_moves
    penalty = costs.truncated if fault == TRUNCATED else 0
    keep_moves = (
        Move(state, target, penalty, KEEP)
        for (state, symbol), target in STATE_TRANSITIONS.items()
        if symbol == role_initial
    )
    return (
        *delete_moves,
        *keep_moves,
        *_build_expected_role_moves(costs.rerole + penalty, REROLE),
    )


def _generate_deductions(
    steps: Sequence[Step], insertion_moves: Step, start_state: int
) -> Iterator[Deduction]:
    yield Deduction((_REACHED, 0, start_state))
    for position, step in enumerate(steps):
        for move in insertion_moves:
            yield Deduction(
                (_REACHED, position, move.target),
                ((_REACHED, position, move.source),),
                move.cost,
                move.mark,
            )
        for move_index, move in enumerate(step):
            source_item = (_REACHED, position, move.source)
            move_item = (_MOVE, position, move_index)
            yield Deduction(move_item, (), move.cost)
            yield Deduction(
                (_REACHED, position + 1, move.target),
                (source_item, move_item),
                0,
                move.mark,
            )


def _find_shortest_paths(
    steps: Sequence[Step], insertion_moves: Step, start_state: int
) -> Iterator[Move]:
    for (kind, position, state), weight in iter_finalized_items(
        _generate_deductions(steps, insertion_moves, start_state)
    ):
        if (kind, position) == (_REACHED, len(steps)):
            yield Move(start_state, state, *weight)


def find_shortest_path(
    steps: Sequence[Step], insertion_moves: Step, start_state: int, end_state: int
) -> Move:
    """Return the minimum-cost path through all steps between two states. Ties go to the smallest audit string (`mark`)."""
    return next(
        path
        for path in _find_shortest_paths(steps, insertion_moves, start_state)
        if path.target == end_state
    )


def collapse_steps(steps: Sequence[Step], insertion_moves: Step) -> Step:
    """Collapse the steps into one that holds the shortest path between each pair of states.

    Each path's `mark` is replaced by a single letter that preserves the sort order of the audit strings.
    """
    paths = sorted(
        (
            path
            for state in EXPECTED_ROLE
            for path in _find_shortest_paths(steps, insertion_moves, state)
        ),
        key=lambda path: path.mark,
    )
    return [path._replace(mark=chr(ord("a") + rank)) for rank, path in enumerate(paths)]


def trace_path_moves(
    steps: Sequence[Step], start_state: int, end_state: int
) -> Iterator[Move]:
    """Yield the move that the shortest path takes in each step. The steps must come from `collapse_steps`."""
    for step, mark in zip(
        steps, find_shortest_path(steps, (), start_state, end_state).mark, strict=True
    ):
        yield next(move for move in step if move.mark == mark)
