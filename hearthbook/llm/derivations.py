"""Minimum-weight derivations in a weighted hypergraph, using Knuth's generalisation of Dijkstra's algorithm (1977).

An item's weight is a (cost, audit) pair, compared lexicographically. A deduction sums the costs of its premises and
concatenates their audits, then adds its own cost and appends its own mark.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from heapq import heappop, heappush
from typing import NamedTuple


class Weight(NamedTuple):
    cost: int
    audit: str


class Deduction(NamedTuple):
    """A hyperedge from a set of premises to a conclusion. A deduction with no premises is an axiom."""

    conclusion: tuple
    premises: tuple[tuple, ...] = ()
    cost: int = 0
    mark: str = ""


def iter_finalized_items(
    deductions: Iterable[Deduction],
) -> Iterator[tuple[tuple, Weight]]:
    """Yield every derivable item with its minimum weight, in ascending order. Callers can stop at the goal item.

    An item's weight is final once it is popped from the agenda, provided the deductions are superior and monotone.
    They are superior if no cost is negative and only first premises have an audit. They are monotone if none of an
    item's audits is a prefix of another with the same cost.
    """
    finalized: dict[tuple, Weight] = {}
    agenda: list[tuple[int, str, tuple]] = []
    pending_by_premise: dict[tuple, list[Deduction]] = defaultdict(list)

    def enqueue_or_defer(deduction: Deduction) -> None:
        cost, audit = deduction.cost, ""
        for premise in deduction.premises:
            if premise not in finalized:
                pending_by_premise[premise].append(deduction)
                return
            cost = cost + finalized[premise].cost
            audit = audit + finalized[premise].audit
        heappush(agenda, (cost, audit + deduction.mark, deduction.conclusion))

    for deduction in deductions:
        enqueue_or_defer(deduction)
    while agenda:
        cost, audit, item = heappop(agenda)
        if item not in finalized:
            finalized[item] = Weight(cost, audit)
            yield item, finalized[item]
            for deduction in pending_by_premise.pop(item, ()):
                enqueue_or_defer(deduction)
