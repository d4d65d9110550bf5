"""The cheapest way through a long sequence of small state machines, in linear space.

A span is one turn of a conversation or a run of them. Its moves say at what cost it leads from one
state to another. Each move stands for a string of edits, its audit, and has the rank of that string
among the moves from the same state. No audit of a span is the start of another, so ranks alone
decide which of two ways has the lesser audit, and no string has to be kept.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple


class Move(NamedTuple):
    source: int
    target: int
    cost: int
    rank: int


Span = Sequence[Move]
Costs = Mapping[int, int]


def forward(spans: Sequence[Span], start: int) -> dict[int, Move]:
    """For each state behind the spans, the best move there: the cheapest, then the audit-least."""
    reached = {start: Move(start, start, 0, 0)}
    for span in spans:
        best: dict[int, tuple[int, int, int]] = {}
        for move in span:
            if so_far := reached.get(move.source):
                offer = (so_far.cost + move.cost, so_far.rank, move.rank)
                best[move.target] = min(offer, best.get(move.target, offer))
        by_audit = sorted(best, key=lambda state: best[state][1:])
        reached = {
            to: Move(start, to, best[to][0], rank) for rank, to in enumerate(by_audit)
        }
    return reached


def backward(spans: Sequence[Span], ends: Costs) -> Costs:
    """For each state before the spans, the least cost of passing them and stopping in an end."""
    for span in reversed(spans):
        before: dict[int, int] = {}
        for move in span:
            if move.target in ends:
                offer = move.cost + ends[move.target]
                before[move.source] = min(offer, before.get(move.source, offer))
        ends = before
    return ends


def route(spans: Sequence[Span], start: int, ends: Costs) -> list[int]:
    """The state after each span on the best way from ``start`` to one of the ``ends``.

    This is Hirschberg's divide and conquer (1975): the forward and backward costs meet in the
    middle, and of the cheapest crossings the one with the least audit so far splits the problem.
    """
    middle = (len(spans) + 1) // 2
    ahead = forward(spans[:middle], start)
    behind = backward(spans[middle:], ends)
    crossing = min(
        ahead.keys() & behind.keys(),
        key=lambda state: (ahead[state].cost + behind[state], ahead[state].rank),
    )
    if len(spans) == 1:
        return [crossing]
    return route(spans[:middle], start, {crossing: 0}) + route(
        spans[middle:], crossing, ends
    )


def join_spans(spans: Sequence[Span]) -> Span:
    """One span that stands for several in a row."""
    starts = sorted({move.source for move in spans[0]})
    return [move for start in starts for move in forward(spans, start).values()]
