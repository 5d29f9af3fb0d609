"""Find the minimum-cost edits that fix a conversation's role order, using bidirectional Dijkstra search.

A conversation is well formed if its role initials match `(s?(ua)+)?`. The search operates on its *shape*, one symbol per
row: `s`, `u`, `a` or `o` (other) for the role, uppercase if the row is truncated; `DOOMED` for a row that must be
deleted; and `END` after the last row. A lattice node is a pair of (rows consumed, state of the pattern's automaton).

An *audit* is an edit script with one letter per edit: K (keep), R (replace role), D (delete) or I (insert). Each state
accepts either user or assistant but not both, so the audit also determines which roles were assigned.
"""

import heapq
import math
from collections.abc import Iterator

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)
DOOMED, END = "x", "$"
REROLE_COST = 2
DELETE_COST = 3
INSERT_COST = 2
TRUNCATION_COST = 1

_NEXT_STATE = {
    (START, "s"): AFTER_SYSTEM,
    (START, "u"): AFTER_USER,
    (AFTER_SYSTEM, "u"): AFTER_USER,
    (AFTER_USER, "a"): AFTER_ASSISTANT,
    (AFTER_ASSISTANT, "u"): AFTER_USER,
}
_FORWARD, _REVERSE = 1, -1


def _expected_role(state: int) -> str:
    return "assistant" if state == AFTER_USER else "user"


def _generate_transitions(symbol: str) -> Iterator[tuple[int, int, str, int]]:
    """Yield (source state, target state, edit, cost) for each transition that consumes `symbol`."""
    if symbol == END:
        yield from ((state, START, "", 0) for state in (START, AFTER_ASSISTANT))
        return
    penalty = TRUNCATION_COST * symbol.isupper()
    for state in STATES:
        yield state, state, "D", DELETE_COST
        if symbol != DOOMED:
            yield state, _NEXT_STATE[
                state, _expected_role(state)[0]
            ], "R", REROLE_COST + penalty
        if (state, symbol.lower()) in _NEXT_STATE:
            yield state, _NEXT_STATE[state, symbol.lower()], "K", penalty


_TRANSITIONS = {
    symbol: list(_generate_transitions(symbol)) for symbol in f"suaoSUAO{DOOMED}{END}"
}
_INSERT_TRANSITIONS = [
    (state, _NEXT_STATE[state, _expected_role(state)[0]], "I", INSERT_COST)
    for state in STATES
]


def _neighbours(
    shape: str, row: int, state: int, direction: int
) -> Iterator[tuple[int, int, str, int]]:
    """Yield (row, state, edit, cost) for each outgoing edge of a node, or each incoming edge when searching in reverse."""
    symbol_index = row if direction == _FORWARD else row - 1
    insert_transitions = _INSERT_TRANSITIONS if row < len(shape) else ()
    symbol_transitions = (
        _TRANSITIONS[shape[symbol_index]] if 0 <= symbol_index < len(shape) else ()
    )
    for next_row, transitions in (
        (row, insert_transitions),
        (row + direction, symbol_transitions),
    ):
        for source, target, edit, cost in transitions:
            from_state, next_state = (source, target)[::direction]
            if from_state == state:
                yield next_row, next_state, edit, cost


def cheapest_edits(
    shape: str, first_state: int = START, last_state: int = START
) -> tuple[float, str]:
    """Return the minimum edit cost for a non-empty shape and its audit. The cost is infinite if no path exists.

    Both searches continue while the sum of their frontier costs is at most the best path cost, so every meeting point
    with that cost is found. Each heap breaks cost ties by row in its own direction, so a node is settled only after all
    its optimal predecessors, even across zero-cost edges. This guarantees the lexicographically smallest audit.
    """
    heaps = {
        _FORWARD: [(0, 0, first_state, "")],
        _REVERSE: [(0, -len(shape), last_state, "")],
    }
    settled: dict[int, dict] = {_FORWARD: {}, _REVERSE: {}}
    best = (math.inf, "")
    while (
        all(heaps.values()) and heaps[_FORWARD][0][0] + heaps[_REVERSE][0][0] <= best[0]
    ):
        for direction, heap in heaps.items():
            cost, signed_row, state, audit = heapq.heappop(heap)
            if (abs(signed_row), state) in settled[direction]:
                continue
            settled[direction][abs(signed_row), state] = cost, audit
            for row, next_state, edit, edge_cost in _neighbours(
                shape, abs(signed_row), state, direction
            ):
                if opposite := settled[-direction].get((row, next_state)):
                    best = min(
                        best,
                        (
                            cost + edge_cost + opposite[0],
                            "".join((audit, edit, opposite[1])[::direction]),
                        ),
                    )
                if (row, next_state) not in settled[direction]:
                    heapq.heappush(
                        heap,
                        (
                            cost + edge_cost,
                            row * direction,
                            next_state,
                            "".join((audit, edit)[::direction]),
                        ),
                    )
    return best


def replay_audit(
    shape: str, audit: str, state: int = START
) -> Iterator[tuple[int | None, str | None]]:
    """Yield (source row, new role) for each output turn. The row is None if inserted, and the role is None if kept."""
    row = 0
    for edit in audit:
        if edit != "D":
            role = None if edit == "K" else _expected_role(state)
            yield None if edit == "I" else row, role
            state = _NEXT_STATE[state, (role or shape[row].lower())[0]]
        row += edit != "I"
