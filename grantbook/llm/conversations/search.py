"""Find the minimum-cost edits that make a conversation's role order valid, using iterative-deepening A* (Korf, 1985).

A conversation is encoded as a *pattern* with one character per row: ``s``, ``u`` and ``a`` for system, user and
assistant, ``o`` for any other role, upper case if the text is truncated, and ``-`` if the row must be deleted.

Each iteration is a depth-first search that prunes nodes whose path cost plus heuristic exceeds the current
bound. Edits are tried in ASCII order, so the first accepting path is the lexicographically smallest optimal one.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Iterable, Iterator, Sequence
from operator import itemgetter
from typing import NamedTuple

DELETE, INSERT, KEEP, REROLE = "D", "I", "K", "R"
EDIT_COSTS = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
# Extra cost of a truncated row, unless it is deleted.
TRUNCATION_COST = 1
FORCED_DELETE = "-"

# State machine for valid role orders: empty, or an optional system row followed by user/assistant pairs.
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)
ACCEPTING_STATES = (START, AFTER_ASSISTANT)
_TRANSITIONS = {
    (START, "s"): AFTER_SYSTEM,
    (START, "u"): AFTER_USER,
    (AFTER_SYSTEM, "u"): AFTER_USER,
    (AFTER_USER, "a"): AFTER_ASSISTANT,
    (AFTER_ASSISTANT, "u"): AFTER_USER,
}
# Minimum extra cost of an edit compared with keeping the row.
_MIN_EXTRA_EDIT_COST = min(
    EDIT_COSTS[INSERT], EDIT_COSTS[REROLE], EDIT_COSTS[DELETE] - TRUNCATION_COST
)

# (number of rows consumed, current state)
Node = tuple[int, int]


class Route(NamedTuple):
    """The optimal ``edits`` for a range of rows, starting in state ``entry`` and ending in state ``exit``."""

    entry: int
    exit: int
    cost: int
    edits: str


class RouteSearch:
    """IDA* search for routes through ``pattern`` that end in one of the ``goal_states``.

    Rows can be appended only if ``ends`` is set, meaning the pattern ends its conversation. The transposition
    table stores a lower bound on the remaining cost of each failed node. It persists across iterations, so no
    node is searched twice with the same budget.
    """

    def __init__(
        self,
        pattern: str,
        goal_states: Collection[int] = ACCEPTING_STATES,
        ends: bool = True,
    ):
        self._pattern = pattern
        self._goals = goal_states
        self._ends = ends
        self._forced, self._n_edits = _compute_lower_bounds(pattern)
        self._failed: dict[Node, float] = {}
        self.n_expanded = 0

    def route(self, entry: int = START) -> Route | None:
        """Return the minimum-cost route from ``entry``, or None if none exists. Ties are broken in ASCII order."""
        while (bound := self._estimate((0, entry))) < math.inf:
            if result := self._search_within(entry, bound):
                return result
        return None

    def _search_within(self, entry: int, bound: float) -> Route | None:
        path = [("", 0, (0, entry), self._moves((0, entry)))]
        while path:
            _, path_cost, node, remaining_moves = path[-1]
            if node[0] == len(self._pattern) and node[1] in self._goals:
                return Route(
                    entry, node[1], path_cost, "".join(edit for edit, *_ in path)
                )
            for edit, cost, child in remaining_moves:
                if path_cost + cost + self._estimate(child) <= bound:
                    path.append((edit, path_cost + cost, child, self._moves(child)))
                    self.n_expanded += 1
                    break
            else:
                estimates = (
                    cost + self._estimate(child) for _, cost, child in self._moves(node)
                )
                self._failed[node] = min(estimates, default=math.inf)
                path.pop()
        return None

    def _estimate(self, node: Node) -> float:
        if node in self._failed:
            return self._failed[node]
        position, state = node
        # START and AFTER_SYSTEM are unreachable after the first user row.
        if state >= AFTER_USER > max(self._goals):
            return math.inf
        # A system row can only be kept in the START state.
        return self._forced[position] + _MIN_EXTRA_EDIT_COST * max(
            0, self._n_edits[position] - (state == START)
        )

    def _moves(self, node: Node) -> Iterator[tuple[str, int, Node]]:
        position, state = node
        symbol = self._pattern[position : position + 1]
        next_state = _TRANSITIONS[state, get_expected_role(state)[0]]
        if symbol:
            yield DELETE, EDIT_COSTS[DELETE], (position + 1, state)
        if symbol or self._ends:
            yield INSERT, EDIT_COSTS[INSERT], (position, next_state)
        if symbol and symbol != FORCED_DELETE:
            if (state, symbol.lower()) in _TRANSITIONS:
                yield KEEP, _get_edit_cost(KEEP, symbol), (
                    position + 1,
                    _TRANSITIONS[state, symbol.lower()],
                )
            yield REROLE, _get_edit_cost(REROLE, symbol), (position + 1, next_state)


def get_expected_role(state: int) -> str:
    """Return the role to assign to a row that is inserted or relabelled in ``state``."""
    return "assistant" if state == AFTER_USER else "user"


def all_routes(pattern: str, begins: bool, ends: bool) -> list[Route]:
    """Return the optimal route through a conversation segment for each feasible pair of entry and exit states."""
    searches = (
        [RouteSearch(pattern)]
        if ends
        else [RouteSearch(pattern, [goal], ends=False) for goal in STATES]
    )
    routes = (
        search.route(entry)
        for search in searches
        for entry in ([START] if begins else STATES)
    )
    return sorted(filter(None, routes), key=lambda route: route.edits)


def chain_routes(
    segments: Iterable[Sequence[Sequence[int]]],
) -> list[tuple[int, int, int, list[int]]]:
    """Return the optimal routes across consecutive ``segments``, each a list of ``(entry, exit, cost, ...)`` routes.

    Each result is ``(entry, exit, cost, indices)``, with the index of the route chosen in each segment. No route
    through a segment is a prefix of another, so the indices sort in the same order as the edits. Results are
    returned in that order, so they can be chained again.
    """
    best = {(state, state): (0, []) for state in STATES}
    for routes in segments:
        candidates = [
            ((path_cost + cost, [*indices, index]), (start, exit))
            for (start, current_state), (path_cost, indices) in best.items()
            for index, (entry, exit, cost, *_) in enumerate(routes)
            if entry == current_state
        ]
        best = {
            endpoints: route for route, endpoints in sorted(candidates, reverse=True)
        }
    return sorted(
        ((*endpoints, *route) for endpoints, route in best.items()), key=itemgetter(3)
    )


def steps_of(
    pattern: str, entry: int, edits: str
) -> Iterator[tuple[str, int | None, str | None, int]]:
    """Yield each edit with its row index (None for an insert), the role it assigns (if any) and its cost."""
    position, state = 0, entry
    for edit in edits:
        symbol = "" if edit == INSERT else pattern[position]
        role = get_expected_role(state) if edit in (INSERT, REROLE) else None
        yield edit, position if symbol else None, role, _get_edit_cost(edit, symbol)
        position += len(symbol)
        state = (
            state
            if edit == DELETE
            else _TRANSITIONS[state, (role or symbol)[0].lower()]
        )


def _get_edit_cost(edit: str, symbol: str) -> int:
    return EDIT_COSTS[edit] + TRUNCATION_COST * (edit != DELETE and symbol.isupper())


def _compute_lower_bounds(pattern: str) -> tuple[list[int], list[int]]:
    """Return the unavoidable cost and a lower bound on the number of further edits for each suffix of ``pattern``.

    A row that is neither user nor assistant needs an edit, as does a pair of adjacent rows with the same role.
    Editing the second row of the pair may also resolve a conflict with the row after it.
    """
    forced_costs, n_edits = [0], [0]
    next_role, n_after_next = "", 0
    for symbol in reversed(pattern):
        role, n_from_next = symbol.lower(), n_edits[-1]
        forced_costs.append(
            forced_costs[-1]
            + _get_edit_cost(DELETE if symbol == FORCED_DELETE else KEEP, symbol)
        )
        if symbol == FORCED_DELETE:
            n_edits.append(n_from_next)
            continue
        n_edits.append(
            1 + n_from_next
            if role not in "ua"
            else 1 + n_after_next if role == next_role else n_from_next
        )
        next_role, n_after_next = role, n_from_next
    return forced_costs[::-1], n_edits[::-1]
