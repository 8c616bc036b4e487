"""Find the minimum-cost edits that make a sequence of turns valid, using iterative-deepening A* (IDA*).

The search follows Korf, "Depth-First Iterative-Deepening" (1985), with a transposition table as in
Reinefeld and Marsland, "Enhanced Iterative-Deepening Search" (1994). It operates on a *signature* instead
of the texts: two characters per turn, the role's initial and the fault's initial (`-` if none).
"""

from __future__ import annotations

import math
from collections.abc import Collection
from dataclasses import dataclass
from itertools import product

# Finite automaton for valid sequences of role initials, which must match (s?(ua)+)?.
START, PRIMED, ASKED, ANSWERED = STATES = range(4)
ACCEPTING_STATES = (START, ANSWERED)
_TRANSITIONS = ({"s": PRIMED, "u": ASKED}, {"u": ASKED}, {"a": ANSWERED}, {"u": ASKED})
VALID_ROLE_PAIRS = ("su", "ua", "au")

_MUST_GO, _TRUNCATED = "bd", "t"


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit. Keeping a turn costs 0; `truncated` is a penalty per truncated turn not deleted."""

    delete: int = 3
    insert: int = 2
    rerole: int = 2
    truncated: int = 1

    def __post_init__(self) -> None:
        if min(self.delete, self.insert, self.rerole) < 1 or self.truncated < 0:
            raise ValueError(
                "Every edit must cost at least 1, and a truncated turn at least 0"
            )


class EditSearch:
    """Search for D(elete), I(nsert), K(eep) and R(erole) edits that make a signature end in one of `exits`.

    A turn may be inserted after the last one only if `is_last` is set, meaning the conversation ends there.
    """

    def __init__(
        self,
        signature: str,
        costs: EditCosts,
        exits: Collection[int] = ACCEPTING_STATES,
        is_last: bool = True,
    ):
        self.roles = signature[::2]
        self.faults = signature[1::2]
        self.costs = costs
        self.exits = exits
        self.ends = is_last
        # Transposition table: a lower bound on the remaining cost per position and state. It is initialized
        # from the heuristic, and when a search from a state fails, its bound is raised above that budget.
        self._least = [[estimate] * len(STATES) for estimate in self._owed()]
        for pos, state in product(range(len(self._least)), STATES):
            is_dead_end = pos == len(self.roles) and not is_last and state not in exits
            # Only ASKED and ANSWERED can be re-entered.
            if is_dead_end or min(state, ASKED) > max(exits):
                self._least[pos][state] = math.inf

    def cheapest(self, entry: int = START) -> tuple[int, str] | None:
        """Return the minimum cost from state `entry` and its first edit string in ASCII order, or None."""
        lower_bounds = self._least
        while (bound := lower_bounds[0][entry]) < math.inf:
            path = [("", bound, 0, entry, self._moves(0, entry))]
            while path:
                _, budget, pos, state, moves = path[-1]
                if pos == len(self.roles) and state in self.exits:
                    return bound, "".join(edit for edit, *_ in path)
                for edit, cost, to_pos, to_state in moves:
                    if cost + lower_bounds[to_pos][to_state] <= budget:
                        path.append(
                            (
                                edit,
                                budget - cost,
                                to_pos,
                                to_state,
                                self._moves(to_pos, to_state),
                            )
                        )
                        break
                else:
                    lower_bounds[pos][state] = min(
                        [
                            cost + lower_bounds[to_pos][to_state]
                            for _, cost, to_pos, to_state in moves
                        ]
                    )
                    path.pop()
        return None

    def _moves(self, pos: int, state: int) -> list[tuple[str, int, int, int]]:
        """Return the valid moves as (edit, cost, next position, next state), in ASCII order of edit."""
        costs = self.costs
        expected_state = ANSWERED if state == ASKED else ASKED
        if pos == len(self.roles):
            return [("I", costs.insert, pos, expected_state)]
        moves = [
            ("D", costs.delete, pos + 1, state),
            ("I", costs.insert, pos, expected_state),
        ]
        if self.faults[pos] not in _MUST_GO:
            penalty = costs.truncated * (self.faults[pos] == _TRUNCATED)
            if self.roles[pos] in _TRANSITIONS[state]:
                moves.append(
                    ("K", penalty, pos + 1, _TRANSITIONS[state][self.roles[pos]])
                )
            moves.append(("R", costs.rerole + penalty, pos + 1, expected_state))
        return moves

    def _owed(self) -> list[int]:
        """Compute the heuristic per position: remaining fault costs plus one edit per disjoint role conflict."""
        costs = self.costs
        min_truncated_cost = min(self.costs.truncated, self.costs.delete)
        cost_by_fault = {_TRUNCATED: min_truncated_cost} | dict.fromkeys(
            _MUST_GO, costs.delete
        )
        fault_costs = [0] * (len(self.roles) + 1)
        conflicts = [0] * (len(self.roles) + 1)
        next_pos = None
        for pos in reversed(range(len(self.roles))):
            fault_costs[pos], conflicts[pos] = (
                fault_costs[pos + 1] + cost_by_fault.get(self.faults[pos], 0),
                conflicts[pos + 1],
            )
            if self.faults[pos] not in _MUST_GO:
                if (
                    next_pos
                    and self.roles[pos] + self.roles[next_pos] not in VALID_ROLE_PAIRS
                ):
                    conflicts[pos] = conflicts[next_pos + 1] + 1
                next_pos = pos
        min_repair_cost = min(
            costs.insert, costs.rerole, costs.delete - min_truncated_cost
        )
        return [
            cost + min_repair_cost * count
            for cost, count in zip(fault_costs, conflicts)
        ]
