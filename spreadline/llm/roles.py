"""Find the minimum-cost edits that make a sequence of chat roles valid, by dynamic programming."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

START, SYSTEM, USER, ASSISTANT, TOOL = STATES = (
    "start",
    "system",
    "user",
    "assistant",
    "tool",
)

# State machine: the state is the role of the last message. ASSISTANT is the only accepting state.
ALLOWED_TRANSITIONS = {
    START: (SYSTEM, USER),
    SYSTEM: (USER,),
    USER: (ASSISTANT,),
    ASSISTANT: (USER, TOOL),
    TOOL: (ASSISTANT,),
}
# Repairs never create system or tool messages, as that would escalate a message's privileges.
_RELABEL_TARGETS = (USER, ASSISTANT)


@dataclass(frozen=True)
class RepairCosts:
    """Cost of each edit. Filling in a missing or unknown role (`name`) is cheaper than a relabel."""

    merge: int = 2
    relabel: int = 3
    insert: int = 4
    name: int = 1


class RepairStep(NamedTuple):
    """The repair for one turn: the empty messages inserted before it and its assigned role."""

    cost: int
    inserted: tuple[str, ...]
    role: str
    is_merged: bool


class RoleRepair:
    """Shortest-path search over the role state machine, where each step consumes one turn."""

    def __init__(self, costs: RepairCosts):
        self._costs = costs
        self._moves = {
            (state, input_role): self._moves_from(state, input_role)
            for state in STATES
            for input_role in (*STATES[1:], None)
        }
        self._closings = {
            state: (*_find_filler_roles(state, ASSISTANT), ASSISTANT)
            for state in STATES
        }

    def closing(self, state: str) -> tuple[str, ...]:
        """Return the roles of the empty messages needed to end a conversation from `state`."""
        return () if state == ASSISTANT else self._closings[state]

    def crossing_costs(self, roles: Sequence[str | None]) -> list[float]:
        """Return the start-by-end-state matrix of minimum costs for `roles`, in row-major order."""
        cost_rows = (self._search(start_state, roles)[0] for start_state in STATES)
        return [costs.get(state, math.inf) for costs in cost_rows for state in STATES]

    def moves(
        self,
        roles: Sequence[str | None],
        start_state: str = START,
        end_state: str | None = None,
    ) -> list[RepairStep]:
        """Return the minimum-cost repair ending in `end_state`, as one step per turn.

        Without `end_state`, the cost of closing the conversation is included in the minimization.
        A role of None is unknown. Ties are broken deterministically.
        """
        costs, backpointers = self._search(start_state, roles)
        state = end_state or min(
            costs,
            key=lambda last: costs[last] + self._costs.insert * len(self.closing(last)),
        )
        steps = []
        for predecessors in reversed(backpointers):
            state, step = predecessors[state]
            steps.append(step)
        return steps[::-1]

    def _search(
        self, start_state: str, roles: Sequence[str | None]
    ) -> tuple[dict, list[dict]]:
        costs, backpointers = {start_state: 0}, []
        for input_role in roles:
            next_costs, predecessors = {}, {}
            for state, cost in costs.items():
                for step in self._moves[state, input_role]:
                    if cost + step.cost < next_costs.get(step.role, math.inf):
                        next_costs[step.role], predecessors[step.role] = (
                            cost + step.cost,
                            (state, step),
                        )
            costs = next_costs
            backpointers.append(predecessors)
        return costs, backpointers

    def _moves_from(self, state: str, input_role: str | None) -> list[RepairStep]:
        costs, steps = self._costs, []
        for role in dict.fromkeys(filter(None, (input_role, *_RELABEL_TARGETS))):
            role_cost = (
                0 if role == input_role else costs.relabel if input_role else costs.name
            )
            if role == state:
                steps.append(RepairStep(role_cost + costs.merge, (), role, True))
            if (inserted := _find_filler_roles(state, role)) is not None:
                steps.append(
                    RepairStep(
                        role_cost + costs.insert * len(inserted), inserted, role, False
                    )
                )
        return steps


def _find_filler_roles(state: str, role: str) -> tuple[str, ...] | None:
    """Return the fewest roles to insert so that `role` can follow `state`, or None if impossible."""
    paths = [(state,)]
    for path in paths:
        if role in ALLOWED_TRANSITIONS[path[-1]]:
            return path[1:]
        successors = [
            next_role
            for next_role in ALLOWED_TRANSITIONS[path[-1]]
            if next_role in _RELABEL_TARGETS
        ]
        paths.extend(
            [(*path, next_role) for next_role in successors if next_role not in path]
        )
    return None
