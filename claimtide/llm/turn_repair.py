"""Find minimum-cost repairs for a sequence of chat turns by dynamic programming over an automaton.

The state is the role of the previous message. Each turn keeps or changes its role, then either
starts a new message (after any required empty filler messages) or is merged into the previous one.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

START, SYSTEM, USER, ASSISTANT = STATES = ("start", "system", "user", "assistant")
# An optional system message, then alternating user and assistant messages.
ALLOWED_NEXT_ROLES = {
    START: (SYSTEM, USER),
    SYSTEM: (USER,),
    USER: (ASSISTANT,),
    ASSISTANT: (USER,),
}
# Role names used by other chat formats.
ROLE_ALIASES = {
    "human": USER,
    "ai": ASSISTANT,
    "bot": ASSISTANT,
    "gpt": ASSISTANT,
    "model": ASSISTANT,
}


@dataclass(frozen=True)
class RepairCosts:
    """Cost of each edit operation. `guess` is the cost of inferring a missing or unknown role."""

    merge: int = 2
    insert: int = 3
    relabel: int = 4
    guess: int = 1


class Edit(NamedTuple):
    """Repair for one turn: its role, whether it is merged, and filler roles inserted before it."""

    role: str
    merged: bool
    inserted: tuple[str, ...]


def normalize_role(role: str | None) -> str | None:
    """Return the canonical role after normalizing case, whitespace and aliases; None if unknown."""
    name = (role or "").strip().lower()
    return name if name in STATES[1:] else ROLE_ALIASES.get(name)


def closing(state: str, final_roles: Sequence[str]) -> tuple[str, ...]:
    """Return the shortest sequence of filler roles leading from `state` to one of `final_roles`."""
    if state in final_roles:
        return ()
    return min(
        ((*_get_filler_roles(state, role), role) for role in final_roles), key=len
    )


def find_min_cost_repairs(
    roles: Sequence[str | None], initial_state: str, costs: RepairCosts
) -> dict[str, tuple[int, list[Edit]]]:
    """Return the minimum cost and its edits for each reachable end state, given normalized roles.

    Ties are broken deterministically.
    """
    best: dict[str, tuple[int, tuple | None]] = {initial_state: (0, None)}
    for input_role in roles:
        next_best: dict[str, tuple[int, tuple | None]] = {}
        for state, (path_cost, path) in best.items():
            for cost, edit in _iter_candidate_edits(state, input_role, costs):
                if (
                    edit.role not in next_best
                    or path_cost + cost < next_best[edit.role][0]
                ):
                    next_best[edit.role] = (path_cost + cost, (edit, path))
        best = next_best
    return {state: (cost, backtrack(path)) for state, (cost, path) in best.items()}


def backtrack(path: tuple | None) -> list:
    """Return the items in a linked list of (item, previous node) pairs, oldest first."""
    items = []
    while path:
        item, path = path
        items.append(item)
    return items[::-1]


def _iter_candidate_edits(
    state: str, input_role: str | None, costs: RepairCosts
) -> Iterator[tuple[int, Edit]]:
    for role in (USER, ASSISTANT, SYSTEM):
        role_cost = (
            costs.guess if input_role is None else costs.relabel * (role != input_role)
        )
        if role != SYSTEM or state == START:
            inserted = _get_filler_roles(state, role)
            yield role_cost + costs.insert * len(inserted), Edit(role, False, inserted)
        if role == state:
            yield role_cost + costs.merge, Edit(role, True, ())


def _get_filler_roles(state: str, role: str) -> tuple[str, ...]:
    return () if role in ALLOWED_NEXT_ROLES[state] else ALLOWED_NEXT_ROLES[state][-1:]
