"""The grammar of a well-formed conversation and the edit costs of repairing its turns, as a trellis.

A conversation is empty, or an optional system turn followed by one or more user/assistant turn
pairs. Roles are identified by their first letter.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

import numpy as np

from tillworks.llm.viterbi import Trellis

KEEP, REROLE, DELETE, INSERT = "KRDI"
ROLE_INITIALS = "sua"
VALID_ROLE_PAIRS = ("su", "ua", "au")

# A turn's symbol is 0 for an unknown role, otherwise 1 + its index in ROLE_INITIALS, plus TRUNCATED if truncated.
# DOOMED marks a turn that must be deleted. END follows a conversation's last turn and resets to the start state.
TRUNCATED, DOOMED, END = 4, 8, 9

_START, _AFTER_SYSTEM, _AFTER_USER, _AFTER_ASSISTANT = _STATES = range(4)
_TRANSITIONS = {
    (_START, "s"): _AFTER_SYSTEM,
    (_START, "u"): _AFTER_USER,
    (_AFTER_SYSTEM, "u"): _AFTER_USER,
    (_AFTER_USER, "a"): _AFTER_ASSISTANT,
    (_AFTER_ASSISTANT, "u"): _AFTER_USER,
}
# The edit sequences that can be optimal at one symbol, sorted by audit string. "", "I" and "II" apply to END.
_MOVES = ("", "D", "I", "II", "IK", "IR", "K", "R")


@dataclass(frozen=True)
class EditCosts:
    """The integer cost of each edit, and the penalty for retaining a truncated turn."""

    rerole: int = 2
    delete: int = 3
    insert: int = 2
    truncated: int = 1

    def __post_init__(self):
        if min(self.rerole, self.delete, self.insert) < 1 or self.truncated < 0:
            raise ValueError(
                f"An edit must cost more than keeping a turn, unlike in {self}"
            )


class Move(NamedTuple):
    """The ``edits`` at one symbol, each with the ``role`` it assigns, their total ``cost`` and the ``target`` state."""

    edits: list[dict[str, str | None]]
    cost: int
    target: int


def moves(costs: EditCosts) -> list[Move | None]:
    """Return the move for each trellis cell, ordered by symbol, state and edit sequence; None where disallowed."""
    return [
        _build_move(*cell, costs) for cell in product(range(END + 1), _STATES, _MOVES)
    ]


def build_trellis(costs: EditCosts) -> Trellis:
    """Build a trellis from the costs and target states of ``moves``."""
    cells = np.array([move[1:] if move else (np.inf, _START) for move in moves(costs)])
    move_costs, targets = cells.T.reshape(2, END + 1, len(_STATES), len(_MOVES))
    return Trellis(move_costs, targets.astype(np.int64))


def _build_move(
    symbol: int, state: int, edit_codes: str, costs: EditCosts
) -> Move | None:
    if (
        (symbol == END) != (not edit_codes.strip(INSERT))
        or symbol == DOOMED
        and edit_codes != DELETE
    ):
        return None
    penalty = costs.truncated * (symbol >= TRUNCATED)
    cost_by_edit = {
        KEEP: penalty,
        REROLE: costs.rerole + penalty,
        DELETE: costs.delete,
        INSERT: costs.insert,
    }
    edits = []
    for edit in edit_codes:
        role = (
            None
            if edit in (KEEP, DELETE)
            else "assistant" if state == _AFTER_USER else "user"
        )
        if edit != DELETE:
            state = _TRANSITIONS.get(
                (state, role[0] if role else f"?{ROLE_INITIALS}"[symbol % TRUNCATED])
            )
        edits.append({"edit": edit, "role": role})
    if symbol == END:
        state = _START if state in (_START, _AFTER_ASSISTANT) else None
    return (
        None
        if state is None
        else Move(edits, sum(map(cost_by_edit.get, edit_codes)), state)
    )
