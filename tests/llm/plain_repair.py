"""Reference conversation repair using uniform-cost search over edits, used to verify the Spark operator."""

from __future__ import annotations

import hashlib
import heapq
import re
from itertools import pairwise


def detect_faults(turns: list[tuple]) -> list[str | None]:
    """Return the fault type of each ``(turn, role, text)`` tuple, or None if it has no fault."""
    faults, seen = [], set()
    for _, role, text in turns:
        last_char = text.rstrip(" \t\n\x0b\x0c\r")[-1:]
        checks = {
            "blank": not last_char,
            "duplicate": (role, text) in seen,
            "truncated": last_char not in ".!?",
        }
        faults.append(next(filter(checks.get, checks), None))
        seen.add((role, text))
    return faults


def find_min_cost_repair(
    turns: list[tuple], faults: list[str | None]
) -> tuple[int, str, tuple[str, ...]]:
    """Return the best repair's cost, audit string and lines. Partial repairs are expanded by cost, then audit string."""
    frontier, visited = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, position, role_initials, lines = heapq.heappop(frontier)
        if (
            not re.fullmatch("s?(ua)*u?", role_initials)
            or (position, role_initials[-1:], len(audit)) in visited
        ):
            continue
        visited.add((position, role_initials[-1:], len(audit)))
        if position == len(turns) and re.fullmatch("(s?(ua)+)?", role_initials):
            return cost, audit, lines
        edits = [("I", 2, role, "") for role in ("user", "assistant")]
        if position < len(turns):
            heapq.heappush(
                frontier, (cost + 3, audit + "D", position + 1, role_initials, lines)
            )
            (_, original_role, text), truncation_penalty = (
                turns[position],
                faults[position] == "truncated",
            )
            if faults[position] in (None, "truncated"):
                edits.append(("K", truncation_penalty, original_role or "?", text))
                edits += [
                    ("R", 2 + truncation_penalty, role, text)
                    for role in ("user", "assistant")
                ]
        for edit, edit_cost, role, text in edits:
            entry = (
                cost + edit_cost,
                audit + edit,
                position + (edit != "I"),
                role_initials + role[0],
                (*lines, f"{role}:{text}"),
            )
            heapq.heappush(frontier, entry)


def build_report(turns: list[tuple]) -> tuple:
    """Return a conversation's metrics, audit string and digest. Turns are ``(turn, role, text)`` with non-null role and text."""
    turns = sorted(
        turns, key=lambda turn: (turn[0] is not None, turn[0] or 0, *turn[1:])
    )
    faults = detect_faults(turns)
    turn_numbers = {number for number, _, _ in turns} - {None}
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    illegal_transitions = sum(
        a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in pairwise(turns)
    )
    cost, audit, lines = find_min_cost_repair(turns, faults)
    fault_counts = map(faults.count, ("blank", "duplicate", "truncated"))
    return (
        gaps,
        *fault_counts,
        illegal_transitions,
        cost,
        audit,
        hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    )
