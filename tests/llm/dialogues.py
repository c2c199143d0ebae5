"""Reference implementation of conversation repair, using uniform-cost search over full edit sequences."""

import hashlib
import heapq
import re
from itertools import pairwise

WHITESPACE = " \t\n\v\f\r"


def reference_report(rows: list[tuple]) -> tuple:
    """Return the expected report for one conversation's `(turn, role, text)` rows.

    The report contains counts of gaps, each fault type and illegal role transitions, then the cost, audit and digest.
    """
    rows = sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0, row[1:]))
    turn_numbers = {row[0] for row in rows} - {None}
    messages = [row[1:] for row in rows]
    faults = [
        _detect_fault(message, messages[:index])
        for index, message in enumerate(messages)
    ]
    n_gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    n_illegal_transitions = sum(
        a[:1] + b[:1] not in ("su", "ua", "au") for (a, _), (b, _) in pairwise(messages)
    )
    cost, audit, repaired = _brute_force_repair(messages, faults)
    digest = hashlib.sha256("\n".join(map(":".join, repaired)).encode()).hexdigest()
    return (
        n_gaps,
        *map(faults.count, ("blank", "duplicate", "truncated")),
        n_illegal_transitions,
        cost,
        audit,
        digest,
    )


def _detect_fault(
    message: tuple[str, str], previous_messages: list[tuple]
) -> str | None:
    trimmed = message[1].strip(WHITESPACE)
    if not trimmed:
        return "blank"
    if message in previous_messages:
        return "duplicate"
    return None if trimmed[-1] in ".!?" else "truncated"


def _brute_force_repair(messages: list[tuple], faults: list) -> tuple[int, str, tuple]:
    """Return the cost, audit string and repaired messages of the minimum-cost edit sequence.

    Search paths are never merged, so this takes exponential time but makes no assumptions about the weights.
    """
    frontier = [(0, "", 0, ())]
    while True:
        cost, audit, position, repaired = heapq.heappop(frontier)
        initials = "".join(role[:1] or "?" for role, _ in repaired)
        if position == len(messages) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, repaired
        if not re.fullmatch("s?(ua)*u?", initials):
            continue
        edits = [(5, "I", [(role, "")]) for role in ("user", "assistant")]
        if position < len(messages):
            edits.append((2, "D", []))
            if faults[position] not in ("blank", "duplicate"):
                penalty = 5 if faults[position] else 0
                edits.append((penalty, "K", [messages[position]]))
                edits += [
                    (penalty + 1, "R", [(role, messages[position][1])])
                    for role in ("user", "assistant")
                ]
        for edit_cost, edit, added in edits:
            heapq.heappush(
                frontier,
                (
                    cost + edit_cost,
                    audit + edit,
                    position + (edit != "I"),
                    (*repaired, *added),
                ),
            )
