"""Minimum-cost conversation repair using the lightest derivation algorithm (Knuth, 1977).

An *item* states that the steps between two positions can be edited to transition from one dialogue state to
another. Single edits are the axioms, and one inference rule combines two adjacent items:

    [0, j, p, r] : (c, a)    [j, k, r, q] : (d, b)    gives    [0, k, p, q] : (c + d, a b)

Weights are compared by cost, then by *edit script*, a string with one letter per edit. A consequent never weighs
less than the item it extends. Its weight is also monotonic in that item's weight, since two scripts with the same
item and cost are never prefixes of each other. An item therefore has its minimum weight when first popped from
the agenda.

A step is either a row or a block of rows whose minimum-weight items have already been derived.
"""

import heapq
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT, END = range(5)

# Transition table: state -> (expected role, next state). A system turn is also allowed, but only at the start.
NEXT_TURN = {
    START: ("user", AFTER_USER),
    AFTER_SYSTEM: ("user", AFTER_USER),
    AFTER_USER: ("assistant", AFTER_ASSISTANT),
    AFTER_ASSISTANT: ("user", AFTER_USER),
}
REQUIRED_TURNS = {START: 0, AFTER_SYSTEM: 2, AFTER_USER: 1, AFTER_ASSISTANT: 0}

SOUND, BLANK, DUPLICATE, TRUNCATED = "-bdt"
DELETE, INSERT, KEEP, REROLE = "DIKR"


class Item(NamedTuple):
    start: int
    end: int
    entry: int
    exit: int


Weight = tuple[int, str]
Axioms = Iterable[tuple[Item, Weight]]

# The entry state, exit state and cost of each item that spans a block, sorted by edit script.
Crossings = Sequence[Sequence[int]]


def min_weight_derivations(
    axioms: Axioms, entry_states: Iterable[int]
) -> Iterator[tuple[Item, Weight]]:
    """Yield each item starting at position 0 in one of `entry_states` with its minimum weight, lowest first."""
    axioms_by_start = defaultdict(list)
    for axiom, weight in axioms:
        axioms_by_start[axiom.start, axiom.entry].append((axiom, weight))
    agenda = sorted(((0, ""), Item(0, 0, state, state)) for state in entry_states)
    finalised = set()
    while agenda:
        (cost, edit_script), item = heapq.heappop(agenda)
        if item in finalised:
            continue
        finalised.add(item)
        yield item, (cost, edit_script)
        for axiom, (step_cost, step_edits) in axioms_by_start[item.end, item.exit]:
            consequent = Item(item.start, axiom.end, item.entry, axiom.exit)
            if consequent not in finalised:
                heapq.heappush(
                    agenda, ((cost + step_cost, edit_script + step_edits), consequent)
                )


def compute_crossings(axioms: Axioms, num_steps: int) -> Crossings:
    """Return the minimum cost of spanning all steps for each reachable pair of entry and exit states."""
    spanning = (
        result
        for result in min_weight_derivations(axioms, NEXT_TURN)
        if result[0].end == num_steps
    )
    return [
        (item.entry, item.exit, cost)
        for item, (cost, _) in sorted(spanning, key=lambda result: result[1][1])
    ]


def block_axioms(blocks: Sequence[Crossings]) -> Axioms:
    """Yield axioms that treat each block as one step, replacing edit scripts with ranks to keep weights short.

    An insertion belongs to the following row, so a block's edit scripts are never prefixes of each other and
    ranks order complete derivations exactly as the scripts would.
    """
    for position, block in enumerate(blocks):
        for rank, (entry_state, exit_state, cost) in enumerate(block):
            yield Item(position, position + 1, entry_state, exit_state), (
                cost,
                chr(rank),
            )


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit. Keeping a row is free; a truncated row adds the `truncated` penalty unless deleted."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self):
        if self.insert < 1 or min(self.rerole, self.delete, self.truncated) < 0:
            raise ValueError(
                "an insertion must cost something, and no edit less than nothing"
            )

    def row_axioms(self, role_codes: str, defects: str) -> Axioms:
        """Yield an axiom for every possible single edit, given each row's role initial and defect code."""
        for row, (role_code, defect) in enumerate(
            zip(role_codes, defects, strict=True)
        ):
            can_keep = defect in (SOUND, TRUNCATED)
            penalty = self.truncated * (defect == TRUNCATED)
            if can_keep and role_code == "s":
                yield Item(row, row + 1, START, AFTER_SYSTEM), (penalty, KEEP)
            for state, (role, next_state) in NEXT_TURN.items():
                yield Item(row, row, state, next_state), (self.insert, INSERT)
                yield Item(row, row + 1, state, state), (self.delete, DELETE)
                if can_keep:
                    weight = (
                        (penalty, KEEP)
                        if role_code == role[0]
                        else (penalty + self.rerole, REROLE)
                    )
                    yield Item(row, row + 1, state, next_state), weight

    def derive(self, axioms: Axioms, goal: Item) -> Weight:
        """Return the minimum weight of `goal`, including inserting any missing turns if it ends the conversation."""
        end_axioms = [
            (
                Item(goal.end, goal.end, state, END),
                (missing_turns * self.insert, missing_turns * INSERT),
            )
            for state, missing_turns in REQUIRED_TURNS.items()
        ]
        return next(
            weight
            for item, weight in min_weight_derivations(
                [*axioms, *end_axioms], [goal.entry]
            )
            if item == goal
        )

    def repair(
        self,
        role_codes: str,
        defects: str,
        entry_state: int = START,
        exit_state: int = END,
    ) -> tuple[int, str, list]:
        """Return the cost, edit script and resulting turns of the minimum-cost repair.

        Each turn is a pair of its source row (None if inserted) and its new role (None if unchanged).
        """
        cost, edit_script = self.derive(
            self.row_axioms(role_codes, defects),
            Item(0, len(role_codes), entry_state, exit_state),
        )
        turns = []
        row_indices = iter(range(len(role_codes)))
        state = entry_state
        for edit in edit_script:
            row = None if edit == INSERT else next(row_indices)
            if edit != DELETE:
                role, state = (
                    ("system", AFTER_SYSTEM)
                    if edit == KEEP and role_codes[row] == "s"
                    else NEXT_TURN[state]
                )
                turns.append((row, None if edit == KEEP else role))
        return cost, edit_script, turns

    def route(
        self, blocks: Sequence[Crossings], entry_state: int, exit_state: int
    ) -> list[int]:
        """Return the state at each block boundary, including both ends, in the minimum-weight derivation."""
        _, ranks = self.derive(
            block_axioms(blocks), Item(0, len(blocks), entry_state, exit_state)
        )
        return [
            *(block[ord(rank)][0] for block, rank in zip(blocks, ranks)),
            exit_state,
        ]
