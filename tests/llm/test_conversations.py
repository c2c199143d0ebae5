"""Tests for conversation repair. All chat turns are synthetic, and many are deliberately corrupted."""

import hashlib
import re

import pytest

from tests.llm.corpora import with_conflicting_columns
from tests.llm.dialogues import reference_report
from tests.support import (
    UNSCALABLE_PLAN_PATTERN,
    assert_same_rows,
    create_df,
    get_physical_plan,
    collect_tuples,
)
from tickertalk.llm.agenda import (
    END,
    START,
    EditCosts,
    block_axioms,
    compute_crossings,
    min_weight_derivations,
)
from tickertalk.llm.conversations import (
    conversation_report,
    repair_conversations,
    repaired_turns,
)

SCHEMA = "conv_id long, turn long, role string, text string"
ROLES = ["user"] * 4 + ["assistant"] * 4 + ["system", "system", "tool", "admin", ""]


def random_turns(rng, count: int) -> list[tuple]:
    endings = [".", ".", ".", "!", "? \n", "", "\xa0"]
    messages = [
        f"turn {rng.randrange(count + 2)}{rng.choice(endings)}"
        for _ in range(9 * count)
    ] + ["", " \t"] * count
    return [
        (rng.choice([None, *range(2 * count)]), rng.choice(ROLES), rng.choice(messages))
        for _ in range(count)
    ]


def test_agenda_yields_unique_items_in_weight_order():
    items, weights = zip(
        *min_weight_derivations(EditCosts().row_axioms("suuaau", "-t-d-b"), [START])
    )
    assert list(weights) == sorted(weights) and len(set(items)) == len(items)


@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(2, 1, 1, 0), EditCosts(9, 9, 1)]
)
def test_blockwise_repair_matches_single_block_repair(rng, costs):
    for _ in range(150):
        initials, faults = "".join(rng.choices("suuuaaa", k=12)), "".join(
            rng.choices("-----bdt", k=12)
        )
        blocks = [
            (initials[start : start + 3], faults[start : start + 3])
            for start in range(0, 12, 3)
        ]
        crossings = [compute_crossings(costs.row_axioms(*block), 3) for block in blocks]
        _, mid_state, _ = costs.route(
            [
                compute_crossings(block_axioms(half), 2)
                for half in (crossings[:2], crossings[2:])
            ],
            START,
            END,
        )
        states = (
            costs.route(crossings[:2], START, mid_state)
            + costs.route(crossings[2:], mid_state, END)[1:]
        )
        block_repairs = [
            costs.repair(*block, *states[index : index + 2])
            for index, block in enumerate(blocks)
        ]
        block_costs, audits, _ = zip(*block_repairs)
        assert (sum(block_costs), "".join(audits)) == costs.repair(initials, faults)[:2]


@pytest.mark.usefixtures("fragmented")
@pytest.mark.parametrize("block_rows", [512, 2])
def test_reports_match_brute_force_search(spark, rng, executed_plans, block_rows):
    conversations = {
        conv_id: random_turns(rng, 1 + conv_id % 7)
        for conv_id in range(400 if block_rows > 2 else 21)
    }
    turns_df = create_df(
        spark,
        SCHEMA,
        [(conv_id, *row) for conv_id, rows in conversations.items() for row in rows],
    )
    report_df = conversation_report(
        repair_conversations(turns_df.repartition(3), block_rows=block_rows)
    )
    assert_same_rows(
        report_df,
        [(conv_id, *reference_report(rows)) for conv_id, rows in conversations.items()],
    )
    assert not UNSCALABLE_PLAN_PATTERN.search(
        "\n".join([*executed_plans, get_physical_plan(report_df)])
    )


def test_skewed_conversation_splits_into_bounded_blocks_with_same_result(spark, rng):
    rows = [
        (None, *row)
        for row in [*random_turns(rng, 900), *[(5, "user", "Again.")] * 900]
    ]
    turns_df = create_df(spark, SCHEMA, [*rows, (1, 0, "user", "Alone.")]).repartition(
        3
    )
    split_df, unsplit_df = (
        repair_conversations(turns_df, block_rows=size) for size in (32, 2000)
    )
    assert max(len(row.audit.replace("I", "")) for row in split_df.collect()) <= 32
    assert_same_rows(
        conversation_report(split_df), collect_tuples(conversation_report(unsplit_df))
    )
    roles = (
        repaired_turns(split_df).orderBy("part", "position").select("role").collect()
    )
    assert re.fullmatch("s?(ua){100,}", "".join(role[0] for (role,) in roles))


def test_repair_preserves_text_and_marks_inserted_turns(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Why?"),
        (1, 3, "user", "How?"),
        (1, 4, "user", " "),
    ]
    repaired_df = repair_conversations(
        create_df(spark, SCHEMA, rows), EditCosts(rerole=9, delete=9, insert=1)
    )
    inserted_turn = (None, "assistant", "")
    assert collect_tuples(repaired_df.select("gaps", "cost", "audit")) == [
        (1, 11, "KKIKDI")
    ]
    assert collect_tuples(
        repaired_turns(repaired_df).orderBy("position").select("turn", "role", "text")
    ) == [rows[0][1:], rows[1][1:], inserted_turn, rows[2][1:], inserted_turn]


def test_repair_handles_edge_case_rows(spark):
    long_text = "word " * 600_000 + "end."
    rows = [
        (None, None, None, None),
        (1, -(2**63), None, long_text),
        *[(1, 2**63 - 1, "assistant", "Yes.")] * 2,
    ]
    turns_df = with_conflicting_columns(
        create_df(spark, SCHEMA, rows), "conv", "fault", "part", "rows", "cost"
    )
    empty_digest, digest = (
        hashlib.sha256(lines.encode()).hexdigest()
        for lines in ("", f"user:{long_text}\nassistant:Yes.")
    )
    expected = [
        (None, 1, 0, 0, 0, 2, "D", empty_digest),
        (1, 0, 1, 0, 2, 3, "RKD", digest),
    ]
    assert_same_rows(
        conversation_report(repair_conversations(turns_df)).drop("gaps"), expected
    )
    assert conversation_report(repair_conversations(turns_df.limit(0))).count() == 0
