"""Repair conversations so that each is either empty or an optional system turn followed by user-assistant exchanges.

A row has at most one fault, the first that applies: *blank* (empty or only ASCII whitespace), *duplicate* (same
role and text as an earlier row) or *truncated* (last non-whitespace character is not `.`, `!` or `?`).
Blank and duplicate rows are always dropped. The `agenda` module computes the minimum-cost edits from role initials
and fault codes alone, and Spark applies them to the texts.

Long conversations are split into blocks. The minimum-cost path between each pair of states is computed per block,
combined across groups of blocks, and the optimal boundary states are propagated back down. No task holds more than
one block or group, and the result matches running a single agenda over all rows.
"""

import hashlib
from collections.abc import Callable, Iterator
from functools import cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from tickertalk.functions import evaluate_once
from tickertalk.llm.agenda import (
    BLANK,
    DUPLICATE,
    END,
    SOUND,
    START,
    TRUNCATED,
    EditCosts,
    block_axioms,
    compute_crossings,
)
from tickertalk.llm.documents import WHITESPACE, bind
from tickertalk.operators.joins import lookup_join
from tickertalk.operators.ordering import with_global_row_number
from tickertalk.workspace import ScratchTable

COUNT_COLUMNS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")

_CROSSINGS_TYPE = "array<array<long>>"
_REPAIR_TYPE = (
    "struct<cost: long, audit: string, turns: array<struct<row: int, role: string>>>"
)


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), block_rows: int = 512
) -> DataFrame:
    """Repair conversations given as rows of `conv_id`, `turn`, `role` and `text`; other columns are ignored.

    A conversation of up to `block_rows` rows yields one row with `part` 0; a longer one yields several with
    increasing positive part numbers. Each part has its `repaired` turns, the `audit` and `cost` of its edits, and
    counts of `blank`, `duplicate` and `truncated` rows, `gaps` in the turn numbers, and `illegal` role transitions.
    Use `repaired_turns` and `conversation_report` to convert the parts to flat tables.

    Rows are ordered by turn (nulls first), role and text. Cost ties are broken by the smallest audit string.
    A null role or text is treated as empty, and rows with a null id form one conversation. Repeated rows count as
    duplicates. Empty input returns no rows. The texts of one block must fit in a task's memory.
    """
    if block_rows < 2:
        raise ValueError("a block must hold at least two rows")
    rows = _with_faults(turns)
    sizes = rows.groupBy("conv").count().where(F.col("count") > block_rows)
    long_convs = ScratchTable(sizes.select("conv"), conversations=F.count("*"))
    if not long_convs.measured["conversations"]:
        return _repair_blocks(_to_single_blocks(rows), costs)
    single_blocks = _to_single_blocks(
        lookup_join(rows, long_convs.rows, "conv", "left_anti")
    )
    split_blocks = _split_long_conversations(
        lookup_join(rows, long_convs.rows, "conv", "left_semi"), costs, block_rows
    )
    return _repair_blocks(single_blocks, costs).unionByName(
        _repair_blocks(split_blocks, costs)
    )


def repaired_turns(parts: DataFrame) -> DataFrame:
    """Explode into `conv_id`, `role`, `text` and original `turn` (null if inserted), sortable by `part`, `position`."""
    return parts.selectExpr(
        "conv_id", "part", "posexplode(repaired) AS (position, own)"
    ).select("conv_id", "part", "position", "own.*")


def conversation_report(parts: DataFrame) -> DataFrame:
    """Summarise each `conv_id` with `COUNT_COLUMNS`, the full `audit` and `repaired_sha256` of its `role:text` lines.

    The hash must be computed sequentially, so the parts of a long conversation are streamed in order.
    """
    lines = F.transform(
        "repaired", lambda turn: F.concat(turn.role, F.lit(":"), turn.text)
    )
    rendered = parts.select(
        "conv_id",
        "part",
        *COUNT_COLUMNS,
        "audit",
        F.array_join(lines, "\n").alias("lines"),
    )
    single_part = (
        rendered.where("part = 0")
        .withColumn("repaired_sha256", F.sha2("lines", 256))
        .drop("part", "lines")
    )
    arrow_schema = to_arrow_schema(single_part.schema)

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for conv_id, conv_parts in groupby(
            (part for batch in batches for part in batch.to_pylist()),
            itemgetter("conv_id"),
        ):
            totals, audits, digest, separator = (
                dict.fromkeys(COUNT_COLUMNS, 0),
                [],
                hashlib.sha256(),
                "",
            )
            for part in conv_parts:
                totals = {name: total + part[name] for name, total in totals.items()}
                audits.append(part["audit"])
                if part["lines"]:
                    digest.update((separator + part["lines"]).encode())
                    separator = "\n"
            summary = {
                "conv_id": conv_id,
                **totals,
                "audit": "".join(audits),
                "repaired_sha256": digest.hexdigest(),
            }
            yield pa.RecordBatch.from_pylist([summary], arrow_schema)

    sorted_parts = (
        rendered.where("part > 0")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return single_part.unionByName(
        sorted_parts.mapInArrow(summarise, single_part.schema)
    )


def _with_faults(turns: DataFrame) -> DataFrame:
    """Flag blank and truncated rows in `fault`, and wrap the id in a struct `conv` as a null-safe join key."""
    role, text = (
        F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text")
    )
    last_char = F.right(F.rtrim(text, F.lit(WHITESPACE)), F.lit(1))
    fault = (
        F.when(last_char.isin(*".!?"), SOUND)
        .when(last_char == "", BLANK)
        .otherwise(TRUNCATED)
    )
    columns = (
        F.struct(F.col("conv_id").alias("id")),
        F.col("turn").cast("long"),
        role,
        text,
        fault,
    )
    return turns.select(*columns).toDF("conv", "turn", "role", "text", "fault")


def _to_single_blocks(rows: DataFrame) -> DataFrame:
    """Collect each conversation into one block from `START` to `END` and flag its duplicates."""

    def flag_duplicates(dedup_keys: Column) -> Column:
        def resolve_fault(row: Column, index: Column) -> Column:
            is_duplicate = F.array_position(dedup_keys, dedup_keys[index]) <= index
            return F.when((row.fault != BLANK) & is_duplicate, DUPLICATE).otherwise(
                row.fault
            )

        return F.transform(
            "rows", lambda row, index: row.withField("fault", resolve_fault(row, index))
        )

    blocks = rows.groupBy("conv").agg(
        F.expr("sort_array(collect_list(struct(turn, role, text, fault))) AS rows")
    )
    boundary_columns = {
        "part": F.lit(0).cast("long"),
        "entry": F.lit(START),
        "exit": F.lit(END),
    }
    previous_columns = {
        "previous_turn": F.lit(None).cast("long"),
        "previous_initial": F.lit(""),
    }
    blocks = blocks.withColumn(
        "rows",
        evaluate_once(bind(F.arrays_zip("rows.role", "rows.text"), flag_duplicates)),
    )
    return _with_role_and_fault_codes(blocks).withColumns(
        boundary_columns | previous_columns
    )


def _with_role_and_fault_codes(blocks: DataFrame) -> DataFrame:
    """Add the agenda's inputs, `initials` and `faults`, as strings with one character per element of `rows`."""
    initials = F.transform("rows.role", lambda role: F.rpad(role, 1, "?"))
    return blocks.withColumns(
        {
            "initials": F.array_join(initials, ""),
            "faults": F.array_join("rows.fault", ""),
        }
    )


def _split_long_conversations(
    rows: DataFrame, costs: EditCosts, block_rows: int
) -> DataFrame:
    """Split conversations into blocks, each with entry and exit states and the previous row's turn and role initial."""
    # The row id lets range partitioning spread identical rows across tasks.
    with ScratchTable(
        rows.withColumn("row", F.monotonically_increasing_id())
    ) as scratch:
        numbered = with_global_row_number(
            scratch.rows, ["conv", "turn", "role", "text", "row"], "position"
        )
    hashed = numbered.withColumn("digest", F.unhex(F.sha2("text", 256)))
    dedup_keys = ["conv", "role", "digest"]
    joined = lookup_join(
        hashed,
        hashed.groupBy(*dedup_keys).agg(F.min("position").alias("first")),
        dedup_keys,
    )
    fault = F.when(
        (F.col("fault") != BLANK) & F.expr("position > first"), DUPLICATE
    ).otherwise(F.col("fault"))
    grouped = joined.withColumn("fault", fault).groupBy(
        "conv", F.expr(f"1 + position div {block_rows} AS part")
    )
    collected = grouped.agg(
        F.expr(
            "sort_array(collect_list(struct(position, turn, role, text, fault))) AS rows"
        )
    )
    blocks = ScratchTable(_with_role_and_fault_codes(collected)).rows

    crossings_udf = _make_arrow_udf(
        lambda initials, faults: compute_crossings(
            costs.row_axioms(initials, faults), len(faults)
        ),
        _CROSSINGS_TYPE,
    )
    states = _resolve_boundary_states(
        blocks.select(
            "conv", "part", crossings_udf("initials", "faults").alias("ways")
        ),
        costs,
        block_rows,
    )
    last_rows = blocks.selectExpr(
        "conv",
        "part + 1 AS part",
        "array_max(rows.turn) AS previous_turn",
        "right(initials, 1) AS previous_initial",
    )
    return blocks.join(
        states.join(last_rows, ["conv", "part"], "left"), ["conv", "part"]
    )


def _resolve_boundary_states(
    blocks: DataFrame, costs: EditCosts, group_size: int
) -> DataFrame:
    """Return the minimum-cost `entry` and `exit` states per `conv` and `part`, given the transitions in `ways`."""
    blocks = ScratchTable(blocks).rows
    is_root = (
        blocks.groupBy("conv").count().where(F.col("count") > group_size).isEmpty()
    )
    group_expr = "0" if is_root else f"part div {group_size}"
    members = blocks.selectExpr(
        "conv", f"{group_expr} AS part", "struct(part, ways) AS own"
    )
    groups = members.groupBy("conv", "part").agg(
        F.sort_array(F.collect_list("own")).alias("members")
    )
    if is_root:
        groups = groups.withColumns({"entry": F.lit(START), "exit": F.lit(END)})
    else:
        crossings_udf = _make_arrow_udf(
            lambda crossings: compute_crossings(
                block_axioms(crossings), len(crossings)
            ),
            _CROSSINGS_TYPE,
        )
        group_states = _resolve_boundary_states(
            groups.select("conv", "part", crossings_udf("members.ways").alias("ways")),
            costs,
            group_size,
        )
        groups = groups.join(group_states, ["conv", "part"])
    routed = groups.withColumn(
        "states",
        _make_arrow_udf(costs.route, "array<int>")("members.ways", "entry", "exit"),
    )
    return routed.selectExpr(
        "conv", "states", "posexplode(members.part) AS (index, part)"
    ).selectExpr("conv", "part", "states[index] AS entry", "states[index + 1] AS exit")


def _repair_blocks(blocks: DataFrame, costs: EditCosts) -> DataFrame:
    def build_repaired_turn(turn: Column) -> Column:
        row = F.get("rows", turn.row)
        role = F.coalesce(turn.role, row.role)
        text = F.coalesce(row.text, F.lit(""))
        return F.struct(row.turn.alias("turn"), role.alias("role"), text.alias("text"))

    def count_missing_turns(turn_numbers: Column) -> Column:
        expected_count = (
            F.array_max(turn_numbers).cast("decimal(20)")
            - F.array_min(turn_numbers)
            + 1
        )
        return F.coalesce(
            (expected_count - F.size(turn_numbers)).try_cast("long"), F.lit(0)
        )

    counts = (
        bind(
            F.array_distinct(
                F.array_compact(F.array_append("rows.turn", F.col("previous_turn")))
            ),
            count_missing_turns,
        ),
        *(
            F.regexp_count("faults", F.lit(fault))
            for fault in (BLANK, DUPLICATE, TRUNCATED)
        ),
        F.regexp_count(
            F.concat_ws("", "previous_initial", "initials"),
            F.lit("(?s)(?!su|ua|au).(?=.)"),
        ),
        F.col("repair.cost"),
    )
    repair = _make_arrow_udf(costs.repair, _REPAIR_TYPE, cache)(
        "initials", "faults", "entry", "exit"
    )
    return blocks.withColumn("repair", evaluate_once(repair)).select(
        F.col("conv.id").alias("conv_id"),
        "part",
        *(
            count.cast("long").alias(name)
            for name, count in zip(COUNT_COLUMNS, counts, strict=True)
        ),
        "repair.audit",
        F.transform("repair.turns", build_repaired_turn).alias("repaired"),
    )


def _make_arrow_udf(
    func: Callable, return_type: str, batch_decorator: Callable = lambda func: func
) -> Callable[..., Column]:
    """Wrap the row-wise `func` as an Arrow UDF. Only its argument columns leave the JVM."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.array(
            list(
                map(batch_decorator(func), *(column.to_pylist() for column in columns))
            ),
            arrow_type,
        )

    return F.arrow_udf(apply, return_type)
