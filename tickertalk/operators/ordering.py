"""Distributed window operations for groups that are too large for a single task.

A standard window sends all rows of a key to one task. Here rows are range-partitioned, sorted and
split into fixed-size blocks, so a window partition never holds more than one block, regardless of
key or time skew. The ordering columns must uniquely identify a row.
"""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickertalk.functions import ColumnOrName
from tickertalk.workspace import materialize

BLOCK_ROWS = 32_768

# monotonically_increasing_id() stores the row counter in this many low bits and the partition id above them.
_COUNTER_BITS = 33


def calendar_window() -> WindowSpec:
    """Return a window ordered by `day`, with null days in a separate partition. One row per day keeps it small."""
    return Window.partitionBy(F.isnull("day")).orderBy("day")


def with_global_row_number(
    rows: DataFrame, order: Sequence[ColumnOrName], name: str
) -> DataFrame:
    """Sort rows by `order` and add a global row number starting at 1.

    Only the per-partition row counts are collected to the driver.
    """
    sorted_rows = _sort_with_ids(rows, order)
    partition_id = F.shiftright("_id", _COUNTER_BITS).cast("int")
    sizes = dict(sorted_rows.groupBy(partition_id).count().collect())
    partition_starts = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=1
    )
    offsets = ", ".join(
        f"{start - (index << _COUNTER_BITS)}L"
        for index, start in enumerate(partition_starts)
    )
    return sorted_rows.withColumn(
        name, F.col("_id") + F.expr(f"array({offsets})")[partition_id]
    ).drop("_id")


def apply_bounded_window(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    transform: Callable[[DataFrame, WindowSpec], DataFrame],
    before: int = 0,
    after: int = 0,
) -> DataFrame:
    """Compute the equivalent of `transform(rows, Window.partitionBy(keys).orderBy(order))` for groups of any size.

    `transform` adds columns that depend on at most `before` preceding and `after` following rows. Each block
    is padded with that many rows from adjacent blocks, and the overlapping rows are dropped afterwards.
    `transform` may also read `_position`, a consecutive global row number.
    """
    numbered = with_global_row_number(rows, [*keys, order], "_position")
    block_ids_sql = f"sequence((_position - {after}) div {BLOCK_ROWS}, (_position + {before}) div {BLOCK_ROWS})"
    blocks = numbered.withColumn("_block", F.explode(F.expr(block_ids_sql)))
    transformed = transform(
        blocks, Window.partitionBy("_block", *keys).orderBy("_position")
    )
    return transformed.filter(f"_block = _position div {BLOCK_ROWS}").drop(
        "_block", "_position"
    )


def with_lag(
    rows: DataFrame, keys: Sequence[str], order: str, **columns: ColumnOrName
) -> DataFrame:
    """Add the previous row's values of `columns` within each key, or null for the key's first row."""

    def add_lag_columns(block: DataFrame, window: WindowSpec) -> DataFrame:
        return block.withColumns(
            {name: F.lag(value).over(window) for name, value in columns.items()}
        )

    return apply_bounded_window(rows, keys, order, add_lag_columns, before=1)


def with_lead(
    rows: DataFrame, keys: Sequence[str], order: str, **columns: ColumnOrName
) -> DataFrame:
    """Add the next row's values of `columns` within each key, or null for the key's last row."""

    def add_lead_columns(block: DataFrame, window: WindowSpec) -> DataFrame:
        return block.withColumns(
            {name: F.lead(value).over(window) for name, value in columns.items()}
        )

    return apply_bounded_window(rows, keys, order, add_lead_columns, after=1)


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **aggregates: tuple[Callable[[str], Column], Column],
) -> DataFrame:
    """Add running aggregates over all preceding rows within each key, or null for the key's first row.

    Specify each aggregate as `name=(function, value)`. The function must be able to merge its own partial
    results, like `F.sum`, `F.min` and `F.max`, because each block starts with a seed row holding the
    aggregate of all preceding blocks.
    """

    def aggregate_preceding(
        partition_cols: Sequence[str], order_col: str
    ) -> dict[str, Column]:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return {
            name: function(name).over(window)
            for name, (function, _) in aggregates.items()
        }

    blocks = _sort_with_ids(rows, [*keys, *order]).withColumns(
        {
            "_block": F.expr(f"_id div {BLOCK_ROWS}"),
            **{name: value for name, (_, value) in aggregates.items()},
        }
    )
    seeds = (
        blocks.groupBy(*keys, "_block")
        .agg(
            *(function(name).alias(name) for name, (function, _) in aggregates.items())
        )
        .withColumns({**aggregate_preceding(keys, "_block"), "_id": F.lit(-1)})
    )
    seeded = blocks.unionByName(seeds, allowMissingColumns=True)
    return (
        seeded.withColumns(aggregate_preceding(["_block", *keys], "_id"))
        .filter("_id >= 0")
        .drop("_block", "_id")
    )


def _sort_with_ids(rows: DataFrame, order: Sequence[ColumnOrName]) -> DataFrame:
    """Sort rows and add a monotonically increasing `_id`.

    Range partition boundaries are randomly sampled, so the ids are only stable after checkpointing.
    """
    sorted_rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return materialize(sorted_rows.withColumn("_id", F.monotonically_increasing_id()))
