"""Incremental merges for results that late-arriving rows can invalidate.

History is partitioned by time bucket or ID range, and each batch reads only the partitions it touches.
A row that arrives years late adds only its own partition to the scan, not the years in between.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertalk.functions import ColumnOrName, as_column
from tickertalk.functions.times import SECONDS_PER_DAY
from tickertalk.sinks.merged_table import MergedTable
from tickertalk.streaming.runtime import LiveTable, Target
from tickertalk.workspace import ScratchTable

BUCKET_DAYS = 28

# Returns rows from earlier batches in the same buckets or ID ranges as the given DataFrame.
HistoryLookup = Callable[[DataFrame], DataFrame]


def time_bucket(seconds: ColumnOrName) -> Column:
    """Return the bucket index for a timestamp in epoch seconds."""
    return F.floor(as_column(seconds) / (BUCKET_DAYS * SECONDS_PER_DAY))


def start_incremental_merge(
    stream: DataFrame,
    sink: MergedTable,
    compute_changes: Callable[[DataFrame, HistoryLookup, int], DataFrame],
    target: Target,
    condense: Callable[[DataFrame], DataFrame] = DataFrame.distinct,
    range_by: str | None = None,
) -> LiveTable:
    """Merge `compute_changes(batch, read_history, batch_id)` into `sink` for each batch.

    Input rows are reduced by `condense` and stored in the `seen` history table, which is partitioned by ranges
    of the ID column `range_by` if given, and by `bucket` otherwise.
    """
    partitioning = {"range_by": range_by} if range_by else {"bucket_by": "bucket"}
    history = MergedTable(
        stream.sparkSession,
        f"{target.folder}/seen",
        stream.schema,
        condense,
        **partitioning,
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with ScratchTable(condense(batch)) as staged:
            history.merge(staged.rows, batch_id)
            sink.merge(
                compute_changes(
                    staged.rows, partial(history.changes, batch_id), batch_id
                ),
                batch_id,
            )

    return LiveTable(
        [target.for_each_batch(sink, stream, process_batch)],
        lambda: sink.read().drop("bucket"),
    )
