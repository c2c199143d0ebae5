"""Running totals, stored as per-batch deltas."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickertalk.operators.fetches import keep_latest
from tickertalk.operators.joins import lookup_join
from tickertalk.operators.totals import sum_by
from tickertalk.sinks.merged_table import MergedTable
from tickertalk.streaming.revisions import HistoryLookup, start_incremental_merge
from tickertalk.streaming.runtime import LiveTable, Target


def create_totals_table(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    keys: Sequence[str],
    bucket_by: str | None = None,
) -> MergedTable:
    """Create a table that sums 64-bit amounts per key. A key is dropped when all its sums are zero."""
    return MergedTable(
        spark,
        path,
        schema,
        lambda amounts: sum_net_amounts(amounts, keys),
        bucket_by=bucket_by,
    )


def sum_net_amounts(amounts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum amounts per key, dropping keys whose sums are all zero."""
    return sum_by(keys, amounts).filter(
        " OR ".join(f"`{name}` != 0" for name in amounts.columns if name not in keys)
    )


def negate_amounts(amounts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Negate every non-key column, producing rows that retract `amounts`."""
    return amounts.withColumns(
        {name: F.negative(name) for name in amounts.columns if name not in keys}
    )


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first batch that contains it.

    `dropDuplicates` would send all duplicates of a row to one task, whereas partial aggregation collapses them
    before the shuffle. A row is new if all its occurrences have the same batch timestamp.
    """
    grouped = stream.withColumn("_batch_time", F.current_timestamp()).groupBy(
        *stream.columns
    )
    return (
        grouped.agg(F.expr("min(_batch_time) = max(_batch_time) AS _new"))
        .filter("_new")
        .drop("_new")
    )


def maintain_totals(
    stream: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
    keys: Sequence[str],
    target: Target,
) -> LiveTable:
    """Maintain running totals of `aggregate(batch)`, which must return one row per key."""
    empty_batch = stream.sparkSession.createDataFrame([], stream.schema)
    totals = create_totals_table(
        stream.sparkSession,
        f"{target.folder}/totals",
        aggregate(empty_batch).schema,
        keys,
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if not totals.merge(aggregate(batch), batch_id):
            # A replayed batch must still be evaluated so that upstream stateful operators commit their state.
            batch.write.format("noop").mode("append").save()

    return LiveTable(
        [target.for_each_batch(totals, stream, process_batch)], totals.read
    )


def maintain_latest_fetch_totals(
    fetches: DataFrame, id_col: str, keys: Sequence[str], target: Target
) -> LiveTable:
    """Maintain totals per key, counting only the latest fetch of each item.

    `fetches` contains `id_col`, `fetched_at`, the keys and the amounts. Each batch retracts the previous
    contributions of its items and adds their current ones, which may fall under a different key.
    """

    def get_latest(df: DataFrame) -> DataFrame:
        return keep_latest(df, [id_col], "fetched_at")

    def compute_deltas(
        batch: DataFrame, read_history: HistoryLookup, _: int
    ) -> DataFrame:
        previous = get_latest(
            lookup_join(read_history(batch), batch.select(id_col), id_col, "left_semi")
        )
        old, new = (
            df.drop(id_col, "fetched_at")
            for df in (previous, get_latest(previous.unionByName(batch)))
        )
        return sum_net_amounts(new.unionByName(negate_amounts(old, keys)), keys)

    totals = create_totals_table(
        fetches.sparkSession,
        f"{target.folder}/totals",
        fetches.drop(id_col, "fetched_at").schema,
        keys,
    )
    return start_incremental_merge(
        fetches, totals, compute_deltas, target, condense=get_latest, range_by=id_col
    )
