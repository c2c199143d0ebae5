"""Deduplication and batching for harvested tables, which hold one row for each time an item was fetched."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertalk.functions import ColumnOrName


def keep_latest(rows: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Deduplicate by `keys`, keeping the row with the highest `order` value.

    Uses an aggregation instead of a window so that duplicates are combined before the shuffle.
    """
    latest_values = [
        F.expr(f"max_by(`{name}`, `{order}`) AS `{name}`")
        for name in rows.columns
        if name not in keys
    ]
    return rows.groupBy(*keys).agg(*latest_values).select(*rows.columns)


def get_latest_fetch(fetches: DataFrame, key: str, *columns: ColumnOrName) -> DataFrame:
    """Return `key` and `columns` from each item's latest fetch.

    Columns are projected first to reduce shuffle size, e.g. shuffling a tweet's hashtags instead of its full text.
    """
    return keep_latest(
        fetches.select(key, "fetched_at", *columns), [key], "fetched_at"
    ).drop("fetched_at")


def split_by_fetch_time(fetches: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split rows by `fetched_at` into at most `num_batches` batches of similar size, oldest first.

    A backfill that merges the batches sequentially loses at most one batch of work if interrupted.
    """
    if num_batches < 2:
        return [fetches]
    fetched_at = F.col("fetched_at")
    quantiles = F.percentile_approx(
        fetched_at,
        [index / num_batches for index in range(1, num_batches)],
        accuracy=100,
    )
    cutoffs = fetches.agg(quantiles.cast("array<string>")).first()[0] or ()
    cutoff_filters = [
        fetched_at >= F.lit(cutoff).cast("timestamp_ntz")
        for cutoff in dict.fromkeys(cutoffs)
    ]
    return [
        fetches.filter(start & ~end)
        for start, end in pairwise([F.lit(True), *cutoff_filters, F.lit(False)])
    ]
