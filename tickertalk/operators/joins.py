"""Joins that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertalk.operators.ordering import with_running_aggregates


def lookup_join(
    facts: DataFrame, lookup: DataFrame, key: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed `facts` to a `lookup` table of any size with few rows per key.

    Spark broadcasts the lookup if it is small enough, and otherwise splits the skewed fact partitions.
    AQE skew handling requires a shuffle directly before both join inputs, which a lookup already
    aggregated on `key` would skip. Null-safe equality hashes differently and so forces that shuffle.
    Null keys still never match.
    """
    key_aliases = {
        name: f"_lookup_{name}" for name in ([key] if isinstance(key, str) else key)
    }
    has_key = " AND ".join(f"`{name}` IS NOT NULL" for name in key_aliases)
    condition = F.expr(
        " AND ".join(f"`{name}` <=> `{alias}`" for name, alias in key_aliases.items())
    )
    if how in ("inner", "left_semi"):
        facts = facts.filter(has_key)
    return facts.join(
        lookup.filter(has_key).withColumnsRenamed(key_aliases), condition, how
    ).drop(*key_aliases.values())


def join_by_day(df: DataFrame, daily: DataFrame, how: str = "inner") -> DataFrame:
    """Join on `day`. `daily` has at most one row per day, so it is small enough to broadcast."""
    return df.join(F.broadcast(daily), "day", how)


def asof_join(
    probes: DataFrame, history: DataFrame, key: str, probe_time: str, history_time: str
) -> DataFrame:
    """Add an `asof` struct holding the latest history row for each probe's key at or before its timestamp.

    Both sides are unioned and sorted, then history rows are forward-filled, so the cost is one sort
    regardless of time gaps. Neither side should have many duplicates of a key and timestamp:
    probe with distinct timestamps and join the results back.
    """
    state = F.struct(
        history_time,
        *(name for name in history.columns if name not in (key, history_time)),
    )
    history_events = history.filter(F.isnotnull(history_time)).select(
        key,
        F.col(history_time).alias("_at"),
        F.lit(False).alias("_probe"),
        state.alias("_state"),
    )
    probe_events = probes.withColumns({"_at": F.col(probe_time), "_probe": F.lit(True)})
    events = probe_events.unionByName(history_events, allowMissingColumns=True)
    forward_filled = with_running_aggregates(
        events, [key], ["_at", "_probe"], asof=(F.max, F.col("_state"))
    )
    return forward_filled.filter("_probe").select(*probes.columns, "asof")
