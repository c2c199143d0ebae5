"""Streaming tables built from price quotes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertalk.functions.times import SECONDS_PER_DAY, day_of
from tickertalk.operators.fetches import keep_latest
from tickertalk.operators.joins import lookup_join
from tickertalk.operators.ordering import with_lag
from tickertalk.operators.series import filter_valid_prices
from tickertalk.sinks.merged_table import MergedTable
from tickertalk.streaming.revisions import (
    HistoryLookup,
    start_incremental_merge,
    time_bucket,
)
from tickertalk.streaming.runtime import LiveTable, Target

POINT_COLUMNS = ["series", "quoted_at", "price", "bucket"]
# A row with a null direction is a tombstone: it retracts the move an earlier batch stored for that point.
MOVES_SCHEMA = """
    series string, quoted_at timestamp_ntz, price double, previous_at timestamp_ntz, previous_price double,
    direction string, batch bigint, bucket bigint"""


def price_moves(
    quotes: DataFrame, target: Target, threshold: float = 0.05
) -> LiveTable:
    """Track points whose relative price change from the previous point exceeds `threshold` in either direction.

    A late quote becomes the new predecessor of a stored point, so each batch evaluates its own points and
    their immediate successors. A point's neighbours are either in the same bucket or in the `ends` table,
    which holds the first and last point per series and bucket.
    """
    price = F.col("price")
    previous = F.col("previous.price")
    direction = F.when(
        F.abs(price - previous) > threshold * previous,
        F.when(price > previous, "up").otherwise("down"),
    )

    bucket = time_bucket(
        F.unix_date(day_of("quoted_at")).cast("bigint") * SECONDS_PER_DAY
    )
    points = filter_valid_prices(quotes, positive=True).select(
        "series", "quoted_at", "price", bucket.alias("bucket")
    )
    boundaries = MergedTable(
        quotes.sparkSession,
        f"{target.folder}/ends",
        points.schema,
        _get_boundary_points,
    )

    def detect_moves(
        batch: DataFrame, read_history: HistoryLookup, batch_id: int
    ) -> DataFrame:
        boundaries.merge(_get_boundary_points(batch), batch_id)
        candidates = _get_neighbouring_points(
            read_history(batch).unionByName(boundaries.changes(before=batch_id)), batch
        )
        lagged = with_lag(
            candidates,
            ["series"],
            "quoted_at",
            previous=F.struct("quoted_at", "price", "new"),
        )
        affected = lagged.filter("new OR previous.new").withColumn(
            "direction", direction
        )
        return affected.filter("stored OR direction IS NOT NULL").selectExpr(
            *POINT_COLUMNS,
            "previous.quoted_at AS previous_at",
            "previous.price AS previous_price",
            "direction",
            f"{batch_id}L AS batch",
        )

    moves = MergedTable(
        quotes.sparkSession,
        f"{target.folder}/moves",
        MOVES_SCHEMA,
        _keep_latest_changes,
        bucket_by="bucket",
    )
    live_table = start_incremental_merge(points, moves, detect_moves, target)
    return LiveTable(
        live_table.queries,
        lambda: live_table.read().filter("direction IS NOT NULL").drop("batch"),
    )


def _get_boundary_points(points: DataFrame, *finer: Column | str) -> DataFrame:
    """Return the first and last point per series, bucket and any additional grouping columns in `finer`."""
    point = F.struct("quoted_at", "price")
    boundaries = points.groupBy("series", "bucket", *finer).agg(
        F.array(F.min(point), F.max(point)).alias("ends")
    )
    return boundaries.selectExpr("series", "inline(array_distinct(ends))", "bucket")


def _get_neighbouring_points(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Return the batch's points, flagged `new`, and their potential existing neighbours, flagged `stored`.

    For each series, this keeps all points on days with new data, and only the first and last point of other days.
    """
    day = day_of("quoted_at").alias("day")
    same_series = lookup_join(
        stored, batch.select("series").distinct(), "series", "left_semi"
    )
    affected_days = batch.select("series", day, F.lit(True).alias("touched")).distinct()
    flagged = lookup_join(
        same_series.select("*", day), affected_days, ["series", "day"], "left"
    )
    candidates = _get_boundary_points(
        flagged, "day", F.when(F.col("touched"), F.col("quoted_at"))
    ).withColumn("new", F.lit(False))
    combined = candidates.unionByName(batch.withColumn("new", F.lit(True)))
    return combined.groupBy(*POINT_COLUMNS).agg(
        F.expr("any(new) AS new"), F.expr("any(NOT new) AS stored")
    )


def _keep_latest_changes(changes: DataFrame) -> DataFrame:
    return keep_latest(changes, ["series", "quoted_at"], "batch")
