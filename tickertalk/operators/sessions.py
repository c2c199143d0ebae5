"""Sessionize each author's comments by inactivity gap."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickertalk.functions.times import slice_start
from tickertalk.operators.joins import lookup_join

SESSION_GAP_SECONDS = 1800


def author_sessions(comments: DataFrame, gap: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Return one row per session, with its first and last `created` and distinct comment and thread counts.

    A session ends after more than `gap` seconds of inactivity. That cannot happen within a time bucket of
    `gap` seconds, so comments are pre-aggregated into buckets. The window then processes at most one row per
    bucket, which limits skew even if a single bot writes a third of all comments.
    """
    bucketed = comments.filter("author IS NOT NULL").withColumn(
        "cell", slice_start("created", 0, gap)
    )
    buckets = bucketed.groupBy("author", "cell").agg(
        F.min("created").alias("first"), F.max("created").alias("last")
    )
    author_window = Window.partitionBy("author").orderBy("cell")
    is_same_session = F.col("first") - F.lag("last").over(author_window) <= gap
    session_starts = buckets.withColumn(
        "opened", F.when(is_same_session, None).otherwise(F.col("first"))
    )
    sessions = session_starts.select(
        "author", "cell", F.max("opened").over(author_window).alias("first_created")
    )
    return (
        lookup_join(bucketed, sessions, ["author", "cell"])
        .groupBy("author", "first_created")
        .agg(
            F.expr("max(created) AS last_created"),
            F.expr("count(DISTINCT comment_id) AS comments"),
            F.expr("count(DISTINCT post_id) AS threads"),
        )
    )
