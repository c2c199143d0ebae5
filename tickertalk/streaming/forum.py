"""Streaming tables built from forum posts and comments."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertalk.functions.times import slice_start
from tickertalk.operators import sessions
from tickertalk.operators.engagement import MEASURES
from tickertalk.operators.harvest import DEFAULT_HARVEST_SCOPE
from tickertalk.operators.joins import lookup_join
from tickertalk.operators.totals import union_sources
from tickertalk.sinks.merged_table import MergedTable
from tickertalk.sources.threads import POST_COLUMNS, THREAD_KEY, parse_threads
from tickertalk.streaming.revisions import (
    HistoryLookup,
    start_incremental_merge,
    time_bucket,
)
from tickertalk.streaming.runtime import LiveTable, Target
from tickertalk.streaming.totals import (
    deduplicate_stream,
    maintain_totals,
    maintain_latest_fetch_totals,
    negate_amounts,
    create_totals_table,
)

COPY_SALTS = 1024
EARLY_COMMENTS_SCHEMA = (
    "post_id string, comment_id string, sub string, delay_seconds bigint, bucket bigint"
)
# A session is inserted with copies = 1 and retracted with copies = -1, in every bucket it overlaps.
SESSIONS_SCHEMA = """
    author string, first_created bigint, last_created bigint, comments bigint, threads bigint, copies bigint,
    bucket bigint"""
SESSION_COLUMNS = ["author", "first_created", "last_created", "comments", "threads"]


def ingest_posts(lines: DataFrame, target: Target) -> LiveTable:
    """Parse exported threads, appending deduplicated posts to `posts` and malformed lines to `rejected`.

    Deduplication runs on a salted key first, so a thread repeated by a retry loop does not skew a single task.
    """
    threads = parse_threads(lines)
    salted = threads.good.select(
        *POST_COLUMNS, F.pmod(F.spark_partition_id(), F.lit(COPY_SALTS)).alias("salt")
    )
    posts = (
        salted.dropDuplicates([*THREAD_KEY, "salt"])
        .drop("salt")
        .dropDuplicates(THREAD_KEY)
    )
    queries = [
        target.append("posts", posts),
        target.append("rejected", threads.rejected),
    ]
    return LiveTable(
        queries,
        lambda: lines.sparkSession.read.schema(posts.schema).parquet(
            f"{target.folder}/posts"
        ),
    )


def slice_counts(
    posts: DataFrame,
    target: Target,
    origin: int = DEFAULT_HARVEST_SCOPE.start,
    seconds: int = DEFAULT_HARVEST_SCOPE.slice_seconds,
) -> LiveTable:
    """Maintain the distinct post count `n` per sub and time slice, including the incomplete slice."""

    def count_posts(batch: DataFrame) -> DataFrame:
        grouped = batch.groupBy(
            "sub", slice_start("created", origin, seconds).alias("slice_start")
        )
        return grouped.agg(F.count("*").alias("n"))

    return maintain_totals(
        deduplicate_stream(posts.select("sub", *THREAD_KEY)),
        count_posts,
        ["sub", "slice_start"],
        target,
    )


def author_stats(posts: DataFrame, target: Target) -> LiveTable:
    """Maintain engagement per author from each post's latest fetch. Deleted authors map to the empty string."""
    measure_exprs = (f"{measure} AS {name}" for measure, name in MEASURES.items())
    fetches = posts.selectExpr(
        "post_id",
        "fetched_at",
        "coalesce(author, '') AS author",
        "1L AS posts",
        *measure_exprs,
    )
    return maintain_latest_fetch_totals(fetches, "post_id", ["author"], target)


def early_comments(
    posts: DataFrame, comments: DataFrame, target: Target, max_delay: int = 3600
) -> LiveTable:
    """Track comments created at most `max_delay` seconds after their post, regardless of arrival order."""
    events = union_sources(
        posts.select("post_id", "created", "sub"),
        comments.select("post_id", "created", "comment_id"),
    ).withColumn("bucket", time_bucket("created"))

    def match_comments(post_events: DataFrame, comment_events: DataFrame) -> DataFrame:
        post_rows = post_events.filter("comment_id IS NULL").selectExpr(
            "post_id", "sub", "created AS post_created"
        )
        comment_rows = comment_events.filter("comment_id IS NOT NULL").drop("sub")
        delays = lookup_join(comment_rows, post_rows, "post_id").selectExpr(
            "post_id",
            "comment_id",
            "sub",
            "created - post_created AS delay_seconds",
            "bucket",
        )
        return delays.filter(F.col("delay_seconds").between(0, max_delay))

    def find_new_matches(
        batch: DataFrame, read_history: HistoryLookup, _: int
    ) -> DataFrame:
        history = read_history(
            _explode_time_buckets(
                batch, F.col("created") - max_delay, F.col("created") + max_delay
            )
        )
        return match_comments(batch, history.unionByName(batch)).unionByName(
            match_comments(history, batch)
        )

    path = f"{target.folder}/matches"
    table = MergedTable(
        posts.sparkSession,
        path,
        EARLY_COMMENTS_SCHEMA,
        DataFrame.distinct,
        bucket_by="bucket",
    )
    return start_incremental_merge(events, table, find_new_matches, target)


def author_sessions(
    comments: DataFrame, target: Target, gap: int = sessions.SESSION_GAP_SECONDS
) -> LiveTable:
    """Maintain each author's sessions, including open ones. A late comment may merge two sessions.

    Time is divided into cells of `gap` seconds, so a cell overlaps at most one session per author. Each batch
    retracts the sessions in or adjacent to its comments' cells, then sessionizes their comments with the new ones.
    """
    events = comments.filter("author IS NOT NULL").select(
        "author",
        "created",
        "comment_id",
        "post_id",
        time_bucket("created").alias("bucket"),
    )
    keys = [*SESSION_COLUMNS, "bucket"]
    table = create_totals_table(
        comments.sparkSession,
        f"{target.folder}/sessions",
        SESSIONS_SCHEMA,
        keys,
        "bucket",
    )
    created = F.col("created")
    first = F.col("first_created")
    last = F.col("last_created")

    def explode_cells(df: DataFrame, start: Column, end: Column) -> DataFrame:
        return df.withColumn(
            "cell", F.explode(F.sequence(F.floor(start / gap), F.floor(end / gap)))
        )

    def filter_by_cells(df: DataFrame, reference: DataFrame) -> DataFrame:
        cells = reference.select("author", "cell").distinct()
        return lookup_join(df, cells, ["author", "cell"], "left_semi").drop("cell")

    def rebuild_sessions(
        batch: DataFrame, read_history: HistoryLookup, batch_id: int
    ) -> DataFrame:
        prior_changes = table.changes(
            batch_id, _explode_time_buckets(batch, created - gap, created + gap)
        )
        stored = table.combine(
            lookup_join(
                prior_changes, batch.select("author").distinct(), "author", "left_semi"
            )
        )
        affected = filter_by_cells(
            explode_cells(stored, first, last),
            explode_cells(batch, created - gap, created + gap),
        )
        retracted = affected.drop("bucket").distinct()

        history = read_history(
            _explode_time_buckets(retracted, first, last)
        ).withColumn("cell", F.floor(created / gap))
        prior_comments = filter_by_cells(history, explode_cells(retracted, first, last))
        rebuilt = sessions.author_sessions(
            prior_comments.unionByName(batch), gap
        ).selectExpr("*", "1L AS copies")
        return _explode_time_buckets(
            rebuilt.unionByName(negate_amounts(retracted, SESSION_COLUMNS)), first, last
        )

    def read_sessions() -> DataFrame:
        return (
            table.read()
            .filter(F.col("bucket") == time_bucket(first))
            .select(*SESSION_COLUMNS)
        )

    return LiveTable(
        start_incremental_merge(events, table, rebuild_sessions, target).queries,
        read_sessions,
    )


def _explode_time_buckets(df: DataFrame, start: Column, end: Column) -> DataFrame:
    return df.withColumn(
        "bucket", F.explode(F.sequence(time_bucket(start), time_bucket(end)))
    )
