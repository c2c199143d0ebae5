"""Queries that read tables as streams.

Each query processes all available files in micro-batches of about `batch_bytes` and returns the stored result.
Rerunning it with the same `output` processes only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from tickertalk.sources.tables import BATCH_BYTES, Tables
from tickertalk.streaming import forum, prices, tweets
from tickertalk.streaming.runtime import Target
from tickertalk.workspace import create_scratch_folder


def ingest_posts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Ingest posts from a stream of forum exports, appending each post only once."""
    lines = Tables(spark, data_dir).stream("forum_threads", batch_bytes)
    posts = forum.ingest_posts(lines, _resolve_target(spark, output)).wait()
    return posts.select("post_id", "created", "sub", "title", "author", "score")


def slice_counts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Count incoming posts per sub in two-week windows."""
    post_stream = Tables(spark, data_dir).stream("forum_posts", batch_bytes)
    return forum.slice_counts(post_stream, _resolve_target(spark, output)).wait()


def stream_author_stats(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Update post, vote and comment totals per author as posts are refetched."""
    post_stream = Tables(spark, data_dir).stream("forum_posts", batch_bytes)
    return forum.author_stats(post_stream, _resolve_target(spark, output)).wait()


def stream_early_comments(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Match each incoming post with the comments it receives in its first hour."""
    tables = Tables(spark, data_dir)
    posts = tables.stream("forum_posts", batch_bytes)
    comments = tables.stream("forum_comments", batch_bytes)
    return forum.early_comments(posts, comments, _resolve_target(spark, output)).wait()


def stream_author_sessions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Sessionize incoming comments per author using a 30-minute inactivity gap."""
    comment_stream = Tables(spark, data_dir).stream("forum_comments", batch_bytes)
    return forum.author_sessions(comment_stream, _resolve_target(spark, output)).wait()


def stream_hashtag_windows(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Count hashtags over seven-day sliding windows with a one-day slide."""
    tweet_stream = Tables(spark, data_dir).stream("tweets", batch_bytes)
    return tweets.hashtag_windows(tweet_stream, _resolve_target(spark, output)).wait()


def stream_daily_volume(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Update daily tweet volume as retweet counts are revised."""
    tweet_stream = Tables(spark, data_dir).stream("tweets", batch_bytes)
    return tweets.daily_volume(tweet_stream, _resolve_target(spark, output)).wait()


def stream_hashtag_sentiment(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Update daily sentiment per lexicon hashtag as tweet CSV lines arrive."""
    tables = Tables(spark, data_dir)
    lines = tables.stream("tweet_lines", batch_bytes)
    return tweets.daily_hashtag_sentiment(
        lines, tables.lexicon(), _resolve_target(spark, output)
    ).wait()


def stream_price_moves(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Detect price moves above 5%, correcting the results for late-arriving quotes."""
    quote_stream = Tables(spark, data_dir).stream("price_quotes", batch_bytes)
    return prices.price_moves(quote_stream, _resolve_target(spark, output)).wait()


def _resolve_target(spark: SparkSession, output: str | None) -> Target:
    return Target.under(output or create_scratch_folder(spark))
