"""Streaming tables built from tweets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertalk.functions.text import extract_hashtags
from tickertalk.functions.times import day_of
from tickertalk.operators.activity import tweet_weight
from tickertalk.operators.counts import count_tokens
from tickertalk.operators.sentiment import hashtag_sentiment
from tickertalk.sources.tweets import parse_tweets
from tickertalk.streaming.runtime import LiveTable, Target
from tickertalk.streaming.totals import (
    deduplicate_stream,
    maintain_totals,
    maintain_latest_fetch_totals,
)


def hashtag_windows(
    tweets: DataFrame, target: Target, window_days: int = 7
) -> LiveTable:
    """Count hashtags in sliding windows of `window_days` days that advance daily and are keyed by `first_day`.

    Fetches are deduplicated on tweet ID, posting time and text. The state stores a digest instead of the text.
    """
    versions = tweets.filter("posted_at IS NOT NULL AND contains(text, '#')").select(
        "tweet_id",
        "posted_at",
        F.unhex(F.sha2("text", 256)).alias("digest"),
        extract_hashtags("text").alias("tags"),
    )

    def count_hashtags(batch: DataFrame) -> DataFrame:
        day = day_of("posted_at")
        windowed = batch.withColumn(
            "first_day",
            F.explode(F.array(*(day - offset for offset in range(window_days)))),
        )
        return count_tokens(windowed, F.col("tags"), "hashtag", by=["first_day"])

    return maintain_totals(
        deduplicate_stream(versions), count_hashtags, ["first_day", "hashtag"], target
    )


def daily_volume(tweets: DataFrame, target: Target) -> LiveTable:
    """Maintain daily tweet counts and retweet-weighted volume from each tweet's latest fetch."""
    # A fetch with a null `posted_at` contributes nothing, but it still supersedes the tweet's earlier fetches.
    tweet_count = F.isnotnull("posted_at").cast("bigint")
    fetches = tweets.select(
        "tweet_id",
        "fetched_at",
        day_of("posted_at").alias("day"),
        tweet_count.alias("tweets"),
        (tweet_count * tweet_weight()).alias("volume"),
    )
    return maintain_latest_fetch_totals(fetches, "tweet_id", ["day"], target)


def daily_hashtag_sentiment(
    lines: DataFrame, lexicon: DataFrame, target: Target
) -> LiveTable:
    """Parse tweet CSV lines and maintain occurrence counts and total tweet sentiment per day and lexicon tag."""
    tweets = parse_tweets(lines)
    dated_tweets = tweets.good.filter("posted_at IS NOT NULL").select(
        day_of("posted_at").alias("day"), "text"
    )

    def aggregate_sentiment(batch: DataFrame) -> DataFrame:
        return hashtag_sentiment(batch, lexicon, by=["day"]).drop("score")

    totals = maintain_totals(dated_tweets, aggregate_sentiment, ["day", "tag"], target)
    return LiveTable(
        [*totals.queries, target.append("rejected", tweets.rejected)], totals.read
    )
