"""Queries over the typed table of fetched tweets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tickertalk.functions import ColumnOrName
from tickertalk.functions.text import extract_hashtags
from tickertalk.jobs import histories
from tickertalk.jobs.tweets import export_searches
from tickertalk.operators import activity, counts, hashtags, sentiment, sketches
from tickertalk.operators.fetches import split_by_fetch_time, get_latest_fetch
from tickertalk.sources.tables import Tables
from tickertalk.workspace import create_scratch_folder

SEARCH_TERMS = ("coin", "gold", "wallet", "tax", "ledger")


def hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hashtag occurrences after deduplicating tweets across fetches."""
    tweet_tags = _read_latest_tweets(
        Tables(spark, data_dir), extract_hashtags("text").alias("tags")
    )
    return counts.count_tokens(tweet_tags, tweet_tags.tags, "hashtag")


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count word occurrences in deduplicated tweets, excluding stop words."""
    tables = Tables(spark, data_dir)
    return counts.word_counts(_read_latest_tweets(tables, "text"), tables.stopwords())


def hashtag_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score lexicon hashtags by the sentiment and length of their deduplicated tweets."""
    tables = Tables(spark, data_dir)
    tweet_tags = _read_latest_tweets(tables, *sentiment.tags_and_length())
    return sentiment.hashtag_sentiment(
        tweet_tags, tables.lexicon(), length=tweet_tags.length, tags=tweet_tags.tags
    )


def message_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tweet's sentiment from its lexicon hashtags."""
    tables = Tables(spark, data_dir)
    return sentiment.message_sentiment(tables.read("tweets"), tables.lexicon())


def daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum daily retweet-weighted volume across all source files."""
    return activity.daily_volume(Tables(spark, data_dir).read("tweets"))


def volume_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily volume for the 2011-2014 and 2015-2017 periods, excluding other years."""
    return activity.volume_by_period(Tables(spark, data_dir).read("tweets")).filter(
        "period IS NOT NULL"
    )


def volume_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retweet-weighted volume per source file and day."""
    return activity.daily_volume(
        Tables(spark, data_dir).read("tweets"), by=["source_file"]
    )


def tweet_archive_merge(
    spark: SparkSession, data_dir: str, output: str | None = None, batches: int = 2
) -> DataFrame:
    """Merge all fetches into the tweet archive in batches and return the deduplicated archive."""
    output_dir = output or create_scratch_folder(spark)
    for batch in split_by_fetch_time(Tables(spark, data_dir).read("tweets"), batches):
        histories.merge_tweets(batch, output_dir)
    return histories.tweet_archive(spark, output_dir)


def tweet_search_export(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    terms: Sequence[str] = SEARCH_TERMS,
    accounts: Sequence[str] = (),
) -> DataFrame:
    """Export stored tweets matching each search term to tweet CSV files, by account and newest first."""
    return export_searches(
        Tables(spark, data_dir).read("tweets"), terms, accounts, output
    )


def hashtag_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a hashtag's usage spikes to five times its baseline over the previous four weeks."""
    return hashtags.hashtag_bursts(Tables(spark, data_dir).read("tweets"))


def monthly_top_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 hashtags per month with their share of usage."""
    return hashtags.monthly_top_hashtags(Tables(spark, data_dir).read("tweets"))


def hashtag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score hashtag pairs by how much more often they co-occur than expected by chance."""
    return hashtags.hashtag_pairs(Tables(spark, data_dir).read("tweets"))


def frequent_hashtag_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent hashtag itemsets of any size."""
    return hashtags.frequent_hashtag_sets(Tables(spark, data_dir).read("tweets"))


def approx_hashtag_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct accounts per hashtag over a trailing 30-day window."""
    return sketches.hashtag_reach(Tables(spark, data_dir).read("tweets"))


def approx_retweet_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile retweet counts per account."""
    return sketches.retweet_quantiles(Tables(spark, data_dir).read("tweets"))


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent words in tweets and comments without counting the full vocabulary."""
    tables = Tables(spark, data_dir)
    return sketches.frequent_words(tables.messages(), tables.stopwords())


def _read_latest_tweets(tables: Tables, *columns: ColumnOrName) -> DataFrame:
    return get_latest_fetch(tables.read("tweets"), "tweet_id", *columns)
