"""Approximate aggregations using mergeable, bounded-size sketches to avoid shuffling every value."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickertalk.functions.text import extract_hashtags, normalized_words
from tickertalk.functions.times import day_of
from tickertalk.operators.counts import remove_stopwords
from tickertalk.operators.fetches import get_latest_fetch
from tickertalk.operators.replies import author_months

# 2^14 HyperLogLog buckets take at most 16 KB and give a 0.8% standard error, so 5% is six standard errors.
HLL_PRECISION = 14
# Number of intermediate groups for merging word sketches before the final merge, regardless of task count.
MERGE_GROUPS = 256


def author_sketches(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Build a HyperLogLog `sketch` of the distinct authors per `sub` and `month`."""
    return (
        author_months(posts, comments)
        .groupBy("sub", "month")
        .agg(_distinct_sketch("author"))
    )


def active_authors(sketches: DataFrame) -> DataFrame:
    """Estimate distinct `authors` from sketches over the cube of sub and month; a null key marks a roll-up."""
    return sketches.cube("sub", "month").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("authors")
    )


def hashtag_reach(tweets: DataFrame, days: int = 30) -> DataFrame:
    """Estimate the distinct `accounts` using each hashtag over the trailing `days`, for each day it is used."""
    occurrences = tweets.filter("posted_at IS NOT NULL").select(
        F.explode(extract_hashtags("text")).alias("hashtag"),
        day_of("posted_at").alias("day"),
        "username",
    )
    daily = occurrences.groupBy("hashtag", "day").agg(_distinct_sketch("username"))
    trailing_window = (
        Window.partitionBy("hashtag")
        .orderBy(F.unix_date("day"))
        .rangeBetween(1 - days, 0)
    )
    accounts = F.hll_sketch_estimate(F.hll_union_agg("sketch").over(trailing_window))
    return daily.select("hashtag", "day", accounts.alias("accounts"))


def frequent_words(
    messages: DataFrame, stopwords: DataFrame, inverse_support: int = 1000
) -> DataFrame:
    """Find words with a frequency of at least 1 / `inverse_support`, with estimated count `n` and the exact `total`.

    Each task keeps a Misra-Gries sketch, which overcounts by at most 3.5 / capacity of the total. At the
    capacity used here, the error is under half the threshold: every word above the threshold is returned,
    and no word below half of it is.
    """
    capacity = 10 * inverse_support
    words = remove_stopwords(
        messages.select(F.explode(normalized_words("text")).alias("word")), stopwords
    )
    partial_sketches = (
        words.withColumn(
            "merge_group", F.pmod(F.spark_partition_id(), F.lit(MERGE_GROUPS))
        )
        .groupBy("merge_group")
        .agg(
            F.expr(f"approx_top_k_accumulate(word, {capacity}) AS summary"),
            F.expr("count(*) AS total"),
        )
    )
    # Merging zero sketches raises an error, so use a grouped aggregation, which returns no rows on empty input.
    merged = partial_sketches.groupBy(F.expr("total > 0")).agg(
        F.expr(f"approx_top_k_combine(summary, {capacity}) AS summary"),
        F.expr("sum(total) AS total"),
    )
    top_k = merged.selectExpr(
        f"inline(approx_top_k_estimate(summary, {2 * inverse_support})) AS (word, n)",
        "total",
    )
    return top_k.filter(f"n * {inverse_support} >= total")


def retweet_quantiles(tweets: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Return each account's tweet count and p50, p90 and p99 retweets, with rank error within 1 / `accuracy`."""
    latest = get_latest_fetch(tweets, "tweet_id", "username", "retweets").filter(
        "retweets IS NOT NULL"
    )
    quantiles = F.percentile_approx("retweets", [0.5, 0.9, 0.99], accuracy).alias("q")
    account_stats = latest.groupBy("username").agg(
        F.count("*").alias("tweets"), quantiles
    )
    return account_stats.selectExpr(
        "username", "tweets", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99"
    )


def _distinct_sketch(col_name: str) -> Column:
    """Build a HyperLogLog sketch of a column, hashing values first because the sketch ignores empty strings."""
    return F.hll_sketch_agg(F.xxhash64(col_name), HLL_PRECISION).alias("sketch")
