"""Hashtag trends and co-occurrence, based on the latest fetch of each tweet."""

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickertalk.functions.text import extract_hashtags
from tickertalk.functions.times import day_of, month_of
from tickertalk.operators.counts import count_tokens
from tickertalk.operators.fetches import get_latest_fetch
from tickertalk.operators.joins import lookup_join
from tickertalk.operators.ranking import top_n_per_group
from tickertalk.operators.tag_sets import TagSets, tagged_tweets
from tickertalk.workspace import materialize, materialize_and_measure


def hashtag_bursts(
    tweets: DataFrame, lookback_days: int = 28, factor: int = 5, min_tweets: int = 5
) -> DataFrame:
    """Find days when a hashtag's tweet count is at least `factor` times its mean over the prior `lookback_days`."""
    daily_counts = count_tokens(
        _dated_hashtags(tweets), F.array_distinct("hashtags"), "hashtag", by=["day"]
    )
    window = (
        Window.partitionBy("hashtag")
        .orderBy(F.unix_date("day"))
        .rangeBetween(-lookback_days, -1)
    )
    with_baseline = daily_counts.select(
        "hashtag", "day", "n", F.zeroifnull(F.sum("n").over(window)).alias("n_before")
    )
    return with_baseline.filter(
        f"n >= {min_tweets} AND {lookback_days} * n >= {factor} * n_before"
    )


def monthly_top_hashtags(tweets: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each month's most frequent hashtags with their `share` of that month's hashtag occurrences."""
    with_month = _dated_hashtags(tweets).withColumn("month", month_of("day"))
    counts = materialize(
        count_tokens(with_month, F.col("hashtags"), "hashtag", by=["month"])
    )
    monthly_totals = counts.groupBy("month").agg(F.sum("n").alias("month_n"))
    top_tags = top_n_per_group(counts, "month", [F.desc("n"), "hashtag"], top_n)
    return top_tags.join(monthly_totals, "month").selectExpr(
        "month", "hashtag", "n", "rank", "n / month_n AS share"
    )


def hashtag_pairs(tweets: DataFrame) -> DataFrame:
    """Return hashtag pairs that co-occur in at least two tweets, with their `lift` relative to independence."""
    tag_sets = TagSets.of(tweets)
    pairs = tag_sets.repeated_pairs()
    for side in ("a", "b"):
        pairs = lookup_join(pairs, tag_sets.use().toDF(side, f"with_{side}"), side)
    return pairs.selectExpr(
        "a AS hashtag_a",
        "b AS hashtag_b",
        "n",
        f"n / with_a * {tag_sets.tweets} / with_b AS lift",
    )


def frequent_hashtag_sets(
    tweets: DataFrame, min_tweets: int = 5, one_in: int = 1000
) -> DataFrame:
    """Find sets of two or more hashtags that occur in at least `min_tweets` and 1 / `one_in` of tagged tweets."""
    baskets, metrics = materialize_and_measure(
        tagged_tweets(tweets), tagged=F.count("*")
    )
    tagged_count = metrics["tagged"]
    min_count = max(min_tweets, math.ceil(tagged_count / one_in))
    if tagged_count < min_count:
        itemsets = baskets.limit(0).selectExpr("tags AS items", "0L AS freq")
    else:
        # FPGrowth uses ceil(minSupport * count); subtract 0.5 so floating-point error cannot raise the threshold.
        itemsets = (
            FPGrowth(itemsCol="tags", minSupport=(min_count - 0.5) / tagged_count)
            .fit(baskets)
            .freqItemsets
        )
    return itemsets.filter("size(items) > 1").selectExpr(
        "array_join(sort_array(items), ' ') AS hashtags",
        "size(items) AS members",
        "freq AS n",
    )


def _dated_hashtags(tweets: DataFrame) -> DataFrame:
    day = day_of("posted_at").alias("day")
    hashtags = extract_hashtags("text").alias("hashtags")
    return get_latest_fetch(tweets, "tweet_id", day, hashtags).filter("day IS NOT NULL")
