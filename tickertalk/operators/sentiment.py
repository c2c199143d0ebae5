"""Lexicon-based sentiment scoring. The lexicon has one row per `word`, with a `polarity` of 1 or -1.

A tweet's sentiment is the sum of its hashtags' polarities, since hashtags are labels chosen by the author.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickertalk.functions import ColumnOrName
from tickertalk.functions.text import extract_tags, normalized_words
from tickertalk.functions.times import day_of, epoch_day, month_of
from tickertalk.operators.fetches import get_latest_fetch
from tickertalk.operators.joins import join_by_day, lookup_join


def join_lexicon(
    tokens: DataFrame, lexicon: DataFrame, token_col: str = "tag", how: str = "inner"
) -> DataFrame:
    """Add the `polarity` of `token_col`. Spark broadcasts the lexicon if it is small enough."""
    return lookup_join(
        tokens, lexicon.withColumnRenamed("word", token_col), token_col, how
    )


def hashtag_sentiment(
    messages: DataFrame,
    lexicon: DataFrame,
    text_col: str = "text",
    length: Column | None = None,
    by: Sequence[str] = (),
    tags: Column | None = None,
) -> DataFrame:
    """Aggregate occurrences per lexicon `tag`: count `n`, `sentiment_sum` = sum(S) and `score` = sum((L - S) * L).

    S is the message's sentiment and L its `length`, in code points by default. Messages with identical tags
    share S, so their score is sum(L^2) - S * sum(L). They can therefore be pre-aggregated before the shuffle,
    without a message id. The text column is not required if both `length` and `tags` are given.
    """
    length = (F.length(text_col) if length is None else length).cast("bigint")
    tags = extract_tags(text_col) if tags is None else tags
    tag_groups = (
        messages.select(*by, tags.alias("tags"), length.alias("length"))
        .groupBy(*by, "tags")
        .agg(
            F.expr("count(*) AS messages"),
            F.expr("sum(length) AS l1"),
            F.expr("sum(length * length) AS l2"),
        )
    )
    occurrences = tag_groups.withColumn(
        "digest", F.md5(F.array_join("tags", " "))
    ).withColumn("tag", F.explode("tags"))
    tag_group_window = Window.partitionBy(*by, "digest")
    scored = join_lexicon(occurrences, lexicon).withColumn(
        "sentiment", F.sum("polarity").over(tag_group_window)
    )
    return scored.groupBy(*by, "tag").agg(
        F.expr("sum(messages) AS n"),
        F.expr("sum(messages * sentiment) AS sentiment_sum"),
        F.expr("sum(l2 - sentiment * l1) AS score"),
    )


def tags_and_length() -> list[Column]:
    """Return the `tags` and `length` of `text`, the only columns `hashtag_sentiment` needs after an upstream shuffle."""
    return [extract_tags("text").alias("tags"), F.length("text").alias("length")]


def message_sentiment(
    tweets: DataFrame, lexicon: DataFrame, *extra_cols: ColumnOrName
) -> DataFrame:
    """Return `matches`, `sentiment` and `extra_cols` for each tweet whose latest fetch has a lexicon match."""
    latest = get_latest_fetch(
        tweets, "tweet_id", *extra_cols, extract_tags("text").alias("tags")
    )
    tweet_cols = latest.drop("tags").columns
    matched = join_lexicon(
        latest.select(*tweet_cols, F.explode("tags").alias("tag")), lexicon
    )
    return matched.groupBy(*tweet_cols).agg(
        F.count("*").alias("matches"), F.sum("polarity").alias("sentiment")
    )


def daily_sentiment_index(
    tweets: DataFrame, lexicon: DataFrame, closes: DataFrame
) -> DataFrame:
    """Return daily counts of scored tweets by sign, their retweet-weighted mean sentiment (`mood`) and the price."""
    reach = F.expr("greatest(retweets, 0) + 1D AS reach")
    scored = message_sentiment(tweets, lexicon, day_of("posted_at").alias("day"), reach)
    daily = (
        scored.filter("day IS NOT NULL")
        .groupBy("day")
        .agg(
            F.expr("count_if(sentiment > 0) AS positive"),
            F.expr("count_if(sentiment < 0) AS negative"),
            F.expr("count_if(sentiment = 0) AS balanced"),
            F.expr("sum(sentiment * reach) / sum(reach) AS mood"),
        )
    )
    return join_by_day(daily, closes, "left")


def comment_sentiment(comments: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Count positive and negative lexicon words, and net-positive and net-negative comments, per sub and month."""
    latest = get_latest_fetch(
        comments,
        "comment_id",
        "sub",
        month_of(epoch_day("created")).alias("month"),
        "text",
    )
    words = latest.select(
        "comment_id",
        "sub",
        "month",
        F.explode_outer(normalized_words("text")).alias("word"),
    )
    scored = (
        join_lexicon(words, lexicon, "word", "left")
        .groupBy("comment_id", "sub", "month")
        .agg(
            F.expr("count_if(polarity > 0) AS plus"),
            F.expr("count_if(polarity < 0) AS minus"),
        )
    )
    return scored.groupBy("sub", "month").agg(
        F.expr("count(*) AS comments"),
        F.expr("sum(plus) AS positive_words"),
        F.expr("sum(minus) AS negative_words"),
        F.expr("count_if(plus > minus) AS positive_comments"),
        F.expr("count_if(plus < minus) AS negative_comments"),
    )
