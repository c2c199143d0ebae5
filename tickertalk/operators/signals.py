"""Signals that relate social media activity to prices.

`closes` always has one benchmark `price` per `day`, and `trend` one `weight` per `day`. Messages are
joined to them by day before tokenization, so each lookup runs once per message.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickertalk.functions.numbers import pearson, total
from tickertalk.functions.text import (
    extract_hashtags,
    link_domain,
    linked_domains,
    normalized_words,
    split_words,
)
from tickertalk.functions.times import day_of, epoch_day
from tickertalk.operators.activity import daily_volume, tweet_weight
from tickertalk.operators.counts import count_tokens, remove_stopwords
from tickertalk.operators.engagement import MEASURES, aggregate_engagement
from tickertalk.operators.fetches import get_latest_fetch
from tickertalk.operators.joins import asof_join, join_by_day, lookup_join
from tickertalk.operators.ordering import calendar_window
from tickertalk.operators.returns import daily_returns
from tickertalk.operators.series import distinct_quotes
from tickertalk.operators.totals import sum_by, union_sources
from tickertalk.operators.trends import attach_trend, with_direction
from tickertalk.workspace import materialize_and_measure


def trend_word_scores(messages: DataFrame, trend: DataFrame) -> DataFrame:
    """Return each unnormalized `word` with its count `n` and `score`, the sum of its occurrences' trend weights."""
    words = attach_trend(messages, trend).select(
        F.explode(split_words("text")).alias("word"), "weight"
    )
    return words.groupBy("word").agg(
        F.count("*").alias("n"), F.sum("weight").alias("score")
    )


def word_signal_backtest(
    messages: DataFrame, closes: DataFrame, margin: float = 1e-9
) -> DataFrame:
    """Backtest a strategy that holds the coin only when the day's words have preceded gains more often than average.

    A word's rate is the fraction of its occurrences on prior days that were followed by a gain. `signal` is the
    mean rate of the day's occurrences, and must exceed the `base_rate` of all prior occurrences by `margin`.
    `equity` compounds `next_return` over `invested` days, and `hold_equity` over all days. Each decision uses
    only the outcomes of prior days, so there is no look-ahead bias.
    """
    outcomes = daily_returns(closes).selectExpr(
        "day - 1 AS day", "change AS next_return"
    )
    word_counts = count_tokens(
        join_by_day(messages, outcomes),
        split_words("text"),
        "word",
        by=["day", "next_return"],
    )

    def prior_gain_rate(window: WindowSpec) -> Column:
        prior_rows = window.rowsBetween(Window.unboundedPreceding, -1)
        return F.try_divide(
            F.sum(F.expr("if(next_return > 0, n, 0)")).over(prior_rows),
            F.sum("n").over(prior_rows),
        )

    # Each word has at most one row per day, so window partitions stay small even for the most frequent words.
    word_rates = word_counts.withColumn(
        "rate", prior_gain_rate(Window.partitionBy("word").orderBy("day"))
    )
    daily_signals = (
        union_sources(word_rates, outcomes)
        .groupBy("day", "next_return")
        .agg(
            F.expr("sum(n) AS n"),
            F.expr("sum(n * rate) / sum(if(rate IS NULL, NULL, n)) AS signal"),
        )
    )
    positions = daily_signals.withColumn(
        "base_rate", prior_gain_rate(calendar_window())
    )
    positions = positions.withColumn(
        "invested",
        F.coalesce(F.col("signal") - F.col("base_rate") > margin, F.lit(False)),
    )
    return positions.select(
        *("day", "next_return", "signal", "base_rate", "invested"),
        F.product(F.expr("if(invested, 1 + next_return, 1)"))
        .over(calendar_window())
        .alias("equity"),
        F.product(1 + F.col("next_return"))
        .over(calendar_window())
        .alias("hold_equity"),
    )


def hashtag_trend_scores(tweets: DataFrame, trend: DataFrame) -> DataFrame:
    """Count each hashtag's occurrences overall, on up days and on down days; `score` is up minus down."""
    latest = get_latest_fetch(
        tweets,
        "tweet_id",
        day_of("posted_at").alias("day"),
        extract_hashtags("text").alias("hashtags"),
    )
    hashtags = attach_trend(latest.filter("day IS NOT NULL"), trend).selectExpr(
        "explode(hashtags) AS hashtag", "weight"
    )
    return hashtags.groupBy("hashtag").agg(
        F.expr("count(*) AS n"),
        F.expr("count_if(weight > 0) AS n_up"),
        F.expr("count_if(weight < 0) AS n_down"),
        F.expr("sum(weight) AS score"),
    )


def engagement_by_trend(posts: DataFrame, trend: DataFrame) -> DataFrame:
    """Aggregate engagement by sub and trend direction on the day of posting."""
    latest = get_latest_fetch(
        posts, "post_id", "sub", epoch_day("created").alias("day"), *MEASURES
    )
    return aggregate_engagement(
        with_direction(attach_trend(latest, trend)), "sub", "direction"
    )


def rise_fall_words(
    messages: DataFrame, closes: DataFrame, stopwords: DataFrame, min_count: int = 10
) -> DataFrame:
    """Compute the `ratio` of each word's frequency on gain days to that on loss days, with add-one smoothing."""
    with_returns = join_by_day(messages, daily_returns(closes).filter("change != 0"))
    words = remove_stopwords(
        with_returns.select(
            F.explode(normalized_words("text")).alias("word"), "change"
        ),
        stopwords,
    )
    counts, totals = materialize_and_measure(
        words.groupBy("word").agg(
            F.expr("count_if(change > 0) AS n_rise"),
            F.expr("count_if(change < 0) AS n_fall"),
        ),
        rise=total(F.expr("n_rise + 1")),
        fall=total(F.expr("n_fall + 1")),
    )
    ratio = ((F.col("n_rise") + 1) / totals["rise"]) / (
        (F.col("n_fall") + 1) / totals["fall"]
    )
    return counts.filter(F.expr("n_rise + n_fall") >= min_count).withColumn(
        "ratio", ratio
    )


def daily_market_signals(
    tweets: DataFrame, posts: DataFrame, comments: DataFrame, closes: DataFrame
) -> DataFrame:
    """Return the price, message counts, tweet volume and post score for each day with a close or any message."""
    posted_day = day_of("posted_at").alias("day")
    created_day = epoch_day("created").alias("day")
    combined = union_sources(
        closes,
        get_latest_fetch(
            tweets, "tweet_id", posted_day, tweet_weight().alias("volume")
        ).filter("day IS NOT NULL"),
        get_latest_fetch(posts, "post_id", created_day, "score"),
        get_latest_fetch(comments, "comment_id", created_day),
    )
    return combined.groupBy("day").agg(
        F.max("price").alias("price"),
        F.count("tweet_id").alias("tweets"),
        total("volume").alias("volume"),
        F.count("post_id").alias("posts"),
        total("score").alias("post_score"),
        F.count("comment_id").alias("comments"),
    )


def volume_return_lags(
    tweets: DataFrame, closes: DataFrame, max_lag: int = 14
) -> DataFrame:
    """Correlate daily tweet volume with the return `lag_days` later; at positive lags, volume leads returns.

    Days without tweets count as volume 0, but only between the first and last days with tweets.
    """
    volume, date_range = materialize_and_measure(
        _latest_daily_volume(tweets),
        first=F.min(F.unix_date("day")),
        last=F.max(F.unix_date("day")),
    )
    lag = _explode_day_offsets(max_lag).alias("lag_days")
    shifted = (
        daily_returns(closes)
        .select("*", lag)
        .withColumn("day", F.expr("day - lag_days"))
    )
    in_range = shifted.filter(
        F.unix_date("day").between(date_range["first"], date_range["last"])
    )
    pairs = join_by_day(in_range, volume, "left").fillna(0, ["volume"])
    all_lags = tweets.sparkSession.range(1, numPartitions=1).select(lag)
    return (
        union_sources(pairs, all_lags)
        .groupBy("lag_days")
        .agg(
            F.count("change").alias("pairs"),
            pearson("volume", "change").alias("corr_return"),
            pearson("volume", F.abs("change")).alias("corr_abs_return"),
        )
    )


def big_move_activity(
    tweets: DataFrame, closes: DataFrame, threshold: float = 0.1, days: int = 7
) -> DataFrame:
    """Compute mean tweet volume at each offset within `days` of an absolute daily return of at least `threshold`."""
    events = (
        daily_returns(closes)
        .filter(F.abs("change") >= threshold)
        .select("*", _explode_day_offsets(days).alias("offset_days"))
    )
    event_days = events.selectExpr(
        "if(change > 0, 'up', 'down') AS direction",
        "offset_days",
        "day + offset_days AS day",
    )
    return (
        join_by_day(event_days, _latest_daily_volume(tweets), "left")
        .groupBy("direction", "offset_days")
        .agg(
            F.expr("count(*) AS events"),
            F.expr("avg(coalesce(volume, 0)) AS mean_volume"),
        )
    )


def account_price_impact(
    tweets: DataFrame, closes: DataFrame, min_days: int = 3
) -> DataFrame:
    """Summarize next-day returns after each account's tweets: number of days, number of gains and mean return."""
    next_days = tweets.select(
        "username", (day_of("posted_at") + 1).alias("day")
    ).distinct()
    account_stats = (
        join_by_day(next_days, daily_returns(closes))
        .groupBy("username")
        .agg(
            F.expr("count(*) AS days"),
            F.expr("count_if(change > 0) AS rises"),
            F.expr("avg(change) AS mean_return"),
        )
    )
    return account_stats.filter(F.col("days") >= min_days)


def tweet_prices(
    tweets: DataFrame, quotes: DataFrame, series: str = "coin", hours_after: int = 24
) -> DataFrame:
    """Return the `series` quote as of each tweet's posting time, and the price as of `hours_after` hours later.

    Each distinct timestamp is looked up once, so a burst of tweets in one minute needs a single lookup.
    """
    timestamps = tweets.select("posted_at").dropna().distinct()
    lookup_time = F.expr(
        f"explode(array(posted_at, posted_at + INTERVAL {hours_after} HOURS)) AS asked_at"
    )
    probes = timestamps.select(F.lit(series).alias("series"), "posted_at", lookup_time)
    history = distinct_quotes(quotes.filter(F.col("series") == series))
    prices = (
        asof_join(probes, history, "series", "asked_at", "quoted_at")
        .groupBy("posted_at")
        .agg(
            F.expr("min_by(asof.quoted_at, asked_at) AS quoted_at"),
            F.expr("min_by(asof.price, asked_at) AS price"),
            F.expr("max_by(asof.price, asked_at) AS price_after"),
        )
    )
    return lookup_join(
        get_latest_fetch(tweets, "tweet_id", "posted_at"), prices, "posted_at", "left"
    )


def shared_link_domains(tweets: DataFrame, posts: DataFrame) -> DataFrame:
    """Aggregate tweet count, tweet volume, post count and post score per linked domain."""
    tweet_links = get_latest_fetch(
        tweets,
        "tweet_id",
        linked_domains("text").alias("domains"),
        tweet_weight().alias("volume"),
    )
    post_links = get_latest_fetch(
        posts, "post_id", link_domain("url").alias("domain"), "score"
    )
    return sum_by(
        ["domain"],
        tweet_links.selectExpr("explode(domains) AS domain", "1 AS tweets", "volume"),
        post_links.filter("domain IS NOT NULL").selectExpr(
            "domain", "1 AS posts", "score"
        ),
    )


def _latest_daily_volume(tweets: DataFrame) -> DataFrame:
    return daily_volume(get_latest_fetch(tweets, "tweet_id", "posted_at", "retweets"))


def _explode_day_offsets(days: int) -> Column:
    return F.explode(F.sequence(F.lit(-days), F.lit(days)))
