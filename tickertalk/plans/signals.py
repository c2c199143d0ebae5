"""Queries that relate tweet and forum activity to the coin price."""

from pyspark.sql import DataFrame, SparkSession

from tickertalk.operators import sentiment, signals
from tickertalk.operators.trends import daily_trend
from tickertalk.sinks.runs import Run
from tickertalk.sources.dated import parse_dated_text
from tickertalk.sources.tables import Tables


def daily_market_signals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build and store the daily table of price, tweet, post and comment metrics."""
    tables = Tables(spark, data_dir)
    with Run(spark, output) as run:
        return run.store(
            "daily",
            signals.daily_market_signals(
                tables.read("tweets"), *tables.forum(), tables.closes()
            ),
        )


def daily_sentiment_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a daily retweet-weighted sentiment index and join it to the price."""
    tables = Tables(spark, data_dir)
    return sentiment.daily_sentiment_index(
        tables.read("tweets"), tables.lexicon(), tables.closes()
    )


def hashtag_trend_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each hashtag by its usage during rising versus falling price trends."""
    tables = Tables(spark, data_dir)
    return signals.hashtag_trend_scores(
        tables.read("tweets"), daily_trend(tables.closes())
    )


def engagement_by_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate posts and votes by sub and price trend (rising, falling or flat)."""
    tables = Tables(spark, data_dir)
    return signals.engagement_by_trend(
        tables.read("forum_posts"), daily_trend(tables.closes())
    )


def rise_fall_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each word's association with positive-return versus negative-return days."""
    tables = Tables(spark, data_dir)
    dated_text = parse_dated_text(tables.read("dated_lines")).good
    return signals.rise_fall_words(dated_text, tables.closes(), tables.stopwords())


def word_signal_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest holding the coin only when the point-in-time forum text signal is bullish, versus buy-and-hold."""
    tables = Tables(spark, data_dir)
    return signals.word_signal_backtest(
        parse_dated_text(tables.read("dated_lines")).good, tables.closes()
    )


def volume_return_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the lead-lag relationship between tweet volume and price moves at lags of up to two weeks."""
    tables = Tables(spark, data_dir)
    return signals.volume_return_lags(tables.read("tweets"), tables.closes())


def big_move_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute tweet volume in the week before and after 10% price moves in either direction."""
    tables = Tables(spark, data_dir)
    return signals.big_move_activity(tables.read("tweets"), tables.closes())


def account_price_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure next-day price moves following each account's tweets."""
    tables = Tables(spark, data_dir)
    return signals.account_price_impact(tables.read("tweets"), tables.closes())


def tweet_price_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the coin price as of each tweet's posting time and one day later."""
    tables = Tables(spark, data_dir)
    return signals.tweet_prices(tables.read("tweets"), tables.read("price_quotes"))


def shared_link_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count links to each domain in tweets and in forum posts."""
    tables = Tables(spark, data_dir)
    return signals.shared_link_domains(
        tables.read("tweets"), tables.read("forum_posts")
    )
