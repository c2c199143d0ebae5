"""Queries over raw tweet CSV lines and dated forum text."""

from pyspark.sql import DataFrame, SparkSession

from tickertalk.jobs import dated_text, tweets
from tickertalk.sources.dated import parse_dated_text
from tickertalk.sources.lists import parse_lexicon, parse_trend_dates
from tickertalk.sources.tables import Tables


def read_tweets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse tweet CSV lines into a typed table, preserving each row's source file and line."""
    return tweets.read_tweets(Tables(spark, data_dir).read("tweet_lines"), output)


def top_hashtags(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rank all hashtags in the tweet files by frequency."""
    return tweets.top_hashtags(Tables(spark, data_dir).read("tweet_lines"), output)


def top_words(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rank all words in the tweet files by frequency, excluding stop words."""
    tables = Tables(spark, data_dir)
    return tweets.top_words(tables.read("tweet_lines"), tables.stopwords(), output)


def sentiment_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score lexicon hashtags in the tweet files by the sentiment and length of their tweets."""
    tables = Tables(spark, data_dir)
    lexicon = parse_lexicon(*tables.required_lookups("positive", "negative"))
    return tweets.sentiment_report(tables.read("tweet_lines"), lexicon, output)


def tweet_activity(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute daily retweet-weighted volume from the tweet files and label each day with its period."""
    return tweets.tweet_activity(Tables(spark, data_dir).read("tweet_lines"), output)


def raw_line_hashtags(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Extract hashtags from entire unparsed lines and rank them by frequency."""
    return tweets.raw_line_hashtags(Tables(spark, data_dir).read("tweet_lines"), output)


def raw_field_words(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rank words in the fifth comma-separated field of the unparsed lines by frequency."""
    tables = Tables(spark, data_dir)
    return tweets.raw_field_words(
        tables.read("tweet_lines"), tables.lookup("stop"), output
    )


def raw_line_sentiment(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score lexicon hashtags, treating each entire unparsed line as one message."""
    tables = Tables(spark, data_dir)
    return tweets.raw_line_sentiment(
        tables.read("tweet_lines"), tables.lexicon(), output
    )


def dated_word_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split dated text on single spaces and return case-sensitive token counts."""
    return dated_text.dated_word_counts(
        Tables(spark, data_dir).read("dated_lines"), output
    )


def trend_word_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score words in dated text against manually maintained lists of rising and falling days."""
    tables = Tables(spark, data_dir)
    trend = parse_trend_dates(*tables.required_lookups("rise_days", "fall_days"))
    return dated_text.trend_word_scores(tables.read("dated_lines"), trend, output)


def words_vs_trend(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score words in dated text against the trend of the smoothed coin price."""
    tables = Tables(spark, data_dir)
    return dated_text.words_vs_trend(
        tables.read("dated_lines"), tables.closes(), output
    )


def read_dated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each valid dated line into its date and text."""
    return parse_dated_text(Tables(spark, data_dir).read("dated_lines")).good
