"""Parsers for lookup lists with one entry per `line`: sentiment words, stop words and manually labelled dates."""

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertalk.functions.text import normalize_word
from tickertalk.functions.times import parse_day

# Tweet-specific additions to the English stop words: retweet markers, truncated links and standalone punctuation.
TWEET_STOPWORDS = ("rt", "via", "&amp;", "http://", "https://", "-", ":", "...")


def parse_lexicon(positive: DataFrame, negative: DataFrame) -> DataFrame:
    """Return one row per lowercase `word` with `polarity` 1 or -1. A word in both lists is treated as positive.

    Empty lines and comments, which start with ';', are skipped.
    """
    line = F.col("line")
    word = F.when((line != "") & ~line.startswith(";"), F.lower(line))
    return _merge_signed_lists(positive, negative, word).toDF("word", "polarity")


def parse_trend_dates(rising: DataFrame, falling: DataFrame) -> DataFrame:
    """Return one row per listed `day` with `weight` 1 or -1. A day in both lists is treated as rising."""
    return _merge_signed_lists(rising, falling, parse_day("line")).toDF("day", "weight")


def parse_stopwords(lines: DataFrame) -> DataFrame:
    """Return each line as a `word`, normalized the same way as the words being filtered."""
    return lines.select(normalize_word("line").alias("word"))


def default_stop_lines(spark: SparkSession) -> DataFrame:
    """Return the default stop word list: Spark's English stop words plus `TWEET_STOPWORDS`."""
    words = [*StopWordsRemover.loadDefaultStopWords("english"), *TWEET_STOPWORDS]
    return spark.range(1, numPartitions=1).select(
        F.explode(F.split(F.lit(" ".join(words)), " ")).alias("line")
    )


def _merge_signed_lists(
    positive: DataFrame, negative: DataFrame, entry: Column
) -> DataFrame:
    lines = positive.selectExpr("line", "1 AS sign").unionByName(
        negative.selectExpr("line", "-1 AS sign")
    )
    return (
        lines.select(entry.alias("entry"), "sign")
        .dropna()
        .groupBy("entry")
        .agg(F.max("sign"))
    )
