"""Queries that train a model on the tables and return its results or predictions."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tickertalk.models import classifiers, retweets, segments, slang, topics
from tickertalk.sinks.formats import write_table_csv
from tickertalk.sinks.runs import Run
from tickertalk.sources.dated import parse_dated_text
from tickertalk.sources.tables import Tables
from tickertalk.workspace import materialize

# Train/test split dates: models are trained on earlier data and tested on the rest.
PRICE_TEST_START = date(2016, 1, 1)
TWEET_TEST_START = date(2016, 7, 1)


def price_direction_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    test_from: date = PRICE_TEST_START,
) -> DataFrame:
    """Predict the probability of a rise after each test day from forum text; write `quality` vs. a constant baseline."""
    tables = Tables(spark, data_dir)
    dated_text = parse_dated_text(tables.read("dated_lines")).good
    predictions, base_rate = classifiers.predict_price_direction(
        dated_text, tables.closes(), test_from
    )
    metrics = materialize(classifiers.quality(predictions, "rose", base_rate))
    with Run(spark, output) as run:
        run.write("quality", metrics, write_table_csv)
        logging.getLogger(__name__).info(
            "quality from %s on: %s", test_from, metrics.collect()
        )
    return predictions


def tweet_sentiment_model(
    spark: SparkSession, data_dir: str, test_from: date = TWEET_TEST_START
) -> DataFrame:
    """Predict the probability that each test tweet is positive, training on hashtag-derived labels."""
    tables = Tables(spark, data_dir)
    return classifiers.predict_tweet_sentiment(
        tables.read("tweets"), tables.lexicon(), test_from
    )


def retweet_model(
    spark: SparkSession, data_dir: str, test_from: date = TWEET_TEST_START
) -> DataFrame:
    """Predict retweets for each test tweet from features available at posting time."""
    return retweets.predict_retweets(Tables(spark, data_dir).read("tweets"), test_from)


def author_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster forum authors into five segments by volume and breadth of activity."""
    return segments.segment_authors(
        segments.author_profiles(*Tables(spark, data_dir).forum())
    )


def forum_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract topics from posts and comments, with each topic's top terms and monthly share."""
    tables = Tables(spark, data_dir)
    return topics.monthly_topics(
        topics.forum_documents(*tables.forum()), tables.stopwords()
    )


def lexicon_expansion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest slang terms from tweets and comments to add to the positive or negative lexicon."""
    tables = Tables(spark, data_dir)
    return slang.propose_slang(tables.messages(), tables.lexicon(), tables.stopwords())
