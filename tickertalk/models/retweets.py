"""Retweet count prediction from features available at posting time."""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertalk.functions.text import HASHTAG, LINK_SCHEME, MENTION
from tickertalk.functions.times import day_of
from tickertalk.operators.fetches import get_latest_fetch
from tickertalk.operators.joins import lookup_join
from tickertalk.workspace import materialize, materialize_and_measure

# Pseudocount that shrinks each account's mean towards the global mean.
ACCOUNT_SHRINKAGE = 2
RIDGE_PENALTY = 0.01


def predict_retweets(tweets: DataFrame, test_from: date) -> DataFrame:
    """Fit a ridge regression and return `actual` and `predicted` ln(1 + retweets) for tweets from `test_from` on.

    The strongest feature is the account's mean over its training tweets. Training rows use leave-one-out
    target encoding, since target leakage would otherwise make the model overfit to small accounts' means.
    """
    latest_tweets = get_latest_fetch(
        tweets,
        "tweet_id",
        "username",
        "retweets",
        (day_of("posted_at") < test_from).alias("training"),
        _content_features(),
    )
    valid_tweets = latest_tweets.filter(
        "training IS NOT NULL AND retweets >= 0"
    ).withColumn("actual", F.log1p("retweets"))
    examples, stats = materialize_and_measure(
        valid_tweets, mean=F.expr("avg(if(training, actual, NULL))")
    )
    if stats["mean"] is None:
        return examples.selectExpr("tweet_id", "actual", "0D AS predicted")

    centred = examples.withColumn(
        "excess", F.when(F.col("training"), F.col("actual") - stats["mean"])
    )
    account_stats = materialize(
        centred.groupBy("username").agg(
            F.count("excess").alias("seen"), F.sum("excess").alias("summed")
        )
    )
    loo_count_sql = "seen - int(training)"
    account_mean_sql = f"(zeroifnull(summed) - zeroifnull(excess)) / ({loo_count_sql} + {ACCOUNT_SHRINKAGE})"
    features = array_to_vector(
        F.expr(f"content || array({account_mean_sql}, log1p({loo_count_sql}))")
    )
    with_features = lookup_join(centred, account_stats, "username").withColumn(
        "features", features
    )

    regression = LinearRegression(
        labelCol="actual",
        predictionCol="predicted",
        regParam=RIDGE_PENALTY,
        solver="normal",
    )
    model = regression.fit(with_features.filter("training"))
    return model.transform(with_features.filter("NOT training")).select(
        "tweet_id", "actual", "predicted"
    )


def _content_features() -> Column:
    """Build an array of text and posting-time features, treating null text as empty."""
    features = [
        F.log1p(F.regexp_count("text", F.lit(HASHTAG))),
        F.log1p(F.regexp_count("mentions", F.lit(MENTION))),
        F.log1p(F.length("text")),
        F.rlike("text", F.lit(LINK_SCHEME)).cast("double"),
        F.expr("double(startswith(text, '@'))"),
        F.expr("double(weekday(posted_at) >= 5)"),
        F.expr("sin(radians(15 * hour(posted_at)))"),
        F.expr("cos(radians(15 * hour(posted_at)))"),
    ]
    return F.array(*map(F.zeroifnull, features)).alias("content")
