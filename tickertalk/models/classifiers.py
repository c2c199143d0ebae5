"""Text-only classifiers for next-day price direction and tweet sentiment."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickertalk.functions.text import extract_tags, normalized_words, remove_hashtags
from tickertalk.functions.times import day_of
from tickertalk.models.word_odds import classify
from tickertalk.operators.fetches import get_latest_fetch
from tickertalk.operators.joins import join_by_day
from tickertalk.operators.sentiment import join_lexicon
from tickertalk.operators.series import filter_valid_prices
from tickertalk.workspace import materialize


def predict_price_direction(
    dated_texts: DataFrame, closes: DataFrame, test_from: date
) -> tuple[DataFrame, float]:
    """Predict the `probability` of a higher next close for each `day` from `test_from` on, with the outcome `rose`.

    Also returns the base rate of rises over the training days, which is the best constant baseline.
    """
    prices = filter_valid_prices(closes)
    price_pairs = join_by_day(
        prices, prices.selectExpr("day - 1 AS day", "price AS next_price")
    )
    examples = join_by_day(
        dated_texts, price_pairs.selectExpr("day", "next_price > price AS rose")
    )
    tokens = examples.select(
        "day", "rose", F.explode_outer(normalized_words("text")).alias("word")
    )
    word_counts = materialize(
        tokens.groupBy("day", "rose", "word").agg(F.count("*").alias("n"))
    )
    with_target = word_counts.withColumn(
        "target", F.when(F.col("day") < test_from, F.col("rose"))
    )
    base_rate = (
        with_target.select("day", "target")
        .distinct()
        .selectExpr("coalesce(avg(int(target)), 0.5D)")
        .first()[0]
    )
    return classify(with_target), base_rate


def predict_tweet_sentiment(
    tweets: DataFrame, lexicon: DataFrame, test_from: date
) -> DataFrame:
    """Return the hashtag-derived `label`, if any, and the `probability` of label 1 for each tweet from `test_from` on.

    Hashtags are removed from the model's input text to prevent label leakage.
    """
    day = day_of("posted_at").alias("day")
    text = remove_hashtags("text").alias("text")
    texts = materialize(
        get_latest_fetch(
            tweets, "tweet_id", day, text, extract_tags("text").alias("tags")
        )
    )
    matches = join_lexicon(
        texts.select("tweet_id", F.explode("tags").alias("tag")), lexicon
    )
    sentiments = matches.groupBy("tweet_id").agg(F.sum("polarity").alias("sentiment"))
    with_sentiment = texts.filter("day IS NOT NULL").join(
        sentiments, "tweet_id", "left"
    )
    labelled = with_sentiment.withColumn(
        "label", F.expr("nullif(int(sign(sentiment)), 0)")
    )
    is_training = F.col("day") < test_from
    target = F.when(is_training, F.col("label") > 0)
    words = F.array_distinct(normalized_words("text"))
    examples = labelled.filter(~is_training | F.isnotnull("label"))
    documents = materialize(
        examples.select(
            "tweet_id", "label", target.alias("target"), words.alias("words")
        )
    )
    return classify(
        documents.selectExpr(
            "tweet_id", "label", "target", "explode_outer(words) AS word", "1 AS n"
        )
    )


def quality(predictions: DataFrame, label_col: str, baseline: float) -> DataFrame:
    """Compute accuracy, Brier score and ROC AUC for `probability` and for a constant baseline."""
    stacked = predictions.selectExpr(
        f"stack(2, 'model', probability, 'constant', {baseline}D) AS (predictor, p)",
        f"int(`{label_col}`) AS y",
    )
    stats_by_score = stacked.groupBy("predictor", "p").agg(
        F.expr("sum(y) AS positives"),
        F.expr("sum(1 - y) AS negatives"),
        F.expr("count_if(int(p > 0.5) = y) AS hits"),
        F.expr("sum(pow(p - y, 2)) AS squared_error"),
    )
    cumulative = stats_by_score.withColumn(
        "so_far", F.sum("negatives").over(Window.partitionBy("predictor").orderBy("p"))
    )
    return cumulative.groupBy("predictor").agg(
        F.expr("sum(positives + negatives) AS examples"),
        F.expr("sum(hits) / sum(positives + negatives) AS accuracy"),
        F.expr("sum(squared_error) / sum(positives + negatives) AS brier"),
        F.expr(
            "try_divide(sum(positives * (so_far - negatives / 2)), double(sum(positives)) * sum(negatives)) AS auc"
        ),
    )
