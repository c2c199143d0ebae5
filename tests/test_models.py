"""Test the models for held-out accuracy, data leakage and edge-case handling."""

import csv
import random
from datetime import date, timedelta
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, create_df, collect_tuples, sql_rows
from tickertalk.models import classifiers, retweets, segments, slang, topics
from tickertalk.models.word_odds import classify
from tickertalk.plans import learning
from tickertalk.plans.sql import get_statement
from tickertalk.sinks.runs import find_latest_run
from tickertalk.sources.dated import parse_dated_text
from tickertalk.sources.tables import Tables

EDGE_CASE_TEST_START = date(2015, 3, 20)
LATEST_TWEETS = get_statement("shared/latest_tweets")


def auc(labels: pd.Series, scores: pd.Series) -> float:
    differences = scores[labels].to_numpy()[:, None] - scores[~labels].to_numpy()
    return float(np.mean((np.sign(differences) + 1) / 2))


def test_price_model_predicts_direction_from_text_and_reports_metrics(
    spark, sample_dir, tmp_path
):
    predictions = learning.price_direction_model(
        spark, sample_dir, str(tmp_path)
    ).toPandas()
    labels_sql = f"""
        SELECT DISTINCT day, next.price > today.price FROM ({get_statement("shared/dated_text")})
        JOIN coin_closes today ON today.close_day = day JOIN coin_closes next ON next.close_day = day + 1
        WHERE day >= '2016-01-01'"""
    assert_same_rows(
        zip(predictions.day, predictions.rose), sql_rows(labels_sql, sample_dir)
    )
    assert auc(predictions.rose, predictions.probability) > 0.8

    parts = Path(find_latest_run(spark, str(tmp_path)), "quality").glob("*.csv")
    report = {
        row["predictor"]: row
        for part in parts
        for row in csv.DictReader(part.read_text().splitlines())
    }
    assert float(report["model"]["auc"]) == pytest.approx(
        auc(predictions.rose, predictions.probability), abs=1e-4
    )
    assert float(report["constant"]["auc"]) == 0.5
    assert float(report["model"]["brier"]) < float(report["constant"]["brier"])


def test_price_model_learns_synthetic_signal_despite_edge_cases(spark):
    rng = random.Random(8)
    days = [date(2020, 1, 1) + timedelta(offset) for offset in range(81)]
    prices = dict(zip(days, rng.sample(range(1, 99), len(days))))
    is_up_day = {
        day: prices[next_day] > prices[day] for day, next_day in pairwise(days)
    }
    texts = [
        (day, text)
        for day in days[:77]
        for text in ("Moon!" if is_up_day[day] else "doom,", "the coin")
    ]
    texts += [
        (days[77], ""),
        (days[78], None),
        (days[79], "never seen"),
        (days[80], "no next close"),
    ]
    closes = [
        (day, float("nan") if day == days[70] else float(price))
        for day, price in prices.items()
    ]

    predictions, _ = classifiers.predict_price_direction(
        create_df(spark, "day date, text string", texts),
        create_df(spark, "day date, price double", closes),
        days[60],
    )
    probs = {row.day: row.probability for row in predictions.collect()}
    assert sorted(probs) == days[60:69] + days[71:80]
    assert all(
        (probs[day] > 0.9) if is_up_day[day] else (probs[day] < 0.1)
        for day in probs
        if day < days[77]
    )
    assert all(0 < probs[day] < 1 for day in days[77:80])


def test_future_prices_do_not_leak_into_price_model(spark, sample_dir):
    tables = Tables(spark, sample_dir)
    dated_text = parse_dated_text(tables.read("dated_lines")).good
    inverted_closes = tables.closes().withColumn(
        "price", F.expr("if(day > DATE '2016-01-01', 1 / price, price)")
    )
    baseline, perturbed = (
        classifiers.predict_price_direction(dated_text, closes, date(2016, 1, 1))[
            0
        ].drop("rose")
        for closes in (tables.closes(), inverted_closes)
    )
    assert_same_rows(perturbed, collect_tuples(baseline))


def test_sentiment_model_generalises_to_held_out_tweets(spark, sample_dir):
    labelled = learning.tweet_sentiment_model(spark, sample_dir).dropna().toPandas()
    assert auc(labelled.label > 0, labelled.probability) > 0.7


def test_sentiment_model_excludes_hashtags_from_features(spark, sample_dir):
    tables = Tables(spark, sample_dir)
    only_tags = tables.read("tweets").withColumn(
        "text", F.expr("if(favorites > 1, '#gold', '#scam')")
    )
    scored = classifiers.predict_tweet_sentiment(
        only_tags, tables.lexicon(), learning.TWEET_TEST_START
    ).toPandas()
    assert set(scored.label) == {1, -1}
    assert scored.probability.nunique() == 1


def test_sentiment_model_labels_and_scores_all_held_out_edge_cases(spark, odd_dir):
    tables = Tables(spark, odd_dir)
    scored = classifiers.predict_tweet_sentiment(
        tables.read("tweets"), tables.lexicon(), EDGE_CASE_TEST_START
    )
    labels_sql = f"""
        WITH messages AS (FROM ({LATEST_TWEETS}) WHERE posted_at >= '{EDGE_CASE_TEST_START}')
        SELECT DISTINCT tweet_id, nullif(sign(sentiment), 0)
        FROM messages LEFT JOIN ({get_statement("shared/rated_tags")}) USING (tweet_id)"""
    assert_same_rows(scored.drop("probability"), sql_rows(labels_sql, odd_dir))
    assert all(0 <= row.probability <= 1 for row in scored.collect())


@pytest.mark.parametrize(
    ("targets", "probability"), [([], 0.5), ([True], 2 / 3), ([True, False], 0.5)]
)
def test_classifier_returns_prior_without_informative_features(
    spark, targets, probability
):
    rows = [(row_id, target, "same", 1) for row_id, target in enumerate(targets)]
    words = create_df(
        spark,
        "id int, target boolean, word string, n int",
        [*rows, (8, None, "same", 1), (9, None, None, 1)],
    )
    assert_same_rows(classify(words), [(8, probability), (9, probability)])


def test_retweet_model_beats_mean_baseline_without_leakage(spark, sample_dir):
    predictions = learning.retweet_model(spark, sample_dir).toPandas()
    assert (
        np.sqrt(np.mean((predictions.actual - predictions.predicted) ** 2))
        < 0.75 * predictions.actual.std()
    )

    inflated_counts = {
        name: F.expr(f"if(posted_at >= '2016-07-01', {name} * 9, {name})")
        for name in ("retweets", "favorites")
    }
    tweets = Tables(spark, sample_dir).read("tweets").withColumns(inflated_counts)
    perturbed = retweets.predict_retweets(tweets, learning.TWEET_TEST_START)
    assert_same_rows(
        perturbed.drop("actual"), zip(predictions.tweet_id, predictions.predicted)
    )


@pytest.mark.parametrize(
    "test_from", [EDGE_CASE_TEST_START, date(2011, 1, 1), date(2000, 1, 1)]
)
def test_retweet_predictions_are_complete_and_finite_with_little_training_data(
    spark, odd_dir, test_from
):
    predictions = retweets.predict_retweets(
        Tables(spark, odd_dir).read("tweets"), test_from
    )
    labels_sql = f"""
        SELECT tweet_id, ln(1 + retweets) FROM ({LATEST_TWEETS}) WHERE posted_at >= '{test_from}' AND retweets >= 0"""
    assert_same_rows(predictions.drop("predicted"), sql_rows(labels_sql, odd_dir))
    assert np.isfinite([row.predicted for row in predictions.collect()]).all()


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_authors_are_assigned_to_nearest_segment_centroid(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    authors = learning.author_segments(spark, data_dir).toPandas()
    profiles_sql = f"""
        SELECT author, count(*) - count(comment_id), count(comment_id),
            count(DISTINCT {get_statement("shared/created_day")}), count(DISTINCT sub)
        FROM (({get_statement("shared/latest_posts")}) UNION ALL BY NAME ({get_statement("shared/latest_comments")}))
        WHERE author IS NOT NULL GROUP BY author"""
    assert_same_rows(
        authors.drop(columns="segment").itertuples(index=False),
        sql_rows(profiles_sql, data_dir),
    )

    features = np.log1p(authors[segments.PROFILE_COLUMNS])
    centroids = features.groupby(authors.segment).mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert centroids.sum(axis=1).is_monotonic_increasing
    nearest = np.linalg.norm(
        features.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    ).argmin(axis=1)
    assert np.mean(nearest == authors.segment) >= 0.98


def test_segmentation_handles_fewer_profiles_than_segments(spark):
    rows = [("a", 1, 0, 1, 1), ("b", 1, 0, 1, 1), ("c", 9, 9, 9, 2)]
    profiles = create_df(
        spark, "author string, posts int, comments int, active_days int, subs int", rows
    )
    assert_same_rows(
        segments.segment_authors(profiles).select("author", "segment"),
        [("a", 0), ("b", 0), ("c", 1)],
    )


def test_recovers_synthetic_topics_and_monthly_shares(spark):
    rng = random.Random(4)
    vocabularies = {
        name: [f"{name}{letter}" for letter in "abcdefghijkl"]
        for name in ("mine", "trade")
    }
    mixtures = {
        date(2020, 1, 1): ["mine"] * 80 + ["trade"] * 20,
        date(2020, 2, 1): ["mine"] * 30 + ["trade"] * 70,
    }
    rows = [
        (month, "The " + " ".join(rng.choices(vocabularies[name], k=40)))
        for month, names in mixtures.items()
        for name in names
    ]
    rows += [(date(2020, 3, 1), text) for text in (None, "", "the 42")]

    documents = create_df(spark, "month date, text string", rows)
    stopwords = create_df(spark, "word string", [("the",)])
    unassigned_row, *topic_rows = sorted(
        topics.monthly_topics(documents, stopwords, topics=2).collect()
    )
    assert tuple(unassigned_row) == (-1, "", date(2020, 3, 1), 3, 1.0)
    assert len(topic_rows) == 4
    for row in topic_rows:
        (name,) = {word[:-1] for word in row.leading_words.split()}
        assert row.documents == mixtures[row.month].count(name)
        assert row.share == pytest.approx(row.documents / 100, abs=0.02)


def test_topics_cover_all_words_and_documents_regardless_of_partitioning(
    spark, configure
):
    rng = random.Random(5)
    january = [
        (date(2020, 1, 1), " ".join(f"old{(100 * n + k) % 55_000}" for k in range(100)))
        for n in range(1100)
    ]
    february = [
        (date(2020, 2, 1), " ".join(f"new{k}" for k in rng.sample(range(200), 20)))
        for _ in range(500)
    ]
    documents = create_df(spark, "month date, text string", january + february)
    stopwords = create_df(spark, "word string", [])

    result = topics.monthly_topics(
        documents.coalesce(1), stopwords, topics=3
    ).toPandas()
    assert result.groupby("month").documents.sum().tolist() == [1100, 500]
    assert result.groupby("month").share.sum().tolist() == pytest.approx([1, 1])
    assert (
        result[result.month == date(2020, 2, 1)]
        .nlargest(1, "documents")
        .leading_words.item()
        .startswith("new")
    )

    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "3",
        }
    )
    repartitioned_result = topics.monthly_topics(
        documents.repartition(5), stopwords, topics=3
    )
    assert sorted(collect_tuples(repartitioned_result)) == sorted(
        result.itertuples(index=False, name=None)
    )


def test_proposes_synthetic_slang_and_excludes_neutral_words_and_spam(spark):
    texts = [f"{number} the coin #Good MOON, 42" for number in range(60)]
    texts += [f"{number} the coin bad rekt" for number in range(60)]
    texts += [
        f"{number} {text}" for number in range(3) for text in ("good rekt", "bad moon")
    ]
    texts += ["good spam"] * 500 + [None, "", "good " + "filler " * 5000 + "bad rekt"]
    lexicon = create_df(spark, "word string, polarity int", [("good", 1), ("bad", -1)])

    result = slang.propose_slang(
        create_df(spark, "text string", zip(texts)),
        lexicon,
        create_df(spark, "word string", [("the",)]),
    )
    proposals = result.select("word", "polarity", "passages", "similar_words")
    assert_same_rows(proposals, [("moon", 1, 63, "good"), ("rekt", -1, 64, "bad")])


def test_held_out_lexicon_words_are_proposed_with_correct_polarity(spark, sample_dir):
    tables = Tables(spark, sample_dir)
    held_out = F.length("word") == 6
    proposals = slang.propose_slang(
        tables.messages(), tables.lexicon().where(~held_out), tables.stopwords()
    ).collect()
    ground_truth, seeds = (
        dict(tables.lexicon().where(condition).collect())
        for condition in (held_out, ~held_out)
    )

    recovered = [row for row in proposals if row.word in ground_truth]
    assert len(recovered) >= 10
    assert all(row.polarity == ground_truth[row.word] for row in recovered)
    assert all(row.word not in seeds for row in proposals)
    assert all(
        seeds[similar] == row.polarity
        for row in proposals
        for similar in row.similar_words.split()
    )
