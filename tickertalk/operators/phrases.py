"""Collocations and distinctive words in forum comments, based on the latest fetch of each comment."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickertalk.functions.numbers import total
from tickertalk.functions.text import normalized_words
from tickertalk.operators.counts import remove_stopwords, word_counts
from tickertalk.operators.fetches import get_latest_fetch
from tickertalk.operators.joins import lookup_join
from tickertalk.operators.ranking import top_n_per_group
from tickertalk.workspace import materialize_and_measure


def word_collocations(
    comments: DataFrame, stopwords: DataFrame, min_count: int = 5
) -> DataFrame:
    """Return frequent bigrams that contain no stop words, with their `lift` relative to independence."""
    tokenized = get_latest_fetch(comments, "comment_id", "text").select(
        normalized_words("text").alias("words")
    )
    word_pairs = tokenized.selectExpr(
        "inline(arrays_zip(words, slice(words, 2, size(words)))) AS (word_a, word_b)"
    )
    bigrams = word_pairs.filter("word_b IS NOT NULL")
    for side in ("word_a", "word_b"):
        bigrams = remove_stopwords(bigrams, stopwords, side)

    counts, metrics = materialize_and_measure(
        bigrams.groupBy("word_a", "word_b").agg(F.count("*").alias("n")),
        pairs=total("n"),
    )
    frequent = counts.filter(F.col("n") >= min_count)
    for side in ("word_a", "word_b"):
        frequent = lookup_join(
            frequent, counts.groupBy(side).agg(F.sum("n").alias(f"with_{side}")), side
        )
    return frequent.selectExpr(
        "word_a",
        "word_b",
        "n",
        f"n / with_word_a * {metrics['pairs']} / with_word_b AS lift",
    )


def distinctive_words(
    comments: DataFrame, stopwords: DataFrame, top_n: int = 20, min_count: int = 5
) -> DataFrame:
    """Return each sub's top words, ranked by the sub's `share` of the word's forum-wide occurrences."""
    counts = word_counts(
        get_latest_fetch(comments, "comment_id", "sub", "text"), stopwords, by=["sub"]
    )
    # After aggregation each word has at most one row per sub, so common words cannot skew this window.
    shares = counts.withColumn(
        "share", F.col("n") / F.sum("n").over(Window.partitionBy("word"))
    )
    candidates = shares.filter(F.col("n") >= min_count)
    return top_n_per_group(
        candidates, "sub", [F.desc("share"), F.desc("n"), "word"], top_n
    )
