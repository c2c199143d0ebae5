"""Forum topic modeling with a mixture of unigrams and a shared background distribution.

Each message has one topic. Each of its distinct words is drawn from either that topic or the background
distribution (Zhai, Velivelli and Yu, 2004). The model is fitted by full-batch expectation maximisation (EM).
Feature hashing maps words to a fixed number of buckets, so no vocabulary has to be collected or truncated.
"""

import warnings
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickertalk.functions.text import is_plain_word, normalized_words
from tickertalk.functions.times import epoch_day, month_of
from tickertalk.operators.counts import count_tokens, remove_stopwords
from tickertalk.operators.fetches import get_latest_fetch
from tickertalk.workspace import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

NO_TOPIC = -1
NUM_BUCKETS = 1 << 16
BACKGROUND_SHARE = 0.7
MAX_PASSES = 200
MESSAGE_BATCH_SIZE = 2048

# Start with this multiple of the requested topic count, then merge the most similar topics, so that a poor
# random initialization does not cause a topic to be missed.
OVERCLUSTER_FACTOR = 4
# Sum probabilities as integer multiples of 1 / FIXED_POINT_SCALE, so results don't depend on order or partitioning.
FIXED_POINT_SCALE = 1 << 16


def forum_documents(post_fetches: DataFrame, comment_fetches: DataFrame) -> DataFrame:
    """Return the `month` and `text` of every post (including its title) and comment."""
    month = month_of(epoch_day("created")).alias("month")
    posts = get_latest_fetch(
        post_fetches, "post_id", month, F.concat_ws(" ", "title", "text").alias("text")
    )
    comments = get_latest_fetch(comment_fetches, "comment_id", month, "text")
    return posts.drop("post_id").unionByName(comments.drop("comment_id"))


@dataclass(frozen=True, eq=False)
class TopicMixture:
    """Model parameters: the log `prior` per topic and the log `lift` over the background per bucket and topic."""

    prior: np.ndarray
    lift: np.ndarray

    @classmethod
    def of(
        cls,
        topic_word_counts: np.ndarray,
        topic_sizes: np.ndarray,
        background: np.ndarray,
    ) -> Self:
        """Estimate the parameters from each topic's non-background word counts and message count (M-step)."""
        ratio = (topic_word_counts / background[:, None] + 1e-3) / (
            topic_word_counts.sum(axis=0) + 1e-3
        )
        lift = np.log(
            BACKGROUND_SHARE + (1 - BACKGROUND_SHARE) * ratio.astype(np.float32)
        )
        return cls(np.log((topic_sizes + 1) / (topic_sizes + 1).sum()), lift)

    def posterior(self, buckets: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """Return each message's topic probabilities and log-likelihood ratio to the background, in fixed point."""
        offsets = buckets.offsets.to_numpy()[:-1]
        scores = (
            np.add.reduceat(
                self.lift[buckets.flatten().to_numpy()],
                offsets - offsets[0],
                dtype=float,
            )
            + self.prior
        )
        log_likelihood = np.logaddexp.reduce(scores, axis=1, keepdims=True)
        return tuple(
            np.rint(values * FIXED_POINT_SCALE).astype(np.int64)
            for values in (np.exp(scores - log_likelihood), log_likelihood)
        )

    def expectations(self, messages: DataFrame) -> tuple[np.ndarray, np.ndarray, float]:
        """Run one E-step and return word counts per bucket and topic, messages per topic, and the log likelihood."""
        topic_cols = [f"t{topic}" for topic in range(len(self.prior))]

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((NUM_BUCKETS + 2, len(topic_cols)), np.int64)
            for batch in _slice_batches(batches):
                posteriors, log_likelihood = self.posterior(batch["buckets"])
                indices = batch["buckets"].flatten().to_numpy()[:, None] * len(
                    topic_cols
                ) + np.arange(len(topic_cols))
                np.add.at(
                    sums.ravel(),
                    indices.ravel(),
                    posteriors.repeat(batch["buckets"].value_lengths(), axis=0).ravel(),
                )
                sums[NUM_BUCKETS] += posteriors.sum(axis=0)
                sums[NUM_BUCKETS + 1] += log_likelihood.sum()
            nonzero_rows = np.flatnonzero(sums.any(axis=1))
            yield pa.record_batch(
                [nonzero_rows, *sums[nonzero_rows].T], ["row", *topic_cols]
            )

        partial_sums = messages.select("buckets").mapInArrow(
            aggregate_partition,
            ", ".join(f"`{name}` long" for name in ["row", *topic_cols]),
        )
        row_indices, *columns = (
            partial_sums.groupBy("row").sum(*topic_cols).toArrow().columns
        )
        totals = np.zeros((NUM_BUCKETS + 2, len(topic_cols)))
        totals[row_indices.to_numpy()] = np.column_stack(columns) / FIXED_POINT_SCALE
        return totals[:NUM_BUCKETS], totals[NUM_BUCKETS], totals[NUM_BUCKETS + 1, 0]


def fit_topics(
    messages: DataFrame, topics: int, tolerance: float, seed: int
) -> TopicMixture:
    """Fit on rows with non-empty `buckets` until the relative change in log likelihood is within `tolerance`."""

    def run_em(model: TopicMixture, tolerance: float) -> tuple[np.ndarray, ...]:
        prev_log_likelihood = np.inf
        for _ in range(MAX_PASSES):
            word_counts, topic_sizes, log_likelihood = model.expectations(messages)
            background = np.maximum(word_counts.sum(axis=1), 1) / max(
                word_counts.sum(), 1
            )
            # Leave one occurrence out; otherwise a message's own rare words would lock it into its initial topic.
            topic_word_counts = np.maximum(word_counts - 1, 0) * np.maximum(
                1 - BACKGROUND_SHARE * np.exp(-model.lift), 0
            )
            if abs(log_likelihood - prev_log_likelihood) <= max(
                tolerance * abs(log_likelihood), 1 / FIXED_POINT_SCALE
            ):
                break
            model = TopicMixture.of(topic_word_counts, topic_sizes, background)
            prev_log_likelihood = log_likelihood
        else:
            warnings.warn(f"the topics still changed after {MAX_PASSES} passes")
        return word_counts, topic_word_counts, topic_sizes, background

    initial_topics = OVERCLUSTER_FACTOR * topics
    noise = 0.1 * np.random.default_rng(seed).standard_normal(
        (NUM_BUCKETS, initial_topics), np.float32
    )
    word_counts, topic_word_counts, topic_sizes, background = run_em(
        TopicMixture(np.full(initial_topics, -np.log(initial_topics)), noise),
        20 * tolerance,
    )
    merge_matrix = _merge_similar_topics(word_counts[word_counts.any(axis=1)], topics)
    return TopicMixture.of(
        *run_em(
            TopicMixture.of(
                topic_word_counts @ merge_matrix, topic_sizes @ merge_matrix, background
            ),
            tolerance,
        )[1:]
    )


def monthly_topics(
    documents: DataFrame,
    stopwords: DataFrame,
    topics: int = 10,
    tolerance: float = 1e-3,
    seed: int = 1,
) -> DataFrame:
    """Return the `leading_words`, number of assigned `documents` and mean `share` for each `topic` and `month`.

    Documents left empty by word filtering get topic -1, so each month's counts are complete and its shares sum to 1.
    """
    # Materialize to keep the ids stable, so words can be regrouped by message after the stop word anti-join.
    documents_with_id = materialize(
        documents.select("month", F.monotonically_increasing_id().alias("id"), "text")
    )
    plain_words = F.filter(
        F.array_distinct(normalized_words("text")), lambda word: is_plain_word(word)
    )
    tokens = remove_stopwords(
        documents_with_id.select("month", "id", F.explode(plain_words).alias("word")),
        stopwords,
    )
    grouped = tokens.unionByName(
        documents_with_id.drop("text"), allowMissingColumns=True
    ).groupBy("month", "id")
    tokenized = grouped.agg(F.sort_array(F.collect_list("word")).alias("words")).drop(
        "id"
    )
    messages = materialize(
        tokenized.withColumn(
            "buckets", F.expr(f"transform(words, w -> pmod(hash(w), {NUM_BUCKETS}))")
        )
    )
    model = fit_topics(messages.filter("size(words) > 0"), topics, tolerance, seed)

    def assign_topics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches):
            posteriors, _ = model.posterior(batch["buckets"])
            predictions = {
                "main": posteriors.argmax(axis=1).astype(np.int32),
                "shares": list(posteriors),
            }
            yield pa.record_batch(
                {"month": batch["month"], "words": batch["words"], **predictions}
            )

    schema = "month date, words array<string>, main int, shares array<long>"
    assignments = materialize(
        messages.filter("size(words) > 0").mapInArrow(assign_topics, schema)
    )
    topic_shares = assignments.selectExpr(
        "month", "main", "posexplode(shares) AS (topic, share)"
    ).union(
        messages.filter("size(words) = 0").select(
            "month", F.lit(NO_TOPIC), F.lit(NO_TOPIC), F.lit(FIXED_POINT_SCALE)
        )
    )
    totals = topic_shares.groupBy("topic", "month").agg(
        F.expr("count_if(topic = main) AS documents"), F.expr("sum(share) AS sum")
    )
    label = F.coalesce(
        F.get(F.lit(_top_topic_words(assignments, topics)), "topic"), F.lit("")
    )
    share = F.col("sum") / F.sum("sum").over(Window.partitionBy("month"))
    return totals.select(
        "topic",
        label.alias("leading_words"),
        "month",
        "documents",
        share.alias("share"),
    )


def _top_topic_words(assignments: DataFrame, topics: int, top_n: int = 10) -> list[str]:
    """Return each topic's top words, ranked by their contribution to its KL divergence from the corpus."""
    token_totals = dict(
        assignments.groupBy("main").agg(F.sum(F.size("words"))).collect()
    )
    weights = F.lit(
        [
            token_totals.get(topic, 0) / max(sum(token_totals.values()), 1)
            for topic in range(topics)
        ]
    )
    expected = F.sum("n").over(Window.partitionBy("word")) * F.get(weights, "main")
    scored = count_tokens(assignments, F.col("words"), "word", by=["main"]).withColumn(
        "expected", expected
    )
    rank = F.row_number().over(
        Window.partitionBy("main").orderBy(
            F.expr("n * ln(expected / n)"), F.desc("n"), "word"
        )
    )
    top_words = sorted(
        scored.select("main", rank.alias("rank"), "word")
        .filter(F.col("rank") <= top_n)
        .collect()
    )
    return [
        " ".join(row.word for row in top_words if row.main == topic)
        for topic in range(topics)
    ]


def _merge_similar_topics(word_counts: np.ndarray, topics: int) -> np.ndarray:
    """Return a matrix that sums columns into `topics` groups, merging pairs greedily by least likelihood loss."""

    def log_likelihood(group: tuple[int, ...]) -> float:
        counts = word_counts[:, group].sum(axis=1)
        return counts[counts > 0] @ np.log(counts[counts > 0] / counts.sum())

    groups = {
        (topic,): log_likelihood((topic,)) for topic in range(word_counts.shape[1])
    }
    losses = {}
    while len(groups) > topics:
        for a, b in set(combinations(groups, 2)) - losses.keys():
            losses[a, b] = groups[a] + groups[b] - log_likelihood(a + b)
        a, b = min(combinations(groups, 2), key=losses.get)
        groups[a + b] = groups.pop(a) + groups.pop(b) - losses[a, b]
    return np.array(
        [[topic in group for group in groups] for topic in range(word_counts.shape[1])],
        float,
    )


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            batch.slice(start, MESSAGE_BATCH_SIZE)
            for start in range(0, batch.num_rows, MESSAGE_BATCH_SIZE)
        )
