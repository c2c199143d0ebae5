"""Toxicity scoring with weak supervision (Ratner et al., "Data programming", 2016).

Lexicon and regex labelling functions (voters) vote on every document. A label model estimates their accuracies
and correlations from the votes and assigns each document a toxicity probability. A logistic regression over
hashed words and stems is then trained on these soft labels, so it generalises to words that no voter covers.

Optional ratings are used to mine lexicons for the corpus's languages and to anchor the label model.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertalk.llm.batches import add_computed_columns, slice_batches, offsets
from tickertalk.llm.documents import text
from tickertalk.llm.label_model import LabelModel, pack_votes
from tickertalk.llm.labelled import Example, sample_labelled_examples, text_hash
from tickertalk.llm.linear import Features, sigmoid, sparse_adam
from tickertalk.llm.stored import load_arrays, save_arrays
from tickertalk.llm.voters import (
    TERM_VIEWS,
    Terms,
    Voter,
    builtin_voters,
    mine_lexicon_voters,
    votes,
)
from tickertalk.operators.joins import lookup_join
from tickertalk.workspace import ScratchTable

# Feature selection threshold: a bucket's toxic count must be this many standard deviations above its expected value.
MIN_DEVIATIONS = 3.0


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Training settings. Lexicon mining and classifier training use separate samples.

    Each sample is capped at `max_rows` texts and `max_bytes` bytes. Voting and the label model use all documents.
    `penalty` is the L1 regularisation strength.
    """

    max_rows: int = 6000
    max_bytes: int = 16 << 20
    buckets: int = 1 << 21
    penalty: float = 0.02
    steps: int = 300


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """Classifier `weights` and `bias`, plus the `label_model` and names of the `voters` used to train it."""

    weights: np.ndarray
    bias: float
    voters: list[str]
    label_model: LabelModel

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        ratings: DataFrame | None = None,
        voters: Sequence[Voter] = (),
        config: ToxicityTrainingConfig = ToxicityTrainingConfig(),
    ) -> Self:
        """Train on the `text` column of `docs`, using the built-in voters if no `voters` are given.

        `ratings` has `doc_id` and `toxic` (0, 1, or null for unrated). The maximum per document is used and unmatched
        ratings are ignored. Null text is treated as empty. Duplicate rows each contribute votes but are sampled once.
        """
        id_cols = ["doc_id"] if ratings is not None else []
        texts, voters = docs.select(*id_cols, text().alias("text")), list(
            voters or builtin_voters()
        )
        if ratings is not None:
            ratings = ratings.groupBy("doc_id").agg(
                F.expr("max(int(int(toxic) > 0)) AS label")
            )
            voters += mine_lexicon_voters(
                _iter_example_batches(
                    sample_labelled_examples(
                        texts, config.max_rows, config.max_bytes, ratings
                    )
                )
            )

        with_votes = add_computed_columns(
            texts.select("*", text_hash()),
            "text",
            "votes binary",
            lambda batch: _compute_packed_votes(voters, batch),
        )
        with ScratchTable(with_votes.drop("text")) as vote_table:
            if ratings is None:
                observations = vote_table.rows.withColumn(
                    "label", F.lit(None).cast("int")
                )
            else:
                observations = lookup_join(vote_table.rows, ratings, "doc_id", "left")
            label_model = LabelModel.fit(
                observations, np.array([voter.side for voter in voters])
            )
            posteriors = label_model.label(observations).select(
                "text_hash", F.col("posterior").alias("label")
            )
            is_toxic = F.col("label") >= 0.5
            examples = sample_labelled_examples(
                texts, config.max_rows, config.max_bytes, posteriors, is_toxic
            )
        return cls(
            *_fit_classifier(examples, config),
            [voter.name for voter in voters],
            label_model,
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to `path`, which must not already exist."""
        label_model_params = {
            "sides": self.label_model.sides,
            "moments": self.label_model.moments,
        }
        save_arrays(
            spark,
            path,
            weights=self.weights,
            bias=self.bias,
            voters=self.voters,
            **label_model_params,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by `save`."""
        arrays = load_arrays(spark, path)
        label_model = LabelModel(arrays["sides"], arrays["moments"])
        return cls(
            arrays["weights"],
            float(arrays["bias"]),
            arrays["voters"].tolist(),
            label_model,
        )

    def score(self, docs: DataFrame, threshold: float = 0.3) -> DataFrame:
        """Add `score` (the toxicity probability) and `predicted` (1 if `score >= threshold`, otherwise 0).

        Only `text` is used. It is not truncated and must fit in task memory. Null texts and texts without words are
        scored from the bias alone, as are all texts if training had no toxic examples. Duplicate rows are kept and
        get the same score. Empty input returns no rows.
        """

        def predict(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            features = term_features(Terms.of(texts), len(self.weights))
            scores = sigmoid(
                features.times(self.weights).astype(np.float64) + self.bias
            )
            return scores, (scores >= threshold).astype(np.int32)

        return add_computed_columns(
            docs, "text", "score double, predicted int", predict
        )


def term_features(terms: Terms, num_buckets: int) -> Features:
    """Build hashed term features for each text, with values of sqrt(term count / word count)."""
    doc_idx, hashes, counts = map(np.concatenate, zip(*map(terms.tally, TERM_VIEWS)))
    lengths = np.diff(terms.words.bounds)
    order = np.argsort(doc_idx, kind="stable")
    values = np.sqrt(counts / lengths[doc_idx], dtype=np.float32)
    sizes = np.bincount(doc_idx, minlength=len(lengths))
    return Features(
        (hashes % num_buckets).astype(np.int32)[order], values[order], offsets(sizes)
    )


def _compute_packed_votes(
    voters: Sequence[Voter], texts: pa.Array
) -> list[list[bytes]]:
    return [pack_votes(votes(voters, texts))]


def _iter_example_batches(
    examples: list[Example],
) -> Iterator[tuple[Terms, np.ndarray]]:
    for batch in slice_batches(
        [pa.record_batch(list(zip(*examples)), Example._fields)] if examples else [],
        "text",
    ):
        yield Terms.of(batch["text"]), batch["label"].to_numpy()


def _fit_classifier(
    examples: list[Example], config: ToxicityTrainingConfig
) -> tuple[np.ndarray, float]:
    """Fit the weights and bias by minimising cross-entropy against the examples' soft labels."""
    targets, sample_weights = (
        np.array([example[1:] for example in examples]).reshape(-1, 2).T
    )
    weights, logits = np.zeros(config.buckets, np.float32), np.zeros(len(examples))
    if (targets >= 0.5).any() and (targets < 0.5).any():
        is_candidate, features = _candidate_features(examples, config.buckets)
        num_features = is_candidate.sum()
        sizes = np.diff(features.bounds)

        def compute_gradient(parameters: np.ndarray) -> np.ndarray:
            errors = sigmoid(features.times(parameters) + parameters[-1]) - targets
            return np.append(
                np.bincount(
                    features.buckets,
                    errors.repeat(sizes) * features.values,
                    num_features,
                ),
                errors.sum(),
            )

        learning_rates = np.repeat([1.0, 0.1], [num_features, 1])
        penalties = np.repeat([config.penalty, 0], [num_features, 1])
        weights[is_candidate] = sparse_adam(
            compute_gradient,
            np.zeros(num_features + 1),
            learning_rates,
            penalties,
            config.steps,
        )[:-1]
        logits = features.times(weights[is_candidate])

    # The sample is roughly class-balanced, so calibrate the bias to the true class distribution.
    biases = np.linspace(-10, 10, 401)
    calibration_errors = np.array(
        [(sigmoid(logits + bias) - targets) @ sample_weights for bias in biases]
    )
    return weights, float(biases[np.abs(calibration_errors).argmin()])


def _candidate_features(
    examples: list[Example], num_buckets: int
) -> tuple[np.ndarray, Features]:
    """Return a mask of buckets overrepresented in toxic texts, and the features filtered and reindexed to match."""
    (counts, toxic_counts), batches = np.zeros((2, num_buckets), np.float32), []
    for terms, targets in _iter_example_batches(examples):
        batches.append(batch := term_features(terms, num_buckets))
        np.add.at(counts, batch.buckets, np.float32(1))
        np.add.at(
            toxic_counts,
            batch.buckets,
            targets.astype(np.float32).repeat(np.diff(batch.bounds)),
        )
    base_rate = toxic_counts.sum() / max(counts.sum(), 1)
    is_candidate = toxic_counts - counts * base_rate > MIN_DEVIATIONS * np.sqrt(
        (counts + 4) * base_rate * (1 - base_rate)
    )

    def select_candidates(batch: Features) -> tuple[np.ndarray, ...]:
        mask = is_candidate[batch.buckets]
        return (
            batch.buckets[mask],
            batch.values[mask],
            np.diff(offsets(mask)[batch.bounds]),
        )

    buckets, values, sizes = map(np.concatenate, zip(*map(select_candidates, batches)))
    return is_candidate, Features(
        np.searchsorted(np.flatnonzero(is_candidate), buckets), values, offsets(sizes)
    )
