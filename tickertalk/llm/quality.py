"""Grade documents with ordinal regression on hashed text features (cumulative link model, McCullagh, 1980).

A single weight vector maps a text to a score s. Given ordered thresholds t, the probability that its grade exceeds
the j-th grade is `sigmoid(s - t[j])`. These tail probabilities give the expected grade and are used for filtering.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from tickertalk.llm.batches import (
    add_computed_columns,
    slice_batches,
    hash_strings,
    splitmix64,
    offsets,
    owners,
    run_starts,
    split_words,
)
from tickertalk.llm.labelled import sample_labelled_examples
from tickertalk.llm.linear import Features, sigmoid, sparse_adam
from tickertalk.llm.stored import load_arrays, save_arrays

STEM_LETTERS = 5
SHAPE_PATTERNS = {
    r"[\p{Ll}\p{Lo}\p{Lm}\pM]+": "a",
    r"\p{Lu}{2,}": "AA",
    r"\p{Lu}": "A",
    r"\pN+": "0",
}


@dataclass(frozen=True)
class GradeTrainingConfig:
    """Training settings. The labelled sample is capped at `max_rows` rows and `max_bytes` bytes.

    `penalty` is the L1 regularisation strength relative to the sample's log likelihood. It keeps the few
    informative words and drops the many that occur by chance.
    """

    max_rows: int = 6000
    max_bytes: int = 20 << 20
    buckets: int = 1 << 20
    penalty: float = 0.06
    steps: int = 150


def hashed_features(texts: pa.Array, num_buckets: int) -> Features:
    """Extract hashed features for normalised words, stems, word shapes, text length and lexical diversity.

    Word, stem and shape features are square roots of relative frequencies. The shape of `Hello!!` is `Aa!!`.
    """
    words = split_words(texts)
    normalised = pc.utf8_lower(
        pc.replace_substring_regex(words.vocabulary, r"[^\pL\pM]+", "")
    )
    shapes = words.vocabulary
    for pattern, symbol in SHAPE_PATTERNS.items():
        shapes = pc.replace_substring_regex(shapes, pattern, symbol)
    word_forms = [
        normalised,
        pc.utf8_slice_codeunits(normalised, 0, STEM_LETTERS),
        shapes,
    ]

    lengths = np.diff(words.bounds)
    row_ids = owners(words.bounds)
    indices, values = [], []
    for salt, terms in enumerate(word_forms):
        keys = np.sort(
            row_ids * num_buckets
            + (splitmix64(hash_strings(terms) + salt) % num_buckets).astype(np.int64)[
                words.codes
            ]
        )
        starts = run_starts(keys)
        indices.append(keys[starts])
        values.append(
            np.sqrt(
                np.diff(starts, append=len(keys)) / lengths[keys[starts] // num_buckets]
            )
        )

    length_bin = np.log2(lengths + 1).astype(np.int64)
    diversity_bin = (
        10
        * np.bincount(indices[0] // num_buckets, minlength=len(lengths))
        // np.maximum(lengths, 1)
    )
    for feature_ids in (
        length_bin,
        100 + diversity_bin,
        1000 + 11 * length_bin + diversity_bin,
    ):
        indices.append(
            np.arange(len(lengths)) * num_buckets
            + (splitmix64(feature_ids) % num_buckets).astype(np.int64)
        )
        values.append(np.full(len(lengths), 0.2))

    indices = np.concatenate(indices)
    values = np.concatenate(values, dtype=np.float32)
    order = np.argsort(indices, kind="stable")
    bounds = np.searchsorted(indices[order], np.arange(len(lengths) + 1) * num_buckets)
    return Features(
        (indices[order] % num_buckets).astype(np.int32), values[order], bounds
    )


@dataclass(frozen=True, eq=False)
class GradeModel:
    """Ordinal model with the training `grades` (ascending), the `thresholds` between them and one weight per bucket."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs_df: DataFrame,
        ratings_df: DataFrame | None = None,
        config: GradeTrainingConfig = GradeTrainingConfig(),
    ) -> Self:
        """Fit on the `text` and numeric `grade` of a bounded sample, ignoring rows where either is null.

        Grades come from `ratings_df`, joined on `doc_id`, if it is given, and from `docs_df` otherwise.
        Duplicate texts with the same grade count once.
        """
        text_expr = "string(text) AS text"
        label_expr = "nanvl(double(grade), NULL) AS label"
        labels_df = (
            None if ratings_df is None else ratings_df.selectExpr("doc_id", label_expr)
        )
        texts_df = docs_df.selectExpr(
            text_expr, label_expr if ratings_df is None else "doc_id"
        )
        examples = sample_labelled_examples(
            texts_df, config.max_rows, config.max_bytes, labels_df
        )
        grades, levels = np.unique(
            [example.label for example in examples], return_inverse=True
        )
        weights = np.zeros(config.buckets, np.float32)
        if len(grades) < 2:
            return cls(grades, np.zeros(0), weights)

        sample = pa.record_batch({"text": [example.text for example in examples]})
        parts = [
            hashed_features(batch["text"], config.buckets)
            for batch in slice_batches([sample], "text")
        ]
        buckets = np.concatenate([part.buckets for part in parts])
        is_used = np.bincount(buckets, minlength=config.buckets) > 0
        features = Features(
            (np.cumsum(is_used) - 1)[buckets],
            np.concatenate([part.values for part in parts]),
            offsets(np.concatenate([np.diff(part.bounds) for part in parts])),
        )
        weights[is_used], thresholds = _maximise_likelihood(features, levels, config)
        # The sample is roughly balanced across grades, so recalibrate the thresholds to the true grade frequencies.
        sample_weights = np.array([example.weight for example in examples])
        return cls(
            grades,
            _refit_thresholds(
                features.times(weights[is_used]), thresholds, levels, sample_weights
            ),
            weights,
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory."""
        save_arrays(spark, path, **vars(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a saved model from `path`."""
        return cls(**load_arrays(spark, path))

    def grade(
        self, docs_df: DataFrame, min_grade: float, min_probability: float = 0.5
    ) -> DataFrame:
        """Add `expected_grade`, `tail_probability` and `kept` columns.

        `tail_probability` is P(grade >= `min_grade`), and `kept` is true when it is at least `min_probability`.

        Only `text` is read. It is not truncated and must fit in a task's memory; null is treated as empty.
        Duplicate rows are preserved and graded identically, and empty input returns no rows. A model trained on
        one grade predicts it for every text. A model trained on no grades returns nulls and keeps every row.
        """

        def predict(texts: pa.Array) -> tuple:
            if not len(self.grades):
                return [None] * len(texts), [None] * len(texts), [True] * len(texts)
            scores = hashed_features(texts, len(self.weights)).times(
                self.weights.astype(np.float64)
            )
            prob_at_least = sigmoid(
                scores[:, None] - np.concatenate([[-np.inf], self.thresholds, [np.inf]])
            )
            tail_prob = prob_at_least[:, np.searchsorted(self.grades, min_grade)]
            return (
                -np.diff(prob_at_least) @ self.grades,
                tail_prob,
                tail_prob >= min_probability,
            )

        return add_computed_columns(
            docs_df,
            "text",
            "expected_grade double, tail_probability double, kept boolean",
            predict,
        )


def likelihood_gradients(
    scores: np.ndarray, thresholds: np.ndarray, levels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradients of each example's negative log likelihood with respect to its lower and upper thresholds."""
    cutpoints = np.concatenate([[-np.inf], thresholds, [np.inf]])
    prob_at_least = sigmoid(scores - cutpoints[levels])
    prob_above = sigmoid(scores - cutpoints[levels + 1])
    gap_term = 1 / np.expm1(np.minimum(np.diff(cutpoints), 700))[levels]
    return 1 - prob_at_least + gap_term, -prob_above - gap_term


def _maximise_likelihood(
    features: Features, levels: np.ndarray, config: GradeTrainingConfig
) -> tuple[np.ndarray, ...]:
    num_features = features.buckets.max() + 1
    row_sizes = np.diff(features.bounds)

    def compute_gradient(parameters: np.ndarray) -> np.ndarray:
        weights = parameters[:num_features].astype(np.float32)
        spacing = parameters[num_features:]
        lower_grad, upper_grad = likelihood_gradients(
            features.times(weights), _spacing_to_thresholds(spacing), levels
        )
        weight_grad = np.bincount(
            features.buckets,
            np.repeat(-(lower_grad + upper_grad), row_sizes) * features.values,
            num_features,
        )
        return np.append(
            weight_grad, _spacing_gradient(spacing, levels, lower_grad, upper_grad)
        )

    penalties = np.repeat([config.penalty, 0], [num_features, levels.max()])
    # Weights of buckets with small feature values affect the score less, so they can use a higher learning rate.
    mean_values = np.bincount(
        features.buckets, features.values, num_features
    ) / np.bincount(features.buckets)
    learning_rates = np.append(
        np.minimum(0.05 / mean_values, 1.0), np.full(levels.max(), 0.05)
    )
    parameters = sparse_adam(
        compute_gradient,
        np.zeros(len(penalties)),
        learning_rates,
        penalties,
        config.steps,
    )
    return parameters[:num_features], _spacing_to_thresholds(parameters[num_features:])


def _refit_thresholds(
    scores: np.ndarray,
    thresholds: np.ndarray,
    levels: np.ndarray,
    sample_weights: np.ndarray,
) -> np.ndarray:
    def compute_gradient(spacing: np.ndarray) -> np.ndarray:
        lower_grad, upper_grad = likelihood_gradients(
            scores, _spacing_to_thresholds(spacing), levels
        )
        return _spacing_gradient(
            spacing, levels, lower_grad * sample_weights, upper_grad * sample_weights
        )

    return _spacing_to_thresholds(
        sparse_adam(
            compute_gradient,
            np.append(thresholds[0], np.log(np.diff(thresholds))),
            0.05,
            0,
            300,
        )
    )


def _spacing_to_thresholds(spacing: np.ndarray) -> np.ndarray:
    """Convert the first threshold and the log gaps to thresholds. This parameterisation keeps them ordered."""
    return np.cumsum(np.append(spacing[0], np.exp(spacing[1:])))


def _spacing_gradient(
    spacing: np.ndarray,
    levels: np.ndarray,
    lower_grad: np.ndarray,
    upper_grad: np.ndarray,
) -> np.ndarray:
    threshold_grad = (
        np.bincount(levels, lower_grad)[1:] + np.bincount(levels, upper_grad)[:-1]
    )
    return np.cumsum(threshold_grad[::-1])[::-1] * np.append(1, np.exp(spacing[1:]))
