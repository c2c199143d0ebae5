"""A generative label model that combines votes from noisy, correlated labelling functions into probabilistic labels.

Each labelling function (LF) votes for one class, and either fires or abstains on a given row. Its firing rate depends
on the true class (accuracy) and on whether one other LF fired (correlation). These dependencies form the forest with
maximum class-conditional mutual information (Chow and Liu, 1968), so redundant LFs are not double-counted. The rates
and the forest are fitted jointly by expectation maximisation (EM). Ground-truth labels are optional, but are used
where available.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertalk.llm.batches import add_computed_columns
from tickertalk.llm.linear import sigmoid
from tickertalk.workspace import ScratchTable

# Prior firing rates for an LF's own class and the other class. Each estimated rate is smoothed with one pseudo-row.
OWN_CLASS_RATE, OTHER_CLASS_RATE = 0.1, 0.01

# Weaker dependencies have little effect, and without labels can explain away the agreement that identifies the class.
MIN_CORRELATION = 0.5


def pack_votes(vote_matrix: np.ndarray) -> list[bytes]:
    """Bit-pack each row of a boolean vote matrix into a single binary value."""
    return [row.tobytes() for row in np.packbits(vote_matrix, axis=1)]


@dataclass(frozen=True, eq=False)
class LabelModel:
    """A binary label model in which LF j votes for class `sides[j]`, either 0 or 1.

    `moments[y, i, j]` is the expected number of class y rows on which LFs i and j both fired. A constant LF that
    always fires is appended last, so the moments also contain the per-LF counts and the class sizes.
    """

    sides: np.ndarray
    moments: np.ndarray

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        sides: np.ndarray,
        tolerance: float = 1e-3,
        max_steps: int = 50,
    ) -> Self:
        """Fit the model on the `votes` column (from `pack_votes`) and the `label` column (0, 1 or null).

        Rows are counted by vote pattern, and each EM step makes one pass over those counts. Initialisation uses a
        soft majority vote: a margin of one gives probability 0.5, and larger margins quickly approach 1. Fitting
        converges when no moment changes by more than `tolerance` relative to its class size.
        """

        def soft_majority_vote(vote_matrix: np.ndarray) -> np.ndarray:
            return 1 - 0.5 ** np.maximum(vote_matrix @ (2 * sides - 1), 0) ** 2

        with ScratchTable(
            df.groupBy("votes", F.col("label").cast("double").alias("label")).count()
        ) as vote_counts:
            model = cls(
                sides,
                _expected_moments(vote_counts.rows, len(sides), soft_majority_vote),
            )
            for _ in range(max_steps):
                prev_moments, model = model.moments, cls(
                    sides,
                    _expected_moments(vote_counts.rows, len(sides), model.posterior),
                )
                if (
                    np.abs(model.moments - prev_moments)
                    <= tolerance * (prev_moments[:, -1:, -1:] + 1)
                ).all():
                    break
        return model

    @property
    def accuracies(self) -> np.ndarray:
        """The probability that each LF is correct when it fires."""
        fire_counts = self.moments[:, -1, :-1]
        return (np.choose(self.sides, fire_counts) + 0.5) / (
            fire_counts.sum(axis=0) + 1
        )

    @property
    def correlations(self) -> np.ndarray:
        """The pooled within-class correlation matrix of the LFs."""
        fire_counts = self.moments[:, -1:, :-1]
        class_sizes = np.maximum(self.moments[:, -1:, -1:], 1e-9)
        scatter = (
            self.moments[:, :-1, :-1] - fire_counts.mT * fire_counts / class_sizes
        ).sum(axis=0)
        scale = np.sqrt(np.maximum(scatter.diagonal(), 1e-9))
        return scatter / np.outer(scale, scale)

    @cached_property
    def parents(self) -> np.ndarray:
        """Each LF's parent, found by Prim's algorithm; the constant LF if no strong edge exceeds its BIC penalty."""
        tables = self._tables + 1e-9
        independent = (
            tables.sum(0, keepdims=True)
            * tables.sum(1, keepdims=True)
            / tables.sum((0, 1))
        )
        gains = (tables * np.log(tables / independent)).sum((0, 1, 2)) - np.log(
            self.moments[:, -1, -1].sum() + 2
        )
        num_lfs = len(self.sides)
        gains = gains[:-1, :-1] * (np.abs(self.correlations) >= MIN_CORRELATION)
        parents = np.full(num_lfs, num_lfs)
        best_gains = np.zeros(num_lfs)
        unvisited = np.ones(num_lfs, bool)
        while unvisited.any():
            node = np.flatnonzero(unvisited)[best_gains[unvisited].argmax()]
            unvisited[node] = False
            improved = unvisited & (gains[node] > best_gains)
            parents[improved], best_gains[improved] = node, gains[node, improved]
        return parents

    def posterior(self, vote_matrix: np.ndarray) -> np.ndarray:
        """Return the posterior probability of class 1 for each row of a boolean vote matrix."""
        lf_indices = np.arange(len(self.sides))
        prior_rates = np.where(
            self.sides == np.arange(2)[:, None], OWN_CLASS_RATE, OTHER_CLASS_RATE
        )
        counts = (
            self._tables[..., lf_indices, self.parents]
            + np.stack([1 - prior_rates, prior_rates])[:, None]
        )
        log_ratios = np.diff(np.log(counts / counts.sum(axis=0)), axis=2)[:, :, 0]
        states = _with_constant(vote_matrix).astype(int)
        prior = np.diff(np.log(self.moments[:, -1, -1] + [1, OWN_CLASS_RATE]))
        return sigmoid(
            prior
            + log_ratios[
                states[:, lf_indices], states[:, self.parents], lf_indices
            ].sum(axis=1)
        )

    def label(self, df: DataFrame) -> DataFrame:
        """Add a `posterior` column to a DataFrame with the input schema of `fit`. Known labels take precedence."""
        scored_df = add_computed_columns(
            df,
            "votes",
            "posterior double",
            lambda votes: [self.posterior(_unpack_votes(votes, len(self.sides)))],
        )
        return scored_df.withColumn(
            "posterior", F.coalesce(F.col("label").cast("double"), "posterior")
        )

    @cached_property
    def _tables(self) -> np.ndarray:
        """Pairwise contingency tables, indexed by (LF i fired, LF j fired, class, i, j)."""
        both = self.moments
        first = self.moments[:, :, -1:]
        second = self.moments[:, -1:, :]
        neither = self.moments[:, -1:, -1:] - first - second + both
        return np.maximum([[neither, second - both], [first - both, both]], 0)


def _unpack_votes(votes: pa.Array, num_lfs: int) -> np.ndarray:
    packed = np.frombuffer(b"".join(votes.to_pylist()), np.uint8).reshape(
        len(votes), -1
    )
    return np.unpackbits(packed, axis=1, count=num_lfs)


def _with_constant(vote_matrix: np.ndarray) -> np.ndarray:
    return np.column_stack([vote_matrix, np.ones(len(vote_matrix))])


def _expected_moments(
    counts_df: DataFrame, num_lfs: int, posterior: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for votes, labels, counts in (
            batch.columns for batch in batches if batch.num_rows
        ):
            vote_matrix = _unpack_votes(votes, num_lfs)
            known_labels = labels.to_numpy(False)
            probs, states = np.where(
                np.isnan(known_labels), posterior(vote_matrix), known_labels
            ), _with_constant(vote_matrix)
            sums = np.array(
                [
                    states.T * (counts.to_numpy() * weights) @ states
                    for weights in (1 - probs, probs)
                ]
            )
            yield pa.record_batch({"cell": np.arange(sums.size), "rows": sums.ravel()})

    moments = np.zeros((2, num_lfs + 1, num_lfs + 1))
    for cell, total in (
        counts_df.mapInArrow(compute_partial_sums, "cell long, rows double")
        .groupBy("cell")
        .sum("rows")
        .collect()
    ):
        moments.flat[cell] = total
    return moments
