"""Language identification from averaged embeddings of hashed subwords (Joulin et al., 2017).

A text is represented by the mean embedding of its words' character n-grams, which a linear softmax layer maps
to probabilities. The embeddings and softmax weights are trained jointly by stochastic gradient descent. The
probabilities are then calibrated on held-out texts so that a confidence threshold can be used for rejection.

A softmax always predicts a known class, and can be confident even on an unseen language. Texts are therefore also
rejected by *novelty*: the fraction of their subwords that are uncommon in the predicted language. The novelty
threshold is calibrated by excluding each held-out text's true language.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tickertalk.llm.batches import (
    TokenizedTexts,
    add_computed_columns,
    slice_batches,
    splitmix64,
    offsets,
    expand_ranges,
    segment_sums,
    split_words,
)
from tickertalk.llm.labelled import sample_labelled_examples
from tickertalk.llm.stored import load_arrays, save_arrays

UNDETERMINED = "und"
SUBWORD_LENGTHS = (1, 2, 3, 4)

# Every fifth example is held out for calibration. Examples are augmented with excerpts of these word counts,
# because long texts alone are too easy to classify and produce no errors to calibrate on.
CALIBRATION_STEP = 5
EXCERPT_WORDS = (1, 3, 8, 24)

# A language's common subwords cover COMMON_SHARE of its texts. All languages share one hash table, capped at a prime
# size. Novelty is smoothed with a pseudo-count of common subwords, so one rare word does not suggest a new language.
COMMON_SHARE = 0.9
COMMON_TABLE_SIZE = (1 << 24) - 3
CREDITED_SUBWORDS = 30


@dataclass(frozen=True)
class LanguageTrainingConfig:
    """Training hyperparameters. The labelled sample is limited to `max_rows` rows and `max_bytes` bytes.

    If there are more than `max_rows` languages, only the most frequent are learned.
    """

    max_rows: int = 3000
    max_bytes: int = 12 << 20
    buckets: int = 1 << 17
    dimensions: int = 16
    updates: int = 30_000
    learning_rate: float = 0.5
    seed: int = 0


class Subwords(NamedTuple):
    """Tokenized texts and their hashed subwords. Distinct word i has subwords `buckets[bounds[i]:bounds[i + 1]]`."""

    words: TokenizedTexts
    buckets: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, num_buckets: int) -> Self:
        words = split_words(texts)
        return cls(words, *hash_subwords(words.vocabulary, num_buckets))

    def counts(self) -> np.ndarray:
        """Return the number of subwords in each text."""
        return segment_sums(np.diff(self.bounds)[self.words.codes], self.words.bounds)

    def sums(self, bucket_values: np.ndarray) -> np.ndarray:
        """Sum `bucket_values` over each text's subwords, computing each distinct word's sum only once."""
        return segment_sums(
            segment_sums(bucket_values[self.buckets], self.bounds)[self.words.codes],
            self.words.bounds,
        )


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """A language classifier. The logits for n subwords are `mean embedding @ output * gain * n / (n + damping)`."""

    languages: list[str]
    embeddings: np.ndarray
    output: np.ndarray
    common: np.ndarray
    gain: float = 1.0
    damping: float = 0.0
    max_novelty: float = 1.0

    @classmethod
    def fit(
        cls, docs: DataFrame, config: LanguageTrainingConfig = LanguageTrainingConfig()
    ) -> Self:
        """Train on a bounded sample of `text` and `lang`, ignoring rows with no language or no letters."""
        labelled_df = docs.selectExpr(
            "string(text) AS text", "string(lang) AS label"
        ).filter(r"text RLIKE '\\p{L}'")
        examples = sample_labelled_examples(
            labelled_df, config.max_rows, config.max_bytes
        )
        languages = sorted({example.label for example in examples})
        rng = np.random.default_rng(config.seed)

        train_set, calibration_set = [], []
        for label, language in enumerate(languages):
            for i, text in enumerate(
                (example.text for example in examples if example.label == language), 1
            ):
                (train_set if i % CALIBRATION_STEP else calibration_set).append(
                    (label, text)
                )
        weights = _train_sgd(
            _with_excerpts(train_set, rng), len(languages), config, rng
        )
        model = cls(
            languages,
            *weights,
            _find_common_subwords(train_set, len(languages), config.buckets),
        )
        if calibration_set:
            model = replace(model, max_novelty=model._novelty_limit(calibration_set))
        return (
            model._calibrated(_with_excerpts(calibration_set or train_set, rng))
            if languages
            else model
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory."""
        save_arrays(spark, path, **vars(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a saved model."""
        arrays = load_arrays(spark, path)
        return cls(arrays.pop("languages").tolist(), **arrays)

    def identify(self, docs: DataFrame, min_confidence: float = 0.65) -> DataFrame:
        """Add `lang_pred`, its calibrated probability `score`, `novelty` and a `rejected` flag to every row.

        The `min_confidence` threshold is inclusive. Only `text` is read, in full, and it must fit in a task's memory.
        Ties are broken by language name. Texts that are null or have no letters are rejected as `und`, with score 0
        and novelty 1, as is every text if the model has no languages. Duplicate rows are preserved and get the same
        result. Empty input returns no rows.
        """
        names = np.array([*self.languages, UNDETERMINED], object)

        def predict(texts: pa.Array) -> tuple[np.ndarray, ...]:
            subwords = Subwords.of(texts, len(self.embeddings))
            counts = subwords.counts()
            probabilities = _softmax(
                _scale_logits(self._logits(subwords), counts, self.gain, self.damping)
            )
            is_scorable = (counts > 0) & bool(self.languages)
            predictions = probabilities.argmax(axis=1)
            scores = np.where(is_scorable, probabilities.max(axis=1), 0.0)
            novelty = np.where(is_scorable, self._novelty(subwords, predictions), 1.0)
            rejected = (
                ~is_scorable | (scores < min_confidence) | (novelty > self.max_novelty)
            )
            return (
                names[np.where(is_scorable, predictions, -1)],
                scores,
                rejected,
                novelty,
            )

        return add_computed_columns(
            docs,
            "text",
            "lang_pred string, score double, rejected boolean, novelty double",
            predict,
        )

    def _logits(self, subwords: Subwords) -> np.ndarray:
        """Compute uncalibrated logits in the span of the output weights, which is low-dimensional for few languages."""
        basis, weights = np.linalg.qr(self.output.astype(np.float64))
        sums = np.column_stack(
            [subwords.sums(axis) for axis in basis.T @ self.embeddings.T]
        )
        return sums @ weights / np.maximum(subwords.counts(), 1)[:, None]

    def _novelty(self, subwords: Subwords, labels: np.ndarray) -> np.ndarray:
        """Return the smoothed fraction of each text's subwords that are uncommon in the language given by `labels`."""
        words = subwords.words
        lang_word_pairs = pa.array(
            labels.repeat(np.diff(words.bounds)) << 32 | words.codes
        ).dictionary_encode()
        languages, codes = np.divmod(lang_word_pairs.dictionary.to_numpy(), 1 << 32)
        sizes = np.diff(subwords.bounds)[codes]
        buckets = subwords.buckets[expand_ranges(subwords.bounds[codes], sizes)]
        slots = (languages * len(self.embeddings) % len(self.common)).repeat(
            sizes
        ) + buckets
        uncommon_counts = sizes - np.diff(
            offsets(self.common.take(slots, mode="wrap"))[offsets(sizes)]
        )
        return segment_sums(
            uncommon_counts[lang_word_pairs.indices.to_numpy()], words.bounds
        ) / (subwords.counts() + CREDITED_SUBWORDS)

    def _novelty_limit(self, examples: list[tuple[int, str]]) -> float:
        """Return a threshold midway between the median novelty in the true language and in the best alternative.

        The threshold is raised if necessary to accept 99% of the examples.
        """
        labels, texts = zip(*examples)
        subwords = Subwords.of(pa.array(texts, pa.string()), len(self.embeddings))
        labels = np.array(labels)
        logits = self._logits(subwords)
        true_lang_novelty = self._novelty(subwords, labels)
        logits[np.arange(len(labels)), labels] = -np.inf
        other_lang_novelty = (
            np.median(self._novelty(subwords, logits.argmax(axis=1)))
            if len(self.languages) > 1
            else 0.5
        )
        return float(
            max(
                (np.median(true_lang_novelty) + other_lang_novelty) / 2,
                np.quantile(true_lang_novelty, 0.99),
            )
        )

    def _calibrated(self, examples: list[tuple[int, str]]) -> Self:
        """Return a copy with the gain and damping that minimise log loss.

        Uses label smoothing, since a perfect fit would otherwise have no finite optimum.
        """
        labels, texts = zip(*examples)
        subwords = Subwords.of(pa.array(texts, pa.string()), len(self.embeddings))
        logits = self._logits(subwords)
        subword_counts = subwords.counts()
        smoothing = 1 / (len(labels) + 2)
        targets = np.eye(len(self.languages))[list(labels)] * (
            1 - smoothing
        ) + smoothing / len(self.languages)

        def log_loss(params: tuple[float, float]) -> float:
            return -(
                targets
                * np.log(
                    _softmax(_scale_logits(logits, subword_counts, *params)) + 1e-300
                )
            ).sum()

        param_grid = [
            (gain, damping)
            for gain in np.geomspace(0.1, 10, 25)
            for damping in (0, 2, 5, 10, 20, 50, 100)
        ]
        gain, damping = min(param_grid, key=log_loss)
        return replace(self, gain=float(gain), damping=damping)


def hash_subwords(words: pa.Array, num_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of all words' character n-grams, and each word's offsets into that array.

    N-grams are taken from lowercased runs of letters and marks, and may include the boundary at either end.
    Each contains at least one letter.
    """
    code_points = np.frombuffer(
        " ".join(["", *words.to_numpy(False), ""]).lower().encode("utf-32-le"),
        np.uint32,
    )
    categories = np.zeros(code_points.max() + 1, "S1")
    present = np.flatnonzero(np.bincount(code_points))
    categories[present] = [
        unicodedata.category(chr(code_point))[0] for code_point in present
    ]
    is_letter = (categories == b"L")[code_points]
    is_word_char = is_letter | (categories == b"M")[code_points]
    symbols = np.where(is_word_char, code_points, 1).astype(np.uint64)

    hashed = np.zeros((len(code_points), len(SUBWORD_LENGTHS)), np.int32)
    valid = np.zeros(hashed.shape, bool)
    hashes = splitmix64(symbols)
    has_letter = is_letter
    within_run = np.ones(len(code_points), bool)
    for column, length in enumerate(SUBWORD_LENGTHS):
        hashed[: len(hashes), column] = (hashes >> 32) * num_buckets >> 32
        valid[: len(hashes), column] = has_letter & within_run
        within_run = within_run[:-1] & (is_word_char[length - 1 : -1] | (length == 1))
        hashes = splitmix64(hashes[:-1] + symbols[length:])
        has_letter = has_letter[:-1] | is_letter[length:]
    return (
        hashed[valid],
        offsets(valid.ravel())[
            np.flatnonzero(code_points == ord(" ")) * len(SUBWORD_LENGTHS)
        ],
    )


def _with_excerpts(
    examples: list[tuple[int, str]], rng: np.random.Generator
) -> list[tuple[int, str]]:
    augmented = list(examples)
    for label, text in examples:
        words = text.split()
        starts = {
            size: rng.integers(len(words) - size + 1)
            for size in EXCERPT_WORDS
            if size < len(words)
        }
        augmented += [
            (label, " ".join(words[start : start + size]))
            for size, start in starts.items()
        ]
    return augmented


def _find_common_subwords(
    examples: list[tuple[int, str]], num_languages: int, num_buckets: int
) -> np.ndarray:
    """Build a boolean lookup table of each language's common buckets. Examples must be sorted by label."""
    common = np.zeros(min(max(num_languages, 1) * num_buckets, COMMON_TABLE_SIZE), bool)
    for label, bags in groupby(
        _iter_subword_bags(examples, num_buckets), itemgetter(0)
    ):
        _, buckets, frequencies = zip(*bags)
        unique_buckets, codes = np.unique(np.concatenate(buckets), return_inverse=True)
        totals = np.bincount(codes, np.concatenate(frequencies))
        order = np.argsort(-totals, kind="stable")
        top_buckets = unique_buckets[
            order[np.cumsum(totals[order]) <= COMMON_SHARE * totals.sum()]
        ]
        common[(label * num_buckets + top_buckets.astype(np.int64)) % len(common)] = (
            True
        )
    return common


def _iter_subword_bags(
    examples: list[tuple[int, str]], num_buckets: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (label, distinct buckets, relative frequencies) for each example with at least one subword."""
    for batch in slice_batches(
        [pa.record_batch(list(zip(*examples)), ["label", "text"])] if examples else [],
        "text",
    ):
        words = split_words(batch["text"])
        hashed, bounds = hash_subwords(words.vocabulary, num_buckets)
        sizes = np.diff(bounds)
        for label, codes in zip(
            batch["label"].to_pylist(), np.split(words.codes, words.bounds[1:-1])
        ):
            buckets, counts = np.unique(
                hashed[expand_ranges(bounds[codes], sizes[codes])], return_counts=True
            )
            if len(buckets):
                yield label, buckets, (counts / counts.sum()).astype(np.float32)


def _train_sgd(
    examples: list[tuple[int, str]],
    num_languages: int,
    config: LanguageTrainingConfig,
    rng: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray]:
    """Train the embeddings and softmax weights. Embeddings start at zero, so unseen subwords favour no language."""
    bags = list(_iter_subword_bags(examples, config.buckets))
    embeddings = np.zeros((config.buckets, config.dimensions), np.float32)
    output = rng.standard_normal((config.dimensions, max(num_languages, 1)), np.float32)
    for step, bag_index in enumerate(
        rng.integers(len(bags), size=config.updates) if bags else ()
    ):
        label, buckets, frequencies = bags[bag_index]
        vectors = embeddings[buckets]
        mean = frequencies @ vectors
        error = _softmax(mean @ output)
        error[label] -= 1
        error *= config.learning_rate * (1 - step / config.updates)
        embeddings[buckets] = vectors - np.outer(frequencies, output @ error)
        output -= np.outer(mean, error)
    return embeddings, output


def _scale_logits(
    logits: np.ndarray, subword_counts: np.ndarray, gain: float, damping: float
) -> np.ndarray:
    return (
        logits
        * (gain * subword_counts / np.maximum(subword_counts + damping, 1))[:, None]
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
