"""Select documents that resemble a target corpus by importance resampling (Xie et al., 2023).

Word n-grams are hashed into buckets. A bucket's *gain* is the log ratio of its probability in the target to that
in the source corpus, and a document's weight is the sum of its gains. Taking the top weights after adding Gumbel
noise samples documents without replacement, in proportion to their likelihood ratios.

Logarithms are stored as integer thousandths, so sums are exact and independent of order.
"""

from collections.abc import Iterator
from dataclasses import astuple, dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertalk.llm.batches import (
    add_computed_columns,
    slice_batches,
    fill_null_texts,
    offsets,
    expand_ranges,
    segment_sums,
)
from tickertalk.llm.documents import unused_column_name, text
from tickertalk.llm.interning import InternTable, Spans
from tickertalk.llm.stored import load_arrays, save_arrays
from tickertalk.operators.ordering import with_global_row_number
from tickertalk.workspace import ScratchTable

LOG_UNITS = 1000

# Every task receives one gain per bucket. Small batches keep the intern table in the CPU cache.
MAX_BUCKETS = 1 << 22
TABLE_TEXT_BYTES = 512 << 10

# Lowercases A-Z and maps non-alphanumeric ASCII characters to spaces.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()


class InternedNgrams(NamedTuple):
    """N-grams for a batch of texts, ordered by length, then text. Text i has `sizes[n - 1, i]` n-grams of n words."""

    table: InternTable
    sizes: np.ndarray

    def sums(self, bucket_values: np.ndarray) -> np.ndarray:
        """Sum the bucket values of each text's n-grams."""
        ngram_values = bucket_values[self.table.buckets][self.table.slot_ids]
        return (
            segment_sums(ngram_values, offsets(self.sizes.ravel()))
            .reshape(self.sizes.shape)
            .sum(axis=0)
        )


@dataclass(frozen=True)
class HashedNgrams:
    """Feature hasher that buckets space-joined n-grams of 1 to `max_words` words by CRC-32.

    A word is a run of ASCII alphanumeric or non-ASCII characters. Only A-Z are lowercased.
    """

    max_words: int = 1
    buckets: int = 10_000

    def __post_init__(self):
        if self.max_words < 1 or not 1 <= self.buckets <= MAX_BUCKETS:
            raise ValueError(f"need max_words >= 1 and 1 to {MAX_BUCKETS} buckets")

    def intern(self, texts: pa.Array) -> InternedNgrams:
        """Extract the n-grams of the texts and intern them in a new table."""
        encoded = fill_null_texts(texts).cast(pa.binary()).to_pylist()
        normalized = np.frombuffer(
            b" ".join([*encoded, b""]).translate(_NORMALIZATION_TABLE), np.uint8
        )
        in_word = normalized != ord(" ")
        ends_word = np.roll(in_word, 1) & ~in_word
        bounds = np.searchsorted(
            np.flatnonzero(ends_word),
            offsets([len(text_bytes) + 1 for text_bytes in encoded]),
        )

        # Keep exactly one space after each word so that every n-gram is a contiguous byte range.
        compacted = normalized[in_word | ends_word]
        word_starts = np.append(0, np.flatnonzero(compacted == ord(" ")) + 1)
        sizes = np.maximum(np.diff(bounds) - np.arange(self.max_words)[:, None], 0)
        first_words = expand_ranges(np.tile(bounds[:-1], self.max_words), sizes.ravel())
        starts = word_starts[first_words]
        ends = (
            word_starts[
                first_words + np.arange(1, self.max_words + 1).repeat(sizes.sum(axis=1))
            ]
            - 1
        )
        return InternedNgrams(
            InternTable(
                Spans(compacted.tobytes(), starts, ends - starts), self.buckets
            ),
            sizes,
        )

    def count(self, docs: DataFrame) -> np.ndarray:
        """Count the n-grams in `text` by bucket. Each task pre-aggregates to one total per bucket."""

        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals = np.zeros(self.buckets, np.int64)
            for batch in slice_batches(batches, 0, TABLE_TEXT_BYTES):
                table = self.intern(batch.column(0)).table
                np.add.at(totals, table.buckets, table.counts)
            yield pa.record_batch(
                {"bucket": np.flatnonzero(totals), "n": totals[totals > 0]}
            )

        partial_counts = docs.select(text().alias("text")).mapInArrow(
            count_partition, "bucket long, n long"
        )
        bucket_ids, counts = (
            column.to_numpy()
            for column in partial_counts.groupBy("bucket").sum("n").toArrow().columns
        )
        totals = np.zeros(self.buckets, np.int64)
        totals[bucket_ids] = counts
        return totals


@dataclass(frozen=True, eq=False)
class ImportanceModel:
    """Per-bucket gains: the log ratio of add-one smoothed target and corpus probabilities, rounded down."""

    ngrams: HashedNgrams
    gains: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, target: DataFrame, ngrams: HashedNgrams = HashedNgrams()
    ) -> Self:
        """Fit the model on n-gram counts from the `text` column of both DataFrames.

        Null or empty texts add no n-grams, and duplicate rows each count. Empty input gives a uniform distribution.
        """
        corpus_counts = ngrams.count(docs) + 1.0
        target_counts = ngrams.count(target) + 1.0
        ratios = (
            target_counts * corpus_counts.sum() / (corpus_counts * target_counts.sum())
        )
        return cls(ngrams, np.floor(LOG_UNITS * np.log(ratios)).astype(np.int64))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory."""
        save_arrays(spark, path, ngrams=astuple(self.ngrams), gains=self.gains)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a saved model."""
        arrays = load_arrays(spark, path)
        return cls(HashedNgrams(*arrays["ngrams"].tolist()), arrays["gains"])

    def weigh(self, docs: DataFrame) -> DataFrame:
        """Add `n_words`, `n_features` and `weight` (the sum of n-gram gains), computed over each row's full text.

        All three are 0 if the text is null or has no words. Duplicate rows are kept, and empty input returns no
        rows. Each text must fit in a task's memory.
        """

        def compute_weights(texts: pa.Array) -> tuple[np.ndarray, ...]:
            interned = self.ngrams.intern(texts)
            return (
                interned.sizes[0],
                interned.sizes.sum(axis=0),
                interned.sums(self.gains),
            )

        return add_computed_columns(
            docs,
            "text",
            "n_words long, n_features long, weight long",
            compute_weights,
            TABLE_TEXT_BYTES,
        )


def gumbel_noise(seed: int) -> Column:
    """Return standard Gumbel noise in `LOG_UNITS` from the SHA-256 of `<seed>:<doc_id>`. A null id counts as empty."""
    digest = F.sha2(
        F.concat_ws("", F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256
    )
    uniform = (F.conv(F.left(digest, F.lit(8)), 16, 10).cast("double") + 0.5) / float(
        1 << 32
    )
    return F.floor(-LOG_UNITS * F.ln(-F.ln(uniform)))


def resample(
    weighted: DataFrame, percent: int = 10, min_words: int = 20, seed: int = 2024
) -> DataFrame:
    """Add a noisy `score` and a 1-based `rank` (null if not sampled) to the output of `ImportanceModel.weigh`.

    Among rows with at least `min_words` words, the top `percent` percent by score are sampled, rounding down.
    Ties are broken by ascending id, nulls first. Duplicate rows get separate ranks in arbitrary order.
    Empty input returns no rows. The global sort shuffles all columns, so drop `text` first unless you need it.
    """
    if not 0 <= percent <= 100:
        raise ValueError("need a percentage from 0 to 100")
    row_id = unused_column_name(weighted, "_row")
    is_eligible = F.col("n_words") >= min_words
    # The row id lets range partitioning spread identical rows across tasks.
    new_columns = {
        "score": F.col("weight") + gumbel_noise(seed),
        row_id: F.monotonically_increasing_id(),
    }
    scored = ScratchTable(
        weighted.drop("rank").withColumns(new_columns), eligible=F.count_if(is_eligible)
    )
    ranked = with_global_row_number(
        scored.rows.filter(is_eligible), [F.desc("score"), "doc_id", row_id], "rank"
    )
    sample_rank = F.when(
        F.col("rank") <= percent * scored.measured["eligible"] // 100, F.col("rank")
    )
    too_short = scored.rows.filter(~is_eligible).withColumn(
        "rank", F.lit(None).cast("long")
    )
    return ranked.withColumn("rank", sample_rank).union(too_short).drop(row_id)
