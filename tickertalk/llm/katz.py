"""An n-gram language model with Good-Turing discounting and backoff (Katz, 1987), trained on a full corpus.

    P(w | h) = discounted count(h w) / count(h)              if h w was seen
             = weight(h) * P(w | h without its first word)   otherwise

The backoff weight redistributes the mass discounted in context h to the words not seen after h, so every P(. | h)
sums to one. The mass discounted from unigrams is the probability of the single unknown token.

The model is stored in three sharded tables: word ids, n-gram counts and backoff weights. Keys hold their words in
reverse order, so n-grams with the same two-word suffix share a shard, which aggregates their suffix counts locally.
To handle skew, the few heavy-hitter suffixes are counted first and sent to every task, and their n-grams are
spread across all shards. Ids are assigned in frequency order, so a word's count can be derived from its id.
"""

import math
from collections.abc import Iterator
from dataclasses import astuple, dataclass
from functools import cached_property
from itertools import starmap
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickertalk.llm.batches import (
    slice_batches,
    fill_null_texts,
    hash_strings,
    offsets,
    owners,
    segment_sums,
    split_words,
)
from tickertalk.llm.parcels import (
    MESSAGE_SCHEMA,
    Columns,
    concat_columns,
    opened,
    build_message,
)
from tickertalk.llm.sharded import (
    FrequentPrefixes,
    ShardedLookup,
    PrefixIndex,
    Sharding,
    ShardedTable,
    prefix_sums,
    run_sums,
)
from tickertalk.llm.stored import load_arrays, save_arrays
from tickertalk.workspace import ScratchTable

UNKNOWN, START, END, FIRST_WORD = range(4)
CHUNK_BYTES = 4 << 20
SHARD_ROWS = 750_000
# Most tokens have low ids, so their counts come from a lookup table instead of a binary search.
LISTED_IDS = 1 << 18

# A suffix is a heavy hitter if it would fill this fraction of a shard. Above the cap, the less frequent ones each stay
# in a single shard; none of those can exceed a millionth of the corpus.
HEAVY_SHARE = 1 / 8
MAX_HEAVY_SUFFIXES = 1_000_000

# Counts above the Good-Turing cutoff still get a minimum discount, or a context with only such counts would give
# all other words zero probability. If the corpus is too small or uniform for an estimate, discount by half a count.
MIN_DISCOUNT = 1e-3
FALLBACK_DISCOUNT = 0.5

TABLES = ("ids", "counts", "weights")
SCORE_FIELDS = "n_tokens long, n_known long, base_score double, score double"


def good_turing_discounts(frequencies: np.ndarray) -> tuple[np.ndarray, str]:
    """Return the discounts for counts 0 to k + 1 and the method used, given the number of n-grams with each count.

    The method is `counted` if the raw frequencies give valid discounts. If duplicates make them irregular, they are
    `smoothed` with a power law (Gale and Sampson, 1995). `fallback` is used when the frequencies barely decrease.
    """
    r = np.arange(1, len(frequencies))
    counts = r[:-1]
    seen = frequencies[1:] > 0
    candidates = {"counted": frequencies[1:]}
    if seen.sum() > 1:
        candidates["smoothed"] = (
            r ** np.polyfit(np.log(r[seen]), np.log(frequencies[1:][seen]), 1)[0]
        )
    for method, n_r in candidates.items():
        with np.errstate(divide="ignore", invalid="ignore"):
            cutoff_term = r[-1] * n_r[-1] / n_r[0]
            ratios = (r[1:] * n_r[1:] / (counts * n_r[:-1]) - cutoff_term) / (
                1 - cutoff_term
            )
        if cutoff_term < 1 and ((ratios > 0) & (ratios < 1)).all():
            return np.array([0, *counts * (1 - ratios), MIN_DISCOUNT]), method
    return (
        np.array([0, *np.full(len(counts), FALLBACK_DISCOUNT), MIN_DISCOUNT]),
        "fallback",
    )


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """Word frequency classes: `sizes[i]` words occur `counts[i]` times each, with ids starting at `first_ids[i]`.

    N tokens have at most sqrt(2N) distinct counts, which bounds the size of these arrays.
    """

    first_ids: np.ndarray
    counts: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, word_counts: DataFrame, shards: int, documents: int) -> Self:
        def build_histogram(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for _, (_, counts) in opened(batches):
                yield pa.record_batch(
                    list(np.unique(counts, return_counts=True)), ["count", "words"]
                )

        classes = word_counts.mapInArrow(
            build_histogram, "count long, words long"
        ).groupBy("count")
        classes = (
            classes.agg(F.sum("words"), F.max("words"))
            .toArrow()
            .sort_by([("count", "descending")])
        )
        counts, sizes, max_per_shard = (column.to_numpy() for column in classes.columns)
        return cls(
            np.append(
                np.arange(FIRST_WORD), FIRST_WORD + offsets(max_per_shard * shards)[:-1]
            ),
            np.append([0, documents, documents], counts),
            np.append([0, 0, documents > 0], sizes),
        )

    @property
    def tokens(self) -> int:
        return int(self.counts @ self.sizes)

    def count(self, ids: np.ndarray) -> np.ndarray:
        counts = self._listed_counts.take(ids, mode="clip")
        rare = np.flatnonzero(ids >= LISTED_IDS)
        counts[rare] = self._search(ids[rare])
        return counts

    def _search(self, ids: np.ndarray) -> np.ndarray:
        return self.counts[np.searchsorted(self.first_ids, ids, side="right") - 1]

    @cached_property
    def _listed_counts(self) -> np.ndarray:
        return self._search(np.arange(LISTED_IDS))

    def number(self, counts: np.ndarray, shard_id: int, shards: int) -> np.ndarray:
        """Assign ids to one shard's words. Within a frequency class, ids are allocated round-robin across shards."""
        classes = FIRST_WORD + np.searchsorted(-self.counts[FIRST_WORD:], -counts)
        order = np.argsort(classes, kind="stable")
        ranks = np.empty(len(counts), np.int64)
        ranks[order] = np.arange(len(counts)) - np.searchsorted(
            classes[order], classes[order]
        )
        return self.first_ids[classes] + ranks * shards + shard_id


@dataclass(frozen=True, eq=False)
class Estimator:
    """Summary statistics small enough to send to every task. `frequencies` has one counts-of-counts row per order."""

    vocabulary: Vocabulary
    heavy: FrequentPrefixes
    frequencies: np.ndarray

    @cached_property
    def discounts(self) -> np.ndarray:
        return np.array([good_turing_discounts(row)[0] for row in self.frequencies])

    def discount(self, order: int, counts: np.ndarray) -> np.ndarray:
        return self.discounts[order - 1].take(counts, mode="clip")

    def context_sums(
        self, shard: Columns, of_heavy: bool = False
    ) -> Iterator[tuple[Columns, Columns]]:
        """For each order, yield every n-gram's context with its count, its discount and its suffix's discounted count.

        Heavy-hitter suffixes span many shards, so regular shards skip them and a separate `of_heavy` pass adds them.
        """
        *words, full_counts = shard
        starts = PrefixIndex(words).starts
        heavy_counts = self.heavy.counts_of(words)
        counts = self.vocabulary.count(words[0][starts[0]])
        for order in range(2, len(words) + 1):
            rows = starts[order - 1]
            suffix_counts = counts.repeat(
                np.diff(starts[order - 2], append=len(full_counts))
            )[rows]
            heavy = heavy_counts[order - 2][rows]
            counts, emit_mask = (
                np.maximum(heavy, run_sums(full_counts, rows)),
                (heavy > 0) == of_heavy,
            )
            sums = (
                counts,
                self.discount(order, counts),
                suffix_counts - self.discount(order - 1, suffix_counts),
            )
            yield _contexts(words, order, rows[emit_mask]), [
                column[emit_mask] for column in sums
            ]

    def backoff_weights(self, shard: Columns) -> Columns:
        """Return each context with its log10 backoff weight, given the aggregated output of `context_sums`."""
        *words, totals, leftover_mass, seen_mass = shard
        lengths = np.count_nonzero(words, axis=0)
        suffix_totals = np.where(
            lengths == 1, self.vocabulary.tokens, self.vocabulary.count(words[0])
        )
        for length in range(3, len(words) + 1):
            # A context sorts immediately before the longer contexts that have it as a suffix.
            suffix_rows = np.maximum.accumulate(
                np.where(lengths == length - 1, np.arange(len(lengths)), 0)
            )
            heavy = self.heavy.counts_of(words)[length - 3]
            suffix_totals = np.where(
                lengths == length,
                np.where(heavy, heavy, totals[suffix_rows]),
                suffix_totals,
            )
        unseen_prob = (
            np.maximum(suffix_totals - seen_mass, np.spacing(seen_mass)) / suffix_totals
        )
        return [*words, np.log10(leftover_mass / totals / unseen_prob)]

    def evaluate(
        self, lengths: np.ndarray, ids: np.ndarray, higher_order_counts: Columns
    ) -> Columns:
        """Return per-document `n_known`, `base_score` and unweighted score, then each backoff's document and context."""
        vocabulary = self.vocabulary
        bounds = offsets(lengths + 1)
        words = _ngrams(lengths, ids, len(self.discounts))
        doc_indices = owners(bounds)
        counts = [
            vocabulary.count(words[0]),
            *map(np.maximum, higher_order_counts, self.heavy.counts_of(words)),
        ]
        # A context's count equals the count of the n-gram ending at the previous token.
        totals = [
            np.full(bounds[-1], vocabulary.tokens),
            *(np.roll(count, 1) for count in counts[:-1]),
        ]
        for total in totals[1:]:
            total[bounds[:-1]] = vocabulary.counts[START]
        oov_prob = (
            self.discount(1, vocabulary.counts) @ vocabulary.sizes / vocabulary.tokens
            if vocabulary.tokens
            else 1
        )
        backoffs = []

        def compute_log_prob(order: int, positions: np.ndarray) -> np.ndarray | float:
            if order == 0:
                return math.log10(oov_prob)
            count = counts[order - 1][positions]
            total = totals[order - 1][positions]
            seen = count > 0
            log_probs = np.empty(len(positions))
            log_probs[seen] = np.log10(
                (count[seen] - self.discount(order, count[seen])) / total[seen]
            )
            log_probs[~seen] = compute_log_prob(order - 1, positions[~seen])
            if order > 1:
                backoff_positions = positions[~seen & (total > 0)]
                backoffs.append(
                    [
                        doc_indices[backoff_positions],
                        *_contexts(words, order, backoff_positions),
                    ]
                )
            return log_probs

        scores = compute_log_prob(len(words), np.arange(bounds[-1]))
        base_scores = np.log10(
            (counts[0] + 1) / (vocabulary.tokens + vocabulary.sizes.sum() + 1)
        )
        sums = [
            segment_sums(column, bounds)
            for column in (np.sign(counts[0]), base_scores, scores)
        ]
        return sums + concat_columns(backoffs)


@dataclass(frozen=True, eq=False)
class KatzModel:
    """A Katz backoff model. Text is split on ASCII whitespace, A-Z is lowercased, and an end token is appended.

    Words are identified by 62-bit hashes. Unless saved, a model is only valid for the lifetime of the application.
    """

    estimator: Estimator
    ids: ShardedTable
    counts: ShardedTable
    weights: ShardedTable

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        order: int = 3,
        max_discounted: int = 5,
        shard_rows: int = SHARD_ROWS,
    ) -> Self:
        """Fit on all n-grams in the `text` column without pruning, discounting counts up to `max_discounted`.

        Null text is treated as empty and contributes only an end token. Rows are not deduplicated. Each task holds
        about `shard_rows` n-grams.
        """
        model, encoded = cls._learn(
            docs.select("text"), F.lit(True), order, max_discounted, shard_rows
        )
        encoded.drop()
        return model

    @classmethod
    def fit_and_score(
        cls,
        docs: DataFrame,
        train_filter: Column,
        order: int = 3,
        max_discounted: int = 5,
        shard_rows: int = SHARD_ROWS,
    ) -> tuple[Self, DataFrame]:
        """Run `fit` on the rows matching `train_filter` and `score` on all rows, reading the input only once."""
        docs = docs.drop(*StructType.fromDDL(SCORE_FIELDS).names)
        model, encoded = cls._learn(
            docs, train_filter, order, max_discounted, shard_rows
        )
        return model, model._scores(encoded, docs)

    @classmethod
    def _learn(
        cls,
        docs: DataFrame,
        train_filter: Column,
        order: int,
        max_discounted: int,
        shard_rows: int,
    ) -> tuple[Self, ScratchTable]:
        if order < 2 or max_discounted < 1:
            raise ValueError(
                "need an order of at least 2, and at least one discounted count"
            )
        chunks = _build_chunks(docs, train_filter)
        sizes = {name: size or 0 for name, size in chunks.measured.items()}
        # A word hash takes twice as much space as an n-gram.
        word_sharding = Sharding.sized(1, 2 * sizes["distinct"], shard_rows)
        vocabulary, ids = _build_vocabulary(chunks.rows, word_sharding, sizes["texts"])

        def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for _, chunk in opened(batches):
                words = _ngrams(*_training_texts(chunk), order)
                yield suffix_sharding.contribute(words, [np.ones_like(words[0])])

        encoded = _with_ids(chunks, ids)
        heavy = _find_heavy_suffixes(
            encoded, vocabulary, order, shard_rows, max_discounted + 1
        )
        suffix_sharding = Sharding.sized(order, vocabulary.tokens, shard_rows, heavy)
        counts = ScratchTable(
            suffix_sharding.total(encoded.rows.mapInArrow(count_ngrams, MESSAGE_SCHEMA))
        ).rows

        estimator = Estimator(
            vocabulary,
            heavy,
            _counts_of_counts(vocabulary, heavy, counts, order, max_discounted + 1),
        )
        context_sharding = Sharding(order - 1, suffix_sharding.shards, heavy)

        def sum_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for _, shard in opened(batches):
                yield from starmap(
                    context_sharding.contribute, estimator.context_sums(shard)
                )

        def sum_heavy_contexts(_) -> Iterator[pa.RecordBatch]:
            padding = np.zeros((2, len(heavy.counts)), np.int64)
            return starmap(
                context_sharding.contribute,
                estimator.context_sums([*heavy.keys, *padding], of_heavy=True),
            )

        heavy_sums = docs.sparkSession.range(1, numPartitions=1).mapInArrow(
            sum_heavy_contexts, MESSAGE_SCHEMA
        )
        sums = counts.mapInArrow(sum_contexts, MESSAGE_SCHEMA).union(heavy_sums)
        weights = ScratchTable(
            context_sharding.total(sums, estimator.backoff_weights)
        ).rows
        return (
            cls(
                estimator,
                ids,
                ShardedTable(suffix_sharding, counts),
                ShardedTable(context_sharding, weights),
            ),
            encoded,
        )

    def tables(self) -> dict[str, DataFrame]:
        """Return `ids`, `counts` and `weights` as flat DataFrames. `back_1` is the id of the token before `word`."""
        context_fields = ", ".join(
            f"back_{lag} long" for lag in range(1, self.counts.sharding.width)
        )
        return {
            "ids": self.ids.plain("word_hash long, id long"),
            "counts": self.counts.plain(f"word long, {context_fields}, count long"),
            "weights": self.weights.plain(f"{context_fields}, log10_weight double"),
        }

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the `tables` to a new directory. The summary is written last, so a partial save cannot be loaded."""
        for name, df in self.tables().items():
            df.write.parquet(f"{path}/{name}")
        estimator = self.estimator
        shards = [self.ids.sharding.shards, self.counts.sharding.shards]
        summary = {
            "vocabulary": astuple(estimator.vocabulary),
            "frequencies": estimator.frequencies,
        }
        save_arrays(
            spark,
            f"{path}/summary",
            shards=shards,
            heavy=np.vstack(astuple(estimator.heavy)),
            **summary,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by `save`."""
        summary = load_arrays(spark, f"{path}/summary")
        heavy = FrequentPrefixes(summary["heavy"][:-1], summary["heavy"][-1])
        order = len(summary["frequencies"])
        id_shards, shards = summary["shards"].tolist()
        shardings = (
            Sharding(1, id_shards),
            Sharding(order, shards, heavy),
            Sharding(order - 1, shards, heavy),
        )
        tables = map(
            ShardedTable.of,
            (spark.read.parquet(f"{path}/{name}") for name in TABLES),
            shardings,
        )
        return cls(
            Estimator(
                Vocabulary(*summary["vocabulary"]), heavy, summary["frequencies"]
            ),
            *tables,
        )

    @property
    def discount_bases(self) -> list[str]:
        """The estimation method `good_turing_discounts` used for each order."""
        return [good_turing_discounts(row)[1] for row in self.estimator.frequencies]

    @property
    def train_tokens(self) -> int:
        return self.estimator.vocabulary.tokens

    def score(self, docs: DataFrame) -> DataFrame:
        """Replace each row's `text` with `score`, the log10 probability of the full text including its end token.

        Also adds `n_tokens`, `n_known` (tokens seen in training) and `base_score` (the score under an add-one unigram
        model). Null text is treated as empty. Scores are always finite, and 0 for an empty model. Duplicate rows are
        preserved and empty input returns no rows. Each document must fit in a task's memory.
        """
        docs = docs.drop(*StructType.fromDDL(SCORE_FIELDS).names)
        return self._scores(
            _with_ids(_build_chunks(docs, F.lit(False)), self.ids), docs
        )

    def _scores(self, encoded: ScratchTable, docs: DataFrame) -> DataFrame:
        score_schema = StructType.fromDDL(SCORE_FIELDS)
        meta_df = docs.drop("text")
        estimator = self.estimator
        order = self.counts.sharding.width

        def evaluate_chunk(
            chunk_id: int, chunk: Columns, ngram_counts: Columns
        ) -> Iterator[pa.RecordBatch]:
            rows, _, lengths, ids = chunk
            yield build_message(
                chunk_id, [rows, *estimator.evaluate(lengths, ids, ngram_counts)]
            )

        def add_weights(
            _, chunk: Columns, weights: Columns
        ) -> Iterator[pa.RecordBatch]:
            rows, n_known, base_score, score, doc_indices, *_ = chunk
            columns = (
                pa.ipc.open_stream(pa.py_buffer(rows.copy())).read_next_batch().columns
            )
            score = score + np.bincount(doc_indices, weights[0], len(score))
            yield pa.record_batch([*columns, n_known, base_score, score], schema.names)

        schema = StructType(
            meta_df.toDF(*(f"_{i}" for i in range(len(meta_df.columns)))).schema.fields
            + score_schema.fields
        )
        count_lookup = ShardedLookup(
            self.counts.sharding,
            lambda chunk: _ngrams(*chunk[2:], order),
            prefix_sums,
            waves=2,
        )
        weight_lookup = ShardedLookup(
            self.weights.sharding, lambda chunk: chunk[1 - order :]
        )
        evaluated = count_lookup.consult(self.counts.rows, encoded, evaluate_chunk)
        scored = weight_lookup.consult(
            self.weights.rows, evaluated, add_weights, schema
        )
        return scored.rows.toDF(*meta_df.columns, *score_schema.names)


def _build_chunks(docs: DataFrame, train_filter: Column) -> ScratchTable:
    """Tokenize documents into messages that each cover a few megabytes of text.

    Each holds the non-text columns, a training mask, document lengths, and the words as dictionary codes and hashes.
    """
    text_index = [name.lower() for name in docs.columns].index("text")

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk_id, batch in enumerate(
            slice_batches(batches, text_index, CHUNK_BYTES),
            TaskContext.get().partitionId() << 32,
        ):
            words = split_words(
                pc.ascii_lower(fill_null_texts(batch.column(text_index)))
            )
            lengths = np.diff(words.bounds)
            hashes = hash_strings(words.vocabulary) >> 2
            is_train = batch["learned"].to_numpy(False).astype(np.uint8)
            meta_batch = batch.drop_columns("learned").remove_column(text_index)
            rows = meta_batch.append_column("n_tokens", pa.array(lengths + 1))
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, rows.schema) as writer:
                writer.write_batch(rows)
            chunk = build_message(
                chunk_id,
                [
                    np.frombuffer(sink.getvalue(), np.uint8),
                    is_train,
                    lengths,
                    words.codes,
                    hashes,
                ],
            )
            yield chunk.append_column(
                "sizes", pa.array([[np.count_nonzero(is_train), len(hashes)]])
            )

    flagged_df = docs.select("*", train_filter.eqNullSafe(True))
    renamed_df = flagged_df.toDF(
        *(f"_{index}" for index in range(len(docs.columns))), "learned"
    )
    sizes = {
        name: F.sum(F.col("sizes")[index])
        for index, name in enumerate(("texts", "distinct"))
    }
    chunks = renamed_df.mapInArrow(tokenize, f"{MESSAGE_SCHEMA}, sizes array<long>")
    return ScratchTable(chunks, count=F.count("*"), **sizes)


def _training_texts(chunk: Columns) -> tuple[np.ndarray, np.ndarray]:
    """Return the lengths and words of a chunk's training documents."""
    is_train = chunk[1] > 0
    lengths = chunk[2]
    words = chunk[3]
    return lengths[is_train], words[is_train.repeat(lengths)]


def _with_ids(chunks: ScratchTable, ids: ShardedTable) -> ScratchTable:
    """Replace the dictionary codes and hashes from `_build_chunks` with word ids."""

    def encode_chunk(
        chunk_id: int, chunk: Columns, word_ids: Columns
    ) -> Iterator[pa.RecordBatch]:
        *doc_columns, codes, _ = chunk
        yield build_message(chunk_id, [*doc_columns, word_ids[0][codes]])

    return ShardedLookup(ids.sharding, lambda chunk: chunk[-1:]).consult(
        ids.rows, chunks, encode_chunk
    )


def _build_vocabulary(
    chunks: DataFrame, sharding: Sharding, documents: int
) -> tuple[Vocabulary, ShardedTable]:
    """Build the vocabulary and the lookup table from word hash to id."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, chunk in opened(batches):
            counts = np.bincount(_training_texts(chunk)[1])
            yield sharding.contribute(
                [chunk[-1][np.flatnonzero(counts)]], [counts[counts > 0]]
            )

    def assign_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_id, (hashes, counts) in opened(batches):
            yield build_message(
                shard_id, [hashes, vocabulary.number(counts, shard_id, sharding.shards)]
            )

    with ScratchTable(
        sharding.total(chunks.mapInArrow(count_words, MESSAGE_SCHEMA))
    ) as word_counts:
        vocabulary = Vocabulary.of(word_counts.rows, sharding.shards, documents)
        return vocabulary, ShardedTable(
            sharding,
            ScratchTable(word_counts.rows.mapInArrow(assign_ids, MESSAGE_SCHEMA)).rows,
        )


def _find_heavy_suffixes(
    chunks: ScratchTable,
    vocabulary: Vocabulary,
    order: int,
    shard_rows: int,
    max_histogram_count: int,
) -> FrequentPrefixes:
    """Find heavy-hitter suffixes of 2 to `order - 1` words. Only suffixes made of frequent words need counting."""
    threshold = max(HEAVY_SHARE * shard_rows, max_histogram_count)
    width = order - 1
    is_rare = (vocabulary.counts <= threshold) & (vocabulary.first_ids >= FIRST_WORD)
    first_rare_id = vocabulary.first_ids[is_rare].min(initial=np.iinfo(np.int64).max)
    max_candidates = (
        chunks.measured["count"] * int(vocabulary.sizes[~is_rare].sum() + 1) ** width
    )
    sharding = Sharding.sized(width, min(max_candidates, vocabulary.tokens), shard_rows)

    def count_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, chunk in opened(batches):
            words = np.array(_ngrams(*_training_texts(chunk), width))
            for length in range(2, order):
                suffixes = words[:, (words[:length] < first_rare_id).all(axis=0)]
                suffixes[length:] = UNKNOWN
                yield sharding.contribute(list(suffixes), [np.ones_like(suffixes[0])])

    def filter_heavy(shard: Columns) -> Columns:
        return [column[shard[-1] > threshold] for column in shard]

    keys = [f"back_{lag}" for lag in range(width)]
    # Materialize the intermediate result, or every task would keep two Python workers alive.
    with ScratchTable(
        sharding.total(
            chunks.rows.mapInArrow(count_suffixes, MESSAGE_SCHEMA), filter_heavy
        )
    ) as totals:
        heavy_df = ShardedTable(sharding, totals.rows).plain(
            ", ".join(f"{name} long" for name in [*keys, "count"])
        )
        top_df = heavy_df.orderBy(F.desc("count"), *keys).limit(MAX_HEAVY_SUFFIXES)
        top_table = top_df.toArrow().sort_by([(name, "ascending") for name in keys])
    return FrequentPrefixes(
        np.array([top_table[name].to_numpy() for name in keys]),
        top_table["count"].to_numpy(),
    )


def _counts_of_counts(
    vocabulary: Vocabulary,
    heavy: FrequentPrefixes,
    counts: DataFrame,
    order: int,
    max_count: int,
) -> np.ndarray:
    """For each order, count the distinct n-grams that occur 0, 1, ..., `max_count` times."""

    def build_histogram(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, (*words, full_counts) in opened(batches):
            for level, (starts, heavy_counts) in enumerate(
                zip(PrefixIndex(words).starts[1:], heavy.counts_of(words)), 1
            ):
                occurrences = np.maximum(
                    heavy_counts[starts], run_sums(full_counts, starts)
                )
                n = np.bincount(occurrences[occurrences <= max_count])
                yield pa.record_batch(
                    {
                        "level": np.full(len(n), level),
                        "times": np.arange(len(n)),
                        "n": n,
                    }
                )

    frequencies = np.zeros((order, max_count + 1))
    is_rare = vocabulary.counts <= max_count
    frequencies[0] = np.bincount(
        vocabulary.counts[is_rare], vocabulary.sizes[is_rare], max_count + 1
    )
    histogram = (
        counts.mapInArrow(build_histogram, "level long, times long, n long")
        .groupBy("level", "times")
        .sum("n")
    )
    for level, occurrences, n in histogram.collect():
        frequencies[level, occurrences] = n
    return frequencies


def _ngrams(lengths: np.ndarray, ids: np.ndarray, order: int) -> Columns:
    """Build n-gram columns, where column k holds the tokens lagged by k, padded with `START` at each document's start."""
    columns = [np.insert(ids, np.cumsum(lengths), END)]
    doc_starts = offsets(lengths + 1)[:-1]
    while len(columns) < order:
        columns.append(np.roll(columns[-1], 1))
        columns[-1][doc_starts] = START
    return columns


def _contexts(words: Columns, order: int, rows: np.ndarray) -> Columns:
    """Return the contexts of `rows` at the given order, padded with `UNKNOWN`, which no training context contains."""
    return [
        column[rows] if lag < order else np.full(len(rows), UNKNOWN)
        for lag, column in enumerate(words[1:], 1)
    ]
