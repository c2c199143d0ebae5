"""Numeric tables with integer keys, hash-partitioned into sorted shards of bounded size.

Tables are aggregated from, and queried by, *chunks* of a corpus. A chunk sends each distinct key once, so even
a hot key costs its shard only one row per chunk. Keys with a common prefix are co-located on one shard, unless
the prefix is frequent enough to overload it.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from functools import cached_property
from itertools import islice, repeat
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickertalk.llm.batches import splitmix64, owners, run_starts, lexicographic_argsort
from tickertalk.llm.parcels import (
    MESSAGE_SCHEMA,
    Columns,
    concat_columns,
    shuffle_messages,
    argsort_addresses,
    opened,
    build_message,
    post,
)
from tickertalk.operators.totals import union_sources
from tickertalk.workspace import ScratchTable

Continuation = Callable[[int, Columns, Columns], Iterable[pa.RecordBatch]]

BATCHES_PER_CONTRIBUTION = 64

# Arbitrary factors, with an odd sum, for multiply-shift hashing.
_HASH_MULTIPLIERS = (0x5851F42D4C957F2D, 0x2545F4914F6CDD1E)


def sorted_runs(keys: Columns) -> tuple[np.ndarray, np.ndarray, Columns]:
    """Sort keys lexicographically and return the sort order, each distinct key's start and the sorted columns."""
    order = lexicographic_argsort(*keys)
    is_run_start, keys = np.arange(len(order)) == 0, [
        column.take(order) for column in keys
    ]
    for column in keys:
        is_run_start[1:] |= column[1:] != column[:-1]
    return order, np.flatnonzero(is_run_start), keys


def summed(keys: Columns, values: Columns) -> Columns:
    """Sum values by key, returning the sorted distinct keys followed by their sums."""
    order, starts, keys = sorted_runs(keys)
    distinct_keys = [keys.pop(0).take(starts) for _ in range(len(keys))]
    return distinct_keys + [run_sums(column.take(order), starts) for column in values]


def run_sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum each run. Runs are short, so cumulative sums are much faster, but they are only exact for integers."""
    if values.dtype.kind == "f" or not len(starts):
        return np.add.reduceat(values, starts)
    return np.diff(
        np.cumsum(values).take(np.append(starts[1:], len(values)) - 1), prepend=0
    )


class PrefixIndex:
    """Key and prefix index over sorted columns. `starts[d]` holds the first row of each prefix of d + 1 columns."""

    def __init__(self, keys: Columns):
        self.starts, self._levels = [], []
        parent_ids = np.zeros(len(keys[0]), np.int64)
        for column in keys:
            radix = int(column.max(initial=0)) + 1
            codes = parent_ids * radix + column
            self.starts.append(run_starts(codes))
            self._levels.append(
                (radix, np.append(codes[self.starts[-1]], np.iinfo(np.int64).max))
            )
            parent_ids = owners(np.append(self.starts[-1], len(column)))

    def find(self, keys: Columns) -> Columns:
        """For each depth, return the index of each key's prefix among the stored prefixes, or -1 if missing."""
        prefix_ids = [np.zeros(len(keys[0]), np.int64)]
        for column, (radix, stored_codes) in zip(keys, self._levels):
            codes = np.where(column < radix, prefix_ids[-1] * radix + column, -1)
            starts = run_starts(codes)
            positions = np.searchsorted(stored_codes, codes[starts])
            positions[stored_codes[positions] != codes[starts]] = -1
            prefix_ids.append(positions.repeat(np.diff(starts, append=len(codes))))
        return prefix_ids[1:]


def _lookup_exact_values(
    index: PrefixIndex, values: np.ndarray, keys: Columns
) -> Columns:
    return [np.append(values, 0)[index.find(keys)[-1]]]


def prefix_sums(index: PrefixIndex, values: np.ndarray, keys: Columns) -> Columns:
    """For each key prefix of two or more columns, sum the values in this shard whose keys share that prefix."""
    levels = zip(index.starts[1:], index.find(keys)[1:])
    return [
        np.append(run_sums(values, starts), 0)[prefix_ids]
        for starts, prefix_ids in levels
    ]


@dataclass(frozen=True, eq=False)
class FrequentPrefixes:
    """The most frequent key prefixes of two or more columns and their `counts`, replicated to every task.

    `keys` has one row per key column. It is sorted and padded with 0, which never occurs in a real key.
    """

    keys: np.ndarray
    counts: np.ndarray

    def counts_of(self, keys: Columns) -> Columns:
        """For each key prefix of two or more columns, return its count if it is frequent and 0 otherwise."""
        counts_by_depth = [np.zeros(len(keys[0]), np.int64) for _ in keys[1:]]
        if len(self.counts) and counts_by_depth:
            candidate_rows = np.flatnonzero(
                (keys[0] <= self.keys[0, -1]) & (keys[1] <= self.keys[1].max())
            )
            lookup_keys = [column[candidate_rows] for column in keys]
            levels = zip(
                counts_by_depth,
                lookup_keys[1:],
                self._index.starts[1:],
                self._index.find(lookup_keys)[1:],
            )
            for counts, last_column, starts, prefix_ids in levels:
                counts[candidate_rows] = np.append(self.counts[starts], 0)[
                    prefix_ids
                ] * (last_column > 0)
        return counts_by_depth

    @cached_property
    def _index(self) -> PrefixIndex:
        return PrefixIndex(list(self.keys))


@dataclass(frozen=True)
class Sharding:
    """Hash partitioning of keys with `width` columns into `shards` shards.

    All columns are hashed by default. If `heavy` prefixes are given, only the shortest prefix of two or more
    columns that is not among them is hashed.
    """

    width: int
    shards: int
    heavy: FrequentPrefixes | None = None

    @classmethod
    def sized(
        cls,
        width: int,
        num_rows: int,
        rows_per_shard: int,
        frequent_prefixes: FrequentPrefixes | None = None,
    ) -> "Sharding":
        return cls(
            width, max(math.ceil(num_rows / rows_per_shard), 1), frequent_prefixes
        )

    def addressed(self, keys: Columns) -> Columns:
        """Return the key columns with a shard ID column prepended."""
        hashes = keys[0] * _HASH_MULTIPLIERS[0]
        hashes += keys[min(self.width, 2) - 1] * _HASH_MULTIPLIERS[1]
        rows_to_rehash = (
            map(np.flatnonzero, self.heavy.counts_of(keys[:-1]))
            if self.heavy
            else repeat(slice(None))
        )
        for column, rows in zip(keys[2:], rows_to_rehash):
            hashes[rows] = splitmix64(hashes[rows] + column[rows]).view(np.int64)
        hashes >>= 33
        hashes += 1 << 30
        hashes *= self.shards
        return [hashes >> 31, *keys]

    def contribute(self, keys: Columns, values: Columns) -> pa.RecordBatch:
        """Pre-aggregate one sender's values by key and pack the partial sums into messages."""
        return post(summed(self.addressed(keys), values), self.shards)

    def total(
        self, partial_sums_df: DataFrame, finalise: Callable[[Columns], Columns] = list
    ) -> DataFrame:
        """Merge partial sums into one row per shard, applying `finalise` to each shard's keys and totals."""

        def merge_sums(
            shard_id: int, _, parts: Iterator[Columns]
        ) -> Iterator[pa.RecordBatch]:
            sums = []
            for _, *part in parts:
                combined = concat_columns([sums, part]) if sums else part
                sums = summed(combined[: self.width], combined[self.width :])
            yield build_message(shard_id, finalise(sums))

        return shuffle_messages(
            partial_sums_df, self.shards, merge_sums, MESSAGE_SCHEMA
        )


class ShardedTable(NamedTuple):
    """A packed table with one row per shard, holding the shard's sorted keys and one value per key."""

    sharding: Sharding
    rows: DataFrame

    @classmethod
    def of(cls, df: DataFrame, sharding: Sharding) -> Self:
        """Build a sharded table from a DataFrame of key columns followed by a value column."""

        def pre_aggregate(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            while group := list(islice(batches, BATCHES_PER_CONTRIBUTION)):
                *keys, values = (
                    column.to_numpy() for column in pa.Table.from_batches(group).columns
                )
                yield sharding.contribute(keys, [values])

        return cls(
            sharding,
            ScratchTable(
                sharding.total(df.mapInArrow(pre_aggregate, MESSAGE_SCHEMA))
            ).rows,
        )

    def plain(self, schema: str) -> DataFrame:
        """Unpack the shards into a DataFrame with one row per key and the given DDL `schema`."""
        names = StructType.fromDDL(schema).names
        return self.rows.mapInArrow(
            lambda batches: (
                pa.record_batch(shard, names) for _, shard in opened(batches)
            ),
            schema,
        )


@dataclass(frozen=True)
class ShardedLookup:
    """Distributed lookup of the keys that `keys_of` derives from each chunk. Missing keys default to 0.

    Shards are queried in `waves` passes, so only a fraction of the requests is on disk at any time.
    """

    sharding: Sharding
    keys_of: Callable[[Columns], Columns]
    values_of: Callable[[PrefixIndex, np.ndarray, Columns], Columns] = (
        _lookup_exact_values
    )
    waves: int = 1

    def consult(
        self,
        shards_df: DataFrame,
        chunks: ScratchTable,
        callback: Continuation,
        schema=MESSAGE_SCHEMA,
    ) -> ScratchTable:
        """Look up each chunk's keys and replace `chunks` with the output of `callback(address, chunk, values)`.

        `chunks` must have a measured `count`. The callback's output batches must match `schema`.
        """

        def handle_responses(
            address: int, chunk: Columns, responses: Iterator[Columns]
        ) -> Iterable[pa.RecordBatch]:
            # Responses omit the keys because each shard returns its values in request order.
            order, starts = sorted_runs(self.sharding.addressed(self.keys_of(chunk)))[
                :2
            ]
            _, shard_ids, *values = concat_columns(responses) or np.zeros(
                (3, 0), np.int64
            )
            positions = np.empty_like(order)
            positions[order] = argsort_addresses(shard_ids).repeat(
                np.diff(starts, append=len(order))
            )
            return callback(address, chunk, [column[positions] for column in values])

        with chunks, ExitStack() as stack:
            waves = range(self.waves if self.sharding.shards > 1 else 1)
            responses_df = union_sources(
                *(
                    stack.enter_context(self._ask(shards_df, chunks, wave)).rows
                    for wave in waves
                )
            )
            result_df = shuffle_messages(
                responses_df,
                chunks.measured["count"],
                handle_responses,
                schema,
                chunks.rows,
            )
            return ScratchTable(result_df, count=F.count("*"))

    def _ask(
        self, shards_df: DataFrame, chunks: ScratchTable, wave: int
    ) -> ScratchTable:
        num_chunks = chunks.measured["count"]

        def build_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for address, chunk in opened(batches):
                sharded_keys = self.sharding.addressed(self.keys_of(chunk))
                wave_rows = np.flatnonzero(
                    sharded_keys[0] * self.waves // self.sharding.shards == wave
                )
                shard_ids, *keys = summed(
                    [column[wave_rows] for column in sharded_keys], []
                )
                yield post(
                    [shard_ids, np.full_like(shard_ids, address), *keys],
                    self.sharding.shards,
                )

        def handle_requests(
            _, shard: Columns | None, requests: Iterator[Columns]
        ) -> Iterator[pa.RecordBatch]:
            *stored_keys, values = shard or np.zeros(
                (self.sharding.width + 1, 0), np.int64
            )
            index = PrefixIndex(stored_keys)
            for shard_ids, chunk_ids, *keys in requests:
                # Binary search is several times faster when the lookup keys are sorted.
                order, inverse_order = lexicographic_argsort(*keys[:2]), np.empty_like(
                    chunk_ids
                )
                inverse_order[order] = np.arange(len(order))
                results = self.values_of(
                    index, values, [column[order] for column in keys]
                )
                yield post(
                    [
                        chunk_ids,
                        shard_ids,
                        *(column[inverse_order] for column in results),
                    ],
                    num_chunks,
                )

        requests_df = chunks.rows.mapInArrow(build_requests, MESSAGE_SCHEMA)
        wave_shards_df = shards_df.filter(
            f"address * {self.waves} div {self.sharding.shards} = {wave}"
        )
        return ScratchTable(
            shuffle_messages(
                requests_df,
                self.sharding.shards,
                handle_requests,
                MESSAGE_SCHEMA,
                wave_shards_df,
            )
        )
