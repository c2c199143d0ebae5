"""Near-duplicate document detection using SimHash and a range join on per-segment popcounts.

Each fingerprint is split into segments and the set bits in each segment are counted. A bit flip changes one
count by one, so the Manhattan distance between count vectors is a lower bound on the Hamming distance.

The vectors are range-joined on grids of unit cells, each grid covering a subset of the axes. Vectors within
distance r differ on at most r axes, and the grids are chosen so that at least one excludes all of those axes
(Pagh, "Locality-sensitive hashing without false negatives", 2016), so no pair is missed. Candidate pairs that
share a cell are filtered by the lower bound and then verified against the exact Hamming distance.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickertalk.graphs.edges import relabel_nodes
from tickertalk.llm.batches import (
    add_computed_columns,
    slice_batches,
    fill_null_texts,
    splitmix64,
)
from tickertalk.llm.documents import document_key, hint_shuffle_hash, unused_column_name
from tickertalk.llm.linking import LINK_SCHEMA, Pairs, SharedBuckets, spanning_links
from tickertalk.operators.joins import lookup_join
from tickertalk.workspace import ScratchTable

FINGERPRINT_BITS = 64
SHINGLE_SEED = 42
HASH_BATCH_SIZE = 1 << 15


@dataclass(frozen=True)
class SimHash:
    """SimHash over shingles of `shingle_words` words, matching fingerprints within Hamming distance `max_distance`.

    `segment_bits` only affects performance: narrower segments make the grids more selective.
    """

    shingle_words: int = 3
    max_distance: int = 3
    segment_bits: int = 2

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 <= self.max_distance <= 7
            or self.segment_bits not in (2, 4, 8)
        ):
            raise ValueError(
                "need shingle_words >= 1, max_distance from 0 to 7, and segment_bits of 2, 4 or 8"
            )

    def fingerprint(self, text: bytes) -> int:
        """Return the bitwise strict majority of the shingles' XXH64 hashes, after ASCII lowercasing."""
        words = text.lower().split()
        shingles = zip(
            *(words[shift:] for shift in range(min(self.shingle_words, len(words))))
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SHINGLE_SEED)),
            ">u8",
        )
        bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
        for start in range(0, len(hashes), HASH_BATCH_SIZE):
            bits = np.unpackbits(hashes[start : start + HASH_BATCH_SIZE].view(np.uint8))
            bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(
                axis=0, dtype=np.uint16
            )
        return int.from_bytes(
            np.packbits(2 * bit_counts > len(hashes)).tobytes(), signed=True
        )

    def segment_counts(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return the popcount of each segment, with one row per fingerprint."""
        shifts = np.arange(0, FINGERPRINT_BITS, self.segment_bits)
        return np.bitwise_count(
            (fingerprints[:, None] >> shifts) & ((1 << self.segment_bits) - 1)
        ).astype(np.int8)

    def grids(self) -> np.ndarray:
        """Return a boolean mask of the axes included in each grid.

        Axes and grids are labelled with non-zero vectors of r + 1 bits, and a grid includes the axes that are not
        orthogonal to it. For any r axis labels, at least one grid label is orthogonal to all of them.
        """
        grid_labels = np.arange(1, 2 << self.max_distance)
        axis_labels = np.resize(
            np.random.default_rng(0).permutation(grid_labels),
            FINGERPRINT_BITS // self.segment_bits,
        )
        return np.bitwise_count(grid_labels[:, None] & axis_labels) % 2 == 1

    def cells(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the LSH buckets of each fingerprint: the hash of its cell in every grid."""
        grids = self.grids()
        weights = splitmix64(np.arange(1, grids.size + 1)).reshape(grids.shape) * grids
        for batch in batches:
            fingerprints = batch.column(0).to_numpy()
            cell_hashes = (
                self.segment_counts(fingerprints).astype(np.uint64) + 1
            ) @ weights.T
            yield pa.record_batch(
                {
                    "bucket": cell_hashes.ravel().view(np.int64),
                    "node": fingerprints.repeat(len(grids)),
                }
            )

    def close_pairs(self, tiles: Iterator[pa.RecordBatch]) -> Pairs:
        """Yield the matching fingerprint pairs in each tile, vectorised across a batch one offset at a time."""
        for batch in slice_batches(tiles, 0, HASH_BATCH_SIZE):
            fingerprints = batch.column(0).flatten().to_numpy()
            tile_sizes = batch.column(0).value_lengths().to_numpy()
            counts = self.segment_counts(fingerprints)
            tile_ends = np.cumsum(tile_sizes).repeat(tile_sizes)
            left_idx = np.arange(len(fingerprints))
            for offset in range(1, tile_sizes.max()):
                left_idx = left_idx[left_idx + offset < tile_ends[left_idx]]
                candidates = left_idx[
                    np.abs(counts[left_idx] - counts[left_idx + offset]).sum(axis=1)
                    <= self.max_distance
                ]
                left = fingerprints[candidates]
                right = fingerprints[candidates + offset]
                is_match = (
                    np.bitwise_count((left ^ right).view(np.uint64))
                    <= self.max_distance
                )
                yield left[is_match], right[is_match]


def cluster_fingerprints(
    fingerprints: DataFrame, simhash: SimHash = SimHash()
) -> DataFrame:
    """Return `node` and `cluster` for each distinct `fingerprint` that matches at least one other."""

    def link_tiles(tiles: DataFrame) -> DataFrame:
        return tiles.mapInArrow(
            lambda batches: spanning_links(simhash.close_pairs(batches)), LINK_SCHEMA
        )

    cells = (
        fingerprints.select("fingerprint")
        .distinct()
        .mapInArrow(simhash.cells, "bucket long, node long")
    )
    with SharedBuckets(cells.withColumn("load", F.lit(1))) as buckets:
        return buckets.clusters(link_tiles)


def near_duplicate_groups(docs: DataFrame, simhash: SimHash = SimHash()) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` (16 hex digits) and `component_id` (its component's minimum id).

    A text shorter than a shingle is treated as one shingle. Null texts and texts without words get fingerprint zero
    and are matched as usual. Duplicate rows are preserved. A row with a null id can connect other rows but never
    supplies the component id, so `component_id` is null only if all ids in the component are null. Empty input
    returns no rows. Each text must fit in task memory.
    """
    return _with_representatives(docs, simhash).selectExpr(
        "doc.id AS doc_id",
        "lpad(lower(hex(fingerprint)), 16, '0') AS fingerprint",
        "leader.id AS component_id",
    )


def drop_near_duplicates(docs: DataFrame, simhash: SimHash = SimHash()) -> DataFrame:
    """Keep only the row with the minimum id in each `near_duplicate_groups` group, preserving all columns.

    Ties on id are broken by text hash. If both are equal, an arbitrary one of the tied rows is kept.
    """
    key_col = unused_column_name(docs, "_doc")
    row_num_col = unused_column_name(docs, "_copy")
    key_counts = (
        _with_representatives(docs, simhash)
        .groupBy(F.col("doc").alias(key_col), F.expr("doc = leader AS leads"))
        .count()
    )
    duplicate_keys = ScratchTable(
        key_counts.filter("NOT leads OR count > 1"),
        repeated_leaders=F.count_if("leads"),
    )
    keyed_docs = docs.withColumn(key_col, document_key())
    deduplicated = lookup_join(
        keyed_docs,
        hint_shuffle_hash(duplicate_keys.rows).select(key_col),
        key_col,
        "left_anti",
    )
    if duplicate_keys.measured["repeated_leaders"]:
        representatives = lookup_join(
            keyed_docs,
            duplicate_keys.rows.filter("leads").select(key_col),
            key_col,
            "left_semi",
        )
        # Spark also applies this window limit before the shuffle, so heavily duplicated rows do not cause skew.
        ranked = representatives.withColumn(
            row_num_col,
            F.row_number().over(Window.partitionBy(key_col).orderBy(key_col)),
        )
        deduplicated = deduplicated.union(
            ranked.filter(F.col(row_num_col) == 1).drop(row_num_col)
        )
    return deduplicated.drop(key_col)


def _with_representatives(docs: DataFrame, simhash: SimHash) -> DataFrame:
    def compute_fingerprints(texts: pa.Array) -> list[list[int]]:
        return [
            [
                simhash.fingerprint(text)
                for text in fill_null_texts(texts).cast(pa.binary()).to_pylist()
            ]
        ]

    texts = docs.select(document_key().alias("doc"), "text")
    fingerprints = ScratchTable(
        add_computed_columns(
            texts, "text", "fingerprint long", compute_fingerprints
        ).drop("text")
    ).rows
    clusters = cluster_fingerprints(fingerprints, simhash)
    members = relabel_nodes(
        fingerprints.withColumn("cluster", F.col("fingerprint")), "cluster", clusters
    )
    representatives = members.groupBy("cluster").agg(
        F.expr("min(struct(doc.id IS NULL, doc)).doc AS leader")
    )
    return lookup_join(members, representatives, "cluster")
