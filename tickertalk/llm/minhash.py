"""Vectorized MinHash LSH banding and exact Jaccard similarity over word shingles."""

import math
from dataclasses import dataclass

import numpy as np

from tickertalk.llm.batches import (
    splitmix64,
    offsets,
    owners,
    expand_ranges,
    run_starts,
)

# The base must be odd to have an inverse modulo 2^64.
_BASE = 0x9E3779B97F4A7C15
SHINGLE_BATCH_SIZE = 4096
SMALL_TILE_SIZE = 8


@dataclass(frozen=True)
class Banding:
    """LSH banding of a signature of `bands` * `rows` MinHash values. Two texts collide if any whole band matches."""

    bands: int
    rows: int

    @classmethod
    def of_rows(cls, rows: int, similarity: float, recall: float) -> "Banding":
        """Return the banding with the fewest bands of `rows` rows that reaches `recall` at `similarity`."""
        band_match_prob = similarity**rows
        return cls(
            (
                1
                if band_match_prob >= recall
                else math.ceil(math.log1p(-recall) / math.log1p(-band_match_prob))
            ),
            rows,
        )

    @classmethod
    def tuned(cls, similarity: float, recall: float, max_hashes: int) -> "Banding":
        """Return the banding with the longest bands (fewest false positives) that reaches `recall` at `similarity`."""
        for rows in range(max_hashes, 0, -1):
            banding = cls.of_rows(rows, similarity, recall)
            if banding.bands * rows <= max_hashes:
                return banding
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at similarity {similarity}"
        )

    def recall(self, similarity: float) -> float:
        """Return the probability that two texts with this Jaccard similarity collide."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    def keys(self, shingles: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return one row of band hashes per segment of `shingles`. Segments must be non-empty."""
        multipliers = (
            splitmix64(np.arange(1, self.bands * self.rows + 1)) | 1
        ).reshape(self.bands, self.rows)
        keys = np.tile(multipliers[:, :1], len(text_offsets) - 1)
        for key, band in zip(keys, multipliers):
            for multiplier in band:
                key[:] = splitmix64(
                    key ^ np.minimum.reduceat(shingles * multiplier, text_offsets[:-1])
                )
        return keys.T.view(np.int64)


class WordRangeHasher:
    """Polynomial rolling hash that uses prefix sums to hash any range of word hashes in constant time."""

    def __init__(self, words: np.ndarray):
        self._sums = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(
            words * np.cumprod(np.full(len(words), _BASE, np.uint64)),
            out=self._sums[1:],
        )
        self._unshift = np.cumprod(
            np.full(len(words) + 1, pow(_BASE, -1, 1 << 64), np.uint64)
        )

    def digests(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Hash each range. Identical word sequences get the same hash regardless of position."""
        return splitmix64(
            (self._sums[starts + lengths] - self._sums[starts]) * self._unshift[starts]
        )

    def shingles(
        self, starts: np.ndarray, lengths: np.ndarray, size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all `size`-word shingles in each range, and each range's offsets into them."""
        counts = np.maximum(lengths - size + 1, 0)
        return self.digests(expand_ranges(starts, counts), size), offsets(counts)


def similar_within_tiles(
    shingles: np.ndarray,
    text_offsets: np.ndarray,
    tile_offsets: np.ndarray,
    threshold: float,
) -> np.ndarray:
    """Return the pairs of texts in the same tile with Jaccard similarity of at least `threshold`, as a 2 x N array.

    `text_offsets` splits the shingles into texts, and `tile_offsets` splits the texts into tiles. Most tiles are too
    small to justify a matrix product, so they are compared together, in one vectorized pass per index lag.
    """
    shingle_ids = np.unique(shingles, return_inverse=True)[1]
    entries = np.sort(owners(text_offsets) << 32 | shingle_ids)
    entries = entries[run_starts(entries)]
    text_offsets = np.searchsorted(entries >> 32, np.arange(len(text_offsets)))
    tile_sizes = np.diff(tile_offsets)
    set_sizes = np.diff(text_offsets)
    tile_ends = tile_offsets[1:].repeat(tile_sizes)
    pairs = []

    text_ids = np.flatnonzero(tile_sizes.repeat(tile_sizes) <= SMALL_TILE_SIZE)
    for lag in range(1, SMALL_TILE_SIZE):
        text_ids = text_ids[text_ids + lag < tile_ends[text_ids]]
        lookup_keys = entries[
            expand_ranges(text_offsets[text_ids], set_sizes[text_ids])
        ] + (lag << 32)
        is_shared = (
            entries.take(np.searchsorted(entries, lookup_keys), mode="clip")
            == lookup_keys
        )
        overlap = np.diff(offsets(is_shared)[offsets(set_sizes[text_ids])])
        similar_ids = text_ids[
            overlap / (set_sizes[text_ids] + set_sizes[text_ids + lag] - overlap)
            >= threshold
        ]
        pairs.append([similar_ids, similar_ids + lag])
    for tile in np.flatnonzero(tile_sizes > SMALL_TILE_SIZE):
        first_id = tile_offsets[tile]
        tile_entries = entries[
            text_offsets[tile_offsets[tile]] : text_offsets[tile_offsets[tile + 1]]
        ]
        pairs.append(
            first_id
            + np.array(
                similar_pairs(
                    tile_entries & 0xFFFFFFFF,
                    (tile_entries >> 32) - first_id,
                    threshold,
                )
            )
        )
    return np.hstack(pairs)


def similar_pairs(
    shingles: np.ndarray, text_ids: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs of texts whose shingle sets have Jaccard similarity of at least `threshold`.

    `text_ids` holds the text index of each shingle, ascending from 0. Intersection sizes come from multiplying
    an incidence matrix by its transpose, using only the shingles that occur in more than one text.
    """
    n_texts = text_ids[-1] + 1
    entries = np.sort(np.unique(shingles, return_inverse=True)[1] * n_texts + text_ids)
    columns, rows = np.divmod(entries[run_starts(entries)], n_texts)
    set_sizes = np.bincount(rows, minlength=n_texts)

    is_shared = np.bincount(columns) > 1
    rows = rows[is_shared[columns]]
    columns = (np.cumsum(is_shared) - 1)[columns[is_shared[columns]]]
    overlap = np.zeros((n_texts, n_texts))
    n_shared = is_shared.sum()
    for start in range(0, n_shared, SHINGLE_BATCH_SIZE):
        batch = slice(*np.searchsorted(columns, [start, start + SHINGLE_BATCH_SIZE]))
        incidence = np.zeros(
            (n_texts, min(SHINGLE_BATCH_SIZE, n_shared - start)), np.float32
        )
        incidence[rows[batch], columns[batch] - start] = 1
        overlap += incidence @ incidence.T
    left, right = np.nonzero(
        overlap / (set_sizes[:, None] + set_sizes - overlap) >= threshold
    )
    return left[left < right], right[left < right]
