"""A NumPy open-addressing hash table that interns each distinct byte string in a batch into one slot.

Probing is vectorized across all strings. A slot matches only if both the XXH64 key and the bytes are equal, so
results are exact even with hash collisions.
"""

import zlib
from collections.abc import Iterator

import numpy as np
import xxhash

from tickertalk.llm.batches import expand_ranges

LANE_BYTES = 8

# The five XXH64 primes, and the minimum input length at which XXH64 processes stripes.
_P1 = 0x9E3779B185EBCA87
_P2 = 0xC2B2AE3D27D4EB4F
_P3 = 0x165667B19E3779F9
_P4, _P5 = 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5
_STRIPE_BYTES = 32


class Spans:
    """Non-empty byte strings stored as possibly overlapping ranges of a shared buffer."""

    def __init__(self, data: bytes, starts: np.ndarray, lengths: np.ndarray):
        self.starts, self.lengths = starts, lengths
        self._data = data + bytes(LANE_BYTES)
        # Strided view that reads a little-endian uint64 at every byte offset.
        self._lanes = np.ndarray(len(data) + 1, "<u8", self._data, strides=(1,))

    def strings(self, indices: np.ndarray) -> Iterator[bytes]:
        """Return an iterator over the bytes of the spans at `indices`."""
        starts = self.starts[indices]
        ends = self.starts[indices] + self.lengths[indices]
        return map(self._data.__getitem__, map(slice, starts.tolist(), ends.tolist()))

    def xxh64(self) -> np.ndarray:
        """Compute the XXH64 of each span. Short spans are vectorized; the few long ones are hashed individually."""
        hashes = self.lengths.astype(np.uint64) + _P5
        for offset in range(0, _STRIPE_BYTES - LANE_BYTES, LANE_BYTES):
            active = np.flatnonzero(self.lengths >= offset + LANE_BYTES)
            lanes = (
                _rotate_left(self._lanes[self.starts[active] + offset] * _P2, 31) * _P1
            )
            hashes[active] = _rotate_left(hashes[active] ^ lanes, 27) * _P1 + _P4

        tails = self._lanes[self.starts + (self.lengths & -LANE_BYTES)]
        active = np.flatnonzero(self.lengths & 4 > 0)
        hashes[active] = (
            _rotate_left(hashes[active] ^ (tails[active] & 0xFFFFFFFF) * _P1, 23) * _P2
            + _P3
        )
        tails[active] >>= 32
        for offset in range(3):
            active = np.flatnonzero(self.lengths & 3 > offset)
            hashes[active] = (
                _rotate_left(
                    hashes[active] ^ (tails[active] >> 8 * offset & 0xFF) * _P5, 11
                )
                * _P1
            )

        for shift, factor in ((33, _P2), (29, _P3), (32, 1)):
            hashes = (hashes ^ hashes >> shift) * factor
        striped = np.flatnonzero(self.lengths >= _STRIPE_BYTES)
        hashes[striped] = np.fromiter(
            map(xxhash.xxh64_intdigest, self.strings(striped)), np.uint64, len(striped)
        )
        return hashes

    def equal(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the span pairs `(left[i], right[i])` whose bytes are equal."""
        lengths = self.lengths[left]
        pos_a = self.starts[left]
        pos_b = self.starts[right]
        is_equal = (lengths == self.lengths[right]) & self._agree(pos_a, pos_b, lengths)
        multilane = np.flatnonzero(is_equal & (lengths > LANE_BYTES))
        extra_lanes = (lengths[multilane] - 1) // LANE_BYTES
        pairs = multilane.repeat(extra_lanes)
        offsets = expand_ranges(np.ones_like(multilane), extra_lanes) * LANE_BYTES
        is_equal[
            pairs[
                ~self._agree(
                    pos_a[pairs] + offsets,
                    pos_b[pairs] + offsets,
                    lengths[pairs] - offsets,
                )
            ]
        ] = False
        return is_equal

    def _agree(
        self, pos_a: np.ndarray, pos_b: np.ndarray, remaining_bytes: np.ndarray
    ) -> np.ndarray:
        unused_bits = 8 * np.maximum(LANE_BYTES - remaining_bytes, 0).astype(np.uint64)
        return (self._lanes[pos_a] ^ self._lanes[pos_b]) << unused_bits == 0


class InternTable:
    """Maps span i to slot `slot_ids[i]`. Each slot stores its string's hash key, CRC-32 bucket and count.

    Uses linear probing with a load factor of at most 0.5. Empty slots have a count of 0.
    """

    def __init__(self, spans: Spans, buckets: int):
        keys = spans.xxh64()
        capacity = 1 << (2 * len(keys)).bit_length()
        self.keys = np.zeros(capacity, np.uint64)
        slot_to_span = np.full(capacity, -1)
        self.slot_ids = (keys & capacity - 1).astype(np.int64)

        pending = np.arange(len(keys))
        while len(pending):
            slots = self.slot_ids[pending]
            inserts = np.flatnonzero(slot_to_span[slots] < 0)
            slot_to_span[slots[inserts]] = pending[inserts]
            self.keys[slots[inserts]] = keys[slot_to_span[slots[inserts]]]
            matched = (self.keys[slots] == keys[pending]) & spans.equal(
                pending, slot_to_span[slots]
            )
            pending = pending[~matched]
            self.slot_ids[pending] = (self.slot_ids[pending] + 1) % capacity

        occupied = np.flatnonzero(slot_to_span >= 0)
        checksums = np.fromiter(
            map(zlib.crc32, spans.strings(slot_to_span[occupied])),
            np.int64,
            len(occupied),
        )
        self.counts = np.bincount(self.slot_ids, minlength=capacity)
        self.buckets = np.zeros(capacity, np.int64)
        self.buckets[occupied] = checksums % buckets


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return values << bits | values >> 64 - bits
