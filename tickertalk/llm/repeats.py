"""Task-local steps of substring deduplication: split texts into units, compare them and remove duplicate spans."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import takewhile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickertalk.llm.batches import (
    slice_batches,
    fill_null_texts,
    hash_strings,
    offsets,
    expand_ranges,
    split_words,
)
from tickertalk.llm.linking import Pairs
from tickertalk.llm.minhash import Banding, WordRangeHasher, similar_within_tiles

UNIT_FIELDS = "start int, length int, is_piece boolean, node long"

_IS_IN_WORD = bytes(not bytes([byte]).isspace() for byte in range(256))


@dataclass(frozen=True)
class RepeatConfig:
    """Settings for duplicate text detection. Words are split on ASCII whitespace and compared with A-Z lowercased.

    A *paragraph* is a line of at least `min_words` words. A *piece* is exactly `min_words` words and may span lines.
    Each window of `passage_words` words selects a piece based on its content, so all copies select the same one.

    Two paragraphs, or two pieces first seen in different documents, are linked if their sets of
    `shingle_words`-word shingles meet the `similarity` threshold. A pair exactly at the threshold collides with
    probability `recall`, a more similar pair almost certainly, and an identical pair always. Pieces overlap and get
    several chances to match, so `piece_recall` is sufficient for them. Spans under `min_words` are never removed.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    min_words: int = 30
    passage_words: int = 50
    recall: float = 0.999
    max_hashes: int = 64
    piece_recall: float = 0.99
    piece_rows: int = 2

    def __post_init__(self):
        if not 1 <= self.shingle_words <= self.min_words <= self.passage_words:
            raise ValueError("need 1 <= shingle_words <= min_words <= passage_words")
        if not (
            0 < self.similarity <= 1
            and 0 < self.recall < 1
            and 0 < self.piece_recall < 1
        ):
            raise ValueError("need a similarity in (0, 1] and recalls in (0, 1)")

    @property
    def margin(self) -> int:
        """Maximum number of words a duplicate passage can extend beyond its outermost piece."""
        return self.passage_words - self.min_words

    def units(
        self, batches: Iterator[pa.RecordBatch], include_bands: bool = False
    ) -> Iterator[pa.RecordBatch]:
        """Split rows of `doc` and `text` into units (paragraphs and pieces).

        The output has `doc`, the `UNIT_FIELDS` and optionally `bands`. Identical units share a `node`.
        """
        bandings = (
            Banding.tuned(self.similarity, self.recall, self.max_hashes),
            Banding.of_rows(self.piece_rows, self.similarity, self.piece_recall),
        )
        for batch in slice_batches(batches, "text"):
            lines = pc.split_pattern(
                pc.ascii_lower(fill_null_texts(batch["text"])), "\n"
            )
            hasher, line_bounds = _hash_words(lines.flatten())
            doc_bounds = line_bounds[lines.offsets.to_numpy()]
            line_lengths = np.diff(line_bounds)
            long_lines = np.flatnonzero(line_lengths >= self.min_words)
            piece_starts = self._piece_starts(hasher, doc_bounds)
            unit_spans = (line_bounds[long_lines], line_lengths[long_lines]), (
                piece_starts,
                np.full(len(piece_starts), self.min_words),
            )
            for is_piece, (starts, lengths) in enumerate(unit_spans):
                doc_indices = np.searchsorted(doc_bounds, starts, side="right") - 1
                columns = {
                    "doc": batch["doc"].take(doc_indices),
                    "start": (starts - doc_bounds[doc_indices]).astype(np.int32),
                    "length": lengths.astype(np.int32),
                    "is_piece": np.full(len(starts), bool(is_piece)),
                    "node": hasher.digests(starts, lengths).view(np.int64) ^ is_piece,
                }
                if include_bands:
                    keys = bandings[is_piece].keys(
                        *hasher.shingles(starts, lengths, self.shingle_words)
                    )
                    columns["bands"] = pa.ListArray.from_arrays(
                        np.arange(len(keys) + 1) * keys.shape[1], keys.ravel()
                    )
                yield pa.record_batch(columns)

    def _piece_starts(
        self, hasher: WordRangeHasher, doc_bounds: np.ndarray
    ) -> np.ndarray:
        """Select each window's piece start as the offset of its minimum-hash n-gram modulo the number of candidates.

        These mod-minimizers (Groot Koerkamp and Pibiri, 2024) rarely change between consecutive windows.
        """
        num_candidates = self.margin + 1
        ngram_size = (
            self.shingle_words + (self.min_words - self.shingle_words) % num_candidates
        )
        ngram_starts = np.arange(max(doc_bounds[-1] - ngram_size + 1, 0))
        minimizers = hasher.digests(
            ngram_starts, ngram_size
        ) << 32 | ngram_starts.astype(np.uint64)
        width = 1
        ngrams_per_window = self.passage_words - ngram_size + 1
        while width < ngrams_per_window:
            step = min(width, ngrams_per_window - width)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            width = width + step
        window_starts = expand_ranges(
            doc_bounds[:-1], np.maximum(np.diff(doc_bounds) - self.passage_words + 1, 0)
        )
        piece_starts = (
            window_starts
            + (
                (minimizers[window_starts] & 0xFFFFFFFF).astype(np.int64)
                - window_starts
            )
            % num_candidates
        )
        return np.flatnonzero(np.bincount(piece_starts))

    def shingles(self, excerpts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the shingle hashes of all excerpts and the offsets delimiting each excerpt's hashes."""
        hasher, bounds = _hash_words(excerpts)
        return hasher.shingles(bounds[:-1], np.diff(bounds), self.shingle_words)

    def links(self, tiles: Iterator[pa.RecordBatch]) -> Pairs:
        """Yield the pairs of similar nodes with different owners in each tile.

        A tile has `nodes`, their `owners`, and their `words` with one unit per line.
        """
        for batch in slice_batches(tiles, "words"):
            nodes, owners = (
                batch[name].flatten().to_numpy() for name in ("nodes", "owners")
            )
            shingle_sets = self.shingles(
                pc.split_pattern(batch["words"], "\n").flatten()
            )
            pairs = similar_within_tiles(
                *shingle_sets,
                offsets(batch["nodes"].value_lengths().to_numpy()),
                self.similarity
            )
            yield nodes[pairs[:, owners[pairs[0]] != owners[pairs[1]]]]

    def cut(self, text: str, duplicate_runs: list[dict]) -> tuple[str, int, list[dict]]:
        """Remove runs of duplicate units and return the remaining text, removed word count and removed word ranges.

        A run of pieces includes the earlier text around its first and last pieces, used to refine its boundaries.
        """
        encoded = text.encode()
        words = encoded.lower().split()
        is_removed = np.zeros(len(words), bool)
        for start, end, start_context, end_context in map(dict.values, duplicate_runs):
            if start_context is not None:
                start = self._edge(words, start, -1, start_context)
                end = (
                    self._edge(words, end - self.shingle_words, 1, end_context)
                    + self.shingle_words
                )
            is_removed[start:end] |= end - start >= self.min_words
        spans = _find_true_runs(is_removed).tolist()
        removed_ranges = [
            {"start": span_start, "end": span_end} for span_start, span_end in spans
        ]
        return (
            _remove_word_spans(encoded, spans).decode(),
            int(is_removed.sum()),
            removed_ranges,
        )

    def _edge(
        self, words: list[bytes], boundary: int, direction: int, context: str
    ) -> int:
        """Extend or shrink a run from its outermost shingle to the end of the span shared with `context`."""
        context_words = context.encode().split()
        context_shingles = set(
            zip(*(context_words[shift:] for shift in range(self.shingle_words)))
        )

        def is_shared(start: int) -> bool:
            return (
                start >= 0
                and tuple(words[start : start + self.shingle_words]) in context_shingles
            )

        if is_shared(boundary):
            return [
                *takewhile(
                    is_shared,
                    range(
                        boundary, boundary + direction * (self.margin + 1), direction
                    ),
                )
            ][-1]
        return next(
            filter(
                is_shared,
                range(boundary, boundary - direction * self.min_words, -direction),
            ),
            boundary,
        )


def _hash_words(texts: pa.Array) -> tuple[WordRangeHasher, np.ndarray]:
    words = split_words(texts)
    return WordRangeHasher(hash_strings(words.vocabulary)[words.codes]), words.bounds


def _remove_word_spans(text: bytes, spans: list[list[int]]) -> bytes:
    """Remove word spans, keeping one of the two separators around each and preferring a line break to a space."""
    starts, ends = _find_true_runs(np.frombuffer(text.translate(_IS_IN_WORD), bool)).T
    segments, cursor = [], 0
    for span_start, span_end in spans:
        gap_start = ends[span_start - 1] if span_start else 0
        if span_end < len(starts) and (
            span_start == 0 or b"\n" in text[gap_start : starts[span_start]]
        ):
            segments.append(text[cursor : starts[span_start]])
            cursor = starts[span_end]
        else:
            segments.append(text[cursor:gap_start])
            cursor = ends[span_end - 1]
    return b"".join([*segments, text[cursor:]])


def _find_true_runs(mask: np.ndarray) -> np.ndarray:
    padded = np.concatenate([[False], mask, [False]])
    return np.flatnonzero(padded[1:] != padded[:-1]).reshape(-1, 2)
