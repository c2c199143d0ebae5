"""Byte-pair encoding (BPE) and decoding, with merges vectorised across words in NumPy.

The symbols of all distinct words in a batch are stored in one flat array. Each iteration merges the lowest-ranked
pair in every word. Ranks are looked up by binary search over the vocabulary's sorted pair keys.

Only the normaliser and pre-tokenizer run through the `tokenizers` library, once per distinct word, because they
depend on its Unicode tables, which differ from Python's. Most words are *plain*: lowercase Latin letters with an
optional leading capital and an optional trailing punctuation mark. These take a fast path in Arrow, provided a
probe confirms that it matches the configured tokenizer.
"""

import json
import os
import re
from dataclasses import dataclass
from pathlib import Path
from string import ascii_uppercase
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from tickertalk.llm.batches import (
    add_computed_columns,
    fill_null_texts,
    offsets,
    expand_ranges,
    run_starts,
)

NO_MERGE = np.iinfo(np.int32).max
PACKED_ID = np.dtype("<u4")
ENCODE_BYTES = 4 << 20
DECODE_IDS = 1 << 20

PLAIN_LETTERS = "".join(filter(str.islower, map(chr, range(0x250))))
CLOSING_MARKS = ".,;:!?"
PLAIN_WORD = rf"\A [A-Z]?[{PLAIN_LETTERS}]+[{CLOSING_MARKS}]?\z"
# This byte never occurs in UTF-8, so it distinguishes special tokens from words.
SPECIAL_PREFIX = b"\xff"


@dataclass(frozen=True, eq=False)
class Merges:
    """BPE merge table: sorted id-pair `keys`, their `ranks`, and the merged id for each rank in `produces`."""

    keys: np.ndarray
    ranks: np.ndarray
    produces: np.ndarray

    @classmethod
    def of(cls, merges: list[tuple[int, int, int]]) -> Self:
        """Build the table from (left, right, merged) id tuples in rank order."""
        left, right, merged = np.array(merges, np.int64).reshape(-1, 3).T
        rank_by_token = np.full(
            max(ids.max(initial=0) for ids in (left, right, merged)) + 1, -1
        )
        np.maximum.at(rank_by_token, merged, np.arange(len(merged)))
        if (
            np.maximum(rank_by_token[left], rank_by_token[right])
            >= np.arange(len(merged))
        ).any():
            raise ValueError("a merge uses a token that a later merge produces")
        keys = left << 32 | right
        order = np.argsort(keys)
        return cls(
            np.append(keys[order], np.iinfo(np.int64).max),
            np.append(order, NO_MERGE).astype(np.int32),
            merged,
        )

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair, or `NO_MERGE` if it has none."""
        keys = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self.keys, keys)
        return np.where(self.keys[indices] == keys, self.ranks[indices], NO_MERGE)

    def apply(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply all possible merges to words of the given lengths; return the token ids and new word lengths."""
        symbols, word_ids = symbols.copy(), np.repeat(
            np.arange(len(lengths), dtype=np.int32), lengths
        )
        ranks = np.full(len(symbols), NO_MERGE, np.int32)
        changed = np.arange(len(symbols) - 1)
        done_symbols = [symbols[:0]]
        done_word_ids = [word_ids[:0]]
        while len(symbols):
            changed = changed[word_ids[changed] == word_ids[changed + 1]]
            ranks[changed] = self.rank(symbols[changed], symbols[changed + 1])
            starts = run_starts(word_ids)
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, starts),
                np.diff(starts, append=len(word_ids)),
            )
            is_active = min_ranks != NO_MERGE
            done_symbols.append(symbols[~is_active])
            done_word_ids.append(word_ids[~is_active])

            # In a run such as "aaaa" the lowest-ranked pairs overlap, so merge every other pair from the left.
            pairs = np.flatnonzero(is_active & (ranks == min_ranks))
            run_offsets = np.maximum.accumulate(
                np.where(np.diff(pairs, prepend=-2) > 1, pairs, 0)
            )
            pairs = pairs[(pairs - run_offsets) % 2 == 0]
            symbols[pairs], ranks[pairs], is_active[pairs + 1] = (
                self.produces[ranks[pairs]],
                NO_MERGE,
                False,
            )
            is_new = np.zeros(len(symbols), bool)
            is_new[pairs] = True
            active_indices = np.flatnonzero(is_active)
            symbols, word_ids, ranks, is_new = (
                column[active_indices] for column in (symbols, word_ids, ranks, is_new)
            )
            changed = np.flatnonzero(is_new[:-1] | is_new[1:])

        word_ids = np.concatenate(done_word_ids)
        symbols = np.concatenate(done_symbols)[np.argsort(word_ids, kind="stable")]
        return symbols, np.bincount(word_ids, minlength=len(lengths))


class BytePairTokenizer:
    """Byte-level BPE tokenizer loaded from a `tokenizers` JSON file.

    A relative `path` is resolved against the `TOKENIZER_DIR` environment variable, if set. The file is read
    only on the driver. Its truncation, padding and post-processing settings are ignored.
    """

    def __init__(self, path: str):
        config_json = Path(os.environ.get("TOKENIZER_DIR", ""), path).read_text(
            encoding="utf-8"
        )
        config = json.loads(config_json)
        tokenizer = Tokenizer.from_str(config_json)
        _check_supported(config, tokenizer.pre_tokenizer)
        self._normalizer = tokenizer.normalizer or normalizers.Sequence([])
        self._pre_tokenizer = tokenizer.pre_tokenizer

        model = config["model"]
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._merges = Merges.of(
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs]
        )
        alphabet = _byte_alphabet()
        self._to_latin1 = str.maketrans(alphabet)
        self._inner_ids, self._final_ids = np.zeros((2, len(alphabet)), np.int32)
        for char, byte in alphabet.items():
            self._inner_ids[byte], self._final_ids[byte] = (
                vocab[char],
                vocab[char + suffix],
            )

        self._special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._lowers = self._normalizer.normalize_str("A") == "a"
        self._plain_prefix = (
            self._probe_plain_words()
            if _is_characterwise_normalizer(config["normalizer"])
            else None
        )

        # Without a decoder, `tokenizers` joins the raw vocabulary entries with spaces.
        self._separator = b"" if config["decoder"] else b" "
        token_bytes = [b""] * (max([*vocab.values(), *self._special_ids.values()]) + 1)
        for token, token_id in vocab.items():
            token_bytes[token_id] = (
                bytes(alphabet[char] for char in token)
                if config["decoder"]
                else token.encode()
            )
        for token, token_id in self._special_ids.items():
            token_bytes[token_id] = token.encode()
        self._spellings = pa.array(token_bytes, pa.binary())

    def encode(self, docs: DataFrame, packed: bool = False) -> DataFrame:
        """Tokenize each row's full `text`, adding `token_ids` and `n_tokens`. Null text yields no tokens.

        The ids are an array or, if `packed`, binary little-endian uint32 values as consumed by training code.
        Special tokens are recognised where they appear in the text, but are never added.

        Duplicate rows are kept, and empty input returns no rows. Each text must fit in a task's memory. A word needs
        one full pass per merge rank, so a word of several hundred thousand characters takes seconds.
        """
        return add_computed_columns(
            docs,
            "text",
            _id_fields(packed),
            lambda texts: self._id_columns(texts, packed),
            ENCODE_BYTES,
        )

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Decode `token_ids`, in array or packed form, into a `decoded` text column.

        Null input is treated as empty, unknown and null ids are skipped, and invalid UTF-8 becomes U+FFFD.
        """
        return add_computed_columns(
            encoded,
            "token_ids",
            "decoded string",
            lambda ids: [self.decode_ids(ids)],
            DECODE_IDS,
        )

    def round_trip(self, docs: DataFrame, packed: bool = False) -> DataFrame:
        """Equivalent to `encode` followed by `decode`, using one Python worker per task instead of two."""

        def encode_and_decode(texts: pa.Array) -> tuple:
            ids, counts = self._id_columns(texts, packed)
            return ids, counts, self.decode_ids(ids)

        return add_computed_columns(
            docs,
            "text",
            f"{_id_fields(packed)}, decoded string",
            encode_and_decode,
            ENCODE_BYTES,
        )

    def _id_columns(self, texts: pa.Array, packed: bool) -> tuple[pa.Array, np.ndarray]:
        ids, bounds = self.encode_texts(texts)
        if not packed:
            return pa.ListArray.from_arrays(bounds, ids), np.diff(bounds)
        return pa.array(
            [
                row_ids.tobytes()
                for row_ids in np.split(ids.astype(PACKED_ID), bounds[1:-1])
            ]
        ), np.diff(bounds)

    def encode_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        segments, text_bounds = _split_at_spaces(fill_null_texts(texts))
        segments = segments.dictionary_encode()
        pre_tokens = self._split(segments.dictionary)
        words = pre_tokens.flatten().dictionary_encode()

        ids, bounds = self._encode_words(words.dictionary.to_numpy(False).tolist())
        for indices, group_bounds in (
            (words.indices, pre_tokens.offsets.to_numpy()),
            (segments.indices, text_bounds),
        ):
            indices = indices.to_numpy()
            lengths = np.diff(bounds)[indices]
            ids = ids[expand_ranges(bounds[indices], lengths)]
            bounds = offsets(lengths)[group_bounds]
        return ids, bounds

    def _probe_plain_words(self) -> str | None:
        """Return the prefix a plain word's leading space maps to, or None if the tokenizer alters or splits such words."""
        words = [
            *PLAIN_LETTERS,
            PLAIN_LETTERS * 2,
            *(f"{capital}a" for capital in ascii_uppercase),
        ]
        probes = [(word, mark) for word in words for mark in ("", *CLOSING_MARKS)]
        actual = [self._pieces(f" {word}{mark}") for word, mark in probes]
        apply_case = str.lower if self._lowers else str
        for prefix in ("", " "):
            if actual == [
                [piece.encode() for piece in (prefix + apply_case(word), *mark)]
                for word, mark in probes
            ]:
                return prefix
        return None

    def _split(self, segments: pa.Array) -> pa.ListArray:
        """Pre-tokenize each segment as `_pieces` does, using the Arrow fast path for plain words."""
        arrow_type = pa.list_(pa.binary())
        is_plain = pc.match_substring_regex(segments, PLAIN_WORD).to_numpy(False) & (
            self._plain_prefix is not None
        )
        plain = pc.utf8_replace_slice(
            segments.filter(is_plain), 0, 1, self._plain_prefix or ""
        )
        plain = pc.ascii_lower(plain) if self._lowers else plain
        for mark in CLOSING_MARKS:
            plain = pc.replace_substring(plain, mark, f"\n{mark}")
        fallback = pa.array(
            map(self._pieces, segments.filter(~is_plain).to_numpy(False)), arrow_type
        )
        combined = pa.concat_arrays(
            [pc.split_pattern(plain, "\n").cast(arrow_type), fallback]
        )
        return combined.take(
            np.where(is_plain, np.cumsum(is_plain), len(plain) + np.cumsum(~is_plain))
            - 1
        )

    def _pieces(self, segment: str) -> list[bytes]:
        """Split a segment into normalised words and special tokens."""
        pre_tokens = []
        for index, part in enumerate(self._special.split(segment)):
            if index % 2:
                pre_tokens.append(SPECIAL_PREFIX + part.encode())
            else:
                words = self._pre_tokenizer.pre_tokenize_str(
                    self._normalizer.normalize_str(part)
                )
                pre_tokens += [
                    word.translate(self._to_latin1).encode("latin-1")
                    for word, _ in words
                ]
        return pre_tokens

    def _encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        special_indices = (
            index for index, word in enumerate(words) if word[:1] == SPECIAL_PREFIX
        )
        special_ids = {
            index: self._special_ids[words[index][1:].decode()]
            for index in special_indices
        }
        for index in special_ids:
            words[index] = SPECIAL_PREFIX
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        word_bytes = np.frombuffer(b"".join(words), np.uint8)
        last_indices = np.cumsum(lengths) - 1
        symbols = self._inner_ids[word_bytes]
        symbols[last_indices] = self._final_ids[word_bytes[last_indices]]
        symbols[last_indices[list(special_ids)]] = list(special_ids.values())
        ids, lengths = self._merges.apply(symbols, lengths)
        return ids, offsets(lengths)

    def decode_ids(self, rows: pa.Array) -> list[str]:
        """Decode each row of token ids, in array or packed form, to text."""
        if pa.types.is_list(rows.type):
            ids = rows.flatten().fill_null(-1).to_numpy()
            lengths = rows.value_lengths().fill_null(0).to_numpy()
        else:
            unpacked = [
                np.frombuffer(row, PACKED_ID)
                for row in fill_null_texts(rows).cast(pa.binary()).to_pylist()
            ]
            ids = np.concatenate(unpacked)
            lengths = [len(row_ids) for row_ids in unpacked]
        in_vocab = (ids >= 0) & (ids < len(self._spellings))
        tokens = pa.ListArray.from_arrays(
            offsets(in_vocab)[offsets(lengths)], self._spellings.take(ids[in_vocab])
        )
        return [
            text.decode(errors="replace")
            for text in pc.binary_join(tokens, self._separator).to_pylist()
        ]


def _id_fields(packed: bool) -> str:
    return f"token_ids {'binary' if packed else 'array<int>'}, n_tokens long"


def _split_at_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into zero-copy segments before each space that follows a visible ASCII character.

    No word or Unicode composition spans such a boundary. Also returns each text's offsets into the segments.
    """
    texts = texts.cast(pa.large_string())
    _, offsets_buffer, data_buffer = texts.buffers()
    text_bounds = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = np.frombuffer(data_buffer, np.uint8)[text_bounds[0] : text_bounds[-1]]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        (data[1:] == ord(" ")) & (data[:-1] > ord(" ")) & (data[:-1] <= ord("~"))
    )
    is_boundary[text_bounds - text_bounds[0]] = True
    segment_bounds = np.flatnonzero(is_boundary) + text_bounds[0]
    segments = pa.LargeStringArray.from_buffers(
        len(segment_bounds) - 1, pa.py_buffer(segment_bounds), data_buffer
    )
    return segments, np.searchsorted(segment_bounds, text_bounds)


def _byte_alphabet() -> dict[str, int]:
    """Map byte-level characters to bytes. Visible Latin-1 bytes keep their code points; the rest start at U+0100."""
    visible = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    remapped = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {
        chr(256 + index): byte for index, byte in enumerate(remapped)
    }


def _is_characterwise_normalizer(normalizer: dict | None) -> bool:
    """Return whether plain letters are normalised independently of context, so probing each letter is sufficient."""
    if normalizer is None:
        return True
    if normalizer["type"] == "Sequence":
        return all(map(_is_characterwise_normalizer, normalizer["normalizers"]))
    return normalizer["type"] in ("NFC", "NFD", "Lowercase") or normalizer.get(
        "pattern"
    ) == {"Regex": r"\s+"}


def _check_supported(
    config: dict, pre_tokenizer: pre_tokenizers.PreTokenizer | None
) -> None:
    model = config["model"]
    words = (
        [word for word, _ in pre_tokenizer.pre_tokenize_str("a \xe9")]
        if pre_tokenizer
        else []
    )
    is_byte_level = [word.removeprefix("Ġ") for word in words[1:]] == [
        "\xc3\xa9"
    ] and words[0] == "a"
    has_unsupported_options = any(
        model.get(key)
        for key in ("dropout", "continuing_subword_prefix", "ignore_merges")
    ) or any(
        " " in token["content"]
        or any(token[key] for key in ("single_word", "lstrip", "rstrip", "normalized"))
        for token in config["added_tokens"]
    )
    decoder = (config["decoder"] or {}).get("type")
    if (
        model["type"] != "BPE"
        or not is_byte_level
        or has_unsupported_options
        or decoder not in (None, "ByteLevel")
    ):
        raise ValueError(
            "only plain byte-level BPE whose words end at spaces is supported"
        )
