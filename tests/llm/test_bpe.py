import hashlib
import os
import struct

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    random_text,
    texts,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df
from tickertalk.llm import queries
from tickertalk.llm.bpe import CLOSING_MARKS, PLAIN_LETTERS, BytePairTokenizer, Merges

EDGE_CASE_FRAGMENTS = [
    "a",
    "aaa",
    " ",
    "  ",
    "\n",
    "\xa0",
    "\x1c",
    "\x85",
    "'s",
    "'",
    "İ",
    "ΑΣ",
    "é",
    "́",
    "😀",
    "12",
    "!",
]
EDGE_CASE_FRAGMENTS += [
    "<|endoftext|>",
    "<|startoftext|>",
    "<|ENDOFTEXT|>",
    "</w>",
    "\x00",
    "Ġ",
]


def load_reference_tokenizer(filename: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], filename))


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def pair(request) -> tuple[BytePairTokenizer, Tokenizer]:
    return BytePairTokenizer(request.param), load_reference_tokenizer(request.param)


def assert_tokenizers_match(
    pair: tuple[BytePairTokenizer, Tokenizer], rows: list[str]
) -> None:
    tokenizer, reference = pair
    ids, offsets = tokenizer.encode_texts(pa.array(["sliced off", *rows]).slice(1))
    encoded = pa.ListArray.from_arrays(offsets, ids)
    expected = [reference.encode(text, add_special_tokens=False).ids for text in rows]
    assert encoded.to_pylist() == expected
    assert tokenizer.decode_ids(encoded) == [
        reference.decode(row, skip_special_tokens=False) for row in expected
    ]


@settings(deadline=None, max_examples=200, database=None)
@given(
    rows=st.lists(
        st.lists(
            st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=12
        ).map("".join),
        min_size=1,
    )
)
def test_edge_case_texts_match_reference(pair, rows):
    assert_tokenizers_match(pair, rows)


def test_unicode_characters_and_long_words_match_reference(pair, rng):
    characters = [
        chr(code_point)
        for code_point in range(0x20000)
        if not 0xD800 <= code_point < 0xE000
    ]
    long_words = [
        "a" * 100_001,
        "ab" * 5000,
        "".join(rng.choices("etaoinshr", k=20_000)),
        "." * 777,
    ]
    assert_tokenizers_match(
        pair, ["a ".join(characters), "".join(characters[:12_000]), *long_words]
    )


@settings(deadline=None, max_examples=100, database=None)
@given(
    words=st.lists(
        st.tuples(
            st.text(PLAIN_LETTERS, max_size=6),
            st.text(f"{CLOSING_MARKS}'s\n", max_size=2),
        )
    )
)
def test_plain_words_with_punctuation_match_reference(pair, words):
    assert_tokenizers_match(
        pair,
        ["".join(f"a {word}{suffix} a Q{word}{suffix} " for word, suffix in words)],
    )


@pytest.mark.parametrize(
    "normalizer", [normalizers.NFD(), normalizers.Replace("ph", "f")]
)
def test_applies_configured_normalizer_to_plain_words(tmp_path, normalizer):
    reference = load_reference_tokenizer("byte_bpe_50k.json")
    path = str(tmp_path / "tokenizer.json")
    reference.normalizer = normalizer
    reference.save(path)
    assert_tokenizers_match(
        (BytePairTokenizer(path), reference), ["a photo of cafés, größer."]
    )


def test_rejects_out_of_order_merges():
    with pytest.raises(ValueError, match="later merge"):
        Merges.of([(2, 0, 3), (0, 1, 2)])


@pytest.mark.parametrize("packed", [False, True])
def test_byte_level_bpe_round_trips_edge_case_rows(spark, rng, packed):
    tokenizer = BytePairTokenizer("byte_bpe_50k.json")
    rows = [
        None,
        "",
        (None, " Größe\n😀 "),
        (3, "twice"),
        (3, "twice"),
        random_text(rng, 600_000),
    ]
    result = tokenizer.decode(
        tokenizer.encode(
            with_conflicting_columns(texts(spark, rows), "token_ids"), packed
        )
    ).collect()
    assert_conflicting_columns_preserved(result)
    assert len(result) == len(rows) and all(
        row.decoded == (row.text or "") for row in result
    )
    assert all(
        len(row.token_ids) == row.n_tokens * (4 if packed else 1) for row in result
    )
    assert tokenizer.decode(tokenizer.encode(texts(spark, []), packed)).count() == 0


def test_decode_handles_null_invalid_and_truncated_ids(spark):
    truncated_emoji_ids = (
        load_reference_tokenizer("byte_bpe_50k.json").encode("😀").ids[:1]
    )
    ids_df = create_df(
        spark,
        "token_ids array<int>",
        zip([None, [], [64, None, -1, 999_999, 65], truncated_emoji_ids]),
    )
    assert [
        row.decoded
        for row in BytePairTokenizer("byte_bpe_50k.json").decode(ids_df).collect()
    ] == ["", "", "ab", "�"]


def test_sample_table_digests_match_reference(spark, sample_dir):
    reference = load_reference_tokenizer(queries.TOKENIZER_FILE)
    expected = []
    for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist():
        ids = reference.encode(row["text"], add_special_tokens=False).ids
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            reference.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                row["doc_id"],
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert_same_rows(queries.bpe_round_trip(spark, sample_dir), expected)
