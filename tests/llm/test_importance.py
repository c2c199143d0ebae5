import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash

from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    random_text,
    texts,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_tuples
from tickertalk.llm import queries
from tickertalk.llm.batches import offsets
from tickertalk.llm.importance import (
    HashedNgrams,
    ImportanceModel,
    gumbel_noise,
    resample,
)
from tickertalk.llm.interning import InternTable, Spans

COLUMNS = ["doc_id", "n_features", "weight", "score", "rank"]


def make_spans(strings: list[bytes]) -> Spans:
    byte_offsets = offsets([len(string) for string in strings])
    return Spans(b"".join(strings), byte_offsets[:-1], np.diff(byte_offsets))


def reference_sample(
    docs: list[tuple], target_texts: list, max_words: int = 1, n_buckets: int = 10_000
) -> list[tuple]:
    def tokenize(text: str | None) -> list[bytes]:
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )

    def extract_features(text: str | None) -> list[int]:
        words = tokenize(text)
        ngrams = (
            words[start : start + n]
            for n in range(1, max_words + 1)
            for start in range(len(words) - n + 1)
        )
        return [zlib.crc32(b" ".join(ngram)) % n_buckets for ngram in ngrams]

    source_counts = Counter(
        bucket for _, text in docs for bucket in extract_features(text)
    )
    target_counts = Counter(
        bucket for text in target_texts for bucket in extract_features(text)
    )
    source_total = source_counts.total() + n_buckets
    target_total = target_counts.total() + n_buckets
    ratios = {
        bucket: (target_counts[bucket] + 1) * source_total / ((n + 1) * target_total)
        for bucket, n in source_counts.items()
    }
    log_ratios = {
        bucket: math.floor(1000 * math.log(ratio)) for bucket, ratio in ratios.items()
    }
    rows = []
    for doc_id, text in docs:
        weight = sum(map(log_ratios.get, extract_features(text)))
        digest = hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()
        noise = math.floor(
            -1000 * math.log(-math.log((int(digest[:8], 16) + 0.5) / 2**32))
        )
        rows.append((doc_id, len(extract_features(text)), weight, weight + noise))
    eligible = sorted(
        (-row[3], row[0])
        for row, (_, text) in zip(rows, docs)
        if len(tokenize(text)) >= 20
    )
    ranks = {
        doc_id: rank
        for rank, (_, doc_id) in enumerate(eligible[: len(eligible) // 10], 1)
    }
    return [(*row, ranks.get(row[0])) for row in rows]


def test_span_hashes_match_xxh64_across_string_lengths(rng):
    strings = [rng.randbytes(length) for length in range(1, 70) for _ in range(3)]
    assert make_spans(strings).xxh64().tolist() == list(
        map(xxhash.xxh64_intdigest, strings)
    )


@pytest.mark.parametrize("keys_collide", [False, True])
def test_intern_table_assigns_one_slot_per_distinct_string(
    rng, monkeypatch, keys_collide
):
    if keys_collide:
        monkeypatch.setattr(
            Spans,
            "xxh64",
            lambda spans: np.full(len(spans.starts), 2**64 - 1, np.uint64),
        )
    prefixes = [b"x" * length for length in rng.choices([0, 6, 7, 8, 15, 40], k=900)]
    strings = [
        prefix + bytes(rng.choices(b"\0a", k=rng.randint(1, 3))) for prefix in prefixes
    ]
    table = InternTable(make_spans(strings), 97)
    expected_counts = Counter(strings)
    assert (
        len(set(zip(strings, table.slot_ids)))
        == len(set(table.slot_ids))
        == len(expected_counts)
    )
    assert table.counts[table.slot_ids].tolist() == [
        expected_counts[string] for string in strings
    ]
    assert table.buckets[table.slot_ids].tolist() == [
        zlib.crc32(string) % 97 for string in strings
    ]


def test_importance_sample_matches_reference(spark, sample_dir):
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    target_texts = pq.read_table(f"{sample_dir}/benchmark.parquet")["text"].to_pylist()
    result = queries.importance_sample(spark, sample_dir)
    assert result.dtypes == [(name, "bigint") for name in COLUMNS]
    assert_same_rows(
        result, reference_sample(list(zip(docs["doc_id"], docs["text"])), target_texts)
    )


@pytest.mark.usefixtures("fragmented")
def test_trigram_model_matches_reference_on_edge_cases_and_favours_target(
    spark, rng, tmp_path
):
    edge_cases = [
        None,
        "",
        "-_-",
        "É\xa0x É\0a_B`c{d",
        "one",
        "one two",
        f"{'y' * 300_000} {random_text(rng, 100_000)}",
    ]
    docs = list(
        enumerate(
            [
                *(
                    random_text(rng, 30, "cc" if n % 5 == 0 else "aa")
                    for n in range(100)
                ),
                *edge_cases,
            ]
        )
    )
    target_texts = [None, *(random_text(rng, 300, "cc") for _ in range(50))]
    ImportanceModel.fit(
        texts(spark, docs), texts(spark, target_texts), HashedNgrams(3, 99_991)
    ).save(spark, f"{tmp_path}/m")
    result = collect_tuples(
        resample(
            ImportanceModel.load(spark, f"{tmp_path}/m").weigh(texts(spark, docs))
        ).select(COLUMNS)
    )
    assert_same_rows(result, reference_sample(docs, target_texts, 3, 99_991))
    assert [doc_id % 5 for doc_id, *_, rank in result if rank] == [0] * 10


def test_resample_handles_ties_duplicates_null_ids_and_extra_columns(spark):
    docs = with_conflicting_columns(
        texts(spark, [(None, "a"), (2, "a"), (1, "a"), (1, "a"), (3, "a")]),
        "SCORE",
        "rank",
        "_row",
    )
    weighted_df = ImportanceModel.fit(docs, docs.limit(0)).weigh(docs)
    sampled_df = resample(
        weighted_df.withColumn("weight", -gumbel_noise(7)),
        percent=80,
        min_words=1,
        seed=7,
    )
    result = sampled_df.withColumn("weight", sampled_df["_row"]).collect()
    assert_conflicting_columns_preserved(result)
    assert {row.score for row in result} == {0}
    assert_same_rows(
        [(row.doc_id, row.rank) for row in result],
        [(None, 1), (1, 2), (1, 3), (2, 4), (3, None)],
    )
