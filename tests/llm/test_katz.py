import math
import re
from collections import Counter, defaultdict
from functools import cache
from statistics import linear_regression

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    texts,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_tuples
from tickertalk.llm import katz, parcels, queries
from tickertalk.llm.batches import lexicographic_argsort
from tickertalk.llm.katz import KatzModel, good_turing_discounts

END, START = " end", " start"


def tokenize(text: str | None) -> list[str]:
    return [
        *re.findall(
            r"[^\x20\x09-\x0D]+",
            re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
        ),
        END,
    ]


class ReferenceKatzModel:
    """Dictionary-based reference implementation of the textbook Katz backoff model."""

    def __init__(self, corpus: list[str | None], order: int):
        self.order = order
        self.followers = defaultdict(Counter)
        for context, word in (pair for text in corpus for pair in self.pairs(text)):
            for start in range(order):
                self.followers[context[start:]][word] += 1
        self.frequencies = Counter(
            (len(h), n) for h, counts in self.followers.items() for n in counts.values()
        )
        self.weight, self.discounted = cache(self.weight), cache(self.discounted)

    def pairs(self, text: str | None) -> list[tuple]:
        padded = [START] * (self.order - 1) + tokenize(text)
        return [
            (tuple(padded[i - self.order + 1 : i]), padded[i])
            for i in range(self.order - 1, len(padded))
        ]

    def discounted(self, context_length: int, r: int) -> float:
        if r > 5:
            return r - katz.MIN_DISCOUNT
        counts_of_counts = [
            self.frequencies[context_length, count] for count in range(7)
        ]
        points = [
            (math.log(count), math.log(n))
            for count, n in enumerate(counts_of_counts)
            if n
        ]
        slope = linear_regression(*zip(*points)).slope if len(points) > 1 else 0
        for n in (counts_of_counts, [0, *(count**slope for count in range(1, 7))]):
            if all(n[1:6]) and (cutoff_term := 6 * n[6] / n[1]) < 1:
                ratios = [
                    ((c + 1) * n[c + 1] / (c * n[c]) - cutoff_term) / (1 - cutoff_term)
                    for c in range(1, 6)
                ]
                if all(0 < ratio < 1 for ratio in ratios):
                    return r * ratios[r - 1]
        return r - katz.FALLBACK_DISCOUNT

    def weight(self, context: tuple) -> float:
        leftover_mass = 1 - math.fsum(
            self.probability(context, word) for word in self.followers[context]
        )
        lower_order_mass = (
            math.fsum(
                self.probability(context[1:], word) for word in self.followers[context]
            )
            if context
            else 0
        )
        return leftover_mass / (1 - lower_order_mass)

    def probability(self, context: tuple, word: str) -> float:
        counts = self.followers[context]
        if word in counts:
            return self.discounted(len(context), counts[word]) / counts.total()
        return self.weight(context) * (
            self.probability(context[1:], word) if context else 1
        )

    def scores(self, text: str | None) -> tuple:
        counts = self.followers[()]
        tokens = tokenize(text)
        base_score = sum(
            math.log10((counts[token] + 1) / (counts.total() + len(counts) + 1))
            for token in tokens
        )
        score = sum(math.log10(self.probability(*pair)) for pair in self.pairs(text))
        return len(tokens), sum(token in counts for token in tokens), base_score, score


def zipf_texts(rng, count: int) -> list[str]:
    return [
        " ".join(f"W{int(rng.paretovariate(0.6))}" for _ in range(rng.randint(0, 40)))
        for _ in range(count)
    ]


@pytest.mark.parametrize(("order", "shard_rows"), [(2, 10**6), (3, 700), (4, 2500)])
def test_scores_match_reference(spark, rng, monkeypatch, order, shard_rows):
    if order == 3:
        monkeypatch.setattr(katz, "CHUNK_BYTES", 3000)
        monkeypatch.setattr(parcels, "FAN_OUT", 2)
        monkeypatch.setattr(parcels, "MERGE_ROWS", 50)
    corpus = [*zipf_texts(rng, 200), None, *["always the same three"] * 9]
    eval_texts = [
        *corpus[:50],
        *zipf_texts(rng, 50),
        None,
        "",
        "always the other",
        "É\xa0x\tw1\nW1",
        "w1 w2 " * 3000,
    ]
    reference = ReferenceKatzModel(corpus, order)
    model = KatzModel.fit(texts(spark, corpus), order, shard_rows=shard_rows)
    assert model.train_tokens == reference.followers[()].total()
    assert_same_rows(
        model.score(texts(spark, eval_texts)),
        [(i, *reference.scores(text)) for i, text in enumerate(eval_texts)],
    )


def test_reference_probabilities_sum_to_one_for_each_context(rng):
    reference = ReferenceKatzModel([*zipf_texts(rng, 200), *["always the same"] * 9], 3)
    words = [*reference.followers[()], "never seen"]
    for context in [
        (START, START),
        ("w1", "w1"),
        ("always", "the"),
        ("never seen", "w2"),
        ("w2", "never seen"),
    ]:
        assert math.fsum(
            reference.probability(context, word) for word in words
        ) == pytest.approx(1, abs=1e-12)


def test_total_discount_equals_singleton_count():
    frequencies = np.array([0, 1000, 300, 150, 90, 60, 40.0])
    discounts, basis = good_turing_discounts(frequencies)
    assert discounts[:6] @ frequencies[:6] == pytest.approx(1000) and basis == "counted"


def test_corpus_with_duplicates_uses_smoothed_discounts_without_fallback(
    spark, data_root
):
    model = KatzModel.fit(
        queries.read_table(spark, str(data_root / "sf0.1"), "documents")
    )
    assert model.discount_bases == ["smoothed"] * 3
    assert good_turing_discounts(np.array([0, 5, 5, 5, 5, 5, 5.0]))[1] == "fallback"


@pytest.mark.parametrize("order", [3, 4])
def test_ngrams_with_skewed_suffix_are_balanced_across_shards(spark, rng, order):
    corpus = [
        " ".join(f"w{rng.randrange(20_000)} of the" for _ in range(40))
        for _ in range(100)
    ]
    reference = ReferenceKatzModel(corpus, order)
    model = KatzModel.fit(texts(spark, corpus), order, shard_rows=1000)
    shard_sizes = [
        len(parcels.unpack_columns(row.data)[0]) for row in model.counts.rows.collect()
    ]
    assert len(shard_sizes) == 13 and max(shard_sizes) < 1.2 * np.mean(shard_sizes)
    eval_texts = [
        *corpus[:5],
        "unseen of the unseen",
        "of the of the",
        f"the {corpus[7][:50]}",
    ]
    assert_same_rows(
        model.score(texts(spark, eval_texts)),
        [(i, *reference.scores(text)) for i, text in enumerate(eval_texts)],
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(*[st.sampled_from([0, 1, 300, 2**62])] * 3), max_size=9),
    st.integers(0, 3),
)
def test_packed_columns_round_trip_regardless_of_sort_order(rows, n_sort_columns):
    int_columns = (
        np.array(sorted(rows, key=lambda row: row[:n_sort_columns]), np.int64)
        .reshape(-1, 3)
        .T
    )
    columns = [
        *int_columns,
        np.array([0.1, -2.0]),
        np.frombuffer(b"text", np.uint8),
        np.arange(len(rows)),
    ]
    assert [
        column.tolist()
        for column in parcels.unpack_columns(parcels.pack_columns(columns))
    ] == [c.tolist() for c in columns]
    assert (
        lexicographic_argsort(*int_columns).tolist()
        == np.lexsort(int_columns[::-1]).tolist()
    )


def test_score_preserves_extra_columns_and_duplicate_rows(spark):
    docs = with_conflicting_columns(
        texts(spark, [(None, "a b"), (1, "a b"), (1, "a b"), (2, None)]),
        "score",
        "address",
        "data",
    )
    model = KatzModel.fit(docs)
    result = model.score(docs).collect()
    assert_conflicting_columns_preserved(result)
    assert model.train_tokens == 10
    assert_same_rows(
        [(row.doc_id, row.n_tokens) for row in result],
        [(None, 3), (1, 3), (1, 3), (2, 1)],
    )
    assert model.score(docs.limit(0)).count() == 0


def test_save_and_load_preserves_scores(spark, rng, tmp_path):
    model = KatzModel.fit(texts(spark, zipf_texts(rng, 50)), shard_rows=500)
    docs = texts(spark, zipf_texts(rng, 9))
    model.save(spark, str(tmp_path))
    assert (
        spark.read.parquet(str(tmp_path / "counts")).groupBy().sum("count").first()[0]
        == model.train_tokens
    )
    assert_same_rows(
        KatzModel.load(spark, str(tmp_path)).score(docs),
        collect_tuples(model.score(docs)),
    )


def test_fit_and_score_matches_reference(spark, rng, monkeypatch):
    monkeypatch.setattr(katz, "CHUNK_BYTES", 200)
    corpus = [None, *zipf_texts(rng, 99)]
    docs = texts(spark, [*corpus, (None, "w1 w2")])
    reference = ReferenceKatzModel(corpus[:60], 3)
    _, scored_df = KatzModel.fit_and_score(docs, docs.doc_id < 60, shard_rows=300)
    assert_same_rows(
        scored_df,
        [
            (None, *reference.scores("w1 w2")),
            *((i, *reference.scores(text)) for i, text in enumerate(corpus)),
        ],
    )


def test_model_fitted_on_empty_table_returns_zero_scores(spark):
    assert collect_tuples(
        KatzModel.fit(texts(spark, [])).score(texts(spark, ["a b"]))
    ) == [(0, 3, 0, 0.0, 0.0)]


def test_held_out_log_likelihood_exceeds_baseline(spark, sample_dir):
    result = queries.katz_scores(spark, sample_dir).toPandas()
    held_out = result[result.held_out]
    train = result[~result.held_out]
    assert (train.n_known == train.n_tokens).all() and (
        result.train_tokens == train.n_tokens.sum()
    ).all()
    assert held_out.base_score.sum() < held_out.score.sum() < 0
