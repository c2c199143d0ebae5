import math
import re
from collections import Counter
from dataclasses import replace
from functools import reduce

import numpy as np
import pytest
import xxhash

from tests.llm.corpora import (
    SYLLABLES,
    assert_conflicting_columns_preserved,
    random_text,
    reference_splitmix64,
    texts,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df, collect_tuples
from tickertalk.llm import queries
from tickertalk.llm.labelled import sample_labelled_examples
from tickertalk.llm.language import LanguageModel, LanguageTrainingConfig
from tickertalk.llm.quality import GradeModel, likelihood_gradients

SAMPLE_TEXTS = [
    "The cat, the HAT & 12 bats!",
    "Größe x-ray\tñu",
    "a",
    "one two one " * 40,
]


def reference_language_prediction(
    model: LanguageModel, text: str
) -> tuple[str, float, float]:
    padded_words = (f"\1{word}\1" for word in re.findall(r"[^\W\d_]+", text.lower()))
    ngrams = [
        word[i : i + n]
        for word in padded_words
        for n in (1, 2, 3, 4)
        for i in range(len(word) - n + 1)
    ]
    hashes = [
        reduce(lambda acc, char: reference_splitmix64(acc + ord(char)), ngram, 0)
        for ngram in ngrams
        if ngram != "\1"
    ]
    buckets = [(value >> 32) * len(model.embeddings) >> 32 for value in hashes]
    scale = model.gain * len(buckets) / (len(buckets) + model.damping)
    exp_logits = np.exp(model.embeddings[buckets].mean(axis=0) @ model.output * scale)
    n_uncommon = sum(
        not model.common[exp_logits.argmax() * len(model.embeddings) + bucket]
        for bucket in buckets
    )
    return (
        model.languages[exp_logits.argmax()],
        exp_logits.max() / exp_logits.sum(),
        n_uncommon / (len(buckets) + 30),
    )


def reference_grade(model: GradeModel, text: str) -> tuple[float, float]:
    def get_word_shape(word: str) -> str:
        char_classes = "".join(
            "a" if c.islower() else "A" if c.isupper() else "0" if c.isdigit() else c
            for c in word
        )
        return re.sub("(a)a+|(0)0+|(AA)A+", r"\1\2\3", char_classes)

    words = text.split()
    normalized_words = ["".join(filter(str.isalpha, word)).lower() for word in words]
    length_bin = int(math.log2(len(words) + 1))
    diversity_bin = 10 * len(set(normalized_words)) // len(words)
    features = [
        (key, 0.2)
        for key in (
            length_bin,
            100 + diversity_bin,
            1000 + 11 * length_bin + diversity_bin,
        )
    ]
    for feature_type, tokens in enumerate(
        [
            normalized_words,
            [word[:5] for word in normalized_words],
            map(get_word_shape, words),
        ]
    ):
        counts = Counter(
            xxhash.xxh64_intdigest(token.encode()) + feature_type for token in tokens
        )
        features += [
            (key, math.sqrt(count / len(words))) for key, count in counts.items()
        ]
    score = sum(
        model.weights[reference_splitmix64(key) % len(model.weights)] * value
        for key, value in features
    )
    tail_probs = [
        1 / (1 + math.exp(threshold - score)) for threshold in model.thresholds
    ]
    return model.grades[0] + np.diff(model.grades) @ tail_probs, tail_probs[-1]


def test_language_predictions_match_reference_and_break_ties_by_name(spark):
    np_rng = np.random.default_rng(5)
    weights = (
        np_rng.normal(size=(999, 4)),
        np_rng.normal(size=(4, 3)),
        np_rng.random(3 * 999) < 0.5,
    )
    model = LanguageModel(["aa", "bb", "cc"], *weights, gain=2.0, damping=5.0)
    result = model.identify(texts(spark, SAMPLE_TEXTS)).select(
        "text", "lang_pred", "score", "novelty"
    )
    assert_same_rows(
        result,
        [(text, *reference_language_prediction(model, text)) for text in SAMPLE_TEXTS],
    )
    tied_df = replace(model, embeddings=np.zeros((999, 4))).identify(
        texts(spark, ["a"]), min_confidence=1 / 3
    )
    assert collect_tuples(tied_df.select("lang_pred", "rejected")) == [("aa", False)]


def test_grades_match_reference_and_probability_threshold_is_inclusive(spark):
    model = GradeModel(
        np.array([1.0, 2, 5]),
        np.array([-1.0, 0]),
        np.random.default_rng(6).normal(size=99_991),
    )
    result = model.grade(texts(spark, SAMPLE_TEXTS), min_grade=3).select(
        "text", "expected_grade", "tail_probability"
    )
    assert_same_rows(
        result, [(text, *reference_grade(model, text)) for text in SAMPLE_TEXTS], 1e-6
    )
    boundary_df = replace(model, weights=np.zeros(7)).grade(
        texts(spark, ["a"]), min_grade=5
    )
    assert collect_tuples(boundary_df.select("tail_probability", "kept")) == [
        (0.5, True)
    ]


@pytest.mark.parametrize("left_out", ["es", "fr"])
def test_rejects_unseen_language(spark, sample_dir, left_out):
    docs = queries.read_table(spark, sample_dir, "documents")
    model = LanguageModel.fit(docs.where(f"lang != '{left_out}' AND doc_id % 2 = 0"))
    result = (
        model.identify(docs.where(f"lang = '{left_out}' OR doc_id % 2 = 1"))
        .drop("text")
        .toPandas()
    )
    assert result.rejected[result.lang == left_out].mean() >= 0.95
    assert result.rejected[result.lang != left_out].mean() <= 0.02


def test_language_count_is_limited_only_by_sample_size(spark):
    rows = [(chr(0x4E00 + i) * 3, f"{i:04d}") for i in range(1001)]
    docs = create_df(
        spark, "text string, lang string", [*rows, (rows[1000][0] * 2, "1000")]
    )
    assert (
        LanguageModel.fit(docs).identify(docs).where("lang_pred = lang").count() >= 990
    )
    assert LanguageModel.fit(
        docs, LanguageTrainingConfig(max_rows=2, updates=9)
    ).languages == ["0000", "1000"]


def test_sample_respects_limits_and_keeps_rare_labels_regardless_of_partitioning(spark):
    rows = (
        [(f"text {n}", "common") for n in range(2000)]
        + [("copy", "rare")] * 500
        + [("x" * 9999, "rare")]
    )
    labelled_df = create_df(
        spark, "text string, label string", [*rows, (None, "rare"), ("text", None)]
    )
    sample = sample_labelled_examples(labelled_df, max_rows=100, max_bytes=5000)
    assert sorted((example.label, example.weight) for example in sample) == [
        ("common", 40)
    ] * 50 + [("rare", 2)]
    assert sample == sample_labelled_examples(
        labelled_df.repartition(5), max_rows=100, max_bytes=5000
    )
    assert (
        90
        < sum(
            len(example.text)
            for example in sample_labelled_examples(
                labelled_df, max_rows=100, max_bytes=100
            )
        )
        <= 100
    )


def test_identifies_language_of_held_out_documents(spark, sample_dir):
    ground_truth_df = queries.read_table(spark, sample_dir, "documents")
    result = (
        queries.document_languages(spark, sample_dir)
        .join(ground_truth_df, "doc_id")
        .where("held_out")
        .toPandas()
    )
    assert len(result) > 150
    assert (result.lang == result.lang_pred).mean() >= 0.98
    assert result.rejected.mean() <= 0.02


def test_reloaded_language_model_accepts_known_languages_and_rejects_invalid_texts(
    spark, rng, tmp_path
):
    labelled_rows = [
        (random_text(rng, 40, language), language)
        for language in SYLLABLES
        for _ in range(60)
    ]
    model = LanguageModel.fit(
        create_df(
            spark,
            "text string, lang string",
            [*labelled_rows, ("123", "zz"), (None, "zz"), ("a", None)],
        )
    )
    model.save(spark, str(tmp_path / "model"))
    model = LanguageModel.load(spark, str(tmp_path / "model"))
    assert model.languages == sorted(SYLLABLES)

    mixed_text = f"{random_text(rng, 5000, 'aa')} {random_text(rng, 200_000, 'cc')}"
    rows = [
        None,
        "",
        "12 + 3 ́",
        "字句 言語 文章",
        (None, random_text(rng, 9, "bb").upper()),
        (9, mixed_text),
        (9, mixed_text),
    ]
    result = (
        model.identify(with_conflicting_columns(texts(spark, rows), "SCORE"))
        .orderBy("doc_id")
        .collect()
    )
    assert_conflicting_columns_preserved(result)
    assert [row.rejected for row in result] == [
        False,
        True,
        True,
        True,
        True,
        False,
        False,
    ]
    assert [(row.lang_pred, row.score) for row in result[1:4]] == [("und", 0.0)] * 3
    assert [row.lang_pred for row in result if not row.rejected] == ["bb", "cc", "cc"]
    assert result[4].lang_pred in SYLLABLES


def test_confidence_matches_accuracy_on_single_words(spark, sample_dir):
    docs = queries.read_table(spark, sample_dir, "documents")
    model = LanguageModel.fit(docs.where("doc_id % 2 = 0"))
    words_df = docs.where("doc_id % 2 = 1").selectExpr(
        "lang", r"explode(slice(split(text, '\\s+'), 20, 10)) AS text"
    )
    result = model.identify(words_df).toPandas()
    is_correct = result.lang == result.lang_pred
    assert result.score.mean() == pytest.approx(is_correct.mean(), abs=0.05)
    assert (
        is_correct[result.rejected].mean()
        < 0.7
        < 0.9
        < is_correct[~result.rejected].mean()
    )


def test_models_handle_empty_tables_and_single_grade(spark):
    empty_df = create_df(spark, "text string, lang string, grade int", [])
    docs = texts(spark, ["word"])
    assert collect_tuples(LanguageModel.fit(empty_df).identify(docs)) == [
        (0, "word", "und", 0.0, True, 1.0)
    ]
    assert collect_tuples(GradeModel.fit(empty_df).grade(docs, 1)) == [
        (0, "word", None, None, True)
    ]
    single_grade_model = GradeModel.fit(
        create_df(spark, "text string, grade int", [("a", 3)])
    )
    assert collect_tuples(single_grade_model.grade(docs, 4)) == [
        (0, "word", 3.0, 0.0, False)
    ]
    assert single_grade_model.grade(empty_df, 1).count() == 0


def test_likelihood_gradients_match_finite_differences():
    scores = np.array([0.3, -1.0, 2.0, 0.1])
    thresholds = np.array([-0.5, 0.2, 1.5])
    levels = np.arange(4)

    def compute_losses(cutpoints: np.ndarray) -> np.ndarray:
        tail_probs = 1 / (
            1 + np.exp(np.array([-np.inf, *cutpoints, np.inf]) - scores[:, None])
        )
        return -np.log(-np.diff(tail_probs).diagonal())

    lower_grads, upper_grads = likelihood_gradients(scores, thresholds, levels)
    numeric_grads = np.array(
        [
            (compute_losses(thresholds + 1e-7 * step) - compute_losses(thresholds))
            / 1e-7
            for step in np.eye(3)
        ]
    )
    assert upper_grads == pytest.approx([*numeric_grads.diagonal(), 0], abs=1e-5)
    assert lower_grads == pytest.approx([0, *numeric_grads.diagonal(1)], abs=1e-5)


def test_grade_model_learns_five_ordinal_grades(spark, rng, tmp_path):
    def make_example(grade: int) -> tuple[str, int]:
        return (
            f"{random_text(rng, 40)}{' sound' * 4 * grade}{' shoddy' * 4 * (5 - grade)}",
            grade,
        )

    schema = "text string, grade int"
    model = GradeModel.fit(
        create_df(
            spark,
            schema,
            [(None, 1), ("a", None), *(make_example(1 + n % 5) for n in range(500))],
        )
    )
    model.save(spark, str(tmp_path / "model"))
    model = GradeModel.load(spark, str(tmp_path / "model"))
    assert (
        model.grades.tolist() == [1, 2, 3, 4, 5]
        and (np.diff(model.thresholds) > 0).all()
    )
    result = model.grade(
        create_df(spark, schema, [make_example(1 + n % 5) for n in range(200)]),
        min_grade=4,
    ).toPandas()
    assert (result.expected_grade - result.grade).abs().mean() < 0.3
    assert (result.kept == (result.grade >= 4)).mean() >= 0.95

    edge_case_df = with_conflicting_columns(
        texts(spark, [None, "", (2, "a"), (2, "a"), (None, "sound " * 500_000)]), "kept"
    )
    graded = model.grade(edge_case_df, min_grade=1).orderBy("doc_id").collect()
    assert_conflicting_columns_preserved(graded)
    assert all(
        1 <= row.expected_grade <= 5 + 1e-9 and row.tail_probability == 1
        for row in graded
    )
    assert (
        graded[1].expected_grade == graded[2].expected_grade and graded[3] == graded[4]
    )


def test_rejects_held_out_low_quality_and_toxic_documents(spark, data_root):
    sf_dir = str(data_root / "sf0.1")
    labels_df = queries.read_table(spark, sf_dir, "labels")
    result = (
        queries.quality_grades(spark, sf_dir)
        .join(labels_df, "doc_id")
        .where("held_out")
        .toPandas()
    )
    assert result.kept[(result.quality == 1) & (result.toxic == 0)].mean() >= 0.97
    assert result.kept[result.quality == 0].mean() <= 0.1
    assert result.kept[result.toxic == 1].mean() <= 0.15
