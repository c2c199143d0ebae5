"""Toxicity model tests. The insults are synthetic test data and are not directed at anyone."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    random_text,
    reference_splitmix64,
    texts,
    with_conflicting_columns,
)
from tests.support import create_df, collect_tuples
from tickertalk.llm import queries
from tickertalk.llm.label_model import LabelModel, pack_votes
from tickertalk.llm.toxicity import ToxicityModel
from tickertalk.llm.voters import (
    TERM_VIEWS,
    Terms,
    builtin_voters,
    mine_lexicon_voters,
    votes,
)


def reference_score(model: ToxicityModel, text: str | None) -> float:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    logit = model.bias
    for salt, prefix_length in enumerate(TERM_VIEWS.values()):
        for term, count in Counter(word[:prefix_length] for word in words).items():
            bucket = reference_splitmix64(
                xxhash.xxh64_intdigest(term.encode()) + salt
            ) % len(model.weights)
            logit += float(model.weights[bucket]) * math.sqrt(count / len(words))
    return 1 / (1 + math.exp(-logit))


def test_voters_match_whole_words_and_patterns():
    cases = {
        "What an IDIOT,really": {"insults"},
        "you are such a stupid fool": {
            "insults",
            "belittling",
            "repeated_abuse",
            "name_calling",
        },
        "Oh f**k, SHUT UP NOW!!": {"masked_profanity", "dismissal", "shouting"},
        "A foolproof trashcan, thanks": {"courtesy"},
        None: set(),
    }
    voters = builtin_voters()
    vote_matrix = votes(voters, pa.array(list(cases)))
    assert [
        {voter.name for voter, matched in zip(voters, row) if matched}
        for row in vote_matrix
    ] == list(cases.values())


def test_mined_stems_match_unseen_word_forms(rng):
    labels = np.arange(200) % 4 == 0
    labeled_texts = [
        f"{random_text(rng, 60)} {f'grob{random_text(rng, 1)}' * int(is_toxic)}"
        for is_toxic in labels
    ]
    (stem_voter,) = (
        voter
        for voter in mine_lexicon_voters([(Terms.of(pa.array(labeled_texts)), labels)])
        if voter.name == "sure_stem4"
    )
    assert len(stem_voter.hashes) == 1
    assert votes(
        [stem_voter],
        pa.array([f"{random_text(rng, 60)} Grobian!", random_text(rng, 600)]),
    ).ravel().tolist() == [True, False]


def test_unsupervised_label_model_recovers_accuracies_and_downweights_correlated_voter(
    spark,
):
    np_rng = np.random.default_rng(3)
    true_labels = np_rng.random(20_000) < 0.2
    vote_rates = np.array([[0.02, 0.05, 0.03, 0.4, 0.25], [0.8, 0.7, 0.6, 0.05, 0.6]])
    vote_matrix = (
        np_rng.random((len(true_labels), 5)) < vote_rates[true_labels.astype(int)]
    )
    # The sixth voter is a copy of the fifth with about 2% of its votes flipped.
    vote_matrix = np.column_stack(
        [vote_matrix, vote_matrix[:, 4] ^ (np_rng.random(len(true_labels)) < 0.02)]
    )
    polarities = np.array([1, 1, 1, 0, 1, 1])
    model = LabelModel.fit(
        create_df(
            spark,
            "votes binary, label int",
            [(row, None) for row in pack_votes(vote_matrix)],
        ),
        polarities,
    )

    accuracies = [
        (true_labels[vote_mask] == polarity).mean()
        for vote_mask, polarity in zip(vote_matrix.T, polarities)
    ]
    assert model.accuracies == pytest.approx(accuracies, abs=0.04)
    assert (
        model.correlations[4, 5] > 0.9
        and np.abs(model.correlations[:5, :5] - np.eye(5)).max() < 0.05
    )
    likelihoods = np.where(vote_matrix[:, None, :5], vote_rates, 1 - vote_rates).prod(
        axis=2
    ) * [0.8, 0.2]
    assert (
        np.abs(
            model.posterior(vote_matrix) - likelihoods[:, 1] / likelihoods.sum(axis=1)
        ).mean()
        < 0.02
    )


def test_classifier_learns_words_outside_voter_lexicons_without_labels(
    spark, rng, tmp_path
):
    def make_toxic_text() -> str:
        return f"{random_text(rng, 50)} zorblat {' '.join(rng.sample(['idiot', 'stupid', 'scum', 'moron', 'vile'], 2))}"

    docs_df = texts(
        spark,
        [
            None,
            *(
                make_toxic_text() if i % 5 == 0 else random_text(rng, 53)
                for i in range(500)
            ),
        ],
    )
    ToxicityModel.fit(
        with_conflicting_columns(docs_df, "label", "votes", "text_hash")
    ).save(spark, str(tmp_path / "model"))
    model = ToxicityModel.load(spark, str(tmp_path / "model"))
    text_with_toxic_suffix = f"{random_text(rng, 100_000)}{' zorblat scum' * 3000}"
    rows = [
        None,
        "",
        "?!",
        random_text(rng, 50),
        (None, f"{random_text(rng, 50)} ZORBLAT"),
        (9, text_with_toxic_suffix),
        (9, text_with_toxic_suffix),
    ]
    scored_rows = (
        model.score(with_conflicting_columns(texts(spark, rows), "SCORE", "predicted"))
        .orderBy("doc_id")
        .collect()
    )
    assert_conflicting_columns_preserved(scored_rows)
    assert [row.predicted for row in scored_rows] == [1, 0, 0, 0, 0, 1, 1]
    assert [row.score for row in scored_rows] == pytest.approx(
        [reference_score(model, row.text) for row in scored_rows], rel=1e-4
    )
    assert (
        model.score(texts(spark, [""]), threshold=scored_rows[1].score)
        .first()
        .predicted
        == 1
    )


def test_predicts_non_toxic_when_trained_without_toxic_examples(spark):
    labels_df = create_df(
        spark, "doc_id long, toxic int", [(0, 0), (0, None), (None, 1), (7, 1)]
    )
    for docs_df in (texts(spark, []), texts(spark, ["a b", None])):
        assert collect_tuples(
            ToxicityModel.fit(docs_df, labels_df)
            .score(texts(spark, ["a"]))
            .select("predicted")
        ) == [(0,)]


def test_detects_held_out_toxic_documents_in_every_language(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labeled_df = queries.read_table(spark, data_dir, "labels").join(
        queries.read_table(spark, data_dir, "documents"), "doc_id"
    )
    predictions = (
        queries.toxicity_scores(spark, data_dir)
        .join(labeled_df.drop("text"), "doc_id")
        .where("held_out")
        .toPandas()
    )
    assert (
        predictions[predictions.toxic == 1].groupby("lang").predicted.mean().min()
        >= 0.9
    )
    assert predictions[predictions.toxic == 0].predicted.mean() <= 0.01
