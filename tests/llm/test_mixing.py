import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    random_text,
    texts,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df, collect_tuples
from tickertalk.llm import mixing, queries
from tickertalk.llm.mixing import Mixture, SmoothedTarget, mix, rake
from tickertalk.llm.topics import assign_topics

SCHEMA = "doc_id long, source string, lang string, topic int, text string"


def test_expected_and_sampled_tokens_match_all_target_marginals(spark, rng):
    rows = []
    for doc_id in range(6000):
        source = rng.choice("aaabbc")
        lang = rng.choice(["en", "en", "en" if source == "a" else "de", "de", None])
        rows.append(
            (
                doc_id,
                source,
                lang,
                rng.choice([0, 0, 1, 2 if lang == "de" else 1, 2]),
                "w " * rng.randint(1, 30),
            )
        )
    targets = {
        "source": {"a": 2, "b": 2, "c": 1, "absent": 5},
        "lang": {"en": 5, "de": 3, None: 2},
        "topic": SmoothedTarget(0),
    }
    result_pdf = (
        mix(create_df(spark, SCHEMA, rows), Mixture(targets, token_share=0.3))
        .toPandas()
        .fillna("none")
    )

    token_budget = 0.3 * result_pdf.n_tokens.sum()
    for column, shares in {
        "source": [0.4, 0.4, 0.2],
        "lang": [0.3, 0.5, 0.2],
        "topic": [1 / 3] * 3,
    }.items():
        for weights, tolerance in (
            (result_pdf.probability, 1e-4),
            (result_pdf.selected, 0.03),
        ):
            assert list(
                (weights * result_pdf.n_tokens / token_budget)
                .groupby(result_pdf[column])
                .sum()
            ) == pytest.approx(shares, abs=tolerance)


def test_fully_samples_scarce_sources_and_excludes_unlisted_sources(spark):
    rows = [(n, "large", None, None, "w") for n in range(90)] + [
        (90, "scarce", None, None, "w " * 5)
    ]
    rows += [
        (91, "unlisted", None, None, "w " * 5),
        (92, "void", None, None, None),
        (93, "void", None, None, ""),
    ]
    mixture = Mixture({"source": {"large": 1, "scarce": 1, "void": 1}}, token_share=0.9)
    with pytest.warns(UserWarning, match="source by 44.4%"):
        result_df = mix(create_df(spark, SCHEMA, rows), mixture)
    expected = [("large", 0.5), ("scarce", 1.0), ("unlisted", 0.0), ("void", 0.0)]
    assert_same_rows(result_df.select("source", "probability").distinct(), expected)
    assert collect_tuples(
        result_df.where("source != 'large' AND selected").select("doc_id")
    ) == [(90,)]


def test_sampling_is_deterministic_on_edge_case_rows(spark):
    rows = [
        (
            n % 20 or None,
            None,
            None,
            None,
            f"w{n % 20} " * (200_000 if n % 20 == 1 else 2),
        )
        for n in range(60)
    ]
    docs_df = with_conflicting_columns(
        create_df(spark, SCHEMA, rows), "probability", "n_tokens", "tokens"
    )
    mixture = Mixture({"source": SmoothedTarget(), "weight": SmoothedTarget()})
    first_run, second_run = (
        mix(df, mixture).collect() for df in (docs_df, docs_df.repartition(7))
    )
    assert_conflicting_columns_preserved(first_run)
    assert (
        len(first_run) == 60
        and len(set(first_run)) == 20
        and set(first_run) == set(second_run)
    )
    assert {(row.probability, row.selected) for row in first_run} == {
        (0.5, True),
        (0.5, False),
    }


def test_warns_when_weights_do_not_converge(spark):
    rows = [(0, "a", "en", 0, "w"), (1, "a", "de", 0, "w"), (2, "b", "de", 0, "w")]
    mixture = Mixture(
        {"source": SmoothedTarget(0), "lang": SmoothedTarget(0)},
        token_share=0.1,
        max_sweeps=2,
    )
    with pytest.warns(UserWarning, match="sweeps"):
        mix(create_df(spark, SCHEMA, rows), mixture, F.lit(9))


@pytest.mark.parametrize("in_one_task", [24, 23])
def test_probabilities_match_reference_raking(spark, monkeypatch, in_one_task):
    monkeypatch.setattr(mixing, "CELLS_IN_ONE_TASK", in_one_task)
    token_counts = np.random.default_rng(4).integers(20, 200, (3, 2, 4))
    shares = [
        np.array([0.5, 0.3, 0.2]),
        np.array([0.3, 0.7]),
        np.array([0.1, 0.2, 0.3, 0.4]),
    ]
    weights = 0.2 * token_counts
    for axis in list(range(3)) * 500:
        sums = weights.sum(tuple({0, 1, 2} - {axis}), keepdims=True)
        weights = np.minimum(
            weights
            * 0.2
            * token_counts.sum()
            * shares[axis].reshape(sums.shape)
            / sums,
            token_counts,
        )

    rows = [(*cell, int(count)) for cell, count in np.ndenumerate(token_counts)]
    mixture = Mixture(
        {
            name: dict(enumerate(axis_shares))
            for name, axis_shares in zip("abc", shares)
        },
        0.2,
        tolerance=1e-5,
    )
    result_df = mix(
        create_df(spark, "a int, b int, c int, n long", rows),
        mixture,
        F.col("n"),
        F.col("n"),
    )
    assert np.isclose(weights, token_counts).any()
    expected = [
        (*cell, probability)
        for cell, probability in np.ndenumerate(weights / token_counts)
    ]
    assert_same_rows(result_df.select(*"abc", "probability"), expected, 1e-4)


def test_conflicting_targets_warn_and_report_errors(spark):
    counts_df = create_df(
        spark,
        "source string, lang string, n_tokens long",
        [("a", "en", 500), ("b", "de", 500)],
    )
    with pytest.warns(UserWarning, match=r"missed targets: source by 160.0%;"):
        raking = rake(
            counts_df,
            Mixture(
                {"source": {"a": 9, "b": 1}, "lang": {"en": 1, "de": 9}},
                token_share=0.1,
            ),
        )
    assert raking.errors == pytest.approx({"source": 1.6, "lang": 0})
    expected = [
        ("source", "a", 90.0, 10.0),
        ("source", "b", 10.0, 90.0),
        ("lang", "en", 10.0, 10.0),
    ]
    assert_same_rows(raking.report, [*expected, ("lang", "de", 90.0, 90.0)])


@pytest.mark.filterwarnings("error:missed targets")
def test_balances_topics_within_each_language_subject_to_available_tokens(spark):
    rows = [("en", 0, 700), ("en", 1, 200), ("de", 2, 96), ("de", 3, 4)]
    counts_df = create_df(spark, "lang string, topic int, n_tokens long", rows)
    raking = rake(
        counts_df,
        Mixture(
            {"lang": SmoothedTarget(0), "topic": SmoothedTarget(0, within="lang")},
            token_share=0.1,
        ),
    )
    expected = [
        ("en", 50.0),
        ("de", 50.0),
        ("0", 25.0),
        ("1", 25.0),
        ("2", 47.0),
        ("3", 3.0),
    ]
    assert_same_rows(raking.report.select("value", "expected"), expected)


def test_recovers_synthetic_topics_despite_casing_and_edge_case_rows(spark, rng):
    common_vocab = random_text(rng, 3000).split()
    topic_vocabs = [random_text(rng, 150, "bb").split() for _ in range(8)]
    true_topics = rng.choices(range(8), [8, 4, 3, 2, 2, 2, 1, 1], k=1500)

    def generate_topic_text(topic: int, n_words: int) -> str:
        filler = rng.choices(
            common_vocab, [1 / rank for rank in range(1, 3001)], k=4 * n_words // 5
        )
        return " ".join(filler + rng.choices(topic_vocabs[topic], k=n_words // 5))

    rows = [
        (doc_id, generate_topic_text(topic, rng.randint(60, 200)))
        for doc_id, topic in enumerate(true_topics)
    ]
    edge_cases = [
        (doc_id, text.replace("ß", "ẞ").upper()) for doc_id, text in rows[:100]
    ]
    edge_cases += [
        rows[0],
        (0, generate_topic_text(true_topics[0], 200_000)),
        (None, None),
        (None, ""),
        (None, "?!"),
    ]
    results = assign_topics(
        with_conflicting_columns(
            texts(spark, rows + edge_cases), "topic", "row", "terms"
        )
    ).collect()
    assert_conflicting_columns_preserved(results)
    assert (
        len(results) == len(rows + edge_cases)
        and len({(row.doc_id, row.topic) for row in results}) == len(rows) + 1
    )
    predicted_topics = {row.doc_id: row.topic for row in results}
    assert predicted_topics.pop(None) is None
    contingency_table = np.histogram2d(
        [predicted_topics[doc_id] for doc_id in range(len(rows))], true_topics, bins=8
    )[0]
    assert contingency_table.max(axis=1).sum() >= 0.97 * len(rows)


@pytest.mark.filterwarnings("error:missed targets")
def test_query_meets_targets_with_half_of_the_tokens(spark, sample_dir):
    pdf = queries.raked_mixture(spark, sample_dir).toPandas()
    assert (pdf.probability * pdf.n_tokens).sum() == pytest.approx(
        pdf.n_tokens.sum() / 2, rel=1e-3
    )
    sampling_rates = (pdf.probability * pdf.n_tokens).groupby(
        pdf.lang
    ).sum() / pdf.n_tokens.groupby(pdf.lang).sum()
    assert sampling_rates.idxmin() == pdf.lang.mode()[0]


def test_empty_input(spark):
    assert (
        mix(
            create_df(spark, SCHEMA, []),
            Mixture({"source": SmoothedTarget(), "lang": {}}),
        ).count()
        == 0
    )
