"""End-to-end pipeline tests and invariants shared by all named queries."""

import os
import re
import subprocess
import sys
from collections import Counter

import pytest
from pyspark import cloudpickle
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpora import SYLLABLES, random_text, with_conflicting_columns
from tests.support import (
    UNSCALABLE_PLAN_PATTERN,
    assert_same_rows,
    create_df,
    get_physical_plan,
)
from tickertalk.llm import (
    bpe,
    katz,
    language,
    neighbours,
    paragraphs,
    quality,
    queries,
    sharded,
    simhash,
)
from tickertalk.llm.agenda import EditCosts
from tickertalk.llm.importance import ImportanceModel
from tickertalk.llm.toxicity import ToxicityModel

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "embeddings": "vec_id long, embedding array<float>",
}
BUILT_IN_ONLY = [queries.line_frequency_rules, queries.raked_mixture]
QUERIES = [
    *BUILT_IN_ONLY,
    queries.embedding_neighbours,
    queries.simhash_groups,
    queries.paragraph_dedup,
    queries.document_languages,
    queries.quality_grades,
    queries.bpe_round_trip,
    queries.license_scan,
    queries.katz_scores,
    queries.toxicity_scores,
    queries.importance_sample,
]


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    for name, schema in SCHEMAS.items():
        create_df(spark, schema, []).write.parquet(str(corpus_dir / f"{name}.parquet"))
    return str(corpus_dir)


@pytest.mark.parametrize("query", [*QUERIES, corpus_pipeline.run])
def test_empty_inputs(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


@pytest.mark.parametrize("query", QUERIES)
def test_query_has_scalable_plans_and_returns_one_row_per_document(
    spark, data_root, executed_plans, query
):
    data_dir = str(data_root / "sf0.001")
    result_df = query(spark, data_dir)
    plans = "\n".join([*executed_plans, get_physical_plan(result_df)])
    assert not UNSCALABLE_PLAN_PATTERN.search(plans)
    assert bool(re.search("Python|Pandas|Arrow|ExistingRDD", plans)) != (
        query in BUILT_IN_ONLY
    )
    if "doc_id" in result_df.columns:
        doc_ids_df = queries.read_table(spark, data_dir, "documents").select("doc_id")
        assert sorted(result_df.select("doc_id").collect()) == sorted(
            doc_ids_df.collect()
        )


def test_executor_code_unpickles_without_library_installed():
    classes = [
        language.LanguageModel,
        quality.GradeModel,
        katz.Estimator,
        sharded.ShardedLookup,
        bpe.BytePairTokenizer,
    ]
    classes += [neighbours.ProjectedSearch, paragraphs.RepeatConfig, simhash.SimHash]
    classes += [EditCosts, ImportanceModel, ToxicityModel]
    unpickle_script = "import pickle, sys; sys.modules['tickertalk'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", unpickle_script],
        input=cloudpickle.dumps(classes),
        check=True,
    )


def test_each_stage_consumes_previous_stage_output(spark, rng, tmp_path):
    clean_rows = [
        (n, random_text(rng, 120, lang), lang, f"s{n % 2}", 0)
        for n, lang in enumerate([*SYLLABLES] * 40)
    ]
    first_text = clean_rows[0][1]
    passage = " ".join(clean_rows[0][1].split()[20:80])
    unique_text = random_text(rng, 300)
    dirty_rows = [
        (200, None, "aa", None, None),
        (201, "", None, "s0", 0),
        (202, "1 + 2", "aa", "s0", 5),
        (203, first_text.replace(" ", "  ").upper(), "aa", "s1", 0),
        clean_rows[1],
        (204, f"{unique_text} {passage}", None, None, None),
        (205, passage, "aa", "s0", 0),
        (None, random_text(rng, 50_000, "bb"), "bb", "s0", 0),
    ]
    docs_df = with_conflicting_columns(
        create_df(spark, SCHEMAS["documents"], clean_rows + dirty_rows),
        "score",
        "topic",
        "selected",
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    encoded = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out")).collect()

    stage_dfs = [
        spark.read.parquet(str(tmp_path / "out" / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.dtypes == docs_df.dtypes[:5] for df in stage_dfs)
    lang_filtered, deduped, trimmed, mixed = (
        {row.doc_id: row for row in df.collect()} for df in stage_dfs
    )
    assert (
        set(lang_filtered) == {*range(120), 203, 204, 205, None}
        and lang_filtered[204].lang == "aa"
    )
    assert set(deduped) == set(lang_filtered) - {203} and stage_dfs[1].count() == len(
        deduped
    )
    assert set(trimmed) == set(deduped) - {205} and (
        trimmed[204].text,
        trimmed[204].n_chars,
    ) == (unique_text, len(unique_text))
    assert all(tuple(trimmed[row[0]]) == row for row in clean_rows)
    assert 0 < len(mixed) < len(trimmed) and all(
        row == trimmed[doc_id] for doc_id, row in mixed.items()
    )
    assert {row.doc_id for row in encoded} == set(mixed) and all(
        len(row.token_ids) == row.n_tokens > 0 for row in encoded
    )


@pytest.fixture
def odd_rows(rng) -> list[tuple]:
    """Return 60 regular rows, then edge cases: null text, empty text, null ID and labels, very long text, a duplicate pair."""
    rows = [
        (n, random_text(rng, 60, lang), lang, "s", 0)
        for n, lang in enumerate([*SYLLABLES] * 20)
    ]
    rows += [
        (100, None, "aa", "s", None),
        (101, "", "aa", "s", 0),
        (None, random_text(rng, 60, "bb"), None, None, None),
    ]
    return rows + [
        (102, random_text(rng, 150_000, "cc"), "cc", "s", 0),
        *[(103, random_text(rng, 60), "aa", "s", 0)] * 2,
    ]


def run_single_stage(spark, stage, rows: list[tuple]) -> list:
    docs_df = with_conflicting_columns(
        create_df(spark, SCHEMAS["documents"], rows),
        "rejected",
        "removed",
        "topic",
        "n_tokens",
        "decoded",
    )
    return stage(spark, docs_df.repartition(3), "").collect()


def test_filter_languages_stage(spark, odd_rows):
    expected = [(*row[:2], row[2] or "bb", *row[3:]) for row in odd_rows if row[1]]
    assert_same_rows(
        run_single_stage(spark, corpus_pipeline.filter_languages, odd_rows), expected
    )


def test_near_duplicate_removal_stage(spark, odd_rows):
    results = run_single_stage(
        spark, corpus_pipeline.drop_near_copies, [*odd_rows, (None, *odd_rows[5][1:])]
    )
    assert_same_rows(results, {row for row in odd_rows if row[0] != 101})


def test_passage_dedup_stage(spark, odd_rows):
    long_text_tail = odd_rows[-3][1][-900:].partition(" ")[2]
    null_id_text = odd_rows[-4][1]
    duplicate_rows = [
        (104, f"own {long_text_tail}", None, None, None),
        (-1, null_id_text, "bb", "s", 0),
    ]
    results = run_single_stage(
        spark, corpus_pipeline.cut_repeated_passages, odd_rows + duplicate_rows
    )
    assert_same_rows(results, [*odd_rows, (104, "own", None, None, 3)])


@pytest.mark.filterwarnings("ignore:missed targets")
def test_mix_sources_stage(spark, odd_rows):
    sampled_counts = Counter(
        run_single_stage(spark, corpus_pipeline.mix_sources, odd_rows * 2)
    )
    input_counts = Counter(odd_rows * 2)
    assert 20 < len(sampled_counts) < 60 and all(
        row.text and count == input_counts[row] for row, count in sampled_counts.items()
    )


def test_encode_tokens_stage(spark, odd_rows):
    reference_tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{queries.TOKENIZER_FILE}"
    )
    expected = [
        (
            row[0],
            *row[2:],
            reference_tokenizer.encode(row[1] or "", add_special_tokens=False).ids,
        )
        for row in odd_rows
    ]
    assert_same_rows(
        [
            row[:5]
            for row in run_single_stage(spark, corpus_pipeline.encode_tokens, odd_rows)
        ],
        expected,
    )
