import re
import unicodedata
from collections import Counter

import pyarrow.parquet as pq

from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    random_text,
    texts,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df
from tickertalk.llm import queries
from tickertalk.llm.line_rules import (
    STATISTICS_COLUMNS,
    LineThresholds,
    apply_quality_rules,
    remove_frequent_lines,
    text_statistics,
)

SCHEMA = "doc_id long, source string, text string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def reference_statistics(text: str) -> tuple:
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeated = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    counts = (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        n_repeated,
    )
    return *counts, len(words) < 10 or 100 * n_repeated > 20 * len(words)


def reference_removals(rows: list[tuple]) -> list[tuple]:
    """Return the expected `doc_id`, `clean_text` and `kept` for distinct (id, host, text) rows at default thresholds."""

    def normalize_line(line: str) -> str:
        compact = "".join(line.lower().split())
        return (
            re.sub(
                r"\d+",
                "0",
                "".join(
                    char for char in compact if unicodedata.category(char)[0] != "P"
                ),
            )
            or compact
        )

    docs_per_host = Counter(host for _, host, _ in rows)
    doc_freqs = Counter(
        (host, line)
        for _, host, text in rows
        for line in set(map(normalize_line, text.split("\n")))
        if line
    )
    frequent_lines = {
        key
        for key, n in doc_freqs.items()
        if n > 20 or (n >= 5 and n > 0.1 * docs_per_host[key[0]])
    }
    results = []
    for doc_id, host, text in rows:
        clean_text = "\n".join(
            line
            for line in text.split("\n")
            if (host, normalize_line(line)) not in frequent_lines
        )
        is_depleted = clean_text != text and len(clean_text.replace("\n", "")) < max(
            40, 0.3 * len(text.replace("\n", ""))
        )
        results.append(
            (doc_id, clean_text, not (is_depleted or reference_statistics(text)[-1]))
        )
    return results


def test_query_matches_reference_implementation(spark, rng, sample_dir, tmp_path):
    boilerplate = [
        "Home | About",
        "HOME, about",
        "Page 12",
        "page 3",
        "}",
        " }",
        "---",
        "***",
        "",
        "Log in",
    ]
    sample = pq.read_table(
        f"{sample_dir}/documents.parquet", columns=["doc_id", "source", "text"]
    ).to_pylist()
    rows = [
        (
            doc_id,
            host,
            "\n".join(
                [
                    text[: rng.choice([60, 9999])],
                    *rng.choices(boilerplate, range(10, 0, -1), k=2),
                ]
            ),
        )
        for doc_id, host, text in map(dict.values, sample)
    ]
    rows.append(
        (
            -1,
            rows[0][1],
            "".join(f"{random_text(rng, 5)}\nHome | About\n" for _ in range(30_000)),
        )
    )
    create_df(spark, SCHEMA, rows).write.parquet(str(tmp_path / "documents.parquet"))
    expected = reference_removals(rows)
    assert "Home" not in expected[-1][1] and any(
        "***" in clean_text for _, clean_text, _ in expected
    )
    result_df = queries.line_frequency_rules(spark, str(tmp_path))
    assert_same_rows(result_df.select("doc_id", "clean_text", "kept"), expected)


def test_statistics_match_brute_force(spark, rng):
    tokens = ["a", "a", "a", "b", "😀#", "\xa0", "ab"]
    rows = [
        "".join(rng.choice(tokens) + rng.choice("    \n\r\x0b") for _ in range(n % 60))
        for n in range(300)
    ]
    at_repeat_threshold = f"1 2 3 4 5 {random_text(rng, 40)} 1 2 3 4 5"
    rows += [
        None,
        "",
        " \n \n",
        "a a a a a",
        "a a a a a a",
        "x\nx\r\nx\n\n",
        at_repeat_threshold,
        f"{random_text(rng, 100_000)}\n" * 2,
    ]
    result_df = text_statistics(texts(spark, rows)).select(
        "doc_id", *STATISTICS_COLUMNS, "base_failed"
    )
    assert_same_rows(
        result_df,
        [
            (doc_id, *reference_statistics(text or ""))
            for doc_id, text in enumerate(rows)
        ],
    )


def test_counts_lines_once_per_document_within_each_host(spark, rng):
    bodies = [random_text(rng, 12) for _ in range(6)]
    rows = [
        (
            0,
            "a",
            f"Page 1 of 20: Home\n{bodies[0]}\n\nshared twice",
            f"{bodies[0]}\n\nshared twice",
            1,
            True,
        ),
        (
            1,
            "a",
            f"{bodies[1]}\npage 2 of 20 - home!\nshared twice",
            f"{bodies[1]}\nshared twice",
            1,
            True,
        ),
        (
            2,
            "a",
            "PAGE 3 OF 9, HOME\nfew words are left\nPage 4 of 9 home",
            "few words are left",
            2,
            False,
        ),
        (
            3,
            "b",
            f"Page 1 of 20: Home\n{bodies[3]}",
            f"Page 1 of 20: Home\n{bodies[3]}",
            0,
            True,
        ),
        *[
            (
                4,
                "b",
                f"again\nagain\nagain\n{bodies[4]}",
                f"again\nagain\nagain\n{bodies[4]}",
                0,
                True,
            )
        ]
        * 3,
        *[(None, None, f"no host\n{text}", text, 1, True) for text in bodies[:3]],
        (5, "a", None, None, 0, False),
        (6, "a", "", "", 0, False),
    ]
    docs_df = with_conflicting_columns(
        create_df(spark, SCHEMA, [row[:3] for row in rows]),
        "kept",
        "n_words",
        "host",
        "line",
    )
    results = apply_quality_rules(
        docs_df, limits=LineThresholds(max_documents=2)
    ).collect()
    assert_conflicting_columns_preserved(results)
    assert_same_rows(
        [(*row[:3], row.clean_text, row.n_removed_lines, row.kept) for row in results],
        rows,
    )


def test_relative_frequency_threshold_removes_lines_from_small_hosts(spark, rng):
    small_host_rows = [(n, "small", f"menu\n{random_text(rng, 12)}") for n in range(5)]
    large_host_rows = [
        (n, "large", f"{'menu' if n < 15 else ''}\n{random_text(rng, 12)}")
        for n in range(10, 70)
    ]
    result_df = remove_frequent_lines(
        create_df(spark, SCHEMA, small_host_rows + large_host_rows)
    ).filter("n_removed_lines > 0")
    assert_same_rows(
        result_df.select("source", "n_removed_chars", "depleted"),
        [("small", 4, False)] * 5,
    )


def test_empty_input(spark):
    assert apply_quality_rules(create_df(spark, SCHEMA, [])).count() == 0
