import re
import textwrap
from collections import defaultdict
from itertools import combinations_with_replacement

import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import random_text, texts, with_conflicting_columns
from tests.support import assert_same_rows, write_text
from tickertalk.llm import licenses, queries
from tickertalk.llm.canonical import RESERVATION, canonical_line
from tickertalk.llm.known_licenses import ALL_RIGHTS_RESERVED, iter_license_texts
from tickertalk.llm.licenses import builtin_licenses, read_licenses, scan_licenses


def wording(license_id: str) -> str:
    return next(text for name, _, text in iter_license_texts() if name == license_id)


def test_canonical_form():
    assert canonical_line(" * 2) The LICENCE, sub-licence & “Owner”") == canonical_line(
        "the license sublicense and holder"
    )
    assert canonical_line("version 1.0") != canonical_line("version 10")
    assert (
        canonical_line("// Copyright (c) 2001 A. Nobody")
        == canonical_line("© Nobody")
        == b""
    )
    assert canonical_line("copyright notice and this") == b"copyrightnoticeandthis"


def test_scan_ignores_formatting_but_rejects_modified_terms(spark, rng):
    # The copyright holders are fictional.
    mit, bsd = wording("MIT"), wording("BSD-3-Clause")
    commented = "\n".join(
        f" * {line}"
        for line in textwrap.wrap(mit.replace("sublicense", "sub-licence").upper(), 50)
    )
    bulleted = (
        bsd.replace("1. ", "* ").replace("2. ", "(b) ").replace("HOLDER OR", "OWNER OR")
    )
    embedded = "\n\n".join(
        [
            random_text(rng, 200_000),
            mit.replace("THE SOFTWARE IS", "\nTHE SOFTWARE IS"),
            "x",
        ]
    )
    notices = "a\nReleased under the MIT Licence\nb\nLicensed under CC BY-NC 4.0."
    cases = [
        (
            f"/* Copyright 2020 Nobody Ltd\r\n{commented}\n */",
            ["MIT"],
            "permissive",
            True,
        ),
        (
            f"Copyright (c) Nobody\nAll rights reserved.\n{bulleted}",
            ["BSD-3-Clause", ALL_RIGHTS_RESERVED],
            "permissive",
            True,
        ),
        (embedded, ["MIT"], "permissive", False),
        (mit.replace("without restriction", "with restriction"), [], None, False),
        (notices, ["CC-BY-NC-4.0", "MIT"], "restricted", False),
        ("This is not released under the MIT License.", [], None, False),
        (
            "text\n© 2020 Nobody. All rights reserved.",
            [ALL_RIGHTS_RESERVED],
            "reserved",
            False,
        ),
        ("", [], None, False),
        (None, [], None, False),
    ]
    results = (
        scan_licenses(
            texts(spark, [case[0] for case in cases]), builtin_licenses(spark)
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [tuple(row[1:4]) for row in results] == [case[1:] for case in cases]
    assert [tuple(match) for match in results[4].matches] == [
        (2, 2, "MIT"),
        (4, 4, "CC-BY-NC-4.0"),
    ]


@pytest.mark.parametrize(
    ("line", "rest"),
    # The copyright holders are fictional.
    [
        ("Copyright (C) 1989, 1991 Nobody & Sons, Inc. <https://nobody.example/>", ""),
        (
            "Copyright 2020 Foo. Model training is forbidden.",
            "Model training is forbidden",
        ),
        ("COPYRIGHT 2020-2023 J. R. FOO LTD FOR SCHOOLS", "for schools"),
        ("Manual (c) 2020 foo; ask first", "Manual ask first"),
        ("Copyright 2020 Foo (all rights reserved)", "All rights reserved"),
        ("Copyright [yyyy] [name of copyright owner]", ""),
    ],
)
def test_canonical_line_strips_only_copyright_statement(line, rest):
    assert canonical_line(line) == canonical_line(rest)


def test_detects_added_terms_long_licenses_headers_and_spdx_tags(spark):
    # The copyright holders and their terms are fictional.
    mit = wording("MIT")
    header = "\n".join(f"# {line}" for line in textwrap.wrap(mit))
    cases = [
        (
            f"Copyright 2020 Foo. Commercial use and model training are forbidden.{mit}",
            ["MIT"],
            "restricted",
            False,
        ),
        (
            f"{mit}\nThe Software may not\nbe used by anyone named Foo.",
            ["MIT"],
            "restricted",
            False,
        ),
        (
            "Copyright (c) 2020 Foo. Licensed under CC BY-NC 4.0.",
            ["CC-BY-NC-4.0"],
            "restricted",
            True,
        ),
        ("Parking is prohibited.", [], None, False),
        (f"#!/bin/sh\n{header}\nexit 0", ["MIT"], "permissive", False),
        (f"Our terms\n{wording('Apache-2.0')}", ["Apache-2.0"], "permissive", False),
        (
            f"Our terms\n{wording('GPL-3.0-only')}",
            ["GPL-3.0-only", "GPL-3.0-or-later"],
            "copyleft",
            False,
        ),
        (
            "// SPDX-License-Identifier: GPL-3.0-or-later\nint x;",
            ["GPL-3.0-or-later"],
            "copyleft",
            False,
        ),
        ("SPDX-License-Identifier: GPL-2.0-only", ["GPL-2.0-only"], "copyleft", True),
        ("SPDX-License-Identifier: GPL-2.0+", ["GPL-2.0-or-later"], "copyleft", True),
    ]
    result_df = scan_licenses(
        texts(spark, [case[0] for case in cases]), builtin_licenses(spark)
    ).orderBy("doc_id")
    assert [(*row[1:4], row.has_added_terms) for row in result_df.collect()] == [
        (*case[1:], index < 2) for index, case in enumerate(cases)
    ]


def test_recognizes_reformatted_long_licenses_in_full(spark):
    long_licenses = [
        (name, text) for name, _, text in iter_license_texts() if len(text) > 5000
    ]
    rewrapped = [
        re.sub(r"(?<=[a-z])\n *(?=[a-z]{2})", " ", text)
        .upper()
        .replace("\n", "\r\n * ")
        for _, text in long_licenses
    ]
    results = (
        scan_licenses(texts(spark, rewrapped), builtin_licenses(spark))
        .orderBy("doc_id")
        .collect()
    )
    assert {name.partition("-")[0] for name, _ in long_licenses} >= {
        "Apache",
        "GPL",
        "LGPL",
        "MPL",
        "CC0",
    }
    assert [
        name
        for (name, _), row in zip(long_licenses, results)
        if not (row.is_license_text and name in row.licenses)
    ] == []


def test_multi_pass_scan_matches_brute_force_span_search(spark, rng, monkeypatch):
    def canonicalize_lines(text: str) -> list[bytes]:
        return [
            canonical_line(line).replace(RESERVATION, b"") for line in text.split("\n")
        ]

    names_by_text = defaultdict(set)
    for name, _, text in iter_license_texts():
        names_by_text[b"".join(canonicalize_lines(text))].add(name)
    license_texts = [
        text
        for _, _, text in iter_license_texts()
        if len(text) < 8000 and "rights reserved" not in text.lower()
    ]
    fragments = [*license_texts[:16], *rng.sample(license_texts, 10)]
    fragments += [
        *(fragment[:-9] for fragment in fragments),
        *(f"x {fragment}" for fragment in fragments[::3]),
        "",
        "--",
    ]
    docs = [
        "\n".join(rng.choices(fragments, k=4)).replace(
            "under ", rng.choice(["under ", "under\n"])
        )
        for _ in range(60)
    ]

    expected = []
    for doc_id, lines in enumerate(map(canonicalize_lines, docs)):
        for first, last in combinations_with_replacement(
            [n for n, line in enumerate(lines, 1) if line], 2
        ):
            expected += [
                (doc_id, first, last, name)
                for name in names_by_text.get(b"".join(lines[first - 1 : last]), ())
            ]
    monkeypatch.setattr(licenses, "OPENINGS_PER_PASS", 1000)
    assert len(expected) > 60
    result_df = scan_licenses(texts(spark, docs), builtin_licenses(spark))
    assert_same_rows(result_df.selectExpr("doc_id", "inline(matches)"), expected)


def test_scan_with_file_catalog_handles_edge_case_rows(spark, tmp_path):
    # This license is fictional.
    write_text(
        tmp_path / "Tea-1.0.txt",
        "Use this work freely,\nbut bring the author some tea.",
    )
    rows = [(1, "use this work freely but bring the author some tea")] * 2 + [
        (None, "tea")
    ]
    result_df = scan_licenses(
        with_conflicting_columns(texts(spark, rows), "license", "digest"),
        read_licenses(spark, str(tmp_path)),
    )
    assert_same_rows(
        result_df.selectExpr("doc_id", "licenses", "size(matches)"),
        [(1, ["Tea-1.0"], 1), (None, [], 0)],
    )


def test_query_flags_exactly_the_sample_documents_with_notices(spark, sample_dir):
    rows = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    expected = [
        (row["doc_id"],)
        for row in rows
        if any(marker in row["text"] for marker in ("icense", "rights reserved"))
    ]
    assert expected
    assert_same_rows(
        queries.license_scan(spark, sample_dir)
        .filter("size(licenses) > 0")
        .select("doc_id"),
        expected,
    )


def test_empty_inputs(spark):
    assert scan_licenses(texts(spark, []), builtin_licenses(spark)).count() == 0
    assert (
        scan_licenses(texts(spark, ["a"]), builtin_licenses(spark).limit(0))
        .first()
        .licenses
        == []
    )
