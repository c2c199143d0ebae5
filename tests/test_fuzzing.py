"""Fuzz the column parsers with randomly mutated text and compare them with Python reference implementations."""

import csv
import json
import random
import re
from datetime import datetime

from pyspark.sql import functions as F

from tests.support import create_df
from tickertalk.functions import records, text, times

NUM_CASES = 20_000


def generate_mutations(original: str, alphabet: str) -> set[str]:
    """Return the original text and variants with a few characters inserted, replaced or deleted."""
    rng = random.Random(9)
    mutations = {original}
    for _ in range(NUM_CASES):
        mutated = original
        for _ in range(rng.randint(1, 3)):
            pos = rng.randrange(len(mutated) + 1)
            mutated = (
                mutated[:pos]
                + rng.choice(["", *alphabet])
                + mutated[pos + rng.randint(0, 2) :]
            )
        mutations.add(mutated)
    return mutations


def assert_matches_reference(
    spark, texts: set[str], column_function, reference_function
) -> None:
    results = (
        create_df(spark, "text string", zip(texts))
        .select("text", column_function("text"))
        .collect()
    )
    assert [
        (raw, value) for raw, value in results if value != reference_function(raw)
    ] == []
    assert any(value is not None for _, value in results)


def test_json_validation_matches_reference(spark):
    def reject_constant(constant: str):
        raise ValueError(constant)

    def is_json_object(document: str) -> bool:
        try:
            return isinstance(
                json.loads(document, parse_constant=reject_constant), dict
            )
        except ValueError:
            return False

    original = r'{"a":"x\né","b":[{"c":-1.5e3,"d":"\"é"},null,true],"e":{"f":0}}'
    texts = generate_mutations(
        original, "{}[],:\"'\\ \t\n\x00\x0b\N{ZERO WIDTH NO-BREAK SPACE}0.+-eu/*#é"
    )
    assert_matches_reference(
        spark,
        texts,
        lambda value: records.parse_json_object(
            value, "a string, e string"
        ).isNotNull(),
        is_json_object,
    )


def test_csv_parsing_matches_reference(spark):
    def parse_fields(record: str) -> list[str] | None:
        well_formed = re.fullmatch(r'(("([^"]|"")*"|[^",\r\n]*),)+', f"{record},")
        return next(csv.reader([f"{record},"]))[:-1] if well_formed else None

    texts = generate_mutations('a,"b,""c""",,"",d', '"",,\\ \r\n\x85é')
    assert_matches_reference(
        spark,
        texts,
        lambda value: F.transform(records.parse_csv_fields(value), records.csv_text),
        parse_fields,
    )


def test_hashtag_extraction_matches_reference(spark):
    def extract_hashtags(message: str) -> list[str]:
        return [
            tag.lower()
            for tag in re.findall(r"(?:^|\s)(#+[A-Za-z0-9_-]+)", message, re.ASCII)
        ]

    assert_matches_reference(
        spark,
        generate_mutations("#A b ##c-d #e", "## \t\x0b\x1c\x85\xa0é🚀_"),
        text.extract_hashtags,
        extract_hashtags,
    )


def test_post_time_parsing_matches_reference(spark):
    def parse_timestamp(raw: str) -> datetime | None:
        parts = re.fullmatch(r"(\d{4})/(\d\d?)/(\d\d?) (\d\d?):(\d\d?):(\d\d?)", raw)
        try:
            return datetime(*map(int, parts.groups())) if parts else None
        except ValueError:
            return None

    assert_matches_reference(
        spark,
        generate_mutations("2016/02/29 23:59:50", "0123469 /:\n"),
        times.parse_post_time,
        parse_timestamp,
    )
