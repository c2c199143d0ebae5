"""Helpers for building small test corpora. All words and languages are synthetic."""

import random
from collections.abc import Hashable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

SYLLABLES = {
    "aa": "th ing er st and ou ea wh".split(),
    "bb": "sch ung ei keit ö ver zu ß".split(),
    "cc": "ción ñ os ado que rr í ll".split(),
}

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = [
    "doc",
    "_doc",
    "_key",
    "_0",
    "_copy",
    "_removal",
    "_removals",
    "key",
    "bucket",
    "weight",
    "m0",
    "a.b",
    "c`d",
]


def random_text(rng: random.Random, n_words: int, language: str = "aa") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 5)))
        for _ in range(n_words)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int = 1) -> str:
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"x{rng.random()}"
    return " ".join(words)


def reference_splitmix64(value: int) -> int:
    """Apply the SplitMix64 finaliser using Python integers."""
    value %= 2**64
    value = (value ^ value >> 30) * 0xBF58476D1CE4E5B9 % 2**64
    value = (value ^ value >> 27) * 0x94D049BB133111EB % 2**64
    return value ^ value >> 31


def texts(spark: SparkSession, rows: Iterable[str | None | tuple]) -> DataFrame:
    """Create a DataFrame of `doc_id` and `text`. Non-tuple rows use their index as `doc_id`."""
    rows_with_ids = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    return create_df(spark, "doc_id long, text string", rows_with_ids).repartition(3)


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.select(
        "*",
        *(F.lit("mine").alias(name) for name in (*CONFLICTING_COLUMNS, *extra_columns)),
    )


def assert_conflicting_columns_preserved(rows: list) -> None:
    assert rows and all(
        row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS
    )


def reference_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    component_ids, edges = {node: node for node in nodes}, list(edges)
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids
