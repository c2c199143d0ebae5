"""Test that block-partitioned ordering operators match a sequential pass over the sorted rows."""

import random
from itertools import groupby

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import assert_same_rows, create_df, collect_tuples
from tickertalk.operators import ordering
from tickertalk.operators.joins import asof_join, lookup_join
from tickertalk.operators.ranking import sort_by_count

pytestmark = pytest.mark.usefixtures("fragmented")

_RANDOM = random.Random(1)
SEQUENCES = [
    (key, position, _RANDOM.choice([None, *range(9)]))
    for key, size in (("a", 1), ("hot", 400), ("z", 17))
    for position in range(size)
]


@pytest.fixture
def sequences(spark):
    return create_df(
        spark,
        "key string, at int, value int",
        _RANDOM.sample(SEQUENCES, len(SEQUENCES)),
    )


def rows_with_context():
    """Yield each row with the preceding and following values for the same key."""
    for _, group in groupby(SEQUENCES, key=lambda row: row[0]):
        rows = list(group)
        values = [row[2] for row in rows]
        yield from (
            (row, values[:index], values[index + 1 :]) for index, row in enumerate(rows)
        )


def test_ranks_are_consecutive_and_break_ties_by_code_point(spark):
    counts = [
        (f"{letter}{n}", n % 3)
        for letter in ("a", "Z", "é", "ｚ", "🚀")
        for n in range(60)
    ]
    sorted_counts = sorted(counts, key=lambda row: (-row[1], row[0]))
    ranked = sort_by_count(create_df(spark, "word string, n bigint", counts), "word")
    assert collect_tuples(ranked) == [
        (*row, rank) for rank, row in enumerate(sorted_counts, 1)
    ]


def test_lag_and_lead(sequences):
    result = ordering.with_lead(
        ordering.with_lag(sequences, ["key"], "at", a="value"), ["key"], "at", b="value"
    )
    assert_same_rows(
        result,
        [
            (*row, [None, *before][-1], [*after, None][0])
            for row, before, after in rows_with_context()
        ],
    )


def test_window_frame_can_span_multiple_blocks(sequences):
    def with_frame_sum(df, window):
        return df.withColumn(
            "sum", F.zeroifnull(F.sum("value").over(window.rowsBetween(-40, 3)))
        )

    result = ordering.apply_bounded_window(
        sequences, ["key"], "at", with_frame_sum, before=40, after=3
    )
    expected = [
        (*row, sum(filter(None, [*before[-40:], row[2], *after[:3]])))
        for row, before, after in rows_with_context()
    ]
    assert_same_rows(result, expected)


def test_window_size_is_bounded_by_block_size_plus_overlap(sequences):
    def with_window_size(df, window):
        unbounded_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return df.withColumn("size", F.count("*").over(unbounded_window))

    sizes = ordering.apply_bounded_window(
        sequences, ["key"], "at", with_window_size, before=2, after=1
    )
    assert sizes.agg(F.max("size")).first()[0] <= ordering.BLOCK_ROWS + 3


def test_running_aggregates(sequences):
    value = F.col("value")
    result = ordering.with_running_aggregates(
        sequences, ["key"], ["at"], sum=(F.sum, value), low=(F.min, value)
    )
    prefixes = [
        (row, [value for value in before if value is not None])
        for row, before, _ in rows_with_context()
    ]
    assert_same_rows(
        result,
        [
            (*row, sum(prefix) if prefix else None, min(prefix, default=None))
            for row, prefix in prefixes
        ],
    )


def test_asof_join_matches_latest_row_at_or_before_timestamp(spark):
    history = [("hot", ts, -ts) for ts in (5, 6, 300)] + [
        ("hot", None, 0),
        ("other", 0, 1),
    ]
    probes = [(key, ts) for key in ("hot", "unknown") for ts in (None, *range(310))]
    result = asof_join(
        create_df(spark, "key string, at int", probes),
        create_df(spark, "key string, since int, value int", history),
        "key",
        "at",
        "since",
    )

    def get_value_as_of(key, ts):
        return min(
            (
                value
                for row_key, since, value in history[:3]
                if row_key == key and ts is not None and since <= ts
            ),
            default=None,
        )

    assert_same_rows(
        result.select("key", "at", "asof.value"),
        [(*probe, get_value_as_of(*probe)) for probe in probes],
    )


def test_lookup_join_never_matches_null_keys(spark):
    facts = create_df(spark, "key string", [("a",), ("",), (None,)])
    lookup = create_df(spark, "key string, value int", [("a", 1), (None, 2)])
    assert_same_rows(
        lookup_join(facts, lookup, "key", "left"), [("a", 1), ("", None), (None, None)]
    )
