"""Union and aggregate rows from multiple sources."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from tickertalk.functions.numbers import total


def union_sources(*sources: DataFrame) -> DataFrame:
    """Union the sources by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), sources
    )


def sum_by(keys: Sequence[str], *sources: DataFrame) -> DataFrame:
    """Sum all non-key columns of the sources per key, using 0 where a source lacks the key.

    Replaces a chain of full outer joins between aggregates with a single shuffle.
    """
    combined = union_sources(*sources)
    return combined.groupBy(*keys).agg(
        *(total(name).alias(name) for name in combined.columns if name not in keys)
    )
