"""Global sorting and top-N ranking. Ties are broken by ascending key, in code point order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickertalk.functions import ColumnOrName
from tickertalk.operators.ordering import with_global_row_number
from tickertalk.workspace import materialize


def sort_by_count(counts: DataFrame, key: str) -> DataFrame:
    """Sort by `n` descending and add a global `rank`, without moving all rows to a single partition."""
    return with_global_row_number(counts, [F.desc("n"), key], "rank")


def sort_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Sort by `keys` and materialize, so the result can be written and returned without recomputation."""
    return materialize(df.orderBy(*keys))


def top_n_per_group(
    df: DataFrame, group_col: str, order: Sequence[ColumnOrName], top_n: int
) -> DataFrame:
    """Return the first `top_n` rows of each group with their `rank`.

    Spark also applies the row-number limit before the shuffle, so large groups are never shuffled in full.
    """
    ranked = df.withColumn(
        "rank", F.row_number().over(Window.partitionBy(group_col).orderBy(*order))
    )
    return ranked.filter(F.col("rank") <= top_n).withColumn(
        "rank", F.col("rank").cast("bigint")
    )
