"""Output writers. Each preserves row order across part files and fails if the path already exists."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertalk.functions.records import format_pair
from tickertalk.sources.tweets import COLUMN_NAMES, HEADER, MISSING

# RFC 4180 with a header: quotes are doubled, backslashes are literal and surrounding whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_parquet(rows: DataFrame, path: str, folder_by: Sequence[str] = ()) -> None:
    """Write a Parquet table, partitioned by the `folder_by` columns."""
    rows.write.partitionBy(*folder_by).parquet(path)


def write_table_csv(rows: DataFrame, path: str, folder_by: Sequence[str] = ()) -> None:
    """Write CSV with options that let string values round-trip unchanged."""
    rows.write.options(**_CSV_OPTIONS).partitionBy(*folder_by).csv(path)


def write_tweet_csv(
    tweets: DataFrame, path: str, folder_by: Sequence[str] = ()
) -> None:
    """Write CSV files readable by `parse_tweets`, replacing line breaks with spaces to keep one tweet per line."""
    string_columns = [
        name for name, dtype in tweets.drop(*folder_by).dtypes if dtype == "string"
    ]
    exprs = {name: F.regexp_replace(name, r"[\r\n]", " ") for name in string_columns}
    fields = (
        F.col(COLUMN_NAMES.get(name, name)).alias(name) for name in HEADER.split(",")
    )
    writer = (
        tweets.withColumns(exprs)
        .select(*folder_by, *fields)
        .write.options(**_CSV_OPTIONS)
        .partitionBy(*folder_by)
    )
    writer.options(
        nullValue=MISSING[0], timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss'Z'"
    ).csv(path)


def write_stats(report: DataFrame, path: str) -> None:
    """Write an engagement report as CSV, partitioned by dimension."""
    write_table_csv(report, path, folder_by=["dimension"])


def write_tab_separated(
    rows: DataFrame, path: str, folder_by: Sequence[str] = ()
) -> None:
    """Write tab-separated lines using the text writer, because the CSV writer would quote some values."""
    line = F.concat_ws("\t", *(name for name in rows.columns if name not in folder_by))
    rows.select(*folder_by, line.alias("value")).write.partitionBy(*folder_by).text(
        path
    )


def write_counts(counts: DataFrame, path: str, key: str = "word") -> None:
    """Write counts as `key<TAB>n` lines."""
    write_tab_separated(counts.select(key, "n"), path)


def write_scores(scores: DataFrame, path: str) -> None:
    """Write scores as `tag<TAB>[score,0]` lines."""
    write_tab_separated(
        scores.select("tag", format_pair("score", F.lit(0)).alias("pair")), path
    )


def write_trend_dates(trend: DataFrame, path: str, keys: Sequence[str] = ()) -> None:
    """Write the `up` and `down` lists with `keys` and a date on each line. Both are created even if empty."""
    for direction in ("up", "down"):
        days = trend.filter(F.col("direction") == direction).select(*keys, "day")
        write_tab_separated(days, f"{path}/{direction}")
