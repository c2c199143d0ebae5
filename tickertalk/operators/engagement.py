"""Engagement metrics: post, vote and comment totals per group."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertalk.functions import ColumnOrName
from tickertalk.functions.numbers import total
from tickertalk.functions.times import day_of, format_slashed

# Maps each post measure to the name of its aggregated report column.
MEASURES = {
    "ups": "ups",
    "downs": "downs",
    "score": "score",
    "num_comments": "comments",
}
# The sanitized post columns required by reports.
REPORT_COLUMNS = ["created", "author", "domain", *MEASURES]


def aggregate_engagement(posts: DataFrame, *group_cols: ColumnOrName) -> DataFrame:
    """Count `posts` and sum the `MEASURES` per group, treating null measures as zero."""
    sums = [total(measure).alias(name) for measure, name in MEASURES.items()]
    return posts.groupBy(*group_cols).agg(F.count("*").alias("posts"), *sums)


def stats_by_day(posts: DataFrame) -> DataFrame:
    """Aggregate engagement by the `day` of the `created` timestamp."""
    return aggregate_engagement(posts, day_of("created").alias("day"))


def stats_by_author(posts: DataFrame) -> DataFrame:
    """Aggregate engagement by `author`."""
    return aggregate_engagement(posts, "author")


def stats_by_domain(posts: DataFrame) -> DataFrame:
    """Aggregate engagement by link `domain`."""
    return aggregate_engagement(posts, "domain")


def post_stats(posts: DataFrame) -> DataFrame:
    """Aggregate engagement by day, author and domain in one scan and shuffle, keyed by `dimension` and `group_key`.

    Null keys become empty strings, so every dimension sums to the same totals.
    """
    dimensions = {
        "day": format_slashed(day_of("created")),
        "author": "author",
        "domain": "domain",
    }
    keyed = posts.select(
        *MEASURES,
        *(F.coalesce(key, F.lit("")).alias(name) for name, key in dimensions.items())
    )
    unpivoted = keyed.unpivot(
        list(MEASURES), list(dimensions), "dimension", "group_key"
    )
    return aggregate_engagement(unpivoted, "dimension", "group_key")
