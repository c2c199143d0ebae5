"""Filtering, cleaning, aggregation and data quality checks for harvested forum data."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertalk.functions.numbers import total
from tickertalk.functions.text import link_domain
from tickertalk.functions.times import epoch_time, slice_start
from tickertalk.operators.fetches import keep_latest, get_latest_fetch
from tickertalk.operators.joins import lookup_join
from tickertalk.operators.replies import parent_comment_id
from tickertalk.operators.totals import sum_by
from tickertalk.sources.threads import THREAD_KEY
from tickertalk.workspace import materialize

TWO_WEEKS_SECONDS = 1_209_600


@dataclass(frozen=True)
class Harvest:
    """The subs and inclusive time range (epoch seconds) covered by a study. Time slices are aligned to `start`."""

    subs: Sequence[str] = ("coin", "altcoins", "economy", "coinfans")
    start: int = 1_420_070_400
    end: int = 1_492_537_581
    slice_seconds: int = TWO_WEEKS_SECONDS


DEFAULT_HARVEST_SCOPE = Harvest()


def get_latest_export(threads: DataFrame) -> DataFrame:
    """Return the latest exported version of each parsed thread."""
    return keep_latest(threads, THREAD_KEY, "line_id")


def in_harvest_scope(scope: Harvest) -> Column:
    """Return a predicate matching posts within the scope's subs and time range."""
    return F.col("sub").isin(*scope.subs) & F.col("created").between(
        scope.start, scope.end
    )


def filter_posts(posts: DataFrame, scope: Harvest = DEFAULT_HARVEST_SCOPE) -> DataFrame:
    """Keep the posts that match `in_harvest_scope`."""
    return posts.filter(in_harvest_scope(scope))


def sanitize_posts(posts: DataFrame) -> DataFrame:
    """Prepare harvested posts for reporting: add the link's `domain` and convert `created` to a timestamp."""
    return posts.withColumns(
        {"domain": link_domain("url"), "created": epoch_time("created")}
    )


def attach_post(comments: DataFrame, posts: DataFrame) -> DataFrame:
    """Inner join comments to their posts, taking `sub` from the post. `posts` must be unique by `post_id`."""
    return lookup_join(comments.drop("sub"), posts.select("post_id", "sub"), "post_id")


def slice_totals(counts: DataFrame, *measures: str) -> DataFrame:
    """Append a grand total row, with null keys, to the counts per `sub` and `slice_start`."""
    slice_counts = materialize(counts)
    grand_total = slice_counts.agg(*(total(name).alias(name) for name in measures))
    return slice_counts.unionByName(grand_total, allowMissingColumns=True)


def harvest_totals(
    posts: DataFrame, scope: Harvest = DEFAULT_HARVEST_SCOPE
) -> DataFrame:
    """Build the harvest log: the post count `n` per sub and search slice (even if empty), plus a grand total.

    Search ranges are inclusive, and each starts one second after the previous one ends. An incomplete
    final slice is never searched.
    """
    step = scope.slice_seconds + 1
    starts = range(scope.start, scope.end - scope.slice_seconds, step)
    searched_scope = Harvest(
        scope.subs, scope.start, scope.start + len(starts) * step - 1
    )
    matched_posts = filter_posts(posts, searched_scope).select(
        "sub",
        slice_start("created", scope.start, step).alias("slice_start"),
        F.lit(1).alias("n"),
    )
    all_slices = posts.sparkSession.range(
        starts.start, starts.stop, step, numPartitions=1
    ).select(
        F.explode(F.lit(list(scope.subs))).alias("sub"),
        F.col("id").alias("slice_start"),
    )
    return slice_totals(sum_by(["sub", "slice_start"], matched_posts, all_slices), "n")


def audit_harvest(post_fetches: DataFrame, comment_fetches: DataFrame) -> DataFrame:
    """Count rows, distinct items, orphaned comments and comments that predate their post, per sub."""
    posts = materialize(get_latest_fetch(post_fetches, "post_id", "sub", "created"))
    comments = get_latest_fetch(
        comment_fetches,
        "comment_id",
        "sub",
        "created",
        "post_id",
        parent_comment_id().alias("parent"),
    )
    with_post = lookup_join(
        comments,
        posts.selectExpr("post_id", "created AS post_created"),
        "post_id",
        "left",
    )
    parent_lookup = comment_fetches.selectExpr(
        "comment_id AS parent", "true AS parent_found"
    ).distinct()
    return sum_by(
        ["sub"],
        post_fetches.selectExpr("sub", "1 AS post_rows"),
        posts.selectExpr("sub", "1 AS posts"),
        comment_fetches.selectExpr("sub", "1 AS comment_rows"),
        lookup_join(with_post, parent_lookup, "parent", "left").selectExpr(
            "sub",
            "1 AS comments",
            "int(post_created IS NULL) AS without_post",
            "int(parent IS NOT NULL AND parent_found IS NULL) AS without_parent",
            "int(created < post_created) AS before_post",
        ),
    )
