"""Thread summaries, author retention and reply graph edges from fetched forum posts and comments."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickertalk.functions.times import epoch_day, month_of
from tickertalk.operators.fetches import get_latest_fetch
from tickertalk.operators.joins import lookup_join

# A `parent_id` is one of these type prefixes followed by the id of the parent comment or post.
COMMENT_PREFIX = "t1_"
POST_PREFIX = "t3_"


def parent_comment_id() -> Column:
    """Extract the comment id from `parent_id`, or return null if the parent is not a comment."""
    return F.expr(
        f"if(startswith(parent_id, '{COMMENT_PREFIX}'), substr(parent_id, {len(COMMENT_PREFIX) + 1}), NULL)"
    )


def thread_summary(post_fetches: DataFrame, comment_fetches: DataFrame) -> DataFrame:
    """Return each post's comment and commenter counts, seconds to first reply and highest-scoring comment.

    Comments are pre-aggregated by post and author to avoid skew from very large threads, such as pinned ones.
    """
    comments = get_latest_fetch(
        comment_fetches, "comment_id", "post_id", "author", "created", "score"
    )
    # The minimum `standing` is the top comment: bitwise NOT (~) reverses the score order without overflow.
    commenter_stats = comments.groupBy("post_id", "author").agg(
        F.expr("count(*) AS comments"),
        F.expr("min(created) AS first_created"),
        F.expr("min(struct(score IS NULL, ~score, comment_id)) AS standing"),
    )
    thread_stats = commenter_stats.groupBy("post_id").agg(
        F.expr("sum(comments) AS comments"),
        F.expr("count(author) AS commenters"),
        F.expr("min(first_created) AS first_created"),
        F.expr("min(standing).comment_id AS top_comment_id"),
    )
    posts = get_latest_fetch(post_fetches, "post_id", "sub", "created")
    return posts.join(thread_stats, "post_id", "left").selectExpr(
        "post_id",
        "sub",
        "coalesce(comments, 0) AS comments",
        "coalesce(commenters, 0) AS commenters",
        "first_created - created AS first_reply_seconds",
        "top_comment_id",
    )


def author_months(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Return the `author`, `sub` and `month` of every post and comment row with a non-null author."""
    messages = posts.select("author", "sub", "created").unionByName(
        comments.select("author", "sub", "created")
    )
    return messages.filter("author IS NOT NULL").select(
        "author", "sub", month_of(epoch_day("created")).alias("month")
    )


def author_retention(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Count active authors by `cohort` (their first active month) and the number of months since then."""
    active_months = (
        author_months(posts, comments)
        .groupBy("author")
        .agg(F.collect_set("month").alias("months"))
    )
    cohorts = (
        active_months.selectExpr(
            "array_min(months) AS cohort", "explode(months) AS month"
        )
        .selectExpr(
            "cohort",
            "12 * (year(month) - year(cohort)) + month(month) - month(cohort) AS months_since",
        )
        .groupBy("cohort", "months_since")
        .agg(F.count("*").alias("authors"))
    )
    # Every author is active in their cohort's first month, so the maximum count equals the cohort size.
    return cohorts.withColumn(
        "cohort_size", F.max("authors").over(Window.partitionBy("cohort"))
    )


def reply_edges(post_fetches: DataFrame, comment_fetches: DataFrame) -> DataFrame:
    """Return an edge from each comment's author (`src`) to its parent's author (`dst`), excluding self-replies."""
    comments = get_latest_fetch(comment_fetches, "comment_id", "parent_id", "author")
    posts = get_latest_fetch(post_fetches, "post_id", "author")
    parents = comments.selectExpr(
        f"'{COMMENT_PREFIX}' || comment_id AS parent_id", "author AS dst"
    ).unionByName(
        posts.selectExpr(f"'{POST_PREFIX}' || post_id AS parent_id", "author AS dst")
    )
    edges = lookup_join(
        comments.selectExpr("parent_id", "author AS src"), parents, "parent_id"
    )
    return edges.filter("src != dst").select("src", "dst")
