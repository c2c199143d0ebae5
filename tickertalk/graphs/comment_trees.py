"""Rebuild reply trees from flat comment records, using the latest fetch of each comment."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertalk.graphs.forests import find_roots, subtree_sums
from tickertalk.operators.fetches import get_latest_fetch
from tickertalk.operators.replies import POST_PREFIX, parent_comment_id
from tickertalk.workspace import materialize


def comment_depths(comment_fetches: DataFrame) -> DataFrame:
    """Return each comment's top-level ancestor (`root_id`) and 1-based `depth`.

    Both are null if the comment's parent chain is broken.
    """
    parent = F.when(
        F.col("parent_id").startswith(POST_PREFIX), F.col("comment_id")
    ).otherwise(_non_self_parent())
    comments = get_latest_fetch(
        comment_fetches, "comment_id", "post_id", parent.alias("parent")
    )
    roots = find_roots(comments.selectExpr("comment_id AS node", "parent"))
    depths = roots.selectExpr(
        "node AS comment_id", "root AS root_id", "distance + 1 AS depth"
    )
    return comments.drop("parent").join(depths, "comment_id", "left")


def comment_subtree_totals(comment_fetches: DataFrame) -> DataFrame:
    """Count each comment's direct `replies` and all `descendants`, and sum its subtree's scores, including its own."""
    comments = materialize(
        get_latest_fetch(
            comment_fetches, "comment_id", _non_self_parent().alias("parent"), "score"
        )
    )
    sums = subtree_sums(
        comments.selectExpr("comment_id AS node", "parent", "1L AS size", "score")
    )
    reply_counts = comments.groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("replies")
    )
    return sums.join(reply_counts, "node", "left").selectExpr(
        "node AS comment_id",
        "coalesce(replies, 0) AS replies",
        "size - 1 AS descendants",
        "score AS subtree_score",
    )


def _non_self_parent() -> Column:
    """Return the parent comment ID, or null for a self-reference."""
    return F.nullif(parent_comment_id(), "comment_id")
