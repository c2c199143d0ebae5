"""Queries over reply trees and the account and hashtag graphs."""

from pyspark.sql import DataFrame, SparkSession

from tickertalk.graphs import comment_trees, communities
from tickertalk.graphs.components import connected_components
from tickertalk.graphs.pagerank import mention_links, pagerank
from tickertalk.graphs.polarity import propagate_polarity
from tickertalk.operators.replies import reply_edges
from tickertalk.sources.tables import Tables


def comment_depths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each comment's depth and top-level ancestor."""
    return comment_trees.comment_depths(Tables(spark, data_dir).read("forum_comments"))


def comment_subtree_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the reply count and score over each comment's subtree."""
    return comment_trees.comment_subtree_totals(
        Tables(spark, data_dir).read("forum_comments")
    )


def mention_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank accounts by PageRank in the mention graph."""
    return pagerank(mention_links(Tables(spark, data_dir).read("tweets"))).toDF(
        "account", "mentioned_by", "pagerank"
    )


def reply_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of forum authors in the reply graph."""
    return connected_components(
        reply_edges(*Tables(spark, data_dir).forum())
    ).withColumnRenamed("node", "author")


def hashtag_polarity_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate polarity from lexicon hashtags to other hashtags through their co-occurrence in tweets."""
    tables = Tables(spark, data_dir)
    return propagate_polarity(tables.read("tweets"), tables.lexicon())


def hashtag_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities in the hashtag co-occurrence graph."""
    return communities.hashtag_communities(Tables(spark, data_dir).read("tweets"))
