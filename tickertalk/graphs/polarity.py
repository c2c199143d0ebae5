"""Sentiment for hashtags outside the lexicon, inferred by label propagation (Zhu and Ghahramani 2002)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickertalk.graphs.edges import Edges, to_bidirectional_edges
from tickertalk.operators.joins import lookup_join
from tickertalk.operators.sentiment import join_lexicon
from tickertalk.operators.tag_sets import TagSets
from tickertalk.workspace import materialize

STEPS_PER_CHECKPOINT = 10

# Lexicon tags are clamped to 1 or 0. Other tags use their latest estimate, defaulting to a neutral 0.5.
_POSITIVITY = "coalesce((polarity + 1) / 2, estimate, 0.5D)"


def propagate_polarity(
    tweets: DataFrame, lexicon: DataFrame, steps: int = 10
) -> DataFrame:
    """Return each bare `tag` with its `positivity` score from 0 to 1 and an `in_lexicon` flag.

    Each step updates every tag outside the lexicon to the mean of its neighbours' values, weighted by
    the number of tweets in which they co-occur.
    """
    tag_sets = TagSets.of(tweets, bare=True)
    edges_to_unlabelled = join_lexicon(
        to_bidirectional_edges(tag_sets.short_pairs()), lexicon, "dst", "left_anti"
    )
    edges = Edges(join_lexicon(edges_to_unlabelled, lexicon, "src", "left"))
    members = (
        materialize(join_lexicon(tag_sets.long_members(), lexicon, how="left"))
        if tag_sets.has_long_sets
        else None
    )

    estimates = edges.rows.selectExpr("dst AS node", "0.5D AS estimate").limit(0)
    for step in range(1, steps + 1):
        messages = edges.from_nodes(estimates, "left").selectExpr(
            "dst AS node", f"n * {_POSITIVITY} AS sum", "n"
        )
        if tag_sets.has_long_sets:
            messages = messages.unionByName(
                _neighbour_sums_in_long_sets(members, estimates)
            )
        estimates = messages.groupBy("node").agg(
            F.expr("sum(sum) / sum(n) AS estimate")
        )
        # With long sets each step reads the estimates twice, so the query plan would double unless materialized.
        if tag_sets.has_long_sets or step % STEPS_PER_CHECKPOINT == 0:
            estimates = materialize(estimates)

    tags = join_lexicon(tag_sets.use(), lexicon, how="left")
    with_estimates = tags.join(
        estimates.withColumnRenamed("node", "tag"), "tag", "left"
    )
    return with_estimates.selectExpr(
        "tag", "polarity IS NOT NULL AS in_lexicon", f"{_POSITIVITY} AS positivity"
    )


def _neighbour_sums_in_long_sets(members: DataFrame, estimates: DataFrame) -> DataFrame:
    """Compute each member's neighbour sum as the set total minus its own value, to avoid generating pairs."""
    with_estimates = lookup_join(
        members.withColumnRenamed("tag", "node"), estimates, "node", "left"
    )
    positivity = F.expr(_POSITIVITY)
    set_window = Window.partitionBy("set")
    tweet_count = F.col("tweets")
    return with_estimates.select(
        "node",
        (tweet_count * (F.sum(positivity).over(set_window) - positivity)).alias("sum"),
        (tweet_count * (F.count("*").over(set_window) - 1)).alias("n"),
    )
