"""Hashtag community detection using the Louvain method (Blondel et al., 2008) with synchronous moves."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertalk.functions.numbers import total
from tickertalk.graphs.edges import Edges, to_bidirectional_edges, relabel_nodes
from tickertalk.operators.joins import lookup_join
from tickertalk.operators.tag_sets import TagSets, count_pairs_distributed
from tickertalk.operators.totals import sum_by
from tickertalk.workspace import (
    materialize,
    materialize_and_measure,
    save_state_and_measure,
)

# A tag is general if its count exceeds both this share of all tag occurrences and this multiple of the mean count.
GENERAL_SHARE = 0.1
GENERAL_FACTOR = 4

# Moves are synchronous, so two nodes could swap communities indefinitely. Sweeps alternate between two rules:
# the first only allows moves to a larger community; the second also lets non-singleton nodes move to a smaller one.
_UPWARD_MOVE_RULE = "best > struct(volume, community)"
MOVE_RULES = (_UPWARD_MOVE_RULE, f"{_UPWARD_MOVE_RULE} OR volume > degree")

# Modularity changes within this tolerance are treated as floating-point error.
MODULARITY_TOLERANCE = 1e-12


def hashtag_communities(tweets: DataFrame, resolution: float = 1.25) -> DataFrame:
    """Return each `hashtag` with its `community`, the community size (`members`) and its own `tweets` count.

    Each community is named after its most frequent tag. Edge weights count the tweets in which two tags
    co-occur, regardless of how many tags those tweets have. General tags, such as the search term, co-occur
    with everything and would merge unrelated communities. They are excluded from clustering and grouped with
    the tags that co-occur only with general tags. A higher `resolution` gives smaller communities.
    """
    tag_sets = TagSets.of(tweets)
    general_tags = F.lit(
        _find_general_tags(tag_sets.rows.filter("size(tags) > 1"))
    ).cast("array<string>")
    split_sets = tag_sets.rows.select(
        F.array_except("tags", general_tags).alias("tags"),
        F.array_intersect("tags", general_tags).alias("heads"),
        "tweets",
    )
    specific_sets = sum_by(["tags"], split_sets.filter("size(tags) > 1").drop("heads"))
    tag_nodes, edges = _build_collapsed_tag_graph(specific_sets)
    communities = relabel_nodes(
        tag_nodes, "node", find_communities(edges, resolution)
    ).selectExpr("tag", "string(node) AS theme")

    general_pairs = split_sets.withColumn("head", F.explode("heads")).selectExpr(
        "explode(tags) AS tag", "head", "tweets"
    )
    top_general_tags = (
        sum_by(["tag", "head"], general_pairs)
        .groupBy("tag")
        .agg(F.expr("max(struct(tweets, head)).head AS head"))
    )
    tags = (
        tag_sets.use()
        .join(communities, "tag", "left")
        .join(top_general_tags, "tag", "left")
    )
    assignments = materialize(
        tags.selectExpr(
            "tag AS hashtag", "tweets", "coalesce(theme, head, tag) AS group"
        )
    )
    community_stats = assignments.groupBy("group").agg(
        F.expr("min(struct(-tweets, hashtag)).hashtag AS community"),
        F.expr("count(*) AS members"),
    )
    return lookup_join(assignments, community_stats, "group").select(
        "hashtag", "community", "members", "tweets"
    )


def _build_collapsed_tag_graph(tag_sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the `tag` to `node` mapping and the weighted edges between nodes.

    Tags that occur in exactly the same sets are collapsed into one node that carries all their edges,
    so a tweet with thousands of tags unique to it costs no more than one with a single such tag.
    """
    memberships = tag_sets.selectExpr(
        "xxhash64(tags) AS set", "explode(tags) AS tag", "tweets"
    )
    tag_nodes = materialize(
        memberships.groupBy("tag").agg(F.bit_xor("set").alias("node"))
    )
    node_counts = (
        lookup_join(memberships, tag_nodes, "tag")
        .groupBy("set", "tweets", "node")
        .count()
    )
    collapsed_sets = node_counts.groupBy("set", "tweets").agg(
        F.sort_array(F.collect_list(F.struct("node", "count"))).alias("tags")
    )
    node_pairs = count_pairs_distributed(collapsed_sets).selectExpr(
        "a.node AS a", "b.node AS b", "n * a.count * b.count AS n"
    )
    self_loops = node_counts.filter("count > 1").selectExpr(
        "node AS src", "node AS dst", "tweets * count * (count - 1) AS n"
    )
    return tag_nodes, sum_by(
        ["src", "dst"], to_bidirectional_edges(node_pairs), self_loops
    )


def find_communities(edges_df: DataFrame, resolution: float = 1.0) -> DataFrame:
    """Assign each `node` a `community`, given edges from `src` to `dst` with weight `n`.

    Edges must be listed in both directions, and self-loops once.

    Nodes move while modularity improves. Communities then become the nodes of the next level, until a level
    brings no gain. A final refinement pass moves the original nodes, since merging may have enabled better moves.
    """
    edges_df = materialize(edges_df)
    edges = Edges(edges_df.filter("src != dst"))
    degrees = sum_by(["node"], edges_df.selectExpr("src AS node", "n AS degree"))
    nodes, metrics = materialize_and_measure(degrees, volume=total("degree"))

    levels: list[DataFrame] = []
    level_edges, level_nodes = edges, nodes
    while True:
        singletons = level_nodes.withColumn("community", F.col("node"))
        assignments, sweeps = run_local_moves(
            level_edges, singletons, metrics["volume"], resolution
        )
        if not sweeps:
            break
        levels.append(assignments.select("node", "community"))
        community_edges = relabel_nodes(
            relabel_nodes(level_edges.rows, "src", levels[-1]), "dst", levels[-1]
        ).filter("src != dst")
        level_edges = Edges(sum_by(["src", "dst"], community_edges))
        level_nodes = sum_by(
            ["node"], assignments.selectExpr("community AS node", "degree")
        )

    assignments = nodes.withColumn("community", F.col("node"))
    for level in levels:
        assignments = relabel_nodes(assignments, "community", level)
    return run_local_moves(
        edges, materialize(assignments), metrics["volume"], resolution
    )[0].drop("degree")


def run_local_moves(
    edges: Edges, assignments: DataFrame, volume: int, resolution: float
) -> tuple[DataFrame, int]:
    """Move nodes between communities until no move rule improves modularity.

    Return the updated assignments (`node`, `degree`, `community`) and the number of accepted sweeps.
    """
    best_moves, metrics = _evaluate_moves(edges, assignments, volume, resolution)
    sweeps = failures = iteration = 0
    while failures < len(MOVE_RULES):
        rule_index = iteration % len(MOVE_RULES)
        iteration = iteration + 1
        failures = failures + 1
        if metrics[f"movers_{rule_index}"]:
            proposed_assignments = best_moves.selectExpr(
                "node",
                "degree",
                f"if({MOVE_RULES[rule_index]}, best.community, community) AS community",
            )
            trial = _evaluate_moves(edges, proposed_assignments, volume, resolution)
            if trial[1]["value"] > metrics["value"] + MODULARITY_TOLERANCE:
                (best_moves, metrics), sweeps, failures = trial, sweeps + 1, 0
    return best_moves.select("node", "degree", "community"), sweeps


def _evaluate_moves(
    edges: Edges, assignments: DataFrame, volume: int, resolution: float
) -> tuple[DataFrame, dict]:
    """Find each node's `best` community by modularity gain, and measure current modularity and moves per rule."""
    null_model_scale = resolution / max(volume, 1)
    assignments = lookup_join(
        assignments,
        sum_by(["community"], assignments.selectExpr("community", "degree AS volume")),
        "community",
    )
    messages = assignments.selectExpr("node", "struct(volume, community) AS offer")
    community_weights = (
        edges.from_nodes(messages)
        .groupBy(F.col("dst").alias("node"), "offer")
        .agg(F.sum("n").alias("n"))
    )
    candidates = lookup_join(
        community_weights.unionByName(messages.withColumn("n", F.lit(0))),
        assignments,
        "node",
    )

    is_current = "offer.community = community"
    gain = f"n - {null_model_scale}D * degree * (offer.volume - if({is_current}, degree, 0))"
    best_moves = candidates.groupBy(*assignments.columns).agg(
        F.expr(f"max(struct({gain}, {is_current}, offer)).offer AS best"),
        F.expr(f"sum(if({is_current}, n, 0)) AS inner"),
    )
    move_conditions = (
        F.expr(f"best.community != community AND ({rule})") for rule in MOVE_RULES
    )
    move_counts = {
        f"movers_{rule_index}": F.count_if(condition)
        for rule_index, condition in enumerate(move_conditions)
    }
    modularity = F.expr(
        f"sum(inner - {null_model_scale}D * degree * volume) / {max(volume, 1)}"
    )
    return save_state_and_measure(best_moves, value=modularity, **move_counts)


def _find_general_tags(tag_sets: DataFrame) -> list[str]:
    """Collect the general tags to the driver. There are fewer than 1 / `GENERAL_SHARE` of them."""
    tag_counts = sum_by(["tag"], tag_sets.selectExpr("explode(tags) AS tag", "tweets"))
    tag_counts, metrics = materialize_and_measure(
        tag_counts, all=total("tweets"), mean=F.zeroifnull(F.avg("tweets"))
    )
    threshold = max(GENERAL_SHARE * metrics["all"], GENERAL_FACTOR * metrics["mean"])
    return [row.tag for row in tag_counts.filter(F.col("tweets") > threshold).collect()]
