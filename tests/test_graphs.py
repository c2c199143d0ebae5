"""Compare the iterative jobs with brute-force results on graphs with hubs, long chains, cycles and dangling nodes."""

import random
import re
from collections import Counter, defaultdict
from datetime import datetime
from itertools import permutations

import numpy as np
import pytest

from tests.support import assert_same_rows, create_df, sql_rows, table
from tickertalk.graphs import edges
from tickertalk.graphs.communities import (
    find_communities,
    hashtag_communities,
    run_local_moves,
)
from tickertalk.graphs.components import connected_components
from tickertalk.graphs.forests import find_roots, subtree_sums
from tickertalk.graphs.pagerank import pagerank
from tickertalk.operators import tag_sets
from tickertalk.plans import networks
from tickertalk.plans.sql import get_statement

PARENTS = {
    0: 0,
    **{node: node - 1 for node in range(1, 300)},
    **{node: 7 for node in range(300, 340)},
    **{400: 999, 401: 400, 402: None, 403: 402},
    **{500: 501, 501: 502, 502: 500, 600: 601, 601: 600},
    **{node: node - 1 for node in range(503, 580)},
}


def get_ancestor_path(node) -> list:
    """Return the node and its ancestors, stopping before any node repeats."""
    path = []
    while node in PARENTS and node not in path:
        path.append(node)
        node = PARENTS[node]
    return path


def reference_pagerank(edge_list: list[tuple]) -> list[tuple]:
    nodes = sorted({node for edge in edge_list for node in edge if node is not None})
    node_index = {node: index for index, node in enumerate(nodes)}
    adjacency = np.zeros((len(nodes), len(nodes)))
    for src, dst in edge_list:
        if dst not in (None, src):
            adjacency[node_index[dst], node_index[src]] = 1
    transition = np.where(
        adjacency.any(axis=0),
        adjacency / np.maximum(adjacency.sum(axis=0), 1),
        1 / len(nodes),
    )
    ranks = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transition, np.full(len(nodes), 0.15 / len(nodes))
    )
    return list(zip(nodes, adjacency.sum(axis=1).astype(int).tolist(), ranks.tolist()))


def test_finds_roots_at_any_depth(spark):
    expected = [
        (node, 0, len(get_ancestor_path(node)) - 1)
        for node in PARENTS
        if get_ancestor_path(node)[-1] == 0
    ]
    assert_same_rows(
        find_roots(create_df(spark, "node int, parent int", PARENTS.items())), expected
    )


def test_subtree_sums_count_each_node_once_even_in_cycles(spark):
    expected = Counter()
    for node in PARENTS:
        expected.update(dict.fromkeys(get_ancestor_path(node), node))
    nodes = create_df(
        spark,
        "node int, parent int, amount bigint",
        [(node, parent, node) for node, parent in PARENTS.items()],
    )
    assert_same_rows(subtree_sums(nodes), expected.items())


def test_connected_components_handles_long_paths_and_stars(spark):
    path = random.Random(2).sample(range(1000, 4000), 3000)
    edge_list = [
        *zip(path, path[1:]),
        *((450, leaf) for leaf in range(400, 450)),
        (500, 501),
        (501, 500),
        (600, 600),
    ]
    groups = [range(1000, 4000), range(400, 451), range(500, 502)]
    result = connected_components(create_df(spark, "src int, dst int", edge_list))
    assert_same_rows(
        result, [(node, group[0], len(group)) for group in groups for node in group]
    )


def test_mention_pagerank_matches_exact_solution(spark, sample_dir):
    tweets = sql_rows(
        "SELECT lower(username), lower(coalesce(mentions, '')) FROM tweets", sample_dir
    )
    edge_list = [
        (src, dst)
        for src, mentions in tweets
        for dst in [None, *re.findall(r"@([a-z0-9_]+)", mentions)]
    ]
    assert_same_rows(
        networks.mention_pagerank(spark, sample_dir),
        reference_pagerank(edge_list),
        tolerance=1e-8,
    )


def test_pagerank_handles_chains_hubs_cycles_and_isolated_nodes(spark, monkeypatch):
    monkeypatch.setattr(edges, "HUB_EDGES", 5)
    edge_list = [
        *zip(range(30), range(1, 31)),
        *((30, leaf) for leaf in range(31, 45)),
        (3, 3),
        (0, 1),
        (50, None),
        (60, 61),
        (61, 60),
    ]
    assert_same_rows(
        pagerank(create_df(spark, "src int, dst int", edge_list)),
        reference_pagerank(edge_list),
        tolerance=1e-8,
    )


@pytest.mark.parametrize(
    ("tables", "short_set"), [("sample_dir", 32), ("sample_dir", 3), ("odd_dir", 2)]
)
def test_polarity_propagation_matches_ten_synchronous_averaging_steps(
    spark, request, monkeypatch, tables, short_set
):
    monkeypatch.setattr(tag_sets, "SHORT_SET", short_set)
    data_dir = request.getfixturevalue(tables)
    lexicon = dict(sql_rows(get_statement("shared/lexicon"), data_dir))
    tags_by_tweet = defaultdict(set)
    for tweet, _, hashtag in sql_rows(get_statement("shared/hashtag_uses"), data_dir):
        tags_by_tweet[tweet].add(hashtag.lstrip("#"))
    neighbours = {tag: [] for tags in tags_by_tweet.values() for tag in tags}
    for tag, neighbour in (
        pair for tags in tags_by_tweet.values() for pair in permutations(tags, 2)
    ):
        neighbours[tag].append(neighbour)

    scores = {tag: (lexicon.get(tag, 0) + 1) / 2 for tag in neighbours}
    unlabelled_tags = [
        tag for tag in neighbours if neighbours[tag] and tag not in lexicon
    ]
    for _ in range(10):
        scores |= {
            tag: sum(map(scores.get, neighbours[tag])) / len(neighbours[tag])
            for tag in unlabelled_tags
        }
    expected = [(tag, tag in lexicon, score) for tag, score in scores.items()]
    assert_same_rows(networks.hashtag_polarity_spread(spark, data_dir), expected)


def test_recovers_synthetic_communities_despite_shared_hub_tag(spark):
    rng = random.Random(3)
    topics = [[f"#{topic}{number}" for number in range(12)] for topic in "abcde"]
    texts = [
        " ".join([*rng.sample(rng.choice(topics), 3), rng.choice(["#hub", "#hub", ""])])
        for _ in range(900)
    ]
    texts += [
        f"{rng.choice(rng.choice(topics))} {rng.choice(rng.choice(topics))}"
        for _ in range(60)
    ]
    rows = [
        {"tweet_id": n, "text": text, "fetched_at": datetime.min}
        for n, text in enumerate([*texts, "#lonely", None])
    ]

    rows_by_tag = {
        row.hashtag: row
        for row in hashtag_communities(table(spark, "tweets", rows)).collect()
    }
    labels = [{rows_by_tag[tag].community for tag in topic} for topic in topics]
    assert all(len(label) == 1 for label in labels)
    assert len(set.union(*labels)) == len(topics)
    assert tuple(rows_by_tag["#lonely"]) == ("#lonely", "#lonely", 1, 1)


def test_communities_are_independent_of_short_set_threshold(spark, monkeypatch):
    rng = random.Random(8)
    texts = [
        " ".join(
            f"#{n % 3}x{k}"
            for k in rng.sample(range(40), rng.choice([2, 3, 4, 32, 33]))
        )
        for n in range(45)
    ]
    tweets = table(
        spark,
        "tweets",
        [
            {"tweet_id": n, "text": text, "fetched_at": datetime.min}
            for n, text in enumerate(texts)
        ],
    )
    results = []
    for threshold in (3, 32, 1000):
        monkeypatch.setattr(tag_sets, "SHORT_SET", threshold)
        results.append(sorted(hashtag_communities(tweets).collect()))
    assert results[0] == results[1] == results[2]


def test_communities_converge_to_local_modularity_optimum(spark):
    rng = random.Random(9)
    pairs = {
        tuple(sorted((a, (a + rng.randint(1, 8)) % 90)))
        for a in rng.choices(range(90), k=400)
    }
    edges_df = edges.to_bidirectional_edges(
        create_df(spark, "a int, b int, n int", [(*pair, 1) for pair in pairs])
    )
    degrees = edges_df.groupBy("src").count().toDF("node", "degree")
    _, sweeps = run_local_moves(
        edges.Edges(edges_df),
        degrees.join(find_communities(edges_df), "node"),
        2 * len(pairs),
        1.0,
    )
    assert sweeps == 0
