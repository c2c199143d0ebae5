from itertools import combinations, pairwise

from tests.llm.corpora import reference_connected_components
from tests.support import create_df, collect_tuples
from tickertalk.llm import linking


def test_finds_isolated_link_in_oversized_bucket(spark, monkeypatch):
    monkeypatch.setattr(linking, "BLOCK_ITEMS", 4)
    links = {*combinations(range(30), 2), (29, 31), (40, 77), (77, 99)}
    members_df = create_df(
        spark, "bucket long, node long, load int", [(1, node, 1) for node in range(100)]
    )
    tile_sizes = []

    def find_tile_links(tiles_df):
        tile_nodes = [row.nodes for row in tiles_df.collect()]
        tile_sizes.extend(map(len, tile_nodes))
        return create_df(
            spark,
            linking.LINK_SCHEMA,
            {pair for tile in tile_nodes for pair in combinations(tile, 2)} & links,
        )

    expected = reference_connected_components(
        {node for link in links for node in link}, links
    )
    assert (
        dict(
            collect_tuples(linking.SharedBuckets(members_df).clusters(find_tile_links))
        )
        == expected
    )
    assert max(tile_sizes) <= 20


def test_merges_connected_components_across_tasks(spark, rng, monkeypatch):
    monkeypatch.setattr(linking, "LINKS_PER_TASK", 50)
    nodes = rng.sample(range(-500, 500), 300)
    links = [*pairwise(nodes[:200]), *pairwise(nodes[200:])]
    assert dict(
        collect_tuples(
            linking.clusters_of(create_df(spark, linking.LINK_SCHEMA, links))
        )
    ) == reference_connected_components(nodes, links)
