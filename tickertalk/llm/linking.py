"""Cluster items that share buckets without materialising all candidate pairs.

Each bucket is split into blocks of bounded load. A task compares the items in a *tile* (one or two blocks) and
emits only enough edges to connect the similar ones.

The first pass compares items within blocks, each of which includes its bucket's lowest-load item. Blocks are assigned
independently per bucket, so this already connects most of a large group of near-duplicates. The second pass handles
multi-block buckets, comparing each item outside the bucket's largest cluster with all other items. Pairs within
that cluster are already connected, so the result is identical to an all-pairs comparison within each bucket.
"""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertalk.graphs.components import connected_components
from tickertalk.graphs.edges import relabel_nodes
from tickertalk.operators.joins import lookup_join
from tickertalk.workspace import ScratchTable

LINK_SCHEMA = "node long, root long"

# Maximum number of items per block, and of edges that a task contracts at once.
BLOCK_ITEMS = 512
LINKS_PER_TASK = 500_000

Pairs = Iterable[tuple[np.ndarray, np.ndarray]]


class SharedBuckets(ScratchTable):
    """A scratch table of the `members_df` rows whose bucket has more than one member.

    `members_df` has distinct rows with integer `bucket` and `node` columns and a `load` weight. An item with load 3
    counts as three items towards the block size.
    """

    def __init__(self, members_df: DataFrame):
        members_df = members_df.withColumn(
            "load", F.least("load", F.lit(max(BLOCK_ITEMS // 2, 1)))
        )
        sizes_df = members_df.groupBy("bucket").agg(
            F.count("*").alias("items"), F.sum("load").alias("total")
        )
        shared_df = lookup_join(
            members_df, sizes_df.filter("items > 1").drop("items"), "bucket"
        )
        super().__init__(shared_df, crowded=F.count_if(F.col("total") > BLOCK_ITEMS))

    def clusters(self, link_tiles: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Return `node` and `cluster` (the cluster's minimum node id) for every node linked to another.

        `link_tiles` maps rows with a `nodes` array to edges in `LINK_SCHEMA`.
        """
        blocks_df = self.rows.selectExpr("bucket", "node", f"{_block('total')} AS tile")
        if not self.measured["crowded"]:
            return clusters_of(link_tiles(_build_tiles(blocks_df)))
        oversized_df = self.rows.filter(F.col("total") > BLOCK_ITEMS)
        min_load_df = oversized_df.groupBy("bucket", "total").agg(
            F.expr("min(struct(load, node)).node AS node")
        )
        hubs_df = min_load_df.selectExpr(
            "bucket",
            "node",
            f"explode(sequence(0, {_block_count_sql('total')} - 1)) AS tile",
        )
        clusters_df = clusters_of(link_tiles(_build_tiles(blocks_df.union(hubs_df))))
        with ScratchTable(
            relabel_nodes(
                oversized_df.withColumn("cluster", F.col("node")),
                "cluster",
                clusters_df,
            )
        ) as labelled:
            return clusters_of(
                link_tiles(_build_tiles(_build_unmatched_tiles(labelled.rows))).union(
                    clusters_df
                )
            )


def _block_count_sql(load_sql: str) -> str:
    return f"ceil(({load_sql}) / {BLOCK_ITEMS})"


def _block(load_sql: str) -> str:
    return f"pmod(xxhash64(bucket, node), {_block_count_sql(load_sql)})"


def _build_tiles(assignments_df: DataFrame) -> DataFrame:
    """Group nodes into tiles and deduplicate them, since the same few items often share many buckets."""
    tiles_df = assignments_df.groupBy("bucket", "tile").agg(
        F.sort_array(F.collect_set("node")).alias("nodes")
    )
    return tiles_df.select("nodes").filter("size(nodes) > 1").distinct()


def _build_unmatched_tiles(members_df: DataFrame) -> DataFrame:
    """Number the blocks outside each bucket's largest cluster first, and pair each with every block in the bucket."""
    loads_df = members_df.groupBy("bucket", "cluster").agg(F.sum("load").alias("load"))
    largest_df = loads_df.groupBy("bucket").agg(
        F.max(F.struct("load", "cluster")).alias("main")
    )
    num_unmatched_blocks = _block_count_sql("total - main.load")
    blocks_df = (
        lookup_join(members_df, largest_df, "bucket")
        .filter("main.load < total")
        .selectExpr(
            "bucket",
            "node",
            f"if(cluster = main.cluster, {num_unmatched_blocks} + {_block('main.load')}, {_block('total - main.load')}) AS own",
            f"explode(sequence(0, {num_unmatched_blocks} + if(cluster = main.cluster, 0, {_block_count_sql('main.load')}) - 1)) AS other",
        )
    )
    return blocks_df.selectExpr(
        "bucket",
        "node",
        "shiftleft(least(own, other), 32) + greatest(own, other) AS tile",
    )


def clusters_of(links: DataFrame) -> DataFrame:
    """Return `node` and `cluster` for the connected components of edges in `LINK_SCHEMA`.

    Each task contracts a bounded partition of the edges. A node that is assigned several roots connects
    them, and the much smaller graph of those roots is then contracted with joins.
    """
    with ScratchTable(links, links=F.count("*")) as links_table:
        num_partitions = max(
            math.ceil(links_table.measured["links"] / LINKS_PER_TASK), 1
        )
        local_roots = ScratchTable(
            links_table.rows.repartition(num_partitions).mapInArrow(
                _contract_batches, LINK_SCHEMA
            )
        )
    with local_roots:
        root_bounds_df = local_roots.rows.groupBy("node").agg(
            F.min("root").alias("cluster"), F.max("root").alias("other")
        )
        nodes = ScratchTable(
            root_bounds_df, joints=F.expr("count_if(cluster != other)")
        )
        clusters_df = nodes.rows.drop("other")
        if not nodes.measured["joints"]:
            return clusters_df
        root_edges_df = lookup_join(local_roots.rows, clusters_df, "node").selectExpr(
            "root AS src", "cluster AS dst"
        )
        with nodes:
            return ScratchTable(
                relabel_nodes(
                    clusters_df,
                    "cluster",
                    connected_components(root_edges_df).drop("members"),
                )
            ).rows


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return spanning_links(
        (batch.column(0).to_numpy(), batch.column(1).to_numpy()) for batch in batches
    )


def spanning_links(pairs: Pairs) -> Iterator[pa.RecordBatch]:
    """Yield batches of edges in `LINK_SCHEMA` with the same connectivity as `pairs`.

    Within each batch, every node is linked to the minimum node id that it can reach.
    """
    buffer, count = [], 0
    for left, right in pairs:
        if len(left):
            buffer.append(np.stack([left, right]))
            count += len(left)
        if count >= LINKS_PER_TASK:
            yield _contract(np.hstack(buffer))
            buffer, count = [], 0
    if buffer:
        yield _contract(np.hstack(buffer))


def _contract(edges: np.ndarray) -> pa.RecordBatch:
    nodes, node_indices = np.unique(edges.ravel(), return_inverse=True)
    left, right = node_indices.reshape(2, -1)
    roots = np.arange(len(nodes))
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        unmerged = roots[left] != roots[right]
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
    return pa.record_batch({"node": nodes, "root": nodes[roots]})
