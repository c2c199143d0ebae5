"""Prefix filtering for Jaccard similarity joins, with no false negatives (Xiao et al., 2008).

Shingles are ordered from rarest to most frequent. At the first shingle two similar sets share, both must have
enough shingles remaining to reach the required overlap. Texts generated from one template have their unique
shingles first, and too few remain once the template's are reached, so they are pruned without being compared.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertalk.llm.linking import clusters_of
from tickertalk.operators.joins import lookup_join
from tickertalk.workspace import ScratchTable


def cluster_by_prefix(sets_df: DataFrame, threshold: float) -> DataFrame:
    """Return `node` and `cluster` such that any two similar sets share a cluster. Pruned nodes are omitted.

    `sets_df` has one row per `node`, with its distinct `shingles` and a `block` of bounded size. Each shingle is
    counted and looked up once per block, so the more a block's sets overlap, the less data is shuffled.
    """
    with ScratchTable(
        sets_df.groupBy("block").agg(
            F.expr("collect_list(struct(node, shingles)) AS sets")
        )
    ) as blocks:
        counts_df = blocks.rows.selectExpr(
            "block", "flatten(sets.shingles) AS shingles"
        )
        counts_df = counts_df.mapInArrow(
            _count_shingles, "block long, shingle long, n long"
        )
        totals_df = (
            counts_df.groupBy("shingle")
            .agg(F.sum("n").alias("total"))
            .filter("total > 1")
        )
        frequent_first = F.expr(
            "sort_array(collect_list(struct(total, shingle)), false).shingle AS common"
        )
        ordered_df = blocks.rows.join(
            lookup_join(counts_df, totals_df, "shingle")
            .groupBy("block")
            .agg(frequent_first),
            "block",
        )

        # A shingle's position from the most frequent end equals the number of shingles remaining, including itself.
        members_df = ordered_df.selectExpr("inline(sets)", "common").selectExpr(
            "node",
            "size(shingles) AS size",
            f"greatest(ceil({threshold} * size - 1e-6), 1) AS least_left",
            "array_intersect(common, shingles) AS common",
        )
        rarest_df = members_df.selectExpr(
            "*", "posexplode(slice(common, int(least_left), size)) AS (place, shingle)"
        )
        # Size of the largest set for which the remaining shingles could still provide enough overlap.
        max_size_expr = (
            f"(least_left + place) * (1 + 1 / {threshold}D) - size + 1e-6 AS room"
        )
        prefixes = ScratchTable(
            rarest_df.selectExpr("node", "size", "shingle", max_size_expr)
        )
    with prefixes:
        smallest_df = prefixes.rows.groupBy("shingle").agg(
            F.min(F.struct("size", "node")).alias("least")
        )
        candidates_df = lookup_join(prefixes.rows, smallest_df, "shingle").filter(
            "room >= least.size AND node != least.node"
        )
        return clusters_of(
            candidates_df.selectExpr("node", "least.node AS root").distinct()
        )


def _count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block, block_shingles in zip(batch["block"].to_pylist(), batch["shingles"]):
            shingles, counts = np.unique(
                block_shingles.values.to_numpy(), return_counts=True
            )
            yield pa.record_batch(
                {"block": np.full(len(counts), block), "shingle": shingles, "n": counts}
            )
