"""Self-join on MinHash bands to find nodes that share a bucket with a node of a different owner.

Nearly all buckets hold a single node, and a Spark row per entry would cost far more than its 20-byte payload.
Entries are therefore shuffled once, as arrays sharded by bucket, and each shard is sorted to find collisions.

Entries that already collide on the map side need not be co-located by bucket. They go together to a shard chosen by
the sender, and only two representatives go to the bucket's own shard. This keeps hot buckets from causing skew.
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tickertalk.llm.batches import owners, run_starts, lexicographic_argsort

ENTRIES_PER_SHARD = 1_000_000
BATCHES_PER_SENDER = 16


def find_bucket_collisions(banded: DataFrame, entries: int) -> DataFrame:
    """Return distinct colliding (`bucket`, `node`) rows from `node`, `owner` and `bands`, given `entries` total bands."""
    num_shards = entries // ENTRIES_PER_SHARD + 1

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while group := list(islice(batches, BATCHES_PER_SENDER)):
            bands, *node_columns = pa.Table.from_batches(group).columns
            sizes, buckets = (
                pc.list_value_length(bands).to_numpy(),
                pc.list_flatten(bands).to_numpy(),
            )
            nodes, node_owners = (
                column.to_numpy().repeat(sizes) for column in node_columns
            )
            local_collisions, representatives = _find_shared_buckets(
                buckets, node_owners
            )
            indices = np.append(np.arange(len(buckets)), representatives)
            shard_ids = buckets[indices] % num_shards
            shard_ids[local_collisions] = nodes[:1] % num_shards
            order = lexicographic_argsort(shard_ids)
            bounds, indices = (
                np.append(run_starts(shard_ids[order]), len(order)),
                indices[order],
            )
            lists = [
                pa.ListArray.from_arrays(bounds, column[indices])
                for column in (buckets, nodes, node_owners)
            ]
            yield pa.record_batch(
                [shard_ids[order[bounds[:-1]]], *lists],
                ["shard", "buckets", "nodes", "owners"],
            )

    def find_shard_collisions(shard: pa.Table) -> pa.Table:
        buckets, nodes, node_owners = (
            pc.list_flatten(column).to_numpy() for column in shard.columns[1:]
        )
        collisions, _ = _find_shared_buckets(buckets, node_owners)
        return pa.table({"bucket": buckets[collisions], "node": nodes[collisions]})

    schema = "shard long, buckets array<long>, nodes array<long>, owners array<int>"
    sharded = (
        banded.select("bands", "node", "owner")
        .mapInArrow(assign_shards, schema)
        .repartition(num_shards, "shard")
    )
    return (
        sharded.groupBy("shard")
        .applyInArrow(find_shard_collisions, "bucket long, node long")
        .distinct()
    )


def _find_shared_buckets(
    buckets: np.ndarray, node_owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of all entries in multi-owner buckets, and of two with different owners per such bucket."""
    order = np.argsort(buckets)
    runs = owners(np.append(run_starts(buckets[order]), len(order)))
    node_owners = node_owners[order]
    changes = np.flatnonzero(
        (runs[1:] == runs[:-1]) & (node_owners[1:] != node_owners[:-1])
    )
    is_shared = np.bincount(runs[changes], minlength=len(runs)) > 0
    first_changes = changes[run_starts(runs[changes])]
    return order[is_shared[runs]], order[np.append(first_changes, first_changes + 1)]
