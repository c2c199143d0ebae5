"""Edge list utilities for iterative message passing."""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertalk.operators.joins import lookup_join
from tickertalk.session import IsolatedSession
from tickertalk.workspace import materialize

# Skew threshold: the maximum number of edges from one node that a single task should process.
HUB_EDGES = 1_000_000


class Edges:
    """A checkpointed edge list with `src` and `dst` columns."""

    def __init__(self, rows: DataFrame):
        self.rows = materialize(rows)
        self._has_hub = (
            not self.rows.groupBy("src")
            .count()
            .filter(F.col("count") > HUB_EDGES)
            .isEmpty()
        )

    def from_nodes(self, node_values: DataFrame, how: str = "inner") -> DataFrame:
        """Join each edge to its source's row in `node_values`, which must have one row per `node`.

        Values just aggregated by node reuse their partitioning, so each iteration costs one shuffle.
        If the graph has a hub, they are reshuffled so that Spark can split the skewed partition.
        """
        source_values = node_values.withColumnRenamed("node", "src")
        if self._has_hub:
            return lookup_join(self.rows, source_values, "src", how)
        return self.rows.join(source_values, "src", how)

    def send(self, node_values: DataFrame, agg_expr: Column) -> DataFrame:
        """Propagate `node_values` one hop, aggregate by destination `node` with `agg_expr` and checkpoint the result.

        Edges are partitioned and sorted by source once, and the result is already partitioned for the next
        iteration, so only partial aggregates are shuffled. A hub's edges are split instead, as in `from_nodes`.
        """
        node = F.col("dst").alias("node")
        if self._has_hub:
            return materialize(self.from_nodes(node_values).groupBy(node).agg(agg_expr))
        messages = self._by_source.join(
            node_values.withColumnRenamed("node", "src").hint("merge"), "src"
        )
        return self._keep_partitioned(messages.groupBy(node).agg(agg_expr))

    @cached_property
    def _by_source(self) -> DataFrame:
        return self._keep_partitioned(
            self.rows.repartition("src").sortWithinPartitions("src")
        )

    def _keep_partitioned(self, rows: DataFrame) -> DataFrame:
        return self._as_planned.hand_back(materialize(self._as_planned.take_over(rows)))

    @cached_property
    def _as_planned(self) -> IsolatedSession:
        """A session with AQE disabled, since checkpointing an adaptive plan loses partitioning and sort metadata."""
        return IsolatedSession(
            self.rows.sparkSession, {"spark.sql.adaptive.enabled": "false"}
        )


def to_bidirectional_edges(links: DataFrame) -> DataFrame:
    """Expand each undirected edge (`a`, `b`) of weight `n` into a directed edge (`src`, `dst`) in each direction."""
    return links.selectExpr("stack(2, a, b, b, a) AS (src, dst)", "n")


def relabel_nodes(rows: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Relabel the nodes in `column` using a mapping table of old and new IDs. Unmapped nodes are unchanged."""
    joined = lookup_join(rows, mapping.toDF(column, "_new_name"), column, "left")
    return joined.withColumn(column, F.coalesce("_new_name", column)).drop("_new_name")
