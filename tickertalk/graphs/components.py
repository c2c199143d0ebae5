"""Connected components by iterative graph contraction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertalk.graphs.edges import relabel_nodes
from tickertalk.graphs.forests import find_roots
from tickertalk.operators.joins import lookup_join
from tickertalk.workspace import save_state, save_state_and_measure


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` with its `component` (the minimum node ID) and the component size (`members`).

    Edges between `src` and `dst` are undirected, and self-loops are ignored. Each node links to its smallest
    neighbour, and each resulting tree is contracted to one node. Two iterations at least halve the node count,
    so the number of iterations does not depend on the graph's diameter. High-degree nodes only pass through
    aggregations and joins whose skewed partitions can be split.
    """
    contractions: list[DataFrame] = []
    while True:
        canonical_edges = edges.filter("src != dst").selectExpr(
            "least(src, dst) AS src", "greatest(src, dst) AS dst"
        )
        edges, metrics = save_state_and_measure(
            canonical_edges.distinct(), edges=F.count("*")
        )
        if contractions and not metrics["edges"]:
            break
        endpoints = edges.selectExpr("explode(array(src, dst)) AS node", "src")
        contractions.append(
            find_roots(
                endpoints.groupBy("node").agg(F.min("src").alias("parent"))
            ).drop("distance")
        )
        edges = relabel_nodes(
            relabel_nodes(edges, "src", contractions[-1]), "dst", contractions[-1]
        )

    # Later contractions are smaller, so compose the mappings in reverse order.
    roots = contractions.pop()
    while contractions:
        roots = relabel_nodes(contractions.pop(), "root", roots)
    nodes = save_state(roots.withColumnRenamed("root", "component"))
    return lookup_join(
        nodes,
        nodes.groupBy("component").agg(F.count("*").alias("members")),
        "component",
    )
