"""Parent-link traversal to arbitrary depth using pointer doubling.

Each iteration replaces a node's pointer with its target's pointer, so a chain of length d takes about
log2(d) iterations. Links may dangle or form cycles. Join keys become skewed as many nodes converge on one
ancestor; both sides of every join are plain shuffles, so Spark can split the skewed partitions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertalk.operators.joins import lookup_join
from tickertalk.operators.totals import sum_by, union_sources
from tickertalk.workspace import save_state, save_state_and_measure


def find_roots(links: DataFrame) -> DataFrame:
    """Return `node`, `root` and `distance` for rows of `node` and `parent`.

    A root is its own parent. Nodes that never reach a root are omitted. Most chains are short, so the
    unresolved nodes soon become few enough to broadcast, and resolved nodes then only need to be scanned.
    """
    state = links.selectExpr(
        "node",
        "parent AS root",
        "int(parent != node) AS distance",
        "parent = node AS settled",
    )
    resolved_dfs: list[DataFrame] = []
    prev_unresolved_count = None
    while True:
        state, metrics = save_state_and_measure(
            state, climbers=F.expr("count_if(NOT settled)")
        )
        resolved_dfs.append(state.filter("settled"))
        # Every acyclic chain loses an unresolved node per iteration, so no progress means only cycles remain.
        if metrics["climbers"] in (0, prev_unresolved_count):
            return union_sources(*resolved_dfs).drop("settled")
        prev_unresolved_count = metrics["climbers"]

        unresolved = state.filter("NOT settled")
        targets = union_sources(*resolved_dfs, unresolved).selectExpr(
            "node AS root", "struct(root, distance, settled) AS up"
        )
        # Rebalance to avoid writing one small file per task that scans resolved nodes.
        joined = lookup_join(unresolved, targets, "root").hint("rebalance", "node")
        state = joined.selectExpr(
            "node", "up.root", "distance + up.distance AS distance", "up.settled"
        )


def subtree_sums(nodes: DataFrame) -> DataFrame:
    """Sum each value column over every node and its descendants, given rows of `node`, `parent` and values.

    Before iteration k, a node holds the sums of nodes fewer than 2^k links below it and points 2^k links
    up. Propagating its sums along that pointer doubles the depth covered without enumerating ancestors.
    """
    value_columns = [name for name in nodes.columns if name not in ("node", "parent")]
    contributions: list[DataFrame] = []
    active = lookup_join(
        nodes, nodes.selectExpr("node AS parent"), "parent", "left_semi"
    )
    prev_active_count = None
    while True:
        active, metrics = save_state_and_measure(active, climbers=F.count("*"))
        if metrics["climbers"] in (0, prev_active_count):
            break
        prev_active_count = metrics["climbers"]
        contributions.append(active.selectExpr("parent AS node", *value_columns))

        with_ancestor = lookup_join(
            active, active.selectExpr("node AS parent", "parent AS above"), "parent"
        )
        grouped = union_sources(
            with_ancestor.drop("parent"), contributions[-1]
        ).groupBy("node")
        sum_exprs = (F.sum(name).alias(name) for name in value_columns)
        active = grouped.agg(F.max("above").alias("parent"), *sum_exprs).filter(
            "parent IS NOT NULL"
        )

    totals = sum_by(["node"], nodes.drop("parent"), *contributions)
    if not metrics["climbers"]:
        return totals
    unrooted = nodes.join(active, "node", "left_semi")
    return totals.join(active, "node", "left_anti").unionByName(
        _sums_with_cycles(unrooted, metrics["climbers"])
    )


def _sums_with_cycles(unrooted: DataFrame, node_count: int) -> DataFrame:
    """Compute `subtree_sums` for `node_count` nodes that all lie on a cycle or lead into one.

    Removing the cycle edges leaves ordinary trees. Each member of a cycle gets the total of all
    the trees rooted on that cycle.
    """
    cycles = _find_cycle_members(unrooted, node_count)
    trees = unrooted.join(cycles, "node", "left").withColumn(
        "parent", F.expr("if(cycle IS NULL, parent, NULL)")
    )
    sums = subtree_sums(save_state(trees.drop("cycle")))
    cycle_totals = sum_by(["cycle"], sums.join(cycles, "node").drop("node"))
    return sums.join(cycles, "node", "left_anti").unionByName(
        lookup_join(cycles, cycle_totals, "cycle").drop("cycle")
    )


def _find_cycle_members(unrooted: DataFrame, node_count: int) -> DataFrame:
    """Return `node` and `cycle` for nodes on a cycle, identifying each cycle by its smallest node.

    A walk of `node_count` links always ends on a cycle, and one that starts on it visits its smallest node.
    """
    walks = unrooted.selectExpr("node", "parent", "parent AS cycle")
    for _ in range(node_count.bit_length()):
        targets = walks.selectExpr("node AS parent", "struct(parent, cycle) AS up")
        walks = save_state(
            lookup_join(walks, targets, "parent").selectExpr(
                "node", "up.parent", "least(cycle, up.cycle) AS cycle"
            )
        )
    return save_state(
        walks.drop("parent").join(walks.selectExpr("parent AS node").distinct(), "node")
    )
