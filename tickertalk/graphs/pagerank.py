"""PageRank over the user mention graph."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertalk.functions.text import extract_mentions
from tickertalk.graphs.edges import Edges
from tickertalk.operators.joins import lookup_join
from tickertalk.operators.totals import sum_by
from tickertalk.workspace import materialize, materialize_and_measure

STEPS_PER_PASS = 12


def mention_links(tweets: DataFrame) -> DataFrame:
    """Return lowercase `src` and `dst` for every mention; `dst` is null for tweets with no mentions."""
    return tweets.select(
        F.lower("username").alias("src"),
        F.explode_outer(extract_mentions("mentions")).alias("dst"),
    )


def pagerank(
    links: DataFrame, damping: float = 0.85, tolerance: float = 1e-8
) -> DataFrame:
    """Return `node`, `in_degree` and `pagerank`, with each rank accurate to the relative `tolerance`.

    Duplicate edges and self-loops are ignored. Dangling nodes distribute their rank evenly, so the ranks
    are the solution of x = 1 + Ax, normalised to sum to 1, where A is the damped transition matrix. The
    largest entry of the residual 1 + Ax - x bounds every rank's relative error. Each pass applies A to the
    residual several times, then takes the linear combination of those terms that minimises the residual
    (restarted GMRES, Saad and Schultz 1986). This needs far fewer steps than power iteration, and only the
    terms' inner products are collected to the driver.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"damping must be at least 0 and below 1, got {damping}")
    nodes, edges = _build_indexed_graph(links, damping)
    state = nodes.selectExpr("node", "0D AS x", "1D AS t0")
    use_gmres = True
    while True:
        terms, gram = _compute_krylov_terms(edges, state)
        coeffs = _solve_coefficients(gram)
        # Restarted GMRES can stall on long chains. Power iteration (all coefficients 1) is a safe fallback.
        use_gmres &= _residual_norm(
            coeffs, gram
        ) <= damping**STEPS_PER_PASS * np.sqrt(gram[0, 0])
        if not use_gmres:
            coeffs = np.ones(STEPS_PER_PASS)
        state = terms.selectExpr(
            "node",
            f"x + {_linear_combination_sql(coeffs)} AS x",
            f"{_linear_combination_sql(_residual_coefficients(coeffs))} AS t0",
        )
        max_residual, total_rank = state.agg(F.max(F.abs("t0")), F.sum("x")).first()
        if not max_residual or 2 * max_residual <= tolerance:
            ranks = state.select("node", (F.col("x") / total_rank).alias("pagerank"))
            return nodes.join(ranks, "node").selectExpr(
                "name AS node", "in_degree", "pagerank"
            )


def _build_indexed_graph(links: DataFrame, damping: float) -> tuple[DataFrame, Edges]:
    """Return the nodes and the weighted edges of A, using numeric IDs for faster sorts and shuffles."""
    distinct_links = materialize(
        links.selectExpr("src", "nullif(dst, src) AS dst").distinct()
    )
    degrees = sum_by(
        ["name"],
        distinct_links.selectExpr("src AS name", "int(dst IS NOT NULL) AS out_degree"),
        distinct_links.filter("dst IS NOT NULL").selectExpr(
            "dst AS name", "1 AS in_degree"
        ),
    )
    nodes = materialize(degrees.withColumn("node", F.monotonically_increasing_id()))
    with_src_id = lookup_join(
        distinct_links,
        nodes.selectExpr("name AS src", "node AS src_node", "out_degree"),
        "src",
    )
    weighted_edges = lookup_join(
        with_src_id, nodes.selectExpr("name AS dst", "node"), "dst"
    ).selectExpr("src_node AS src", "node AS dst", f"{damping}D / out_degree AS weight")
    return nodes, Edges(weighted_edges)


def _compute_krylov_terms(
    edges: Edges, state: DataFrame
) -> tuple[DataFrame, np.ndarray]:
    """Add the Krylov terms `t1` = A `t0`, `t2` = A `t1` and so on, and compute their Gram matrix.

    Each step propagates only the latest term along the edges; all terms are combined once, at the end.
    """
    term_dfs = [state]
    for step in range(STEPS_PER_PASS):
        next_term = F.expr(f"sum(weight * t{step}) AS t{step + 1}")
        term_dfs.append(edges.send(term_dfs[-1].select("node", f"t{step}"), next_term))
    state = sum_by(["node"], *term_dfs)

    rows, columns = np.triu_indices(STEPS_PER_PASS + 1)
    inner_products = {
        f"t{i}_t{j}": F.expr(f"coalesce(sum(t{i} * t{j}), 0D)")
        for i, j in zip(rows, columns)
    }
    terms, metrics = materialize_and_measure(state, **inner_products)
    gram = np.zeros((STEPS_PER_PASS + 1, STEPS_PER_PASS + 1))
    gram[rows, columns] = gram[columns, rows] = [
        metrics[name] for name in inner_products
    ]
    return terms, gram


def _residual_coefficients(coeffs: np.ndarray) -> np.ndarray:
    """Return the coefficients of the updated residual over the Krylov terms.

    Adding a term to x subtracts that term from the residual and adds the next one.
    """
    return np.append(1.0, coeffs) - np.append(coeffs, 0.0)


def _residual_norm(coeffs: np.ndarray, gram: np.ndarray) -> float:
    return np.sqrt(
        abs(_residual_coefficients(coeffs) @ gram @ _residual_coefficients(coeffs))
    )


def _solve_coefficients(gram: np.ndarray) -> np.ndarray:
    diff_matrix = np.eye(STEPS_PER_PASS, STEPS_PER_PASS + 1) - np.eye(
        STEPS_PER_PASS, STEPS_PER_PASS + 1, 1
    )
    return np.linalg.lstsq(
        diff_matrix @ gram @ diff_matrix.T, diff_matrix @ gram[:, 0], rcond=None
    )[0]


def _linear_combination_sql(coeffs: np.ndarray) -> str:
    return " + ".join(
        f"t{index} * {coeff!r}D" for index, coeff in enumerate(coeffs.tolist())
    )
