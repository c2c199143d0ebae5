"""Topic clustering using spherical k-means over hashed TF-IDF vectors.

Centroids are initialised by Ward clustering of a small sample, as in Buckshot (Cutting et al., 1992), which avoids
the poor local optima of random initialisation. Document frequencies and all k-means iterations use the full corpus.

Tasks run only built-in Spark expressions. The centroid table has at most one row per bucket, so it is broadcast.
Its weights are integers, so the sums and the resulting topics do not depend on partitioning.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertalk.llm.documents import unused_column_name, text
from tickertalk.workspace import ScratchTable

TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
MAX_CENTROID_WEIGHTS = 1 << 24
MAX_SEED_TEXTS = 2000

# Fixed-point scale factors for IDF values and normalised vector components.
IDF_UNITS, VECTOR_UNITS = 32, 1 << 24


@dataclass(frozen=True)
class TopicConfig:
    """Clustering settings: the topic `count` and the number of hash `buckets`, `seed_texts` and k-means `steps`."""

    count: int = 8
    buckets: int = 1 << 15
    seed_texts: int = 400
    steps: int = 1

    def __post_init__(self):
        if not 1 <= self.count <= self.seed_texts <= MAX_SEED_TEXTS or self.steps < 1:
            raise ValueError(
                f"need 1 <= count <= seed_texts <= {MAX_SEED_TEXTS}, and at least one step"
            )
        if not 1 <= self.count * self.buckets <= MAX_CENTROID_WEIGHTS:
            raise ValueError(
                f"count times buckets must be from 1 to {MAX_CENTROID_WEIGHTS}"
            )


def assign_topics(docs: DataFrame, config: TopicConfig = TopicConfig()) -> DataFrame:
    """Replace `text` with `n_terms` (the number of alphanumeric tokens) and a zero-based `topic`.

    All terms are used, after lowercasing. Null texts and texts without terms get a null topic, and ties go to the
    lowest topic. Duplicate rows are kept, counted separately and assigned the same topic. Empty input returns no rows.
    """
    row_col = unused_column_name(docs, "_row")
    terms_col = unused_column_name(docs, "_terms")
    words = F.regexp_extract_all(F.lower(text()), F.lit(TERM_PATTERN), 0)
    hashed_terms = F.transform(
        words, lambda word: F.pmod(F.hash(word), F.lit(config.buckets))
    )
    tokenized = (
        docs.drop("topic")
        .withColumns(
            {row_col: F.monotonically_increasing_id(), terms_col: hashed_terms}
        )
        .drop("text")
    )
    with ScratchTable(
        tokenized.withColumn("n_terms", F.size(terms_col)), texts=F.count("*")
    ) as corpus:
        doc_terms = corpus.rows.select(row_col, terms_col).toDF("row", "terms")
        idf = ScratchTable(_compute_idf(doc_terms, corpus.measured["texts"])).rows
        centroids = _compute_centroids(
            _cluster_seed_texts(doc_terms, idf, config), idf, config.count
        )
        for _ in range(config.steps):
            members = doc_terms.join(
                _assign_nearest_centroid(doc_terms, centroids, config.count), "row"
            )
            centroids = _compute_centroids(members, idf, config.count)
        assignments = _assign_nearest_centroid(
            doc_terms, centroids, config.count
        ).select(F.col("row").alias(row_col), "topic")
        return ScratchTable(
            corpus.rows.drop(terms_col).join(assignments, row_col, "left").drop(row_col)
        ).rows


def _compute_idf(doc_terms: DataFrame, num_docs: int) -> DataFrame:
    """Return each `term` with its fixed-point `idf`, which is at least 1."""
    doc_freqs = (
        doc_terms.select(F.explode(F.array_distinct("terms")).alias("term"))
        .groupBy("term")
        .count()
    )
    return doc_freqs.select(
        "term", F.ceil(IDF_UNITS * F.ln((num_docs + 1) / F.col("count"))).alias("idf")
    )


def _assign_nearest_centroid(
    doc_terms: DataFrame, centroids: DataFrame, num_topics: int
) -> DataFrame:
    """Return the nearest `topic` by cosine similarity and the TF-IDF L1 norm (`mass`) for each `row` with terms."""
    tokens = doc_terms.select("row", F.explode("terms").alias("term")).join(
        F.broadcast(centroids), "term"
    )
    dot_products = F.array(*(F.sum(f"pull_{topic}") for topic in range(num_topics)))
    scores = tokens.groupBy("row").agg(
        dot_products.alias("products"), F.sum("idf").alias("mass")
    )
    return scores.selectExpr(
        "row", "int(array_position(products, array_max(products))) - 1 AS topic", "mass"
    )


def _compute_centroids(
    members: DataFrame, idf: DataFrame, num_topics: int
) -> DataFrame:
    """Return each `term`, its `idf` and its per-occurrence contribution to the dot product with each unit centroid."""
    tokens = members.selectExpr(
        "topic", f"ceil({VECTOR_UNITS} / mass) AS share", "explode(terms) AS term"
    )
    term_sums = tokens.groupBy("term").agg(
        *(
            F.expr(f"sum(if(topic = {topic}, share, 0)) AS s{topic}")
            for topic in range(num_topics)
        )
    )
    components = {
        f"c{topic}": F.expr(f"double(idf) * ifnull(s{topic}, 0)")
        for topic in range(num_topics)
    }
    squared_norms = {name: F.sum(F.col(name) * F.col(name)) for name in components}
    centroids = ScratchTable(
        idf.join(term_sums, "term", "left").withColumns(components), **squared_norms
    )
    norms = [math.sqrt(centroids.measured[name] or 1) for name in components]
    weights = (
        F.col("idf") * F.ceil(F.col(name) * (VECTOR_UNITS / norm))
        for name, norm in zip(components, norms)
    )
    return centroids.rows.select(
        "term",
        "idf",
        *(weight.alias(f"pull_{topic}") for topic, weight in enumerate(weights)),
    )


def _cluster_seed_texts(
    doc_terms: DataFrame, idf: DataFrame, config: TopicConfig
) -> DataFrame:
    """Cluster the `seed_texts` distinct texts with the lowest hashes and return their `terms`, `topic` and `mass`."""
    distinct_docs = (
        doc_terms.filter("size(terms) > 0")
        .groupBy(F.xxhash64("terms").alias("draw"))
        .agg(F.min("row"))
    )
    row_ids = [
        row_id for _, row_id in distinct_docs.orderBy("draw").take(config.seed_texts)
    ]
    ids_sql = ", ".join(f"{row_id}L" for row_id in row_ids) or "-1L"
    sample = doc_terms.filter(f"row IN ({ids_sql})").selectExpr(
        f"array_position(array({ids_sql}), row) - 1 AS seed", "terms"
    )
    seeds = ScratchTable(sample.repartition(1)).rows

    tokens = seeds.select("seed", F.explode("terms").alias("term")).join(
        F.broadcast(idf), "term"
    )
    vectors = tokens.groupBy("seed", "term").agg(
        F.sum("idf").cast("double").alias("weight")
    )
    pairs = vectors.join(vectors.toDF("other", "term", "other_weight"), "term").filter(
        "seed <= other"
    )
    dot_products = np.zeros((len(row_ids), len(row_ids)))
    for seed, other, product in (
        pairs.groupBy("seed", "other")
        .agg(F.expr("sum(weight * other_weight)"))
        .collect()
    ):
        dot_products[seed, other] = dot_products[other, seed] = product

    norms = np.sqrt(dot_products.diagonal())
    labels_sql = ", ".join(
        map(str, ward_clusters(1 - dot_products / np.outer(norms, norms), config.count))
    )
    l1_norms = vectors.groupBy("seed").agg(F.sum("weight").alias("mass"))
    return seeds.join(l1_norms, "seed").withColumn(
        "topic", F.expr(f"array({labels_sql or 0})[int(seed)]")
    )


def ward_clusters(squared_distances: np.ndarray, num_clusters: int) -> np.ndarray:
    """Return labels for at most `num_clusters` clusters, using agglomerative clustering with Ward linkage."""
    costs = squared_distances + np.diag(np.full(len(squared_distances), np.inf))
    labels = np.arange(len(costs))
    sizes = np.ones(len(costs))
    for _ in range(len(costs) - num_clusters):
        dst, src = np.unravel_index(costs.argmin(), costs.shape)
        merged = (
            (sizes + sizes[dst]) * costs[dst]
            + (sizes + sizes[src]) * costs[src]
            - sizes * costs[dst, src]
        )
        costs[dst] = costs[:, dst] = merged / (sizes + sizes[dst] + sizes[src])
        costs[src] = costs[:, src] = np.inf
        sizes[dst] += sizes[src]
        labels[labels == src] = dst
    return np.unique(labels, return_inverse=True)[1]
