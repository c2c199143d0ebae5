"""Segmentation of forum authors by volume and breadth of activity."""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertalk.functions.times import epoch_day
from tickertalk.operators.fetches import get_latest_fetch
from tickertalk.operators.totals import union_sources
from tickertalk.workspace import materialize, materialize_and_measure

PROFILE_COLUMNS = ["posts", "comments", "active_days", "subs"]
MAX_ITERATIONS = 300
SEEDS = range(10)


def author_profiles(post_fetches: DataFrame, comment_fetches: DataFrame) -> DataFrame:
    """Count posts, comments, distinct active days and distinct subs for each non-null author."""
    columns = ["author", "sub", epoch_day("created").alias("day")]
    messages = union_sources(
        get_latest_fetch(post_fetches, "post_id", *columns),
        get_latest_fetch(comment_fetches, "comment_id", *columns),
    )
    return (
        messages.filter("author IS NOT NULL")
        .groupBy("author")
        .agg(
            F.expr("count(post_id) AS posts"),
            F.expr("count(comment_id) AS comments"),
            F.expr("count(DISTINCT day) AS active_days"),
            F.expr("count(DISTINCT sub) AS subs"),
        )
    )


def segment_authors(profiles: DataFrame, num_segments: int = 5) -> DataFrame:
    """Add a `segment` using k-means on log-transformed profiles, numbered from 0 in order of increasing activity.

    Many authors have identical profiles, so only distinct profiles are clustered, weighted by author count.
    """
    features = array_to_vector(F.array(*map(F.log1p, PROFILE_COLUMNS)))
    profiles = materialize(profiles)
    distinct_profiles, stats = materialize_and_measure(
        profiles.groupBy(*PROFILE_COLUMNS).count().orderBy(*PROFILE_COLUMNS),
        n=F.count("*"),
    )
    if stats["n"] < 2:
        return profiles.withColumn("segment", F.lit(0))

    kmeans = KMeans(
        k=min(num_segments, stats["n"]),
        weightCol="count",
        maxIter=MAX_ITERATIONS,
        predictionCol="cluster",
    )
    # A poor initialisation can fail to converge or leave a cluster empty; if so, retry with the next seed.
    for seed in SEEDS:
        model = kmeans.setSeed(seed).fit(
            distinct_profiles.withColumn("features", features)
        )
        converged = model.summary.numIter < MAX_ITERATIONS
        if converged and all(model.summary.clusterSizes):
            break
    if not converged:
        raise RuntimeError(
            f"the segments still moved after {MAX_ITERATIONS} iterations"
        )

    activity_ranks = np.sum(model.clusterCenters(), axis=1).argsort().argsort().tolist()
    clustered = model.transform(profiles.withColumn("features", features))
    return clustered.select(
        *profiles.columns, F.get(F.lit(activity_ranks), "cluster").alias("segment")
    )
