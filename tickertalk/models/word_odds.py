"""A calibrated naive Bayes text classifier implemented with aggregations and joins.

The model is a table with one row per word, so the vocabulary size is unbounded and large documents,
such as a full day of text, are never collected into a single vector.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertalk.functions.numbers import total
from tickertalk.operators.joins import lookup_join
from tickertalk.workspace import materialize_and_measure


def classify(word_counts: DataFrame, shrinkage: float = 20.0) -> DataFrame:
    """Train on documents with a boolean `target` and predict the positive-class `probability` of unlabeled ones.

    `word_counts` has one row per document and `word`, with its count `n`; all other columns identify the
    document. An empty document has a null word. Each word is weighted by its log odds, smoothed towards
    neutral with `shrinkage` pseudo-counts. Training documents are scored leave-one-out, so probability
    calibration is fitted on scores that are effectively out-of-sample.
    """
    document_keys = [name for name in word_counts.columns if name not in ("word", "n")]
    model, token_totals = materialize_and_measure(
        word_counts.filter("target IS NOT NULL AND word IS NOT NULL")
        .groupBy("word")
        .agg(
            F.expr("sum(if(target, n, 0)) AS yes"),
            F.expr("sum(if(target, 0, n)) AS no"),
        ),
        yes=total("yes"),
        no=total("no"),
    )
    positive_rate = (token_totals["yes"] + 1) / (
        token_totals["yes"] + token_totals["no"] + 2
    )
    log_odds_sql = f"""
        log1p((yes - if(target, n, 0)) / {shrinkage * positive_rate}D)
        - log1p((no - if(NOT target, n, 0)) / {shrinkage * (1 - positive_rate)}D)"""
    scores, class_stats = materialize_and_measure(
        lookup_join(word_counts, model, "word", "left")
        .groupBy(*document_keys)
        .agg(
            F.expr(f"coalesce(sum(n * ({log_odds_sql})) / sqrt(sum(n)), 0D) AS score")
        ),
        **_moments("yes", "target"),
        **_moments("no", "NOT target"),
    )
    return (
        scores.filter("target IS NULL")
        .withColumn("probability", _calibrated(class_stats))
        .drop("target", "score")
    )


def _moments(prefix: str, condition: str) -> dict[str, Column]:
    score = f"if({condition}, score, NULL)"
    return {
        f"{prefix}_{moment}": F.expr(f"{moment}({score})")
        for moment in ("count", "mean", "var_pop")
    }


def _calibrated(class_stats: dict[str, float]) -> Column:
    """Return the posterior for two equal-variance Gaussian classes, or the base rate if scores are uninformative."""
    n_pos = class_stats["yes_count"]
    n_neg = class_stats["no_count"]
    log_odds = F.lit(math.log((n_pos + 1) / (n_neg + 1)))
    if n_pos and n_neg:
        variance = (
            n_pos * class_stats["yes_var_pop"] + n_neg * class_stats["no_var_pop"]
        ) / (n_pos + n_neg)
        mean_diff = class_stats["yes_mean"] - class_stats["no_mean"]
        if mean_diff > 0:
            # Regularize the variance with one pseudo-observation to avoid overconfidence on a few similar documents.
            slope = mean_diff / (variance + mean_diff**2 / (n_pos + n_neg))
            log_odds += (
                F.col("score") - (class_stats["no_mean"] + mean_diff / 2)
            ) * slope
    return 1 / (1 + F.exp(-log_odds))
