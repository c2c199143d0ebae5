"""Size-bounded stratified sampling of labelled texts for classifier training."""

from collections import Counter
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertalk.functions import ColumnOrName, as_column
from tickertalk.operators.joins import lookup_join
from tickertalk.workspace import ScratchTable


class Example(NamedTuple):
    """A full text, its label, and its sample weight (the number of rows of its class that it represents)."""

    text: str
    label: Any
    weight: float


def text_hash() -> Column:
    """Return the `text_hash` column, used as a sampling key and to join labels without shuffling the text."""
    return F.xxhash64(F.col("text").cast("string")).alias("text_hash")


def sample_labelled_examples(
    docs: DataFrame,
    max_rows: int,
    max_bytes: int,
    labels_df: DataFrame | None = None,
    stratify_by: ColumnOrName = "label",
) -> list[Example]:
    """Sample up to `max_rows` distinct (`text`, `label`) rows, totalling at most `max_bytes`, in random order.

    Classes are defined by `stratify_by`, a function of the label, and sampled round-robin so that rare and frequent
    ones are balanced. If there are more than `max_rows` classes, the most frequent get one row each. Rows are selected
    by text hash, so the sample is independent of ids and partitioning. Rows with a null text or label are skipped.

    If given, `labels_df` supplies `label` instead, joined on `doc_id` or `text_hash` without shuffling the text.
    """
    hashed_df = docs.filter("text IS NOT NULL").select(
        "*", text_hash(), F.octet_length("text").alias("bytes")
    )
    if labels_df is None:
        labelled_df = hashed_df
    else:
        labelled_df = lookup_join(
            hashed_df.drop("text"),
            labels_df.distinct(),
            labels_df.drop("label").columns,
        )
    entries_df = (
        labelled_df.filter("label IS NOT NULL")
        .select("label", "text_hash", "bytes")
        .distinct()
    )
    with ScratchTable(entries_df.withColumn("class", as_column(stratify_by))) as index:
        class_counts_df = (
            index.rows.groupBy("class")
            .count()
            .orderBy(F.desc("count"), "class")
            .limit(max_rows)
        )
        with ScratchTable(class_counts_df, classes=F.count("*")) as top_classes:
            quota = max_rows // max(top_classes.measured["classes"], 1)
            # Oversample each class by a factor of two so that it almost certainly fills its quota.
            is_sampled = F.col("text_hash") / 2.0**64 + 0.5 <= (
                2 * quota + 20
            ) / F.col("count")
            sampled_df = index.rows.join(F.broadcast(top_classes.rows), "class").filter(
                is_sampled
            )
            candidates = sampled_df.select(
                "text_hash", "class", "label", "bytes", "count"
            ).collect()

    ranked, seen_counts = [], Counter()
    for candidate in sorted(candidates):
        ranked.append((seen_counts[candidate["class"]], *candidate))
        seen_counts[candidate["class"]] += 1
    selected, selected_counts = [], Counter()
    for rank, digest, stratum, label, num_bytes, count in sorted(ranked):
        if rank < quota and num_bytes <= max_bytes:
            selected.append((digest, stratum, label, count))
            selected_counts[stratum] += 1
            max_bytes -= num_bytes

    # The IN list contains at most `max_rows` literals.
    selected_df = hashed_df.filter(
        f"text_hash IN ({', '.join(f'{digest}L' for digest, *_ in selected) or 'NULL'})"
    )
    texts = dict(selected_df.select("text_hash", "text").distinct().collect())
    return [
        Example(texts[digest], label, count / selected_counts[stratum])
        for digest, stratum, label, count in selected
    ]
