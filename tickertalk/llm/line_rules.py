"""Quality rules for repetition within a document and boilerplate lines shared across a host's documents.

Uses only built-in Spark expressions, so no Python runs on the executors.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertalk.llm.documents import (
    WORD,
    left_join_on_key,
    bind,
    document_key,
    hint_shuffle_hash,
    unused_column_name,
    text,
    words,
)
from tickertalk.operators.joins import lookup_join
from tickertalk.workspace import ScratchTable

SYMBOL_PATTERN = r"[#*$%&|<>]"
WINDOW_WORDS = 5
STATISTICS_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


@dataclass(frozen=True)
class LineThresholds:
    """Thresholds for removing boilerplate lines and flagging documents with too little remaining text.

    A line is removed if it appears in more than `max_documents` of its host's documents, or in more than
    `max_share` of them and at least `min_documents`. A document with removed lines is flagged `depleted` if
    fewer than `min_kept_chars` characters, or less than `min_kept_share` of its characters, remain.
    """

    max_documents: int = 20
    max_share: float = 0.1
    min_documents: int = 5
    min_kept_chars: int = 40
    min_kept_share: float = 0.3


def text_statistics(
    docs: DataFrame, min_words: int = 10, max_repeat_percent: int = 20
) -> DataFrame:
    """Add text statistics and a `base_failed` flag for rows with too few words or too many repeated words.

    The statistics are `n_words`, `word_chars` (code points in words), `n_symbols`, `n_dup_lines` (lines containing a
    word that duplicate an earlier line) and `n_repeat_words` (words covered by 5-grams that occur more than once).
    All are 0 for a null or empty text.
    """
    lines = F.filter(F.split(text(), "\n"), lambda line: line.rlike(WORD))

    def compute_stats(tokens: Column) -> Column:
        values = (
            F.size(tokens),
            F.length(F.array_join(tokens, "")),
            F.regexp_count(text(), F.lit(SYMBOL_PATTERN)),
            bind(lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))),
            _count_repeated_words(tokens),
        )
        return F.struct(
            *(
                value.cast("long").alias(name)
                for name, value in zip(STATISTICS_COLUMNS, values)
            )
        )

    # A generator is evaluated once per row, however many filters and projections use its columns.
    stats_df = docs.drop(*STATISTICS_COLUMNS).select(
        "*", F.inline_outer(F.transform(F.array(words(text())), compute_stats))
    )
    too_repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * F.col(
        "n_words"
    )
    return stats_df.withColumn(
        "base_failed", (F.col("n_words") < min_words) | too_repetitive
    )


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by duplicate n-grams, found by sorting n-gram hashes and comparing neighbours."""

    def find_duplicate_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            prev_digest, next_digest = (
                F.get(ngrams, index + offset).digest for offset in (-1, 1)
            )
            return (ngram.digest == prev_digest) | (ngram.digest == next_digest)

        return F.sort_array(F.filter(ngrams, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(start - F.get(starts, i - 1), F.lit(WINDOW_WORDS)),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    def count_from_digests(digests: Column) -> Column:
        ngrams = F.transform(
            digests,
            lambda digest, i: F.struct(digest.alias("digest"), i.alias("start")),
        )
        all_unique = F.size(F.array_distinct(digests)) == F.size(digests)
        return F.when(all_unique, 0).otherwise(
            bind(bind(F.sort_array(ngrams), find_duplicate_starts), count_covered_words)
        )

    starts = F.sequence(F.lit(0), F.size(tokens) - WINDOW_WORDS)
    digests = F.transform(
        starts,
        lambda start: F.xxhash64(
            *(tokens[start + offset] for offset in range(WINDOW_WORDS))
        ),
    )
    return F.when(
        F.size(tokens) > WINDOW_WORDS, bind(digests, count_from_digests)
    ).otherwise(0)


def line_digest(line: Column) -> Column:
    """Hash a line, ignoring case, whitespace, numeric values and punctuation (except in punctuation-only lines)."""

    def fall_back_to_punctuation(normalised: Column) -> Column:
        return F.when(
            normalised == "", F.regexp_replace(line, r"[\s\p{Z}]+", "")
        ).otherwise(normalised)

    normalised = F.regexp_replace(
        F.regexp_replace(F.lower(line), r"[\s\p{Z}\p{P}]+", ""), r"\p{Nd}+", "0"
    )
    return F.xxhash64(bind(normalised, fall_back_to_punctuation))


def remove_frequent_lines(
    docs: DataFrame, host_col: str = "source", limits: LineThresholds = LineThresholds()
) -> DataFrame:
    """Remove boilerplate lines, adding `clean_text`, `n_removed_lines`, `n_removed_chars` and `depleted` to every row.

    Lines are counted once per document, and rows with the same id and text count as one document. Rows with a null
    host are grouped together. Blank lines and null texts are preserved, and a document with no removed lines is
    never `depleted`. A line exactly at a maximum is kept. Empty input returns no rows. Each text must fit in a
    task's memory, and is shuffled once.
    """
    return _apply_removals(docs, host_col, _find_removals(docs, host_col, limits))


def _page_key(host_col: str) -> Column:
    return F.struct(F.xxhash64(host_col).alias("host"), document_key().alias("doc"))


def _find_removals(docs: DataFrame, host_col: str, limits: LineThresholds) -> DataFrame:
    """Return each affected page's `key` and a `removal` struct of line indices, character count and `depleted` flag."""

    def build_line_metadata(line: Column, index: Column) -> Column:
        digest = F.when(line.rlike(WORD), line_digest(line))
        return F.struct(
            digest.alias("line"), index.alias("index"), F.length(line).alias("chars")
        )

    columns = _page_key(host_col).alias("key"), F.transform(
        F.split(text(), "\n"), build_line_metadata
    ).alias("lines")
    with ScratchTable(docs.select(*columns).distinct()) as pages:
        with_totals_df = pages.rows.withColumn(
            "all_chars", F.expr("aggregate(lines.chars, 0L, (sum, n) -> sum + n)")
        )
        lines_df = with_totals_df.selectExpr(
            "key", "key.host", "all_chars", "inline(lines)"
        )
        removed_df = lookup_join(
            lines_df, _frequent_lines(pages.rows, limits), ["host", "line"], "left_semi"
        )
        min_remaining_chars = F.greatest(
            F.lit(limits.min_kept_chars), limits.min_kept_share * F.col("all_chars")
        )
        removal = F.struct(
            F.collect_list("index").alias("gone"),
            F.sum("chars").alias("lost"),
            (F.col("all_chars") - F.sum("chars") < min_remaining_chars).alias(
                "depleted"
            ),
        )
        return ScratchTable(
            removed_df.groupBy("key", "all_chars")
            .agg(removal.alias("removal"))
            .drop("all_chars")
        ).rows


def _apply_removals(
    docs: DataFrame, host_col: str, removals_df: DataFrame
) -> DataFrame:
    temp_col = unused_column_name(docs, "_removal")
    removal = F.col(temp_col)

    def join_remaining_lines(all_lines: Column) -> Column:
        indices = F.array_except(
            F.sequence(F.lit(0), F.size(all_lines) - 1), removal.gone
        )
        return F.array_join(F.transform(indices, lambda index: all_lines[index]), "\n")

    output_columns = {
        "clean_text": F.when(removal.isNull(), F.col("text")).otherwise(
            bind(F.split(text(), "\n"), join_remaining_lines)
        ),
        "n_removed_lines": F.coalesce(F.array_size(removal.gone), F.lit(0)).cast(
            "long"
        ),
        "n_removed_chars": F.coalesce(removal.lost, F.lit(0)),
        "depleted": F.coalesce(removal.depleted, F.lit(False)),
    }
    return (
        left_join_on_key(
            docs,
            _page_key(host_col),
            hint_shuffle_hash(removals_df).toDF("key", temp_col),
        )
        .withColumns(output_columns)
        .drop(temp_col)
    )


def _frequent_lines(pages_df: DataFrame, limits: LineThresholds) -> DataFrame:
    """Return the (`host`, `line`) pairs that exceed the frequency thresholds.

    Lines are deduplicated per page, so a plain count gives the document frequency and allows map-side aggregation.
    """
    lines_df = pages_df.selectExpr(
        "key.host", "explode(array_distinct(array_compact(lines.line))) AS line"
    )
    counts_df = lines_df.groupBy("host", "line").agg(F.count("*").alias("n"))
    counts_df = counts_df.filter(
        F.col("n") >= min(limits.min_documents, limits.max_documents + 1)
    )
    with_totals_df = lookup_join(
        counts_df, pages_df.groupBy("key.host").agg(F.count("*").alias("pages")), "host"
    )
    is_frequent = (F.col("n") > limits.max_documents) | (
        F.col("n") > limits.max_share * F.col("pages")
    )
    return with_totals_df.filter(is_frequent).select("host", "line")


def apply_quality_rules(
    docs: DataFrame, host_col: str = "source", limits: LineThresholds = LineThresholds()
) -> DataFrame:
    """Add the `text_statistics` and `remove_frequent_lines` columns, and a `kept` flag for rows that pass both."""
    assessed_df = _apply_removals(
        text_statistics(docs), host_col, _find_removals(docs, host_col, limits)
    )
    return assessed_df.withColumn("kept", F.expr("NOT base_failed AND NOT depleted"))
