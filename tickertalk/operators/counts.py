"""Token frequencies. Map-side partial aggregation prevents very frequent tokens from causing skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertalk.functions.text import extract_hashtags, normalized_words, split_verbatim
from tickertalk.sources.parsed import ParseResult


def count_tokens(
    df: DataFrame, tokens: Column, output_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Explode the `tokens` array into `output_col` and count each token's occurrences as `n` per `by` group."""
    return (
        df.select(*by, F.explode(tokens).alias(output_col))
        .groupBy(*by, output_col)
        .agg(F.count("*").alias("n"))
    )


def hashtag_counts(
    messages: DataFrame, text_col: str = "text", by: Sequence[str] = ()
) -> DataFrame:
    """Return the count `n` of each lowercased `hashtag`."""
    return count_tokens(messages, extract_hashtags(text_col), "hashtag", by)


def word_counts(
    messages: DataFrame,
    stopwords: DataFrame | None = None,
    text_col: str = "text",
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the count `n` of each normalized `word`, excluding `stopwords` if given."""
    counts = count_tokens(messages, normalized_words(text_col), "word", by)
    return counts if stopwords is None else remove_stopwords(counts, stopwords)


def remove_stopwords(
    df: DataFrame, stopwords: DataFrame, word_col: str = "word"
) -> DataFrame:
    """Drop rows whose `word_col` matches a `word` in `stopwords`. Spark broadcasts the list if it is small enough."""
    stopword_lookup = stopwords.selectExpr("word AS _stopword")
    return df.join(stopword_lookup, F.col(word_col) == F.col("_stopword"), "left_anti")


def verbatim_word_counts(messages: DataFrame, text_col: str = "text") -> DataFrame:
    """Return the count `n` of each raw `word`, splitting on single spaces and including empty tokens."""
    return count_tokens(messages, split_verbatim(text_col, " "), "word")


def project_field(lines: DataFrame, position: int = 4) -> ParseResult:
    """Split each `line` on every comma, even inside quotes, and extract the field at `position` as `text`."""
    field = F.get(split_verbatim("line", ","), position)
    return ParseResult(
        lines,
        F.when(field.isNull(), "fields"),
        [field.alias("text")],
        raw=lines.columns,
    )


def case_sensitive_stopword_filtered_counts(
    messages: DataFrame, stopwords: DataFrame, text_col: str = "text"
) -> DataFrame:
    """Count raw words, lowercasing only after stop word removal: the stop word `this` does not remove `This`."""
    tokens = messages.select(F.explode(split_verbatim(text_col, " ")).alias("token"))
    filtered_tokens = remove_stopwords(tokens, stopwords, "token")
    return filtered_tokens.groupBy(F.lower("token").alias("word")).agg(
        F.count("*").alias("n")
    )


def merge_counts(counts: DataFrame) -> DataFrame:
    """Sum `n` per `word` across runs. Each run has one row per word, so the row count gives the number of `runs`."""
    return counts.groupBy("word").agg(F.sum("n").alias("n"), F.count("*").alias("runs"))
