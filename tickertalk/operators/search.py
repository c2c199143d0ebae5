"""Search stored tweets by keyword and account."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertalk.functions import ColumnOrName, as_column
from tickertalk.operators.fetches import get_latest_fetch
from tickertalk.operators.joins import lookup_join
from tickertalk.operators.ordering import with_global_row_number


def has_term(text: ColumnOrName, term: str) -> Column:
    """Check whether `text` contains `term` with no adjacent ASCII word character, ignoring ASCII case only."""
    escaped_term = "".join(rf"\x{{{ord(character):x}}}" for character in term)
    return as_column(text).rlike(rf"(?i)(?<!\w){escaped_term}(?!\w)")


def search_tweets(
    fetches: DataFrame, terms: Sequence[str], accounts: Sequence[str] = ()
) -> DataFrame:
    """Return one row per `term` and tweet whose latest fetch contains it, filtered to `accounts` if any are given.

    Rows are sorted and numbered as `hit` by term, account, posting time (descending, nulls last) and tweet id
    (descending). For non-matching fetches, only the id and fetch time are shuffled.
    """
    if not terms or not all(terms):
        raise ValueError("need at least one term, and no empty one")
    matched_terms = F.array_compact(
        F.array(
            *(F.when(has_term("text", term), term) for term in dict.fromkeys(terms))
        )
    )
    searched = fetches.withColumn(
        "terms",
        F.when(F.col("username").isin(*accounts) | F.lit(not accounts), matched_terms),
    )
    match = F.when(
        F.size("terms") > 0, F.struct(*searched.drop("tweet_id", "fetched_at").columns)
    ).alias("match")
    tweets = get_latest_fetch(searched, "tweet_id", match).select("tweet_id", "match.*")
    hits = tweets.withColumn("term", F.explode("terms")).drop("terms")
    return with_global_row_number(
        hits,
        ["term", "username", F.desc_nulls_last("posted_at"), F.desc("tweet_id")],
        "hit",
    )


def with_account_positions(hits: DataFrame) -> DataFrame:
    """Add a 1-based `position` per term and account to `search_tweets` results. Scales to groups of any size."""
    first_hits = hits.groupBy("term", "username").agg(F.min("hit").alias("first_hit"))
    joined = lookup_join(hits, first_hits, ["term", "username"], "left")
    return joined.withColumn("position", F.expr("hit - first_hit + 1")).drop(
        "first_hit"
    )
