"""History tables built by incrementally merging repeated, overlapping loads.

Merges are idempotent, and the result does not depend on the order of the loads or on how they are
batched.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertalk.operators.engagement import MEASURES
from tickertalk.operators.fetches import keep_latest
from tickertalk.operators.joins import lookup_join
from tickertalk.operators.ordering import with_lead, with_lag
from tickertalk.operators.series import latest_prices
from tickertalk.operators.totals import union_sources
from tickertalk.sinks.merged_table import MergedTable
from tickertalk.sinks.runs import Run
from tickertalk.sources.downloads import parse_downloads, price_entries
from tickertalk.workspace import materialize

PRICE_HISTORY_SCHEMA = (
    "market string, asset string, day date, price double, fetched_at timestamp_ntz"
)
ARCHIVE_SCHEMA = """
    tweet_id bigint, username string, posted_at timestamp_ntz, retweets bigint, favorites bigint, text string,
    source_file string, fetched_at timestamp_ntz, first_fetched_at timestamp_ntz"""
VOTE_SCHEMA = """
    post_id string, fetched_at timestamp_ntz, ups bigint, downs bigint, score bigint, num_comments bigint,
    opens_version boolean, valid_to timestamp_ntz, merge_no bigint"""

_ARCHIVE_COLUMNS = [
    "username",
    "posted_at",
    "retweets",
    "favorites",
    "text",
    "source_file",
    "fetched_at",
]


def merge_price_downloads(downloads: DataFrame, folder: str) -> None:
    """Upsert downloads into the price history, saving each load's unparseable downloads under `loads`.

    The history is stored as JSON, partitioned by asset. Each load writes only its incoming prices.
    """
    with Run(downloads.sparkSession, f"{folder}/loads") as run:
        entries = price_entries(run.accept(parse_downloads(downloads).read_once()))
        _price_table(downloads.sparkSession, folder).merge(latest_prices(entries))


def price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest price and its fetch time for each market, asset and day."""
    return _price_table(spark, folder).read()


def merge_tweets(tweets: DataFrame, folder: str) -> None:
    """Upsert fetched tweets into the archive."""
    incoming = tweets.withColumn("first_fetched_at", F.col("fetched_at"))
    _tweet_table(tweets.sparkSession, folder).merge(_get_latest_tweet_state(incoming))


def tweet_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest record for each archived tweet, with the time it was first fetched."""
    return _tweet_table(spark, folder).read()


def merge_votes(posts: DataFrame, folder: str) -> None:
    """Merge fetched posts into the SCD Type 2 vote history: one row per version, with `valid_from` and `valid_to`.

    Unchanged fetches are also stored, because a late-arriving fetch can turn them into the start of a
    new version. The merge reads only the ID ranges in this load, recomputes only the posts it contains,
    and writes only new or changed rows.
    """
    table = _vote_table(posts.sparkSession, folder)
    existing = lookup_join(
        table.changes(touched=posts),
        posts.select("post_id").distinct(),
        "post_id",
        "left_semi",
    )
    incoming = posts.select(
        "post_id", "fetched_at", *MEASURES, F.lit(-1).alias("merge_no")
    )
    version_state = F.struct("opens_version", "valid_to")
    votes = F.struct(*MEASURES)

    fetches = table.combine(union_sources(existing, incoming)).withColumn(
        "stored_standing", version_state
    )
    with_previous = with_lag(fetches, ["post_id"], "fetched_at", before=votes)
    flagged = materialize(
        with_previous.withColumn("opens_version", ~F.equal_null(votes, "before")).drop(
            "before"
        )
    )
    versions = with_lead(
        flagged.filter("opens_version"),
        ["post_id"],
        "fetched_at",
        valid_to="fetched_at",
    )
    recomputed = union_sources(
        versions, flagged.filter("NOT opens_version").drop("valid_to")
    )

    changed = recomputed.filter(~F.equal_null(version_state, "stored_standing")).drop(
        "stored_standing"
    )
    table.merge(
        changed.withColumn("merge_no", F.lit(table.next_version()).cast("bigint"))
    )


def vote_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the versions stored by `merge_votes`. Each post's current version has a null `valid_to`."""
    versions = _vote_table(spark, folder).read().filter("opens_version")
    return versions.selectExpr(
        "post_id", "fetched_at AS valid_from", "valid_to", *MEASURES
    )


def _price_table(spark: SparkSession, folder: str) -> MergedTable:
    return MergedTable(
        spark, f"{folder}/history", PRICE_HISTORY_SCHEMA, latest_prices, "json", "asset"
    )


def _tweet_table(spark: SparkSession, folder: str) -> MergedTable:
    return MergedTable(spark, folder, ARCHIVE_SCHEMA, _get_latest_tweet_state)


def _vote_table(spark: SparkSession, folder: str) -> MergedTable:
    keep_latest_merge = partial(
        keep_latest, keys=["post_id", "fetched_at"], order="merge_no"
    )
    return MergedTable(
        spark, folder, VOTE_SCHEMA, keep_latest_merge, range_by="post_id"
    )


def _get_latest_tweet_state(tweets: DataFrame) -> DataFrame:
    latest_values = (
        F.max_by(name, "fetched_at").alias(name) for name in _ARCHIVE_COLUMNS
    )
    return tweets.groupBy("tweet_id").agg(
        *latest_values, F.min("first_fetched_at").alias("first_fetched_at")
    )
