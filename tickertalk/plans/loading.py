"""Queries that load raw harvested data into the typed tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertalk.functions.times import epoch_time
from tickertalk.jobs import loads
from tickertalk.sources.tables import Tables
from tickertalk.workspace import create_scratch_folder

HARVEST_TIME = datetime(2017, 6, 5)


def raw_harvest_load(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    fetched_at: datetime = HARVEST_TIME,
) -> DataFrame:
    """Load raw tweet and thread lines, then return the union of the typed tweet, post and comment tables."""
    raw_tables = Tables(spark, data_dir)
    typed_tables = Tables(spark, output or create_scratch_folder(spark))
    loads.load_tweets(raw_tables.read("tweet_lines"), fetched_at, typed_tables.folder)
    loads.load_threads(
        raw_tables.read("forum_threads"), fetched_at, typed_tables.folder
    )

    items = typed_tables.read("tweets").selectExpr(
        "'tweet'",
        "string(tweet_id)",
        "username",
        "text",
        "posted_at",
        "source_file",
        "fetched_at",
    )
    for kind, df in zip(("post", "comment"), typed_tables.forum()):
        columns = (
            F.lit(kind),
            f"{kind}_id",
            "author",
            "text",
            epoch_time("created"),
            "sub",
            "fetched_at",
        )
        items = items.union(df.select(*columns))
    return items.toDF(
        "kind", "item_id", "author", "text", "posted_at", "origin", "fetched_at"
    )
