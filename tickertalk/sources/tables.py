"""Read a folder of Parquet tables, each named `<name>.parquet`, using explicit schemas."""

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertalk.filesystem import glob_paths
from tickertalk.sources.lists import parse_lexicon, parse_stopwords

_FILE_LINES_SCHEMA = "file_name string, line_no bigint, line string"

SCHEMAS = {
    "tweets": """
        tweet_id bigint, username string, posted_at timestamp_ntz, retweets bigint, favorites bigint,
        text string, geo string, mentions string, hashtags string, permalink string, source_file string,
        fetched_at timestamp_ntz""",
    "forum_posts": """
        post_id string, title string, author string, text string, created bigint, likes boolean, ups bigint,
        downs bigint, score bigint, url string, thumbnail string, fullname string, gilded bigint,
        num_comments bigint, num_reports bigint, over_18 boolean, sub string, fetched_at timestamp_ntz""",
    "forum_comments": """
        comment_id string, post_id string, parent_id string, author string, text string, created bigint,
        likes boolean, ups bigint, downs bigint, score bigint, sub string, fetched_at timestamp_ntz""",
    "price_quotes": "series string, quoted_at timestamp_ntz, price double",
    "coin_closes": "close_day date, price double",
    "tweet_lines": _FILE_LINES_SCHEMA,
    "dated_lines": _FILE_LINES_SCHEMA,
    "forum_threads": "line_id bigint, line string",
    "post_records": "file_name string, record_no bigint, record_text string",
    "price_files": "file_id bigint, market string, asset string, fetched_at timestamp_ntz, body string",
    "index_lines": "series string, bourse string, line_no bigint, line string",
    "lookup_lines": "list_name string, line_no bigint, line string",
}

PANEL_LIST_PREFIX = "panel_"

# Load jobs write to partition folders such as `fetch_day=2016-03-04`. The key is not part of the table schema.
FETCH_DAY = "fetch_day"

# Streams process a backlog in micro-batches of about this size, so only one batch is reprocessed after a failure.
BATCH_BYTES = 16 << 30


@dataclass(frozen=True)
class Tables:
    """Reader for the `SCHEMAS` tables under one folder. A table may be a single file or a folder of files."""

    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        """Read a full table. Missing columns are null, except that a missing `fetched_at` raises `LookupError`."""
        df = self.spark.read.schema(SCHEMAS[name]).parquet(
            self._path(name), **self._listing(name)
        )
        if "fetched_at" in df.columns and self._lacks(name, "fetched_at"):
            raise LookupError(
                f"{self._path(name)} lacks the column fetched_at, which tells the latest fetch"
            )
        return df

    def stream(self, name: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
        """Stream a table's existing and new files, about `batch_bytes` per trigger."""
        # The stream reader treats a plain path as a folder, whereas a glob can also match a single file. A glob
        # with no matches does not raise, so take the schema from a batch read, which fails if the table is missing.
        reader = self.spark.readStream.schema(self.read(name).schema).option(
            "maxBytesPerTrigger", batch_bytes
        )
        return reader.parquet(
            f"{self.folder}/{{{name}.parquet}}", **self._listing(name)
        )

    def forum(self) -> tuple[DataFrame, DataFrame]:
        """Return the fetched forum posts and comments."""
        return self.read("forum_posts"), self.read("forum_comments")

    def messages(self) -> DataFrame:
        """Return the `text` of every fetched tweet and comment."""
        return (
            self.read("tweets")
            .select("text")
            .unionByName(self.read("forum_comments").select("text"))
        )

    def lookup(self, list_name: str) -> DataFrame:
        """Return the lines of one lookup list in `lookup_lines`."""
        return (
            self.read("lookup_lines")
            .filter(F.col("list_name") == list_name)
            .select("line")
        )

    def required_lookups(self, *list_names: str) -> list[DataFrame]:
        """Return the named lookup lists, raising `LookupError` if any are missing."""
        count_exprs = [F.count_if(F.col("list_name") == name) for name in list_names]
        counts = self.read("lookup_lines").agg(*count_exprs).first()
        missing = [name for name, count in zip(list_names, counts) if not count]
        if missing:
            raise LookupError(
                f"lookup_lines in {self.folder} lacks the lists {missing}"
            )
        return [self.lookup(name) for name in list_names]

    def lexicon(self) -> DataFrame:
        """Return `word` and `polarity` from the `positive` and `negative` lookup lists."""
        return parse_lexicon(self.lookup("positive"), self.lookup("negative"))

    def stopwords(self) -> DataFrame:
        """Return each `word` in the `stop` lookup list."""
        return parse_stopwords(self.lookup("stop"))

    def panels(self) -> DataFrame:
        """Return `panel` and `bourse` from the lookup lists whose names start with `PANEL_LIST_PREFIX`."""
        panel_lines = self.read("lookup_lines").filter(
            F.col("list_name").startswith(PANEL_LIST_PREFIX)
        )
        return panel_lines.selectExpr("list_name AS panel", "line AS bourse")

    def closes(self) -> DataFrame:
        """Return the coin's benchmark closing prices as `day` and `price`."""
        return self.read("coin_closes").withColumnRenamed("close_day", "day")

    def _lacks(self, name: str, column: str) -> bool:
        try:
            return (
                column
                not in self.spark.read.parquet(
                    self._path(name), **self._listing(name)
                ).columns
            )
        except AnalysisException as error:
            # Treat a folder with no files as an empty table, e.g. a streaming source that has no data yet.
            if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
                return False
            raise

    def _listing(self, name: str) -> dict[str, bool]:
        """Return reader options that list files recursively unless the table is partitioned by one of its columns."""
        partition = next(glob_paths(self.spark, f"{self._path(name)}/*=*"), None)
        return {
            "recursiveFileLookup": partition is None or f"/{FETCH_DAY}=" in partition
        }

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"
