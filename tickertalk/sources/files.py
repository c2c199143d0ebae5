"""Raw file readers that match the schemas of the raw-text tables in `tables`. A missing path raises an error."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickertalk.functions.numbers import parse_integer
from tickertalk.functions.times import epoch_time
from tickertalk.session import IsolatedSession
from tickertalk.sources.csv_records import assemble_records
from tickertalk.sources.harvested import harvested_layout
from tickertalk.sources.lists import parse_lexicon, parse_trend_dates
from tickertalk.sources.parsed import ParseResult
from tickertalk.sources.posts import SANITIZED_COLUMNS
from tickertalk.sources.tables import BATCH_BYTES

Paths = str | Sequence[str]

_MIN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"
_PATH_TIMESTAMP_PATTERN = r".*(?<![0-9A-Za-z])(\d{4}-\d\d)(?:-(\d\d)(?:T(\d\d)-?(\d\d)-?(\d\d)Z?)?)?+(?![0-9A-Za-z])"


def read_lines(
    spark: SparkSession,
    paths: Paths,
    recursive: bool = True,
    separator: str | None = None,
) -> DataFrame:
    """Read text files as `file_name`, `line_no` and `line`.

    Large files are still read in parallel splits: a first pass counts the lines in each split, and Spark
    broadcasts the counts if they are small enough. Catalyst prunes that pass when `line_no` is unused.
    """
    # Both passes must use the same file splits, even if the number of executors changes between them.
    min_splits = (
        spark.conf.get(_MIN_PARTITIONS_KEY, None)
        or spark.sparkContext.defaultParallelism
    )
    isolated_session = IsolatedSession(spark, {_MIN_PARTITIONS_KEY: min_splits})
    raw_df = isolated_session.reader().text(
        _as_path_list(paths), recursiveFileLookup=recursive, lineSep=separator
    )
    lines = isolated_session.hand_back(raw_df).selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS id",
        "value AS line",
    )
    cumulative_line_count = F.sum("size").over(
        Window.partitionBy("file_name").orderBy("split")
    )
    split_offsets = (
        lines.groupBy("file_name", "split")
        .agg(F.max("id").alias("last_id"), F.count("*").alias("size"))
        .select(
            "file_name",
            "split",
            (cumulative_line_count - F.col("last_id")).alias("shift"),
        )
    )
    joined_df = lines.join(split_offsets, ["file_name", "split"], "left")
    return joined_df.selectExpr("file_name", "id + shift AS line_no", "line")


def stream_lines(
    spark: SparkSession, folder: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream `file_name` and `line` from text files at any depth under `folder`, about `batch_bytes` per trigger."""
    reader = spark.readStream.options(
        recursiveFileLookup=True, maxBytesPerTrigger=batch_bytes
    )
    return reader.text(folder).selectExpr(
        "_metadata.file_path AS file_name", "value AS line"
    )


def read_csv_records(spark: SparkSession, paths: Paths, num_fields: int) -> DataFrame:
    """Read `file_name`, `record_no` and `record_text` from CSV files with `num_fields` fields, which may span lines."""
    return assemble_records(read_lines(spark, paths, separator="\n"), num_fields)


def read_post_records(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read CSV records from sanitized post files."""
    return read_csv_records(spark, paths, len(SANITIZED_COLUMNS))


def read_harvested_records(spark: SparkSession, paths: Paths, table: str) -> DataFrame:
    """Read CSV records from harvested `forum_posts` or `forum_comments` files."""
    return read_csv_records(spark, paths, len(harvested_layout(table)))


def read_thread_lines(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read JSON Lines exports as `line_id` and `line`. `line_id` sorts by file name, then line number."""
    return read_lines(spark, paths).select(
        F.struct("file_name", "line_no").alias("line_id"), "line"
    )


def read_index_lines(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read `series`, `bourse`, `line_no` and `line` from files laid out as `<bourse>/<series>.csv`."""
    series = F.regexp_replace(_path_segment(-1), r"\.csv(\.\w+)?\z", "")
    return read_lines(spark, paths).select(
        series.alias("series"), _path_segment(-2).alias("bourse"), "line_no", "line"
    )


def read_downloads(
    spark: SparkSession,
    paths: Paths,
    market: str | None = None,
    asset: str | None = None,
    dated_paths: bool = False,
) -> DataFrame:
    """Read price downloads. Unless given, `market` and `asset` are inferred from the path `<market>/<asset>/<file>`.

    `fetched_at` is the file modification time. With `dated_paths`, it comes from `parse_path_timestamp`
    instead, so it is preserved when files are copied.
    """
    modified_at = epoch_time(
        F.unix_millis(F.expr("_metadata.file_modification_time")) / 1000
    )
    return spark.read.text(
        _as_path_list(paths), recursiveFileLookup=True, wholetext=True
    ).select(
        F.col("_metadata.file_path").alias("file_name"),
        (F.lit(market) if market else _path_segment(-3)).alias("market"),
        (F.lit(asset) if asset else _path_segment(-2)).alias("asset"),
        (
            parse_path_timestamp("_metadata.file_path") if dated_paths else modified_at
        ).alias("fetched_at"),
        F.col("value").alias("body"),
    )


def read_lexicon(spark: SparkSession, positive: str, negative: str) -> DataFrame:
    """Read `word` and `polarity` from the positive and negative word lists."""
    return parse_lexicon(read_lines(spark, positive), read_lines(spark, negative))


def read_trend_dates(spark: SparkSession, rising: str, falling: str) -> DataFrame:
    """Read `day` and `weight` from the rising and falling date lists."""
    return parse_trend_dates(read_lines(spark, rising), read_lines(spark, falling))


def read_panels(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read `panel` and `bourse` from lists of stock exchanges, with one file named after each panel."""
    panel = F.substring_index(_path_segment(-1), ".", 1)
    return read_lines(spark, paths).select(
        panel.alias("panel"), F.col("line").alias("bourse")
    )


def read_counts(spark: SparkSession, paths: Paths) -> ParseResult:
    """Read `word<TAB>count` lines as `file_name`, `word` and `n`. Split on the last tab, so words may contain tabs."""
    lines = read_lines(spark, paths)
    count_text = F.substring_index("line", "\t", -1)
    word = F.left("line", F.length("line") - F.length(count_text) - 1)
    count = parse_integer(count_text)
    reason = F.when(~F.contains("line", F.lit("\t")), "fields").when(
        count.isNull(), "count"
    )
    return ParseResult(
        lines,
        reason,
        ["file_name", word.alias("word"), count.alias("n")],
        raw=lines.columns,
    )


def parse_path_timestamp(path_col: str = "file_name") -> Column:
    """Parse the last UTC timestamp in a path, formatted as `2016-03`, `2016-03-04` or `2016-03-04T050607`.

    A path without a timestamp fails the job, because a fallback value could change which fetch is the latest.
    """
    month, day, hour, minute, second = (
        F.regexp_extract(path_col, _PATH_TIMESTAMP_PATTERN, group)
        for group in range(1, 6)
    )
    time_of_day = F.concat_ws(
        ":", *(F.lpad(part, 2, "0") for part in (hour, minute, second))
    )
    timestamp = F.concat(
        month, F.lit("-"), F.lpad(day, 2, "01"), F.lit(" "), time_of_day
    ).try_cast("timestamp_ntz")
    return F.coalesce(
        timestamp,
        F.raise_error(F.concat(F.lit("no fetch time in the path "), path_col)),
    )


def _as_path_list(paths: Paths) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def _path_segment(index: int) -> Column:
    """Return a percent-decoded segment of the `file_name` URI, treating '+' as a literal character."""
    encoded_segment = F.split_part("file_name", F.lit("/"), F.lit(index))
    return F.url_decode(F.replace(encoded_segment, F.lit("+"), F.lit("%2B")))
