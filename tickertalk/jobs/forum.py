"""Jobs that process harvested forum data, from raw exports to the engagement report."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertalk.functions.times import format_slashed, slice_start
from tickertalk.operators import harvest as harvests
from tickertalk.operators.engagement import MEASURES, REPORT_COLUMNS, post_stats
from tickertalk.operators.harvest import (
    DEFAULT_HARVEST_SCOPE,
    Harvest,
    in_harvest_scope,
    get_latest_export,
    slice_totals,
)
from tickertalk.operators.totals import sum_by
from tickertalk.sinks.formats import write_stats, write_table_csv
from tickertalk.sinks.runs import Run
from tickertalk.sources import threads as exports
from tickertalk.sources.harvested import parse_harvested
from tickertalk.sources.posts import SANITIZED_COLUMNS, parse_post_records
from tickertalk.sources.threads import POST_COLUMNS, THREAD_KEY, parse_threads
from tickertalk.workspace import materialize


def project_posts(lines: DataFrame, output: str | None = None) -> DataFrame:
    """Write `posts`: a typed table with one post per thread, taken from its latest export."""
    with Run(lines.sparkSession, output) as run:
        posts = run.accept(parse_threads(lines).read_once("line_id", *POST_COLUMNS))
        return run.store("posts", get_latest_export(posts).drop("line_id"))


def flatten_comments(lines: DataFrame, output: str | None = None) -> DataFrame:
    """Write `comments`: one typed row per comment in the latest export of each thread."""
    with Run(lines.sparkSession, output) as run:
        threads = parse_threads(lines)
        comments = exports.flatten_comments(get_latest_export(threads.good)).read_once()
        run.write("rejected", threads.rejected.unionByName(comments.rejected))
        return run.store("comments", comments.good)


def forum_export(
    lines: DataFrame, output: str | None = None, scope: Harvest = DEFAULT_HARVEST_SCOPE
) -> DataFrame:
    """Write the in-scope `posts` and `comments` as CSV, and return the `log` of their counts per time slice."""
    with Run(lines.sparkSession, output) as run:
        # An out-of-scope export still supersedes earlier exports of its thread, but only its key needs shuffling.
        content = F.when(
            in_harvest_scope(scope), F.struct("line_id", "line", *POST_COLUMNS)
        ).alias("content")
        threads = parse_threads(lines).read_once(*THREAD_KEY, "line_id", content)
        in_scope = (
            get_latest_export(threads.good)
            .filter("content IS NOT NULL")
            .select("content.*")
        )
        slice_start_col = slice_start("created", scope.start, scope.slice_seconds)
        posts = materialize(in_scope.withColumn("slice_start", slice_start_col))
        run.write("posts", posts.select(*POST_COLUMNS), write_table_csv)

        comments = exports.flatten_comments(posts, "slice_start").read_once()
        run.write("comments", comments.good.drop("slice_start"), write_table_csv)
        run.write("rejected", threads.rejected.unionByName(comments.rejected))

        keys = ["sub", "slice_start"]
        counts = sum_by(
            keys,
            posts.select(*keys, F.lit(1).alias("posts")),
            comments.good.select(*keys, F.lit(1).alias("comments")),
        )
        log = slice_totals(counts, "posts", "comments")
        run.write("log", log, write_table_csv)
        return log


def sanitize_posts(posts: DataFrame, output: str | None = None) -> DataFrame:
    """Write `posts`: sanitized posts in the CSV format that `engagement_report` reads."""
    with Run(posts.sparkSession, output) as run:
        return _publish_sanitized(run, posts)


def sanitize_post_records(records: DataFrame, output: str | None = None) -> DataFrame:
    """Like `sanitize_posts`, but read records from the 17-column posts CSV."""
    with Run(records.sparkSession, output) as run:
        return _publish_sanitized(
            run,
            run.accept(
                parse_harvested(records, "forum_posts").read_once(*POST_COLUMNS)
            ),
        )


def split_post_records(records: DataFrame, output: str | None = None) -> DataFrame:
    """Write the valid sanitized records as the typed table `posts`, and return the `rejected` records."""
    with Run(records.sparkSession, output) as run:
        posts = parse_post_records(records)
        run.write("posts", posts.good)
        return run.store("rejected", posts.rejected)


def engagement_report(records: DataFrame, output: str | None = None) -> DataFrame:
    """Write `report`: engagement by day, author and domain, from sanitized post records."""
    with Run(records.sparkSession, output) as run:
        return _publish_report(
            run, run.accept(parse_post_records(records).read_once(*REPORT_COLUMNS))
        )


def harvest_engagement_report(lines: DataFrame, output: str | None = None) -> DataFrame:
    """Like `engagement_report`, but read directly from exported threads."""
    with Run(lines.sparkSession, output) as run:
        posts = run.accept(
            parse_threads(lines).read_once(
                "line_id", *THREAD_KEY, "author", "url", *MEASURES
            )
        )
        return _publish_report(run, harvests.sanitize_posts(get_latest_export(posts)))


def _publish_sanitized(run: Run, posts: DataFrame) -> DataFrame:
    sanitized = harvests.sanitize_posts(posts).withColumn(
        "created", format_slashed("created")
    )
    run.write(
        "posts",
        sanitized.withColumnRenamed("post_id", "id").select(*SANITIZED_COLUMNS),
        write_table_csv,
    )
    return sanitized


def _publish_report(run: Run, posts: DataFrame) -> DataFrame:
    report = materialize(post_stats(posts))
    run.write("report", report, write_stats)
    return report
