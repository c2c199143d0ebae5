"""Queries over forum exports, sanitized post files and the typed post and comment tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tickertalk.jobs import forum, histories
from tickertalk.operators import (
    engagement,
    harvest,
    phrases,
    replies,
    sentiment,
    sketches,
)
from tickertalk.operators.fetches import split_by_fetch_time, get_latest_fetch
from tickertalk.sinks.runs import Run
from tickertalk.sources.posts import parse_post_records
from tickertalk.sources.tables import Tables
from tickertalk.sources.threads import POST_COLUMNS
from tickertalk.workspace import create_scratch_folder

SUBS = harvest.DEFAULT_HARVEST_SCOPE.subs
START = harvest.DEFAULT_HARVEST_SCOPE.start
END = harvest.DEFAULT_HARVEST_SCOPE.end


def project_posts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Project the post of each exported thread onto the typed 17-column schema."""
    return forum.project_posts(Tables(spark, data_dir).read("forum_threads"), output)


def flatten_comments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Flatten exported threads into one row per comment, at any nesting depth."""
    return forum.flatten_comments(Tables(spark, data_dir).read("forum_threads"), output)


def forum_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export posts and comments for the in-scope subs and dates to CSV and return counts per two-week window."""
    return forum.forum_export(Tables(spark, data_dir).read("forum_threads"), output)


def sanitize_posts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return harvested posts with their link domain and a human-readable timestamp."""
    posts = forum.sanitize_posts(Tables(spark, data_dir).read("forum_posts"), output)
    return posts.select(
        "post_id",
        "author",
        "created",
        "ups",
        "downs",
        "score",
        "url",
        "domain",
        "num_comments",
        "sub",
    )


def read_posts_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse sanitized post records and return the engagement report's input columns for the valid ones."""
    posts = parse_post_records(Tables(spark, data_dir).read("post_records")).good
    return posts.select("file_name", "record_no", *engagement.REPORT_COLUMNS)


def rejected_post_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the location and rejection reason of each invalid sanitized post record."""
    return forum.split_post_records(
        Tables(spark, data_dir).read("post_records"), output
    ).drop("record_text")


def engagement_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate posts, votes and comments by day, author and domain from sanitized post records."""
    return forum.engagement_report(Tables(spark, data_dir).read("post_records"), output)


def harvest_engagement_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate posts, votes and comments by day, author and domain directly from exported threads."""
    return forum.harvest_engagement_report(
        Tables(spark, data_dir).read("forum_threads"), output
    )


def post_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate posts, votes and comments by day, author and domain using the latest fetch of each post."""
    return engagement.post_stats(_read_sanitized_posts(Tables(spark, data_dir)))


def stats_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate posts, votes and comments by day."""
    return engagement.stats_by_day(_read_sanitized_posts(Tables(spark, data_dir)))


def stats_by_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate posts, votes and comments by author, with deleted authors grouped under null."""
    return engagement.stats_by_author(_read_sanitized_posts(Tables(spark, data_dir)))


def stats_by_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate posts, votes and comments by link domain. Posts without a link are grouped under null."""
    return engagement.stats_by_domain(_read_sanitized_posts(Tables(spark, data_dir)))


def filter_posts(
    spark: SparkSession,
    data_dir: str,
    subs: Sequence[str] = SUBS,
    start: int = START,
    end: int = END,
) -> DataFrame:
    """Return the latest fetch of each post in the given subs and date range."""
    return harvest.filter_posts(
        _read_latest_posts(Tables(spark, data_dir)), harvest.Harvest(subs, start, end)
    )


def attach_post(
    spark: SparkSession,
    data_dir: str,
    subs: Sequence[str] = SUBS,
    start: int = START,
    end: int = END,
) -> DataFrame:
    """Join comments to posts in the given subs and date range, adding the post's sub to each comment."""
    tables = Tables(spark, data_dir)
    comments = get_latest_fetch(
        tables.read("forum_comments"),
        "comment_id",
        "post_id",
        "parent_id",
        "author",
        "created",
        "score",
    )
    return harvest.attach_post(
        comments, filter_posts(spark, data_dir, subs, start, end)
    )


def harvest_totals(
    spark: SparkSession,
    data_dir: str,
    subs: Sequence[str] = SUBS,
    start: int = START,
    end: int = END,
) -> DataFrame:
    """Count harvested posts per sub and search window, including empty windows and a grand total."""
    return harvest.harvest_totals(
        _read_latest_posts(Tables(spark, data_dir)), harvest.Harvest(subs, start, end)
    )


def harvest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each sub for retried rows, comments with a missing post or parent, and invalid timestamps."""
    return harvest.audit_harvest(*Tables(spark, data_dir).forum())


def post_vote_history(
    spark: SparkSession, data_dir: str, output: str | None = None, batches: int = 2
) -> DataFrame:
    """Merge all fetches into the vote history in batches and return every version of each post's votes."""
    output_dir = output or create_scratch_folder(spark)
    for batch in split_by_fetch_time(
        Tables(spark, data_dir).read("forum_posts"), batches
    ):
        histories.merge_votes(batch, output_dir)
    return histories.vote_history(spark, output_dir)


def thread_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each thread's size, participants, time to first comment and top comment."""
    return replies.thread_summary(*Tables(spark, data_dir).forum())


def author_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for monthly cohorts of new authors."""
    return replies.author_retention(*Tables(spark, data_dir).forum())


def approx_active_authors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct authors per sub and month, with rollups, from stored sketches."""
    with Run(spark, output) as run:
        stored_sketches = run.store(
            "sketches", sketches.author_sketches(*Tables(spark, data_dir).forum())
        )
    return sketches.active_authors(stored_sketches)


def word_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score comment bigrams by how much more often they occur than expected by chance."""
    tables = Tables(spark, data_dir)
    return phrases.word_collocations(tables.read("forum_comments"), tables.stopwords())


def distinctive_sub_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most distinctive words in each sub's comments."""
    tables = Tables(spark, data_dir)
    return phrases.distinctive_words(tables.read("forum_comments"), tables.stopwords())


def comment_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count positive and negative words and comments per sub and month."""
    tables = Tables(spark, data_dir)
    return sentiment.comment_sentiment(tables.read("forum_comments"), tables.lexicon())


def _read_latest_posts(tables: Tables) -> DataFrame:
    return get_latest_fetch(tables.read("forum_posts"), *POST_COLUMNS)


def _read_sanitized_posts(tables: Tables) -> DataFrame:
    return harvest.sanitize_posts(_read_latest_posts(tables))
