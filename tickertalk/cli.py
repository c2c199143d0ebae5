"""CLI entry point: `python -m tickertalk COMMAND ...` runs a job on raw files or a named query on tables."""

import argparse
import inspect
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from tickertalk.jobs import dated_text, forum, histories, loads, prices, tweets
from tickertalk.operators.harvest import DEFAULT_HARVEST_SCOPE, Harvest
from tickertalk.operators.series import latest_prices
from tickertalk.operators.smoothing import DEFAULT_FILTER, SavgolFilter
from tickertalk.plans import catalog
from tickertalk.session import build_session
from tickertalk.sinks.formats import write_parquet
from tickertalk.sinks.runs import find_latest_run
from tickertalk.sources import files
from tickertalk.sources.downloads import COIN, parse_downloads, price_entries
from tickertalk.sources.lists import default_stop_lines, parse_stopwords
from tickertalk.sources.tables import BATCH_BYTES, Tables
from tickertalk.streaming.forum import ingest_posts
from tickertalk.streaming.runtime import Target
from tickertalk.streaming.tweets import daily_hashtag_sentiment

Command = Callable[[SparkSession, Namespace], None]


def utc_time(text: str) -> datetime:
    """Parse an ISO date or timestamp into a naive UTC datetime, assuming UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


ARGUMENTS = {
    "input": {"nargs": "+", "help": "files, globs or folders; subfolders are read too"},
    "output": {"help": "folder in which this run makes a folder of its own"},
    "source": {"help": "folder in which new files land"},
    "target": {"help": "folder of the stored tables"},
    "progress": {"help": "folder in which the stream records how far it is"},
    "name": {
        "metavar": "name",
        "choices": catalog(),
        "help": "one of the names that `list` prints",
    },
    "tables": {"help": "folder of Parquet tables"},
    "--positive": {"required": True, "help": "positive words, one per line"},
    "--negative": {"required": True, "help": "negative words, one per line"},
    "--stopwords": {
        "help": "stop words, one per line (default: English ones and tweet noise)"
    },
    "--rising": {"required": True, "help": "rising days, one per line"},
    "--falling": {"required": True, "help": "falling days, one per line"},
    "--prices": {
        "required": True,
        "help": "one market's coin downloads: a file or a folder",
    },
    "--panels": {"required": True, "help": "folder with one list of bourses per panel"},
    "--window": {
        "type": int,
        "default": DEFAULT_FILTER.window,
        "help": "points per fit (default: %(default)s)",
    },
    "--order": {
        "type": int,
        "default": DEFAULT_FILTER.order,
        "help": "polynomial order (default: %(default)s)",
    },
    "--invert": {"action": "store_true", "help": "swap up and down"},
    "--subs": {
        "nargs": "+",
        "default": DEFAULT_HARVEST_SCOPE.subs,
        "help": "subs to export",
    },
    "--start": {
        "type": int,
        "default": DEFAULT_HARVEST_SCOPE.start,
        "help": "first epoch second",
    },
    "--end": {
        "type": int,
        "default": DEFAULT_HARVEST_SCOPE.end,
        "help": "last epoch second",
    },
    "--every": {
        "help": "keep running, with a batch at this interval, such as '1 minute'"
    },
    "--batch-bytes": {
        "type": int,
        "default": BATCH_BYTES,
        "help": "input per batch (default: %(default)s)",
    },
    "--dated-paths": {
        "action": "store_true",
        "help": "take fetch times from paths, such as .../2016-03-04.json",
    },
    "--fetched-at": {
        "type": utc_time,
        "help": "when the files were harvested, in ISO format",
    },
    "--tweets": {"nargs": "+", "help": "tweet CSV files or folders"},
    "--threads": {"nargs": "+", "help": "forum exports or folders of them"},
    "--posts": {
        "nargs": "+",
        "help": "17-column posts files or folders; dated by their paths or --fetched-at",
    },
    "--comments": {
        "nargs": "+",
        "help": "11-column comments files or folders; dated by their paths or --fetched-at",
    },
    "--terms": {
        "nargs": "+",
        "required": True,
        "help": "words or phrases to search for, each on its own",
    },
    "--accounts": {
        "nargs": "+",
        "default": [],
        "help": "accounts to search (default: all)",
    },
    "--set": {
        "nargs": "+",
        "default": [],
        "metavar": "NAME=VALUE",
        "help": "arguments of the query",
    },
    "--files": {
        "help": "folder for the files or the stored table that the query writes, if any"
    },
    "--save": {
        "help": "new folder for the whole result as Parquet; without it the first rows are printed"
    },
}

STREAM_ARGUMENTS = ("source", "target", "progress", "--every", "--batch-bytes")
VALUE_PARSERS = {
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: utc_time,
    Sequence[str]: lambda value: value.split(","),
}

COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def command(name: str, *arguments: str) -> Callable[[Command], Command]:
    """Register a command with its `ARGUMENTS`. The handler's docstring is used as the help text."""

    def register(handler: Command) -> Command:
        COMMANDS[name] = (handler, arguments)
        return handler

    return register


@command("read-tweets", "input", "output")
def _read_tweets(spark: SparkSession, args: Namespace) -> None:
    """Load tweet CSV files into a typed table."""
    tweets.read_tweets(files.read_lines(spark, args.input), args.output)


@command("top-hashtags", "input", "output")
def _top_hashtags(spark: SparkSession, args: Namespace) -> None:
    """Rank the hashtags of tweet CSV files."""
    tweets.top_hashtags(files.read_lines(spark, args.input), args.output)


@command("top-words", "input", "output", "--stopwords")
def _top_words(spark: SparkSession, args: Namespace) -> None:
    """Rank the words of tweet CSV files."""
    tweets.top_words(
        files.read_lines(spark, args.input),
        parse_stopwords(_read_stopword_lines(spark, args)),
        args.output,
    )


@command("sentiment-report", "input", "output", "--positive", "--negative")
def _sentiment_report(spark: SparkSession, args: Namespace) -> None:
    """Score the lexicon hashtags of tweet CSV files."""
    tweets.sentiment_report(
        files.read_lines(spark, args.input), _read_lexicon(spark, args), args.output
    )


@command("tweet-activity", "input", "output")
def _tweet_activity(spark: SparkSession, args: Namespace) -> None:
    """Sum the daily volume of tweet CSV files."""
    tweets.tweet_activity(files.read_lines(spark, args.input), args.output)


@command("raw-line-hashtags", "input", "output")
def _raw_line_hashtags(spark: SparkSession, args: Namespace) -> None:
    """Rank the hashtags of any text files."""
    tweets.raw_line_hashtags(files.read_lines(spark, args.input), args.output)


@command("raw-field-words", "input", "output", "--stopwords")
def _raw_field_words(spark: SparkSession, args: Namespace) -> None:
    """Rank the words in each line's fifth comma-separated field."""
    tweets.raw_field_words(
        files.read_lines(spark, args.input),
        _read_stopword_lines(spark, args),
        args.output,
    )


@command("raw-line-sentiment", "input", "output", "--positive", "--negative")
def _raw_line_sentiment(spark: SparkSession, args: Namespace) -> None:
    """Score the lexicon hashtags of any text files."""
    tweets.raw_line_sentiment(
        files.read_lines(spark, args.input), _read_lexicon(spark, args), args.output
    )


@command("merge-count-files", "input", "output")
def _merge_count_files(spark: SparkSession, args: Namespace) -> None:
    """Merge tab-separated count files into one ranked list."""
    tweets.merge_count_files(files.read_counts(spark, args.input), args.output)


@command("dated-word-counts", "input", "output")
def _dated_word_counts(spark: SparkSession, args: Namespace) -> None:
    """Count the words in dated text files without normalising them."""
    dated_text.dated_word_counts(files.read_lines(spark, args.input), args.output)


@command("trend-word-scores", "input", "output", "--rising", "--falling")
def _trend_word_scores(spark: SparkSession, args: Namespace) -> None:
    """Score the words of dated text files against lists of rising and falling days."""
    trend_dates = files.read_trend_dates(spark, args.rising, args.falling)
    dated_text.trend_word_scores(
        files.read_lines(spark, args.input), trend_dates, args.output
    )


@command(
    "words-vs-trend",
    "input",
    "output",
    "--prices",
    "--dated-paths",
    "--window",
    "--order",
)
def _words_vs_trend(spark: SparkSession, args: Namespace) -> None:
    """Score the words of dated text files against the smoothed coin price."""
    downloads = files.read_downloads(
        spark, args.prices, market="benchmark", asset=COIN, dated_paths=args.dated_paths
    )
    closing_prices = latest_prices(
        price_entries(parse_downloads(downloads).good)
    ).select("day", "price")
    savgol = SavgolFilter(args.window, args.order)
    dated_text.words_vs_trend(
        files.read_lines(spark, args.input), closing_prices, args.output, savgol
    )


@command(
    "price-trends",
    "input",
    "output",
    "--dated-paths",
    "--window",
    "--order",
    "--invert",
)
def _price_trends(spark: SparkSession, args: Namespace) -> None:
    """List rising and falling days, from downloads saved as MARKET/coin/FILE."""
    savgol = SavgolFilter(args.window, args.order)
    prices.price_trends(_read_downloads(spark, args), args.output, savgol, args.invert)


@command("asset-comparison", "input", "output", "--dated-paths")
def _asset_comparison(spark: SparkSession, args: Namespace) -> None:
    """Align coin and gold prices, from downloads saved as MARKET/ASSET/FILE."""
    prices.asset_comparison(_read_downloads(spark, args), args.output)


@command("price-history-load", "input", "target", "--dated-paths")
def _price_history_load(spark: SparkSession, args: Namespace) -> None:
    """Merge downloads saved as MARKET/ASSET/FILE into a stored price history."""
    histories.merge_price_downloads(_read_downloads(spark, args), args.target)


@command("index-comparison", "input", "output", "--panels")
def _index_comparison(spark: SparkSession, args: Namespace) -> None:
    """Group stock indices saved as BOURSE/SERIES.csv into panels."""
    panels = files.read_panels(spark, args.panels)
    prices.index_comparison(
        files.read_index_lines(spark, args.input), panels, args.output
    )


@command("project-posts", "input", "output")
def _project_posts(spark: SparkSession, args: Namespace) -> None:
    """Load the posts of forum exports into a typed table."""
    forum.project_posts(files.read_thread_lines(spark, args.input), args.output)


@command("flatten-comments", "input", "output")
def _flatten_comments(spark: SparkSession, args: Namespace) -> None:
    """Load the comment trees of forum exports into a typed table."""
    forum.flatten_comments(files.read_thread_lines(spark, args.input), args.output)


@command("forum-export", "input", "output", "--subs", "--start", "--end")
def _forum_export(spark: SparkSession, args: Namespace) -> None:
    """Convert forum exports into a posts CSV, a comments CSV and a log."""
    scope = Harvest(args.subs, args.start, args.end)
    forum.forum_export(files.read_thread_lines(spark, args.input), args.output, scope)


@command("sanitize-posts", "input", "output")
def _sanitize_posts(spark: SparkSession, args: Namespace) -> None:
    """Turn the posts CSV of forum-export into the sanitized CSV that engagement-report reads."""
    forum.sanitize_post_records(
        files.read_harvested_records(spark, args.input, "forum_posts"), args.output
    )


@command("split-post-records", "input", "output")
def _split_post_records(spark: SparkSession, args: Namespace) -> None:
    """Split sanitized post CSV files into a typed table and rejected records."""
    forum.split_post_records(files.read_post_records(spark, args.input), args.output)


@command("engagement-report", "input", "output")
def _engagement_report(spark: SparkSession, args: Namespace) -> None:
    """Report engagement by day, author and domain from sanitized post CSV files."""
    forum.engagement_report(files.read_post_records(spark, args.input), args.output)


@command("harvest-engagement-report", "input", "output")
def _harvest_engagement_report(spark: SparkSession, args: Namespace) -> None:
    """Report engagement by day, author and domain directly from forum exports."""
    forum.harvest_engagement_report(
        files.read_thread_lines(spark, args.input), args.output
    )


@command("load-harvest", "tables", "--fetched-at", "--tweets", "--threads")
def _load_harvest(spark: SparkSession, args: Namespace) -> None:
    """Load tweet CSV files and forum exports into the tables that the named queries read."""
    if not args.fetched_at or not (args.tweets or args.threads):
        raise SystemExit("give --fetched-at, and --tweets, --threads or both")
    if args.tweets:
        loads.load_tweets(
            files.read_lines(spark, args.tweets), args.fetched_at, args.tables
        )
    if args.threads:
        loads.load_threads(
            files.read_thread_lines(spark, args.threads), args.fetched_at, args.tables
        )


@command("load-forum-csv", "tables", "--posts", "--comments", "--fetched-at")
def _load_forum_csv(spark: SparkSession, args: Namespace) -> None:
    """Load harvested post and comment CSV files into the tables that the named queries read."""
    if not args.posts and not args.comments:
        raise SystemExit("give --posts, --comments or both")
    for table, paths in (
        ("forum_posts", args.posts),
        ("forum_comments", args.comments),
    ):
        if paths:
            loads.load_harvested(
                files.read_harvested_records(spark, paths, table),
                table,
                args.tables,
                args.fetched_at,
            )


@command("search-tweets", "tables", "output", "--terms", "--accounts")
def _search_tweets(spark: SparkSession, args: Namespace) -> None:
    """Search the stored tweets and write the matches for each term as tweet CSV files."""
    tweets.export_searches(
        Tables(spark, args.tables).read("tweets"),
        args.terms,
        args.accounts,
        args.output,
    )


@command("ingest-posts", *STREAM_ARGUMENTS)
def _ingest_posts(spark: SparkSession, args: Namespace) -> None:
    """Append posts from newly arrived forum exports to a table, skipping duplicates."""
    lines = files.stream_lines(spark, args.source, args.batch_bytes)
    ingest_posts(lines, Target(args.target, args.progress, args.every)).wait()


@command("stream-hashtag-sentiment", *STREAM_ARGUMENTS, "--positive", "--negative")
def _stream_hashtag_sentiment(spark: SparkSession, args: Namespace) -> None:
    """Update the daily sentiment per hashtag from newly arrived tweet CSV files."""
    lines = files.stream_lines(spark, args.source, args.batch_bytes)
    daily_hashtag_sentiment(
        lines,
        _read_lexicon(spark, args),
        Target(args.target, args.progress, args.every),
    ).wait()


@command("query", "name", "tables", "--set", "--files", "--save")
def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a folder of tables."""
    query = catalog()[args.name]
    if args.files and "output" not in inspect.signature(query).parameters:
        raise SystemExit(
            f"{args.name} writes no files of its own; use --save to keep its result"
        )
    arguments = _parse_query_arguments(query, args.set) | (
        {"output": args.files} if args.files else {}
    )
    result = query(spark, args.tables, **arguments)
    if args.save:
        write_parquet(result, args.save)
    else:
        result.show()


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all commands."""
    parser = argparse.ArgumentParser(
        prog="tickertalk", description="Set social-media talk beside market prices."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="Print the named queries.")
    for name, (handler, arguments) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for argument in arguments:
            subparser.add_argument(argument, **ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command. If it publishes a run, print the run's output directory."""
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in sorted(catalog().items()):
            print(f"{name:28}{query.__doc__}")
        return
    spark = spark or build_session()
    handler, arguments = COMMANDS[args.command]
    handler(spark, args)
    if "output" in arguments:
        print(find_latest_run(spark, args.output))


def _parse_query_arguments(
    query: Callable[..., DataFrame], settings: Sequence[str]
) -> dict:
    """Parse each `name=value` setting according to the query parameter's type annotation."""
    parameters = inspect.signature(query).parameters.values()
    parsers = {
        param.name: VALUE_PARSERS[param.annotation]
        for param in parameters
        if param.annotation in VALUE_PARSERS
    }
    try:
        return {
            name: parsers[name](value)
            for name, _, value in (setting.partition("=") for setting in settings)
        }
    except (KeyError, ValueError) as error:
        raise SystemExit(
            f"cannot set {error}; {query.__name__} takes: {', '.join(parsers) or 'nothing'}"
        ) from None


def _read_downloads(spark: SparkSession, args: Namespace) -> DataFrame:
    return files.read_downloads(spark, args.input, dated_paths=args.dated_paths)


def _read_lexicon(spark: SparkSession, args: Namespace) -> DataFrame:
    return files.read_lexicon(spark, args.positive, args.negative)


def _read_stopword_lines(spark: SparkSession, args: Namespace) -> DataFrame:
    return (
        files.read_lines(spark, args.stopwords)
        if args.stopwords
        else default_stop_lines(spark)
    )
