"""Jobs that process tweet CSV files or export search results in the same format."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tickertalk.functions.text import extract_hashtags
from tickertalk.operators.activity import (
    PERIODS,
    Periods,
    filter_years,
    volume_by_period,
)
from tickertalk.operators.counts import (
    count_tokens,
    hashtag_counts,
    case_sensitive_stopword_filtered_counts,
    merge_counts,
    project_field,
    word_counts,
)
from tickertalk.operators.ranking import sort_by_count, sort_by_key
from tickertalk.operators.search import search_tweets, with_account_positions
from tickertalk.operators.sentiment import hashtag_sentiment, tags_and_length
from tickertalk.sinks.formats import write_counts, write_scores, write_tweet_csv
from tickertalk.sinks.runs import Run
from tickertalk.sources.parsed import ParseResult
from tickertalk.sources.tweets import parse_tweets


def read_tweets(lines: DataFrame, output: str | None = None) -> DataFrame:
    """Write `tweets`: a typed table that records the source file and line of every row."""
    with Run(lines.sparkSession, output) as run:
        return run.store("tweets", run.accept(parse_tweets(lines)))


def top_hashtags(lines: DataFrame, output: str | None = None) -> DataFrame:
    """Write `counts`: hashtag counts from tweet text, most frequent first."""
    with Run(lines.sparkSession, output) as run:
        tagged = run.accept(
            parse_tweets(lines).read_once(extract_hashtags("text").alias("tags"))
        )
        return _publish_ranking(
            run, count_tokens(tagged, tagged.tags, "hashtag"), "hashtag"
        )


def top_words(
    lines: DataFrame, stopwords: DataFrame, output: str | None = None
) -> DataFrame:
    """Write `counts`: counts of normalised words in tweet text, excluding stop words, most frequent first."""
    with Run(lines.sparkSession, output) as run:
        return _publish_ranking(
            run,
            word_counts(run.accept(parse_tweets(lines).read_once("text")), stopwords),
            "word",
        )


def sentiment_report(
    lines: DataFrame, lexicon: DataFrame, output: str | None = None
) -> DataFrame:
    """Write `scores`: every lexicon hashtag, scored by the sentiment and length of its tweets."""
    with Run(lines.sparkSession, output) as run:
        tagged = run.accept(parse_tweets(lines).read_once(*tags_and_length()))
        return _publish_scores(
            run,
            hashtag_sentiment(tagged, lexicon, length=tagged.length, tags=tagged.tags),
        )


def tweet_activity(
    lines: DataFrame, output: str | None = None, periods: Periods = PERIODS
) -> DataFrame:
    """Write the retweet-weighted volume per day as `daily`, plus one table per period."""
    with Run(lines.sparkSession, output) as run:
        tweets = run.accept(parse_tweets(lines).read_once("posted_at", "retweets"))
        daily = sort_by_key(volume_by_period(tweets, periods), "day")
        run.write("daily", daily)
        for period, years in periods.items():
            run.write(period, filter_years(daily, years).drop("period"))
        return daily


def raw_line_hashtags(lines: DataFrame, output: str | None = None) -> DataFrame:
    """Like `top_hashtags`, but count over unparsed lines, so any text file can be used as input."""
    with Run(lines.sparkSession, output) as run:
        return _publish_ranking(run, hashtag_counts(lines, "line"), "hashtag")


def raw_field_words(
    lines: DataFrame, stopword_lines: DataFrame, output: str | None = None
) -> DataFrame:
    """Like `top_words`, but comparable with counts from tools that split lines on every comma and space.

    Stop words are matched case-sensitively, before words are lowercased. Punctuation is preserved.
    """
    stopwords = stopword_lines.selectExpr("line AS word")
    with Run(lines.sparkSession, output) as run:
        return _publish_ranking(
            run,
            case_sensitive_stopword_filtered_counts(
                run.accept(project_field(lines)), stopwords
            ),
            "word",
        )


def raw_line_sentiment(
    lines: DataFrame, lexicon: DataFrame, output: str | None = None
) -> DataFrame:
    """Like `sentiment_report`, but treat each unparsed line as one message."""
    with Run(lines.sparkSession, output) as run:
        return _publish_scores(run, hashtag_sentiment(lines, lexicon, "line"))


def merge_count_files(counts: ParseResult, output: str | None = None) -> DataFrame:
    """Write `counts`: one ranking merged from the count files of separate runs, as parsed by `read_counts`."""
    with Run(counts.good.sparkSession, output) as run:
        return _publish_ranking(run, merge_counts(run.accept(counts)), "word")


def export_searches(
    fetches: DataFrame,
    terms: Sequence[str],
    accounts: Sequence[str] = (),
    output: str | None = None,
) -> DataFrame:
    """Write `searches`: matching tweets as CSV, partitioned by search term and sorted by account, newest first."""
    with Run(fetches.sparkSession, output) as run:
        hits = search_tweets(fetches, terms, accounts)
        run.write(
            "searches",
            hits.sortWithinPartitions("term", "hit"),
            write_tweet_csv,
            folder_by=["term"],
        )
        return with_account_positions(hits).select(
            "term",
            "tweet_id",
            "username",
            "position",
            "posted_at",
            "retweets",
            "favorites",
            "text",
        )


def _publish_ranking(run: Run, counts: DataFrame, key: str) -> DataFrame:
    ranked = sort_by_count(counts, key)
    run.write("counts", ranked, write_counts, key=key)
    return ranked


def _publish_scores(run: Run, scores: DataFrame) -> DataFrame:
    sorted_scores = sort_by_key(scores, "tag")
    run.write("scores", sorted_scores, write_scores)
    return sorted_scores
