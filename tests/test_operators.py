"""Test operators against hand-computed results, including options that the named queries leave at their defaults."""

from collections import Counter
from datetime import date, datetime
from itertools import combinations

from pyspark.sql import functions as F

from tests.support import assert_same_rows, create_df, lines, collect_tuples, table
from tickertalk.operators import (
    activity,
    counts,
    hashtags,
    sentiment,
    sessions,
    signals,
)
from tickertalk.operators.fetches import split_by_fetch_time
from tickertalk.operators.harvest import Harvest, harvest_totals
from tickertalk.operators.series import max_drawdowns
from tickertalk.sources.tweets import parse_tweets


def texts(spark, *values):
    return create_df(spark, "text string", [(value,) for value in values])


def tweets(spark, values):
    return table(
        spark,
        "tweets",
        [
            {"tweet_id": n, "text": text, "fetched_at": datetime.min}
            for n, text in enumerate(values)
        ],
    )


def test_hashtag_counts_differ_between_parsed_and_raw_lines(spark):
    raw_lines = lines(spark, ["u,2020-01-01T00:00:00Z,0,0,#A x #B,N/A,N/A,#A #B,1,p"])
    assert_same_rows(
        counts.hashtag_counts(parse_tweets(raw_lines).good), [("#a", 1), ("#b", 1)]
    )
    assert_same_rows(counts.hashtag_counts(raw_lines, "line"), [("#b", 2)])


def test_project_field_splits_on_commas_inside_quotes(spark):
    fields = counts.project_field(
        lines(spark, ['u,d,0,0,"Up, then down",N/A', "a,b,c,d,,f", "a,b,c,d,,"])
    )
    assert_same_rows(fields.good, [('"Up',), ("",)])
    assert collect_tuples(fields.rejected.select("line_no")) == [(3,)]


def test_stopword_filtering_before_and_after_lowercasing(spark):
    message = texts(spark, "This this Coin coin!")
    stopwords = create_df(spark, "word string", [("this",)])
    assert_same_rows(counts.word_counts(message, stopwords), [("coin", 2)])
    assert_same_rows(
        counts.case_sensitive_stopword_filtered_counts(message, stopwords),
        [("this", 1), ("coin", 1), ("coin!", 1)],
    )


def test_hashtag_sentiment_scores(spark):
    message = texts(spark, "#gold #gold #scam #btc")
    lexicon = create_df(spark, "word string, polarity int", [("gold", 1), ("scam", -1)])
    assert_same_rows(
        sentiment.hashtag_sentiment(message, lexicon),
        [("gold", 2, 2, 924), ("scam", 1, 1, 462)],
    )
    assert_same_rows(
        sentiment.hashtag_sentiment(message, lexicon, length=F.lit(0)),
        [("gold", 2, 2, 0), ("scam", 1, 1, 0)],
    )


def test_word_scores_use_daily_trend_weights(spark):
    up, down, unknown = (date(2020, 1, day) for day in (1, 2, 3))
    dated_text = create_df(
        spark,
        "day date, text string",
        [(up, "buy buy"), (down, "buy sell"), (unknown, "sell")],
    )
    trend = create_df(spark, "day date, weight int", [(up, 1), (down, -1)])
    assert_same_rows(
        signals.trend_word_scores(dated_text, trend), [("buy", 3, 1), ("sell", 2, -1)]
    )


def test_filter_years_accepts_non_consecutive_years(spark):
    days = create_df(
        spark,
        "day date",
        [
            (date(2010, 12, 31),),
            (date(2011, 1, 1),),
            (date(2012, 6, 1),),
            (date(2013, 12, 31),),
        ],
    )
    assert_same_rows(
        activity.filter_years(days, {2013, 2011}),
        [(date(2011, 1, 1),), (date(2013, 12, 31),)],
    )
    assert activity.filter_years(days, []).isEmpty()


def test_harvest_totals_exclude_incomplete_final_slice(spark):
    posts = create_df(
        spark,
        "sub string, created bigint",
        [("a", second) for second in (99, 100, 110, 111, 121, 122)],
    )
    expected = [
        ("a", 100, 2),
        ("a", 111, 2),
        ("b", 100, 0),
        ("b", 111, 0),
        (None, None, 4),
    ]
    assert_same_rows(
        harvest_totals(
            posts, Harvest(["a", "b"], start=100, end=130, slice_seconds=10)
        ),
        expected,
    )


def test_drawdown_starts_at_first_occurrence_of_peak(spark):
    def day(day_of_month):
        return datetime(2020, 1, day_of_month)

    prices = {"dips": [5, 10, 8, 10, 5, 9, 10, 5], "sinks": [4, 1], "rises": [1, 2]}
    quotes = [
        (name, day(n), float(price))
        for name, values in prices.items()
        for n, price in enumerate(values, 1)
    ]
    assert_same_rows(
        max_drawdowns(
            create_df(
                spark, "series string, quoted_at timestamp_ntz, price double", quotes
            )
        ),
        [
            ("dips", 0.5, day(2), day(5), day(7)),
            ("sinks", 0.75, day(1), day(2), None),
            ("rises", 0.0, day(1), day(1), day(2)),
        ],
    )


def test_session_gap_threshold_is_inclusive(spark):
    comments = [
        {"author": "a", "created": ts, "comment_id": str(ts), "post_id": "p"}
        for ts in (-5, 5, 15, 15, 26)
    ]
    result = sessions.author_sessions(table(spark, "forum_comments", comments), gap=10)
    assert_same_rows(result, [("a", -5, 15, 3, 1), ("a", 26, 26, 1, 1)])


def test_hashtag_pairs_are_complete_for_very_long_tweets(spark):
    tag_id_sets = [
        range(200),
        range(50, 260),
        range(50, 260),
        range(0, 400, 3),
        (1, 2),
        (2, 399),
        (2, 60),
        (3, 399),
    ]
    tag_lists = [sorted(f"#t{tag_id}" for tag_id in tag_ids) for tag_ids in tag_id_sets]
    expected = Counter(pair for tags in tag_lists for pair in combinations(tags, 2))
    result = hashtags.hashtag_pairs(tweets(spark, map(" ".join, tag_lists))).drop(
        "lift"
    )
    assert_same_rows(result, [(*pair, n) for pair, n in expected.items() if n >= 2])


def test_min_support_threshold_is_exact(spark):
    messages = ["#a #b #c"] * 7 + ["#d #e"] * 6 + ["#alone"] * 57 + ["untagged"] * 30
    result = hashtags.frequent_hashtag_sets(
        tweets(spark, messages), min_tweets=2, one_in=10
    )
    assert_same_rows(
        result, [("#a #b", 2, 7), ("#a #c", 2, 7), ("#b #c", 2, 7), ("#a #b #c", 3, 7)]
    )


def test_fetch_batches_contain_each_row_exactly_once(spark):
    times = [
        datetime(2015, 3, 8, 2, minute, 0, 1) for minute in (0, 1, 1, 1, 1, 2, 3, 4, 5)
    ]
    batches = [
        collect_tuples(batch)
        for batch in split_by_fetch_time(
            create_df(spark, "fetched_at timestamp_ntz", zip(times)), 4
        )
    ]
    assert len(batches) > 1
    assert [time for batch in batches for (time,) in sorted(batch)] == times
