"""Test named queries on small synthetic datasets against hand-calculated results."""

from datetime import UTC, date, datetime, timedelta
from itertools import count

import pytest

from tests.support import append_table_file, assert_same_rows, collect_tuples
from tickertalk.plans import catalog
from tickertalk.sources.tables import SCHEMAS

WORD_LISTS = [
    ("positive", "Good"),
    ("positive", "both"),
    ("negative", "bad"),
    ("negative", "both"),
    ("stop", "The"),
]
NAN = float("nan")
IDS = count(1000)


def day(day_no: int) -> date:
    """Convert a day number to a date, where day 1 is 2016-01-01."""
    return date(2015, 12, 31) + timedelta(day_no)


def at(day_no: float) -> datetime:
    return datetime(2015, 12, 31) + timedelta(day_no)


def second(day_no: float) -> int:
    return int(at(day_no).replace(tzinfo=UTC).timestamp())


def tweet(day_no: float | None, text: str | None = None, **overrides) -> dict:
    return {
        "tweet_id": next(IDS),
        "posted_at": day_no and at(day_no),
        "text": text,
        "fetched_at": at(400),
        **overrides,
    }


def post(post_id: str, created: float = 1, **overrides) -> dict:
    return {
        "post_id": post_id,
        "created": second(created),
        "sub": "coin",
        "fetched_at": at(400),
        **overrides,
    }


def comment(
    comment_id: str, post_id: str = "p", created: float = 1, **overrides
) -> dict:
    return {
        **post(post_id, created),
        "comment_id": comment_id,
        "parent_id": f"t3_{post_id}",
        **overrides,
    }


def make_stale_fetch(row: dict, **overrides) -> dict:
    """Return a copy of the row with an earlier fetch timestamp and any overrides applied."""
    return {**row, "fetched_at": at(399), **overrides}


def closes(prices: dict) -> list[dict]:
    return [
        {"close_day": day(day_no), "price": float(price)}
        for day_no, price in prices.items()
    ]


def quotes(series: str, prices: dict) -> list[dict]:
    return [
        {"series": series, "quoted_at": at(day_no), "price": price}
        for day_no, price in prices.items()
    ]


def index_file(series: str, values: list[tuple]) -> list[dict]:
    lines = [
        "header",
        *(f"{day(day_no)},1,2,3,4,5,6,{value}" for day_no, value in values),
    ]
    return [
        {"series": series, "bourse": "b", "line_no": n, "line": line}
        for n, line in enumerate(lines, 1)
    ]


def make_dated_lines(texts: list[tuple]) -> list[dict]:
    return [
        {"file_name": "f", "line_no": n, "line": f"{day(day_no)} {text}"}
        for n, (day_no, text) in enumerate(texts)
    ]


@pytest.fixture
def ask(spark, tmp_path):
    def run_query(query_name: str, **tables: list[dict]) -> list[tuple]:
        lookup_rows = [
            {"list_name": name, "line_no": n, "line": line}
            for n, (name, line) in enumerate(WORD_LISTS)
        ]
        for table in SCHEMAS:
            append_table_file(
                tmp_path,
                table,
                lookup_rows if table == "lookup_lines" else tables.get(table, []),
            )
        return collect_tuples(catalog()[query_name](spark, str(tmp_path)))

    return run_query


def test_trend_runs_requires_26_points(ask):
    rising = quotes("rising", {n: float(n) for n in range(1, 27)})
    short = quotes("short", {n: float(n) for n in range(1, 26)})
    expected = [
        ("rising", at(1), at(1), "flat", 1, 1.0, 1.0),
        ("rising", at(2), at(26), "up", 25, 2.0, 26.0),
        ("short", at(1), at(25), "flat", 25, 1.0, 25.0),
    ]
    assert_same_rows(ask("trend_runs", price_quotes=rising + short + short), expected)


def test_stack_series_keeps_sources_separate(ask):
    actual = ask(
        "stack_series",
        index_lines=index_file("coin", [(1, 5), (1, 6), (1, "N/A")]),
        price_quotes=quotes("coin", {1.5: 2.0, 1.25: 1.0, 1.75: None}),
        coin_closes=closes({1: 3, 2: NAN}),
    )
    assert_same_rows(
        actual,
        [
            (source, "coin", day(1), y)
            for source, y in (("index", 6.0), ("quotes", 2.0), ("benchmark", 3.0))
        ],
    )


def test_monthly_price_bars_includes_zero_and_negative_prices(ask):
    rows = quotes("s", {31.5: 0.0, 1: None, 2: 4.0, 3: 9.0, 4: -1.0, 32: 7.0})
    expected = [
        ("s", day(1), 4.0, 9.0, -1.0, 0.0, 4),
        ("s", day(32), 7.0, 7.0, 7.0, 7.0, 1),
    ]
    assert_same_rows(ask("monthly_price_bars", price_quotes=rows * 2), expected)


def test_filled_daily_prices_forward_fills_last_positive_quote(ask):
    actual = ask(
        "filled_daily_prices",
        price_quotes=quotes("s", {1: 1.0, 1.5: 2.0, 2: 0.0, 4: 3.0, 5: None}),
    )
    assert_same_rows(
        actual,
        [
            *(("s", day(1 + age), 2.0, age, 100.0) for age in range(3)),
            ("s", day(4), 3.0, 0, 150.0),
        ],
    )


def test_index_loss_overlap_uses_only_common_dates(ask):
    # Index returns are -1/2, -1/2, 1, 1; coin returns are -1/2, 1, -1/2, 1.
    lines = index_file(
        "i", [(1, 8), (2, 4), (3, 99), (4, 2), (5, 4), (6, 8)]
    ) + index_file("flat", [(1, 5), (2, 5), (4, 5)])
    actual = ask(
        "index_loss_overlap",
        index_lines=lines,
        coin_closes=closes({1: 2, 2: 1, 4: 2, 5: 1, 6: 2}),
    )
    assert_same_rows(actual, [("i", 4, 1, 1, 1, 1, 0.0), ("flat", 2, 0, 0, 1, 1, None)])


def test_rolling_coin_correlation_requires_30_pairs(ask):
    prices = {n: 1.0 + n % 2 for n in range(1, 40)}
    rows = quotes("opposite", {n: 3 - prices[n] for n in range(1, 32)}) + quotes(
        "29 pairs", {n: prices[n] for n in range(1, 31)}
    )
    rows += quotes("flat", dict.fromkeys(range(1, 32), 5.0))
    actual = ask(
        "rolling_coin_correlation", price_quotes=rows, coin_closes=closes(prices)
    )
    assert_same_rows(actual, [("opposite", day(31), -1.0), ("flat", day(31), None)])


def test_return_regression_requires_10_pairs(ask):
    # Coin returns alternate between 1 and -1/2; returns on the squared prices alternate between 3 and -3/4.
    prices = {n: 1.0 + n % 2 for n in range(1, 12)}
    rows = quotes("square", {n: prices[n] ** 2 for n in prices}) + quotes(
        "9 pairs", {n: prices[n] for n in range(1, 11)}
    )
    actual = ask(
        "return_regression",
        price_quotes=rows + quotes("flat", dict.fromkeys(prices, 5.0)),
        coin_closes=closes(prices),
    )
    assert_same_rows(
        actual, [("square", 10, 0.5, 2.5, 1.0), ("flat", 10, 0.0, 0.0, None)]
    )


def test_attach_post_filters_on_latest_fetch_with_inclusive_time_bounds(ask):
    timestamps = {
        "first": 1420070400,
        "last": 1492537581,
        "early": 1420070399,
        "late": 1492537582,
    }
    posts = [
        {**post(name), "created": timestamp} for name, timestamp in timestamps.items()
    ] + [post("moved", sub="Coin"), make_stale_fetch(post("moved"))]
    comments = [
        comment(name, name, sub="other") for name in (*timestamps, "moved", "missing")
    ]
    actual = ask("attach_post", forum_posts=posts * 2, forum_comments=comments * 2)
    assert_same_rows(
        actual,
        [
            (name, name, f"t3_{name}", None, second(1), None, "coin")
            for name in ("first", "last")
        ],
    )


def test_harvest_audit_counts_each_failed_check(ask):
    comments = [
        comment("a", created=2),
        comment("b", created=1, parent_id="t1_a"),
        comment("b", created=1, parent_id="t1_a"),
    ]
    comments.append(comment("c", "missing", parent_id="t1_p", sub="other"))
    actual = ask(
        "harvest_audit",
        forum_posts=[post("p", 2), make_stale_fetch(post("p", 2), sub="old")],
        forum_comments=comments,
    )
    assert_same_rows(
        actual,
        [
            ("coin", 1, 1, 3, 2, 0, 0, 1),
            ("old", 1, 0, 0, 0, 0, 0, 0),
            ("other", 0, 0, 1, 1, 1, 1, 0),
        ],
    )


def test_thread_summary_ranks_null_scores_last(ask):
    comments = [
        comment("a", author="x"),
        comment("c", score=-5, author="X"),
        comment("b", created=0.5, score=-5, author="x"),
    ]
    comments += [comment("e", "q"), comment("d", "q", 2)]
    actual = ask(
        "thread_summary",
        forum_posts=[post("p"), post("q"), post("r")],
        forum_comments=comments,
    )
    assert_same_rows(
        actual,
        [
            ("p", "coin", 3, 2, -43200, "b"),
            ("q", "coin", 2, 0, 0, "d"),
            ("r", "coin", 0, 0, None, None),
        ],
    )


def test_author_retention_counts_calendar_months(ask):
    posts = [post("p", 0, author="a"), post("q", 0, author="A"), post("r", 0)]
    comments = [
        comment("1", created=1, author="a"),
        comment("2", created=31, author="a"),
        comment("3", created=61, author="b"),
    ]
    december = date(2015, 12, 1)
    actual = ask("author_retention", forum_posts=posts, forum_comments=comments)
    assert_same_rows(
        actual, [(december, 0, 2, 2), (december, 1, 1, 2), (day(61), 0, 1, 1)]
    )


def test_word_collocations_requires_five_occurrences_and_does_not_span_stop_words(ask):
    texts = ["Go, go\ngo go GO go!", *["go up"] * 4, "go the up", "far go"]
    actual = ask(
        "word_collocations",
        forum_comments=[comment(str(n), text=text) for n, text in enumerate(texts)],
    )
    assert_same_rows(actual, [("go", "go", 5, 5 * 10 / (9 * 6))])


def test_distinctive_sub_words_breaks_ties_at_rank_20_by_word(ask):
    tied_words = [f"w{n:02d}" for n in range(21)]
    text = " ".join(
        tied_words * 5 + ["zoo"] * 6 + ["rare"] * 4 + ["the"] * 9 + ["shared"] * 15
    )
    actual = ask(
        "distinctive_sub_words",
        forum_comments=[
            comment("a", text=text),
            comment("b", text="shared " * 5, sub="other"),
        ],
    )
    tied_rows = [
        ("coin", word, 5, 1.0, rank) for rank, word in enumerate(tied_words[:19], 2)
    ]
    assert_same_rows(
        actual,
        [("coin", "zoo", 6, 1.0, 1), *tied_rows, ("other", "shared", 5, 0.25, 1)],
    )


def test_comment_sentiment_counts_empty_and_neutral_comments(ask):
    texts = ["GOOD! both bad", "not bad", "good bad", None]
    actual = ask(
        "comment_sentiment",
        forum_comments=[
            comment(str(n), created=31, text=text) for n, text in enumerate(texts)
        ],
    )
    assert actual == [("coin", day(1), 4, 3, 3, 1, 1)]


def test_post_vote_history_creates_new_version_when_votes_revert(ask):
    fetches = [
        post("p", ups=ups, fetched_at=at(day_no))
        for day_no, ups in {5: None, 4: 1, 1: 1, 3: 2, 2: 1, 6: None}.items()
    ]
    versions = [
        (at(1), at(3), 1),
        (at(3), at(4), 2),
        (at(4), at(5), 1),
        (at(5), None, None),
    ]
    assert_same_rows(
        ask("post_vote_history", forum_posts=fetches * 2),
        [("p", *v, None, None, None) for v in versions],
    )


def test_message_sentiment_counts_repeated_hashtags_and_ignores_plain_words(ask):
    rows = [
        tweet(1, text, tweet_id=n)
        for n, text in enumerate(
            ["#Good ##good #bad bad", "#both\t#bad", "good x#good"]
        )
    ]
    assert_same_rows(
        ask(
            "message_sentiment",
            tweets=[*rows, *rows, make_stale_fetch(rows[2], text="#good")],
        ),
        [(0, 3, 1), (1, 2, 0)],
    )


def test_hashtag_bursts_requires_at_least_five_times_the_mean(ask):
    specs = [
        (1, "#exact", 4),
        *((n, "#exact #below", 1) for n in range(2, 30)),
        (29, "#below", 1),
    ]
    specs += [(30, "#Exact #exact #below", 5), (30, "#few", 4), (None, "#few", 1)]
    actual = ask(
        "hashtag_bursts",
        tweets=[
            tweet(day_no, text) for day_no, text, copies in specs for _ in range(copies)
        ],
    )
    assert actual == [("#exact", day(30), 5, 28)]


def test_monthly_top_hashtags_breaks_ties_at_rank_10_by_tag(ask):
    tags = [f"#{letter}" for letter in "abcdefghij"]
    actual = ask(
        "monthly_top_hashtags",
        tweets=[
            tweet(31.5, " ".join(reversed(tags))),
            tweet(1, "#z #Z"),
            tweet(32, "#j"),
        ],
    )
    tied_rows = [(day(1), tag, 1, rank, 1 / 12) for rank, tag in enumerate(tags[:9], 2)]
    assert_same_rows(
        actual, [(day(1), "#z", 2, 1, 2 / 12), *tied_rows, (day(32), "#j", 1, 1, 1.0)]
    )


def test_daily_market_signals_fills_missing_activity_with_zero(ask):
    actual = ask(
        "daily_market_signals",
        tweets=[tweet(1, retweets=4), tweet(1.5), tweet(None)],
        forum_posts=[post("p", 2, score=-3), post("q", 2)],
        forum_comments=[comment("c", "missing", 3)],
        coin_closes=closes({1: 7}),
    )
    assert_same_rows(
        actual,
        [
            (day(1), 7.0, 2, 6, 0, 0, 0),
            (day(2), None, 0, 0, 2, -3, 0),
            (day(3), None, 0, 0, 0, 0, 1),
        ],
    )


def test_daily_sentiment_index_is_weighted_by_reach(ask):
    rows = [
        tweet(1, "#good #good", retweets=2),
        tweet(1, "#bad", retweets=-7),
        tweet(1, "#good #bad"),
        tweet(1, "#x"),
    ]
    assert ask("daily_sentiment_index", tweets=rows, coin_closes=closes({2: 7})) == [
        (day(1), 1, 1, 1, (2 * 3 - 1) / 5, None)
    ]


# Smoothing preserves a parabola except near the series boundaries. This one peaks on day 60.
PARABOLA = closes({n: 5000 - (n - 60) ** 2 for n in range(1, 121)})


def test_hashtag_trend_scores_changes_direction_after_price_peak(ask):
    rows = [
        tweet(60, "#a #A"),
        tweet(61, "#a"),
        tweet(1, "#a"),
        tweet(200, "#a"),
        tweet(None, "#a"),
    ]
    assert ask("hashtag_trend_scores", tweets=rows, coin_closes=PARABOLA) == [
        ("#a", 5, 2, 1, 1)
    ]


def test_engagement_by_trend_treats_days_without_prices_as_flat(ask):
    posts = [
        post("a", 59, ups=1, score=-2),
        post("b", 60, ups=2, num_comments=4),
        post("c", 61, downs=3),
        post("d", 200),
    ]
    expected = [
        ("coin", "up", 2, 3, 0, -2, 4),
        ("coin", "down", 1, 0, 3, 0, 0),
        ("coin", "flat", 1, 0, 0, 0, 0),
    ]
    assert_same_rows(
        ask("engagement_by_trend", forum_posts=posts, coin_closes=PARABOLA), expected
    )


def test_rise_fall_words_requires_ten_occurrences_on_days_with_price_changes(ask):
    lines = make_dated_lines(
        [
            (2, "Moon! " * 8 + "the"),
            (3, "moon " * 2 + "nine " * 9),
            (4, "nine flat"),
            (1, "nine"),
        ]
    )
    actual = ask(
        "rise_fall_words",
        dated_lines=lines,
        coin_closes=closes({1: 1, 2: 2, 3: 1, 4: 1}),
    )
    assert_same_rows(actual, [("moon", 8, 2, (9 / 10) / (3 / 13))])


def test_volume_return_lags_fills_days_between_tweets_with_zero(ask):
    # Volumes of 2, 0 and 4 are followed, a day later, by returns of 0, -1/2 and 1/2.
    rows = [tweet(1, retweets=1), tweet(3, retweets=3)]
    actual = ask(
        "volume_return_lags", tweets=rows, coin_closes=closes({1: 4, 2: 4, 3: 2, 4: 3})
    )
    stats_by_lag = {
        -1: (1, None, None),
        0: (2, -1.0, 1.0),
        1: (3, 1.0, 0.0),
        2: (2, -1.0, None),
        3: (1, None, None),
    }
    assert_same_rows(
        actual,
        [(lag, *stats_by_lag.get(lag, (0, None, None))) for lag in range(-14, 15)],
    )


def test_big_move_activity_counts_overlapping_event_windows_independently(ask):
    actual = ask(
        "big_move_activity",
        tweets=[tweet(10, retweets=5)],
        coin_closes=closes({1: 10, 2: 11, 3: 22, 4: 20}),
    )
    assert_same_rows(
        actual,
        [("up", offset, 2, 3.0 if offset == 7 else 0.0) for offset in range(-7, 8)],
    )


def test_account_price_impact_requires_three_days_with_next_day_return(ask):
    rows = [tweet(n, username="a") for n in (1, 1.5, 2, 3)] + [
        tweet(n, username="A") for n in (2, 3, 4)
    ]
    assert_same_rows(
        ask(
            "account_price_impact",
            tweets=rows,
            coin_closes=closes({1: 1, 2: 3, 3: 3, 4: 1.5}),
        ),
        [("a", 3, 1, 0.5)],
    )


def test_tweet_price_asof_includes_exact_timestamp_matches(ask):
    rows = [tweet(day_no, tweet_id=n) for n, day_no in enumerate([2, 1.5, 50, None])]
    actual = ask(
        "tweet_price_asof",
        tweets=rows,
        price_quotes=quotes("coin", {2: 5.0, 3: 6.0, 4: NAN}) + quotes("x", {1: 9.0}),
    )
    expected = [
        (0, at(2), at(2), 5.0, 6.0),
        (1, at(1.5), None, None, 5.0),
        (2, at(50), at(3), 6.0, 6.0),
    ]
    assert_same_rows(actual, [*expected, (3, None, None, None, None)])


def test_shared_link_domains_repairs_malformed_urls(ask):
    rows = [
        tweet(
            1,
            "HTTP:// A.example/x https://a.example http://www.a.example http://",
            retweets=2,
        )
    ]
    posts = [
        post("p", url="https://a.example:80", score=4),
        post("q", url="http://b.example"),
        post("r", url="/r/x"),
    ]
    expected = [
        ("a.example", 1, 3, 1, 4),
        ("www.a.example", 1, 3, 0, 0),
        ("b.example", 0, 0, 1, 0),
    ]
    assert_same_rows(
        ask("shared_link_domains", tweets=rows, forum_posts=posts), expected
    )


def test_word_signal_backtest_has_no_lookahead_bias(ask):
    lines = make_dated_lines(
        [(1, "buy"), (2, "sell sell buy"), (3, "buy new"), (5, "buy")]
    )
    actual = ask(
        "word_signal_backtest",
        dated_lines=lines,
        coin_closes=closes({1: 1, 2: 2, 3: 1, 4: 3, 5: 6}),
    )
    expected = [
        (day(1), 1.0, None, None, False, 1.0, 2.0),
        (day(2), -0.5, 1.0, 1.0, False, 1.0, 1.0),
        (day(3), 2.0, 0.5, 0.25, True, 3.0, 3.0),
        (day(4), 1.0, None, 0.5, False, 3.0, 6.0),
    ]
    assert_same_rows(actual, expected)
