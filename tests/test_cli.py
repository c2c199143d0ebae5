"""End-to-end tests for every CLI job, from raw input files to published output. All test data is synthetic."""

import csv
import json
from datetime import date, datetime
from pathlib import Path

import pytest

from tests.support import (
    append_table_file,
    assert_same_rows,
    collect_tuples,
    write_text,
    read_output_lines,
)
from tickertalk import cli
from tickertalk.jobs import histories
from tickertalk.plans import catalog
from tickertalk.sources import files
from tickertalk.sources.posts import SANITIZED_COLUMNS
from tickertalk.sources.tweets import HEADER

EDGE_CASE_TEXTS = [' a "b",\r\nc\\ ', "\r", "#x\n", "\t", '"']


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a function that runs a CLI command, resolving `./` paths under `tmp_path`, and returns its stdout."""

    def run_command(command_line: str) -> str:
        cli.main(
            [
                str(tmp_path / arg) if arg.startswith("./") else arg
                for arg in command_line.split()
            ],
            spark,
        )
        return capsys.readouterr().out.strip()

    return run_command


@pytest.fixture
def tweet_files(tmp_path):
    def make_tweet_line(text: str, year: int = 2015, retweets: int = 0) -> str:
        return f"u,{year}-01-01T00:00:00Z,{retweets},0,{text},N/A,N/A,N/A,1,p"

    write_text(
        tmp_path / "tweets/a.csv",
        "\r\n".join([HEADER, make_tweet_line('"The gold, #Gold"', 2011, 4), "cut,off"]),
    )
    write_text(
        tmp_path / "tweets/more/b.csv",
        "\n".join(
            [HEADER, make_tweet_line("#gold #scam RT"), make_tweet_line("gold", 2009)]
        ),
    )
    write_text(tmp_path / "positive", "gold\n")
    write_text(tmp_path / "negative", "scam\n")


@pytest.fixture
def price_files(tmp_path):
    coin_prices = {
        f"2020-01-0{day}": price for day, price in enumerate([1, 2, 9, 4, 3, 3, 3], 1)
    }
    write_text(
        tmp_path / "prices/m/coin/1.json", json.dumps({"bpi": coin_prices}, indent=1)
    )
    write_text(tmp_path / "prices/m/coin/2.json", "Service unavailable")
    write_text(
        tmp_path / "prices/m/gold/1.json",
        '{"dataset": {"data": [["2020-01-08", 1, 2, 3, 4, 5, 6.5]]}}',
    )
    write_text(
        tmp_path / "dated/a.txt",
        "2020-01-02 buy buy\n2020-01-05 buy sell\nundated\n2021-01-01 hold\n",
    )


@pytest.fixture
def export_files(tmp_path):
    def make_thread_json(post_id: str, ups: int, subreddit: str = "coin") -> str:
        replies = [
            {"id": str(i), "body": text} for i, text in enumerate(EDGE_CASE_TEXTS)
        ]
        post = {
            "id": post_id,
            "sub": subreddit,
            "created": 100.0,
            "selftext": EDGE_CASE_TEXTS[0],
            "url": "http://A.example/x",
        }
        votes = {"ups": ups, "downs": 0, "score": ups, "num_comments": 2}
        return json.dumps(
            {
                **post,
                **votes,
                "comments": [
                    {"id": "top", "body": "", "replies": replies},
                    {"id": "stub"},
                ],
            }
        )

    write_text(
        tmp_path / "threads/1.json",
        "\n".join([make_thread_json("q", 1, "other"), "{", make_thread_json("p", 1)]),
    )
    write_text(tmp_path / "threads/2.json", make_thread_json("p", 7))


def read_csv_rows(output_dir: str) -> list[dict]:
    rows = []
    for part_file in sorted(Path(output_dir).glob("part-*")):
        with part_file.open(newline="") as file:
            rows += csv.DictReader(file)
    return rows


@pytest.mark.usefixtures("tweet_files")
@pytest.mark.parametrize(
    ("command", "name", "expected"),
    [
        ("top-hashtags", "counts", ["#gold\t2", "#scam\t1"]),
        ("top-words", "counts", ["#gold\t2", "gold\t2", "#scam\t1"]),
        (
            "top-words --stopwords ./positive",
            "counts",
            ["#gold\t2", "#scam\t1", "rt\t1", "the\t1"],
        ),
        ("raw-line-hashtags", "counts", ["#gold\t1", "#scam\t1"]),
        (
            "raw-field-words",
            "counts",
            ["gold\t2", "text\t2", '"the\t1', "#gold\t1", "#scam\t1", "rt\t1"],
        ),
        (
            "sentiment-report --positive ./positive --negative ./negative",
            "scores",
            ["gold\t[406,0]", "scam\t[196,0]"],
        ),
        (
            "raw-line-sentiment --positive ./positive --negative ./negative",
            "scores",
            ["gold\t[3540,0]", "scam\t[3306,0]"],
        ),
    ],
)
def test_text_reports(run, command, name, expected):
    assert read_output_lines(Path(run(f"{command} ./tweets ./out"), name)) == expected


@pytest.mark.usefixtures("tweet_files")
def test_read_tweets_parses_valid_lines_and_rejects_malformed_lines(spark, run):
    output_dir = run("read-tweets ./tweets ./out")
    assert_same_rows(
        spark.read.parquet(f"{output_dir}/tweets").select("line_no", "retweets"),
        [(2, 4), (2, 0), (3, 0)],
    )
    assert collect_tuples(
        spark.read.parquet(f"{output_dir}/rejected").drop("file_name")
    ) == [(3, "cut,off", "fields")]


@pytest.mark.usefixtures("tweet_files")
def test_tweet_activity_writes_full_and_per_period_outputs(spark, run):
    output_dir = run("tweet-activity ./tweets/a.csv ./tweets/more/b.csv ./out")
    assert spark.read.parquet(f"{output_dir}/daily").count() == 3
    assert collect_tuples(spark.read.parquet(f"{output_dir}/2011-2014")) == [
        (date(2011, 1, 1), 5)
    ]
    assert collect_tuples(spark.read.parquet(f"{output_dir}/2015-2017")) == [
        (date(2015, 1, 1), 1)
    ]


@pytest.mark.usefixtures("tweet_files")
def test_merged_counts_match_single_run(run):
    count_paths = " ".join(
        run(f"top-words {path} ./out") + "/counts"
        for path in ("./tweets/a.csv", "./tweets/more")
    )
    assert read_output_lines(
        run(f"merge-count-files {count_paths} ./merged") + "/counts"
    ) == ["#gold\t2", "gold\t2", "#scam\t1"]


@pytest.mark.usefixtures("price_files")
def test_word_scores_are_computed_from_trend_day_lists(spark, run):
    output_dir = run(
        "words-vs-trend ./dated ./out --prices ./prices/m/coin/1.json --window 3 --order 1"
    )
    assert read_output_lines(f"{output_dir}/scores") == [
        "buy\t3\t1",
        "hold\t1\t0",
        "sell\t1\t-1",
    ]
    assert collect_tuples(
        spark.read.parquet(f"{output_dir}/rejected").select("line")
    ) == [("undated",)]

    rescored_dir = run(
        f"trend-word-scores ./dated ./again --rising {output_dir}/days/up --falling {output_dir}/days/down"
    )
    assert read_output_lines(f"{rescored_dir}/scores") == read_output_lines(
        f"{output_dir}/scores"
    )
    assert read_output_lines(run("dated-word-counts ./dated ./counts") + "/counts") == [
        "\t3",
        "buy\t3",
        "hold\t1",
        "sell\t1",
    ]


@pytest.mark.usefixtures("price_files")
@pytest.mark.parametrize(
    ("switch", "rising", "falling"), [("", "up", "down"), ("--invert", "down", "up")]
)
def test_price_trends_list_days_by_market(spark, run, switch, rising, falling):
    output_dir = run(f"price-trends ./prices ./out --window 3 --order 1 {switch}")
    assert read_output_lines(f"{output_dir}/days/{rising}") == [
        "m\t2020-01-02",
        "m\t2020-01-03",
        "m\t2020-01-04",
    ]
    assert read_output_lines(f"{output_dir}/days/{falling}") == [
        "m\t2020-01-05",
        "m\t2020-01-06",
    ]
    assert collect_tuples(
        spark.read.parquet(f"{output_dir}/rejected").select("body")
    ) == [("Service unavailable",)]


@pytest.mark.usefixtures("price_files")
def test_price_downloads_are_compared_and_loaded_into_history(spark, run, tmp_path):
    comparison = collect_tuples(
        spark.read.parquet(run("asset-comparison ./prices ./out") + "/comparison")
    )
    assert comparison[-2:] == [
        ("m", date(2020, 1, 7), 3.0, None),
        ("m", date(2020, 1, 8), None, 6.5),
    ]

    run("price-history-load ./prices ./store")
    assert histories.price_history(spark, str(tmp_path / "store")).count() == 8
    (gold_partition,) = tmp_path.glob("store/history/*/changes/asset=gold")
    assert [
        json.loads(line)["price"] for line in read_output_lines(gold_partition)
    ] == [6.5]


@pytest.mark.usefixtures("fragmented")
def test_panel_partitions_are_sorted_by_series_and_day(spark, run, tmp_path):
    days = [date(2020, 1, day_of_month) for day_of_month in range(1, 29)]
    for path in ("east/b.csv", "west/a.csv"):
        write_text(
            tmp_path / "indices" / path,
            "\n".join(["header", *(f"{day},1,2,3,4,5,6,7" for day in reversed(days))]),
        )
    write_text(tmp_path / "panels/both.txt", "east\nwest\neast\n")
    write_text(tmp_path / "panels/one.txt", "west\n")

    output_dir = Path(
        run("index-comparison ./indices ./out --panels ./panels"), "panels"
    )
    for panel, series_names in (("both", "ab"), ("one", "a")):
        output_rows = [
            row
            for part_file in sorted(output_dir.glob(f"panel={panel}/part-*"))
            for row in collect_tuples(spark.read.parquet(str(part_file)))
        ]
        assert output_rows == [
            (series, day, 7.0) for series in series_names for day in days
        ]


@pytest.mark.usefixtures("export_files")
def test_multi_step_and_single_command_engagement_reports_match(spark, run):
    export_dir = run("forum-export ./threads ./export --subs coin --start 0 --end 100")
    (post,) = read_csv_rows(f"{export_dir}/posts")
    assert (len(post), post["text"], post["ups"]) == (17, EDGE_CASE_TEXTS[0], "7")
    comments = [
        (len(row), row["post_id"], row["sub"], row["text"])
        for row in read_csv_rows(f"{export_dir}/comments")
    ]
    assert_same_rows(
        comments, [(11, "p", "coin", text) for text in ["", *EDGE_CASE_TEXTS]]
    )
    assert [list(row.values()) for row in read_csv_rows(f"{export_dir}/log")] == [
        ["coin", "0", "1", "6"],
        ["", "", "1", "6"],
    ]
    assert_same_rows(
        spark.read.parquet(f"{export_dir}/rejected").select("reason"),
        [("json",), ("comment",)],
    )

    sanitized_dir = run(f"sanitize-posts {export_dir}/posts ./sanitized") + "/posts"
    parsed_df = spark.read.parquet(
        run(f"split-post-records {sanitized_dir} ./typed") + "/posts"
    )
    assert collect_tuples(parsed_df.select("text", "domain")) == [
        (EDGE_CASE_TEXTS[0], "a.example")
    ]

    for output_dir in (
        run(f"engagement-report {sanitized_dir} ./a"),
        run("harvest-engagement-report ./threads/2.json ./b"),
    ):
        for dimension, group_key in (
            ("day", "1970/01/01"),
            ("author", ""),
            ("domain", "a.example"),
        ):
            expected_totals = {
                "posts": "1",
                "ups": "7",
                "downs": "0",
                "score": "7",
                "comments": "2",
            }
            assert read_csv_rows(f"{output_dir}/report/dimension={dimension}") == [
                {"group_key": group_key, **expected_totals}
            ]


@pytest.mark.usefixtures("export_files")
def test_exports_load_in_batch_and_streaming_modes(spark, run, tmp_path):
    posts_df = spark.read.parquet(run("project-posts ./threads ./posts") + "/posts")
    assert_same_rows(posts_df.select("post_id", "ups"), [("p", 7), ("q", 1)])
    assert (
        spark.read.parquet(
            run("flatten-comments ./threads ./comments") + "/comments"
        ).count()
        == 12
    )

    for _ in range(2):
        run("ingest-posts ./threads ./live ./progress")
        ingested_df = spark.read.parquet(str(tmp_path / "live/posts"))
        assert (ingested_df.columns, ingested_df.count()) == (posts_df.columns, 2)


@pytest.mark.usefixtures("tweet_files")
def test_streaming_sentiment_scores_incoming_tweet_files(spark, run, tmp_path):
    run(
        "stream-hashtag-sentiment ./tweets ./live ./progress --positive ./positive --negative ./negative"
    )
    expected = [
        (date(2011, 1, 1), "gold", 1, 1),
        (date(2015, 1, 1), "gold", 1, 0),
        (date(2015, 1, 1), "scam", 1, 0),
    ]
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "live/totals/*/changes")), expected
    )
    assert collect_tuples(
        spark.read.parquet(str(tmp_path / "live/rejected")).select("line")
    ) == [("cut,off",)]


def test_sanitize_posts_reads_multiline_csv_across_partitions_and_rejects_invalid_records(
    spark, run, tmp_path, configure
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "2000",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    records = [
        f'p{n},t,a,"x\ny",100.0,True,{n or "1.2K"},0,1,,,,0,0,,False,coin'
        for n in range(200)
    ]
    path = write_text(tmp_path / "posts.csv", "\n".join(["header", *records]))
    assert files.read_lines(spark, path).select("line").rdd.getNumPartitions() > 3
    output_dir = run("sanitize-posts ./posts.csv ./out")
    assert [row["text"] for row in read_csv_rows(f"{output_dir}/posts")] == [
        "x\ny"
    ] * 199
    assert collect_tuples(
        spark.read.parquet(f"{output_dir}/rejected").select("record_text", "reason")
    ) == [(records[0], "number")]


def test_engagement_report_counts_all_valid_posts_after_truncated_record(
    spark, run, tmp_path
):
    texts = ["plain"] * 5000 + ['"\nstarts with a line break"']
    records = [
        f"p{n},t,a,{text},2016/3/4 5:6:7,,2,1,1,,a.example,,,0,3,,False,coin"
        for n, text in enumerate(texts)
    ]
    write_text(
        tmp_path / "posts.csv",
        "\n".join([",".join(SANITIZED_COLUMNS), 'p,t,a,"cut off', *records]),
    )
    output_dir = run("engagement-report ./posts.csv ./out")
    expected_totals = {
        "posts": "5001",
        "ups": "10002",
        "downs": "5001",
        "score": "5001",
        "comments": "15003",
    }
    for dimension, group_key in (
        ("day", "2016/03/04"),
        ("author", "a"),
        ("domain", "a.example"),
    ):
        assert read_csv_rows(f"{output_dir}/report/dimension={dimension}") == [
            {"group_key": group_key, **expected_totals}
        ]
    assert collect_tuples(
        spark.read.parquet(f"{output_dir}/rejected").select("record_no", "reason")
    ) == [(2, "fields")]


@pytest.mark.usefixtures("fragmented")
def test_search_results_are_sorted_and_round_trip_through_csv(spark, run, tmp_path):
    def make_tweet(
        id_offset: int,
        username: str,
        text: str | None,
        posted_day: int | None = 8,
        fetched_day: int = 1,
    ) -> dict:
        # 02:30 on March 8 falls in the DST gap of the session time zone.
        timestamps = {
            "posted_at": posted_day and datetime(2015, 3, posted_day, 2, 30),
            "fetched_at": datetime(2016, 1, fetched_day),
        }
        return {
            "tweet_id": 2**62 + id_offset,
            "username": username,
            "text": text,
            **timestamps,
        }

    matching_tweets = [
        make_tweet(1, "a", ' "Coin", c\\ ', 9),
        make_tweet(3, "a", "#COIN's"),
        make_tweet(2, "a", "écoin"),
    ]
    matching_tweets += [
        make_tweet(4, "a", "coin", None),
        make_tweet(5, "b", "$c++ coin", fetched_day=2),
    ]
    excluded_tweets = [
        make_tweet(5, "b", "coin"),
        make_tweet(6, "c", "coin"),
        make_tweet(7, "a", "altcoin coin_"),
        make_tweet(8, "a", "coin"),
    ]
    append_table_file(
        tmp_path,
        "tweets",
        [
            *excluded_tweets,
            make_tweet(8, "a", None, fetched_day=2),
            *matching_tweets,
            *matching_tweets,
            make_tweet(9, "a", "$C++\nx"),
        ],
    )
    output_dir = (
        run("search-tweets ./ ./out --terms coin $c++ coin --accounts a b")
        + "/searches"
    )

    output_rows = read_csv_rows(f"{output_dir}/term=coin")
    assert [int(row["id"]) for row in output_rows] == [
        row["tweet_id"] for row in matching_tweets
    ]
    assert (
        ",".join(output_rows[1]),
        output_rows[1]["date"],
        output_rows[1]["geo"],
    ) == (HEADER, "2015-03-08T02:30:00Z", "N/A")
    assert [row["text"] for row in read_csv_rows(f"{output_dir}/term=$c++")] == [
        "$C++ x",
        "$c++ coin",
    ]
    round_trip_df = spark.read.parquet(
        run(f"read-tweets {output_dir}/term=coin ./again") + "/tweets"
    )
    assert_same_rows(
        round_trip_df.select(*list(matching_tweets[0])[:-1]),
        [tuple(row.values())[:-1] for row in matching_tweets],
    )


def test_undated_forum_csv_is_queryable_with_custom_subreddits_and_date_range(
    spark, run, tmp_path
):
    posts = [
        f"{subreddit}{created},t,a,,{created},,1,0,1,,,,0,0,,False,{subreddit}"
        for subreddit in ("x", "y", "z")
        for created in (5, 50)
    ]
    write_text(tmp_path / "posts.csv", "\n".join(["header", *posts]))
    comment = {"comment_id": "c", "post_id": "y50", "fetched_at": datetime(2016, 1, 1)}
    append_table_file(tmp_path / "tables", "forum_comments", [comment])
    run("load-forum-csv ./tables --posts ./posts.csv --fetched-at 2016-01-01")
    for query_name, expected_count in (
        ("filter_posts", 2),
        ("attach_post", 1),
        ("harvest_totals", 3),
    ):
        run(
            f"query {query_name} ./tables --set subs=x,y start=10 end=2000000 --save ./{query_name}"
        )
        assert spark.read.parquet(str(tmp_path / query_name)).count() == expected_count


def test_named_queries_run_on_tables_loaded_from_raw_files(spark, run, tmp_path):
    def run_query(query_name: str, *columns: str) -> list[tuple]:
        run(f"query {query_name} ./tables --save ./{query_name}")
        return collect_tuples(
            spark.read.parquet(str(tmp_path / query_name)).select(*columns)
        )

    tweets = [
        f"u,2015-01-01T00:00:00Z,0,0,#new,N/A,N/A,N/A,{tweet_id},p"
        for tweet_id in (1, 2, 3, 4, 5, 5, "N/A")
    ]
    reply = {"id": "b", "parent_id": "t1_a", "body": "", "created": 130, "score": 1}
    comment_tree = [
        {**reply, "id": "a", "score": 2, "replies": [reply]},
        {**reply, "score": 3},
    ]
    comment_tree.append({**reply, "id": "c", "created": None})
    write_text(tmp_path / "tweets/a.csv", "\n".join([HEADER, *tweets]))
    write_text(
        tmp_path / "threads/1.json",
        json.dumps(
            {"id": "p", "sub": "coin", "created": 100, "comments": comment_tree}
        ),
    )

    for fetched_at in ("2015-01-02", "2015-01-03T00:00Z", "2015-01-03T01:00+01:00"):
        run(
            f"load-harvest ./tables --fetched-at {fetched_at} --tweets ./tweets --threads ./threads"
        )
    expected_counts = {
        "tweets": 10,
        "forum_posts": 2,
        "forum_comments": 4,
        "rejected": 4,
    }
    assert {
        name: spark.read.parquet(str(tmp_path / f"tables/{name}.parquet")).count()
        for name in expected_counts
    } == expected_counts

    write_text(
        tmp_path / "comments/2015-02.csv",
        'header\nd,p,t3_p,x,"a\nb",110.0,,1,0,1,coin\ncut,off',
    )
    run("load-forum-csv ./tables --comments ./comments")
    assert run_query("hashtag_bursts", "hashtag", "n") == [("#new", 5)]
    assert run_query(
        "thread_summary", "post_id", "comments", "first_reply_seconds", "top_comment_id"
    ) == [("p", 3, 10, "b")]


def test_named_queries_accept_parameters(spark, run, tmp_path):
    quotes = [
        {"series": "s", "quoted_at": datetime(2020, 1, n), "price": 2.0 * n}
        for n in (1, 2, 3)
    ]
    append_table_file(tmp_path, "price_quotes", quotes)
    run("query savgol_derivative ./ --set window=3 order=1 rate=0.25 --save ./slopes")
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "slopes")).drop("series", "quoted_at"),
        [(0.5,)] * 3,
    )
    with pytest.raises(SystemExit, match="takes: window, order, derivative, rate"):
        run("query savgol_derivative ./ --set width=3")


def test_named_queries_are_listed_shown_and_saved(spark, run, sample_dir, tmp_path):
    assert [line.split()[0] for line in run("list").splitlines()] == sorted(catalog())
    assert "#coin" in run(f"query top_hashtags {sample_dir} --files ./files")
    assert any(tmp_path.glob("files/*/counts/part-*"))
    run(f"query harvest_totals {sample_dir} --save ./saved")
    assert spark.read.parquet(str(tmp_path / "saved")).count() == 237
    with pytest.raises(SystemExit):
        run(f"query harvest_totals {sample_dir} --files ./files")
