"""Tests for source readers and parsers. All file contents are synthetic, including the deliberately corrupt ones."""

import csv
import gzip
import json
import os
import random
import re
from datetime import date, datetime

import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException

from tests.support import (
    assert_same_rows,
    create_df,
    lines,
    collect_tuples,
    table,
    write_text,
)
from tickertalk.operators.harvest import get_latest_export
from tickertalk.sources import files, reply_trees
from tickertalk.sources.downloads import parse_downloads, price_entries
from tickertalk.sources.posts import parse_post_records
from tickertalk.sources.tables import Tables
from tickertalk.sources.threads import flatten_comments, parse_threads
from tickertalk.sources.tweets import HEADER, parse_tweets


@pytest.fixture
def tiny_splits(configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "200",
            "spark.sql.files.openCostInBytes": "1",
        }
    )


def thread_lines(spark, texts):
    return create_df(spark, "line_id bigint, line string", enumerate(texts))


@pytest.mark.usefixtures("tiny_splits")
def test_lines_are_numbered_across_splits_and_subfolders(spark, tmp_path):
    line_counts = {"a.txt": 150, "deep/er/b.txt": 40, "deep/c.txt": 1}
    for name, count in line_counts.items():
        write_text(
            tmp_path / name,
            "".join(f"{name} {line_no}\r\n" for line_no in range(1, count + 1)),
        )
    (tmp_path / "d.txt.gz").write_bytes(gzip.compress(b"d.txt.gz 1\nd.txt.gz 2"))

    actual = collect_tuples(files.read_lines(spark, str(tmp_path)))
    assert len(actual) == 193
    assert all(
        f"{file_name} {line_no}".endswith(f"/{line}")
        for file_name, line_no, line in actual
    )
    assert files.read_lines(spark, str(tmp_path), recursive=False).count() == 152


@pytest.mark.usefixtures("tiny_splits", "fragmented")
def test_reads_multiline_csv_records_across_splits(spark, tmp_path):
    records = [
        "header",
        *(
            f'{n},"a\r\n\n""b""\nc","d\ne"' if n % 3 else f'{n},"plain"'
            for n in range(60)
        ),
    ]
    path = write_text(tmp_path / "posts.csv", "\r\n".join(records) + "\r\n")
    actual = files.read_csv_records(spark, path, 3).orderBy("record_no").collect()
    assert [row.record_text for row in actual] == records
    assert [row.record_no for row in actual[:4]] == [1, 2, 3, 8]


@pytest.mark.usefixtures("tiny_splits", "fragmented")
def test_lines_with_unbalanced_quotes_are_merged_only_into_valid_records(
    spark, tmp_path
):
    def is_valid_record(text: str) -> bool:
        return bool(re.fullmatch(r'(("([^"]|"")*+"|[^",\n]*),){2}', f"{text},"))

    text = "".join(random.Random(6).choices('aaa,,""\n\n', k=30_000)) + "\n"
    raw_lines = ["", *text.splitlines()]
    merged_line_nos = set()
    unbalanced_line_nos = [n for n, line in enumerate(raw_lines) if line.count('"') % 2]
    while len(unbalanced_line_nos) > 1:
        end_line_no = unbalanced_line_nos.pop()
        if is_valid_record(
            "\n".join(raw_lines[unbalanced_line_nos[-1] : end_line_no + 1])
        ):
            merged_line_nos.update(
                range(unbalanced_line_nos.pop() + 1, end_line_no + 1)
            )

    actual = (
        files.read_csv_records(spark, write_text(tmp_path / "noise.csv", text), 2)
        .orderBy("record_no")
        .collect()
    )
    assert len(merged_line_nos) > 50
    assert [row.record_no for row in actual] == [
        n for n in range(1, len(raw_lines)) if n not in merged_line_nos
    ]
    assert "".join(f"{row.record_text}\n" for row in actual) == text


@pytest.mark.usefixtures("fragmented")
def test_valid_csv_with_only_quotes_commas_and_newlines_round_trips(spark, tmp_path):
    rng = random.Random(8)
    rows = [
        ["".join(rng.choices('\n\n,"', k=rng.randint(0, 3))) for _ in range(2)]
        for _ in range(3000)
    ]
    with (tmp_path / "valid.csv").open("w", newline="") as file:
        csv.writer(file).writerows(rows)
    actual = (
        files.read_csv_records(spark, str(tmp_path / "valid.csv"), 2)
        .orderBy("record_no")
        .collect()
    )
    assert list(csv.reader(row.record_text for row in actual)) == rows


def test_record_truncated_inside_quotes_does_not_affect_other_records(spark, tmp_path):
    truncated = '1,2,"cut off'
    trailing_fields = ",3,4,2020/1/2 3:4:5"
    last_texts = [
        "plain",
        '"quoted"',
        '"two\nlines"',
        '"\nstarts with a break"',
        '",\n,"',
        '""',
    ]
    for i, last_text in enumerate(last_texts):
        records = [
            "header",
            truncated,
            *(f"1,2,{text}{trailing_fields}" for text in ["x"] * 5000 + [last_text]),
        ]
        write_text(tmp_path / f"{i}.csv", "\n".join(records))
    columns = ["ups", "downs", "text", "score", "num_comments", "created"]
    posts = parse_post_records(
        files.read_csv_records(spark, str(tmp_path), len(columns)), columns
    ).read_once()
    assert collect_tuples(posts.good.groupBy("file_name").count().select("count")) == [
        (5001,)
    ] * len(last_texts)
    assert collect_tuples(posts.rejected.select("record_text", "reason")) == [
        (truncated, "fields")
    ] * len(last_texts)


@pytest.mark.parametrize(
    "last", ['"quoted"', '"two\nlines"', '"\nstarts with a break"']
)
def test_record_truncated_in_last_field_does_not_affect_other_records(
    spark, tmp_path, last
):
    records = [
        "header",
        '1,2,3,4,2020/1/2 3:4:5,"cut off',
        *(f"1,2,3,4,2020/1/2 3:4:5,{x}" for x in ["x"] * 5000 + [last]),
    ]
    records_df = files.read_csv_records(
        spark, write_text(tmp_path / "posts.csv", "\n".join(records)), 6
    )
    posts = parse_post_records(
        records_df, ["ups", "downs", "score", "num_comments", "created", "text"]
    ).read_once()
    assert posts.good.count() == 5001
    assert collect_tuples(posts.rejected.select("record_text", "reason")) == [
        (records[1], "fields")
    ]


def test_fetch_timestamps_are_parsed_from_paths(spark, tmp_path):
    paths = ["/2001-01/m=2016-03/part-0-2016-03ab", "/a/posts_2016-03-04.csv"]
    paths += ["/2016-03-04T05-06-07Z/x", "/2016-03-04T050607"]
    timestamps_df = create_df(spark, "file_name string", zip(paths)).select(
        files.parse_path_timestamp()
    )
    assert collect_tuples(timestamps_df) == list(
        zip(
            [
                datetime(2016, 3, 1),
                datetime(2016, 3, 4),
                *[datetime(2016, 3, 4, 5, 6, 7)] * 2,
            ]
        )
    )
    with pytest.raises(SparkRuntimeException, match="no fetch time"):
        create_df(spark, "file_name string", [("/posts.csv",)]).select(
            files.parse_path_timestamp()
        ).collect()

    download_path = write_text(tmp_path / "m/coin/2016-03-04.json", "{}")
    assert files.read_downloads(
        spark, download_path, dated_paths=True
    ).first().fetched_at == datetime(2016, 3, 4)


def test_table_without_fetched_at_column_raises(spark, tmp_path):
    spark.range(1).toDF("tweet_id").write.parquet(str(tmp_path / "tweets.parquet"))
    with pytest.raises(LookupError, match="fetched_at"):
        Tables(spark, str(tmp_path)).read("tweets")
    (tmp_path / "forum_posts.parquet").mkdir()
    assert Tables(spark, str(tmp_path)).read("forum_posts").isEmpty()


def test_reads_partitioned_table(spark, tmp_path):
    quotes_df = table(spark, "price_quotes", [{"series": "coin", "price": 2.0}])
    quotes_df.write.partitionBy("series").parquet(
        str(tmp_path / "price_quotes.parquet")
    )
    assert collect_tuples(
        Tables(spark, str(tmp_path)).read("price_quotes").select("series", "price")
    ) == [("coin", 2.0)]


def test_download_and_index_metadata_is_parsed_from_paths(spark, tmp_path):
    download_path = write_text(
        tmp_path / "prices/a b+c/coin/1.json", '{"bpi":\n{"2020-01-02": 2}}'
    )
    os.utime(download_path, (0, 1_425_781_800.25))
    entries_df = price_entries(
        parse_downloads(files.read_downloads(spark, str(tmp_path / "prices"))).good
    )
    assert collect_tuples(entries_df) == [
        (
            "a b+c",
            "coin",
            datetime(2015, 3, 8, 2, 30, 0, 250_000),
            date(2020, 1, 2),
            2.0,
        )
    ]

    index_path = write_text(tmp_path / "são paulo/main.50.csv", "header")
    assert collect_tuples(files.read_index_lines(spark, index_path)) == [
        ("main.50", "são paulo", 1, "header")
    ]


def test_read_counts_preserves_edge_case_tokens(spark, tmp_path):
    counts = files.read_counts(
        spark,
        write_text(tmp_path / "counts", 'null\t1\n\t2\na\tb\t3\n"\\\t4\n5\nx\tmany\n'),
    )
    assert_same_rows(
        counts.good.drop("file_name"), [("null", 1), ("", 2), ("a\tb", 3), ('"\\', 4)]
    )
    assert_same_rows(
        counts.rejected.select("line_no", "reason"), [(5, "fields"), (6, "count")]
    )


def test_lexicon_skips_comments_and_prefers_positive(spark, tmp_path):
    positive_path = write_text(tmp_path / "positive", "; note\n\nGold\ngold\nfun\n")
    negative_path = write_text(tmp_path / "negative", "scam\nFUN\n")
    assert_same_rows(
        files.read_lexicon(spark, positive_path, negative_path),
        [("gold", 1), ("fun", 1), ("scam", -1)],
    )


def test_missing_lookup_list_raises(spark, tmp_path, odd_dir):
    existing_path = write_text(tmp_path / "present", "x\n")
    for reader in (files.read_lexicon, files.read_trend_dates):
        with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
            reader(spark, existing_path, str(tmp_path / "absent"))
    with pytest.raises(LookupError, match="absent"):
        Tables(spark, odd_dir).required_lookups("positive", "absent")


def test_streaming_from_missing_table_raises(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        Tables(spark, str(tmp_path)).stream("tweets")


def test_parse_tweets_skips_headers_and_rejects_malformed_lines(spark):
    valid = 'u,2020-01-01T00:00:00Z,,"N/A","a, ""b""",N/A,"",#x,9007199254740993,p'
    texts = [
        HEADER,
        valid,
        HEADER,
        "",
        valid.replace("01-01", "02-30"),
        valid.replace(",,", ",1.2K,"),
        f"{valid},",
    ]
    tweets = parse_tweets(lines(spark, texts))
    assert collect_tuples(tweets.good) == [
        (
            "f",
            2,
            "u",
            datetime(2020, 1, 1),
            None,
            None,
            'a, "b"',
            None,
            None,
            "#x",
            2**53 + 1,
            "p",
        )
    ]
    assert_same_rows(
        tweets.rejected.select("line_no", "reason"),
        [(4, "fields"), (5, "date"), (6, "retweets"), (7, "fields")],
    )


def test_post_records_with_custom_layout_report_first_rejection_reason(spark):
    texts = [
        "header",
        "1,2,3,4,2020/1/2 3:4:5",
        "x,2,3,never",
        "x,2,3,4,never",
        "1,2,3,4,never",
    ]
    records_df = lines(spark, texts).toDF("file_name", "record_no", "record_text")
    posts = parse_post_records(
        records_df, ["ups", "downs", "score", "num_comments", "created"]
    ).read_once("score")
    assert collect_tuples(posts.good) == [(3,)]
    assert_same_rows(
        posts.rejected.select("record_no", "reason"),
        [(3, "fields"), (4, "measure"), (5, "created")],
    )


def test_parse_downloads_rejects_invalid_files_but_tolerates_malformed_rows(spark):
    bodies = [
        (
            "gold",
            '{"dataset":{"data":[7,["2020-01-02"],["2020-01-03",1,2,3,4,5,6.25]]}}',
        ),
        ("coin", '{"bpi":{}}'),
    ]
    bodies += [
        ("coin", None),
        ("coin", '{"bpi":{"2020-01-02":1}'),
        ("gold", '{"error":1}'),
        ("tin", "{}"),
    ]
    rows = [
        {"file_id": file_id, "asset": asset, "body": body}
        for file_id, (asset, body) in enumerate(bodies)
    ]
    downloads = parse_downloads(table(spark, "price_files", rows))
    entries_df = price_entries(downloads.good)
    assert_same_rows(
        entries_df.select("day", "price"),
        [(date(2020, 1, 2), None), (date(2020, 1, 3), 6.25)],
    )
    assert_same_rows(
        downloads.rejected.select("file_id", "reason"),
        [(2, "body"), (3, "body"), (4, "body"), (5, "asset")],
    )


def test_invalid_optional_attribute_does_not_reject_thread(spark):
    post = {
        "id": "p",
        "sub": "s",
        "created": -0.5,
        "ups": "many",
        "downs": 1.5,
        "likes": 1,
        "score": 3,
        "title": "",
    }
    texts = [
        json.dumps(post),
        json.dumps({**post, "created": True}),
        json.dumps(post) + ",",
    ]
    threads = parse_threads(thread_lines(spark, texts))
    assert collect_tuples(
        threads.good.select("created", "ups", "downs", "likes", "score", "title")
    ) == [(-1, None, None, None, 3, "")]
    assert_same_rows(threads.rejected.drop("line"), [(1, "attributes"), (2, "json")])


def test_stub_comment_is_rejected_with_its_descendants(spark):
    leaf = {"id": "leaf", "body": ""}
    tree = [
        {"id": "top", "body": "é\n", "replies": [leaf, leaf]},
        {"id": "stub", "replies": [leaf]},
        None,
    ]
    line = json.dumps({"id": "p", "sub": "s", "created": 1, "comments": tree})
    comments = flatten_comments(parse_threads(thread_lines(spark, [line])).good)
    assert_same_rows(
        comments.good.select("comment_id", "post_id", "text"),
        [("top", "p", "é\n"), *[("leaf", "p", "")] * 2],
    )
    assert sorted(
        str(json.loads(row.line).get("id")) for row in comments.rejected.collect()
    ) == ["None", "leaf", "stub"]


def test_flattens_comment_trees_deeper_than_recursion_limit(spark):
    depth = 20_000
    nested = (
        "".join(
            f'[{{"id":"{level}","body":"]}}\\"NaN","replies":' for level in range(depth)
        )
        + "[]"
        + "}]" * depth
    )
    line = f'{{"comments":{nested},"id":"p","sub":"s","created":1}}'
    comments_df = flatten_comments(parse_threads(thread_lines(spark, [line])).good).good
    assert_same_rows(
        comments_df.select("comment_id", "text"),
        [(str(level), ']}"NaN') for level in range(depth)],
    )


def test_oversized_number_parses_as_null_without_affecting_other_fields(spark):
    digits = "9" * 5000
    comment = (
        f'{{"id": "c", "body": "b", "ups": {digits}, "downs": 0.{digits}, "score": 3}}'
    )
    line = f'{{"id": "p", "sub": "s", "created": 1, "ups": -{digits}, "score": 2, "comments": [{comment}]}}'
    threads_df = parse_threads(thread_lines(spark, [line])).good
    assert collect_tuples(threads_df.select("ups", "score")) == [(None, 2)]
    assert collect_tuples(
        flatten_comments(threads_df).good.select("ups", "downs", "score")
    ) == [(None, None, 3)]


def test_very_long_comment_is_not_truncated(spark):
    line = json.dumps(
        {
            "id": "p",
            "sub": "s",
            "created": 1,
            "comments": [{"id": "c", "body": "z" * 21_000_000}],
        }
    )
    comments_df = flatten_comments(parse_threads(thread_lines(spark, [line])).good).good
    assert collect_tuples(comments_df.selectExpr("comment_id", "length(text)")) == [
        ("c", 21_000_000)
    ]


@pytest.mark.parametrize(
    "tail",
    ['],"more":[0', '],"closed":true} junk', ',{"_digest":null}]', ",{}] ", "]", " {}"],
)
def test_json_with_trailing_text_is_rejected_without_replacing_valid_records(
    spark, tail
):
    post = {"id": "p", "sub": "coin", "created": 1420070400, "ups": 5}
    exports = [
        json.dumps({**post, "comments": [{"id": "c", "body": "b"}]}),
        json.dumps({**post, "ups": 99}) + tail,
    ]
    threads = parse_threads(thread_lines(spark, exports))
    assert collect_tuples(threads.rejected.drop("line")) == [(1, "json")]
    assert collect_tuples(
        flatten_comments(get_latest_export(threads.good), "line_id").good.select(
            "text", "line_id"
        )
    ) == [("b", 0)]

    bodies = ['{"bpi":{"2020-01-01":1}}', '{"bpi":{"2020-01-01":9}}' + tail]
    downloads = parse_downloads(
        table(
            spark, "price_files", [{"asset": "coin", "body": body} for body in bodies]
        )
    )
    assert collect_tuples(price_entries(downloads.good).select("price")) == [(1.0,)]
    assert collect_tuples(downloads.rejected.select("body")) == [(bodies[1],)]


def test_parse_threads_casts_numeric_strings_but_not_arrays_or_objects(spark):
    post = {
        "id": "p",
        "sub": "s",
        "created": "7",
        "author": {"a": 1},
        "url": [],
        "title": '{"a":1}',
        "selftext": "[1]",
    }
    threads = parse_threads(
        thread_lines(spark, [json.dumps(post), json.dumps({**post, "sub": ["s"]})])
    )
    assert collect_tuples(
        threads.good.select("created", "author", "url", "title", "text")
    ) == [(7, None, None, '{"a":1}', "[1]")]
    assert collect_tuples(threads.rejected.drop("line")) == [(1, "attributes")]


def test_iterative_json_decoding_matches_standard_decoding():
    value = {"a": [1, {"b": "}]\\", "c": [[], {}]}, [2.5, None]], "[": {'"': True}}
    assert reply_trees._decode_json_iteratively(json.dumps(value, indent=1)) == value
