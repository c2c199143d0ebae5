"""Test that streams and history tables match the batch results regardless of arrival order and batching."""

import random
from datetime import datetime, timedelta
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, DataFrameReader

from tests.support import (
    append_table_file,
    assert_matches_sql,
    assert_same_rows,
    create_df,
    collect_tuples,
    sql_rows,
    table,
    read_output_lines,
)
from tickertalk.jobs import histories
from tickertalk.plans import catalog, streams
from tickertalk.plans.sql import get_statement
from tickertalk.sinks import id_ranges, merged_table
from tickertalk.sinks.merged_table import MergedTable
from tickertalk.sources.tables import Tables
from tickertalk.sources.threads import parse_threads
from tickertalk.streaming import forum, prices, revisions, totals
from tickertalk.streaming.runtime import STATE_SETTINGS, LiveTable, Target

STREAM_INPUTS = {
    "slice_counts": ["forum_posts"],
    "stream_author_stats": ["forum_posts"],
    "stream_early_comments": ["forum_posts", "forum_comments"],
    "stream_author_sessions": ["forum_comments"],
    "stream_hashtag_windows": ["tweets"],
    "stream_daily_volume": ["tweets"],
    "stream_hashtag_sentiment": ["tweet_lines"],
    "stream_price_moves": ["price_quotes"],
}
BUCKETED_STREAMS = [
    "stream_early_comments",
    "stream_author_sessions",
    "stream_price_moves",
]
HISTORIES = {
    "price_history_load": (
        "price_files",
        histories.merge_price_downloads,
        histories.price_history,
    ),
    "tweet_archive_merge": ("tweets", histories.merge_tweets, histories.tweet_archive),
    "post_vote_history": ("forum_posts", histories.merge_votes, histories.vote_history),
}


def make_shuffled_batches(
    data_dir: str, table_name: str, num_batches: int = 3
) -> list[list[dict]]:
    """Shuffle a table's rows and split them into batches."""
    rows = pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    random.Random(5).shuffle(rows)
    return [rows[start::num_batches] for start in range(num_batches)]


def remove_last_commit(output: Path) -> None:
    """Delete each checkpoint's last commit to simulate a crash between writing a batch and committing it."""
    for commits_dir in output.glob("progress/*/commits"):
        last_batch_id = max(
            int(entry.name) for entry in commits_dir.iterdir() if entry.name.isdigit()
        )
        (commits_dir / str(last_batch_id)).unlink()
        for checksum in commits_dir.glob(f"*{last_batch_id}.crc*"):
            checksum.unlink()


def crash(*_):
    raise OSError("made-up storage failure")


@pytest.fixture(autouse=True)
def few_partitions(configure):
    configure({"spark.sql.shuffle.partitions": "2"})


@pytest.mark.parametrize("name", STREAM_INPUTS)
def test_stream_handles_out_of_order_data_failed_writes_and_replays(
    spark, odd_dir, tmp_path, monkeypatch, name
):
    source = tmp_path / "source"
    output = tmp_path / "output"
    append_table_file(
        source, "lookup_lines", make_shuffled_batches(odd_dir, "lookup_lines", 1)[0]
    )

    def append_batch(batch_index: int) -> None:
        for input_name in STREAM_INPUTS[name]:
            append_table_file(
                source,
                input_name,
                make_shuffled_batches(odd_dir, input_name)[batch_index],
            )

    def run_and_verify() -> None:
        assert_matches_sql(
            catalog()[name](spark, str(source), str(output)),
            get_statement(name),
            source,
        )

    append_batch(0)
    run_and_verify()

    append_batch(1)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(merged_table, "mark_complete", crash)
        run_and_verify()
    run_and_verify()

    remove_last_commit(output)
    append_batch(2)
    run_and_verify()


@pytest.mark.parametrize(
    "name", ["stream_author_stats", "stream_author_sessions", "stream_price_moves"]
)
def test_backlog_is_processed_in_micro_batches_across_compactions(
    spark, odd_dir, tmp_path, monkeypatch, name
):
    for module in (prices, revisions, totals):
        monkeypatch.setattr(
            module, "MergedTable", partial(MergedTable, compact_every=2)
        )
    (input_name,) = STREAM_INPUTS[name]
    for batch in make_shuffled_batches(odd_dir, input_name, 4):
        append_table_file(tmp_path, input_name, batch)
    result = catalog()[name](
        spark, str(tmp_path), str(tmp_path / "output"), batch_bytes=1
    )
    assert len(list(tmp_path.glob("output/seen/*/changes"))) == 4
    assert any(tmp_path.glob("output/seen/*/compacted-2"))
    assert_matches_sql(result, get_statement(name), odd_dir)


def make_monthly_row(month: int, minute: int = 0) -> dict:
    """Build a row usable in any input table, timestamped in the middle of a time bucket."""
    created = (600 + month) * revisions.BUCKET_DAYS * 86_400 + 1_000_000 + 60 * minute
    timestamp = datetime(1970, 1, 1) + timedelta(seconds=created)
    ids = {"post_id": f"{month}aaa", "comment_id": f"c{created}"}
    times = dict.fromkeys(["posted_at", "quoted_at", "fetched_at"], timestamp)
    return {
        **ids,
        **times,
        "created": created,
        "author": "a",
        "sub": "s",
        "series": "s",
        "price": 2.0**month + minute,
    }


@pytest.mark.parametrize("name", BUCKETED_STREAMS)
def test_new_and_late_rows_read_and_write_only_affected_buckets(
    spark, tmp_path, monkeypatch, name
):
    def ingest(rows: list[dict]) -> DataFrame:
        for input_name in STREAM_INPUTS[name]:
            append_table_file(tmp_path, input_name, rows)
        return catalog()[name](spark, str(tmp_path), str(tmp_path / "output"))

    ingest([make_monthly_row(month) for month in range(30)])
    scanned, load = [], DataFrameReader.load
    with monkeypatch.context() as patch:
        patch.setattr(
            DataFrameReader,
            "load",
            lambda reader, paths: scanned.extend(paths) or load(reader, paths),
        )
        patch.setattr(
            LiveTable,
            "wait",
            lambda live: [query.awaitTermination() for query in live.queries],
        )
        ingest([make_monthly_row(2, minute=5), make_monthly_row(29, minute=5)])

    updated_buckets = {
        folder.name for folder in tmp_path.glob("output/seen/*01-*/*/bucket=*")
    }
    assert len(list(tmp_path.glob("output/seen/*00-*/changes/bucket=*"))) > 25
    assert (
        len(updated_buckets) == 2
        and {Path(path).name for path in scanned if "bucket=" in path}
        == updated_buckets
    )
    # A late quote also changes the price move of the following quote, which here is in the next bucket.
    next_bucket = {"bucket=603"} if name == "stream_price_moves" else set()
    assert {
        folder.name for folder in tmp_path.glob("output/*/*01-*/*/bucket=*")
    } == updated_buckets | next_bucket
    assert_matches_sql(ingest([]), get_statement(name), tmp_path)


def make_tweet_and_post(minute: int, fetch: int = 0) -> dict:
    """Build a tweet/post row for the given minute. Tweet IDs encode milliseconds in 18 digits; post IDs are base 36."""
    posted_at = datetime(2014, 1, 1) + timedelta(minutes=minute)
    ids = {
        "tweet_id": (10**11 + 60_000 * minute) << 22,
        "post_id": np.base_repr(100 * minute, 36).lower(),
    }
    counts = dict.fromkeys(["retweets", "ups", "score"], fetch)
    return {
        **ids,
        **counts,
        "posted_at": posted_at,
        "fetched_at": posted_at + timedelta(days=fetch),
        "author": f"a{minute % 7}",
    }


@pytest.mark.parametrize(
    ("name", "input_name"),
    [
        ("stream_daily_volume", "tweets"),
        ("stream_author_stats", "forum_posts"),
        ("post_vote_history", "forum_posts"),
    ],
)
def test_incremental_load_prunes_files_by_id_range(
    spark, tmp_path, monkeypatch, name, input_name
):
    def ingest(rows: list[dict]) -> DataFrame:
        append_table_file(tmp_path, input_name, rows)
        if name in STREAM_INPUTS:
            return catalog()[name](spark, str(tmp_path), output)
        histories.merge_votes(table(spark, input_name, rows), output)
        return histories.vote_history(spark, output)

    output = str(tmp_path / "output")
    minutes = range(0, 4 * 525_600, 500)
    scanned = []
    monkeypatch.setattr(id_ranges, "FILE_ROWS", 150)
    ingest([make_tweet_and_post(minute) for minute in minutes])
    assert len(list(tmp_path.glob("output/**/changes/*.parquet"))) > 25

    select_files = id_ranges.files_holding
    monkeypatch.setattr(
        merged_table,
        "files_holding",
        lambda *args: scanned.extend(select_files(*args)) or scanned,
    )
    result = ingest(
        [
            make_tweet_and_post(minute, fetch=1)
            for minute in (minutes[1000], *range(minutes[-1], minutes[-1] + 60))
        ]
    )
    assert len(scanned) == 2
    assert_matches_sql(result, get_statement(name), tmp_path)


def test_id_range_pruning_includes_boundaries_and_skips_gaps(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(id_ranges, "FILE_ROWS", 2)
    target = MergedTable(
        spark, str(tmp_path), "id string", DataFrame.distinct, range_by="id"
    )
    for ids in (["z", "b", "10", "1k", "é0", None], []):
        target.merge(create_df(spark, "id string", zip(ids)))
    for lookup_ids, expected in (
        ([None], [None, "b"]),
        (["z", "10", "c"], ["z", "10"]),
        (["11", "100"], []),
    ):
        assert_same_rows(
            target.changes(touched=create_df(spark, "id string", zip(lookup_ids))),
            zip(expected),
        )


def test_price_load_writes_only_incoming_rows(spark, odd_dir, tmp_path):
    histories.merge_price_downloads(
        Tables(spark, odd_dir).read("price_files"), str(tmp_path)
    )
    download = {
        "market": "m",
        "asset": "coin",
        "fetched_at": datetime(2030, 1, 1),
        "body": '{"bpi": {"2020-01-01": 1}}',
    }
    histories.merge_price_downloads(
        table(spark, "price_files", [download]), str(tmp_path)
    )
    (partition_dir,) = tmp_path.glob("history/*01-*/*/asset=*")
    assert len(read_output_lines(partition_dir)) == 1


def test_posts_are_ingested_exactly_once_with_fields_intact(spark, odd_dir, tmp_path):
    source = tmp_path / "source"
    output = tmp_path / "output"
    batches = make_shuffled_batches(odd_dir, "forum_threads", 2)
    for batch in (*batches, batches[0]):
        remove_last_commit(output)
        append_table_file(source, "forum_threads", batch)
        posts = streams.ingest_posts(spark, str(source), str(output))

    assert_same_rows(
        posts.select("post_id", "created"),
        sql_rows(
            f"SELECT post_id, created FROM ({get_statement('project_posts')})", source
        ),
    )
    threads = parse_threads(Tables(spark, str(source)).read("forum_threads"))
    assert set(collect_tuples(posts)) <= set(
        collect_tuples(threads.good.select(*posts.columns))
    )
    assert_same_rows(
        spark.read.parquet(str(output / "rejected")), collect_tuples(threads.rejected)
    )


def test_late_comment_merges_two_sessions(spark, tmp_path):
    for timestamps, expected in [
        ([0, 100, 3700, 9000], [(0, 100), (3700, 3700), (9000, 9000)]),
        ([1900], [(0, 3700), (9000, 9000)]),
    ]:
        append_table_file(
            tmp_path,
            "forum_comments",
            [
                {"author": "a", "created": ts, "comment_id": str(ts), "post_id": "p"}
                for ts in timestamps
            ],
        )
        sessions = streams.stream_author_sessions(
            spark, str(tmp_path), str(tmp_path / "output")
        )
        assert_same_rows(sessions.select("first_created", "last_created"), expected)


def test_late_quotes_retract_and_restore_price_move(spark, tmp_path):
    for price_by_day, expected in [
        ({1: 100, 9: 108}, [(108, 100)]),
        ({5: 104}, []),
        ({7: 101}, [(108, 101)]),
    ]:
        quotes = [
            {"series": "s", "quoted_at": datetime(2020, 1, day), "price": float(price)}
            for day, price in price_by_day.items()
        ]
        append_table_file(tmp_path, "price_quotes", quotes)
        moves = streams.stream_price_moves(
            spark, str(tmp_path), str(tmp_path / "output")
        )
        assert collect_tuples(moves.select("price", "previous_price")) == expected


def test_running_stream_is_readable_and_leaves_session_config_unchanged(
    spark, tmp_path
):
    append_table_file(
        tmp_path, "forum_posts", [{"post_id": "p", "sub": "s", "created": 5}]
    )
    target = Target.under(str(tmp_path / "output"), every="1 second")
    live_table = forum.slice_counts(
        Tables(spark, str(tmp_path)).stream("forum_posts"), target, origin=0, seconds=10
    )
    try:
        live_table.queries[0].processAllAvailable()
        assert collect_tuples(live_table.read()) == [("s", 0, 1)]
        assert all(spark.conf.get(key, None) is None for key in STATE_SETTINGS)
    finally:
        live_table.stop()


def test_resuming_table_without_checkpoint_raises(spark, tmp_path):
    append_table_file(
        tmp_path, "forum_posts", [{"post_id": "p", "sub": "s", "created": 5}]
    )
    streams.slice_counts(spark, str(tmp_path), str(tmp_path / "output"))
    target_without_checkpoint = Target(
        str(tmp_path / "output"), str(tmp_path / "elsewhere")
    )
    with pytest.raises(FileNotFoundError, match="progress"):
        forum.slice_counts(
            Tables(spark, str(tmp_path)).stream("forum_posts"),
            target_without_checkpoint,
        )


@pytest.mark.parametrize("name", HISTORIES)
def test_history_merge_is_order_independent_and_idempotent(
    spark, odd_dir, tmp_path, name
):
    input_name, merge, read = HISTORIES[name]
    batches = make_shuffled_batches(odd_dir, input_name)
    for batch in (*batches, batches[0]):
        merge(table(spark, input_name, batch), str(tmp_path))
    assert_matches_sql(read(spark, str(tmp_path)), get_statement(name), odd_dir)


def test_merged_table_compacts_only_full_buckets_and_rejects_stale_versions(
    spark, tmp_path
):
    schema = "n int, bucket int"
    target = MergedTable(
        spark,
        str(tmp_path),
        schema,
        DataFrame.distinct,
        bucket_by="bucket",
        compact_every=2,
    )
    assert target.merge(create_df(spark, schema, [(0, 0), (0, 1)]))
    for version in range(1, 4):
        assert target.merge(create_df(spark, schema, [(version, 1), (0, 1)]), version)
        assert_same_rows(target.read(), [(0, 0), *((n, 1) for n in range(version + 1))])

    def parse_partition_paths(folders) -> list[tuple]:
        return sorted(
            {
                (int(version[:12]), *rest)
                for version, *rest in (Path(folder).parts[-3:] for folder in folders)
            }
        )

    live_partitions = parse_partition_paths(
        Path(path).parent for path in target.read().inputFiles()
    )
    assert live_partitions == [
        (0, "changes", "bucket=0"),
        (3, "compacted-2", "bucket=1"),
    ]
    assert_same_rows(
        target.changes(before=3).distinct(), [(0, 0), (0, 1), (1, 1), (2, 1)]
    )
    superseded = [(0, "changes"), (1, "changes"), (3, "changes"), (3, "compacted-1")]
    assert parse_partition_paths(target.superseded_folders()) == [
        (*folder, "bucket=1") for folder in superseded
    ]
    assert not target.merge(create_df(spark, schema, [(99, 1)]), 3)
    with pytest.raises(ValueError, match="progress"):
        target.merge(create_df(spark, schema, [(99, 1)]), 0)


def test_old_versions_without_live_rows_are_fully_superseded(spark, tmp_path):
    target = MergedTable(
        spark, str(tmp_path), "n int", DataFrame.distinct, compact_every=2
    )
    for version in range(3):
        target.merge(create_df(spark, "n int", [(version,)]))
    assert target.superseded_folders() == [
        str(*tmp_path.glob("*01-*/changes")),
        str(*tmp_path.glob("*00-*")),
    ]
