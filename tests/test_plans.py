"""Tests for physical plan properties that affect scalability."""

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import UNSCALABLE_PLAN_PATTERN, get_physical_plan, write_text
from tickertalk.graphs import edges
from tickertalk.graphs.edges import Edges
from tickertalk.operators.counts import hashtag_counts
from tickertalk.operators.fetches import keep_latest
from tickertalk.operators.joins import lookup_join
from tickertalk.plans import forum, tweets
from tickertalk.sources.files import read_lines


def get_final_plan(df: DataFrame) -> str:
    df.collect()
    return get_physical_plan(df).partition("== Initial Plan ==")[0]


def test_unscalable_plan_pattern_matches_unpartitioned_window(spark):
    assert UNSCALABLE_PLAN_PATTERN.search(
        get_physical_plan(spark.range(99).selectExpr("rank() OVER (ORDER BY -id)"))
    )


def test_lookup_join_handles_skew_with_aggregated_lookup(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    facts_df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS payload"
    )
    lookup_df = keep_latest(
        spark.range(60_000).selectExpr("id AS key", "id AS version"), ["key"], "version"
    )
    aggregated_df = (
        lookup_join(facts_df, lookup_df, "key")
        .groupBy("key")
        .agg(F.max("payload").alias("payload"))
    )
    assert "skew=true" in get_final_plan(aggregated_df.agg(F.max("payload")))


def test_edges_send_shuffles_only_partial_aggregates(spark, executed_plans):
    ring_edges = Edges(spark.range(50).selectExpr("id AS src", "(id + 1) % 50 AS dst"))
    values_df = spark.range(50).selectExpr("id AS node", "id AS value")
    for _ in range(2):
        values_df = ring_edges.send(values_df, F.sum("value").alias("value"))
    assert (
        executed_plans[-1].count("Exchange") == executed_plans[-1].count("Sort [") == 1
    )
    assert dict(values_df.collect()) == {node: (node - 2) % 50 for node in range(50)}


def test_lexicon_is_broadcast_only_below_threshold(spark, sample_dir, configure):
    assert "BroadcastHashJoin" in get_physical_plan(
        tweets.message_sentiment(spark, sample_dir)
    )
    configure({"spark.sql.autoBroadcastJoinThreshold": "100"})
    assert "Broadcast" not in get_final_plan(
        tweets.message_sentiment(spark, sample_dir)
    )


def test_comment_sentiment_shuffles_by_comment_id_once(spark, sample_dir):
    plan = get_physical_plan(forum.comment_sentiment(spark, sample_dir))
    assert plan.count("Exchange hashpartitioning(comment_id") == 1


def test_top_n_limit_is_applied_before_shuffle(spark, sample_dir):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_physical_plan(forum.distinctive_sub_words(spark, sample_dir)),
    )


def test_scans_use_column_pruning_and_predicate_pushdown(spark, sample_dir):
    plan = get_physical_plan(tweets.daily_volume(spark, sample_dir))
    assert "ReadSchema: struct<posted_at:timestamp_ntz,retweets:bigint>" in plan
    assert "PushedFilters: [IsNotNull(posted_at)]" in plan
    assert "text" not in get_physical_plan(forum.attach_post(spark, sample_dir))


def test_read_lines_skips_numbering_when_line_numbers_are_unused(spark, tmp_path):
    lines_df = read_lines(spark, write_text(tmp_path / "lines.txt", "#a"))
    assert get_physical_plan(lines_df).count("FileScan") == 2
    assert get_physical_plan(hashtag_counts(lines_df, "line")).count("FileScan") == 1


def test_read_lines_pins_input_splits_without_changing_session_config(
    spark, tmp_path, configure
):
    configure({"spark.sql.files.openCostInBytes": "1"})
    original_conf = spark.conf.getAll
    lines_df = read_lines(spark, write_text(tmp_path / "lines.txt", "#a\n" * 1000))
    assert spark.conf.getAll == original_conf
    configure({"spark.sql.files.minPartitionNum": "200"})
    assert (
        lines_df.select(F.spark_partition_id()).distinct().count()
        <= spark.sparkContext.defaultParallelism + 1
    )


def test_edges_send_keeps_aqe_enabled_in_caller_session(spark, monkeypatch):
    aqe_values = []
    materialize = edges.materialize
    aqe_key = "spark.sql.adaptive.enabled"
    monkeypatch.setattr(
        edges,
        "materialize",
        lambda df: aqe_values.append(spark.conf.get(aqe_key)) or materialize(df),
    )
    result = Edges(spark.range(5).selectExpr("id AS src", "0L AS dst")).send(
        spark.range(5).toDF("node"), F.count("*")
    )
    assert aqe_values == ["true"] * 3
    assert "AdaptiveSparkPlan" in get_physical_plan(result.repartition(2))
