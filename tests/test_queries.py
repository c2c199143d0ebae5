"""Check that named queries match their reference SQL, produce scalable plans and handle empty input."""

from pathlib import Path

import pytest

from tests.support import UNSCALABLE_PLAN_PATTERN, assert_matches_sql, get_physical_plan
from tickertalk.plans import catalog
from tickertalk.plans.sql import get_statements

QUERIES = catalog()
SQL = get_statements()


@pytest.mark.parametrize("name", QUERIES)
def test_query_is_scalable_and_matches_sql_on_sample_tables(
    spark, sample_dir, executed_plans, name
):
    result = QUERIES[name](spark, sample_dir)
    assert [
        node
        for plan in (*executed_plans, get_physical_plan(result))
        for node in UNSCALABLE_PLAN_PATTERN.findall(plan)
    ] == []
    assert (
        assert_matches_sql(result, SQL[name], sample_dir)
        if name in SQL
        else result.count()
    ) > 0


@pytest.mark.usefixtures("fragmented")
@pytest.mark.parametrize("name", SQL)
def test_query_matches_sql_on_edge_cases_across_partitions(spark, odd_dir, name):
    assert assert_matches_sql(QUERIES[name](spark, odd_dir), SQL[name], odd_dir) > 0


@pytest.mark.parametrize(
    "name", ["forum_topics", "hashtag_communities", "mention_pagerank"]
)
def test_ml_and_graph_queries_return_no_nulls_on_edge_cases(spark, odd_dir, name):
    result = QUERIES[name](spark, odd_dir).toPandas()
    assert len(result) > 0
    assert result.notna().all(axis=None)


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(spark, empty_dir, name):
    result = QUERIES[name](spark, empty_dir)
    if name in SQL:
        assert_matches_sql(result, SQL[name], empty_dir)
    else:
        assert result.collect() == []


def test_query_docs_are_up_to_date():
    docs = (Path(__file__).parent.parent / "QUERIES.md").read_text()
    assert [
        name
        for name, query in QUERIES.items()
        if f"`{name}`" not in docs or query.__doc__ not in docs
    ] == []
