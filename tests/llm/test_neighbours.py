import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import with_conflicting_columns
from tests.support import assert_same_rows, create_df, collect_tuples
from tickertalk.llm import kd_trees, queries
from tickertalk.llm.kd_trees import IncrementalSearch, KdTree
from tickertalk.llm.neighbours import (
    NeighbourIndex,
    ProjectedSearch,
    chi_square_quantile,
    nearest_neighbours,
)

SCHEMA = "vec_id long, embedding array<float>"


def recall(results: list[tuple], points: np.ndarray, query_ids: range) -> float:
    """Return recall@10 against brute force, asserting that ranks are complete and scores are exact distances."""
    hits = 0
    for query_id in query_ids:
        distances = np.linalg.norm(points - points[query_id], axis=1)
        neighbours = sorted(row[1:] for row in results if row[0] == query_id)
        assert [rank for rank, _, _ in neighbours] == list(range(1, 11))
        assert [score for _, _, score in neighbours] == pytest.approx(
            sorted(distances[i] for _, i, _ in neighbours), rel=1e-12
        )
        distances[query_id] = np.inf
        hits += len(
            {i for _, i, _ in neighbours}
            & set(np.argsort(distances, kind="stable")[:10])
        )
    return hits / (10 * len(query_ids))


@pytest.mark.parametrize(
    ("degrees", "quantile"), [(1, 3.841), (2, 5.991), (7, 14.067), (12, 21.026)]
)
def test_chi_square_quantiles_match_reference_values(degrees, quantile):
    assert chi_square_quantile(0.95, degrees) == pytest.approx(quantile, abs=1e-3)


@pytest.mark.parametrize("count", [1, 32, 33, 1000])
def test_incremental_search_returns_each_point_once_in_its_distance_range(count):
    points, query_points = np.split(
        np.random.default_rng(1).normal(size=(count + 5, 3)), [count]
    )
    sq_distances = ((query_points[:, None] - points) ** 2).sum(axis=2)
    search = IncrementalSearch(KdTree(points), query_points)
    lower_bound = -1
    for upper_bound in (0.1, 1.0, 4.0, 1e9):
        matches = sorted(zip(*search.advance(np.full(5, upper_bound))))
        assert matches == sorted(
            zip(
                *np.nonzero(
                    (sq_distances > lower_bound) & (sq_distances <= upper_bound)
                )
            )
        )
        assert (search.frontier() > upper_bound).all()
        lower_bound = upper_bound


def test_recall_on_sample_data(spark, data_root):
    data_dir = data_root / "sf0.1"
    points = np.array(
        pq.read_table(data_dir / "embeddings.parquet")
        .sort_by("vec_id")["embedding"]
        .to_pylist()
    )
    assert (
        recall(
            collect_tuples(queries.embedding_neighbours(spark, str(data_dir))),
            points,
            range(0, len(points), 100),
        )
        >= 0.95
    )


def test_recall_across_multiple_shards_and_blocks(spark):
    rng = np.random.default_rng(2)
    points = (
        rng.normal(size=(20, 24)).repeat(30, axis=0) * 5 + rng.normal(size=(600, 24))
    ).astype(np.float32)
    vectors_df = create_df(spark, SCHEMA, enumerate(points.tolist()))
    result_df = nearest_neighbours(
        vectors_df,
        vectors_df.filter("vec_id % 10 = 0"),
        ProjectedSearch(shard_rows=200, block_rows=25),
    )
    assert (
        recall(collect_tuples(result_df), points.astype(float), range(0, 600, 10))
        >= 0.95
    )


def test_search_on_clustered_data_probes_few_shards_without_rebuilding_trees(
    spark, monkeypatch
):
    def spy_on_search(index: NeighbourIndex, probes_df):
        probe_counts.append(probes_df.count())
        return original_search(index, probes_df)

    rng = np.random.default_rng(3)
    points = (
        rng.normal(size=(100, 32)).repeat(200, axis=0) * 20
        + rng.normal(size=(20_000, 32))
    ).astype("f4")
    vectors_df = create_df(spark, SCHEMA, enumerate(points.tolist()))
    index = NeighbourIndex.build(vectors_df, ProjectedSearch(shard_rows=400))
    probe_counts = []
    original_search = NeighbourIndex._search
    monkeypatch.setattr(NeighbourIndex, "_search", spy_on_search)
    monkeypatch.setattr(kd_trees, "halve", None)
    results = collect_tuples(index.nearest(vectors_df.filter("vec_id % 100 = 0")))
    assert recall(results, points.astype(float), range(0, 20_000, 100)) >= 0.95
    assert index.cells.shard_bounds[-1] >= 64 and sum(probe_counts) / 200 < 6


def test_breaks_ties_by_smallest_id(spark):
    vectors_df = create_df(
        spark, SCHEMA, [(vec_id, [0.1, 0.7, -0.3]) for vec_id in range(300)]
    )
    result_df = nearest_neighbours(
        vectors_df,
        vectors_df.filter("vec_id = 2"),
        ProjectedSearch(k=3, shard_rows=100),
    )
    assert_same_rows(result_df, [(2, 1, 0, 0.0), (2, 2, 1, 0.0), (2, 3, 3, 0.0)])


def test_ignores_invalid_vectors_and_duplicate_rows(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (2, [4.0, 4.0]),
        (3, [1.0, 0.0, 0.0]),
    ]
    invalid_rows = [(None, [1.0, 0.0])] + [
        (9, v)
        for v in (None, [], [0.0, 0.0], [1.0, None], [1.0, math.nan], [1.0, math.inf])
    ]
    vectors_df = with_conflicting_columns(
        create_df(spark, SCHEMA, valid_rows + invalid_rows), "shard", "score", "rank"
    )
    assert_same_rows(
        nearest_neighbours(vectors_df, vectors_df.filter("vec_id % 3 = 0")),
        [(0, 1, 1, 2.0), (0, 2, 2, 5.0)],
    )


def test_empty_inputs(spark):
    empty_df = create_df(spark, SCHEMA, [])
    single_df = create_df(spark, SCHEMA, [(0, [1.0])])
    assert [
        nearest_neighbours(*pair).count()
        for pair in (
            (empty_df, single_df),
            (single_df, empty_df),
            (single_df, single_df),
        )
    ] == [0, 0, 0]
