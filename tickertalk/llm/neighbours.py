"""Approximate nearest neighbours from a kd-tree over a few Gaussian projections.

Projected on m independent Gaussian directions, two vectors at distance d lie at a squared distance of d^2
times a chi-square variable with m degrees of freedom. A search takes points from the tree in the order of
their projected distance and measures their true distance. It stops once a point as near as its k-th best
would, by that law, have come up already (Sun and others, "SRS", 2014).

The tree spans the cluster. Its top cuts space into *cells*, and the vectors of a cell form a *shard* with a
subtree that is built once; a cell with too many is dealt into several shards. A query first searches a shard
of its own cell. The radius that this leaves it decides which other shards it visits, and where it stops in them.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tickertalk.llm.batches import add_computed_columns, offsets, expand_ranges
from tickertalk.llm.kd_trees import (
    BoundingBoxes,
    IncrementalSearch,
    KdTree,
    SplitPlanes,
    required_depth,
    halve,
    concat_rows,
    squared_distances,
)
from tickertalk.operators.joins import lookup_join
from tickertalk.workspace import ScratchTable

QUERY_BATCH_SIZE = 32
SAMPLES_PER_CELL = 64
# The squared radius of a search grows by this factor from one step to the next.
RADIUS_GROWTH = 1.3

_NEIGHBOUR_SCHEMA = pa.schema(
    {
        "query": pa.int64(),
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
    }
)


def chi_square_cdf(x: float, degrees: int) -> float:
    """The probability that a chi-square variable is at most `x`."""
    half, shape = x / 2, 1 - degrees % 2 / 2
    probability = math.erf(math.sqrt(half)) if degrees % 2 else -math.expm1(-half)
    while half and shape < degrees / 2:
        probability -= math.exp(shape * math.log(half) - half - math.lgamma(shape + 1))
        shape += 1
    return probability


def chi_square_quantile(probability: float, degrees: int) -> float:
    """The inverse of `chi_square_cdf`."""
    low, high = 0.0, 100.0 + 10 * degrees
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_cdf(middle, degrees) < probability
            else (low, middle)
        )
    return high


@dataclass(frozen=True)
class ProjectedSearch:
    """Finds each true neighbour among the `k` nearest with a probability of at least `confidence`.

    A task holds about `shard_rows` vectors and `block_rows` queries. More `projections` leave fewer points to
    verify, and make the tree less selective. The top of the tree is cut at the medians of at most `sample_rows`
    vectors, which bounds the number of cells; every vector is indexed.
    """

    k: int = 10
    projections: int = 12
    confidence: float = 0.99
    shard_rows: int = 16_384
    block_rows: int = 8_192
    sample_rows: int = 1 << 20
    seed: int = 0

    def __post_init__(self):
        sizes = (
            self.k,
            self.projections,
            self.shard_rows,
            self.block_rows,
            self.sample_rows,
        )
        if min(sizes) < 1 or not 0 < self.confidence < 1:
            raise ValueError(
                "sizes must be positive, and the confidence between 0 and 1"
            )

    def project(self, embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """One row of projections per vector."""
        projected = np.zeros((len(embeddings), self.projections))
        for length, (rows, vectors) in _group_by_dimension(embeddings):
            projected[rows] = vectors @ np.random.default_rng(
                self.seed
            ).standard_normal((length, self.projections))
        return projected

    def radii(self, projected: np.ndarray, kth_best: np.ndarray) -> np.ndarray:
        """The squared projected distances at which searches may stop. Equal vectors can be a rounding error apart."""
        return self._quantile * kth_best**2 + 1e-20 * np.einsum(
            "ij,ij->i", projected, projected
        )

    def build_shard(self, vectors: pa.Table) -> pa.Table:
        """The rows with their `slot` in the order of a tree. Vectors of each length have their own."""
        projected = self.project(vectors["embedding"])
        slots = np.zeros(len(vectors), np.int32)
        for _, (rows, _) in _group_by_dimension(vectors["embedding"]):
            slots[rows[KdTree(projected[rows]).order]] = np.arange(len(rows))
        return vectors.append_column("slot", pa.array(slots))

    def search_shard(self, queries: pa.Table, vectors: pa.Table) -> pa.Table:
        """For each of the `queries`, the nearest of a built shard's `vectors` that lie within its `bound`."""
        candidates = dict(_group_by_dimension(vectors["embedding"]))
        found = []
        for length, (query_rows, asked) in _group_by_dimension(queries["embedding"]):
            if length in candidates:
                rows, points = candidates[length]
                ids, slots = (
                    vectors[name].to_numpy()[rows] for name in ("vec_id", "slot")
                )
                tree = KdTree(
                    self.project(vectors["embedding"].take(rows)), np.argsort(slots)
                )
                for start in range(0, len(asked), QUERY_BATCH_SIZE):
                    part = slice(start, start + QUERY_BATCH_SIZE)
                    found.append(
                        self._verify(
                            tree,
                            queries.take(query_rows[part]),
                            asked[part],
                            ids,
                            points,
                        )
                    )
        return pa.Table.from_batches(found, _NEIGHBOUR_SCHEMA)

    def _verify(
        self,
        tree: KdTree,
        queries: pa.Table,
        asked: np.ndarray,
        ids: np.ndarray,
        points: np.ndarray,
    ) -> pa.RecordBatch:
        numbers, query_ids, kth_best = (
            queries[name].to_numpy().copy() for name in ("query", "vec_id", "bound")
        )
        projected = self.project(queries["embedding"])
        search, best = IncrementalSearch(tree, projected), [
            np.zeros(0, np.int64),
            np.zeros(0, np.int64),
            np.zeros(0),
        ]
        while True:
            frontier = search.frontier()
            stop_at = self.radii(projected, kth_best)
            going_on = np.isfinite(frontier) & (frontier <= stop_at)
            if not going_on.any():
                return pa.record_batch(
                    [numbers[best[0]], query_ids[best[0]], *best[1:]], _NEIGHBOUR_SCHEMA
                )
            query, point = search.advance(
                np.where(going_on, np.minimum(frontier * RADIUS_GROWTH, stop_at), -1)
            )
            distances = np.sqrt(squared_distances(asked, query, points, point))
            near = (distances <= kth_best[query]) & (ids[point] != query_ids[query])

            query, vec_id, distances = best = concat_rows(
                best, [query[near], ids[point[near]], distances[near]]
            )
            order = np.lexsort((vec_id, distances, query))
            places = np.arange(len(order)) - np.searchsorted(query[order], query[order])
            best, last = [column[order[places < self.k]] for column in best], order[
                places == self.k - 1
            ]
            kth_best[query[last]] = distances[last]

    @cached_property
    def _quantile(self) -> float:
        return chi_square_quantile(self.confidence, self.projections)


class CellIndex(NamedTuple):
    """The top of the tree, which every task has. Cell i has the shards from `shard_bounds[i]` up to the next bound."""

    search: ProjectedSearch
    planes: SplitPlanes
    boxes: BoundingBoxes
    shard_bounds: np.ndarray

    @classmethod
    def of(cls, vectors: DataFrame, count: int, search: ProjectedSearch) -> Self:
        """Cut at the medians of a sample, and then measure the cells' boxes and sizes on all `count` vectors."""
        depth = min(
            required_depth(count, search.shard_rows),
            required_depth(search.sample_rows, SAMPLES_PER_CELL),
        )
        wanted = min(SAMPLES_PER_CELL << depth, search.sample_rows)
        draw = F.xxhash64("vec_id", "embedding")

        def with_points(rows: DataFrame) -> DataFrame:
            projected = add_computed_columns(
                rows,
                "embedding",
                "point array<double>",
                lambda own: [list(search.project(own))],
            )
            return projected.drop("embedding")

        drawn = vectors.withColumn("draw", draw).where(
            F.col("draw") / 2.0**64 + 0.5 <= 1.5 * wanted / max(count, 1)
        )
        sample = _to_matrix(
            with_points(drawn).orderBy("draw").limit(wanted).toArrow()["point"],
            search.projections,
        )
        _, planes = halve(sample, min(depth, required_depth(len(sample), 2)))

        def own_cells(points: pa.Array) -> list[np.ndarray]:
            return [planes.leaves_of(_to_matrix(points, search.projections))]

        axes = [F.col("point")[axis] for axis in range(search.projections)]
        extents = F.count("*"), F.array(*map(F.min, axes)), F.array(*map(F.max, axes))
        located = add_computed_columns(
            with_points(vectors), "point", "cell long", own_cells
        )
        cells, counts, *corners = (
            located.groupBy("cell").agg(*extents).toArrow().columns
        )
        shards = np.zeros(len(planes.cuts) + 1, np.int64)
        lows, highs = np.full(
            (2, len(shards), search.projections), [[[np.inf]], [[-np.inf]]]
        )
        shards[cells] = np.maximum(np.round(counts.to_numpy() / search.shard_rows), 1)
        lows[cells], highs[cells] = (
            _to_matrix(corner, search.projections) for corner in corners
        )
        return cls(search, planes, BoundingBoxes.above(lows, highs), offsets(shards))

    def at_home(self, rows: DataFrame) -> DataFrame:
        """The rows with one `shard` of their own cell, or -1 if that is empty."""

        def own_shards(embeddings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            cells = self.planes.leaves_of(self.search.project(embeddings))
            return self.shard_bounds[cells], np.diff(self.shard_bounds)[cells]

        shard = F.expr(
            "if(shards = 0, -1, first + pmod(hash(vec_id, embedding), shards)) AS shard"
        )
        return add_computed_columns(
            rows, "embedding", "first long, shards long", own_shards
        ).select(*rows.columns, shard)

    def abroad(self, queries: DataFrame) -> DataFrame:
        """Each of the queries at home once for every other `shard` that can hold a vector within its `bound`."""

        def visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), QUERY_BATCH_SIZE):
                    part = batch.slice(start, QUERY_BATCH_SIZE)
                    projected = self.search.project(part["embedding"])
                    radii = self.search.radii(projected, part["bound"].to_numpy())
                    query, cells = self.boxes.leaves_within(projected, radii)
                    sizes = self.shard_bounds[cells + 1] - self.shard_bounds[cells]
                    bounds = offsets(sizes)[
                        np.searchsorted(query, np.arange(len(part) + 1))
                    ]
                    shards = pa.ListArray.from_arrays(
                        bounds, expand_ranges(self.shard_bounds[cells], sizes)
                    )
                    yield part.append_column("shards", shards)

        routed = queries.mapInArrow(
            visits,
            queries.selectExpr("*", "CAST(NULL AS array<long>) AS shards").schema,
        )
        return routed.withColumn(
            "shard", F.explode(F.array_remove("shards", F.col("shard")))
        ).drop("shards")


@dataclass(frozen=True)
class NeighbourIndex:
    """The top of the tree, and the `vectors` with their `shard` and `slot`. It lasts as long as the application."""

    cells: CellIndex
    vectors: DataFrame

    @classmethod
    def build(
        cls, vectors: DataFrame, search: ProjectedSearch = ProjectedSearch()
    ) -> Self:
        """Index rows of `vec_id` and `embedding`. Of equal vectors, only the k + 1 least ids can ever be found."""
        copy = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
        findable = (
            _filter_valid_vectors(vectors)
            .withColumn("copy", copy)
            .where(F.col("copy") <= search.k + 1)
            .drop("copy")
        )
        with ScratchTable(findable, count=F.count("*")) as stored:
            cells = CellIndex.of(stored.rows, stored.measured["count"], search)
            shards = cells.at_home(stored.rows).groupBy("shard")
            schema = "vec_id long, embedding array<double>, shard long, slot int"
            return cls(
                cells,
                ScratchTable(
                    shards.applyInArrow(lambda rows: search.build_shard(rows), schema)
                ).rows,
            )

    def nearest(self, queries: DataFrame) -> DataFrame:
        """The result of `nearest_neighbours` for one more table of queries."""
        k = self.cells.search.k
        numbered = _filter_valid_vectors(queries).withColumn(
            "query", F.monotonically_increasing_id()
        )
        asked = ScratchTable(self.cells.at_home(numbered)).rows
        at_home = ScratchTable(
            self._search(asked.withColumn("bound", F.lit(math.inf)))
        ).rows
        bounds = at_home.groupBy("query").agg(
            F.when(F.count("*") >= k, F.max("score")).alias("bound")
        )
        abroad = self._search(
            self.cells.abroad(
                asked.join(bounds, "query", "left").fillna(math.inf, "bound")
            )
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy("score", "vec_id")
        )
        return (
            at_home.union(abroad)
            .select("query_id", rank.alias("rank"), "vec_id", "score")
            .where(F.col("rank") <= k)
        )

    def _search(self, visits: DataFrame) -> DataFrame:
        """Let each `shard` meet its visitors, in one task for each block of them."""
        search = self.cells.search
        visits = ScratchTable(visits).rows
        needed = visits.groupBy("shard").agg(
            F.ceil(F.count("*") / search.block_rows).alias("blocks")
        )
        blocks = ScratchTable(needed, tasks=F.sum("blocks"))
        tasks = blocks.measured["tasks"] or 1

        def dealt(rows: DataFrame, block: str) -> GroupedData:
            placed = (
                lookup_join(rows, blocks.rows, "shard")
                .withColumn("block", F.expr(block))
                .drop("blocks")
            )
            return placed.repartition(2 * tasks, "shard", "block").groupBy(
                "shard", "block"
            )

        meetings = dealt(visits, "pmod(xxhash64(query), blocks)").cogroup(
            dealt(self.vectors, "explode(sequence(0, blocks - 1))")
        )
        return meetings.applyInArrow(
            lambda asked, held: search.search_shard(asked, held),
            from_arrow_schema(_NEIGHBOUR_SCHEMA),
        )


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, search: ProjectedSearch = ProjectedSearch()
) -> DataFrame:
    """`query_id`, `rank` from 1, `vec_id` and `score`, the Euclidean distance, for the nearest of each query.

    Both inputs have `vec_id` and `embedding`; other columns are ignored. A vector is no neighbour of a query
    with its own id, nor of one with another number of components. Ties go to the smaller id. Rows take no
    part if the id is null, or if the vector is null, empty, zero, or has a null or non-finite component.
    Repeated rows count once. Different queries that share an id share one list of neighbours. If either table
    is empty, so is the result.
    """
    return NeighbourIndex.build(vectors, search).nearest(queries)


def _group_by_dimension(
    embeddings: pa.Array | pa.ChunkedArray,
) -> Iterator[tuple[int, tuple[np.ndarray, np.ndarray]]]:
    """For each number of components, the positions of the vectors that have it, and these as a matrix."""
    lengths = np.asarray(pc.list_value_length(embeddings))
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        yield length, (rows, _to_matrix(embeddings.take(rows), length))


def _to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    return np.asarray(pc.list_flatten(lists)).reshape(-1, width)


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    typed = rows.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(embedding AS array<double>) AS embedding"
    )
    finite = "forall(embedding, x -> abs(x) < double('inf'))"
    return typed.where(
        f"vec_id IS NOT NULL AND {finite} AND exists(embedding, x -> x != 0)"
    ).distinct()
