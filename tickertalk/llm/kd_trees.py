"""Array-backed balanced kd-trees with batched search. The children of node i are 2i + 1 and 2i + 2."""

from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np

from tickertalk.llm.batches import expand_ranges

LEAF_POINTS = 32
PAIR_BATCH_SIZE = 4096


class SplitPlanes(NamedTuple):
    """The split axis and split value of each internal node."""

    axes: np.ndarray
    cuts: np.ndarray

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        """Return the zero-based index of the leaf containing each point."""
        nodes = np.zeros(len(points), np.int64)
        for _ in range(len(self.cuts).bit_length()):
            nodes = (
                2 * nodes
                + 1
                + (points[np.arange(len(points)), self.axes[nodes]] >= self.cuts[nodes])
            )
        return nodes - len(self.cuts)


class BoundingBoxes(NamedTuple):
    """The lower and upper corners of each node's bounding box. An empty box has lows of +inf and highs of -inf."""

    lows: np.ndarray
    highs: np.ndarray

    @classmethod
    def above(cls, lows: np.ndarray, highs: np.ndarray) -> Self:
        """Build the bounding boxes of all nodes bottom-up from the leaf boxes."""
        levels = [(lows, highs)]
        while len(lows) > 1:
            lows = np.minimum(lows[::2], lows[1::2])
            highs = np.maximum(highs[::2], highs[1::2])
            levels.append((lows, highs))
        return cls(*map(np.concatenate, zip(*reversed(levels))))

    @property
    def first_leaf(self) -> int:
        return len(self.lows) // 2

    def children(
        self, queries: np.ndarray, query: np.ndarray, node: np.ndarray
    ) -> list[np.ndarray]:
        """Expand each (query, node) pair into two (query, child) pairs with their minimum squared distances."""
        query = query.repeat(2)
        node = (2 * node[:, None] + [1, 2]).ravel()
        deltas = queries[query] - np.clip(
            queries[query], self.lows[node], self.highs[node]
        )
        return [query, node, np.einsum("ij,ij->i", deltas, deltas)]

    def leaves_within(
        self, queries: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (query, zero-based leaf) pairs where the leaf's box may be within the query's squared radius."""
        query = np.arange(len(queries))
        node = np.zeros(len(queries), np.int64)
        for _ in range(self.first_leaf.bit_length()):
            (query, node, _), _ = _split_by_radius(
                self.children(queries, query, node), radii
            )
        return query, node - self.first_leaf


def required_depth(num_points: int, leaf_size: int) -> int:
    """Return the minimum tree depth at which no leaf has more than `leaf_size` points."""
    return (max(num_points - 1, 0) // leaf_size).bit_length()


def halve(points: np.ndarray, depth: int) -> tuple[np.ndarray, SplitPlanes]:
    """Split at the median of the widest axis for `depth` levels. Return point indices in leaf order and the splits."""
    order = np.arange(len(points))
    axes = []
    split_values = []
    for level in range(1, depth + 1):
        bounds = _leaf_bounds(len(points), level)
        for (start, end), middle in zip(pairwise(bounds[::2]), bounds[1::2]):
            node_points = points[order[start:end]]
            axes.append(np.ptp(node_points, axis=0).argmax())
            order[start:end] = order[start:end][
                np.argpartition(node_points[:, axes[-1]], middle - start)
            ]
            split_values.append(points[order[middle], axes[-1]])
    return order, SplitPlanes(np.array(axes, np.int64), np.array(split_values))


def _leaf_bounds(num_points: int, depth: int) -> np.ndarray:
    return np.arange((1 << depth) + 1) * num_points >> depth


class KdTree:
    """A kd-tree whose leaf i holds points `order[bounds[i]:bounds[i + 1]]`. Only `order` needs to be persisted."""

    def __init__(self, points: np.ndarray, order: np.ndarray | None = None):
        depth = required_depth(len(points), LEAF_POINTS)
        self.points = points
        self.bounds = _leaf_bounds(len(points), depth)
        self.order = halve(points, depth)[0] if order is None else order
        corners = (
            ufunc.reduceat(points[self.order], self.bounds[:-1])
            for ufunc in (np.minimum, np.maximum)
        )
        self.boxes = BoundingBoxes.above(*corners)


class IncrementalSearch:
    """Incremental nearest-neighbor search that returns each query's points by growing radius, expanding nodes lazily."""

    def __init__(self, tree: KdTree, queries: np.ndarray):
        self._tree, self._queries = tree, queries
        # Both queues are columnar: query index, node or point index, and a lower bound on the squared distance.
        self._nodes = [
            np.arange(len(queries)),
            np.zeros(len(queries), np.int64),
            np.zeros(len(queries)),
        ]
        self._points = [column[:0] for column in self._nodes]

    def frontier(self) -> np.ndarray:
        """Return a lower bound on each query's squared distance to its remaining points, or infinity if none remain."""
        lower_bounds = np.full(len(self._queries), np.inf)
        for query, _, bound in (self._nodes, self._points):
            np.minimum.at(lower_bounds, query, bound)
        return lower_bounds

    def advance(self, radii: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the (query, point) pairs within each query's squared radius, excluding those already returned."""
        tree = self._tree
        (query, node, _), self._nodes = _split_by_radius(self._nodes, radii)
        while len(node):
            is_leaf = node >= tree.boxes.first_leaf
            leaves = node[is_leaf] - tree.boxes.first_leaf
            sizes = np.diff(tree.bounds)[leaves]
            leaf_query = query[is_leaf].repeat(sizes)
            point = tree.order[expand_ranges(tree.bounds[leaves], sizes)]
            distances = squared_distances(self._queries, leaf_query, tree.points, point)
            self._points = concat_rows(self._points, [leaf_query, point, distances])

            children = tree.boxes.children(
                self._queries, query[~is_leaf], node[~is_leaf]
            )
            (query, node, _), deferred = _split_by_radius(children, radii)
            self._nodes = concat_rows(self._nodes, deferred)
        (query, point, _), self._points = _split_by_radius(self._points, radii)
        return query, point


def _split_by_radius(
    queue: list[np.ndarray], radii: np.ndarray
) -> tuple[list[np.ndarray], list[np.ndarray]]:
    in_radius = queue[2] <= radii[queue[0]]
    return [column[in_radius] for column in queue], [
        column[~in_radius] for column in queue
    ]


def concat_rows(first: list[np.ndarray], second: list[np.ndarray]) -> list[np.ndarray]:
    """Concatenate the rows of two lists of columns."""
    return [np.concatenate(parts) for parts in zip(first, second)]


def squared_distances(
    left: np.ndarray, i: np.ndarray, right: np.ndarray, j: np.ndarray
) -> np.ndarray:
    """Compute the squared Euclidean distance between corresponding rows of `left[i]` and `right[j]`."""
    distances = np.empty(len(i))
    for start in range(0, len(i), PAIR_BATCH_SIZE):
        batch = slice(start, start + PAIR_BATCH_SIZE)
        deltas = left.take(i[batch], axis=0)
        deltas -= right.take(j[batch], axis=0)
        distances[batch] = np.einsum("ij,ij->i", deltas, deltas)
    return distances
