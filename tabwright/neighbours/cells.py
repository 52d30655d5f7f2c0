"""A k-d tree that partitions the vector space and finds the cells containing or near a vector."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

from tabwright.neighbours.blocks import minkowski_norm

_LEAF = -1


class KDTree(NamedTuple):
    """A tree of axis-aligned splits. Its leaves are the cells, identified by node index.

    Node `i` routes a vector to node `first_child[i]` if its coordinate on `axis[i]` is at most
    `cut[i]`, and otherwise to `first_child[i] + 1`. `low` and `high` hold the bounding boxes of the
    training rows in the original nodes. Nodes added later by `grafted` store no bounding box, which
    keeps the tree small.
    """

    axis: np.ndarray
    cut: np.ndarray
    first_child: np.ndarray
    low: np.ndarray | None = None
    high: np.ndarray | None = None

    @classmethod
    def from_sample(cls, sample: np.ndarray, cell_rows: float) -> KDTree:
        """Split `sample` until every cell has at most `cell_rows` rows or has no valid split."""
        node_rows, nodes = [np.arange(len(sample))], []
        while len(nodes) < len(node_rows):
            rows, node_rows[len(nodes)] = node_rows[len(nodes)], None
            split = (
                _find_best_split(sample[rows], cell_rows / 4)
                if len(rows) > cell_rows
                else None
            )
            if split is None:
                nodes.append((0, 0.0, _LEAF))
                continue
            axis, threshold = split
            above = sample[rows, axis] > threshold
            nodes.append((axis, threshold, len(node_rows)))
            node_rows += [rows[~above], rows[above]]
        return cls(*map(np.array, zip(*nodes)))

    def enclosing(
        self, cells: np.ndarray, axes: np.ndarray, lows: np.ndarray, highs: np.ndarray
    ) -> KDTree:
        """Add a bounding box to every node, given the per-axis range of each non-empty cell."""
        shape = (len(self.axis), axes.max() + 1)
        low = np.full(shape, np.inf)
        high = np.full(shape, -np.inf)
        low[cells, axes], high[cells, axes] = lows, highs
        for node in np.flatnonzero(self.first_child != _LEAF)[::-1]:
            children = slice(self.first_child[node], self.first_child[node] + 2)
            low[node], high[node] = low[children].min(axis=0), high[children].max(
                axis=0
            )
        return self._replace(low=low, high=high)

    def grafted(self, subtrees: Mapping[int, KDTree]) -> KDTree:
        """Return a tree with the given cells replaced by their subtrees."""
        axis = self.axis.copy()
        cut = self.cut.copy()
        first_child = self.first_child.copy()
        parts = [(axis, cut, first_child)]
        n_nodes = len(axis)
        for cell, tree in sorted(subtrees.items()):
            children = np.where(
                tree.first_child == _LEAF, _LEAF, tree.first_child + n_nodes - 1
            )
            axis[cell], cut[cell], first_child[cell] = (
                tree.axis[0],
                tree.cut[0],
                children[0],
            )
            parts.append((tree.axis[1:], tree.cut[1:], children[1:]))
            n_nodes += len(children) - 1
        return KDTree(*map(np.concatenate, zip(*parts)), self.low, self.high)

    def cells(self) -> Iterator[int]:
        """Yield all cells in depth-first order, so the cells of each subtree are contiguous."""
        stack = [0]
        while stack:
            node = stack.pop()
            if (left := int(self.first_child[node])) == _LEAF:
                yield node
            else:
                stack += [left + 1, left]

    def home(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cell that contains each vector (its home cell)."""
        nodes = np.zeros(len(vectors), dtype=np.int32)
        active = np.arange(len(vectors))
        while len(active := active[self.first_child[nodes[active]] != _LEAF]):
            current = nodes[active]
            nodes[active] = self.first_child[current] + (
                vectors[active, self.axis[current]] > self.cut[current]
            )
        return nodes

    def within(
        self, vectors: np.ndarray, radii: np.ndarray, p: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find the cells whose bounding box is within each vector's radius.

        Returns row indices, cells and distances to the bounding boxes, sorted by row index.
        """
        matches = [(np.empty(0, int), np.empty(0, np.int32), np.empty(0))]
        coords = np.ascontiguousarray(vectors.T)
        axis_min = coords.min(axis=1)
        axis_max = coords.max(axis=1)
        stack = [(np.arange(len(vectors)), 0, self.low[0], self.high[0])]
        while stack:
            rows, node, low, high = stack.pop()
            # Only axes on which some vector lies outside the bounding box add to the distance.
            axes = np.flatnonzero((axis_min < low) | (axis_max > high))
            row_coords = coords[np.ix_(axes, rows)].T
            axis_distances = np.maximum(low[axes] - row_coords, row_coords - high[axes])
            box_distances = minkowski_norm(np.maximum(axis_distances, 0), p)
            in_range = np.isfinite(box_distances) & (box_distances <= radii[rows])
            if self.first_child[node] == _LEAF:
                matches.append(
                    (
                        rows[in_range],
                        np.full(in_range.sum(), node, np.int32),
                        box_distances[in_range],
                    )
                )
            elif in_range.any():
                stack += [
                    (rows[in_range], *child)
                    for child in self._children(node, low, high)
                ]
        rows, cells, box_distances = map(np.concatenate, zip(*matches))
        order = np.argsort(rows, kind="stable")
        return rows[order], cells[order], box_distances[order]

    def _children(
        self, node: int, low: np.ndarray, high: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each child with its stored bounding box, or else its side of the parent's box."""
        left = self.first_child[node]
        if left < len(self.low):
            yield left, self.low[left], self.high[left]
            yield left + 1, self.low[left + 1], self.high[left + 1]
        else:
            is_split_axis = np.arange(len(low)) == self.axis[node]
            yield left, low, np.where(is_split_axis, self.cut[node], high)
            yield left + 1, np.where(is_split_axis, self.cut[node], low), high


def _find_best_split(vectors: np.ndarray, min_rows: float) -> tuple[int, float] | None:
    """Return the axis and threshold that best separate `vectors`, or None if no split is valid.

    A valid split leaves at least `min_rows` on each side. Columns are split at their mean, falling
    back to the median if outliers skew every mean too far.
    """
    centred = vectors - vectors.mean(axis=0)
    for statistic in (np.mean, np.median):
        thresholds = statistic(vectors, axis=0)
        above = vectors > thresholds
        n_above = above.sum(axis=0)
        n_below = len(vectors) - n_above
        is_valid = np.minimum(n_above, n_below) >= max(min_rows, 1)
        if is_valid.any():
            sum_above = np.where(above, centred, 0.0).sum(axis=0)
            separation = np.where(
                is_valid, sum_above**2 / np.maximum(n_above * n_below, 1), -1.0
            )
            # Near-ties go to the first column, so floating-point error does not change the cells.
            axis = int(np.argmax(separation >= separation.max() * (1 - 1e-9)))
            return axis, float(thresholds[axis])
    return None
