"""In-memory k-nearest-neighbour search over one block of training vectors, within a task.

Neighbours are ordered by distance rounded to 9 decimals, then by ascending id, so floating-point
error cannot reorder equidistant rows. A matrix product cheaply prefilters the block, with a
tolerance that covers its rounding error; exact distances are computed only for the candidates.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tabwright.runtime.arrays import to_lists, to_matrix

EUCLIDEAN, MANHATTAN = 2, 1
DISTANCE_DECIMALS = 9
# The field order makes these structs sort in neighbour rank order.
NEIGHBOUR_TYPE = "struct<rounded: double, id: bigint, label: int, distance: double>"

_QUERY_BATCH_SIZE = 128
_PAIR_BATCH_SIZE = 1024


def minkowski_norm(differences: np.ndarray, p: int) -> np.ndarray:
    """Return the Euclidean or Manhattan norm of each row."""
    if p == EUCLIDEAN:
        return np.sqrt(np.square(differences).sum(axis=1))
    return np.abs(differences).sum(axis=1)


def add_rounding_tolerance(distances: np.ndarray) -> np.ndarray:
    """Return upper bounds on the values that could tie with `distances` after rounding."""
    return distances * (1 + 1e-12) + 2 * 10.0**-DISTANCE_DECIMALS


class Block(NamedTuple):
    """In-memory training rows, each with a vector, an id and a label."""

    vectors: np.ndarray
    ids: np.ndarray
    labels: np.ndarray

    @classmethod
    def from_arrow(cls, points: pa.Table) -> Block:
        vectors = to_matrix(points["vector"]) if len(points) else np.empty((0, 0))
        return cls(vectors, points["id"].to_numpy(), points["label"].to_numpy())

    def without_surplus_copies(self, k: int) -> Block:
        """Keep the `k` lowest ids per distinct vector; other duplicates cannot be neighbours."""
        if len(self.ids) <= k:
            return self
        as_bytes = np.ascontiguousarray(self.vectors).view(
            f"V{8 * self.vectors.shape[1]}"
        )
        _, group_ids = np.unique(as_bytes.ravel(), return_inverse=True)
        top_k = _top_k_per_group(np.lexsort((self.ids, group_ids)), group_ids, k)
        return Block(*(values[top_k] for values in self))

    def nearest(
        self, queries: np.ndarray, k: int, p: int, radius: np.ndarray | float = np.inf
    ) -> pa.ListArray:
        """Return each query's `k` nearest rows, ranked. Rows beyond `radius` may be omitted."""
        results = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
        if len(self.ids) and len(queries):
            radii = np.broadcast_to(radius, len(queries))
            for query_idx, point_idx in _generate_candidate_pairs(
                queries, self.vectors, k, p, radii
            ):
                distance = _compute_pair_distances(
                    queries, query_idx, self.vectors, point_idx, p
                )
                order = np.lexsort(
                    (self.ids[point_idx], distance.round(DISTANCE_DECIMALS), query_idx)
                )
                top_k = _top_k_per_group(order, query_idx, k)
                results.append((query_idx[top_k], point_idx[top_k], distance[top_k]))
        query_idx, point_idx, distance = map(np.concatenate, zip(*results))
        neighbours = pa.StructArray.from_arrays(
            [
                distance.round(DISTANCE_DECIMALS),
                self.ids[point_idx],
                self.labels[point_idx],
                distance,
            ],
            ["rounded", "id", "label", "distance"],
        )
        return to_lists(neighbours, np.bincount(query_idx, minlength=len(queries)))


def merge_neighbours(
    nearest: pa.ListArray, query_idx: np.ndarray, candidates: pa.StructArray, k: int
) -> pa.ListArray:
    """Merge `candidates` into their queries' neighbour lists, keeping the `k` nearest per query."""
    query_idx = np.concatenate([nearest.value_parent_indices(), query_idx])
    combined = pa.concat_arrays([nearest.values, candidates])
    order = np.lexsort((combined.field("id"), combined.field("rounded"), query_idx))
    top_k = _top_k_per_group(order, query_idx, k)
    return to_lists(
        combined.take(top_k), np.bincount(query_idx[top_k], minlength=len(nearest))
    )


def _top_k_per_group(order: np.ndarray, groups: np.ndarray, k: int) -> np.ndarray:
    """Return the first `k` indices per group from `order`, which must be sorted by group."""
    sorted_groups = groups[order]
    return order[
        np.arange(len(order)) - np.searchsorted(sorted_groups, sorted_groups) < k
    ]


def _compute_pair_distances(
    queries: np.ndarray,
    query_idx: np.ndarray,
    points: np.ndarray,
    point_idx: np.ndarray,
    p: int,
) -> np.ndarray:
    distance = np.empty(len(query_idx))
    for start in range(0, len(query_idx), _PAIR_BATCH_SIZE):
        batch = slice(start, start + _PAIR_BATCH_SIZE)
        distance[batch] = minkowski_norm(
            queries[query_idx[batch]] - points[point_idx[batch]], p
        )
    return distance


def _generate_candidate_pairs(
    queries: np.ndarray, points: np.ndarray, k: int, p: int, radii: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (query, point) index pairs that include each query's `k` nearest within its radius."""
    sorted_sample = np.sort(points[:: len(points) // 64 + 1], axis=0)
    origin = sorted_sample[len(sorted_sample) // 2]
    queries = queries - origin
    points = points - origin
    is_varying = points.any(axis=0)
    powers = np.abs(queries) ** p
    # A pair's score is distance ** p minus `offset`, with an error that grows with `magnitude`.
    offset = powers.sum(axis=1)
    magnitude = powers[:, is_varying].sum(axis=1)
    fits_float32 = max(np.abs(queries).max(), np.abs(points).max()) < 1e15
    dtype = np.float32 if fits_float32 else np.float64
    tolerance = 4 * (is_varying.sum() + 8) * float(np.finfo(dtype).eps)
    # Split the points into small groups so that most can be pruned by the group minimum alone.
    group_size = min(max(len(points) // (8 * k), 1), 16)
    padded = np.pad(
        points[:, is_varying].astype(dtype), ((0, -len(points) % group_size), (0, 0))
    )
    scorer = (
        _build_euclidean_scorer(padded)
        if p == EUCLIDEAN
        else _build_manhattan_scorer(padded)
    )

    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch = slice(start, start + _QUERY_BATCH_SIZE)
        scores = scorer(queries[batch, is_varying].astype(dtype))
        scores[:, len(points) :] = np.inf
        scores = scores.reshape(len(scores), group_size, -1)
        minima = scores.min(axis=1)

        # At least k points score no higher than the k-th smallest group minimum.
        kth_idx = min(k, minima.shape[1]) - 1
        kth = np.partition(minima, kth_idx, axis=1)[:, kth_idx].astype(float)
        kth += tolerance * (2 * magnitude[batch] + np.abs(kth))
        radius = add_rounding_tolerance(
            np.minimum(np.maximum(kth + offset[batch], 0) ** (1 / p), radii[batch])
        )
        threshold = radius**p - offset[batch]
        threshold += tolerance * (2 * magnitude[batch] + np.abs(threshold))

        query_idx, group = np.divmod(
            np.flatnonzero(minima <= threshold[:, None]), minima.shape[1]
        )
        selected, member = np.nonzero(
            scores[query_idx, :, group] <= threshold[query_idx, None]
        )
        yield start + query_idx[selected], member * minima.shape[1] + group[selected]


def _build_euclidean_scorer(points: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    terms = np.vstack([-2 * points.T, np.square(points).sum(axis=1)])
    return lambda queries: np.pad(queries, ((0, 0), (0, 1)), constant_values=1) @ terms


def _build_manhattan_scorer(points: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Build a scoring function for Manhattan distance.

    The distance is linear in columns with only 0 and one other value, such as indicators, so
    those columns are scored with a matrix product.
    """
    nonzero_value = points.min(axis=0) + points.max(axis=0)
    is_binary = ((points == 0) | (points == nonzero_value)).all(axis=0)
    terms = np.vstack([points[:, is_binary].T != 0, np.ones(len(points))]).astype(
        points.dtype
    )
    nonbinary_columns = np.ascontiguousarray(points[:, ~is_binary].T)

    def score(queries: np.ndarray) -> np.ndarray:
        binary = queries[:, is_binary]
        nonbinary = queries[:, ~is_binary]
        deltas = np.abs(binary - nonzero_value[is_binary]) - np.abs(binary)
        scores = np.column_stack([deltas, -np.abs(nonbinary).sum(axis=1)]) @ terms
        diffs = np.empty_like(scores)
        for query_values, point_values in zip(nonbinary.T, nonbinary_columns):
            scores += np.abs(
                np.subtract(query_values[:, None], point_values, out=diffs), out=diffs
            )
        return scores

    return score
