"""Build rows of the document-shingle incidence matrix and multiply stripes of those rows."""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tabwright.llm.words import (
    lengths_to_offsets,
    hash_ngrams,
    offsets_to_segment_ids,
    split_on_whitespace,
    concat_ranges,
)

# Dense multiplication is cheaper once a column contributes to this fraction of a tile's cells.
DENSE_FRACTION = 1 / 512
PANEL_COLUMNS = 2048
PRODUCTS_PER_STEP = 1 << 20


def shingle_sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct `n`-word shingles as sorted 64-bit hashes, ignoring ASCII case.

    A text with fewer than `n` words forms a single shingle. A text with no words has none.
    """
    words = split_on_whitespace(pc.ascii_lower(texts))
    hashes = words.hashes()
    grams = hash_ngrams(hashes, n)
    for start, end in pairwise(words.bounds.tolist()):
        if end - start < n:
            yield hash_ngrams(hashes[start:end], max(end - start, 1))
        else:
            sorted_grams = np.sort(grams[start : end - n + 1])
            yield sorted_grams[
                np.concatenate([[True], sorted_grams[1:] != sorted_grams[:-1]])
            ]


def overlap_counts(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray]
) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes between the `left` and `right` sets."""
    columns, codes = np.unique(np.concatenate([*left, *right]), return_inverse=True)
    n_left_entries = sum(map(len, left))
    left_rows, left_codes = _sort_by_column(left, codes[:n_left_entries])
    right_rows, right_codes = _sort_by_column(right, codes[n_left_entries:])
    right_counts = np.bincount(right_codes, minlength=len(columns))
    pair_counts = np.bincount(left_codes, minlength=len(columns)) * right_counts
    overlaps = np.zeros((len(left), len(right)), np.int64)
    is_dense = pair_counts > DENSE_FRACTION * overlaps.size

    dense_indices = np.where(is_dense, np.cumsum(is_dense) - 1, -1)
    for start in range(0, n_dense := int(is_dense.sum()), PANEL_COLUMNS):
        width = min(PANEL_COLUMNS, n_dense - start)
        left_panel = _build_panel(
            left_rows, dense_indices[left_codes] - start, len(left), width
        )
        right_panel = _build_panel(
            right_rows, dense_indices[right_codes] - start, len(right), width
        )
        overlaps += (left_panel @ right_panel.T).astype(np.int64)

    sparse_entries = np.flatnonzero((~is_dense & (pair_counts > 0))[left_codes])
    right_offsets = lengths_to_offsets(right_counts)
    batch_ids = np.cumsum(right_counts[left_codes[sparse_entries]]) // PRODUCTS_PER_STEP
    for entries in np.split(sparse_entries, np.flatnonzero(np.diff(batch_ids)) + 1):
        counts = right_counts[left_codes[entries]]
        matches = right_rows[concat_ranges(right_offsets[left_codes[entries]], counts)]
        np.add.at(
            overlaps.ravel(),
            left_rows[entries].repeat(counts) * len(right) + matches,
            1,
        )
    return overlaps


def label_components(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each node with the smallest id in its connected component, given edge endpoints."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    return roots


def _sort_by_column(
    sets: Sequence[np.ndarray], codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(codes)
    return (
        offsets_to_segment_ids(
            lengths_to_offsets([len(shingles) for shingles in sets])
        )[order],
        codes[order],
    )


def _build_panel(
    rows: np.ndarray, cols: np.ndarray, height: int, width: int
) -> np.ndarray:
    in_bounds = (cols >= 0) & (cols < width)
    panel = np.zeros((height, width), np.float32)
    panel[rows[in_bounds], cols[in_bounds]] = 1
    return panel
