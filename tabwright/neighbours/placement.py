"""Partition training rows into cells of a few thousand nearby vectors.

Cell boundaries are chosen from samples, which affects search performance but never the result.
One sample is enough for about a hundred million rows. Beyond that, each cell is split further
using its own sample.
"""

import math
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabwright.neighbours.blocks import Block
from tabwright.neighbours.cells import KDTree
from tabwright.operators.sampling import sample_n
from tabwright.runtime.arrays import to_matrix
from tabwright.runtime.storage import freeze

CELL_ROWS = 8192
# These two limits bound the tree size, and so all cell metadata that is collected or broadcast.
SAMPLE_BYTES = 128 << 20
MAX_CELLS = 1 << 21
# A region is a group of adjacent cells searched by one task, up to this many cells' worth of rows.
CELLS_PER_REGION = 16
REGION_BYTES = 64 << 20
# Capacity beyond this many rows is used for queries instead, because each additional lane (salted
# group of queries) replicates the region.
REGION_ROWS = 4 * CELL_ROWS
_SAMPLE_FRACTION = 1 / 16
_MIN_SAMPLE_ROWS_PER_CELL = 16


class CellPartitioning(NamedTuple):
    """Training rows with their cell assignments, and the broadcast k-d tree of those cells."""

    points: DataFrame
    """Columns `id, label, vector, cell`."""
    cell_map: Broadcast
    shards: dict[int, int]
    """Shard count per non-empty cell, chosen so that each shard fits in a task."""
    regions: dict[int, int]
    """Region id (its first cell) per non-empty cell. A multi-shard cell is a region by itself."""
    spare_rows: int
    """Number of queries that fit in a region's spare capacity, capped at its row limit."""


def partition_into_cells(
    points: DataFrame, n: int, width: int, max_k: int, cell_rows: int
) -> CellPartitioning:
    """Partition the `n` rows of `id, label, vector` for searches of up to `max_k` neighbours."""
    fraction = max(_SAMPLE_FRACTION, 2 * _MIN_SAMPLE_ROWS_PER_CELL / cell_rows)
    sample_rows = min(math.ceil(fraction * n), SAMPLE_BYTES // (8 * width), n)
    samples_per_cell = sample_rows * cell_rows / n
    sample = sample_n(points, ["id"], sample_rows).toArrow()
    cell_map = _build_tree_from_sample(
        sample, max(samples_per_cell, _MIN_SAMPLE_ROWS_PER_CELL)
    )

    assigned = _assign_cells(_limit_duplicates(points, max_k), cell_map)
    extents = (
        assigned.select("cell", F.posexplode("vector").alias("axis", "value"))
        .groupBy("cell", "axis")
        .agg(F.min("value"), F.max("value"), F.count("*"))
    )
    cells, axes, lows, highs, counts = (c.to_numpy() for c in extents.toArrow().columns)
    cell_map = cell_map.enclosing(cells, axes, lows, highs)
    sizes = dict(zip(cells[axes == 0].tolist(), counts[axes == 0].tolist()))

    if samples_per_cell < _MIN_SAMPLE_ROWS_PER_CELL:
        cell_map = _refine_tree(
            cell_map, assigned, int(counts[axes == 0].sum()), cell_rows
        )
        assigned = _assign_cells(assigned, cell_map)
        sizes = dict(assigned.groupBy("cell").count().collect())
    shards = {cell: math.ceil(size / (2 * cell_rows)) for cell, size in sizes.items()}
    capacity = min(CELLS_PER_REGION * cell_rows, REGION_BYTES // (8 * width))
    region_rows = min(capacity, REGION_ROWS)
    nonempty_cells = filter(sizes.get, cell_map.cells())
    loads = [
        (cell, sizes[cell] if shards[cell] == 1 else region_rows)
        for cell in nonempty_cells
    ]
    return CellPartitioning(
        points=assigned,
        cell_map=points.sparkSession.sparkContext.broadcast(tuple(cell_map)),
        shards=shards,
        regions=_assign_regions(loads, region_rows),
        spare_rows=min(capacity - region_rows, region_rows),
    )


def _assign_regions(
    loads: Iterable[tuple[int, int]], region_rows: int
) -> dict[int, int]:
    regions, remaining = {}, 0
    for cell, n_rows in loads:
        if n_rows > remaining:
            region_id, remaining = cell, region_rows
        regions[cell], remaining = region_id, remaining - n_rows
    return regions


def _limit_duplicates(points: DataFrame, k: int) -> DataFrame:
    """Keep the `k` lowest ids per distinct vector; other duplicates cannot be neighbours.

    Spark also applies this limit before the shuffle, so no task receives all of a skewed group.
    """
    row_num = F.row_number().over(
        Window.partitionBy(F.xxhash64("vector"), "vector").orderBy("id")
    )
    return (
        points.withColumn("copy_no", row_num)
        .filter(F.col("copy_no") <= k)
        .drop("copy_no")
    )


def _build_tree_from_sample(sample: pa.Table, samples_per_cell: float) -> KDTree:
    distinct = Block.from_arrow(sample).without_surplus_copies(1)
    return KDTree.from_sample(distinct.vectors, samples_per_cell)


def _refine_tree(cell_map: KDTree, points: DataFrame, n: int, cell_rows: int) -> KDTree:
    """Split each cell further on the executors, using a sample too large to collect."""

    def split_cell(sample: pa.Table) -> pa.Table:
        axis, cut, first_child, *_ = _build_tree_from_sample(
            sample, _MIN_SAMPLE_ROWS_PER_CELL
        )
        nodes = {"axis": [axis], "cut": [cut], "first_child": [first_child]}
        return pa.table({"cell": sample["cell"][:1], **nodes})

    sample = sample_n(
        points, ["id"], _MIN_SAMPLE_ROWS_PER_CELL * min(n // cell_rows, MAX_CELLS)
    )
    schema = (
        "cell int, axis array<bigint>, cut array<double>, first_child array<bigint>"
    )
    subtrees = sample.groupBy("cell").applyInArrow(split_cell, schema).collect()
    return cell_map.grafted(
        {cell: KDTree(*map(np.array, nodes)) for cell, *nodes in subtrees}
    )


def _assign_cells(points: DataFrame, cell_map: KDTree) -> DataFrame:
    broadcast_tree = points.sparkSession.sparkContext.broadcast(tuple(cell_map))
    return freeze(points.withColumn("cell", find_home_cell(broadcast_tree, "vector")))


def find_home_cell(cell_map: Broadcast, vector: str) -> Column:
    """Return a column with the id of the cell that contains each vector."""

    @F.arrow_udf("int")
    def lookup_cell(vectors: pa.Array) -> pa.Array:
        return pa.array(KDTree(*cell_map.value).home(to_matrix(vectors)))

    return lookup_cell(vector)
