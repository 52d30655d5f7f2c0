"""Nearest-neighbour join: find the k nearest training rows for every query row.

A small training set is broadcast, which avoids shuffling the queries. A large one is partitioned
into cells of nearby vectors (see `neighbours.partitioned`). Both strategies return the same rows.
Approximate search always uses the partitioned index, regardless of training set size.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.functions.names import column
from tabwright.functions.vectors import FEATURE_NAMES, FEATURES
from tabwright.neighbours.blocks import EUCLIDEAN, MANHATTAN, NEIGHBOUR_TYPE, Block
from tabwright.neighbours.partitioned import NEIGHBOURS, PartitionedIndex
from tabwright.neighbours.placement import CELL_ROWS, partition_into_cells
from tabwright.operators.lookup import BROADCAST_BYTES
from tabwright.runtime.arrays import to_matrix

# Small cells let an approximate search skip most of the rows within a query's radius.
APPROXIMATE_CELL_ROWS = 256


@dataclass(frozen=True)
class NeighbourIndex:
    """An index of training rows for Euclidean or Manhattan searches of up to `max_k` neighbours."""

    points: BroadcastIndex | PartitionedIndex
    max_k: int

    @classmethod
    def build(
        cls,
        train: DataFrame,
        key: str,
        label: str,
        max_k: int,
        broadcast_bytes: int = BROADCAST_BYTES,
        cell_rows: int = CELL_ROWS,
    ) -> NeighbourIndex:
        """Build a broadcast or partitioned index, depending on the size of `train`.

        `train` must have a unique integer `key`, a non-null integer `label` and finite `features`.
        """
        points = train.select(
            column(key).cast("bigint").alias("id"),
            column(label).cast("int").alias("label"),
            F.col(FEATURES).alias("vector"),
        )
        feature_names = train.schema[FEATURES].metadata.get(FEATURE_NAMES)
        vector_size = (
            F.array_size("vector")
            if feature_names is None
            else F.lit(len(feature_names))
        )
        n_rows, n_features = points.agg(F.count("*"), F.max(vector_size)).first()
        if n_rows == 0 or 8 * n_rows * (n_features + 2) <= broadcast_bytes:
            return cls(BroadcastIndex.build(points, max_k), max_k)
        partitioning = partition_into_cells(
            points, n_rows, n_features, max_k, cell_rows
        )
        return cls(PartitionedIndex.build(partitioning), max_k)

    @classmethod
    def build_approximate(
        cls, train: DataFrame, key: str, label: str, max_k: int
    ) -> NeighbourIndex:
        """Build an index for searches with a `recall` below 1. See `build` for requirements."""
        return cls.build(
            train, key, label, max_k, broadcast_bytes=0, cell_rows=APPROXIMATE_CELL_ROWS
        )

    def search(
        self,
        queries: DataFrame,
        key: str,
        k: int,
        p: int = EUCLIDEAN,
        recall: float = 1.0,
    ) -> DataFrame:
        """Add `neighbours` to every query: an array of `id, label, distance` in rank order.

        Neighbours are ordered by distance rounded to 9 decimals, then by ascending id. `p` is 2 for
        Euclidean and 1 for Manhattan distance. With `recall` below 1, an index from
        `build_approximate` scans only enough cells to find about that fraction of the true
        neighbours, and returns the nearest rows in those cells.
        """
        if not 1 <= k <= self.max_k:
            raise ValueError(f"k must be between 1 and {self.max_k}, not {k}")
        if p not in (EUCLIDEAN, MANHATTAN):
            raise ValueError(f"p must be 1 or 2, not {p}")
        return self.points.search(queries, key, k, p, recall)

    def search_others(
        self, queries: DataFrame, key: str, k: int, p: int = EUCLIDEAN
    ) -> DataFrame:
        """Like `search`, but exclude self-matches. Requires `max_k` of at least `k + 1`."""
        others = F.filter(NEIGHBOURS, lambda neighbour: neighbour.id != column(key))
        return self.search(queries, key, k + 1, p).withColumn(
            NEIGHBOURS, F.slice(others, 1, k)
        )


@dataclass(frozen=True)
class BroadcastIndex:
    """An index that broadcasts a small training set to every task. Searches are always exact."""

    block: Broadcast

    @classmethod
    def build(cls, points: DataFrame, max_k: int) -> BroadcastIndex:
        block = Block.from_arrow(points.toArrow()).without_surplus_copies(max_k)
        return cls(points.sparkSession.sparkContext.broadcast(tuple(block)))

    def search(
        self, queries: DataFrame, key: str, k: int, p: int, recall: float
    ) -> DataFrame:
        block = self.block

        @F.arrow_udf(f"array<{NEIGHBOUR_TYPE}>")
        def find_nearest(vectors: pa.Array) -> pa.Array:
            return Block(*block.value).nearest(to_matrix(vectors), k, p)

        return queries.withColumn(NEIGHBOURS, find_nearest(FEATURES))


def explode_neighbours(neighbours_df: DataFrame, key: str) -> DataFrame:
    """Return one row per neighbour: `query_id, neighbour_rank, train_id, train_label, distance`."""
    # An outer explode stops Spark from running the search again just to check for an empty array.
    pairs = neighbours_df.select(
        key, F.posexplode_outer(NEIGHBOURS).alias("place", "neighbour")
    )
    return pairs.filter(F.col("place").isNotNull()).select(
        column(key).alias("query_id"),
        (F.col("place") + 1).alias("neighbour_rank"),
        F.col("neighbour.id").alias("train_id"),
        F.col("neighbour.label").alias("train_label"),
        "neighbour.distance",
    )
