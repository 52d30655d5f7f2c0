"""Nearest-neighbour join for training sets that are too large to broadcast.

1. Training rows are partitioned into cells of nearby vectors (see `neighbours.placement`). The
   cells are bucketed by region, and the queries are shuffled to match.
2. Each query searches its home cell, the one that contains it. Its k-th distance there gives a
   search radius that contains all its true neighbours.
3. Other cells are searched only if their bounding box is within that radius, which shrinks as
   closer rows are found. The home region is searched first; if no cells remain, the query is done.
4. Otherwise the query is routed once to each region with such cells, and the results are merged.

A task holds one region and one group of queries at a time. To handle skew, oversized cells are
split into shards, and the queries of a hot region are salted into groups called lanes. The region
is replicated only for lanes after the first.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F

from tabwright.functions.names import column
from tabwright.functions.vectors import FEATURES
from tabwright.neighbours.blocks import (
    DISTANCE_DECIMALS,
    NEIGHBOUR_TYPE,
    Block,
    minkowski_norm,
    add_rounding_tolerance,
    merge_neighbours,
)
from tabwright.neighbours.cells import KDTree
from tabwright.neighbours.placement import CellPartitioning, find_home_cell
from tabwright.operators.sampling import sample_n
from tabwright.runtime.arrays import to_matrix
from tabwright.runtime.parallel import get_shuffle_partitions
from tabwright.runtime.small import create_local_df
from tabwright.runtime.storage import freeze, materialize_bucketed

NEIGHBOURS = "neighbours"
LANE_ROWS = 16384
CALIBRATION_QUERIES = 2000
_COGROUPS_PER_TASK = 32
_HOME_QUERIES = 4096
_ROUTING_BATCH_SIZE = 1024
# Maps each neighbour struct field to the top-level column that carries it through a shuffle.
_SHUFFLE_ALIASES = {
    field: f"_neighbour_{field}" for field in ("rounded", "id", "label", "distance")
}


@dataclass(frozen=True)
class PartitionedIndex:
    """A distributed nearest-neighbour index over the regions of a `CellPartitioning`."""

    points: DataFrame
    """Columns `id, label, vector, cell, part, shard`, bucketed by `part` (region) and `shard`."""
    buckets: int
    cell_map: Broadcast
    by_cell: Broadcast
    """Two arrays indexed by tree node: each cell's region and its shard count."""
    shards: dict[int, int]
    regions: DataFrame
    """Columns `cell, part, _shards`. One row per cell, so bounded by the size of the tree."""
    lane_rows: int

    @classmethod
    def build(cls, partitioning: CellPartitioning) -> PartitionedIndex:
        points, cell_map, shards, regions, spare_rows = partitioning
        spark = points.sparkSession
        region_ids, shard_counts = np.zeros(
            (2, len(KDTree(*cell_map.value).axis)), np.int32
        )
        region_ids[list(regions)] = list(regions.values())
        shard_counts[list(shards)] = list(shards.values())
        cells = [(cell, region, shards[cell]) for cell, region in regions.items()]
        cells_df = F.broadcast(
            create_local_df(spark, cells, "cell int, part int, _shards int")
        )
        sharded = (
            points.join(cells_df, "cell")
            .withColumn("shard", _shard_id("id"))
            .drop("_shards")
        )
        buckets = _choose_num_partitions(
            spark, sum(shards[region] for region in set(regions.values()))
        )
        return cls(
            points=materialize_bucketed(sharded, buckets, "part", "shard"),
            buckets=buckets,
            cell_map=cell_map,
            by_cell=spark.sparkContext.broadcast((region_ids, shard_counts)),
            shards=shards,
            regions=cells_df,
            lane_rows=max(LANE_ROWS, spare_rows),
        )

    def search(
        self, queries: DataFrame, key: str, k: int, p: int, recall: float
    ) -> DataFrame:
        # An approximate search calibrates its reach before searching beyond the home cells, and
        # results from other cells are merged by key. So only exact searches with unique keys can
        # cover the whole home region in the first pass.
        whole_region = recall >= 1 and _is_unique_key(queries, key)
        home_results = freeze(self._search_home_cells(queries, key, k, p, whole_region))
        max_reach = (
            1.0
            if recall >= 1
            else self._reach_for_recall(home_results, key, k, p, recall)
        )
        pending = home_results.filter("NOT _done")
        candidates = self._search_other_cells(
            pending, key, k, p, max_reach, whole_region
        )
        output_cols = [*map(column, queries.columns), NEIGHBOURS]
        merged = _merged(pending, candidates, key, k).select(*output_cols)
        return home_results.filter("_done").select(*output_cols).union(merged)

    def _search_home_cells(
        self, queries: DataFrame, key: str, k: int, p: int, whole_region: bool
    ) -> DataFrame:
        """Add each query's neighbours from one shard of its `_home` cell, and its search `_radius`.

        With `whole_region`, search all cells of the home region and mark a query `_done` if no
        unsearched cell or shard lies within its radius.
        """
        cell_map, by_cell = self.cell_map, self.by_cell

        def search(group: pa.Table, points: pa.Table) -> pa.Table:
            group = group.sort_by("_home")
            starts = range(0, len(group), _HOME_QUERIES)
            return pa.concat_tables(
                search_batch(group.slice(start, _HOME_QUERIES), points)
                for start in starts
            )

        def search_batch(batch: pa.Table, points: pa.Table) -> pa.Table:
            nearest = _nearest_at_home(batch, points, k, p)
            if whole_region and len(points):
                initial = _with_neighbours(batch, nearest, k)
                home_cells = batch["_home"].to_numpy()
                query_idx, candidates, _ = _search_region(
                    initial, points, k, p, 1.0, skipped=home_cells
                )
                nearest = merge_neighbours(nearest, query_idx, candidates, k)
            results = _with_neighbours(batch, nearest, k)
            done = np.full(len(batch), whole_region)
            if whole_region:
                for query_idx, _ in _route_queries(
                    results, cell_map, by_cell, p, 1.0, whole_region
                ):
                    done[query_idx] = False
            return results.append_column("_done", [done])

        routed = queries.withColumn("_home", find_home_cell(cell_map, FEATURES))
        regions = self.regions.selectExpr("cell AS _home", "part AS _part")
        routed = routed.join(regions, "_home", "left")
        routed = routed.withColumn("_part", F.coalesce("_part", "_home"))
        result_fields = (
            f"{NEIGHBOURS} array<{NEIGHBOUR_TYPE}>, _radius double, _done boolean"
        )
        schema = f"{routed.schema.toDDL()}, {result_fields}"
        return self._meet(routed, key, F.array(_shard_id(key)), search, schema)

    def _search_other_cells(
        self,
        home_results: DataFrame,
        key: str,
        k: int,
        p: int,
        max_reach: float,
        whole_region: bool,
    ) -> DataFrame:
        """Return `key, neighbour, _reach` for candidates that the first pass did not cover.

        A cell's reach is its distance from the query as a fraction of the search radius.
        """
        cell_map, by_cell = self.cell_map, self.by_cell

        def route_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for query_idx, regions in _route_queries(
                    batch, cell_map, by_cell, p, max_reach, whole_region
                ):
                    yield batch.take(query_idx).append_column(
                        "_part", pa.array(regions, pa.int32())
                    )

        def search(group: pa.Table, points: pa.Table) -> pa.Table:
            home_cells = group["_home"].to_numpy()
            shard_counts = by_cell.value[1]
            # Do not skip a sharded home cell: a query is routed only to its unsearched shards.
            skipped = np.where(shard_counts[home_cells] == 1, home_cells, -1)
            query_idx, *results = _search_region(
                group, points, k, p, max_reach, skipped
            )
            return pa.table(
                [group[key].take(query_idx), *results], [key, "neighbour", "_reach"]
            )

        queries = home_results.select(key, FEATURES, "_radius", "_home")
        queries = queries.mapInArrow(
            route_batches, f"{queries.schema.toDDL()}, _part int"
        )
        unsearched_shards = F.filter(
            F.sequence(F.lit(0), F.col("_shards") - 1),
            lambda shard: F.expr("_shards = 1 OR _part != _home")
            | (shard != _shard_id(key)),
        )
        schema = f"{queries.select(key).schema.toDDL()}, neighbour {NEIGHBOUR_TYPE}, _reach double"
        return self._meet(queries, key, unsearched_shards, search, schema)

    def _reach_for_recall(
        self, home_results: DataFrame, key: str, k: int, p: int, recall: float
    ) -> float:
        """Estimate the reach needed for the target `recall` from an exact search on a sample."""
        sample = freeze(sample_n(home_results, [key], CALIBRATION_QUERIES))
        home_candidates = sample.selectExpr(
            key, f"explode({NEIGHBOURS}) AS neighbour", "0D AS _reach"
        )
        other_candidates = self._search_other_cells(
            sample, key, k, p, 1.0, whole_region=False
        )
        exact = _select_k_nearest(home_candidates.union(other_candidates), key, k)
        reaches = exact.select("_reach").toArrow()["_reach"].to_numpy()
        return (
            float(np.quantile(reaches, recall, method="higher"))
            if len(reaches)
            else 1.0
        )

    def _meet(
        self,
        queries: DataFrame,
        key: str,
        target_shards: Column,
        search: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup queries with the target shards of their `_part` and apply `search` per group."""
        spark = queries.sparkSession
        query_counts = queries.groupBy("_part").count().collect()
        sizes = [
            (part, self.shards.get(part, 1), math.ceil(n / self.lane_rows))
            for part, n in query_counts
        ]
        part_sizes = F.broadcast(
            create_local_df(spark, sizes, "_part int, _shards int, _lanes int")
        )
        left = queries.join(part_sizes, "_part", "left").select(
            *map(column, queries.columns),
            F.explode(target_shards).alias("_shard"),
            F.pmod(F.hash(key), F.col("_lanes")).alias("_lane"),
        )
        right = self.points.join(part_sizes, F.col("part") == F.col("_part"))
        empty_result = create_local_df(spark, [], schema).toArrow()

        def search_cogroup(query_group: pa.Table, point_group: pa.Table) -> pa.Table:
            if not len(query_group):
                return empty_result
            return search(query_group.drop(["_shard", "_lane"]), point_group).cast(
                empty_result.schema
            )

        grouped_points = right.select(*self.points.columns).groupBy("part", "shard")
        first_lanes = _repartition_and_group(
            left.filter("_lane = 0"), self.buckets, "_part", "_shard"
        )
        results = first_lanes.cogroup(grouped_points).applyInArrow(
            search_cogroup, schema
        )
        n_replicas = sum(shards * (lanes - 1) for _, shards, lanes in sizes)
        if not n_replicas:
            return results

        n_partitions = _choose_num_partitions(spark, n_replicas)
        lanes = F.explode(F.sequence(F.lit(1), F.col("_lanes") - 1)).alias("lane")
        replicas = right.filter("_lanes > 1").select(*self.points.columns, lanes)
        return results.union(
            _repartition_and_group(
                left.filter("_lane > 0"), n_partitions, "_part", "_shard", "_lane"
            )
            .cogroup(
                _repartition_and_group(replicas, n_partitions, "part", "shard", "lane")
            )
            .applyInArrow(search_cogroup, schema)
        )


def _nearest_at_home(
    queries: pa.Table, points: pa.Table, k: int, p: int
) -> pa.ListArray:
    """Return each query's `k` nearest rows in its home cell. Queries must be sorted by `_home`."""
    vectors = to_matrix(queries[FEATURES])
    home_cells = queries["_home"].to_numpy()
    cells = points["cell"].to_numpy()
    return pa.concat_arrays(
        Block.from_arrow(points.filter(cells == cell)).nearest(
            vectors[home_cells == cell], k, p
        )
        for cell in np.unique(home_cells)
    )


def _with_neighbours(queries: pa.Table, nearest: pa.ListArray, k: int) -> pa.Table:
    """Append the current neighbours and search `_radius`, which is infinite until `k` are found."""
    radii = np.full(len(queries), np.inf)
    offsets = nearest.offsets.to_numpy()
    has_k = np.diff(offsets) == k
    radii[has_k] = add_rounding_tolerance(
        nearest.values.field("distance").to_numpy()[offsets[1:][has_k] - 1]
    )
    return queries.append_column(NEIGHBOURS, nearest).append_column("_radius", [radii])


def _route_queries(
    queries: pa.Table | pa.RecordBatch,
    cell_map: Broadcast,
    by_cell: Broadcast,
    p: int,
    max_reach: float,
    whole_region: bool,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (query index, region) pairs that still need to be searched."""
    regions, shard_counts = by_cell.value
    for start in range(0, len(queries), _ROUTING_BATCH_SIZE):
        batch = queries.slice(start, _ROUTING_BATCH_SIZE)
        vectors = to_matrix(batch[FEATURES])
        radii = batch["_radius"].to_numpy()
        query_idx, cells, box_distances = KDTree(*cell_map.value).within(
            vectors, radii, p
        )
        home_cells = batch["_home"].to_numpy()[query_idx]
        is_home = (
            regions[cells] == regions[home_cells]
            if whole_region
            else cells == home_cells
        )
        needs_search = (shard_counts[cells] > is_home) & (
            box_distances / radii[query_idx] <= max_reach
        )
        encoded_pairs = np.unique(
            (query_idx * len(regions) + regions[cells])[needs_search]
        )
        yield start + encoded_pairs // len(regions), encoded_pairs % len(regions)


def _search_region(
    queries: pa.Table,
    points: pa.Table,
    k: int,
    p: int,
    max_reach: float,
    skipped: np.ndarray,
) -> tuple[np.ndarray, pa.StructArray, np.ndarray]:
    """Find each query's `k` nearest rows in a region, excluding its `skipped` cell.

    Returns the query index, neighbour and reach of each candidate.
    """
    vectors = to_matrix(queries[FEATURES])
    radii = queries["_radius"].to_numpy()
    cells = points["cell"].to_numpy()
    best_distances = np.full((len(queries), 2 * k), np.inf)
    candidates = []
    for cell in np.unique(cells):
        block = Block.from_arrow(points.filter(cells == cell))
        low = block.vectors.min(axis=0)
        high = block.vectors.max(axis=0)
        box_distances = minkowski_norm(vectors - vectors.clip(low, high), p)
        limits = np.minimum(radii, add_rounding_tolerance(best_distances[:, k - 1]))
        is_unsearched = skipped != cell
        active = np.flatnonzero(
            is_unsearched
            & (box_distances <= limits)
            & (box_distances / radii <= max_reach)
        )
        nearest = block.nearest(vectors[active], k, p, limits[active])

        parent_idx = nearest.value_parent_indices().to_numpy()
        query_idx = active[parent_idx]
        ranks = np.arange(len(parent_idx)) - nearest.offsets.to_numpy()[parent_idx]
        best_distances[query_idx, k + ranks] = nearest.values.field(
            "distance"
        ).to_numpy()
        best_distances.sort(axis=1)
        candidates.append(
            (query_idx, nearest.values, box_distances[query_idx] / radii[query_idx])
        )

    query_idx, neighbours, reaches = zip(*candidates)
    query_idx = np.concatenate(query_idx)
    neighbours = pa.concat_arrays(neighbours)
    in_top_k = neighbours.field("distance").to_numpy() <= add_rounding_tolerance(
        best_distances[query_idx, k - 1]
    )
    return (
        query_idx[in_top_k],
        neighbours.filter(in_top_k),
        np.concatenate(reaches)[in_top_k],
    )


def _merged(queries: DataFrame, candidates: DataFrame, key: str, k: int) -> DataFrame:
    """Merge each query's first-pass neighbours with its `candidates`, keeping the `k` nearest."""
    top_candidates = (
        _select_k_nearest(candidates, key, k)
        .groupBy(key)
        .agg(F.collect_list("neighbour").alias("_far"))
    )
    flat_cols = {
        name: F.col(NEIGHBOURS)[field] for field, name in _SHUFFLE_ALIASES.items()
    }
    merged = F.slice(F.sort_array(F.concat(NEIGHBOURS, "_far")), 1, k)
    return (
        queries.withColumns(flat_cols)
        .join(top_candidates.hint("merge"), key, "left")
        # Distances do not compress, so recompute the rounded values instead of shuffling both.
        .withColumn(
            _SHUFFLE_ALIASES["rounded"],
            F.transform(_SHUFFLE_ALIASES["distance"], _round_distance),
        )
        .withColumn(NEIGHBOURS, F.arrays_zip(*_shuffled_fields()))
        .withColumn(NEIGHBOURS, F.coalesce(merged, NEIGHBOURS))
    )


def _shuffled_fields() -> list[Column]:
    return [F.col(name).alias(field) for field, name in _SHUFFLE_ALIASES.items()]


def _round_distance(distance: Column) -> Column:
    """Round the same way as NumPy. `F.round` uses decimal arithmetic and can differ."""
    scale = 10.0**DISTANCE_DECIMALS
    return F.rint(distance * scale) / scale


def _is_unique_key(rows: DataFrame, key: str) -> bool:
    """Return whether `key` is non-null and unique across all rows."""
    n_rows, n_keys = rows.agg(F.count("*"), F.count_distinct(key)).first()
    return n_rows == n_keys


def _choose_num_partitions(spark: SparkSession, meetings: int) -> int:
    """Choose a partition count, where `meetings` is the number of cogroups.

    With few cogroups, extra partitions make it unlikely that two hash to the same one.
    """
    return max(
        4 * min(get_shuffle_partitions(spark), meetings), meetings // _COGROUPS_PER_TASK
    )


def _repartition_and_group(
    rows: DataFrame, n_partitions: int, *keys: str
) -> GroupedData:
    # Fix the partition count, or Spark would coalesce these small but compute-heavy partitions.
    return rows.repartition(n_partitions, *keys).groupBy(*keys)


def _shard_id(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.col("_shards")).cast("int")


def _select_k_nearest(candidates: DataFrame, key: str, k: int) -> DataFrame:
    # Flatten the struct first: ordering by nested fields would shuffle them again as sort keys.
    flat_cols = {
        name: F.col("neighbour")[field] for field, name in _SHUFFLE_ALIASES.items()
    }
    window = Window.partitionBy(key).orderBy(
        _SHUFFLE_ALIASES["rounded"], _SHUFFLE_ALIASES["id"]
    )
    ranked = candidates.withColumns(flat_cols).withColumn(
        "_rank", F.row_number().over(window)
    )
    return ranked.filter(F.col("_rank") <= k).withColumn(
        "neighbour", F.struct(*_shuffled_fields())
    )
