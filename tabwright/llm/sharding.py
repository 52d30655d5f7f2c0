"""Balance shards by bytes, tokens and rows simultaneously, using vector bin packing.

Each group of rows is represented as a load vector, normalized by the three totals. Groups are
assigned largest first, each to the shard whose residual capacity has the highest dot product with
its vector. The few groups large enough to cause skew are packed first, on the driver. The remaining
capacity is divided among lanes (hash buckets of a few thousand groups), which are packed in
parallel.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.llm.expressions import (
    restore_columns,
    document_id,
    document_text,
    set_aside,
)
from tabwright.llm.joins import rank_within_key, salted_join, store_with_row_keys
from tabwright.runtime.storage import materialize

LOAD_DIMENSIONS = ("bytes", "tokens", "rows")
# Weight of each dimension in the dot product. Bytes take priority when dimensions conflict.
LOAD_WEIGHTS = (256.0, 1.0, 1.0)
# Allowed relative deviation of a shard's token or row quota from its byte quota.
QUOTA_TOLERANCE = 0.02
GROUPS_PER_LANE = 4096
# A large group exceeds this fraction of the total in some dimension, so there are at most 90,000.
MIN_LARGE_GROUP_FRACTION = 1 / 30_000
PLACEMENT_SCHEMA = "group binary, rows long, shard int"


def assign_shards(
    docs: DataFrame,
    shards: int,
    *,
    group: Column | None = None,
    tokens: Column | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Assign each row to a shard, returning `doc_id, size, tokens, shard, slot` and `keep` columns.

    `size` is the text's length in UTF-8 bytes plus one for a separator, and `slot` is the row's
    zero-based index within its shard. Rows with the same `group` key (the text by default) share a
    shard, even if that causes skew; a null key is treated as an empty string. `tokens` defaults to
    the word count, and null is treated as 0. Duplicate rows and rows with null ids each get a slot.
    Ties between groups of equal size are broken by digest.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    group = (
        document_text()
        if group is None
        else F.coalesce(group.cast("string"), F.lit(""))
    )
    tokens = (
        F.regexp_count(document_text(), F.lit(r"\S+")) if tokens is None else tokens
    )
    keyed_rows = store_with_row_keys(
        docs.select(
            document_id(),
            F.unhex(F.sha2(group, 256)).alias("group"),
            (F.octet_length(document_text()).cast("long") + 1).alias("size"),
            F.coalesce(tokens.cast("long"), F.lit(0)).alias("tokens"),
            *set_aside(keep),
        )
    )
    groups = materialize(
        keyed_rows.groupBy("group").agg(
            F.sum("size").alias("bytes"),
            F.sum("tokens").alias("tokens"),
            F.count("*").alias("rows"),
        )
    )
    placement = materialize(_place_groups(groups, shards))
    assigned = salted_join(
        keyed_rows, placement, ["group"], spread_by="row_key", weight="rows"
    )
    assigned = materialize(assigned.drop("group", "rows"))
    ranked = rank_within_key(assigned, "shard", ["doc_id"], assigned.count())
    output_columns = ["doc_id", "size", "tokens", "shard", "slot"]
    return restore_columns(
        ranked.withColumnRenamed("rank", "slot"), output_columns, keep
    )


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write Parquet partitioned by `shard` to a new path. File name order follows slot order."""
    sorted_rows = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_rows.write.partitionBy("shard").parquet(path)


def pack_vectors(
    vectors: np.ndarray, capacity: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pack vectors with the dot-product heuristic; return their bins and the residual capacity."""
    residual = capacity.copy()
    bins = np.empty(len(vectors), np.int32)
    weighted = vectors * LOAD_WEIGHTS
    for index in np.argsort(-weighted.sum(axis=1), kind="stable"):
        bins[index] = best_bin = (residual @ weighted[index]).argmax()
        residual[best_bin] -= vectors[index]
    return bins, residual


def _place_groups(groups: DataFrame, shards: int) -> DataFrame:
    n_groups, *load_sums = groups.agg(
        F.count("*"), *map(F.sum, LOAD_DIMENSIONS)
    ).first()
    totals = np.array([total or 1 for total in load_sums], float)
    n_lanes = max(math.ceil(n_groups / max(GROUPS_PER_LANE, 32 * shards)), 1)

    def normalize_loads(table: pa.Table) -> np.ndarray:
        return (
            np.column_stack([table[dim].to_numpy() for dim in LOAD_DIMENSIONS]) / totals
        )

    def build_placement(table: pa.Table, bins: np.ndarray) -> pa.Table:
        return table.select(["group", "rows"]).append_column(
            "shard", pa.array(bins, pa.int32())
        )

    max_fraction = F.greatest(
        *[F.col(dim) / float(n) for dim, n in zip(LOAD_DIMENSIONS, totals)]
    )
    is_large = max_fraction > max(1 / (8 * shards * n_lanes), MIN_LARGE_GROUP_FRACTION)
    large_groups = groups.filter(is_large).toArrow().sort_by("group")
    bins, residual = pack_vectors(
        normalize_loads(large_groups),
        np.full((shards, len(LOAD_DIMENSIONS)), 1 / shards),
    )
    quotas = _compute_quotas(residual)

    def pack_lane(key: tuple[pa.Scalar], lane: pa.Table) -> pa.Table:
        lane = lane.sort_by("group")
        vectors = normalize_loads(lane)
        # Rotate the tie-breaking order per lane to spread the remainders evenly across shards.
        order = np.roll(np.arange(shards), key[0].as_py())
        return build_placement(
            lane, order[pack_vectors(vectors, quotas[order] * vectors.sum(axis=0))[0]]
        )

    small_groups = groups.filter(~is_large).withColumn(
        "lane", F.pmod(F.xxhash64("group"), F.lit(n_lanes))
    )
    large_placement = groups.sparkSession.createDataFrame(
        build_placement(large_groups, bins), PLACEMENT_SCHEMA
    )
    return (
        small_groups.groupBy("lane")
        .applyInArrow(pack_lane, PLACEMENT_SCHEMA)
        .union(large_placement)
    )


def _compute_quotas(residual: np.ndarray) -> np.ndarray:
    """Return each shard's fraction of the unassigned load in each dimension."""
    quotas = np.maximum(residual, 1e-12)
    quotas /= quotas.sum(axis=0)
    # A shard full of tiny duplicates has no row capacity left but must still fill its byte quota.
    quotas = np.clip(
        quotas,
        (1 - QUOTA_TOLERANCE) * quotas[:, :1],
        (1 + QUOTA_TOLERANCE) * quotas[:, :1],
    )
    return quotas / quotas.sum(axis=0)
