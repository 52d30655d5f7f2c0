"""Compute pairwise Jaccard similarity within diagonal blocks by tiled matrix multiplication.

The product covers all columns, and tiles have a bounded size. `threshold` is the similarity
threshold as a fraction. See `llm.jaccard` for the full similarity join.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.llm.incidence import overlap_counts, label_components
from tabwright.llm.joins import salted_join
from tabwright.llm.words import to_list
from tabwright.runtime.parallel import get_shuffle_partitions
from tabwright.runtime.storage import materialize

# Smaller sets count as this size when sizing stripes, which bounds the number of cells per tile.
MIN_ROW_WEIGHT = 800


def with_pivots(members: DataFrame, stripe_entries: int) -> DataFrame:
    """Add `pivot`, the ID of the most central row, to each block that spans multiple stripes."""
    members = materialize(members)
    pivot_id = F.max(F.struct("centrality", "set_id"))["set_id"]
    block_stats = members.groupBy("block").agg(
        F.count("*").alias("rows"),
        F.when(F.sum(_row_weight()) > stripe_entries, pivot_id).alias("pivot"),
    )
    joined = salted_join(
        members,
        block_stats.filter("rows > 1"),
        ["block"],
        spread_by="set_id",
        weight="rows",
    )
    return materialize(
        joined.select("set_id", "fingerprint", "twin_copies", "block", "rows", "pivot")
    )


def multiply_blocks(
    rows: DataFrame, threshold: Fraction, stripe_entries: int, count_links: bool
) -> DataFrame:
    """Link similar sets within each block and return `set_id, root, links`.

    A set can appear in multiple output rows. Outer stripes are numbered before inner stripes.
    """
    is_inner = F.col("is_inner")

    def count_stripes(condition: Column) -> Column:
        required_stripes = F.ceil(
            F.sum(F.when(condition, _row_weight())) / stripe_entries
        )
        return F.least(required_stripes, F.count_if(condition)).cast("int")

    large_block_rows = materialize(
        _mark_inner(rows.filter("pivot IS NOT NULL"), threshold, count_links)
    )
    block_stats = large_block_rows.groupBy("block").agg(
        F.count("*").alias("rows"),
        count_stripes(~is_inner).alias("n_outer"),
        count_stripes(is_inner).alias("n_inner"),
        F.sum(F.when(is_inner, F.col("twin_copies"))).alias("inner_copies"),
    )
    large_block_rows = salted_join(
        large_block_rows, block_stats, ["block"], spread_by="set_id", weight="rows"
    )
    passthrough_cols = ["block", "set_id", "twin_copies", "grams"]
    striped_rows = large_block_rows.selectExpr(
        *passthrough_cols,
        "if(is_inner, n_outer, 0) + pmod(hash(set_id), if(is_inner, n_inner, n_outer)) AS stripe",
        "n_outer + if(is_inner, 0, n_inner) AS meets",
    ).union(rows.filter("pivot IS NULL").selectExpr(*passthrough_cols, "0", "1"))
    inner_rows = large_block_rows.filter(
        is_inner & (F.col("inner_copies") > F.col("twin_copies"))
    )
    pivot_links = inner_rows.selectExpr("set_id", "pivot", "inner_copies - twin_copies")
    return _multiply_tiles(striped_rows, threshold).union(pivot_links)


def _row_weight() -> Column:
    return F.greatest("size", F.lit(MIN_ROW_WEIGHT))


def _mark_inner(rows: DataFrame, threshold: Fraction, count_links: bool) -> DataFrame:
    """Add `is_inner`, flagging rows close enough to their pivot to skip comparison with each other.

    For threshold `t`, two sets are linked if their symmetric difference is at most
    `(1 - t) / (1 + t)` of their combined size. Rows that differ from the pivot by at most that
    fraction of their own size are therefore all linked to each other. If `count_links` is false,
    a row only needs to be linked to the pivot.
    """
    pivots = rows.filter("set_id = pivot").selectExpr(
        "block", "rows", "grams AS central"
    )
    joined = salted_join(
        rows.drop("rows"), pivots, ["block"], spread_by="set_id", weight="rows"
    )
    combined_size = F.col("size") + F.size("central")
    distance = combined_size - 2 * F.size(F.array_intersect("grams", "central"))
    numerator, denominator = ((1 - threshold) / (1 + threshold)).as_integer_ratio()
    scaled_limit = numerator * (F.col("size") if count_links else combined_size)
    return joined.withColumn("is_inner", denominator * distance <= scaled_limit).drop(
        "central", "rows"
    )


def _multiply_tiles(rows: DataFrame, threshold: Fraction) -> DataFrame:
    """For each linked set per tile, return its component's minimum set ID and its link count.

    Link counts include the duplicates of linked sets. Each row belongs to one `stripe` of its
    block, which is compared with the block's first `meets` stripes.
    """

    def multiply_tile(key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("set_id")
        sets = to_list(tile["grams"])
        copy_counts = tile["twin_copies"].to_numpy()
        left, right = (
            np.flatnonzero(tile["stripe"].to_numpy() == k.as_py()) for k in key[1:]
        )
        links = np.zeros(len(sets), np.int64)
        roots = np.arange(len(sets))
        if len(left) and len(right):
            sizes = np.array([len(grams) for grams in sets])
            intersection_sizes = overlap_counts(
                [sets[i] for i in left], [sets[i] for i in right]
            )
            union_sizes = sizes[left, None] + sizes[right] - intersection_sizes
            adjacency = (
                threshold.denominator * intersection_sizes
                >= threshold.numerator * union_sizes
            )
            if key[1] == key[2]:
                adjacency = np.triu(adjacency, 1)
            links[left] += adjacency @ copy_counts[right]
            links[right] += copy_counts[left] @ adjacency
            left_idx, right_idx = np.nonzero(adjacency)
            roots = label_components(len(sets), left[left_idx], right[right_idx])
        ids = tile["set_id"]
        return pa.table(
            {"set_id": ids, "root": ids.take(roots), "links": links}
        ).filter(links > 0)

    tiles = rows.filter("meets > 0").selectExpr(
        "*", "explode(sequence(0, meets - 1)) AS other"
    )
    tile_keys = ["block", "low", "high"]
    return (
        tiles.selectExpr(
            "*", "least(stripe, other) AS low", "greatest(stripe, other) AS high"
        )
        .select("set_id", "stripe", "twin_copies", "grams", *tile_keys)
        .repartition(get_shuffle_partitions(rows.sparkSession), *tile_keys)
        .groupBy(*tile_keys)
        .applyInArrow(multiply_tile, "set_id long, root long, links long")
    )
