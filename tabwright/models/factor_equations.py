"""Normal equations for regression on numeric features and one-hot factors of any cardinality.

The intercept, numeric features and most frequent levels form a dense block of bounded size. All
other levels are rare: their equation rows are sparse and stay in Spark tables with no hot keys.
Dense columns are indexed by `place`, in order: intercept, numeric features, common levels, target.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.features.levels import LevelCounts
from tabwright.functions.names import column
from tabwright.runtime.arrays import aggregate_batches, to_matrix
from tabwright.runtime.parallel import run_concurrently
from tabwright.runtime.small import create_local_df
from tabwright.runtime.storage import materialize

MAX_COMMON_LEVELS = 2048
# Levels of one column never co-occur in a row, so treating those of the highest-cardinality column
# as rare adds no cost. They count as common only if they exceed this fraction of the rows.
_HOT_LEVEL_FRACTION = 1 / 256
_LEVELS_PER_BLOCK = 512
_PRODUCTS_SCHEMA = pa.schema(
    {
        "level": pa.string(),
        "other": pa.string(),
        "place": pa.int32(),
        "total": pa.float64(),
    }
)


@dataclass(frozen=True, eq=False)
class FactorEquations:
    """Cross products over the training rows. A rare `level` is keyed `<factor index>:<value>`."""

    factors: list[str]
    common: list[tuple[str, str]]
    products: np.ndarray
    """Gram matrix of the dense columns."""
    rare: DataFrame
    """One row per rare `level`: `totals` by dense column, `target_sum`, `linked_rows`, `load`."""
    links: DataFrame
    """`level, other, total`: co-occurrence counts of rare level pairs, in both directions."""

    @classmethod
    def scan(
        cls,
        train_df: DataFrame,
        numeric_cols: Sequence[str],
        target_col: str,
        counts: LevelCounts,
        max_levels: int,
    ) -> FactorEquations:
        """Compute the cross products in a single pass, with at most `max_levels` common levels."""
        factors = list(counts.n_levels)
        common_levels = _get_most_frequent_levels(counts, max_levels)
        width = 2 + len(numeric_cols) + len(common_levels)
        numeric_array = F.array(
            F.lit(1.0), *map(column, [*numeric_cols, target_col])
        ).cast("array<double>")

        def compute_cross_products(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            dense = np.zeros(width * width)
            for batch in filter(len, batches):
                col_indices, values, rare_levels = _extract_entries(
                    batch, common_levels, width
                )
                flat_indices = col_indices[:, None] * width + col_indices
                np.add.at(
                    dense, flat_indices.ravel(), (values[:, None] * values).ravel()
                )
                yield from _compute_rare_products(
                    col_indices, values, rare_levels, width
                )
            (nonzero_indices,) = dense.nonzero()
            yield _build_products_batch(
                None, None, nonzero_indices, dense[nonzero_indices]
            )

        sums_df = materialize(
            train_df.select(*map(column, factors), numeric_array.alias("_numbers"))
            .mapInArrow(
                compute_cross_products,
                "level string, other string, place int, total double",
            )
            .groupBy("level", "other", "place")
            .agg(F.sum("total").alias("total"))
        )
        dense, rare_df = run_concurrently(
            train_df.sparkSession,
            sums_df.filter("level IS NULL").select("place", "total").toArrow,
            lambda: materialize(_build_rare_level_rows(sums_df, width)),
        )
        products = np.zeros((width, width))
        products.flat[dense["place"].to_numpy()] = dense["total"].to_numpy()
        return cls(
            factors,
            common_levels,
            products,
            rare_df,
            sums_df.filter("other IS NOT NULL").drop("place"),
        )

    @property
    def target_squares(self) -> float:
        """Total sum of squares of the target about its mean, floored at the rounding error."""
        sum_squares = self.products[-1, -1]
        total = self.products[0, -1]
        n = self.products[0, 0]
        return max(sum_squares - total**2 / max(n, 1), 1e-12 * sum_squares)

    def reduced(self, ridge_penalties: np.ndarray) -> np.ndarray:
        """Per ridge, `products` less what unlinked rare levels would explain by themselves."""

        def accumulate_corrections(
            corrections: np.ndarray, batch: pa.RecordBatch
        ) -> np.ndarray:
            for start in range(0, len(batch), _LEVELS_PER_BLOCK):
                sparse_rows, loads = batch.slice(start, _LEVELS_PER_BLOCK).columns
                col_indices, values = (
                    field.to_numpy() for field in sparse_rows.flatten().flatten()
                )
                active_cols, inverse = np.unique(col_indices, return_inverse=True)
                totals = np.zeros((len(sparse_rows), len(active_cols)))
                totals[
                    np.repeat(np.arange(len(sparse_rows)), sparse_rows.value_lengths()),
                    inverse,
                ] = values
                for correction, penalty in zip(corrections, ridge_penalties):
                    scaled = totals / np.sqrt(loads.to_numpy()[:, None] + penalty)
                    correction[np.ix_(active_cols, active_cols)] += scaled.T @ scaled
            return corrections

        shape = (len(ridge_penalties), *self.products.shape)
        return self.products - aggregate_batches(
            self.rare.select("totals", "load"), accumulate_corrections, shape
        )

    def effect_table(self, weights: np.ndarray, rare_df: DataFrame) -> DataFrame:
        """Combine common weights and rare level effects into `input_column, level_name, effect`."""
        effects = weights[len(weights) - len(self.common) :].tolist()
        common_df = create_local_df(
            rare_df.sparkSession,
            [(*level, effect) for level, effect in zip(self.common, effects)],
            "input_column string, level_name string, effect double",
        )
        parts = F.split("level", ":", 2)
        factor = F.lit(self.factors)[parts[0].cast("int")]
        return common_df.union(rare_df.select(factor, parts[1], "effect"))


def _get_most_frequent_levels(
    counts: LevelCounts, max_levels: int
) -> list[tuple[str, str]]:
    max_cardinality_col = max(counts.n_levels, key=counts.n_levels.get)
    eligible = (F.col("column_name") != max_cardinality_col) | (
        F.col("n") > _HOT_LEVEL_FRACTION * counts.n_rows
    )
    ranked_df = counts.table.filter(eligible).orderBy(
        F.desc("n"), "column_name", "level_name"
    )
    return [(row.column_name, row.level_name) for row in ranked_df.take(max_levels)]


def _extract_entries(
    batch: pa.RecordBatch, common_levels: list[tuple[str, str]], width: int
) -> tuple[np.ndarray, np.ndarray, list[pa.Array]]:
    """Return the column indices and values of dense entries, and each factor's rare levels."""
    *factors, numeric_array = batch.columns
    values = list(to_matrix(numeric_array).T)
    level_offset = len(values) - 1
    col_indices = [np.full(len(batch), i) for i in (*range(level_offset), width - 1)]
    rare_levels = []
    for factor_index, (name, levels) in enumerate(zip(batch.column_names, factors)):
        level_to_index = {
            level: i
            for i, (factor, level) in enumerate(common_levels, level_offset)
            if factor == name
        }
        indices = pa.array(level_to_index.values(), "int64").take(
            pc.index_in(levels, pa.array(level_to_index, "string"))
        )
        col_indices.append(indices.fill_null(0).to_numpy())
        values.append(indices.is_valid().to_numpy(zero_copy_only=False))
        level_keys = pc.binary_join_element_wise(
            str(factor_index), levels.cast(pa.string()), ":"
        )
        rare_levels.append(pc.if_else(indices.is_null(), level_keys, None))
    return np.array(col_indices), np.array(values), rare_levels


def _compute_rare_products(
    col_indices: np.ndarray, values: np.ndarray, rare_levels: list[pa.Array], width: int
) -> Iterator[pa.RecordBatch]:
    for levels in rare_levels:
        is_rare = levels.is_valid().to_numpy(zero_copy_only=False)
        encoded = levels.drop_null().dictionary_encode()
        flat_indices = (
            encoded.indices.to_numpy().astype(np.int64) * width
            + col_indices[:, is_rare]
        )
        flat_indices, inverse = np.unique(flat_indices.ravel(), return_inverse=True)
        totals = np.bincount(inverse, values[:, is_rare].ravel())
        yield _build_products_batch(
            encoded.dictionary.take(flat_indices // width),
            None,
            flat_indices % width,
            totals,
        )
    for levels, other_levels in permutations(rare_levels, 2):
        pairs = pa.record_batch([levels, other_levels], ["level", "other"]).drop_null()
        if len(pairs):
            yield _build_products_batch(*pairs.columns, None, np.ones(len(pairs)))


def _build_products_batch(*columns) -> pa.RecordBatch:
    """Build a record batch with `_PRODUCTS_SCHEMA`. Pass None for an all-null column."""
    n = len(columns[-1])
    return pa.record_batch(
        [pa.nulls(n) if col is None else col for col in columns], _PRODUCTS_SCHEMA
    )


def _build_rare_level_rows(sums_df: DataFrame, width: int) -> DataFrame:
    """Aggregate the cross products into one row per rare level.

    `load` is the level's row count plus `linked_rows`, which bounds the contribution of its links.
    """
    return (
        sums_df.filter("level IS NOT NULL")
        .groupBy("level")
        .agg(
            F.expr(
                "collect_list(struct(place, total)) FILTER (WHERE other IS NULL) AS totals"
            ),
            F.expr(f"sum(IF(place = {width - 1}, total, 0)) AS target_sum"),
            F.expr("sum(IF(other IS NOT NULL, total, 0)) AS linked_rows"),
            F.expr("sum(IF(other IS NOT NULL OR place = 0, total, 0)) AS load"),
        )
    )
