"""Per-level tables for categorical columns, kept distributed regardless of cardinality."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.errors import TooLargeError
from tabwright.functions.names import column, category_level_sql
from tabwright.operators.lookup import ENTRY_OVERHEAD_BYTES, LookupTable, join_lookups
from tabwright.operators.reshaping import unpivot_categorical
from tabwright.runtime.small import create_local_df
from tabwright.runtime.storage import freeze

# Dense one-hot encoding stores one double per level in every row: 8 MB per row at this limit.
MAX_DENSE_LEVELS = 1 << 20
TRAIN_ROWS = "train_rows"


@dataclass(frozen=True)
class LevelMap:
    """Lookup table from category levels to encoded values.

    `table` has columns `input_column, level_name, encoded`, and `sizes` holds the estimated
    lookup size in bytes per input column. If the optional `train_rows` column is present,
    streaming joins use it to detect hot keys.
    """

    table: DataFrame
    sizes: dict[str, int]

    @classmethod
    def measured(cls, table: DataFrame) -> LevelMap:
        """Create a `LevelMap` from a materialized table, estimating its size per input column."""
        sizes = table.groupBy("input_column").agg(_size_bytes()).collect()
        return cls(table, dict(sizes))

    def attach(
        self, rows: DataFrame, outputs: Mapping[str, str], missing: str | None = None
    ) -> DataFrame:
        """Add an encoded output column for each input column. Unseen levels map to null."""
        lookups = {}
        for input_col, output_col in outputs.items():
            levels_df = self.table.filter(F.col("input_column") == input_col)
            train_counts = (
                levels_df.select("level_name", TRAIN_ROWS)
                if TRAIN_ROWS in levels_df.columns
                else None
            )
            table = LookupTable(
                levels_df.select("level_name", "encoded"),
                self.sizes.get(input_col, 0),
                train_counts,
            )
            lookups[output_col] = (
                F.coalesce(F.expr(category_level_sql(rows, input_col)), F.lit(missing)),
                table,
            )
        return join_lookups(rows, lookups)


@dataclass(frozen=True)
class LevelCounts:
    """Training row count (`n`) and `target_sum` for each `column_name, level_name` pair."""

    table: DataFrame
    n_rows: int
    target_mean: float | None
    n_levels: dict[str, int]
    """Number of levels (rows in `table`) per column."""
    n_values: dict[str, int]
    """Number of distinct values per column, excluding a level that only represents nulls."""
    sizes: dict[str, int]

    def level_map(self, encoded: Column) -> LevelMap:
        """Build a `LevelMap` by evaluating the `encoded` expression over `table`."""
        table = self.table.select(
            F.col("column_name").alias("input_column"),
            "level_name",
            encoded.alias("encoded"),
            F.col("n").alias(TRAIN_ROWS),
        )
        return LevelMap(table, self.sizes)

    def collect(self, columns: Sequence[str]) -> dict[str, dict[str, int]]:
        """Collect per-level row counts for low-cardinality columns, in code point order."""
        if sum(self.n_levels[name] for name in columns) > MAX_DENSE_LEVELS:
            raise TooLargeError(
                f"more than {MAX_DENSE_LEVELS:,} levels in {list(columns)}"
            )
        level_counts = {name: {} for name in columns}
        if columns:
            selected_df = self.table.filter(F.col("column_name").isin(*columns))
            for name, level, n in sorted(
                selected_df.select("column_name", "level_name", "n").collect()
            ):
                level_counts[name][level] = n
        return level_counts


def count_levels(
    train: DataFrame,
    columns: Sequence[str],
    target: str | None = None,
    missing: str | None = None,
) -> LevelCounts:
    """Count the rows per level for all `columns` in a single scan.

    Nulls are assigned to the `missing` level. If `missing` is None, they get no level but still
    count towards the totals. The target column must not contain nulls.
    """
    if not columns:
        schema = "column_name string, level_name string, n bigint, target_sum double"
        return LevelCounts(
            create_local_df(train.sparkSession, [], schema), 0, None, {}, {}, {}
        )
    target_col = column(target) if target else F.lit(None)
    unpivoted_df = unpivot_categorical(
        train.withColumn("_target", target_col.cast("double")), columns, ["_target"]
    )
    counts = freeze(
        unpivoted_df.groupBy(
            "column_name", F.coalesce("level_name", F.lit(missing)).alias("level")
        )
        .agg(
            F.count("*").alias("n"),
            F.sum("_target").alias("target_sum"),
            (F.count("level_name") > 0).alias("is_value"),
        )
        .withColumnRenamed("level", "level_name")
    )
    totals = (
        counts.groupBy("column_name")
        .agg(
            F.sum("n").alias("n_rows"),
            F.sum("target_sum").alias("target_sum"),
            F.count("level_name").alias("n_levels"),
            F.count_if("is_value").alias("n_values"),
            _size_bytes().alias("size"),
        )
        .collect()
    )

    def get_column_totals(metric: str) -> dict[str, int]:
        return dict.fromkeys(columns, 0) | {
            row.column_name: row[metric] or 0 for row in totals
        }

    # Every column covers all rows, so any one of them gives the overall totals.
    n_rows, target_sum = (
        get_column_totals(metric)[columns[0]] for metric in ("n_rows", "target_sum")
    )
    return LevelCounts(
        table=counts.filter(F.col("level_name").isNotNull()).drop("is_value"),
        n_rows=n_rows,
        target_mean=target_sum / n_rows if target and n_rows else None,
        n_levels=get_column_totals("n_levels"),
        n_values=get_column_totals("n_values"),
        sizes=get_column_totals("size"),
    )


def _size_bytes() -> Column:
    """Return an aggregate that estimates lookup memory, assuming numeric or key-sized values."""
    return F.sum(2 * F.octet_length("level_name") + ENTRY_OVERHEAD_BYTES)
