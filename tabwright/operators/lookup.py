"""Left joins to lookup tables, with handling for large tables and skewed join keys."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tabwright.functions.names import column, quoted
from tabwright.runtime.storage import freeze

BROADCAST_BYTES = 32 << 20
HOT_KEYS = 2000
# Hash table memory overhead per entry, excluding the key and value.
ENTRY_OVERHEAD_BYTES = 64


class LookupTable(NamedTuple):
    """A lookup table. `entries` has two columns, key and value, and one row per key."""

    entries: DataFrame
    size_bytes: int
    usual_rows: DataFrame | None = None
    """Expected row count per key. Used for streaming input, which cannot be counted in advance."""

    @classmethod
    def measured(cls, rows: DataFrame, key: Column, value: Column) -> LookupTable:
        """Materialize a lookup table and estimate its size in bytes."""
        entries = freeze(rows.select(key.alias("key"), value.alias("value")))
        entry_bytes = (
            F.octet_length(F.to_json(F.struct("key", "value"))) + ENTRY_OVERHEAD_BYTES
        )
        return cls(entries, entries.agg(F.sum(entry_bytes)).first()[0] or 0)


def join_lookups(
    rows: DataFrame, lookups: dict[str, tuple[Column, LookupTable]]
) -> DataFrame:
    """Left join each `output_col: (key, table)` lookup, adding its value or null if unmatched.

    All rows are preserved and joins are null-safe. Tables up to `BROADCAST_BYTES` are broadcast.
    Larger tables use a shuffle join, which eagerly scans `rows` to find the hot keys to salt.
    For streaming input, hot keys come from the table's `usual_rows`.
    """
    joined_df, values = rows, {}
    for i, (output_col, (key, table)) in enumerate(lookups.items()):
        if table.size_bytes <= BROADCAST_BYTES:
            joined_df, values[output_col] = _join_lookup(
                joined_df, key, F.broadcast(table.entries), f"_{i}"
            )
        else:
            hot_entries = _get_hot_key_entries(
                _key_counts(rows, key, table), table.entries
            )
            joined_df, values[output_col] = _skew_join(
                hot_entries, joined_df, key, table.entries, f"_{i}"
            )
    passthrough_cols = [quoted(name) for name in rows.columns if name not in values]
    return joined_df.select(
        *passthrough_cols,
        *[value.alias(output_col) for output_col, value in values.items()],
    )


def _join_lookup(
    rows: DataFrame, key: Column, entries: DataFrame, prefix: str
) -> tuple[DataFrame, Column]:
    """Left join `entries` with prefixed column names. Return the result and its value column."""
    lookup_df = entries.toDF(f"{prefix}_key", f"{prefix}_value")
    return rows.join(lookup_df, key.eqNullSafe(F.col(f"{prefix}_key")), "left"), F.col(
        f"{prefix}_value"
    )


def _key_counts(rows: DataFrame, key: Column, table: LookupTable) -> DataFrame:
    """Return `key, count`. A stream without `usual_rows` yields no counts, and so no hot keys."""
    if not rows.isStreaming:
        return rows.groupBy(key.alias("key")).count()
    expected_counts = (
        table.entries.limit(0) if table.usual_rows is None else table.usual_rows
    )
    return expected_counts.toDF("key", "count")


def _row_hash(rows: DataFrame) -> Column:
    """Hash the first column and all numeric columns, including any numeric ID, for use as a salt.

    Unlike a random salt, this allows predicate pushdown and is deterministic across task retries.
    """
    numeric_cols = [
        field.name for field in rows.schema if isinstance(field.dataType, NumericType)
    ]
    return F.hash(*map(column, [rows.columns[0], *numeric_cols]))


def _get_hot_key_entries(key_counts: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the most frequent keys, each with its nullable lookup value wrapped in a struct.

    Any remaining key accounts for at most 1/HOT_KEYS of the rows.
    """
    hot_keys = key_counts.orderBy(F.desc("count"), "key").limit(HOT_KEYS)
    joined_df, value = _join_lookup(hot_keys, F.col("key"), entries, "_found")
    return freeze(joined_df.select("key", F.struct(value.alias("value"))))


def _skew_join(
    hot: DataFrame, rows: DataFrame, key: Column, entries: DataFrame, prefix: str
) -> tuple[DataFrame, Column]:
    """Broadcast join the hot keys and salt their rows to spread them across shuffle partitions."""
    hot_joined_df, hot_entry = _join_lookup(
        rows, key, F.broadcast(hot), f"{prefix}_hot"
    )
    salt = F.when(hot_entry.isNotNull(), _row_hash(rows)).otherwise(-1)
    unsalted_entries = entries.toDF("key", "value").selectExpr(
        "struct(key, -1 AS salt)", "value"
    )
    joined_df, value = _join_lookup(
        hot_joined_df.withColumn(f"{prefix}_salt", salt),
        F.struct(key.alias("key"), F.col(f"{prefix}_salt").alias("salt")),
        unsalted_entries.hint("merge"),
        prefix,
    )
    return joined_df, F.coalesce(hot_entry["value"], value)
