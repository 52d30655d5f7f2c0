"""DataFrame cleaning: column transforms, schema alignment and deduplication."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.functions.names import column

# Common names for the row index column in exported files.
ROW_INDEX_COLUMNS = ("index", "Unnamed: 0", "_c0")


def transform_columns(
    df: DataFrame, columns: Sequence[str], func: Callable[[Column], Column]
) -> DataFrame:
    """Replace each of `columns` with the result of `func`, such as `strip` or `parse_number`."""
    return df.withColumns({name: func(column(name)) for name in columns})


def data_columns(df: DataFrame, *keys: str) -> list[str]:
    """Return all column names except the keys and any exported row index."""
    return [name for name in df.columns if name not in (*keys, *ROW_INDEX_COLUMNS)]


def add_missing_columns(df: DataFrame, dtypes: Mapping[str, str]) -> DataFrame:
    """Add a typed null column for each entry in `dtypes` that is missing from `df`."""
    missing_cols = {
        name: F.lit(None).cast(dtypes[name])
        for name in dtypes
        if name not in df.columns
    }
    return df.withColumns(missing_cols) if missing_cols else df


def drop_duplicate_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate on all non-key columns, keeping the lowest key and adding a `copies` count.

    Nulls compare equal. Duplicates are aggregated before the shuffle, so large groups of them
    do not cause skew.
    """
    dedup_cols = [column(name) for name in df.columns if name not in keys]
    # min() over a struct requires a sort, so aggregate a single key before wrapping it in one.
    min_key = (
        F.struct(F.min(column(keys[0])).alias(keys[0]))
        if len(keys) == 1
        else F.min(F.struct(*map(column, keys)))
    )
    deduped_df = df.groupBy(*dedup_cols).agg(
        min_key.alias("_lowest"), F.count("*").alias("copies")
    )
    return deduped_df.select("*", "_lowest.*").select(
        *map(column, df.columns), "copies"
    )
