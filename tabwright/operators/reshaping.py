"""DataFrame reshaping helpers shared by several operators."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabwright.functions.names import quoted, category_level_sql, sql_string_literal
from tabwright.runtime.small import create_local_df
from tabwright.runtime.storage import freeze


def unpivot_categorical(
    df: DataFrame,
    columns: Sequence[str],
    id_cols: Sequence[str] = (),
    fill_value: str | None = None,
) -> DataFrame:
    """Unpivot `columns` to `*id_cols, column_name, level_name`.

    Values are converted to strings, and nulls are replaced with `fill_value`.
    """
    value_exprs = [
        f"coalesce({category_level_sql(df, name)}, {sql_string_literal(fill_value)}) AS {quoted(name)}"
        for name in columns
    ]
    quoted_ids = [quoted(name) for name in id_cols]
    return df.selectExpr(*quoted_ids, *value_exprs).unpivot(
        quoted_ids, None, "column_name", "level_name"
    )


def unpivot_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot `columns` to `place` (the 0-based index in `columns`) and `value` (a double)."""
    values_sql = ", ".join(f"double({quoted(name)})" for name in columns)
    return df.selectExpr(f"posexplode(array({values_sql})) AS (place, value)")


def fill_missing_counts(counts_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Sum counts by key, adding a row of zeros for each key that appears only in `keys_df`."""
    count_cols = [name for name in counts_df.columns if name not in keys_df.columns]
    zeros_df = keys_df.withColumns({name: F.lit(0) for name in count_cols})
    totals = [F.sum(name).alias(name) for name in count_cols]
    return counts_df.unionByName(zeros_df).groupBy(*keys_df.columns).agg(*totals)


def create_names_df(
    df: DataFrame, names: Sequence[str], output_col: str = "column_name"
) -> DataFrame:
    """Create a single-column DataFrame of `names` using the SparkSession of `df`."""
    return create_local_df(
        df.sparkSession, [(name,) for name in names], f"{output_col} string"
    )


def global_row_number(*order_by: str | Column) -> Column:
    """Return a 1-based row number. Moves all rows to one partition, so use only on small tables."""
    return F.row_number().over(Window.orderBy(*order_by))


def add_row_index(
    df: DataFrame, order_by: Sequence[str | Column], output_col: str
) -> DataFrame:
    """Add a 0-based row index in the given order. Runs in parallel, so it scales to large tables."""
    sorted_df = freeze(
        df.orderBy(*order_by).withColumns(
            {
                "_slice": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    # IDs are consecutive within a partition, so collect just one summary row per partition.
    partition_stats = sorted(
        sorted_df.groupBy("_slice").agg(F.min("_serial"), F.count("*")).collect()
    )
    start_indices = accumulate((n for _, _, n in partition_stats), initial=0)
    offsets_df = create_local_df(
        df.sparkSession,
        [
            (partition_id, start - min_id)
            for (partition_id, min_id, _), start in zip(partition_stats, start_indices)
        ],
        "_slice int, _shift bigint",
    )
    return (
        sorted_df.join(F.broadcast(offsets_df), "_slice")
        .withColumn(output_col, F.col("_serial") + F.col("_shift"))
        .drop("_slice", "_serial", "_shift")
    )
