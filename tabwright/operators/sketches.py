"""Approximate single-scan profiling with sketches, for when exact profiling is too expensive."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.functions.names import column
from tabwright.operators.profiling import QUARTILES

# Merge sketches in two stages, since merging all of them at once would overload a single task.
_PARTIAL_AGG_GROUPS = 128


def approx_quartiles(
    df: DataFrame, columns: Sequence[str], sketch_size: int = 8000
) -> DataFrame:
    """Estimate quartiles with KLL sketches.

    Returns `column_name, n, q25, q50, q75`. The default sketch size keeps the rank error well
    within 0.1% of `n`.
    """
    sketches = _sketch_columns(
        df,
        columns,
        sketch=lambda values: F.kll_sketch_agg_double(
            values.cast("double"), sketch_size
        ),
        merge=lambda partials: F.kll_merge_agg_double(partials, sketch_size),
    )
    quartiles = F.when(
        sketches.n > 0, F.kll_sketch_get_quantile_double("sketch", F.lit([*QUARTILES]))
    )
    estimates = [quartiles[i].alias(f"q{q * 100:.0f}") for i, q in enumerate(QUARTILES)]
    return sketches.select("column_name", "n", *estimates)


def approx_cardinality(
    df: DataFrame, columns: Sequence[str], log2_size: int = 14
) -> DataFrame:
    """Estimate distinct counts with Theta sketches, without shuffling the distinct values.

    Returns `column_name, n_unique, n_missing`. Counts up to `2 ** log2_size` are exact. Above
    that, the standard error is under 1% at the default size.
    """

    def build_sketch(values: Column) -> Column:
        # Hash values first because the sketch ignores empty strings.
        return F.theta_sketch_agg(
            F.when(values.isNotNull(), F.xxhash64(values)), log2_size
        )

    sketches = _sketch_columns(
        df,
        columns,
        build_sketch,
        merge=lambda partials: F.theta_union_agg(partials, log2_size),
    )
    n_unique = F.theta_sketch_estimate("sketch").alias("n_unique")
    return sketches.select("column_name", n_unique, "n_missing")


def _sketch_columns(
    df: DataFrame,
    columns: Sequence[str],
    sketch: Callable[[Column], Column],
    merge: Callable[[Column], Column],
) -> DataFrame:
    """Build one sketch per column and return `column_name, n, n_missing, sketch`."""

    def build_summary(
        name: str, n: Column, n_missing: Column, sketch_expr: Column
    ) -> Column:
        fields = n.alias("n"), n_missing.alias("n_missing"), sketch_expr.alias("sketch")
        return F.struct(*fields).alias(name)

    def aggregate_values(name: str) -> Column:
        values = column(name)
        return build_summary(
            name, F.count(values), F.count_if(values.isNull()), sketch(values)
        )

    def merge_partials(name: str) -> Column:
        partial = column(name)
        n = F.zeroifnull(F.sum(partial.n))
        n_missing = F.zeroifnull(F.sum(partial.n_missing))
        return build_summary(name, n, n_missing, merge(partial.sketch))

    return (
        df.groupBy(F.spark_partition_id() % _PARTIAL_AGG_GROUPS)
        .agg(*map(aggregate_values, columns))
        .agg(*map(merge_partials, columns))
        .unpivot([], None, "column_name", "summary")
        .select("column_name", "summary.*")
    )
