"""Regression metrics. Residuals are actual minus predicted; rows missing either are excluded."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.functions.names import column
from tabwright.functions.numbers import clip, equal_width_bin
from tabwright.operators.lookup import LookupTable, join_lookups


def error_metrics(
    df: DataFrame,
    groups: Sequence[str],
    actual: str = "actual",
    predicted: str = "predicted",
) -> DataFrame:
    """Return `*groups, n, mae, rmse, r2`.

    `r2` uses the group mean as its baseline and is null if the actual values are constant.
    """
    residual = F.col("residual")
    y_true = column(actual)
    mse = F.avg(residual * residual)
    r2 = F.when(F.min(y_true) < F.max(y_true), 1 - F.try_divide(mse, F.var_pop(y_true)))
    return (
        _with_residuals(df, actual, predicted)
        .groupBy(*groups)
        .agg(
            F.count("*").alias("n"),
            F.avg(F.abs(residual)).alias("mae"),
            F.sqrt(mse).alias("rmse"),
            r2.alias("r2"),
        )
    )


def residual_extremes(
    df: DataFrame,
    groups: Sequence[str],
    key: str,
    actual: str = "actual",
    predicted: str = "predicted",
) -> DataFrame:
    """Return the minimum, maximum, mean and standard deviation of the residuals per group.

    Includes the keys of the minimum and maximum residuals, taking the lowest key on ties.
    """
    residual = F.col("residual")
    return (
        _with_residuals(df, actual, predicted)
        .groupBy(*groups)
        .agg(
            F.count("*").alias("n"),
            F.min(residual).alias("min_residual"),
            F.min(F.struct(residual, key))[key].alias(f"min_{key}"),
            F.max(residual).alias("max_residual"),
            F.min(F.struct(-residual, key))[key].alias(f"max_{key}"),
            clip(F.avg(residual), F.min(residual), F.max(residual)).alias(
                "mean_residual"
            ),
            F.stddev_pop(residual).alias("std_residual"),
        )
    )


def residual_bins(
    df: DataFrame,
    groups: Sequence[str],
    bins: int = 20,
    actual: str = "actual",
    predicted: str = "predicted",
) -> DataFrame:
    """Summarise actuals and residuals in equal-width bins over each group's prediction range."""
    residuals_df = _with_residuals(df, actual, predicted)
    y_pred = column(predicted)
    group_key = F.struct(F.lit(0).alias("_all"), *groups)
    bounds_df = residuals_df.groupBy(*groups).agg(
        F.min(y_pred).alias("low"), F.max(y_pred).alias("high")
    )
    bounds_lookup = LookupTable.measured(bounds_df, group_key, F.struct("low", "high"))
    bin_no = equal_width_bin(y_pred, F.col("_range.low"), F.col("_range.high"), bins)
    return (
        join_lookups(residuals_df, {"_range": (group_key, bounds_lookup)})
        .groupBy(*groups, bin_no.alias("bin_no"))
        .agg(
            F.count("*").alias("n"),
            F.avg(y_pred).alias("mean_predicted"),
            F.avg(column(actual)).alias("mean_actual"),
            F.avg("residual").alias("mean_residual"),
            F.stddev_pop("residual").alias("std_residual"),
        )
    )


def _with_residuals(df: DataFrame, actual: str, predicted: str) -> DataFrame:
    non_null_df = df.filter(column(actual).isNotNull() & column(predicted).isNotNull())
    return non_null_df.withColumn(
        "residual", column(actual).cast("double") - column(predicted)
    )
