"""Pairwise, record-level comparison of model predictions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabwright.functions.names import column

MODEL_PAIR_COLUMNS = ("model_a", "model_b")


def pair_predictions(
    df: DataFrame,
    key: str,
    model: str,
    predicted: str = "predicted",
    with_itself: bool = False,
) -> DataFrame:
    """Return `key, model_a, model_b, predicted_a, predicted_b` for each model pair sharing a key.

    Collects each key's distinct predictions into an array, which avoids a self-join and also
    deduplicates rows that were logged twice. Set `with_itself` to include self-pairs.
    """
    prediction = F.struct(
        column(model).alias("model"), column(predicted).alias("predicted")
    )
    remaining = F.slice(
        "logged", F.col("place") + (1 if with_itself else 2), F.size("logged")
    )
    return (
        df.filter(column(predicted).isNotNull())
        .groupBy(column(key))
        .agg(F.sort_array(F.collect_set(prediction)).alias("logged"))
        .select("*", F.posexplode("logged").alias("place", "a"))
        .select(column(key), "a", F.explode(remaining).alias("b"))
        .select(column(key), "a.model", "b.model", "a.predicted", "b.predicted")
        .toDF(key, *MODEL_PAIR_COLUMNS, "predicted_a", "predicted_b")
    )


def class_agreement(
    df: DataFrame, key: str, model: str, predicted: str = "predicted"
) -> DataFrame:
    """Count shared keys, equal predictions and unmatched keys for each overlapping model pair."""
    is_self_pair = F.col("model_a") == F.col("model_b")
    n_common = F.col("n_common")

    def count_unmatched(side: str) -> Column:
        return (
            F.max(F.when(is_self_pair, n_common)).over(Window.partitionBy(side))
            - n_common
        )

    return (
        pair_predictions(df, key, model, predicted, with_itself=True)
        .groupBy(*MODEL_PAIR_COLUMNS)
        .agg(
            F.count("*").alias("n_common"),
            F.count_if(F.col("predicted_a") == F.col("predicted_b")).alias("n_equal"),
        )
        .withColumn("pct_equal", 100.0 * F.col("n_equal") / n_common)
        .withColumns(
            {"only_a": count_unmatched("model_a"), "only_b": count_unmatched("model_b")}
        )
        .filter(~is_self_pair)
    )


def prediction_differences(pairs_df: DataFrame) -> DataFrame:
    """Add the `abs_diff` between paired predictions and drop rows where it is null."""
    abs_diff = F.abs(F.col("predicted_a") - F.col("predicted_b"))
    return pairs_df.withColumn("abs_diff", abs_diff).filter(
        F.col("abs_diff").isNotNull()
    )


def numeric_agreement(
    diffs_df: DataFrame, tolerance: float = 1e-6, actual: str | None = None
) -> DataFrame:
    """Summarise prediction differences per model pair and flag whether all are below `tolerance`.

    If `actual` is given, add `mae_diff` and `rmse_diff`, the absolute differences in MAE and RMSE.
    """
    n_differing = F.count_if(F.col("abs_diff") >= tolerance)
    agg_exprs = [
        F.count("*").alias("n_common"),
        F.max("abs_diff").alias("max_abs_diff"),
        F.avg("abs_diff").alias("mean_abs_diff"),
        n_differing.alias("n_differing"),
        (n_differing == 0).alias("within_tolerance"),
    ]
    if actual is not None:
        err_a, err_b = (
            F.abs(column(actual) - F.col(name))
            for name in ("predicted_a", "predicted_b")
        )
        agg_exprs.append(F.abs(F.avg(err_a) - F.avg(err_b)).alias("mae_diff"))
        agg_exprs.append(
            F.abs(F.sqrt(F.avg(err_a * err_a)) - F.sqrt(F.avg(err_b * err_b))).alias(
                "rmse_diff"
            )
        )
    return diffs_df.groupBy(*MODEL_PAIR_COLUMNS).agg(*agg_exprs)
