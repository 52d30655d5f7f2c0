"""Data leakage audits: train/holdout overlap, unseen categories and target encoding leakage."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.functions.hashing import fingerprint
from tabwright.functions.names import column
from tabwright.functions.numbers import flag, smoothed_mean
from tabwright.operators.lookup import LookupTable, join_lookups
from tabwright.operators.reshaping import (
    fill_missing_counts,
    create_names_df,
    unpivot_categorical,
)
from tabwright.operators.splitting import SPLIT, TRAIN
from tabwright.runtime.small import create_local_df
from tabwright.runtime.storage import freeze


def find_split_overlap(
    df: DataFrame, key: str, label_col: str, feature_cols: Sequence[str]
) -> DataFrame:
    """Find holdout rows whose feature values also occur in the training split.

    Returns `key, split_name, train_matches, same_label_matches, first_train_id`. `label_col` must
    be binary (0/1). Fingerprints are shuffled instead of the feature columns, and only those
    present in both the training and holdout data are joined back.
    """
    fingerprints = freeze(
        df.select(key, SPLIT, label_col, fingerprint(df, feature_cols).alias("content"))
    )
    is_train = F.col(SPLIT) == TRAIN
    overlap_df = (
        fingerprints.groupBy("content")
        .agg(
            F.count_if(is_train).alias("n"),
            F.count_if(is_train & (column(label_col) == 1)).alias("positives"),
            F.min(F.when(is_train, column(key))).alias("first_id"),
            F.count_if(~is_train).alias("held_out"),
        )
        .filter("n > 0 AND held_out > 0")
    )
    lookup = LookupTable.measured(
        overlap_df, F.col("content"), F.struct("n", "positives", "first_id")
    )
    joined_df = join_lookups(
        fingerprints.filter(~is_train), {"twins": (F.col("content"), lookup)}
    )
    n = F.col("twins.n")
    positives = F.col("twins.positives")
    return joined_df.filter(F.col("twins").isNotNull()).select(
        key,
        SPLIT,
        n.alias("train_matches"),
        F.when(column(label_col) == 1, positives)
        .otherwise(n - positives)
        .alias("same_label_matches"),
        F.col("twins.first_id").alias("first_train_id"),
    )


def unseen_levels(
    df: DataFrame, columns: Sequence[str], splits: Sequence[str], fill_value: str
) -> DataFrame:
    """Count category levels unseen in training, and the affected rows, per split and column."""
    level_counts = (
        unpivot_categorical(df, columns, [SPLIT], fill_value)
        .groupBy("column_name", "level_name")
        .agg(
            F.bool_and(F.col(SPLIT) != TRAIN).cast("bigint").alias("unseen"),
            F.map_from_arrays(
                F.lit(list(splits)),
                F.array(*[F.count_if(F.col(SPLIT) == s) for s in splits]),
            ).alias("counts"),
        )
        .select("column_name", "unseen", F.explode("counts").alias("dataset", "n_rows"))
        .filter(F.col("n_rows") > 0)
        .selectExpr(
            "dataset",
            "column_name",
            "n_rows",
            "1L AS n_levels",
            "n_rows * unseen AS unseen_rows",
            "unseen AS unseen_levels",
        )
    )
    split_column_pairs = create_local_df(
        df.sparkSession,
        [(split, name) for split in splits for name in columns],
        "dataset string, column_name string",
    )
    unseen_share = F.try_divide("unseen_rows", "n_rows")
    return fill_missing_counts(level_counts, split_column_pairs).withColumn(
        "unseen_share", unseen_share
    )


def measure_encoding_leakage(
    df: DataFrame,
    columns: Sequence[str],
    target_col: str,
    smoothing: float,
    fill_value: str,
) -> DataFrame:
    """Compare target encodings fitted on all splits with those fitted on train only, per column."""
    is_train = F.col(SPLIT) == TRAIN
    target = column(target_col)
    counts = freeze(
        unpivot_categorical(df, columns, [SPLIT, target_col], fill_value)
        .groupBy("column_name", "level_name")
        .agg(
            F.count_if(is_train).alias("train_n"),
            F.sum(target * flag(is_train)).alias("train_sum"),
            F.count("*").alias("all_n"),
            F.sum(target).alias("all_sum"),
        )
    )
    train_mean, all_mean = counts.selectExpr(
        "try_divide(sum(train_sum), sum(train_n))",
        "try_divide(sum(all_sum), sum(all_n))",
    ).first()
    train_encoding = smoothed_mean(
        counts.train_sum, counts.train_n, train_mean, smoothing
    )
    leaky_encoding = smoothed_mean(counts.all_sum, counts.all_n, all_mean, smoothing)
    level_stats = counts.withColumns(
        {
            "shift": F.abs(train_encoding - leaky_encoding),
            "leaked": counts.train_n == 0,
            "held_out": counts.all_n - counts.train_n,
        }
    )
    return (
        level_stats.unionByName(create_names_df(df, columns), allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.count("level_name").alias("n_levels"),
            F.count_if("leaked").alias("n_leaked_levels"),
            F.avg("shift").alias("mean_level_shift"),
            F.max("shift").alias("max_level_shift"),
            F.expr("try_divide(sum(shift * held_out), sum(held_out))").alias(
                "mean_held_out_shift"
            ),
        )
    )
