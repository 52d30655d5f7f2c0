"""Metrics of predicted probabilities that need no ordering: log loss and decision thresholds."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.evaluation.classification import f1_score
from tabwright.functions.names import column
from tabwright.functions.numbers import clip

# Probabilities are clipped to [EPSILON, 1 - EPSILON] to keep the log loss finite.
EPSILON = 2.0**-52
# The candidate thresholds are 1/100 to 99/100.
THRESHOLD_STEPS = 100


def scored_outcomes(
    rows: DataFrame, groups: Sequence[str], actual: str, score: str
) -> DataFrame:
    """Return `*groups, score, pos, neg` for rows with a 0/1 label and a non-null, non-NaN score."""
    y_true = column(actual)
    y_score = column(score).cast("double")
    # Adding zero normalises -0.0 to 0.0, since the two are tied scores.
    return rows.filter(
        y_true.isin(0, 1) & y_score.isNotNull() & ~F.isnan(y_score)
    ).select(
        *groups,
        (y_score + 0.0).alias("score"),
        y_true.cast("bigint").alias("pos"),
        (1 - y_true).cast("bigint").alias("neg"),
    )


def mean_log_loss() -> Column:
    """Return the mean log loss aggregate over `score`, weighted by the `pos` and `neg` counts."""
    p = _clipped_score()
    pos = F.col("pos")
    neg = F.col("neg")
    return F.try_divide(-F.sum(pos * F.log(p) + neg * F.log(1 - p)), F.sum(pos + neg))


def log_loss_metrics(
    rows: DataFrame, groups: Sequence[str], actual: str, score: str
) -> DataFrame:
    """Compute log loss per group, returning `*groups, n, n_clipped, log_loss`."""
    return (
        scored_outcomes(rows, groups, actual, score)
        .groupBy(*groups)
        .agg(
            F.count("*").alias("n"),
            F.count_if(_clipped_score() != F.col("score")).alias("n_clipped"),
            mean_log_loss().alias("log_loss"),
        )
    )


def best_threshold(
    rows: DataFrame, groups: Sequence[str], actual: str, score: str
) -> DataFrame:
    """Return `*groups, n, threshold, macro_f1`, maximising macro F1 for `score >= threshold`.

    Ties resolve to the lowest threshold. A single scan buckets rows by the highest threshold they
    meet, so all candidates can be evaluated from at most 100 bucket counts per group.
    """
    clipped_score = clip(F.col("score"), 0.0, 1.0)
    # Floating-point multiplication can round across a threshold, so compare to the nearest one.
    nearest_step = F.floor(clipped_score * THRESHOLD_STEPS + 0.5)
    bucket = nearest_step - (clipped_score < nearest_step / THRESHOLD_STEPS).cast("int")
    counts_df = (
        scored_outcomes(rows, groups, actual, score)
        .groupBy(*groups, bucket.alias("reached"))
        .agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
        .groupBy(*groups)
        .agg(
            F.collect_list(F.struct("reached", "pos", "neg")).alias("counts"),
            F.sum("pos").alias("positives"),
            F.sum("neg").alias("negatives"),
        )
    )

    def count_predicted_positive(outcome: str) -> Column:
        return F.expr(
            f"aggregate(counts, 0L, (n, c) -> n + IF(c.reached >= step, c.{outcome}, 0))"
        )

    tp, fp = F.col("tp"), F.col("fp")
    fn = F.col("positives") - tp
    tn = F.col("negatives") - fp
    macro_f1 = (f1_score(tp, fp, fn) + f1_score(tn, fp, fn)) / 2
    best_step = F.min_by("step", F.struct(-F.col("macro_f1"), "step"))
    return (
        counts_df.withColumn(
            "step", F.explode(F.sequence(F.lit(1), F.lit(THRESHOLD_STEPS - 1)))
        )
        .withColumns(
            {
                "tp": count_predicted_positive("pos"),
                "fp": count_predicted_positive("neg"),
            }
        )
        .withColumn("macro_f1", macro_f1)
        .groupBy(*groups)
        .agg(
            F.max(F.col("positives") + F.col("negatives")).alias("n"),
            (best_step / THRESHOLD_STEPS).alias("threshold"),
            F.max("macro_f1").alias("macro_f1"),
        )
    )


def _clipped_score() -> Column:
    return clip(F.col("score"), EPSILON, 1 - EPSILON)
