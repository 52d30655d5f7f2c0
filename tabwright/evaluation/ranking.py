"""ROC AUC and average precision, computed exactly or with a guaranteed error bound.

Both need cumulative positive and negative counts at or above each score. A window over a whole
model and split would run in a single task, so scores are partitioned into ranges of similar size.
The ranges are sorted in parallel, and each is offset by the totals of the higher ranges.
"""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabwright.evaluation.probabilities import mean_log_loss, scored_outcomes
from tabwright.functions.names import sql_number
from tabwright.functions.numbers import clip
from tabwright.operators.lookup import LookupTable, join_lookups
from tabwright.runtime.parallel import get_shuffle_partitions
from tabwright.runtime.storage import freeze

# Metrics are compared at this many decimals, so that summation order never breaks a tie.
COMPARISON_DECIMALS = 12
METRIC_COLUMNS = (
    "n",
    "threshold",
    "auc",
    "avg_precision",
    "log_loss",
    "tn",
    "fp",
    "fn",
    "tp",
)
MAX_SCORE_RANGES = 8192
_MIN_ROWS_PER_RANGE = 1000
_SAMPLES_PER_RANGE = 32
_BINS_PER_LOG_ODDS = 256


def ranking_metrics(
    rows: DataFrame,
    groups: Sequence[str],
    actual: str,
    score: str,
    threshold: str | None = None,
    edges: set[float] | None = None,
) -> DataFrame:
    """Return exact `*groups, n, positives, negatives, auc, avg_precision, log_loss`.

    Tied scores get half credit in `auc` and share one threshold in `avg_precision`. `auc` is null
    if either class is absent, and `avg_precision` is null if there are no positives. If `threshold`
    names a grouping column, `tn, fp, fn, tp` for `score >= threshold` are added. `rows` is scanned
    twice, plus twice by `range_edges` unless `edges` is given, so `freeze` expensive inputs first.
    """
    pos, neg = F.col("pos"), F.col("neg")
    tp = F.col("pos_so_far").cast("double")
    fp = F.col("neg_so_far").cast("double")
    positives, negatives = F.sum(pos), F.sum(neg)
    # Concordant minus discordant positive-negative pairs; ties cancel out.
    net_concordant = F.sum(neg * tp - pos * fp)
    metrics = {
        "n": positives + negatives,
        "positives": positives,
        "negatives": negatives,
        "auc": (1 + F.try_divide(net_concordant, positives.cast("double") * negatives))
        / 2,
        "avg_precision": F.try_divide(
            F.sum(pos * F.try_divide(tp, tp + fp)), positives
        ),
        "log_loss": mean_log_loss(),
    }
    if threshold is not None:
        y_pred = (F.col("score") >= F.col(threshold)).cast("bigint")
        true_positives = F.sum(pos * y_pred)
        false_positives = F.sum(neg * y_pred)
        metrics |= {
            "tn": negatives - false_positives,
            "fp": false_positives,
            "fn": positives - true_positives,
            "tp": true_positives,
        }
    outcomes_df = scored_outcomes(rows, groups, actual, score)
    curve_df = _with_cumulative_counts(
        outcomes_df, groups, edges or range_edges(outcomes_df, F.col("score"))
    )
    return curve_df.groupBy(*groups).agg(
        *[expr.alias(name) for name, expr in metrics.items()]
    )


def approximate_ranking_metrics(
    rows: DataFrame,
    groups: Sequence[str],
    actual: str,
    score: str,
    max_error: float = 0.005,
) -> DataFrame:
    """Return `*groups, n, positives, auc, avg_precision`, accurate to within `max_error`.

    A single scan builds a fine-grained score histogram that gives lower and upper bounds for both
    metrics. Only groups whose scores are concentrated in too few bins fall back to an exact sort.
    """
    output_cols = [*groups, "n", "positives", "auc", "avg_precision"]
    outcomes_df = scored_outcomes(rows, groups, actual, score)
    estimates_df = freeze(_estimate_binned_auc(outcomes_df, groups))
    exceeds_max_error = (F.col("error") > max_error).eqNullSafe(True)
    if estimates_df.filter(exceeds_max_error).isEmpty():
        return estimates_df.select(*output_cols)
    group_key = F.struct(F.lit(0).alias("_all"), *groups)
    fallback_groups = LookupTable.measured(
        estimates_df.filter(exceeds_max_error), group_key, F.lit(True)
    )
    fallback_df = join_lookups(
        outcomes_df, {"is_rough": (group_key, fallback_groups)}
    ).filter("is_rough")
    exact_df = ranking_metrics(fallback_df, groups, "pos", "score")
    return (
        estimates_df.filter(~exceeds_max_error)
        .select(*output_cols)
        .union(exact_df.select(*output_cols))
    )


def range_edges(rows: DataFrame, score: Column, scores_per_row: int = 1) -> set[float]:
    """Sample boundaries for similarly sized score ranges. These affect performance, not results.

    If a row holds multiple scores, `score` should select one of them at random.
    """
    n_ranges = min(4 * get_shuffle_partitions(rows.sparkSession), MAX_SCORE_RANGES)
    rows_per_range = max(
        rows.count() / n_ranges,
        _MIN_ROWS_PER_RANGE / scores_per_row,
        _SAMPLES_PER_RANGE,
    )
    sample = (
        rows.sample(_SAMPLES_PER_RANGE / rows_per_range, seed=0).select(score).toArrow()
    )
    scores = sorted(filter(math.isfinite, sample[0].to_pylist()))
    return {0.0, *scores[::_SAMPLES_PER_RANGE]}


def _with_cumulative_counts(
    outcomes_df: DataFrame, groups: Sequence[str], edges: set[float]
) -> DataFrame:
    """Add `pos_so_far` and `neg_so_far`, the per-group counts at or above each score."""
    # To handle skew, each edge gets its own range. A very frequent score is always an edge, and
    # since its rows all tie, they are pre-aggregated instead of shuffled.
    splits = sorted(
        {-math.inf, math.inf, *edges, *(math.nextafter(e, math.inf) for e in edges)}
    )
    on_edge = F.expr(f"score IN ({', '.join(map(sql_number, edges))})")
    bucketed_df = Bucketizer(
        splits=splits, inputCol="score", outputCol="range"
    ).transform(outcomes_df)

    range_window = Window.partitionBy(*groups).orderBy(F.desc("range"))
    pos, neg = F.col("pos"), F.col("neg")
    edge_pos = pos * on_edge.cast("bigint")
    edge_neg = neg * on_edge.cast("bigint")
    offsets_df = (
        bucketed_df.groupBy(*groups, "range")
        .agg(
            F.max("score").alias("score"),
            F.sum(pos).alias("pos"),
            F.sum(neg).alias("neg"),
        )
        .withColumns(
            {
                "pos_step": F.sum(pos).over(range_window) - pos + edge_pos,
                "neg_step": F.sum(neg).over(range_window) - neg + edge_neg,
            }
        )
        .withColumns({"pos": edge_pos, "neg": edge_neg})
    )
    non_edge_df = bucketed_df.filter(~on_edge).withColumns(
        {"pos_step": pos, "neg_step": neg}
    )
    score_window = Window.partitionBy(*groups, "range").orderBy(F.desc("score"))
    return offsets_df.unionByName(non_edge_df).withColumns(
        {
            "pos_so_far": F.sum("pos_step").over(score_window),
            "neg_so_far": F.sum("neg_step").over(score_window),
        }
    )


def _estimate_binned_auc(outcomes_df: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Estimate AUC and average precision from binned scores, with `error` as a bound for both."""
    score = F.col("score")
    pos = F.col("pos")
    neg = F.col("neg")
    # Bins have equal width in log-odds for scores in (0, 1) and widen quickly outside that range.
    clipped = clip(score, 1e-15, 1 - 1e-15)
    transformed_score = F.log(clipped / (1 - clipped)) + 4 * F.asinh(
        F.asinh(score - clipped)
    )
    bins_df = outcomes_df.groupBy(
        *groups, F.floor(transformed_score * _BINS_PER_LOG_ODDS).alias("bin")
    ).agg(
        F.sum(pos).alias("pos"),
        F.sum(neg).alias("neg"),
        (F.min(score) == F.max(score)).alias("tied"),
    )
    window = Window.partitionBy(*groups).orderBy(F.desc("bin"))
    cumulative_df = bins_df.withColumns(
        {
            "tp": F.sum(pos).over(window).cast("double"),
            "fp": F.sum(neg).over(window).cast("double"),
        }
    )
    tp = F.col("tp")
    fp = F.col("fp")
    is_tied = F.col("tied")
    # These bound the precision at each positive, regardless of row order within its bin.
    min_precision = F.when(is_tied, tp / (tp + fp)).otherwise(
        (tp - pos + 1) / (tp - pos + 1 + fp)
    )
    max_precision = F.when(is_tied, tp / (tp + fp)).otherwise(
        F.try_divide(tp, tp + fp - neg)
    )
    positives = F.sum(pos)
    n_pairs = positives.cast("double") * F.sum(neg)
    return cumulative_df.groupBy(*groups).agg(
        F.sum(pos + neg).alias("n"),
        positives.alias("positives"),
        F.try_divide(F.sum(neg * (tp - pos / 2)), n_pairs).alias("auc"),
        F.try_divide(F.sum(pos * (min_precision + max_precision) / 2), positives).alias(
            "avg_precision"
        ),
        F.greatest(
            F.try_divide(F.sum(F.when(~is_tied, pos / 2 * neg)), n_pairs),
            F.try_divide(F.sum(pos * (max_precision - min_precision) / 2), positives),
        ).alias("error"),
    )
