"""Binary classification metrics. Class 1 is positive, and a zero denominator yields 0."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.functions.names import column
from tabwright.functions.numbers import ratio_or_zero

# Maps each confusion matrix cell to its (actual, predicted) labels.
CONFUSION_CELLS = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}
SCORE_COLUMNS = ("precision_score", "recall_score", "f1")


def f1_score(tp: Column, fp: Column, fn: Column) -> Column:
    """Compute F1, the harmonic mean of precision and recall, from confusion counts."""
    return ratio_or_zero(2 * tp, 2 * tp + fp + fn)


def confusion_counts(
    df: DataFrame,
    groups: Sequence[str],
    actual: str = "actual",
    predicted: str = "predicted",
) -> DataFrame:
    """Return `*groups, tn, fp, fn, tp`, counting only rows where both labels are 0 or 1."""
    y_true, y_pred = column(actual), column(predicted)
    agg_exprs = [
        F.count_if((y_true == a) & (y_pred == p)).alias(cell)
        for cell, (a, p) in CONFUSION_CELLS.items()
    ]
    return (
        df.filter(y_true.isin(0, 1) & y_pred.isin(0, 1))
        .groupBy(*groups)
        .agg(*agg_exprs)
    )


def with_scores(counts_df: DataFrame) -> DataFrame:
    """Add `accuracy` and positive-class `precision_score, recall_score, f1` to confusion counts."""
    tn, fp, fn, tp = map(F.col, CONFUSION_CELLS)
    accuracy = ratio_or_zero(tp + tn, tn + fp + fn + tp)
    positive_scores = dict(zip(SCORE_COLUMNS, _class_scores(tp, fp, fn)))
    return counts_df.withColumns({"accuracy": accuracy, **positive_scores})


def per_class_report(counts_df: DataFrame) -> DataFrame:
    """Expand each confusion matrix into report rows '0', '1', 'macro avg' and 'weighted avg'."""
    tn, fp, fn, tp = map(F.col, CONFUSION_CELLS)
    n_neg, n_pos = tn + fp, fn + tp
    total = n_neg + n_pos
    score_pairs = list(zip(_class_scores(tn, fn, fp), _class_scores(tp, fp, fn)))

    def build_row(name: str, scores: list[Column], support: Column) -> Column:
        score_cols = [
            score.alias(metric) for metric, score in zip(SCORE_COLUMNS, scores)
        ]
        return F.struct(
            F.lit(name).alias("row_name"), *score_cols, support.alias("support")
        )

    report_rows = F.array(
        build_row("0", [neg for neg, _ in score_pairs], n_neg),
        build_row("1", [pos for _, pos in score_pairs], n_pos),
        build_row("macro avg", [(neg + pos) / 2 for neg, pos in score_pairs], total),
        build_row(
            "weighted avg",
            [
                ratio_or_zero(neg * n_neg + pos * n_pos, total)
                for neg, pos in score_pairs
            ],
            total,
        ),
    )
    groups = counts_df.drop(*CONFUSION_CELLS).columns
    return counts_df.select(
        *groups, F.inline(report_rows), ratio_or_zero(tp + tn, total).alias("accuracy")
    )


def _class_scores(tp: Column, fp: Column, fn: Column) -> list[Column]:
    return [
        ratio_or_zero(tp, tp + fp),
        ratio_or_zero(tp, tp + fn),
        f1_score(tp, fp, fn),
    ]
