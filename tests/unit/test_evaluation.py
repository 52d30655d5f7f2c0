import numpy as np
import pytest
from pytest import approx

from tabwright.evaluation import agreement, classification, regression, selection
from tabwright.evaluation.probabilities import best_threshold, log_loss_metrics
from tabwright.evaluation.ranking import approximate_ranking_metrics, ranking_metrics
from tests import brute_force
from tests.support import physical_plan, rows

SCORE_SCHEMA = "model string, actual int, score double"


def make_score_sets():
    rng = np.random.default_rng(0)
    labels = (rng.random(1500) < 0.2).astype(int)
    base_scores = brute_force.sigmoid(rng.normal(size=1500) + 2 * labels - 2)
    return {
        "smooth": (labels, base_scores),
        "on thresholds": (labels, base_scores.round(2)),
        "just below": (labels, np.nextafter(base_scores.round(2), -1)),
        "hot tie": (labels, np.where(rng.random(1500) < 0.4, 0.25, base_scores)),
        "crowded": (labels, 0.3 + base_scores * 1e-9),
        "outside": (labels, (base_scores - 0.5) * 1e6),
        "constant": (labels, np.where(labels, 0.0, -0.0)),
        "no positives": (np.zeros(3, int), base_scores[:3]),
        "no negatives": (np.ones(3, int), base_scores[:3]),
        None: (np.array([0, 0, 1, 1]), np.array([0.1, 0.4, 0.35, 0.8])),
    }


@pytest.fixture
def scores(table):
    valid_rows = [
        (name, *row)
        for name, columns in make_score_sets().items()
        for row in zip(*columns)
    ]
    return table(
        SCORE_SCHEMA,
        valid_rows + [("smooth", None, 0.5), ("smooth", 2, 0.5), ("smooth", 1, None)],
    )


def test_exact_ranking_metrics(scores):
    metrics_df = ranking_metrics(scores, ["model"], "actual", "score")
    assert "SinglePartition" not in physical_plan(metrics_df)
    result = {row.model: row for row in metrics_df.collect()}
    for name, score_set in make_score_sets().items():
        assert result[name].n == len(score_set[0])
        assert result[name].auc == approx(brute_force.roc_auc(*score_set), abs=1e-12)
        assert result[name].avg_precision == approx(
            brute_force.average_precision(*score_set), abs=1e-12
        )
        assert result[name].log_loss == approx(brute_force.log_loss(*score_set))
    assert (result[None].auc, result[None].avg_precision) == approx((0.75, 5 / 6))


def test_approximate_metrics_stay_within_tolerance_for_clustered_scores(scores):
    estimates = approximate_ranking_metrics(
        scores, ["model"], "actual", "score"
    ).collect()
    assert len(estimates) == len(make_score_sets())
    for row in estimates:
        score_set = make_score_sets()[row.model]
        assert row.auc == approx(brute_force.roc_auc(*score_set), abs=0.005)
        assert row.avg_precision == approx(
            brute_force.average_precision(*score_set), abs=0.005
        )


def test_best_threshold_is_lowest_with_max_macro_f1(scores):
    for row in best_threshold(scores, ["model"], "actual", "score").collect():
        f1_scores = [
            brute_force.macro_f1(*make_score_sets()[row.model], i / 100)
            for i in range(1, 100)
        ]
        assert (row.threshold, row.macro_f1) == (
            (np.argmax(f1_scores) + 1) / 100,
            approx(max(f1_scores)),
        )


def test_metrics_on_empty_input(table):
    for metric in (
        ranking_metrics,
        approximate_ranking_metrics,
        best_threshold,
        log_loss_metrics,
    ):
        assert metric(table(SCORE_SCHEMA, []), ["model"], "actual", "score").isEmpty()


def test_log_loss_is_finite_for_fully_confident_wrong_predictions(table):
    df = table(SCORE_SCHEMA, [("m", 1, 0.0), ("m", 0, 1.5)])
    assert rows(log_loss_metrics(df, [], "actual", "score")) == [
        (2, 2, approx(52 * np.log(2)))
    ]


def test_per_class_metrics_and_averages(table):
    df = table(
        "actual int, predicted int", [(0, 0), (0, 0), (0, 1), (1, 1), (1, 2), (None, 1)]
    )
    counts_df = classification.confusion_counts(df, [])
    assert rows(classification.with_scores(counts_df)) == [
        (2, 1, 0, 1, 0.75, 0.5, 1, 2 / 3)
    ]
    assert dict(
        rows(classification.per_class_report(counts_df), "row_name", "f1")
    ) == approx({"0": 0.8, "1": 2 / 3, "macro avg": 0.733333, "weighted avg": 0.766667})
    zero_counts_df = classification.confusion_counts(df.limit(0), [])
    assert rows(classification.with_scores(zero_counts_df)) == [(0,) * 8]


def test_model_selection_requires_positive_label_and_breaks_ties_by_name(table):
    predictions = [(name, "validation", y, y) for name in ("c", "b") for y in (0, 1)]
    predictions += [("a", "validation", 0, 0.1), ("a", "test", 1, 1)]
    df = table("model string, split_name string, actual int, score double", predictions)
    assert selection.select_best_classifier(df, "model", "actual", "score") == "b"
    assert (
        selection.select_best_classifier(
            df.filter("model = 'a'"), "model", "actual", "score"
        )
        is None
    )


def test_regression_metrics_on_constant_target(table):
    df = table(
        "id int, actual double, predicted double", [(2, 5, 4), (1, 5, 4), (3, 5, None)]
    )
    assert rows(regression.error_metrics(df, [])) == [(2, 1, 1, None)]
    assert rows(regression.residual_extremes(df, [], "id")) == [(2, 1, 1, 1, 1, 1, 0)]
    assert rows(regression.residual_bins(df, [])) == [(0, 2, 4, 5, 1, 0)]


def test_agreement_ignores_duplicates_and_pairs_without_shared_ids(table):
    predictions = [
        (1, "a", 1),
        (1, "a", 1),
        (1, "b", 1),
        (2, "a", 0),
        (2, "b", 7),
        (3, "a", 0),
    ]
    df = table(
        "id int, model string, predicted int",
        predictions + [(3, "b", None), (9, "c", 0)],
    )
    paired_df = agreement.pair_predictions(df, "id", "model")
    assert rows(agreement.class_agreement(df, "id", "model")) == [
        ("a", "b", 2, 1, 50, 1, 0)
    ]
    differences_df = agreement.prediction_differences(paired_df)
    assert rows(agreement.numeric_agreement(differences_df)) == [
        ("a", "b", 2, 7, 3.5, 1, False)
    ]
    for unpaired_df in (df.filter("model = 'c'"), df.limit(0)):
        assert agreement.pair_predictions(unpaired_df, "id", "model").isEmpty()


def test_class_agreement_supports_many_models(table):
    predictions = [
        (row_id, f"m{n:02d}", n % 2) for n in range(65) for row_id in range(n + 1)
    ]
    df = table("id int, model string, predicted int", predictions)
    result = agreement.class_agreement(df, "id", "model")
    assert rows(result.drop("pct_equal")) == [
        (f"m{a:02d}", f"m{b:02d}", a + 1, (a + 1) * (a % 2 == b % 2), 0, b - a)
        for a in range(65)
        for b in range(a + 1, 65)
    ]
