"""Test the loan default models against NumPy reference fits on a DuckDB feature matrix."""

import hashlib
import json
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from tabwright.models.bundle import load_bundle
from tabwright.plans.loan import queries, sql
from tabwright.plans.loan.preparation import LoanFeatureTransformer
from tabwright.plans.loan.scoring import evaluate_bundle
from tests import brute_force
from tests.support import assert_same_table, read_report


@pytest.fixture(scope="module")
def splits(duck):
    pdf = duck(sql.FEATURE_MATRIX).to_pandas()
    return SimpleNamespace(
        **{
            name: (np.stack(group.features), group.mis_status.to_numpy())
            for name, group in pdf.groupby("split_name")
        }
    )


def make_c_problem(x, y, c, l1_ratio, balanced):
    reg_param = 1 / (c * len(y))
    sample_weights = brute_force.balanced(y) if balanced else 1.0
    return x, y, sample_weights, reg_param * l1_ratio, reg_param * (1 - l1_ratio)


def make_glm_problem(x, y, alpha, reg_param):
    stddevs = x.std(axis=0, ddof=1)
    return x, y, 1.0, reg_param * alpha * stddevs, reg_param * (1 - alpha) * stddevs**2


def assert_minimises(problem, coefficients):
    objective = brute_force.logistic_objective(
        *problem, coefficients[0], coefficients[1:]
    )
    min_objective = brute_force.logistic_objective(
        *problem, *brute_force.logistic(*problem)
    )
    assert objective <= min_objective * (1 + 1e-7)


def validation_metrics(problem, x, y):
    intercept, weights = brute_force.logistic(*problem)
    p = brute_force.sigmoid(intercept + x @ weights)
    return brute_force.average_precision(y, p), brute_force.log_loss(y, p)


def load_ingested_splits(spark, output_dir):
    """Load a job's ingested loans, add feature vectors and recompute the stratified split."""
    loans_df = spark.read.parquet(str(output_dir / "loans")).filter(
        "mis_status IN (0, 1)"
    )
    layout = load_bundle(spark, str(output_dir / "bundle")).layout
    pdf = layout.transform(LoanFeatureTransformer().transform(loans_df)).toPandas()
    keys = zip(pdf.archive_id, pdf.row_no)
    pdf["ticket"] = [
        hashlib.md5(f"42:{archive_id}:{row_no}".encode()).hexdigest()
        for archive_id, row_no in keys
    ]
    rank = pdf.sort_values("ticket").groupby("mis_status").cumcount().sort_index()

    def allocate_by_class(class_counts, sample_size):
        n_defaults = int(sample_size * class_counts[1] / sum(class_counts) + 0.5)
        return [sample_size - n_defaults, n_defaults]

    held_out_counts = allocate_by_class(
        np.bincount(pdf.mis_status.astype(int)), -(-3 * len(pdf) // 10)
    )
    test_counts = allocate_by_class(held_out_counts, -(-sum(held_out_counts) // 2))
    split_masks = [
        rank < np.where(pdf.mis_status, n[1], n[0])
        for n in (test_counts, held_out_counts)
    ]
    pdf["split_name"] = np.select(split_masks, ["test", "validation"], "train")
    return dict(list(pdf.groupby("split_name")))


def fit_reference_grids(splits):
    """Return the problems for both grids and each exact fit's validation average precision."""
    train, validation = (
        (np.stack(splits[name].features), splits[name].mis_status.to_numpy())
        for name in ("train", "validation")
    )
    problems = [
        make_c_problem(*train, 10.0**exponent, l1_ratio, balanced)
        for exponent in range(-3, 3)
        for balanced in (False, True)
        for l1_ratio in (0, 1, 0.2, 0.5, 0.8)
    ]
    problems += [
        make_glm_problem(*train, a / 4, 10 ** (n / 2 - 6))
        for a in range(5)
        for n in range(11)
    ]
    return problems, [
        validation_metrics(problem, *validation)[0] for problem in problems
    ]


def test_balanced_elastic_net_minimises_objective(spark, data_dir, splits):
    result = (
        queries.loan_logistic_regression(spark, data_dir).orderBy("ordinal").toPandas()
    )
    assert_minimises(
        make_c_problem(*splits.train, 0.1, 0.5, True), result.coefficient.to_numpy()
    )
    np.testing.assert_allclose(result.odds_ratio, np.exp(result.coefficient))
    assert list(result.feature[:2]) == ["(intercept)", "zip"]
    assert result.feature[25] == "new_exist__EXISTING"
    assert result.feature.iloc[-1] == "naics_sector__te"


def test_binomial_glm_minimises_objective(spark, data_dir, splits):
    result = queries.loan_binomial_glm(spark, data_dir).orderBy("ordinal").toPandas()
    assert_minimises(
        make_glm_problem(*splits.train, 0.5, 0.001), result.coefficient.to_numpy()
    )
    stddevs = np.r_[np.nan, splits.train[0].std(axis=0, ddof=1)]
    np.testing.assert_allclose(result.std_coefficient, result.coefficient * stddevs)


def test_logistic_grid(spark, data_dir, splits, tmp_path):
    result = (
        queries.loan_logistic_grid(spark, data_dir, tmp_path)
        .orderBy("grid_no")
        .toPandas()
    )
    assert list(result.grid_no) == list(range(1, 61))
    assert tuple(result.iloc[16, 1:5]) == (0.01, "balanced", "l1", 1.0)
    for row in result.iloc[[0, 1, 16, 28, 44, 56]].itertuples():
        balanced = row.class_weight == "balanced"
        problem = make_c_problem(*splits.train, row.c_value, row.l1_ratio, balanced)
        expected = validation_metrics(problem, *splits.validation)
        assert (row.avg_precision, row.log_loss) == approx(expected, rel=2e-3)
    best_grid_no = result.grid_no[result.avg_precision.idxmax()]
    assert list(result[result.selected].grid_no) == [best_grid_no]
    assert read_report(tmp_path / "logistic_tuning").grid_no[0] == best_grid_no


def test_glm_grid(spark, data_dir, splits, tmp_path):
    result = (
        queries.loan_glm_grid(spark, data_dir, tmp_path).orderBy("grid_no").toPandas()
    )
    assert tuple(result.iloc[13, :3]) == approx((14, 0.25, 1e-5))
    for row in result.iloc[[0, 10, 18, 31, 44, 54]].itertuples():
        problem = make_glm_problem(*splits.train, row.alpha, row.lambda_value)
        expected = validation_metrics(problem, *splits.validation)
        assert (row.avg_precision, row.log_loss) == approx(expected, rel=2e-3)
    ranked = result.sort_values(["avg_precision", "grid_no"], ascending=[False, True])
    assert list(ranked.grid_rank) == list(range(1, 56))
    assert list(read_report(tmp_path / "glm_tuning").grid_no) == list(ranked.grid_no)


def test_scores_match_saved_bundle(spark, data_dir, duck, splits, tmp_path):
    result = queries.loan_train_and_score(spark, data_dir, str(tmp_path))
    model, threshold, _ = load_bundle(spark, str(tmp_path)).classifiers["logistic"]
    assert_minimises(
        make_c_problem(*splits.train, 1, 0, False),
        np.r_[model.intercept, model.weights],
    )
    x, y = splits.validation
    p = brute_force.sigmoid(model.intercept + x @ model.weights)
    best_f1 = max(brute_force.macro_f1(y, p, step / 100) for step in range(1, 100))
    assert brute_force.macro_f1(y, p, threshold) == best_f1
    assert result.select("threshold").distinct().collect() == [(threshold,)]

    bundle_ctes = ", ".join(
        f"{name} AS (FROM '{tmp_path}/v000001/{name}.parquet/*.parquet')"
        for name in ("saved_features", "saved_levels", "saved_models")
    )
    expected = duck(
        f"WITH {bundle_ctes} SELECT * EXCLUDE model_name FROM ({sql.APPLICATION_SCORES})"
    )
    assert_same_table(result.drop("threshold"), expected)


def test_training_reports_and_saves_best_model_across_grids(spark, data_dir, tmp_path):
    result = queries.loan_default_training(spark, data_dir, tmp_path).toPandas()
    result = result.set_index("split_name")
    tuning = {
        name: read_report(tmp_path / f"{name}_tuning") for name in ("logistic", "glm")
    }
    assert [len(report) for report in tuning.values()] == [60, 55]
    final_model = max(tuning, key=lambda name: tuning[name].avg_precision[0])
    assert set(result.model_name) == {final_model} and len(result) == 3
    assert result.avg_precision["validation"] == approx(
        tuning[final_model].avg_precision[0]
    )

    bundle = load_bundle(spark, str(tmp_path / "bundle"))
    assert set(bundle.classifiers) == {"logistic", "glm"}
    assert set(result.threshold) == {bundle.classifiers[final_model].threshold}
    assert bundle.metadata["final_model"] == final_model
    coefficients = read_report(tmp_path / "coefficients")
    assert bundle.metadata["feature_order"] == list(coefficients.feature[1:])
    loans_df = spark.read.parquet(str(tmp_path / "loans"))
    rescored = (
        evaluate_bundle(bundle, loans_df)
        .filter(f"model_name = '{final_model}'")
        .first()
    )
    assert rescored.n == result.n.sum()
    assert rescored.log_loss == approx(np.average(result.log_loss, weights=result.n))

    confusion = read_report(tmp_path / "test_confusion").iloc[0]
    assert confusion.fn + confusion.tp == result.positives["test"]
    assert json.loads((tmp_path / "quality_flags.json").read_text())["size"] == {
        "columns": 19,
        "rows": loans_df.count(),
    }
    assert "n_missing" in read_report(tmp_path / "missingness")

    problems, avg_precisions = fit_reference_grids(
        load_ingested_splits(spark, tmp_path)
    )
    assert result.avg_precision["validation"] == approx(max(avg_precisions), rel=0.005)
    risk_drivers = (
        queries.loan_risk_drivers(spark, data_dir).orderBy("ordinal").toPandas()
    )
    selected_index = risk_drivers.grid_no[0] - 1
    assert avg_precisions[selected_index] == approx(max(avg_precisions[:60]), rel=0.005)
    weights = risk_drivers.set_index("feature").coefficient[bundle.layout.names]
    assert_minimises(
        problems[selected_index], np.r_[risk_drivers.intercept[0], weights]
    )
    assert risk_drivers.coefficient.is_monotonic_decreasing
    for name, expected in {
        "ranked_coefficients": risk_drivers,
        "raising_risk": risk_drivers[:15],
        "lowering_risk": risk_drivers[::-1][:15],
    }.items():
        assert list(read_report(tmp_path / name).coefficient) == approx(
            list(expected.coefficient)
        )


def test_target_encoding_fitted_on_doubles_matches_integer_codes(
    spark, data_dir, duck, tmp_path
):
    scores_df = queries.loan_codes_as_categories(spark, data_dir, tmp_path)
    result = scores_df.orderBy("row_id").toPandas()
    holdout = duck("FROM loan_holdout ORDER BY row_id").to_pandas()
    train = load_ingested_splits(spark, tmp_path)["train"]
    default_rate = train.mis_status.mean()
    for column in ("zip", "naics", "franchise_code"):
        labels_by_level = train.groupby(train[column].fillna(np.inf)).mis_status
        encoding = (labels_by_level.sum() + 50 * default_rate) / (
            labels_by_level.size() + 50
        )
        expected = (
            holdout[column]
            .astype(float)
            .fillna(np.inf)
            .map(encoding)
            .fillna(default_rate)
        )
        np.testing.assert_allclose(result[f"{column}_te"], expected)
    ((name, grid_no),) = set(zip(result.model_name, result.grid_no))
    assert read_report(tmp_path / f"{name}_tuning").grid_no[0] == grid_no
    assert list(result.label) == list(result.probability_1 >= result.threshold)
    assert pd.notna(result).all(axis=None)
