"""Test the price regressions against NumPy reference fits on a DuckDB feature matrix."""

import hashlib
import json
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from tabwright.plans.listing import queries, sql
from tests import brute_force
from tests.support import read_report

NUMERIC_COLUMNS = ["prod_year", "mileage", "vol_engine"]
CATEGORICAL_COLUMNS = ["mark", "fuel", "province", "model", "generation_name", "city"]


@pytest.fixture(scope="module")
def matrix(duck):
    pdf = duck(sql.FEATURE_MATRIX).sort_by("listing_id").to_pandas()
    return SimpleNamespace(
        x=np.stack(pdf.features),
        y=pdf.price.to_numpy(),
        train=(pdf.split_name == "train").to_numpy(),
        validation=(pdf.split_name == "validation").to_numpy(),
    )


@pytest.fixture(scope="module")
def adverts(duck):
    query = f"FROM ({sql.SPLIT_ADVERTS}) JOIN listings USING (listing_id) ORDER BY listing_id"
    return with_medians(duck(query).to_pandas())


def with_medians(pdf):
    return pdf.fillna(pdf[pdf.split_name == "train"][NUMERIC_COLUMNS].median())


def fit_predict(x, y, train_mask, ridge=0.0):
    intercept, weights = brute_force.least_squares(x[train_mask], y[train_mask], ridge)
    return intercept + x @ weights


def factor_predictions(adverts, penalty):
    """Solve the dense normal equations and return the predictions and feature count."""
    train_mask = (adverts.split_name == "train").to_numpy()
    scaled = (
        adverts[NUMERIC_COLUMNS] - adverts[train_mask][NUMERIC_COLUMNS].mean()
    ) / adverts[train_mask][NUMERIC_COLUMNS].std()
    one_hot = pd.get_dummies(
        adverts[CATEGORICAL_COLUMNS].fillna("__MISSING__")
    ).to_numpy()
    x = np.column_stack([scaled, one_hot[:, one_hot[train_mask].any(axis=0)]])
    x -= x[train_mask].mean(axis=0)
    prices = adverts.price.to_numpy()[train_mask]
    normal_matrix = x[train_mask].T @ x[train_mask] + max(
        penalty * train_mask.sum(), 1e-7
    ) * np.eye(x.shape[1])
    weights = np.linalg.solve(normal_matrix, x[train_mask].T @ (prices - prices.mean()))
    return prices.mean() + x @ weights, x.shape[1]


def build_linear_features(adverts):
    """Build the linear models' feature matrix. Numeric columns must already be imputed."""
    adverts = adverts.fillna(dict.fromkeys(CATEGORICAL_COLUMNS, "__MISSING__"))
    train = adverts[adverts.split_name == "train"]
    age = (train.prod_year.max() - adverts.prod_year).clip(0)
    liters = adverts.vol_engine / 1000
    numeric = [
        *(adverts[name] for name in NUMERIC_COLUMNS),
        age,
        np.log1p(adverts.mileage.clip(0)),
        liters,
    ]
    numeric += [age * liters, adverts.mileage / (age + 1)]
    numeric += [
        adverts.mark.map(train.groupby("mark").price.mean()).fillna(train.price.mean())
    ]
    numeric += [
        adverts[c].map(train[c].value_counts(True)).fillna(0)
        for c in CATEGORICAL_COLUMNS[3:]
    ]
    scaled = [
        (col - col[train.index].mean()) / col[train.index].std(ddof=0)
        for col in numeric
    ]
    one_hot = [
        adverts[c] == level
        for c in CATEGORICAL_COLUMNS[:3]
        for level in train[c].unique()
    ]
    return np.column_stack(scaled + one_hot)


def compute_split_errors(split, adverts, predicted):
    split_mask = (adverts.split_name == split).to_numpy()
    return brute_force.errors(
        adverts.price.to_numpy()[split_mask], predicted[split_mask]
    )


def test_ols_matches_minimum_norm_least_squares(spark, data_dir, matrix, tmp_path):
    result = queries.listing_ols_regression(spark, data_dir, tmp_path).orderBy(
        "listing_id"
    )
    expected = fit_predict(matrix.x, matrix.y, matrix.train)
    np.testing.assert_allclose(result.toPandas().prediction, expected, atol=1e-3)
    report = read_report(tmp_path / "errors").set_index("split_name")
    assert tuple(report.loc["train", ["mae", "rmse", "r2"]]) == approx(
        brute_force.errors(matrix.y[matrix.train], expected[matrix.train])
    )
    assert list(report.index) == ["train", "validation"]


def test_equation_terms_sum_to_prediction(spark, data_dir, matrix):
    result = (
        queries.listing_linear_equation(spark, data_dir)
        .orderBy("listing_id")
        .toPandas()
    )
    x = matrix.x[:, 3:6]
    intercept, weights = brute_force.least_squares(
        x[matrix.train], matrix.y[matrix.train]
    )
    terms = x[matrix.validation] * weights
    np.testing.assert_allclose(
        result[["age_term", "mileage_term", "liters_term"]], terms
    )
    np.testing.assert_allclose(result.intercept, intercept)
    np.testing.assert_allclose(result.prediction, intercept + terms.sum(axis=1))
    np.testing.assert_allclose(
        result.prediction + result.residual, matrix.y[matrix.validation]
    )


def test_equation_matches_mllib(spark, data_dir, matrix, tmp_path):
    (result,) = queries.listing_equation_check(spark, data_dir, tmp_path).collect()
    assert result.within_tolerance and result.n_common == matrix.validation.sum()
    assert max(result.mae_diff, result.rmse_diff) < 1e-6
    predictions = pd.read_parquet(tmp_path / "predictions").sort_values("listing_id")
    expected = fit_predict(matrix.x[:, 3:6], matrix.y, matrix.train)[matrix.validation]
    np.testing.assert_allclose(predictions.predicted_b, expected)


def test_ridge_coefficients(spark, data_dir, matrix):
    result = (
        queries.listing_ridge_regression(spark, data_dir).orderBy("ordinal").toPandas()
    )
    expected = brute_force.least_squares(
        matrix.x[matrix.train], matrix.y[matrix.train], 10
    )
    np.testing.assert_allclose(result.coefficient, np.r_[expected], atol=1e-5)
    assert list(result.feature[:3]) == ["(intercept)", "prod_year", "mileage"]
    assert result.feature[12] == "city_freq" and result.feature[13].startswith("mark_")


def test_lasso_minimises_objective(spark, data_dir, matrix):
    result = (
        queries.listing_lasso_regression(spark, data_dir).orderBy("ordinal").toPandas()
    )
    problem = matrix.x[matrix.train], matrix.y[matrix.train], 10
    intercept, *weights = result.coefficient
    objective = brute_force.lasso_objective(*problem, intercept, np.array(weights))
    assert (
        objective
        <= brute_force.lasso_objective(*problem, *brute_force.lasso(*problem))
        * 1.000001
    )
    assert list(result.is_zero) == list(result.coefficient == 0)


def test_sweep_evaluates_all_candidates_and_selects_lowest_rmse(
    spark, data_dir, matrix, tmp_path
):
    result = queries.listing_regularization_sweep(spark, data_dir, tmp_path).toPandas()
    assert len(result) == len(read_report(tmp_path / "regularization_sweep")) == 13
    x = matrix.x[matrix.train]
    y = matrix.y[matrix.train]
    for row in result.itertuples():
        fit = (
            brute_force.lasso
            if row.model_name == "lasso"
            else brute_force.least_squares
        )
        intercept, weights = fit(x, y, row.alpha)
        predicted = intercept + matrix.x @ weights
        tolerance = 1e-3 if row.model_name == "lasso" else 1e-8
        train_metrics = brute_force.errors(y, predicted[matrix.train])
        val_metrics = brute_force.errors(
            matrix.y[matrix.validation], predicted[matrix.validation]
        )
        assert (row.train_mae, row.train_rmse, row.train_r2) == approx(
            train_metrics, rel=tolerance
        )
        assert (row.val_mae, row.val_rmse, row.val_r2) == approx(
            val_metrics, rel=tolerance
        )
    assert list(result[result.selected].val_rmse) == [result.val_rmse.min()]


def test_coefficient_report_flags_top_and_bottom_five(spark, data_dir, matrix):
    result = (
        queries.listing_coefficient_report(spark, data_dir)
        .orderBy("ordinal")
        .toPandas()
    )
    assert (
        len(result) == matrix.x.shape[1] and result.coefficient.is_monotonic_decreasing
    )
    assert list(result.top_positive) == list(result.index < 5)
    assert list(result.top_negative) == list(result.index >= len(result) - 5)


def test_feature_ablation(spark, data_dir, matrix):
    ablation_df = queries.listing_feature_ablation(spark, data_dir)
    result = {row[0]: row[1:] for row in ablation_df.collect()}
    base_features = np.delete(matrix.x, range(3, 9), axis=1)
    for name, x in {
        "with_engineered": matrix.x,
        "without_engineered": base_features,
    }.items():
        predicted = fit_predict(x, matrix.y, matrix.train)[matrix.validation]
        mae, rmse, _ = brute_force.errors(matrix.y[matrix.validation], predicted)
        assert result[name] == approx((x.shape[1], mae, rmse), rel=1e-8)


def test_encoding_comparison(spark, data_dir, adverts, tmp_path):
    result = queries.listing_encoding_comparison(spark, data_dir, tmp_path).collect()
    train_mask = (adverts.split_name == "train").to_numpy()
    prices_by_model = adverts[train_mask].groupby("model").price
    global_mean = adverts[train_mask].price.mean()
    rare_grouped = adverts.model.where(
        adverts.model.map(prices_by_model.size()) >= 50, "__RARE__"
    )
    encodings = {
        "frequency_encoding": adverts.model.map(
            prices_by_model.size() / train_mask.sum()
        ).fillna(0),
        "rare_group_one_hot": pd.get_dummies(rare_grouped)[
            rare_grouped[train_mask].unique()
        ],
        "smoothed_target_encoding": adverts.model.map(
            (prices_by_model.sum() + 10 * global_mean) / (prices_by_model.size() + 10)
        ).fillna(global_mean),
    }
    assert len(result) == 3
    for strategy, *metrics in result:
        x = np.column_stack([adverts[NUMERIC_COLUMNS], encodings[strategy]]).astype(
            float
        )
        mae, rmse, _ = compute_split_errors(
            "validation", adverts, fit_predict(x, adverts.price.to_numpy(), train_mask)
        )
        assert metrics == approx([x.shape[1], mae, rmse], rel=1e-7)
    report = read_report(tmp_path / "encoding_comparison")
    assert {"fallback", "seconds", "shared_seconds"} <= set(report)


def test_factor_regression_matches_exact_ridge_fit(spark, data_dir, adverts):
    result = (
        queries.listing_factor_regression(spark, data_dir)
        .orderBy("listing_id")
        .toPandas()
    )
    np.testing.assert_allclose(
        result.prediction, factor_predictions(adverts, 0.001)[0], atol=1e-3
    )


def test_factor_selection(spark, data_dir, adverts):
    result = queries.listing_factor_selection(spark, data_dir).toPandas()
    assert dict(zip(result.model_name, result.penalty)) == {
        "ridge": 0.001,
        "unpenalised": 0,
    }
    for row in result.itertuples():
        predicted, n_features = factor_predictions(adverts, row.penalty)
        assert row.n_features == n_features
        assert row.train_rmse == approx(
            compute_split_errors("train", adverts, predicted)[1], rel=1e-5
        )
        expected = compute_split_errors("validation", adverts, predicted)
        assert (row.val_mae, row.val_rmse, row.val_r2) == approx(expected, rel=1e-2)
    assert list(result[result.selected].val_rmse) == [result.val_rmse.min()]


def test_export_predictions_match_exact_ridge_fit(
    spark, data_dir, duck, adverts, tmp_path
):
    result = queries.listing_train_and_price(spark, data_dir, tmp_path)
    result = result.orderBy("file_id", "row_no").toPandas()
    ingested = duck(sql.INGESTED_ADVERTS).to_pandas().sort_values(["file_id", "row_no"])
    combined = with_medians(pd.concat([adverts, ingested], ignore_index=True))
    expected = factor_predictions(combined, 0.001)[0][len(adverts) :]
    np.testing.assert_allclose(result.prediction, expected, atol=1e-3)
    np.testing.assert_allclose(result.residual, ingested.price - expected, atol=1e-3)
    levels = combined[CATEGORICAL_COLUMNS].fillna("__MISSING__")
    unseen_counts = sum(
        ~levels[c].isin(levels[c][combined.split_name == "train"])
        for c in CATEGORICAL_COLUMNS
    )
    assert list(result.unseen_levels) == list(unseen_counts[len(adverts) :])


def test_export_audit(spark, data_dir, duck):
    result = (
        queries.listing_export_audit(spark, data_dir)
        .toPandas()
        .set_index("column_name")
    )
    ingested = (
        duck(sql.INGESTED_ADVERTS).to_pandas().drop(columns=["file_id", "row_no"])
    )
    deduped = ingested.drop_duplicates()
    assert set(zip(result.n_rows, result.n_dropped)) == {
        (len(deduped), len(ingested) - len(deduped))
    }
    assert result.n_missing.to_dict() == deduped.isna().sum().to_dict()
    assert result.n_unique.to_dict() == deduped.nunique().to_dict()
    stats = result.loc[:, "mean_value":]
    expected = [*deduped.price.describe()[1:], deduped.price.skew()]
    assert list(stats.loc["price"]) == approx(expected)
    assert stats.drop("price").isna().all(axis=None)


def test_price_study_matches_reference_and_writes_reports(
    spark, data_dir, duck, tmp_path
):
    result = queries.listing_price_study(spark, data_dir, tmp_path).toPandas()
    ingested = duck(sql.INGESTED_ADVERTS).to_pandas().sort_values(["file_id", "row_no"])
    deduped = ingested.drop_duplicates(
        [*NUMERIC_COLUMNS, *CATEGORICAL_COLUMNS, "price"]
    )
    adverts = deduped.dropna(subset="price").copy()
    keys = zip(adverts.file_id, adverts.row_no)
    hashes = [
        hashlib.md5(f"42:{file_id}:{row_no}".encode()).hexdigest()
        for file_id, row_no in keys
    ]
    rank = np.argsort(np.argsort(hashes))
    n_test = -(-len(adverts) // 5)
    n_held_out = n_test - (-(len(adverts) - n_test) // 5)
    splits = np.select(
        [rank < n_test, rank < n_held_out], ["test", "validation"], "train"
    )
    adverts = with_medians(adverts.assign(split_name=splits))

    assert sorted(zip(result.family, result.split_name)) == [
        (family, split)
        for family in ("factor", "linear")
        for split in ("test", "validation")
    ]
    assert list(result.n) == [
        sum(adverts.split_name == split) for split in result.split_name
    ]
    for row in result[result.family == "factor"].itertuples():
        expected = compute_split_errors(
            row.split_name, adverts, factor_predictions(adverts, row.penalty)[0]
        )
        assert (row.mae, row.rmse, row.r2) == approx(expected, rel=1e-3)
    sweep = read_report(tmp_path / "regularization_sweep")
    linear_metrics = result.set_index(["family", "split_name"]).loc[
        "linear", "validation"
    ]
    assert linear_metrics.rmse == approx(sweep.val_rmse.min())
    x = build_linear_features(adverts)
    y = adverts.price.to_numpy()
    train_mask = splits == "train"
    reference_predictions = {}
    for name, alpha in zip(sweep.model_name, sweep.alpha):
        fit = brute_force.lasso if name == "lasso" else brute_force.least_squares
        intercept, weights = fit(x[train_mask], y[train_mask], alpha)
        reference_predictions[name, alpha] = intercept + x @ weights
    min_rmse = min(
        compute_split_errors("validation", adverts, predicted)[1]
        for predicted in reference_predictions.values()
    )
    assert linear_metrics.rmse == approx(min_rmse, rel=1e-3)
    for row in result[result.family == "linear"].itertuples():
        expected = compute_split_errors(
            row.split_name, adverts, reference_predictions[row.model_name, row.penalty]
        )
        assert (row.mae, row.rmse, row.r2) == approx(expected, rel=1e-3)

    assert read_report(tmp_path / "price_summary")["skew"][0] == approx(
        deduped.price.skew()
    )
    null_counts = (
        read_report(tmp_path / "missingness").set_index("column_name").n_missing
    )
    assert null_counts.to_dict() == {
        name: n for name, n in deduped.isna().sum().items() if n
    }

    duplicates = json.loads((tmp_path / "duplicates.json").read_text())
    assert duplicates["dropped"] == len(ingested) - len(deduped)
    expected_row_counts = {
        "cardinality": 6,
        "price_histogram": 120,
        "encoding_comparison": 3,
        "feature_ablation": 2,
        "matrix_shapes": 3,
        "factor_selection": 2,
        "residual_summary": 2,
        "model_comparison": 4,
        "coefficients": read_report(tmp_path / "matrix_shapes").n_columns[0],
    }
    assert {
        name: len(read_report(tmp_path / name)) for name in expected_row_counts
    } == expected_row_counts
    assert read_report(tmp_path / "residual_profile").n.sum() == n_held_out
