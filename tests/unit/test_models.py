import numpy as np
import pandas as pd
import pytest
from pyspark.errors import PySparkException
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pytest import approx

from tabwright.errors import ConvergenceError, MissingInputError
from tabwright.features.layout import Feature, FeatureLayout
from tabwright.models.bundle import ModelBundle, Classifier, load_bundle, save_bundle
from tabwright.models.factor_equations import MAX_COMMON_LEVELS
from tabwright.models.factors import fit_factor_models
from tabwright.models.grouped import GroupedMoments
from tabwright.models.least_squares import LeastSquares
from tabwright.models.linear import LinearModel, predict_all
from tabwright.models.logistic import (
    LogisticParams,
    balanced_class_weight,
    fit_logistic,
)
from tabwright.models.tuning import argsort_best_first
from tabwright.plans.loan.grids import GLM_GRID, LOGISTIC_GRID
from tabwright.runtime import arrays
from tests import brute_force
from tests.support import rows

FEATURE_NAMES = ["a", "b", "heavy tail", "twice a", "constant", "one", "two", "three"]


def make_design_matrix(n, seed=0):
    """Generate heavy-tailed, collinear, constant and full one-hot features, plus a noisy target."""
    rng = np.random.default_rng(seed)
    a, b = rng.normal(size=(2, n))
    indicators = np.eye(3)[rng.choice(3, n)]
    x = np.column_stack(
        [a, b, rng.standard_t(2, n), 2 * a, np.full(n, 0.1), indicators]
    )
    return x, x @ [1, -2, 0.3, 0, 0, 0.5, 0, -1] + rng.logistic(size=n)


@pytest.fixture
def training(table):
    return lambda x, y: table(
        "features array<double>, y double", zip(x.tolist(), y.tolist())
    )


def assert_stationary(model, x, y, sample_weight, l1, l2, tolerance):
    """Assert the subgradient optimality conditions, which prove a minimum of a convex objective."""
    residuals = sample_weight * (
        brute_force.sigmoid(model.intercept + x @ model.weights) - y
    )
    gradient = x.T @ residuals / len(y) + l2 * model.weights
    violations = np.abs(gradient + l1 * np.sign(model.weights)) - l1 * (
        model.weights == 0
    )
    assert max(abs(residuals.mean()), violations.max()) < tolerance


@pytest.mark.parametrize(
    "merge_bytes", [1, 1 << 20], ids=["merged in a tree", "merged at once"]
)
def test_least_squares_on_collinear_features(training, monkeypatch, merge_bytes):
    monkeypatch.setattr(arrays, "MERGE_BYTES", merge_bytes)
    x, y = make_design_matrix(300)
    x[:, 1] += 1e6
    equations = LeastSquares.scan(training(x, y).repartition(9), FEATURE_NAMES, "y")
    for alpha in (0, 0.001, 10):
        weights = brute_force.least_squares(x, y, alpha)[1]
        assert equations.ridge(alpha).weights == approx(weights, abs=1e-7)
    subset_weights = equations.ols(only=["b", "two"]).weights
    assert subset_weights[[1, 6]] == approx(
        brute_force.least_squares(x[:, [1, 6]], y)[1]
    )
    assert np.count_nonzero(subset_weights) == 2


@pytest.mark.parametrize("n", [4, 300])
def test_lasso_satisfies_kkt_conditions(training, n):
    x, y = make_design_matrix(n)
    equations = LeastSquares.scan(training(x, y), FEATURE_NAMES, "y")
    for alpha in (1e-6, 0.01, 0.3, 100):
        model = equations.lasso(alpha)
        neg_gradient = x.T @ (y - model.intercept - x @ model.weights) / n
        active = model.weights != 0
        assert neg_gradient[active] == approx(
            alpha * np.sign(model.weights[active]), abs=1e-8
        )
        assert (np.abs(neg_gradient[~active]) <= alpha + 1e-8).all()
    assert equations.lasso(100).n_zero == len(FEATURE_NAMES)


def test_fit_handles_empty_and_single_row_input(training):
    x, y = make_design_matrix(1)
    assert LeastSquares.scan(training(x, y), FEATURE_NAMES, "y").ols().intercept == y[0]
    empty_df = training(x[:0], y[:0])
    assert LeastSquares.scan(empty_df, FEATURE_NAMES, "y").lasso(1).n_zero == len(
        FEATURE_NAMES
    )
    assert fit_logistic(empty_df, FEATURE_NAMES, "y", [LogisticParams(1)]).models[
        0
    ].n_zero == len(FEATURE_NAMES)
    (model,) = fit_logistic(
        training(x, np.ones(1)), FEATURE_NAMES, "y", [LogisticParams(1)]
    ).models
    assert 30 < model.intercept < 40


def test_logistic_rejects_non_binary_labels(training):
    with pytest.raises(PySparkException, match="y must be 0 or 1"):
        fit_logistic(
            training(*make_design_matrix(5)), FEATURE_NAMES, "y", [LogisticParams(1)]
        )


def test_predict_matches_predict_all(training):
    x, y = make_design_matrix(20)
    model = LinearModel(FEATURE_NAMES, 3.0, np.arange(8.0))
    predicted = (
        training(x, y).select(model.predict(), predict_all([model])[0]).toPandas()
    )
    assert predicted.to_numpy().T == approx(np.tile(3 + x @ np.arange(8), (2, 1)))


@pytest.mark.parametrize(
    "n, warm_up_rows",
    [(12, 10**6), (3000, 10**6), (3000, 300)],
    ids=["separable", "plain", "warm"],
)
def test_logistic_converges_for_all_grid_params(training, n, warm_up_rows):
    x, score = make_design_matrix(n)
    y = (score > 1).astype(float)
    grid = [*LOGISTIC_GRID.settings.values(), *GLM_GRID.settings.values()]
    fits = fit_logistic(
        training(x, y), FEATURE_NAMES, "y", grid, warm_up_rows=warm_up_rows
    )
    assert fits.deviations == approx(x.std(axis=0, ddof=1))
    for (c, class_weight, _, ratio), model in zip(
        LOGISTIC_GRID.settings, fits.models[:60]
    ):
        sample_weight = brute_force.balanced(y) if class_weight == "balanced" else 1
        assert_stationary(
            model, x, y, sample_weight, ratio / (c * n), (1 - ratio) / (c * n), 1e-6
        )
    for (alpha, reg_param), model in zip(GLM_GRID.settings, fits.models[60:]):
        l1 = reg_param * alpha * fits.deviations
        l2 = reg_param * (1 - alpha) * fits.deviations**2
        assert_stationary(model, x, y, 1, l1, l2, 1e-6)
    assert n < 100 or fits.passes < 10


def test_logistic_matches_mllib(training):
    x, score = make_design_matrix(500)
    df = training(x[:, :3], (score > 1).astype(float))
    weighted_df = df.withColumns(
        {"v": array_to_vector("features"), "w": balanced_class_weight(df, "y")}
    )
    expected = LogisticRegression(
        featuresCol="v",
        labelCol="y",
        weightCol="w",
        regParam=1 / (0.1 * 500),
        elasticNetParam=0.5,
        standardization=False,
        tol=1e-10,
    ).fit(weighted_df)
    (actual,) = fit_logistic(
        df, FEATURE_NAMES[:3], "y", [LogisticParams.from_c(0.1, 0.5, True)]
    ).models
    assert [actual.intercept, *actual.weights] == approx(
        [expected.intercept, *expected.coefficients], 1e-4
    )


@pytest.mark.parametrize(
    "common_levels", [100, 5], ids=["no links", "linked rare levels"]
)
def test_factor_models_match_dense_one_hot_fit(spark, common_levels):
    rng, n = np.random.default_rng(0), 900
    pdf = pd.DataFrame({"x": rng.normal(size=n)})
    for name, cardinality in {"few": 3, "some": 12, "many": 60}.items():
        pdf[name] = np.where(
            rng.random(n) < 1 / 3, 0, rng.choice(cardinality, n)
        ).astype(str)
    x = pd.get_dummies(pdf).to_numpy(float)
    y = 50 + x @ rng.normal(size=x.shape[1]) + rng.normal(size=n)
    df = spark.createDataFrame(pdf.assign(y=y, id=range(n)))
    penalties, factors = [0.01, 0.0], list(pdf)[1:]
    models = fit_factor_models(
        df, ["x"], factors, "y", penalties, common_levels, tolerance=1e-6
    )
    assert models.n_features == x.shape[1]
    predicted = np.array(
        [values for _, values in rows(models.transform(df), "id", "predictions")]
    )
    for penalty, actual in zip(penalties, predicted.T):
        intercept, weights = brute_force.least_squares(x, y, penalty * n)
        assert np.sqrt(np.mean((actual - intercept - x @ weights) ** 2)) < 1e-5


def test_factor_models_with_nested_high_cardinality_factors(spark):
    rng, n = np.random.default_rng(1), 9000
    trim = np.where(rng.random(n) < 1 / 3, 0, rng.choice(2000, n))
    pdf = pd.DataFrame(
        {"model": trim // 4, "generation": trim // 2, "trim": trim}
    ).astype(str)
    pdf = pdf.assign(town=rng.choice(400, n).astype(str), x=rng.normal(size=n))
    x = pd.get_dummies(pdf).to_numpy(float)
    assert x.shape[1] > 1.5 * MAX_COMMON_LEVELS
    x -= x.mean(axis=0)
    y = 50 + x @ rng.normal(size=x.shape[1]) + rng.normal(size=n)
    df = spark.createDataFrame(pdf.assign(y=y, id=range(n)))
    models = fit_factor_models(df, ["x"], list(pdf)[:4], "y", [0.001, 0.0])
    predicted = np.array(
        [values for _, values in rows(models.transform(df), "id", "predictions")]
    )

    gram = x.T @ x
    for ridge, actual in zip([0.001 * n, 1e-7], predicted.T):
        expected = y.mean() + x @ np.linalg.solve(
            gram + ridge * np.eye(len(gram)), x.T @ y
        )
        assert np.sqrt(np.mean((actual - expected) ** 2)) < 0.01 * y.std()


def test_factor_model_handles_empty_input(table):
    df = table("x double, c string, d string, y double", [(1, "a", "b", 2)])
    models = fit_factor_models(df.limit(0), ["x"], ["c", "d"], "y", [0.1])
    assert rows(models.transform(df), "predictions", "unseen_levels") == [([0], 2)]


def test_unconverged_fit_raises(training, table):
    x, score = make_design_matrix(200)
    with pytest.raises(ConvergenceError, match="1 logistic fits are unfinished"):
        fit_logistic(
            training(x, 1.0 * (score > 1)),
            FEATURE_NAMES,
            "y",
            [LogisticParams(0)],
            max_passes=1,
        )
    df = table(
        "c string, d string, y double", [(str(i % 5), str(i % 7), i) for i in range(20)]
    )
    with pytest.raises(ConvergenceError, match="factor fit is unfinished"):
        fit_factor_models(df, [], ["c", "d"], "y", [0.0], common_levels=1, max_steps=1)


def test_grouped_fits_return_minimum_norm_solution_for_collinear_features(spark):
    rng, n = np.random.default_rng(2), 200
    level = rng.choice(4, n)
    pdf = pd.DataFrame(
        {"free": rng.normal(size=n), "tied": 2000.0 + level**2, "fixed": 0.3}
    )
    x_numeric = pdf.to_numpy()
    y = 3.0 * level + rng.normal(size=n)
    df = spark.createDataFrame(pdf.assign(level=level.astype(str), y=y))
    moments = GroupedMoments.scan(
        df, "level", {"free": 0.0, "tied": 2001.0, "fixed": 0.1}, "y"
    )
    for fit, encoded in [
        (moments.fit_as_indicators("true"), np.eye(4)),
        (moments.fit_as_number("n / 7", 0.0), np.bincount(level)[:, None] / 7),
    ]:
        intercept, weights = brute_force.least_squares(
            np.hstack([x_numeric, encoded[level]]), y
        )
        effects = [
            effect for _, effect in rows(moments.levels.selectExpr("level", fit.effect))
        ]
        assert fit.weights == approx(weights[:3], abs=1e-9)
        assert effects == approx(intercept + encoded @ weights[3:])
        assert fit.default_effect == approx(intercept)


def test_argsort_is_stable_with_nulls_last():
    assert argsort_best_first([None, 0.2, 0.7, 0.7], highest=True) == [2, 3, 1, 0]
    assert argsort_best_first([3, None, 1, 1]) == [2, 3, 0, 1]


def make_small_bundle(model_threshold):
    model = LinearModel(["x"], 0.0, np.array([1.0]))
    thresholds = {"own": model_threshold, "shared": None}
    classifiers = {
        name: Classifier(model, value, 0.5) for name, value in thresholds.items()
    }
    return ModelBundle(
        FeatureLayout([Feature("x", "numeric", "x", fill_value=0.0)]), classifiers
    )


def test_probability_at_threshold_predicts_positive(table):
    df = table("x double", [(0,), (-1e6,)])
    assert rows(make_small_bundle(0.6).score(df, ["x"]).drop("threshold")) == [
        ("own", -1e6, 0, 1, 0),
        ("own", 0, 0, 0.5, 0.5),
        ("shared", -1e6, 0, 1, 0),
        ("shared", 0, 1, 0.5, 0.5),
    ]
    assert make_small_bundle(0.6).score(df, [], "own").count() == 2
    with pytest.raises(ValueError, match="unknown model 'other'"):
        make_small_bundle(0.6).score(df, [], "other")


def test_load_bundle_returns_latest_complete_version(spark, tmp_path):
    with pytest.raises(MissingInputError):
        load_bundle(spark, str(tmp_path))
    save_bundle(spark, make_small_bundle(0.1), str(tmp_path))
    save_bundle(spark, make_small_bundle(0.2), str(tmp_path))
    (tmp_path / "v000003" / "saved_models.parquet").mkdir(parents=True)
    loaded = load_bundle(spark, str(tmp_path))
    assert loaded.classifiers["own"].threshold == 0.2
    assert loaded.layout.features == make_small_bundle(0.2).layout.features
