import numpy as np
import pytest
from pyspark.ml import Pipeline
from pytest import approx

from tabwright.errors import TooLargeError
from tabwright.features import levels
from tabwright.features.encoding import (
    CountEncoder,
    FrequencyEncoder,
    OneHotLevelIndexer,
    RareLevelGrouper,
    TargetEncoder,
)
from tabwright.features.imputation import MedianImputer, ModeImputer
from tabwright.features.layout import Feature, FeatureLayout
from tabwright.features.matrix import FeatureMatrix
from tabwright.features.persistence import load_preprocessor, save_preprocessor
from tabwright.features.scaling import ImputingStandardizer, Standardizer
from tabwright.features.together import SharedScanEstimator
from tabwright.features.vectorizers import AutoVectorizer, Vectorizer
from tabwright.operators import lookup
from tests.support import assert_same_table, rows

SCHEMA = (
    "id int, split_name string, y double, `x.1` double, `the kind` string, town string"
)
TRAIN_ROWS = [
    (i, "train", i % 2, i or None, "a'b"[i % 3], f"town {i % 20}") for i in range(40)
]


def declared_stages():
    estimators = [MedianImputer(["x.1"]), TargetEncoder({"town": "town.mean"}, "y")]
    return [
        ModeImputer(["the kind"]),
        Vectorizer(["x.1", "town.mean"], ["the kind"], estimators),
    ]


def inferred_stages():
    return [AutoVectorizer(["x.1", "the kind", "town"], "y")]


def learn(df, make_stages):
    return FeatureMatrix.learn(df, make_stages(), ["id", "split_name"])


def test_median_imputation_then_standardization(table):
    df = table(
        "x double, same int, none double", [(x, 7, None) for x in (1, 2, 3, 10, None)]
    )
    assert MedianImputer(df.columns).fit(df).values == {"x": 2.5, "same": 7, "none": 0}
    pipeline = Pipeline(
        stages=[MedianImputer(df.columns), Standardizer(df.columns, ddof=1)]
    )
    result = pipeline.fit(df).transform(df).toPandas()
    assert (result.x.mean(), result.x.std()) == approx((0, 1))
    assert not result[["same", "none"]].to_numpy().any()
    fused = ImputingStandardizer(df.columns, ddof=1).fit(df).transform(df).toPandas()
    assert fused.to_numpy() == approx(result.to_numpy())


def test_large_constant_is_centred_but_not_scaled(spark):
    df = spark.range(0, 1234, 1, 23).selectExpr("123456789.123D AS x", "0 AS y")
    assert Standardizer(["x"]).fit(df).scales == {"x": (123456789.123, 1)}
    assert AutoVectorizer(["x"], "y").fit(df).features[0][-2:] == (123456789.123, 1)


def test_mode_imputer_ignores_nulls_and_breaks_ties_by_lowest_value(table):
    records = zip(["b", "a", "b", "a", None], [None] * 5, [None, None, None, None, ""])
    df = table("tied string, none string, blank string", records)
    modes = ModeImputer(df.columns).fit(df).values
    assert modes == {"tied": "a", "none": "Unknown", "blank": ""}


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_categorical_encoders(table, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", broadcast_bytes)
    train_df = table(
        "c string, y int", [("a", 1), ("a", 2), ("a", 3), ("b", 10), ("b", 20)]
    )
    encoders = [
        TargetEncoder({"c": "mean"}, "y"),
        TargetEncoder({"c": "smoothed"}, "y", smoothing=10),
        FrequencyEncoder({"c": "share"}),
        CountEncoder({"c": "rows"}),
        RareLevelGrouper({"c": "group"}, min_rows=3),
        OneHotLevelIndexer({"c": "position"}),
    ]
    test_df = table("c string", [("a",), ("b",), ("z",), (None,)])
    assert rows(SharedScanEstimator(encoders).fit(train_df).transform(test_df)) == [
        (None, 7.2, 7.2, 0, 0, "__RARE__", None),
        ("a", 2, 6, 0.6, 3, "a", 0),
        ("b", 15, 8.5, 0.4, 2, "__RARE__", 1),
        ("z", 7.2, 7.2, 0, 0, "__RARE__", None),
    ]


def test_role_inference_excludes_nulls_from_cardinality(table):
    records = [(0, i, str(i % 15), str(i)) for i in range(16)] + [(1, 0, None, None)]
    train_df = table("y int, code int, fifteen string, sixteen string", records)
    assert AutoVectorizer(train_df.columns[1:], "y").roles(train_df) == [
        ("code", "numeric", None),
        ("fifteen", "one_hot", 15),
        ("sixteen", "target", 16),
    ]
    overridden = AutoVectorizer(["code"], "y", as_categories=["code"])
    assert overridden.fit(train_df).names == ["code__te"]


def test_layout_fills_missing_columns_and_zeroes_non_finite_values(table):
    layout = FeatureLayout(
        [
            Feature("absent", "numeric", "absent", fill_value=5, center=1, spread=2),
            Feature("no fill", "numeric", "absent"),
            Feature("is missing", "one_hot", "gone", "MISSING"),
            Feature("overflow", "numeric", "x", spread=1e-300),
            Feature("no spread", "numeric", "x", spread=0),
            Feature("no center", "numeric", "x", center=None),
        ],
        missing_level="MISSING",
    )
    assert rows(layout.transform(table("x double", [(1e300,)]))) == [
        (1e300, [2, 0, 1, 0, 0, 0])
    ]


def test_one_hot_encodes_high_cardinality_column(spark):
    train_df = spark.range(12_000).selectExpr(
        "id", "lpad(id, 5, '0') AS town", "id % 2 AS side"
    )
    fitted = Vectorizer([], ["town", "side"]).fit(train_df)
    test_df = train_df.filter("id IN (7, 8)").replace("00008", "?")
    known, unseen = (vector for *_, vector in rows(fitted.transform(test_df)))
    assert len(known) == len(unseen) == 12_002
    assert {i: value for i, value in enumerate(known) if value} == {7: 1, 12_001: 1}
    assert {i: value for i, value in enumerate(unseen) if value} == {12_000: 1}


def test_category_codes_match_across_numeric_types(table):
    records = [(1, 1, 1), (1, 1, 1), (0, 2.5, 2e9), (0, 0, -0.0)]
    train_df = table("y int, few double, code double", records)
    layout = AutoVectorizer(
        ["few", "code"],
        "y",
        smoothing=0,
        as_categories=["few"],
        as_target_encoded=["code"],
    ).fit(train_df)
    assert layout.names == ["few__0", "few__1", "few__2.5", "code__te"]
    test_df = table("few long, code long", [(0, 0), (1, 1), (2, 2 * 10**9), (3, 3)])
    assert [vector for *_, vector in rows(layout.transform(test_df))] == [
        [1, 0, 0, 0],
        [0, 1, 0, 1],
        [0, 0, 0, 0],
        [0, 0, 0, 0.5],
    ]


def test_vectorizer_rejects_too_many_dense_levels(table, monkeypatch):
    monkeypatch.setattr(levels, "MAX_DENSE_LEVELS", 10)
    with pytest.raises(TooLargeError):
        Vectorizer([], ["town"]).fit(table(SCHEMA, TRAIN_ROWS))


@pytest.mark.parametrize("stages", [declared_stages, inferred_stages])
class TestMatrix:
    def test_holdout_rows_do_not_leak_into_fit(self, table, stages):
        holdout = [
            (98, "test", 1e6, 1e9, "new", "new"),
            (99, "validation", 1, None, None, None),
        ]
        train_only = learn(table(SCHEMA, TRAIN_ROWS), stages)
        with_holdout = learn(table(SCHEMA, holdout + TRAIN_ROWS[::-1]), stages)
        assert with_holdout.names == train_only.names
        assert_same_table(with_holdout.train, train_only.rows.toArrow())
        vectors = np.array(
            [vector for (vector,) in rows(with_holdout.rows, "features")]
        )
        assert vectors.shape == (42, 5) and np.isfinite(vectors).all()

    def test_preprocessor_save_load_round_trip(self, spark, table, stages, tmp_path):
        df = table(SCHEMA, TRAIN_ROWS)
        fitted = learn(df, stages).preprocessor
        save_preprocessor(spark, fitted, str(tmp_path))
        loaded = load_preprocessor(spark, str(tmp_path))
        assert loaded.feature_names == fitted.feature_names
        assert rows(loaded.transform(df)) == rows(fitted.transform(df))

    def test_empty_train_split(self, table, stages):
        matrix = learn(table(SCHEMA, [(1, "test", 1, 4, "a", "b")]), stages)
        assert matrix.rows.first().features[0] == 4
