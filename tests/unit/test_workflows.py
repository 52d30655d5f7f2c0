"""Test workflow invariants on tables small enough to verify by hand."""

import json

import numpy as np
import pytest

from tabwright.errors import ValidationError
from tabwright.features.persistence import load_preprocessor
from tabwright.models.bundle import load_bundle
from tabwright.plans.census import queries as census
from tabwright.plans.census.preparation import preprocessing_stages
from tabwright.plans.census.records import RAW_COLUMNS, NUMERIC
from tabwright.plans.dense.queries import dense_knn_classify
from tabwright.plans.listing import queries as listing
from tabwright.plans.listing.adverts import COLUMN_TYPES
from tabwright.plans.loan import queries as loan
from tabwright.plans.loan.scoring import require_valid_scores, score_applications
from tests.support import assert_same_table, read_report, rows


@pytest.fixture
def write_table(table, tmp_path):
    """Return a function that writes a Parquet table and returns its data directory."""

    def write(name, schema, records, folder="data"):
        table(schema, records).coalesce(1).write.parquet(
            str(tmp_path / folder / f"{name}.parquet")
        )
        return str(tmp_path / folder)

    return write


@pytest.fixture
def write_census(write_table):
    """Return a function that writes 60 fixed dev records and 10 test records that vary by `seed`."""

    def generate_fields(rng):
        values = [
            rng.integers(50 if name in NUMERIC else 3) for name in RAW_COLUMNS[:-1]
        ]
        return [f" {value}" for value in values] + [rng.choice([" >50K", " <=50K"])]

    def write(seed):
        dev_rng = np.random.default_rng(0)
        test_rng = np.random.default_rng(seed)
        records = [(key, "dev", *generate_fields(dev_rng)) for key in range(60)]
        records += [(key, "test", *generate_fields(test_rng)) for key in range(60, 70)]
        schema = ", ".join(
            ["record_id long", *[f"{c} string" for c in ("file_role", *RAW_COLUMNS)]]
        )
        return write_table("census_records", schema, records, f"census-{seed}")

    return write


def test_knn_sweep_has_no_test_set_leakage(spark, write_census):
    assert rows(census.knn_sweep(spark, write_census(1))) == rows(
        census.knn_sweep(spark, write_census(2))
    )


def test_saved_census_preprocessor_reproduces_feature_matrix(
    spark, write_census, tmp_path
):
    data_dir = write_census(1)
    matrix_df = census.census_feature_matrix(spark, data_dir, tmp_path / "out")
    preprocessor = load_preprocessor(spark, str(tmp_path / "out" / "preprocessor"))
    assert preprocessor.feature_names[5:8] == [
        "hours_per_week",
        "native_country_te",
        "workclass_0",
    ]
    result_df = preprocessor.transform(census.census_clean(spark, data_dir)).select(
        "record_id", "features"
    )
    assert_same_table(result_df, matrix_df.select("record_id", "features").toArrow())


def test_census_overview_and_target_encoding_write_reports(
    spark, write_census, tmp_path
):
    data_dir = write_census(1)
    census.census_overview(spark, data_dir, tmp_path)
    assert json.loads((tmp_path / "column_types.json").read_text())["age"] == "double"
    assert sorted(read_report(tmp_path / "preview").record_id) == [
        *range(5),
        *range(60, 65),
    ]
    census.census_target_encode(spark, data_dir, tmp_path)
    assert list(read_report(tmp_path / "country_encodings").is_fallback) == [
        False
    ] * 3 + [True]


def test_rejects_unknown_country_encoding_strategy():
    with pytest.raises(ValueError, match="unknown strategy 'hashing'"):
        preprocessing_stages("hashing")


def test_only_complete_finite_vectors_are_classified(spark, write_table):
    vectors = [[0, 0], [0, 1], [9, 9], [0], [0, None], [0, float("nan")], None]
    records = zip(range(7), vectors, [4, 7, None, 1, 1, 1, 1])
    data_dir = write_table(
        "embeddings", "vec_id long, embedding array<float>, label int", records
    )
    result_df = dense_knn_classify(spark, data_dir, width=2)
    assert rows(result_df.drop("nearest_distance")) == [
        (0, 4, 7, 1),
        (1, 7, 4, 1),
        (2, None, 4, 1),
    ]


def test_listing_dedup_keeps_distinct_prices_and_ols_predicts_mean(
    spark, write_table, tmp_path
):
    schema = ", ".join(
        ["listing_id long", *[" ".join(item) for item in COLUMN_TYPES.items()]]
    )
    records = [
        (key, "a", "m", None, 2000, 1, 1, "f", "c", "p", key // 2) for key in range(200)
    ]
    data_dir = write_table("listings", schema, records)
    assert listing.listing_dedup(spark, data_dir, tmp_path).count() == 100
    assert json.loads((tmp_path / "duplicates.json").read_text())["dropped"] == 100
    fitted = listing.listing_ols_regression(spark, data_dir).toPandas()
    np.testing.assert_allclose(
        fitted.prediction, fitted[fitted.split_name == "train"].price.mean()
    )


def test_incomplete_custom_bundle_scores_every_row(spark, table, write_table):
    write_table(
        "saved_features",
        "feature string, ordinal int, kind string, input_column string, level_name string,"
        " fill_value double, center double, spread double",
        [
            ("bank", 2, "target", "bank", None, 0.25, 100, 100),
            ("amount", 2, "numeric", "gr_appv", None, 7, 1, 2),
            ("unheard of", 1, "numeric", "nowhere", None, None, 0, 1),
        ],
    )
    levels = [("bank", "MISSING", 0.5), ("city", "B", 9)]
    write_table(
        "saved_levels", "input_column string, level_name string, encoded double", levels
    )
    data_dir = write_table(
        "loan_holdout", "row_id long, bank string", [(1, None), (2, "B")]
    )
    features_df = loan.loan_apply_saved_state(spark, data_dir)
    assert rows(features_df) == [(1, [0, 3, 0.5]), (2, [0, 3, 0.25])]
    write_table(
        "saved_models",
        "model_name string, intercept double, own_threshold double, shared_threshold double,"
        " coefficients array<struct<feature: string, weight: double>>",
        [
            (
                "m",
                -1,
                None,
                0.5,
                [("bank", 1), ("bank", 1), ("amount", None), ("other", 5), None],
            )
        ],
    )
    assert rows(loan.loan_batch_score(spark, data_dir), "row_id", "label") == [
        (1, 1),
        (2, 0),
    ]
    with pytest.raises(ValidationError, match="mis_status must not be present"):
        score_applications(
            load_bundle(spark, data_dir), table("mis_status int", []), []
        )


def test_rejects_invalid_scores(table):
    schema = "model_name string, label int, probability_0 double, probability_1 double"
    with pytest.raises(
        ValidationError, match="a: probability_sum is off by 1; b: no rows"
    ):
        require_valid_scores(table(schema, [("a", 1, 0.5, 0.6)]), 1, ["a", "b"])
