"""Test operators on small inputs against hand-computed expected values."""

import math

from pyspark.sql import functions as F
from pytest import approx

from tabwright.evaluation.regression import residual_bins
from tabwright.features.matrix import FeatureMatrix
from tabwright.features.vectorizers import Vectorizer
from tabwright.operators.audits import measure_encoding_leakage, unseen_levels
from tabwright.operators.profiling import class_distribution
from tabwright.plans.listing.preparation import CarFeatureEstimator
from tests.support import rows

CAR_SCHEMA = "prod_year long, mileage long, vol_engine long"
LOANS = [
    ("train", "A", 1),
    ("train", "A", 0),
    ("train", None, 0),
    ("train", None, 0),
    ("validation", "A", 1),
    ("validation", "B", 1),
    ("validation", "B", 1),
    ("test", None, 0),
]


def test_car_features(table):
    model = CarFeatureEstimator().fit(
        table(CAR_SCHEMA, [(2010, 100, 1000), (2020, 300, 2000)])
    )
    input_df = table(
        CAR_SCHEMA, [(2016, 50_000, 1600), (2023, -1, 0), (None, None, None)]
    )
    columns = (
        "car_age",
        "log_mileage",
        "engine_liters",
        "age_x_liters",
        "mileage_per_year",
    )
    assert rows(model.transform(input_df), *columns) == [
        (0, 0, 0, 0, -1),
        approx((4, math.log(50_001), 1.6, 6.4, 10_000)),
        approx((5, math.log(201), 1.5, 7.5, 200 / 6)),
    ]


def test_class_distribution(table):
    labels = [("dev", "low")] * 3 + [("dev", "high"), ("test", "low"), ("test", None)]
    df = table("role string, label string", labels)
    assert rows(class_distribution(df, "label", ["role"])) == [
        ("dev", "high", 1, 25, 0.75),
        ("dev", "low", 3, 75, 0.75),
        ("test", None, 1, 50, 0.5),
        ("test", "low", 1, 50, 0.5),
    ]


def test_unseen_levels(table):
    loans_df = table("split_name string, bank string, y int", LOANS)
    assert rows(
        unseen_levels(loans_df, ["bank"], ["validation", "test", "new"], "MISSING")
    ) == [
        ("new", "bank", 0, 0, 0, 0, None),
        ("test", "bank", 1, 1, 0, 0, 0),
        ("validation", "bank", 3, 2, 2, 1, 2 / 3),
    ]


def test_encoding_leakage(table):
    loans_df = table("split_name string, bank string, y int", LOANS)
    # The prior default rate is 1/4 in training and 1/2 overall, with a smoothing weight of 2 rows.
    diff_a = 3 / 5 - 1.5 / 4
    diff_b = 3 / 4 - 1 / 4
    diff_missing = 1 / 5 - 0.5 / 4
    ((name, *metrics),) = rows(
        measure_encoding_leakage(loans_df, ["bank"], "y", 2.0, "MISSING")
    )
    assert name == "bank"
    assert metrics == approx(
        [
            3,
            1,
            (diff_a + diff_b + diff_missing) / 3,
            diff_b,
            (diff_a + 2 * diff_b + diff_missing) / 4,
        ]
    )


def test_residual_bins(table):
    pairs = [(1, 0), (6, 1), (2, 2), (5, 7), (8, 8), (None, 100), (3, None)]
    assert rows(
        residual_bins(table("actual double, predicted double", pairs), [], bins=4)
    ) == [
        (0, 2, 0.5, 3.5, 3, 2),
        (1, 1, 2, 2, 0, 0),
        (3, 2, 7.5, 6.5, -1, 1),
    ]


def test_stored_matrix_reads_only_requested_split_partition(table):
    loans_df = table("split_name string, bank string, y int", LOANS)
    matrix = FeatureMatrix.learn(loans_df, [Vectorizer(["y"])], ["split_name"]).stored()
    files = rows(matrix.validation.select(F.input_file_name()))
    assert len(files) == 3 and all(
        "/split_name=validation/" in path for (path,) in files
    )
