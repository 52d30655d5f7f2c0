import math

import pytest
from pyspark.sql import functions as F

from tabwright.functions import codes, hashing, names, numbers, text, vectors
from tabwright.plans.loan.preparation import LoanFeatureTransformer
from tests.support import physical_plan

INF, NAN = math.inf, math.nan


@pytest.fixture
def check(table):
    """Return a helper that asserts a column function maps each key of `cases` to its value."""

    def assert_cases(column_fn, dtype, cases):
        df = table(f"x {dtype}", [(value,) for value in cases])
        assert [row[0] for row in df.select(column_fn(df.x)).collect()] == [
            *cases.values()
        ]

    return assert_cases


def test_strip_removes_only_leading_and_trailing_unicode_whitespace(check):
    padded = "\N{IDEOGRAPHIC SPACE}\t a  b\N{NO-BREAK SPACE}\r\n"
    check(text.strip, "string", {padded: "a  b", " ": "", "é": "é", None: None})


def test_parse_number_accepts_only_finite_decimals(check):
    valid = {"+40": 40, "040": 40, "4e1": 40, "40.": 40, "-.5": -0.5, " 7 ": 7}
    invalid = [
        "?",
        "",
        "1d",
        "1f",
        "0x1p3",
        "NaN",
        "Infinity",
        "1e999",
        "1 0",
        "4\n",
        "٤",
        ".",
        None,
    ]
    check(text.parse_number, "string", valid | dict.fromkeys(invalid))


def test_integer_parsing_preserves_precision(check):
    cases = {"12": 12, "12.0": 12, "1.2e1": 12, "12.5": None, "1e30": None, "x": None}
    check(text.parse_whole_number, "string", cases | {str(2**63 - 1): 2**63 - 1})
    check(text.parse_integer, "string", {"-3": -3, "3.0": None, str(2**63): None})


def test_null_markers_require_exact_match(check):
    check(
        text.markers_to_null, "string", {"NA": None, "": None, " NA": " NA", "na": "na"}
    )


def test_binarize_label_ignores_periods_and_never_returns_null(check):
    cases = {" >50K.": 1, ">.50K .": 1, ">50k": 0, "<=50K": 0, None: 0}
    check(lambda x: text.binarize_label(x, ">50K"), "string", cases)


def test_normalizes_yes_no_flags(check):
    cases = {" y ": "Y", "1": "Y", "0": "N", "T": "OTHER", "": "OTHER", None: "MISSING"}
    check(codes.normalize_yes_no, "string", cases)


def test_unmapped_codes_fall_back_to_default(check):
    cases = {1.0: "one", 1.5: "?", None: "?"}
    check(lambda x: codes.decode_codes(x, {1: "one"}, "?"), "double", cases)


def test_numeric_functions_propagate_nulls(check):
    check(
        lambda x: numbers.clip(x, 0.0, 1.0),
        "double",
        {-1.0: 0, 0.5: 0.5, 2.0: 1, None: None},
    )
    check(
        lambda x: numbers.safe_ratio(F.lit(6), x),
        "double",
        {2.0: 2, -1.0: None, None: None},
    )
    check(numbers.finite_or_null, "double", {1.0: 1, NAN: None, INF: None, -INF: None})


def test_buckets_are_right_closed(check):
    check(
        lambda x: numbers.bucketize(x, [10, 20]),
        "double",
        {-5: 0, 10: 0, 10.5: 1, 21: 2},
    )


def test_last_bin_includes_upper_bound(check):
    cases = {0: 0, 2.5: 1, 9.9: 3, 10: 3, None: None}
    check(lambda x: numbers.equal_width_bin(x, F.lit(0), F.lit(10), 4), "double", cases)
    check(lambda x: numbers.equal_width_bin(x, x, x, 4), "double", {3: 0})


def test_sigmoid_handles_extreme_values(check):
    check(numbers.sigmoid, "double", {-1e300: 0, 0: 0.5, 1e300: 1})


def test_sql_literals_round_trip(spark):
    level = "it's \\ `odd` ${env:HOME} é\n"
    values = [0.1, -1e-300, 1e22, INF, None]
    literals = [names.sql_string_literal(level), *map(names.sql_number, values)]
    assert list(spark.range(1).selectExpr(*literals).first()) == [level, *values]


def test_fingerprint_distinguishes_nulls_and_column_positions(table):
    records = [
        ("a", None, 0.0),
        ("a", None, -0.0),
        (None, "a", 0.0),
        ("a", "null", 0.0),
    ]
    df = table("a string, b string, c double", records)
    hashes = [
        bytes(h) for (h,) in df.select(hashing.fingerprint(df, df.columns)).collect()
    ]
    assert hashes[0] == hashes[1] and len(set(hashes)) == 3


def test_vector_expressions(check):
    check(
        lambda x: vectors.weighted_sum("x", [2, -1], 0.5),
        "array<double>",
        {(3, 4): 2.5},
    )
    mixed = {(1, non_finite): 1 for non_finite in (None, NAN, INF, -INF)}
    check(
        vectors.count_non_finite,
        "array<double>",
        {(): 0, (1, 2): 0, (None, NAN): 2} | mixed,
    )


def test_vector_literal_is_constant_folded(spark):
    assert "json" not in physical_plan(
        spark.range(2).withColumn("v", vectors.vector_literal([1]))
    )


def test_large_sql_expr_skips_whole_stage_codegen(spark):
    assert physical_plan(spark.range(2).select(F.expr("id + 1"))).startswith(
        "*(1) Project"
    )
    assert physical_plan(
        spark.range(2).select(vectors.large_sql_expr("id"))
    ).startswith("Project")


def test_loan_feature_edge_cases(table):
    loans_df = table(
        "gr_appv double, guar_appv double, no_emp long, naics long,"
        " state string, bank_state string",
        [
            (None, 5.0, None, None, None, None),
            (-1.0, 5.0, -1, -5, "tx", "TX"),
            (50_000.0, 90_000.0, 50, 9999, "TX ", "TX"),
            (1_000_001.0, 0.0, 49, 722110, "TX", None),
        ],
    )
    result = LoanFeatureTransformer().transform(loans_df).toArrow().to_pydict()
    assert result["guarantee_ratio"] == [None, None, 1, 0]
    assert result["bank_exposure_amt"] == [None, 0, 0, 1_000_001]
    assert result["log_gross_appv"][:2] == [None, 0]
    assert result["appv_per_employee"][:2] == [None, None]
    assert result["naics_sector"] == ["UNK", "-1", "UNK", "72"]
    assert result["same_state_lender"] == [0, 1, 0, 0]
    assert result["is_large_employer"] == [0, 0, 1, 0]
    assert result["appv_size_bucket"] == [0, 0, 0, 4]
    assert set(result["total_jobs"]) == {0} and set(result["low_doc"]) == {"MISSING"}
