import pytest
from pyspark.sql import functions as F
from pytest import approx

from tabwright.errors import ValidationError
from tabwright.operators import audits, profiling, sketches
from tabwright.operators.cleaning import data_columns, drop_duplicate_rows
from tabwright.operators.profiling import QualityRule
from tabwright.operators.reshaping import add_row_index
from tabwright.operators.validation import (
    matrix_checks,
    require_valid_matrix,
    score_checks,
    validate_schema,
)
from tests.support import rows


@pytest.mark.parametrize(
    "values, expected",
    [([1, 2, 3, 10], approx(1.763633)), ([5, 5, 5], 0), ([1, 2], None)],
)
def test_skewness(table, values, expected):
    df = table("x double", [(value,) for value in values])
    assert df.agg(profiling.adjusted_skewness(df.x)).first()[0] == expected


def test_histogram_handles_constant_and_all_null_columns(table):
    scales = {"x": F.col("x"), "log": F.log1p("x")}
    histogram_df = profiling.histogram(
        table("x double", [(-3,), (-3,), (None,)]), scales, 2
    )
    assert rows(histogram_df) == [("x", 0, -3.5, -3, 0), ("x", 1, -3, -2.5, 2)]


def test_empty_table_profiles_include_every_column(table):
    empty_df = table("x double, c string", [])
    assert rows(profiling.cardinality(empty_df, ["c"])) == [("c", 0, 0)]
    assert rows(sketches.approx_cardinality(empty_df, ["c"])) == [("c", 0, 0)]
    assert rows(sketches.approx_quartiles(empty_df, ["x"])) == [
        ("x", 0, None, None, None)
    ]
    assert rows(profiling.numeric_summary(empty_df, ["x"])) == [
        ("x", 0, 0, *[None] * 7)
    ]
    assert rows(profiling.quality_summary(empty_df, ["x"], ["c"])) == [
        ("c", "category", 0, 0, None, None, None),
        ("x", "numeric", 0, 0, None, None, None),
    ]
    assert profiling.missingness(empty_df, ["x"]).isEmpty()


def test_cardinality_counts_empty_strings_but_not_nulls(table):
    df = table("blank string, nothing string", [("", None), (None, None)])
    expected = [("blank", 1, 1), ("nothing", 0, 2)]
    assert rows(profiling.cardinality(df, df.columns)) == expected
    assert rows(sketches.approx_cardinality(df, df.columns)) == expected


def test_approx_quartiles_have_low_rank_error_on_large_input(spark):
    ((_, n, *estimates),) = rows(
        sketches.approx_quartiles(spark.range(0, 10**6, 1, 200), ["id"])
    )
    assert n == 10**6 and estimates == approx([250_000, 500_000, 750_000], abs=1000)


def test_approx_cardinality_ignores_duplicates(spark):
    unique_df = spark.range(0, 100_000, 1, 1)
    duplicated_df = unique_df.union(unique_df).orderBy(F.desc("id")).repartition(5)
    estimates = [
        rows(sketches.approx_cardinality(df, ["id"]))
        for df in (unique_df, duplicated_df)
    ]
    assert estimates[0] == estimates[1] == [("id", approx(100_000, rel=0.03), 0)]


def test_quality_report_skips_rules_for_missing_columns(table):
    rules = [
        QualityRule("negative", "x < 0", ("x",)),
        QualityRule("elsewhere", "z < 0", ("z",)),
    ]
    df = table("x double, y double", [(-1, 1), (None, 1), (2, None), (3, 0)])
    assert rows(profiling.quality_report(df, "y", rules)) == [
        ("rule", "negative", 1, 25),
        ("size", "columns", 2, None),
        ("size", "rows", 4, None),
        ("target", "0", 1, 25),
        ("target", "1", 2, 50),
        ("target", "null", 1, 25),
    ]
    assert rows(profiling.quality_report(df.limit(0), "y", rules), "n", "pct") == [
        (0, None),
        (0, None),
        (2, None),
    ]


def test_deduplication_keeps_lowest_composite_key(table):
    df = table(
        "file int, `a.b` string, line int", [(2, None, 1), (1, None, 9), (1, "x", 2)]
    )
    assert rows(drop_duplicate_rows(df, ["file", "line"])) == [
        (1, None, 9, 2),
        (1, "x", 2, 1),
    ]


def test_data_columns_excludes_index_columns(table):
    assert data_columns(
        table("id int, index int, `Unnamed: 0` int, x int", []), "id"
    ) == ["x"]


def test_row_index_is_contiguous_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.enabled": "false"})
    indexed_df = add_row_index(
        spark.range(1000).repartition(3), [F.desc("id")], "place"
    )
    assert indexed_df.rdd.getNumPartitions() > 1
    assert rows(indexed_df) == [(key, 999 - key) for key in range(1000)]


def test_validate_schema_reports_all_errors(table):
    with pytest.raises(
        ValidationError, match="b is absent; a is not numeric; y must not be"
    ):
        validate_schema(
            table("a string, y int", []), ["b"], numeric=["a"], forbidden=["y"]
        )


def test_score_checks_count_violations(table):
    scores_df = table(
        "label int, probability_0 double, probability_1 double",
        [(1, 0.2, 0.8), (None, 0.5, 0.6), (2, None, 0.5)],
    )
    assert rows(score_checks(scores_df, expected_rows=4), "check_name", "observed") == [
        ("labels", 2),
        ("probabilities_present", 1),
        ("probability_sum", 1),
        ("row_count", -1),
    ]


def test_invalid_matrix_is_reported_and_rejected(table):
    matrix_df = table(
        "split_name string, features array<double>",
        [("train", [1, 2]), ("test", [1]), ("validation", [None, float("nan")])],
    ).withMetadata("features", {"feature_names": ["a", "b"]})
    checks_df = matrix_checks(matrix_df, ["a", "b"])
    assert rows(checks_df, "split_name", "same_columns", "n_missing") == [
        ("test", False, 0),
        ("train", True, 0),
        ("validation", True, 2),
    ]
    assert rows(matrix_checks(matrix_df, ["b", "a"]), "same_columns") == [(False,)] * 3
    with pytest.raises(ValidationError):
        require_valid_matrix(checks_df)


def test_split_overlap_counts_only_matches_with_train_split(table):
    df = table(
        "id int, split_name string, y int, x string",
        [
            (1, "train", 1, None),
            (2, "train", 0, None),
            (3, "train", 0, None),
            (4, "test", 0, None),
            (5, "test", 1, "a"),
            (6, "validation", 1, "a"),
        ],
    )
    assert rows(audits.find_split_overlap(df, "id", "y", ["x"])) == [
        (4, "test", 3, 2, 1)
    ]


def test_audits_handle_empty_input(table):
    empty_df = table("split_name string, y int, x string", [])
    unseen_df = audits.unseen_levels(empty_df, ["x"], ["test"], "?")
    assert rows(unseen_df) == [("test", "x", 0, 0, 0, 0, None)]
    assert rows(audits.measure_encoding_leakage(empty_df, ["x"], "y", 5, "?")) == [
        ("x", 0, 0, *[None] * 3)
    ]
