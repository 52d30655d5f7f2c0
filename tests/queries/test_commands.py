"""CLI tests using raw files exported from the test tables."""

from pathlib import Path

import pytest

from tabwright.cli import main
from tabwright.plans.catalogue import all_queries
from tests.support import read_report, make_zip


def run(*args):
    main([str(arg) for arg in args])


def write_files(folder, files):
    folder.mkdir()
    for name, content in zip(*files.to_pydict().values()):
        (folder / name).write_bytes(content or b"")
    return folder


def test_census_study(spark, duck, tmp_path):
    sql = """SELECT file_name, encode(string_agg(line_text, chr(10) ORDER BY line_no))
              FROM census_lines WHERE file_role = '{}' GROUP BY file_name"""
    dev, test = (
        write_files(tmp_path / role, duck(sql.format(role))) for role in ("dev", "test")
    )
    run("census-study", "--dev", dev, "--test", test, "--output", tmp_path / "out")
    row_counts = {
        "quality_summary": 14,
        "encoding_comparison": 2,
        "country_encodings": 7,
        "matrix_shapes": 3,
        "distance_diagnostics": 2,
        "sweep": 20,
        "confusion_counts": 3,
        "final_summary": 19,
        "class_report": 8,
    }
    assert {
        name: len(read_report(tmp_path / "out" / name)) for name in row_counts
    } == row_counts
    timings = read_report(tmp_path / "out" / "sweep")[
        ["p", "search_seconds"]
    ].drop_duplicates()
    assert list(timings.p) == [2, 1] and (timings.search_seconds > 0).all()


def test_listing_study_with_column_alias(spark, duck, tmp_path, capsys):
    sql = "SELECT file_name, encode(replace(csv_text, 'prod_year', 'Year')) FROM listing_files"
    exports = write_files(tmp_path / "exports", duck(sql))
    output = tmp_path / "out"
    run(
        "listing-study",
        "--exports",
        exports,
        "--output",
        output,
        "--alias",
        "Year",
        "prod_year",
    )
    assert read_report(output / "model_comparison").r2.min() > 0.3
    assert "factor" in capsys.readouterr().out


def test_listing_price_scores_exports_with_saved_model(spark, duck, tmp_path):
    files = duck("SELECT file_name, encode(csv_text) FROM listing_files")
    args = (
        "--exports",
        write_files(tmp_path / "exports", files),
        "--model",
        tmp_path / "model",
    )
    run("listing-train", *args, "--output", tmp_path / "a")
    run("listing-price", *args, "--output", tmp_path / "b")
    predictions = spark.read.parquet(str(tmp_path / "b" / "priced_adverts"))
    assert predictions.dropna().corr("price", "prediction") > 0.7


def test_profile_accepts_arbitrary_csv(spark, tmp_path):
    (tmp_path / "a.csv").write_text("n,word\n1,a\n3,a\nNA,b\n")
    run("profile", "--csv", tmp_path / "a.csv", "--output", tmp_path)
    counts = read_report(tmp_path / "cardinality")
    assert counts.to_numpy().tolist() == [["n", 2, 1], ["word", 2, 0]]
    assert list(read_report(tmp_path / "numeric_summary").q50) == [2]


def test_loan_score_uses_bundle_saved_by_loan_train(spark, duck, tmp_path):
    sql = "SELECT file_name, zip_bytes FROM loan_archives WHERE file_role = '{}'"
    labelled, holdout = (
        write_files(tmp_path / role, duck(sql.format(role)))
        for role in ("labelled", "holdout")
    )
    bundle = ("--bundle", tmp_path / "bundle")
    trained = tmp_path / "a"
    scored = tmp_path / "b"
    run("loan-check", "--archives", holdout, "--role", "labelled", "--output", tmp_path)
    assert read_report(tmp_path / "archive_checks").status.mode()[0] == "label_missing"
    run(
        "loan-train",
        "--archives",
        labelled,
        *bundle,
        "--output",
        trained,
        "--sample-rows",
        900,
    )
    assert (
        850
        < read_report(trained / "metric_summary").query("model_name == 'glm'").n.sum()
        <= 900
    )

    score_args = (
        "loan-score",
        "--archives",
        holdout,
        *bundle,
        "--output",
        scored,
        "--model",
    )
    with pytest.raises(SystemExit, match="unknown model"):
        run(*score_args, "forest")
    run(*score_args, "glm")
    assert [path.name for path in scored.glob("predictions/model_name=*")] == [
        "model_name=glm"
    ]


def test_query_command_writes_result_and_reports(spark, data_dir, tmp_path):
    run("query", "loan_missingness", "--tables", data_dir, "--output", tmp_path)
    result = spark.read.parquet(str(tmp_path / "result"))
    assert result.count() == len(read_report(tmp_path / "missingness")) > 0


def test_every_query_is_documented():
    text = (Path(__file__).parents[2] / "docs" / "queries.md").read_text()
    assert [name for name in all_queries() if f"| `{name}` |" not in text] == []


def test_missing_input_exits_with_clear_error(spark, tmp_path):
    (tmp_path / "unlabelled.zip").write_bytes(make_zip(a="zip\n1\n"))
    with pytest.raises(SystemExit, match="no labelled input"):
        run(
            "loan-train",
            "--archives",
            tmp_path / "unlabelled.zip",
            "--output",
            tmp_path / "a",
        )
    (tmp_path / "other.csv").write_text("a,b\n1,2\n")
    with pytest.raises(SystemExit, match="no advert with a price"):
        run(
            "listing-study",
            "--exports",
            tmp_path / "other.csv",
            "--output",
            tmp_path / "c",
        )
    dev, test = tmp_path / "dev", tmp_path / "test"
    dev.write_text("1, 2\n")
    test.write_text("")
    with pytest.raises(SystemExit, match="file_role 'test'"):
        run("census-study", "--dev", dev, "--test", test, "--output", tmp_path / "b")
