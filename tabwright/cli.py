"""Run end-to-end jobs on raw files, or a single query on a directory of tables."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.errors import ConvergenceError, MissingInputError, ValidationError
from tabwright.models.bundle import load_bundle
from tabwright.operators import profiling
from tabwright.operators.sampling import sample_n
from tabwright.plans.catalogue import all_queries
from tabwright.plans.census.records import DEVELOPMENT_ROLE, TEST_ROLE
from tabwright.plans.census.study import run_income_study
from tabwright.plans.listing import adverts, exports, pricing
from tabwright.plans.listing.study import run_price_study
from tabwright.plans.loan import archives
from tabwright.plans.loan.scoring import run_holdout_scoring
from tabwright.plans.loan.training import run_training
from tabwright.runtime.session import build_session
from tabwright.runtime.storage import freeze, release_scratch, materialize
from tabwright.sources.files import read_files, read_inferred_csv, read_lines
from tabwright.sources.reports import Reports


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, write its results and print its summary table."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("tabwright").setLevel(logging.INFO)
    spark = build_session(f"tabwright {args.command}", args.master)
    try:
        reports = Reports(spark, args.command, args.output)
        args.job(spark, args, reports).show(truncate=False)
    except (ConvergenceError, MissingInputError, ValidationError) as error:
        raise SystemExit(f"{args.command}: {error}") from error
    finally:
        release_scratch(spark)


def _run_census_study(
    spark: SparkSession, args: argparse.Namespace, reports: Reports
) -> DataFrame:
    dev_df = read_lines(spark, args.dev).withColumn(
        "file_role", F.lit(DEVELOPMENT_ROLE)
    )
    test_df = read_lines(spark, args.test).withColumn("file_role", F.lit(TEST_ROLE))
    return run_income_study(dev_df.union(test_df), reports)


def _run_listing_study(
    spark: SparkSession, args: argparse.Namespace, reports: Reports
) -> DataFrame:
    return run_price_study(
        _load_listings(spark, args, reports), exports.RECORD_KEY, reports
    )


def _run_listing_train(
    spark: SparkSession, args: argparse.Namespace, reports: Reports
) -> DataFrame:
    deduped_df = materialize(
        adverts.deduplicate_adverts(
            _load_listings(spark, args, reports), exports.RECORD_KEY
        )
    )
    pricing.train_price_model(
        adverts.with_split(deduped_df, exports.RECORD_KEY), args.model
    )
    return adverts.write_cardinality(deduped_df, reports)


def _run_listing_price(
    spark: SparkSession, args: argparse.Namespace, reports: Reports
) -> DataFrame:
    listings_df = _load_listings(spark, args, reports)
    return pricing.predict_prices(listings_df, exports.RECORD_KEY, args.model, reports)


def _run_profile(
    spark: SparkSession, args: argparse.Namespace, reports: Reports
) -> DataFrame:
    df = materialize(read_inferred_csv(spark, args.csv))
    numeric_cols = [name for name, dtype in df.dtypes if dtype != "string"]
    reports.summary("numeric_summary", profiling.numeric_summary(df, numeric_cols))
    return reports.summary(
        "cardinality", profiling.cardinality(df, df.columns), "column_name"
    )


def _run_loan_check(
    spark: SparkSession, args: argparse.Namespace, reports: Reports
) -> DataFrame:
    files_df = _read_archives(spark, args.archives, args.role)
    checks_df = archives.check_archives(files_df, dict(args.alias))
    report_df = freeze(
        files_df.select("archive_id", "file_name").join(checks_df, "archive_id")
    )
    reports.csv("archive_checks", report_df)
    return report_df.groupBy("status").count().orderBy("status")


def _run_loan_train(
    spark: SparkSession, args: argparse.Namespace, reports: Reports
) -> DataFrame:
    files_df = _read_archives(spark, args.archives, archives.LABELLED_ROLE)
    loans_df = archives.ingest_archives(files_df, reports, dict(args.alias))
    if args.sample_rows is not None:
        loans_df = materialize(
            sample_n(loans_df, archives.RECORD_KEY, args.sample_rows)
        )
    return run_training(
        loans_df, archives.RECORD_KEY, reports, args.bundle, args.category
    )


def _run_loan_score(
    spark: SparkSession, args: argparse.Namespace, reports: Reports
) -> DataFrame:
    bundle = load_bundle(spark, args.bundle)
    files_df = _read_archives(spark, args.archives, archives.HOLDOUT_ROLE)
    scores_df = run_holdout_scoring(
        files_df, bundle, reports, args.model, dict(args.alias)
    )
    return (
        scores_df.groupBy("model_name", "label").count().orderBy("model_name", "label")
    )


def _run_query(
    spark: SparkSession, args: argparse.Namespace, reports: Reports
) -> DataFrame:
    query = all_queries()[args.name]
    writes_files = "output_dir" in inspect.signature(query).parameters
    query_kwargs = {"output_dir": args.output} if writes_files else {}
    return reports.table("result", query(spark, args.tables, **query_kwargs))


def _load_listings(
    spark: SparkSession, args: argparse.Namespace, reports: Reports
) -> DataFrame:
    files_df = read_files(spark, args.exports, "*.csv").withColumnRenamed(
        "content", "csv_text"
    )
    return exports.ingest_exports(files_df, reports, dict(args.alias))


def _read_archives(spark: SparkSession, path: str, role: str) -> DataFrame:
    files_df = read_files(spark, path, "*.zip").withColumn("file_role", F.lit(role))
    return files_df.withColumnsRenamed(
        {"file_id": "archive_id", "content": "zip_bytes"}
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tabwright", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, job: Callable, description: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--output", required=True, help="a new folder for the results"
        )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
        return subparser

    census_parser = add_command(
        "census-study", _run_census_study, "tune and test an income classifier"
    )
    census_parser.add_argument(
        "--dev", required=True, help="headerless development file or folder"
    )
    census_parser.add_argument(
        "--test", required=True, help="headerless test file or folder"
    )

    listing_study_parser = add_command(
        "listing-study", _run_listing_study, "choose and test car-price regressions"
    )
    listing_train_parser = add_command(
        "listing-train", _run_listing_train, "fit a car-price model and save it"
    )
    listing_train_parser.add_argument(
        "--model", required=True, help="a new folder for the model"
    )
    listing_price_parser = add_command(
        "listing-price", _run_listing_price, "price adverts with a saved model"
    )
    listing_price_parser.add_argument(
        "--model", required=True, help="the folder that listing-train saved to"
    )
    for subparser in (listing_study_parser, listing_train_parser, listing_price_parser):
        subparser.add_argument(
            "--exports", required=True, help="CSV file or folder of them"
        )

    profile_parser = add_command(
        "profile", _run_profile, "describe the columns of any CSV files"
    )
    profile_parser.add_argument(
        "--csv", required=True, help="file, or folder of files with one header"
    )

    loan_check_parser = add_command(
        "loan-check", _run_loan_check, "check loan deliveries before they are used"
    )
    loan_check_parser.add_argument(
        "--archives", required=True, help="zip file or folder of them"
    )
    roles = [archives.LABELLED_ROLE, archives.HOLDOUT_ROLE]
    loan_check_parser.add_argument(
        "--role", required=True, choices=roles, help="what they are meant for"
    )

    loan_train_parser = add_command(
        "loan-train", _run_loan_train, "tune a default model and save its bundle"
    )
    loan_train_parser.add_argument(
        "--archives", required=True, help="labelled zip file or folder of them"
    )
    loan_train_parser.add_argument(
        "--bundle", help="the bundle's folder; by default within --output"
    )
    loan_train_parser.add_argument(
        "--sample-rows", type=int, help="for a quick trial, use this many loans"
    )
    loan_train_parser.add_argument(
        "--category",
        action="append",
        default=[],
        metavar="COLUMN",
        help="target-encode this column, such as zip, although it is a number; may be repeated",
    )

    loan_score_parser = add_command(
        "loan-score", _run_loan_score, "score applications with a saved bundle"
    )
    loan_score_parser.add_argument(
        "--archives", required=True, help="unlabelled zip file or folder of them"
    )
    loan_score_parser.add_argument(
        "--bundle", required=True, help="the folder that loan-train saved to"
    )
    loan_score_parser.add_argument(
        "--model", help="one of the bundle's models; by default all"
    )

    query_parser = add_command(
        "query", _run_query, "run one query and write its result as Parquet"
    )
    query_parser.add_argument(
        "name", choices=all_queries(), metavar="NAME", help="see docs/queries.md"
    )
    query_parser.add_argument(
        "--tables", required=True, help="the folder of <table>.parquet inputs"
    )

    for subparser in (
        listing_study_parser,
        listing_train_parser,
        listing_price_parser,
        loan_check_parser,
        loan_train_parser,
        loan_score_parser,
    ):
        subparser.add_argument(
            "--alias",
            nargs=2,
            action="append",
            default=[],
            metavar=("HEADER", "COLUMN"),
            help="read this header text as that column; may be repeated",
        )
    return parser
