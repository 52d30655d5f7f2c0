"""End-to-end car-price job that selects the best linear and factor models for typed adverts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.errors import MissingInputError
from tabwright.evaluation.regression import residual_bins, residual_extremes
from tabwright.features.matrix import FeatureMatrix
from tabwright.models.linear import LinearModel, coefficient_table, rank_coefficients
from tabwright.models.tuning import SplitMetrics, evaluate_regressions
from tabwright.operators.profiling import missingness
from tabwright.operators.splitting import (
    SPLIT,
    TEST,
    VALIDATION,
    filter_splits,
    with_split_hashes,
)
from tabwright.plans.listing import adverts
from tabwright.plans.listing.encodings import compare_encodings
from tabwright.plans.listing.experiments import (
    Candidate,
    FactorSelection,
    LinearSweep,
    feature_ablation,
    build_normal_equations,
)
from tabwright.plans.listing.preparation import feature_matrix
from tabwright.runtime.parallel import run_concurrently
from tabwright.runtime.small import create_local_df
from tabwright.runtime.storage import freeze, materialize
from tabwright.sources.reports import Reports

TOP_N_COEFFICIENTS = 5


def run_price_study(
    listings_df: DataFrame, keys: Sequence[str], reports: Reports
) -> DataFrame:
    """Run the study, write its reports, and return validation and test metrics per model family.

    Each family's model is selected on the validation set and is not refitted. The test set is
    scored only after selection.
    """
    spark = listings_df.sparkSession
    deduped_df = materialize(
        with_split_hashes(adverts.deduplicate_adverts(listings_df, keys), keys)
    )
    split_df = adverts.with_split(deduped_df, keys)
    if split_df.isEmpty():
        raise MissingInputError(
            "there is no advert with a price; were all files set aside?"
        )
    best_linear, best_factor, *_ = run_concurrently(
        spark,
        lambda: _select_linear_model(split_df, keys, reports),
        lambda: _select_factor_model(split_df, reports),
        lambda: reports.summary("encoding_comparison", compare_encodings(split_df)),
        lambda: _write_profile_reports(deduped_df, reports),
    )
    comparison_df = create_local_df(
        spark,
        [
            (family, split, best.model_name, best.penalty, *getattr(best.errors, split))
            for family, best in {"linear": best_linear, "factor": best_factor}.items()
            for split in (VALIDATION, TEST)
        ],
        "family string, split_name string, model_name string, penalty double, n bigint,"
        " mae double, rmse double, r2 double",
    )
    return reports.summary("model_comparison", comparison_df)


def strongest_coefficients(spark: SparkSession, model: LinearModel) -> DataFrame:
    """Rank a price model's coefficients in descending order, flagging the top and bottom five."""
    coefficients_df = coefficient_table(spark, model).filter(F.col("ordinal") > 0)
    return rank_coefficients(coefficients_df, TOP_N_COEFFICIENTS)


def _write_profile_reports(deduped_df: DataFrame, reports: Reports) -> None:
    adverts.report_duplicates(deduped_df, reports)
    adverts.write_cardinality(deduped_df, reports)
    reports.summary("missingness", missingness(deduped_df, adverts.COLUMNS), "ordinal")
    reports.summary("price_summary", adverts.price_summary(deduped_df))
    reports.summary(
        "price_histogram", adverts.price_histogram(deduped_df), "scale_name", "bin_no"
    )


def _select_linear_model(
    split_df: DataFrame, keys: Sequence[str], reports: Reports
) -> Candidate:
    spark = split_df.sparkSession
    keyed_df = split_df.withColumn("advert", F.concat_ws(":", *keys))
    matrix = feature_matrix(keyed_df, ["advert"]).frozen()
    equations, _ = run_concurrently(
        spark, lambda: build_normal_equations(matrix), lambda: matrix.check(reports)
    )
    sweep = LinearSweep.run(matrix, equations)
    model = sweep.models[sweep.selected]
    metrics, *_ = run_concurrently(
        spark,
        lambda: _evaluate_holdout(matrix, model, reports),
        lambda: reports.summary("regularization_sweep", sweep.table(spark)),
        lambda: reports.summary(
            "feature_ablation", feature_ablation(matrix, equations)
        ),
        lambda: reports.summary(
            "coefficients", strongest_coefficients(spark, model), "ordinal"
        ),
    )
    return sweep.candidates[sweep.selected]._replace(errors=metrics)


def _evaluate_holdout(
    matrix: FeatureMatrix, model: LinearModel, reports: Reports
) -> SplitMetrics:
    """Return the model's validation and test metrics, and write its residual diagnostics."""
    predictions_df = freeze(
        filter_splits(matrix.rows, VALIDATION, TEST).select(
            SPLIT,
            "advert",
            F.col(adverts.PRICE).alias("actual"),
            model.predict().alias("predicted"),
        )
    )
    (metrics,), *_ = run_concurrently(
        predictions_df.sparkSession,
        lambda: evaluate_regressions(predictions_df, "actual", F.array("predicted"), 1),
        lambda: reports.summary(
            "residual_summary", residual_extremes(predictions_df, [SPLIT], "advert")
        ),
        lambda: reports.summary(
            "residual_profile", residual_bins(predictions_df, [SPLIT]), SPLIT, "bin_no"
        ),
    )
    return metrics


def _select_factor_model(split_df: DataFrame, reports: Reports) -> Candidate:
    selection = FactorSelection.run(split_df)
    reports.summary("factor_selection", selection.table(split_df.sparkSession))
    best = selection.candidates[selection.selected]
    test_metrics = selection.fits.errors(TEST)[selection.selected].test
    return best._replace(errors=best.errors._replace(test=test_metrics))
