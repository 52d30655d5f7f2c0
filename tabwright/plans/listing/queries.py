"""Car-price queries over `listing_files` (raw CSV exports) and `listings` (typed adverts)."""

from functools import partial

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.evaluation.regression import error_metrics
from tabwright.features.encoding import (
    FrequencyEncoder,
    OneHotLevelIndexer,
    RareLevelGrouper,
)
from tabwright.features.levels import count_levels
from tabwright.features.matrix import FeatureMatrix
from tabwright.features.stages import DataclassEstimator
from tabwright.features.together import SharedScanEstimator
from tabwright.features.vectorizers import Vectorizer
from tabwright.models.linear import ZERO_COEFFICIENT_TOLERANCE, coefficient_table
from tabwright.operators.audits import unseen_levels
from tabwright.operators.profiling import missingness
from tabwright.operators.splitting import (
    SPLIT,
    TEST,
    TRAIN,
    VALIDATION,
    filter_splits,
    hash_split,
    with_split_hashes,
)
from tabwright.plans.listing import (
    adverts,
    experiments,
    exports,
    preparation,
    pricing,
    study,
)
from tabwright.plans.listing.adverts import COLUMNS, KEY, PRICE
from tabwright.plans.listing.encodings import compare_encodings
from tabwright.plans.listing.experiments import (
    FactorSelection,
    FactorFits,
    LinearSweep,
    build_normal_equations,
)
from tabwright.runtime.parallel import run_concurrently
from tabwright.runtime.storage import freeze, materialize
from tabwright.sources.csv_files import infer_file_schemas, read_csv_records
from tabwright.sources.reports import Reports
from tabwright.sources.tables import read_table, table_path
from tabwright.streaming.deduplication import (
    deduplicating_job,
    estimate_state_partitions,
)
from tabwright.streaming.replay import replay

# Maps each feature of the interpretable price equation to its term's output column.
EQUATION_TERMS = {
    "car_age": "age_term",
    "log_mileage": "mileage_term",
    "engine_liters": "liters_term",
}


def listing_price_study(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest, deduplicate, select a linear and a factor regression, and test each once."""
    reports = Reports(spark, "listing-price-study", output_dir)
    listings_df = exports.ingest_exports(
        read_table(spark, data_dir, "listing_files"), reports
    )
    return study.run_price_study(listings_df, exports.RECORD_KEY, reports)


def listing_train_and_price(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a factor model on `listings`, save it, and score the exports with the saved model."""
    reports = Reports(spark, "listing-train-and-price", output_dir)
    model_dir = reports.folder.child("model")
    new_listings_df, _ = run_concurrently(
        spark,
        lambda: exports.ingest_exports(
            read_table(spark, data_dir, "listing_files"), reports
        ),
        lambda: pricing.train_price_model(
            _load_split_adverts(spark, data_dir), model_dir
        ),
    )
    return pricing.predict_prices(
        new_listings_df, exports.RECORD_KEY, model_dir, reports
    )


def listing_export_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile the exports: duplicates, missing values, cardinality and price distribution."""
    reports = Reports(spark, "listing-export-audit", output_dir)
    listings_df = exports.ingest_exports(
        read_table(spark, data_dir, "listing_files"), reports
    )
    return pricing.audit_adverts(listings_df, exports.RECORD_KEY, reports)


def listing_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse CSV exports into typed adverts, quarantining invalid files and malformed records."""
    files_df = read_table(spark, data_dir, "listing_files")
    return exports.ingest_exports(
        files_df, Reports(spark, "listing-ingest", output_dir)
    )


def listing_file_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each export's column names, inferred types and null counts to show schema drift."""
    files_df = read_table(spark, data_dir, "listing_files").select(
        "file_id", "csv_text"
    )
    schemas_df = infer_file_schemas(read_csv_records(files_df, "csv_text"), "file_id")
    return schemas_df.withColumn("expected", F.col("column_name").isin(*COLUMNS))


def listing_dedup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return deduplicated adverts with occurrence counts, and report how many rows were dropped."""
    deduped_df = freeze(_load_unique_adverts(spark, data_dir))
    adverts.report_duplicates(deduped_df, Reports(spark, "listing-dedup", output_dir))
    return deduped_df


def listing_missingness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns with nulls in the deduplicated adverts, highest null count first."""
    return missingness(_load_unique_adverts(spark, data_dir), COLUMNS)


def listing_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return price statistics for deduplicated adverts, including exact quartiles and skewness."""
    return adverts.price_summary(
        freeze(_load_unique_adverts(spark, data_dir).select(PRICE))
    )


def listing_cardinality(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report cardinality and null counts per categorical column to assess one-hot suitability."""
    reports = Reports(spark, "listing-cardinality", output_dir)
    return adverts.write_cardinality(_load_unique_adverts(spark, data_dir), reports)


def listing_price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 60-bin price histograms of the deduplicated adverts, on raw and log scales."""
    return adverts.price_histogram(
        freeze(_load_unique_adverts(spark, data_dir).select(PRICE))
    )


def listing_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an exact 64/16/20 split of the deduplicated adverts that have a price."""
    return _load_split_prices(spark, data_dir).drop(PRICE)


def listing_stable_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an approximate 64/16/20 split by content hash.

    Duplicates share a split, and adding adverts never changes existing assignments.
    """
    split_col = hash_split(COLUMNS, adverts.TEST_FRACTION, adverts.VALIDATION_SHARE)
    return read_table(spark, data_dir, "listings").select(KEY, split_col.alias(SPLIT))


def listing_unseen_level_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count holdout adverts with levels unseen in training, which get a fallback encoding."""
    split_df = _load_split_adverts(spark, data_dir)
    return unseen_levels(
        split_df, adverts.CATEGORIES, [VALIDATION, TEST], preparation.MISSING_LEVEL
    )


def listing_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return age, mileage, engine and make-price features, fitted on the training set."""
    estimator = SharedScanEstimator(
        [preparation.CarFeatureEstimator(), preparation.make_price_encoder()]
    )
    return _fit_transform_adverts(spark, data_dir, estimator).select(
        KEY, SPLIT, *preparation.ENGINEERED
    )


def listing_frequency_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode model, generation and city by their relative frequency in the training set."""
    encoded_df = _fit_transform_adverts(
        spark, data_dir, FrequencyEncoder(preparation.FREQUENCY_COLUMNS)
    )
    return encoded_df.select(KEY, SPLIT, *preparation.FREQUENCY_COLUMNS.values())


def listing_group_rare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group rare car models into one level and return each advert's group and one-hot index."""
    split_df = _load_split_adverts(spark, data_dir)
    grouped_df = (
        RareLevelGrouper({"model": "model_group"})
        .fit(filter_splits(split_df, TRAIN))
        .transform(split_df)
    )
    level_counts = count_levels(filter_splits(grouped_df, TRAIN), ["model_group"])
    indexed_df = (
        OneHotLevelIndexer({"model_group": "hot_position"})
        .from_counts(level_counts)
        .transform(grouped_df)
    )
    n_indicators = F.lit(level_counts.n_levels["model_group"]).alias("n_indicators")
    return indexed_df.select(KEY, SPLIT, "model_group", "hot_position", n_indicators)


def listing_feature_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each advert's feature vector and save the state fitted on the training set."""
    matrix = _build_feature_matrix(spark, data_dir)
    matrix.save_state(Reports(spark, "listing-feature-matrix", output_dir))
    return matrix.rows


def listing_matrix_checks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each split's matrix shape, failing on mismatched columns or missing values."""
    return _build_feature_matrix(spark, data_dir).check(
        Reports(spark, "listing-matrix-checks", output_dir)
    )


def listing_mean_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdout metrics for a baseline that always predicts the mean training price."""
    prices_df = _load_split_prices(spark, data_dir)
    baseline = F.lit(filter_splits(prices_df, TRAIN).agg(F.avg(PRICE)).first()[0]).cast(
        "double"
    )
    holdout_df = filter_splits(prices_df, VALIDATION, TEST).withColumn(
        "baseline", baseline
    )
    metrics_df = error_metrics(holdout_df, [SPLIT, "baseline"], PRICE, "baseline")
    return metrics_df.select(SPLIT, "n", "baseline", "mae", "rmse", "r2")


def listing_linear_equation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a three-feature OLS price model and break each validation prediction into its terms."""
    matrix = _build_equation_matrix(spark, data_dir)
    model = build_normal_equations(matrix).ols()
    return matrix.validation.select(
        KEY,
        F.lit(model.intercept).alias("intercept"),
        *[model.term(feature).alias(term) for feature, term in EQUATION_TERMS.items()],
        model.predict().alias("prediction"),
        (F.col(PRICE) - model.predict()).alias("residual"),
    )


def listing_equation_check(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check that the three-feature model's predictions match MLlib's to within 1e-6."""
    reports = Reports(spark, "listing-equation-check", output_dir)
    return experiments.check_mllib_parity(
        _build_equation_matrix(spark, data_dir), reports
    )


def listing_ols_regression(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each advert's price with OLS and write the training and validation metrics."""
    matrix = _build_feature_matrix(spark, data_dir)
    prediction = build_normal_equations(matrix).ols().predict().alias("prediction")
    predictions_df = freeze(matrix.rows.select(KEY, SPLIT, PRICE, prediction))
    metrics_df = error_metrics(
        filter_splits(predictions_df, TRAIN, VALIDATION), [SPLIT], PRICE, "prediction"
    )
    Reports(spark, "listing-ols-regression", output_dir).summary(
        "errors", metrics_df, SPLIT
    )
    return predictions_df


def listing_ridge_regression(
    spark: SparkSession, data_dir: str, alpha: float = 10.0
) -> DataFrame:
    """Fit a ridge price model and return its coefficients."""
    return coefficient_table(
        spark,
        build_normal_equations(_build_feature_matrix(spark, data_dir)).ridge(alpha),
    )


def listing_lasso_regression(
    spark: SparkSession, data_dir: str, alpha: float = 10.0
) -> DataFrame:
    """Fit a lasso price model and return its coefficients, flagging those shrunk to zero."""
    coefficients_df = coefficient_table(
        spark,
        build_normal_equations(_build_feature_matrix(spark, data_dir)).lasso(alpha),
    )
    return coefficients_df.withColumn(
        "is_zero", F.abs("coefficient") < ZERO_COEFFICIENT_TOLERANCE
    )


def listing_regularization_sweep(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit OLS, plus ridge and lasso at six penalties, and select the best on the validation set."""
    matrix = _build_feature_matrix(spark, data_dir).frozen()
    sweep_df = LinearSweep.run(matrix, build_normal_equations(matrix)).table(spark)
    return Reports(spark, "listing-sweep", output_dir).summary(
        "regularization_sweep", sweep_df
    )


def listing_coefficient_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the coefficients of the model selected by the regularization sweep."""
    matrix = _build_feature_matrix(spark, data_dir).frozen()
    sweep = LinearSweep.run(matrix, build_normal_equations(matrix))
    return study.strongest_coefficients(spark, sweep.models[sweep.selected])


def listing_feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare validation metrics with and without the engineered features."""
    matrix = _build_feature_matrix(spark, data_dir)
    return experiments.feature_ablation(matrix, build_normal_equations(matrix))


def listing_encoding_comparison(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare three car model encodings by validation error. Also write fallbacks and run times."""
    comparison_df = compare_encodings(_load_split_adverts(spark, data_dir))
    reports = Reports(spark, "listing-encoding-comparison", output_dir)
    report_df = reports.summary("encoding_comparison", comparison_df)
    return report_df.select("strategy", "n_features", "mae", "rmse")


def listing_factor_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each advert's price using a ridge model with one coefficient per category level."""
    fits = FactorFits.fit(
        _load_split_adverts(spark, data_dir), [experiments.FACTOR_PENALTIES["ridge"]]
    )
    prediction = F.col("predictions")[0].alias("prediction")
    return fits.steps.transform(fits.adverts).select(KEY, SPLIT, PRICE, prediction)


def listing_factor_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ridge and unpenalised factor models, selecting the better on the validation set."""
    return FactorSelection.run(_load_split_adverts(spark, data_dir)).table(spark)


def stream_listing_dedup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the adverts as a stream and deduplicate them, keeping the first occurrence."""
    folder = Reports(spark, "stream-listing-dedup", output_dir).folder
    n_partitions = estimate_state_partitions(
        read_table(spark, data_dir, "listings").count()
    )
    job = partial(
        deduplicating_job, key=KEY, folder=folder, state_partitions=n_partitions
    )
    column_types = {KEY: "bigint", **adverts.COLUMN_TYPES}
    return replay(spark, table_path(data_dir, "listings"), column_types, job)


def _load_unique_adverts(spark: SparkSession, data_dir: str) -> DataFrame:
    return adverts.deduplicate_adverts(read_table(spark, data_dir, "listings"))


def _load_split_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return adverts.with_split(
        freeze(_load_unique_adverts(spark, data_dir).select(KEY, PRICE))
    )


def _load_split_adverts(spark: SparkSession, data_dir: str) -> DataFrame:
    return adverts.with_split(
        materialize(with_split_hashes(_load_unique_adverts(spark, data_dir), [KEY]))
    )


def _fit_transform_adverts(
    spark: SparkSession, data_dir: str, learner: DataclassEstimator
) -> DataFrame:
    """Treat null categories as a level, fit `learner` on the training set, transform all splits."""
    split_df = _load_split_adverts(spark, data_dir)
    pipeline = Pipeline(stages=[preparation.missing_category_imputer(), learner])
    return pipeline.fit(filter_splits(split_df, TRAIN)).transform(split_df)


def _build_equation_matrix(spark: SparkSession, data_dir: str) -> FeatureMatrix:
    stages = [preparation.CarFeatureEstimator(), Vectorizer(list(EQUATION_TERMS))]
    return FeatureMatrix.learn(
        _load_split_adverts(spark, data_dir), stages, [KEY, SPLIT, PRICE]
    )


def _build_feature_matrix(spark: SparkSession, data_dir: str) -> FeatureMatrix:
    return preparation.feature_matrix(_load_split_adverts(spark, data_dir))
