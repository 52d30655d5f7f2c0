"""Loan queries over `loan_archives`, `loans`, `loan_holdout` and the three `saved_` tables."""

from functools import partial

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.features.encoding import TargetEncoder
from tabwright.features.imputation import Fill, MedianImputer
from tabwright.features.matrix import FeatureMatrix
from tabwright.functions.vectors import FEATURES, vector_literal
from tabwright.models.bundle import load_bundle, load_layout, save_bundle
from tabwright.models.linear import coefficient_table
from tabwright.models.logistic import (
    LogisticFitResult,
    LogisticParams,
    balanced_class_weight,
    fit_logistic,
)
from tabwright.operators import audits, profiling, sketches
from tabwright.operators.sampling import sample_n
from tabwright.operators.splitting import (
    SPLIT,
    TEST,
    TRAIN,
    VALIDATION,
    filter_splits,
    split_summary,
    with_split_hashes,
)
from tabwright.plans.loan import (
    archives,
    grids,
    preparation,
    records,
    scoring,
    streams,
    training,
)
from tabwright.plans.loan.archives import HOLDOUT_ROLE, LABELLED_ROLE, RECORD_KEY
from tabwright.plans.loan.preparation import (
    MISSING_LEVEL,
    SMOOTHING,
    LoanFeatureTransformer,
)
from tabwright.plans.loan.records import (
    CODE_COLUMNS,
    KEY,
    LOCATION_AND_LENDER_COLUMNS,
    QUANTITATIVE_COLUMNS,
    TARGET,
)
from tabwright.runtime.parallel import spread, repartition_for_reuse
from tabwright.runtime.small import create_local_df
from tabwright.runtime.storage import new_results_folder
from tabwright.sources.reports import Reports
from tabwright.sources.tables import read_table, table_path
from tabwright.streaming.replay import JobFactory, replay

CODES_AND_FLAGS = (*CODE_COLUMNS, "rev_line_cr", "low_doc")


def loan_default_training(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest labelled archives, run both grid searches, save a bundle and test the best model."""
    reports = Reports(spark, "loan-default-training", output_dir)
    return training.run_training(
        _ingest_loan_archives(spark, data_dir, reports), RECORD_KEY, reports
    )


def loan_codes_as_categories(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train with code columns as categoricals and score the applications with the saved bundle."""
    reports = Reports(spark, "loan-codes-as-categories", output_dir)
    loans = _ingest_loan_archives(spark, data_dir, reports)
    bundle_dir = reports.folder.child("bundle")
    training.run_training(
        loans, RECORD_KEY, reports, bundle_dir, categories=CODE_COLUMNS
    )
    bundle = load_bundle(spark, bundle_dir)
    encoded_features = {f"{name}_te": f"{name}__te" for name in CODE_COLUMNS}
    scores = scoring.score_with_features(
        bundle, _read_holdout(spark, data_dir), ["row_id"], encoded_features
    )
    model_columns = [
        "model_name",
        F.lit(bundle.metadata["grid_no"]).alias("grid_no"),
        "threshold",
    ]
    return scores.select(
        "row_id", *encoded_features, *model_columns, *scoring.SCORE_COLUMNS
    )


def loan_risk_drivers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the features that most increase or reduce default risk in the best logistic model."""
    reports = Reports(spark, "loan-risk-drivers", output_dir)
    loans = _ingest_loan_archives(spark, data_dir, reports)
    return training.run_risk_drivers(loans, RECORD_KEY, reports)


def loan_holdout_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_name: str | None = None,
) -> DataFrame:
    """Score the holdout archives with the saved bundle, rejecting any that contain labels."""
    holdout = archives.filter_by_role(
        read_table(spark, data_dir, "loan_archives"), HOLDOUT_ROLE
    )
    reports = Reports(spark, "loan-holdout-scoring", output_dir)
    return scoring.run_holdout_scoring(
        holdout, load_bundle(spark, data_dir), reports, model_name
    )


def loan_train_and_score(
    spark: SparkSession, data_dir: str, bundle_dir: str | None = None
) -> DataFrame:
    """Fit one model, save its bundle, then reload the bundle to score the applications."""
    matrix = _build_feature_matrix(spark, data_dir)
    (model,) = _fit(matrix, LogisticParams.from_c(1.0)).models
    bundle_dir = bundle_dir or new_results_folder(spark, "loan-bundle").path
    save_bundle(
        spark, training.make_bundle(matrix, {"logistic": model}, "logistic"), bundle_dir
    )
    bundle = load_bundle(spark, bundle_dir)
    applications = _read_holdout(spark, data_dir)
    return scoring.score_applications(bundle, applications, ["row_id"]).drop(
        "model_name"
    )


def loan_archive_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Typed loans from the zipped CSV files; damaged archives and records are set aside."""
    raw_archives = read_table(spark, data_dir, "loan_archives")
    return archives.ingest_archives(
        raw_archives, Reports(spark, "loan-archive-ingest", output_dir)
    )


def loan_archive_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each archive is readable, complete, and labelled or unlabelled as expected."""
    return archives.check_archives(read_table(spark, data_dir, "loan_archives"))


def loan_quality_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the size, class balance and invalid value counts of the loans table."""
    reports = Reports(spark, "loan-quality-report", output_dir)
    return records.write_quality_report(_read_loans(spark, data_dir), reports)


def loan_missingness(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the loan columns that contain nulls, ranked by descending null count."""
    reports = Reports(spark, "loan-missingness", output_dir)
    return records.write_missingness(_read_loans(spark, data_dir), reports)


def loan_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, standard deviation, range and exact quartiles per numeric predictor."""
    return profiling.numeric_summary(
        _read_loans(spark, data_dir), records.NUMERIC_COLUMNS
    ).drop("n_null")


def approx_numeric_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of the quantitative loan columns in a single scan."""
    return sketches.approx_quartiles(_read_loans(spark, data_dir), QUANTITATIVE_COLUMNS)


def approx_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of the categorical and code columns in a single scan."""
    columns = LOCATION_AND_LENDER_COLUMNS + CODES_AND_FLAGS
    return sketches.approx_cardinality(_read_loans(spark, data_dir), columns)


def loan_sample(spark: SparkSession, data_dir: str, n: int = 40_000) -> DataFrame:
    """Return a reproducible random sample of exactly `n` loans for a quick training run."""
    return sample_n(_read_loans(spark, data_dir), [KEY], n)


def loan_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an exact 70/15/15 split of the labelled loans, stratified by the target."""
    return _split_loans(spark, data_dir).select(KEY, TARGET, SPLIT)


def loan_split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and default rate of each split."""
    return split_summary(_split_loans(spark, data_dir), TARGET)


def loan_split_overlap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find held-out loans duplicated in the train split under another ID, which inflate metrics."""
    loans = spread(_split_loans(spark, data_dir), KEY)
    return audits.find_split_overlap(loans, KEY, TARGET, records.PREDICTORS)


def loan_unseen_level_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count held-out loans and new applications with a location or lender unseen in training."""
    holdout = _read_holdout(spark, data_dir).withColumn(SPLIT, F.lit("holdout"))
    combined = _split_loans(spark, data_dir).unionByName(
        holdout, allowMissingColumns=True
    )
    datasets = [VALIDATION, TEST, "holdout"]
    return audits.unseen_levels(
        combined, LOCATION_AND_LENDER_COLUMNS, datasets, MISSING_LEVEL
    )


def loan_state_leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure leakage as the shift in target encodings fitted on all splits versus train only."""
    loans = _split_loans(spark, data_dir)
    return audits.measure_encoding_leakage(
        loans, LOCATION_AND_LENDER_COLUMNS, TARGET, SMOOTHING, MISSING_LEVEL
    )


def loan_code_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise each loan's yes/no flags and numeric codes to a fixed set of levels."""
    codes = preparation.cleaned_codes()
    return _read_loans(spark, data_dir).withColumns(codes).select(KEY, *codes)


def loan_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fifteen risk features for each loan."""
    features = preparation.risk_features()
    return _read_loans(spark, data_dir).withColumns(features).select(KEY, *features)


def loan_impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the applications' missing quantitative values with exact medians from the loans."""
    imputer_model = MedianImputer(QUANTITATIVE_COLUMNS).fit(
        _read_loans(spark, data_dir)
    )
    imputed = imputer_model.transform(
        _read_holdout(spark, data_dir).withColumn("n_filled", imputer_model.n_filled())
    )
    return imputed.select("row_id", *QUANTITATIVE_COLUMNS, "n_filled")


def loan_smoothed_target_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target encode the applications' locations and lenders with smoothed loan default rates."""
    output_columns = {name: f"{name}_te" for name in LOCATION_AND_LENDER_COLUMNS}
    stages = [
        Fill(dict.fromkeys(output_columns, MISSING_LEVEL)),
        TargetEncoder(output_columns, TARGET, SMOOTHING),
    ]
    pipeline_model = Pipeline(stages=stages).fit(
        records.filter_labelled(_read_loans(spark, data_dir))
    )
    return pipeline_model.transform(_read_holdout(spark, data_dir)).select(
        "row_id", *output_columns.values()
    )


def loan_column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each model input is scaled, one-hot encoded or target encoded."""
    train = LoanFeatureTransformer().transform(
        filter_splits(_split_loans(spark, data_dir), TRAIN)
    )
    roles = enumerate(preparation.build_vectorizer().roles(train), start=1)
    return create_local_df(
        spark,
        [(name, ordinal, kind, n_levels) for ordinal, (name, kind, n_levels) in roles],
        "column_name string, ordinal int, kind string, n_levels bigint",
    )


def loan_feature_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Vectorise the labelled loans and save the preprocessing state fitted on the train split."""
    matrix = _build_feature_matrix(spark, data_dir)
    matrix.save_state(Reports(spark, "loan-feature-matrix", output_dir))
    return matrix.rows


def loan_balanced_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class weights that balance defaulted and repaid loans in the train split."""
    train = filter_splits(_split_loans(spark, data_dir), TRAIN)
    return train.select(
        KEY, TARGET, balanced_class_weight(train, TARGET).alias("weight")
    )


def loan_logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a class-balanced elastic-net model and return its coefficients and odds ratios."""
    params = LogisticParams.from_c(0.1, l1_ratio=0.5, balanced=True)
    return training.compute_odds_ratios(
        spark, _fit(_build_feature_matrix(spark, data_dir), params).models[0]
    )


def loan_binomial_glm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and standardised coefficients of a GLM that penalises all features equally."""
    fit_result = _fit(
        _build_feature_matrix(spark, data_dir),
        LogisticParams.glm(alpha=0.5, lambda_value=0.001),
    )
    std_dev = F.get(vector_literal(fit_result.deviations), F.col("ordinal") - 1)
    coefficients = coefficient_table(spark, fit_result.models[0])
    return coefficients.withColumn("std_coefficient", F.col("coefficient") * std_dev)


def loan_logistic_grid(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return validation metrics for 60 logistic models, flagging the best by average precision."""
    (search_result,) = grids.run_grid_search(
        _build_feature_matrix(spark, data_dir), [grids.LOGISTIC_GRID]
    )
    metrics = search_result.write(
        spark, Reports(spark, "loan-logistic-grid", output_dir)
    )
    return metrics.withColumn("selected", F.col("grid_rank") == 1).drop("grid_rank")


def loan_glm_grid(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return validation metrics for 55 standardised-penalty GLMs, ranked by average precision."""
    (search_result,) = grids.run_grid_search(
        _build_feature_matrix(spark, data_dir), [grids.GLM_GRID]
    )
    return search_result.write(spark, Reports(spark, "loan-glm-grid", output_dir))


def loan_apply_saved_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vectorise the applications with the saved preprocessing state, without refitting."""
    inputs = LoanFeatureTransformer().transform(_read_holdout(spark, data_dir))
    return load_layout(spark, data_dir).transform(inputs).select("row_id", FEATURES)


def loan_batch_score(
    spark: SparkSession, data_dir: str, model_name: str | None = None
) -> DataFrame:
    """Return validated application scores from the named saved model, or from all saved models."""
    bundle = load_bundle(spark, data_dir)
    applications = _read_holdout(spark, data_dir)
    scores = scoring.score_applications(bundle, applications, ["row_id"], model_name)
    return scores.drop("threshold")


def loan_saved_model_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ranking and classification metrics for each saved model on the labelled loans."""
    loans = spread(_read_loans(spark, data_dir), KEY)
    return scoring.evaluate_bundle(load_bundle(spark, data_dir), loans)


def coefficient_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report each saved model's coefficients and odds ratios, flagging the top and bottom 15."""
    coefficients = (
        read_table(spark, data_dir, "saved_models")
        .select("model_name", "intercept", F.inline("coefficients"))
        .withColumnRenamed("weight", "coefficient")
        .filter("feature IS NOT NULL AND coefficient IS NOT NULL")
    )
    report = training.rank_odds_ratios(coefficients, ["model_name"])
    reports = Reports(spark, "coefficient-report", output_dir)
    return reports.summary("coefficients", report, "model_name", "ordinal")


def stream_loan_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the applications as a stream and append their scores exactly once."""
    folder = Reports(spark, "stream-loan-scoring", output_dir).folder
    job = partial(
        streams.scoring_job, bundle=load_bundle(spark, data_dir), folder=folder
    )
    return _replay_applications(spark, data_dir, job)


def stream_latest_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the applications as a stream and upsert scores for the latest version of each."""
    folder = Reports(spark, "stream-latest-scores", output_dir).folder
    job = partial(
        streams.latest_scores_job, bundle=load_bundle(spark, data_dir), folder=folder
    )
    return _replay_applications(spark, data_dir, job).drop("sent_at")


def stream_quality_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the applications as a stream and maintain daily counts of invalid and late records."""
    folder = Reports(spark, "stream-quality-monitor", output_dir).folder
    job = partial(streams.quality_monitor_job, folder=folder)
    return _replay_applications(spark, data_dir, job)


def stream_target_encoding(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the loans as a stream and derive location and lender encodings from running counts."""
    folder = Reports(spark, "stream-target-encoding", output_dir).folder
    job = partial(streams.level_counts_job, folder=folder)
    counts = replay(spark, table_path(data_dir, "loans"), streams.OUTCOME_TYPES, job)
    return streams.encodings_from_counts(counts)


def _ingest_loan_archives(
    spark: SparkSession, data_dir: str, reports: Reports
) -> DataFrame:
    labelled = archives.filter_by_role(
        read_table(spark, data_dir, "loan_archives"), LABELLED_ROLE
    )
    return archives.ingest_archives(labelled, reports)


def _read_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "loans")


def _read_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "loan_holdout")


def _replay_applications(
    spark: SparkSession, data_dir: str, job: JobFactory
) -> DataFrame:
    return replay(
        spark, table_path(data_dir, "loan_holdout"), streams.APPLICATION_TYPES, job
    )


def _split_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.with_split(_read_loans(spark, data_dir))


def _build_feature_matrix(spark: SparkSession, data_dir: str) -> FeatureMatrix:
    loans = repartition_for_reuse(
        with_split_hashes(_read_loans(spark, data_dir), [KEY]), KEY
    )
    return preparation.feature_matrix(records.with_split(loans))


def _fit(matrix: FeatureMatrix, params: LogisticParams) -> LogisticFitResult:
    return fit_logistic(matrix.train, matrix.names, TARGET, [params])
