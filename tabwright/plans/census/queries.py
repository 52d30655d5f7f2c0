"""Census queries over `census_lines` (raw file lines) and `census_records` (raw fields)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.features.encoding import CountEncoder, OneHotLevelIndexer, TargetEncoder
from tabwright.features.imputation import ModeImputer
from tabwright.features.levels import count_levels
from tabwright.features.scaling import ImputingStandardizer
from tabwright.features.together import SharedScanEstimator
from tabwright.functions.text import normalize_label
from tabwright.functions.vectors import FEATURES, distance_to
from tabwright.neighbours.blocks import EUCLIDEAN, MANHATTAN
from tabwright.neighbours.index import NeighbourIndex, explode_neighbours
from tabwright.neighbours.voting import binary_votes
from tabwright.operators.profiling import (
    class_distribution,
    preview_rows,
    table_overview,
)
from tabwright.operators.sampling import sample_per_group
from tabwright.operators.splitting import (
    SPLIT,
    TEST,
    TRAIN,
    VALIDATION,
    filter_splits,
    split_summary,
    with_split_hashes,
)
from tabwright.plans.census import experiments, records, study
from tabwright.plans.census.experiments import BASELINE_K, SWEEP_KS, IncomeClassifier
from tabwright.plans.census.preparation import COUNTRY_STRATEGIES, feature_matrix
from tabwright.plans.census.records import (
    CATEGORIES,
    COUNTRY,
    INCOME,
    KEY,
    LABEL,
    NUMERIC,
    ROLE,
)
from tabwright.runtime.parallel import spread
from tabwright.runtime.storage import freeze, materialize
from tabwright.sources.reports import Reports
from tabwright.sources.tables import read_table

SAMPLE_SIZES = {TRAIN: 1000, VALIDATION: 100}


def census_income_study(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest, profile, compare encodings, tune k and the metric, then test the best model once."""
    lines_df = read_table(spark, data_dir, "census_lines")
    return study.run_income_study(
        lines_df, Reports(spark, "census-income-study", output_dir)
    )


def census_class_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report per-class metrics for the baseline on validation and the tuned model on test."""
    lines_df = read_table(spark, data_dir, "census_lines")
    return study.run_class_report(
        lines_df, Reports(spark, "census-class-report", output_dir)
    )


def census_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse headerless lines into typed records, quarantining lines without exactly 15 fields."""
    lines_df = read_table(spark, data_dir, "census_lines")
    return records.ingest_lines(lines_df, Reports(spark, "census-ingest", output_dir))


def census_overview(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarize each file's size, income labels and first ids. Write parsed types and a preview."""
    raw_df = _read_raw_records(spark, data_dir)
    overview_df = freeze(
        table_overview(raw_df, ROLE, KEY, normalize_label(F.col(INCOME)))
    )
    preview_df = records.typed(preview_rows(raw_df, KEY, overview_df))
    reports = Reports(spark, "census-overview", output_dir)
    reports.document("column_types", dict(preview_df.dtypes))
    reports.csv("preview", preview_df)
    return overview_df.withColumnRenamed("labels", "income_labels")


def census_class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each file's class distribution and majority-class baseline accuracy."""
    income_class = F.coalesce(
        normalize_label(F.col(INCOME)), F.lit(records.MISSING_MARKER)
    )
    labelled_df = _read_raw_records(spark, data_dir).withColumn(
        "income_class", income_class
    )
    return class_distribution(labelled_df, "income_class", [ROLE])


def census_quality_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile distinct values, missing markers and range per predictor in the development set."""
    reports = Reports(spark, "census-quality-summary", output_dir)
    return study.write_quality_summary(
        records.typed(_read_raw_records(spark, data_dir)), reports
    )


def census_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim strings, parse numbers, replace '?' with null and add a binary label."""
    return records.clean_records(records.typed(_read_raw_records(spark, data_dir)))


def census_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign development records to a stratified 75/25 train/validation split, the rest to test."""
    return records.with_split(census_clean(spark, data_dir)).select(KEY, LABEL, SPLIT)


def census_split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row count and high-income rate of each split."""
    return split_summary(census_split(spark, data_dir), LABEL)


def census_head_subsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically sample 1,000 training and 100 validation rows for manual model checks."""
    sample_df = sample_per_group(
        census_split(spark, data_dir), [KEY], SPLIT, SAMPLE_SIZES
    )
    return sample_df.select(KEY, SPLIT, "ordinal", LABEL)


def census_impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing categorical values with each column's mode in the development set."""
    cleaned_df = census_clean(spark, data_dir)
    imputer = ModeImputer(CATEGORIES).fit(records.filter_development(cleaned_df))
    imputed_df = imputer.transform(
        cleaned_df.withColumn("n_filled", imputer.n_filled())
    )
    return imputed_df.select(KEY, *CATEGORIES, "n_filled")


def census_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's active one-hot indices and names, fitted on the development set."""
    imputed_df = _load_imputed_records(spark, data_dir, CATEGORIES)
    level_counts = count_levels(records.filter_development(imputed_df), CATEGORIES)
    index_cols = {name: f"{name}_position" for name in CATEGORIES}
    indexed_df = (
        OneHotLevelIndexer(index_cols).from_counts(level_counts).transform(imputed_df)
    )
    indicator_names = [
        F.when(F.col(index_col).isNotNull(), F.concat(F.lit(f"{name}_"), name))
        for name, index_col in index_cols.items()
    ]
    return indexed_df.select(
        KEY,
        F.lit(sum(level_counts.n_levels.values())).alias("n_indicators"),
        F.array_compact(F.array(*index_cols.values())).alias("hot_positions"),
        F.array_compact(F.array(*indicator_names)).alias("hot_names"),
    )


def census_target_encode(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Target-encode each record's country as its high-income rate in the development set."""
    imputed_df = _load_imputed_records(spark, data_dir, [COUNTRY])
    encoders = [
        TargetEncoder({COUNTRY: "encoded"}, LABEL),
        CountEncoder({COUNTRY: "level_rows"}),
    ]
    model = SharedScanEstimator(encoders).fit(records.filter_development(imputed_df))
    study.write_encoding_examples(
        model.stages[0], Reports(spark, "census-countries", output_dir)
    )
    return model.transform(imputed_df).select(KEY, COUNTRY, "level_rows", "encoded")


def census_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute and standardize the numeric columns using development set statistics."""
    cleaned_df = census_clean(spark, data_dir)
    standardizer = ImputingStandardizer(NUMERIC).fit(
        records.filter_development(cleaned_df)
    )
    return standardizer.transform(cleaned_df).select(KEY, *NUMERIC)


def census_feature_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build scaled feature vectors and save the preprocessing state fitted on the training rows."""
    matrix = feature_matrix(_load_split_records(spark, data_dir))
    matrix.save_state(Reports(spark, "census-feature-matrix", output_dir))
    return matrix.rows


def census_matrix_checks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report each split's matrix shape, failing on mismatched columns or missing values."""
    matrix = feature_matrix(_load_split_records(spark, data_dir))
    return matrix.check(Reports(spark, "census-matrix-checks", output_dir))


def knn_distances_from_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute L2 and L1 distances from the lowest-id validation record to each training record."""
    matrix = feature_matrix(_load_split_records(spark, data_dir))
    query_row = matrix.validation.orderBy(KEY).select(KEY, FEATURES).first()
    query_id, query_vector = query_row or (None, [])
    return matrix.train.filter(F.lit(query_row is not None)).select(
        F.col(KEY).alias("train_id"),
        F.lit(query_id).cast("bigint").alias("query_id"),
        F.col(LABEL).alias("train_label"),
        distance_to(FEATURES, query_vector, EUCLIDEAN).alias("euclidean"),
        distance_to(FEATURES, query_vector, MANHATTAN).alias("manhattan"),
    )


def knn_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact five nearest training records for each validation record."""
    return explode_neighbours(
        _fit_classifier(spark, data_dir).neighbours([VALIDATION]), KEY
    )


def knn_join_approx(
    spark: SparkSession, data_dir: str, recall: float = 0.95
) -> DataFrame:
    """Find five approximate nearest training records per held-out record, targeting `recall`."""
    matrix = feature_matrix(_load_split_records(spark, data_dir)).stored()
    index = NeighbourIndex.build_approximate(matrix.train, KEY, LABEL, BASELINE_K)
    neighbours_df = index.search(
        filter_splits(matrix.rows, VALIDATION, TEST), KEY, BASELINE_K, recall=recall
    )
    return explode_neighbours(neighbours_df, KEY).drop("train_label")


def knn_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each held-out record by majority vote of its five nearest training records."""
    predictions_df = binary_votes(
        _fit_classifier(spark, data_dir).neighbours([VALIDATION, TEST]), [BASELINE_K]
    )
    return predictions_df.select(KEY, SPLIT, LABEL, "positive_votes", "predicted")


def knn_distance_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how scaling changes distances from 25 validation records to all training records."""
    split_df = _load_split_records(spark, data_dir)
    preprocessor = feature_matrix(split_df).preprocessor
    return experiments.distance_diagnostics(split_df, preprocessor)


def knn_encoding_comparison(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strategies: Sequence[str] = COUNTRY_STRATEGIES,
) -> DataFrame:
    """Compare one-hot and target encoding of the country. The saved report also has run times."""
    trials = experiments.evaluate_encodings(
        _load_split_records(spark, data_dir), strategies
    )
    summary_df = experiments.summarize_encoding_trials(spark, trials)
    reports = Reports(spark, "knn-encoding-comparison", output_dir)
    return reports.summary("encoding_comparison", summary_df).drop(
        "seconds", "shared_seconds", "best"
    )


def knn_sweep(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Grid search ten values of k and both distance metrics, flagging the best on validation."""
    sweep_df = _fit_classifier(spark, data_dir, max(SWEEP_KS)).sweep()
    report_df = Reports(spark, "knn-sweep", output_dir).summary(
        "sweep", sweep_df, F.desc("p"), "k"
    )
    return report_df.select("p", "k", "accuracy", "f1", "selected")


def _read_raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "census_records").select(
        KEY, ROLE, *records.RAW_COLUMNS
    )


def _load_imputed_records(
    spark: SparkSession, data_dir: str, categories: Sequence[str]
) -> DataFrame:
    cleaned_df = census_clean(spark, data_dir)
    return (
        ModeImputer(categories)
        .fit(records.filter_development(cleaned_df))
        .transform(cleaned_df)
    )


def _load_split_records(spark: SparkSession, data_dir: str) -> DataFrame:
    cleaned_df = records.clean_records(
        records.typed(spread(_read_raw_records(spark, data_dir), KEY))
    )
    return records.with_split(materialize(with_split_hashes(cleaned_df, [KEY])))


def _fit_classifier(
    spark: SparkSession, data_dir: str, max_k: int = BASELINE_K
) -> IncomeClassifier:
    return IncomeClassifier.fit(
        feature_matrix(_load_split_records(spark, data_dir)), max_k
    )
