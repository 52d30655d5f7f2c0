"""Check that every query expressible in SQL matches its reference SQL in DuckDB."""

from functools import partial

import pytest

from tabwright.neighbours.index import NeighbourIndex
from tabwright.operators import lookup
from tabwright.plans.backtest import queries as backtest
from tabwright.plans.backtest import sql as backtest_sql
from tabwright.plans.census import queries as census
from tabwright.plans.census import sql as census_sql
from tabwright.plans.dense import queries as dense
from tabwright.plans.dense import sql as dense_sql
from tabwright.plans.listing import queries as listing
from tabwright.plans.listing import sql as listing_sql
from tabwright.plans.loan import queries as loan
from tabwright.plans.loan import sql as loan_sql
from tabwright.sources import csv_files
from tests.support import assert_same_table

REFERENCE_SQL = {
    census.census_income_study: census_sql.STUDY_SUMMARY,
    census.census_class_report: census_sql.CLASS_REPORT,
    census.census_ingest: census_sql.INGESTED_LINES,
    census.census_overview: census_sql.FILE_OVERVIEW,
    census.census_class_distribution: census_sql.CLASS_DISTRIBUTION,
    census.census_quality_summary: census_sql.QUALITY_SUMMARY,
    census.census_clean: census_sql.CLEAN_RECORDS,
    census.census_split: census_sql.SPLIT_RECORDS,
    census.census_split_summary: census_sql.SPLIT_SUMMARY,
    census.census_head_subsets: census_sql.SPLIT_SAMPLES,
    census.census_impute_mode: census_sql.MODE_IMPUTED,
    census.census_one_hot: census_sql.ONE_HOT_POSITIONS,
    census.census_target_encode: census_sql.ENCODED_COUNTRIES,
    census.census_standardize: census_sql.STANDARDIZED_NUMBERS,
    census.census_feature_matrix: census_sql.FEATURE_MATRIX,
    census.census_matrix_checks: census_sql.MATRIX_SHAPES,
    census.knn_distances_from_one: census_sql.SINGLE_QUERY_DISTANCES,
    census.knn_join: census_sql.NEAREST_NEIGHBOURS,
    census.knn_classify: census_sql.NEIGHBOUR_VOTES,
    census.knn_distance_diagnostics: census_sql.DISTANCE_DIAGNOSTICS,
    census.knn_encoding_comparison: census_sql.ENCODING_COMPARISON,
    census.knn_sweep: census_sql.NEIGHBOUR_SWEEP,
    dense.dense_knn_classify: dense_sql.NEIGHBOUR_VOTES,
    listing.listing_ingest: listing_sql.INGESTED_ADVERTS,
    listing.listing_file_schemas: listing_sql.FILE_SCHEMAS,
    listing.listing_dedup: listing_sql.UNIQUE_ADVERTS,
    listing.listing_missingness: listing_sql.MISSINGNESS,
    listing.listing_price_summary: listing_sql.PRICE_SUMMARY,
    listing.listing_cardinality: listing_sql.CARDINALITY,
    listing.listing_price_histogram: listing_sql.PRICE_HISTOGRAM,
    listing.listing_split: listing_sql.SPLIT_ADVERTS,
    listing.listing_unseen_level_audit: listing_sql.UNSEEN_LEVELS,
    listing.listing_features: listing_sql.ENGINEERED_FEATURES,
    listing.listing_frequency_encode: listing_sql.LEVEL_FREQUENCIES,
    listing.listing_group_rare: listing_sql.GROUPED_MODELS,
    listing.listing_feature_matrix: listing_sql.FEATURE_MATRIX,
    listing.listing_matrix_checks: listing_sql.MATRIX_SHAPES,
    listing.listing_mean_baseline: listing_sql.MEAN_BASELINE,
    loan.loan_quality_report: loan_sql.QUALITY_REPORT,
    loan.loan_missingness: loan_sql.MISSINGNESS,
    loan.loan_numeric_summary: loan_sql.NUMERIC_SUMMARY,
    loan.loan_sample: loan_sql.SAMPLED_LOANS,
    loan.loan_split: loan_sql.SPLIT_LOANS,
    loan.loan_split_summary: loan_sql.SPLIT_SUMMARY,
    loan.loan_split_overlap_audit: loan_sql.SPLIT_OVERLAP,
    loan.loan_unseen_level_audit: loan_sql.UNSEEN_LEVELS,
    loan.loan_state_leakage_audit: loan_sql.ENCODING_LEAKAGE,
    loan.loan_code_cleanup: loan_sql.CLEAN_CODES,
    loan.loan_features: loan_sql.RISK_FEATURES,
    loan.loan_impute_median: loan_sql.MEDIAN_IMPUTED,
    loan.loan_smoothed_target_encode: loan_sql.ENCODED_APPLICATIONS,
    loan.loan_column_roles: loan_sql.COLUMN_ROLES,
    loan.loan_feature_matrix: loan_sql.FEATURE_MATRIX,
    loan.loan_balanced_weights: loan_sql.BALANCED_WEIGHTS,
    loan.loan_apply_saved_state: loan_sql.SAVED_STATE_VECTORS,
    loan.loan_batch_score: loan_sql.APPLICATION_SCORES,
    loan.loan_saved_model_evaluation: loan_sql.SAVED_MODEL_METRICS,
    loan.coefficient_report: loan_sql.RANKED_COEFFICIENTS,
    loan.stream_loan_scoring: loan_sql.DELIVERY_SCORES,
    loan.stream_latest_scores: loan_sql.LATEST_SCORES,
    loan.stream_quality_monitor: loan_sql.DAILY_QUALITY,
    loan.stream_target_encoding: loan_sql.LEVEL_ENCODINGS,
    backtest.validate_scores: backtest_sql.SCORE_CHECKS,
    backtest.confusion_metrics: backtest_sql.CONFUSION_METRICS,
    backtest.classification_report: backtest_sql.PER_CLASS_REPORT,
    backtest.roc_auc: backtest_sql.ROC_AREA,
    backtest.average_precision: backtest_sql.AVERAGE_PRECISION,
    backtest.log_loss: backtest_sql.LOG_LOSS,
    backtest.best_f1_threshold: backtest_sql.BEST_THRESHOLDS,
    backtest.metrics_by_split: backtest_sql.METRICS_BY_SPLIT,
    backtest.select_and_test: backtest_sql.WINNER_METRICS,
    backtest.label_agreement: backtest_sql.CLASS_AGREEMENT,
    backtest.regression_metrics: backtest_sql.REGRESSION_ERRORS,
    backtest.residual_summary: backtest_sql.RESIDUAL_EXTREMES,
    backtest.residual_profile: backtest_sql.RESIDUAL_BINS,
    backtest.price_agreement: backtest_sql.PRICE_AGREEMENT,
}


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_dir, duck, query):
    assert_same_table(query(spark, data_dir), duck(REFERENCE_SQL[query]))


@pytest.mark.parametrize(
    "query",
    [
        census.knn_sweep,
        dense.dense_knn_classify,
        listing.listing_ingest,
        listing.listing_feature_matrix,
        loan.loan_split_overlap_audit,
        loan.loan_batch_score,
        loan.stream_latest_scores,
        backtest.metrics_by_split,
        backtest.residual_profile,
    ],
    ids=lambda query: query.__name__,
)
def test_large_table_code_paths_match_reference_sql(
    spark, data_dir, duck, query, monkeypatch
):
    build_partitioned_index = partial(
        NeighbourIndex.build, broadcast_bytes=0, cell_rows=200
    )
    monkeypatch.setattr(NeighbourIndex, "build", build_partitioned_index)
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(lookup, "HOT_KEYS", 3)
    monkeypatch.setattr(csv_files, "LARGE_FILE_BYTES", 5000)
    assert_same_table(query(spark, data_dir), duck(REFERENCE_SQL[query]))
