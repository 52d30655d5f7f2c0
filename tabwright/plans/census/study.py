"""End-to-end census pipeline: ingest raw lines, tune an income classifier and test it once."""

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tabwright.errors import MissingInputError
from tabwright.evaluation.classification import (
    CONFUSION_CELLS,
    SCORE_COLUMNS,
    per_class_report,
)
from tabwright.features.encoding import Encode
from tabwright.features.stages import Preprocessor
from tabwright.neighbours.blocks import EUCLIDEAN
from tabwright.operators.profiling import quality_summary
from tabwright.operators.splitting import TEST, VALIDATION
from tabwright.plans.census import records as census
from tabwright.plans.census.experiments import (
    BASELINE_K,
    SWEEP_KS,
    IncomeClassifier,
    distance_diagnostics,
    summarize_encoding_trials,
    evaluate_encodings,
)
from tabwright.plans.census.preparation import (
    ONE_HOT_COUNTRY,
    TARGET_COUNTRY,
    encoding_examples,
    feature_matrix,
)
from tabwright.runtime.parallel import run_concurrently
from tabwright.runtime.small import create_local_df
from tabwright.sources.reports import Reports

CLASS_NAMES = {"0": "<=50K", "1": ">50K"}


def run_income_study(lines: DataFrame, reports: Reports) -> DataFrame:
    """Run every step, write its report, and return the summary `metric, metric_value` rows.

    `lines` has columns `line_id, file_name, file_role, line_no, line_text`. Test lines affect only
    the metrics prefixed with `test_`.
    """
    spark = lines.sparkSession
    _require_both_files(lines)
    ingested, records = _ingest_and_split(lines, reports)
    one_hot, target = evaluate_encodings(
        records, [ONE_HOT_COUNTRY, TARGET_COUNTRY], max(SWEEP_KS)
    )
    matrix = target.classifier.matrix
    encoder = next(
        stage for stage in matrix.preprocessor.stages if isinstance(stage, Encode)
    )
    (best, test_scores, _), ratios, *_ = run_concurrently(
        spark,
        lambda: _tune_and_test(target.classifier, reports),
        lambda: _distance_ratios(records, matrix.preprocessor, reports),
        lambda: write_quality_summary(ingested, reports),
        lambda: matrix.check(reports),
        lambda: reports.summary(
            "encoding_comparison", summarize_encoding_trials(spark, [one_hot, target])
        ),
        lambda: write_encoding_examples(encoder, reports),
    )

    metrics = {
        "baseline_accuracy": target.scores.accuracy,
        "baseline_f1": target.scores.f1,
        "onehot_features": len(one_hot.classifier.matrix.names),
        "target_features": len(matrix.names),
        "onehot_f1": one_hot.scores.f1,
        "target_f1": target.scores.f1,
        **ratios,
        "best_k": best.k,
        "best_p": best.p,
        "best_f1": best.f1,
        **{f"test_{cell}": test_scores[cell] for cell in CONFUSION_CELLS},
        "test_accuracy": test_scores.accuracy,
        "test_precision": test_scores.precision_score,
        "test_recall": test_scores.recall_score,
        "test_f1": test_scores.f1,
    }
    summary = create_local_df(
        spark, metrics.items(), "metric string, metric_value double"
    )
    return reports.summary("final_summary", summary)


def run_class_report(lines: DataFrame, reports: Reports) -> DataFrame:
    """Report per-class scores for the baseline (validation split) and tuned model (test split)."""
    _, records = _ingest_and_split(lines, reports)
    return _tune_and_test(
        IncomeClassifier.fit(feature_matrix(records), max(SWEEP_KS)), reports
    )[-1]


def write_quality_summary(typed_records: DataFrame, reports: Reports) -> DataFrame:
    """Profile the development set's features before missing-value markers are replaced by null."""
    summary = quality_summary(
        census.filter_development(typed_records),
        census.NUMERIC,
        census.CATEGORIES,
        census.MISSING_MARKER,
    )
    return reports.summary("quality_summary", summary, "kind", "feature")


def write_encoding_examples(country_encoder: Encode, reports: Reports) -> DataFrame:
    """Write sample country encodings and the fallback value for manual inspection."""
    examples = encoding_examples(country_encoder)
    return reports.summary("country_encodings", examples, "is_fallback", census.COUNTRY)


def _require_both_files(lines: DataFrame) -> None:
    roles = (census.DEVELOPMENT_ROLE, census.TEST_ROLE)
    counts = lines.agg(
        *[F.count_if(F.col(census.ROLE) == role) for role in roles]
    ).first()
    for role, n_lines in zip(roles, counts):
        if not n_lines:
            raise MissingInputError(
                f"the census study needs lines with file_role {role!r}"
            )


def _ingest_and_split(
    lines: DataFrame, reports: Reports
) -> tuple[DataFrame, DataFrame]:
    ingested = census.ingest_lines(lines, reports).withColumnRenamed(
        "line_id", census.KEY
    )
    return ingested, census.with_split(census.clean_records(ingested))


def _distance_ratios(
    records: DataFrame, preprocessor: Preprocessor, reports: Reports
) -> dict[str, float | None]:
    summary = reports.summary(
        "distance_diagnostics", distance_diagnostics(records, preprocessor)
    )
    return {f"ratio_{row.setting}": row.mean_ratio for row in summary.collect()}


def _tune_and_test(
    classifier: IncomeClassifier, reports: Reports
) -> tuple[Row, Row, DataFrame]:
    """Tune `k` and `p`; return the best model's validation and test scores and the class report."""
    sweep = reports.summary("sweep", classifier.sweep(), F.desc("p"), "k")
    scores_by_params = {(row.p, row.k): row for row in sweep.collect()}
    best = next(row for row in scores_by_params.values() if row.selected)
    test_scores = classifier.scores(TEST, [best.k], best.p).first()
    evaluations = [
        ("baseline", VALIDATION, scores_by_params[EUCLIDEAN, BASELINE_K]),
        ("tuned", VALIDATION, best),
        ("tuned", TEST, test_scores),
    ]
    confusion = create_local_df(
        sweep.sparkSession,
        [
            (name, split, s.p, s.k, s.tn, s.fp, s.fn, s.tp)
            for name, split, s in evaluations
        ],
        "setting string, split_name string, p int, k int, tn long, fp long, fn long, tp long",
    )
    reports.summary("confusion_counts", confusion)
    report_counts = confusion.filter(f"setting = 'baseline' OR split_name = '{TEST}'")
    by_class = (
        per_class_report(report_counts.filter("tn + fp + fn + tp > 0"))
        .replace(CLASS_NAMES, subset="row_name")
        .select(
            "split_name", "row_name", "k", "p", *SCORE_COLUMNS, "support", "accuracy"
        )
    )
    return (
        best,
        test_scores,
        reports.summary("class_report", by_class, F.desc("split_name"), "row_name"),
    )
