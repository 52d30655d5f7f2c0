"""Score loan applications with a saved model bundle and validate the output."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.errors import ValidationError
from tabwright.evaluation.classification import CONFUSION_CELLS
from tabwright.evaluation.ranking import METRIC_COLUMNS, ranking_metrics
from tabwright.functions.vectors import FEATURES
from tabwright.models.bundle import ModelBundle
from tabwright.operators.validation import PROBABILITIES, score_checks, validate_schema
from tabwright.plans.loan.archives import RECORD_KEY, ParsedArchives
from tabwright.plans.loan.preparation import LoanFeatureTransformer
from tabwright.plans.loan.records import TARGET, filter_labelled
from tabwright.runtime.parallel import run_concurrently
from tabwright.runtime.small import create_local_df
from tabwright.runtime.storage import freeze
from tabwright.sources.reports import Reports

SCORE_COLUMNS = ("label", *PROBABILITIES)


def score_loans(
    bundle: ModelBundle,
    loans: DataFrame,
    passthrough_columns: Sequence[str],
    model_name: str | None = None,
) -> DataFrame:
    """Transform raw loan predictors and apply `ModelBundle.score`. Lazy and supports streaming."""
    return bundle.score(
        LoanFeatureTransformer().transform(loans), passthrough_columns, model_name
    )


def score_applications(
    bundle: ModelBundle,
    applications: DataFrame,
    passthrough_columns: Sequence[str],
    model_name: str | None = None,
) -> DataFrame:
    """Score unlabelled applications with the named model or all models, and validate the output."""
    validate_schema(applications, required=passthrough_columns, forbidden=[TARGET])
    lazy_scores = score_loans(bundle, applications, passthrough_columns, model_name)
    scores, expected_rows = run_concurrently(
        lazy_scores.sparkSession, lambda: freeze(lazy_scores), applications.count
    )
    require_valid_scores(scores, expected_rows, bundle.model_names(model_name))
    return scores


def score_with_features(
    bundle: ModelBundle,
    applications: DataFrame,
    passthrough_columns: Sequence[str],
    features: Mapping[str, str],
) -> DataFrame:
    """Return validated scores from the bundle's final model, along with selected feature values.

    `features` maps each output column name to a feature name.
    """
    validate_schema(applications, required=passthrough_columns, forbidden=[TARGET])
    vectors = bundle.layout.transform(LoanFeatureTransformer().transform(applications))
    get_feature_index = bundle.layout.names.index
    feature_columns = {
        output: F.col(FEATURES)[get_feature_index(name)]
        for output, name in features.items()
    }
    model_name = bundle.metadata["final_model"]
    scores = freeze(
        bundle.score_vectors(
            vectors.withColumns(feature_columns),
            [*passthrough_columns, *feature_columns],
            model_name,
        )
    )
    require_valid_scores(scores, applications.count(), [model_name])
    return scores


def require_valid_scores(
    scores: DataFrame, expected_rows: int, model_names: Sequence[str]
) -> None:
    """Raise unless each model has one row per input, 0/1 labels and probabilities that sum to 1."""
    checks = score_checks(scores, expected_rows, groups=["model_name"]).collect()
    errors = [
        f"{check.model_name}: {check.check_name} is off by {check.observed}"
        for check in checks
        if not check.passed
    ]
    if expected_rows:
        missing_models = set(model_names) - {check.model_name for check in checks}
        errors += [f"{name}: no rows" for name in sorted(missing_models)]
    if errors:
        raise ValidationError("invalid scores: " + "; ".join(errors))


def evaluate_bundle(bundle: ModelBundle, loans: DataFrame) -> DataFrame:
    """Compute each model's ranking metrics, log loss and confusion matrix on the labelled loans."""
    group_columns = ["model_name", "threshold"]
    scores = score_loans(bundle, filter_labelled(loans), [TARGET]).select(
        *group_columns, TARGET, "probability_1"
    )
    metrics = ranking_metrics(
        freeze(scores), group_columns, TARGET, "probability_1", "threshold"
    )
    models = create_local_df(
        loans.sparkSession,
        [
            (name, classifier.threshold)
            for name, classifier in bundle.classifiers.items()
        ],
        "model_name string, threshold double",
    )
    all_model_metrics = models.join(metrics, group_columns, "left").fillna(
        0, ["n", *CONFUSION_CELLS]
    )
    return all_model_metrics.select("model_name", *METRIC_COLUMNS)


def run_holdout_scoring(
    archives: DataFrame,
    bundle: ModelBundle,
    reports: Reports,
    model_name: str | None = None,
    aliases: Mapping[str, str] | None = None,
) -> DataFrame:
    """Score the records in the holdout archives and write CSV predictions partitioned by model.

    Archives that contain the target column are rejected and listed under `refused`, since label
    leakage cannot be ruled out for their scores.
    """
    # An unknown model name should fail before any archive is read.
    bundle.model_names(model_name)
    parsed_archives = ParsedArchives.read(archives, aliases)

    def score_and_write() -> DataFrame:
        applications = parsed_archives.without_target().loans().drop(TARGET)
        scores = score_applications(
            bundle, applications, [*RECORD_KEY, "source_index"], model_name
        )
        predictions = scores.select(
            "model_name", F.col("source_index").alias("index"), *SCORE_COLUMNS
        )
        reports.csv("predictions", predictions, partition_by="model_name")
        return scores

    scores, *_ = run_concurrently(
        archives.sparkSession,
        score_and_write,
        lambda: reports.csv("refused", parsed_archives.files_with_target()),
        lambda: reports.table("set_aside", parsed_archives.set_aside()),
    )
    return scores.drop("threshold")
