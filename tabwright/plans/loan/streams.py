"""Streaming jobs for incoming applications and newly labelled loans. Late data is never dropped."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.functions.numbers import flag, smoothed_mean
from tabwright.models.bundle import ModelBundle
from tabwright.operators.reshaping import unpivot_categorical
from tabwright.plans.loan import records
from tabwright.plans.loan.preparation import MISSING_LEVEL, SMOOTHING
from tabwright.plans.loan.records import (
    KEY,
    LOCATION_AND_LENDER_COLUMNS,
    PREDICTOR_TYPES,
    TARGET,
)
from tabwright.plans.loan.scoring import score_loans
from tabwright.runtime.folders import Folder
from tabwright.streaming.jobs import StreamJob, create_append_job, create_merge_job
from tabwright.streaming.merged_table import latest_by, totals_by

APPLICATION_TYPES = {
    "row_id": "bigint",
    "application_id": "bigint",
    "sent_at": "timestamp_ntz",
    "received_at": "timestamp_ntz",
    **PREDICTOR_TYPES,
}
OUTCOME_TYPES = {
    KEY: "bigint",
    **dict.fromkeys(LOCATION_AND_LENDER_COLUMNS, "string"),
    TARGET: "int",
}
LATE_AFTER_HOURS = 24


def scoring_job(
    applications: DataFrame, bundle: ModelBundle, folder: Folder
) -> StreamJob:
    """Create a job that scores each incoming row with every model and appends the results."""
    scores = score_loans(bundle, applications, ["row_id", "application_id"])
    return create_append_job(scores.drop("threshold"), folder)


def latest_scores_job(
    applications: DataFrame, bundle: ModelBundle, folder: Folder
) -> StreamJob:
    """Create a job that upserts the latest score by `sent_at` for each model and application."""
    scores = score_loans(bundle, applications, ["application_id", "sent_at", "row_id"])
    merge = latest_by(["model_name", "application_id"], version=["sent_at", "row_id"])
    return create_merge_job(scores.drop("threshold"), folder, merge)


def quality_monitor_job(applications: DataFrame, folder: Folder) -> StreamJob:
    """Create a job that maintains counts of rows, late rows and rule violations per `sent_day`."""
    is_late = F.expr(f"received_at > sent_at + INTERVAL {LATE_AFTER_HOURS} HOURS")
    flags = applications.select(
        F.coalesce("sent_at", "received_at").cast("date").alias("sent_day"),
        F.lit(1).alias("n_rows"),
        flag(is_late).alias("late_rows"),
        *[
            flag(F.expr(rule.condition)).alias(rule.name)
            for rule in records.QUALITY_RULES
        ],
    )
    return create_merge_job(flags, folder, totals_by("sent_day"))


def level_counts_job(loans: DataFrame, folder: Folder) -> StreamJob:
    """Create a job that counts loans and defaults per location and lender for target encoding."""
    unpivoted = unpivot_categorical(
        records.filter_labelled(loans),
        LOCATION_AND_LENDER_COLUMNS,
        [TARGET],
        MISSING_LEVEL,
    )
    counts = unpivoted.selectExpr(
        "column_name", "level_name", "1 AS n", f"{TARGET} AS n_defaults"
    )
    return create_merge_job(counts, folder, totals_by("column_name", "level_name"))


def encodings_from_counts(counts: DataFrame) -> DataFrame:
    """Add each level's smoothed default rate.

    Encodings are computed on read because the global default rate changes as loans arrive.
    """
    n_loans = F.col("n")
    n_defaults = F.col("n_defaults")
    first_column_counts = counts.filter(
        F.col("column_name") == LOCATION_AND_LENDER_COLUMNS[0]
    )
    global_default_rate = first_column_counts.agg(
        F.try_divide(F.sum(n_defaults), F.sum(n_loans))
    ).first()[0]
    return counts.withColumn(
        "encoded", smoothed_mean(n_defaults, n_loans, global_default_rate, SMOOTHING)
    )
