"""Score new adverts with a saved factor model, and audit exports before they are used."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.features.persistence import load_preprocessor, save_preprocessor
from tabwright.operators.profiling import cardinality
from tabwright.plans.listing import adverts
from tabwright.plans.listing.adverts import COLUMNS, PRICE
from tabwright.plans.listing.experiments import FACTOR_PENALTIES, FactorFits
from tabwright.runtime.parallel import run_concurrently
from tabwright.runtime.storage import materialize
from tabwright.sources.reports import Reports

PRICE_STATISTICS = (
    "mean_value",
    "std_dev",
    "min_value",
    "q25",
    "q50",
    "q75",
    "max_value",
    "skew",
)


def train_price_model(split_adverts: DataFrame, model_dir: str) -> None:
    """Fit the ridge factor model on the train split and save it with its preprocessing stages."""
    fits = FactorFits.fit(split_adverts, [FACTOR_PENALTIES["ridge"]])
    save_preprocessor(split_adverts.sparkSession, fits.steps, model_dir)


def predict_prices(
    new_adverts: DataFrame, keys: Sequence[str], model_dir: str, reports: Reports
) -> DataFrame:
    """Write and return each advert's predicted price and residual (asking price minus prediction).

    `unseen_levels` counts categories not seen in training; more means a less reliable prediction.
    """
    scored = load_preprocessor(new_adverts.sparkSession, model_dir).transform(
        new_adverts
    )
    prediction = F.col("predictions")[0]
    outputs = [
        prediction.alias("prediction"),
        (F.col(PRICE) - prediction).alias("residual"),
    ]
    return reports.table(
        "priced_adverts", scored.select(*keys, PRICE, "unseen_levels", *outputs)
    )


def audit_adverts(
    listings: DataFrame, keys: Sequence[str], reports: Reports
) -> DataFrame:
    """Report per-column null and distinct counts and price statistics for deduplicated adverts."""
    deduped_df = materialize(adverts.deduplicate_adverts(listings, keys))
    (n_rows, n_dropped), stats = run_concurrently(
        listings.sparkSession,
        lambda: adverts.report_duplicates(deduped_df, reports),
        lambda: reports.summary(
            "price_summary", adverts.price_summary(deduped_df)
        ).first(),
    )
    is_price = F.col("column_name") == PRICE
    audit = cardinality(deduped_df, COLUMNS).select(
        "column_name",
        F.lit(n_rows).cast("bigint").alias("n_rows"),
        F.lit(n_dropped).cast("bigint").alias("n_dropped"),
        "n_missing",
        "n_unique",
        *[
            F.when(is_price, stats[name]).cast("double").alias(name)
            for name in PRICE_STATISTICS
        ],
    )
    return reports.summary("export_audit", audit, "column_name")
