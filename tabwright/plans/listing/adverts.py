"""Advert schema, deduplication, train/validation/test splitting and profiling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.operators.cleaning import drop_duplicate_rows
from tabwright.operators.profiling import (
    adjusted_skewness,
    cardinality,
    histogram,
    numeric_summary,
)
from tabwright.operators.reshaping import global_row_number
from tabwright.operators.splitting import SPLIT, random_split
from tabwright.operators.validation import validate_schema
from tabwright.runtime.parallel import run_concurrently
from tabwright.sources.reports import Reports

KEY, PRICE = "listing_id", "price"
# Advert columns in file order, with their types in the `listings` table.
COLUMN_TYPES = {
    "mark": "string",
    "model": "string",
    "generation_name": "string",
    "prod_year": "bigint",
    "mileage": "bigint",
    "vol_engine": "bigint",
    "fuel": "string",
    "city": "string",
    "province": "string",
    "price": "double",
}
COLUMNS = tuple(COLUMN_TYPES)
NUMERIC = ("prod_year", "mileage", "vol_engine")
LOW_CARDINALITY = ("mark", "fuel", "province")
HIGH_CARDINALITY = ("model", "generation_name", "city")
CATEGORIES = LOW_CARDINALITY + HIGH_CARDINALITY

TEST_FRACTION = VALIDATION_SHARE = 0.2
PRICE_BINS = 60


def deduplicate_adverts(adverts: DataFrame, keys: Sequence[str] = (KEY,)) -> DataFrame:
    """Deduplicate adverts, keeping the lowest key and the occurrence count in `copies`."""
    validate_schema(adverts, required=[*keys, *CATEGORIES], numeric=[*NUMERIC, PRICE])
    return drop_duplicate_rows(adverts.select(*keys, *COLUMNS), keys)


def report_duplicates(deduped_df: DataFrame, reports: Reports) -> tuple[int, int]:
    """Write the total, kept and dropped row counts, and return the kept and dropped counts."""
    n_unique, n_rows = deduped_df.agg(
        F.count("*"), F.coalesce(F.sum("copies"), F.lit(0))
    ).first()
    reports.document(
        "duplicates", {"rows": n_rows, "kept": n_unique, "dropped": n_rows - n_unique}
    )
    return n_unique, n_rows - n_unique


def with_split(deduped_df: DataFrame, keys: Sequence[str] = (KEY,)) -> DataFrame:
    """Split adverts with a price 64/16/20. Materialize `deduped_df` first, as it is rescanned."""
    labelled = deduped_df.filter(F.col(PRICE).isNotNull()).drop("copies")
    return labelled.withColumn(
        SPLIT, random_split(labelled, keys, TEST_FRACTION, VALIDATION_SHARE)
    )


def write_cardinality(deduped_df: DataFrame, reports: Reports) -> DataFrame:
    """Write distinct and null counts per categorical column, ranked by cardinality."""
    counts = cardinality(deduped_df, CATEGORIES).withColumnRenamed(
        "column_name", "feature"
    )
    ranked = counts.withColumn(
        "ordinal", global_row_number(F.desc("n_unique"), "feature")
    )
    return reports.summary("cardinality", ranked, "ordinal")


def price_summary(deduped_df: DataFrame) -> DataFrame:
    """Compute price statistics, with exact quartiles and skewness. Scans the input repeatedly."""
    summary, (skew,) = run_concurrently(
        deduped_df.sparkSession,
        lambda: numeric_summary(deduped_df, [PRICE]),
        deduped_df.agg(adjusted_skewness(F.col(PRICE))).first,
    )
    return summary.drop("column_name").withColumn("skew", F.lit(skew).cast("double"))


def price_histogram(deduped_df: DataFrame) -> DataFrame:
    """Compute equal-width histograms of price and log1p(price), which compresses the long tail."""
    return histogram(
        deduped_df, {"raw": F.col(PRICE), "log1p": F.log1p(PRICE)}, PRICE_BINS
    )
