"""Loan column definitions, data quality rules and the train/validation/test split."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.operators.cleaning import data_columns
from tabwright.operators.profiling import QualityRule, missingness, quality_report
from tabwright.operators.splitting import SPLIT, stratified_split
from tabwright.runtime.small import collect_sorted
from tabwright.runtime.storage import freeze
from tabwright.sources.reports import Reports

KEY, TARGET = "loan_id", "mis_status"
# The predictors in table order, with their types in the `loans` table.
PREDICTOR_TYPES = {
    "city": "string",
    "state": "string",
    "zip": "bigint",
    "bank": "string",
    "bank_state": "string",
    "naics": "bigint",
    "no_emp": "bigint",
    "new_exist": "double",
    "create_job": "bigint",
    "retained_job": "bigint",
    "franchise_code": "bigint",
    "urban_rural": "bigint",
    "rev_line_cr": "string",
    "low_doc": "string",
    "disbursement_gross": "double",
    "balance_gross": "double",
    "gr_appv": "double",
    "guar_appv": "double",
}
PREDICTORS = tuple(PREDICTOR_TYPES)
NUMERIC_COLUMNS = tuple(
    name for name, dtype in PREDICTOR_TYPES.items() if dtype != "string"
)
# Predictors modelled as numeric features; the two excluded columns are categorical codes.
QUANTITATIVE_COLUMNS = tuple(
    name for name in NUMERIC_COLUMNS if name not in ("new_exist", "urban_rural")
)
# Nominal codes that identify a location, industry or franchise.
CODE_COLUMNS = ("zip", "naics", "franchise_code")
LOCATION_AND_LENDER_COLUMNS = ("city", "state", "bank", "bank_state")

QUALITY_RULES = (
    QualityRule(
        "disbursement_le_0", "disbursement_gross <= 0", ("disbursement_gross",)
    ),
    QualityRule("approval_le_0", "gr_appv <= 0", ("gr_appv",)),
    QualityRule(
        "guarantee_gt_approval", "guar_appv > gr_appv", ("guar_appv", "gr_appv")
    ),
    QualityRule("new_exist_0", "new_exist = 0", ("new_exist",)),
    QualityRule("naics_le_0", "naics <= 0", ("naics",)),
)

HELD_OUT_SHARE, TEST_SHARE_OF_HELD_OUT = 0.3, 0.5
_MAX_REPORT_ITEMS = 10_000


def filter_labelled(loans: DataFrame) -> DataFrame:
    """Return the loans with a valid label: 1 for defaulted or 0 for repaid."""
    label = F.col(TARGET)
    return loans.filter(label.isin(0, 1)).withColumn(TARGET, label.try_cast("int"))


def with_split(loans: DataFrame, keys: Sequence[str] = (KEY,)) -> DataFrame:
    """Split the labelled loans 70/15/15, stratified to preserve the default rate."""
    labelled = filter_labelled(loans)
    split = stratified_split(
        labelled, keys, TARGET, HELD_OUT_SHARE, TEST_SHARE_OF_HELD_OUT
    )
    return labelled.withColumn(SPLIT, split)


def write_missingness(
    loans: DataFrame, reports: Reports, keys: Sequence[str] = (KEY,)
) -> DataFrame:
    """Write and return a report of the columns with nulls, ranked by descending null count."""
    return reports.summary(
        "missingness", missingness(loans, data_columns(loans, *keys)), "ordinal"
    )


def write_quality_report(
    loans: DataFrame, reports: Reports, keys: Sequence[str] = (KEY,)
) -> DataFrame:
    """Write size, class counts and rule violations as one JSON document, and return them."""
    report = freeze(
        quality_report(loans.select(data_columns(loans, *keys)), TARGET, QUALITY_RULES)
    )
    document = {"size": {}, "target": {}, "rule": {}}
    for row in collect_sorted(
        report, ["section", "item"], _MAX_REPORT_ITEMS, "target values"
    ):
        document[row.section][row.item] = row.n
    reports.document("quality_flags", document)
    return report
