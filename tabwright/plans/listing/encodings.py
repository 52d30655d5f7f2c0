"""Compare encodings of a high-cardinality categorical column in a small price regression."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.features.encoding import RARE_LEVEL
from tabwright.features.imputation import MedianImputer
from tabwright.functions.names import column, quoted, sql_number
from tabwright.models.grouped import GroupedFit, GroupedMoments
from tabwright.models.tuning import RegressionMetrics, evaluate_regressions
from tabwright.operators.lookup import LookupTable, join_lookups
from tabwright.operators.splitting import TRAIN, VALIDATION, filter_splits
from tabwright.plans.listing.adverts import NUMERIC, PRICE
from tabwright.runtime.parallel import time_action
from tabwright.runtime.small import create_local_df

MIN_ROWS_PER_INDICATOR = 50
SMOOTHING = 10


def compare_encodings(adverts: DataFrame, category: str = "model") -> DataFrame:
    """Return OLS validation metrics for the raw numeric features plus each encoding of `category`.

    Each row also has the encoding's `fallback` for unseen levels, its fit time measured in
    isolation (`seconds`), and the time of the shared train and validation scans (`shared_seconds`).
    """

    def impute_and_aggregate() -> tuple[DataFrame, GroupedMoments]:
        imputer = MedianImputer(NUMERIC).fit(filter_splits(adverts, TRAIN))
        imputed = imputer.transform(adverts)
        return imputed, GroupedMoments.scan(
            filter_splits(imputed, TRAIN), category, imputer.values, PRICE
        )

    (imputed, moments), scan_time = time_action(impute_and_aggregate)
    mean = moments.target_mean
    price_sum = moments.sums[-1]
    frequency = f"n / {max(moments.n, 1)}"
    is_common = f"n >= {MIN_ROWS_PER_INDICATOR} AND level != '{RARE_LEVEL}'"
    smoothed = f"({price_sum} + {SMOOTHING} * {sql_number(mean)}) / (n + {SMOOTHING})"
    trials = {
        "frequency_encoding": (
            0.0,
            *time_action(lambda: moments.fit_as_number(frequency, 0.0)),
        ),
        "rare_group_one_hot": (
            RARE_LEVEL,
            *time_action(lambda: moments.fit_as_indicators(is_common)),
        ),
        "smoothed_target_encoding": (
            mean,
            *time_action(lambda: moments.fit_as_number(smoothed, mean)),
        ),
    }
    fits = [fit for _, fit, _ in trials.values()]
    results, eval_time = time_action(
        lambda: _validation_errors(imputed, category, moments, fits)
    )
    return create_local_df(
        adverts.sparkSession,
        [
            (
                name,
                fit.n_features,
                metrics.mae,
                metrics.rmse,
                str(fallback),
                fit_time,
                scan_time + eval_time,
            )
            for (name, (fallback, fit, fit_time)), metrics in zip(
                trials.items(), results
            )
        ],
        "strategy string, n_features int, mae double, rmse double, fallback string, seconds double,"
        " shared_seconds double",
    )


def _validation_errors(
    imputed: DataFrame, category: str, moments: GroupedMoments, fits: list[GroupedFit]
) -> list[RegressionMetrics]:
    effects = moments.levels.selectExpr(
        "level", f"array({', '.join(fit.effect for fit in fits)})"
    )
    lookup = column(category), LookupTable(effects, moments.size_bytes)
    validation = join_lookups(filter_splits(imputed, VALIDATION), {"effects": lookup})
    predictions = [
        " + ".join(
            f"{quoted(name)} * {sql_number(w)}" for name, w in zip(NUMERIC, fit.weights)
        )
        + f" + coalesce(effects[{i}], {sql_number(fit.default_effect)})"
        for i, fit in enumerate(fits)
    ]
    results = evaluate_regressions(
        validation, PRICE, F.array(*map(F.expr, predictions)), len(fits)
    )
    return [metrics.validation for metrics in results]
