"""Data quality profiling. Each profile shares its scans across all profiled columns."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabwright.functions.names import column, quoted
from tabwright.functions.numbers import equal_width_bin
from tabwright.operators.distributions import compute_distributions
from tabwright.operators.lookup import LookupTable, join_lookups
from tabwright.operators.reshaping import (
    fill_missing_counts,
    create_names_df,
    global_row_number,
    unpivot_categorical,
)
from tabwright.runtime.small import create_local_df

QUARTILES = (0.25, 0.5, 0.75)


class QualityRule(NamedTuple):
    """A named SQL condition that matches invalid rows, and the columns it references."""

    name: str
    condition: str
    columns: tuple[str, ...]


def table_overview(
    df: DataFrame, group_col: str, key: str, label: Column, preview_size: int = 5
) -> DataFrame:
    """Summarize each group as `group_col, n_rows, n_columns, labels, preview_ids`."""
    label_counts = df.groupBy(group_col, label.alias("label")).count()
    # Spark also applies this limit before the shuffle, so each task emits only a few keys.
    row_number = (
        F.row_number().over(Window.partitionBy(group_col).orderBy(key)).alias("place")
    )
    preview_keys = df.select(group_col, key, row_number).filter(
        F.col("place") <= preview_size
    )
    return (
        label_counts.unionByName(preview_keys, allowMissingColumns=True)
        .groupBy(group_col)
        .agg(
            F.sum("count").alias("n_rows"),
            F.lit(len(df.drop(group_col, key).columns)).alias("n_columns"),
            F.sort_array(F.collect_list("label")).alias("labels"),
            F.sort_array(F.collect_list(key)).alias("preview_ids"),
        )
    )


def preview_rows(df: DataFrame, key: str, overview_df: DataFrame) -> DataFrame:
    """Fetch full rows for the preview IDs from `table_overview` without sorting the wide table."""
    lookup = LookupTable.measured(overview_df, F.explode("preview_ids"), F.lit(True))
    return (
        join_lookups(df, {"_wanted": (column(key), lookup)})
        .filter("_wanted")
        .drop("_wanted")
    )


def numeric_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count, null count, mean, sample stddev, min, max and exact quartiles per column."""
    summaries = [
        (
            name,
            stats.moments.n,
            stats.n_null,
            stats.moments.mean,
            stats.moments.deviation(1),
        )
        + tuple(stats.quantile(q) for q in (0, *QUARTILES, 1))
        for name, stats in compute_distributions(df, columns, QUARTILES).items()
    ]
    return create_local_df(
        df.sparkSession,
        summaries,
        "column_name string, n bigint, n_null bigint, mean_value double, std_dev double,"
        " min_value double, q25 double, q50 double, q75 double, max_value double",
    )


def adjusted_skewness(value: Column) -> Column:
    """Return an aggregate expression for bias-adjusted sample skewness.

    The result is null for fewer than three values, and otherwise 0 if all values are equal.
    """
    n = F.count(value).cast("double")
    skewness = F.when(F.min(value) == F.max(value), 0.0).otherwise(F.skewness(value))
    return F.when(n >= 3, skewness * F.sqrt(n * (n - 1)) / (n - 2))


def class_distribution(
    df: DataFrame, label_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return each class's count `n` and percentage `pct`, and the majority-class baseline accuracy."""
    counts = df.groupBy(*group_cols, label_col).agg(F.count("*").alias("n"))
    window = Window.partitionBy(*group_cols)
    total = F.sum("n").over(window)
    return counts.withColumns(
        {
            "pct": 100.0 * F.col("n") / total,
            "baseline_accuracy": F.max("n").over(window) / total,
        }
    )


def missingness(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rank the columns that contain nulls by descending null count.

    Returns `column_name, n_missing, pct_missing, ordinal`.
    """
    null_count_exprs = [
        f"count_if({name} IS NULL) AS {name}" for name in map(quoted, columns)
    ]
    counts = df.selectExpr("count(*) AS _rows", *null_count_exprs)
    return (
        counts.unpivot("_rows", None, "column_name", "n_missing")
        .filter(F.col("n_missing") > 0)
        .select(
            "column_name",
            "n_missing",
            (100.0 * F.col("n_missing") / F.col("_rows")).alias("pct_missing"),
            global_row_number(F.desc("n_missing"), "column_name").alias("ordinal"),
        )
    )


def cardinality(
    df: DataFrame, columns: Sequence[str], missing_marker: str | None = None
) -> DataFrame:
    """Count distinct and missing values per column as `column_name, n_unique, n_missing`.

    `missing_marker` counts as both a distinct value and a missing value.
    """
    level = F.col("level_name")
    is_missing = level.isNull() | level.eqNullSafe(missing_marker)
    counts = (
        unpivot_categorical(df, columns)
        .groupBy("column_name", "level_name")
        .count()
        .select(
            "column_name",
            level.isNotNull().cast("bigint").alias("n_unique"),
            F.when(is_missing, F.col("count")).otherwise(0).alias("n_missing"),
        )
    )
    return fill_missing_counts(counts, create_names_df(df, columns))


def quality_summary(
    df: DataFrame,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
    missing_marker: str | None = None,
) -> DataFrame:
    """Return each feature's `kind`, distinct and missing counts, and min, max and mean if numeric."""
    value, count = F.col("value"), F.col("count")
    numeric_stats = (
        df.select(*[column(name).cast("double") for name in numeric_cols])
        .unpivot([], None, "feature", "value")
        .groupBy("feature", "value")
        .count()
        .unionByName(
            create_names_df(df, numeric_cols, "feature"), allowMissingColumns=True
        )
        .groupBy("feature")
        .agg(
            F.lit("numeric").alias("kind"),
            F.count(value).alias("n_unique"),
            F.coalesce(F.sum(F.when(value.isNull(), count)), F.lit(0)).alias(
                "missing_markers"
            ),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            (F.sum(value * count) / F.sum(F.when(value.isNotNull(), count))).alias(
                "mean_value"
            ),
        )
    )
    categorical_stats = cardinality(df, categorical_cols, missing_marker).select(
        F.col("column_name").alias("feature"),
        F.lit("category").alias("kind"),
        "n_unique",
        F.col("n_missing").alias("missing_markers"),
    )
    return numeric_stats.unionByName(categorical_stats, allowMissingColumns=True)


def quality_report(
    df: DataFrame, target_col: str, rules: Sequence[QualityRule]
) -> DataFrame:
    """Report table size, class counts and rule violations in a single scan.

    Returns `section, item, n, pct`. Rules that reference a missing column are skipped.
    """
    violations = {
        rule.name: F.count_if(F.expr(rule.condition)).alias(rule.name)
        for rule in rules
        if set(rule.columns) <= set(df.columns)
    }
    label = F.regexp_replace(column(target_col).cast("string"), r"\.0\z", "")
    class_counts = df.groupBy(F.coalesce(label, F.lit("null")).alias("_class")).agg(
        F.count("*").alias("_rows"), *violations.values()
    )

    def build_entry(section: str, item: Column, count_col: str) -> Column:
        return F.struct(
            F.lit(section).alias("section"),
            item.alias("item"),
            F.col(count_col).alias("n"),
        )

    entries = [
        build_entry("size", F.lit("rows"), "_rows"),
        build_entry("target", F.col("_class"), "_rows"),
    ]
    entries += [build_entry("rule", F.lit(name), name) for name in violations]
    default_rows = [("size", "rows", 0), ("size", "columns", len(df.columns))]
    default_rows += [("rule", name, 0) for name in violations]
    counts = (
        class_counts.select(F.inline(F.array(*entries)))
        .unionByName(
            create_local_df(
                df.sparkSession, default_rows, "section string, item string, n bigint"
            )
        )
        .groupBy("section", "item")
        .agg(F.sum("n").alias("n"))
    )
    total = F.expr("sum(IF(section = 'target', n, 0)) OVER ()")
    pct = F.when(F.col("section") != "size", F.try_divide(100.0 * F.col("n"), total))
    return counts.withColumn("pct", pct)


def histogram(df: DataFrame, exprs: Mapping[str, Column], num_bins: int) -> DataFrame:
    """Compute an equal-width histogram for each named expression.

    Returns `scale_name, bin_no, lower_edge, upper_edge, n`, including empty bins. A constant
    expression uses a range of width 1, and an expression with no non-null values has no bins.
    """
    values = (
        df.select(*[expr.cast("double").alias(name) for name, expr in exprs.items()])
        .unpivot([], None, "scale_name", "value")
        .filter(F.col("value").isNotNull())
    )
    bounds = values.groupBy("scale_name").agg(F.min("value"), F.max("value")).collect()
    ranges = create_local_df(
        df.sparkSession,
        [
            (name, lo, hi) if lo < hi else (name, lo - 0.5, hi + 0.5)
            for name, lo, hi in bounds
        ],
        "scale_name string, low double, high double",
    )
    low = F.col("low")
    high = F.col("high")
    bin_no = F.col("bin_no")
    counts = (
        values.join(F.broadcast(ranges), "scale_name")
        .groupBy(
            *ranges.columns,
            equal_width_bin(F.col("value"), low, high, num_bins).alias("bin_no"),
        )
        .agg(F.count("*").alias("n"))
    )
    all_bins = ranges.withColumn(
        "bin_no", F.explode(F.sequence(F.lit(0), F.lit(num_bins - 1)))
    )
    return fill_missing_counts(counts, all_bins).select(
        "scale_name",
        "bin_no",
        (low + bin_no * (high - low) / num_bins).alias("lower_edge"),
        (low + (bin_no + 1) * (high - low) / num_bins).alias("upper_edge"),
        "n",
    )
