"""DuckDB SQL equivalents of the backtest evaluation queries."""

_SCORED = """
    scored AS (
        SELECT model_name, split_name, actual, probability_1 AS score FROM default_backtest
        WHERE actual IN (0, 1) AND probability_1 IS NOT NULL)"""

_THRESHOLDS = """
    tried AS (
        SELECT model_name, count(*) AS n, step::DOUBLE / 100 AS threshold,
               count(*) FILTER (actual = 1 AND score >= step::DOUBLE / 100) AS tp,
               count(*) FILTER (actual = 0 AND score < step::DOUBLE / 100) AS tn
        FROM scored, range(1, 100) steps(step)
        WHERE split_name = 'validation' GROUP BY model_name, step),
    thresholds AS (
        SELECT model_name, n, threshold, (coalesce(2 * tp / nullif(n + tp - tn, 0), 0)
                                        + coalesce(2 * tn / nullif(n + tn - tp, 0), 0)) / 2
                                          AS macro_f1
        FROM tried
        QUALIFY row_number() OVER (
            PARTITION BY model_name ORDER BY macro_f1 DESC, threshold) = 1)"""

# Defines the `report_cards` CTE from `scored` and `thresholds`. ROC AUC is computed from the
# mean ranks of the positive rows (Mann-Whitney U).
CLASSIFIER_METRICS = """
    ranked AS (
        SELECT *, least(greatest(score, 2.0 ** -52), 1 - 2.0 ** -52) AS p,
               (rank() OVER upwards + count(*) OVER upwards) / 2 AS mean_rank,
               avg(actual) OVER downwards AS share_above
        FROM scored LEFT JOIN thresholds USING (model_name)
        WINDOW upwards AS (PARTITION BY model_name, split_name ORDER BY score),
               downwards AS (PARTITION BY model_name, split_name ORDER BY score DESC)),
    report_cards AS (
        SELECT model_name, split_name, threshold, count(*) AS n,
               sum(actual)::BIGINT AS positives, sum(1 - actual)::BIGINT AS negatives,
               (sum(mean_rank * actual) - positives * (positives + 1) / 2)
                   / nullif(positives * negatives, 0) AS auc,
               avg(share_above) FILTER (actual = 1) AS avg_precision,
               count(*) FILTER (p <> score) AS n_clipped,
               avg(-ln(if(actual = 1, p, 1 - p))) AS log_loss,
               sum((1 - actual) * (score < threshold)::INT)::BIGINT AS tn,
               sum((1 - actual) * (score >= threshold)::INT)::BIGINT AS fp,
               sum(actual * (score < threshold)::INT)::BIGINT AS fn,
               sum(actual * (score >= threshold)::INT)::BIGINT AS tp
        FROM ranked GROUP BY model_name, split_name, threshold)"""

_WITH_CLASSIFIER_METRICS = f"WITH {_SCORED}, {_THRESHOLDS}, {CLASSIFIER_METRICS}"

_CLASSIFIED = "(FROM default_backtest WHERE actual IN (0, 1) AND predicted IN (0, 1))"
_RESIDUALS = """(
    SELECT *, actual - predicted AS residual FROM price_backtest
    WHERE actual IS NOT NULL AND predicted IS NOT NULL)"""

SCORE_CHECKS = """
    SELECT *, observed = 0 AS passed FROM (
        UNPIVOT (
            SELECT model_name,
                   count(*) - (SELECT count(DISTINCT case_id) FROM default_backtest) AS row_count,
                   count(*) FILTER (predicted IS NULL OR predicted NOT IN (0, 1)) AS labels,
                   count(*) - count(probability_0 + probability_1) AS probabilities_present,
                   count(*) FILTER (abs(probability_0 + probability_1 - 1) >= 1e-6)
                       AS probability_sum
            FROM default_backtest GROUP BY model_name)
        ON COLUMNS(* EXCLUDE model_name) INTO NAME check_name VALUE observed)"""

CONFUSION_METRICS = f"""
    SELECT model_name, split_name,
           count(*) FILTER (actual = 0 AND predicted = 0) AS tn,
           count(*) FILTER (actual = 0 AND predicted = 1) AS fp,
           count(*) FILTER (actual = 1 AND predicted = 0) AS fn,
           count(*) FILTER (actual = 1 AND predicted = 1) AS tp,
           (tp + tn) / count(*) AS accuracy,
           coalesce(tp / nullif(tp + fp, 0), 0) AS precision_score,
           coalesce(tp / nullif(tp + fn, 0), 0) AS recall_score,
           coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
    FROM {_CLASSIFIED} GROUP BY model_name, split_name"""

PER_CLASS_REPORT = f"""
    WITH classes AS (
        SELECT model_name, split_name, class::VARCHAR AS row_name,
               coalesce(avg((actual = class)::INT) FILTER (predicted = class), 0)
                   AS precision_score,
               coalesce(avg((predicted = class)::INT) FILTER (actual = class), 0) AS recall_score,
               coalesce(2 * precision_score * recall_score
                        / nullif(precision_score + recall_score, 0), 0) AS f1,
               count(*) FILTER (actual = class) AS support,
               avg((actual = predicted)::INT) AS accuracy
        FROM {_CLASSIFIED}, range(2) both_classes(class) GROUP BY model_name, split_name, class)
    SELECT * FROM classes
    UNION ALL SELECT model_name, split_name, 'macro avg', avg(precision_score), avg(recall_score),
                     avg(f1), sum(support)::BIGINT, max(accuracy)
              FROM classes GROUP BY 1, 2
    UNION ALL SELECT model_name, split_name, 'weighted avg', wavg(precision_score, support),
                     wavg(recall_score, support), wavg(f1, support), sum(support)::BIGINT,
                     max(accuracy)
              FROM classes GROUP BY 1, 2"""

ROC_AREA = f"""{_WITH_CLASSIFIER_METRICS}
    SELECT model_name, split_name, positives, negatives, auc FROM report_cards"""

AVERAGE_PRECISION = f"""{_WITH_CLASSIFIER_METRICS}
    SELECT model_name, split_name, n, positives, avg_precision FROM report_cards"""

LOG_LOSS = f"""{_WITH_CLASSIFIER_METRICS}
    SELECT model_name, split_name, n, n_clipped, log_loss FROM report_cards"""

BEST_THRESHOLDS = f"WITH {_SCORED}, {_THRESHOLDS} SELECT * FROM thresholds"

METRICS_BY_SPLIT = f"""{_WITH_CLASSIFIER_METRICS}
    SELECT split_name, model_name, n, threshold, auc, avg_precision, log_loss, tn, fp, fn, tp
    FROM report_cards"""

WINNER_METRICS = f"""{METRICS_BY_SPLIT}
    WHERE model_name = (
        SELECT model_name FROM report_cards WHERE split_name = 'validation' AND positives > 0
        ORDER BY avg_precision DESC, model_name LIMIT 1)"""

CLASS_AGREEMENT = """
    WITH logged AS (
        SELECT *, count(*) OVER (PARTITION BY model_name) AS cases
        FROM (SELECT DISTINCT case_id, model_name, predicted FROM default_backtest
              WHERE predicted IS NOT NULL))
    SELECT a.model_name AS model_a, b.model_name AS model_b, count(*) AS n_common,
           count(*) FILTER (a.predicted = b.predicted) AS n_equal,
           100.0 * n_equal / n_common AS pct_equal,
           max(a.cases) - n_common AS only_a, max(b.cases) - n_common AS only_b
    FROM logged a JOIN logged b ON a.case_id = b.case_id AND a.model_name < b.model_name
    GROUP BY 1, 2"""

REGRESSION_ERRORS = f"""
    SELECT model_name, split_name, count(*) AS n, avg(abs(residual)) AS mae,
           sqrt(avg(residual ** 2)) AS rmse,
           1 - avg(residual ** 2) / nullif(var_pop(actual), 0) AS r2
    FROM {_RESIDUALS} GROUP BY ALL"""

RESIDUAL_EXTREMES = f"""
    SELECT model_name, split_name, count(*) AS n,
           min(residual) AS min_residual, first(case_id ORDER BY residual, case_id) AS min_case_id,
           max(residual) AS max_residual, first(case_id ORDER BY -residual, case_id) AS max_case_id,
           avg(residual) AS mean_residual, stddev_pop(residual) AS std_residual
    FROM {_RESIDUALS} GROUP BY ALL"""

RESIDUAL_BINS = f"""
    SELECT model_name, split_name,
           if(lo = hi, 0, least(floor(20 * (predicted - lo) / (hi - lo)), 19))::INT AS bin_no,
           count(*) AS n, avg(predicted) AS mean_predicted, avg(actual) AS mean_actual,
           avg(residual) AS mean_residual, stddev_pop(residual) AS std_residual
    FROM (SELECT *, min(predicted) OVER own AS lo, max(predicted) OVER own AS hi
          FROM {_RESIDUALS} WINDOW own AS (PARTITION BY model_name, split_name))
    GROUP BY ALL"""

PRICE_AGREEMENT = """
    WITH logged AS (
        SELECT DISTINCT case_id, model_name, predicted FROM price_backtest
        WHERE predicted IS NOT NULL)
    SELECT model_a, model_b, count(*) AS n_common, max(gap) AS max_abs_diff,
           avg(gap) AS mean_abs_diff, count(*) FILTER (gap >= 1e-6) AS n_differing,
           max(gap) < 1e-6 AS within_tolerance
    FROM (SELECT a.model_name AS model_a, b.model_name AS model_b,
                 abs(a.predicted - b.predicted) AS gap
          FROM logged a JOIN logged b ON a.case_id = b.case_id AND a.model_name < b.model_name)
    GROUP BY ALL"""
