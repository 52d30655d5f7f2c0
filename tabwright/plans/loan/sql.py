"""DuckDB SQL equivalents of the loan queries that need no archive extraction or model fitting."""

from tabwright.plans.backtest.sql import CLASSIFIER_METRICS

_PREDICTOR_COLUMNS = (
    "city state zip bank bank_state naics no_emp new_exist create_job retained_job franchise_code"
    " urban_rural rev_line_cr low_doc disbursement_gross balance_gross gr_appv guar_appv"
).split()
_DERIVED_COLUMNS = (
    "guarantee_ratio bank_exposure_amt disb_to_appv_ratio appv_per_employee total_jobs"
    " appv_per_job log_gross_appv log_disbursement has_outstanding_balance same_state_lender"
    " naics_sector is_franchise creates_jobs is_large_employer appv_size_bucket"
).split()
_INPUT_COLUMNS = _PREDICTOR_COLUMNS + _DERIVED_COLUMNS
_LOCATION_AND_LENDER_COLUMNS = ["city", "state", "bank", "bank_state"]
_CODE_COLUMNS = ["new_exist", "urban_rural", "rev_line_cr", "low_doc"]
_CATEGORICAL_INPUTS = [*_LOCATION_AND_LENDER_COLUMNS, *_CODE_COLUMNS, "naics_sector"]
_NUMERIC_INPUTS = [name for name in _INPUT_COLUMNS if name not in _CATEGORICAL_INPUTS]
_QUANTITATIVE_COLUMNS = [
    name for name in _PREDICTOR_COLUMNS if name not in _CATEGORICAL_INPUTS
]


def _format_per_column(template: str, columns: list[str], separator: str = ", ") -> str:
    return separator.join(template.format(name=name) for name in columns)


_RULE_VIOLATION_COUNTS = """
    count(*) FILTER (disbursement_gross <= 0) AS disbursement_le_0,
    count(*) FILTER (gr_appv <= 0) AS approval_le_0,
    count(*) FILTER (guar_appv > gr_appv) AS guarantee_gt_approval,
    count(*) FILTER (new_exist = 0) AS new_exist_0,
    count(*) FILTER (naics <= 0) AS naics_le_0"""

_YES_NO_TEMPLATE = r"""
    CASE WHEN {name} IS NULL THEN 'MISSING'
         WHEN regexp_full_match(upper({name}), '[\s\pZ]*[Y1][\s\pZ]*') THEN 'Y'
         WHEN regexp_full_match(upper({name}), '[\s\pZ]*[N0][\s\pZ]*') THEN 'N'
         ELSE 'OTHER' END AS {name}"""

_MODEL_INPUTS = f"""
    SELECT * REPLACE (
               CASE new_exist WHEN 1 THEN 'EXISTING' WHEN 2 THEN 'NEW' ELSE 'UNK' END AS new_exist,
               CASE urban_rural WHEN 1 THEN 'URBAN' WHEN 2 THEN 'RURAL' ELSE 'UNDEF' END
                   AS urban_rural,
               {_format_per_column(_YES_NO_TEMPLATE, ["rev_line_cr", "low_doc"])}),
           CASE WHEN guar_appv / nullif(gr_appv + 1, 0) IS NOT NULL
                THEN least(greatest(guar_appv / (gr_appv + 1), 0), 1) END AS guarantee_ratio,
           if(gr_appv < guar_appv, 0, gr_appv - guar_appv) AS bank_exposure_amt,
           disbursement_gross / nullif(gr_appv + 1, 0) AS disb_to_appv_ratio,
           gr_appv / nullif(no_emp + 1, 0) AS appv_per_employee,
           (coalesce(create_job, 0) + coalesce(retained_job, 0))::DOUBLE AS total_jobs,
           gr_appv / nullif(total_jobs + 1, 0) AS appv_per_job,
           ln(1 + if(gr_appv < 0, 0, gr_appv)) AS log_gross_appv,
           ln(1 + if(disbursement_gross < 0, 0, disbursement_gross)) AS log_disbursement,
           (coalesce(balance_gross, 0) > 0)::INT AS has_outstanding_balance,
           coalesce(upper(state) = upper(bank_state), false)::INT AS same_state_lender,
           coalesce(nullif(floor(naics / 10000)::BIGINT, 0)::VARCHAR, 'UNK') AS naics_sector,
           (coalesce(franchise_code, 0) > 1)::INT AS is_franchise,
           (coalesce(create_job, 0) > 0)::INT AS creates_jobs,
           (coalesce(no_emp, 0) >= 50)::INT AS is_large_employer,
           len([edge FOR edge IN [50000, 150000, 350000, 1000000] IF edge < gr_appv])::INT
               AS appv_size_bucket"""

_SPLIT_CTES = """
    known AS (FROM loans WHERE mis_status IN (0, 1)),
    quota AS (
        SELECT (3 * count(*) + 9) // 10 AS held, (held + 1) // 2 AS tests,
               (2 * held * sum(mis_status) + count(*)) // (2 * count(*)) AS held_defaults,
               (2 * tests * held_defaults + held) // (2 * held) AS test_defaults
        FROM known),
    split AS (
        SELECT known.*, CASE
            WHEN row_number() OVER drawn <= if(mis_status = 1, test_defaults, tests - test_defaults)
                THEN 'test'
            WHEN row_number() OVER drawn <= if(mis_status = 1, held_defaults, held - held_defaults)
                THEN 'validation'
            ELSE 'train' END AS split_name, split_name = 'train' AS learns
        FROM known, quota
        WINDOW drawn AS (PARTITION BY mis_status ORDER BY md5('42:' || loan_id)))"""


def _unpivot_inputs_sql(table: str, passthrough_columns: str) -> str:
    """Build CTEs that unpivot the model inputs into `cells` (numeric `x` or categorical `text`)."""
    numeric_template = f"SELECT {passthrough_columns}, '{{name}}' AS name, {{name}}::DOUBLE AS x, NULL AS text FROM inputs"
    categorical_template = (
        f"SELECT {passthrough_columns}, '{{name}}', NULL, {{name}} FROM inputs"
    )
    return f"""
    inputs AS ({_MODEL_INPUTS} FROM {table}),
    cells AS ({_format_per_column(numeric_template, _NUMERIC_INPUTS, " UNION ALL ")}
              UNION ALL {_format_per_column(categorical_template, _CATEGORICAL_INPUTS, " UNION ALL ")})"""


def _unpivot_locations_and_lenders_sql(table: str) -> str:
    """Build a subquery that unpivots locations and lenders into `column_name` and `level_name`."""
    coalesce_exprs = _format_per_column(
        "coalesce({name}, 'MISSING') AS {name}", _LOCATION_AND_LENDER_COLUMNS
    )
    return f"""(UNPIVOT (SELECT * REPLACE ({coalesce_exprs}) FROM {table})
                ON {", ".join(_LOCATION_AND_LENDER_COLUMNS)} INTO NAME column_name VALUE level_name)"""


def _build_scoring_ctes(table: str, key: str) -> str:
    """Build the `entries` and `scores` CTEs from the saved bundle, with `key` aliased as `id`."""
    return f"""{_unpivot_inputs_sql(table, f"{key} AS id")},
    raw_entries AS (
        SELECT ids.id, feature, ordinal, CASE kind
            WHEN 'numeric' THEN (coalesce(x, fill_value) - center) / spread
            WHEN 'one_hot' THEN (coalesce(text, 'MISSING') = f.level_name)::DOUBLE
            WHEN 'target' THEN coalesce(encoded, fill_value) END AS entry
        FROM (SELECT {key} AS id FROM inputs) ids CROSS JOIN saved_features f
        LEFT JOIN cells ON cells.id = ids.id AND name = f.input_column
        LEFT JOIN saved_levels l
            ON l.input_column = f.input_column AND l.level_name = coalesce(text, 'MISSING')),
    entries AS (SELECT * REPLACE (if(isfinite(entry), entry, 0) AS entry) FROM raw_entries),
    weights AS (
        SELECT model_name, intercept, coalesce(own_threshold, shared_threshold) AS threshold,
               unnest(coefficients, recursive := true)
        FROM saved_models),
    scores AS (
        SELECT model_name, id, (p >= threshold)::INT AS label, 1 - p AS probability_0,
               p AS probability_1
        FROM (SELECT model_name, id, threshold,
                     1 / (1 + exp(-intercept - sum(weight * entry ORDER BY ordinal))) AS p
              FROM entries JOIN weights USING (feature)
              GROUP BY model_name, id, threshold, intercept))"""


_COLUMN_ROLE_CTES = f"""{_SPLIT_CTES}, {_unpivot_inputs_sql("split", "loan_id, mis_status, learns")},
    roles AS (
        SELECT name, list_position({_INPUT_COLUMNS}, name) AS ordinal,
               if(name IN {_CATEGORICAL_INPUTS}, count(DISTINCT text) FILTER (learns), NULL) AS n_levels,
               CASE WHEN n_levels IS NULL THEN 'numeric'
                    WHEN n_levels <= 15 THEN 'one_hot' ELSE 'target' END AS kind
        FROM cells GROUP BY name)"""

_LEVEL_RATE_CTES = f"""
    known AS (FROM loans WHERE mis_status IN (0, 1)),
    overall AS (SELECT avg(mis_status) AS g FROM known),
    rates AS (
        SELECT column_name, level_name, count(*) AS n, sum(mis_status)::BIGINT AS n_defaults,
               (n_defaults + 50 * g) / (n + 50) AS encoded
        FROM {_unpivot_locations_and_lenders_sql("known")}, overall GROUP BY column_name, level_name, g)"""

_HOLDOUT_SCORE_CTES = _build_scoring_ctes("loan_holdout", "row_id")

QUALITY_REPORT = f"""
    SELECT *, if(section = 'size', NULL, 100.0 * n / (SELECT count(*) FROM loans)) AS pct FROM (
        SELECT 'size' AS section, 'rows' AS item, count(*) AS n FROM loans
        UNION ALL SELECT 'size', 'columns', 19
        UNION ALL SELECT 'target', coalesce(mis_status::VARCHAR, 'null'), count(*)
                  FROM loans GROUP BY mis_status
        UNION ALL SELECT 'rule', * FROM (
            UNPIVOT (SELECT {_RULE_VIOLATION_COUNTS} FROM loans) ON COLUMNS(*) INTO NAME item VALUE n))"""

MISSINGNESS = """
    SELECT *, 100.0 * n_missing / (SELECT count(*) FROM loans) AS pct_missing,
           row_number() OVER (ORDER BY n_missing DESC, column_name)::INT AS ordinal
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM loans)
          ON COLUMNS(*) INTO NAME column_name VALUE n_missing)
    WHERE n_missing > 0"""

_SUMMARY_TEMPLATE = """
    SELECT '{name}' AS column_name, count(x) AS n, avg(x) AS mean_value, stddev_samp(x) AS std_dev,
           min(x) AS min_value, quantile_cont(x, 0.25) AS q25, median(x) AS q50,
           quantile_cont(x, 0.75) AS q75, max(x) AS max_value
    FROM (SELECT {name}::DOUBLE AS x FROM loans)"""
NUMERIC_SUMMARY = _format_per_column(
    _SUMMARY_TEMPLATE,
    [*_QUANTITATIVE_COLUMNS, "new_exist", "urban_rural"],
    " UNION ALL ",
)

SAMPLED_LOANS = "SELECT * FROM loans ORDER BY md5('sample:42:' || loan_id) LIMIT 40000"

SPLIT_LOANS = f"WITH {_SPLIT_CTES} SELECT loan_id, mis_status, split_name FROM split"

SPLIT_SUMMARY = f"""WITH {_SPLIT_CTES}
    SELECT split_name, count(*) AS n, sum(mis_status)::BIGINT AS positives,
           n / sum(n) OVER () AS row_share, avg(mis_status) AS positive_share
    FROM split GROUP BY split_name"""

SPLIT_OVERLAP = f"""WITH {_SPLIT_CTES}
    SELECT h.loan_id, h.split_name, count(*) AS train_matches,
           count(*) FILTER (h.mis_status = t.mis_status) AS same_label_matches,
           min(t.loan_id) AS first_train_id
    FROM split h JOIN split t
        ON {_format_per_column("h.{name} IS NOT DISTINCT FROM t.{name}", _PREDICTOR_COLUMNS, " AND ")}
    WHERE t.learns AND NOT h.learns GROUP BY ALL"""

UNSEEN_LEVELS = f"""WITH {_SPLIT_CTES},
    everything AS (
        FROM split UNION ALL BY NAME
        SELECT *, 'holdout' AS split_name, false AS learns FROM loan_holdout),
    cells AS (
        SELECT *, NOT bool_or(learns) OVER (PARTITION BY column_name, level_name) AS unseen
        FROM {_unpivot_locations_and_lenders_sql("everything")})
    SELECT split_name AS dataset, column_name, count(*) AS n_rows,
           count(DISTINCT level_name) AS n_levels, count(*) FILTER (unseen) AS unseen_rows,
           count(DISTINCT level_name) FILTER (unseen) AS unseen_levels,
           unseen_rows / n_rows AS unseen_share
    FROM cells WHERE NOT learns GROUP BY 1, 2"""

ENCODING_LEAKAGE = f"""WITH {_SPLIT_CTES},
    overall AS (
        SELECT avg(mis_status) FILTER (learns) AS safe, avg(mis_status) AS leaky FROM split),
    levels AS (
        SELECT column_name, count(*) FILTER (learns) AS seen, count(*) - seen AS held_out,
               abs((sum(mis_status * learns::INT) + 50 * safe) / (seen + 50)
                   - (sum(mis_status) + 50 * leaky) / (count(*) + 50)) AS shift
        FROM {_unpivot_locations_and_lenders_sql("split")}, overall GROUP BY column_name, level_name, safe, leaky)
    SELECT column_name, count(*) AS n_levels, count(*) FILTER (seen = 0) AS n_leaked_levels,
           avg(shift) AS mean_level_shift, max(shift) AS max_level_shift,
           wavg(shift, held_out) AS mean_held_out_shift
    FROM levels GROUP BY column_name"""

CLEAN_CODES = (
    f"SELECT loan_id, {', '.join(_CODE_COLUMNS)} FROM ({_MODEL_INPUTS} FROM loans)"
)

RISK_FEATURES = (
    f"SELECT loan_id, {', '.join(_DERIVED_COLUMNS)} FROM ({_MODEL_INPUTS} FROM loans)"
)

_MEDIAN_IMPUTATION_TEMPLATE = (
    "coalesce({name}, (SELECT median({name}) FROM loans), 0)::DOUBLE AS {name}"
)
MEDIAN_IMPUTED = f"""
    SELECT row_id, {_format_per_column(_MEDIAN_IMPUTATION_TEMPLATE, _QUANTITATIVE_COLUMNS)},
           {_format_per_column("({name} IS NULL)::INT", _QUANTITATIVE_COLUMNS, " + ")} AS n_filled
    FROM loan_holdout"""

LEVEL_ENCODINGS = f"WITH {_LEVEL_RATE_CTES} SELECT * FROM rates"

_TARGET_ENCODING_TEMPLATE = (
    "max(coalesce(encoded, g)) FILTER (column_name = '{name}') AS {name}_te"
)
ENCODED_APPLICATIONS = f"""WITH {_LEVEL_RATE_CTES}
    SELECT row_id, {_format_per_column(_TARGET_ENCODING_TEMPLATE, _LOCATION_AND_LENDER_COLUMNS)}
    FROM {_unpivot_locations_and_lenders_sql("loan_holdout")} LEFT JOIN rates USING (column_name, level_name), overall
    GROUP BY row_id"""

COLUMN_ROLES = f"WITH {_COLUMN_ROLE_CTES} SELECT name AS column_name, ordinal, kind, n_levels FROM roles"

FEATURE_MATRIX = f"""WITH {_COLUMN_ROLE_CTES},
    filled AS (
        SELECT *, coalesce(text, 'MISSING') AS level,
               coalesce(x, median(x) FILTER (learns) OVER (PARTITION BY name), 0) AS number
        FROM cells JOIN roles USING (name)),
    scales AS (
        SELECT name, avg(number) AS mean, stddev_samp(number) AS deviation, avg(mis_status) AS g
        FROM filled WHERE learns GROUP BY name),
    levels AS (
        SELECT name, level, count(*) AS n, sum(mis_status) AS defaults
        FROM filled WHERE learns GROUP BY ALL),
    entries AS (
        SELECT loan_id, 1 AS block, ordinal, '' AS level,
               (number - mean) / if(deviation > 1e-12, deviation, 1) AS entry
        FROM filled JOIN scales USING (name) WHERE kind = 'numeric'
        UNION ALL SELECT loan_id, 2, ordinal, levels.level, (filled.level = levels.level)::DOUBLE
        FROM filled JOIN levels USING (name) WHERE kind = 'one_hot'
        UNION ALL SELECT loan_id, 3, ordinal, '', coalesce((defaults + 50 * g) / (n + 50), g)
        FROM filled JOIN scales USING (name) LEFT JOIN levels USING (name, level)
        WHERE kind = 'target')
    SELECT loan_id, split_name, mis_status, list(entry ORDER BY block, ordinal, level) AS features
    FROM entries JOIN split USING (loan_id) GROUP BY ALL"""

BALANCED_WEIGHTS = f"""WITH {_SPLIT_CTES}
    SELECT loan_id, mis_status, count(*) OVER () / (
               count(DISTINCT mis_status) OVER () * count(*) OVER (PARTITION BY mis_status)
           ) AS weight
    FROM split WHERE learns"""

SAVED_STATE_VECTORS = f"""WITH {_HOLDOUT_SCORE_CTES}
    SELECT id AS row_id, list(entry ORDER BY ordinal, feature) AS features
    FROM entries GROUP BY id"""

APPLICATION_SCORES = (
    f"WITH {_HOLDOUT_SCORE_CTES} SELECT * RENAME (id AS row_id) FROM scores"
)

SAVED_MODEL_METRICS = f"""WITH {_build_scoring_ctes("loans", "loan_id")},
    scored AS (
        SELECT model_name, '' AS split_name, mis_status AS actual, probability_1 AS score
        FROM scores JOIN loans ON id = loan_id WHERE mis_status IN (0, 1)),
    thresholds AS (SELECT DISTINCT model_name, threshold FROM weights),
    {CLASSIFIER_METRICS}
    SELECT model_name, n, threshold, auc, avg_precision, log_loss, tn, fp, fn, tp
    FROM report_cards"""

RANKED_COEFFICIENTS = """
    SELECT model_name,
           row_number() OVER (PARTITION BY model_name ORDER BY weight DESC, feature)::INT
               AS ordinal,
           feature, weight AS coefficient, exp(weight) AS odds_ratio,
           abs(weight) AS abs_coefficient, ordinal <= 15 AS top_positive,
           ordinal > count(*) OVER own - 15 AS top_negative, intercept,
           (count(*) FILTER (weight <> 0) OVER own)::INT AS n_nonzero
    FROM (SELECT model_name, intercept, unnest(coefficients, recursive := true) FROM saved_models)
    WHERE feature IS NOT NULL AND weight IS NOT NULL WINDOW own AS (PARTITION BY model_name)"""

DELIVERY_SCORES = f"""WITH {_HOLDOUT_SCORE_CTES}
    SELECT model_name, row_id, application_id, label, probability_0, probability_1
    FROM scores JOIN loan_holdout ON id = row_id"""

LATEST_SCORES = f"""WITH {_HOLDOUT_SCORE_CTES}
    SELECT model_name, application_id, row_id, label, probability_0, probability_1
    FROM scores JOIN loan_holdout ON id = row_id
    QUALIFY 1 = row_number() OVER (
        PARTITION BY model_name, application_id ORDER BY sent_at DESC NULLS LAST, row_id DESC)"""

DAILY_QUALITY = f"""
    SELECT coalesce(sent_at, received_at)::DATE AS sent_day, count(*) AS n_rows,
           count(*) FILTER (received_at > sent_at + INTERVAL 24 HOUR) AS late_rows, {_RULE_VIOLATION_COUNTS}
    FROM loan_holdout GROUP BY sent_day"""
