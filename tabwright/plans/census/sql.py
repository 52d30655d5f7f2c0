"""Reference DuckDB SQL for the census results, written without the library's optimizations."""

_CELLS = (
    "age workclass fnlwgt education education_num marital_status occupation relationship race sex"
    " capital_gain capital_loss hours_per_week native_country income"
).split()
_NUMERIC = "age fnlwgt education_num capital_gain capital_loss hours_per_week".split()
_CATEGORIES = [name for name in _CELLS[:-1] if name not in _NUMERIC]


def _strip(expr: str) -> str:
    return (
        rf"regexp_replace({expr}, '^[\s\v\x{{85}}\pZ]+|[\s\v\x{{85}}\pZ]+$', '', 'g')"
    )


def _number(expr: str) -> str:
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    value = f"try_cast({expr} AS DOUBLE)"
    return f"if(regexp_full_match({expr}, '{pattern}') AND isfinite({value}), {value}, NULL)"


def _format_each(template: str, columns: list[str], separator: str = ", ") -> str:
    return separator.join(
        template.format(name=name, place=i) for i, name in enumerate(columns)
    )


def _select_typed(source: str) -> str:
    select_exprs = [
        f"{_number(_strip(name)) if name in _NUMERIC else _strip(name)} AS {name}"
        for name in _CELLS[:-1]
    ]
    income = _strip("replace(income, '.', '')")
    return f"""
        SELECT record_id, file_role, {", ".join(select_exprs)}, {income} AS income,
               coalesce({income} = '>50K', false)::INT AS label
        FROM {source}"""


_PARSED_LINES = f"""(
    SELECT line_id AS record_id, file_role, {_format_each("fields[{place} + 1] AS {name}", _CELLS)}
    FROM (SELECT *, string_split(line_text, ',') AS fields FROM census_lines)
    WHERE len(fields) = 15 AND NOT (line_no = 1 AND file_role = 'test'))"""


def _record_ctes(source: str = "census_records") -> str:
    """Build the `typed`, `clean` and `split` CTEs."""
    return f"""
    typed AS ({_select_typed(source)}),
    clean AS (
        SELECT * EXCLUDE (income) REPLACE ({_format_each("nullif({name}, '?') AS {name}", _CATEGORIES)})
        FROM typed),
    quota AS (
        SELECT (count(*) + 3) // 4 AS held_out,
               (2 * held_out * sum(label) + count(*)) // (2 * count(*)) AS positives
        FROM clean WHERE file_role = 'dev'),
    split AS (
        SELECT clean.*, CASE
            WHEN file_role <> 'dev' THEN 'test'
            WHEN row_number() OVER (PARTITION BY file_role, label ORDER BY md5('42:' || record_id))
                 <= if(label = 1, positives, held_out - positives) THEN 'validation'
            ELSE 'train' END AS split_name
        FROM clean, quota)"""


def _imputation_ctes(train_predicate: str) -> str:
    """Build long-format `numbers` and `levels` CTEs, imputed from `train_predicate` rows."""
    select_template = (
        f"SELECT record_id, label, {train_predicate} AS learns,"
        " {place} AS place, '{name}' AS name, {name} AS raw FROM split"
    )
    return f"""
    raw_numbers AS ({_format_each(select_template, _NUMERIC, " UNION ALL ")}),
    numbers AS (
        SELECT *, coalesce(raw, median(raw) FILTER (learns) OVER (PARTITION BY name), 0) AS x
        FROM raw_numbers),
    raw_levels AS ({_format_each(select_template, _CATEGORIES, " UNION ALL ")}),
    modes AS (
        SELECT name, first(raw ORDER BY n DESC, raw) AS commonest
        FROM (SELECT name, raw, count(*) AS n FROM raw_levels
              WHERE learns AND raw IS NOT NULL GROUP BY ALL)
        GROUP BY name),
    levels AS (
        SELECT raw_levels.*, coalesce(raw, commonest, 'Unknown') AS level
        FROM raw_levels LEFT JOIN modes USING (name)),
    countries AS (
        SELECT record_id, learns, level,
               count(*) FILTER (learns) OVER (PARTITION BY level) AS level_rows,
               coalesce(avg(label) FILTER (learns) OVER (PARTITION BY level),
                        avg(label) FILTER (learns) OVER ()) AS encoded
        FROM levels WHERE name = 'native_country'),
    indicators AS (SELECT DISTINCT place, name, level FROM levels WHERE learns)"""


_DEVELOPMENT_IMPUTED = f"""{_record_ctes()}, {_imputation_ctes("file_role = 'dev'")}"""

_MATRICES = f"""{_imputation_ctes("split_name = 'train'")},
    entries AS (
        SELECT record_id, learns, place, '' AS level, x FROM numbers
        UNION ALL SELECT record_id, learns, 10, '', encoded FROM countries
        UNION ALL SELECT record_id, learns, 20 + place, i.level, (l.level = i.level)::DOUBLE
                  FROM levels l JOIN indicators i USING (place)),
    scales AS (
        SELECT place, level, avg(x) AS mean, stddev_pop(x) AS deviation
        FROM entries WHERE learns GROUP BY ALL),
    matrices AS (
        SELECT strategy, record_id, split_name, label,
               list(x ORDER BY place, level) AS unscaled,
               list((x - mean) / if(deviation > 1e-12, deviation, 1) ORDER BY place, level)
                   AS features
        FROM entries JOIN scales USING (place, level) JOIN split USING (record_id)
        JOIN (VALUES ('target', 27), ('onehot', 10)) s(strategy, left_out) ON place <> left_out
        GROUP BY ALL),
    matrix AS (SELECT * FROM matrices WHERE strategy = 'target')"""

_PREPARED = f"{_record_ctes()}, {_MATRICES}"
_EUCLIDEAN = "list_distance(q.features, t.features)"
_MANHATTAN = (
    "list_sum([abs(pair[1] - pair[2]) FOR pair IN list_zip(q.features, t.features)])"
)


def _knn_query(
    splits: str, k: int, distance: str = _EUCLIDEAN, table: str = "matrix"
) -> str:
    return f"""
        SELECT *, row_number() OVER (
                   PARTITION BY strategy, query_id ORDER BY round(distance, 9), train_id
               )::INT AS neighbour_rank
        FROM (SELECT strategy, q.record_id AS query_id, q.split_name, q.label,
                     t.record_id AS train_id, t.label AS train_label,
                     len(q.features) AS n_features, {distance} AS distance
              FROM {table} q JOIN {table} t USING (strategy)
              WHERE q.split_name IN ({splits}) AND t.split_name = 'train')
        QUALIFY neighbour_rank <= {k}"""


_METRICS = """
    avg((label = predicted)::INT) AS accuracy,
    coalesce(2 * sum(label * predicted) / nullif(sum(label + predicted), 0), 0) AS f1"""
_MAJORITY_VOTE = "(2 * sum(train_label) > count(*))::INT AS predicted"

_COMPARISON = f"""
    SELECT strategy, n_features::INT AS n_features, {_METRICS}
    FROM (SELECT strategy, n_features, query_id, label, {_MAJORITY_VOTE}
          FROM ({_knn_query("'validation'", 5, table="matrices")}) GROUP BY ALL)
    GROUP BY ALL"""

_DIAGNOSTICS = """
    WITH vectors AS (
        SELECT 'after_scaling' AS setting, record_id, split_name, features FROM matrix
        UNION ALL SELECT 'before_scaling', record_id, split_name, unscaled FROM matrix),
    probes AS (
        SELECT * FROM vectors WHERE split_name = 'validation'
        QUALIFY row_number() OVER (
            PARTITION BY setting ORDER BY md5('sample:42:' || record_id)) <= 25),
    spans AS (
        SELECT setting, min(d, 2)[-1] AS nearest, median(d) AS middle, max(d) AS farthest
        FROM (SELECT setting, q.record_id, list_distance(q.features, t.features) AS d
              FROM probes q JOIN vectors t USING (setting) WHERE t.split_name = 'train')
        GROUP BY setting, record_id)
    SELECT setting, count(*)::INT AS n_queries, avg(nearest) AS mean_nearest,
           avg(middle) AS mean_median, avg(farthest) AS mean_farthest,
           avg(if(farthest = 0, 0, nearest / farthest)) AS mean_ratio
    FROM spans GROUP BY setting"""


def _sweep_ctes(splits: str) -> str:
    """Build the `votes` CTE for the given splits and the `sweep` CTE."""
    return f"""
    votes AS (
        SELECT p, k, query_id, split_name, label, {_MAJORITY_VOTE}
        FROM (SELECT 2 AS p, * FROM ({_knn_query(splits, 51)})
              UNION ALL SELECT 1, * FROM ({_knn_query(splits, 51, _MANHATTAN)}))
        JOIN (SELECT unnest([1, 3, 5, 7, 9, 11, 15, 21, 31, 51]) AS k) ON neighbour_rank <= k
        GROUP BY ALL),
    sweep AS (
        SELECT *, 1 = row_number() OVER (
            ORDER BY round(f1, 4) DESC, round(accuracy, 4) DESC, p DESC, k) AS selected
        FROM (SELECT p, k, {_METRICS} FROM votes WHERE split_name = 'validation' GROUP BY ALL))"""


INGESTED_LINES = (
    f"SELECT * RENAME (record_id AS line_id) FROM ({_select_typed(_PARSED_LINES)})"
)

FILE_OVERVIEW = f"""WITH {_record_ctes()}
    SELECT file_role, count(*) AS n_rows, 15 AS n_columns,
           coalesce(list_sort(list(DISTINCT income) FILTER (income IS NOT NULL)), [])
               AS income_labels,
           min(record_id, 5) AS preview_ids
    FROM typed GROUP BY file_role"""

CLASS_DISTRIBUTION = f"""WITH {_record_ctes()}
    SELECT file_role, coalesce(income, '?') AS income_class, count(*) AS n,
           100.0 * n / sum(n) OVER file AS pct,
           max(n) OVER file / sum(n) OVER file AS baseline_accuracy
    FROM typed GROUP BY 1, 2 WINDOW file AS (PARTITION BY file_role)"""

_NUMERIC_QUALITY = """
    SELECT '{name}' AS feature, 'numeric' AS kind, count(DISTINCT {name}) AS n_unique,
           count(*) - count({name}) AS missing_markers,
           min({name}) AS min_value, max({name}) AS max_value, avg({name}) AS mean_value
    FROM typed WHERE file_role = 'dev'"""
_CATEGORY_QUALITY = """
    SELECT '{name}', 'category', count(DISTINCT {name}), count(*) - count(nullif({name}, '?')),
           NULL, NULL, NULL
    FROM typed WHERE file_role = 'dev'"""
QUALITY_SUMMARY = f"""WITH {_record_ctes()}
    {_format_each(_NUMERIC_QUALITY, _NUMERIC, " UNION ALL ")}
    UNION ALL {_format_each(_CATEGORY_QUALITY, _CATEGORIES, " UNION ALL ")}"""

CLEAN_RECORDS = f"WITH {_record_ctes()} SELECT * FROM clean"

SPLIT_RECORDS = f"WITH {_record_ctes()} SELECT record_id, label, split_name FROM split"

SPLIT_SUMMARY = f"""WITH {_record_ctes()}
    SELECT split_name, count(*) AS n, sum(label)::BIGINT AS positives,
           n / sum(n) OVER () AS row_share, avg(label) AS positive_share
    FROM split GROUP BY split_name"""

SPLIT_SAMPLES = f"""WITH {_record_ctes()}
    SELECT record_id, split_name, row_number() OVER (
               PARTITION BY split_name ORDER BY md5('sample:42:' || record_id))::INT AS ordinal,
           label
    FROM split WHERE split_name <> 'test' QUALIFY ordinal <= if(split_name = 'train', 1000, 100)"""

MODE_IMPUTED = f"""WITH {_DEVELOPMENT_IMPUTED}
    SELECT record_id, {_format_each("max(level) FILTER (place = {place}) AS {name}", _CATEGORIES)},
           (count(*) - count(raw))::INT AS n_filled
    FROM levels GROUP BY record_id"""

ONE_HOT_POSITIONS = f"""WITH {_DEVELOPMENT_IMPUTED},
    numbered AS (SELECT *, row_number() OVER (ORDER BY place, level) - 1 AS slot FROM indicators)
    SELECT record_id, (SELECT count(*) FROM indicators)::INT AS n_indicators,
           coalesce(list(slot::INT ORDER BY slot) FILTER (slot IS NOT NULL), []) AS hot_positions,
           coalesce(list(name || '_' || level ORDER BY slot) FILTER (slot IS NOT NULL), [])
               AS hot_names
    FROM levels LEFT JOIN numbered USING (name, level) GROUP BY record_id"""

ENCODED_COUNTRIES = f"""WITH {_DEVELOPMENT_IMPUTED}
    SELECT record_id, level AS native_country, level_rows, encoded FROM countries"""

STANDARDIZED_NUMBERS = f"""WITH {_DEVELOPMENT_IMPUTED},
    scales AS (
        SELECT place, avg(x) AS mean, if(stddev_pop(x) > 1e-12, stddev_pop(x), 1) AS deviation
        FROM numbers WHERE learns GROUP BY place)
    SELECT record_id,
           {_format_each("max((x - mean) / deviation) FILTER (place = {place}) AS {name}", _NUMERIC)}
    FROM numbers JOIN scales USING (place) GROUP BY record_id"""

FEATURE_MATRIX = (
    f"WITH {_PREPARED} SELECT record_id, split_name, label, features FROM matrix"
)

MATRIX_SHAPES = f"""WITH {_PREPARED}
    SELECT split_name, count(*) AS n_rows, max(len(features))::INT AS n_columns,
           true AS same_columns, 0::BIGINT AS n_missing, true AS all_numeric
    FROM matrix GROUP BY split_name"""

SINGLE_QUERY_DISTANCES = f"""WITH {_PREPARED}
    SELECT t.record_id AS train_id, q.record_id AS query_id, t.label AS train_label,
           {_EUCLIDEAN} AS euclidean, {_MANHATTAN} AS manhattan
    FROM matrix t, (FROM matrix WHERE split_name = 'validation' ORDER BY record_id LIMIT 1) q
    WHERE t.split_name = 'train'"""

NEAREST_NEIGHBOURS = f"""WITH {_PREPARED}
    SELECT query_id, neighbour_rank, train_id, train_label, distance
    FROM ({_knn_query("'validation'", 5)})"""

NEIGHBOUR_VOTES = f"""WITH {_PREPARED}
    SELECT query_id AS record_id, split_name, label, sum(train_label)::INT AS positive_votes,
           {_MAJORITY_VOTE}
    FROM ({_knn_query("'validation', 'test'", 5)}) GROUP BY ALL"""

DISTANCE_DIAGNOSTICS = f"WITH {_PREPARED} SELECT * FROM ({_DIAGNOSTICS})"

ENCODING_COMPARISON = f"WITH {_PREPARED} {_COMPARISON}"

NEIGHBOUR_SWEEP = (
    f"""WITH {_PREPARED}, {_sweep_ctes("'validation'")} SELECT * FROM sweep"""
)

STUDY_SUMMARY = f"""WITH {_record_ctes(_PARSED_LINES)}, {_MATRICES}, {_sweep_ctes("'validation', 'test'")},
    comparison AS ({_COMPARISON}),
    tested AS (
        SELECT count(*) FILTER (label = 0 AND predicted = 0) AS test_tn,
               count(*) FILTER (label = 0 AND predicted = 1) AS test_fp,
               count(*) FILTER (label = 1 AND predicted = 0) AS test_fn,
               count(*) FILTER (label = 1 AND predicted = 1) AS test_tp,
               (test_tn + test_tp) / count(*) AS test_accuracy,
               coalesce(test_tp / nullif(test_tp + test_fp, 0), 0) AS test_precision,
               coalesce(test_tp / nullif(test_tp + test_fn, 0), 0) AS test_recall,
               coalesce(2 * test_tp / nullif(2 * test_tp + test_fp + test_fn, 0), 0) AS test_f1
        FROM votes JOIN sweep USING (p, k) WHERE selected AND split_name = 'test'),
    settings AS (
        SELECT base.accuracy AS baseline_accuracy, base.f1 AS baseline_f1,
               best.k AS best_k, best.p AS best_p, best.f1 AS best_f1
        FROM sweep base, sweep best WHERE base.k = 5 AND base.p = 2 AND best.selected)
    SELECT * FROM (UNPIVOT (SELECT COLUMNS(*)::DOUBLE FROM settings, tested)
                   ON COLUMNS(*) INTO NAME metric VALUE metric_value)
    UNION ALL SELECT strategy || '_features', n_features FROM comparison
    UNION ALL SELECT strategy || '_f1', f1 FROM comparison
    UNION ALL SELECT 'ratio_' || setting, mean_ratio FROM ({_DIAGNOSTICS})"""

CLASS_REPORT = f"""WITH {_record_ctes(_PARSED_LINES)}, {_MATRICES}, {_sweep_ctes("'validation', 'test'")},
    classes AS (
        SELECT split_name, row_name, k, p,
               coalesce(avg((label = class)::INT) FILTER (predicted = class), 0) AS precision_score,
               coalesce(avg((predicted = class)::INT) FILTER (label = class), 0) AS recall_score,
               coalesce(2 * precision_score * recall_score
                        / nullif(precision_score + recall_score, 0), 0) AS f1,
               count(*) FILTER (label = class) AS support,
               avg((label = predicted)::INT) AS accuracy
        FROM votes JOIN (SELECT p, k, selected FROM sweep) USING (p, k),
             (VALUES (0, '<=50K'), (1, '>50K')) names(class, row_name)
        WHERE if(split_name = 'test', selected, k = 5 AND p = 2)
        GROUP BY split_name, row_name, k, p)
    FROM classes
    UNION ALL SELECT split_name, 'macro avg', k, p, avg(precision_score),
        avg(recall_score), avg(f1),
        sum(support)::BIGINT, max(accuracy) FROM classes GROUP BY ALL
    UNION ALL SELECT split_name, 'weighted avg', k, p, weighted_avg(precision_score, support),
        weighted_avg(recall_score, support), weighted_avg(f1, support),
        sum(support)::BIGINT, max(accuracy) FROM classes GROUP BY split_name, k, p"""
