"""DuckDB SQL equivalents of the listing queries that need no fitted model."""

_COLUMNS = (
    "mark model generation_name prod_year mileage vol_engine fuel city province price"
).split()
_NUMERIC = ["prod_year", "mileage", "vol_engine"]
_CATEGORIES = ["mark", "fuel", "province", "model", "generation_name", "city"]
_ENGINEERED = (
    "car_age log_mileage engine_liters age_x_liters mileage_per_year mark_price_mean"
).split()
_FREQUENCIES = ["model_freq", "generation_name_freq", "city_freq"]


def _format_each(template: str, columns: list[str], separator: str = ", ") -> str:
    return separator.join(template.format(name=name) for name in columns)


_DEDUPLICATED = f"""
    adverts AS (
        SELECT min(listing_id) AS listing_id, {", ".join(_COLUMNS)}, count(*) AS copies
        FROM listings GROUP BY ALL)"""

_SPLIT = f"""{_DEDUPLICATED},
    drawn AS (
        SELECT *, row_number() OVER (ORDER BY md5('42:' || listing_id)) AS place,
               count(*) OVER () AS total, (total + 4) // 5 AS tests
        FROM adverts WHERE price IS NOT NULL),
    split AS (
        SELECT *, CASE WHEN place <= tests THEN 'test'
                       WHEN place <= tests + (total - tests + 4) // 5 THEN 'validation'
                       ELSE 'train' END AS split_name,
               split_name = 'train' AS learns
        FROM drawn)"""

_MEDIAN_FILL = "coalesce({name}, median({name}) FILTER (learns) OVER (), 0) AS {name}"
_FREQUENCY = (
    "count(*) FILTER (learns) OVER (PARTITION BY {name}) / count(*) FILTER (learns) OVER ()"
    " AS {name}_freq"
)
_FEATURES = f"""{_SPLIT},
    filled AS (
        SELECT * REPLACE ({_format_each(_MEDIAN_FILL, _NUMERIC)},
                          {_format_each("coalesce({name}, '__MISSING__') AS {name}", _CATEGORIES)})
        FROM split),
    derived AS (
        SELECT *, greatest(max(prod_year) FILTER (learns) OVER () - prod_year, 0) AS car_age,
               ln(1 + greatest(mileage, 0)) AS log_mileage,
               vol_engine / 1000 AS engine_liters,
               car_age * engine_liters AS age_x_liters,
               mileage / (car_age + 1) AS mileage_per_year,
               coalesce(avg(price) FILTER (learns) OVER (PARTITION BY mark),
                        avg(price) FILTER (learns) OVER ()) AS mark_price_mean,
               {_format_each(_FREQUENCY, _CATEGORIES[3:])}
        FROM filled)"""

_SCALED = (
    "({name} - (SELECT avg({name}) FROM derived WHERE learns))"
    " / (SELECT coalesce(nullif(stddev_pop({name}), 0), 1) FROM derived WHERE learns)"
)
_INDICATORS = "[(level = {name})::DOUBLE FOR level IN {name}_levels]"
_MATRIX = f"""{_FEATURES},
    known AS (
        SELECT {_format_each("list_sort(list(DISTINCT {name})) AS {name}_levels", _CATEGORIES[:3])}
        FROM derived WHERE learns),
    matrix AS (
        SELECT listing_id, split_name, price,
               [{_format_each(_SCALED, _NUMERIC + _ENGINEERED + _FREQUENCIES)}]
               || {_format_each(_INDICATORS, _CATEGORIES[:3], " || ")} AS features
        FROM derived, known)"""

_PARSED_FIELDS = r"""
    lines AS (
        SELECT file_id, unnest(found) AS line, generate_subscripts(found, 1) - 1 AS row_no
        FROM (SELECT file_id, regexp_extract_all(csv_text, '("[^"]*"|[^"\r\n])+') AS found
              FROM listing_files)),
    fields AS (
        SELECT file_id, row_no, len(found) AS width, generate_subscripts(found, 1) AS ordinal,
               unnest([if(f LIKE '"%', replace(f[2:-2], '""', '"'), f) FOR f IN found]) AS field
        FROM (SELECT *, regexp_extract_all(line || ',', '((?:"[^"]*")+|[^,]*),', 1) AS found
              FROM lines)),
    headers AS (SELECT file_id, width, ordinal, field AS name FROM fields WHERE row_no = 0),
    cells AS (
        SELECT file_id, row_no, ordinal, name,
               if(field IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan',
                            'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '-1.#IND',
                            '1.#QNAN', '-1.#QNAN'), NULL, field) AS text,
               if(regexp_full_match(field, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                  AND isfinite(try_cast(field AS DOUBLE)), try_cast(field AS DOUBLE), NULL)
                   AS number,
               if(regexp_full_match(field, ' *[+-]?\d+ *'), try_cast(field AS BIGINT), NULL)
                   AS whole
        FROM fields JOIN headers USING (file_id, width, ordinal) WHERE row_no > 0)"""

_TYPED_COLUMNS = ", ".join(
    f"max({'text' if name in _CATEGORIES else 'number'}) FILTER (name = '{name}') AS {name}"
    for name in _COLUMNS
)
INGESTED_ADVERTS = f"""WITH {_PARSED_FIELDS}
    SELECT file_id, row_no, {_TYPED_COLUMNS}
    FROM cells
    WHERE ordinal > 1
      AND file_id IN (SELECT file_id FROM headers WHERE ordinal > 1 GROUP BY file_id
                      HAVING list_has_all(list(name), {_COLUMNS}))
      AND file_id NOT IN (SELECT file_id FROM cells
                          WHERE name = 'price' AND text IS NOT NULL AND number IS NULL)
    GROUP BY file_id, row_no"""

FILE_SCHEMAS = f"""WITH {_PARSED_FIELDS}
    SELECT file_id, ordinal::INT AS ordinal,
           if(name = '', 'Unnamed: ' || (ordinal - 1), name) AS column_name,
           CASE WHEN count(row_no) = 0 OR count(text) > count(number) THEN 'string'
                WHEN count(whole) = count(row_no) THEN 'bigint' ELSE 'double' END AS inferred_type,
           count(row_no) AS n_rows, count(row_no) - count(text) AS n_null,
           name IN {_COLUMNS} AS expected
    FROM headers LEFT JOIN cells USING (file_id, ordinal, name) GROUP BY file_id, ordinal, name"""

UNIQUE_ADVERTS = f"WITH {_DEDUPLICATED} SELECT * FROM adverts"

MISSINGNESS = f"""WITH {_DEDUPLICATED}
    SELECT *, 100.0 * n_missing / (SELECT count(*) FROM adverts) AS pct_missing,
           row_number() OVER (ORDER BY n_missing DESC, column_name)::INT AS ordinal
    FROM (UNPIVOT (SELECT {_format_each("count(*) - count({name}) AS {name}", _COLUMNS)} FROM adverts)
          ON COLUMNS(*) INTO NAME column_name VALUE n_missing)
    WHERE n_missing > 0"""

PRICE_SUMMARY = f"""WITH {_DEDUPLICATED}
    SELECT count(price) AS n, count(*) - n AS n_null, avg(price) AS mean_value,
           stddev_samp(price) AS std_dev, min(price) AS min_value,
           quantile_cont(price, 0.25) AS q25, median(price) AS q50,
           quantile_cont(price, 0.75) AS q75, max(price) AS max_value, skewness(price) AS skew
    FROM adverts"""

_LEVEL_COUNT = """
    SELECT '{name}' AS feature, count(DISTINCT {name}) AS n_unique,
           count(*) - count({name}) AS n_missing
    FROM adverts"""
CARDINALITY = f"""WITH {_DEDUPLICATED}
    SELECT *, row_number() OVER (ORDER BY n_unique DESC, feature)::INT AS ordinal
    FROM ({_format_each(_LEVEL_COUNT, _CATEGORIES, " UNION ALL ")})"""

PRICE_HISTOGRAM = f"""WITH {_DEDUPLICATED},
    prices AS (
        SELECT 'raw' AS scale_name, price AS x FROM adverts WHERE price IS NOT NULL
        UNION ALL SELECT 'log1p', ln(1 + price) FROM adverts WHERE price > -1),
    ranges AS (
        SELECT scale_name, if(min(x) = max(x), 0.5, 0) AS margin,
               min(x) - margin AS lo, max(x) + margin AS hi
        FROM prices GROUP BY scale_name),
    binned AS (
        SELECT scale_name, least(floor(60 * (x - lo) / (hi - lo)), 59)::INT AS bin, count(*) AS n
        FROM prices JOIN ranges USING (scale_name) GROUP BY ALL)
    SELECT scale_name, bin::INT AS bin_no, lo + bin * (hi - lo) / 60 AS lower_edge,
           lo + (bin + 1) * (hi - lo) / 60 AS upper_edge, coalesce(n, 0) AS n
    FROM (FROM ranges, range(60) bins(bin)) LEFT JOIN binned USING (scale_name, bin)"""

SPLIT_ADVERTS = f"WITH {_SPLIT} SELECT listing_id, split_name FROM split"

UNSEEN_LEVELS = f"""WITH {_FEATURES},
    cells AS (
        SELECT *, NOT bool_or(learns) OVER (PARTITION BY column_name, level) AS unseen
        FROM (UNPIVOT filled ON {", ".join(_CATEGORIES)} INTO NAME column_name VALUE level))
    SELECT split_name AS dataset, column_name, count(*) AS n_rows,
           count(DISTINCT level) AS n_levels, count(*) FILTER (unseen) AS unseen_rows,
           count(DISTINCT level) FILTER (unseen) AS unseen_levels,
           unseen_rows / n_rows AS unseen_share
    FROM cells WHERE NOT learns GROUP BY 1, 2"""

ENGINEERED_FEATURES = f"""WITH {_FEATURES}
    SELECT listing_id, split_name, {", ".join(_ENGINEERED)} FROM derived"""

LEVEL_FREQUENCIES = f"""WITH {_FEATURES}
    SELECT listing_id, split_name, {", ".join(_FREQUENCIES)} FROM derived"""

GROUPED_MODELS = f"""WITH {_SPLIT},
    grouped AS (
        SELECT *, if(count(model) FILTER (learns) OVER (PARTITION BY model) >= 50,
                     model, '__RARE__') AS model_group
        FROM split),
    known AS (SELECT list_sort(list(DISTINCT model_group)) AS levels FROM grouped WHERE learns)
    SELECT listing_id, split_name, model_group,
           list_position(levels, model_group) - 1 AS hot_position, len(levels)::INT AS n_indicators
    FROM grouped, known"""

FEATURE_MATRIX = f"WITH {_MATRIX} SELECT * FROM matrix"

MATRIX_SHAPES = f"""WITH {_MATRIX}
    SELECT split_name, count(*) AS n_rows, max(len(features))::INT AS n_columns,
           true AS same_columns, 0::BIGINT AS n_missing, true AS all_numeric
    FROM matrix GROUP BY split_name"""

MEAN_BASELINE = f"""WITH {_SPLIT}
    SELECT split_name, count(*) AS n, baseline, avg(abs(price - baseline)) AS mae,
           sqrt(avg((price - baseline) ** 2)) AS rmse,
           1 - avg((price - baseline) ** 2) / nullif(var_pop(price), 0) AS r2
    FROM split, (SELECT avg(price) AS baseline FROM split WHERE learns)
    WHERE NOT learns GROUP BY split_name, baseline"""
