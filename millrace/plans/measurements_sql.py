"""DuckDB reference SQL for the measurement queries."""

_FINITE_VALUE_EXPR = "CASE WHEN isfinite(value_as_number) THEN value_as_number END"

BASELINE_MEASUREMENTS = """
SELECT person_id, measurement_date, value_as_number AS weight
FROM dm_measurements
WHERE lower(concept_name) = 'body weight'
  AND person_id IS NOT NULL AND measurement_date IS NOT NULL
QUALIFY measurement_date = min(measurement_date) OVER (PARTITION BY person_id)
"""

CONCEPT_MEASUREMENTS = """
SELECT measurement_id, person_id, concept_name, value_as_number, measurement_date
FROM measurement JOIN concept ON concept_id = measurement_concept_id
WHERE contains(lower(concept_name), 'body weight')
"""

_PAIRS_CTE = f"""
WITH baselines AS (
    SELECT DISTINCT person_id, measurement_date AS baseline_date,
           CASE WHEN isfinite(weight) THEN weight END AS baseline
    FROM ({BASELINE_MEASUREMENTS})
), readings AS (
    SELECT DISTINCT * FROM ({CONCEPT_MEASUREMENTS}) WHERE {_FINITE_VALUE_EXPR} <> 0
), pairs AS (
    SELECT *, value_as_number - baseline AS weight_change,
           measurement_date - baseline_date AS days_between
    FROM baselines JOIN readings USING (person_id)
    WHERE baseline IS NOT NULL
)"""

WEIGHT_CHANGE_FROM_BASELINE = f"""{_PAIRS_CTE}
SELECT DISTINCT person_id, weight_change, days_between FROM pairs WHERE weight_change <> 0
"""

WEIGHT_CHANGE_NUMERIC_DATES = f"""{_PAIRS_CTE}
SELECT DISTINCT person_id, weight_change,
       strftime(measurement_date, '%Y%m%d')::BIGINT
         - strftime(baseline_date, '%Y%m%d')::BIGINT AS days_between
FROM pairs WHERE weight_change <> 0
"""

WEIGHT_CHANGE_BY_PERIOD = f"""
SELECT floor(days_between / 90)::BIGINT AS period_no, count(DISTINCT person_id) AS person_count,
       count(*) AS change_count, count(*) FILTER (weight_change < 0) AS loss_count,
       avg(weight_change) AS mean_change
FROM ({WEIGHT_CHANGE_FROM_BASELINE}) WHERE days_between IS NOT NULL GROUP BY ALL
"""

WEIGHT_CHANGE_YEARS = f"""{_PAIRS_CTE}
SELECT person_id, year(measurement_date)::INT AS reading_year, count(*) AS pair_count,
       max(abs(weight_change)) AS max_abs_change
FROM pairs WHERE measurement_date IS NOT NULL
GROUP BY ALL HAVING sum(abs(weight_change)) > 0
"""

BASELINE_FOLLOWUP_COVERAGE = f"""{_PAIRS_CTE}
SELECT person_id, baseline_date,
       count(*) FILTER (measurement_date < baseline_date) AS readings_before,
       count(*) FILTER (measurement_date = baseline_date) AS readings_on,
       count(*) FILTER (measurement_date > baseline_date) AS readings_after,
       count(measurement_id) FILTER (measurement_date IS NULL) AS readings_undated,
       max(measurement_date - baseline_date) FILTER (measurement_date > baseline_date)
         AS followup_days
FROM (SELECT DISTINCT person_id, baseline_date FROM baselines) LEFT JOIN readings USING (person_id)
GROUP BY person_id, baseline_date
"""

FIRST_TO_LAST_CHANGE = f"""
SELECT *, last_reading - first_reading AS value_change, last_date - first_date AS days_between
FROM (
    SELECT person_id, measurement_concept_id, concept_name, count(*) AS reading_count,
           min(measurement_date) AS first_date,
           first(value_as_number ORDER BY measurement_date, measurement_id) AS first_reading,
           max(measurement_date) AS last_date,
           last(value_as_number ORDER BY measurement_date, measurement_id) AS last_reading
    FROM (SELECT DISTINCT * FROM measurement)
    LEFT JOIN concept ON concept_id = measurement_concept_id
    WHERE {_FINITE_VALUE_EXPR} <> 0 AND person_id IS NOT NULL
      AND measurement_concept_id IS NOT NULL AND measurement_date IS NOT NULL
    GROUP BY ALL
)
"""

_WEIGHTS_CTE = f"""
WITH weights AS (
    SELECT DISTINCT measurement_id, person_id, measurement_date, value_as_number AS weight
    FROM measurement JOIN concept ON concept_id = measurement_concept_id
    WHERE lower(concept_name) = 'body weight' AND {_FINITE_VALUE_EXPR} > 0
      AND person_id IS NOT NULL AND measurement_date IS NOT NULL
)"""

WEIGHT_SUCCESSIVE_CHANGES = f"""{_WEIGHTS_CTE}
SELECT *, weight - lag(weight) OVER series AS weight_change,
       measurement_date - lag(measurement_date) OVER series AS days_between
FROM weights WINDOW series AS (PARTITION BY person_id ORDER BY measurement_date, measurement_id)
"""

WEIGHT_TREND_PER_PERSON = f"""{_WEIGHTS_CTE}, timed AS (
    SELECT *, (measurement_date - min(measurement_date) OVER (PARTITION BY person_id)) / 365 AS x
    FROM weights
)
SELECT person_id, count(*) AS reading_count, min(measurement_date) AS first_date,
       regr_intercept(weight, x) AS fitted_start,
       if(abs(regr_slope(weight, x)) < 1e-6, 0, regr_slope(weight, x)) AS yearly_change
FROM timed GROUP BY person_id HAVING max(x) > 0
"""

BASELINE_AND_LATEST_WEIGHT = f"""{_WEIGHTS_CTE}
SELECT *, latest_weight - baseline_weight AS weight_change
FROM (
    SELECT person_id, min(measurement_date) AS baseline_date,
           first(weight ORDER BY measurement_date, measurement_id) AS baseline_weight,
           max(measurement_date) AS latest_date,
           last(weight ORDER BY measurement_date, measurement_id) AS latest_weight
    FROM weights GROUP BY person_id
)
"""

_MART_AND_SOURCE_CTE = f"""
WITH mart AS (
    SELECT DISTINCT person_id, lower(concept_name) AS folded, measurement_date, {_FINITE_VALUE_EXPR} AS reading
    FROM dm_measurements
), named AS (
    SELECT person_id, lower(concept_name) AS folded, measurement_date, {_FINITE_VALUE_EXPR} AS reading,
           measurement_id, concept_name
    FROM measurement LEFT JOIN concept ON concept_id = measurement_concept_id
)"""

MART_RECONCILIATION = f"""{_MART_AND_SOURCE_CTE}, facts AS (
    SELECT person_id, folded, measurement_date, reading FROM named
), placed AS (
    SELECT folded, 'both' AS side FROM (FROM mart INTERSECT FROM facts)
    UNION ALL SELECT folded, 'mart' FROM (FROM mart EXCEPT FROM facts)
    UNION ALL SELECT folded, 'source' FROM (FROM facts EXCEPT FROM mart)
)
SELECT folded AS concept_name, count(*) FILTER (side = 'both') AS in_both,
       count(*) FILTER (side = 'mart') AS mart_only,
       count(*) FILTER (side = 'source') AS source_only
FROM placed GROUP BY folded
"""

MART_INCREMENTAL_REFRESH = f"""{_MART_AND_SOURCE_CTE}
SELECT min(measurement_id) AS measurement_id, person_id,
       arg_min(concept_name, measurement_id) AS concept_name, reading AS value_as_number,
       measurement_date
FROM named
WHERE person_id IS NOT NULL AND measurement_date IS NOT NULL
  AND folded IN (SELECT folded FROM mart)
  AND NOT EXISTS (
      FROM mart
      WHERE mart.person_id = named.person_id AND mart.folded = named.folded
        AND mart.measurement_date = named.measurement_date
        AND mart.reading IS NOT DISTINCT FROM named.reading
  )
GROUP BY person_id, folded, measurement_date, reading
"""

MEASUREMENT_DISTINCT_READINGS = f"""
SELECT min(measurement_id) AS measurement_id, person_id, measurement_concept_id, measurement_date,
       {_FINITE_VALUE_EXPR} AS value_as_number, count(DISTINCT measurement_id) AS entry_count,
       count(*) AS row_count
FROM measurement GROUP BY 2, 3, 4, 5
"""

MEASUREMENT_QUALITY_PROFILE = f"""
SELECT measurement_concept_id, concept_id IS NOT NULL AS is_known, count(*) AS row_count,
       count(DISTINCT measurement_id) AS entry_count,
       count(DISTINCT measurement_id) FILTER (person_id IS NULL) AS no_person,
       count(DISTINCT measurement_id) FILTER (measurement_date IS NULL) AS no_date,
       count(DISTINCT measurement_id) FILTER ({_FINITE_VALUE_EXPR} IS NULL) AS no_value,
       count(DISTINCT measurement_id) FILTER (value_as_number = 0) AS zero_value,
       max(loaded_at::DATE - measurement_date) AS max_delay_days
FROM measurement LEFT JOIN concept ON concept_id = measurement_concept_id GROUP BY 1, 2
"""
