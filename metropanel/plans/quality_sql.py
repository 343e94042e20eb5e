"""DuckDB SQL equivalents of the data quality reports."""

from metropanel.plans import shared_sql as shared

CHECK_UNIQUE_KEY = """
SELECT metro_id, date, home_type, count(*) - count(update_id) AS stored_rows, count(update_id) AS incoming_rows,
       count(DISTINCT zhvi_value) AS distinct_values
FROM (FROM fact_home_values UNION ALL BY NAME FROM home_value_updates)
WHERE metro_id IS NOT NULL AND date IS NOT NULL AND home_type IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(*) > 1
"""

CHECK_NOT_NULL = """
SELECT update_id,
       concat_ws(',', if(metro_id IS NULL, 'metro_id', NULL), if(date IS NULL, 'date', NULL),
                 if(home_type IS NULL, 'home_type', NULL)) AS missing_columns,
       count(*) AS copies
FROM home_value_updates WHERE metro_id IS NULL OR date IS NULL OR home_type IS NULL GROUP BY 1, 2
"""

CHECK_FOREIGN_KEY = """
SELECT metro_id, count(*) AS row_count, count(DISTINCT update_id) AS updates, min(update_id) AS first_update_id,
       min(date) AS first_date, max(date) AS last_date
FROM home_value_updates ANTI JOIN dim_metro USING (metro_id) WHERE metro_id IS NOT NULL GROUP BY 1
"""

SUSPICIOUS_UPDATES = f"""
WITH {shared.LATEST_UPDATES},
judged AS (
    SELECT update_id, w.metro_id, w.date, w.home_type, w.zhvi_value, f.zhvi_value AS stored_value,
           CASE WHEN w.date <> last_day(w.date) THEN 'mid_month'
                WHEN NOT EXISTS (FROM fact_home_values WHERE metro_id = w.metro_id AND home_type = w.home_type)
                    THEN 'new_series'
                WHEN w.zhvi_value <= 0 THEN 'not_positive'
                WHEN abs(w.zhvi_value / f.zhvi_value - 1) > 1e-1 THEN 'jump' END AS concern
    FROM (FROM winners SEMI JOIN dim_metro USING (metro_id)) w
    ASOF LEFT JOIN (FROM fact_home_values WHERE zhvi_value > 0) f
        ON f.metro_id = w.metro_id AND f.home_type = w.home_type AND f.date <= w.date
)
SELECT * FROM judged WHERE concern IS NOT NULL
"""

REJECTIONS_BY_REASON = f"""
WITH {shared.VALUE_RELEASE}, {shared.RENT_RELEASE}, {shared.AREAS}, {shared.RESPONSES},
regions AS (
    SELECT 'home_value_release' AS source, region_id, region_name
    FROM home_value_release ANTI JOIN value_regions USING (region_id)
    UNION SELECT 'rent_release', region_id, region_name FROM rent_release ANTI JOIN rent_regions USING (region_id)
),
rejected AS (
    SELECT source, if(region_name <> '', 'shared_name', 'no_name') AS reason FROM regions
    UNION ALL
    SELECT 'population_release', 'ambiguous'
    FROM areas JOIN dim_metro ON derived_name = region_name ANTI JOIN matched USING (metro_id)
    UNION ALL
    SELECT 'series_responses', status FROM responses WHERE status NOT IN ('ok', 'empty')
    UNION ALL
    SELECT 'series_observations', 'malformed_date'
    FROM (SELECT DISTINCT * FROM series_observations) WHERE {shared.parse_date_sql("date")} IS NULL
    UNION ALL
    SELECT 'home_value_updates',
           CASE WHEN metro_id IS NULL OR date IS NULL OR home_type IS NULL THEN 'missing_key'
                WHEN metro_id NOT IN (SELECT metro_id FROM dim_metro) THEN 'unknown_metro' END
    FROM (SELECT DISTINCT * FROM home_value_updates)
)
SELECT source, reason, count(*) AS row_count FROM rejected WHERE reason IS NOT NULL GROUP BY 1, 2
"""

WAREHOUSE_COVERAGE = """
WITH metros AS (
    SELECT metro_id,
           (SELECT count(*) FROM fact_home_values WHERE metro_id = d.metro_id) AS value_rows,
           (SELECT count(*) FROM fact_rent WHERE metro_id = d.metro_id) AS rent_rows,
           (SELECT count(*) FROM fact_population WHERE metro_id = d.metro_id) AS population_rows,
           (SELECT count(*) FROM fact_forecast WHERE metro_id = d.metro_id) AS forecast_rows,
           (SELECT max(date) FROM fact_home_values WHERE metro_id = d.metro_id AND zhvi_value IS NOT NULL)
               AS last_value_date,
           (SELECT max(date) FROM fact_rent WHERE metro_id = d.metro_id AND zori_value IS NOT NULL) AS last_rent_date,
           (SELECT max(year) FROM fact_population WHERE metro_id = d.metro_id AND population IS NOT NULL)
               AS last_population_year
    FROM dim_metro d
)
SELECT *, date_diff('month', last_value_date, max(last_value_date) OVER ())::INT AS months_behind FROM metros
"""

SERIES_GAPS = """
WITH calendar AS (
    SELECT metro_id, home_type,
           last_day(unnest(generate_series(date_trunc('month', min(date)), max(date), INTERVAL 1 MONTH))) AS date
    FROM fact_home_values WHERE zhvi_value IS NOT NULL GROUP BY 1, 2
),
marked AS (
    SELECT c.*, zhvi_value, f.date IS NULL AS absent,
           count(zhvi_value) OVER (PARTITION BY c.metro_id, c.home_type ORDER BY c.date) AS values_so_far
    FROM calendar c
    LEFT JOIN fact_home_values f ON (f.metro_id, f.home_type, f.date) = (c.metro_id, c.home_type, c.date)
)
SELECT metro_id, home_type, min(date) AS gap_start, max(date) AS gap_end, count(*)::INT AS months,
       count(*) FILTER (absent)::INT AS absent_rows
FROM marked WHERE zhvi_value IS NULL GROUP BY metro_id, home_type, values_so_far
"""

# The exact counts that approx_update_coverage estimates.
EXACT_UPDATE_COVERAGE = """
WITH arrivals AS (
    SELECT received_at::DATE AS received_date, count(*) AS copies,
           received_date = min(received_date) OVER (PARTITION BY metro_id, date, home_type) AS is_new
    FROM home_value_updates WHERE metro_id IS NOT NULL AND date IS NOT NULL AND home_type IS NOT NULL
    GROUP BY received_date, metro_id, date, home_type
)
SELECT received_date, sum(copies)::BIGINT AS row_count, count(*) AS cells,
       (sum(count(*) FILTER (is_new)) OVER (ORDER BY received_date))::BIGINT AS cells_to_date
FROM arrivals GROUP BY 1
"""
