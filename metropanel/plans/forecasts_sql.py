"""DuckDB SQL equivalents of the forecast reports."""

_ACTUALS = """
actuals AS (SELECT metro_id, date, zhvi_value AS actual FROM fact_home_values WHERE home_type = 'all_homes')"""

FORECAST_ACCURACY = f"""
WITH {_ACTUALS},
steps AS (
    SELECT *, (row_number() OVER (PARTITION BY metro_id, model_version ORDER BY forecast_date))::INT AS horizon
    FROM fact_forecast
)
SELECT model_version, horizon, count(*) AS forecasts, count(predicted_zhvi - actual) AS scored,
       avg(abs(predicted_zhvi - actual)) AS mae, avg(abs(predicted_zhvi - actual) / actual) AS mape,
       avg((predicted_zhvi - actual) / actual) AS bias
FROM steps s LEFT JOIN actuals a ON a.metro_id = s.metro_id AND date = forecast_date AND actual > 0
GROUP BY 1, 2
"""

ACTUAL_FORECAST_TIMELINE = f"""
WITH {_ACTUALS}
SELECT metro_id, date, actual AS value, 'actual' AS kind, NULL AS model_version FROM actuals WHERE actual IS NOT NULL
UNION ALL
SELECT metro_id, forecast_date, predicted_zhvi, 'forecast', model_version
FROM fact_forecast f
WHERE predicted_zhvi IS NOT NULL
  AND NOT EXISTS (FROM actuals WHERE metro_id = f.metro_id AND actual IS NOT NULL AND date >= forecast_date)
QUALIFY row_number() OVER (
    PARTITION BY metro_id, forecast_date ORDER BY created_at DESC NULLS LAST, model_version DESC
) = 1
"""

FORECAST_GROWTH_RANKING = f"""
WITH {_ACTUALS},
ends AS (
    SELECT *, last_day(min(forecast_date) OVER run - INTERVAL 1 MONTH) AS base_date
    FROM fact_forecast WINDOW run AS (PARTITION BY model_version, metro_id)
    QUALIFY forecast_date = max(forecast_date) OVER run
)
SELECT model_version, metro_id, region_name, base_date, forecast_date AS end_date,
       predicted_zhvi / actual - 1 AS growth,
       rank() OVER (PARTITION BY model_version ORDER BY growth DESC) AS growth_rank
FROM ends JOIN actuals USING (metro_id) LEFT JOIN dim_metro USING (metro_id)
WHERE date = base_date AND actual > 0 AND predicted_zhvi IS NOT NULL
"""

FORECAST_REVISIONS = """
SELECT metro_id, forecast_date, model_version, predicted_zhvi, lag(model_version) OVER w AS previous_version,
       lag(predicted_zhvi) OVER w AS previous_zhvi, predicted_zhvi / nullif(previous_zhvi, 0) - 1 AS revision
FROM fact_forecast WHERE predicted_zhvi IS NOT NULL
WINDOW w AS (PARTITION BY metro_id, forecast_date ORDER BY created_at NULLS FIRST, model_version)
QUALIFY row_number() OVER w > 1
"""
