"""DuckDB SQL for the individual load steps."""

from metropanel.plans import shared_sql as shared
from metropanel.plans.features_sql import ERROR_METRICS

_HOLDOUT_ERRORS = (
    f"WITH {shared.MODEL_FEATURES}, pooled AS (SELECT {ERROR_METRICS} FROM test)"
)

RANKED_REGIONS = (
    f"WITH {shared.VALUE_RELEASE} SELECT * FROM value_regions WHERE size_rank > 0"
)

LARGEST_REGIONS = (
    f"WITH {shared.NUMBERED_REGIONS} SELECT * FROM placed WHERE place <= 50"
)

INITIAL_ROSTER = f"""
WITH {shared.NUMBERED_REGIONS}
SELECT place AS metro_id, region_name, NULL::VARCHAR AS census_cbsa_code, state_name AS state
FROM placed WHERE place <= 50
"""

METRO_IDS = f"WITH {shared.NUMBERED_REGIONS} SELECT place AS metro_id, region_id, size_rank, region_name FROM placed"

RELEASED_REGION_NAMES = (
    "SELECT DISTINCT region_name, state_name FROM home_value_release"
)

RELEASED_HOME_VALUES = f"WITH {shared.RELEASED_VALUES} SELECT * FROM released_values"

RENT_REGIONS_ON_ROSTER = f"""
WITH {shared.RENT_RELEASE} SELECT * FROM rent_regions SEMI JOIN dim_metro USING (region_name)
"""

RELEASED_RENTS = f"WITH {shared.RELEASED_RENTS} SELECT * FROM released_rents"

RENTS_WITH_NEW_MONTHS = f"""
WITH {shared.RELEASED_RENTS}
SELECT * FROM fact_rent UNION ALL SELECT * FROM released_rents ANTI JOIN fact_rent USING (metro_id, date)
"""

LOADED_POPULATION_COLUMNS = """
SELECT cbsa, mdiv, stcou, name, lsad, COLUMNS('^popestimate[0-9]+$'), COLUMNS('^netmig[0-9]+$') FROM population_release
"""

METROPOLITAN_AREAS = (
    f"WITH {shared.AREAS} SELECT cbsa, mdiv, stcou, name, lsad FROM areas"
)

DERIVED_METRO_NAMES = f"SELECT DISTINCT name, {shared.DERIVED_METRO_NAME} AS derived_name FROM population_release"

MATCHED_AREAS = (
    f"WITH {shared.AREAS} SELECT metro_id, derived_name, cbsa, name FROM matched"
)

MATCHED_YEARLY_POPULATION = f"WITH {shared.AREAS}, {shared.yearly_population_cte('matched', 'metro_id')} SELECT * FROM figures"

AREA_CODE_CHANGES = f"""
WITH {shared.AREAS}
SELECT metro_id, d.census_cbsa_code AS stored_code,
       if(derived_name IS NULL, d.census_cbsa_code, cbsa) AS census_cbsa_code,
       derived_name IS NOT NULL AND cbsa IS DISTINCT FROM d.census_cbsa_code AS changed
FROM dim_metro d LEFT JOIN matched USING (metro_id)
"""

PARSED_DATE_COUNTS = f"""
SELECT *, {shared.parse_date_sql("text")} AS date
FROM (SELECT date AS text, count(*) AS row_count FROM series_observations GROUP BY 1)
"""

PARSED_VALUE_COUNTS = f"""
SELECT *, {shared.parse_number_sql("text")} AS value
FROM (SELECT value AS text, count(*) AS row_count FROM series_observations GROUP BY 1)
"""

MORTGAGE_RATE_OBSERVATIONS = (
    f"WITH {shared.OBSERVATIONS} SELECT * FROM typed WHERE series_id = 'MORTGAGE30US'"
)

INDEX_BY_MONTH_END = f"""
WITH {shared.OBSERVATIONS}
SELECT latest.date AS observed_on, last_day(latest.date) AS date, value FROM latest WHERE series_id = 'CSUSHPISA'
"""

NATIONAL_MONTHS = f"WITH {shared.MONTHLY_MACRO} SELECT * FROM macro"

TABLE_ROW_COUNTS = """
SELECT 'dim_metro' AS table_name, count(*) AS row_count FROM dim_metro
UNION ALL SELECT 'fact_home_values', count(*) FROM fact_home_values
UNION ALL SELECT 'fact_rent', count(*) FROM fact_rent
UNION ALL SELECT 'fact_population', count(*) FROM fact_population
UNION ALL SELECT 'fact_macro', count(*) FROM fact_macro
UNION ALL SELECT 'fact_forecast', count(*) FROM fact_forecast
"""

TABLE_LAST_DATES = """
SELECT 'fact_home_values' AS table_name, max(date) AS last_date FROM fact_home_values
UNION ALL SELECT 'fact_rent', max(date) FROM fact_rent
UNION ALL SELECT 'fact_macro', max(date) FROM fact_macro
UNION ALL SELECT 'fact_forecast', max(forecast_date) FROM fact_forecast
"""

MODEL_HISTORY = f"WITH {shared.MODEL_FEATURES} SELECT * FROM homes"

ORDERED_HISTORY = f"""
WITH {shared.MODEL_FEATURES}
SELECT *, (row_number() OVER (PARTITION BY metro_id ORDER BY date))::INT AS place FROM homes ORDER BY metro_id, date
"""

NON_NULL_CHANGES = f"WITH {shared.MODEL_FEATURES} SELECT * FROM changes"

LAGGED_CHANGES = f"WITH {shared.MODEL_FEATURES} SELECT * FROM lagged"

RECENT_CHANGES = f"""
WITH {shared.MODEL_FEATURES}
SELECT * FROM changes QUALIFY row_number() OVER (PARTITION BY metro_id ORDER BY date DESC) <= 12
"""

TRAINING_STATS_BY_MONTH = f"""
WITH {shared.MODEL_FEATURES} SELECT month, count(*) AS feature_rows, avg(pct_change) AS mean_change FROM features GROUP BY 1
"""

CUTOFFS_BY_METRO = f"""
WITH {shared.MODEL_FEATURES}
SELECT metro_id, max(date) AS last_date, (max(date) - INTERVAL 12 MONTH)::DATE AS cutoff FROM features GROUP BY 1
"""

FIRST_FORECAST_MONTHS = f"""
WITH {shared.MODEL_FEATURES}
SELECT last_day(last_date + 1) AS forecast_date, count(*) AS metros FROM state WHERE len(changes) = 12 GROUP BY 1
"""

BENCHMARK_MAE = f"{_HOLDOUT_ERRORS} SELECT test_rows, mae FROM pooled"

BENCHMARK_MAPE = f"{_HOLDOUT_ERRORS} SELECT test_rows, mape FROM pooled"

ZERO_BASELINE_MAE = f"{_HOLDOUT_ERRORS} SELECT test_rows, zero_mae FROM pooled"

NAIVE_BASELINE_MAE = f"{_HOLDOUT_ERRORS} SELECT test_rows, naive_mae FROM pooled"
