"""DuckDB SQL queries for the expected results of the write jobs."""

from metropanel.plans.shared_sql import (
    AREAS,
    MONTHLY_MACRO,
    RELEASED_RENTS,
    LATEST_UPDATES,
)

_KEYS = {
    "dim_metro": ["metro_id"],
    "fact_home_values": ["metro_id", "date", "home_type"],
    "fact_rent": ["metro_id", "date"],
    "fact_population": ["metro_id", "year"],
    "fact_macro": ["date"],
    "fact_forecast": ["metro_id", "forecast_date", "model_version"],
}

CREATE_STAR_SCHEMA = " UNION ALL ".join(f"""
SELECT '{table}' AS table_name, name AS column_name, (cid + 1)::INT AS ordinal,
       CASE type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                 ELSE lower(type) END AS data_type,
       name IN {key} AS in_key, (SELECT count(*) FROM {table}) AS row_count,
       (SELECT count(*) FROM {table}) - filled AS null_count
FROM pragma_table_info('{table}')
JOIN (FROM (SELECT count(COLUMNS(*)) FROM {table}) UNPIVOT (filled FOR name IN (COLUMNS(*)))) USING (name)
""" for table, key in _KEYS.items())

PUBLISH_TO_DATABASE = """
SELECT 'dim_metro' AS table_name, count(*) AS row_count, count(DISTINCT metro_id) AS metros,
       count(census_cbsa_code) AS filled, NULL::DOUBLE AS total
FROM dim_metro
UNION ALL
SELECT 'fact_home_values', count(*), count(DISTINCT metro_id), count(zhvi_value), sum(zhvi_value) FROM fact_home_values
UNION ALL
SELECT 'fact_rent', count(*), count(DISTINCT metro_id), count(zori_value), sum(zori_value) FROM fact_rent
UNION ALL
SELECT 'fact_population', count(*), count(DISTINCT metro_id), count(population), sum(population) FROM fact_population
UNION ALL
SELECT 'fact_macro', count(*), NULL, count(mortgage_rate_30y), sum(mortgage_rate_30y) FROM fact_macro
UNION ALL
SELECT 'fact_forecast', count(*), count(DISTINCT metro_id), count(predicted_zhvi), sum(predicted_zhvi)
FROM fact_forecast
"""

EXPORT_SORTED_PANEL = """
SELECT row_number() OVER (ORDER BY metro_id, date) AS ordinal, metro_id, date, zhvi_value
FROM fact_home_values WHERE home_type = 'all_homes'
"""

LOAD_IF_EMPTY = f"""
WITH {RELEASED_RENTS},
loaded AS (
    SELECT 'written' AS action, 0::BIGINT AS rows_before, count(*) AS rows_after, max(date) AS last_date
    FROM released_rents
)
SELECT unnest(['missing', 'empty']) AS target, * FROM loaded
UNION ALL SELECT 'stored', * FROM loaded WHERE NOT EXISTS (FROM fact_rent)
UNION ALL SELECT 'stored', 'skipped', count(*), count(*), max(date) FROM fact_rent HAVING count(*) > 0
"""

APPEND_NEW_HOME_VALUES = """
SELECT update_id, u.metro_id, u.date, u.home_type,
       CASE WHEN u.metro_id IS NULL OR u.date IS NULL OR u.home_type IS NULL THEN 'missing_key'
            WHEN u.metro_id NOT IN (SELECT metro_id FROM dim_metro) THEN 'unknown_metro'
            WHEN f.metro_id IS NOT NULL THEN 'already_stored'
            WHEN row_number() OVER (PARTITION BY u.metro_id, u.date, u.home_type ORDER BY update_id) > 1
                THEN 'duplicate_key'
            ELSE 'appended' END AS outcome
FROM (SELECT DISTINCT * FROM home_value_updates) u
LEFT JOIN fact_home_values f ON f.metro_id = u.metro_id AND f.date = u.date AND f.home_type = u.home_type
"""

MERGE_HOME_VALUE_UPDATES = (
    f"WITH {LATEST_UPDATES} SELECT * EXCLUDE (published_at) FROM updated_values"
)

BACKFILL_AREA_CODES = f"""
WITH {AREAS}
SELECT metro_id, region_name, if(derived_name IS NULL, census_cbsa_code, cbsa) AS census_cbsa_code, state
FROM dim_metro LEFT JOIN matched USING (metro_id)
"""

REFRESH_MACRO = f"""
WITH {MONTHLY_MACRO}
SELECT *, if(date IN (SELECT date FROM fact_macro), 'replaced', 'inserted') AS action FROM macro
UNION ALL SELECT *, 'kept' FROM fact_macro ANTI JOIN macro USING (date)
"""
