"""DuckDB SQL for the economic series queries."""

from metropanel.plans.shared_sql import MONTHLY_MACRO, OBSERVATIONS, RESPONSES

SCAN_JSON_OBSERVATIONS = f"WITH {RESPONSES} SELECT * FROM elements"

CHECK_SERIES_RESPONSES = f"""
WITH {RESPONSES}
SELECT response_id, r.series_id, status, count(ordinal) AS observations, count(ordinal) - count(date) AS bad_dates,
       count(ordinal) - count(value) AS missing_values
FROM responses r LEFT JOIN elements USING (response_id) GROUP BY 1, 2, 3
"""

LATEST_SERIES_OBSERVATIONS = f"WITH {OBSERVATIONS} SELECT * FROM latest"

RESAMPLE_MONTHLY_MEAN = f"""
WITH {MONTHLY_MACRO},
calendar AS (
    SELECT series_id,
           last_day(unnest(generate_series(date_trunc('month', min(date)), max(date), INTERVAL 1 MONTH))) AS date
    FROM means GROUP BY 1
)
SELECT series_id, date, mean_value, coalesce(observations, 0) AS observations
FROM calendar LEFT JOIN means USING (series_id, date)
"""

ALIGN_SERIES_WITH_RATE = f"WITH {MONTHLY_MACRO} SELECT * FROM aligned"

SERIES_REVISION_HISTORY = f"""
WITH {OBSERVATIONS},
fetches AS (SELECT series_id, date, fetched_at, max(value) AS value FROM typed GROUP BY 1, 2, 3),
starts AS (
    SELECT * FROM fetches WINDOW w AS (PARTITION BY series_id, date ORDER BY fetched_at)
    QUALIFY row_number() OVER w = 1 OR value IS DISTINCT FROM lag(value) OVER w
)
SELECT series_id, date, (row_number() OVER w)::INT AS version, value, fetched_at AS valid_from,
       lead(fetched_at) OVER w AS valid_to
FROM starts WINDOW w AS (PARTITION BY series_id, date ORDER BY fetched_at)
"""

RATE_KNOWN_AT_UPDATE = f"""
WITH {OBSERVATIONS},
rates AS (
    SELECT * FROM typed WHERE series_id = 'MORTGAGE30US' AND value IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY fetched_at ORDER BY date DESC, value DESC) = 1
)
SELECT update_id, metro_id, published_at, rates.date AS rate_date, fetched_at AS rate_fetched_at,
       value AS mortgage_rate_30y
FROM home_value_updates LEFT JOIN rates ON fetched_at <= published_at
QUALIFY row_number() OVER (PARTITION BY update_id ORDER BY rates.date DESC, fetched_at DESC) = 1
"""

# Exact counterpart of approx_series_profile.
EXACT_SERIES_PROFILE = """
SELECT series_id, count(*) AS row_count, count(*) FILTER (value = '.') AS missing_markers,
       max(fetched_at) AS last_fetched_at, count(DISTINCT date) AS dates, count(DISTINCT fetched_at) AS fetches
FROM series_observations GROUP BY 1
"""
