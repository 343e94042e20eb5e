"""DuckDB common table expressions (CTEs) for logic shared by several queries."""


def parse_date_sql(expr: str) -> str:
    """Return SQL that strictly parses ``expr`` as a yyyy-MM-dd date, yielding null if invalid."""
    well_formed = f"regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {expr} >= '0001'"
    return f"CASE WHEN {well_formed} THEN TRY_CAST({expr} AS DATE) END"


def parse_number_sql(expr: str) -> str:
    """Return SQL that parses ``expr`` as a finite decimal number, yielding null if invalid."""
    trimmed = f"trim({expr}, ' ')"
    well_formed = f"regexp_full_match({trimmed}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')"
    number = f"TRY_CAST({trimmed} AS DOUBLE)"
    return f"CASE WHEN {well_formed} AND isfinite({number}) THEN {number} END"


def release(prefix: str, table: str) -> str:
    """Build the CTEs that unpivot and validate a release.

    ``{prefix}_cells`` holds all unpivoted rows, ``{prefix}_regions`` the accepted regions,
    and ``{prefix}_accepted`` the deduplicated rows for those regions.
    """
    return f"""
{prefix}_cells AS (
    SELECT * EXCLUDE (header), strptime(header, 'm_%Y_%m_%d')::DATE AS date
    FROM {table} UNPIVOT INCLUDE NULLS (value FOR header IN (COLUMNS('^m_')))
),
{prefix}_regions AS (
    SELECT DISTINCT region_id, size_rank, region_name, region_type, state_name
    FROM {table}
    WHERE region_name IN (
        SELECT region_name FROM {table} WHERE region_name <> '' GROUP BY 1 HAVING count(DISTINCT region_id) = 1
    )
),
{prefix}_accepted AS (SELECT DISTINCT * FROM {prefix}_cells SEMI JOIN {prefix}_regions USING (region_id))"""


def monthly_macro_ctes(observations_table: str) -> str:
    """Build ``aligned`` (each series joined to the rate) and ``macro`` (price index only) from typed observations."""
    return f"""
means AS (
    SELECT series_id, last_day(date) AS date, avg(value) AS mean_value, count(value) AS observations
    FROM {observations_table} GROUP BY 1, 2
),
rate AS (SELECT * FROM means WHERE series_id = 'MORTGAGE30US'),
aligned AS (
    SELECT m.series_id, m.date, m.mean_value AS value, rate.mean_value AS mortgage_rate_30y
    FROM means m LEFT JOIN rate ON rate.date = m.date
    WHERE m.series_id <> 'MORTGAGE30US'
      AND m.date BETWEEN (SELECT min(date) FROM rate) AND (SELECT max(date) FROM rate)
),
macro AS (SELECT date, mortgage_rate_30y, value AS home_price_index FROM aligned WHERE series_id = 'CSUSHPISA')"""


def recursive_forecast_cte(origins_table: str) -> str:
    """Build ``rolled``, a 12-step weighted-lag forecast from origins with 12 ``changes``. Requires WITH RECURSIVE."""
    change_expr = "4e-1 * history[-1] + 3e-1 * history[-3] + 2e-1 * history[-6] + 1e-1 * history[-12]"
    return f"""
rolling AS (
    SELECT metro_id, last_date, last_value, 0 AS step, last_date AS forecast_date, changes AS history,
           last_value AS predicted_zhvi
    FROM {origins_table} WHERE len(changes) = 12
    UNION ALL
    SELECT metro_id, last_date, last_value, step + 1, last_day(forecast_date + 1), list_append(history, {change_expr}),
           predicted_zhvi * (1 + ({change_expr}))
    FROM rolling WHERE step < 12
),
rolled AS (SELECT *, history[-1] AS predicted_change FROM rolling WHERE step > 0)"""


def model_feature_ctes(home_values_table: str = "fact_home_values") -> str:
    """Build ``homes``, ``changes``, ``lagged``, ``features``, ``test`` and ``state`` for the all-homes series."""
    return f"""
homes AS (SELECT metro_id, date, zhvi_value FROM {home_values_table} WHERE home_type = 'all_homes'),
changes AS (
    SELECT *, zhvi_value / nullif(lag(zhvi_value) OVER (PARTITION BY metro_id ORDER BY date), 0) - 1 AS pct_change
    FROM homes QUALIFY pct_change IS NOT NULL
),
lagged AS (
    SELECT *, lag(pct_change, 1) OVER w AS lag_1, lag(pct_change, 3) OVER w AS lag_3,
           lag(pct_change, 6) OVER w AS lag_6, lag(pct_change, 12) OVER w AS lag_12
    FROM changes WINDOW w AS (PARTITION BY metro_id ORDER BY date)
),
features AS (SELECT *, month(date)::INT AS month FROM lagged WHERE lag_12 IS NOT NULL),
holdout AS (SELECT (max(date) - INTERVAL 12 MONTH)::DATE AS cutoff FROM features),
test AS (
    SELECT *, 4e-1 * lag_1 + 3e-1 * lag_3 + 2e-1 * lag_6 + 1e-1 * lag_12 AS weighted_lags
    FROM features WHERE date > (SELECT cutoff FROM holdout)
),
state AS (
    SELECT metro_id, list_reverse(list(pct_change ORDER BY date DESC)[:12]) AS changes, max(date) AS last_date,
           arg_max(zhvi_value, date) AS last_value
    FROM changes GROUP BY 1
)"""


VALUE_RELEASE = release("value", "home_value_release")
RENT_RELEASE = release("rent", "rent_release")
MODEL_FEATURES = model_feature_ctes()

NUMBERED_REGIONS = f"""{VALUE_RELEASE},
placed AS (
    SELECT row_number() OVER (ORDER BY size_rank, region_id) AS place, * FROM value_regions WHERE size_rank > 0
)"""

RELEASED_VALUES = f"""{VALUE_RELEASE},
released_values AS (
    SELECT metro_id, date, 'all_homes' AS home_type, value AS zhvi_value
    FROM value_accepted JOIN dim_metro USING (region_name)
)"""

RELEASED_RENTS = f"""{RENT_RELEASE},
released_rents AS (SELECT metro_id, date, value AS zori_value FROM rent_accepted JOIN dim_metro USING (region_name))"""

DERIVED_METRO_NAME = """
string_split(string_split(replace(name, '/', '-'), ', ')[1], '-')[1] || ', '
    || string_split(string_split(replace(name, '/', '-'), ', ')[2], '-')[1]"""

AREAS = f"""
areas AS (
    SELECT *, {DERIVED_METRO_NAME} AS derived_name
    FROM (SELECT DISTINCT * FROM population_release WHERE lsad = 'Metropolitan Statistical Area')
),
sole_areas AS (SELECT * FROM areas QUALIFY count(*) OVER (PARTITION BY derived_name) = 1),
matched AS (SELECT metro_id, sole_areas.* FROM sole_areas JOIN dim_metro ON derived_name = region_name)"""


def yearly_population_cte(table: str, key: str) -> str:
    """Build ``figures``, population and migration per ``key`` and year. The wide ``table`` must be unique by key."""
    measures = "COLUMNS('^(popestimate|netmig)[0-9]+$')"
    return f"""
figures AS (
    SELECT {key}, regexp_extract(header, '[0-9]+')::INT AS year,
           max(figure) FILTER (header LIKE 'pop%') AS population,
           max(figure) FILTER (header LIKE 'net%')::INT AS net_migration
    FROM (SELECT {key}, {measures}::BIGINT FROM {table}) UNPIVOT INCLUDE NULLS (figure FOR header IN ({measures}))
    GROUP BY 1, 2
)"""


OBSERVATIONS = f"""
typed AS (
    SELECT * FROM (
        SELECT series_id, fetched_at, {parse_date_sql("date")} AS date, {parse_number_sql("value")} AS value FROM series_observations
    ) WHERE date >= DATE '2000-01-01'
),
latest AS (
    SELECT series_id, date, value, fetched_at, count(*) OVER (PARTITION BY series_id, date) AS deliveries
    FROM typed
    QUALIFY row_number() OVER (PARTITION BY series_id, date ORDER BY fetched_at DESC, value DESC NULLS LAST) = 1
)"""

MONTHLY_MACRO = f"{OBSERVATIONS}, {monthly_macro_ctes('latest')}"

RESPONSES = f"""
documents AS (
    SELECT response_id, series_id, fetched_at, CASE WHEN json_valid(body) THEN body END AS document
    FROM (SELECT DISTINCT * FROM series_responses)
),
responses AS (
    SELECT *, CASE WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'unreadable'
                   WHEN json_type(document, '$.observations') IS DISTINCT FROM 'ARRAY' THEN 'no_observations'
                   WHEN json_array_length(document, '$.observations') = 0 THEN 'empty'
                   ELSE 'ok' END AS status
    FROM documents
),
elements AS (
    SELECT response_id, ordinal::INT AS ordinal, series_id, fetched_at,
           {parse_date_sql("json_extract_string(element, '$.date')")} AS date,
           {parse_number_sql("json_extract_string(element, '$.value')")} AS value
    FROM (
        SELECT response_id, series_id, fetched_at, unnest(items) AS element, generate_subscripts(items, 1) AS ordinal
        FROM (SELECT *, json_extract(document, '$.observations[*]') AS items FROM responses WHERE status = 'ok')
    )
)"""

LATEST_UPDATES = """
winners AS (
    SELECT * FROM home_value_updates
    WHERE metro_id IS NOT NULL AND date IS NOT NULL AND home_type IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY metro_id, date, home_type ORDER BY published_at DESC, update_id DESC) = 1
),
updated_values AS (
    SELECT metro_id, date, home_type, if(update_id IS NULL, old.zhvi_value, new.zhvi_value) AS zhvi_value,
           update_id, published_at
    FROM fact_home_values old
    FULL JOIN (SELECT * FROM winners SEMI JOIN dim_metro USING (metro_id)) new USING (metro_id, date, home_type)
)"""
