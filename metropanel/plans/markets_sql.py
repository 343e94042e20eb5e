"""DuckDB SQL equivalents of the market reports."""

from metropanel.plans.shared_sql import MODEL_FEATURES

_POSITIVE = "positive AS (SELECT * FROM fact_home_values WHERE zhvi_value > 0)"

_MONTHLY = f"""{_POSITIVE},
monthly AS (
    SELECT now.metro_id, now.home_type, now.date, now.zhvi_value / earlier.zhvi_value - 1 AS change
    FROM positive now JOIN positive earlier USING (metro_id, home_type)
    WHERE earlier.date = last_day(now.date - INTERVAL 1 MONTH)
)"""

_YEARLY = f"""{_POSITIVE},
yearly AS (
    SELECT now.metro_id, now.date, now.zhvi_value / earlier.zhvi_value - 1 AS growth
    FROM positive now JOIN positive earlier USING (metro_id, home_type)
    WHERE home_type = 'all_homes' AND earlier.date = last_day(now.date - INTERVAL 12 MONTH)
)"""

_BOTH_NON_CONSTANT = "count(*) >= 3 AND count(DISTINCT x) > 1 AND count(DISTINCT y) > 1"

METRO_MONTH_PANEL = """
SELECT h.metro_id, h.date, region_name, state, zhvi_value, zori_value, population, net_migration, mortgage_rate_30y,
       home_price_index
FROM fact_home_values h
LEFT JOIN dim_metro d ON d.metro_id = h.metro_id
LEFT JOIN fact_rent r ON r.metro_id = h.metro_id AND r.date = h.date
LEFT JOIN fact_population p ON p.metro_id = h.metro_id AND p.year = year(h.date)
LEFT JOIN fact_macro m ON m.date = h.date
WHERE home_type = 'all_homes'
"""

PCT_CHANGE = """
SELECT metro_id, home_type, date, zhvi_value,
       zhvi_value / nullif(lag(zhvi_value) OVER (PARTITION BY metro_id, home_type ORDER BY date), 0) - 1 AS pct_change
FROM fact_home_values
"""

COMPOUND_GROWTH = """
WITH factors AS (
    SELECT *, zhvi_value / nullif(lag(zhvi_value) OVER (PARTITION BY metro_id, home_type ORDER BY date), 0) AS factor
    FROM fact_home_values QUALIFY factor IS NOT NULL
)
SELECT metro_id, home_type, date, (count(*) OVER w)::INT AS steps, 100 * product(factor) OVER w AS growth_index
FROM factors WINDOW w AS (PARTITION BY metro_id, home_type ORDER BY date)
"""

PRICE_DRAWDOWNS = f"""
WITH {_POSITIVE},
falls AS (
    SELECT *, max(zhvi_value) OVER (PARTITION BY metro_id, home_type ORDER BY date) AS peak,
           1 - zhvi_value / peak AS drawdown
    FROM positive
),
troughs AS (
    SELECT * FROM falls QUALIFY row_number() OVER (PARTITION BY metro_id, home_type ORDER BY drawdown DESC, date) = 1
)
SELECT metro_id, home_type, drawdown AS max_drawdown,
       min(p.date) FILTER (drawdown > 0 AND p.zhvi_value = peak) AS peak_date,
       min(t.date) FILTER (drawdown > 0) AS trough_date,
       min(p.date) FILTER (drawdown > 0 AND p.date > t.date AND p.zhvi_value >= peak) AS recovery_date
FROM troughs t JOIN positive p USING (metro_id, home_type) GROUP BY 1, 2, 3
"""

HOME_TYPE_PREMIUMS = f"""
WITH {_POSITIVE}
SELECT metro_id, segment.home_type, year(date)::INT AS year, count(*) AS months,
       avg(segment.zhvi_value / market.zhvi_value - 1) AS premium
FROM positive segment JOIN positive market USING (metro_id, date)
WHERE market.home_type = 'all_homes' AND segment.home_type <> 'all_homes' GROUP BY 1, 2, 3
"""

RENT_VERSUS_BUY = """
WITH rates AS (SELECT date, mortgage_rate_30y / 1200 AS r FROM fact_macro WHERE mortgage_rate_30y > 0)
SELECT metro_id, date, zhvi_value / (12 * zori_value) AS price_to_rent,
       zhvi_value * r / (1 - pow(1 + r, -360)) AS monthly_payment, monthly_payment / zori_value AS payment_to_rent
FROM fact_home_values JOIN fact_rent USING (metro_id, date) LEFT JOIN rates USING (date)
WHERE home_type = 'all_homes' AND zhvi_value > 0 AND zori_value > 0
"""

YEARLY_GROWTH_RANKS = f"""
WITH {_YEARLY}
SELECT metro_id, date, state, growth, rank() OVER (PARTITION BY date ORDER BY growth DESC) AS national_rank,
       rank() OVER (PARTITION BY date, state ORDER BY growth DESC) AS state_rank
FROM yearly LEFT JOIN dim_metro USING (metro_id)
"""

STATE_WEIGHTED_VALUES = f"""
WITH {_POSITIVE},
weighted AS (
    SELECT state, home_type, date, zhvi_value, population AS weight
    FROM positive v
    ASOF JOIN (FROM fact_population WHERE population > 0) p ON p.metro_id = v.metro_id AND p.year <= year(v.date)
    LEFT JOIN dim_metro d ON d.metro_id = v.metro_id
)
SELECT if(grouping(state) = 1, 'nation', 'state') AS level, state, home_type, date, count(*) AS metros,
       sum(weight)::BIGINT AS population, sum(weight * zhvi_value) / sum(weight) AS weighted_value
FROM weighted GROUP BY home_type, date, ROLLUP (state)
"""

MIGRATION_LEAD_CORRELATION = f"""
WITH {_YEARLY},
pairs AS (
    SELECT year, net_migration / population AS x, growth AS y
    FROM fact_population JOIN yearly USING (metro_id)
    WHERE date = make_date(year + 1, 12, 31) AND population > 0 AND net_migration IS NOT NULL
)
SELECT year, count(*) AS metros, CASE WHEN {_BOTH_NON_CONSTANT} THEN corr(y, x) END AS correlation,
       CASE WHEN {_BOTH_NON_CONSTANT} THEN regr_slope(y, x) END AS slope
FROM pairs GROUP BY 1
"""

NATIONAL_INDEX_SENSITIVITY = f"""
WITH {_MONTHLY},
pairs AS (
    SELECT metro_id, now.home_price_index / earlier.home_price_index - 1 AS x, change AS y
    FROM monthly
    JOIN fact_macro now ON now.date = monthly.date
    JOIN fact_macro earlier ON earlier.date = last_day(monthly.date - INTERVAL 1 MONTH)
    WHERE home_type = 'all_homes' AND now.home_price_index > 0 AND earlier.home_price_index > 0
)
SELECT metro_id, count(*) AS months, CASE WHEN {_BOTH_NON_CONSTANT} THEN regr_slope(y, x) END AS beta,
       CASE WHEN {_BOTH_NON_CONSTANT} THEN corr(y, x) END AS correlation
FROM pairs GROUP BY 1
"""

MOMENTUM_BY_LAG = f"""
WITH {MODEL_FEATURES},
paired AS (
    SELECT metro_id, unnest([1, 3, 6, 12]) AS lag_rows, unnest([lag_1, lag_3, lag_6, lag_12]) AS x, pct_change AS y
    FROM lagged
)
SELECT metro_id, lag_rows, count(*) AS pairs, CASE WHEN {_BOTH_NON_CONSTANT} THEN corr(y, x) END AS correlation
FROM paired WHERE x IS NOT NULL GROUP BY 1, 2
"""

SEASONAL_PROFILE = f"""
WITH {_MONTHLY}
SELECT state, home_type, month(date)::INT AS month, count(*) AS changes, count(*) FILTER (change > 0) AS rising,
       avg(change) AS mean_change, median(change) AS median_change
FROM monthly LEFT JOIN dim_metro USING (metro_id) GROUP BY 1, 2, 3
"""

# Each group's changes in ascending order, used to validate the estimates from approx_change_quantiles.
SORTED_CHANGES = f"""
SELECT home_type, date, list(pct_change ORDER BY pct_change) AS changes
FROM ({PCT_CHANGE}) WHERE pct_change IS NOT NULL GROUP BY 1, 2
"""
