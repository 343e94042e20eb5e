"""DuckDB SQL for the release audit queries."""

from metropanel.plans.shared_sql import (
    AREAS,
    RELEASED_VALUES,
    RENT_RELEASE,
    VALUE_RELEASE,
)

UNPIVOT_MONTHS = f"""
WITH {VALUE_RELEASE}, {RENT_RELEASE}
SELECT measure, region_id, size_rank, region_name, region_type, state_name, date, value
FROM (SELECT 'home_value' AS measure, * FROM value_cells UNION ALL SELECT 'rent', * FROM rent_cells)
"""

ROSTER_DRIFT = """
WITH mentions AS (
    SELECT region_name, metro_id FROM dim_metro
    UNION ALL BY NAME SELECT region_name, region_id AS value_id, size_rank AS value_size FROM home_value_release
    UNION ALL BY NAME SELECT region_name, region_id AS rent_id, size_rank AS rent_size FROM rent_release
),
names AS (
    SELECT region_name, max(metro_id) AS metro_id, count(DISTINCT value_id) AS value_regions,
           count(DISTINCT rent_id) AS rent_regions, min(value_size) AS value_rank, min(rent_size) AS rent_rank
    FROM mentions WHERE region_name IS NOT NULL GROUP BY 1
)
SELECT *, CASE WHEN metro_id IS NULL THEN 'not_on_roster'
               WHEN value_regions > 0 AND rent_regions > 0 THEN 'both'
               WHEN value_regions > 0 THEN 'values_only'
               WHEN rent_regions > 0 THEN 'rent_only'
               ELSE 'gone' END AS status
FROM names
"""

RELEASE_REVISIONS = f"""
WITH {RELEASED_VALUES},
cells AS (
    SELECT date, r.zhvi_value AS released, f.zhvi_value AS stored_value,
           nullif(abs(released - stored_value), 0) / nullif(abs(stored_value), 0) AS gap
    FROM released_values r LEFT JOIN fact_home_values f USING (metro_id, date, home_type)
)
SELECT date, count(released) FILTER (stored_value IS NULL) AS added,
       count(stored_value) FILTER (released IS NULL) AS withdrawn,
       count(*) FILTER (released <> stored_value) AS revised, count(*) FILTER (released = stored_value) AS unchanged,
       avg(gap) AS mean_revision, max(gap) AS max_revision
FROM cells GROUP BY 1
"""

CROSSWALK_AUDIT = f"""
WITH {AREAS}
SELECT cbsa, name, derived_name, metro_id,
       CASE WHEN derived_name IS NULL THEN 'no_name'
            WHEN metro_id IS NULL THEN 'unmatched'
            WHEN count(*) OVER (PARTITION BY metro_id) > 1 THEN 'ambiguous'
            ELSE 'matched' END AS status
FROM areas LEFT JOIN dim_metro ON derived_name = region_name
UNION ALL
SELECT NULL, NULL, NULL, metro_id, 'no_area' FROM dim_metro ANTI JOIN areas ON derived_name = region_name
"""

COUNTY_RECONCILIATION = """
WITH places AS (SELECT DISTINCT * FROM population_release WHERE cbsa IS NOT NULL),
years AS (
    SELECT cbsa, regexp_extract(header, '[0-9]+')::INT AS year, figure,
           lsad = 'Metropolitan Statistical Area' AS is_area, lsad = 'County or equivalent' AS is_county
    FROM places UNPIVOT INCLUDE NULLS (figure FOR header IN (COLUMNS('^popestimate[0-9]+$')))
)
SELECT cbsa, year, count(*) FILTER (is_area) AS area_rows, count(*) FILTER (is_county) AS county_rows,
       count(*) FILTER (is_county AND figure IS NULL) AS missing_counties,
       max(figure) FILTER (is_area) AS area_population, sum(figure) FILTER (is_county)::BIGINT AS county_population,
       area_population - county_population AS difference
FROM years GROUP BY 1, 2 HAVING area_rows > 0
"""
