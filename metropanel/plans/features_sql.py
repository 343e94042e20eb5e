"""DuckDB SQL equivalents of the forecasting queries that need no training."""

from metropanel.plans.shared_sql import MODEL_FEATURES, recursive_forecast_cte

ERROR_METRICS = """
count(*) AS test_rows, avg(abs(pct_change - weighted_lags)) AS mae,
avg(abs(pct_change - weighted_lags) / greatest(abs(pct_change), 2.220446049250313e-16)) AS mape,
avg(abs(pct_change)) AS zero_mae, avg(abs(pct_change - lag_1)) AS naive_mae
"""

PREPARE_FEATURES = f"WITH {MODEL_FEATURES} SELECT * FROM features"

SERIES_STATE = f"""
WITH {MODEL_FEATURES} SELECT *, last_day(last_date + 1) AS next_date, len(changes) = 12 AS can_forecast FROM state
"""

CHRONOLOGICAL_SPLIT = f"""
WITH {MODEL_FEATURES}
SELECT *, if(date <= cutoff, 'train', 'test') AS split
FROM (SELECT metro_id, date, pct_change, (SELECT cutoff FROM holdout) AS cutoff FROM features)
"""

FEATURE_DRIFT = f"""
WITH {MODEL_FEATURES},
sided AS (
    SELECT feature, value, date <= (SELECT cutoff FROM holdout) AS trained
    FROM features UNPIVOT (value FOR feature IN (zhvi_value, pct_change, lag_1, lag_3, lag_6, lag_12))
),
training AS (SELECT feature, list(value ORDER BY value) AS ascending FROM sided WHERE trained GROUP BY 1),
deciles AS (
    SELECT feature, ascending[1] AS train_min, ascending[-1] AS train_max,
           [ascending[(k * len(ascending) + 9) // 10] FOR k IN range(1, 10)] AS edges
    FROM training
),
bins AS (
    SELECT feature, train_min, train_max, len([edge FOR edge IN edges IF edge < value]) AS bin,
           count(*) FILTER (trained) AS train_rows, count(*) FILTER (NOT trained) AS test_rows,
           count(*) FILTER (value < train_min OR value > train_max) AS outside_rows
    FROM sided JOIN deciles USING (feature) GROUP BY 1, 2, 3, 4
),
shares AS (
    SELECT *, greatest(train_rows / sum(train_rows) OVER whole, 1e-4) AS p,
           greatest(test_rows / sum(test_rows) OVER whole, 1e-4) AS q
    FROM bins WINDOW whole AS (PARTITION BY feature)
)
SELECT feature, sum(train_rows)::BIGINT AS train_rows, sum(test_rows)::BIGINT AS test_rows, train_min, train_max,
       sum(outside_rows)::BIGINT AS outside_rows, sum((q - p) * ln(q / p)) AS stability_index
FROM shares GROUP BY ALL
"""

BASELINE_ERRORS_BY_METRO = f"""
WITH {MODEL_FEATURES} SELECT metro_id, test_rows, zero_mae, naive_mae FROM (SELECT metro_id, {ERROR_METRICS} FROM test GROUP BY 1)
"""

HOLDOUT_METRICS_FIXED_SCORER = (
    f"WITH {MODEL_FEATURES} SELECT date, {ERROR_METRICS} FROM test GROUP BY 1"
)

RECURSIVE_FORECAST_FIXED_SCORER = f"""
WITH RECURSIVE {MODEL_FEATURES}, {recursive_forecast_cte("state")}
SELECT metro_id, step, forecast_date, predicted_change, predicted_zhvi FROM rolled
"""

BACKTEST_FIXED_SCORER = f"""
WITH RECURSIVE {MODEL_FEATURES},
origins AS (
    SELECT metro_id, date AS last_date, zhvi_value AS last_value,
           list(pct_change) OVER (PARTITION BY metro_id ORDER BY date ROWS 11 PRECEDING) AS changes
    FROM changes
),
{recursive_forecast_cte("origins")}
SELECT year(last_date)::INT AS origin_year, step AS horizon, count(*) AS pairs,
       avg(abs(predicted_zhvi - zhvi_value) / zhvi_value) AS mape,
       avg(abs(last_value - zhvi_value) / zhvi_value) AS flat_mape
FROM rolled JOIN homes USING (metro_id) WHERE date = forecast_date AND zhvi_value > 0 GROUP BY 1, 2
"""
