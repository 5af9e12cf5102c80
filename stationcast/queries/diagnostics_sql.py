"""DuckDB SQL equivalents of the queries in `diagnostics`."""

from stationcast.queries.common_sql import SCORED_CTE, errors

PREDICTION_METRICS = f"""
WITH {SCORED_CTE}
SELECT model_name, split_name, count(*) AS n_rows, count(*) FILTER (abs(tmp) > 1e-6) AS n_mape,
    {errors("prediction")}
FROM scored GROUP BY model_name, split_name"""

RESIDUAL_SUMMARY = f"""
WITH {SCORED_CTE}
SELECT model_name, split_name, count(*) AS n_rows, avg(residual) AS mean_residual,
    stddev_samp(residual) AS std_residual, min(residual) AS min_residual,
    quantile_cont(residual, 0.25) AS p25, quantile_cont(residual, 0.5) AS p50,
    quantile_cont(residual, 0.75) AS p75, quantile_cont(residual, 0.95) AS p95,
    quantile_cont(residual, 0.99) AS p99, quantile_cont(residual, 0.999) AS p999,
    max(residual) AS max_residual
FROM scored GROUP BY model_name, split_name"""

RESIDUAL_SERIES = f"""
WITH {SCORED_CTE},
numbered AS (
    SELECT *, count(*) OVER (PARTITION BY model_name, split_name) AS n,
        row_number() OVER (PARTITION BY model_name, split_name ORDER BY date_ts, station) - 1 AS i
    FROM scored
)
SELECT model_name, split_name, (i * 1000 // n)::INT AS point_no, min(i) AS first_idx,
    count(*) AS n_rows, min(residual) AS min_residual, max(residual) AS max_residual,
    avg(residual) AS mean_residual
FROM numbered GROUP BY model_name, split_name, point_no"""

RESIDUAL_OUTLIERS = f"""
WITH {SCORED_CTE},
once AS (SELECT DISTINCT * FROM scored),
limits AS (
    SELECT model_name, split_name, sum(residual ** 2) AS total,
        list(abs(residual) ORDER BY abs(residual))[(99 * count(*) + 99) // 100] AS threshold
    FROM once GROUP BY model_name, split_name
)
SELECT model_name, split_name, station, date_ts, residual, threshold,
    residual ** 2 / total AS error_share
FROM once JOIN limits USING (model_name, split_name) WHERE abs(residual) > threshold"""

PREDICTED_VS_ACTUAL_GRID = f"""
WITH {SCORED_CTE},
ends AS (
    SELECT model_name, split_name, min(tmp) AS line_start, max(tmp) AS line_end
    FROM scored GROUP BY model_name, split_name
)
SELECT model_name, split_name, floor(tmp) AS actual_cell, floor(prediction) AS predicted_cell,
    count(*) AS n_rows, line_start, line_end
FROM scored JOIN ends USING (model_name, split_name) GROUP BY ALL"""

PREDICTIONS_OVER_TIME = f"""
WITH {SCORED_CTE}
SELECT model_name, split_name, make_timestamp(epoch_us(date_ts))::DATE AS obs_day,
    count(*) AS n_rows, avg(tmp) AS mean_actual, min(tmp) AS min_actual, max(tmp) AS max_actual,
    avg(prediction) AS mean_predicted, min(prediction) AS min_predicted,
    max(prediction) AS max_predicted
FROM scored GROUP BY model_name, split_name, obs_day"""

STATION_MODEL_RANKING = f"""
WITH {SCORED_CTE},
once AS (SELECT DISTINCT * FROM scored WHERE split_name = 'test'),
shared AS (
    SELECT station, date_ts FROM once GROUP BY station, date_ts
    HAVING count(DISTINCT model_name) = (SELECT count(DISTINCT model_name) FROM once)
),
scores AS (
    SELECT station, model_name, count(*) AS n_rows, sqrt(avg(residual ** 2)) AS rmse,
        avg(abs(residual)) AS mae, avg(residual) AS bias
    FROM once JOIN shared USING (station, date_ts) GROUP BY station, model_name
)
SELECT *,
    (row_number() OVER (PARTITION BY station ORDER BY round(rmse, 9), model_name))::INT AS place
FROM scores"""
