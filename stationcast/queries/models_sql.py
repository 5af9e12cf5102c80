"""DuckDB SQL equivalents of the queries in `models` that have a closed-form solution."""

from stationcast.queries.common_sql import (
    ALL_INPUTS_JOIN,
    NUMBERED_CTE,
    USABLE_CTE,
    errors,
)

BASELINE_FORECAST_SCORES = f"""
WITH {USABLE_CTE},
forecasts AS (
    SELECT 'persistence' AS forecaster, split_name, tmp, tmp_lag1 AS forecast FROM usable
    UNION ALL
    SELECT 'train_mean', split_name, tmp, avg(if(split_name = 'train', tmp, NULL)) OVER ()
    FROM usable
)
SELECT forecaster, split_name, count(*) AS n_rows, {errors("forecast")}
FROM forecasts GROUP BY forecaster, split_name"""

BLEND_WEIGHT_SEARCH = f"""
WITH {NUMBERED_CTE},
means AS (
    SELECT fold, avg(tmp) AS past_mean
    FROM numbered JOIN (SELECT DISTINCT own_fold AS fold FROM numbered) ON own_fold < fold
    GROUP BY fold
),
weights AS (SELECT *, unnest([0.5, 0.9, 0.97, 0.99, 1])::DOUBLE AS weight FROM means),
scores AS (
    SELECT weight, sqrt(avg((tmp - weight * tmp_lag1 - (1 - weight) * past_mean) ** 2)) AS rmse
    FROM numbered JOIN weights ON own_fold = fold GROUP BY weight, fold
)
SELECT weight, count(*)::INT AS n_folds, avg(rmse) AS avg_rmse,
    (row_number() OVER (ORDER BY avg(rmse), weight))::INT AS place
FROM scores GROUP BY weight"""

SINGLE_INPUT_FITS = f"""
WITH {USABLE_CTE},
lines AS (
    SELECT feature, if(min(x) = max(x), 0, regr_slope(tmp, x)) AS slope,
        if(min(x) = max(x), avg(tmp), regr_intercept(tmp, x)) AS intercept
    FROM inputs WHERE split_name = 'train' GROUP BY feature
)
SELECT feature, slope, intercept,
    sqrt(avg((tmp - intercept - slope * x) ** 2) FILTER (split_name = 'train')) AS train_rmse,
    sqrt(avg((tmp - intercept - slope * x) ** 2) FILTER (split_name = 'test')) AS test_rmse
FROM inputs {ALL_INPUTS_JOIN} LEFT JOIN lines USING (feature) GROUP BY feature, slope, intercept"""
