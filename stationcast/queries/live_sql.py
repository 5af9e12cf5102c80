"""DuckDB SQL batch queries that reproduce the final output of the streams in `live`."""

from stationcast.queries.common_sql import (
    IS_COMPLETE,
    DECODED_CTE,
    FIELDS,
    IS_LATE,
    SCORED_CTE,
    minutes_between_sql,
)
from stationcast.queries.features_sql import temperature_rates_cte

STREAM_DECODE_OBSERVATIONS = f"""
WITH {DECODED_CTE}
SELECT DISTINCT obs_id, station, date_ts, {", ".join(FIELDS)} FROM placed WHERE {IS_COMPLETE}"""

STREAM_LATEST_REPORTS = f"""
WITH {DECODED_CTE}
SELECT station, date_ts, obs_id, received_at, tmp, dew, slp FROM placed
QUALIFY 1 = row_number() OVER (
    PARTITION BY station, date_ts ORDER BY received_at DESC, obs_id DESC
)"""

STREAM_DAILY_QUALITY = f"""
WITH {DECODED_CTE}
SELECT date_ts::DATE AS obs_day, count(*) AS n_rows, count(*) FILTER ({IS_COMPLETE}) AS n_complete,
    count(*) FILTER (has_sentinel) AS n_sentinel, count(*) FILTER ({IS_LATE}) AS n_late
FROM decoded GROUP BY obs_day"""

STREAM_REPORTING_RUNS = f"""
WITH {DECODED_CTE},
times AS (
    SELECT station, date_ts, count(*) AS n,
        {minutes_between_sql("lag(date_ts) OVER (PARTITION BY station ORDER BY date_ts)", "date_ts")} AS gap
    FROM placed GROUP BY station, date_ts
),
numbered AS (
    SELECT *, count(*) FILTER (gap > 180) OVER (PARTITION BY station ORDER BY date_ts) AS run_no
    FROM times
)
SELECT station, min(date_ts) AS run_start, max(date_ts) AS run_end, sum(n)::BIGINT AS n_rows
FROM numbered GROUP BY station, run_no"""

STREAM_ERROR_MONITOR = f"""
WITH {SCORED_CTE},
spread AS (
    SELECT model_name, residual,
        floor(epoch(date_ts) / 86400)::BIGINT - unnest(range(7)) AS first_day
    FROM (SELECT DISTINCT * FROM scored)
)
SELECT model_name, make_timestamp(first_day * 86400000000) AS period_start, count(*) AS n_rows,
    sqrt(avg(residual ** 2)) AS rmse, avg(abs(residual)) AS mae, avg(residual) AS bias
FROM spread GROUP BY model_name, first_day"""

STREAM_RATE_FEATURES = f"""
WITH {DECODED_CTE},
on_time AS (SELECT * FROM placed WHERE NOT {IS_LATE}), {temperature_rates_cte("on_time")}
SELECT station, date_ts, tmp, tmp_lag1, dt_min, time_speed, time_a
FROM rated WHERE speed2 IS NOT NULL"""
