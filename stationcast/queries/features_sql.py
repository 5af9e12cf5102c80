"""DuckDB SQL equivalents of the queries in `features`."""

from stationcast.queries.common_sql import (
    IS_COMPLETE,
    DECODED_CTE,
    FIELDS,
    INTERPOLATED_MEASURES,
    IS_LATE,
    gaps_cte,
    station_filter_cte,
    minutes_between_sql,
    quantile_sql,
    trim_and_split_cte,
    union_all,
)

_ANGLES = {
    "wnd": "radians(wnd_dir)",
    "month": "2 * pi() * month(date_ts) / 12",
    "day": "2 * pi() * day(date_ts) / 31",
    "hour": "2 * pi() * hour(date_ts) / 24",
    "minute": "2 * pi() * minute(date_ts) / 60",
    "lat": "radians(latitude)",
    "lon": "radians(longitude)",
}
_ENCODINGS = ",\n".join(
    f"sin({angle}) AS {name}_sin, cos({angle}) AS {name}_cos"
    for name, angle in _ANGLES.items()
)
_GAP_THRESHOLD = quantile_sql("gaps", "dt_min", 95)


def _short_gaps_cte(source: str) -> str:
    return f"""{station_filter_cte(source)}, {gaps_cte("kept")},
short_gaps AS (SELECT * FROM gaps WHERE dt_min <= {_GAP_THRESHOLD})"""


def features_cte(source: str, extra_cols: str = "") -> str:
    """Build the `complete`, `rates` and `features` CTEs from rows with `seq` and `dt_min`."""
    return f"""
complete AS (SELECT * FROM {source} WHERE {IS_COMPLETE}),
rates AS (
    SELECT *, lag(tmp) OVER w AS tmp_lag1, lag(tmp, 2) OVER w AS tmp_lag2,
        {minutes_between_sql("lag(date_ts, 2) OVER w", "lag(date_ts) OVER w")} AS earlier_gap
    FROM complete WINDOW w AS (PARTITION BY station ORDER BY seq)
    QUALIFY dt_min <> 0 AND earlier_gap <> 0
),
features AS (
    SELECT station, date_ts, dt_min, elevation_text AS elevation, tmp, dew, vis, cig, slp,
        wnd_speed, tmp_lag1,
        ((tmp - tmp_lag1) / dt_min + (tmp_lag1 - tmp_lag2) / earlier_gap) / 2 AS time_speed,
        ((tmp_lag1 - tmp_lag2) / earlier_gap - time_speed) / dt_min AS time_a,
        {_ENCODINGS} {extra_cols}
    FROM rates WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND elevation_text IS NOT NULL
)"""


def temperature_rates_cte(source: str) -> str:
    """Build the `rated` CTE: one temperature per station and time, with its lags, gap and rates."""
    return f"""
entries AS (
    SELECT station, date_ts, arg_min(tmp, obs_id) AS tmp FROM {source}
    WHERE tmp IS NOT NULL GROUP BY station, date_ts
),
steps AS (
    SELECT *, lag(tmp) OVER w AS tmp_lag1, {minutes_between_sql("lag(date_ts) OVER w", "date_ts")} AS dt_min,
        (tmp - tmp_lag1) / dt_min AS speed1
    FROM entries WINDOW w AS (PARTITION BY station ORDER BY date_ts)
),
rated AS (
    SELECT *, lag(tmp_lag1) OVER w AS tmp_lag2, lag(speed1) OVER w AS speed2,
        (speed1 + speed2) / 2 AS time_speed, (speed2 - time_speed) / dt_min AS time_a
    FROM steps WINDOW w AS (PARTITION BY station ORDER BY date_ts)
)"""


def _interpolation_cte(source: str, order: str) -> str:
    """Build the `filled` CTE: `source` with interpolated measures and an `n_filled` count."""
    neighbour_exprs = ",\n".join(
        f"{window_fn}(if({name} IS NULL, NULL, {value}) IGNORE NULLS) OVER {window} AS {name}_{suffix}"
        for name in INTERPOLATED_MEASURES
        for window_fn, window, value, suffix in [
            ("last_value", "earlier", name, "a"),
            ("last_value", "earlier", "epoch(date_ts)", "ta"),
            ("first_value", "later", name, "b"),
            ("first_value", "later", "epoch(date_ts)", "tb"),
        ]
    )
    interpolation_exprs = ",\n".join(
        f"coalesce({m}, if({m}_ta = {m}_tb, {m}_a, "
        f"{m}_a + ({m}_b - {m}_a) * (epoch(date_ts) - {m}_ta) / ({m}_tb - {m}_ta))) AS {m}"
        for m in INTERPOLATED_MEASURES
    )
    n_filled = " + ".join(
        f"(s.{m} IS NULL AND {m}_a + {m}_b IS NOT NULL)::INT"
        for m in INTERPOLATED_MEASURES
    )
    return f"""
surrounded AS (
    SELECT *, {neighbour_exprs} FROM {source}
    WINDOW earlier AS (PARTITION BY station ORDER BY {order} ROWS UNBOUNDED PRECEDING),
        later AS (
            PARTITION BY station ORDER BY {order} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING
        )
),
filled AS (SELECT * REPLACE ({interpolation_exprs}), {n_filled} AS n_filled FROM surrounded s)"""


def _cleaning_sql(source: str) -> str:
    return f"WITH {_short_gaps_cte(source)}, {features_cte('short_gaps')} SELECT * FROM features"


DECODE_OBSERVATIONS = f"""
WITH {DECODED_CTE}
SELECT obs_id, station, date_ts, {", ".join(FIELDS)} FROM decoded"""

PERIODIC_ENCODINGS = f"""
WITH {DECODED_CTE}
SELECT DISTINCT obs_id, {_ENCODINGS} FROM decoded"""

TEMPERATURE_RATE_FEATURES = f"""
WITH {DECODED_CTE}, {temperature_rates_cte("placed")}
SELECT station, date_ts, tmp, tmp_lag1, tmp_lag2, dt_min, speed1, speed2, time_speed, time_a
FROM rated WHERE speed2 IS NOT NULL"""

LEAK_FREE_RATE_FEATURES = f"""
WITH {DECODED_CTE}, {temperature_rates_cte("placed")}
SELECT station, date_ts, tmp, dt_min, tmp_lag1,
    lag(r.time_speed) OVER w AS time_speed, lag(r.time_a) OVER w AS time_a
FROM rated r WINDOW w AS (PARTITION BY station ORDER BY date_ts)
QUALIFY row_number() OVER w > 3"""

TEMPERATURE_SPIKES = f"""
WITH {DECODED_CTE}, {temperature_rates_cte("placed")},
flanked AS (
    SELECT station, date_ts, tmp, tmp_lag1 AS tmp_before, lead(tmp) OVER w AS tmp_after
    FROM steps WINDOW w AS (PARTITION BY station ORDER BY date_ts)
    QUALIFY dt_min <= 180 AND lead(dt_min) OVER w <= 180
)
SELECT *, round(
    greatest(tmp - greatest(tmp_before, tmp_after), 0)
    + least(tmp - least(tmp_before, tmp_after), 0), 6) AS jump
FROM flanked WHERE abs(jump) >= 10"""

INTERPOLATE_MEASURES = f"""
WITH {DECODED_CTE},
firsts AS (
    SELECT * FROM placed
    QUALIFY row_number() OVER (PARTITION BY station, date_ts ORDER BY obs_id) = 1
), {_interpolation_cte("firsts", "date_ts")}
SELECT station, date_ts, {", ".join(INTERPOLATED_MEASURES)}, n_filled FROM filled"""

CLEAN_OBSERVATIONS = f"""
WITH {DECODED_CTE}
SELECT * FROM ({_cleaning_sql("decoded")})"""

_STAGE_TOTALS = union_all(
    [
        f"""SELECT {stage_no} AS stage_no, '{stage}' AS stage, count(*) AS n_rows,
    count(DISTINCT [station]) AS n_stations, {threshold}::DOUBLE AS threshold FROM {cte_name}"""
        for stage_no, (stage, cte_name, threshold) in enumerate(
            [
                ("read", "decoded", "NULL"),
                ("stations", "kept", quantile_sql("counts", "n_rows", 5)),
                ("gaps", "gaps", "NULL"),
                ("short_gaps", "short_gaps", _GAP_THRESHOLD),
                ("complete", "complete", "NULL"),
                ("rates", "rates", "NULL"),
                ("located", "features", "NULL"),
            ]
        )
    ]
)

CLEANING_LEDGER = f"""
WITH {DECODED_CTE}, {_short_gaps_cte("decoded")}, {features_cte("short_gaps")},
totals AS ({_STAGE_TOTALS})
SELECT stage_no, stage, n_rows, n_stations,
    coalesce(lag(n_rows) OVER w - n_rows, 0) AS rows_removed,
    coalesce(lag(n_stations) OVER w - n_stations, 0) AS stations_removed, threshold
FROM totals WINDOW w AS (ORDER BY stage_no)"""

CLEAN_INTERPOLATE_SPLIT = f"""
WITH {DECODED_CTE}, {_short_gaps_cte("decoded")}, {_interpolation_cte("short_gaps", "seq")},
{features_cte("filled", ", n_filled")}, {trim_and_split_cte("features", "round(tmp, 6)")}
SELECT station, date_ts, split_name, {", ".join(INTERPOLATED_MEASURES)}, tmp_lag1, time_speed, time_a, n_filled
FROM sides"""

_NUMERIC_FEATURES = (
    *("dt_min", *INTERPOLATED_MEASURES, "tmp_lag1", "time_speed", "time_a"),
    *(f"{name}_{suffix}" for name in _ANGLES for suffix in ("sin", "cos")),
)

REFRESH_CLEAN_TABLE = f"""
WITH {DECODED_CTE},
on_time AS (SELECT * FROM decoded WHERE NOT {IS_LATE}),
earlier AS ({_cleaning_sql("on_time")}),
later AS ({_cleaning_sql("decoded")})
SELECT station, date_ts,
    CASE WHEN e.tmp IS NULL THEN 'insert' WHEN l.tmp IS NULL THEN 'delete' ELSE 'update' END
        AS change_type,
    l.dt_min, l.tmp, l.tmp_lag1, l.time_speed, l.time_a
FROM earlier e FULL JOIN later l USING (station, date_ts)
WHERE e.elevation IS DISTINCT FROM l.elevation
    OR {" OR ".join(f"abs(e.{name} - l.{name}) >= 1e-12" for name in _NUMERIC_FEATURES)}"""
