"""DuckDB fragments shared by the SQL statements of the analyses.

They spell out every rule afresh, with plain whole-table windows, rather than reuse the library's
constants, so that agreement between the two means something.
"""

from stationcast.schema import MODEL_INPUTS

MEASURES = ("tmp", "dew", "wnd_dir", "wnd_speed", "vis", "cig", "slp")
FIELDS = (*MEASURES, "latitude", "longitude", "elevation")
INTERPOLATED_MEASURES = ("tmp", "dew", "wnd_speed", "vis", "cig", "slp")

IS_COMPLETE = " AND ".join(f"{name} IS NOT NULL" for name in MEASURES)
IS_LATE = "coalesce(epoch_us(received_at) - epoch_us(date_ts) > 86400000000, false)"


def number(text: str) -> str:
    """`text` as a double if it is a plain decimal number."""
    return (
        rf"CASE WHEN regexp_full_match({text}, ' *[+-]?[0-9]+(\.[0-9]+)? *') "
        f"THEN try_cast(trim({text}) AS DOUBLE) END"
    )


def quantile_sql(table: str, value: str, percent: int) -> str:
    """A subquery for the ceil(percent * n / 100)-th smallest value."""
    return f"""(
    SELECT v FROM (SELECT {value} AS v FROM {table}) WHERE v IS NOT NULL
    QUALIFY row_number() OVER (ORDER BY v) = ({percent} * count(*) OVER () + 99) // 100)"""


def minutes_between_sql(earlier: str, later: str) -> str:
    """The minutes between two times."""
    return f"((epoch({later}) - epoch({earlier})) / 60)"


def union_all(selects: list[str]) -> str:
    """The rows of all `selects`."""
    return "\nUNION ALL ".join(selects)


def _numeric_part_sql(column: str, place: int) -> str:
    return number(f"split_part({column}, ',', {place})")


# Defines `numbers` (raw rows and the numbers in them), `decoded` and `placed`.
DECODED_CTE = rf"""
numbers AS (
    SELECT *,
        CASE WHEN regexp_full_match(obs_date, '\d{{4}}-\d\d-\d\dT([01]\d|2[0-3])(:[0-5]\d){{2}}')
            AND obs_date >= '0001' THEN try_strptime(obs_date, '%Y-%m-%dT%H:%M:%S') END AS date_ts,
        {_numeric_part_sql("tmp", 1)} AS n_tmp, {_numeric_part_sql("dew", 1)} AS n_dew,
        {_numeric_part_sql("wnd", 1)} AS n_wnd_dir, {_numeric_part_sql("wnd", 4)} AS n_wnd_speed,
        {_numeric_part_sql("vis", 1)} AS n_vis, {_numeric_part_sql("cig", 1)} AS n_cig, {_numeric_part_sql("slp", 1)} AS n_slp,
        {number("latitude")} AS n_latitude, {number("longitude")} AS n_longitude,
        {number("elevation")} AS n_elevation
    FROM observations
),
decoded AS (
    SELECT obs_id, station, date_ts, received_at, elevation AS elevation_text,
        nullif(n_tmp, 9999) / 10 AS tmp, nullif(n_dew, 9999) / 10 AS dew,
        nullif(n_wnd_dir, 999) AS wnd_dir, nullif(n_wnd_speed, 9999) / 10 AS wnd_speed,
        nullif(n_vis, 999999) AS vis, nullif(n_cig, 99999) AS cig, nullif(n_slp, 99999) / 10 AS slp,
        CASE WHEN abs(n_latitude) <> 999.999 THEN n_latitude END AS latitude,
        CASE WHEN abs(n_longitude) <> 999.999 THEN n_longitude END AS longitude,
        n_elevation AS elevation,
        9999 IN (n_tmp, n_dew, n_wnd_speed) OR 99999 IN (n_cig, n_slp)
            OR n_wnd_dir = 999 OR n_vis = 999999 AS has_sentinel
    FROM numbers
),
placed AS (SELECT * FROM decoded WHERE station IS NOT NULL AND date_ts IS NOT NULL)"""


def station_filter_cte(source: str) -> str:
    """Defines `counts` per station and `kept`, the rows of `source` without sparse stations."""
    return f"""
counts AS (SELECT station, count(*) AS n_rows FROM {source} GROUP BY station),
kept AS (
    SELECT * FROM {source}
    WHERE station IN (SELECT station FROM counts WHERE n_rows > {quantile_sql("counts", "n_rows", 5)})
)"""


def gaps_cte(source: str) -> str:
    """Defines `gaps`: the rows of `source` after each station's first, with `seq` and `dt_min`."""
    return f"""
gaps AS MATERIALIZED (
    SELECT *, row_number() OVER w AS seq, {minutes_between_sql("lag(date_ts) OVER w", "date_ts")} AS dt_min
    FROM {source} WHERE date_ts IS NOT NULL
    WINDOW w AS (PARTITION BY station ORDER BY date_ts, obs_id)
    QUALIFY seq > 1
)"""


def time_cutoff_sql(table: str) -> str:
    """A subquery for the microsecond at 0.7 of the time span of `table`."""
    first = "min(epoch_us(date_ts))"
    last = "max(epoch_us(date_ts))"
    return f"(SELECT {first} + (({last} - {first}) * 7 + 5) // 10 FROM {table})"


def trim_and_split_cte(table: str, label: str = "tmp") -> str:
    """Defines `sides`: the rows of `table` within the label's bounds, with `split_name`."""
    return f"""
trimmed AS (
    SELECT * FROM {table}
    WHERE {label} BETWEEN {quantile_sql(table, label, 5)} AND {quantile_sql(table, label, 95)}
),
sides AS (
    SELECT *, if(epoch_us(date_ts) <= {time_cutoff_sql("trimmed")}, 'train', 'test') AS split_name
    FROM trimmed
)"""


def errors(prediction: str) -> str:
    """The aggregates `rmse`, `mae`, `mape` and `r2` of a prediction of `tmp`."""
    residual = f"(tmp - {prediction})"
    return f"""
    sqrt(avg({residual} ** 2)) AS rmse, avg(abs({residual})) AS mae,
    avg(abs({residual} / tmp)) FILTER (abs(tmp) > 1e-6) AS mape,
    CASE WHEN min(tmp) < max(tmp) THEN 1 - avg({residual} ** 2) / var_pop(tmp) END AS r2"""


# Defines `usable` (train and test rows) and `inputs` (one row per usable row and model input).
USABLE_CTE = f"""
usable AS (
    SELECT * REPLACE ({number("elevation")} AS elevation) FROM (
        SELECT 'train' AS split_name, * FROM train_features
        UNION ALL SELECT 'test', * FROM test_features
    ) WHERE {number("elevation")} IS NOT NULL
),
inputs AS (
    UNPIVOT usable ON COLUMNS(* EXCLUDE (split_name, station, date_ts, tmp))
    INTO NAME feature VALUE x
)"""

# A join that gives every model input a row, even if there is no data.
ALL_INPUTS_JOIN = (
    f"RIGHT JOIN (SELECT unnest({list(MODEL_INPUTS)}) AS feature) USING (feature)"
)

# Defines `numbered`: the train rows with `row_idx` and the `own_fold` that validates them.
NUMBERED_CTE = """
numbered AS (
    SELECT *, row_number() OVER (ORDER BY date_ts, station) - 1 AS row_idx,
        least(row_idx // greatest(count(*) OVER () // 4, 1) + 1, 4)::INT AS own_fold
    FROM train_features
)"""

# Defines `scored`: the logged predictions with finite values, and their `residual`.
SCORED_CTE = """
scored AS (
    SELECT *, tmp - prediction AS residual FROM past_predictions
    WHERE isfinite(tmp) AND isfinite(prediction)
)"""
