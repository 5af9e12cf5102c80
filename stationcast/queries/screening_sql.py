"""DuckDB SQL equivalents of the queries in `screening`."""

from stationcast.queries.common_sql import (
    IS_COMPLETE,
    DECODED_CTE,
    FIELDS,
    gaps_cte,
    station_filter_cte,
    minutes_between_sql,
    quantile_sql,
    union_all,
)

_SENTINEL_TESTS = {
    "tmp": "n_tmp = 9999",
    "dew": "n_dew = 9999",
    "wnd_dir": "n_wnd_dir = 999",
    "wnd_speed": "n_wnd_speed = 9999",
    "vis": "n_vis = 999999",
    "cig": "n_cig = 99999",
    "slp": "n_slp = 99999",
    "latitude": "abs(n_latitude) = 999.999",
    "longitude": "abs(n_longitude) = 999.999",
    "elevation": "n_elevation = 9999.9",
}


def _histograms_sql(
    values: str, count: str, full_bins: int, zoom_spec: str, unit: int
) -> str:
    """Build SQL for the full and zoomed histograms of integer column `v` in `values`.

    Bounds are doubled so that they remain integers.
    """
    return f"""
charts(chart, bins, low, high) AS (
    SELECT 'full', {full_bins}, 2 * min(v) - if(min(v) = max(v), {unit}, 0),
        2 * max(v) + if(min(v) = max(v), {unit}, 0)
    FROM {values} HAVING count(*) > 0
    UNION ALL SELECT 'zoom', {zoom_spec}
),
bins AS (SELECT *, unnest(range(bins)) AS bin_no FROM charts),
hits AS (
    SELECT chart, least((2 * v - low) * bins // (high - low), bins - 1) AS bin_no, count(*) AS n
    FROM {values} JOIN charts ON 2 * v BETWEEN low AND high GROUP BY ALL
)
SELECT chart, bin_no::INT AS bin_no,
    (low + bin_no * (high - low) / bins) / {2 * unit} AS lower_edge,
    (low + (bin_no + 1) * (high - low) / bins) / {2 * unit} AS upper_edge,
    coalesce(n, 0) AS {count}
FROM bins LEFT JOIN hits USING (chart, bin_no)"""


def _validation_clause(
    name: str, raw_col: str, parsed_col: str, is_sentinel: str = "false"
) -> str:
    reason = (
        f"if({raw_col} IS NULL, 'null', if({is_sentinel}, 'sentinel', 'unreadable'))"
    )
    return f"WHEN {parsed_col} IS NULL OR {is_sentinel} THEN ['{name}', {raw_col}, {reason}]"


STATION_ROW_COUNTS = f"""
WITH {station_filter_cte("observations")}
SELECT station, n_rows, {quantile_sql("counts", "n_rows", 5)} AS threshold,
    station IS NOT NULL AND n_rows > {quantile_sql("counts", "n_rows", 5)} AS kept
FROM counts"""

STATION_COUNT_HISTOGRAM = f"""
WITH counts AS (SELECT count(*) AS v FROM observations GROUP BY station),
{_histograms_sql("counts", "n_stations", 5000, "200, 0, 2 * 10000", 1)}"""

FILTER_SPARSE_STATIONS = f"""
WITH {DECODED_CTE}, {station_filter_cte("numbers")}
SELECT obs_id, station, obs_date, coalesce(strftime(date_ts, '%Y-%m'), 'unknown') AS year_month
FROM kept"""

GAP_HISTOGRAM = f"""
WITH {DECODED_CTE}, {gaps_cte("placed")},
lengths AS (SELECT round(dt_min * 60)::BIGINT AS v FROM gaps),
{_histograms_sql("lengths", "n_gaps", 100, "100, 0, 2 * 180 * 60", 60)}"""

GAP_STATS = f"""
WITH {DECODED_CTE}, {station_filter_cte("decoded")}, {gaps_cte("kept")}
""" + union_all(
    [
        f"""SELECT '{stage}' AS stage, count(*) AS n_gaps, min(dt_min) AS min_gap,
    max(dt_min) AS max_gap, avg(dt_min) AS mean_gap, {quantile_sql("gaps", "dt_min", 95)} AS threshold
FROM gaps WHERE {predicate}"""
        for stage, predicate in [
            ("before", "true"),
            ("after", f"dt_min <= {quantile_sql('gaps', 'dt_min', 95)}"),
        ]
    ]
)

FILTER_LONG_GAPS = f"""
WITH {DECODED_CTE}, {gaps_cte("placed")}
SELECT obs_id, station, date_ts, dt_min FROM gaps
WHERE dt_min <= {quantile_sql("gaps", "dt_min", 95)}"""

SENTINEL_PROFILE = f"WITH {DECODED_CTE}\n" + union_all(
    [f"""SELECT '{name}' AS column_name, count(*) FILTER ({is_sentinel}) AS n_sentinel,
    count(*) FILTER (n_{name} IS NULL) AS n_unreadable, count(*) FILTER (NOT {is_sentinel}) AS n_valid
FROM numbers""" for name, is_sentinel in _SENTINEL_TESTS.items()]
)

NULL_PROFILE = f"WITH {DECODED_CTE}\n" + union_all(
    [
        f"""SELECT '{stage}' AS stage, '{name}' AS column_name, count(*) AS n_rows,
    count(*) - count({name}) AS n_null
FROM decoded WHERE {predicate}"""
        for stage, predicate in [("before", "true"), ("after", IS_COMPLETE)]
        for name in ("station", "date_ts", *FIELDS)
    ]
)

_FIELD_CHECKS = "\n".join(
    _validation_clause(name, name.split("_")[0], f"n_{name}", is_sentinel)
    for name, is_sentinel in _SENTINEL_TESTS.items()
    if name != "elevation"
)

VALIDATE_OBSERVATIONS = f"""
WITH {DECODED_CTE},
checked AS (
    SELECT obs_id, CASE
        {_validation_clause("station", "station", "station")}
        {_validation_clause("obs_date", "obs_date", "date_ts")}
        {_FIELD_CHECKS}
        {_validation_clause("elevation", "elevation", "elevation")}
    END AS failure FROM numbers
)
SELECT obs_id, failure[1] AS failed_check, failure[2] AS raw_text, failure[3] AS reason
FROM checked WHERE failure IS NOT NULL"""

STATION_QUALITY_REPORT = f"""
WITH {DECODED_CTE},
times AS (
    SELECT station, date_ts, count(*) AS n, count(*) FILTER ({IS_COMPLETE}) AS complete,
        {minutes_between_sql("lag(date_ts) OVER (PARTITION BY station ORDER BY date_ts)", "date_ts")} AS gap
    FROM placed GROUP BY station, date_ts
)
SELECT station, strftime(date_ts, '%Y-%m') AS year_month, sum(n)::BIGINT AS n_rows,
    sum(complete)::BIGINT AS n_complete, count(*) AS n_times,
    list(gap ORDER BY gap NULLS LAST)[(count(gap) + 1) // 2] AS median_gap, max(gap) AS max_gap
FROM times GROUP BY station, year_month"""

SAME_TIME_REPORT_AUDIT = f"""
WITH {DECODED_CTE}
SELECT station, date_ts, count(*) AS n_rows, count(DISTINCT obs_id) AS n_reports,
    min(obs_id) AS first_obs_id, count(DISTINCT tmp) AS n_temperatures,
    max(tmp) - min(tmp) AS tmp_spread
FROM placed GROUP BY station, date_ts HAVING count(*) > 1"""

REPEATABLE_HASH_SAMPLE = """
SELECT obs_id, station, obs_date, tmp FROM observations
WHERE ('0x' || substr(md5(obs_id::VARCHAR), 1, 8))::BIGINT % 100 = 0"""
