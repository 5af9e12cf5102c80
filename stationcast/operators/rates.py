"""Per-minute rates of temperature change for each station."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, try_divide

from stationcast.functions.fields import FIELDS
from stationcast.functions.text import prevent_filter_pushdown
from stationcast.functions.times import minutes_between
from stationcast.operators.decoding import decode_numbers, first_report_per_time
from stationcast.operators.series import Series, build_distinct_series, with_lags
from stationcast.schema import LABEL, STATION, TIME

# True if a row has enough preceding rows and none of the gaps involved, including its own, is zero.
HAS_RATES = "time_a IS NOT NULL AND dt_min != 0"

SPIKE_MIN_JUMP = 10.0
SPIKE_MAX_GAP_MINUTES = 180


def _lag_column(column: str, offset: int) -> Column:
    return col(f"{column}_lag{offset}" if offset else column)


def _lagged_gap_minutes(offset: int) -> Column:
    """Return the minutes between the row at lag `offset` and the row before it."""
    return minutes_between(_lag_column(TIME, offset + 1), _lag_column(TIME, offset))


def _build_rate_columns(
    value: str, latest_lag: int, latest_gap: Column
) -> dict[str, Column]:
    """Build rate columns from three consecutive values, the most recent at `latest_lag`."""
    last, middle, first = (
        _lag_column(value, latest_lag + offset) for offset in range(3)
    )
    speed1 = try_divide(last - middle, latest_gap)
    speed2 = try_divide(middle - first, _lagged_gap_minutes(latest_lag + 1))
    time_speed = (speed1 + speed2) / 2
    time_a = try_divide(speed2 - time_speed, latest_gap)
    return {
        "speed1": speed1,
        "speed2": speed2,
        "time_speed": time_speed,
        "time_a": time_a,
    }


def with_rates(
    series: Series, value: str = LABEL, *, keep_gaps: bool = False
) -> Series:
    """Add two lags, the last two rates (`speed1`, `speed2`), their mean and a second-order rate.

    `dt_min` is computed from consecutive rows of `series`. If `keep_gaps` is set, the existing
    `dt_min` column is used instead.

    `time_speed` and `time_a` depend on the current row's value, so together with its lag they leak
    it: value = lag1 + dt_min * (time_speed - time_a * dt_min).
    """
    gap = col("dt_min") if keep_gaps else _lagged_gap_minutes(0)
    return with_lags(series, [value, TIME], 2).with_columns(
        {"dt_min": gap} | _build_rate_columns(value, 0, gap)
    )


def with_past_rates(series: Series, value: str = LABEL) -> Series:
    """Add rates like `with_rates`, using only the three previous rows to avoid label leakage."""
    lagged = with_lags(series, [value, TIME], 3)
    return lagged.with_columns(
        {"dt_min": _lagged_gap_minutes(0)}
        | _build_rate_columns(value, 1, _lagged_gap_minutes(1))
    )


def detect_spikes(
    series: Series,
    value: str = LABEL,
    min_jump: float = SPIKE_MIN_JUMP,
    max_gap_minutes: float = SPIKE_MAX_GAP_MINUTES,
) -> DataFrame:
    """Find values at least `min_jump` above or below both neighbours within `max_gap_minutes`.

    A spike is almost always a transmission error. It passes the sentinel check and corrupts the
    rates of three rows. `jump` is its signed difference from the neighbour closest in value.
    """
    after, middle, before = (_lag_column(value, offset) for offset in range(3))
    clamped = least(greatest(middle, least(before, after)), greatest(before, after))
    jump = F.round(middle - clamped, 6)
    lagged = with_lags(series, [value, TIME], 2)
    within_max_gap = (_lagged_gap_minutes(0) <= max_gap_minutes) & (
        _lagged_gap_minutes(1) <= max_gap_minutes
    )
    return lagged.rows.where(within_max_gap & (F.abs(jump) >= min_jump)).select(
        *series.keys,
        _lag_column(TIME, 1).alias(TIME),
        middle.alias(value),
        before.alias(f"{value}_before"),
        after.alias(f"{value}_after"),
        jump.alias("jump"),
    )


def temperature_readings(placed: DataFrame) -> DataFrame:
    """Return `station`, `date_ts`, `obs_id` and decoded `tmp` for keyed reports with a `tmp`."""
    parsed_df = placed.withColumn(LABEL, prevent_filter_pushdown(FIELDS[LABEL].number))
    decoded_df = decode_numbers(parsed_df, [LABEL])
    return decoded_df.where(col(LABEL).isNotNull()).select(
        STATION, TIME, "obs_id", LABEL
    )


def temperature_series(readings: DataFrame) -> Series:
    """Build a series deduplicated to the first reading per station and timestamp."""
    return build_distinct_series(first_report_per_time(readings, [LABEL]))
