"""Tests that block-partitioned time series match the results of a single window per station."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import count, desc, isnotnull, lag

from stationcast.functions.times import minutes_between
from stationcast.operators.gaps import compute_gaps
from stationcast.operators.interpolation import interpolate
from stationcast.operators.joins import join_lookup
from stationcast.operators.rates import (
    HAS_RATES,
    detect_spikes,
    with_past_rates,
    with_rates,
)
from stationcast.operators.runs import merge_runs, build_run_fragments
from stationcast.operators.series import BLOCK, build_distinct_series, with_lags
from stationcast.operators.timetable import build_time_index
from tests.support.compare import assert_same_rows
from tests.support.tables import WEEK, timestamp_at, make_df, collect_records

pytestmark = pytest.mark.usefixtures("many_partitions")

SCHEMA = "station string, date_ts timestamp, obs_id bigint, tmp double"


def make_station_readings(spark, readings):
    """Build a single-station DataFrame from (minute, temperature) pairs."""
    rows = [
        ("A", timestamp_at(minute), obs_id, tmp)
        for obs_id, (minute, tmp) in enumerate(readings)
    ]
    return make_df(spark, SCHEMA, reversed(rows))


@pytest.fixture
def skewed(spark):
    """Return skewed readings: weekly row counts vary, and a third of the rows are identical."""
    rng = random.Random(5)
    rows = [
        (
            station,
            timestamp_at(rng.randrange(-9 * WEEK, 30 * WEEK, 3000)),
            obs_id,
            rng.choice([None, obs_id]),
        )
        for obs_id, station in enumerate(rng.choices("AAAABBC", k=200))
    ]
    return make_df(spark, SCHEMA, [*rows, *[("A", timestamp_at(3000), 999, 1.0)] * 100])


def compute_gaps_in_blocks(max_block_rows, df):
    return compute_gaps(df, build_time_index(df), max_block_rows=max_block_rows)


def compute_reference_gaps(df):
    gap = minutes_between(lag("date_ts").over(make_station_window()), "date_ts")
    return df.withColumn("dt_min", gap).dropna(subset="dt_min")


def make_station_window(*tiebreakers):
    return Window.partitionBy("station").orderBy("date_ts", "obs_id", *tiebreakers)


@pytest.mark.parametrize("max_block_rows", [1, 2, 25, 1000])
def test_gaps_and_lags_cross_block_boundaries(skewed, max_block_rows):
    # Break ties between duplicates so the row with the non-zero gap sorts first.
    lags = {
        f"tmp_lag{k}": lag("tmp", k).over(make_station_window(desc("dt_min")))
        for k in (1, 2, 3)
    }
    actual = with_lags(compute_gaps_in_blocks(max_block_rows, skewed), ["tmp"], 3)
    assert_same_rows(
        actual.to_frame(), compute_reference_gaps(skewed).withColumns(lags)
    )


def test_time_index_gap_counts_match_reference(skewed):
    expected_df = (
        compute_reference_gaps(skewed).groupBy("dt_min").agg(count("*").alias("n_gaps"))
    )
    assert_same_rows(build_time_index(skewed).gap_counts(), expected_df)


def test_block_size_is_bounded_with_many_duplicates(skewed):
    block_sizes_df = (
        compute_gaps_in_blocks(25, skewed).rows.groupBy("station", BLOCK).count()
    )
    assert max(row["count"] for row in block_sizes_df.collect()) == 25


def test_lags_on_partitioned_series_match_filtered_series(skewed):
    series = compute_gaps_in_blocks(25, skewed)
    has_temperature = isnotnull("tmp")
    partitioned_df = with_lags(
        series.divide("known", has_temperature), ["obs_id"], 2
    ).to_frame()
    filtered_df = with_lags(series.where(has_temperature), ["obs_id"], 2).to_frame()
    assert_same_rows(partitioned_df.where("known").drop("known"), filtered_df)
    assert partitioned_df.count() == series.rows.count()


def test_interpolation_is_independent_of_block_size(skewed):
    small_blocks, weekly_blocks = (
        interpolate(compute_gaps_in_blocks(size, skewed), ["tmp"]) for size in (2, 1000)
    )
    assert_same_rows(small_blocks.to_frame(), weekly_blocks.to_frame())


def test_interpolation_fills_nulls_across_weeks_without_extrapolating(spark):
    temperature_by_week = {-1: None, 0: 0.0, 1: None, 3: None, 4: 8.0, 9: None}
    df = make_station_readings(
        spark, [(week * WEEK, tmp) for week, tmp in temperature_by_week.items()]
    )
    interpolated = collect_records(
        interpolate(build_distinct_series(df), ["tmp"]).rows, "date_ts"
    )
    assert [row["tmp"] for row in interpolated] == [None, 0, 2, 6, 8, None]
    assert [row["n_filled"] for row in interpolated] == [0, 0, 1, 1, 0, 0]


def test_interpolation_uses_previous_value_when_timestamps_are_equal(spark):
    series = compute_gaps_in_blocks(
        1000, make_station_readings(spark, [(0, 9.0), (5, 1.0), (5, None), (5, 5.0)])
    )
    assert [
        row["tmp"]
        for row in collect_records(interpolate(series, ["tmp"]).rows, "obs_id")
    ] == [1, 1, 5]


def test_rate_features_leak_label(spark):
    series = build_distinct_series(
        make_station_readings(spark, [(60, 10.0), (120, 13.0), (240, 14.0)])
    )
    [row] = with_rates(series).rows.where(HAS_RATES).collect()
    assert (row.speed1, row.speed2) == pytest.approx((1 / 120, 3 / 60))
    reconstructed_label = row.tmp_lag1 + row.dt_min * (
        row.time_speed - row.time_a * row.dt_min
    )
    assert reconstructed_label == pytest.approx(14)


def test_past_rate_features_do_not_leak_label(spark):
    def collect_past_rates(label):
        df = make_station_readings(
            spark, [(0, 9.0), (60, 10.0), (90, 13.0), (240, label)]
        )
        return collect_records(
            with_past_rates(build_distinct_series(df)).rows.where(HAS_RATES).drop("tmp")
        )

    [row] = collect_past_rates(14.0)
    assert row["time_speed"] == pytest.approx((3 / 30 + 1 / 60) / 2)
    assert collect_past_rates(-40.0) == [row]


def test_spike_requires_deviation_from_both_nearby_readings(spark):
    peak = [(0, 0.1), (60, 10.1), (120, -2.0)]
    level_shift = [(180, -2.0), (240, 20.0), (300, 21.0)]
    dip = [(360, 5.0), (420, 19.0)]
    after_outage = [(900, 40.0), (960, 19.0)]
    spikes_df = detect_spikes(
        build_distinct_series(
            make_station_readings(spark, peak + level_shift + dip + after_outage)
        )
    )
    jumps = [
        (row["date_ts"], row["jump"]) for row in collect_records(spikes_df, "date_ts")
    ]
    assert jumps == [(timestamp_at(60), 10), (timestamp_at(360), -14)]


def test_gap_equal_to_threshold_does_not_split_run(spark):
    df = make_station_readings(
        spark, [(minute, None) for minute in (0, 0, 180, 360, 540 + 1 / 60)]
    )
    runs = collect_records(merge_runs(build_run_fragments(df)), "run_start")
    assert [run["run_end"] for run in runs] == [
        timestamp_at(360),
        timestamp_at(540 + 1 / 60),
    ]
    assert [run["n_rows"] for run in runs] == [4, 1]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_lookup_matches_null_safe_join_regardless_of_broadcast_limit(spark, how):
    join_keys = [*[1] * 40, *[None] * 30, *[2] * 30, *range(20)]
    df = make_df(spark, "number bigint, key bigint", enumerate(join_keys))
    lookup_rows = [(key, str(key)) for key in (None, *range(1, 40, 2))]
    lookup_df = make_df(spark, "key bigint, label string", lookup_rows)
    expected_df = df.join(lookup_df, df.key.eqNullSafe(lookup_df.key), how).drop(
        lookup_df.key
    )
    assert_same_rows(join_lookup(df, lookup_df, ["key"], how), expected_df)
    assert_same_rows(
        join_lookup(df, lookup_df, ["key"], how, max_broadcast_rows=5), expected_df
    )
