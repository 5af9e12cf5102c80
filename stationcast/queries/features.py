"""Feature engineering queries over the raw reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stationcast.functions.fields import FIELDS, INTERPOLATED_MEASURES
from stationcast.functions.times import is_late
from stationcast.operators import decoding, rates
from stationcast.operators.cleaning import clean_reports
from stationcast.operators.interpolation import interpolate
from stationcast.operators.ledger import summarize_cleaning_stages
from stationcast.operators.series import Series, build_distinct_series
from stationcast.operators.splitting import SplitRules
from stationcast.plans import prepare, refresh
from stationcast.queries.dataset import get_table_path, table
from stationcast.schema import CYCLIC_COLUMNS, LABEL, STATION, TIME
from stationcast.sources.scratch import allocate_scratch_folder
from stationcast.sources.tables import read_table

HISTORY_COLUMNS = ("tmp_lag1", "time_speed", "time_a")


def decode_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each report's timestamp and fields, converting missing values to null."""
    decoded_df = decoding.decode(
        decoding.with_report_time(table(spark, data_dir, "observations"))
    )
    return decoded_df.select("obs_id", STATION, TIME, *FIELDS)


def periodic_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each distinct report's wind direction, time and coordinates as sine/cosine pairs."""
    angle_cols = ["wnd_dir", "latitude", "longitude"]
    decoded_df = decoding.decode(
        decoding.with_report_time(table(spark, data_dir, "observations")), angle_cols
    )
    reports_df = decoded_df.select("obs_id", TIME, *angle_cols).dropDuplicates(
        ["obs_id"]
    )
    return decoding.with_periodic_encodings(reports_df).select(
        "obs_id", *CYCLIC_COLUMNS
    )


def _read_temperature_series(spark: SparkSession, data_dir: str) -> Series:
    keyed_df = decoding.filter_keyed_reports(table(spark, data_dir, "observations"))
    return rates.temperature_series(rates.temperature_readings(keyed_df))


def temperature_rate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each temperature with two lagged values and the rates of change between them."""
    rates_df = rates.with_rates(_read_temperature_series(spark, data_dir)).rows.where(
        rates.HAS_RATES
    )
    lag_cols = ["tmp_lag1", "tmp_lag2", "dt_min"]
    return rates_df.select(
        STATION, TIME, LABEL, *lag_cols, "speed1", "speed2", "time_speed", "time_a"
    )


def leak_free_rate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute temperature rates from earlier reports only, to avoid target leakage."""
    rates_df = rates.with_past_rates(
        _read_temperature_series(spark, data_dir)
    ).rows.where(rates.HAS_RATES)
    return rates_df.select(STATION, TIME, LABEL, "dt_min", *HISTORY_COLUMNS)


def temperature_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find temperatures at least 10 degrees above or below both neighbours within three hours."""
    return rates.detect_spikes(_read_temperature_series(spark, data_dir))


def interpolate_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by station and timestamp, then interpolate missing measures linearly in time."""
    keyed_df = decoding.filter_keyed_reports(table(spark, data_dir, "observations"))
    decoded_df = decoding.decode(keyed_df, INTERPOLATED_MEASURES)
    series = build_distinct_series(
        decoding.first_report_per_time(decoded_df, INTERPOLATED_MEASURES)
    )
    interpolated_df = interpolate(series, INTERPOLATED_MEASURES).rows
    return interpolated_df.select(STATION, TIME, *INTERPOLATED_MEASURES, "n_filled")


def clean_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw reports and return the resulting feature table."""
    output = allocate_scratch_folder(spark, "clean")
    prepare.clean_table(spark, get_table_path(data_dir, "observations"), output)
    return prepare.read_features(spark, output)


def cleaning_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and stations retained and removed by each cleaning stage."""
    return summarize_cleaning_stages(
        clean_reports(table(spark, data_dir, "observations"))
    )


def clean_interpolate_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the interpolated train and test rows, with the number of filled values per row."""
    output = allocate_scratch_folder(spark, "interpolate")
    report = prepare.interpolate_and_split(
        spark, get_table_path(data_dir, "observations"), output
    )
    rules = SplitRules(decimals=prepare.INTERPOLATED_DECIMALS)
    split = prepare.split_from_report(report["split"], rules)
    trimmed_df = read_table(spark, f"{output}/features").where(split.is_kept())
    split_df = trimmed_df.withColumn("split_name", split.split_name())
    return split_df.select(
        STATION,
        TIME,
        "split_name",
        *INTERPOLATED_MEASURES,
        *HISTORY_COLUMNS,
        "n_filled",
    )


def refresh_clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature table changes caused by incrementally loading late-arriving reports."""
    reports_df = table(spark, data_dir, "observations")
    is_late_report = is_late(decoding.parse_report_time(), col("received_at"))
    store_dir = allocate_scratch_folder(spark, "refresh")
    refresh.apply_load(reports_df.where(~is_late_report), "on-time", store_dir)
    refresh.apply_load(reports_df.where(is_late_report), "late", store_dir)
    changes_df = read_table(spark, f"{store_dir}/changes/load=late")
    return changes_df.select(
        STATION, TIME, "change_type", "dt_min", LABEL, *HISTORY_COLUMNS
    )
