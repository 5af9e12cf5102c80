"""Data quality audits for missing values, unparseable values and duplicates in raw reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, struct

from stationcast.functions.fields import FIELDS, MEASURE_FIELDS, MEASURES
from stationcast.functions.logic import any_of
from stationcast.functions.times import is_late, minutes_between, utc_date, year_month
from stationcast.operators.decoding import (
    decode,
    decode_numbers,
    is_complete,
    filter_keyed_reports,
    parse_numeric_fields,
    with_report_time,
)
from stationcast.operators.series import build_distinct_series, with_lags
from stationcast.operators.summaries import aggregate_to_rows
from stationcast.schema import LABEL, STATION, TIME


def profile_sentinels(reports: DataFrame) -> DataFrame:
    """Count sentinel, unparseable and valid values per field."""

    def profile_field(name: str) -> Column:
        is_sentinel = FIELDS[name].is_sentinel
        return struct(
            lit(name).alias("column_name"),
            count_if(is_sentinel).alias("n_sentinel"),
            count_if(col(name).isNull()).alias("n_unreadable"),
            count_if(~is_sentinel).alias("n_valid"),
        )

    return aggregate_to_rows(parse_numeric_fields(reports), map(profile_field, FIELDS))


def profile_nulls(reports: DataFrame) -> DataFrame:
    """Count nulls per decoded column for all reports ('before') and complete reports ('after')."""
    decoded_df = decode(with_report_time(reports)).withColumn("complete", is_complete())
    profiles = [
        struct(
            lit(stage).alias("stage"),
            lit(name).alias("column_name"),
            count_if(condition).alias("n_rows"),
            count_if(condition & col(name).isNull()).alias("n_null"),
        )
        for stage, condition in {"before": lit(True), "after": col("complete")}.items()
        for name in (STATION, TIME, *FIELDS)
    ]
    return aggregate_to_rows(decoded_df, profiles)


def monthly_station_quality(reports: DataFrame) -> DataFrame:
    """Summarize rows, complete rows, distinct timestamps and median/max gap per station and month.

    A gap is assigned to the month in which it ends. A month can contain only about 2,300 distinct
    whole-second gap lengths, which bounds the memory used by the exact median.
    """
    timestamp_counts_df = (
        decode(filter_keyed_reports(reports), MEASURES)
        .groupBy(STATION, TIME)
        .agg(count("*").alias("n_rows"), count_if(is_complete()).alias("n_complete"))
    )
    lagged_df = with_lags(build_distinct_series(timestamp_counts_df), [TIME], 1).rows
    gaps_df = lagged_df.withColumn("dt_min", minutes_between(f"{TIME}_lag1", TIME))
    return gaps_df.groupBy(STATION, year_month(col(TIME)).alias("year_month")).agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_complete").alias("n_complete"),
        count("*").alias("n_times"),
        expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY dt_min)").alias("median_gap"),
        F.max("dt_min").alias("max_gap"),
    )


def daily_quality(reports: DataFrame) -> DataFrame:
    """Count all rows, complete rows, rows with a sentinel measure and late rows per report day.

    Rows without a timestamp are grouped under a null day. Supports batch and streaming DataFrames.
    """
    has_sentinel = any_of(field.is_sentinel for field in MEASURE_FIELDS)
    parsed_df = parse_numeric_fields(with_report_time(reports), MEASURES).withColumn(
        "has_sentinel", has_sentinel
    )
    by_day = decode_numbers(parsed_df, MEASURES).groupBy(
        utc_date(col(TIME)).alias("obs_day")
    )
    return by_day.agg(
        count("*").alias("n_rows"),
        count_if(is_complete()).alias("n_complete"),
        count_if("has_sentinel").alias("n_sentinel"),
        count_if(is_late(col(TIME), col("received_at"))).alias("n_late"),
    )


def audit_duplicate_timestamps(reports: DataFrame) -> DataFrame:
    """Return each station and timestamp that has multiple rows, with its temperature spread."""
    by_report = decode(filter_keyed_reports(reports), [LABEL]).groupBy(
        STATION, TIME, LABEL, "obs_id"
    )
    # Duplicates of a report share its temperature, so each report is counted exactly once.
    temperature_counts_df = (
        by_report.count()
        .groupBy(STATION, TIME, LABEL)
        .agg(
            F.sum("count").alias("n_rows"),
            count("*").alias("n_reports"),
            F.min("obs_id").alias("first_obs_id"),
        )
    )
    timestamp_stats_df = temperature_counts_df.groupBy(STATION, TIME).agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_reports").alias("n_reports"),
        F.min("first_obs_id").alias("first_obs_id"),
        count(LABEL).alias("n_temperatures"),
        (F.max(LABEL) - F.min(LABEL)).alias("tmp_spread"),
    )
    return timestamp_stats_df.where(col("n_rows") > 1)
