"""Jobs that profile, validate and filter raw reports before cleaning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, count, lit

from stationcast.functions.times import year_month
from stationcast.operators.decoding import parse_report_time, with_report_time
from stationcast.operators.histogram import (
    GAP_HISTOGRAM_SPECS,
    STATION_COUNT_HISTOGRAM_SPECS,
    compute_histograms,
)
from stationcast.operators.stations import (
    SPARSE_STATION_QUANTILE,
    count_by_station,
    apply_station_threshold,
)
from stationcast.operators.timetable import build_time_index
from stationcast.operators.validation import split_valid_invalid
from stationcast.plans.reporting import Report, publish_report
from stationcast.schema import STATION
from stationcast.sources.scratch import scratch_scope
from stationcast.sources.tables import read_table, write_table, write_tables

UNKNOWN_MONTH = "unknown"


def chart_station_counts(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Write and return `station_count_histogram`, used to choose the sparse-station threshold."""
    counts_df = count_by_station(read_table(spark, source, [STATION]))
    frequencies_df = counts_df.groupBy("n_rows").agg(count("*").alias("n_stations"))
    with scratch_scope(spark):
        histograms_df = compute_histograms(
            frequencies_df, "n_rows", "n_stations", STATION_COUNT_HISTOGRAM_SPECS
        )
        return write_table(
            histograms_df.coalesce(1), f"{output}/station_count_histogram"
        )


def chart_gaps(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Write and return `gap_histogram`, used to choose the gap threshold."""
    reports_df = with_report_time(read_table(spark, source, [STATION, "obs_date"]))
    with scratch_scope(spark):
        frequencies_df = build_time_index(reports_df).gap_counts()
        histograms_df = compute_histograms(
            frequencies_df, "dt_min", "n_gaps", GAP_HISTOGRAM_SPECS, steps_per_unit=60
        )
        return write_table(histograms_df.coalesce(1), f"{output}/gap_histogram")


def validate(spark: SparkSession, source: str, output: str) -> Report:
    """Validate raw reports and write the valid ones, unchanged, to `accepted`.

    Invalid reports go to `quarantine`, with the first failed check, the raw value and the reason.
    """
    valid_df, invalid_df = split_valid_invalid(read_table(spark, source))
    row_counts = write_tables(output, {"accepted": valid_df, "quarantine": invalid_df})
    return publish_report(spark, output, "validate", {"rows": row_counts})


def drop_sparse_stations(
    spark: SparkSession,
    source: str,
    output: str,
    station_quantile: float = SPARSE_STATION_QUANTILE,
) -> Report:
    """Drop sparse stations and write the remaining raw reports to `reports_by_month`."""
    reports_df = read_table(spark, source, [STATION, "obs_date"])
    month = coalesce(year_month(parse_report_time()), lit(UNKNOWN_MONTH))
    with scratch_scope(spark):
        station_stats = apply_station_threshold(
            count_by_station(reports_df), station_quantile
        )
        filtered_df = station_stats.keep(reports_df).withColumn("year_month", month)
        write_table(filtered_df, f"{output}/reports_by_month", ["year_month"])
    return publish_report(spark, output, "stations", station_stats.summary())
