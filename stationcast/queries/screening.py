"""Queries that profile the data quality of raw reports and help choose cleaning thresholds."""

from pyspark.sql import DataFrame, SparkSession

from stationcast.operators import gaps, quality
from stationcast.operators.sampling import capped_sample, hash_sample
from stationcast.operators.stations import (
    count_by_station,
    screen_stations,
    apply_station_threshold,
)
from stationcast.operators.thresholds import estimate_thresholds
from stationcast.plans import screen
from stationcast.queries.dataset import get_table_path, table
from stationcast.schema import STATION
from stationcast.sources.scratch import allocate_scratch_folder
from stationcast.sources.tables import read_with_schema, read_table


def station_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reports per station and flag the stations that pass the sparse-station filter."""
    return apply_station_threshold(
        count_by_station(table(spark, data_dir, "observations"))
    ).stations


def station_count_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build histograms of reports per station, over the full range and up to 10,000."""
    source = get_table_path(data_dir, "observations")
    return screen.chart_station_counts(
        spark, source, allocate_scratch_folder(spark, "charts")
    )


def filter_sparse_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the sparsest stations and return the remaining reports with their month partition."""
    output = allocate_scratch_folder(spark, "stations")
    screen.drop_sparse_stations(spark, get_table_path(data_dir, "observations"), output)
    schema = "obs_id bigint, station string, obs_date string, year_month string"
    return read_with_schema(spark, f"{output}/reports_by_month", schema)


def gap_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build histograms of station reporting gaps, over the full range and up to 180 minutes."""
    return screen.chart_gaps(
        spark,
        get_table_path(data_dir, "observations"),
        allocate_scratch_folder(spark, "charts"),
    )


def gap_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the retained stations' gaps before and after dropping the longest 5%."""
    _, report_times = screen_stations(table(spark, data_dir, "observations"))
    return gaps.summarize_gaps(report_times.gap_counts())


def filter_long_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reports with their preceding gap, excluding those with the longest 5% of gaps."""
    return gaps.compute_report_gaps(
        table(spark, data_dir, "observations"), gaps.LONG_GAP_QUANTILE
    )


def sample_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a random 1% sample of gaps, capped at 50,000 rows, for manual exploration."""
    gaps_df = gaps.compute_report_gaps(table(spark, data_dir, "observations"))
    return capped_sample(gaps_df, fraction=0.01, max_rows=50_000)


def repeatable_hash_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 1% hash sample of the raw reports, stable across runs and incremental loads."""
    sample_df = hash_sample(
        table(spark, data_dir, "observations"), "obs_id", one_in=100
    )
    return sample_df.select("obs_id", STATION, "obs_date", "tmp")


def approx_cleaning_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the station, gap and temperature thresholds with at most 1% rank error."""
    return estimate_thresholds(table(spark, data_dir, "observations"), rank_error=0.01)


def sentinel_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing-value sentinels and unparseable values per field."""
    return quality.profile_sentinels(table(spark, data_dir, "observations"))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per decoded column, before and after dropping incomplete reports."""
    return quality.profile_nulls(table(spark, data_dir, "observations"))


def validate_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined reports, each with its first failed validation check."""
    output = allocate_scratch_folder(spark, "validate")
    screen.validate(spark, get_table_path(data_dir, "observations"), output)
    quarantine_df = read_table(spark, f"{output}/quarantine")
    return quarantine_df.select("obs_id", "failed_check", "raw_text", "reason")


def station_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize report volume, completeness and gap lengths per station and month."""
    return quality.monthly_station_quality(table(spark, data_dir, "observations"))


def same_time_report_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit duplicate (station, timestamp) keys and their temperature range.

    These duplicates cause rows to be dropped during cleaning.
    """
    return quality.audit_duplicate_timestamps(table(spark, data_dir, "observations"))
