"""Jobs that turn raw reports into feature, train and test tables."""

from dataclasses import replace

from pyspark.sql import DataFrame, Observation, SparkSession

from stationcast.operators.cleaning import CleaningRules, clean_reports, to_features
from stationcast.operators.ledger import build_cleaning_metrics
from stationcast.operators.splitting import Split, SplitRules, fit_split, union_splits
from stationcast.plans.ingest import read_station_files
from stationcast.plans.reporting import Report, publish_report
from stationcast.schema import FEATURE_COLUMNS, FEATURE_SCHEMA, RAW_COLUMNS
from stationcast.sources.scratch import materialize, scratch_scope
from stationcast.sources.station_csv import parse_station_files
from stationcast.sources.tables import (
    read_with_schema,
    read_table,
    write_table,
    write_tables,
)

# Round interpolated temperatures so floating-point noise does not affect outlier trimming.
INTERPOLATED_DECIMALS = 6


def read_features(
    spark: SparkSession, output: str, name: str = "features"
) -> DataFrame:
    """Read the feature, train or test table that a job wrote to `output`."""
    return read_with_schema(spark, f"{output}/{name}", FEATURE_SCHEMA)


def read_splits(spark: SparkSession, output: str) -> DataFrame:
    """Read and union the train and test tables under `output`, adding a `split_name` column."""
    return union_splits(
        read_features(spark, output, "train"), read_features(spark, output, "test")
    )


def _write_features(reports_df: DataFrame, output: str, rules: CleaningRules) -> Report:
    cleaning_result = clean_reports(reports_df, rules)
    observation = Observation()
    observed_df = cleaning_result.rows.observe(observation, *build_cleaning_metrics())
    extra_columns = ["n_filled"] if rules.interpolate else []
    write_table(to_features(observed_df, *extra_columns), f"{output}/features")

    station_stats = cleaning_result.census
    report = {
        "stations": station_stats.summary(),
        "gap_threshold": cleaning_result.gap_threshold,
    }
    report |= {name: metrics.asDict() for name, metrics in observation.get.items()}
    initial_row_counts = {
        "read": station_stats.n_rows,
        "stations": station_stats.n_rows_kept,
    }
    report["rows_left"] = initial_row_counts | report["rows_left"]
    return publish_report(reports_df.sparkSession, output, "clean", report)


def clean_table(
    spark: SparkSession,
    source: str,
    output: str,
    rules: CleaningRules = CleaningRules(),
) -> Report:
    """Clean a Parquet table of raw reports and write the `features` table.

    The job report contains the station and gap thresholds, the stations removed, row counts after
    each step, gap statistics before and after long gaps are dropped, and sentinel and null counts
    around decoding. With interpolation, the table has an extra `n_filled` column.
    """
    with scratch_scope(spark):
        return _write_features(read_table(spark, source, RAW_COLUMNS), output, rules)


def clean_files(
    spark: SparkSession,
    source: str,
    output: str,
    rules: CleaningRules = CleaningRules(),
    *,
    packed: bool = False,
) -> Report:
    """Clean station CSV files (see `read_station_files`) like `clean_table`, parsing them once."""
    reports_df = parse_station_files(read_station_files(spark, source, packed=packed))
    with scratch_scope(spark):
        return _write_features(
            materialize(reports_df.select(*RAW_COLUMNS), "raw"), output, rules
        )


def split(
    spark: SparkSession, source: str, output: str, rules: SplitRules = SplitRules()
) -> Report:
    """Trim outliers from a feature table and split it by time into `train` and `test` tables."""
    features_df = read_table(spark, source, FEATURE_COLUMNS).select(*FEATURE_COLUMNS)
    fitted_split = fit_split(features_df, rules)
    report = {
        "lower_bound": fitted_split.lower_bound,
        "upper_bound": fitted_split.upper_bound,
        "cutoff": fitted_split.cutoff,
        "rows": write_tables(output, fitted_split.sides(features_df)),
    }
    return publish_report(spark, output, "split", report)


def split_from_report(report: Report, rules: SplitRules) -> Split:
    """Restore the bounds and cutoff that `split` fitted under `rules`, for use on other data."""
    return Split(rules, report["lower_bound"], report["upper_bound"], report["cutoff"])


def interpolate_and_split(
    spark: SparkSession,
    source: str,
    output: str,
    cleaning: CleaningRules = CleaningRules(),
    splitting: SplitRules = SplitRules(),
) -> Report:
    """Clean and split raw reports, interpolating missing measures instead of dropping the rows."""
    cleaning_report = clean_table(
        spark, source, output, replace(cleaning, interpolate=True)
    )
    split_rules = replace(splitting, decimals=INTERPOLATED_DECIMALS)
    return {
        "clean": cleaning_report,
        "split": split(spark, f"{output}/features", output, split_rules),
    }
