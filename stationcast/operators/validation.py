"""Validate raw reports for cleaning and record a failure reason for each invalid row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, struct, when

from stationcast.functions.fields import FIELDS
from stationcast.functions.text import prevent_filter_pushdown
from stationcast.operators.decoding import parse_report_time
from stationcast.schema import RAW_COLUMNS, STATION, require_columns

# Fields that must parse as numbers. Elevation only needs to be non-null.
NUMERIC_CHECKS = {
    f"_{name}": field for name, field in FIELDS.items() if name != "elevation"
}


def _describe_failure(
    check_name: str, source_col: str, parsed_col: str, sentinels: tuple[float, ...] = ()
) -> Column:
    """Return a failure struct for `source_col` if `parsed_col` is null or a sentinel, else null."""
    parse_failed = isnull(parsed_col)
    reason = (
        when(isnull(source_col), "null")
        .when(parse_failed, "unreadable")
        .otherwise("sentinel")
    )
    failure = struct(
        lit(check_name).alias("failed_check"),
        col(source_col).alias("raw_text"),
        reason.alias("reason"),
    )
    return when(parse_failed | col(parsed_col).isin(*map(float, sentinels)), failure)


def split_valid_invalid(reports: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the valid reports unchanged, and the invalid reports with their first failure.

    Checks run in order: station, date, measurements, coordinates, and non-null elevation.
    A failure is described by `failed_check`, the full source value in `raw_text`, and a `reason`:
    'null', 'sentinel' or 'unreadable'.
    """
    timestamped = require_columns(reports, RAW_COLUMNS).withColumn(
        "_time", prevent_filter_pushdown(parse_report_time())
    )
    parsed = timestamped.withColumns(
        {column: field.number for column, field in NUMERIC_CHECKS.items()}
    )
    first_failure = coalesce(
        _describe_failure(STATION, STATION, STATION),
        _describe_failure("obs_date", "obs_date", "_time"),
        *[
            _describe_failure(field.name, field.source, column, field.sentinels)
            for column, field in NUMERIC_CHECKS.items()
        ],
        _describe_failure("elevation", "elevation", "elevation"),
    )
    checked = parsed.withColumn("_failure", prevent_filter_pushdown(first_failure))
    valid_reports = checked.where(isnull("_failure")).select(*reports.columns)
    return valid_reports, checked.where(isnotnull("_failure")).select(
        *reports.columns, "_failure.*"
    )
