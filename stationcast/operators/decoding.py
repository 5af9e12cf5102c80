"""Decode raw text reports into typed values."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by, struct

from stationcast.functions.cyclic import encode_calendar, encode_degrees
from stationcast.functions.fields import FIELDS, MEASURES
from stationcast.functions.logic import all_present
from stationcast.functions.text import parse_time, prevent_filter_pushdown
from stationcast.schema import STATION, TIME


def parse_report_time() -> Column:
    """Parse a raw report's `obs_date` as a timestamp, returning null if it is invalid."""
    return parse_time(col("obs_date"))


def is_complete() -> Column:
    """Check whether a decoded report has all seven measurements."""
    return all_present(MEASURES)


def with_report_time(reports_df: DataFrame) -> DataFrame:
    """Add `date_ts` to raw reports."""
    return reports_df.withColumn(TIME, parse_report_time())


def filter_keyed_reports(reports_df: DataFrame) -> DataFrame:
    """Add `date_ts` and keep the raw reports that have both a station and a timestamp."""
    return reports_df.withColumn(
        TIME, prevent_filter_pushdown(parse_report_time())
    ).where(all_present([STATION, TIME]))


def parse_numeric_fields(
    reports_df: DataFrame, names: Iterable[str] = FIELDS
) -> DataFrame:
    """Parse the named fields as numbers, without scaling them or replacing sentinel values."""
    return reports_df.withColumns({name: FIELDS[name].number for name in names})


def decode_numbers(numbers: DataFrame, names: Iterable[str] = FIELDS) -> DataFrame:
    """Scale the columns from `parse_numeric_fields` and replace sentinel values with nulls."""
    return numbers.withColumns({name: FIELDS[name].value for name in names})


def decode(reports_df: DataFrame, names: Iterable[str] = FIELDS) -> DataFrame:
    """Decode the named fields, overwriting same-named raw columns. Missing values become null."""
    names = list(names)
    return decode_numbers(parse_numeric_fields(reports_df, names), names)


def first_report_per_time(reports_df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Deduplicate by station and timestamp, keeping the lowest `obs_id` and its named columns."""
    first_values = [min_by(name, "obs_id").alias(name) for name in names]
    return reports_df.groupBy(STATION, TIME).agg(
        F.min("obs_id").alias("obs_id"), *first_values
    )


def latest_report_per_time(reports_df: DataFrame) -> DataFrame:
    """Keep the last received report per station and timestamp, breaking ties by highest `obs_id`."""
    order_cols = ("received_at", "obs_id")
    other_cols = [
        name for name in reports_df.columns if name not in (STATION, TIME, *order_cols)
    ]
    latest_df = reports_df.groupBy(STATION, TIME).agg(
        F.max(struct(*order_cols, *other_cols)).alias("report")
    )
    return latest_df.select(STATION, TIME, "report.*").select(*reports_df.columns)


def with_periodic_encodings(decoded_df: DataFrame) -> DataFrame:
    """Add sine and cosine pairs for wind direction, calendar time and coordinates."""
    return decoded_df.withColumns(
        encode_degrees("wnd", col("wnd_dir"))
        | encode_calendar(col(TIME))
        | encode_degrees("lat", col("latitude"))
        | encode_degrees("lon", col("longitude"))
    )
