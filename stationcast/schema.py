"""Column names and schemas of the tables shared between jobs."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

STATION = "station"
TIME = "date_ts"
LABEL = "tmp"
PREDICTION = "prediction"

# Sort key for ordering a feature table across stations.
CHRONOLOGICAL_ORDER = (TIME, STATION)

# Maps each required station CSV header to its raw column name.
CSV_HEADERS = {
    "STATION": "station",
    "DATE": "obs_date",
    "LATITUDE": "latitude",
    "LONGITUDE": "longitude",
    "ELEVATION": "elevation",
    "WND": "wnd",
    "CIG": "cig",
    "VIS": "vis",
    "TMP": "tmp",
    "DEW": "dew",
    "SLP": "slp",
}
RAW_COLUMNS = tuple(CSV_HEADERS.values())

PERIODIC_FEATURES = ("wnd", "month", "day", "hour", "minute", "lat", "lon")
CYCLIC_COLUMNS = tuple(
    f"{feature}_{component}"
    for feature in PERIODIC_FEATURES
    for component in ("sin", "cos")
)

FEATURE_TYPES = {
    "station": "string",
    "date_ts": "timestamp",
    "dt_min": "double",
    "elevation": "string",
    "tmp": "double",
    "dew": "double",
    "vis": "double",
    "cig": "double",
    "slp": "double",
    "wnd_speed": "double",
    "tmp_lag1": "double",
    "time_speed": "double",
    "time_a": "double",
    **dict.fromkeys(CYCLIC_COLUMNS, "double"),
}
FEATURE_COLUMNS = tuple(FEATURE_TYPES)
MODEL_INPUTS = tuple(
    name for name in FEATURE_COLUMNS if name not in (STATION, TIME, LABEL)
)

FEATURE_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in FEATURE_TYPES.items())
OBSERVATION_SCHEMA = (
    "obs_id bigint, station string, obs_date string, latitude string, longitude string, "
    "elevation string, station_name string, report_type string, wnd string, cig string, "
    "vis string, tmp string, dew string, slp string, remarks string, received_at timestamp"
)
PREDICTION_LOG_SCHEMA = (
    "station string, date_ts timestamp, model_name string, split_name string, "
    "tmp double, prediction double"
)
STATION_FILE_SCHEMA = "file_name string, csv_text string"


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Rename CSV headers and case variants of known columns, like `TMP`, to canonical names."""
    canonical_names = CSV_HEADERS | {name.upper(): name for name in FEATURE_COLUMNS}
    new_names = [canonical_names.get(name.upper(), name) for name in df.columns]
    has_duplicates = len(set(new_names)) < len(new_names)
    return df if has_duplicates or new_names == df.columns else df.toDF(*new_names)


def require_columns(df: DataFrame, required_columns: Iterable[str]) -> DataFrame:
    """Return `df`, or raise a ValueError listing every missing required column."""
    missing_columns = [name for name in required_columns if name not in df.columns]
    if missing_columns:
        raise ValueError(
            f"the input lacks needed columns: {', '.join(missing_columns)}"
        )
    return df
