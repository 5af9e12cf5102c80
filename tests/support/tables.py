"""Helpers for building small test tables. All stations, readings and files are synthetic."""

import gzip
import io
import tarfile
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from stationcast.schema import (
    FEATURE_SCHEMA,
    MODEL_INPUTS,
    OBSERVATION_SCHEMA,
    PREDICTION_LOG_SCHEMA,
    STATION_FILE_SCHEMA,
)

START = datetime(2024, 1, 1, tzinfo=UTC)
DAY, WEEK = 24 * 60, 7 * 24 * 60

TABLE_SCHEMAS = {
    "observations": OBSERVATION_SCHEMA,
    "station_files": STATION_FILE_SCHEMA,
    "station_archives": "archive_name string, archive_bytes binary",
    "clean_features": FEATURE_SCHEMA,
    "train_features": FEATURE_SCHEMA,
    "test_features": FEATURE_SCHEMA,
    "past_predictions": PREDICTION_LOG_SCHEMA,
}
ARROW_TYPES = {
    "binary": pa.binary(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "double": pa.float64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}

Rows = Iterable[Mapping | Sequence]


def timestamp_at(minute: float) -> datetime:
    """Return the UTC timestamp `minute` minutes after the start of 2024."""
    return START + timedelta(minutes=minute)


def make_arrow_table(schema: str, rows: Rows) -> pa.Table:
    """Build an Arrow table from `rows`, each a dict or a tuple in column order."""
    types = {
        name: ARROW_TYPES[dtype] for name, dtype in map(str.split, schema.split(","))
    }
    records = [
        row if isinstance(row, Mapping) else dict(zip(types, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, pa.schema(types))


def make_df(spark: SparkSession, schema: str, rows: Rows) -> DataFrame:
    """Build a Spark DataFrame from `rows` using `make_arrow_table`."""
    return spark.createDataFrame(make_arrow_table(schema, rows))


def write_parquet(path: Path, schema: str, rows: Rows) -> str:
    """Write `rows` to a Parquet file and return its path."""
    pq.write_table(make_arrow_table(schema, rows), path)
    return str(path)


def read_rows(data_dir: str | Path, table_name: str) -> list[dict]:
    """Read a Parquet table in `data_dir` as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def get_modification_times(directory: Path) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of each file under `directory`."""
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def collect_records(df: DataFrame, *sort_columns: str) -> list[dict]:
    """Collect `df` as dicts with UTC timestamps, sorted by `sort_columns`."""
    return sorted(
        df.toArrow().to_pylist(), key=lambda row: [row[name] for name in sort_columns]
    )


def make_report(
    obs_id: int, station: str | None, minute: float, celsius: float = 10, **cells
) -> dict:
    """Build a complete raw report received five minutes after its observation time.

    Values in `cells` override the column defaults.
    """
    return {
        "obs_id": obs_id,
        "station": station,
        "obs_date": timestamp_at(minute).strftime("%Y-%m-%dT%H:%M:%S"),
        "latitude": "30.0",
        "longitude": "-90.0",
        "elevation": "12.5",
        "station_name": 'A "POINT", XY',
        "report_type": "ROUTINE",
        "wnd": "090,1,N,0031,1",
        "cig": "22000,1,M,N",
        "vis": "016000,1,N,1",
        "tmp": f"{round(celsius * 10):+05d},1",
        "dew": "-0012,1",
        "slp": "10132,1",
        "remarks": None,
        "received_at": timestamp_at(minute + 5),
    } | cells


def make_feature_row(station: str, minute: float, tmp: float, **values) -> dict:
    """Build a feature row whose model inputs are 0 unless overridden in `values`."""
    base_row = {
        "station": station,
        "date_ts": timestamp_at(minute),
        "tmp": tmp,
        "elevation": "0",
    }
    return dict.fromkeys(MODEL_INPUTS, 0.0) | base_row | values


def make_archive(*members: tuple[str, bytes | None]) -> bytes:
    """Build a tar.gz archive from (path, content) pairs. None as content creates a symlink."""
    buffer = io.BytesIO()
    with tarfile.open(fileobj=buffer, mode="w") as tar:
        for path, content in members:
            member = tarfile.TarInfo(path)
            if content is None:
                member.type, member.linkname = tarfile.SYMTYPE, "elsewhere.csv"
            member.size = len(content or b"")
            tar.addfile(member, io.BytesIO(content or b""))
    return gzip.compress(buffer.getvalue())
