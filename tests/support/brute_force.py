"""Naive single-machine reference implementations for logic that SQL can't express."""

import csv
import gzip
import hashlib
import io
import tarfile
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa

from stationcast.queries.common_sql import USABLE_CTE
from stationcast.queries.features_sql import CLEAN_OBSERVATIONS
from stationcast.schema import CSV_HEADERS, MODEL_INPUTS, OBSERVATION_SCHEMA
from tests.support.compare import run_sql
from tests.support.tables import read_rows, write_parquet

RAW_SCHEMA = ", ".join(
    f"{name} string" for name in ("file_name", *CSV_HEADERS.values())
)


def read_csv_members(packed: bytes) -> list[tuple[str, bytes]] | None:
    """Return the path and content of each CSV member, or None if the archive is corrupt."""
    try:
        with tarfile.open(
            fileobj=io.BytesIO(gzip.decompress(packed)), mode="r:"
        ) as tar:
            members = [
                member
                for member in tar
                if member.isreg() and member.name[-4:] == ".csv"
            ]
            return [(member.name, tar.extractfile(member).read()) for member in members]
    except (OSError, EOFError, tarfile.TarError, zlib.error):
        return None


def extract(data_dir: str) -> dict[str, dict]:
    """Map each file name to the manifest entry and `content` of its latest archive member."""
    files = {}
    for row in sorted(
        read_rows(data_dir, "station_archives"), key=lambda row: row["archive_name"]
    ):
        for path, content in read_csv_members(row["archive_bytes"]) or []:
            name = path.split("/")[-1]
            files[name] = {
                "file_name": name,
                "archive_name": row["archive_name"],
                "member_path": path,
                "size_bytes": len(content),
                "sha256": hashlib.sha256(content).hexdigest(),
                "content": content,
            }
    return files


def read_csv_files(data_dir: str) -> dict[str, str]:
    """Return the text of each CSV file in the `station_files` table, keyed by file name."""
    rows = read_rows(data_dir, "station_files")
    return {
        row["file_name"]: row["csv_text"]
        for row in rows
        if row["file_name"][-4:] == ".csv"
    }


def _parse_csv(text: str) -> tuple[list[str], list[list[str]]]:
    reader = csv.reader(io.StringIO(text.removeprefix("\ufeff"), newline=""))
    return next(reader, []), [line for line in reader if line]


def load(files: dict[str, str]) -> list[dict]:
    """Parse station files into raw rows."""
    rows = []
    for name, text in files.items():
        header, lines = _parse_csv(text)
        for line in lines:
            record = dict(zip(header, line))
            selected = {
                column: record.get(field) or None
                for field, column in CSV_HEADERS.items()
            }
            rows.append({"file_name": name, **selected})
    return rows


def audit(files: dict[str, str]) -> list[tuple]:
    """Return the header audit row for each station file."""
    parsed = {name: _parse_csv(files[name]) for name in sorted(files)}
    layouts = {
        name: tuple(
            header.index(field) if field in header else None for field in CSV_HEADERS
        )
        for name, (header, _) in parsed.items()
    }
    layout_counts = Counter(layouts.values())
    return [
        (
            name,
            len(header),
            len(lines),
            sum(len(line) < len(header) for line in lines),
            sum(len(line) > len(header) for line in lines),
            ",".join(sorted(set(CSV_HEADERS) - set(header))),
            layouts[name] != max(layout_counts, key=layout_counts.get),
        )
        for name, (header, lines) in parsed.items()
    ]


def build_feature_table(files: dict[str, str], temp_dir: Path) -> pa.Table:
    """Build the feature table from station files, assigning `obs_id` in lexicographic row order."""
    sort_columns = (
        "tmp",
        "dew",
        "wnd",
        "vis",
        "cig",
        "slp",
        "latitude",
        "longitude",
        "elevation",
    )
    rows = sorted(
        load(files), key=lambda row: [row[name] or "" for name in sort_columns]
    )
    observations = [row | {"obs_id": obs_id} for obs_id, row in enumerate(rows)]
    write_parquet(temp_dir / "observations.parquet", OBSERVATION_SCHEMA, observations)
    return run_sql(CLEAN_OBSERVATIONS, temp_dir)


def load_usable_rows(data_dir: str, split: str) -> pd.DataFrame:
    """Load the usable rows of the 'train' or 'test' split in chronological order."""
    sql = f"WITH {USABLE_CTE} FROM usable WHERE split_name = '{split}' ORDER BY date_ts, station"
    return run_sql(sql, data_dir).to_pandas()


def scaled(rows: pd.DataFrame, train_df: pd.DataFrame) -> np.ndarray:
    """Min-max scale the features in `rows` using the ranges in `train_df`."""
    inputs = list(MODEL_INPUTS)
    mins = train_df[inputs].min()
    maxs = train_df[inputs].max()
    return (
        ((rows[inputs] - mins) / (maxs - mins).replace(0, np.nan))
        .fillna(0.5)
        .to_numpy()
    )


def errors(label: pd.Series, prediction: np.ndarray) -> dict[str, float]:
    """Compute the row count, RMSE, MAE, MAPE and R2."""
    residual = label - prediction
    return {
        "n_rows": len(label),
        "rmse": np.sqrt(np.mean(residual**2)),
        "mae": np.mean(abs(residual)),
        "mape": np.mean(abs(residual / label)[abs(label) > 1e-6]),
        "r2": 1 - np.mean(residual**2) / np.var(label),
    }


class ElasticNet:
    """Reference elastic net regression, fitted to scaled `rows` by coordinate descent."""

    def __init__(
        self, rows: pd.DataFrame, penalty: float = 0.00012, l1_share: float = 0.07
    ):
        self.rows = rows
        self.inputs = scaled(rows, rows)
        self.label = rows.tmp.to_numpy()
        self.l1, self.l2 = (
            penalty * l1_share,
            penalty * (1 - l1_share) / self.label.std(),
        )
        covariance = np.cov(self.inputs.T, self.label, bias=True)
        gram = covariance[:-1, :-1]
        label_cov = covariance[:-1, -1]
        self.weights = np.zeros(len(label_cov))
        for index in list(range(len(label_cov))) * 3000:
            self.weights[index] = 0
            residual_cov = label_cov[index] - gram[index] @ self.weights
            soft_thresholded = np.sign(residual_cov) * max(
                abs(residual_cov) - self.l1, 0
            )
            self.weights[index] = soft_thresholded / (gram[index, index] + self.l2)
        self.intercept = self.label.mean() - self.inputs.mean(axis=0) @ self.weights
        self.minimum = self.objective(self.weights, self.intercept)

    def objective(self, weights: np.ndarray, intercept: float) -> float:
        """Return half the mean squared error plus the regularization penalty."""
        residual = self.label - self.inputs @ weights - intercept
        penalty = self.l1 * abs(weights).sum() + self.l2 / 2 * weights @ weights
        return np.mean(residual**2) / 2 + penalty

    def predict(self, rows: pd.DataFrame) -> np.ndarray:
        """Predict labels for `rows` using the fitted coefficients."""
        return scaled(rows, self.rows) @ self.weights + self.intercept
