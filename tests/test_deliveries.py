"""Tests for archive and station file ingestion, using Python's `tarfile` and `csv` as references."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException

from stationcast.plans import ingest
from stationcast.queries import deliveries
from stationcast.queries.common_sql import trim_and_split_cte
from stationcast.schema import STATION_FILE_SCHEMA
from stationcast.sources.archives import (
    index_archives,
    read_archive_folder,
    extract_latest_members,
)
from stationcast.sources.folders import split_large_files, list_files, read_csv_folder
from stationcast.sources.station_csv import audit_headers, parse_station_files
from tests.support import brute_force
from tests.support.compare import assert_same_rows, run_sql
from tests.support.tables import make_archive, make_arrow_table, make_df, read_rows

MANIFEST_SCHEMA = "file_name string, archive_name string, member_path string, size_bytes bigint, sha256 string"
INVENTORY_SCHEMA = (
    "archive_name string, damaged boolean, n_members bigint, n_current bigint"
)
AUDIT_SCHEMA = (
    "file_name string, n_columns int, n_lines bigint, n_short bigint, n_long bigint, "
    "missing_columns string, misaligned boolean"
)


def test_extracts_latest_member_per_file_name(spark, any_dir):
    expected = make_arrow_table(MANIFEST_SCHEMA, brute_force.extract(any_dir).values())
    assert_same_rows(deliveries.extract_archives(spark, any_dir), expected)


def test_inventory_lists_every_archive(spark, any_dir):
    current_counts = Counter(
        file["archive_name"] for file in brute_force.extract(any_dir).values()
    )
    expected = []
    for row in read_rows(any_dir, "station_archives"):
        name = row["archive_name"]
        members = brute_force.read_csv_members(row["archive_bytes"])
        expected.append(
            (name, members is None, len(members or []), current_counts[name])
        )
    actual = deliveries.archive_inventory(spark, any_dir)
    assert_same_rows(actual, make_arrow_table(INVENTORY_SCHEMA, expected))


def test_maps_columns_by_header_per_file(spark, any_dir):
    expected = make_arrow_table(
        brute_force.RAW_SCHEMA, brute_force.load(brute_force.read_csv_files(any_dir))
    )
    assert_same_rows(deliveries.load_station_files(spark, any_dir), expected)


def test_audit_detects_ragged_and_misaligned_files(spark, any_dir):
    expected = make_arrow_table(
        AUDIT_SCHEMA, brute_force.audit(brute_force.read_csv_files(any_dir))
    )
    assert_same_rows(deliveries.csv_header_audit(spark, any_dir), expected)


def test_cleaning_files_breaks_ties_lexicographically(spark, any_dir, tmp_path):
    expected = brute_force.build_feature_table(
        brute_force.read_csv_files(any_dir), tmp_path
    )
    assert_same_rows(deliveries.clean_station_files(spark, any_dir), expected)


def test_extracts_cleans_and_splits_archives_end_to_end(spark, any_dir, tmp_path):
    files = {
        name: file["content"].decode()
        for name, file in brute_force.extract(any_dir).items()
    }
    pq.write_table(
        brute_force.build_feature_table(files, tmp_path), tmp_path / "cleaned.parquet"
    )
    sql = f"""WITH {trim_and_split_cte("cleaned")}
        SELECT station, date_ts, split_name, dt_min, tmp, tmp_lag1, time_speed, time_a FROM sides"""
    assert_same_rows(
        deliveries.archives_to_train_test(spark, any_dir), run_sql(sql, tmp_path)
    )


def test_extracting_archive_directory_overwrites_existing_files(
    spark, awkward_dir, tmp_path
):
    source = tmp_path / "in box"
    output = tmp_path / "out é"
    source.mkdir()
    for row in read_rows(awkward_dir, "station_archives"):
        (source / row["archive_name"]).write_bytes(row["archive_bytes"])
    (output / "csv").mkdir(parents=True)
    (output / "csv" / "plain.csv").write_bytes(b"older")
    (output / "csv" / "unrelated.txt").write_bytes(b"stays")

    report = ingest.extract(spark, str(source), str(output))

    expected = {
        name: file["content"] for name, file in brute_force.extract(awkward_dir).items()
    }
    written = {path.name: path.read_bytes() for path in (output / "csv").iterdir()}
    assert written == expected | {"unrelated.txt": b"stays"}
    assert not list(output.glob("_staging*"))
    corrupt_archives = pq.read_table(output / "damaged")["archive_name"].to_pylist()
    assert sorted(corrupt_archives) == sorted(path.name for path in source.glob("x *"))
    assert report == {
        "files_written": len(expected),
        "damaged_archives": len(corrupt_archives),
    }


@pytest.mark.parametrize("packed", [False, True])
@pytest.mark.parametrize("piece_bytes", [61, 5000])
def test_splits_large_files_without_dropping_or_duplicating_lines(
    spark, awkward_dir, tmp_path, piece_bytes, packed
):
    files = brute_force.read_csv_files(awkward_dir)
    if packed:
        chunks_df = split_large_files(
            make_df(spark, STATION_FILE_SCHEMA, files.items()), piece_bytes
        )
    else:
        for name, text in files.items():
            (tmp_path / name).write_bytes(text.encode())
        chunks_df = read_csv_folder(spark, str(tmp_path), piece_bytes)

    assert chunks_df.count() > 3 * len(files)
    expected = make_arrow_table(brute_force.RAW_SCHEMA, brute_force.load(files))
    assert_same_rows(parse_station_files(chunks_df), expected)
    assert_same_rows(
        audit_headers(chunks_df),
        make_arrow_table(AUDIT_SCHEMA, brute_force.audit(files)),
    )


@pytest.fixture
def scattered(tmp_path):
    """Write CSV files and archives to several directories.

    Each non-empty CSV has a single row whose station name identifies the file.
    """
    contents = {
        "csv/a.csv": b"STATION\na",
        "csv/_b[1].csv": b"STATION\nb",
        "csv/c.CSV": b"STATION\nc",
        "csv/2023/a.csv": b"STATION\ndeep",
        "more/.a.csv": b"STATION\nmore",
        "old/1.tar.gz": make_archive(
            ("x/a.csv", b"STATION\nreplaced"), ("d.csv", b"STATION\nd")
        ),
        "old/cut.tar.gz": make_archive(("e.csv", b"STATION\ne"))[:-9],
        "new/2.tar.gz": make_archive(
            ("y/a.csv", b"STATION\nnewest"), ("empty.csv", b"")
        ),
    }
    for name, content in contents.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_bytes(content)
    return tmp_path / "in"


@pytest.mark.parametrize(
    ("location", "names"),
    [
        ("csv", ["2023/a.csv", "_b[1].csv", "a.csv"]),
        ("csv/*.csv", ["_b[1].csv", "a.csv"]),
        ("*/*.csv", ["csv/_b[1].csv", "csv/a.csv", "more/.a.csv"]),
        ("c?v/202[0-4]", ["csv/2023/a.csv"]),
        ("csv/_b[1].csv", ["_b[1].csv"]),
        ("csv/z*", []),
    ],
)
def test_list_files_accepts_directory_glob_or_file(spark, scattered, location, names):
    files = list_files(spark, f"{scattered}/{location}", ".csv").collect()
    assert sorted(file.file_name for file in files) == names


def test_list_files_raises_on_missing_path(spark, scattered):
    with pytest.raises(FileNotFoundError):
        list_files(spark, f"{scattered}/absent/*.csv", ".csv")


def test_extracts_single_archive_by_path(spark, scattered, tmp_path):
    report = ingest.extract(spark, f"{scattered}/old/1.tar.gz", str(tmp_path))
    assert report == {"files_written": 2, "damaged_archives": 0}


def test_moving_staged_files_is_idempotent_and_detects_missing_files(
    spark, scattered, tmp_path
):
    staging_dir = str(tmp_path / "staging")
    members_df, _ = index_archives(
        read_archive_folder(spark, f"{scattered}/old"), staging_dir
    )
    manifest_df = extract_latest_members(members_df, str(tmp_path / "csv"), staging_dir)
    assert sorted(manifest_df.collect()) == sorted(manifest_df.collect())
    assert sorted(path.name for path in (tmp_path / "csv").iterdir()) == [
        "a.csv",
        "d.csv",
    ]
    with pytest.raises(PythonException, match="is gone"):
        extract_latest_members(
            members_df, str(tmp_path / "elsewhere"), staging_dir
        ).collect()


def test_loading_mixed_sources_deduplicates_files_and_records_lineage(
    spark, scattered, tmp_path
):
    locations = ["new/2.tar.gz", "csv/*.csv", "*/*.csv", "old/*.tar.gz"]
    sources = [f"{scattered}/{location}" for location in locations]
    report = ingest.load_deliveries(spark, sources, str(tmp_path))
    assert report == {"rows": 5, "damaged_archives": 1}
    raw = pq.read_table(
        tmp_path / "raw", columns=["station", "source_path", "member_path"]
    )
    assert sorted(tuple(row.values()) for row in raw.to_pylist()) == [
        ("a", "csv/a.csv", None),
        ("b", "csv/_b[1].csv", None),
        ("d", "old/1.tar.gz", "d.csv"),
        ("more", "more/.a.csv", None),
        ("newest", "new/2.tar.gz", "y/a.csv"),
    ]
