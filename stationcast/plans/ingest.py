"""Ingestion jobs: extract CSV files from archives and load them into a raw table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, when

from stationcast.plans.reporting import Report, publish_report
from stationcast.schema import RAW_COLUMNS
from stationcast.sources.archives import (
    ARCHIVE_SUFFIXES,
    index_archives,
    read_archive_folder,
    read_latest_members,
    extract_latest_members,
)
from stationcast.sources.folders import (
    split_large_files,
    list_files,
    read_csv_files,
    read_csv_folder,
)
from stationcast.sources.scratch import scratch_scope, staging_folder
from stationcast.sources.station_csv import audit_headers, parse_station_files
from stationcast.sources.tables import read_table, write_counted, write_tables
from stationcast.sources.task_io import CSV_SUFFIX


def read_station_files(
    spark: SparkSession, source: str, *, packed: bool = False
) -> DataFrame:
    """Read CSVs from a folder, glob or path or, if `packed`, a `file_name`/`csv_text` table."""
    if packed:
        return split_large_files(read_table(spark, source, ["file_name", "csv_text"]))
    return read_csv_folder(spark, source)


def extract(
    spark: SparkSession, source: str, output: str, *, packed: bool = False
) -> Report:
    """Extract the CSV members of all archives into one flat folder.

    `source` is a folder, glob or path of `.tar.gz` files or, if `packed`, a Parquet table of
    `archive_name` and `archive_bytes`. Writes the `csv` folder, a `manifest` table of its files,
    and a `damaged` table of archives that were skipped because they could not be fully read.
    """
    if packed:
        archives = read_table(spark, source, ["archive_name", "archive_bytes"])
    else:
        archives = read_archive_folder(spark, source)
    with scratch_scope(spark), staging_folder(spark, output) as staging:
        members, corrupt_archives = index_archives(archives, staging)
        manifest = extract_latest_members(members, f"{output}/csv", staging)
        counts = write_tables(
            output, {"manifest": manifest, "damaged": corrupt_archives}
        )
    report = {
        "files_written": counts["manifest"],
        "damaged_archives": counts["damaged"],
    }
    return publish_report(spark, output, "extract", report)


def load(
    spark: SparkSession, source: str, output: str, *, packed: bool = False
) -> Report:
    """Load station CSV files (see `read_station_files`) into the `raw` table as string columns."""
    raw = parse_station_files(read_station_files(spark, source, packed=packed))
    return publish_report(
        spark, output, "load", {"rows": write_counted(raw, f"{output}/raw")}
    )


def load_deliveries(spark: SparkSession, sources: Sequence[str], output: str) -> Report:
    """Load standalone CSV files and archives from multiple sources into one `raw` table.

    Each source is a folder, glob or file path. Files matched by several sources are read once.
    Only the archive members that `extract` would write are read, and they are not deduplicated
    against standalone files. Each row has a `source_path` relative to the sources' common parent
    folder, plus a `member_path` if it came from an archive. Corrupt archives go to `damaged`.
    """
    with scratch_scope(spark):
        files = list_files(spark, sources, (CSV_SUFFIX, *ARCHIVE_SUFFIXES))
        file_name = col("file_name")
        is_csv = col("file_name").endswith(CSV_SUFFIX)
        archives = files.where(~is_csv).withColumnRenamed("file_name", "archive_name")
        members, corrupt_archives = index_archives(archives)
        csv_contents = read_latest_members(archives, members).unionByName(
            read_csv_files(files.where(is_csv)), allowMissingColumns=True
        )
        raw = parse_station_files(csv_contents).select(
            coalesce("archive_name", file_name).alias("source_path"),
            when(isnotnull("archive_name"), file_name).alias("member_path"),
            *RAW_COLUMNS,
        )
        counts = write_tables(output, {"raw": raw, "damaged": corrupt_archives})
    report = {"rows": counts["raw"], "damaged_archives": counts["damaged"]}
    return publish_report(spark, output, "load", report)


def audit_files(
    spark: SparkSession, source: str, output: str, *, packed: bool = False
) -> Report:
    """Check the headers and line lengths of station CSV files, and write `header_audit`."""
    with scratch_scope(spark):
        audit = audit_headers(read_station_files(spark, source, packed=packed))
        n_files = write_counted(audit, f"{output}/header_audit")
    return publish_report(spark, output, "audit", {"files": n_files})
