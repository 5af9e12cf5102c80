"""Queries over delivered archives and station files."""

from pyspark.sql import DataFrame, SparkSession

from stationcast.plans import ingest, prepare, workflows
from stationcast.queries.dataset import get_table_path, table
from stationcast.schema import LABEL, STATION, TIME
from stationcast.sources.archives import build_archive_inventory
from stationcast.sources.folders import split_large_files
from stationcast.sources.scratch import allocate_scratch_folder
from stationcast.sources.station_csv import audit_headers
from stationcast.sources.tables import read_table


def extract_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all archives into one folder and return each file's origin, size and checksum."""
    output = allocate_scratch_folder(spark, "extract")
    ingest.extract(
        spark, get_table_path(data_dir, "station_archives"), output, packed=True
    )
    return read_table(spark, f"{output}/manifest")


def archive_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each archive is corrupt, its CSV members, and how many are current."""
    return build_archive_inventory(table(spark, data_dir, "station_archives"))


def load_station_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all station files into one table of string columns, using each file's own header."""
    output = allocate_scratch_folder(spark, "load")
    ingest.load(spark, get_table_path(data_dir, "station_files"), output, packed=True)
    return read_table(spark, f"{output}/raw")


def csv_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each station file for missing columns, ragged rows and an unusual column layout."""
    return audit_headers(split_large_files(table(spark, data_dir, "station_files")))


def clean_station_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the station files and return the resulting feature table."""
    output = allocate_scratch_folder(spark, "clean-files")
    prepare.clean_files(
        spark, get_table_path(data_dir, "station_files"), output, packed=True
    )
    return prepare.read_features(spark, output)


def archives_to_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract, clean and split the archived reports, and return the train and test rows."""
    output = allocate_scratch_folder(spark, "delivery")
    workflows.prepare_delivery(
        spark, get_table_path(data_dir, "station_archives"), output, packed=True
    )
    return prepare.read_splits(spark, output).select(
        STATION, TIME, "split_name", "dt_min", LABEL, "tmp_lag1", "time_speed", "time_a"
    )
