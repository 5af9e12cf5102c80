"""Paths and readers for the tables in a data folder, each stored as `<name>.parquet`.

observations       raw reports as strings, with `obs_id` and `received_at`
station_files      `file_name` and `csv_text` of station CSV files
station_archives   `archive_name` and `archive_bytes` of delivered archives
clean_features     a feature table before the train/test split
train_features     the training split (earlier rows) of a feature table
test_features      the test split (later rows)
past_predictions   a log of predictions by model and split
"""

from pyspark.sql import DataFrame, SparkSession

from stationcast.operators.inputs import filter_usable_rows
from stationcast.sources.tables import read_table


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of the table `name`."""
    return f"{data_dir}/{name}.parquet"


def get_split_paths(data_dir: str) -> tuple[str, str]:
    """Return the paths of the train and test tables."""
    return get_table_path(data_dir, "train_features"), get_table_path(
        data_dir, "test_features"
    )


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table `name` from `data_dir`."""
    return read_table(spark, get_table_path(data_dir, name))


def read_usable_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training rows that models can use."""
    return filter_usable_rows(table(spark, data_dir, "train_features"))


def read_usable_splits(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the training and test rows that models can use."""
    return read_usable_train(spark, data_dir), filter_usable_rows(
        table(spark, data_dir, "test_features")
    )
