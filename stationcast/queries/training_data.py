"""Queries that split, index, profile and scale feature tables for training."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stationcast.operators import inputs
from stationcast.operators.folds import PrefixFolds
from stationcast.operators.ordering import (
    ROW_INDEX,
    IndexedRows,
    take_first_rows,
    add_row_index,
)
from stationcast.operators.sampling import sample_every_nth, fraction_to_stride
from stationcast.operators.splitting import SplitRules, union_splits
from stationcast.plans import prepare
from stationcast.queries.dataset import get_table_path, table, read_usable_splits
from stationcast.schema import CHRONOLOGICAL_ORDER, LABEL, MODEL_INPUTS, STATION, TIME
from stationcast.sources.scratch import allocate_scratch_folder
from stationcast.sources.tables import create_small_table

SCALED_COLUMNS = ("split_name", STATION, TIME, LABEL, *MODEL_INPUTS)


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim temperature outliers and assign the remaining rows to train or test by time."""
    output_path = allocate_scratch_folder(spark, "split")
    prepare.split(spark, get_table_path(data_dir, "clean_features"), output_path)
    return prepare.read_splits(spark, output_path).select(
        STATION, TIME, LABEL, "split_name"
    )


def split_with_train_only_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split all rows by time and flag those within trim bounds fitted on the training set only."""
    rules = SplitRules(trim_on_train=True)
    source_path = get_table_path(data_dir, "clean_features")
    report = prepare.split(
        spark, source_path, allocate_scratch_folder(spark, "split"), rules
    )
    split = prepare.split_from_report(report, rules)
    split_cols = [split.split_name().alias("split_name"), split.is_kept().alias("kept")]
    return table(spark, data_dir, "clean_features").select(
        STATION, TIME, LABEL, *split_cols
    )


def approx_trim_and_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the split sizes, approximate trim bounds (1% rank error) and time cutoff."""
    source_path = get_table_path(data_dir, "clean_features")
    report = prepare.split(
        spark,
        source_path,
        allocate_scratch_folder(spark, "split"),
        SplitRules(rank_error=0.01),
    )
    thresholds = (report["lower_bound"], report["upper_bound"], report["cutoff"])
    return create_small_table(
        spark,
        [
            (split_name, n_rows, *thresholds)
            for split_name, n_rows in report["rows"].items()
        ],
        "split_name string, n_rows bigint, "
        "lower_bound double, upper_bound double, cutoff timestamp",
    )


def _read_indexed_train(
    spark: SparkSession, data_dir: str, *columns: str
) -> IndexedRows:
    train_df = table(spark, data_dir, "train_features")
    return add_row_index(train_df.select(STATION, TIME, *columns), CHRONOLOGICAL_ORDER)


def chronological_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training row's chronological index across all stations."""
    return _read_indexed_train(spark, data_dir).rows


def stride_sample(
    spark: SparkSession, data_dir: str, fraction: float = 0.001
) -> DataFrame:
    """Sample every nth training row in chronological order, starting with the earliest."""
    stride = fraction_to_stride(fraction)
    sample_df = sample_every_nth(_read_indexed_train(spark, data_dir, LABEL), stride)
    return sample_df.select(ROW_INDEX, STATION, TIME, LABEL)


def prefix_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the train and validation assignments for four expanding-window folds."""
    assignments_df = PrefixFolds(_read_indexed_train(spark, data_dir)).members()
    return assignments_df.select("fold", STATION, TIME, "side")


def earliest_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic subset: the first 1000 train rows and the first 50 test rows."""

    def read_first_rows(table_name: str, limit: int) -> DataFrame:
        df = table(spark, data_dir, table_name).select(STATION, TIME, LABEL)
        return take_first_rows(df, CHRONOLOGICAL_ORDER, limit).select(
            ROW_INDEX, STATION, TIME, LABEL
        )

    return union_splits(
        read_first_rows("train_features", 1000), read_first_rows("test_features", 50)
    )


def numeric_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for each numeric training column except label and time."""
    train_df = inputs.with_numeric_elevation(table(spark, data_dir, "train_features"))
    return inputs.describe_features(
        train_df, inputs.get_numeric_columns(train_df, exclude=(LABEL, TIME))
    )


def minmax_scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale the train and test features using their training range."""
    train_df, test_df = read_usable_splits(spark, data_dir)
    scaled_df = inputs.scale_inputs(
        train_df, test_df, inputs.min_max, describe=inputs.describe_ranges
    )
    return scaled_df.select(*SCALED_COLUMNS)


def standard_scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the train and test features using their training mean and standard deviation."""
    train_df, test_df = read_usable_splits(spark, data_dir)
    return inputs.scale_inputs(train_df, test_df, inputs.standard).select(
        *SCALED_COLUMNS
    )


def feature_range_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's drift between the training and test periods."""
    return inputs.compute_range_drift(*read_usable_splits(spark, data_dir))


def label_leak_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each feature table's label can be reconstructed from the model inputs."""
    audit_dfs = (
        inputs.audit_label_leakage(table(spark, data_dir, table_name)).select(
            lit(table_name).alias("source_table"), "*"
        )
        for table_name in ("clean_features", "train_features", "test_features")
    )
    return reduce(DataFrame.unionByName, audit_dfs)
