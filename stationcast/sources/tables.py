"""Readers and writers for Parquet tables and their partitions."""

from collections.abc import Iterable, Mapping, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import collect_set, concat, count, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stationcast.concurrency import run_actions_concurrently
from stationcast.schema import require_columns, normalize_column_names
from stationcast.sources.files import exists


def _with_utc_timestamps(rows: DataFrame) -> DataFrame:
    """Interpret naive timestamps, as written by pandas, as UTC regardless of session time zone."""
    ntz_columns = [name for name, dtype in rows.dtypes if dtype == "timestamp_ntz"]
    utc_exprs = {name: concat(name, lit("Z")).cast("timestamp") for name in ntz_columns}
    return rows.withColumns(utc_exprs) if utc_exprs else rows


def read_table(
    spark: SparkSession, location: str, required_columns: Iterable[str] = ()
) -> DataFrame:
    """Read a Parquet table, failing fast if any of `required_columns` is missing."""
    df = normalize_column_names(spark.read.parquet(location))
    return _with_utc_timestamps(require_columns(df, required_columns))


def read_with_schema(spark: SparkSession, location: str, schema_ddl: str) -> DataFrame:
    """Read only the columns in `schema_ddl`, dropping any additional partition columns."""
    schema = StructType.fromDDL(schema_ddl)
    return spark.read.schema(schema).parquet(location).select(*schema.names)


def write_table(
    rows: DataFrame, location: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write `rows` as Parquet, overwriting any existing table, and return the written table."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.parquet(location, partitionBy=list(partition_by) or None)
    return rows.sparkSession.read.schema(rows.schema).parquet(location)


def write_counted(rows: DataFrame, location: str) -> int:
    """Write `rows` with `write_table` and return the row count observed during the write."""
    observation = Observation()
    write_table(rows.observe(observation, count("*").alias("n_rows")), location)
    return observation.get["n_rows"]


def write_tables(output_dir: str, tables: Mapping[str, DataFrame]) -> dict[str, int]:
    """Write the tables concurrently to `<output_dir>/<name>` and return their row counts."""
    spark = next(iter(tables.values())).sparkSession
    write_actions = [
        partial(write_counted, df, f"{output_dir}/{name}")
        for name, df in tables.items()
    ]
    return dict(
        zip(tables, run_actions_concurrently(spark, write_actions), strict=True)
    )


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame, e.g. of scores or coefficients, without using a Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(schema))
    return spark.createDataFrame(arrow_table, schema).coalesce(1)


def read_partitions(
    spark: SparkSession,
    location: str,
    schema: StructType,
    column: str,
    values: Iterable[str],
) -> DataFrame:
    """Read the given partitions without listing other folders. Missing partitions are skipped."""
    partition_paths = [f"{location}/{column}={value}" for value in values]
    existing_paths = [path for path in partition_paths if exists(spark, path)]
    reader = spark.read.schema(schema)
    if existing_paths:
        reader = reader.option("basePath", location)
    return reader.parquet(*existing_paths)


def replace_partitions(
    rows: DataFrame, location: str, column: str, values: Iterable[str]
) -> None:
    """Overwrite the given partitions with `rows`, leaving all other partitions untouched."""
    observation = Observation()
    observed_df = rows.observe(observation, collect_set(column).alias("seen"))
    writer = observed_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(location, partitionBy=column)
    # Dynamic overwrite only replaces partitions that receive rows, so truncate the rest.
    for stale_value in set(values) - set(observation.get["seen"]):
        write_table(rows.drop(column).limit(0), f"{location}/{column}={stale_value}")
