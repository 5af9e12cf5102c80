"""Materialization helpers for operators whose intermediate data would not all fit on disk at once."""

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from stationcast.sources.scratch import (
    materialize,
    allocate_scratch_folder,
    scratch_scope,
)
from stationcast.sources.tables import write_table

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
TABLE_CODEC = "spark.sql.parquet.compression.codec"


@contextmanager
def _temporary_conf(
    spark: SparkSession, name: str, value: str | bool
) -> Iterator[None]:
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete shuffle files after each write in this context, without waiting for garbage collection."""
    return _temporary_conf(spark, SHUFFLE_CLEANUP, True)


def high_compression(spark: SparkSession) -> AbstractContextManager[None]:
    """Use zstd for Parquet writes in this context, trading some write speed for smaller files."""
    return _temporary_conf(spark, TABLE_CODEC, "zstd")


def store(df: DataFrame, label: str) -> DataFrame:
    """Materialize `df` in the shared checkpoint folder so that it survives executor loss."""
    with eager_shuffle_cleanup(df.sparkSession):
        return materialize(df, label)


def materialize_with_count(df: DataFrame, label: str) -> tuple[DataFrame, int]:
    """Materialize `df` using `store` and return it with its row count."""
    materialized = store(df, label)
    return materialized, materialized.count()


def materialize_with_cleanup(
    spark: SparkSession, label: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `compute`, then delete the intermediate tables it created."""
    with scratch_scope(spark), eager_shuffle_cleanup(spark):
        return write_table(compute(), allocate_scratch_folder(spark, label))
