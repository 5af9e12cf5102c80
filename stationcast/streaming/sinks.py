"""Idempotent sinks for plain Parquet tables: replaying a batch produces the same table."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, collect_set, count, lit
from pyspark.sql.types import LongType, StructField, StructType

from stationcast.operators.joins import broadcast_if_small, selective_join
from stationcast.sources.files import read_json, write_json
from stationcast.sources.scratch import materialize_with_metrics
from stationcast.sources.tables import read_partitions, replace_partitions, write_table

BATCH = "batch"
PARTITION_COLUMN = "cell"


@dataclass(frozen=True)
class StagedBatch:
    """A materialized micro-batch and its partition metadata.

    Attributes:
        rows: the batch's rows, including the `cell` partition column.
        cells: the distinct partition keys in the batch.
        n_rows: an upper bound on the row count.
    """

    rows: DataFrame
    cells: Sequence[str]
    n_rows: int


def stage_batch(rows: DataFrame, partition_key: Column) -> StagedBatch:
    """Materialize `rows` with their partition key, collecting the distinct keys and row count.

    The keys are safe to collect because their number is bounded by calendar periods and buckets.
    """
    metric_exprs = {"cells": collect_set(PARTITION_COLUMN), "n_rows": count("*")}
    staged_df, metrics = materialize_with_metrics(
        rows.withColumn(PARTITION_COLUMN, partition_key), "arrivals", **metric_exprs
    )
    return StagedBatch(staged_df, **metrics)


def append_batch(rows: DataFrame, table: str, batch_id: int) -> DataFrame:
    """Write `rows` to this batch's partition of `table` and return the written rows."""
    return write_table(rows, f"{table}/{BATCH}={batch_id}")


def append_to_cells(rows: DataFrame, table: str, batch_id: int) -> list[str]:
    """Append `rows`, partitioned by `cell` and `batch`, and return the `cell` values written."""
    observation = Observation()
    batch_df = rows.withColumn(BATCH, lit(batch_id)).hint("rebalance", PARTITION_COLUMN)
    writer = batch_df.observe(
        observation, collect_set(PARTITION_COLUMN).alias("cells")
    ).write.mode("overwrite")
    writer.option("partitionOverwriteMode", "dynamic").parquet(
        table, partitionBy=[PARTITION_COLUMN, BATCH]
    )
    return observation.get["cells"]


def read_cells(like: DataFrame, table: str, cells: Sequence[str]) -> DataFrame:
    """Read partitions written by `append_to_cells`, using the schema of `like` plus `batch`."""
    schema = StructType([*like.schema, StructField(BATCH, LongType())])
    return read_partitions(like.sparkSession, table, schema, PARTITION_COLUMN, cells)


def append_unseen(
    arrived: StagedBatch, keys: Sequence[str], table: str, batch_id: int
) -> None:
    """Append rows, deduplicating on `keys` within the batch and against earlier batches.

    Duplicates share a partition, so only keys in the batch's partitions are read, and only those
    also present in the batch are shuffled. Duplicates are detected however late they arrive,
    without unbounded streaming state.
    """
    existing = read_cells(arrived.rows, table, arrived.cells).where(
        col(BATCH) < batch_id
    )
    duplicate_keys = selective_join(
        existing.select(*keys), arrived.rows, keys, arrived.n_rows, "left_semi"
    )
    new_rows = arrived.rows.join(
        broadcast_if_small(duplicate_keys, arrived.n_rows), list(keys), "left_anti"
    )
    append_to_cells(new_rows.dropDuplicates(list(keys)), table, batch_id)


def merge_batch(
    spark: SparkSession,
    output: str,
    table: str,
    batch_id: int,
    merge: Callable[[], tuple[DataFrame, Sequence[str]]],
) -> DataFrame:
    """Overwrite partitions of `<output>/<table>` using the rows and partition keys from `merge`.

    The merged rows are first written to a write-ahead journal, which backs the returned DataFrame.
    A batch interrupted mid-overwrite recovers from the journal, so no existing row is lost or
    merged twice.
    """
    journal_path = f"{output}/_journal/{table}"
    entry = read_json(spark, f"{journal_path}/entry.json")
    if entry is None or entry["batch_id"] != batch_id:
        merged, partitions = merge()
        write_table(merged.hint("rebalance", PARTITION_COLUMN), f"{journal_path}/rows")
        entry = {
            "batch_id": batch_id,
            "cells": list(partitions),
            "schema": merged.schema.toDDL(),
        }
        write_json(spark, f"{journal_path}/entry.json", entry)
    rows = spark.read.schema(entry["schema"]).parquet(f"{journal_path}/rows")
    replace_partitions(rows, f"{output}/{table}", PARTITION_COLUMN, entry["cells"])
    return rows


@dataclass(frozen=True)
class StateTable:
    """State persisted between micro-batches.

    Batches alternate between two directories, so the previous state is intact on replay.
    """

    spark: SparkSession
    output: str
    batch_id: int

    def _folder(self, batch_id: int) -> str:
        return f"{self.output}/_carry/{batch_id % 2}"

    def with_previous(self, rows: DataFrame) -> DataFrame:
        """Union `rows` with the previous batch's state, which must have the same schema."""
        if self.batch_id == 0:
            return rows
        reader = self.spark.read.schema(rows.schema)
        return rows.unionByName(
            reader.parquet(f"{self._folder(self.batch_id - 1)}/rows")
        )

    def save(self, rows: DataFrame) -> DataFrame:
        """Save `rows` as the state for the next batch and return the written rows."""
        return write_table(rows, f"{self._folder(self.batch_id)}/rows")
