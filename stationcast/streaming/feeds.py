"""Helpers for reading directories as streams and processing them with `foreachBatch`."""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, count, isnotnull, lit, pmod, xxhash64
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from stationcast.functions.times import period_start
from stationcast.schema import STATION, TIME
from stationcast.sources.files import hadoop_path, create_folder
from stationcast.sources.folders import list_files
from stationcast.sources.scratch import materialize_with_metrics, scratch_scope
from stationcast.sources.tables import read_with_schema
from stationcast.sources.task_io import CSV_SUFFIX

ARRIVAL_SCHEMA = "folder string, file_name string, size bigint"

# By default Spark ignores files over a week older than the newest one, which would skip
# backfills that preserve their modification times.
MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class StreamOptions:
    """Trigger and output partitioning options for a streaming job.

    Attributes:
        every: trigger interval, such as '1 minute'. If None, the stream processes all available
            data and stops.
        files_per_batch: maximum number of files per micro-batch; None means no limit.
        period: 'day', 'week' or 'month'. Merge targets are partitioned by `cell`, a key that
            combines the period and the station bucket.
        station_buckets: number of station hash buckets. A batch reads and rewrites only the
            partitions it has rows for, so use short periods and many buckets for high-volume
            feeds. Neither setting may change for an existing output directory.
    """

    every: str | None = None
    files_per_batch: int | None = None
    period: str = "week"
    station_buckets: int = 8

    def bucket(self) -> Column:
        """Return the station's hash bucket as a string."""
        return pmod(xxhash64(STATION), lit(self.station_buckets)).cast("string")

    def period_of(self, time_col: str = TIME) -> Column:
        """Return the start date of the period containing `time_col`, as a string."""
        return period_start(col(time_col), self.period)

    def cell(self, period: Column | None = None) -> Column:
        """Return the partition key `<period>_<bucket>`, such as `2024-01-01_3`.

        `period` defaults to the period containing the row's timestamp.
        """
        return concat_ws(
            "_", self.period_of() if period is None else period, self.bucket()
        )


def _build_stream_reader(
    spark: SparkSession, schema: str, options: StreamOptions
) -> DataStreamReader:
    reader = spark.readStream.schema(schema).option("maxFileAge", MAX_FILE_AGE)
    if options.files_per_batch is None:
        return reader
    return reader.option("maxFilesPerTrigger", options.files_per_batch)


def read_parquet_stream(
    spark: SparkSession, source: str, schema: str, options: StreamOptions
) -> DataFrame:
    """Read `source`, a Parquet directory or a single Parquet file, as a stream."""
    filesystem, path = hadoop_path(spark, source)
    if filesystem.isFile(path):
        # The file source only accepts directories and glob patterns.
        source = f"{path.getParent().toString()}/{{{path.getName()}}}"
    return _build_stream_reader(spark, schema, options).parquet(source)


def start(
    stream_df: DataFrame,
    output: str,
    process_batch: Callable[[DataFrame, int], None],
    options: StreamOptions,
    mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls `process_batch` with each micro-batch and its ID.

    Progress is checkpointed to `<output>/_checkpoint`. On restart, the last uncommitted batch is
    replayed with the same rows and ID.
    """

    def process_in_scratch_scope(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            process_batch(batch_df, batch_id)

    trigger = (
        {"processingTime": options.every} if options.every else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode(mode)
        .foreachBatch(process_in_scratch_scope)
        .trigger(**trigger)
    )
    return writer.option("checkpointLocation", f"{output}/_checkpoint").start()


def _register_new_files(
    spark: SparkSession, source: str, manifest_path: str, options: StreamOptions
) -> None:
    """Append new CSV files at `source` to the manifest, at most one batch per manifest file."""
    manifest = read_with_schema(spark, manifest_path, ARRIVAL_SCHEMA)
    with scratch_scope(spark):
        source_files = list_files(spark, source, CSV_SUFFIX).select(manifest.columns)
        unregistered = source_files.join(manifest, "file_name", "left_anti")
        new_files, metrics = materialize_with_metrics(
            unregistered, "arrivals", n_files=count("*")
        )
        if metrics["n_files"]:
            writer = new_files.write.option(
                "maxRecordsPerFile", options.files_per_batch or 0
            )
            writer.parquet(manifest_path, mode="append")


def watch_csv_files(
    spark: SparkSession,
    source: str,
    output: str,
    process_batch: Callable[[DataFrame, int], None],
    options: StreamOptions,
) -> StreamingQuery:
    """Like `start`, but each batch lists new CSV files at `source`, once per file name.

    Spark's file source skips names that start with `_` or `.`, so files are discovered as in the
    batch jobs and recorded in a manifest, `<output>/_arrivals`, which the stream reads. A file
    must be fully written before it is given its `.csv` name.
    """
    manifest_path = f"{output}/_arrivals"
    create_folder(spark, manifest_path)
    _register_new_files(spark, source, manifest_path, options)
    manifest_options = replace(options, files_per_batch=options.files_per_batch and 1)
    manifest_stream = read_parquet_stream(
        spark, manifest_path, ARRIVAL_SCHEMA, manifest_options
    )
    if not options.every:
        return start(manifest_stream, output, process_batch, options)

    def process_and_poll(batch_df: DataFrame, batch_id: int) -> None:
        process_batch(batch_df.where(isnotnull("file_name")), batch_id)
        _register_new_files(batch_df.sparkSession, source, manifest_path, options)

    # One heartbeat row per trigger forces a batch, so polling continues when no files arrive.
    heartbeats = spark.readStream.format("rate-micro-batch").load(
        rowsPerBatch=1, numPartitions=1
    )
    polling_stream = manifest_stream.unionByName(
        heartbeats.select(), allowMissingColumns=True
    )
    return start(polling_stream, output, process_and_poll, options)
