"""Streaming jobs that ingest files and reports. Rows are never dropped for arriving late."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from stationcast.concurrency import run_actions_concurrently
from stationcast.functions.fields import FIELDS, MEASURES
from stationcast.functions.logic import all_present
from stationcast.functions.text import prevent_filter_pushdown
from stationcast.operators.decoding import (
    latest_report_per_time,
    decode,
    filter_keyed_reports,
    parse_report_time,
    with_report_time,
)
from stationcast.operators.joins import broadcast_if_small
from stationcast.schema import OBSERVATION_SCHEMA, STATION, STATION_FILE_SCHEMA, TIME
from stationcast.sources.folders import split_large_files, read_csv_files
from stationcast.sources.station_csv import parse_station_files
from stationcast.sources.tables import read_partitions, write_table
from stationcast.streaming.feeds import (
    StreamOptions,
    read_parquet_stream,
    start,
    watch_csv_files,
)
from stationcast.streaming.sinks import (
    PARTITION_COLUMN,
    StateTable,
    append_batch,
    append_unseen,
    merge_batch,
    stage_batch,
)

CURRENT_MEASURES = ("tmp", "dew", "slp")

STATION_TOTALS_SCHEMA = "station string, n_files bigint, n_rows bigint, first_ts timestamp, last_ts timestamp"
DECODED_SCHEMA = "obs_id bigint, station string, date_ts timestamp, " + ", ".join(
    f"{name} double" for name in FIELDS
)
CURRENT_SCHEMA = (
    "station string, date_ts timestamp, obs_id bigint, received_at timestamp, "
    "tmp double, dew double, slp double"
)


def _aggregate_station_totals(raw_reports: DataFrame, state: StateTable) -> DataFrame:
    file_totals = (
        with_report_time(raw_reports)
        .groupBy(STATION, "file_name")
        .agg(
            lit(1).cast("long").alias("n_files"),
            count("*").alias("n_rows"),
            F.min(TIME).alias("first_ts"),
            F.max(TIME).alias("last_ts"),
        )
    )
    by_station = state.with_previous(file_totals.drop("file_name")).groupBy(STATION)
    return by_station.agg(
        F.sum("n_files").alias("n_files"),
        F.sum("n_rows").alias("n_rows"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    )


def load_files(
    spark: SparkSession,
    source: str,
    output: str,
    options: StreamOptions = StreamOptions(),
    *,
    packed: bool = False,
) -> StreamingQuery:
    """Append incoming station files to `raw` and maintain per-station totals in `stations`.

    `source` is a directory or glob of CSV files or, if `packed`, a directory of Parquet files
    containing the CSV file names and contents.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        files = split_large_files(batch_df) if packed else read_csv_files(batch_df)
        raw_reports = append_batch(
            parse_station_files(files), f"{output}/raw", batch_id
        )
        state = StateTable(batch_df.sparkSession, output, batch_id)
        write_table(
            state.save(_aggregate_station_totals(raw_reports, state)),
            f"{output}/stations",
        )

    if not packed:
        return watch_csv_files(spark, source, output, process_batch, options)
    return start(
        read_parquet_stream(spark, source, STATION_FILE_SCHEMA, options),
        output,
        process_batch,
        options,
    )


def decode_reports(
    spark: SparkSession,
    source: str,
    output: str,
    options: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Append complete reports with a station and timestamp to `decoded`, deduplicated by `obs_id`.

    All other rows are appended to `quarantine` unchanged.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Decoding overwrites raw columns, so keep the original row in a struct for quarantine.
        reports = batch_df.withColumns(
            {"raw": struct("*"), TIME: prevent_filter_pushdown(parse_report_time())}
        )
        raw_if_invalid = when(~all_present([STATION, TIME, *MEASURES]), col("raw"))
        decoded = decode(reports).select(
            "obs_id", STATION, TIME, *FIELDS, raw_if_invalid.alias("raw")
        )
        staged = stage_batch(decoded, options.cell())
        valid_batch = replace(staged, rows=staged.rows.where(isnull("raw")).drop("raw"))
        invalid_rows = staged.rows.where(isnotnull("raw")).select("raw.*")
        writes = [
            partial(
                append_unseen, valid_batch, ["obs_id"], f"{output}/decoded", batch_id
            ),
            partial(append_batch, invalid_rows, f"{output}/quarantine", batch_id),
        ]
        run_actions_concurrently(batch_df.sparkSession, writes)

    return start(
        read_parquet_stream(spark, source, OBSERVATION_SCHEMA, options),
        output,
        process_batch,
        options,
    )


def keep_current_reports(
    spark: SparkSession,
    source: str,
    output: str,
    options: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Upsert the most recently received report for each station and timestamp into `current`.

    A correction replaces the entire earlier report. The latest report is determined only by
    `received_at` and `obs_id`, regardless of processing order.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        def merge_reports() -> tuple[DataFrame, list[str]]:
            decoded = decode(filter_keyed_reports(batch_df), CURRENT_MEASURES)
            reports = decoded.select(
                STATION, TIME, "obs_id", "received_at", *CURRENT_MEASURES
            )
            staged = stage_batch(reports, options.cell())
            table = f"{output}/current"
            schema = staged.rows.schema
            existing = read_partitions(
                batch_df.sparkSession, table, schema, PARTITION_COLUMN, staged.cells
            )
            batch_keys = broadcast_if_small(
                staged.rows.select(STATION, TIME).distinct(), staged.n_rows
            )
            matched = existing.join(batch_keys, [STATION, TIME], "left_semi")
            latest = latest_report_per_time(staged.rows.unionByName(matched))
            unchanged = existing.join(batch_keys, [STATION, TIME], "left_anti")
            return latest.unionByName(unchanged), staged.cells

        merge_batch(batch_df.sparkSession, output, "current", batch_id, merge_reports)

    return start(
        read_parquet_stream(spark, source, OBSERVATION_SCHEMA, options),
        output,
        process_batch,
        options,
    )
