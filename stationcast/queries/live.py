"""Queries that run each stream over all input in a data directory and return its output table."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stationcast.plans import models
from stationcast.queries.dataset import get_table_path
from stationcast.sources.files import create_folder
from stationcast.sources.scratch import allocate_scratch_folder
from stationcast.sources.tables import read_with_schema
from stationcast.streaming import features, ingest, monitors
from stationcast.streaming.feeds import StreamOptions

StreamStarter = Callable[[str, StreamOptions], StreamingQuery]

# A backfill loads a full year at once, so coarse partitions reduce the file count at no extra cost.
BACKFILL_OPTIONS = StreamOptions(period="month", station_buckets=1)


def _run_stream_to_completion(
    spark: SparkSession, start: StreamStarter, table: str, schema: str
) -> DataFrame:
    output = allocate_scratch_folder(spark, f"stream-{table}")
    start(output, BACKFILL_OPTIONS).awaitTermination()
    create_folder(spark, f"{output}/{table}")
    return read_with_schema(spark, f"{output}/{table}", schema)


def _fit_and_save_linear_model(spark: SparkSession, data_dir: str) -> str:
    output = allocate_scratch_folder(spark, "fit")
    models.fit(spark, "elastic", get_table_path(data_dir, "train_features"), output)
    return f"{output}/model"


def stream_station_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream station files and return each station's file count, row count and time range."""
    start = partial(
        ingest.load_files, spark, get_table_path(data_dir, "station_files"), packed=True
    )
    return _run_stream_to_completion(
        spark, start, "stations", ingest.STATION_TOTALS_SCHEMA
    )


def stream_decode_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode and deduplicate the feed, keeping only complete reports."""
    start = partial(
        ingest.decode_reports, spark, get_table_path(data_dir, "observations")
    )
    return _run_stream_to_completion(spark, start, "decoded", ingest.DECODED_SCHEMA)


def stream_latest_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest report per station and timestamp, with corrections applied."""
    start = partial(
        ingest.keep_current_reports, spark, get_table_path(data_dir, "observations")
    )
    return _run_stream_to_completion(spark, start, "current", ingest.CURRENT_SCHEMA)


def stream_daily_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, complete, sentinel-valued and late reports per observation day."""
    start = partial(
        monitors.watch_quality, spark, get_table_path(data_dir, "observations")
    )
    return _run_stream_to_completion(
        spark, start, "daily_quality", monitors.DAILY_QUALITY_SCHEMA
    )


def stream_reporting_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each station's reports into runs, splitting on gaps longer than three hours."""
    start = partial(
        monitors.track_runs, spark, get_table_path(data_dir, "observations")
    )
    return _run_stream_to_completion(spark, start, "runs", monitors.RUNS_SCHEMA)


def stream_error_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's error metrics over seven-day sliding windows of the prediction log."""
    start = partial(
        monitors.watch_errors, spark, get_table_path(data_dir, "past_predictions")
    )
    return _run_stream_to_completion(spark, start, "errors", monitors.ERRORS_SCHEMA)


def stream_rate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute temperature lag and rate features from reports that arrive within a day."""
    start = partial(
        features.compute_rates, spark, get_table_path(data_dir, "observations")
    )
    return _run_stream_to_completion(spark, start, "rates", features.RATES_SCHEMA)


def stream_score_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score a stream of test feature rows with a saved linear model."""
    model_path = _fit_and_save_linear_model(spark, data_dir)
    start = partial(
        features.score_features,
        spark,
        model_path,
        get_table_path(data_dir, "test_features"),
    )
    return _run_stream_to_completion(
        spark, start, "predictions", features.PREDICTIONS_SCHEMA
    )


def stream_raw_to_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use a saved linear model to score raw reports that arrive within a day."""
    model_path = _fit_and_save_linear_model(spark, data_dir)
    start = partial(
        features.predict_from_feed,
        spark,
        model_path,
        get_table_path(data_dir, "observations"),
    )
    return _run_stream_to_completion(
        spark, start, "predictions", features.LIVE_PREDICTIONS_SCHEMA
    )
