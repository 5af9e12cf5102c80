"""Streaming jobs that compute features and predictions from incoming reports."""

from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stationcast.ml.fitting import load_model, predict
from stationcast.operators.cleaning import clean_parsed_reports, to_features, to_numbers
from stationcast.operators.inputs import is_usable, filter_usable_rows
from stationcast.operators.rates import (
    HAS_RATES,
    temperature_readings,
    temperature_series,
    with_rates,
)
from stationcast.operators.timetable import build_time_index
from stationcast.schema import (
    FEATURE_SCHEMA,
    LABEL,
    OBSERVATION_SCHEMA,
    PREDICTION,
    STATION,
    TIME,
)
from stationcast.streaming.feeds import StreamOptions, read_parquet_stream, start
from stationcast.streaming.settling import DerivedTableSpec
from stationcast.streaming.sinks import append_batch

# A stream never sees the full gap distribution, so use a fixed threshold instead of a quantile.
LIVE_GAP_LIMIT_MINUTES = 180

RATE_COLUMNS = (STATION, TIME, LABEL, "tmp_lag1", "dt_min", "time_speed", "time_a")
RATES_SCHEMA = (
    "station string, date_ts timestamp, tmp double, tmp_lag1 double, dt_min double, "
    "time_speed double, time_a double"
)
PREDICTIONS_SCHEMA = "station string, date_ts timestamp, tmp double, prediction double"
LIVE_PREDICTIONS_SCHEMA = (
    "station string, date_ts timestamp, tmp double, tmp_lag1 double, prediction double"
)


def _derive_rates(readings: DataFrame) -> DataFrame:
    return (
        with_rates(temperature_series(readings))
        .rows.where(HAS_RATES)
        .select(*RATE_COLUMNS)
    )


def compute_rates(
    spark: SparkSession,
    source: str,
    output: str,
    options: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Maintain each station's temperature lag and rates in `rates`. Late reports go to `late`."""
    process_batch = DerivedTableSpec(
        output, options, "rates", temperature_readings, _derive_rates
    ).take
    return start(
        read_parquet_stream(spark, source, OBSERVATION_SCHEMA, options),
        output,
        process_batch,
        options,
    )


def _derive_predictions(
    model: PipelineModel, longest_gap: float, numbers: DataFrame
) -> DataFrame:
    features = to_features(
        clean_parsed_reports(numbers, build_time_index(numbers), longest_gap)
    )
    predictions = predict(model, filter_usable_rows(features))
    return predictions.select(STATION, TIME, LABEL, "tmp_lag1", PREDICTION)


def predict_from_feed(
    spark: SparkSession,
    model_source: str,
    source: str,
    output: str,
    options: StreamOptions = StreamOptions(),
    max_gap_minutes: float = LIVE_GAP_LIMIT_MINUTES,
) -> StreamingQuery:
    """Clean incoming raw reports, score them with a saved model and update `predictions`.

    Cleaning matches the batch job, except that it skips the sparse-station filter and uses
    `max_gap_minutes` as the gap threshold. Late reports go to `late`.
    """
    derive = partial(_derive_predictions, load_model(model_source), max_gap_minutes)
    process_batch = DerivedTableSpec(
        output, options, "predictions", to_numbers, derive
    ).take
    return start(
        read_parquet_stream(spark, source, OBSERVATION_SCHEMA, options),
        output,
        process_batch,
        options,
    )


def score_features(
    spark: SparkSession,
    model_source: str,
    source: str,
    output: str,
    options: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Score incoming feature rows with a saved model and append the results to `predictions`.

    Rows that cannot be scored are appended to `unusable`.
    """
    model = load_model(model_source)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        predictions = predict(model, filter_usable_rows(batch_df)).select(
            STATION, TIME, LABEL, PREDICTION
        )
        append_batch(predictions, f"{output}/predictions", batch_id)
        append_batch(batch_df.where(~is_usable()), f"{output}/unusable", batch_id)

    return start(
        read_parquet_stream(spark, source, FEATURE_SCHEMA, options),
        output,
        process_batch,
        options,
    )
