"""Forecast a station's temperature a given number of hours ahead from a single report."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    isnotnull,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from stationcast.concurrency import run_actions_concurrently
from stationcast.functions.metrics import error_metrics
from stationcast.functions.times import MICROS_PER_HOUR
from stationcast.ml.catalog import get_tuned_spec
from stationcast.ml.fitting import fit_model, predict, save_model
from stationcast.operators.inputs import filter_usable_rows
from stationcast.plans.reporting import Report, publish_report
from stationcast.schema import (
    FEATURE_COLUMNS,
    LABEL,
    MODEL_INPUTS,
    PREDICTION,
    STATION,
    TIME,
)
from stationcast.sources.scratch import materialize_with_metrics, scratch_scope
from stationcast.sources.tables import read_table, write_table

DEFAULT_HORIZONS = (1, 6, 24)

# The report's own temperature is known when the forecast is made, so it is an input here.
FORECAST_INPUTS = (LABEL, *MODEL_INPUTS)

EMPTY_METRICS = {"n_rows": 0, "rmse": None, "mae": None, "mape": None, "r2": None}


def _hours_later(hours: int) -> Column:
    return timestamp_micros(unix_micros(TIME) + hours * MICROS_PER_HOUR)


def _target_column_name(hours: int) -> str:
    return f"actual_{hours}h"


def with_forecast_targets(features: DataFrame, horizons: Sequence[int]) -> DataFrame:
    """Return usable rows with `actual_<hours>h`, the station's temperature exactly `hours` later.

    Each temperature is shifted back to its forecast origin times, so the wide feature rows are
    joined once for all horizons, on join keys that high-volume stations cannot skew.
    """
    origins = [
        struct(_hours_later(-h).alias(TIME), lit(h).alias("hours")) for h in horizons
    ]
    shifted_labels = features.select(STATION, LABEL, inline(array(*origins)))
    targets = shifted_labels.groupBy(STATION, TIME).agg(
        *[
            F.max(when(col("hours") == h, col(LABEL))).alias(_target_column_name(h))
            for h in horizons
        ]
    )
    return filter_usable_rows(features).join(targets, [STATION, TIME], "left")


def forecast(
    spark: SparkSession,
    train_source: str,
    test_source: str,
    output: str,
    horizons: Sequence[int] = DEFAULT_HORIZONS,
    model_name: str = "elastic",
) -> Report:
    """Fit one model per horizon (in hours) and write its test predictions alongside the actuals.

    Writes `models/<hours>h` and `forecasts`. A horizon with no labeled training rows gets null
    predictions and no new model. The report has each horizon's training row count and test metrics.
    """
    horizons, spec = sorted(set(horizons)), get_tuned_spec(model_name)
    if not horizons or horizons[0] < 1:
        raise ValueError(f"horizons must be positive numbers of hours, got {horizons}")

    def load_with_targets(source: str) -> tuple[DataFrame, dict[str, int]]:
        df = with_forecast_targets(read_table(spark, source, FEATURE_COLUMNS), horizons)
        counts = {name: count(name) for name in map(_target_column_name, horizons)}
        return materialize_with_metrics(df, "outcomes", **counts)

    def fit_and_predict(hours: int) -> DataFrame:
        target_col = _target_column_name(hours)
        predictions = test.withColumn(PREDICTION, lit(None).cast("double"))
        if n_train[target_col]:
            labeled_train = train.where(isnotnull(target_col))
            model = fit_model(
                labeled_train,
                spec,
                FORECAST_INPUTS,
                n_train[target_col],
                label=target_col,
            )
            save_model(model, f"{output}/models/{hours}h")
            predictions = predict(model, test)
        return predictions.select(
            STATION,
            TIME,
            lit(hours).alias("horizon_hours"),
            _hours_later(hours).alias("target_ts"),
            col(target_col).alias("actual"),
            lit(n_train[target_col]).cast("long").alias("n_train"),
            PREDICTION,
        )

    with scratch_scope(spark):
        load_actions = [
            partial(load_with_targets, source) for source in (train_source, test_source)
        ]
        (train, n_train), (test, _) = run_actions_concurrently(spark, load_actions)
        horizon_forecasts = run_actions_concurrently(
            spark, [partial(fit_and_predict, hours) for hours in horizons]
        )
        forecasts = write_table(
            reduce(DataFrame.unionByName, horizon_forecasts), f"{output}/forecasts"
        )

    metrics_struct = struct(*error_metrics(col("actual"), col(PREDICTION)))
    test_metrics = (
        forecasts.dropna(subset=["actual", PREDICTION])
        .groupBy("horizon_hours")
        .agg(metrics_struct)
    )
    metrics_by_horizon = {
        hours: metrics.asDict() for hours, metrics in test_metrics.collect()
    }
    report = {
        f"{hours}h": {
            "n_train": n_train[_target_column_name(hours)],
            "test": metrics_by_horizon.get(hours, EMPTY_METRICS),
        }
        for hours in horizons
    }
    return publish_report(spark, output, "forecast", report)
