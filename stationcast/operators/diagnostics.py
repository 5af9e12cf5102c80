"""Compute error metrics and chart data from a prediction log.

A log has `station`, `date_ts`, `model_name`, `split_name`, `tmp` and `prediction`. All metrics are
computed per model and split, over the rows whose label and prediction are both finite.
Chart data is aggregated so that it can be plotted on a single machine, regardless of log size.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    call_function,
    col,
    count,
    inline,
    lit,
    rint,
    row_number,
    stddev_samp,
    try_divide,
    when,
)

from stationcast.functions import metrics
from stationcast.functions.logic import is_finite
from stationcast.functions.times import utc_date
from stationcast.operators.joins import join_lookup
from stationcast.operators.ordering import ROW_INDEX, add_row_index
from stationcast.operators.quantiles import (
    approx_quantiles,
    percentiles_by_group,
    quantile_by_group,
)
from stationcast.schema import CHRONOLOGICAL_ORDER, LABEL, PREDICTION, STATION, TIME
from stationcast.sources.scratch import materialize

GROUP_KEYS = ("model_name", "split_name")

SUMMARY_PERCENTILES = {
    "p25": 0.25,
    "p50": 0.5,
    "p75": 0.75,
    "p95": 0.95,
    "p99": 0.99,
    "p999": 0.999,
}
TAIL_PROBABILITIES = (0.5, 0.95, 0.99, 0.999)
TAIL_RANK_ERROR = 0.0002
OUTLIER_QUANTILE = 0.99
SERIES_POINTS = 1000
CHART_SAMPLE_ROWS = 10_000


def compute_residuals(log: DataFrame) -> DataFrame:
    """Keep rows with a finite label and prediction, and add `residual` (label - prediction)."""
    label = col(LABEL)
    prediction = col(PREDICTION)
    valid_df = log.where(is_finite(label) & is_finite(prediction))
    return valid_df.withColumn("residual", label - prediction)


def compute_error_metrics(log: DataFrame) -> DataFrame:
    """Compute RMSE, MAE, MAPE and R2. `n_mape` counts the rows with a defined relative error."""
    label = col(LABEL)
    prediction = col(PREDICTION)
    n_rows, *metric_exprs = metrics.error_metrics(label, prediction)
    n_mape = count(metrics.relative_error(label, prediction)).alias("n_mape")
    return (
        compute_residuals(log).groupBy(*GROUP_KEYS).agg(n_rows, n_mape, *metric_exprs)
    )


def summarize_residuals(log: DataFrame) -> DataFrame:
    """Compute the moments, range, and exact quartiles and tail percentiles of the residuals."""
    residuals_df = compute_residuals(log)
    stats_df = residuals_df.groupBy(*GROUP_KEYS).agg(
        count("*").alias("n_rows"),
        avg("residual").alias("mean_residual"),
        stddev_samp("residual").alias("std_residual"),
        F.min("residual").alias("min_residual"),
        F.max("residual").alias("max_residual"),
    )
    percentiles_df = percentiles_by_group(
        residuals_df, "residual", SUMMARY_PERCENTILES, GROUP_KEYS
    )
    *leading_cols, max_col = stats_df.columns
    return stats_df.join(percentiles_df, list(GROUP_KEYS)).select(
        *leading_cols, *SUMMARY_PERCENTILES, max_col
    )


def estimate_residual_tails(
    log: DataFrame, rank_error: float = TAIL_RANK_ERROR
) -> DataFrame:
    """Estimate the residuals' median and tail percentiles in one pass, within `rank_error`."""
    estimates = approx_quantiles("residual", TAIL_PROBABILITIES, rank_error)
    quantiles_df = (
        compute_residuals(log)
        .groupBy(*GROUP_KEYS)
        .agg(
            count("*").alias("n_rows"),
            lit(list(TAIL_PROBABILITIES)).alias("probability"),
            estimates.alias("estimate"),
        )
    )
    exploded_df = quantiles_df.select(
        *GROUP_KEYS, "n_rows", inline(arrays_zip("probability", "estimate"))
    )
    return exploded_df.select(*GROUP_KEYS, "probability", "n_rows", "estimate")


def residual_curve(log: DataFrame, points: int = SERIES_POINTS) -> DataFrame:
    """Downsample time-ordered residuals to at most `points` buckets; min and max preserve spikes."""
    order_cols = [*GROUP_KEYS, *CHRONOLOGICAL_ORDER]
    indexed_df = add_row_index(
        compute_residuals(log).select(*order_cols, "residual"), order_cols
    ).rows
    offsets_df = indexed_df.groupBy(*GROUP_KEYS).agg(
        F.min(ROW_INDEX).alias("start"), count("*").alias("n")
    )
    joined_df = join_lookup(indexed_df, offsets_df, GROUP_KEYS)
    index = col(ROW_INDEX) - col("start")
    point_no = call_function("div", index * points, col("n")).cast("int")
    return joined_df.groupBy(*GROUP_KEYS, point_no.alias("point_no")).agg(
        F.min(index).alias("first_idx"),
        count("*").alias("n_rows"),
        F.min("residual").alias("min_residual"),
        F.max("residual").alias("max_residual"),
        avg("residual").alias("mean_residual"),
    )


def _floor_to_degree(name: str) -> Column:
    """Round down without `floor`, which casts to long and can overflow on extreme predictions."""
    rounded = rint(name)
    return rounded + when(rounded > col(name), -1.0).otherwise(0.0)


def scatter_grid(log: DataFrame) -> DataFrame:
    """Count rows per one-degree bin of actual vs. predicted value, with identity line endpoints."""
    by_bin = compute_residuals(log).groupBy(
        *GROUP_KEYS,
        _floor_to_degree(LABEL).alias("actual_cell"),
        _floor_to_degree(PREDICTION).alias("predicted_cell"),
    )
    group_window = Window.partitionBy(*GROUP_KEYS)
    return by_bin.agg(
        count("*").alias("n_rows"),
        F.min(F.min(LABEL)).over(group_window).alias("line_start"),
        F.max(F.max(LABEL)).over(group_window).alias("line_end"),
    )


def daily_curves(log: DataFrame) -> DataFrame:
    """Compute the mean, min and max of the actual and predicted values per UTC day."""
    agg_exprs = [
        agg_func(column).alias(f"{stat}_{curve}")
        for curve, column in {"actual": LABEL, "predicted": PREDICTION}.items()
        for stat, agg_func in {"mean": avg, "min": F.min, "max": F.max}.items()
    ]
    by_day = compute_residuals(log).groupBy(
        *GROUP_KEYS, utc_date(col(TIME)).alias("obs_day")
    )
    return by_day.agg(count("*").alias("n_rows"), *agg_exprs)


def _distinct_residuals(log: DataFrame) -> DataFrame:
    return (
        compute_residuals(log).select(*GROUP_KEYS, STATION, TIME, "residual").distinct()
    )


def find_residual_outliers(
    log: DataFrame, probability: float = OUTLIER_QUANTILE
) -> DataFrame:
    """Find rows whose absolute residual exceeds a quantile, with their share of squared error.

    Exact duplicates are counted once.
    """
    residual = col("residual")
    residuals_df = materialize(_distinct_residuals(log), "residuals").withColumn(
        "size", F.abs(residual)
    )
    thresholds_df = quantile_by_group(residuals_df, "size", probability, GROUP_KEYS)
    totals_df = residuals_df.groupBy(*GROUP_KEYS).agg(
        F.sum(residual * residual).alias("squared_error")
    )
    group_stats_df = totals_df.join(thresholds_df, list(GROUP_KEYS))
    outliers_df = join_lookup(residuals_df, group_stats_df, GROUP_KEYS).where(
        col("size") > col("value")
    )
    return outliers_df.select(
        *GROUP_KEYS,
        STATION,
        TIME,
        residual,
        col("value").alias("threshold"),
        try_divide(residual * residual, "squared_error").alias("error_share"),
    )


def rank_models_by_station(log: DataFrame, split_name: str = "test") -> DataFrame:
    """Compute each model's errors and rank per station, on the reports that every model scored.

    Exact duplicates are counted once. Models are ranked by RMSE to nine decimals, then by name.
    """
    split_df = log.where(col("split_name") == split_name)
    n_models = compute_residuals(split_df).select("model_name").distinct().count()
    # After deduplication a report has one row per model, so neither window can be skewed.
    has_all_models = count("*").over(Window.partitionBy(STATION, TIME)) == n_models
    common_df = (
        _distinct_residuals(split_df)
        .withColumn("covered", has_all_models)
        .where("covered")
    )
    residual, zero = col("residual"), lit(0.0)
    metrics_df = common_df.groupBy(STATION, "model_name").agg(
        count("*").alias("n_rows"),
        metrics.rmse(residual, zero).alias("rmse"),
        metrics.mae(residual, zero).alias("mae"),
        metrics.bias(residual, zero).alias("bias"),
    )
    rank_window = Window.partitionBy(STATION).orderBy(F.round("rmse", 9), "model_name")
    return metrics_df.withColumn("place", row_number().over(rank_window))
