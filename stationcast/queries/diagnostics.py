"""Diagnostic queries over the prediction log, per model and split."""

from pyspark.sql import DataFrame, SparkSession

from stationcast.operators import diagnostics
from stationcast.operators.sampling import downsample
from stationcast.queries.dataset import table


def _read_prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "past_predictions")


def prediction_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE, MAE, MAPE and R2."""
    return diagnostics.compute_error_metrics(_read_prediction_log(spark, data_dir))


def residual_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute moments, quartiles and exact tail percentiles of the residuals."""
    return diagnostics.summarize_residuals(_read_prediction_log(spark, data_dir))


def approx_residual_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate tail percentiles of the residuals in one pass, with at most 0.02% rank error."""
    return diagnostics.estimate_residual_tails(_read_prediction_log(spark, data_dir))


def residual_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample the residual time series to at most 1,000 chart points, preserving spikes."""
    return diagnostics.residual_curve(_read_prediction_log(spark, data_dir))


def residual_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the worst 1% of predictions, each with its share of the squared error."""
    return diagnostics.find_residual_outliers(_read_prediction_log(spark, data_dir))


def predicted_vs_actual_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 2D histogram of predicted versus actual temperature, with one-degree bins."""
    return diagnostics.scatter_grid(_read_prediction_log(spark, data_dir))


def predictions_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate actual and predicted temperature to one chart point per day."""
    return diagnostics.daily_curves(_read_prediction_log(spark, data_dir))


def station_model_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the models per station, using only the test reports that every model scored."""
    return diagnostics.rank_models_by_station(_read_prediction_log(spark, data_dir))


def downsample_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly sample about 10,000 logged predictions for scatter plots."""
    return downsample(
        _read_prediction_log(spark, data_dir), diagnostics.CHART_SAMPLE_ROWS
    )
