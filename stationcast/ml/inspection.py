"""Extract coefficients, feature importances and loss histories from models as small tables."""

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.feature import MinMaxScalerModel
from pyspark.sql import DataFrame, SparkSession

from stationcast.ml.fitting import (
    get_model_inputs,
    apply_model_scaling,
    repartition_for_scoring,
)
from stationcast.sources.tables import create_small_table


def _build_coefficient_table(
    spark: SparkSession, model: PipelineModel, **figures: np.ndarray
) -> DataFrame:
    """Tabulate the scaled coefficients and intercept, with per-feature statistics from `figures`."""
    linear_model = model.stages[-1]
    columns = [
        values.tolist()
        for values in (linear_model.coefficients.toArray(), *figures.values())
    ]
    terms = zip(get_model_inputs(model), *columns, strict=True)
    rows = [*terms, ("intercept", linear_model.intercept, *[None] * len(figures))]
    double_fields = ", ".join(f"{name} double" for name in ("coefficient", *figures))
    return create_small_table(spark, rows, f"term string, {double_fields}")


def coefficients(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Return a min-max scaled linear model's coefficients with each feature's original range."""
    scaler = model.stages[1]
    mins = scaler.originalMin.toArray()
    maxs = scaler.originalMax.toArray()
    return _build_coefficient_table(spark, model, scale_min=mins, scale_max=maxs)


def get_scaled_coefficients(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Return coefficients for either scaler, with features scaled as (value - centre) / spread."""
    scaler = model.stages[1]
    if isinstance(scaler, MinMaxScalerModel):
        mins = scaler.originalMin.toArray()
        maxs = scaler.originalMax.toArray()
        return _build_coefficient_table(spark, model, centre=mins, spread=maxs - mins)
    return _build_coefficient_table(
        spark, model, centre=scaler.mean.toArray(), spread=scaler.std.toArray()
    )


def importances(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Rank a tree model's features by importance (share of the total squared error reduction)."""
    scores = model.stages[-1].featureImportances.toArray().tolist()
    feature_scores = zip(get_model_inputs(model), scores, strict=True)
    ranked = sorted(feature_scores, key=lambda pair: (-pair[1], pair[0]))
    rows = [(name, score, rank) for rank, (name, score) in enumerate(ranked, start=1)]
    return create_small_table(
        spark, rows, "feature string, importance double, place int"
    )


def linear_loss_history(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Return a freshly fitted linear model's loss per iteration, relative to predicting the mean.

    The loss is not monotonic: an optimiser step occasionally increases it.
    """
    initial_loss, *later_losses = model.stages[-1].summary.objectiveHistory
    relative_losses = [1.0, *(loss / initial_loss for loss in later_losses)]
    return create_small_table(
        spark, enumerate(relative_losses), "iteration int, relative_loss double"
    )


def staged_mse(
    model: PipelineModel, rows: DataFrame, n_rows: int
) -> list[float | None]:
    """Compute the MSE on `rows` after each boosting iteration, in a single pass."""
    gbt_model = model.stages[-1]
    if not n_rows:
        return [None] * gbt_model.getNumTrees
    return gbt_model.evaluateEachIteration(apply_model_scaling(model, rows), "squared")


def boosting_loss_history(
    model: PipelineModel, train: DataFrame, test: DataFrame, n_train: int | None = None
) -> DataFrame:
    """Return train and test MSE by tree count; `is_best` flags the first minimum of the test MSE."""
    n_train, n_test = n_train or train.count(), test.count()
    train_mse = staged_mse(model, repartition_for_scoring(model, train), n_train)
    test_mse = staged_mse(model, repartition_for_scoring(model, test), n_test)
    best_index = test_mse.index(min(test_mse)) if n_test else None
    rows = [
        (index + 1, n_train, n_test, *errors, index == best_index)
        for index, errors in enumerate(zip(train_mse, test_mse, strict=True))
    ]
    schema = (
        "n_trees int, n_train bigint, n_test bigint, train_mse double, test_mse double, "
        "is_best boolean"
    )
    return create_small_table(train.sparkSession, rows, schema)
