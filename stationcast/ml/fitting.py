"""Fit, save and apply models. Each model is a pipeline of assembler, scaler and regressor."""

import math
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import MinMaxScaler, StandardScaler, VectorAssembler
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, spark_partition_id, struct, when

from stationcast.functions.logic import all_present
from stationcast.ml.catalog import ModelSpec
from stationcast.operators.inputs import with_numeric_elevation
from stationcast.schema import (
    CHRONOLOGICAL_ORDER,
    LABEL,
    MODEL_INPUTS,
    PREDICTION,
    require_columns,
)
from stationcast.sources.scratch import get_shared_folder

# A constant feature becomes 0.5 with min-max scaling and 0 with standard scaling.
SCALERS = {"minmax": MinMaxScaler, "standard": partial(StandardScaler, withMean=True)}
DEFAULT_SCALING = "minmax"

# Tree training runs one job per level, and every task, however small, sends a histogram per node.
# Use few tasks for small tables, and enough for large ones that cached partitions fit in memory.
MIN_TASK_ROWS = 8_000
MAX_TASK_ROWS = 500_000
SMALL_TABLE_TASKS = 8

# A linear fit scans its input three times. Tables up to this size have too few files to use
# all cores, so it is faster to repartition them once and cache the result.
SMALL_TABLE_ROWS_PER_CORE = 100_000

# Repartition for scoring when a partition exceeds this multiple of the average rows per core.
MAX_SKEW_RATIO = 2


@dataclass(frozen=True)
class TrainingSet:
    """Scaled training data and its fitted `scaling` stages, reusable across model fits."""

    scaling: Sequence[Transformer]
    scaled: DataFrame
    label: str

    def fit(self, spec: ModelSpec) -> PipelineModel:
        """Fit a regressor on the scaled data and return a pipeline including the scaling stages."""
        return PipelineModel(
            [*self.scaling, spec.estimator(self.label).fit(self.scaled)]
        )


def _repartition_for_training(rows: DataFrame, n_rows: int) -> DataFrame:
    """Repartition and sort deterministically, because tree models sample rows by position."""
    min_partitions = min(math.ceil(n_rows / MIN_TASK_ROWS), SMALL_TABLE_TASKS)
    n_partitions = max(min_partitions, math.ceil(n_rows / MAX_TASK_ROWS))
    return rows.repartition(n_partitions, *CHRONOLOGICAL_ORDER).sortWithinPartitions(
        *CHRONOLOGICAL_ORDER
    )


def validate_scaling(scaling: str) -> None:
    """Raise a ValueError unless `scaling` is one of `SCALERS`."""
    if scaling not in SCALERS:
        raise ValueError(
            f"unknown scaling {scaling!r}; choose from {', '.join(SCALERS)}"
        )


@contextmanager
def training_set(
    rows: DataFrame,
    inputs: Sequence[str] = MODEL_INPUTS,
    *,
    for_trees: bool,
    n_rows: int | None = None,
    scaling: str = DEFAULT_SCALING,
    label: str = LABEL,
) -> Iterator[TrainingSet]:
    """Fit the scaler on valid `rows` and yield a `TrainingSet`, unpersisting any cache on exit."""
    validate_scaling(scaling)
    require_columns(rows, [*CHRONOLOGICAL_ORDER, *inputs, label])
    n_rows = rows.count() if n_rows is None else n_rows
    if n_rows == 0:
        raise ValueError("there are no usable training rows")
    if for_trees:
        # Spark ML only truncates the long boosting lineage if a checkpoint directory is set.
        get_shared_folder(rows.sparkSession)
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    assembler = VectorAssembler(inputCols=list(inputs), outputCol="unscaled")
    with ExitStack() as cleanup:
        if for_trees or n_rows <= n_cores * SMALL_TABLE_ROWS_PER_CORE:
            assembled_df = assembler.transform(
                _repartition_for_training(rows, n_rows)
            ).select("unscaled", label)
            cleanup.callback(assembled_df.cache().unpersist)
        else:
            assembled_df = assembler.transform(rows)
        scaler = SCALERS[scaling](inputCol="unscaled", outputCol="features").fit(
            assembled_df
        )
        scaled_df = scaler.transform(assembled_df).select("features", label)
        yield TrainingSet([assembler, scaler], scaled_df, label)


def fit_model(
    rows: DataFrame,
    spec: ModelSpec,
    inputs: Sequence[str] = MODEL_INPUTS,
    n_rows: int | None = None,
    *,
    scaling: str = DEFAULT_SCALING,
    label: str = LABEL,
) -> PipelineModel:
    """Fit the scaler and regressor on valid `rows`. Pass `n_rows` to skip the row count."""
    with training_set(
        rows,
        inputs,
        for_trees=spec.grows_trees,
        n_rows=n_rows,
        scaling=scaling,
        label=label,
    ) as train_set:
        return train_set.fit(spec)


def get_model_inputs(model: PipelineModel) -> list[str]:
    """Return the model's input columns, in the order of its coefficients or importances."""
    return model.stages[0].getInputCols()


def repartition_for_scoring(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Repartition `rows` across all cores if `model` is tree-based and the partitions are skewed.

    Spark splits files by size, but a forest can take minutes to score a few megabytes of rows.
    """
    if isinstance(model.stages[-1], LinearRegressionModel):
        return rows
    partition_counts_df = rows.groupBy(spark_partition_id()).count()
    n_rows, max_partition_rows = partition_counts_df.agg(
        F.sum("count"), F.max("count")
    ).first()
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    target_rows = max(math.ceil((n_rows or 0) / n_cores), MIN_TASK_ROWS)
    if (max_partition_rows or 0) <= MAX_SKEW_RATIO * target_rows:
        return rows
    return rows.repartition(math.ceil(n_rows / min(target_rows, MAX_TASK_ROWS)))


def apply_model_scaling(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Apply the model's assembler and scaler to add the `features` vector."""
    return PipelineModel(model.stages[:-1]).transform(rows)


def predict(model: PipelineModel, features_df: DataFrame) -> DataFrame:
    """Add `prediction` to a feature table or stream; null where an input is null or non-numeric."""
    inputs = get_model_inputs(model)
    packed_df = require_columns(features_df, inputs).select(
        struct("*").alias("_row"), *inputs
    )
    flagged_df = with_numeric_elevation(packed_df).withColumn(
        "_usable", all_present(inputs)
    )
    # The assembler rejects nulls, so fill them with zeros and null out those predictions afterwards.
    scored_df = model.transform(flagged_df.fillna(0.0, inputs))
    # `explode` blocks predicate pushdown, which would rerun the model for each column reference.
    prediction = explode(array(when(col("_usable"), col(PREDICTION))))
    return scored_df.select("_row.*", prediction.alias(PREDICTION))


def save_model(model: PipelineModel, location: str) -> None:
    """Save the full pipeline, overwriting any existing model at `location`."""
    model.write().overwrite().save(location)


def load_model(location: str) -> PipelineModel:
    """Load a pipeline saved by `save_model`."""
    return PipelineModel.load(location)
