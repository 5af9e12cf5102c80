"""Baseline forecasts that require no training. A useful model must outperform them."""

from collections.abc import Mapping, Sequence
from statistics import fmean

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, get, lit, struct

from stationcast.functions.metrics import error_metrics, rmse
from stationcast.operators.folds import PrefixFolds
from stationcast.operators.splitting import union_splits
from stationcast.operators.summaries import aggregate_to_rows
from stationcast.schema import LABEL
from stationcast.sources.tables import create_small_table

PREVIOUS_LABEL = "tmp_lag1"
BLEND_WEIGHTS = (0.5, 0.9, 0.97, 0.99, 1.0)


def score_baselines(
    train: DataFrame,
    test: DataFrame,
    extra_forecasts: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute error metrics per split for the persistence and training-mean baselines.

    `extra_forecasts` maps names to additional forecasts to evaluate in the same scan.
    """
    train_mean = train.agg(avg(LABEL)).first()[0]
    forecasts = {
        "persistence": col(PREVIOUS_LABEL),
        "train_mean": lit(train_mean).cast("double"),
        **(extra_forecasts or {}),
    }
    scores = [
        struct(
            lit(name).alias("forecaster"),
            "split_name",
            *error_metrics(col(LABEL), pred)
        )
        for name, pred in forecasts.items()
    ]
    return aggregate_to_rows(union_splits(train, test).groupBy("split_name"), scores)


def search_blend_weight(
    folds: PrefixFolds, weights: Sequence[float] = BLEND_WEIGHTS
) -> DataFrame:
    """Rank blend weights by mean RMSE across folds.

    Each forecast is weight * previous temperature + (1 - weight) * mean of earlier folds.
    Two scans cover all folds and weights: one for the means and one for the errors.
    """
    scorable = folds.scorable()
    df = folds.labelled()
    sums = dict(df.groupBy("fold").agg(F.sum(LABEL)).collect())
    means = [
        sum(sums[k] for k in range(1, fold.number)) / fold.n_train for fold in scorable
    ]
    train_mean = get(lit(means), col("fold") - scorable[0].number)

    blends = [
        weight * col(PREVIOUS_LABEL) + (1 - weight) * train_mean for weight in weights
    ]
    errors = array(*[rmse(col(LABEL), blend) for blend in blends]).alias("errors")
    by_fold = sorted(df.where(col("fold") > 1).groupBy("fold").agg(errors).collect())
    ranked = sorted(
        (fmean(fold.errors[index] for fold in by_fold), float(weight))
        for index, weight in enumerate(weights)
    )
    return create_small_table(
        df.sparkSession,
        [
            (weight, len(by_fold), mean, rank)
            for rank, (mean, weight) in enumerate(ranked, 1)
        ],
        "weight double, n_folds int, avg_rmse double, place int",
    )
