"""Ordinary least squares (OLS) fits computed from shared moments, for feature selection."""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    covar_pop,
    lit,
    struct,
    try_divide,
    var_pop,
    when,
)

from stationcast.functions.metrics import rmse, has_multiple_values
from stationcast.operators.inputs import (
    collect_summaries,
    describe_features,
    lookup_input_statistic,
    standard,
    summarize_inputs,
)
from stationcast.operators.splitting import union_splits
from stationcast.operators.summaries import aggregate_to_rows
from stationcast.schema import LABEL, MODEL_INPUTS

RATE_INPUTS = ("time_speed", "time_a")
HISTORY_INPUTS = ("tmp_lag1", *RATE_INPUTS)
LEAKAGE_INPUT_SETS = {
    "all": MODEL_INPUTS,
    "no_rates": tuple(name for name in MODEL_INPUTS if name not in RATE_INPUTS),
    "no_history": tuple(name for name in MODEL_INPUTS if name not in HISTORY_INPUTS),
}

# Correlation matrix singular values below this fraction of the largest indicate collinearity.
COLLINEARITY_CUTOFF = 1e-12


def _rmse_per_split(prediction: Column) -> list[Column]:
    return [
        rmse(when(col("split_name") == split, col(LABEL)), prediction).alias(
            f"{split}_rmse"
        )
        for split in ("train", "test")
    ]


def fit_univariate_models(
    train_df: DataFrame, test_df: DataFrame, inputs: Sequence[str] = MODEL_INPUTS
) -> DataFrame:
    """Fit a univariate OLS model per feature and return its coefficients and train and test RMSE."""
    value = col("value")
    raw_slope = try_divide(covar_pop(value, LABEL), var_pop(value))
    slope = when(has_multiple_values(value), raw_slope).otherwise(0.0)
    intercept = avg(LABEL) - slope * avg(value)
    fits_df = summarize_inputs(
        train_df, inputs, slope.alias("slope"), intercept.alias("intercept")
    )
    fits = collect_summaries(fits_df, inputs)
    coefs = {
        name: lookup_input_statistic(fits, name) for name in ("slope", "intercept")
    }
    rmse_exprs = _rmse_per_split(coefs["intercept"] + coefs["slope"] * value)
    return summarize_inputs(
        union_splits(train_df, test_df), inputs, *rmse_exprs, **coefs
    )


def _compute_correlation_matrix(
    df: DataFrame, standardised: Mapping[str, Column], n_rows: int
) -> np.ndarray:
    """Compute the correlation matrix of standardised columns in a single scan."""
    names = list(standardised)
    products = array(*[F.sum(col("value") * col(name)) for name in names]).alias(
        "products"
    )
    sums_df = summarize_inputs(df.withColumns(dict(standardised)), names, products)
    return np.array([row.products for row in collect_summaries(sums_df, names)]) / (
        n_rows - 1
    )


def _solve_least_squares(
    train_df: DataFrame, input_sets: Sequence[Sequence[str]]
) -> list[Column]:
    """Return an OLS prediction column per feature set, all solved from one correlation matrix."""
    columns = [LABEL, *dict.fromkeys(name for inputs in input_sets for name in inputs)]
    column_stats = collect_summaries(describe_features(train_df, columns), columns)
    standardised = {
        stats.feature: standard(col(stats.feature), stats)
        for stats in column_stats
        if stats.min_value != stats.max_value
    }
    label_stats = column_stats[0]
    varying_cols = list(standardised)
    mean_label = lit(label_stats.mean_value).cast("double")
    if LABEL not in varying_cols:
        return [mean_label] * len(input_sets)
    correlation = _compute_correlation_matrix(
        train_df, standardised, label_stats.n_values
    )

    def solve(inputs: Sequence[str]) -> Column:
        indices = [varying_cols.index(name) for name in inputs if name in varying_cols]
        feature_corr = correlation[np.ix_(indices, indices)]
        label_corr = correlation[indices, 0]
        weights = np.linalg.lstsq(feature_corr, label_corr, rcond=COLLINEARITY_CUTOFF)[
            0
        ]
        slopes = zip(indices, (weights * label_stats.std_value).tolist(), strict=True)
        return sum(
            (slope * standardised[varying_cols[index]] for index, slope in slopes),
            mean_label,
        )

    return [solve(inputs) for inputs in input_sets]


def compare_input_sets(
    train_df: DataFrame,
    test_df: DataFrame,
    input_sets: Mapping[str, Sequence[str]] = LEAKAGE_INPUT_SETS,
) -> DataFrame:
    """Fit an OLS model per named feature set and return its train and test RMSE.

    Constant and collinear features are allowed: the minimum-norm solution is used.
    """
    predictions = _solve_least_squares(train_df, list(input_sets.values()))
    results = [
        struct(
            lit(name).alias("input_set"),
            lit(len(inputs)).alias("n_inputs"),
            count_if(col("split_name") == "train").alias("n_train"),
            count_if(col("split_name") == "test").alias("n_test"),
            *_rmse_per_split(prediction),
        )
        for (name, inputs), prediction in zip(
            input_sets.items(), predictions, strict=True
        )
    ]
    return aggregate_to_rows(union_splits(train_df, test_df), results)
