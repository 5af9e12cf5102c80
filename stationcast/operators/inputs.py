"""Select, describe and scale the model inputs of a feature table."""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    count_if,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode,
    stddev_samp,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import NumericType

from stationcast.functions.text import parse_number
from stationcast.operators.splitting import union_splits
from stationcast.operators.summaries import aggregate_to_rows
from stationcast.schema import LABEL, MODEL_INPUTS, TIME
from stationcast.sources.tables import create_small_table

INPUT_INDEX = "_input_no"

# Differences smaller than these are floating-point noise.
RANGE_TOLERANCE = 1e-9
LABEL_TOLERANCE = 1e-6


def with_numeric_elevation(features: DataFrame) -> DataFrame:
    """Parse a string `elevation` column as a number. Unparseable values become null."""
    if ("elevation", "string") not in features.dtypes:
        return features
    return features.withColumn("elevation", parse_number(col("elevation")))


def is_usable() -> Column:
    """Check whether a feature row's `elevation` string parses as a number."""
    return parse_number(col("elevation")).isNotNull()


def filter_usable_rows(features: DataFrame) -> DataFrame:
    """Parse `elevation` and keep only rows where it is numeric, as the models require."""
    return with_numeric_elevation(features).where(col("elevation").isNotNull())


def get_numeric_columns(
    rows: DataFrame, exclude: Iterable[str] = (LABEL, TIME)
) -> list[str]:
    """Return the names of numeric columns not in `exclude`, in schema order."""
    numeric_columns = [
        field.name for field in rows.schema if isinstance(field.dataType, NumericType)
    ]
    excluded = set(exclude)
    return [name for name in numeric_columns if name not in excluded]


def summarize_inputs(
    rows: DataFrame, inputs: Sequence[str], *aggregates: Column, **precomputed: Column
) -> DataFrame:
    """Return one row per input with `feature`, `precomputed` and `aggregates`, even without data.

    Aggregates can reference the input as `value`, alongside the original columns. `precomputed`
    holds statistics from `lookup_input_statistic`. Unpivoting lets all inputs share one scan and
    avoids the large generated code that a separate set of aggregates per column would produce.
    """
    exploded = posexplode(array(*inputs).cast("array<double>")).alias(
        INPUT_INDEX, "value"
    )
    summary_df = rows.select("*", exploded).groupBy(INPUT_INDEX).agg(*aggregates)
    names_df = create_small_table(
        rows.sparkSession, enumerate(inputs), f"{INPUT_INDEX} int, feature string"
    )
    # The summary has only one row per input, so it is safe to broadcast.
    return (
        names_df.withColumns(precomputed)
        .join(broadcast(summary_df), INPUT_INDEX, "left")
        .drop(INPUT_INDEX)
    )


def collect_summaries(summary_df: DataFrame, inputs: Sequence[str]) -> list[Row]:
    """Collect the output of `summarize_inputs` in the order of `inputs`."""
    return sorted(summary_df.collect(), key=lambda row: inputs.index(row.feature))


def lookup_input_statistic(summaries: Sequence[Row], statistic: str) -> Column:
    """Look up a precomputed statistic for the current input, for use in `summarize_inputs`."""
    return get(
        lit([row[statistic] for row in summaries]).cast("array<double>"), INPUT_INDEX
    )


def describe_features(rows: DataFrame, inputs: Sequence[str]) -> DataFrame:
    """Return non-null and null counts, range, mean and sample standard deviation per input."""
    summary_df = summarize_inputs(
        rows,
        inputs,
        count("value").alias("n_values"),
        count_if(isnull("value")).alias("n_null"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        avg("value").alias("mean_value"),
        stddev_samp("value").alias("std_value"),
    )
    return summary_df.fillna(0, ["n_values", "n_null"])


def describe_ranges(rows: DataFrame, inputs: Sequence[str]) -> DataFrame:
    """Return each input's min and max using one wide aggregate, cheaper for so few statistics."""

    def build_range_struct(name: str) -> Column:
        bounds = F.min(name).alias("min_value"), F.max(name).alias("max_value")
        return struct(lit(name).alias("feature"), *bounds)

    return aggregate_to_rows(rows, map(build_range_struct, inputs))


def min_max(value: Column, fitted: Row) -> Column:
    """Scale the training range to [0, 1] without clipping. A constant input becomes 0.5."""
    if fitted.min_value == fitted.max_value:
        return lit(0.5)
    return (value - fitted.min_value) / (fitted.max_value - fitted.min_value)


def standard(value: Column, fitted: Row) -> Column:
    """Standardize by training mean and sample standard deviation. A constant input becomes 0."""
    if fitted.min_value == fitted.max_value:
        return lit(0.0)
    return (value - fitted.mean_value) / fitted.std_value


def scale_inputs(
    train_df: DataFrame,
    test_df: DataFrame,
    scaler: Callable[[Column, Row], Column],
    inputs: Sequence[str] = MODEL_INPUTS,
    describe: Callable[[DataFrame, Sequence[str]], DataFrame] = describe_features,
) -> DataFrame:
    """Union both splits and scale `inputs` with `min_max` or `standard`, fit on `train_df` only.

    `describe` computes the statistics the scaler needs. An input with no training values becomes
    null.
    """
    scaled_columns = dict.fromkeys(inputs, lit(None).cast("double")) | {
        fitted.feature: scaler(col(fitted.feature), fitted)
        for fitted in describe(train_df, inputs).where(isnotnull("min_value")).collect()
    }
    return union_splits(train_df, test_df).withColumns(scaled_columns)


def compute_range_drift(
    train_df: DataFrame, test_df: DataFrame, inputs: Sequence[str] = MODEL_INPUTS
) -> DataFrame:
    """Return the training range, out-of-range test row counts and mean shift per input.

    The shift is measured in training standard deviations and is null if the input was constant.
    """
    train_stats = collect_summaries(describe_features(train_df, inputs), inputs)
    low = lookup_input_statistic(train_stats, "min_value")
    high = lookup_input_statistic(train_stats, "max_value")
    mean = lookup_input_statistic(train_stats, "mean_value")
    stddev = lookup_input_statistic(train_stats, "std_value")
    value = col("value")
    drift_df = summarize_inputs(
        test_df,
        inputs,
        count_if(low - value > RANGE_TOLERANCE).alias("n_below"),
        count_if(value - high > RANGE_TOLERANCE).alias("n_above"),
        when(low < high, try_divide(avg(value) - mean, stddev)).alias("mean_shift"),
        train_min=low,
        train_max=high,
    )
    return drift_df.fillna(0, ["n_below", "n_above"])


def audit_label_leakage(features: DataFrame) -> DataFrame:
    """Measure how closely three formulas reconstruct the label from the model inputs alone."""
    lag = col("tmp_lag1")
    gap = col("dt_min")
    speed = col("time_speed")
    formulas = {
        "lag": lag,
        "speed": lag + gap * speed,
        "full": lag + gap * (speed - col("time_a") * gap),
    }

    def evaluate_formula(name: str) -> Column:
        abs_error = F.abs(formulas[name] - col(LABEL))
        error = when(abs_error <= LABEL_TOLERANCE, 0.0).otherwise(abs_error)
        n_rows = count("*")
        n_recovered = count_if(error == 0)
        return struct(
            lit(name).alias("formula"),
            n_rows.alias("n_rows"),
            n_recovered.alias("n_recovered"),
            avg(error).alias("mean_error"),
            F.max(error).alias("max_error"),
            ((n_rows > 0) & (n_recovered == n_rows)).alias("leaks"),
        )

    return aggregate_to_rows(features, map(evaluate_formula, formulas))
