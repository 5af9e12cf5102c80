"""Regression metrics as aggregate expressions, so they can all be computed in a single scan."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, sqrt, try_divide, var_pop, when

# Labels this close to zero have no meaningful relative error.
MAPE_MIN_LABEL = 1e-6


def rmse(label: Column, prediction: Column) -> Column:
    """Return the root mean squared error."""
    residual = label - prediction
    return sqrt(avg(residual * residual))


def mae(label: Column, prediction: Column) -> Column:
    """Return the mean absolute error."""
    return avg(F.abs(label - prediction))


def bias(label: Column, prediction: Column) -> Column:
    """Return the mean residual, which is positive when the model underpredicts."""
    return avg(label - prediction)


def relative_error(label: Column, prediction: Column) -> Column:
    """Return each row's absolute relative error, or null for labels near zero."""
    return when(
        F.abs(label) > MAPE_MIN_LABEL, F.abs(try_divide(label - prediction, label))
    )


def mape(label: Column, prediction: Column) -> Column:
    """Return the mean absolute percentage error as a fraction."""
    return avg(relative_error(label, prediction))


def has_multiple_values(value: Column | str) -> Column:
    """Return whether a group's values differ. Unlike variance, this has no rounding error."""
    return F.min(value) < F.max(value)


def r2(label: Column, prediction: Column) -> Column:
    """Return the coefficient of determination, or null for a constant label."""
    residual = label - prediction
    return when(
        has_multiple_values(label),
        1 - try_divide(avg(residual * residual), var_pop(label)),
    )


def error_metrics(label: Column, prediction: Column) -> list[Column]:
    """Return aggregate expressions for `n_rows`, `rmse`, `mae`, `mape` and `r2`."""
    return [
        count("*").alias("n_rows"),
        rmse(label, prediction).alias("rmse"),
        mae(label, prediction).alias("mae"),
        mape(label, prediction).alias("mape"),
        r2(label, prediction).alias("r2"),
    ]
