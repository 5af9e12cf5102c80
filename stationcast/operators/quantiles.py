"""Exact and approximate quantiles for columns of any size.

Spark's exact `percentile` collects every distinct value of a group in one task. This module uses
histogram refinement instead: rows are counted in narrow bins, and each pass subdivides only the bin
containing the target rank, until it holds a single value. Only bin counts are shuffled, and the
number of bins depends on the value range rather than the table size. Rounded readings take one
pass, and continuous values take two or three. Null and NaN are ignored.
"""

import math
from bisect import bisect_left
from collections.abc import Callable, Sequence
from decimal import Decimal
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    col,
    count,
    floor,
    greatest,
    isnan,
    lit,
    log1p,
    percentile_approx,
    posexplode,
    rint,
    signum,
    try_divide,
    when,
)

from stationcast.operators.joins import join_lookup
from stationcast.sources.scratch import materialize_with_metrics

# First-pass bins are log-scaled (relative width about 1 / 4096), so the range need not be known.
COARSE_BINS_PER_LOG_UNIT = 4096
FINE_BINS = 65_536
MAX_SORTED_BIN_ROWS = 1_000_000

RankRule = Callable[[Column], Sequence[Column]]


def _to_decimal(probability: float) -> Decimal:
    """Validate `probability` and convert it to a Decimal, so that 0.07 * 100 is exactly 7."""
    if not 0 <= probability <= 1:
        raise ValueError(f"a probability must lie in [0, 1], got {probability}")
    return Decimal(str(probability))


def _coarse_bin(value: Column) -> Column:
    return signum(value) * rint(log1p(F.abs(value)) * COARSE_BINS_PER_LOG_UNIT)


def _fine_bin(low: Column | float, high: Column | float) -> Column:
    return floor(try_divide(col("value") - low, lit(high - low)) * FINE_BINS)


def _values(df: DataFrame, column: str, by: Sequence[str], weight: Column) -> DataFrame:
    value = col(column).cast("double")
    return df.where(value.isNotNull() & ~isnan(value)).select(
        *by,
        value.alias("value"),
        weight.alias("weight"),
        _coarse_bin(value).alias("coarse_bin"),
    )


def _count_bins(values_df: DataFrame, *keys: Column | str) -> DataFrame:
    return values_df.groupBy(*keys).agg(
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        F.sum("weight").alias("weight"),
    )


def _find_value_at_rank(values_df: DataFrame, bins: list[Row], rank: int) -> float:
    """Return the value at the one-based `rank` among the values counted in `bins`."""
    bins = sorted(bins, key=lambda row: row.low)
    cumulative_weights = list(accumulate(row.weight for row in bins))
    index = bisect_left(cumulative_weights, rank)
    low, high = bins[index].low, bins[index].high
    if low == high:
        return low
    fine_bins_df = _count_bins(
        values_df.where(col("value").between(low, high)), _fine_bin(low, high)
    )
    return _find_value_at_rank(
        values_df,
        fine_bins_df.collect(),
        rank - (cumulative_weights[index] - bins[index].weight),
    )


def exact_quantiles(
    df: DataFrame,
    column: str,
    probabilities: Sequence[float],
    weight: str | None = None,
) -> list[float | None]:
    """Return the ceil(q * n)-th smallest of n values for each probability q, or None if n is 0.

    `weight` names an optional column of frequency weights.
    """
    decimal_probs = [_to_decimal(probability) for probability in probabilities]
    values_df = _values(df, column, (), col(weight) if weight else lit(1))
    bins = _count_bins(values_df, "coarse_bin").collect()
    n = sum(row.weight for row in bins)
    return [
        _find_value_at_rank(values_df, bins, max(math.ceil(q * n), 1)) if n else None
        for q in decimal_probs
    ]


def approx_quantiles(
    value: Column | str, probabilities: Sequence[float], rank_error: float
) -> Column:
    """Build an aggregate that estimates each quantile to within `rank_error` * n ranks.

    The sketch is configured with a quarter of that error to allow for its rank rounding.
    """
    if not 0 < rank_error < 1:
        raise ValueError(f"the rank error must lie in (0, 1), got {rank_error}")
    return percentile_approx(value, list(probabilities), round(4 / rank_error))


def compute_quantiles(
    df: DataFrame, column: str, probabilities: Sequence[float], rank_error: float = 0.0
) -> list[float | None]:
    """Compute a column's exact quantiles, or estimate them in one pass if `rank_error` > 0."""
    if rank_error == 0:
        return exact_quantiles(df, column, probabilities)
    values_df = _values(df, column, (), lit(1))
    estimates = values_df.agg(
        approx_quantiles("value", probabilities, rank_error)
    ).first()[0]
    return estimates or [None] * len(probabilities)


def _with_cumulative_weight(bins_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    running_window = Window.partitionBy(*keys).orderBy("low")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_weight = F.sum("weight").over(running_window) - col("weight")
    return bins_df.withColumns(
        {"before": preceding_weight, "total": F.sum("weight").over(full_window)}
    )


def _find_bins_containing_rank(bins_df: DataFrame, by: Sequence[str]) -> DataFrame:
    rank_in_bin = col("rank") - col("before")
    return bins_df.where(rank_in_bin.between(1, col("weight"))).select(
        *by, "n_values", "target", rank_in_bin.alias("rank"), "low", "high", "weight"
    )


def compute_order_statistics(
    df: DataFrame,
    column: str,
    rank_rule: RankRule,
    by: Sequence[str],
    max_bin_rows: int = MAX_SORTED_BIN_ROWS,
) -> DataFrame:
    """Return each group's values at the given one-based ascending ranks, for any number of groups.

    `rank_rule` maps a group's size to its target ranks. The result has one row per group and rank:
    the `by` columns, `n_values`, `target` (the rank's zero-based index in that list) and `value`.
    Once no bin containing a target rank exceeds `max_bin_rows`, its values are sorted directly.
    """
    low, high = col("low"), col("high")
    values_df = _values(df, column, by, lit(1))
    bins_df = _with_cumulative_weight(_count_bins(values_df, *by, "coarse_bin"), by)
    target_ranks = array(*[rank.cast("long") for rank in rank_rule(col("total"))])
    bins_df = bins_df.select("*", posexplode(target_ranks).alias("target", "rank"))
    target_bins_df = _find_bins_containing_rank(
        bins_df.withColumnRenamed("total", "n_values"), by
    )

    keys = [*by, "n_values", "target", "rank"]
    has_oversized_bin = bool_or((low < high) & (col("weight") > max_bin_rows))
    while True:
        materialized_df, metrics = materialize_with_metrics(
            target_bins_df,
            "quantile-brackets",
            n_rows=count("*"),
            too_large=has_oversized_bin,
        )
        lookup_df = materialized_df.drop("weight").withColumn(
            "coarse_bin", _coarse_bin(low)
        )
        candidates_df = join_lookup(
            values_df, lookup_df, [*by, "coarse_bin"], lookup_rows=metrics["n_rows"]
        )
        in_range_df = candidates_df.where(col("value").between(low, high))
        fine_bins_df = _count_bins(
            in_range_df,
            *keys,
            _fine_bin(low, high) if metrics["too_large"] else "value",
        )
        target_bins_df = _find_bins_containing_rank(
            _with_cumulative_weight(fine_bins_df, keys), by
        )
        if not metrics["too_large"]:
            return target_bins_df.select(*by, "n_values", "target", low.alias("value"))


def quantile_by_group(
    df: DataFrame, column: str, probability: float, by: Sequence[str]
) -> DataFrame:
    """Return the `by` columns and each group's ceil(probability * n)-th smallest `value`."""

    def nearest_rank(n: Column) -> list[Column]:
        return [greatest(ceil(n * _to_decimal(probability)), lit(1))]

    return compute_order_statistics(df, column, nearest_rank, by).select(*by, "value")


def percentiles_by_group(
    df: DataFrame, column: str, probabilities: dict[str, float], by: Sequence[str]
) -> DataFrame:
    """Compute exact percentiles per group, with one column per entry of `probabilities`.

    The percentile for q is linearly interpolated at the zero-based position q * (n - 1).
    """

    def bounding_ranks(n: Column) -> list[Column]:
        positions = [
            (n - 1) * _to_decimal(probability) for probability in probabilities.values()
        ]
        return [
            round_func(position) + 1
            for position in positions
            for round_func in (floor, ceil)
        ]

    def interpolate_percentile(index: int, probability: float) -> Column:
        lower, upper = (
            F.max(when(col("target") == 2 * index + offset, col("value")))
            for offset in (0, 1)
        )
        fraction = ((col("n_values") - 1) * _to_decimal(probability) % 1).cast("double")
        return lower + (upper - lower) * fraction

    order_stats_df = compute_order_statistics(df, column, bounding_ranks, by)
    percentiles = [
        interpolate_percentile(i, p).alias(name)
        for i, (name, p) in enumerate(probabilities.items())
    ]
    return order_stats_df.groupBy(*by, "n_values").agg(*percentiles).drop("n_values")
