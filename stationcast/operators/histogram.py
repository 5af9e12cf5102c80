"""Equal-width histograms with bins assigned using integer arithmetic."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, least, lit, rint

from stationcast.sources.scratch import materialize_with_metrics


@dataclass(frozen=True)
class HistogramSpec:
    """A histogram with `bins` equal-width bins over `limits`, or over the data range if None."""

    name: str
    bins: int
    limits: tuple[int, int] | None = None


STATION_COUNT_HISTOGRAM_SPECS = (
    HistogramSpec("full", 5000),
    HistogramSpec("zoom", 200, (0, 10_000)),
)
GAP_HISTOGRAM_SPECS = (HistogramSpec("full", 100), HistogramSpec("zoom", 100, (0, 180)))


def _compute_histogram_bins(
    ticks_df: DataFrame, spec: HistogramSpec, low: int, high: int, scale: int
) -> DataFrame:
    def bin_edge(bin_index: Column) -> Column:
        return (low * spec.bins + bin_index * (high - low)) / (spec.bins * scale)

    quotient = call_function("div", (col("tick") - low) * spec.bins, lit(high - low))
    binned_df = ticks_df.where(col("tick").between(low, high)).select(
        least(quotient, lit(spec.bins - 1)).alias("id"), "n"
    )
    all_bins_df = ticks_df.sparkSession.range(spec.bins, numPartitions=1).withColumn(
        "n", lit(0)
    )
    counts_df = (
        binned_df.unionByName(all_bins_df).groupBy("id").agg(F.sum("n").alias("n"))
    )
    return counts_df.select(
        lit(spec.name).alias("chart"),
        col("id").cast("int").alias("bin_no"),
        bin_edge(col("id")).alias("lower_edge"),
        bin_edge(col("id") + 1).alias("upper_edge"),
        "n",
    )


def compute_histograms(
    counts_df: DataFrame,
    column: str,
    weight: str,
    specs: Sequence[HistogramSpec],
    steps_per_unit: int = 1,
) -> DataFrame:
    """Compute histograms from value counts, with one row per spec and bin, including empty bins.

    Values of `column` are multiples of 1 / `steps_per_unit`. `weight` names both the frequency
    column and the output count. Bins include their lower edge, and the last also includes its upper
    edge. Values outside a spec's limits are ignored. A histogram without limits is padded by 0.5 on
    each side if all values are equal, and has no rows if there are no values.
    """
    # Scale values to half-step ticks so that the 0.5 padding is also an integer.
    scale = 2 * steps_per_unit
    tick = rint(col(column) * scale).cast("long")
    ticks_df, metrics = materialize_with_metrics(
        counts_df.select(tick.alias("tick"), col(weight).alias("n")),
        "histogram",
        smallest=F.min("tick"),
        largest=F.max("tick"),
    )
    min_tick = metrics["smallest"]
    max_tick = metrics["largest"]

    def build_histogram(spec: HistogramSpec) -> DataFrame:
        if spec.limits is not None:
            low, high = (limit * scale for limit in spec.limits)
            return _compute_histogram_bins(ticks_df, spec, low, high, scale)
        if min_tick is None:
            return _compute_histogram_bins(ticks_df, spec, 0, 1, scale).limit(0)
        padding = steps_per_unit if min_tick == max_tick else 0
        return _compute_histogram_bins(
            ticks_df, spec, min_tick - padding, max_tick + padding, scale
        )

    return reduce(DataFrame.unionByName, map(build_histogram, specs)).withColumnRenamed(
        "n", weight
    )
