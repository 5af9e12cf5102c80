"""Compute time gaps between a station's reports and filter out reports that follow long gaps."""

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    isnotnull,
    lag,
    lit,
    struct,
    try_divide,
    when,
)

from stationcast.functions.times import minutes_between
from stationcast.operators.decoding import filter_keyed_reports
from stationcast.operators.joins import join_lookup
from stationcast.operators.ordering import ROW_INDEX, add_row_index
from stationcast.operators.quantiles import exact_quantiles
from stationcast.operators.series import BLOCK, Series, with_week_block
from stationcast.operators.summaries import aggregate_to_rows
from stationcast.operators.timetable import TimeIndex, build_time_index
from stationcast.schema import STATION, TIME
from stationcast.sources.scratch import materialize, materialize_with_metrics

LONG_GAP_QUANTILE = 0.95

# Size each block as a fraction of the rows per core, clamped to these limits.
BLOCKS_PER_CORE = 4
MIN_BLOCK_ROWS, MAX_BLOCK_ROWS = 50_000, 1_000_000

# Number of block IDs reserved for each week when skewed weeks are split.
BLOCKS_PER_WEEK = 1 << 32


def _compute_block_size(time_index: TimeIndex) -> int:
    cores = time_index.weeks.sparkSession.sparkContext.defaultParallelism
    return min(
        max(time_index.n_rows // (BLOCKS_PER_CORE * cores), MIN_BLOCK_ROWS),
        MAX_BLOCK_ROWS,
    )


def _split_skewed_weeks(
    df: DataFrame, time_index: TimeIndex, order_by: Sequence[str], block_size: int
) -> DataFrame:
    """Split weeks larger than `block_size` by row index, so runs of duplicates are split too."""
    skewed_weeks_df, metrics = materialize_with_metrics(
        time_index.crowded_weeks(block_size),
        "crowded",
        n_weeks=count("*"),
        n_rows=F.sum("n_rows"),
    )
    keys = [STATION, BLOCK]
    join_weeks = partial(
        join_lookup, df, skewed_weeks_df, keys, lookup_rows=metrics["n_weeks"]
    )
    # Set the partition count explicitly: duplicates compress so well that AQE would coalesce them.
    n_partitions = math.ceil(metrics["n_rows"] / _compute_block_size(time_index))
    indexed_df = add_row_index(
        join_weeks("left_semi"), [*keys, *order_by], n_partitions
    ).rows

    first_block = col(BLOCK) * BLOCKS_PER_WEEK
    index = col(ROW_INDEX)
    split_df = indexed_df.withColumn(BLOCK, first_block + floor(index / block_size))
    block_ends_df = split_df.where((index + 1) % block_size == 0)
    previous_times_df = block_ends_df.select(
        STATION, TIME, (col(BLOCK) + 1).alias(BLOCK)
    )
    unsplit_df = join_weeks("left_anti").withColumn(BLOCK, first_block)
    combined_df = unsplit_df.unionByName(split_df.drop(ROW_INDEX))
    return combined_df.unionByName(previous_times_df, allowMissingColumns=True)


def compute_gaps(
    keyed_reports: DataFrame,
    time_index: TimeIndex,
    tiebreaker: str = "obs_id",
    max_block_rows: int | None = None,
) -> Series:
    """Return a series with `dt_min`, the minutes since the station's previous report.

    `time_index` must be built from `keyed_reports`. Timestamp ties are ordered by `tiebreaker`.
    Rows are partitioned into weekly blocks, and weeks larger than `max_block_rows` are split. Each
    block starts with a boundary row holding the previous report's timestamp. Boundary rows and each
    station's first report have no gap and are dropped.
    """
    order_by = (TIME, tiebreaker)
    block_size = max_block_rows or _compute_block_size(time_index)
    df = with_week_block(keyed_reports).unionByName(
        time_index.previous_times(), allowMissingColumns=True
    )
    if time_index.largest_week > block_size:
        df = _split_skewed_weeks(df, time_index, order_by, block_size)
    block_window = Series(df, order_by).block_window
    gap = minutes_between(lag(TIME).over(block_window), TIME)
    return Series(df.withColumn("dt_min", gap).where(isnotnull("dt_min")), order_by)


def gap_threshold(
    gap_counts: DataFrame, probability: float = LONG_GAP_QUANTILE
) -> float | None:
    """Return the maximum allowed gap as a quantile of `gap_counts`, or None if it is empty."""
    return exact_quantiles(gap_counts, "dt_min", [probability], weight="n_gaps")[0]


def is_short_gap(threshold: float | None) -> Column:
    """Check whether `dt_min` is at most `threshold`. No row matches if `threshold` is None."""
    return col("dt_min") <= lit(threshold).cast("double")


def compute_report_gaps(
    reports: DataFrame, max_quantile: float | None = None
) -> DataFrame:
    """Return `obs_id`, `station`, `date_ts` and `dt_min` for raw reports after a station's first.

    If `max_quantile` is set, keep only reports whose gap is at most that quantile of all gaps.
    """
    keyed_reports = filter_keyed_reports(reports).select("obs_id", STATION, TIME)
    time_index = build_time_index(keyed_reports)
    gaps_df = compute_gaps(keyed_reports, time_index).to_frame()
    if max_quantile is None:
        return gaps_df
    return gaps_df.where(
        is_short_gap(gap_threshold(time_index.gap_counts(), max_quantile))
    )


def summarize_gaps(
    gap_counts: DataFrame, probability: float = LONG_GAP_QUANTILE
) -> DataFrame:
    """Return the gap count, range and mean 'before' and 'after' filtering out long gaps."""
    materialized_df = materialize(gap_counts, "gap-counts")
    threshold = gap_threshold(materialized_df, probability)

    def summarize_stage(name: str, condition: Column) -> Column:
        gap = when(condition, col("dt_min"))
        n_gaps = when(condition, col("n_gaps"))
        return struct(
            lit(name).alias("stage"),
            coalesce(F.sum(n_gaps), lit(0)).alias("n_gaps"),
            F.min(gap).alias("min_gap"),
            F.max(gap).alias("max_gap"),
            try_divide(F.sum(gap * n_gaps), F.sum(n_gaps)).alias("mean_gap"),
            lit(threshold).cast("double").alias("threshold"),
        )

    stages = [
        summarize_stage("before", lit(True)),
        summarize_stage("after", is_short_gap(threshold)),
    ]
    return aggregate_to_rows(materialized_df, stages)
