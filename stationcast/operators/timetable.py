"""An index of report timestamps, aggregated to one row per station and week.

The index provides row counts, the gap distribution and the weeks that are too large for one task.
Building it reads two columns and shuffles a few bytes per distinct station and timestamp.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_max,
    array_min,
    coalesce,
    col,
    collect_set,
    count,
    exists,
    explode,
    get,
    isnotnull,
    lag,
    lit,
    size,
    sort_array,
    timestamp_seconds,
    transform,
    unix_seconds,
    when,
)

from stationcast.functions.logic import all_present
from stationcast.operators.series import BLOCK, with_week_block
from stationcast.schema import STATION, TIME
from stationcast.sources.scratch import materialize_with_metrics


def _previous_second() -> Column:
    return lag("last").over(Window.partitionBy(STATION).orderBy(BLOCK))


def has_gap_between(threshold_a: float, threshold_b: float) -> Column:
    """Return whether a `placed` week has a gap accepted by exactly one threshold (in minutes)."""
    if threshold_a == threshold_b:
        return lit(False)
    gaps = array_append("steps", col("first") - _previous_second())
    has_gap = exists(
        gaps,
        lambda seconds: (seconds / 60 <= threshold_a) != (seconds / 60 <= threshold_b),
    )
    return coalesce(has_gap, lit(False))


@dataclass(frozen=True)
class TimeIndex:
    """A weekly index of a table's report timestamps.

    Attributes:
        weeks: one row per station and week (both nullable), with `n_rows`, the `first` and `last`
            report times in epoch seconds, and `steps`, the gaps between distinct report seconds.
        n_rows: the number of reports that were read.
        largest_week: an upper bound on the row count of any station in one week.
    """

    weeks: DataFrame
    n_rows: int
    largest_week: int

    @property
    def placed(self) -> DataFrame:
        """The index rows with a non-null station and week."""
        return self.weeks.where(all_present([STATION, BLOCK]))

    def rows_per_station(self) -> DataFrame:
        """Return `n_rows` per station, including null timestamps. Null stations form one group."""
        return self.weeks.groupBy(STATION).agg(F.sum("n_rows").alias("n_rows"))

    def gap_counts(self) -> DataFrame:
        """Return the frequency (`n_gaps`) of each gap (`dt_min`) between a station's reports."""
        weeks = self.placed
        within_weeks = weeks.select(
            explode("steps").alias("seconds"), lit(1).alias("n")
        )
        between_weeks = weeks.select(col("first") - _previous_second(), lit(1))
        same_second = weeks.select(lit(0), col("n_rows") - size("steps") - 1)
        gaps = within_weeks.union(between_weeks).union(same_second)
        valid_gaps = gaps.where(isnotnull("seconds") & (col("n") > 0))
        counts = valid_gaps.groupBy("seconds").agg(F.sum("n").alias("n_gaps"))
        return counts.select((col("seconds") / 60).alias("dt_min"), "n_gaps")

    def previous_times(self) -> DataFrame:
        """Return each station's last `date_ts` before each week, or null if there is none."""
        previous_time = timestamp_seconds(_previous_second()).alias(TIME)
        return self.placed.select(STATION, BLOCK, previous_time)

    def crowded_weeks(self, max_rows: int) -> DataFrame:
        """Return the station and week pairs whose `n_rows` exceeds `max_rows`."""
        return self.placed.where(col("n_rows") > max_rows).select(
            STATION, BLOCK, "n_rows"
        )


def build_time_index(reports: DataFrame) -> TimeIndex:
    """Build and materialize the time index from the `station` and `date_ts` columns.

    A week has 604,800 seconds, which bounds the size of an index row regardless of report volume.
    """
    seconds = sort_array(collect_set(unix_seconds(TIME))).alias("seconds")
    by_week = (
        with_week_block(reports)
        .groupBy(STATION, BLOCK)
        .agg(count("*").alias("n_rows"), seconds)
    )
    next_seconds = F.slice("seconds", 2, size("seconds"))
    weeks = by_week.select(
        STATION,
        BLOCK,
        "n_rows",
        array_min("seconds").alias("first"),
        array_max("seconds").alias("last"),
        transform(
            next_seconds, lambda second, index: second - get("seconds", index)
        ).alias("steps"),
    )
    max_week_rows = F.max(when(all_present([STATION, BLOCK]), col("n_rows")))
    materialized, metrics = materialize_with_metrics(
        weeks, "timetable", total=F.sum("n_rows"), largest=max_week_rows
    )
    return TimeIndex(materialized, metrics["total"] or 0, metrics["largest"] or 0)
