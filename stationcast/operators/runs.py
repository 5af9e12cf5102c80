"""Sessionize reports into contiguous runs. The gap between two runs of a station is an outage."""

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from stationcast.functions.times import minutes_between, time_slot
from stationcast.schema import STATION, TIME

MAX_RUN_GAP_MINUTES = 180


def _merge_adjacent_runs(groups: GroupedData) -> DataFrame:
    merged = groups.agg(
        F.min("run_start").alias("run_start"),
        F.max("run_end").alias("run_end"),
        F.sum("n_rows").alias("n_rows"),
    )
    return merged.select(STATION, "run_start", "run_end", "n_rows")


def build_run_fragments(
    reports: DataFrame, max_gap_minutes: int = MAX_RUN_GAP_MINUTES
) -> DataFrame:
    """Pre-aggregate reports with a station and `date_ts` into run fragments for `merge_runs`.

    Time buckets are as wide as the maximum gap, so reports in one bucket always share a run.
    Each station therefore yields only a few fragments per day, regardless of its report volume.
    """
    timestamp = col(TIME)
    single_report_runs = reports.withColumns(
        {"run_start": timestamp, "run_end": timestamp, "n_rows": lit(1)}
    )
    return _merge_adjacent_runs(
        single_report_runs.groupBy(STATION, time_slot(timestamp, max_gap_minutes * 60))
    )


def merge_runs(
    runs: DataFrame, max_gap_minutes: int = MAX_RUN_GAP_MINUTES
) -> DataFrame:
    """Merge a station's runs or fragments that overlap or are at most `max_gap_minutes` apart."""
    window = Window.partitionBy(STATION).orderBy("run_start", "run_end")
    max_previous_end = F.max("run_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = runs.withColumn(
        "breaks", minutes_between(max_previous_end, "run_start") > max_gap_minutes
    )
    numbered = flagged.withColumn("run_no", count_if("breaks").over(window))
    return _merge_adjacent_runs(numbered.groupBy(STATION, "run_no"))
