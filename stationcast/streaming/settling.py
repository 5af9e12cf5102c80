"""Incremental computation of features that depend on earlier reports, for out-of-order feeds.

All on-time reports are stored, partitioned by period and station bucket. Each batch recomputes
only the stations and periods its reports can affect (see `stationcast.operators.reach`) and merges
them into the result table. The result therefore always matches the batch job's output for the
reports stored so far, regardless of file boundaries or arrival order.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    isnull,
    lit,
    when,
)
from pyspark.sql.types import StructType

from stationcast.concurrency import run_actions_concurrently
from stationcast.functions.logic import all_present
from stationcast.functions.text import prevent_filter_pushdown
from stationcast.functions.times import is_late
from stationcast.operators.decoding import parse_report_time
from stationcast.operators.joins import join_lookup
from stationcast.operators.reach import find_ranges_to_recompute
from stationcast.schema import STATION, TIME
from stationcast.sources.scratch import materialize_with_metrics
from stationcast.sources.tables import read_partitions
from stationcast.streaming.feeds import StreamOptions
from stationcast.streaming.sinks import (
    BATCH,
    PARTITION_COLUMN,
    append_batch,
    append_to_cells,
    merge_batch,
    read_cells,
)

PERIOD = "period"

# Result count for each station and period with reports. Partitioned by station bucket only.
STATION_PERIOD_SCHEMA = (
    f"{STATION} string, {PERIOD} string, n_results bigint, {PARTITION_COLUMN} string"
)


@dataclass(frozen=True)
class DerivedTableSpec:
    """Definition of a table derived incrementally from each station's time series.

    Attributes:
        table: name of the result table under `output`.
        prepare: converts raw reports with a station and `date_ts` into the readings to store.
        derive: computes results from readings. A reading that passes its filters must still pass
            after more readings arrive.
    """

    output: str
    options: StreamOptions
    table: str
    prepare: Callable[[DataFrame], DataFrame]
    derive: Callable[[DataFrame], DataFrame]

    def take(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one batch of raw reports. Reports over a day late are appended to `late`."""
        spark = batch_df.sparkSession
        reports = batch_df.withColumn(
            TIME, prevent_filter_pushdown(parse_report_time())
        )
        is_late_report = is_late(col(TIME), col("received_at"))
        on_time_reports = reports.where(~is_late_report & all_present([STATION, TIME]))
        readings = self.prepare(on_time_reports).withColumn(
            PARTITION_COLUMN, self.options.cell()
        )
        writes = [
            partial(append_to_cells, readings, f"{self.output}/readings", batch_id),
            partial(
                append_batch,
                reports.where(is_late_report).drop(TIME),
                f"{self.output}/late",
                batch_id,
            ),
        ]
        partitions, _ = run_actions_concurrently(spark, writes)
        if not partitions:
            return

        load_readings = partial(read_cells, readings, f"{self.output}/readings")
        buckets = {partition.rpartition("_")[2] for partition in partitions}
        schema = StructType.fromDDL(STATION_PERIOD_SCHEMA)
        existing_periods = read_partitions(
            spark, f"{self.output}/stretches", schema, PARTITION_COLUMN, buckets
        )
        changed_periods = self._stretches(
            load_readings(partitions).where(col(BATCH) == batch_id)
        )
        station_periods = existing_periods.unionByName(
            changed_periods.withColumn("n_results", lit(None).cast("long"))
        )
        merge = partial(self._merged_results, station_periods, load_readings)
        results = merge_batch(spark, self.output, self.table, batch_id, merge)

        by_station_period = station_periods.unionByName(
            self._stretches(results)
        ).groupBy(STATION, PERIOD, PARTITION_COLUMN)
        result_counts = by_station_period.agg(
            coalesce(F.max("n_results"), lit(0)).alias("n_results")
        )
        merge_batch(
            spark, self.output, "stretches", batch_id, lambda: (result_counts, [])
        )

    def _with_period(self, df: DataFrame) -> DataFrame:
        return df.withColumn(PERIOD, self.options.period_of())

    def _stretches(self, df: DataFrame) -> DataFrame:
        by_station_period = self._with_period(df).groupBy(STATION, PERIOD)
        row_counts = by_station_period.agg(count("*").alias("n_results"))
        return row_counts.withColumn(PARTITION_COLUMN, self.options.bucket())

    def _merged_results(
        self,
        station_periods: DataFrame,
        load_readings: Callable[[Sequence[str]], DataFrame],
    ) -> tuple[DataFrame, list[str]]:
        """Recompute stale results and return the affected partitions' rows and keys.

        A null `n_results` in `station_periods` marks a period with new readings.
        """
        period_status = station_periods.groupBy(STATION, PERIOD).agg(
            bool_or(isnull("n_results")).alias("changed"),
            F.max("n_results").alias("n_results"),
        )
        partition_key = self.options.cell(col(PERIOD))
        recompute_periods, metrics = materialize_with_metrics(
            find_ranges_to_recompute(period_status, PERIOD),
            "redo",
            n_rows=count("*"),
            read=collect_set(partition_key),
            stale=collect_set(when(col("stale"), partition_key)),
        )

        def filter_by_periods(
            df: DataFrame, periods: DataFrame, how: str = "left_semi"
        ) -> DataFrame:
            join_keys = [STATION, PERIOD]
            n_rows = metrics["n_rows"]
            keyed_df = self._with_period(df)
            return join_lookup(
                keyed_df, periods, join_keys, how, lookup_rows=n_rows
            ).drop(PERIOD)

        stale_periods = recompute_periods.where("stale")
        derived = self.derive(
            filter_by_periods(
                load_readings(metrics["read"]).drop(PARTITION_COLUMN, BATCH),
                recompute_periods,
            )
        )
        updates = filter_by_periods(derived, stale_periods).withColumn(
            PARTITION_COLUMN, self.options.cell()
        )
        table = f"{self.output}/{self.table}"
        existing = read_partitions(
            recompute_periods.sparkSession,
            table,
            updates.schema,
            PARTITION_COLUMN,
            metrics["stale"],
        )
        return (
            filter_by_periods(existing, stale_periods, "left_anti").unionByName(
                updates
            ),
            metrics["stale"],
        )
