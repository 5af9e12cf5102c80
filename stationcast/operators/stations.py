"""Sparse-station filtering: drop all rows of stations with too few reports."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from stationcast.operators.decoding import with_report_time
from stationcast.operators.joins import join_lookup
from stationcast.operators.quantiles import exact_quantiles
from stationcast.operators.timetable import TimeIndex, build_time_index
from stationcast.schema import STATION
from stationcast.sources.scratch import materialize

SPARSE_STATION_QUANTILE = 0.05


@dataclass(frozen=True)
class StationCounts:
    """Per-station filter results (`station`, `n_rows`, `threshold`, `kept`) and overall totals."""

    stations: DataFrame
    threshold: float | None
    n_rows: int
    n_stations: int
    n_rows_kept: int
    n_stations_kept: int

    def keep(self, reports: DataFrame) -> DataFrame:
        """Filter out reports whose station is null or was flagged as sparse."""
        has_station = col(STATION).isNotNull()
        sparse_stations = self.stations.where(has_station & ~col("kept")).select(
            STATION
        )
        n_removed = self.n_stations - self.n_stations_kept
        return join_lookup(
            reports.where(has_station),
            sparse_stations,
            [STATION],
            "left_anti",
            lookup_rows=n_removed,
        )

    def summary(self) -> dict[str, float | None]:
        """Return the threshold and the before/after row and station counts for a job report."""
        return {
            "threshold": self.threshold,
            "rows_before": self.n_rows,
            "rows_after": self.n_rows_kept,
            "stations_before": self.n_stations,
            "stations_after": self.n_stations_kept,
            "stations_removed": self.n_stations - self.n_stations_kept,
        }


def count_by_station(reports: DataFrame) -> DataFrame:
    """Count rows per station as `n_rows`, treating null stations as one group."""
    return reports.groupBy(STATION).agg(count("*").alias("n_rows"))


def apply_station_threshold(
    rows_per_station: DataFrame, probability: float = SPARSE_STATION_QUANTILE
) -> StationCounts:
    """Mark non-null stations as kept if `n_rows` is strictly above a quantile of all counts."""
    counts = materialize(rows_per_station, "station-counts")
    [threshold] = exact_quantiles(counts, "n_rows", [probability])
    threshold_lit = lit(threshold).cast("long")
    is_kept = col(STATION).isNotNull() & (col("n_rows") > threshold_lit)
    kept_row_count = when(is_kept, col("n_rows"))
    totals = counts.agg(
        F.sum("n_rows").alias("n_rows"),
        count("*").alias("n_stations"),
        F.sum(kept_row_count).alias("n_rows_kept"),
        count(kept_row_count).alias("n_stations_kept"),
    ).first()
    return StationCounts(
        counts.withColumns({"threshold": threshold_lit, "kept": is_kept}),
        threshold,
        **{name: total or 0 for name, total in totals.asDict().items()},
    )


def screen_stations(
    reports: DataFrame, probability: float = SPARSE_STATION_QUANTILE
) -> tuple[StationCounts, TimeIndex]:
    """Compute station counts and the kept stations' time index in one scan of the raw reports."""
    time_index = build_time_index(with_report_time(reports))
    station_counts = apply_station_threshold(time_index.rows_per_station(), probability)
    return station_counts, replace(
        time_index, weeks=station_counts.keep(time_index.weeks)
    )
