"""Row counts and data quality metrics for each stage of the cleaning pipeline."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, lit, struct, when

from stationcast.functions.fields import FIELDS
from stationcast.operators.cleaning import STAGE_FILTERS, CleaningResult
from stationcast.operators.summaries import aggregate_to_rows
from stationcast.schema import STATION


def _count_stage_rows_by_station(result: CleaningResult) -> DataFrame:
    """Count each station's remaining rows after every stage, with one column per stage."""
    n_rows = col("n_rows")
    station_stages = {"read": n_rows, "stations": when(col("kept"), n_rows)}
    row_stages = {
        stage: expr(predicate).cast("long")
        for stage, predicate in STAGE_FILTERS.items()
    }
    station_counts_df = result.census.stations.withColumns(station_stages).select(
        STATION, *station_stages
    )
    row_flags_df = result.rows.withColumns(row_stages).select(STATION, *row_stages)
    by_station = station_counts_df.unionByName(
        row_flags_df, allowMissingColumns=True
    ).groupBy(STATION)
    return by_station.agg(
        *[F.sum(stage).alias(stage) for stage in station_stages | row_stages]
    )


def summarize_cleaning_stages(result: CleaningResult) -> DataFrame:
    """Return one row per stage with its threshold and the rows and stations kept and removed."""
    thresholds = {
        "stations": result.census.threshold,
        "short_gaps": result.gap_threshold,
    }
    counts_df = _count_stage_rows_by_station(result).drop(STATION)
    row_counts = [coalesce(F.sum(stage), lit(0)) for stage in counts_df.columns]
    station_counts = [count_if(col(stage) > 0) for stage in counts_df.columns]
    summaries = [
        struct(
            lit(i).alias("stage_no"),
            lit(stage).alias("stage"),
            row_counts[i].alias("n_rows"),
            station_counts[i].alias("n_stations"),
            (row_counts[max(i - 1, 0)] - row_counts[i]).alias("rows_removed"),
            (station_counts[max(i - 1, 0)] - station_counts[i]).alias(
                "stations_removed"
            ),
            lit(thresholds.get(stage)).cast("double").alias("threshold"),
        )
        for i, stage in enumerate(counts_df.columns)
    ]
    return aggregate_to_rows(counts_df, summaries)


def _build_metrics_struct(name: str, aggregates: dict[str, str]) -> Column:
    fields = ", ".join(f"{aggregate} AS {key}" for key, aggregate in aggregates.items())
    return expr(f"struct({fields}) AS {name}")


def build_cleaning_metrics() -> list[Column]:
    """Build the aggregates to observe on a cleaning result's rows while its features are written.

    They cover the rows remaining after each step, gap statistics before and after step 3, sentinel
    counts per field before step 4, and null counts per field after it.
    """

    def build_gap_stats(gap_expr: str) -> dict[str, str]:
        return {stat: f"{stat}({gap_expr})" for stat in ("count", "min", "max", "mean")}

    sentinel_counts = {
        name: f"count_if(short_gap AND find_in_set('{name}', sentinels) > 0)"
        for name in FIELDS
    }
    return [
        _build_metrics_struct(
            "rows_left",
            {
                stage: f"count_if({predicate})"
                for stage, predicate in STAGE_FILTERS.items()
            },
        ),
        _build_metrics_struct("gaps_before", build_gap_stats("dt_min")),
        _build_metrics_struct(
            "gaps_after", build_gap_stats("if(short_gap, dt_min, NULL)")
        ),
        _build_metrics_struct("sentinels", sentinel_counts),
        _build_metrics_struct(
            "nulls", {name: f"count_if(complete AND {name} IS NULL)" for name in FIELDS}
        ),
    ]
