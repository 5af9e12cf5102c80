"""Streaming jobs that monitor the feed and the models. Late rows are always included."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    expr,
    lit,
    make_dt_interval,
    sqrt,
    substring_index,
    timestamp_seconds,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from stationcast.functions.times import SECONDS_PER_DAY, time_slot
from stationcast.operators.decoding import filter_keyed_reports
from stationcast.operators.diagnostics import compute_residuals
from stationcast.operators.joins import broadcast_if_small
from stationcast.operators.quality import daily_quality
from stationcast.operators.runs import (
    MAX_RUN_GAP_MINUTES,
    merge_runs,
    build_run_fragments,
)
from stationcast.schema import OBSERVATION_SCHEMA, PREDICTION_LOG_SCHEMA, STATION, TIME
from stationcast.sources.files import create_folder
from stationcast.sources.scratch import materialize, materialize_with_metrics
from stationcast.sources.tables import read_with_schema, write_table
from stationcast.streaming.feeds import StreamOptions, read_parquet_stream, start
from stationcast.streaming.sinks import (
    BATCH,
    PARTITION_COLUMN,
    StateTable,
    append_unseen,
    merge_batch,
    read_cells,
    stage_batch,
)

ERROR_WINDOW_DAYS = 7

DAILY_QUALITY_SCHEMA = (
    "obs_day date, n_rows bigint, n_complete bigint, n_sentinel bigint, n_late bigint"
)
RUNS_SCHEMA = "station string, run_start timestamp, run_end timestamp, n_rows bigint"
ERRORS_SCHEMA = "model_name string, period_start timestamp, n_rows bigint, rmse double, mae double, bias double"


def watch_quality(
    spark: SparkSession,
    source: str,
    output: str,
    options: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Maintain `daily_quality`: total, complete, sentinel and late row counts per report day.

    The state holds only one row per calendar day, so no watermark is needed.
    """

    def write_snapshot(days: DataFrame, _: int) -> None:
        write_table(days.repartition(1), f"{output}/daily_quality")

    daily_metrics = daily_quality(
        read_parquet_stream(spark, source, OBSERVATION_SCHEMA, options)
    )
    return start(daily_metrics, output, write_snapshot, options, mode="complete")


def _merge_runs(
    reports: DataFrame, table: str, options: StreamOptions, max_gap_minutes: int
) -> tuple[DataFrame, list[str]]:
    """Merge `reports` with the runs in `table`; return the affected partitions' rows and keys."""
    max_gap = make_dt_interval(mins=lit(max_gap_minutes))
    fragments = materialize(
        build_run_fragments(reports, max_gap_minutes), "run-fragments"
    )
    lower_bound = F.min("run_start") - max_gap
    upper_bound = F.max("run_end") + max_gap
    merge_ranges, metrics = materialize_with_metrics(
        fragments.groupBy(STATION).agg(
            lower_bound.alias("since"), upper_bound.alias("until")
        ),
        "reaches",
        n_stations=count("*"),
        first_period=F.min(options.period_of("since")),
        buckets=collect_set(options.bucket()),
    )
    existing = read_with_schema(
        reports.sparkSession, table, f"{RUNS_SCHEMA}, {PARTITION_COLUMN} string"
    )
    bucket_runs = existing.where(
        substring_index(PARTITION_COLUMN, "_", -1).isin(metrics["buckets"])
    )
    recent_runs = bucket_runs.where(
        col(PARTITION_COLUMN) >= lit(metrics["first_period"])
    )
    candidates = recent_runs.join(
        broadcast_if_small(merge_ranges, metrics["n_stations"]), STATION, "left"
    )
    overlaps_range = expr("coalesce(run_end >= since AND run_start <= until, false)")

    old_runs = stage_batch(candidates.where(overlaps_range), col(PARTITION_COLUMN))
    merged = merge_runs(
        fragments.union(old_runs.rows.select(fragments.columns)), max_gap_minutes
    )
    new_runs = stage_batch(merged, options.cell(options.period_of("run_end")))
    partitions = [*{*old_runs.cells, *new_runs.cells}]
    unchanged = candidates.where(
        col(PARTITION_COLUMN).isin(partitions) & ~overlaps_range
    ).select(existing.columns)
    return new_runs.rows.unionByName(unchanged), partitions


def track_runs(
    spark: SparkSession,
    source: str,
    output: str,
    options: StreamOptions = StreamOptions(),
    max_gap_minutes: int = MAX_RUN_GAP_MINUTES,
) -> StreamingQuery:
    """Sessionize each station's reports into `runs`. Late reports may extend or merge runs.

    Runs are partitioned by their end time and station bucket. Only runs within `max_gap_minutes`
    of the time range of a station's new reports are merged, and only partitions that lose or gain
    a run are rewritten.
    """
    table = f"{output}/runs"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge = partial(_merge_runs, batch_df, table, options, max_gap_minutes)
        merge_batch(batch_df.sparkSession, output, "runs", batch_id, merge)

    create_folder(spark, table)
    reports = filter_keyed_reports(
        read_parquet_stream(spark, source, OBSERVATION_SCHEMA, options)
    )
    return start(reports.select(STATION, TIME), output, process_batch, options)


def _aggregate_daily_errors(residuals: DataFrame, state: StateTable) -> DataFrame:
    residual = col("residual")
    day_start = timestamp_seconds(
        time_slot(col(TIME), SECONDS_PER_DAY) * SECONDS_PER_DAY
    )
    error_terms = {
        "n_rows": lit(1).cast("long"),
        "signed": residual,
        "absolute": F.abs(residual),
        "squared": residual * residual,
    }
    batch_errors = residuals.withColumns(error_terms).select(
        "model_name", day_start.alias("day"), *error_terms
    )
    by_day = state.with_previous(batch_errors).groupBy("model_name", "day")
    return by_day.agg(*[F.sum(name).alias(name) for name in error_terms])


def _compute_sliding_window_errors(daily_sums: DataFrame, days: int) -> DataFrame:
    n_rows = F.sum("n_rows")
    window_metrics = daily_sums.groupBy(
        "model_name", window("day", f"{days} days", "1 day")
    ).agg(
        n_rows.alias("n_rows"),
        sqrt(F.sum("squared") / n_rows).alias("rmse"),
        (F.sum("absolute") / n_rows).alias("mae"),
        (F.sum("signed") / n_rows).alias("bias"),
    )
    return window_metrics.select(
        "model_name",
        col("window.start").alias("period_start"),
        "n_rows",
        "rmse",
        "mae",
        "bias",
    )


def watch_errors(
    spark: SparkSession,
    source: str,
    output: str,
    options: StreamOptions = StreamOptions(),
    days: int = ERROR_WINDOW_DAYS,
) -> StreamingQuery:
    """Maintain `errors`: each model's RMSE, MAE and bias over sliding windows of `days` days.

    A window starts at every UTC midnight. Logged predictions are deduplicated into `residuals`
    and pre-aggregated by day, so only daily sums are replicated across overlapping windows.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table = f"{output}/residuals"
        staged = stage_batch(batch_df, options.cell())
        append_unseen(staged, ["model_name", STATION, TIME], table, batch_id)
        new_residuals = read_cells(staged.rows, table, staged.cells).where(
            col(BATCH) == batch_id
        )
        state = StateTable(batch_df.sparkSession, output, batch_id)
        daily_sums = state.save(_aggregate_daily_errors(new_residuals, state))
        write_table(
            _compute_sliding_window_errors(daily_sums, days), f"{output}/errors"
        )

    scored = compute_residuals(
        read_parquet_stream(spark, source, PREDICTION_LOG_SCHEMA, options)
    )
    residuals = scored.select("model_name", STATION, TIME, "residual")
    return start(residuals, output, process_batch, options)
