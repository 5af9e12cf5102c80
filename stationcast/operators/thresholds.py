"""Estimate all cleaning and trimming thresholds before running either step."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from stationcast.concurrency import run_actions_concurrently
from stationcast.operators.decoding import decode, with_report_time
from stationcast.operators.gaps import LONG_GAP_QUANTILE, gap_threshold
from stationcast.operators.quantiles import approx_quantiles
from stationcast.operators.splitting import SplitRules
from stationcast.operators.stations import SPARSE_STATION_QUANTILE, count_by_station
from stationcast.operators.timetable import build_time_index
from stationcast.schema import LABEL
from stationcast.sources.scratch import materialize_with_metrics, scratch_scope
from stationcast.sources.tables import create_small_table

THRESHOLD_SCHEMA = (
    "threshold_name string, probability double, n_values bigint, estimate double"
)


def _estimate_column_thresholds(
    rows: DataFrame, column: str, probabilities: dict[str, float], rank_error: float
) -> list[tuple]:
    value = col(column).cast("double")
    quantiles = approx_quantiles(value, list(probabilities.values()), rank_error)
    n_values, estimates = rows.agg(count(value), quantiles).first()
    return [
        (name, probability, n_values, estimates[index] if n_values else None)
        for index, (name, probability) in enumerate(probabilities.items())
    ]


def _compute_gap_thresholds(reports: DataFrame) -> list[tuple]:
    """Compute the exact gap threshold. Gaps are pre-aggregated, so approximating is no cheaper."""
    counts = build_time_index(with_report_time(reports)).gap_counts()
    materialized, metrics = materialize_with_metrics(
        counts, "gap-counts", n_gaps=F.sum("n_gaps")
    )
    return [
        (
            "gap_minutes",
            LONG_GAP_QUANTILE,
            metrics["n_gaps"] or 0,
            gap_threshold(materialized),
        )
    ]


def estimate_thresholds(reports: DataFrame, rank_error: float) -> DataFrame:
    """Return one row per threshold, each estimated independently from all raw reports."""
    spark = reports.sparkSession
    split_rules = SplitRules()
    station_quantiles = {"station_rows": SPARSE_STATION_QUANTILE}
    label_quantiles = {
        "tmp_low": split_rules.lower_quantile,
        "tmp_high": split_rules.upper_quantile,
    }
    actions = [
        partial(
            _estimate_column_thresholds,
            count_by_station(reports),
            "n_rows",
            station_quantiles,
            rank_error,
        ),
        partial(_compute_gap_thresholds, reports),
        partial(
            _estimate_column_thresholds,
            decode(reports, [LABEL]),
            LABEL,
            label_quantiles,
            rank_error,
        ),
    ]
    with scratch_scope(spark):
        results = run_actions_concurrently(spark, actions)
    return create_small_table(
        spark, [row for rows in results for row in rows], THRESHOLD_SCHEMA
    )
