"""Incremental refresh of a feature table as new loads of reports arrive.

The store holds the loads and their time index, from which the station and gap thresholds are
recomputed. Only the station-weeks that a load can affect are reprocessed: weeks it has reports for,
weeks with a gap between the old and new thresholds, all weeks of a station that is no longer
sparse, and weeks whose rate features look back into any of these.

A load's change set and updated month partitions are staged before the load is committed, and the
feature table is only modified after the commit, so a run interrupted at any point can be resumed.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date, timedelta
from itertools import count, takewhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count_if,
    isnull,
    lit,
    sort_array,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from stationcast.concurrency import run_actions_concurrently
from stationcast.functions.times import SECONDS_PER_DAY, year_month
from stationcast.operators.changes import diff_tables
from stationcast.operators.cleaning import (
    CleaningRules,
    clean_parsed_reports,
    to_features,
    to_numbers,
)
from stationcast.operators.decoding import with_report_time
from stationcast.operators.gaps import gap_threshold
from stationcast.operators.joins import join_lookup
from stationcast.operators.reach import find_ranges_to_recompute
from stationcast.operators.series import BLOCK, BLOCK_SECONDS, with_week_block
from stationcast.operators.stations import apply_station_threshold
from stationcast.operators.timetable import TimeIndex, has_gap_between, build_time_index
from stationcast.plans.reporting import Report, publish_report
from stationcast.schema import (
    FEATURE_SCHEMA,
    RAW_COLUMNS,
    STATION,
    TIME,
    require_columns,
)
from stationcast.sources.files import create_folder, read_json, write_json
from stationcast.sources.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_scope,
)
from stationcast.sources.tables import (
    read_partitions,
    read_table,
    replace_partitions,
    write_table,
)

CHANGE_TYPES = ("insert", "update", "delete")
LOAD_COLUMNS = ("obs_id", *RAW_COLUMNS)
WEEK_KEYS = (STATION, BLOCK)
MONTH, NO_MONTH = "year_month", "unknown"


@dataclass(frozen=True)
class _Weeks:
    """A materialized set of station-weeks, one row each, and the month partitions they span."""

    rows: DataFrame
    size: int
    months: list[str]

    @classmethod
    def of(cls, rows: DataFrame) -> "_Weeks":
        aggregates = {"size": F.count("*"), "numbers": collect_set(BLOCK)}
        weeks_df, metrics = materialize_with_metrics(rows, "weeks", **aggregates)
        n_days = BLOCK_SECONDS // SECONDS_PER_DAY
        epoch = date(1970, 1, 1)
        boundary_days = {
            block * n_days + offset
            for block in metrics["numbers"]
            for offset in (0, n_days - 1)
        }
        valid_days = [
            day
            for day in boundary_days
            if (date.min - epoch).days <= day <= (date.max - epoch).days
        ]
        return cls(
            weeks_df,
            metrics["size"],
            [*{str(epoch + timedelta(day))[:7] for day in valid_days}],
        )

    def join(self, rows: DataFrame, how: str) -> DataFrame:
        return join_lookup(rows, self.rows, WEEK_KEYS, how, lookup_rows=self.size)

    def pick(self, rows: DataFrame) -> DataFrame:
        """Filter `rows` to these station-weeks. Requires the timestamp and month columns."""
        pruned_df = rows.where(col(MONTH).isin(*self.months, NO_MONTH))
        return self.join(with_week_block(pruned_df), "left_semi").drop(BLOCK)


def _with_month(rows: DataFrame) -> DataFrame:
    return rows.withColumn(MONTH, coalesce(year_month(col(TIME)), lit(NO_MONTH)))


def _load_checksum() -> Column:
    return F.sum(xxhash64(*LOAD_COLUMNS).cast("decimal(20, 0)")).cast("string")


@dataclass(frozen=True)
class _Store:
    """A store's root folder and its commit log, with one entry per committed load."""

    spark: SparkSession
    folder: str
    entries: list[dict]

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "_Store":
        create_folder(spark, f"{folder}/features")
        entries = (
            read_json(spark, f"{folder}/_state/load-{index}.json") for index in count()
        )
        return cls(spark, folder, list(takewhile(bool, entries)))

    def state(self, table: str, ahead: int = 0) -> str:
        """Return a state table's path. Two folders alternate so state survives a failed load."""
        return f"{self.folder}/_state/{(len(self.entries) + ahead) % 2}/{table}"

    def features(self, months: Sequence[str]) -> DataFrame:
        schema = StructType.fromDDL(f"{FEATURE_SCHEMA}, {MONTH} string")
        return read_partitions(
            self.spark, f"{self.folder}/features", schema, MONTH, months
        )

    def keep(self, load: DataFrame, load_name: str) -> DataFrame:
        """Write `load` partitioned by month and return its reports plus all committed reports."""
        reports_df = _with_month(with_report_time(load))
        write_table(reports_df, f"{self.folder}/loads/load={load_name}", [MONTH])
        reader = self.spark.read.schema(f"{reports_df.schema.toDDL()}, load string")
        load_names = [load_name, *(entry["report"]["load"] for entry in self.entries)]
        return reader.parquet(f"{self.folder}/loads").where(
            col("load").isin(load_names)
        )

    def commit(self, entry: dict) -> "_Store":
        write_json(
            self.spark, f"{self.folder}/_state/load-{len(self.entries)}.json", entry
        )
        return replace(self, entries=[*self.entries, entry])

    def finish(self) -> None:
        """Apply the last commit's staged partitions to the feature table, if not yet applied."""
        marker_path = f"{self.folder}/_state/merged.json"
        if self.entries and read_json(self.spark, marker_path) != len(self.entries):
            if months := self.entries[-1]["report"]["months_rewritten"]:
                staged_df = self.spark.read.parquet(self.state("months"))
                replace_partitions(staged_df, f"{self.folder}/features", MONTH, months)
            write_json(self.spark, marker_path, len(self.entries))


def _merge_time_index(
    store: _Store, reports_df: DataFrame, load_name: str
) -> TimeIndex:
    """Return the time index of all reports, with each week's feature row count in `n_results`.

    The count is null for weeks `touched` by the load `load_name`, and for sparse stations.
    """
    touched_weeks = _Weeks.of(
        with_week_block(reports_df.where(col("load") == load_name))
        .select(*WEEK_KEYS)
        .distinct()
    )
    rebuilt_index = build_time_index(touched_weeks.pick(reports_df))
    weeks_df = rebuilt_index.weeks.selectExpr(
        "*", "CAST(NULL AS long) AS n_results", "true AS touched"
    )
    if store.entries:
        untouched_df = touched_weeks.join(
            store.spark.read.parquet(store.state("weeks")), "left_anti"
        )
        weeks_df = materialize(
            weeks_df.unionByName(untouched_df.withColumn("touched", lit(False))),
            "weeks",
        )
    return replace(rebuilt_index, weeks=weeks_df)


def _recompute_features(
    reports_df: DataFrame, weeks: _Weeks, max_gap: float | None, rules: CleaningRules
) -> DataFrame:
    n_rows, max_week_rows = weeks.rows.agg(F.sum("n_rows"), F.max("n_rows")).first()
    time_index = TimeIndex(weeks.rows, n_rows or 0, max_week_rows or 0)
    cleaned_df = clean_parsed_reports(
        to_numbers(weeks.pick(reports_df)), time_index, max_gap, rules
    )
    return _with_month(to_features(cleaned_df))


def _stage_changes(
    store: _Store, load_name: str, stale: _Weeks, refreshed_df: DataFrame
) -> Report:
    """Diff the `stale` weeks against `refreshed_df`, and stage the changes and new partitions."""
    existing_df = stale.pick(store.features(stale.months))
    changes_df = diff_tables(
        existing_df.drop(MONTH), refreshed_df.drop(MONTH), [STATION, TIME]
    )
    written_df = _with_month(
        write_table(changes_df, f"{store.folder}/changes/load={load_name}")
    )
    count_exprs = [
        count_if(col("change_type") == change_type) for change_type in CHANGE_TYPES
    ]
    months, *n_changes = written_df.agg(
        sort_array(collect_set(MONTH)), *count_exprs
    ).first()
    retained_df = stale.join(with_week_block(store.features(months)), "left_anti").drop(
        BLOCK
    )
    replacement_df = refreshed_df.where(col(MONTH).isin(months)).hint(
        "rebalance", MONTH
    )
    write_table(retained_df.unionByName(replacement_df), store.state("months", ahead=1))
    change_counts = dict(zip(CHANGE_TYPES, n_changes, strict=True))
    return {"load": load_name, "changes": change_counts, "months_rewritten": months}


def _stage_load(
    store: _Store, load: DataFrame, load_name: str, rules: CleaningRules
) -> dict:
    """Stage `load` without modifying the feature table, and return its commit log entry."""
    reports_df = store.keep(load, load_name)
    time_index = _merge_time_index(store, reports_df, load_name)
    station_stats = apply_station_threshold(
        time_index.rows_per_station(), rules.station_quantile
    )
    filtered_index = replace(time_index, weeks=station_stats.keep(time_index.weeks))
    max_gap = gap_threshold(filtered_index.gap_counts(), rules.gap_quantile)

    previous_max_gap = store.entries[-1]["gap_threshold"] if store.entries else max_gap
    is_changed = isnull("n_results") | has_gap_between(
        previous_max_gap or 0, max_gap or 0
    )
    weeks_to_recompute = _Weeks.of(
        find_ranges_to_recompute(
            filtered_index.placed.withColumn("changed", is_changed), BLOCK
        )
    )
    station_flags_df = station_stats.stations.select(STATION, "kept")
    weeks_df = join_lookup(
        time_index.weeks,
        station_flags_df,
        [STATION],
        lookup_rows=station_stats.n_stations,
    )
    sparse_weeks_df = weeks_df.where("NOT kept AND (touched OR n_results > 0)").select(
        *WEEK_KEYS
    )
    stale = _Weeks.of(
        weeks_to_recompute.rows.where("stale").select(*WEEK_KEYS).union(sparse_weeks_df)
    )
    refreshed_df = materialize(
        stale.pick(_recompute_features(reports_df, weeks_to_recompute, max_gap, rules)),
        "refreshed",
    )

    def write_week_state() -> None:
        combined_df = stale.rows.unionByName(
            with_week_block(refreshed_df), allowMissingColumns=True
        )
        week_counts = replace(
            stale,
            rows=combined_df.groupBy(*WEEK_KEYS).agg(F.count(TIME).alias("n_new")),
        )
        n_results = when(col("kept"), coalesce("n_new", "n_results"))
        state_df = week_counts.join(weeks_df, "left").withColumn("n_results", n_results)
        write_table(
            state_df.drop("n_new", "kept", "touched"), store.state("weeks", ahead=1)
        )

    report, (checksum,), _ = run_actions_concurrently(
        store.spark,
        [
            lambda: _stage_changes(store, load_name, stale, refreshed_df),
            reports_df.where(col("load") == load_name).agg(_load_checksum()).first,
            write_week_state,
        ],
    )
    report["weeks_cleaned"] = weeks_to_recompute.size
    return {
        "report": report,
        "digest": checksum,
        "rules": repr(rules),
        "gap_threshold": max_gap,
    }


def apply_load(
    load: DataFrame, load_name: str, folder: str, rules: CleaningRules = CleaningRules()
) -> Report:
    """Incrementally update the `features` table in `folder` to match a full rebuild from all loads.

    The load's inserts, updates and deletes are recorded in `changes/load=<load_name>`, and only the
    month partitions with changes are rewritten. The operation is idempotent: reapplying a load
    completes it if it was interrupted, and is otherwise a no-op. Raises ValueError if `load_name`
    was already used for different reports, or if `rules` differ from the store's.
    """
    if not re.fullmatch(r"[\w.-]+", load_name):
        raise ValueError(
            f"a load name may hold only letters, digits, '_', '.' and '-': {load_name!r}"
        )
    spark = load.sparkSession
    load = require_columns(load, LOAD_COLUMNS).select(*LOAD_COLUMNS)
    store = _Store.open(spark, folder)
    if store.entries and store.entries[0]["rules"] != repr(rules):
        raise ValueError(f"{folder} was cleaned with {store.entries[0]['rules']}")
    store.finish()
    entry = next(
        (entry for entry in store.entries if entry["report"]["load"] == load_name), None
    )
    if entry is None:
        with scratch_scope(spark):
            entry = _stage_load(store, load, load_name, rules)
        store.commit(entry).finish()
    elif entry["digest"] != load.agg(_load_checksum()).first()[0]:
        raise ValueError(
            f"the load {load_name!r} was already applied, with other reports"
        )
    return publish_report(spark, folder, "refresh", entry["report"])


def refresh(
    spark: SparkSession,
    source: str,
    load_name: str,
    output: str,
    rules: CleaningRules = CleaningRules(),
) -> Report:
    """Merge a Parquet table of raw reports into the feature table stored in `output`."""
    return apply_load(read_table(spark, source), load_name, output, rules)
