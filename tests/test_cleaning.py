"""Tests for the outputs and summaries of the cleaning, split and incremental refresh jobs."""

import itertools
import json

import pytest

from stationcast.operators.changes import diff_tables
from stationcast.operators.cleaning import CleaningRules, clean_reports, to_features
from stationcast.operators.splitting import SplitRules, fit_split
from stationcast.plans import prepare, refresh, screen
from stationcast.queries.features_sql import CLEAN_OBSERVATIONS, CLEANING_LEDGER
from stationcast.schema import FEATURE_COLUMNS, FEATURE_SCHEMA, OBSERVATION_SCHEMA
from tests.support.compare import assert_same_rows, run_sql
from tests.support.tables import (
    WEEK,
    timestamp_at,
    make_feature_row,
    make_df,
    collect_records,
    make_report,
    write_parquet,
    get_modification_times,
)

REPORTS = [
    make_report(1, "A", 0, 9),
    make_report(2, "A", 60, 10),
    make_report(3, "A", 120, 13),
    make_report(4, "A", 180, 12, slp="99999,9"),
    make_report(5, "A", 240, 14),
    make_report(6, "A", 300, 15, latitude="999.999"),
    make_report(7, "sparse", 0),
]


def test_cleaning_summary_accounts_for_every_row(spark, tmp_path):
    source = write_parquet(tmp_path / "raw", OBSERVATION_SCHEMA, REPORTS)
    summary = prepare.clean_table(spark, source, str(tmp_path))

    assert list(summary["rows_left"].values()) == [7, 6, 5, 5, 4, 2, 1]
    assert (summary["stations"]["threshold"], summary["gap_threshold"]) == (1, 60)
    assert summary["stations"]["stations_removed"] == 1
    assert summary["gaps_after"] == {"count": 5, "min": 60, "max": 60, "mean": 60}
    assert {name for name, count in summary["sentinels"].items() if count} == {
        "slp",
        "latitude",
    }
    assert {name for name, count in summary["nulls"].items() if count} == {"latitude"}
    assert json.loads((tmp_path / "reports" / "clean.json").read_text()) == summary


@pytest.mark.parametrize(("rates", "gap"), [("raw_gaps", 60), ("surviving_gaps", 120)])
def test_gap_after_dropped_report_depends_on_rates_option(spark, rates, gap):
    result = clean_reports(
        make_df(spark, OBSERVATION_SCHEMA, REPORTS), CleaningRules(rates=rates)
    )
    [row] = to_features(result.rows).collect()
    assert (row.tmp, row.tmp_lag1, row.dt_min, row.elevation) == (14, 13, gap, "12.5")
    assert row.time_speed == pytest.approx((1 / gap + 3 / 60) / 2)


def test_cleaning_skewed_stations_matches_reference(
    spark, awkward_dir, tmp_path, many_partitions
):
    source = f"{awkward_dir}/observations.parquet"
    rules = CleaningRules(max_block_rows=40)
    summary = prepare.clean_table(spark, source, str(tmp_path), rules)

    stage_counts = run_sql(CLEANING_LEDGER, awkward_dir).to_pylist()
    assert summary["rows_left"] == {row["stage"]: row["n_rows"] for row in stage_counts}
    expected = run_sql(CLEAN_OBSERVATIONS, awkward_dir)
    assert_same_rows(prepare.read_features(spark, str(tmp_path)), expected)


def test_retained_reports_are_unchanged_and_partitioned_by_month(spark, tmp_path):
    rows = [*REPORTS, make_report(8, "A", -1), make_report(9, "A", 0, obs_date="never")]
    source = write_parquet(tmp_path / "raw", OBSERVATION_SCHEMA, rows)
    summary = screen.drop_sparse_stations(spark, source, str(tmp_path))

    table_dir = tmp_path / "reports_by_month"
    months = sorted(
        path.name.partition("=")[2] for path in table_dir.glob("year_month=*")
    )
    assert months == ["2023-12", "2024-01", "unknown"]
    stored = collect_records(
        spark.read.parquet(str(table_dir)).drop("year_month"), "obs_id"
    )
    assert stored == [row for row in rows if row["station"] == "A"]
    assert (summary["rows_before"], summary["rows_after"]) == (9, 8)


def test_split_overwrites_output_and_includes_cutoff_in_train(
    spark, small_dir, tmp_path
):
    rows = [make_feature_row("A", minute, 5.0) for minute in range(0, 101, 10)]
    output = str(tmp_path)
    prepare.split(spark, f"{small_dir}/clean_features.parquet", output)
    summary = prepare.split(
        spark, write_parquet(tmp_path / "all", FEATURE_SCHEMA, rows), output
    )

    assert (summary["cutoff"], summary["rows"]) == (
        timestamp_at(70),
        {"train": 8, "test": 3},
    )
    assert collect_records(spark.read.parquet(f"{output}/train"), "date_ts") == rows[:8]
    assert collect_records(spark.read.parquet(f"{output}/test"), "date_ts") == rows[8:]


def test_split_accepts_uppercase_column_names(spark, tmp_path):
    df = make_df(
        spark, FEATURE_SCHEMA, [make_feature_row(station, 0, 5.0) for station in "AB"]
    )
    df.toDF(*map(str.upper, FEATURE_COLUMNS)).write.parquet(str(tmp_path / "all"))
    summary = prepare.split(spark, str(tmp_path / "all"), str(tmp_path))
    assert summary["rows"] == {"train": 2, "test": 0}


def test_trim_on_train_fits_bounds_without_test_rows(spark):
    df = make_df(
        spark, FEATURE_SCHEMA, [make_feature_row("A", n, float(n)) for n in range(101)]
    )
    assert fit_split(df).upper_bound == 95
    assert fit_split(df, SplitRules(trim_on_train=True)).upper_bound == 67


@pytest.mark.parametrize(
    ("rules", "options"),
    [
        (CleaningRules, {"rates": "future"}),
        (CleaningRules, {"gap_quantile": 95}),
        (CleaningRules, {"max_block_rows": 0}),
        (SplitRules, {"lower_quantile": 0.96}),
        (SplitRules, {"train_share": 70}),
    ],
)
def test_rejects_invalid_rules(rules, options):
    with pytest.raises(ValueError):
        rules(**options)


def test_diff_ignores_rounding_errors_but_detects_null_changes(spark):
    schema = "key int, x double, text string"
    old = [(1, 1.0, "a"), (2, 1.0, None), (3, 1.0, "a"), (4, None, "a"), (5, 1.0, None)]
    new = [
        (2, 1 + 1e-14, None),
        (3, 1.1, "a"),
        (4, 1.0, "a"),
        (5, 1.0, "b"),
        (6, None, None),
    ]
    changes_df = diff_tables(
        make_df(spark, schema, old), make_df(spark, schema, new), ["key"]
    )
    assert sorted(changes_df.collect()) == [
        (1, "delete", None, None),
        (3, "update", 1.1, "a"),
        (4, "update", 1.0, "a"),
        (5, "update", 1.0, "b"),
        (6, "insert", None, None),
    ]


def test_load_is_idempotent_after_partial_failure(
    spark, awkward_dir, tmp_path, monkeypatch
):
    reports_df = spark.read.parquet(f"{awkward_dir}/observations.parquet")
    second_load_df = reports_df.where("obs_id % 5 = 0")
    store = str(tmp_path)
    refresh.apply_load(reports_df.where("obs_id % 5 != 0"), "first", store)
    before = prepare.read_features(spark, store).toArrow()
    replace_partitions = refresh.replace_partitions

    def fail_after_first_partition(df, table, column, months):
        replace_partitions(df.where(df[column] == months[0]), table, column, months[:1])
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(refresh, "replace_partitions", fail_after_first_partition)
        refresh.apply_load(second_load_df, "second", store)

    retry_summary = refresh.apply_load(second_load_df, "second", store)
    assert len(retry_summary["months_rewritten"]) > 1
    mtimes = get_modification_times(tmp_path / "features")
    assert refresh.apply_load(second_load_df, "second", store) == retry_summary
    assert get_modification_times(tmp_path / "features") == mtimes

    after = prepare.read_features(spark, store)
    assert_same_rows(after, run_sql(CLEAN_OBSERVATIONS, awkward_dir))
    expected = diff_tables(spark.createDataFrame(before), after, ["station", "date_ts"])
    assert_same_rows(spark.read.parquet(f"{store}/changes/load=second"), expected)
    with pytest.raises(ValueError, match="other reports"):
        refresh.apply_load(reports_df, "second", store)


def test_load_recomputes_only_data_affected_by_new_rows_or_thresholds(spark, tmp_path):
    ids = itertools.count()
    loaded_rows = []
    store = str(tmp_path / "store")

    def make_series(station, minutes):
        return [
            make_report(next(ids), station, minute, minute % 17) for minute in minutes
        ]

    def load_and_verify(name, rows):
        loaded_rows.extend(rows)
        summary = refresh.apply_load(
            make_df(spark, OBSERVATION_SCHEMA, rows), name, store
        )
        write_parquet(
            tmp_path / "observations.parquet", OBSERVATION_SCHEMA, loaded_rows
        )
        assert_same_rows(
            prepare.read_features(spark, store), run_sql(CLEAN_OBSERVATIONS, tmp_path)
        )
        return summary

    initial_rows = make_series("A", range(0, 20 * WEEK, 360)) + make_series(
        "B", range(0, 20 * WEEK, 360)
    )
    initial_rows += make_series("slow", range(0, 14_400, 720)) + make_series(
        "tiny", range(0, 1800, 360)
    )
    assert load_and_verify("first", initial_rows)["weeks_cleaned"] > 40

    late_arrival = load_and_verify("straggler", make_series("A", [10 * WEEK + 90]))
    assert late_arrival["changes"] == {"insert": 1, "update": 2, "delete": 0}
    assert (late_arrival["weeks_cleaned"], late_arrival["months_rewritten"]) == (
        3,
        ["2024-03"],
    )

    # These long gaps raise the gap threshold, so "slow" gains 17 feature rows without new reports.
    longer_gaps = load_and_verify(
        "longer-gaps", make_series("B", range(30 * WEEK, 30 * WEEK + 72_000, 720))
    )
    assert longer_gaps["changes"] == {"insert": 99 + 17, "update": 0, "delete": 0}

    # "tiny" now has more reports than "slow", so "slow" is dropped as the sparse station instead.
    station_growth = load_and_verify(
        "growth", make_series("tiny", range(9 * WEEK, 10 * WEEK, 360))
    )
    assert station_growth["changes"] == {"insert": 2 + 27, "update": 0, "delete": 17}


def test_rejects_path_traversal_in_load_name(spark, tmp_path):
    with pytest.raises(ValueError, match="load name"):
        refresh.apply_load(
            make_df(spark, OBSERVATION_SCHEMA, []), "a/../../b", str(tmp_path)
        )
