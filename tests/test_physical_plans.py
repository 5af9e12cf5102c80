"""Tests for physical plan properties that matter at scale but go unnoticed on small data."""

import re

import pytest
from stationcast.operators.cleaning import clean_reports, to_features
from stationcast.operators.splitting import fit_split
from stationcast.queries import diagnostics, features, screening, training_data
from stationcast.queries.dataset import table
from stationcast.sources.archives import (
    index_archives,
    read_latest_members,
    extract_latest_members,
)


@pytest.fixture
def final_plan(capsys, configure):
    """Provide a function that runs a query and returns its final adaptive (AQE) plan."""
    configure("spark.sql.maxMetadataStringLength", 1000)

    def execute_and_explain(df):
        df.collect()
        df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return execute_and_explain


@pytest.mark.parametrize(
    "analysis",
    [
        features.temperature_rate_features,
        features.leak_free_rate_features,
        features.temperature_spikes,
        features.interpolate_measures,
        screening.station_quality_report,
        screening.same_time_report_audit,
    ],
)
def test_raw_reports_are_scanned_and_parsed_once(
    spark, small_dir, final_plan, analysis
):
    plan = final_plan(analysis(spark, small_dir))
    assert plan.count("FileScan") == 1
    assert plan.count("RLIKE(obs_date") == 1
    assert "remarks" not in plan
    assert not re.search("SinglePartition|Python|Arrow|Broadcast|Cartesian", plan)


def test_cleaning_shuffles_reports_once(spark, small_dir, final_plan):
    plan = final_plan(
        to_features(clean_reports(table(spark, small_dir, "observations")).rows)
    )
    assert plan.count("observations.parquet") == 1
    assert (
        len(re.findall(r"- Exchange hashpartitioning\(station#\d+, _block", plan)) == 1
    )
    assert (
        len(re.findall(r"Sort \[station#\d+ ASC NULLS FIRST, _block[^]]*date_ts", plan))
        <= 2
    )
    assert not re.search(r"Sort \[[^]]*(short_gap|complete)", plan)
    assert "SinglePartition" not in plan


def test_archive_table_is_not_shuffled(
    spark, small_dir, final_plan, configure, tmp_path
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    archives_df = table(spark, small_dir, "station_archives")
    members, _ = index_archives(archives_df, f"{tmp_path}/staging")
    assert "hashpartitioning" not in final_plan(
        read_latest_members(archives_df, members)
    )
    plan = final_plan(
        extract_latest_members(members, f"{tmp_path}/csv", f"{tmp_path}/staging")
    )
    assert "archive_bytes" not in plan


@pytest.mark.parametrize(
    "analysis", [features.decode_observations, training_data.prefix_folds]
)
def test_narrow_transformations_do_not_shuffle(spark, small_dir, final_plan, analysis):
    assert "Exchange" not in final_plan(analysis(spark, small_dir))


@pytest.mark.parametrize(
    "analysis",
    [
        screening.sentinel_profile,
        screening.null_profile,
        diagnostics.prediction_metrics,
    ],
)
def test_profiles_use_partial_aggregation_and_single_shuffle(
    spark, small_dir, final_plan, analysis
):
    plan = final_plan(analysis(spark, small_dir))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)
    assert "partial_count" in plan


def test_split_predicates_are_pushed_down_to_scan(spark, small_dir, final_plan):
    df = table(spark, small_dir, "clean_features")
    pushed_filters = final_plan(fit_split(df).sides(df)["test"]).partition(
        "PushedFilters"
    )[2]
    for predicate in (
        "GreaterThanOrEqual(tmp",
        "LessThanOrEqual(tmp",
        "GreaterThan(date_ts",
    ):
        assert predicate in pushed_filters


def test_decoding_codegen_stays_within_jit_method_size_limit(spark, small_dir, capsys):
    features.decode_observations(spark, small_dir).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    # The JVM does not JIT-compile methods larger than 8000 bytes; they stay interpreted.
    assert max(map(int, method_sizes)) <= 8000
