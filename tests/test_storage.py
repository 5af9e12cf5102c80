"""Tests for scratch tables, partition overwrites and file reads."""

import pandas as pd

from stationcast.concurrency import run_actions_concurrently
from stationcast.sources.files import read_json, write_json
from stationcast.sources.scratch import materialize, scratch_scope
from stationcast.sources.tables import read_table, replace_partitions, write_table
from tests.support.tables import timestamp_at, make_df, collect_records


def test_scratch_scope_cleans_up_only_its_own_tables(spark, tmp_path, monkeypatch):
    conf_overrides = {"spark.checkpoint.dir": str(tmp_path)}
    original_get = spark.conf.get
    monkeypatch.setattr(
        spark.conf,
        "get",
        lambda *args: conf_overrides.get(args[0]) or original_get(*args),
    )
    (tmp_path / "of another job").touch()

    outer_scope_df = materialize(spark.range(3), "lasting")
    with scratch_scope(spark):
        run_actions_concurrently(
            spark, [lambda: materialize(spark.range(3), "passing")] * 2
        )
        assert len([*tmp_path.glob("*/passing-*")]) == 2

    assert not [*tmp_path.glob("*/passing-*")]
    assert (tmp_path / "of another job").exists()
    assert outer_scope_df.count() == 3


def test_replace_partitions_overwrites_or_clears_only_listed_partitions(
    spark, tmp_path
):
    schema = "value int, part string"
    table_path = str(tmp_path / "table")
    write_table(
        make_df(spark, schema, [(1, "a"), (2, "b"), (3, "c")]), table_path, ["part"]
    )
    replace_partitions(
        make_df(spark, schema, [(4, "a"), (5, "d")]), table_path, "part", ["a", "b"]
    )
    assert sorted(spark.read.parquet(table_path).collect()) == [
        (3, "c"),
        (4, "a"),
        (5, "d"),
    ]


def test_read_json_treats_truncated_file_as_missing(spark, tmp_path):
    write_json(spark, str(tmp_path / "whole"), {"é": [1, None]})
    (tmp_path / "half").write_text('{"rows": ')
    contents = [
        read_json(spark, str(tmp_path / name)) for name in ("whole", "half", "absent")
    ]
    assert contents == [{"é": [1, None]}, None, None]


def test_naive_timestamps_are_read_as_utc(spark, tmp_path, configure):
    configure("spark.sql.session.timeZone", "America/New_York")
    # The second timestamp falls in New York's DST gap if read as local time.
    timestamps = [timestamp_at(0.0001), timestamp_at(69 * 24 * 60 + 150)]
    naive_timestamps = pd.Series(
        [ts.replace(tzinfo=None) for ts in timestamps], dtype="datetime64[us]"
    )
    pd.DataFrame({"date_ts": naive_timestamps}).to_parquet(tmp_path / "log")
    actual = collect_records(read_table(spark, str(tmp_path / "log")), "date_ts")
    assert [row["date_ts"] for row in actual] == timestamps
