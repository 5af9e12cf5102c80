"""Streaming output is independent of micro-batch boundaries and restarts."""

import os
from collections import Counter
from functools import partial
from itertools import product

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from stationcast.ml.fitting import load_model, predict
from stationcast.operators.inputs import filter_usable_rows
from stationcast.plans import models
from stationcast.queries import live, live_sql
from stationcast.queries.common_sql import (
    IS_COMPLETE,
    DECODED_CTE,
    IS_LATE,
    gaps_cte,
    number,
)
from stationcast.queries.features_sql import features_cte
from stationcast.schema import FEATURE_SCHEMA, OBSERVATION_SCHEMA
from stationcast.sources.tables import read_with_schema
from stationcast.streaming import features, ingest, monitors, sinks
from stationcast.streaming.feeds import StreamOptions
from tests.support import brute_force
from tests.support.compare import assert_same_rows, run_sql, to_pandas
from tests.support.tables import (
    DAY,
    WEEK,
    make_arrow_table,
    timestamp_at,
    collect_records,
    make_report,
    write_parquet,
    get_modification_times,
)

ONE_FILE_PER_BATCH = StreamOptions(files_per_batch=1, station_buckets=2)


class StreamHarness:
    """Manages the source and output directories of a streaming query under test."""

    def __init__(self, spark, base_dir):
        self.spark = spark
        self.source = base_dir / "feed"
        self.output = base_dir / "output"
        self.source.mkdir()

    def deliver(self, table, age_days=0):
        file_index = len(os.listdir(self.source))
        path = self.source / f"{file_index}.parquet"
        pq.write_table(table, path)
        os.utime(path, (file_index + 1e9 - age_days * 86_400,) * 2)

    def run(self, stream):
        stream(
            str(self.source), str(self.output), ONE_FILE_PER_BATCH
        ).awaitTermination()

    def forget_commit(self, batch_id):
        """Delete a batch's commit file to simulate a failure between its last write and commit."""
        (self.output / "_checkpoint" / "commits" / str(batch_id)).unlink()
        (self.output / "_checkpoint" / "commits" / f".{batch_id}.crc").unlink(
            missing_ok=True
        )

    def run_with_restart(self, stream, table):
        """Process `table` in three batches plus an empty one, replaying the second batch."""
        batch_size = table.num_rows // 3
        self.deliver(table[:batch_size])
        self.deliver(table[batch_size : 2 * batch_size])
        self.run(stream)
        self.forget_commit(1)
        self.deliver(table[:0])
        self.deliver(table[2 * batch_size :])
        self.run(stream)

    def table(self, name, schema):
        return read_with_schema(self.spark, str(self.output / name), schema)

    def obs_ids(self, name):
        return Counter(
            row["obs_id"]
            for row in collect_records(self.table(name, OBSERVATION_SCHEMA))
        )


@pytest.fixture
def feed(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


@pytest.fixture
def reports(awkward_dir):
    """Unordered raw reports."""
    return pq.read_table(f"{awkward_dir}/observations.parquet")


@pytest.fixture(scope="module")
def saved_model(spark, medium_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("fit")
    models.fit(
        spark, "elastic", f"{medium_dir}/train_features.parquet", str(output_dir)
    )
    return str(output_dir / "model")


def obs_ids_where(condition, data_dir):
    result = run_sql(
        f"WITH {DECODED_CTE} SELECT obs_id FROM decoded WHERE {condition}", data_dir
    )
    return Counter(result["obs_id"].to_pylist())


def compute_batch_predictions(spark, model_path, data_dir):
    """Compute the expected streaming predictions from features built in SQL."""
    sql = f"""WITH {DECODED_CTE}, on_time AS (FROM placed WHERE NOT {IS_LATE}), {gaps_cte("on_time")},
        short_gaps AS (FROM gaps WHERE dt_min <= 180), {features_cte("short_gaps")} FROM features"""
    features_df = filter_usable_rows(spark.createDataFrame(run_sql(sql, data_dir)))
    predictions = predict(load_model(model_path), features_df)
    return predictions.select("station", "date_ts", "tmp", "tmp_lag1", "prediction")


def compute_station_totals(files, temp_dir):
    schema = f"file_name string, {OBSERVATION_SCHEMA}"
    write_parquet(temp_dir / "observations.parquet", schema, brute_force.load(files))
    sql = f"""WITH {DECODED_CTE}
        SELECT station, count(DISTINCT file_name) AS n_files, count(*) AS n_rows,
            min(date_ts) AS first_ts, max(date_ts) AS last_ts
        FROM numbers GROUP BY station"""
    return run_sql(sql, temp_dir)


def test_each_report_is_decoded_once_or_quarantined(spark, feed, reports, awkward_dir):
    feed.run_with_restart(partial(ingest.decode_reports, spark), reports)
    expected = run_sql(live_sql.STREAM_DECODE_OBSERVATIONS, awkward_dir)
    assert_same_rows(feed.table("decoded", ingest.DECODED_SCHEMA), expected)
    is_invalid = f"station IS NULL OR date_ts IS NULL OR NOT ({IS_COMPLETE})"
    assert feed.obs_ids("quarantine") == obs_ids_where(is_invalid, awkward_dir)


def test_older_report_does_not_overwrite_newer_report(
    spark, feed, reports, awkward_dir
):
    feed.run_with_restart(partial(ingest.keep_current_reports, spark), reports)
    expected = run_sql(live_sql.STREAM_LATEST_REPORTS, awkward_dir)
    assert_same_rows(feed.table("current", ingest.CURRENT_SCHEMA), expected)


def test_late_reports_are_aggregated_by_event_date(spark, feed, reports, awkward_dir):
    feed.run_with_restart(partial(monitors.watch_quality, spark), reports)
    expected = run_sql(live_sql.STREAM_DAILY_QUALITY, awkward_dir)
    assert_same_rows(
        feed.table("daily_quality", monitors.DAILY_QUALITY_SCHEMA), expected
    )


def test_late_reports_extend_and_merge_runs(spark, feed, reports, awkward_dir):
    feed.run_with_restart(partial(monitors.track_runs, spark), reports)
    expected = run_sql(live_sql.STREAM_REPORTING_RUNS, awkward_dir)
    assert_same_rows(feed.table("runs", monitors.RUNS_SCHEMA), expected)


def test_interrupted_partition_overwrite_does_not_lose_data(spark, feed, monkeypatch):
    stream = partial(monitors.track_runs, spark)
    replace_partitions = sinks.replace_partitions

    def fail_after_clearing(df, *args):
        replace_partitions(df.limit(0), *args)
        raise InterruptedError

    feed.deliver(
        make_arrow_table(
            OBSERVATION_SCHEMA, [make_report(1, "A", 0), make_report(2, "A", 300)]
        )
    )
    feed.run(stream)
    feed.deliver(make_arrow_table(OBSERVATION_SCHEMA, [make_report(3, "A", 150)]))
    monkeypatch.setattr(sinks, "replace_partitions", fail_after_clearing)
    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        feed.run(stream)
    monkeypatch.undo()
    feed.run(stream)

    expected = make_arrow_table(
        monitors.RUNS_SCHEMA, [("A", timestamp_at(0), timestamp_at(300), 3)]
    )
    assert_same_rows(feed.table("runs", monitors.RUNS_SCHEMA), expected)


def test_error_monitor_deduplicates_predictions(spark, feed, awkward_dir):
    prediction_log = pq.read_table(f"{awkward_dir}/past_predictions.parquet")
    feed.run_with_restart(partial(monitors.watch_errors, spark), prediction_log)
    expected = run_sql(live_sql.STREAM_ERROR_MONITOR, awkward_dir)
    assert_same_rows(feed.table("errors", monitors.ERRORS_SCHEMA), expected)


def load_ordered_reports(data_dir, sort_key):
    """Load sorted raw reports and prepend an invalid row with a far-future arrival time."""
    reports = pq.read_table(f"{data_dir}/observations.parquet").sort_by(sort_key)
    invalid_row = make_report(
        -1, None, 0, obs_date=None, received_at=timestamp_at(75 * 365 * DAY)
    )
    return pa.concat_tables(
        [
            make_arrow_table(OBSERVATION_SCHEMA, [invalid_row]).cast(reports.schema),
            reports,
        ]
    )


# Sorting by dew point makes all files overlap in event time.
FEED_CASES = [
    ("medium_dir", "received_at"),
    ("small_dir", "dew"),
    ("awkward_dir", "obs_id"),
]


@pytest.mark.parametrize(("folder", "order"), FEED_CASES)
def test_rates_are_independent_of_arrival_order(spark, feed, request, folder, order):
    data_dir = request.getfixturevalue(folder)
    feed.run_with_restart(
        partial(features.compute_rates, spark), load_ordered_reports(data_dir, order)
    )
    expected = run_sql(live_sql.STREAM_RATE_FEATURES, data_dir)
    assert_same_rows(feed.table("rates", features.RATES_SCHEMA), expected)
    assert feed.obs_ids("late") == obs_ids_where(IS_LATE, data_dir)


def test_on_time_report_in_delayed_file_updates_rates(spark, feed):
    def process_batch(*rows):
        feed.deliver(make_arrow_table(OBSERVATION_SCHEMA, rows))
        feed.run(partial(features.compute_rates, spark))
        rates = collect_records(feed.table("rates", features.RATES_SCHEMA), "date_ts")
        return [(row["tmp_lag1"], row["tmp"]) for row in rates]

    post_outage_report = make_report(4, "A", 30 * WEEK, 4)
    assert process_batch(
        make_report(1, "A", 0, 1), make_report(2, "A", 60, 2), post_outage_report
    ) == [(2, 4)]
    late_report = make_report(9, "A", 90, 9, received_at=timestamp_at(91 + DAY))
    assert process_batch(
        make_report(3, "A", 120, 3, received_at=timestamp_at(120 + DAY)), late_report
    ) == [(2, 3), (3, 4)]
    assert feed.obs_ids("late") == {9: 1}


@pytest.mark.parametrize(
    ("stream", "table"),
    [
        (ingest.decode_reports, "decoded"),
        (ingest.keep_current_reports, "current"),
        (monitors.track_runs, "runs"),
        (features.compute_rates, "rates"),
    ],
)
def test_out_of_order_report_rewrites_only_affected_partitions(
    spark, feed, stream, table
):
    keys = product("ABCDEF", range(0, 8 * WEEK, 720))
    feed.deliver(
        make_arrow_table(
            OBSERVATION_SCHEMA,
            [make_report(obs_id, *key) for obs_id, key in enumerate(keys)],
        )
    )
    feed.run(partial(stream, spark))
    mtimes_before = get_modification_times(feed.output / table)
    feed.deliver(
        make_arrow_table(OBSERVATION_SCHEMA, [make_report(-1, "A", WEEK + 60)])
    )
    feed.run(partial(stream, spark))

    def get_partitions(files):
        return {
            part for path in files for part in path.parts if part.startswith("cell=")
        }

    assert len(get_partitions(mtimes_before)) == 16
    rewritten = get_partitions(
        mtimes_before.keys() ^ get_modification_times(feed.output / table).keys()
    )
    assert len(rewritten) == (2 if table == "rates" else 1)


def test_reads_file_with_old_modification_time(spark, feed):
    for age_days in (0, 30):
        feed.deliver(
            make_arrow_table(OBSERVATION_SCHEMA, [make_report(age_days, "A", 0)]),
            age_days,
        )
        feed.run(partial(monitors.watch_quality, spark))
    assert (
        feed.table("daily_quality", monitors.DAILY_QUALITY_SCHEMA).first().n_rows == 2
    )


@pytest.mark.parametrize(("folder", "order"), FEED_CASES)
def test_streaming_predictions_match_batch(
    spark, feed, saved_model, request, folder, order
):
    data_dir = request.getfixturevalue(folder)
    stream = partial(features.predict_from_feed, spark, saved_model)
    feed.run_with_restart(stream, load_ordered_reports(data_dir, order))
    actual = feed.table("predictions", features.LIVE_PREDICTIONS_SCHEMA)
    assert_same_rows(actual, compute_batch_predictions(spark, saved_model, data_dir))


def test_streaming_predictions_from_single_batch_are_accurate(
    spark, saved_model, medium_dir
):
    actual = live.stream_raw_to_predictions(spark, medium_dir)
    assert_same_rows(actual, compute_batch_predictions(spark, saved_model, medium_dir))
    assert to_pandas(actual).eval("abs(tmp - prediction)").median() < 2


def test_unusable_feature_rows_are_quarantined(spark, feed, saved_model, awkward_dir):
    source = f"{awkward_dir}/test_features.parquet"
    stream = partial(features.score_features, spark, saved_model)
    feed.run_with_restart(stream, pq.read_table(source))
    actual = feed.table("predictions", features.PREDICTIONS_SCHEMA)
    expected = predict(load_model(saved_model), models.read_usable_rows(spark, source))
    assert_same_rows(actual, expected.select(*actual.columns))
    unusable = run_sql(
        f"FROM test_features WHERE {number('elevation')} IS NULL", awkward_dir
    )
    assert_same_rows(feed.table("unusable", FEATURE_SCHEMA), unusable)


def test_streaming_feature_scoring_matches_batch(spark, saved_model, medium_dir):
    actual = live.stream_score_features(spark, medium_dir)
    test_df = models.read_usable_rows(spark, f"{medium_dir}/test_features.parquet")
    assert_same_rows(
        actual, predict(load_model(saved_model), test_df).select(*actual.columns)
    )


def test_computes_station_totals_from_packed_files(spark, any_dir, tmp_path):
    expected = compute_station_totals(brute_force.read_csv_files(any_dir), tmp_path)
    assert_same_rows(live.stream_station_files(spark, any_dir), expected)


def test_source_files_are_ingested_exactly_once(spark, feed, awkward_dir, tmp_path):
    csv_files = brute_force.read_csv_files(awkward_dir)
    contents = [csv_files[name] for name in ("plain.csv", "_under.csv", "ragged.csv")]
    files = dict(zip(["é 100%+a.csv", "_under.csv", ".c.csv"], contents))
    (feed.source / "ignored.txt").write_text(contents[0])
    for batch_id, (name, content) in enumerate(files.items()):
        (feed.source / name).write_bytes(content.encode())
        feed.run(partial(ingest.load_files, spark))
        feed.forget_commit(batch_id)

    expected_raw = make_arrow_table(brute_force.RAW_SCHEMA, brute_force.load(files))
    assert_same_rows(feed.table("raw", brute_force.RAW_SCHEMA), expected_raw)
    totals = feed.table("stations", ingest.STATION_TOTALS_SCHEMA)
    assert_same_rows(totals, compute_station_totals(files, tmp_path))


def test_running_stream_discovers_new_files(spark, feed):
    options = StreamOptions(every="100 milliseconds")
    query = ingest.load_files(spark, str(feed.source), str(feed.output), options)
    (feed.source / "_a.part").write_text("STATION\nA\n")
    (feed.source / "_a.part").rename(feed.source / "_a.csv")
    while len(query.recentProgress) < 4 and not query.awaitTermination(1):
        continue
    query.stop()
    assert [
        row.station for row in feed.table("raw", brute_force.RAW_SCHEMA).collect()
    ] == ["A"]
