"""Workflows resume after an interruption, and the CLI exposes every job."""

import json
from pathlib import Path

import pandas as pd
import pytest

from stationcast import cli
from stationcast.plans import prepare
from stationcast.plans.reporting import run_stage


def stop(*args, **kwargs):
    raise InterruptedError


def test_stage_reruns_only_when_inputs_settings_or_outputs_change(spark, tmp_path):
    source = tmp_path / "input"
    output = tmp_path / "result"
    runs = []

    def job():
        output.touch()
        runs.append(len(runs) + 1)
        return {"run": runs[-1]}

    def run(settings=None):
        io_paths = {"reads": [str(source)], "writes": [str(output)]}
        return run_stage(
            spark, str(tmp_path), "copy", job, settings=settings, **io_paths
        )["run"]

    source.write_text("one")
    assert [run(), run()] == [1, 1]
    source.write_text("another")
    assert [run(), run("stricter"), run("stricter")] == [2, 3, 3]
    output.unlink()
    assert run("stricter") == 4


@pytest.mark.parametrize("job", cli.JOBS)
def test_every_job_prints_help(job, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.build_parser().parse_args([job, "--help"])
    assert exc_info.value.code == 0
    assert "--output" in capsys.readouterr().out


def run_command(spark, command):
    cli.run(spark, cli.build_parser().parse_args(command.split()))


def test_cli_options_are_passed_to_job_config(spark, small_dir, tmp_path):
    source = f"{small_dir}/clean_features.parquet"
    options = "--lower-quantile 0 --upper-quantile 1 --train-share 1"
    run_command(spark, f"split --source {source} --output {tmp_path} {options}")
    report = json.loads((tmp_path / "reports" / "split.json").read_text())
    assert report["rows"] == {"train": len(pd.read_parquet(source)), "test": 0}


def test_stream_without_trigger_interval_stops_when_caught_up(
    spark, small_dir, tmp_path
):
    source = f"{small_dir}/observations.parquet"
    run_command(spark, f"stream-quality --source {source} --output {tmp_path}")
    assert pd.read_parquet(tmp_path / "daily_quality").n_rows.sum() == len(
        pd.read_parquet(source)
    )
