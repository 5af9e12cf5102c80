"""Tests for the command-line interface to the corpus jobs."""

import pytest

from stationcast.llm.__main__ import FOLDER_JOBS, TABLE_JOBS, build_parser, run
from stationcast.llm.urls import BLOCK, Rule
from tests.llm.corpus import DOCUMENT_SCHEMA, generate_text, collect_sorted_tuples
from tests.support.tables import write_parquet


@pytest.mark.parametrize("job", TABLE_JOBS | FOLDER_JOBS)
def test_every_job_prints_help(job, capsys):
    with pytest.raises(SystemExit) as exc_info:
        build_parser().parse_args([job, "--help"])
    assert exc_info.value.code == 0
    assert "--output" in capsys.readouterr().out


def test_parses_rules_into_verdict_host_and_path():
    command = (
        "judge-urls --source a --output b --rules block:example.org/a:b/ block:test"
    )
    rules = build_parser().parse_args(command.split()).rules
    assert rules == [Rule(BLOCK, "example.org", "/a:b/"), Rule(BLOCK, "test", "")]


def test_job_reads_inputs_and_writes_output(spark, tmp_path):
    rows = [(1, generate_text(20, 1)), (2, generate_text(20, 2))]
    docs_path = write_parquet(tmp_path / "docs", "doc_id bigint, text string", rows)
    benchmark_path = write_parquet(
        tmp_path / "items", "item_id bigint, text string", rows[:1]
    )
    command = f"drop-contaminated --source {docs_path} --benchmark {benchmark_path} --output {tmp_path}/clean"
    run(spark, **vars(build_parser().parse_args(command.split())))
    assert collect_sorted_tuples(spark.read.parquet(f"{tmp_path}/clean")) == rows[1:]


@pytest.mark.parametrize(
    ("job", "settings", "texts"),
    [
        ("drop-low-quality", '{"min_words": 3}', ["a\nb c"]),
        ("drop-shared-lines", '{"min_chars": 1, "keep_first": false}', ["b c", "d"]),
    ],
)
def test_passes_settings_to_operator(spark, tmp_path, job, settings, texts):
    rows = [(1, "a\nb c", "en", "web"), (2, "a\nd", "en", "web")]
    docs_path = write_parquet(tmp_path / "docs", DOCUMENT_SCHEMA, rows)
    command = f"{job} --source {docs_path} --output {tmp_path}/kept --settings"
    run(spark, **vars(build_parser().parse_args([*command.split(), settings])))
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/kept"), "text"
    ) == list(zip(texts))


def test_rejects_unknown_setting_before_reading_input(spark):
    with pytest.raises(ValueError, match="no setting fences"):
        run(spark, "judge-quality", "absent", "unused", settings={"fences": 2})
