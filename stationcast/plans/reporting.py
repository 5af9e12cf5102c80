"""Job reports, and completion markers that let pipelines skip up-to-date stages."""

import json
import logging
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, count, xxhash64

from stationcast.sources.files import exists, read_json, write_json

Report = dict[str, Any]

logger = logging.getLogger("stationcast")


def publish_report(
    spark: SparkSession, output: str, job_name: str, report: Report
) -> Report:
    """Log `report`, write it to `<output>/reports/<job_name>.json`, and return it."""
    logger.info("%s: %s", job_name, json.dumps(report, default=str))
    write_json(spark, f"{output}/reports/{job_name}.json", report)
    return report


def _fingerprint_files(
    spark: SparkSession, files: Sequence[str] | DataFrame
) -> list[int | None]:
    """Fingerprint file names, sizes and modification times, given table paths or a file listing."""
    if not isinstance(files, DataFrame):
        reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
        files = reader.load(list(files)).drop("content")
    return list(files.agg(count("*"), bit_xor(xxhash64(*files.columns))).first())


def run_stage(
    spark: SparkSession,
    output: str,
    stage_name: str,
    job: Callable[[], Report],
    *,
    reads: Sequence[str] | DataFrame,
    writes: Sequence[str],
    settings: object = None,
) -> Report:
    """Run `job`, unless it completed with the same inputs and `settings` and its outputs exist.

    `reads` holds the paths of the job's input tables, or a listing of its input files.
    Rerunning a stage rewrites its tables, which causes downstream stages to rerun too.
    """
    marker_path = f"{output}/stages/{stage_name}.json"
    cache_key = {"files": _fingerprint_files(spark, reads), "settings": repr(settings)}
    previous_run = read_json(spark, marker_path) or {}
    if previous_run.get("conditions") == cache_key and all(
        exists(spark, path) for path in writes
    ):
        logger.info("%s: already finished", stage_name)
        return previous_run["report"]
    if previous_run:
        write_json(spark, marker_path, {})
    report = job()
    write_json(spark, marker_path, {"conditions": cache_key, "report": report})
    return report
