"""Intermediate tables in the cluster's shared checkpoint folder.

A materialized table truncates lineage, survives executor loss, and allows column pruning in later
passes. Each application writes to its own folder under `spark.checkpoint.dir`, which is deleted
when the application exits.
"""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from stationcast.sources.files import hadoop_path
from stationcast.sources.tables import write_table

_roots: dict[tuple[str, str], str] = {}
_roots_lock = threading.Lock()
_scope: ContextVar[list[str] | None] = ContextVar("scratch_scope", default=None)


def _create_local_folder(spark: SparkSession) -> str:
    """Create a temporary folder for a local-mode session, deleted when the application exits."""
    temp_dir = "file:" + tempfile.mkdtemp(prefix="stationcast-")
    filesystem, path = hadoop_path(spark, temp_dir)
    filesystem.deleteOnExit(path)
    return temp_dir


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, and make it Spark's checkpoint dir if unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir and not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir or _create_local_folder(spark))
    return checkpoint_dir or sc.getCheckpointDir()


def _get_application_root(spark: SparkSession) -> str:
    with _roots_lock:
        shared_dir = get_shared_folder(spark)
        cache_key = (spark.sparkContext.applicationId, shared_dir)
        if cache_key not in _roots:
            root = f"{shared_dir.rstrip('/')}/stationcast-{uuid.uuid4().hex}"
            filesystem, path = hadoop_path(spark, root)
            filesystem.mkdirs(path)
            filesystem.deleteOnExit(path)
            _roots[cache_key] = root
        return _roots[cache_key]


def allocate_scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path on shared storage that is cleaned up when the application exits."""
    return f"{_get_application_root(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write `rows` to a scratch table and return that table, avoiding recomputation."""
    location = allocate_scratch_folder(rows.sparkSession, label)
    if (tracked_locations := _scope.get()) is not None:
        tracked_locations.append(location)
    return write_table(rows, location)


def materialize_with_metrics(
    rows: DataFrame, label: str, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and evaluate `aggregates` during the write to avoid a second pass."""
    observation = Observation()
    metric_cols = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return materialize(rows.observe(observation, *metric_cols), label), observation.get


@contextmanager
def staging_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a new folder under `parent` for staging in-progress files, and delete it on exit."""
    location = f"{parent}/_staging-{uuid.uuid4().hex}"
    filesystem, path = hadoop_path(spark, location)
    filesystem.mkdirs(path)
    try:
        yield location
    finally:
        filesystem.delete(path, True)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Track the tables that `materialize` creates in this context, and delete them on exit."""
    tracked_locations: list[str] = []
    token = _scope.set(tracked_locations)
    try:
        yield
    finally:
        _scope.reset(token)
        for location in tracked_locations:
            filesystem, path = hadoop_path(spark, location)
            filesystem.delete(path, True)
