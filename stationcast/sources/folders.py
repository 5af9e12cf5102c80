"""Distributed listing and reading of source files, given as folders, globs or file paths.

Spark's built-in file sources skip empty files, skip names that start with `_` or `.`, and don't
expose the header to a task that starts mid-file. Ingestion has to handle all three cases.
"""

import posixpath
import re
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple
from urllib.parse import quote, unquote, urlsplit

import pyarrow as pa
from pyarrow.fs import FileInfo, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat_ws,
    count,
    explode,
    get,
    greatest,
    isnotnull,
    isnull,
    lit,
    octet_length,
    sequence,
    size,
    split,
)
from pyspark.sql.pandas.types import from_arrow_schema

from stationcast.schema import STATION_FILE_SCHEMA
from stationcast.sources import task_io
from stationcast.sources.files import qualified_uri
from stationcast.sources.scratch import materialize, materialize_with_metrics

CHUNK_BYTES = 8 << 20
TASK_BYTES = 128 << 20

WILDCARD = re.compile(r"[*?[]")


class _GlobRoot(NamedTuple):
    """The longest existing path prefix of a location, and the glob `patterns` that follow it."""

    file_system: str
    path: str
    found: FileInfo
    patterns: list[str]


def _resolve_glob_root(spark: SparkSession, location: str) -> _GlobRoot:
    uri = urlsplit(qualified_uri(spark, location))
    filesystem_uri = f"{uri.scheme}://{uri.netloc}"
    path = unquote(uri.path)
    patterns = []
    while True:
        filesystem, arrow_path = task_io.open_folder(filesystem_uri + quote(path))
        if (
            file_info := filesystem.get_file_info(arrow_path)
        ).type != FileType.NotFound:
            return _GlobRoot(filesystem_uri, path, file_info, patterns)
        if not WILDCARD.search(path):
            raise FileNotFoundError(location)
        path, pattern = posixpath.split(path)
        patterns.insert(0, pattern)


def _build_listing_entry(glob_root: _GlobRoot, base_path: str) -> dict:
    relative_path = glob_root.path.removeprefix(base_path).strip("/")
    if glob_root.found.is_file:
        return {
            "file_name": relative_path,
            "size": glob_root.found.size,
            "modified": glob_root.found.mtime_ns,
        }
    return {"file_name": relative_path, "patterns": glob_root.patterns}


def list_files(
    spark: SparkSession, locations: str | Sequence[str], suffixes: str | tuple[str, ...]
) -> DataFrame:
    """List the distinct files at `locations` with `folder`, `file_name`, `size` and `modified`.

    A location is a file, a folder (searched recursively), or a glob like `20*/*.csv`, whose
    wildcards match within one path segment. Folder and glob results are filtered by `suffixes`.
    `folder` is the deepest folder common to all locations, and `file_name` is relative to it.
    """
    location_list = [locations] if isinstance(locations, str) else locations
    glob_roots = [_resolve_glob_root(spark, location) for location in location_list]
    if len({root.file_system for root in glob_roots}) != 1:
        raise ValueError("give one or more locations, all on the same file system")
    base_path = posixpath.commonpath(
        [
            posixpath.dirname(root.path) if root.found.is_file else root.path
            for root in glob_roots
        ]
    )
    root_uri = glob_roots[0].file_system + quote(base_path)
    search = partial(task_io.search_folders, root_uri=root_uri, suffixes=suffixes)
    schema = from_arrow_schema(task_io.ENTRY_SCHEMA)
    entries = pa.Table.from_pylist(
        [_build_listing_entry(root, base_path) for root in glob_roots],
        task_io.ENTRY_SCHEMA,
    )
    top_level_df = spark.createDataFrame(entries).mapInArrow(
        partial(search, deep=False), schema
    )
    listing_df, metrics = materialize_with_metrics(
        top_level_df, "top-level", n_folders=count("patterns")
    )
    if n_folders := metrics["n_folders"]:
        folders_df = listing_df.where(isnotnull("patterns"))
        repartitioned_df = folders_df.repartition(
            min(n_folders, spark.sparkContext.defaultParallelism)
        )
        nested_files_df = materialize(
            repartitioned_df.mapInArrow(partial(search, deep=True), schema),
            "sub-folders",
        )
        listing_df = listing_df.where(isnull("patterns")).unionByName(nested_files_df)
    files_df = (
        listing_df.dropDuplicates(["file_name"]) if len(glob_roots) > 1 else listing_df
    )
    return files_df.drop("patterns").withColumn("folder", lit(root_uri))


def estimate_task_count(listing_df: DataFrame, bytes_per_task: int = TASK_BYTES) -> int:
    """Estimate the task count from total file size, which Spark can't infer from a listing."""
    total_bytes = listing_df.agg(F.sum("size")).first()[0] or 0
    return max(
        total_bytes // bytes_per_task,
        listing_df.sparkSession.sparkContext.defaultParallelism,
    )


def read_csv_files(listing_df: DataFrame, piece_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Read the listed files as rows of `file_name` and `csv_text`.

    A file larger than `piece_bytes` is split at line boundaries into several rows, each prefixed
    with the file's header, so that multiple tasks can process it in parallel.
    """
    last_byte = greatest(col("size") - 1, lit(0))
    offsets = explode(sequence(lit(0), last_byte, lit(piece_bytes)))
    chunks_df = listing_df.withColumn("start", offsets).withColumn(
        "end", col("start") + piece_bytes
    )
    repartitioned_df = chunks_df.repartition(
        estimate_task_count(listing_df), "file_name", "start"
    )
    return repartitioned_df.mapInArrow(task_io.read_pieces, STATION_FILE_SCHEMA)


def read_csv_folder(
    spark: SparkSession, source: str, piece_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read the `.csv` files at `source` (see `list_files`) with `read_csv_files`."""
    return read_csv_files(list_files(spark, source, task_io.CSV_SUFFIX), piece_bytes)


def split_large_files(files_df: DataFrame, piece_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Split a table with one row per file into header-prefixed chunks, like `read_csv_files`.

    Only files larger than `piece_bytes` are split and shuffled.
    """
    size_bytes = octet_length("csv_text")
    contents_df = files_df.select("file_name", "csv_text")
    large_files_df = contents_df.where(size_bytes > piece_bytes).withColumn(
        "lines", split("csv_text", "\n")
    )
    n_lines = size("lines")
    lines_per_chunk = ceil(n_lines / size_bytes * piece_bytes).cast("int")
    offsets_df = large_files_df.select(
        "file_name", "lines", lines_per_chunk.alias("step")
    ).withColumn("start", explode(sequence(lit(1), n_lines, "step")))
    chunk_lines = F.slice("lines", col("start") + 1, "step")
    chunk_text = concat_ws("\n", get("lines", 0), chunk_lines, lit(""))
    chunks_df = offsets_df.select("file_name", chunk_text.alias("csv_text"), "start")
    rebalanced_df = chunks_df.hint("rebalance", "file_name", "start").drop("start")
    return contents_df.where(size_bytes <= piece_bytes).unionByName(rebalanced_df)
