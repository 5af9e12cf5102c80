"""Extraction of gzip-compressed tar archives.

Gzip isn't splittable, so work is parallelized by archive, and each is streamed in constant
memory. One pass fully validates every archive, lists its members and, when extracting, copies them
to a staging folder. Spark then deduplicates the members by file name and moves them into place in
parallel. Each archive is decompressed once, and its content is never shuffled.

Reading the selected members as rows, without intermediate files, takes a second pass.
"""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    floor,
    isnotnull,
    lit,
    max_by,
    size,
    struct,
    substring_index,
)
from pyspark.sql.pandas.types import from_arrow_schema

from stationcast.operators.joins import broadcast_if_small, join_lookup
from stationcast.sources import task_io
from stationcast.sources.files import create_folder
from stationcast.sources.folders import CHUNK_BYTES, list_files, estimate_task_count
from stationcast.sources.scratch import materialize, materialize_with_metrics

ARCHIVE_SUFFIXES = (".tar.gz", ".tgz")
COMPRESSED_TASK_BYTES = 32 << 20

# This many member indices take about as much memory as one lookup table row.
MEMBERS_PER_LOOKUP_ROW = 16


def read_archive_folder(spark: SparkSession, source: str) -> DataFrame:
    """List the archives at `source` (see `list_files`) by `archive_name`, without reading them."""
    listing_df = list_files(spark, source, ARCHIVE_SUFFIXES)
    return listing_df.withColumnRenamed("file_name", "archive_name")


def _repartition_archive_work(df: DataFrame, archives_df: DataFrame) -> DataFrame:
    """Repartition `df` by archive name.

    Skipped if `archives_df` contains the archive bytes, as Spark partitions those rows by size.
    """
    if "archive_bytes" in archives_df.columns:
        return df
    return df.repartition(
        estimate_task_count(archives_df, COMPRESSED_TASK_BYTES), "archive_name"
    )


def index_archives(
    archives_df: DataFrame, staging_dir: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return the CSV members of valid archives, and the corrupt archives with their `error`.

    `archives_df` has `archive_name` and `archive_bytes`, or comes from `read_archive_folder`. If
    `staging_dir` is set, the members are also copied there for `extract_latest_members`.
    """
    staging_uri = staging_dir and create_folder(archives_df.sparkSession, staging_dir)
    list_members = partial(task_io.list_members, staging_uri=staging_uri)
    scanned_df = _repartition_archive_work(archives_df, archives_df).mapInArrow(
        list_members, from_arrow_schema(task_io.MEMBER_SCHEMA)
    )
    index_df, metrics = materialize_with_metrics(
        scanned_df, "members", n_rows=count("error")
    )
    corrupt_df = index_df.where(isnotnull("error")).select("archive_name", "error")
    corrupt_names_df = corrupt_df.drop("error")
    members_df = join_lookup(
        index_df,
        corrupt_names_df,
        corrupt_names_df.columns,
        "left_anti",
        lookup_rows=metrics["n_rows"],
    )
    return members_df.drop("error"), corrupt_df


def _select_latest_members(members_df: DataFrame, *priority_cols: Column) -> DataFrame:
    """Keep the last member per base name, ordered by `priority_cols`, archive name and index."""
    sort_key = struct(*priority_cols, "archive_name", "member_no")
    latest_member = max_by(struct(*members_df.columns), sort_key).alias("winner")
    return members_df.groupBy("file_name").agg(latest_member).select("winner.*")


def _with_selected_members(archives_df: DataFrame, selected_df: DataFrame) -> DataFrame:
    """Keep the archives with members in `selected_df`, listing their indices in `wanted`."""
    # Collects only one index per member, for the single task that streams the archive anyway.
    grouped_df = selected_df.groupBy("archive_name").agg(
        collect_list("member_no").alias("wanted")
    )
    weighted_row_count = F.sum(1 + floor(size("wanted") / MEMBERS_PER_LOOKUP_ROW))
    lookup_df, metrics = materialize_with_metrics(
        grouped_df, "wanted", n_rows=weighted_row_count
    )
    joined_df = archives_df.join(
        broadcast_if_small(lookup_df, metrics["n_rows"] or 0), "archive_name"
    )
    return _repartition_archive_work(joined_df, archives_df)


def build_archive_inventory(archives_df: DataFrame) -> DataFrame:
    """Return each archive's `damaged` flag and its `n_members` and `n_current` counts.

    A member is current unless superseded by a later one with the same base name. An archive with
    no current members contributes no data.
    """
    members_df, corrupt_df = index_archives(archives_df)
    dfs_by_tag = {
        "any": archives_df,
        "damage": corrupt_df,
        "member": members_df,
        "current": _select_latest_members(members_df),
    }
    tagged_dfs = [
        df.select("archive_name", lit(tag).alias("tag"))
        for tag, df in dfs_by_tag.items()
    ]
    by_archive = reduce(DataFrame.unionByName, tagged_dfs).groupBy("archive_name")
    return by_archive.agg(
        bool_or(col("tag") == "damage").alias("damaged"),
        count_if(col("tag") == "member").alias("n_members"),
        count_if(col("tag") == "current").alias("n_current"),
    )


def extract_latest_members(
    members_df: DataFrame, output_dir: str, staging_dir: str
) -> DataFrame:
    """Return a manifest that, when evaluated, moves one staged file per base name to `output_dir`.

    Duplicates resolve to the greatest archive name, then the later member. Both folders must be
    on the same file system. Existing files are replaced, and partial writes are never visible.
    """
    spark = members_df.sparkSession
    publish = partial(
        task_io.publish_members,
        folder_uri=create_folder(spark, output_dir),
        staging_uri=create_folder(spark, staging_dir),
    )
    return _select_latest_members(members_df).mapInArrow(
        publish, from_arrow_schema(task_io.MANIFEST_SCHEMA)
    )


def read_latest_members(
    archives_df: DataFrame, members_df: DataFrame, piece_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read the latest members as `csv_text` chunks with `archive_name` and path (`file_name`).

    Archives are ranked by base name, regardless of their parent folder.
    """
    latest_df = _select_latest_members(
        members_df, substring_index("archive_name", "/", -1)
    )
    read_members = partial(task_io.read_members, piece_bytes=piece_bytes)
    schema = from_arrow_schema(task_io.MEMBER_CHUNK_SCHEMA)
    return _with_selected_members(archives_df, latest_df).mapInArrow(
        read_members, schema
    )
