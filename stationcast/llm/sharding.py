"""Change the number or sizes of a corpus's shards with minimal data movement.

A shard is a list of Parquet files, and a layout is the manifest of those lists. Resharding plans
the transfers (`flow`), takes each shard's excess data from the end of its list, and rewrites only
the files containing that data. The new manifest references all other files in place, and the old
layout stays readable. Only the manifest, with one entry per file, is held on the driver.
"""

from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    element_at,
    lit,
    octet_length,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from stationcast.llm.flow import Transfer, plan_transfers
from stationcast.llm.storage import eager_shuffle_cleanup
from stationcast.operators.joins import broadcast_if_small
from stationcast.sources.files import read_json, write_json
from stationcast.sources.tables import create_small_table

# Partition column used in a layout's folder names. It is not stored in the data files.
SHARD_FOLDER = "shard"
MANIFEST = "manifest.json"


class ShardFile(NamedTuple):
    """Manifest entry for one file of a shard. `n_bytes` is the sum of its document sizes."""

    shard: int
    uri: str
    n_rows: int
    n_bytes: int


class Layout(NamedTuple):
    """The `files` of all shards, in read order within each shard, and their `schema`."""

    files: list[ShardFile]
    schema: StructType

    def sizes(self) -> Counter:
        """Return the size of each shard in bytes."""
        sizes = Counter()
        for file in self.files:
            sizes[file.shard] += file.n_bytes
        return sizes


def _read_files(
    spark: SparkSession, uris: Sequence[str], schema: StructType
) -> DataFrame:
    """Read each row as a `document` struct with its `size`, file `uri` and row index `row_no`."""
    df = spark.read.schema(schema).parquet(*map(unquote, uris))
    metadata = df.metadataColumn("_metadata")
    return df.select(
        struct("*").alias("document"),
        document_size().alias("size"),
        metadata["file_path"].alias("uri"),
        metadata["row_index"].alias("row_no"),
    )


def document_size() -> Column:
    """Return the UTF-8 byte length of `text` (0 if null), plus 1 for a separator."""
    return coalesce(octet_length("text").cast("long"), lit(0)) + 1


def _measure_files(
    spark: SparkSession, folder: str, partition_col: str
) -> list[ShardFile]:
    """Collect row and byte counts for each non-empty file of the partitioned table in `folder`."""
    df = spark.read.schema(f"text string, {partition_col} int").parquet(folder)
    file_stats = df.groupBy(partition_col, "_metadata.file_path").agg(
        count("*"), F.sum(document_size())
    )
    files = [ShardFile(*row) for row in file_stats.collect()]
    if len({file.uri for file in files if file.shard is not None}) < len(files):
        raise ValueError(
            f"every file of {folder} must belong to exactly one {partition_col}"
        )
    return sorted(files)


def _write_files(sharded_docs: DataFrame, folder: str) -> list[ShardFile]:
    """Write each `document`, partitioned by `shard`, to a folder that must not exist yet."""
    spark = sharded_docs.sparkSession
    schema = sharded_docs.schema["document"].dataType
    partition_col = SHARD_FOLDER
    while partition_col in map(str.lower, schema.names):
        partition_col += "_"
    with eager_shuffle_cleanup(spark):
        df = sharded_docs.select("document.*", col("shard").alias(partition_col))
        df.write.parquet(f"{folder}/files", partitionBy=partition_col)
    return _measure_files(spark, f"{folder}/files", partition_col)


def _write_manifest(spark: SparkSession, layout: Layout, folder: str) -> Layout:
    manifest = {
        "schema": layout.schema.jsonValue(),
        "files": [f._asdict() for f in layout.files],
    }
    write_json(spark, f"{folder}/{MANIFEST}", manifest)
    return layout


def write_layout(docs: DataFrame, shard: Column, folder: str) -> Layout:
    """Write `docs` to a new `folder`, partitioned by `shard`, with one file per task and shard."""
    sharded_docs = docs.select(
        struct("*").alias("document"), shard.cast("int").alias("shard")
    )
    return _write_manifest(
        docs.sparkSession,
        Layout(_write_files(sharded_docs, folder), docs.schema),
        folder,
    )


def open_layout(spark: SparkSession, folder: str) -> Layout:
    """Load the layout in `folder`. The manifest is written last, so it acts as a commit marker."""
    if (manifest := read_json(spark, f"{folder}/{MANIFEST}")) is None:
        raise FileNotFoundError(f"{folder} holds no finished layout")
    files = [ShardFile(**file) for file in manifest["files"]]
    return Layout(files, StructType.fromJson(manifest["schema"]))


def adopt_layout(spark: SparkSession, folder: str) -> Layout:
    """Build a layout from a Parquet table with `shard=<number>` partitions, without rewriting it."""
    schema = spark.read.parquet(folder).drop(SHARD_FOLDER).schema
    return Layout(_measure_files(spark, folder, SHARD_FOLDER), schema)


def read_layout(spark: SparkSession, layout: Layout) -> DataFrame:
    """Read the documents in `layout` with their `size`, `shard` and `slot` (0-based shard row index)."""
    n_rows, file_offsets = Counter(), []
    for file in layout.files:
        file_offsets.append((file.uri, file.shard, n_rows[file.shard]))
        n_rows[file.shard] += file.n_rows
    offsets_df = create_small_table(
        spark, file_offsets, "uri string, shard int, first_slot long"
    )
    df = _read_files(spark, [file.uri for file in layout.files], layout.schema)
    enriched_doc = (
        col("document")
        .withField("size", col("size"))
        .withField("shard", col("shard"))
        .withField("slot", col("first_slot") + col("row_no"))
    )
    joined = df.join(broadcast_if_small(offsets_df, len(file_offsets)), "uri")
    return joined.select(enriched_doc.alias("document")).select("document.*")


def _plan_file_splits(
    layout: Layout, transfers: Sequence[Transfer]
) -> dict[str, list[tuple[int, int]]]:
    """Return the splits of each affected file as (start byte offset, target shard) pairs."""
    remaining = layout.sizes()
    outgoing_ranges = defaultdict(list)
    for source, target, n_bytes in transfers:
        outgoing_ranges[source].insert(
            0, (remaining[source] - n_bytes, remaining[source], target)
        )
        remaining[source] -= n_bytes
    splits, offsets = {}, Counter()
    for file in layout.files:
        start = offsets[file.shard]
        offsets[file.shard] = end = start + file.n_bytes
        file_splits = [
            (low - start, target)
            for low, high, target in outgoing_ranges[file.shard]
            if start < high and low < end
        ]
        if file_splits:
            splits[file.uri] = [(0, file.shard), *file_splits]
    return splits


def _reassign_shards(
    df: DataFrame, splits_df: DataFrame, max_block_bytes: float
) -> DataFrame:
    """Assign each row to the `shard` of the split that contains its block's midpoint."""
    # Splits are measured from the end, so sort the smallest documents last for the best precision.
    file_window = Window.partitionBy("uri").orderBy(desc("size"), "text_hash")
    size_sum = F.sum("size")
    block_bytes = size_sum.over(file_window.rangeBetween(0, 0))
    block_midpoint = size_sum.over(file_window) - block_bytes / 2
    row_midpoint = (
        size_sum.over(file_window.rowsBetween(Window.unboundedPreceding, 0))
        - col("size") / 2
    )
    midpoint = when(block_bytes <= max_block_bytes, block_midpoint).otherwise(
        row_midpoint
    )
    with_hash = df.withColumn("text_hash", xxhash64("document.text"))
    with_midpoint = with_hash.withColumn("middle", midpoint)
    preceding_splits = F.filter("cuts", lambda split: split["offset"] <= col("middle"))
    return with_midpoint.join(splits_df, "uri").withColumn(
        "shard", element_at(preceding_splits, -1)["shard"]
    )


def reshard(
    spark: SparkSession,
    layout: Layout,
    capacities: Mapping[int, int],
    folder: str,
    *,
    zones: Mapping[int, str] | None = None,
    max_block_share: float = 0.25,
) -> Layout:
    """Rebalance shards to fit their `capacities` in bytes and write the layout to a new `folder`.

    Data moves in blocks. A block is a group of identical texts in one file, or a single document if
    that group exceeds `max_block_share` of the mean capacity. Blocks are never split, so a shard may
    deviate from its capacity by half a block at either end of a transfer. Rows in unaffected files
    keep their slots.

    Null and empty texts have size 1. Duplicate rows and null ids get no special handling, and all
    columns are preserved regardless of name. An empty layout produces a layout with no files.
    """
    splits = _plan_file_splits(
        layout, plan_transfers(layout.sizes(), capacities, zones)
    )
    files = [file for file in layout.files if file.uri not in splits]
    if splits:
        schema = "uri string, cuts array<struct<offset: long, shard: int>>"
        splits_df = broadcast_if_small(
            create_small_table(spark, splits.items(), schema), len(splits)
        )
        max_block_bytes = max_block_share * sum(capacities.values()) / len(capacities)
        affected_docs = _read_files(spark, list(splits), layout.schema)
        files += _write_files(
            _reassign_shards(affected_docs, splits_df, max_block_bytes), folder
        )
    return _write_manifest(spark, Layout(files, layout.schema), folder)
