"""Assign global row indexes without an unpartitioned window."""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    get,
    monotonically_increasing_id,
    spark_partition_id,
)

from stationcast.sources.scratch import materialize

ROW_INDEX = "row_idx"

# Maximum total rows sent to the single task that merges the per-partition top-N results.
MAX_MERGED_ROWS = 10_000_000


class IndexedRows(NamedTuple):
    """Rows with a unique, contiguous `row_idx` from 0 to `n_rows` - 1."""

    rows: DataFrame
    n_rows: int


def add_row_index(
    df: DataFrame, order_by: Sequence[str], n_partitions: int | None = None
) -> IndexedRows:
    """Add `row_idx`, each row's zero-based position when sorted ascending by `order_by`.

    Rows are range-partitioned, numbered within each partition, and materialized to pin the sampled
    range bounds. Per-partition counts then convert local IDs to global indexes. The input partition
    ID is the last range key, so even a large group of duplicates is spread across partitions. If
    `n_partitions` is None, adaptive query execution chooses the partition count.
    """
    partition_args = (
        [*order_by, "_origin"]
        if n_partitions is None
        else [n_partitions, *order_by, "_origin"]
    )
    partitioned_df = (
        df.withColumn("_origin", spark_partition_id())
        .repartitionByRange(*partition_args)
        .drop("_origin")
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_range": spark_partition_id(), "_id": monotonically_increasing_id()}
        )
    )
    materialized_df = materialize(partitioned_df, "numbered")
    partition_stats = sorted(
        materialized_df.groupBy("_range").agg(F.min("_id"), count("*")).collect()
    )

    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    n_rows = 0
    for partition_id, first_id, size in partition_stats:
        offsets[partition_id] = n_rows - first_id
        n_rows += size
    # A SQL string sends all offsets to the JVM in one call, regardless of the partition count.
    offset_array = expr(f"array({', '.join(map(str, offsets))})")
    index = col("_id") + get(offset_array, col("_range"))
    return IndexedRows(
        materialized_df.withColumn(ROW_INDEX, index).drop("_range", "_id"), n_rows
    )


def take_first_rows(df: DataFrame, order_by: Sequence[str], limit: int) -> DataFrame:
    """Return the first `limit` rows sorted ascending by `order_by`, with `row_idx`.

    Each task keeps only its local top N rows, which avoids a full sort and shuffle. The result is
    a single sorted partition, so the generated IDs are consecutive from 0.
    """
    max_tasks = math.ceil(MAX_MERGED_ROWS / max(limit, 1))
    top_df = df.coalesce(max_tasks).orderBy(*order_by).limit(limit)
    sorted_df = top_df.coalesce(1).sortWithinPartitions(*order_by)
    return sorted_df.withColumn(ROW_INDEX, monotonically_increasing_id())
