"""Shuffle large numbers of small records between document blocks and aggregation partitions.

Each block pre-aggregates its records and routes them by key to a partition (`part`), which
aggregates across all blocks and sends the results back. Records are packed into one binary payload
per block and partition, which is far cheaper than shuffling individual rows, and a hot key reaches
its partition only once per block.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from stationcast.llm import vectors

PACKED_RECORDS_SCHEMA = pa.schema(
    {"block": pa.int64(), "part": pa.int64(), "records": pa.binary()}
)


def pack_records(
    records: np.ndarray, block: np.ndarray | int, partition: np.ndarray | int
) -> pa.Table:
    """Pack each run of `records` with the same `block` and `partition` into one row."""
    block, partition = np.broadcast_arrays(block, partition)
    starts = np.flatnonzero(
        vectors.is_run_start(block) | vectors.is_run_start(partition)
    )
    packed = vectors.to_binary_array(records, np.append(starts, len(records)))
    return pa.table(
        [block[starts], partition[starts], packed], schema=PACKED_RECORDS_SCHEMA
    )


def unpack_records(
    packed: pa.Table, dtype: np.dtype, source_col: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the unpacked records and, for each one, the `source_col` value of its packed row."""
    data, offsets = vectors.flatten_to_bytes(packed["records"].combine_chunks())
    source_ids = np.repeat(
        packed[source_col].to_numpy(), np.diff(offsets) // dtype.itemsize
    )
    return data.view(dtype), source_ids


def look_up(
    keys: np.ndarray, lookup_keys: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Return the value for each of `keys`, or 0 if it is missing. `lookup_keys` must not be empty."""
    order = np.argsort(lookup_keys)
    indices = order.take(np.searchsorted(lookup_keys[order], keys), mode="clip")
    return np.where(lookup_keys[indices] == keys, values[indices], 0)


def per_group(
    df: DataFrame, key_col: str, func: Callable, schema: pa.Schema
) -> DataFrame:
    """Group by `key_col` and apply `func` to each group's key and Arrow table."""
    return df.groupBy(key_col).applyInArrow(
        lambda keys, group: func(keys[0].as_py(), group), from_arrow_schema(schema)
    )


def cogroup_by_block(
    blocks: DataFrame, messages: DataFrame, func: Callable, schema: pa.Schema
) -> DataFrame:
    """Cogroup by `block` and apply `func` to each block id and its rows from both inputs."""
    cogrouped = blocks.groupBy("block").cogroup(messages.groupBy("block"))
    return cogrouped.applyInArrow(
        lambda keys, left, right: func(keys[0].as_py(), left, right),
        from_arrow_schema(schema),
    )
