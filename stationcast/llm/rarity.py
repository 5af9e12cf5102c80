"""Index shingle sets by their rarest shingles for exact prefix filtering (Xiao et al., 2008).

When shingles are globally ordered by ascending document frequency, two near-duplicate sets always
share a shingle in their short prefixes. Frequencies are aggregated across blocks using `parcels`.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, size, xxhash64

from stationcast.llm import vectors
from stationcast.llm.parcels import (
    PACKED_RECORDS_SCHEMA,
    look_up,
    pack_records,
    cogroup_by_block,
    per_group,
    unpack_records,
)

BLOCK_SHINGLES = 250_000

SHINGLE_COUNT_DTYPE = np.dtype([("shingle", "<i8"), ("n_sets", "<i8")])
INDEX_SCHEMA = pa.schema({"node": "int64", "shingle": "int64", "n_left": "int64"})


def _count_shingles(number: int, sets: pa.Table, n_parts: int) -> pa.Table:
    value_counts = np.unique(
        pc.list_flatten(sets["shingles"]).to_numpy(), return_counts=True
    )
    counts = np.rec.fromarrays(value_counts, SHINGLE_COUNT_DTYPE)[
        np.argsort(value_counts[0] % n_parts)
    ]
    return pack_records(counts, number, counts["shingle"] % n_parts)


def _merge_shingle_counts(part: int, parcels: pa.Table) -> pa.Table:
    """Return total counts for shingles found in multiple sets, routed back to their source blocks."""
    partial_counts, block_ids = unpack_records(parcels, SHINGLE_COUNT_DTYPE, "block")
    _, inverse = np.unique(partial_counts["shingle"], return_inverse=True)
    n_sets = np.bincount(inverse, partial_counts["n_sets"])[inverse]
    total_counts = np.rec.fromarrays(
        [partial_counts["shingle"], n_sets], SHINGLE_COUNT_DTYPE
    )
    return pack_records(total_counts[n_sets > 1], block_ids[n_sets > 1], part)


def _build_prefix_index(
    _: int, sets: pa.Table, parcels: pa.Table, min_percent: int
) -> pa.Table:
    if not parcels.num_rows:
        return INDEX_SCHEMA.empty_table()
    total_counts, _ = unpack_records(parcels, SHINGLE_COUNT_DTYPE, "part")
    shingles = pc.list_flatten(sets["shingles"]).to_numpy()
    sizes = pc.list_value_length(sets["shingles"]).to_numpy().astype(np.int64)
    row, rank = vectors.spread(sizes)
    n_sets = look_up(shingles, total_counts["shingle"], total_counts["n_sets"])
    rarest_first = np.lexsort((shingles, n_sets, row))
    n_left = sizes[row] - rank
    is_indexed = (n_sets[rarest_first] > 1) & (100 * n_left >= min_percent * sizes[row])
    columns = [
        sets["node"].take(row[is_indexed]),
        shingles[rarest_first[is_indexed]],
        n_left[is_indexed],
    ]
    return pa.table(columns, schema=INDEX_SCHEMA)


def index_rare_shingles(sets: DataFrame, min_percent: int) -> DataFrame:
    """Index each `node` by the `shingles` that could be the rarest it shares with a near-duplicate.

    `n_left` counts the set's shingles from the indexed one onward in frequency order, which is an
    upper bound on the overlap of such a pair.
    """
    n_blocks = (sets.agg(F.sum(size("shingles"))).first()[0] or 0) // BLOCK_SHINGLES + 1
    blocks = sets.withColumn("block", pmod(xxhash64("node"), lit(n_blocks)))
    partial_counts = per_group(
        blocks,
        "block",
        partial(_count_shingles, n_parts=n_blocks),
        PACKED_RECORDS_SCHEMA,
    )
    total_counts = per_group(
        partial_counts, "part", _merge_shingle_counts, PACKED_RECORDS_SCHEMA
    )
    return cogroup_by_block(
        blocks,
        total_counts,
        partial(_build_prefix_index, min_percent=min_percent),
        INDEX_SCHEMA,
    )
