"""Exact substring deduplication: find and remove byte sequences repeated across documents.

A suffix array over the full corpus is many times the corpus size and mostly indexes unique text.
Instead, documents are partitioned into blocks, hash counts identify candidate duplicate fragments
(`fragments`), and identical fragments are merged. Each task then builds an enhanced suffix array
over its fragment buckets and scans it for maximal repeats (`suffixes`), which are joined back to
all occurrences. Hashes are used only for routing; equality is determined by comparing bytes.

The fraction of repeated text rises with corpus size, so fragment volume grows superlinearly.
Counting and indexing therefore run in passes, each covering as many keys as fit in a fixed fraction
of the corpus size. Each pass frees its shuffle files before the next and retains only its results.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    md5,
    octet_length,
    pmod,
    size,
    unhex,
    xxhash64,
)

from stationcast.llm import vectors
from stationcast.llm.documents import (
    ROW_KEY,
    join_by_row_key,
    place,
    row_key,
    text_or_empty,
)
from stationcast.llm.extension import extend_groups
from stationcast.llm.fragments import (
    FRAGMENTS_SCHEMA,
    Block,
    BlockLayout,
    cut_fragments,
    report_anchors,
    estimate_anchor_overhead,
    take_census,
)
from stationcast.llm.parcels import PACKED_RECORDS_SCHEMA, cogroup_by_block, per_group
from stationcast.llm.storage import high_compression, store, materialize_with_cleanup
from stationcast.llm.suffixes import REPEATS_SCHEMA, index_fragments

# Per-row overhead when sizing blocks, excluding the text.
ROW_BYTES = 32

# Per-fragment overhead when sizing passes, excluding the text and start offsets.
FRAGMENT_BYTES = 48

# Per-pass budget as a fraction of total block bytes, with a minimum block count for small corpora.
PASS_BUDGET_FRACTION = 0.6
MIN_PASS_BLOCKS = 64

SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
ROW_KEY_FIELDS = dict.fromkeys(ROW_KEY, pa.int64())
DEDUPLICATED_SCHEMA = pa.schema(
    ROW_KEY_FIELDS
    | {"n_bytes": "int64", "removed": pa.list_(SPAN_TYPE), "kept": "binary"}
)
REMOVAL_SPANS_SCHEMA = pa.schema(
    {"block": "int64", "starts": pa.list_(pa.int32()), "ends": pa.list_(pa.int32())}
)
OCCURRENCES_SCHEMA = pa.schema(
    {
        "repeat_id": "binary",
        "n_bytes": "int64",
        "first_doc_id": "int64",
        **ROW_KEY_FIELDS,
        "start": "int64",
    }
)


@dataclass(frozen=True)
class RepeatSearchSettings:
    """Repeat search settings. Only `min_bytes`, the minimum repeat length, affects what is removed.

    Each task processes about `block_bytes` of text at a time. To limit skew, the bucket of a passage
    found in more than `crowd` documents is split across many tasks.
    """

    min_bytes: int = 50
    block_bytes: int = 2 << 20
    crowd: int = 2000

    def __post_init__(self) -> None:
        if self.min_bytes < 8:
            raise ValueError("repeats must have at least 8 bytes")


class Blocks(NamedTuple):
    """Documents with their assigned `block` id. `merged` is true if the rows were deduplicated."""

    rows: DataFrame
    n_blocks: int
    merged: bool


def _assign_blocks(docs: DataFrame, search: RepeatSearchSettings) -> Blocks:
    text = text_or_empty().cast("binary")
    n_bytes = octet_length(text).cast("long").alias("n_bytes")
    df = docs.select(*row_key(), place().alias("place"), n_bytes, text.alias("text"))
    row_size = col("n_bytes") + ROW_BYTES
    sizes_by_key = df.groupBy(*ROW_KEY).agg(
        F.sum(row_size).alias("all"), F.max(row_size).alias("one")
    )
    total_bytes, max_duplicate_bytes = sizes_by_key.agg(
        F.sum("all"), F.max(col("all") - col("one"))
    ).first()
    # Duplicate rows hash to the same block. If that causes skew, deduplicate and join back later.
    is_skewed = (max_duplicate_bytes or 0) > search.block_bytes
    if is_skewed:
        df = store(df.distinct(), "different-rows")
    n_blocks = (total_bytes or 0) // search.block_bytes + 1
    block_id = pmod(xxhash64(*ROW_KEY), lit(n_blocks))
    return Blocks(df.withColumn("block", block_id), n_blocks, is_skewed)


def _count_passes(n_bytes: float, blocks: Blocks, search: RepeatSearchSettings) -> int:
    budget_bytes = (
        max(PASS_BUDGET_FRACTION * blocks.n_blocks, MIN_PASS_BLOCKS)
        * search.block_bytes
    )
    return max(math.ceil(n_bytes / budget_bytes), 1)


def _find_shared_anchors(blocks: Blocks, search: RepeatSearchSettings) -> DataFrame:
    """Return packed records identifying the shared anchors in each block."""
    n_parts = blocks.n_blocks

    def run_pass(parts: range) -> DataFrame:
        emit_anchors = partial(
            report_anchors, min_bytes=search.min_bytes, n_parts=n_parts, parts=parts
        )
        anchors = per_group(blocks.rows, "block", emit_anchors, PACKED_RECORDS_SCHEMA)
        shared_anchors = per_group(
            anchors,
            "part",
            partial(take_census, crowd=search.crowd),
            PACKED_RECORDS_SCHEMA,
        )
        return store(shared_anchors, "anchors")

    n_bytes = (
        estimate_anchor_overhead(search.min_bytes)
        * blocks.n_blocks
        * search.block_bytes
    )
    n_passes = _count_passes(n_bytes, blocks, search)
    pass_bounds = [n_parts * pass_idx // n_passes for pass_idx in range(n_passes + 1)]
    return reduce(
        DataFrame.union, [run_pass(range(*bounds)) for bounds in pairwise(pass_bounds)]
    )


def _match_fragments(fragments: DataFrame, search: RepeatSearchSettings) -> DataFrame:
    """Return the start offsets (`starts`) and maximal repeats of each fragment in each block.

    `fragments` must contain all rows of every bucket it includes.
    """
    fragment_id = unhex(md5("content")).alias("fragment_id")
    distinct_fragments = fragments.groupBy("content", "bucket").agg(
        F.min("first_place").alias("first_place"),
        F.max("last_place").alias("last_place"),
    )
    fragments_with_id = distinct_fragments.select("*", fragment_id)
    repeats = per_group(
        fragments_with_id,
        "bucket",
        lambda _, rows: index_fragments(rows, search.min_bytes),
        REPEATS_SCHEMA,
    )
    occurrences = fragments.select("block", fragment_id, "starts")
    return occurrences.join(store(repeats, "repeats"), "fragment_id").drop(
        "fragment_id"
    )


def _search(
    blocks: Blocks, search: RepeatSearchSettings, answer: Callable, schema: pa.Schema
) -> DataFrame:
    """Apply `answer` to each block's metadata and repeats in every pass, and union the results."""
    with high_compression(blocks.rows.sparkSession):
        extract_fragments = partial(
            cut_fragments, min_bytes=search.min_bytes, n_parts=blocks.n_blocks
        )
        shared_anchors = _find_shared_anchors(blocks, search)
        fragments = store(
            cogroup_by_block(
                blocks.rows, shared_anchors, extract_fragments, FRAGMENTS_SCHEMA
            ),
            "fragments",
        )
        doc_metadata = store(blocks.rows.drop("text"), "outlines")

        fragment_size = (
            octet_length("content").cast("long") + 4 * size("starts") + FRAGMENT_BYTES
        )
        n_passes = _count_passes(
            fragments.agg(F.sum(fragment_size)).first()[0] or 0, blocks, search
        )
        partition_key = coalesce("bucket", xxhash64("content"))
        bucketed = fragments.withColumn(
            "bucket", pmod(partition_key, lit(blocks.n_blocks * n_passes))
        )
        unused_columns = [] if "repeat_id" in schema.names else ["repeat_ids"]

        def run_pass(pass_idx: int) -> DataFrame:
            matches = _match_fragments(
                bucketed.where(col("bucket") % n_passes == pass_idx), search
            )
            return store(
                cogroup_by_block(
                    doc_metadata, matches.drop(*unused_columns), answer, schema
                ),
                "answers",
            )

        return reduce(DataFrame.union, map(run_pass, range(n_passes)))


def _flatten_to_numpy(list_column: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(list_column).to_numpy()


def _iter_occurrence_chunks(
    matches: pa.Table,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield occurrences in chunks, as block offsets and indices into the flattened repeats."""
    n_starts, n_repeats = (
        pc.list_value_length(matches[name]).to_numpy().astype(np.int64)
        for name in ("starts", "offsets")
    )
    start_bounds = vectors.sizes_to_offsets(n_starts)
    repeat_bounds = vectors.sizes_to_offsets(n_repeats)
    starts = _flatten_to_numpy(matches["starts"])
    offsets = _flatten_to_numpy(matches["offsets"])
    for row_slice in vectors.slice_by_size(n_starts * n_repeats, vectors.SLICE_BYTES):
        row, pair_idx = vectors.spread(n_starts[row_slice] * n_repeats[row_slice])
        row += row_slice.start
        nth_start, nth_repeat = np.divmod(pair_idx, n_repeats[row])
        repeat_idx = repeat_bounds[row] + nth_repeat
        yield starts[start_bounds[row] + nth_start] + offsets[repeat_idx], repeat_idx


def _list_occurrences(_: int, docs: pa.Table, matches: pa.Table) -> pa.Table:
    block = BlockLayout(docs)
    repeat_columns = [
        pc.list_flatten(matches[name])
        for name in ("repeat_ids", "lengths", "first_places")
    ]
    chunks = [OCCURRENCES_SCHEMA.empty_table()]
    for position, repeat_idx in _iter_occurrence_chunks(matches):
        row = block.row_at(position)
        location_columns = [
            *block.row_keys.take(row).columns,
            position - block.bounds[row],
        ]
        chunks.append(
            pa.table(
                [*(c.take(repeat_idx) for c in repeat_columns), *location_columns],
                schema=OCCURRENCES_SCHEMA,
            )
        )
    return pa.concat_tables(chunks)


def _coverage_mask(max_ends: np.ndarray) -> np.ndarray:
    """Return a mask of covered bytes, given the end of the longest span starting at each byte."""
    return np.maximum.accumulate(max_ends) > np.arange(len(max_ends), dtype=np.int32)


def _find_removal_spans(number: int, docs: pa.Table, matches: pa.Table) -> pa.Table:
    """Return the byte spans in block `number` covered by repeats first seen in an earlier document."""
    block = BlockLayout(docs)
    lengths = _flatten_to_numpy(matches["lengths"])
    first_doc_keys = _flatten_to_numpy(matches["first_places"])
    max_ends = np.zeros(block.bounds[-1], np.int32)
    for position, repeat_idx in _iter_occurrence_chunks(matches):
        is_duplicate = first_doc_keys[repeat_idx] < block.places[block.row_at(position)]
        np.maximum.at(
            max_ends,
            position[is_duplicate],
            (position + lengths[repeat_idx])[is_duplicate],
        )
    edges = np.flatnonzero(
        np.diff(_coverage_mask(max_ends), prepend=False, append=False)
    ).astype(np.int32)
    return pa.table(
        [[number], [edges[::2]], [edges[1::2]]], schema=REMOVAL_SPANS_SCHEMA
    )


def _remove_spans(_: int, docs: pa.Table, cuts: pa.Table) -> pa.Table:
    block = Block(docs)
    max_ends = np.zeros(len(block.data), np.int32)
    np.maximum.at(
        max_ends, _flatten_to_numpy(cuts["starts"]), _flatten_to_numpy(cuts["ends"])
    )
    is_removed = _coverage_mask(max_ends)

    run_bounds = np.union1d(
        np.flatnonzero(vectors.is_run_start(is_removed)), block.bounds
    )
    is_span = is_removed[run_bounds[:-1]]
    starts = run_bounds[:-1][is_span]
    ends = run_bounds[1:][is_span]
    doc_starts = block.bounds[block.row_at(starts)]
    spans = pa.StructArray.from_arrays(
        [starts - doc_starts, ends - doc_starts], fields=SPAN_TYPE
    )
    span_bounds = np.searchsorted(starts, block.bounds)
    kept_bounds = block.bounds - vectors.sizes_to_offsets(ends - starts)[span_bounds]
    columns = [
        *block.row_keys.columns,
        np.diff(block.bounds),
        vectors.to_list_array(spans, span_bounds),
        vectors.to_binary_array(block.data[~is_removed], kept_bounds),
    ]
    return pa.table(columns, schema=DEDUPLICATED_SCHEMA)


def _expand_to_input_rows(docs: DataFrame, results: DataFrame) -> DataFrame:
    return join_by_row_key(docs, results, "inner").drop("document")


def find_repeats(
    docs: DataFrame, search: RepeatSearchSettings = RepeatSearchSettings()
) -> DataFrame:
    """Return every occurrence of the maximal repeats shared by documents with different ids.

    Each row has its group's `repeat_id`, `n_bytes` and `first_doc_id`, plus its own `doc_id` and
    `start` offset in UTF-8 bytes. A group contains all occurrences of a byte sequence in the corpus
    and cannot be extended in either direction, because the adjacent bytes differ or a text ends.
    A substring that also occurs in other documents forms a group nested in the longer one. Every
    shared string of `min_bytes` bytes is contained in a group with exactly the same occurrences.
    Repeats that are only overlaps of such groups' members may be omitted, since near-duplicates
    produce quadratically many of them.

    Edge cases are handled as in `remove_repeats`. Rows without repeats produce no output.
    """

    def build_repeat_groups() -> DataFrame:
        occurrences = _search(
            _assign_blocks(docs, search), search, _list_occurrences, OCCURRENCES_SCHEMA
        )
        return extend_groups(docs, occurrences)

    groups = materialize_with_cleanup(
        docs.sparkSession, "repeat-groups", build_repeat_groups
    )
    return _expand_to_input_rows(docs, groups).drop("row_hash")


def remove_repeats(
    docs: DataFrame, search: RepeatSearchSettings = RepeatSearchSettings()
) -> DataFrame:
    """Remove repeats and return each row's `doc_id`, `n_bytes`, `removed` spans and `kept` bytes.

    All occurrences in a `find_repeats` group are removed except those with the group's smallest
    document id. This removes exactly the bytes covered by a `min_bytes` window that also occurs
    under a smaller id. Spans are maximal, end-exclusive UTF-8 byte ranges. They may split a
    character, so `kept` is binary.

    Null and empty texts have zero bytes. Repeats confined to one document, or to rows with the same
    id, are preserved. Null ids sort last. Other columns are ignored, and empty input produces empty
    output.
    """
    blocks = _assign_blocks(docs, search)
    find_spans = partial(
        _search, blocks, search, _find_removal_spans, REMOVAL_SPANS_SCHEMA
    )
    removal_spans = materialize_with_cleanup(docs.sparkSession, "cuts", find_spans)
    deduplicated = cogroup_by_block(
        blocks.rows, removal_spans, _remove_spans, DEDUPLICATED_SCHEMA
    )
    return (
        _expand_to_input_rows(docs, deduplicated) if blocks.merged else deduplicated
    ).drop("row_hash")
