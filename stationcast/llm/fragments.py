"""Cutting the text that may recur in other documents into fragments that can be indexed apart.

A window is a string of `min_bytes` bytes. Its anchor is the shorter string in it with the least
hash, so equal windows have equal anchors, and about one position in fifteen is an anchor. A census
of the anchors shows which ones several documents share, and which always have the same neighbour.
A fragment is the text of the windows along a chain of such inseparable anchors. All occurrences of
a window then lie in fragments with the same first anchor, which becomes their bucket.

These functions run in tasks, each on one block of documents or one part of the census.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from stationcast.llm import vectors
from stationcast.llm.documents import ROW_KEY
from stationcast.llm.parcels import look_up, pack_records, unpack_records

# What a block reports of an anchor. `before` and `after` are hashes of its only neighbour, or 0.
ANCHOR_OCCURRENCE_DTYPE = np.dtype(
    [("key", "<u4"), ("before", "<u8"), ("after", "<u4"), ("n_rows", "u1")]
)
ANCHOR_FLAGS_DTYPE = np.dtype([("key", "<u4"), ("flags", "u1")])
SHARED = 1
SOLE_BEFORE = 2
SOLE_AFTER = 4
CROWDED = 8

FRAGMENTS_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "content": pa.binary(),
        "bucket": pa.int32(),
        "first_place": pa.int64(),
        "last_place": pa.int64(),
        "starts": pa.list_(pa.int32()),
    }
)

BLOCK_ORDER = ("place", *ROW_KEY, "n_bytes")

# A window's position in its chunk rides in the low bits of the hashes that are compared.
CHUNK_WINDOWS = 1 << 15
POSITION_MASK = np.uint64((1 << 24) - 1)


class BlockLayout:
    """Where the documents of one block lie end to end. Their order is the same in every pass."""

    def __init__(self, docs: pa.Table):
        ordered = docs.select(BLOCK_ORDER).sort_by(
            [(name, "ascending") for name in BLOCK_ORDER]
        )
        self.row_keys = ordered.select(ROW_KEY)
        self.places = ordered["place"].to_numpy()
        self.bounds = vectors.sizes_to_offsets(ordered["n_bytes"].to_numpy())

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        """The document that holds each of the byte `positions`."""
        return np.searchsorted(self.bounds, positions, side="right") - 1


class Block(BlockLayout):
    """An outline with the bytes of its documents."""

    def __init__(self, docs: pa.Table):
        super().__init__(docs)
        ordered = docs.sort_by([(name, "ascending") for name in (*BLOCK_ORDER, "text")])
        self.data, _ = vectors.flatten_to_bytes(ordered["text"].combine_chunks())


class Anchors(NamedTuple):
    """A block's anchors in text order, each chosen by the windows from `first` up to `end`."""

    hash: np.ndarray
    position: np.ndarray
    row: np.ndarray
    first: np.ndarray
    end: np.ndarray

    def keys(self, n_parts: int) -> np.ndarray:
        """Each anchor's part of the census in the high half, and its key there in the low half."""
        return (self.hash % np.uint64(n_parts << 32)).view(np.int64)


def string_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A hash of the `length` bytes, eight or more, from each position with room for them."""
    loads = vectors.sliding_uint64(data).copy()
    hashes = np.zeros(max(len(data) - length + 1, 0), np.uint64)
    for offset in (*range(0, length - 8, 8), length - 8):
        hashes ^= loads[offset : offset + len(hashes)]
        hashes *= vectors.GOLDEN_GAMMA
        hashes ^= hashes >> 29
    return hashes


def _anchor_bytes(min_bytes: int) -> int:
    return max(min_bytes * 4 // 9, 8)


def estimate_anchor_overhead(min_bytes: int) -> float:
    """About how many bytes of sightings a byte of text gives, if none of it recurs in its block."""
    return (
        ANCHOR_OCCURRENCE_DTYPE.itemsize
        * 2
        / (min_bytes - _anchor_bytes(min_bytes) + 2)
    )


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while step := min(covered, width - covered):
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def find_anchors(block: Block, min_bytes: int) -> Anchors:
    """The anchors of all windows that lie within one document. Ties go to the leftmost."""
    length = _anchor_bytes(min_bytes)
    n_windows = len(block.data) - min_bytes + 1
    found = [np.zeros((3, 0), np.int64)]
    for start in range(0, n_windows, CHUNK_WINDOWS):
        hashes = string_hashes(
            block.data[start : start + CHUNK_WINDOWS + min_bytes - 1], length
        )
        ranked = (hashes & ~POSITION_MASK) | np.arange(len(hashes), dtype=np.uint64)
        least = _sliding_min(ranked, min_bytes - length + 1)
        first = np.flatnonzero(vectors.is_run_start(least))
        position = (least[first] & POSITION_MASK).view(np.int64)
        found.append(
            np.stack([hashes[position].view(np.int64), start + position, start + first])
        )
    chosen = np.concatenate(found, axis=1)
    hashes, position, first = chosen[:, vectors.is_run_start(chosen[1])]
    row = block.row_at(position)
    end = np.minimum(
        np.append(first, n_windows)[1:], block.bounds[row + 1] - min_bytes + 1
    )
    first = np.maximum(first, block.bounds[row])
    columns = (vectors.mix64(hashes.astype(np.uint64)), position, row, first, end)
    return Anchors(*(column[first < end] for column in columns))


def _unique_value_per_run(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Per run that begins at one of `starts`, its only value, or 0 if it has several."""
    least = np.minimum.reduceat(values, starts)
    return np.where(least == np.maximum.reduceat(values, starts), least, 0)


def report_anchors(
    number: int, docs: pa.Table, min_bytes: int, n_parts: int, parts: range
) -> pa.Table:
    """The sightings of block `number` for `parts`: one per different anchor, however frequent."""
    anchors = find_anchors(Block(docs), min_bytes)
    distance = np.diff(anchors.position).view(np.uint64)
    adjacent = np.diff(anchors.row) == 0
    before, after = np.zeros((2, len(anchors.hash)), np.uint64)
    before[1:] = np.where(adjacent, anchors.hash[:-1] + distance, 0)
    after[:-1] = np.where(adjacent, anchors.hash[1:] + distance, 0)

    keys = anchors.keys(n_parts)
    wanted = np.flatnonzero((keys >= parts.start << 32) & (keys < parts.stop << 32))
    order = wanted[np.argsort(keys[wanted], kind="stable")]
    new_key = vectors.is_run_start(keys[order])
    starts = np.flatnonzero(new_key)
    n_rows = np.add.reduceat(
        new_key | vectors.is_run_start(anchors.row[order]), starts, dtype=np.int64
    )
    sightings = np.zeros(len(starts), ANCHOR_OCCURRENCE_DTYPE)
    sightings["key"] = keys[order[starts]]
    sightings["before"] = _unique_value_per_run(before[order], starts)
    sightings["after"] = _unique_value_per_run(after[order], starts)
    sightings["n_rows"] = np.minimum(n_rows, 255)
    return pack_records(sightings, number, keys[order[starts]] >> 32)


def take_census(part: int, parcels: pa.Table, crowd: int) -> pa.Table:
    """The findings on the anchors of one `part` that several rows hold, for their blocks."""
    sightings, blocks = unpack_records(parcels, ANCHOR_OCCURRENCE_DTYPE, "block")
    order = np.argsort(sightings["key"])
    starts = np.flatnonzero(vectors.is_run_start(sightings["key"][order]))
    n_rows = np.add.reduceat(sightings["n_rows"][order], starts, dtype=np.int64)
    flags = (n_rows > 1) * (
        SHARED
        + SOLE_BEFORE * (_unique_value_per_run(sightings["before"][order], starts) != 0)
        + SOLE_AFTER * (_unique_value_per_run(sightings["after"][order], starts) != 0)
        + CROWDED * (n_rows > crowd)
    )
    findings = np.zeros(len(sightings), ANCHOR_FLAGS_DTYPE)
    findings["key"] = sightings["key"]
    findings["flags"][order] = np.repeat(flags, np.diff(starts, append=len(order)))
    shared = findings["flags"] != 0
    return pack_records(findings[shared], blocks[shared], part)


def cut_fragments(
    number: int, docs: pa.Table, parcels: pa.Table, min_bytes: int, n_parts: int
) -> pa.Table:
    """The different fragments of block `number`, each with the byte positions where it `starts`.

    The fragments of a bucket differ only at their ends. Where a bucket is crowded, the windows at
    the ends become fragments of their own, without a bucket, and what remains is all alike.
    """
    if not parcels.num_rows:
        return FRAGMENTS_SCHEMA.empty_table()
    block = Block(docs)
    anchors = find_anchors(block, min_bytes)
    findings, parts = unpack_records(parcels, ANCHOR_FLAGS_DTYPE, "part")
    flags = look_up(
        anchors.keys(n_parts), parts << 32 | findings["key"], findings["flags"]
    )
    inseparable = (flags[:-1] & SOLE_AFTER != 0) & (flags[1:] & SOLE_BEFORE != 0)
    breaks = np.concatenate(
        [[True], ~inseparable | (np.diff(anchors.row) != 0), [True]]
    )
    heads, tails = (
        np.flatnonzero(side & (flags != 0)) for side in (breaks[:-1], breaks[1:])
    )

    first = anchors.first[heads]
    end = anchors.end[tails]
    crowded = flags[heads] & CROWDED != 0
    inner_end = anchors.position[tails] + _anchor_bytes(min_bytes) - min_bytes + 1
    core_end = np.where(crowded, np.maximum(inner_end, first), end)
    core_first = np.where(crowded, np.minimum(anchors.position[heads], core_end), first)
    edge, step = vectors.spread(np.concatenate([core_first - first, end - core_end]))
    singles = np.concatenate([first, core_end])[edge] + step
    cores = np.flatnonzero(core_first < core_end)
    starts = np.concatenate([core_first[cores], singles])
    stops = np.concatenate([core_end[cores] - 1, singles]) + min_bytes
    buckets = np.concatenate(
        [anchors.hash[heads[cores]].view(np.int64), np.zeros_like(singles)]
    )

    text = block.data.tobytes()
    numbers: dict[bytes, int] = {}
    contents = (
        text[start:stop] for start, stop in zip(starts.data, stops.data, strict=True)
    )
    alike = np.fromiter(
        (numbers.setdefault(content, len(numbers)) for content in contents), int
    )
    order = np.argsort(alike, kind="stable")
    bounds = vectors.sizes_to_offsets(np.bincount(alike))
    places = block.places[block.row_at(starts[order])]
    leaders = order[bounds[:-1]]
    columns = [
        np.full(len(numbers), number),
        list(numbers),
        pa.array(buckets[leaders].astype(np.int32), mask=leaders >= len(cores)),
        np.minimum.reduceat(places, bounds[:-1]),
        np.maximum.reduceat(places, bounds[:-1]),
        vectors.to_list_array(starts[order].astype(np.int32), bounds),
    ]
    return pa.table(columns, schema=FRAGMENTS_SCHEMA)
