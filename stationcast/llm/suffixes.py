"""Find maximal repeats in a single task's fragments using an enhanced suffix array.

Suffixes with a common prefix form a longest common prefix (LCP) interval of the suffix array. These
intervals nest into a tree, which a single stack-based scan traverses bottom-up (Abouelhoda, Kurtz
and Ohlebusch, 2004). An interval's prefix is always right-maximal. It is a maximal repeat if it is
also left-maximal, that is, if the bytes preceding its suffixes are not all equal.
"""

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from stationcast.llm import vectors
from stationcast.llm.fragments import string_hashes

# Placeholder for the byte preceding a fragment. Treated as unequal to every value, including itself.
SENTINEL = -1

REPEATS_SCHEMA = pa.schema(
    {
        "fragment_id": pa.binary(),
        "offsets": pa.list_(pa.int32()),
        "lengths": pa.list_(pa.int32()),
        "first_places": pa.list_(pa.int64()),
        "repeat_ids": pa.list_(pa.binary()),
    }
)


def common_prefix_length(left: bytes, right: bytes) -> int:
    """Return the length of the longest common prefix of two byte strings."""
    size = min(len(left), len(right))
    difference = int.from_bytes(left[:size]) ^ int.from_bytes(right[:size])
    return size - (difference.bit_length() + 7) // 8


def maximal_intervals(
    suffixes: Sequence[bytes], preceding: Sequence[int], min_bytes: int
) -> Iterator[tuple[int, int, int]]:
    """Yield (length, first rank, exclusive end rank) for each maximal repeat in sorted `suffixes`."""
    open_intervals = [(0, 0)]
    last_change = 0
    for rank in range(1, len(suffixes) + 1):
        at_end = rank == len(suffixes)
        lcp = 0 if at_end else common_prefix_length(suffixes[rank - 1], suffixes[rank])
        first = rank - 1
        while open_intervals[-1][0] > lcp:
            length, first = open_intervals.pop()
            if last_change > first:
                yield length, first, rank
        if lcp > open_intervals[-1][0] and lcp >= min_bytes:
            open_intervals.append((lcp, first))
        if not at_end and (
            preceding[rank] != preceding[rank - 1] or preceding[rank] == SENTINEL
        ):
            last_change = rank


def _select_candidate_suffixes(
    hashes: np.ndarray,
    preceding: np.ndarray,
    first_doc_keys: np.ndarray,
    last_doc_keys: np.ndarray,
) -> np.ndarray:
    """Select suffixes whose first window occurs in multiple documents and after different bytes.

    Only these can belong to a maximal repeat's interval, so the rest do not need to be sorted.
    """
    order = np.argsort(hashes)
    starts = np.flatnonzero(vectors.is_run_start(hashes[order]))
    min_preceding = np.minimum.reduceat(preceding[order], starts)
    is_left_diverse = (min_preceding == SENTINEL) | (
        min_preceding != np.maximum.reduceat(preceding[order], starts)
    )
    min_doc_keys = np.minimum.reduceat(first_doc_keys[order], starts)
    in_multiple_docs = min_doc_keys < np.maximum.reduceat(last_doc_keys[order], starts)
    return order[
        np.repeat(
            is_left_diverse & in_multiple_docs, np.diff(starts, append=len(order))
        )
    ]


def index_fragments(fragments: pa.Table, min_bytes: int) -> pa.Table:
    """Return the cross-document maximal repeats in each of the distinct `fragments`."""
    data, bounds = vectors.flatten_to_bytes(fragments["content"].combine_chunks())
    first_doc_keys, last_doc_keys = (
        fragments[c].to_numpy() for c in ("first_place", "last_place")
    )
    fragment_idx, offset = vectors.spread(np.diff(bounds) - min_bytes + 1)
    start = bounds[fragment_idx] + offset
    preceding = np.where(offset > 0, data[start - 1].astype(np.int16), SENTINEL)
    hashes = string_hashes(data, min_bytes)[start]
    candidates = _select_candidate_suffixes(
        hashes, preceding, first_doc_keys[fragment_idx], last_doc_keys[fragment_idx]
    )
    # A fragment found in multiple documents is itself a repeat. Add it twice so the scan detects it.
    duplicates = candidates[
        (offset[candidates] == 0)
        & (first_doc_keys < last_doc_keys)[fragment_idx[candidates]]
    ]
    entries = np.concatenate([candidates, duplicates])

    text = data.tobytes()
    spans = zip(
        start[entries].tolist(), bounds[fragment_idx[entries] + 1].tolist(), strict=True
    )
    suffixes = [text[begin:end] for begin, end in spans]
    order = np.array(sorted(range(len(suffixes)), key=suffixes.__getitem__), int)
    suffixes, entries = [suffixes[entry] for entry in order.tolist()], entries[order]
    min_doc_keys = first_doc_keys[fragment_idx[entries]].tolist()
    max_doc_keys = last_doc_keys[fragment_idx[entries]].tolist()

    repeats, digests = [], []
    for length, first, end in maximal_intervals(
        suffixes, preceding[entries].tolist(), min_bytes
    ):
        if (first_doc_key := min(min_doc_keys[first:end])) < max(
            max_doc_keys[first:end]
        ):
            repeats.append((length, first, end, first_doc_key))
            digests.append(
                hashlib.blake2b(suffixes[first][:length], digest_size=16).digest()
            )

    lengths, first_ranks, end_ranks, repeat_doc_keys = (
        np.array(repeats, np.int64).reshape(-1, 4).T
    )
    repeat_idx, rank_offset = vectors.spread(end_ranks - first_ranks)
    rank = first_ranks[repeat_idx] + rank_offset
    non_duplicates = np.flatnonzero(order[rank] < len(candidates))
    non_duplicates = non_duplicates[
        np.argsort(entries[rank[non_duplicates]], kind="stable")
    ]
    repeat_idx = repeat_idx[non_duplicates]
    suffix_idx = entries[rank[non_duplicates]]
    matched_fragments, counts = np.unique(fragment_idx[suffix_idx], return_counts=True)
    flat_columns = (
        offset[suffix_idx].astype(np.int32),
        lengths[repeat_idx].astype(np.int32),
        repeat_doc_keys[repeat_idx],
        pa.array(digests, pa.binary()).take(repeat_idx),
    )
    list_columns = [
        vectors.to_list_array(values, vectors.sizes_to_offsets(counts))
        for values in flat_columns
    ]
    return pa.table(
        [fragments["fragment_id"].take(matched_fragments), *list_columns],
        schema=REPEATS_SCHEMA,
    )
