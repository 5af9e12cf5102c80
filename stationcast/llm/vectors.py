"""Vectorized helpers for converting Arrow text to NumPy arrays and computing 64-bit word hashes."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]

# Intermediate arrays are many times larger than the input text. This keeps them cache-friendly.
SLICE_BYTES = 1 << 19

# SplitMix64 constants.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit `values`."""
    values = (values ^ (values >> 30)) * MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive segment `sizes` to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def spread(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand segment `sizes` into each element's segment index and position in that segment."""
    segment_ids = np.repeat(np.arange(len(sizes)), sizes)
    return (
        segment_ids,
        np.arange(len(segment_ids)) - sizes_to_offsets(sizes)[segment_ids],
    )


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Return consecutive slices whose `sizes` sum to at most `limit` plus one segment."""
    starts = np.flatnonzero(
        is_run_start(sizes_to_offsets(sizes)[:-1] // limit)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Batches:
    """Split `batches` at row boundaries into slices with about `limit` bytes of `text`."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy() + 1
        for rows in slice_by_size(sizes, limit):
            yield batch[rows]


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of `texts` and the offsets that delimit each text."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of `values`, split at element `offsets`."""
    byte_offsets = offsets.astype(np.int64) * values.itemsize
    data = np.ascontiguousarray(values).reshape(-1).view(np.uint8)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from `values`, split at `offsets`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def row_offsets(matrix: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit each row in the flattened `matrix`."""
    return np.arange(len(matrix) + 1) * matrix.shape[1]


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte position of `data`, zero-padding the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def word_hashes(texts: pa.Array, translation: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return a hash of every word in `texts` and the word offsets that delimit each text.

    `translation` is a `bytes.translate` table. Words are runs of non-space bytes after translation.
    """
    data, offsets = flatten_to_bytes(texts)
    translated = np.insert(data, offsets, ord(" ")).tobytes().translate(translation)
    normalized = np.frombuffer(translated, np.uint8)
    boundaries = np.flatnonzero(np.diff(normalized != ord(" "))) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    windows = sliding_uint64(normalized)

    def hash_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        remaining = remaining.astype(np.uint64)
        return mix64(
            mix64(windows[positions] << (8 * (8 - np.minimum(remaining, 8))))
            + remaining
        )

    hashes = hash_chunks(starts, lengths)
    long_words = np.flatnonzero(lengths > 8)
    word_idx, chunk_idx = spread((lengths[long_words] - 1) // 8)
    word_idx = long_words[word_idx]
    skipped = 8 * (chunk_idx + 1)
    np.add.at(
        hashes,
        word_idx,
        hash_chunks(starts[word_idx] + skipped, lengths[word_idx] - skipped),
    )
    return hashes, np.searchsorted(starts, offsets + np.arange(len(offsets)))


def ngram_hashes(words: np.ndarray, offsets: Sequence[int]) -> np.ndarray:
    """Hash the `words` at ascending `offsets` from each position where a full n-gram fits."""
    n_grams = max(len(words) - offsets[-1], 0)
    hashes = np.zeros(n_grams, np.uint64)
    for offset in offsets:
        hashes += words[offset : offset + n_grams]
        hashes *= GOLDEN_GAMMA + np.uint64(2 * offset)
    return hashes
