"""Compute word shingle sets and their MinHash signatures over Arrow batches on the executors."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from stationcast.llm import vectors
from stationcast.llm.documents import WHITE_SPACE
from stationcast.llm.vectors import Batches

NORMALIZATION_TABLE = bytes.maketrans(
    WHITE_SPACE.encode(), b" " * len(WHITE_SPACE)
).lower()

# Each tree level branches on two bytes of a MinHash value.
LABEL_BYTES = 2
PARITY_WORDS = 16

PROFILE_FIELDS = "digest binary, n_shingles long, parity array<long>, signature binary"


@dataclass(frozen=True)
class LSHForestSettings:
    """Similarity threshold and LSH forest parameters for near-duplicate detection.

    Documents match if the Jaccard similarity of their sets of `shingle_words`-word shingles is at
    least `min_percent`. A tree's buckets start at the first of `depths` and are split at the next
    depth while they have more than `region_size` members. The number of trees is chosen so that a
    pair exactly at the threshold shares no initial bucket with probability at most `miss_rate`.
    """

    shingle_words: int = 5
    min_percent: int = 80
    depths: tuple[int, ...] = (5, 8, 11)
    region_size: int = 16
    miss_rate: float = 1e-5

    def __post_init__(self) -> None:
        if not 0 < self.min_percent < 100:
            raise ValueError("min_percent must lie between 0 and 100")

    @property
    def n_trees(self) -> int:
        """Number of independent trees needed to keep the false negative rate within `miss_rate`."""
        miss_rate_per_tree = 1 - (self.min_percent / 100) ** self.depths[0]
        return math.ceil(math.log(self.miss_rate, miss_rate_per_tree))


def shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array with per-text offsets."""
    word_hashes, offsets = vectors.word_hashes(texts, NORMALIZATION_TABLE)
    n_words = np.diff(offsets)
    n_padding = shingle_words - 1
    # Pad each text so that one with fewer words than a shingle still produces a single shingle.
    padded = np.insert(word_hashes, np.repeat(offsets[1:], n_padding), 0)
    counts = np.maximum(n_words - n_padding, n_words > 0)
    row, position = vectors.spread(counts)
    ngrams = vectors.ngram_hashes(padded, range(shingle_words))
    shingles = vectors.mix64(ngrams[offsets[row] + n_padding * row + position])
    for text_shingles in np.split(shingles, np.cumsum(counts)):
        text_shingles.sort()
    is_distinct = vectors.is_run_start(shingles) | vectors.is_run_start(row)
    return shingles[is_distinct], np.searchsorted(
        row[is_distinct], np.arange(len(offsets))
    )


def _reduce_sets(
    operation: np.ufunc, values: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Reduce each set's values with `operation`, returning 0 for empty sets."""
    non_empty = offsets[:-1] < offsets[1:]
    results = np.zeros(len(non_empty), values.dtype)
    results[non_empty] = operation.reduceat(values, offsets[:-1][non_empty])
    return results


def _parity_bitmaps(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Build one bitmap per set, in which each shingle flips one bit.

    The Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric
    difference (Sandes, Teodoro and Melo, 2017). This prunes most false positives without comparing
    the full sets.
    """
    n_bits = 64 * PARITY_WORDS
    bits = (shingles & (n_bits - 1)).view(np.int64)
    flat_indices = np.repeat(np.arange(len(sizes)) * n_bits, sizes) + bits
    flip_counts = np.bincount(flat_indices, minlength=len(sizes) * n_bits).astype(
        np.uint8
    )
    return np.packbits(flip_counts & 1).view(np.int64).reshape(-1, PARITY_WORDS)


def add_profiles(batches: Batches, forest: LSHForestSettings) -> Batches:
    """Replace `text` with its shingle set's `PROFILE_FIELDS`. Equal sets share a 128-bit digest."""
    n_labels = forest.n_trees * forest.depths[-1]
    factors = (
        vectors.mix64(np.arange(1, n_labels + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    for batch in vectors.slice_text_batches(batches):
        shingles, offsets = shingle_sets(batch["text"], forest.shingle_words)
        high_bits = (shingles >> 32).astype(np.uint32)
        minhashes = [
            _reduce_sets(np.minimum, high_bits * factor, offsets) for factor in factors
        ]
        labels = np.stack(minhashes, axis=1).astype(f"<u{LABEL_BYTES}")
        sums = [
            _reduce_sets(np.add, values, offsets)
            for values in (shingles, vectors.mix64(shingles))
        ]
        digests = np.stack(sums, axis=1)
        parity = _parity_bitmaps(shingles, np.diff(offsets))
        yield (
            batch.drop_columns("text")
            .append_column(
                "digest", vectors.to_binary_array(digests, vectors.row_offsets(digests))
            )
            .append_column("n_shingles", pa.array(np.diff(offsets)))
            .append_column(
                "parity",
                vectors.to_list_array(parity.ravel(), vectors.row_offsets(parity)),
            )
            .append_column(
                "signature",
                vectors.to_binary_array(labels, vectors.row_offsets(labels)),
            )
        )


def add_shingles(batches: Batches, forest: LSHForestSettings) -> Batches:
    """Replace `text` with its full set of `shingles`."""
    for batch in vectors.slice_text_batches(batches):
        shingles, offsets = shingle_sets(batch["text"], forest.shingle_words)
        shingle_lists = vectors.to_list_array(shingles.view(np.int64), offsets)
        yield batch.drop_columns("text").append_column("shingles", shingle_lists)
