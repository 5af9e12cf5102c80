"""Detect benchmark passages in training documents, allowing for word substitutions.

Both sides are hashed with the same spaced seeds: masks that skip some word positions, so that a
substituted word changes only some of the hashes around it. The two sides are joined on the hash,
and each hit is verified by comparing the surrounding words.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    broadcast,
    coalesce,
    col,
    count_distinct,
    count_if,
    explode,
    lag,
    least,
    lit,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
)

from stationcast.llm import vectors
from stationcast.llm.documents import (
    ROW_KEY,
    join_by_row_key,
    row_key,
    valid_utf8_text,
    drop_rejected_rows,
)
from stationcast.llm.groups import join_salted
from stationcast.llm.storage import store, materialize_with_count
from stationcast.llm.vectors import Batches

WINDOW_WORDS = 13
MAX_SUBSTITUTIONS = 3

# A 1 marks a word that is hashed. For any three substituted words in a window, one of these
# masks fits in the window with a 0 on each of them, so the join has no false negatives.
SEED_MASKS = ("1111011", "11001111", "11011101", "1101000111", "111000010011")

# Context words stored with each seed: enough to cover every window that contains the whole seed.
WORDS_BEFORE = WINDOW_WORDS - min(map(len, SEED_MASKS))
CONTEXT_WORDS = WORDS_BEFORE + WINDOW_WORDS

SEED_FIELDS = "seed long, position int, n_words int, context array<long>"

# A seed with its context takes about 250 bytes, so this caps the broadcast at roughly 50 MB.
MAX_BROADCAST_SEEDS = 200_000

# The Bloom filter over the benchmark seeds uses one byte per cell, so at most 64 MB.
BLOOM_CELLS_PER_SEED = 64
MAX_FILTER_BITS = 26
N_BLOOM_PROBES = 6

NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)
NON_ASCII_SEPARATOR = r"[^\x00-\x7F\p{L}\p{M}\p{N}]"


def _extract_seeds(
    batches: Batches, choose: Callable[[np.ndarray], np.ndarray]
) -> Batches:
    """Emit one row per seed at the positions selected by `choose`, keeping the non-text columns."""
    for batch in vectors.slice_text_batches(batches):
        texts = pc.utf8_lower(
            pc.replace_substring_regex(batch["text"], NON_ASCII_SEPARATOR, " ")
        )
        words, offsets = vectors.word_hashes(texts, NORMALIZATION_TABLE)
        for mask in SEED_MASKS:
            seeds = vectors.ngram_hashes(
                words, [i for i, bit in enumerate(mask) if bit == "1"]
            )
            starts = choose(seeds)
            rows = np.searchsorted(offsets, starts, side="right") - 1
            in_bounds = starts + len(mask) <= offsets[rows + 1]
            starts, rows = starts[in_bounds], rows[in_bounds]
            context_indices = starts[:, None] + np.arange(-WORDS_BEFORE, WINDOW_WORDS)
            context = words.take(context_indices, mode="clip").view(np.int64)
            keys = batch.drop_columns("text").take(rows)
            yield pa.record_batch(
                dict(zip(keys.column_names, keys.columns, strict=True))
                | {
                    "seed": seeds[starts].view(np.int64),
                    "position": (starts - offsets[rows]).astype(np.int32),
                    "n_words": np.diff(offsets)[rows].astype(np.int32),
                    "context": vectors.to_list_array(
                        context.ravel(), vectors.row_offsets(context)
                    ),
                }
            )


def _all_positions(seeds: np.ndarray) -> np.ndarray:
    return np.arange(len(seeds))


def _build_bloom_filter(seeds: DataFrame, n_seeds: int) -> np.ndarray:
    """Build a Bloom filter of `seeds`. Saturation adds false positives, never false negatives."""
    n_cells = 1 << min((BLOOM_CELLS_PER_SEED * n_seeds).bit_length(), MAX_FILTER_BITS)
    base = shiftrightunsigned("seed", 32)
    step = col("seed").bitwiseAND(0xFFFFFFFF)
    probes = array(
        *[(base + probe * step) % n_cells for probe in range(N_BLOOM_PROBES)]
    )
    cells = seeds.select(explode(probes).alias("cell"))
    packed = cells.groupBy(shiftright("cell", 6).alias("index")).agg(
        bit_or(F.expr("shiftleft(1L, int(cell % 64))")).alias("bits")
    )
    packed_table = packed.toArrow()
    bits = np.zeros(-(-n_cells // 64), "<i8")
    bits[packed_table["index"].to_numpy()] = packed_table["bits"].to_numpy()
    return np.unpackbits(bits.view(np.uint8), count=n_cells, bitorder="little").view(
        bool
    )


def _probe_bloom_filter(shared_filter: Broadcast, seeds: np.ndarray) -> np.ndarray:
    """Return the indices of the `seeds` that may be in the filter from `_build_bloom_filter`."""
    cells = shared_filter.value
    base = (seeds >> 32).view(np.int64)
    candidates = np.flatnonzero(cells[base & (len(cells) - 1)])
    for probe in range(1, N_BLOOM_PROBES):
        step = (seeds[candidates] & 0xFFFFFFFF).view(np.int64)
        candidates = candidates[
            cells[(base[candidates] + probe * step) & (len(cells) - 1)]
        ]
    return candidates


def _find_seed_hits(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Join document seeds to the benchmark `item` seeds that have the same hash.

    A widely quoted passage cannot skew the join: the seeds of a small benchmark are broadcast, and
    a larger benchmark uses a salted join.
    """
    items = benchmark.select(
        col("item_id").cast("long"), valid_utf8_text().alias("text")
    ).distinct()
    hashed = items.mapInArrow(
        partial(_extract_seeds, choose=_all_positions), f"item_id long, {SEED_FIELDS}"
    )
    item_seeds, n_seeds = materialize_with_count(hashed, "benchmark-seeds")
    shared_filter = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_seeds, n_seeds)
    )
    doc_seeds = docs.select(*row_key(), valid_utf8_text().alias("text")).mapInArrow(
        partial(_extract_seeds, choose=partial(_probe_bloom_filter, shared_filter)),
        f"doc_id long, row_hash long, {SEED_FIELDS}",
    )
    item = struct("position", "n_words", "context").alias("item")
    seed_lookup = item_seeds.select("seed", "item_id", item)
    if n_seeds <= MAX_BROADCAST_SEEDS:
        return doc_seeds.join(broadcast(seed_lookup), "seed")
    salt_source = struct(*ROW_KEY, "position")
    return join_salted(
        store(doc_seeds, "document-seeds"), seed_lookup, "seed", spread_by=salt_source
    )


def _find_matching_windows(
    docs: DataFrame, benchmark: DataFrame, max_substitutions: int
) -> DataFrame:
    """Return the matching windows around seed hits: `start`, `width` and a `replaced` word bitmask.

    A window appears once for each seed it contains, up to 25 times.
    """
    if not 0 <= max_substitutions <= MAX_SUBSTITUTIONS:
        raise ValueError(f"the masks cover 0 to {MAX_SUBSTITUTIONS} substitutions")
    hits = _find_seed_hits(docs, benchmark)
    doc_context = col("context")
    item_context = col("item.context")
    mismatch_mask = sum(
        (doc_context[i] != item_context[i]).cast("int") * 2**i
        for i in range(CONTEXT_WORDS)
    )
    n_before = least("position", "item.position", lit(WORDS_BEFORE))
    n_remaining = least(
        F.expr("n_words - position"), F.expr("item.n_words - item.position")
    )
    compared = hits.select(
        *ROW_KEY,
        "item_id",
        "position",
        (col("position") - col("item.position")).alias("shift"),
        least("item.n_words", lit(WINDOW_WORDS)).alias("width"),
        mismatch_mask.alias("differing"),
        n_before.alias("n_before"),
        n_remaining.alias("n_from"),
    )
    windows = compared.withColumn("lead", explode(sequence(lit(0), "n_before")))
    replaced_mask = F.expr(
        f"shiftright(differing, {WORDS_BEFORE} - lead) & (shiftleft(1, width) - 1)"
    )
    max_allowed = when(col("width") == WINDOW_WORDS, max_substitutions).otherwise(0)
    in_bounds = col("width") <= col("lead") + col("n_from")
    return windows.where(in_bounds & (bit_count(replaced_mask) <= max_allowed)).select(
        *ROW_KEY,
        "item_id",
        "shift",
        "width",
        (col("position") - col("lead")).alias("start"),
        replaced_mask.alias("replaced"),
    )


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, max_substitutions: int = MAX_SUBSTITUTIONS
) -> DataFrame:
    """Return every document span that matches an item (`item_id`, `text`) of `benchmark`.

    Words are runs of letters and digits, compared in lowercase. A 13-word window matches if at most
    `max_substitutions` words differ, and overlapping or adjacent matches are merged. Items of 7 to
    12 words must match exactly and in full; shorter items are ignored as insufficient evidence.
    Each overlap has the document's `ROW_KEY`, `item_id`, `doc_start` and `item_start` (zero-based
    word offsets), `n_words` and `n_substituted`.

    Null and empty texts never match, duplicate rows are reported once, null ids are preserved, and
    other columns are ignored. The result is empty if either input is empty.
    """
    windows = _find_matching_windows(docs, benchmark, max_substitutions).distinct()
    alignment_key = (*ROW_KEY, "item_id", "shift")
    window_spec = Window.partitionBy(*alignment_key).orderBy("start")
    start_delta = col("start") - lag("start").over(window_spec)
    numbered = windows.withColumn("advance", start_delta).withColumns(
        {
            "overlap_no": count_if(col("advance") > col("width")).over(window_spec),
            "n_new": least("advance", "width"),
        }
    )
    overlaps = numbered.groupBy(*alignment_key, "overlap_no").agg(
        F.min("start").alias("doc_start"),
        F.min(col("start") - col("shift")).alias("item_start"),
        F.sum("n_new").alias("n_words"),
        F.sum(bit_count(F.expr("shiftright(replaced, width - n_new)"))).alias(
            "n_substituted"
        ),
    )
    return overlaps.drop("shift", "overlap_no")


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, max_substitutions: int = MAX_SUBSTITUTIONS
) -> DataFrame:
    """Return a `contaminated` flag and `find_overlaps` statistics for each row of `docs`."""
    aggregates = {
        "n_items": count_distinct("item_id"),
        "longest_overlap": F.max("n_words"),
        "n_substituted": F.sum("n_substituted"),
    }
    overlaps = find_overlaps(docs, benchmark, max_substitutions)
    stats = overlaps.groupBy(*ROW_KEY).agg(
        *[expr.alias(name) for name, expr in aggregates.items()]
    )
    return join_by_row_key(docs, store(stats, "contaminated"), "left").select(
        "document.doc_id",
        col("row_hash").isNotNull().alias("contaminated"),
        *[coalesce(name, lit(0)).alias(name) for name in aggregates],
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, max_substitutions: int = MAX_SUBSTITUTIONS
) -> DataFrame:
    """Return the rows of `docs` with no benchmark overlap (see `find_overlaps`), unchanged.

    One matching window is enough to reject a document, so only its key is shuffled.
    """
    windows = _find_matching_windows(docs, benchmark, max_substitutions)
    return drop_rejected_rows(docs, windows.select(*ROW_KEY).distinct())
