"""Join a large table to a per-key lookup table whose size is not known in advance."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    count,
    expr,
    lit,
    pmod,
    xxhash64,
)

from stationcast.functions.logic import any_of
from stationcast.sources.scratch import materialize_with_metrics

# Lookup rows hold a key and a few numbers, so this limit amounts to tens of megabytes.
MAX_BROADCAST_ROWS = 500_000

# The Bloom filter is stored as a table: each key sets one bit in each word of one row. The false
# positive rate is about 1% within capacity. At its maximum of about 200 MB, it fits 100M keys.
BLOOM_FILTER_WORDS = 8
KEYS_PER_BLOOM_FILTER_ROW = 48
MAX_BLOOM_FILTER_ROWS = 1 << 21


def _join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def broadcast_if_small(lookup: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint if `n_rows` is within the limit. Sufficient for joins without skew."""
    return broadcast(lookup) if n_rows <= MAX_BROADCAST_ROWS else lookup


def _apply_bloom_filter(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], n_keys: int
) -> DataFrame:
    """Keep the `rows` whose `keys` appear in `lookup`, plus a few false positives."""
    n_filter_rows = min(n_keys // KEYS_PER_BLOOM_FILTER_ROW + 1, MAX_BLOOM_FILTER_ROWS)
    hashes = {
        "_filter_row": pmod(F.hash(*keys), lit(n_filter_rows)),
        "_bits": xxhash64(*keys),
    }
    words = [f"_word_{i}" for i in range(BLOOM_FILTER_WORDS)]

    def bit_mask(word: str) -> Column:
        return expr(
            f"shiftleft(1L, int(shiftright(_bits, {6 * words.index(word)}) & 63))"
        )

    by_filter_row = lookup.withColumns(hashes).groupBy("_filter_row")
    bloom_df = by_filter_row.agg(
        *[bit_or(bit_mask(word)).alias(word) for word in words]
    )
    probed_df = rows.withColumns(hashes).join(broadcast(bloom_df), "_filter_row")
    has_unset_bit = any_of(col(word).bitwiseAND(bit_mask(word)) == 0 for word in words)
    return probed_df.where(~has_unset_bit).drop(*hashes, *words)


def selective_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    lookup_rows: int,
    how: str = "inner",
) -> DataFrame:
    """Join (inner or semi) `rows` to a lookup that matches only a small fraction of them.

    If `lookup_rows` exceeds the broadcast limit, broadcast a Bloom filter of the lookup keys
    instead, which keeps most unmatched rows out of the shuffle.
    """
    if lookup_rows > MAX_BROADCAST_ROWS:
        rows = _apply_bloom_filter(rows, lookup, keys, lookup_rows)
    return rows.join(broadcast_if_small(lookup, lookup_rows), list(keys), how)


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    lookup_rows: int | None = None,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Join `rows` to `lookup` (inner, left, semi or anti), avoiding skew from hot keys.

    A lookup of at most `max_broadcast_rows` is broadcast in full. Otherwise, only its entries for
    hot keys (those with over 1 / `max_broadcast_rows` of `rows`) are broadcast. There are at most
    `max_broadcast_rows` such keys, and the remaining shuffle is balanced. The join is null-safe.
    `lookup` is materialized and counted unless `lookup_rows` gives its size.
    """
    if lookup_rows is None:
        lookup, lookup_metrics = materialize_with_metrics(
            lookup, "lookup", n_rows=count("*")
        )
        lookup_rows = lookup_metrics["n_rows"]
    if lookup_rows <= max_broadcast_rows:
        return _join(rows, broadcast(lookup), keys, how)

    counts_df, metrics = materialize_with_metrics(
        rows.groupBy(*keys).count(), "keys", n_rows=F.sum("count")
    )
    is_hot = col("count") > (metrics["n_rows"] or 0) / max_broadcast_rows
    hot_keys_df = broadcast(counts_df.where(is_hot).select(*keys))
    hot_lookup_df = broadcast(_join(lookup, hot_keys_df, keys, "left_semi"))
    hot_df = _join(
        _join(rows, hot_keys_df, keys, "left_semi"), hot_lookup_df, keys, how
    )
    remaining_df = _join(_join(rows, hot_keys_df, keys, "left_anti"), lookup, keys, how)
    return hot_df.unionByName(remaining_df)
