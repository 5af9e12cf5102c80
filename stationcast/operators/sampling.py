"""Systematic, random and deterministic hash-based sampling."""

import math
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, conv, count, md5, rand, substring

from stationcast.operators.ordering import ROW_INDEX, IndexedRows
from stationcast.sources.scratch import materialize_with_metrics

SEED = 42


def fraction_to_stride(fraction: float) -> int:
    """Return the stride of a systematic sample: floor(1 / fraction)."""
    if not 0 < fraction <= 1:
        raise ValueError(f"the sample fraction must lie in (0, 1], got {fraction}")
    return math.floor(1 / Decimal(str(fraction)))


def sample_every_nth(indexed: IndexedRows, stride: int) -> DataFrame:
    """Return the rows whose `row_idx` is a multiple of `stride`, leaving `row_idx` unchanged."""
    return indexed.rows.where(col(ROW_INDEX) % stride == 0)


def sample_and_reindex(indexed: IndexedRows, stride: int) -> IndexedRows:
    """Apply `sample_every_nth` and reindex the result without another sort."""
    new_index = (col(ROW_INDEX) / stride).cast("long")
    sampled = sample_every_nth(indexed, stride).withColumn(ROW_INDEX, new_index)
    return IndexedRows(sampled, len(range(0, indexed.n_rows, stride)))


def downsample(df: DataFrame, target_rows: int, seed: int = SEED) -> DataFrame:
    """Randomly sample about `target_rows` rows, or return `df` if it is already small enough."""
    n_rows = df.count()
    return (
        df
        if n_rows <= target_rows
        else df.sample(fraction=target_rows / n_rows, seed=seed)
    )


def capped_sample(
    df: DataFrame, fraction: float, max_rows: int, seed: int = SEED
) -> DataFrame:
    """Sample each row with probability `fraction`, then keep at most `max_rows` at random."""
    sampled = df.sample(fraction=fraction, seed=seed)
    materialized, metrics = materialize_with_metrics(
        sampled, "sample", n_rows=count("*")
    )
    if metrics["n_rows"] <= max_rows:
        return materialized
    # The final limit runs in a single task, so pre-filter to `max_rows` plus a safety margin.
    candidate_fraction = (max_rows + 10 * math.sqrt(max_rows) + 50) / metrics["n_rows"]
    candidates = materialized.withColumn("_lot", rand(seed)).where(
        col("_lot") < candidate_fraction
    )
    return candidates.orderBy("_lot").limit(max_rows).drop("_lot")


def hash_sample(df: DataFrame, key: str, one_in: int) -> DataFrame:
    """Sample about one in `one_in` keys by MD5 hash, deterministically across runs and engines."""
    digest = md5(col(key).cast("string"))
    return df.where(conv(substring(digest, 1, 8), 16, 10).cast("long") % one_in == 0)
