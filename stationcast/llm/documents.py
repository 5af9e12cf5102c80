"""Helpers for joining per-document results back to their source rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from stationcast.llm.storage import materialize_with_count
from stationcast.operators.joins import broadcast_if_small

# ASCII whitespace: space, plus tab through carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"

# Identifies a row even if ids are duplicated or null. Rows with the same key get the same results.
ROW_KEY = ("doc_id", "row_hash")

MAX_SORT_KEY = 2**63 - 1


def row_key(hash_cols: Sequence[str] = ("text",)) -> list[Column]:
    """Return the `ROW_KEY` columns for results that depend on `hash_cols`."""
    return [
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(*hash_cols).alias("row_hash"),
    ]


def text_or_empty() -> Column:
    """Return `text` with nulls replaced by an empty string."""
    return coalesce("text", lit(""))


def valid_utf8_text() -> Column:
    """Return `text_or_empty` with invalid UTF-8 replaced, so that Python can decode it."""
    return make_valid_utf8(text_or_empty())


def has_word(text: Column) -> Column:
    """Return whether `text` contains a non-whitespace character."""
    return btrim(text, lit(WHITE_SPACE)) != ""


def place() -> Column:
    """Return the sort key for keep-first deduplication: `doc_id`, with nulls last."""
    return coalesce(col("doc_id").cast("long"), lit(MAX_SORT_KEY))


def join_by_row_key(
    docs: DataFrame, results: DataFrame, how: str, hash_cols: Sequence[str] = ("text",)
) -> DataFrame:
    """Join `docs` to `results` on `ROW_KEY`, nesting the `docs` columns in a `document` struct."""
    doc_id, row_hash = row_key(hash_cols)
    keyed_docs = docs.select(
        struct("*").alias("document"),
        doc_id.alias("own_id"),
        row_hash.alias("own_hash"),
    )
    join_condition = [
        col("own_id").eqNullSafe(col("doc_id")),
        col("own_hash") == col("row_hash"),
    ]
    return keyed_docs.join(results, join_condition, how).drop("own_id", "own_hash")


def drop_rejected_rows(
    docs: DataFrame, rejected: DataFrame, hash_cols: Sequence[str] = ("text",)
) -> DataFrame:
    """Anti-join `docs` with `rejected` on `ROW_KEY`, broadcasting small key sets to avoid a shuffle."""
    keys, n_keys = materialize_with_count(rejected.select(*ROW_KEY), "rejected")
    remaining = join_by_row_key(
        docs, broadcast_if_small(keys, n_keys), "left_anti", hash_cols
    )
    return remaining.select("document.*")
