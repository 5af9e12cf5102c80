"""Deduplicate lines across documents, such as menus, footers and licence notices."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    get,
    length,
    lit,
    md5,
    posexplode_outer,
    sequence,
    size,
    split,
    struct,
    transform,
    unhex,
)

from stationcast.llm.documents import (
    ROW_KEY,
    WHITE_SPACE,
    join_by_row_key,
    place,
    row_key,
    text_or_empty,
)
from stationcast.llm.expressions import let, lower_ascii
from stationcast.llm.groups import add_group_aggregates
from stationcast.llm.storage import store, materialize_with_cleanup


def _hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return the `position` and 128-bit `line_hash` of each trimmed line of at least `min_chars`."""
    lines = docs.select(*row_key(), split(text_or_empty(), "\n").alias("lines"))
    exploded = lines.select(
        *ROW_KEY, posexplode_outer("lines").alias("position", "line")
    )
    stripped = exploded.withColumn("line", btrim("line", lit(WHITE_SPACE)))
    line_hash = unhex(md5(lower_ascii(col("line"))))
    return stripped.where(length("line") >= min_chars).select(
        *ROW_KEY, "position", line_hash.alias("line_hash")
    )


def _find_dropped_positions(
    docs: DataFrame, min_chars: int, min_documents: int, keep_first: bool
) -> DataFrame:
    """Return the line positions to remove from each affected document, as the array `dropped`."""
    shared_lines = add_group_aggregates(
        store(_hash_lines(docs, min_chars), "lines"),
        ["line_hash"],
        spread_by=struct(*ROW_KEY),
        having=col("n_documents") >= min_documents,
        n_documents=count_distinct(place()),
        first_place=F.min(place()),
    )
    dropped_lines = (
        shared_lines.where(place() > col("first_place")) if keep_first else shared_lines
    )
    return dropped_lines.groupBy(*ROW_KEY).agg(collect_set("position").alias("dropped"))


def _join_remaining_lines(lines: Column) -> Column:
    remaining_positions = array_except(sequence(lit(0), size(lines) - 1), "dropped")
    return array_join(
        transform(remaining_positions, lambda position: get(lines, position)), "\n"
    )


def drop_shared_lines(
    docs: DataFrame,
    *,
    min_chars: int = 10,
    min_documents: int = 2,
    keep_first: bool = True,
    with_counts: bool = True,
) -> DataFrame:
    """Remove lines that are duplicated across documents.

    Texts are split on line feeds, and lines are compared after trimming whitespace and lowercasing
    A-Z. A line of at least `min_chars` code points that appears under at least `min_documents`
    distinct ids is dropped everywhere, except under the smallest id if `keep_first` is set. The
    remaining lines keep their order and original text. Finding duplicates shuffles only hashes and
    positions. `with_counts` adds the columns `n_lines` (the original line count) and `n_dropped`.

    A null or empty text counts as one empty line and is returned as an empty string. Lines repeated
    only within one document, or within rows that share an id, are kept. Null ids are treated as a
    single id that sorts last. Every row is returned with its other columns unchanged, and empty
    input gives empty output.
    """
    dropped_positions = materialize_with_cleanup(
        docs.sparkSession,
        "dropped-lines",
        lambda: _find_dropped_positions(docs, min_chars, min_documents, keep_first),
    )
    split_docs = join_by_row_key(docs, dropped_positions, "left").select(
        "document",
        split(coalesce("document.text", lit("")), "\n").alias("lines"),
        coalesce("dropped", array()).alias("dropped"),
    )
    cleaned_doc = col("document").withField(
        "text", let(col("lines"), _join_remaining_lines)
    )
    if with_counts:
        cleaned_doc = cleaned_doc.withField("n_lines", size("lines").cast("long"))
        cleaned_doc = cleaned_doc.withField("n_dropped", size("dropped").cast("long"))
    return split_docs.select(cleaned_doc.alias("document")).select("document.*")
