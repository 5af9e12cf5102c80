"""Extend groups of identical passages in both directions until they are maximal repeats.

A suffix array over fragments truncates a repeat at the fragment boundary, which is also where the
set of documents sharing the passage changes. This module restores such repeats to full length.

A group's `shape` identifies the relative positions of its occurrences, which extension does not
change. A group is therefore a span from `start` to `end` within a shape, with each member offset
by its `shift`. Spans of the same shape are merged as soon as they overlap or are adjacent, so a
long passage split across many fragments is not read once per fragment.
"""

from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_xor,
    bool_or,
    col,
    collect_list,
    concat_ws,
    count_if,
    decode,
    format_string,
    inline_outer,
    lit,
    md5,
    reverse,
    struct,
    substring,
    transform,
    unhex,
    xxhash64,
)

from stationcast.llm.documents import ROW_KEY, join_by_row_key
from stationcast.llm.expressions import let
from stationcast.llm.groups import join_salted, add_group_aggregates
from stationcast.llm.storage import store, materialize_with_count
from stationcast.operators.joins import broadcast_if_small

# Bytes compared on each side in the first pass, and the multiplier applied for each later pass.
INITIAL_CONTEXT_BYTES = 64
CONTEXT_GROWTH_FACTOR = 16

SPAN_KEY = ("shape", "start", "end")


def _normalize_occurrences(occurrences: DataFrame) -> DataFrame:
    """Deduplicate `occurrences` and add the group's `shape` and `origin` and each row's `shift`."""
    salt_source = struct(*ROW_KEY, "start")
    deduplicated = store(occurrences.distinct(), "occurrences")
    with_origin = add_group_aggregates(
        deduplicated, ["repeat_id"], spread_by=salt_source, origin=F.min("start")
    )
    with_shift = store(
        with_origin.withColumn("shift", col("start") - col("origin")), "shifts"
    )
    hashes = [bit_xor(xxhash64(lit(seed), *ROW_KEY, "shift")) for seed in range(2)]
    shape = format_string("%016x%016x", *hashes)
    return store(
        add_group_aggregates(
            with_shift, ["repeat_id"], spread_by=salt_source, shape=shape
        ),
        "shapes",
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans. A `maximal` span contains any span merged with it."""
    window_spec = Window.partitionBy("shape").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn("after_gap", col("start") > prev_max_end)
    runs = flagged.withColumn("run", count_if("after_gap").over(window_spec)).groupBy(
        "shape", "run"
    )
    bounds = F.min("start").alias("start"), F.max("end").alias("end")
    return store(
        runs.agg(*bounds, bool_or("maximal").alias("maximal")).drop("run"), "stretches"
    )


def _extract_context(
    docs: DataFrame, occurrences: DataFrame, context_bytes: int
) -> DataFrame:
    """Extract up to `context_bytes` bytes `before` and `after` each occurrence.

    Both strings start with the nearest byte and hold one character per byte.
    """

    def add_context(data: Column, occurrence: Column) -> Column:
        start, end = (
            (occurrence[side] + occurrence["shift"]).cast("int")
            for side in ("start", "end")
        )
        n_before = F.least(start, lit(context_bytes))
        before = decode(substring(data, start - n_before + 1, n_before), "ISO-8859-1")
        after = decode(substring(data, end + 1, context_bytes), "ISO-8859-1")
        return occurrence.withField("before", reverse(before)).withField("after", after)

    def add_context_to_all(data: Column) -> Column:
        return transform("spots", lambda occurrence: add_context(data, occurrence))

    occurrence_list = collect_list(struct(*SPAN_KEY, "shift")).alias("spots")
    by_row, n_rows = materialize_with_count(
        occurrences.groupBy(*ROW_KEY).agg(occurrence_list), "spots"
    )
    keys = broadcast_if_small(by_row.select(*ROW_KEY), n_rows)
    matched_docs = join_by_row_key(
        docs.select("doc_id", "text"), keys, "left_semi"
    ).select("document.*")
    data = col("document.text").cast("binary")
    return join_by_row_key(matched_docs, by_row, "inner").select(
        inline_outer(let(data, add_context_to_all))
    )


def _common_prefix_lengths(least: pa.Array, greatest: pa.Array) -> pa.Array:
    pairs = zip(least.to_pylist(), greatest.to_pylist(), strict=True)
    return pa.array((len(commonprefix(pair)) for pair in pairs), pa.int64())


def _extend_spans(contexts: DataFrame, context_bytes: int) -> DataFrame:
    """Extend each span by the common prefix of its contexts, computed from their min and max."""
    sides = ("before", "after")
    min_max = [array(F.min(side), F.max(side)).alias(side) for side in sides]
    prefix_length_udf = arrow_udf(_common_prefix_lengths, "long")
    prefix_lengths = {
        side: prefix_length_udf(col(side)[0], col(side)[1]) for side in sides
    }
    with_lengths = contexts.groupBy(*SPAN_KEY).agg(*min_max).withColumns(prefix_lengths)
    return with_lengths.select(
        "shape",
        (col("start") - col("before")).alias("start"),
        (col("end") + col("after")).alias("end"),
        (F.greatest(*sides) < context_bytes).alias("maximal"),
    )


def extend_groups(docs: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Extend each group in `occurrences` to its maximal length and deduplicate identical groups.

    Input and output rows have a group's `repeat_id`, `n_bytes` and `first_doc_id`, plus the
    `ROW_KEY` and `start` of one occurrence in `docs`. Each group must include every occurrence of
    its byte sequence.
    """
    normalized = _normalize_occurrences(occurrences)
    members = store(
        normalized.select("shape", "first_doc_id", *ROW_KEY, "shift").distinct(),
        "members",
    )

    def join_members(spans: DataFrame) -> DataFrame:
        return join_salted(members, spans, "shape", spread_by=struct(*ROW_KEY, "shift"))

    initial_spans = normalized.select(
        "shape", "origin", col("origin") + col("n_bytes"), lit(False)
    )
    spans, context_bytes = (
        _merge_spans(initial_spans.toDF(*SPAN_KEY, "maximal").distinct()),
        INITIAL_CONTEXT_BYTES,
    )
    while not (pending := spans.where(~col("maximal"))).isEmpty():
        extended = _extend_spans(
            _extract_context(docs, join_members(pending), context_bytes), context_bytes
        )
        spans = _merge_spans(spans.where("maximal").unionByName(extended))
        context_bytes *= CONTEXT_GROWTH_FACTOR
    return join_members(spans).select(
        unhex(md5(concat_ws(":", "shape", "start"))).alias("repeat_id"),
        (col("end") - col("start")).alias("n_bytes"),
        "first_doc_id",
        *ROW_KEY,
        (col("start") + col("shift")).alias("start"),
    )
