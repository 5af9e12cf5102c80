"""Filter documents by quality, using cutoffs learned per language and source.

Counts are computed once per document. Each signal is summarized in KLL quantile sketches per
language and source, and a document is rejected if a signal lies far outside its group's
interquartile range (IQR). Sketches are mergeable, so a small group falls back to language-level
cutoffs, and a rare language to corpus-level cutoffs, without another pass over the documents.
"""

import operator
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_remove,
    col,
    concat_ws,
    get,
    greatest,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    least,
    length,
    lit,
    min_by,
    pmod,
    posexplode,
    regexp_count,
    regexp_replace,
    size,
    sort_array,
    spark_partition_id,
    split,
    struct,
    to_json,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from stationcast.llm.documents import (
    ROW_KEY,
    has_word,
    row_key,
    text_or_empty,
    drop_rejected_rows,
)
from stationcast.llm.expressions import let
from stationcast.llm.storage import store, materialize_with_count
from stationcast.operators.joins import join_lookup

GROUP_COLUMNS = ("lang", "source")
INPUT_COLUMNS = ("text", *GROUP_COLUMNS)

SYMBOL_PATTERN = "[#*$%&|<>]"
WINDOW_WORDS = 8

# Pre-merge each group's sketches in this many salt buckets, so no single task merges all of them.
MERGE_PARTS = 256


class Signal(NamedTuple):
    """The ratio of two counts, `part` / `whole`, with its IQR clamped to at least `min_spread`."""

    part: str
    whole: str
    min_spread: float


# Most documents have no symbols or repeats. Without a minimum IQR, even one would be an outlier.
SIGNALS = {
    "word_length": Signal("word_chars", "n_words", 0.6),
    "symbol_rate": Signal("n_symbols", "n_words", 0.05),
    "capital_share": Signal("n_capitals", "word_chars", 0.08),
    "dup_line_share": Signal("n_dup_lines", "n_lines", 0.12),
    "repeat_share": Signal("n_repeat_words", "n_words", 0.1),
    "stutter_share": Signal("n_stutters", "n_words", 0.1),
}


@dataclass(frozen=True)
class QualityRules:
    """Baseline thresholds for all groups, and parameters for the learned cutoffs.

    Each cutoff lies `fence` times the IQR beyond the nearer quartile (Tukey's fences). Unlike a
    fixed percentile, this rejects nothing from a group without outliers. A group needs
    `min_group_documents` to get its own cutoffs. Sketches are exact up to `sketch_size`
    documents. Beyond that they are randomized, with a rank error of about 3 / `sketch_size`.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    fence: float = 3.0
    min_group_documents: int = 100
    sketch_size: int = 4096


def _sliding_windows(
    items: Column, combine: Callable[[Column, Column], Column], width: int = 1
) -> Column:
    """Combine `items`, one per `width`-word window, into one value per `WINDOW_WORDS`-word window."""
    if width == WINDOW_WORDS:
        return items

    def double_width(windows: Column) -> Column:
        n_windows = greatest(size(windows) - width, lit(0))
        return zip_with(
            F.slice(windows, 1, n_windows),
            F.slice(windows, 1 + width, n_windows),
            combine,
        )

    return _sliding_windows(let(items, double_width), combine, 2 * width)


def _count_duplicates(items: Column) -> Column:
    """Count the `items` that duplicate an earlier item."""
    return let(items, lambda values: size(values) - size(array_distinct(values)))


def _count_consecutive_duplicates(words: Column) -> Column:
    """Count the `words` that equal the immediately preceding word."""
    return size(F.filter(words, lambda word, index: word == get(words, index - 1)))


def _count_repeated_window_words(words: Column) -> Column:
    """Count the `words` covered by a sliding window that occurs more than once."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, index: Column) -> Column:
            before = get(sorted_windows, index - 1)
            after = get(sorted_windows, index + 1)
            return (window["text"] == before["text"]) | (
                window["text"] == after["text"]
            )

        return sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        def count_new_words(start: Column, index: Column) -> Column:
            return least(start - get(starts, index - 1), lit(WINDOW_WORDS))

        return aggregate(transform(starts, count_new_words), lit(0), operator.add)

    texts = _sliding_windows(words, lambda left, right: concat_ws(" ", left, right))
    windows = transform(
        texts, lambda text, index: struct(text.alias("text"), index.alias("start"))
    )
    exact_count = let(
        let(sort_array(windows), find_duplicate_starts), count_covered_words
    )
    # A cheap hash check rules out repeats in most documents, so only the rest need a text sort.
    hashes = _sliding_windows(words, lambda left, right: xxhash64(left, right))
    return when(_count_duplicates(hashes) > 0, exact_count).otherwise(0)


def compute_quality_counts(docs: DataFrame) -> DataFrame:
    """Return each document's group and the counts used by `SIGNALS`, without a shuffle."""
    text = text_or_empty()
    tokenized = docs.select(
        *row_key(INPUT_COLUMNS),
        *GROUP_COLUMNS,
        text.alias("text"),
        split(regexp_replace(text, r"[\t-\r]", " "), " ").alias("pieces"),
        F.filter(split(text, "\n"), has_word).alias("lines"),
    ).withColumn("words", array_remove("pieces", ""))
    counts = {
        "n_words": size("words"),
        "word_chars": length("text") - (size("pieces") - 1),
        "n_symbols": regexp_count("text", lit(SYMBOL_PATTERN)),
        "n_dup_lines": _count_duplicates(col("lines")),
        "n_repeat_words": _count_repeated_window_words(col("words")),
        "n_lines": size("lines"),
        "n_stutters": let(col("words"), _count_consecutive_duplicates),
        "n_capitals": regexp_count("text", lit(r"\p{Lu}")),
    }
    count_cols = [count.cast("long").alias(name) for name, count in counts.items()]
    return tokenized.select(*ROW_KEY, *GROUP_COLUMNS, *count_cols)


def _signal_value(name: str) -> Column:
    return try_divide(SIGNALS[name].part, SIGNALS[name].whole)


def _merge_sketches(
    sketches: DataFrame, keys: tuple[str, ...], rules: QualityRules
) -> DataFrame:
    merged = [
        kll_merge_agg_double(name, rules.sketch_size).alias(name) for name in SIGNALS
    ]
    return sketches.groupBy(*keys).agg(
        F.sum("n_documents").alias("n_documents"), *merged
    )


def build_sketches(
    counts: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return `n_documents` and one KLL sketch per signal for each language and source.

    Documents without words are excluded.
    """
    salt = pmod(spark_partition_id(), lit(MERGE_PARTS))
    non_empty = counts.where(col("n_words") > 0).withColumn("part", salt)
    sketches = [
        kll_sketch_agg_double(_signal_value(name), rules.sketch_size).alias(name)
        for name in SIGNALS
    ]
    partial_sketches = non_empty.groupBy(*GROUP_COLUMNS, "part").agg(
        F.count("*").alias("n_documents"), *sketches
    )
    return _merge_sketches(partial_sketches, GROUP_COLUMNS, rules)


def _iqr_cutoffs(name: str, rules: QualityRules) -> Column:
    q1, q3 = (kll_sketch_get_quantile_double(name, lit(rank)) for rank in (0.25, 0.75))
    margin = rules.fence * greatest(q3 - q1, lit(SIGNALS[name].min_spread))
    return struct((q1 - margin).alias("low"), (q3 + margin).alias("high")).alias(name)


def learn_cutoffs(
    sketches: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute each signal's `low` and `high` `cutoffs`, and their `basis`, per language and source.

    The basis is the narrowest of `source`, `language` and `corpus` with enough documents.
    `sketches` may be the union of `build_sketches` results for several batches of documents.
    """
    scopes = array(to_json(struct(*GROUP_COLUMNS)), to_json(struct("lang")), lit(""))
    scoped = sketches.select("*", posexplode(scopes).alias("width", "scope"))
    is_usable = (col("n_documents") >= rules.min_group_documents) | (col("scope") == "")
    by_scope = _merge_sketches(scoped, ("width", "scope"), rules).where(is_usable)
    scope_cutoffs = struct(
        get(lit(["source", "language", "corpus"]), "width").alias("basis"),
        struct(*[_iqr_cutoffs(name, rules) for name in SIGNALS]).alias("cutoffs"),
    )
    candidates = scoped.select(*GROUP_COLUMNS, "width", "scope").join(
        by_scope.select("width", "scope", scope_cutoffs.alias("learnt")),
        ["width", "scope"],
    )
    narrowest = candidates.groupBy(*GROUP_COLUMNS).agg(
        min_by("learnt", "width").alias("learnt")
    )
    return narrowest.select(*GROUP_COLUMNS, "learnt.*")


def judge_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return the `compute_quality_counts` output plus `base_failed`, `outliers`, `basis` and `kept`.

    `docs` must have `lang` and `source`; null is treated as a regular group value. `base_failed`
    flags documents that fail the baseline thresholds in `rules`, including null and empty texts.
    `outliers` lists the signals outside their cutoffs, which are inclusive. A document is kept if
    it passes the baseline and has no outliers. Duplicate rows are each counted and returned, other
    columns are ignored, and empty input produces empty output.
    """
    counts = store(compute_quality_counts(docs), "quality-counts")
    sketches = store(build_sketches(counts, rules), "quality-sketches")
    cutoffs, n_groups = materialize_with_count(
        learn_cutoffs(sketches, rules), "quality-cutoffs"
    )

    def label_outlier(name: str) -> Column:
        cutoff = col("cutoffs")[name]
        return when(~_signal_value(name).between(cutoff["low"], cutoff["high"]), name)

    n_words = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    return (
        join_lookup(counts, cutoffs, GROUP_COLUMNS, "left", lookup_rows=n_groups)
        .withColumn("base_failed", (n_words < rules.min_words) | is_repetitive)
        .withColumn("outliers", array_compact(array(*map(label_outlier, SIGNALS))))
        .withColumn("kept", ~col("base_failed") & (size("outliers") == 0))
        .drop("cutoffs")
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows of `docs` that pass `judge_quality`, unchanged."""
    return drop_rejected_rows(
        docs, judge_quality(docs, rules).where(~col("kept")), INPUT_COLUMNS
    )
