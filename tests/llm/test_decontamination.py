"""Tests that spaced-seed matching finds the same overlaps as brute-force window comparison."""

import random
import re
from itertools import combinations

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from stationcast.llm import decontamination, queries
from stationcast.llm.decontamination import (
    SEED_MASKS,
    drop_contaminated,
    find_overlaps,
    flag_contamination,
)
from stationcast.sources.tables import create_small_table
from tests.llm.corpus import (
    make_documents_df,
    replace_words,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    collect_sorted_tuples,
)
from tests.support.compare import assert_same_rows

OVERLAP_COLUMNS = (
    "doc_id",
    "item_id",
    "doc_start",
    "item_start",
    "n_words",
    "n_substituted",
)


def make_benchmark_df(spark, items):
    return create_small_table(spark, items, "item_id long, text string")


def tokenize(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def find_all_overlaps(doc_words, item_words, max_substitutions):
    """Yield `(doc_start, item_start, n_words, n_substituted)` for each overlap, by brute force."""
    width = min(len(item_words), 13)
    for offset in range(-len(item_words), len(doc_words)) if width >= 7 else ():
        aligned = range(max(offset, 0), min(len(doc_words), len(item_words) + offset))
        mismatches = {i for i in aligned if doc_words[i] != item_words[i - offset]}
        windows = [
            set(range(i, i + width)) for i in aligned if i + width <= aligned.stop
        ]
        matching_windows = [
            w
            for w in windows
            if len(w & mismatches) <= max_substitutions * (width == 13)
        ]
        covered = set().union(*matching_windows)
        for start in (i for i in covered if i - 1 not in covered):
            end = next(i for i in range(start, len(doc_words) + 1) if i not in covered)
            yield start, start - offset, end - start, len(
                mismatches & set(range(start, end))
            )


def test_seed_masks_tolerate_any_three_substitutions():
    placements = [
        {offset + i for i, bit in enumerate(mask) if bit == "1"}
        for mask in SEED_MASKS
        for offset in range(13 - len(mask) + 1)
    ]
    for substitutions in combinations(range(13), 3):
        assert any(placement.isdisjoint(substitutions) for placement in placements)


@pytest.mark.parametrize(
    ("allowed", "filter_bits", "broadcast_seeds"),
    [(3, 26, 10_000), (1, 6, 10_000), (3, 6, 0)],
)
def test_overlaps_match_brute_force(
    spark, monkeypatch, allowed, filter_bits, broadcast_seeds
):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_SEEDS", broadcast_seeds)
    monkeypatch.setattr(decontamination, "MAX_FILTER_BITS", filter_bits)
    rng = random.Random(allowed)
    items = list(
        enumerate(generate_text(n, f"item{n}") for n in (6, 7, 12, 13, 14, 30, 70))
    )
    rows = []
    for doc_id in range(70):
        passage = items[doc_id % len(items)][1]
        substitutions = [
            i for i in range(passage.count(" ") + 1) if rng.random() < doc_id % 5 / 12
        ]
        padding = [
            generate_text(rng.choice([0, 1, 20]), f"{side}{doc_id}") for side in "ab"
        ]
        rows.append(
            (doc_id, f" {replace_words(passage, substitutions, doc_id)} ".join(padding))
        )
    expected = [
        (doc_id, item_id, *overlap)
        for doc_id, text in rows
        for item_id, item in items
        for overlap in find_all_overlaps(tokenize(text), tokenize(item), allowed)
    ]
    assert any(overlap[-1] for overlap in expected)
    actual = find_overlaps(
        make_documents_df(spark, rows), make_benchmark_df(spark, items), allowed
    )
    assert collect_sorted_tuples(actual, *OVERLAP_COLUMNS) == sort_rows(expected)


def test_hot_seed_does_not_skew_shuffle_join(
    spark, monkeypatch, configure, many_partitions
):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_SEEDS", 0)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    item = generate_text(7, "quoted")
    docs = make_documents_df(spark, [(doc_id, item) for doc_id in range(800)])
    hits = decontamination._find_seed_hits(docs, make_benchmark_df(spark, [(1, item)]))
    hits_per_partition = [
        n_hits for _, n_hits in hits.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(hits_per_partition) == 800 and max(hits_per_partition) < 200


def test_ignores_case_and_punctuation_and_handles_edge_cases(spark):
    item = "Où est la gare du nord et quand part le dernier train pour Lille"
    reformatted_item = (
        "«OÙ» est la gare—du nord,\net quand… part le DERNIER train (pour Lille)?"
    )
    contaminated_rows = [(9007, reformatted_item), (None, item), (6, item), (6, item)]
    contaminated_rows.append((5, f"{generate_text(30_000, 5)} {item}"))
    docs = make_documents_df(spark, make_edge_case_rows() + contaminated_rows)
    items = make_benchmark_df(spark, [(None, item), (None, item), (2, None), (3, "")])
    expected = [(row[0], False) for row in make_edge_case_rows()] + [
        (row[0], True) for row in contaminated_rows
    ]
    assert collect_sorted_tuples(
        flag_contamination(docs, items), "doc_id", "contaminated"
    ) == sort_rows(expected)
    assert_same_rows(
        drop_contaminated(docs, items), make_documents_df(spark, make_edge_case_rows())
    )


def test_no_overlaps_when_either_table_is_empty(spark):
    rows = [(1, generate_text(20, 1))]
    assert (
        drop_contaminated(
            make_documents_df(spark, rows), make_benchmark_df(spark, [])
        ).count()
        == 1
    )
    assert (
        flag_contamination(
            make_documents_df(spark, []), make_benchmark_df(spark, rows)
        ).count()
        == 0
    )


def test_query_flags_documents_containing_benchmark_ngrams(
    spark, medium_dir, supplied_rows
):
    def extract_ngrams(text):
        words = tokenize(text)
        return set(zip(*(words[i:] for i in range(13)), strict=False))

    items = pq.read_table(f"{medium_dir}/benchmark.parquet")["text"].to_pylist()
    benchmark_ngrams = set().union(*map(extract_ngrams, items))
    expected = sort_rows(
        (doc_id, bool(extract_ngrams(text) & benchmark_ngrams))
        for doc_id, text in supplied_rows
    )
    assert (
        collect_sorted_tuples(
            queries.decontamination(spark, medium_dir), "doc_id", "contaminated"
        )
        == expected
    )
