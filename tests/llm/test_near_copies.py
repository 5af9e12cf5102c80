"""Tests that near-duplicate groups match a brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest

from stationcast.llm import candidates, queries, rarity
from stationcast.llm.components import connected_components
from stationcast.llm.minhash import LSHForestSettings
from stationcast.llm.near_copies import drop_near_copies, group_near_copies
from stationcast.sources.tables import create_small_table
from tests.llm.corpus import (
    make_documents_df,
    replace_words,
    sort_rows,
    make_edge_case_rows,
    place,
    generate_text,
    collect_sorted_tuples,
)
from tests.support.compare import assert_same_rows


def find_connected_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return components


def brute_force_near_duplicates(rows, shingle_size, min_percent):
    def build_shingles(text):
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - shingle_size + 1, 1)) if words else ()
        return {b" ".join(words[i : i + shingle_size]) for i in starts}

    def meets_jaccard_threshold(a, b):
        min_size, max_size = sorted([len(a), len(b)])
        is_candidate = min_size and 100 * min_size >= min_percent * max_size
        return is_candidate and 100 * len(a & b) >= min_percent * (
            min_size + max_size - len(a & b)
        )

    shingle_sets = [build_shingles(text) for _, text in rows]
    pairs = combinations(range(len(rows)), 2)
    components = find_connected_components(
        range(len(rows)),
        (
            (a, b)
            for a, b in pairs
            if meets_jaccard_threshold(shingle_sets[a], shingle_sets[b])
        ),
    )
    for i, (doc_id, _) in enumerate(rows):
        component_id = min((rows[member][0] for member in components[i]), key=place)
        yield doc_id, len(shingle_sets[i]), component_id, doc_id == component_id


def make_near_duplicate_rows():
    """Build rows whose similarity graph has a star, a long chain and a mixed cluster, plus short texts."""
    rng = random.Random(3)
    centre_text = generate_text(150, "centre")
    cluster_text = generate_text(100, "crowd")
    chain_words = generate_text(400, "chain").split()
    texts = [centre_text] + [
        replace_words(centre_text, range(3 + n % 30, 145, 36), n) for n in range(60)
    ]
    texts += [" ".join(chain_words[i : i + 100]) for i in range(0, 300, 6)]
    texts += [
        replace_words(cluster_text, rng.sample(range(100), rng.randint(1, 6)), n % 2)
        for n in range(150)
    ]
    texts += [cluster_text.upper().replace("SS", "ß").replace("É", "é")] * 40
    texts += ["a b", "A\tB", "b a", "a b c", "É", "é"]
    # Boundary case: sharing 17 of 20 shingles gives a Jaccard similarity of exactly 85%.
    texts += [" ".join(f"w{i}" for i in range(n)) for n in (19, 22, 26)]
    rng.shuffle(texts)
    return list(enumerate(texts, -7))


@pytest.mark.parametrize(
    "forest",
    [LSHForestSettings(3, 85), LSHForestSettings(region_size=2)],
    ids=["three words", "tiny regions"],
)
def test_groups_match_brute_force(spark, monkeypatch, forest):
    monkeypatch.setattr(candidates, "TILE_SETS", 10)
    monkeypatch.setattr(rarity, "BLOCK_SHINGLES", 5000)
    rows = make_near_duplicate_rows() + make_edge_case_rows()
    expected = brute_force_near_duplicates(
        rows, forest.shingle_words, forest.min_percent
    )
    assert collect_sorted_tuples(
        group_near_copies(make_documents_df(spark, rows), forest)
    ) == sort_rows(expected)


def test_deduplication_keeps_one_row_per_group(spark):
    first, second, third = (generate_text(200, seed) for seed in range(3))
    expected_rows = [
        (1, first),
        (2, second),
        (None, third),
        (7, None),
        (7, None),
        (8, " "),
    ]
    duplicate_rows = [
        (1, first),
        (2, replace_words(first, [50], 2)),
        (None, second),
        (3, second),
        (None, third),
    ]
    assert_same_rows(
        drop_near_copies(make_documents_df(spark, expected_rows + duplicate_rows)),
        make_documents_df(spark, expected_rows),
    )


def test_empty_input_returns_no_rows(spark):
    assert group_near_copies(make_documents_df(spark, [])).count() == 0


def test_lsh_tree_count_meets_target_false_negative_rate():
    for forest in (LSHForestSettings(), LSHForestSettings(3, 85)):
        assert (1 - (forest.min_percent / 100) ** 5) ** forest.n_trees <= 1e-5


def test_connected_components_merge_across_tasks(spark, configure):
    edges = (
        [(n, n + 1) for n in range(300)]
        + [(-1, n) for n in range(1000, 1200)]
        + [(7000, 7000)]
    )
    random.Random(1).shuffle(edges)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 100)
    labels = dict(
        collect_sorted_tuples(
            connected_components(
                create_small_table(spark, edges, "a long, b long"), 100
            )
        )
    )
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert find_connected_components(labels, labels.items()) == expected
    assert len(set(labels.values())) == 3


def test_report_matches_brute_force(spark, medium_dir, supplied_rows):
    expected = sort_rows(brute_force_near_duplicates(supplied_rows, 3, 85))
    assert collect_sorted_tuples(queries.near_copies(spark, medium_dir)) == expected
