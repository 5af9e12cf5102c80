"""Tests for exact quality counts and cutoffs learned per language and source."""

from collections import Counter

import pyarrow.parquet as pq

from stationcast.llm import queries, queries_sql
from stationcast.llm.quality import (
    QualityRules,
    drop_low_quality,
    judge_quality,
    learn_cutoffs,
    compute_quality_counts,
    build_sketches,
)
from tests.llm.corpus import (
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    collect_sorted_tuples,
)
from tests.support.compare import assert_same_rows, run_sql

COUNT_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
SMALL_GROUP_RULES = QualityRules(min_group_documents=20)


def compute_expected_counts(doc_id, text):
    text = text or ""
    words = [word.decode() for word in text.encode().split()]
    lines = [line for line in text.split("\n") if line.encode().split()]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
    )


def make_table_like_text(seed):
    return generate_text(60, seed).replace(" ", "| ")


def test_counts_match_hand_computed_example(spark):
    text = "a b c d e f g h\n \n \n<é>\x0b#\na b c d e f g h\nA b c d e f g h"
    assert collect_sorted_tuples(
        compute_quality_counts(make_documents_df(spark, [(1, text)])), *COUNT_COLUMNS
    ) == [(1, 26, 28, 3, 1, 16)]


def test_edge_case_counts_match_brute_force(spark):
    rows = make_edge_case_rows() + [(n, "ab " * n) for n in (7, 8, 9, 20_000)]
    rows += [
        (
            1,
            f"{generate_text(12, 1)} x {generate_text(9, 1)} y y {generate_text(30, 2)}\n{generate_text(7, 2)}",
        )
    ]
    results = judge_quality(make_documents_df(spark, rows)).toArrow()
    assert collect_sorted_tuples(results.select(COUNT_COLUMNS)) == sort_rows(
        compute_expected_counts(*row) for row in rows
    )
    for row in results.to_pylist():
        fails_base_rules = (
            row["n_words"] < 20 or 100 * row["n_repeat_words"] > 30 * row["n_words"]
        )
        assert (row["base_failed"], row["kept"]) == (
            fails_base_rules,
            not fails_base_rules,
        )


def test_cutoffs_fall_back_from_source_to_language_to_corpus(spark):
    rows = [
        (doc_id, generate_text(60, doc_id), "en", "news") for doc_id in range(100, 200)
    ]
    rows += [
        (doc_id, make_table_like_text(doc_id), "de", None) for doc_id in range(200, 225)
    ]
    rows += [
        (1, make_table_like_text(1), "en", "news"),
        (2, make_table_like_text(1), "de", None),
        (3, make_table_like_text(1), "de", "rare"),
        (4, make_table_like_text(1), None, "rare"),
        (5, generate_text(60, 5).upper(), "en", "news"),
        (6, " ".join(sorted(generate_text(15, 6).split() * 4)), "en", "news"),
    ]
    quality_df = judge_quality(make_documents_df(spark, rows), SMALL_GROUP_RULES)
    assert collect_sorted_tuples(
        quality_df.where("doc_id < 100 OR NOT kept"), "doc_id", "basis", "outliers"
    ) == [
        (1, "source", ["symbol_rate"]),
        (2, "source", []),
        (3, "language", []),
        (4, "corpus", ["symbol_rate"]),
        (5, "source", ["capital_share"]),
        (6, "source", ["stutter_share"]),
    ]


def test_merged_batch_sketches_match_full_dataset_cutoffs(spark):
    counts_df = compute_quality_counts(
        make_documents_df(
            spark,
            [(doc_id, generate_text(30 + doc_id, doc_id)) for doc_id in range(80)],
        )
    )
    batch_sketches_df = build_sketches(counts_df.where("doc_id < 30")).union(
        build_sketches(counts_df.where("doc_id >= 30"))
    )
    assert collect_sorted_tuples(
        learn_cutoffs(batch_sketches_df)
    ) == collect_sorted_tuples(learn_cutoffs(build_sketches(counts_df)))


def test_filter_handles_duplicate_ids_and_preserves_columns(spark):
    valid_rows = [
        (1, generate_text(50, 1)),
        (1, generate_text(50, 1)),
        (None, generate_text(50, 2)),
    ]
    filtered_df = drop_low_quality(
        make_documents_df(spark, [*valid_rows, (1, "too short"), (None, None)])
    )
    assert_same_rows(filtered_df, make_documents_df(spark, valid_rows))


def test_empty_input_returns_no_rows(spark):
    assert drop_low_quality(make_documents_df(spark, [])).count() == 0


def test_report_matches_reference_sql_and_labels(spark, medium_dir):
    results = queries.quality_rules(spark, medium_dir).toArrow()
    expected = run_sql(queries_sql.QUALITY_COUNTS, medium_dir)
    assert_same_rows(results.select(expected.column_names), expected)
    labels_pdf = pq.read_table(f"{medium_dir}/labels.parquet").to_pandas()
    joined_pdf = results.to_pandas().merge(labels_pdf).query("not base_failed")
    assert (joined_pdf["kept"] == (joined_pdf["quality"] == 1)).mean() > 0.99
