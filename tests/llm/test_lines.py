"""Tests that line deduplication keeps a shared line only in the document with the lowest ID."""

from collections import defaultdict

import pytest

from stationcast.llm import queries, queries_sql
from stationcast.llm.lines import drop_shared_lines
from tests.llm.corpus import (
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    place,
    collect_sorted_tuples,
)
from tests.support.compare import assert_same_rows, run_sql

COLUMNS = ("doc_id", "text", "n_lines", "n_dropped")


def brute_force_dedup_lines(rows, min_documents=2, keep_first=True):
    def normalize(line):
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(place(doc_id))

    def should_drop(line, doc_id):
        doc_ids = doc_ids_by_line[normalize(line)]
        keep_as_first = keep_first and place(doc_id) == min(doc_ids)
        return (
            len(normalize(line)) >= 10
            and len(doc_ids) >= min_documents
            and not keep_as_first
        )

    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [line for line in lines if not should_drop(line, doc_id)]
        yield doc_id, "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def test_ignores_ascii_case_and_surrounding_whitespace(spark):
    rows = [
        (1, "All rights reserved\n123456789\nÉtoile du nord\nAll rights reserved"),
        (
            2,
            "first\n \tALL RIGHTS reserved\r\n123456789\nétoile du nord\n\nall rights reserved\n",
        ),
        (3, "ÉTOILE DU NORD"),
    ]
    assert collect_sorted_tuples(
        drop_shared_lines(make_documents_df(spark, rows)), *COLUMNS
    ) == [
        (1, rows[0][1], 4, 0),
        (2, "first\n123456789\nétoile du nord\n\n", 7, 2),
        (3, "", 1, 1),
    ]


@pytest.mark.parametrize("settings", [{}, {"min_documents": 3, "keep_first": False}])
def test_matches_brute_force_on_edge_cases_and_skewed_lines(
    spark, many_partitions, settings
):
    rows = make_edge_case_rows() + [
        (doc_id, f"line number {doc_id // 2}\nsubscribe today") for doc_id in range(600)
    ]
    actual = drop_shared_lines(make_documents_df(spark, rows), **settings)
    assert collect_sorted_tuples(actual, *COLUMNS) == sort_rows(
        brute_force_dedup_lines(rows, **settings)
    )


def test_preserves_other_columns_and_uses_no_python_udfs(spark):
    docs = make_documents_df(spark, [(1, "nothing is shared here")])
    actual = drop_shared_lines(docs, with_counts=False)
    assert_same_rows(actual, docs)
    assert "Python" not in actual._jdf.queryExecution().executedPlan().toString()


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_tuples(drop_shared_lines(make_documents_df(spark, [])), *COLUMNS)
        == []
    )


def test_query_matches_reference_sql(spark, medium_dir):
    expected = run_sql(queries_sql.LINE_DEDUP, medium_dir)
    assert_same_rows(queries.line_dedup(spark, medium_dir), expected)
