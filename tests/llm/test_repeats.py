"""Tests that suffix-array repeat detection and substring deduplication match brute force."""

import hashlib
import random
import re
from collections import defaultdict
from itertools import count

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stationcast.llm import queries, repeats
from stationcast.llm.parcels import per_group
from stationcast.llm.repeats import RepeatSearchSettings, find_repeats, remove_repeats
from stationcast.llm.suffixes import SENTINEL, maximal_intervals
from tests.llm.corpus import (
    make_documents_df,
    replace_words,
    sort_rows,
    make_edge_case_rows,
    place,
    generate_text,
    collect_sorted_tuples,
)


def brute_force_dedup_substrings(rows, window_size):
    """Yield the document ID, size in bytes, removed spans and remaining bytes for each row."""
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_seen = {}
    for doc_id, data in sorted(encoded_rows, key=lambda row: place(row[0])):
        removal_mask = bytearray(len(data))
        for i in range(len(data) - window_size + 1):
            if first_seen.setdefault(data[i : i + window_size], place(doc_id)) < place(
                doc_id
            ):
                removal_mask[i : i + window_size] = b"x" * window_size
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"x+", removal_mask)
        ]
        remaining_bytes = b"".join(
            data[slice(*run.span())] for run in re.finditer(b"\0+", removal_mask)
        )
        yield doc_id, len(data), spans, remaining_bytes


def make_overlapping_rows():
    """Build near-duplicates, nested and overlapping passages, periodic texts and random a/b strings."""
    rng = random.Random(7)
    original = generate_text(120, "original")
    texts = [replace_words(original, rng.sample(range(120), 3), n) for n in range(30)]
    texts += [
        f"{generate_text(9, n)} {original[rng.randrange(200) : rng.randrange(200, 500)]} {generate_text(n % 9, -n)}"
        for n in range(40)
    ]
    texts += [
        unit * n for unit in ("a", "ab", "é of ") for n in (10, 25, 49, 50, 51, 400)
    ]
    texts += ["".join(rng.choices("ab", k=300)) for _ in range(20)] + [original] * 5
    rng.shuffle(texts)
    return list(enumerate(texts, -5))


def get_distinct_bytes_at(texts, occurrences, offset):
    """Return the distinct bytes at `offset` from the start of each occurrence.

    Out-of-range positions map to a sentinel that is unique to the document.
    """
    return {
        (
            texts[doc_id][start + offset]
            if 0 <= start + offset < len(texts[doc_id])
            else (doc_id,)
        )
        for doc_id, start in occurrences
    }


def find_maximal_repeats(texts, window_size):
    """Extend each cross-document window to a maximal repeat and yield its length and occurrences."""
    occurrences_by_window = defaultdict(list)
    for doc_id, data in texts.items():
        for start in range(len(data) - window_size + 1):
            occurrences_by_window[data[start : start + window_size]].append(
                (doc_id, start)
            )
    for occurrences in occurrences_by_window.values():
        if occurrences[0][0] != occurrences[-1][0]:
            left_extent = next(
                n
                for n in count()
                if len(get_distinct_bytes_at(texts, occurrences, -1 - n)) > 1
            )
            right_extent = next(
                n
                for n in count(window_size)
                if len(get_distinct_bytes_at(texts, occurrences, n)) > 1
            )
            yield left_extent + right_extent, tuple(
                (doc_id, start - left_extent) for doc_id, start in occurrences
            )


def group_occurrences(occurrences_df):
    groups = defaultdict(list)
    for repeat_id, n_bytes, first_doc_id, doc_id, start in collect_sorted_tuples(
        occurrences_df
    ):
        groups[repeat_id, n_bytes, first_doc_id].append((doc_id, start))
    return sorted(
        (*key[1:], sorted(occurrences)) for key, occurrences in groups.items()
    )


@given(st.text("abc", max_size=24).map(str.encode), st.integers(1, 3))
@settings(deadline=None, database=None)
def test_maximal_intervals_match_brute_force(text, min_bytes):
    suffix_array = sorted(range(len(text)), key=lambda i: text[i:])
    preceding_bytes = [text[i - 1] if i else SENTINEL for i in suffix_array]
    intervals = maximal_intervals(
        [text[i:] for i in suffix_array], preceding_bytes, min_bytes
    )
    actual = sorted(
        (length, sorted(suffix_array[start:end])) for length, start, end in intervals
    )

    expected = []
    for substring in {
        text[a:b] for a in range(len(text)) for b in range(a + min_bytes, len(text) + 1)
    }:
        positions = [i for i in range(len(text)) if text.startswith(substring, i)]
        left_contexts = {text[max(i - 1, 0) : i] for i in positions}
        right_contexts = {text[i + len(substring) :][:1] for i in positions}
        if len(left_contexts) > 1 and len(right_contexts) > 1:
            expected.append((len(substring), positions))
    assert actual == sorted(expected)


@pytest.mark.parametrize(
    "search",
    [
        RepeatSearchSettings(),
        RepeatSearchSettings(block_bytes=20_000, crowd=3),
        RepeatSearchSettings(12, 50_000, crowd=20),
    ],
    ids=["one block", "crowded", "short repeats"],
)
def test_removal_matches_brute_force(spark, many_partitions, search):
    rows = (
        make_overlapping_rows()
        + make_edge_case_rows()
        + [(None, generate_text(60, "original"))] * 70
    )
    actual = collect_sorted_tuples(
        remove_repeats(make_documents_df(spark, rows), search)
    )
    assert actual == sort_rows(brute_force_dedup_substrings(rows, search.min_bytes))


def test_each_shuffle_is_smaller_than_corpus_with_recurring_phrases(spark, monkeypatch):
    rng = random.Random(3)
    phrases = [generate_text(7, n) for n in range(700)]
    rows = [(doc_id, " ".join(rng.choices(phrases, k=12))) for doc_id in range(300)]
    corpus_bytes = sum(len(text.encode()) for _, text in rows)
    shuffle_bytes = defaultdict(list)

    def per_group_spy(df, key, *args):
        if payload_col := {"part": "records", "bucket": "content"}.get(key):
            shuffle_bytes[key].append(
                df.selectExpr(f"sum(octet_length({payload_col}))").first()[0]
            )
        return per_group(df, key, *args)

    monkeypatch.setattr(repeats, "per_group", per_group_spy)
    deduplicated_df = remove_repeats(
        make_documents_df(spark, rows),
        RepeatSearchSettings(block_bytes=corpus_bytes // 110),
    )
    assert collect_sorted_tuples(deduplicated_df) == sort_rows(
        brute_force_dedup_substrings(rows, 50)
    )
    assert max(shuffle_bytes["part"]) < 0.7 * corpus_bytes < sum(shuffle_bytes["part"])
    assert (
        max(shuffle_bytes["bucket"]) < 0.7 * corpus_bytes < sum(shuffle_bytes["bucket"])
    )


def test_long_passage_forms_one_group_with_all_occurrences(spark):
    passage = generate_text(400, "passage")
    n_bytes = len(passage.encode())
    rows = [
        (3, f"A{passage}B"),
        (1, f"CC{passage}"),
        (2, f"{passage}D{'-' * 40}E{passage}F"),
    ]
    occurrences = [(1, 2), (2, 0), (2, n_bytes + 42), (3, 1)]
    assert group_occurrences(find_repeats(make_documents_df(spark, rows))) == [
        (n_bytes, 1, occurrences)
    ]


def test_finds_nested_repeats_and_handles_edge_case_rows(spark):
    prefix, quote, suffix = (
        generate_text(300, seed) for seed in ("opening", "quote", "closing")
    )
    passage = f"{prefix}<{quote}>{suffix}"
    rows = [
        (1, f"A{passage}"),
        *[(2, f"{passage}B")] * 2,
        (3, quote),
        (4, ""),
        (None, None),
    ]
    quote_offset = len(prefix.encode()) + 1
    assert group_occurrences(find_repeats(make_documents_df(spark, rows))) == [
        (
            len(quote.encode()),
            1,
            [(1, quote_offset + 1), (2, quote_offset), (2, quote_offset), (3, 0)],
        ),
        (len(passage.encode()), 1, [(1, 1), (2, 0), (2, 0)]),
    ]


def test_groups_are_maximal_and_list_all_occurrences(spark):
    texts = {doc_id: text.encode() for doc_id, text in make_overlapping_rows()}
    search = RepeatSearchSettings(block_bytes=20_000, crowd=40)
    groups = group_occurrences(
        find_repeats(make_documents_df(spark, make_overlapping_rows()), search)
    )
    assert len(groups) > 100
    for n_bytes, first_doc_id, occurrences in groups:
        doc_id, start = occurrences[0]
        pattern = re.compile(
            b"(?=%s)" % re.escape(repeat := texts[doc_id][start:][:n_bytes])
        )
        matching_docs = [
            (text_id, text) for text_id, text in texts.items() if repeat in text
        ]
        assert occurrences == [
            (text_id, m.start())
            for text_id, text in matching_docs
            for m in pattern.finditer(text)
        ]
        assert n_bytes >= 50 and first_doc_id == doc_id < occurrences[-1][0]
        assert all(
            len(get_distinct_bytes_at(texts, occurrences, offset)) > 1
            for offset in (-1, n_bytes)
        )
    distinct_groups = {
        (n_bytes, tuple(occurrences)) for n_bytes, _, occurrences in groups
    }
    assert len(distinct_groups) == len(groups) and distinct_groups >= set(
        find_maximal_repeats(texts, 50)
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "short")]])
def test_removes_nothing_from_empty_or_short_input(spark, rows):
    assert collect_sorted_tuples(
        remove_repeats(make_documents_df(spark, rows))
    ) == sort_rows(brute_force_dedup_substrings(rows, 50))
    assert find_repeats(make_documents_df(spark, rows)).count() == 0


def test_report_matches_brute_force(spark, medium_dir, supplied_rows):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(remaining_bytes),
            len(spans),
            hashlib.sha256(remaining_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, remaining_bytes in brute_force_dedup_substrings(
            supplied_rows, 50
        )
    ]
    assert collect_sorted_tuples(
        queries.repeated_passages(spark, medium_dir)
    ) == sort_rows(expected)
