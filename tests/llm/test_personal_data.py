"""Tests for matching PII seeds by format and bootstrapping other identifiers from their contexts.

All addresses, numbers and keys in this module are synthetic.
"""

import hashlib
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from stationcast.llm import queries
from stationcast.llm.personal_data import (
    BootstrapSettings,
    find_personal_data,
    mask_personal_data,
    find_seed_spans,
)
from tests.llm.corpus import (
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    collect_sorted_tuples,
)
from tests.support.compare import assert_same_rows


def extract_digits(value):
    return [int(char) for char in value if char.isdigit()]


def is_card(value):
    weighted_digits = [
        d * (1 + i % 2) for i, d in enumerate(reversed(extract_digits(value)))
    ]
    return (
        14 <= len(weighted_digits) <= 19
        and sum(d - 9 * (d > 9) for d in weighted_digits) % 10 == 0
    )


PII_FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}
TEXT_FRAGMENTS = [
    *"a.@+- (0é",
    "7",
    "255",
    "256",
    "1.2.",
    "x@y.z",
    "4111111111111111",
    "+1 555 010",
    "_",
]


def find_reference_spans(text):
    spans = [
        (*match.span(), kind)
        for kind, (pattern, is_valid) in PII_FORMATS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[0])


def find_identifier_values(spark, texts, bootstrap_settings=BootstrapSettings()):
    detections = collect_sorted_tuples(
        find_personal_data(
            make_documents_df(spark, enumerate(texts)), bootstrap_settings
        )
    )
    return {
        (texts[doc_id][span["start"] : span["end"]], doc_id)
        for doc_id, spans in detections
        for span in spans
        if span["kind"] == "identifier"
    }


@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
@settings(max_examples=500, deadline=None, database=None)
def test_seed_spans_are_valid_leftmost_matches(text):
    assert find_seed_spans(text) == find_reference_spans(text)


def test_long_character_runs_are_scanned_in_linear_time():
    text = f"{'a' * 300_000} {'1' * 300_000} {'0' * 9000}1.2.3.4 @ a@b.cc"
    assert [kind for _, _, kind in find_seed_spans(text)] == ["ip", "email"]


def test_confidence_propagates_iteratively_from_seeds_through_patterns(spark):
    texts = [f"reach me at user{n}@mail.test please" for n in range(30)]
    texts += [f"reach me at handle{n}x7 please" for n in range(4)]
    texts += [f"login: handle{n}x7 ok" for n in range(4)]
    texts += ["login: secret99key ok", "secret99key", "reach me at 2024-01-31 please"]
    texts += [f"part number AB-{n}00-XYZ sold" for n in range(12)]
    first_step_matches = {
        (f"handle{n}x7", offset + n) for n in range(4) for offset in (30, 34)
    }
    assert (
        find_identifier_values(spark, texts, BootstrapSettings(max_steps=1))
        == first_step_matches
    )
    assert find_identifier_values(spark, texts) == first_step_matches | {
        ("secret99key", 38),
        ("secret99key", 39),
    }


def test_keyword_cues_bootstrap_patterns_without_format_seeds(spark):
    texts = [f'API_KEY = "made{n}up0key"' for n in range(5)]
    texts += [f"bearer made{n}up0key" for n in range(5)] + ["bearer unseen77key"]
    texts += [f"part number AB-{n}00-XYZ sold" for n in range(12)]
    cue_matches = {
        (f"made{n}up0key", offset + n) for n in range(5) for offset in (0, 5)
    }
    assert find_identifier_values(spark, texts) == cue_matches | {("unseen77key", 10)}
    assert find_identifier_values(spark, texts, BootstrapSettings(cues=())) == set()


def test_masking_replaces_only_pii_spans(spark):
    cases = [
        (0, "password: made1up2", "password: <identifier>"),
        (1, "🙂 a@b.test, +1 555 010 0199.", "🙂 <email>, <phone>."),
        (1, "10.0.0.1@mail.test é", "<email> é"),
        *[(None, "10.0.0.1", "<ip>")] * 2,
        (2, "é a@b.test " * 20_000, "é <email> " * 20_000),
    ]
    input_rows, expected_rows = (
        [(case[0], case[text_index]) for case in cases] for text_index in (1, 2)
    )
    masked_df = mask_personal_data(
        make_documents_df(spark, make_edge_case_rows() + input_rows)
    )
    assert_same_rows(
        masked_df, make_documents_df(spark, make_edge_case_rows() + expected_rows)
    )


def test_duplicate_seeds_do_not_increase_pattern_support(spark, many_partitions):
    texts = ["write to one@mail.test now"] * 300 + ["write to room1234b now"]
    assert find_identifier_values(spark, texts) == set()


def test_edge_case_rows_return_spans_with_code_point_offsets(spark):
    rows = make_edge_case_rows() + [(None, "🙂 10.0.0.1@mail.test")] * 2
    detections = collect_sorted_tuples(
        find_personal_data(make_documents_df(spark, rows))
    )
    actual = [
        (doc_id, [(s["start"], s["end"], s["kind"]) for s in spans])
        for doc_id, spans in detections
    ]
    overlapping = [(None, [(2, 20, "email"), (2, 10, "ip")])] * 2
    assert sort_rows(actual) == sort_rows(
        [(doc_id, []) for doc_id, _ in make_edge_case_rows()] + overlapping
    )


def test_empty_input_returns_no_rows(spark):
    assert find_personal_data(make_documents_df(spark, [])).count() == 0
    assert mask_personal_data(make_documents_df(spark, [])).count() == 0


def test_report_counts_and_lists_all_seed_spans(spark, medium_dir, supplied_rows):
    report = {
        row["doc_id"]: row for row in queries.personal_data(spark, medium_dir).collect()
    }
    assert len(report) == len(supplied_rows)
    for doc_id, text in supplied_rows:
        spans, row = find_reference_spans(text), report[doc_id]
        formatted_spans = [f"{kind}:{start}:{end}" for start, end, kind in spans]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert set(formatted_spans) <= set(row["spans"].split(","))
        assert all(
            row[f"n_{kind}"] == [span[2] for span in spans].count(kind)
            for kind in PII_FORMATS
        )
