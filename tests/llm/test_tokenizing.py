"""Tests that streaming Viterbi token IDs match SentencePiece and decode to the original text."""

import random
import struct
from itertools import cycle, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from stationcast.llm import queries, viterbi
from stationcast.llm.pieces import NORMAL, UNKNOWN, Vocabulary, parse_model
from stationcast.llm.tokenizing import Tokenizer, decode_documents, encode_documents
from stationcast.llm.vectors import sizes_to_offsets
from stationcast.llm.viterbi import NO_PIECE, StreamingViterbi
from stationcast.sources.tables import create_small_table
from tests.llm.corpus import (
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    collect_sorted_tuples,
)

# Concatenated protobuf messages merge, so appending one of these to a model overrides one setting.
SQUEEZE_SPACES = b"\x1a\x02\x20\x01"
WORD_MODEL = b"\x12\x02\x18\x03"
UNIGRAM_MODEL = b"\x12\x02\x18\x01"

TEXT_FRAGMENTS = [
    *" \n\t=-.a1é梦🙂\0",
    "  ",
    " " * 17,
    "the",
    "ing",
    "tion",
    "====",
    "<s>",
    "Привет",
    "aaaa",
]


@pytest.fixture(scope="module")
def model():
    return Path(queries.piece_model_path()).read_bytes()


@pytest.fixture(scope="module")
def tokenizer(model):
    return Tokenizer(model)


@pytest.fixture(scope="module")
def library(model):
    return sentencepiece.SentencePieceProcessor(model_proto=model)


def find_viterbi_path(text, scores):
    """Return the most likely piece sequence using a non-streaming Viterbi search."""
    paths = [(0.0, [])]
    for end in range(1, len(text) + 1):
        candidates = [(text[start:end], start) for start in range(max(end - 5, 0), end)]
        vocab_matches = [
            (scores[piece], piece, start)
            for piece, start in candidates
            if piece in scores
        ]
        edges = vocab_matches or [(min(scores.values()) - 10, "?", end - 1)]
        score, piece, start = max(edges, key=lambda edge: paths[edge[2]][0] + edge[0])
        paths.append((paths[start][0] + score, [*paths[start][1], piece]))
    return paths[-1][1]


@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
        min_size=1,
        max_size=5,
    )
)
@settings(deadline=None, database=None)
def test_bpe_encoding_matches_sentencepiece_and_round_trips(tokenizer, library, texts):
    token_ids = tokenizer.encode(pa.array(texts))
    assert token_ids.to_pylist() == library.encode(texts)
    assert tokenizer.decode(token_ids).to_pylist() == [text.encode() for text in texts]


def test_streaming_buffer_stays_bounded_on_long_input(tokenizer, library, monkeypatch):
    buffer_sizes = []
    original_meeting_rows = StreamingViterbi._meeting_rows

    def meeting_rows_spy(self, backpointers, states):
        buffer_sizes.append(len(backpointers))
        return original_meeting_rows(self, backpointers, states)

    monkeypatch.setattr(StreamingViterbi, "_meeting_rows", meeting_rows_spy)
    text = "".join(
        random.Random(1).choices(["inter", "nation", "al", "est", "ion"], k=1000)
    )
    assert tokenizer.encode(pa.array([text])).to_pylist() == [library.encode(text)]
    assert len(buffer_sizes) > 100 and max(buffer_sizes) <= 3 * 16


def test_bpe_encoding_of_long_words_matches_sentencepiece(tokenizer, library):
    texts = [
        "a" * 100_001,
        " " * 20_000,
        "".join(random.Random(2).choices("ACGT", k=50_000)),
    ]
    assert tokenizer.encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_infinite_stream_yields_tokens_incrementally(model, library):
    token_ids = StreamingViterbi(parse_model(model)).stream(
        map(ord, cycle(" never ending"))
    )
    assert list(islice(token_ids, 6)) == library.encode("never ending") * 3


@pytest.mark.parametrize("max_lane_chars", [4096, 5])
def test_unigram_segmentation_matches_reference_viterbi(monkeypatch, max_lane_chars):
    monkeypatch.setattr(viterbi, "MAX_LANE_CHARS", max_lane_chars)
    rng = random.Random(5)
    pieces = {"".join(rng.choices("abc", k=rng.randint(2, 5))) for _ in range(40)} | {
        *"abc",
        "aa",
    }
    # Integer scores produce many tied paths, which exercises tie-breaking.
    scores = {piece: -float(rng.randint(1, 6)) for piece in sorted(pieces)}
    piece_types = (UNKNOWN, *[NORMAL] * len(scores))
    vocabulary = Vocabulary(
        ("?", *scores), (0.0, *scores.values()), piece_types, by_merges=False
    )
    texts = ["".join(rng.choices("aaabbbcccz", k=n)) for n in (0, 1, 5, 6, 90, 700)] + [
        "a" * 301
    ]
    code_points = np.array([ord(char) for char in "".join(texts)])
    piece_ids = StreamingViterbi(vocabulary).split(
        code_points, sizes_to_offsets([len(text) for text in texts])
    )
    actual = [
        vocabulary.texts[piece_id] for piece_id in piece_ids if piece_id != NO_PIECE
    ]
    assert actual == [
        piece for text in texts for piece in find_viterbi_path(text, scores)
    ]


def test_unigram_encoding_matches_sentencepiece(model, supplied_rows):
    # Runs of spaces score -1e9, which would cause precision loss in SentencePiece's float32 sums.
    unigram_model = (
        model.replace(struct.pack("<f", -1e9), struct.pack("<f", -99)) + UNIGRAM_MODEL
    )
    rng = random.Random(3)
    texts = ["".join(rng.choices(TEXT_FRAGMENTS, k=12)) for _ in range(500)]
    texts += [text for _, text in supplied_rows]
    expected = sentencepiece.SentencePieceProcessor(model_proto=unigram_model).encode(
        texts
    )
    assert Tokenizer(unigram_model).encode(pa.array(texts)).to_pylist() == expected


def test_applies_model_normalisation_and_rejects_unsupported_model_type(model):
    texts = ["  two   words ", "", " "]
    normalising_model = model + SQUEEZE_SPACES
    expected = sentencepiece.SentencePieceProcessor(
        model_proto=normalising_model
    ).encode(texts)
    assert Tokenizer(normalising_model).encode(pa.array(texts)).to_pylist() == expected
    with pytest.raises(ValueError, match="unigram and BPE"):
        parse_model(model + WORD_MODEL)


def test_edge_case_rows_round_trip_exactly(spark):
    encoded_df = encode_documents(
        make_documents_df(spark, make_edge_case_rows()), queries.piece_model_path()
    )
    decoded_df = decode_documents(
        encoded_df.where("round_trips"), queries.piece_model_path()
    )
    assert collect_sorted_tuples(decoded_df) == sort_rows(
        (doc_id, text or "") for doc_id, text in make_edge_case_rows()
    )


def test_invalid_token_ids_decode_to_placeholders(spark):
    rows = [(1, None), (2, [1, 272, 2]), (3, [272, None, -1, 32_000]), (4, [258])]
    encoded_df = create_small_table(spark, rows, "doc_id long, token_ids array<int>")
    texts = [
        text
        for _, text in collect_sorted_tuples(
            decode_documents(encoded_df, queries.piece_model_path())
        )
    ]
    assert texts == ["", "the", "the ⁇  ⁇  ⁇ ", "\N{REPLACEMENT CHARACTER}"]


def test_empty_input_returns_no_rows(spark):
    assert (
        encode_documents(
            make_documents_df(spark, []), queries.piece_model_path()
        ).count()
        == 0
    )


def test_report_matches_sentencepiece(spark, medium_dir, supplied_rows, library):
    encoded_rows = [(doc_id, library.encode(text)) for doc_id, text in supplied_rows]
    expected = sort_rows(
        (doc_id, token_ids, len(token_ids), True) for doc_id, token_ids in encoded_rows
    )
    assert collect_sorted_tuples(queries.sentence_pieces(spark, medium_dir)) == expected
