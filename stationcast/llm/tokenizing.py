"""Encode documents as SentencePiece token ids and decode token ids back to text."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from stationcast.llm import vectors
from stationcast.llm.documents import valid_utf8_text
from stationcast.llm.pieces import BYTE, NORMAL, SPACE_MARK, parse_model
from stationcast.llm.vectors import Batches
from stationcast.llm.viterbi import NO_PIECE, StreamingViterbi

# Each distinct word is encoded once per slice, so larger slices save work but use more memory.
SLICE_BYTES = 4 << 20


def _is_utf8_char_start(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 != 0x80


class Tokenizer:
    """Vectorized encoder and decoder for Arrow arrays, built from a serialized SentencePiece `model`."""

    def __init__(self, model: bytes):
        self._vocabulary = vocabulary = parse_model(model)
        self._search = StreamingViterbi(vocabulary)
        self._surfaces = pa.array(map(vocabulary.surface, range(len(vocabulary.texts))))
        self._byte_ids = np.array(
            [token_id for _, token_id in sorted(vocabulary.ids_of(BYTE).items())]
        )
        if vocabulary.normalizes:
            self._normalize = sentencepiece.SentencePieceProcessor(
                model_proto=model
            ).normalize
        # Every segmentation splits between two characters if no piece contains their boundary byte pair.
        self._parts = np.tile(_is_utf8_char_start(np.arange(256)), 256)
        for text in vocabulary.ids_of(NORMAL):
            data = text.encode()
            self._parts[[data[i] << 8 | data[i + 1] for i in range(len(data) - 1)]] = (
                False
            )

    def _prepared(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Apply the model's preprocessing to `texts` and return the flattened bytes and offsets."""
        if self._vocabulary.normalizes:
            normalized = [
                self._normalize(text).replace(SPACE_MARK, " ")
                for text in texts.to_pylist()
            ]
            return vectors.flatten_to_bytes(pa.array(normalized, pa.string()))
        data, bounds = vectors.flatten_to_bytes(texts)
        needs_space = (np.diff(bounds) > 0) & self._vocabulary.adds_space
        return np.insert(
            data, bounds[:-1][needs_space], ord(" ")
        ), bounds + vectors.sizes_to_offsets(needs_space)

    def _encode_each(self, strings: pa.Array) -> pa.Array:
        """Encode each string, using byte fallback for unknown characters if the model supports it."""
        data, bounds = vectors.flatten_to_bytes(strings)
        is_char_start = _is_utf8_char_start(data)
        char_starts = np.flatnonzero(is_char_start)
        code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
        pieces = self._search.split(code_points, np.searchsorted(char_starts, bounds))
        ids = np.full(len(data), NO_PIECE, np.int32)
        ids[char_starts] = pieces
        if len(self._byte_ids):
            is_unknown = (pieces == self._vocabulary.unknown_id)[
                np.cumsum(is_char_start) - 1
            ]
            ids[is_unknown] = self._byte_ids[data[is_unknown]]
        token_positions = np.flatnonzero(ids != NO_PIECE)
        return vectors.to_list_array(
            ids[token_positions], np.searchsorted(token_positions, bounds)
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        data, bounds = self._prepared(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._parts[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[bounds] = True
        segment_bounds = np.flatnonzero(is_boundary)
        segments = vectors.to_binary_array(data, segment_bounds).dictionary_encode()
        encoded = self._encode_each(segments.dictionary).take(segments.indices)
        id_bounds = encoded.offsets.to_numpy()[np.searchsorted(segment_bounds, bounds)]
        return vectors.to_list_array(encoded.values, id_bounds)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes, stripping any leading space added by encoding."""
        unknown_id = self._vocabulary.unknown_id
        ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        valid_ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, unknown_id)
        data, piece_bounds = vectors.flatten_to_bytes(self._surfaces.take(valid_ids))
        bounds = piece_bounds[
            vectors.sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ]
        texts = vectors.to_binary_array(data, bounds)
        if not self._vocabulary.adds_space:
            return texts
        stripped = pc.binary_replace_slice(texts, 0, 1, "")
        return pc.if_else(pc.starts_with(texts, " "), stripped, texts)


def _broadcast_model(df: DataFrame, model_path: str) -> Broadcast:
    """Broadcast the model to the executors. The file only needs to exist on the driver."""
    model = Path(model_path).read_bytes()
    parse_model(model)
    return df.sparkSession.sparkContext.broadcast({"model": model})


def _get_cached_tokenizer(model_broadcast: Broadcast) -> Tokenizer:
    """Return the worker's tokenizer, stored on the broadcast so its caches persist across tasks."""
    if "tokenizer" not in model_broadcast.value:
        model_broadcast.value["tokenizer"] = Tokenizer(model_broadcast.value["model"])
    return model_broadcast.value["tokenizer"]


def encode_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """Tokenize each row without a shuffle, returning `doc_id`, `token_ids`, `n_tokens` and `round_trips`.

    `round_trips` is true if the token ids decode back to the text. This always holds for models with
    byte fallback and no normalization, because a literal U+2581 is encoded as bytes rather than
    treated as a space. Without byte fallback, each unknown character maps to the unknown token id.
    No BOS or EOS tokens are added. Ties between equally likely paths go to the longer final piece.

    Null and empty texts produce no tokens. Duplicate rows and null document ids are preserved, other
    columns are ignored, and empty input produces empty output. Texts are never truncated.
    """
    model_broadcast = _broadcast_model(docs, model_path)

    def encode_batches(batches: Batches) -> Batches:
        for batch in vectors.slice_text_batches(batches, SLICE_BYTES):
            tokenizer = _get_cached_tokenizer(model_broadcast)
            ids = tokenizer.encode(batch["text"])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "token_ids": ids,
                    "n_tokens": ids.value_lengths().cast(pa.int64()),
                    "round_trips": pc.equal(
                        tokenizer.decode(ids), batch["text"].cast(pa.binary())
                    ),
                }
            )

    texts = docs.select(col("doc_id").cast("long"), valid_utf8_text().alias("text"))
    schema = "doc_id long, token_ids array<int>, n_tokens long, round_trips boolean"
    return texts.mapInArrow(encode_batches, schema)


def decode_documents(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode each (`doc_id`, `token_ids`) row of `encoded` to `doc_id` and `text`.

    Null and empty lists decode to an empty string. Control tokens are skipped, null or out-of-range
    ids decode to the model's unknown token text, and invalid UTF-8 bytes become the replacement
    character. Other edge cases are handled as in `encode_documents`.
    """
    model_broadcast = _broadcast_model(encoded, model_path)

    def decode_batches(batches: Batches) -> Batches:
        for batch in batches:
            n_ids = batch["token_ids"].value_lengths().fill_null(0).to_numpy()
            for row_slice in vectors.slice_by_size(n_ids, vectors.SLICE_BYTES):
                texts = _get_cached_tokenizer(model_broadcast).decode(
                    batch["token_ids"][row_slice]
                )
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][row_slice], "text": texts}
                )

    ids = encoded.select(
        col("doc_id").cast("long"), col("token_ids").try_cast("array<int>")
    )
    decoded = ids.mapInArrow(decode_batches, "doc_id long, text binary")
    return decoded.withColumn("text", make_valid_utf8(col("text").cast("string")))
