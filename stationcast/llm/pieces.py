"""Parse the vocabulary and settings from a SentencePiece model file."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass

SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
UNKNOWN_SURFACE = " \N{DOUBLE QUESTION MARK} "

# Field numbers and enum values from the model's protobuf schema.
PIECE, TRAINER, NORMALIZER = 1, 2, 3
TEXT, SCORE, KIND = 1, 2, 3
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
MODEL_TYPE, SPACE_AS_SUFFIX = 3, 24
UNIGRAM, BPE = 1, 2
CHARACTER_MAP = 2
ADDS_SPACE = 3
SQUEEZES_SPACES = 4

VARINT, LENGTH_PREFIXED = 0, 2
WIRE_TYPE_SIZES = {1: 8, 5: 4}


@dataclass(frozen=True)
class Vocabulary:
    """Pieces indexed by id, with the model's whitespace marker replaced by a plain space.

    `scores` are log probabilities, or BPE merge priorities if `by_merges` is set. `normalizes`
    means the model normalizes text before tokenizing, and `adds_space` means it prepends a space.
    """

    texts: tuple[str, ...]
    scores: tuple[float, ...]
    kinds: tuple[int, ...]
    by_merges: bool
    adds_space: bool = True
    normalizes: bool = False

    @property
    def unknown_id(self) -> int:
        """The id used for out-of-vocabulary characters."""
        return self.kinds.index(UNKNOWN)

    def ids_of(self, kind: int) -> dict[str, int]:
        """Return a text-to-id mapping for pieces of the given `kind`."""
        return {
            self.texts[i]: i
            for i, piece_kind in enumerate(self.kinds)
            if piece_kind == kind
        }

    def surface(self, piece_id: int) -> bytes:
        """Return the UTF-8 bytes that a piece decodes to. Byte pieces have the form `<0x0A>`."""
        text = self.texts[piece_id]
        kind = self.kinds[piece_id]
        if kind == BYTE:
            return bytes.fromhex(text[3:-1])
        return {NORMAL: text, UNKNOWN: UNKNOWN_SURFACE, CONTROL: ""}[kind].encode()


def _read_varint(data: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while True:
        value |= (data[offset] & 0x7F) << shift
        offset, shift = offset + 1, shift + 7
        if data[offset - 1] < 0x80:
            return value, offset


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type in WIRE_TYPE_SIZES:
            size = WIRE_TYPE_SIZES[wire_type]
        else:
            size, offset = _read_varint(message, offset)
        if wire_type == VARINT:
            yield field_number, size
        else:
            yield field_number, message[offset : offset + size]
            offset += size


def parse_model(model: bytes) -> Vocabulary:
    """Parse a unigram or BPE vocabulary, rejecting models that would be tokenized incorrectly."""
    fields = list(_iter_protobuf_fields(model))
    pieces = [
        dict(_iter_protobuf_fields(value))
        for field_number, value in fields
        if field_number == PIECE
    ]
    trainer, normalizer = (
        dict(
            _iter_protobuf_fields(
                b"".join(
                    value for field_number, value in fields if field_number == target
                )
            )
        )
        for target in (TRAINER, NORMALIZER)
    )
    kinds = tuple(piece.get(KIND, NORMAL) for piece in pieces)
    if trainer.get(MODEL_TYPE, UNIGRAM) not in (UNIGRAM, BPE) or trainer.get(
        SPACE_AS_SUFFIX
    ):
        raise ValueError(
            "only unigram and BPE models with leading spaces are supported"
        )
    if UNKNOWN not in kinds or set(kinds) - {NORMAL, UNKNOWN, CONTROL, BYTE}:
        raise ValueError(
            "the model needs an unknown piece, and no user-defined or unused ones"
        )
    return Vocabulary(
        texts=tuple(piece[TEXT].decode().replace(SPACE_MARK, " ") for piece in pieces),
        scores=tuple(
            struct.unpack("<f", piece.get(SCORE, bytes(4)))[0] for piece in pieces
        ),
        kinds=kinds,
        by_merges=trainer.get(MODEL_TYPE) == BPE,
        adds_space=bool(normalizer.get(ADDS_SPACE, True)),
        normalizes=bool(
            normalizer.get(CHARACTER_MAP) or normalizer.get(SQUEEZES_SPACES, True)
        ),
    )
