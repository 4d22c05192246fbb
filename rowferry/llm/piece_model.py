"""Read the vocabulary from a SentencePiece protobuf model file."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

# Piece types and field numbers, as defined in sentencepiece_model.proto.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
_PIECES = 1
_TRAINER = 2
_NORMALIZER = 3
_DENORMALIZER = 5
_TEXT, _SCORE, _TYPE = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5
_BPE_MODEL_TYPE = 2

SPACE_MARKER = "▁"


@dataclass(frozen=True)
class PieceModel:
    """The text, merge score and type of every piece, indexed by token ID."""

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    types: tuple[int, ...]
    dummy_prefix: bool = True
    unknown_surface: str = " ⁇ "


def read_piece_model(path: str | Path) -> PieceModel:
    """Read a BPE model with byte fallback and no normalization. Raise ValueError if unsupported."""
    fields = list(_fields(Path(path).read_bytes()))
    sections = dict(fields)
    specs = (
        sections.get(field_number, b"")
        for field_number in (_TRAINER, _NORMALIZER, _DENORMALIZER)
    )
    trainer, normalizer, denormalizer = (dict(_fields(spec)) for spec in specs)
    entries = [
        dict(_fields(value))
        for field_number, value in fields
        if field_number == _PIECES
    ]
    types = tuple(entry.get(_TYPE, NORMAL) for entry in entries)
    pieces = tuple(entry[_TEXT].decode() for entry in entries)
    normal_pieces = {
        piece for piece, piece_type in zip(pieces, types) if piece_type == NORMAL
    }
    unsupported = {
        "an algorithm other than BPE": trainer.get(_MODEL_TYPE) != _BPE_MODEL_TYPE,
        "no byte fallback": not trainer.get(_BYTE_FALLBACK),
        "spaces as suffixes": trainer.get(_SPACE_AS_SUFFIX),
        "a character map": normalizer.get(_CHARACTER_MAP)
        or denormalizer.get(_CHARACTER_MAP),
        "squeezed spaces": normalizer.get(_SQUEEZE_SPACES, True),
        "unescaped spaces": not normalizer.get(_ESCAPE_SPACES, True),
        "user-defined or unused pieces": USER_DEFINED in types or UNUSED in types,
        "merges of characters that are no pieces": set("".join(normal_pieces))
        - normal_pieces,
    }
    if violations := [feature for feature, present in unsupported.items() if present]:
        raise ValueError(f"{path} is not supported: it has {', '.join(violations)}")
    return PieceModel(
        pieces=pieces,
        scores=tuple(
            struct.unpack("<f", entry.get(_SCORE, bytes(4)))[0] for entry in entries
        ),
        types=types,
        dummy_prefix=bool(normalizer.get(_DUMMY_PREFIX, True)),
        unknown_surface=trainer.get(
            _UNKNOWN_SURFACE, PieceModel.unknown_surface.encode()
        ).decode(),
    )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield protobuf (field number, value) pairs, with varints as ints and all else as bytes."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if wire_type == 2
                else ({1: 8, 5: 4}[wire_type], offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        yield field_number, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] & 0x80:
        value = value | (message[offset] & 0x7F) << shift
        shift = shift + 7
        offset = offset + 1
    return value | message[offset] << shift, offset + 1
