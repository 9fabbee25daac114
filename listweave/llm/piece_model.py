"""Vocabulary reader for SentencePiece BPE model files."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path
from typing import Any

# Piece types and field numbers of the public SentencePiece model format.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _TYPE = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_BEGIN_ID, _END_ID, _UNKNOWN_TEXT = 41, 42, 44
_CHARACTER_MAP = 2
_LEADING_SPACE = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5
_BPE_MODEL_TYPE = 2

SPACE_MARK = "▁"


@dataclass(frozen=True)
class PieceModel:
    """Pieces indexed by id, with ``SPACE_MARK`` replaced by a space. Higher scores merge first."""

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    types: tuple[int, ...]
    begin_id: int
    end_id: int
    unknown_text: str

    def ids_of(self, piece_type: int) -> list[int]:
        """Return the ids of all pieces of the given type."""
        return [
            piece_id
            for piece_id, actual_type in enumerate(self.types)
            if actual_type == piece_type
        ]

    def byte_of(self, piece_id: int) -> int:
        """Return the integer value of a byte piece such as ``<0x0A>``."""
        return int(self.pieces[piece_id][1:-1], 16)


def _read_varint(data: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while data[pos] & 0x80:
        value = value | (data[pos] & 0x7F) << shift
        shift = shift + 7
        pos = pos + 1
    return value | data[pos] << shift, pos + 1


def _fields(message: bytes) -> Iterator[tuple[int, Any]]:
    """Yield the number and value (integer or raw bytes) of each field in a protobuf message."""
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        if tag & 7 == 0:
            value, pos = _read_varint(message, pos)
        else:
            size, pos = (
                _read_varint(message, pos)
                if tag & 7 == 2
                else ({1: 8, 5: 4}[tag & 7], pos)
            )
            value, pos = message[pos : pos + size], pos + size
        yield tag >> 3, value


def read_piece_model(path: Path | str) -> PieceModel:
    """Read a lossless BPE model; raise ``ValueError`` if its configuration is unsupported."""
    fields = list(_fields(Path(path).read_bytes()))
    entries = [
        dict(_fields(value))
        for field_number, value in fields
        if field_number == _PIECES
    ]
    trainer, normalizer = (
        dict(_fields(dict(fields).get(n, b""))) for n in (_TRAINER, _NORMALIZER)
    )
    model = PieceModel(
        pieces=tuple(
            entry[_TEXT].decode().replace(SPACE_MARK, " ") for entry in entries
        ),
        scores=tuple(
            struct.unpack("<f", entry.get(_SCORE, bytes(4)))[0] for entry in entries
        ),
        types=tuple(entry.get(_TYPE, NORMAL) for entry in entries),
        begin_id=trainer.get(_BEGIN_ID, 1),
        end_id=trainer.get(_END_ID, 2),
        unknown_text=trainer.get(_UNKNOWN_TEXT, " ⁇ ".encode()).decode(),
    )
    requirements = {
        "be of the merge type": trainer.get(_MODEL_TYPE) == _BPE_MODEL_TYPE,
        "fall back to bytes": trainer.get(_BYTE_FALLBACK),
        "leave characters as they are": not normalizer.get(_CHARACTER_MAP),
        "keep repeated spaces": not normalizer.get(_SQUEEZE_SPACES, True),
        "mark spaces": normalizer.get(_ESCAPE_SPACES, True),
        "put a space before the text": normalizer.get(_LEADING_SPACE, True)
        and not trainer.get(_SPACE_AS_SUFFIX),
        "have no piece that spans words": not any(
            " " in p.lstrip(" ") for p in model.pieces
        ),
        "have no user-defined pieces": set(model.types)
        <= {NORMAL, UNKNOWN, CONTROL, BYTE},
    }
    if unmet := [
        requirement for requirement, is_met in requirements.items() if not is_met
    ]:
        raise ValueError(f"the model {path} must {', '.join(unmet)}")
    return model
