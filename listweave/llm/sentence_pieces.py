"""SentencePiece encoding (via backtracking search) and decoding.

Texts are split into *words* at boundaries that no piece can span, such as before a space. Words are
deduplicated within each batch and encoded once using the search in ``piece_search``.

Token ids are stored in a binary column as little-endian unsigned 32-bit integers.
"""

import re
import struct

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listweave.llm.batches import map_text_batches, map_value_batches
from listweave.llm.frames import with_struct_fields
from listweave.llm.piece_model import (
    BYTE,
    CONTROL,
    NORMAL,
    SPACE_MARK,
    UNKNOWN,
    PieceModel,
)
from listweave.llm.piece_search import PieceSearch

# During decoding, lone surrogates are placeholders for control pieces and bytes above 127.
_CONTROL_MARK = "\ud800"
_ESCAPED_BYTE_RUN = re.compile("[\udc80-\udcff][\udc80-\udcff]*")
_BYTE_REPLACEMENT_TABLE = dict.fromkeys(
    range(0xDC80, 0xDD00), "\N{REPLACEMENT CHARACTER}"
)


def _pack_token_id(token_id: int) -> bytes:
    return struct.pack("<I", token_id)


def _to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from data and offset buffers."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _from_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data and offsets of a new, unsliced array; the inverse of ``_to_binary_array``."""
    _, offset_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1)
    return np.frombuffer(data_buffer, np.uint8, offsets[-1]), offsets


def _gather_and_concat(
    values: pa.Array, indices: np.ndarray, group_offsets: np.ndarray
) -> pa.Array:
    """Gather values at ``indices`` and concatenate each group delimited by ``group_offsets``."""
    data, offsets = _from_binary_array(values.take(indices))
    return _to_binary_array(data, offsets[group_offsets])


class PieceEncoder:
    """Encodes texts exactly as the SentencePiece library does without sampling."""

    def __init__(self, model: PieceModel, begin_and_end: bool = True) -> None:
        normal_ids = model.ids_of(NORMAL)
        self._search = PieceSearch(
            {model.pieces[i]: model.scores[i] for i in normal_ids}
        )
        piece_ids = {model.pieces[i].encode(): _pack_token_id(i) for i in normal_ids}
        byte_ids = {model.byte_of(i): _pack_token_id(i) for i in model.ids_of(BYTE)}
        ids = [
            piece_ids.get(s) or b"".join(byte_ids[b] for b in s)
            for s in self._search.spellings
        ]
        self._symbol_ids = pa.array(ids, pa.large_binary())
        self._begin = _pack_token_id(model.begin_id) if begin_and_end else b""
        self._end = _pack_token_id(model.end_id) if begin_and_end else b""

    def encode(self, text: str) -> bytes:
        """Encode one text to token ids. For many texts, calling the encoder on a batch is faster."""
        return self([text])[0]

    def __call__(self, texts: list[str]) -> list[bytes]:
        normalized = [
            (text and " " + text.replace(SPACE_MARK, " ")).encode() for text in texts
        ]
        data, text_offsets = _from_binary_array(pa.array(normalized, pa.large_binary()))
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._search.gaps(data)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = _to_binary_array(data, word_offsets).dictionary_encode()
        word_ids = _gather_and_concat(
            self._symbol_ids,
            *self._search.symbols_of(*_from_binary_array(words.dictionary))
        )
        ids = _gather_and_concat(
            word_ids,
            words.indices.to_numpy(),
            np.searchsorted(word_offsets, text_offsets),
        )
        return [self._begin + packed_ids + self._end for packed_ids in ids.to_pylist()]


def _decode_byte_run(run: re.Match[str]) -> str:
    raw = run[0].encode("utf-8", "surrogateescape")
    return raw.decode("utf-8", "surrogateescape").translate(_BYTE_REPLACEMENT_TABLE)


class PieceDecoder:
    """Decodes token ids exactly as the SentencePiece library does."""

    def __init__(self, model: PieceModel) -> None:
        self._types = model.types
        self._texts = np.array(model.pieces, dtype=object)
        self._texts[model.ids_of(UNKNOWN)] = model.unknown_text
        self._texts[model.ids_of(CONTROL)] = _CONTROL_MARK
        for index in model.ids_of(BYTE):
            self._texts[index] = bytes([model.byte_of(index)]).decode(
                "ascii", "surrogateescape"
            )

    def decode(self, packed_ids: bytes) -> str | None:
        """Decode token ids to text, or return None if they are malformed or out of range."""
        ids = np.frombuffer(packed_ids, "<u4", len(packed_ids) // 4)
        if len(packed_ids) % 4 or ids.max(initial=0) >= len(self._texts):
            return None
        text = _ESCAPED_BYTE_RUN.sub(
            _decode_byte_run, "".join(self._texts[ids].tolist())
        )
        text = text.replace(_CONTROL_MARK, "")
        first_type = next(
            (self._types[i] for i in ids if self._types[i] != CONTROL), CONTROL
        )
        return text.removeprefix(" ") if first_type == NORMAL else text

    def __call__(self, batch: list[bytes]) -> list[str | None]:
        return list(map(self.decode, batch))


def encode_pieces(
    documents: DataFrame,
    model: PieceModel,
    text_col: str = "text",
    begin_and_end: bool = True,
) -> DataFrame:
    """Add an ``ids`` column of token ids. Null or empty text yields only BOS/EOS, if enabled."""
    encoder = PieceEncoder(model, begin_and_end)
    ids = map_text_batches(lambda: encoder, text_col, "binary")
    return with_struct_fields(documents, F.struct(ids.alias("ids")))


def decode_pieces(
    documents: DataFrame, model: PieceModel, ids_col: str = "ids"
) -> DataFrame:
    """Add a ``decoded`` text column, which is empty for null ids and null for invalid ids."""
    decoded = map_value_batches(
        lambda: PieceDecoder(model), F.coalesce(ids_col, F.lit(b"")), "string"
    )
    return with_struct_fields(documents, F.struct(decoded.alias("decoded")))
