"""SentencePiece encoding and decoding of DataFrames, in one pass and without a shuffle."""

import re
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from rowferry.functions.columns import quoted_col
from rowferry.llm.blocks import map_blocks, share
from rowferry.llm.expressions import clean_text_col
from rowferry.llm.piece_model import (
    BYTE,
    CONTROL,
    NORMAL,
    SPACE_MARKER,
    UNKNOWN,
    PieceModel,
)
from rowferry.llm.prefix_table import PrefixTableEncoder

# Each distinct word is encoded once per block. A block uses about 40 times its size in memory.
_BLOCK_BYTES = 4 << 20
_INVALID_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


def encode(
    docs: DataFrame, model: PieceModel, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Tokenize each document and return doc_id and ids, without BOS or EOS tokens.

    Null or empty text produces no tokens. Texts are encoded in linear time without truncation.
    Each input row produces one output row, even if its id is null or duplicated. Other columns
    are ignored, and empty input produces empty output.
    """
    codec = share(docs.sparkSession, _Codec(model))
    texts = _texts(docs, id_col, text_col)
    schema = "ids array<int>"
    return map_blocks(
        texts, lambda block: [codec.value.encode(block)], schema, _BLOCK_BYTES
    )


def decode(
    encoded: DataFrame, model: PieceModel, id_col: str = "doc_id", ids_col: str = "ids"
) -> DataFrame:
    """Decode each row's token ids and return doc_id and the decoded text.

    Control and null ids produce no output, and a null list decodes to an empty string. Each
    invalid UTF-8 byte is replaced with U+FFFD. An out-of-vocabulary id fails the job.
    """
    codec = share(encoded.sparkSession, _Codec(model))
    ids = encoded.select(
        quoted_col(id_col).alias("doc_id"), quoted_col(ids_col).cast("array<int>")
    )
    return map_blocks(ids, lambda block: [codec.value.decode(block)], "decoded string")


def encode_and_decode(
    docs: DataFrame, model: PieceModel, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Like `encode`, but also return the decoded text, which is what a model actually sees."""
    codec = share(docs.sparkSession, _Codec(model))

    def round_trip(block: pa.Array) -> list:
        ids = codec.value.encode(block)
        return [ids, codec.value.decode(ids)]

    texts = _texts(docs, id_col, text_col)
    return map_blocks(texts, round_trip, "ids array<int>, decoded string", _BLOCK_BYTES)


def _texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(
        quoted_col(id_col).alias("doc_id"), clean_text_col(text_col).alias("text")
    )


class _Codec:
    """Encoder and decoder whose lookup tables are built lazily on each worker."""

    def __init__(self, model: PieceModel):
        self._model = model

    @cached_property
    def _encoder(self) -> PrefixTableEncoder:
        return PrefixTableEncoder(self._model)

    @cached_property
    def _is_control(self) -> np.ndarray:
        return np.array(self._model.types) == CONTROL

    @cached_property
    def _surfaces(self) -> pa.Array:
        def decode_piece(piece: str, piece_type: int) -> bytes:
            if piece_type == BYTE:
                return bytes([int(piece[1:-1], 16)])
            special_surfaces = {CONTROL: "", UNKNOWN: self._model.unknown_surface}
            return special_surfaces.get(
                piece_type, piece.replace(SPACE_MARKER, " ")
            ).encode()

        return pa.array(
            map(decode_piece, self._model.pieces, self._model.types), pa.binary()
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return self._encoder.encode(texts)

    def decode(self, id_lists: pa.ListArray) -> list[str]:
        flat_ids = id_lists.flatten()
        ids = flat_ids.drop_null().to_numpy()
        row_indices = (
            pc.list_parent_indices(id_lists).filter(flat_ids.is_valid()).to_numpy()
        )
        # A multi-byte character cannot span a control token, so decode each run separately.
        is_control = self._is_control[ids]
        is_row_start = np.diff(row_indices, prepend=-1) != 0
        starts = np.flatnonzero(is_row_start | np.diff(is_control, prepend=False))
        runs = pa.ListArray.from_arrays(
            np.append(starts, len(ids)), self._surfaces.take(ids)
        )
        parts_by_row = [[] for _ in range(len(id_lists))]
        for start, data in zip(starts, pc.binary_join(runs, b"").to_pylist()):
            if not is_control[start]:
                parts = parts_by_row[row_indices[start]]
                parts.append(
                    _decode_utf8_lenient(
                        data[not parts and self._opens_with_prefix(ids[start]) :]
                    )
                )
        return ["".join(parts) for parts in parts_by_row]

    def _opens_with_prefix(self, piece_id: int) -> bool:
        model = self._model
        has_leading_space = model.types[piece_id] == NORMAL and model.pieces[
            piece_id
        ].startswith(SPACE_MARKER)
        return model.dummy_prefix and has_leading_space


def _decode_utf8_lenient(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _INVALID_BYTE_PATTERN.sub("�", data.decode(errors="surrogateescape"))
