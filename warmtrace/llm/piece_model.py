"""Parser for SentencePiece model files in protobuf format."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

from warmtrace.session import pickle_module_by_value

pickle_module_by_value(__name__)

SPACE_MARKER = "▁"

# Field numbers and enum values of the public message types in sentencepiece_model.proto.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_COLLAPSE_SPACES = 4
_ESCAPE_SPACES = 5
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_BPE_MODEL_TYPE = 2


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece BPE vocabulary, with space markers replaced by plain spaces.

    ``ids`` and ``scores`` cover the normal BPE pieces, and ``byte_ids`` covers the 256 byte fallback pieces.
    ``surfaces`` holds the bytes that each token id decodes to.
    """

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: list[int]
    surfaces: list[bytes]
    dummy_prefix: bool


def _read_varint(data: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while data[offset] & 0x80:
        value = value | (data[offset] & 0x7F) << shift
        shift = shift + 7
        offset = offset + 1
    return value | data[offset] << shift, offset + 1


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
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


def read_piece_model(path: str) -> PieceModel:
    """Read a BPE model with byte fallback and no input normalisation. Raise ``ValueError`` for unsupported models."""
    fields = list(_iter_protobuf_fields(Path(path).read_bytes()))
    trainer, normalizer = (
        dict(_iter_protobuf_fields(dict(fields).get(field, b"")))
        for field in (_TRAINER, _NORMALIZER)
    )
    if (
        trainer.get(_MODEL_TYPE) != _BPE_MODEL_TYPE
        or not trainer.get(_BYTE_FALLBACK)
        or trainer.get(_SPACE_AS_SUFFIX)
    ):
        raise ValueError(
            f"{path} is not a merge-type model with byte fallback and leading spaces"
        )
    if (
        normalizer.get(_CHARACTER_MAP)
        or normalizer.get(_COLLAPSE_SPACES, 1)
        or not normalizer.get(_ESCAPE_SPACES, 1)
    ):
        raise ValueError(f"{path} normalises its input, which is not supported")

    ids = {}
    scores = {}
    byte_ids = [0] * 256
    surfaces = []
    for token_id, piece in enumerate(
        dict(_iter_protobuf_fields(value))
        for field, value in fields
        if field == _PIECES
    ):
        text = piece[_TEXT].decode().replace(SPACE_MARKER, " ")
        piece_type = piece.get(_KIND, _NORMAL)
        if piece_type == _NORMAL:
            ids[text], (scores[text],) = token_id, struct.unpack(
                "<f", piece.get(_SCORE, bytes(4))
            )
            surfaces.append(text.encode())
        elif piece_type == _BYTE:
            surfaces.append(bytes.fromhex(text.removeprefix("<0x").removesuffix(">")))
            byte_ids[surfaces[-1][0]] = token_id
        elif piece_type in (_UNKNOWN, _CONTROL):
            surfaces.append(
                trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode())
                if piece_type == _UNKNOWN
                else b""
            )
        else:
            raise ValueError(
                f"{path} has user-defined or unused pieces, which are not supported"
            )
    if not ids.keys() >= set("".join(ids)):
        raise ValueError(
            f"{path} has pieces with characters that are not pieces themselves"
        )
    return PieceModel(
        ids, scores, byte_ids, surfaces, bool(normalizer.get(_DUMMY_PREFIX, 1))
    )
