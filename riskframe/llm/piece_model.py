"""Serialization of a byte-level BPE vocabulary as a SentencePiece model, written directly in protobuf wire format."""

import struct
from collections.abc import Sequence

# SentencePiece merges characters rather than bytes, so byte b is mapped to the Latin letter U+0100 + b.
_CHAR_OFFSET = 0x100
_BYTE_TO_CHAR = {byte: _CHAR_OFFSET + byte for byte in range(256)}
_CHAR_TO_BYTE = {char: byte for byte, char in _BYTE_TO_CHAR.items()}

# Field numbers and enum values of SentencePiece's model format.
_MODEL_FIELDS = {"pieces": 1, "trainer_spec": 2, "normalizer_spec": 3}
_PIECE_FIELDS = {"piece": 1, "score": 2, "type": 3}
_TRAINER_FIELDS = {"model_type": 3, "vocab_size": 4, "unk_id": 40}
_NORMALIZER_FIELDS = {
    "name": 1,
    "add_dummy_prefix": 3,
    "remove_extra_whitespaces": 4,
    "escape_whitespaces": 5,
}
_UNKNOWN_PIECE_TYPE = 2
_BPE_MODEL_TYPE = 2


def to_piece(token: bytes) -> str:
    """Encode token bytes as a piece string, one character per byte."""
    return token.decode("latin-1").translate(_BYTE_TO_CHAR)


def from_piece(piece: str) -> bytes:
    """Decode a piece string back to token bytes."""
    return piece.translate(_CHAR_TO_BYTE).encode("latin-1")


def serialize_model(tokens: Sequence[bytes]) -> bytes:
    """Serialize a model with one piece per token, in rank order, and with text normalization disabled.

    SentencePiece merges the highest-scoring pair first, so each piece's score is its negated rank. The required
    ``<unk>`` piece is appended last so that each token ID equals its rank.
    """
    pieces = [
        _encode_message(_PIECE_FIELDS, piece=to_piece(token), score=-float(rank))
        for rank, token in enumerate(tokens)
    ]
    pieces.append(
        _encode_message(_PIECE_FIELDS, piece="<unk>", type=_UNKNOWN_PIECE_TYPE)
    )
    trainer = _encode_message(
        _TRAINER_FIELDS,
        model_type=_BPE_MODEL_TYPE,
        vocab_size=len(pieces),
        unk_id=len(tokens),
    )
    normalizer = _encode_message(
        _NORMALIZER_FIELDS,
        name="identity",
        add_dummy_prefix=False,
        remove_extra_whitespaces=False,
        escape_whitespaces=False,
    )
    specs = _encode_message(
        _MODEL_FIELDS, trainer_spec=trainer, normalizer_spec=normalizer
    )
    return (
        b"".join(_encode_message(_MODEL_FIELDS, pieces=piece) for piece in pieces)
        + specs
    )


def _encode_message(
    field_numbers: dict[str, int], **fields: int | float | str | bytes
) -> bytes:
    return b"".join(
        _encode_field(field_numbers[name], value) for name, value in fields.items()
    )


def _encode_field(field_number: int, value: int | float | str | bytes) -> bytes:
    """Encode a field. The tag's lowest three bits are the wire type: 0 for varint, 5 for float, 2 for length-delimited."""
    if isinstance(value, int):
        return _encode_varint(field_number << 3) + _encode_varint(value)
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    payload = value.encode() if isinstance(value, str) else value
    return (
        _encode_varint(field_number << 3 | 2) + _encode_varint(len(payload)) + payload
    )


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )
