"""Parse SentencePiece model files."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass

SPACE_MARK = "▁"

# Piece type and model type enum values from the published sentencepiece_model.proto.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2

# Protobuf field numbers from the same file, limited to the fields that affect tokenization.
_MODEL_FIELDS = {1: "piece", 2: "trainer", 3: "normaliser", 5: "denormaliser"}
_PIECE_FIELDS = {1: "text", 2: "score", 3: "kind"}
_TRAINER_FIELDS = {
    3: "model_type",
    24: "whitespace_as_suffix",
    35: "byte_fallback",
    44: "unknown_text",
}
_NORMALISER_FIELDS = {
    2: "character_map",
    3: "add_dummy_prefix",
    4: "remove_extra_whitespaces",
    5: "escape_whitespaces",
}


@dataclass(frozen=True)
class PieceModel:
    """A vocabulary indexed by piece ID, and its normalisation rules. Pieces use plain spaces instead of ``SPACE_MARK``."""

    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    is_bpe: bool
    character_map: bytes
    adds_prefix: bool
    squeezes_spaces: bool
    unknown_text: str

    @classmethod
    def parse(cls, content: bytes) -> PieceModel:
        """Parse a BPE or unigram model with byte fallback. Raises ``ValueError`` for unsupported models."""
        model_fields = list(_fields(content, _MODEL_FIELDS))
        pieces = [
            dict(_fields(value, _PIECE_FIELDS))
            for name, value in model_fields
            if name == "piece"
        ]
        trainer = _parse_nested_message(model_fields, "trainer", _TRAINER_FIELDS)
        normaliser = _parse_nested_message(
            model_fields, "normaliser", _NORMALISER_FIELDS
        )
        denormaliser = _parse_nested_message(
            model_fields, "denormaliser", _NORMALISER_FIELDS
        )
        kinds = [piece.get("kind", NORMAL) for piece in pieces]
        feature_checks = {
            "word or character pieces": trainer.get("model_type", UNIGRAM)
            not in (UNIGRAM, BPE),
            "no byte fallback": not trainer.get("byte_fallback"),
            "white space as a suffix": trainer.get("whitespace_as_suffix"),
            "unescaped white space": not normaliser.get("escape_whitespaces", True),
            "rules for rewriting decoded text": denormaliser.get("character_map"),
            "user-defined or unused pieces": USER_DEFINED in kinds or UNUSED in kinds,
        }
        if unsupported_features := [
            feature for feature, present in feature_checks.items() if present
        ]:
            raise ValueError(
                f"Models with {' and '.join(unsupported_features)} aren't supported."
            )
        return cls(
            pieces=[
                piece["text"].decode().replace(SPACE_MARK, " ") for piece in pieces
            ],
            scores=[piece.get("score", 0.0) for piece in pieces],
            kinds=kinds,
            is_bpe=trainer.get("model_type") == BPE,
            character_map=normaliser.get("character_map", b""),
            adds_prefix=bool(normaliser.get("add_dummy_prefix", True)),
            squeezes_spaces=bool(normaliser.get("remove_extra_whitespaces", True)),
            unknown_text=trainer.get("unknown_text", " ⁇ ".encode()).decode(),
        )

    def surface(self, piece_id: int) -> bytes:
        """Return the bytes that a piece ID decodes to."""
        piece = self.pieces[piece_id]
        kind = self.kinds[piece_id]
        if kind == BYTE:
            return bytes([int(piece.strip("<>"), 16)])
        return {UNKNOWN: self.unknown_text, CONTROL: ""}.get(kind, piece).encode()


def _parse_nested_message(
    parent_fields: list[tuple[str, bytes]],
    message_name: str,
    field_names: dict[int, str],
) -> dict[str, int | float | bytes]:
    """Parse the fields of a nested message, which may be absent or split across multiple occurrences."""
    return dict(
        _fields(
            b"".join(value for name, value in parent_fields if name == message_name),
            field_names,
        )
    )


def _fields(
    message: bytes, field_names: dict[int, str]
) -> Iterator[tuple[str, int | float | bytes]]:
    """Yield ``(name, value)`` for each field of a protobuf message that is listed in ``field_names``."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        match tag & 7:
            case 0:
                value, offset = _read_varint(message, offset)
            case 2:
                size, offset = _read_varint(message, offset)
                value = message[offset : offset + size]
                offset = offset + size
            case 5:
                value = struct.unpack_from("<f", message, offset)[0]
                offset = offset + 4
            case _:
                raise ValueError("This is no SentencePiece model.")
        if tag >> 3 in field_names:
            yield field_names[tag >> 3], value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] & 0x80:
        value = value | (message[offset] & 0x7F) << shift
        shift = shift + 7
        offset = offset + 1
    return value | message[offset] << shift, offset + 1
