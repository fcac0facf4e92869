"""Parse a SentencePiece model file and convert it to a Hugging Face tokenizer."""

import struct
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from tokenizers import Regex, Tokenizer, decoders, models, normalizers

SPACE_MARKER = "▁"

# Field numbers and enum values of SentencePiece's public ModelProto schema.
_PIECES, _TRAINER_SPEC, _NORMALIZER_SPEC = 1, 2, 3
_PIECE, _SCORE, _TYPE = 1, 2, 3
_MODEL_TYPE = 3
_WHITESPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_CHARSMAP = 2
_ADD_DUMMY_PREFIX = 3
_REMOVE_EXTRA_WHITESPACES = 4
_ESCAPE_WHITESPACES = 5
UNIGRAM, BPE = 1, 2
NORMAL = 1
UNKNOWN = 2
CONTROL = 3
USER_DEFINED = 4
UNUSED = 5
BYTE = 6
_UNKNOWN_SURFACE = " ⁇ "


@dataclass(frozen=True)
class PieceModel:
    """Vocabulary and normalization settings of a unigram or BPE model."""

    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    algorithm: int
    byte_fallback: bool
    charsmap: bytes
    add_prefix: bool
    squeeze_spaces: bool

    def pieces_of(self, kind: int) -> dict[str, float]:
        """Return a piece-to-score mapping for the given piece type."""
        entries = zip(self.pieces, self.scores, self.kinds)
        return {
            piece: score for piece, score, piece_kind in entries if piece_kind == kind
        }

    def normalizer(self) -> Callable[[str], str]:
        """Return a function that normalizes text and replaces spaces with ``SPACE_MARKER``."""
        steps = [normalizers.Precompiled(self.charsmap)] if self.charsmap else []
        if self.squeeze_spaces:
            steps.append(
                normalizers.Replace(Regex(rf"\A +|(?<= ) +|[ {SPACE_MARKER}]+\z"), "")
            )
        pipeline = normalizers.Sequence(steps)
        prefix = SPACE_MARKER * self.add_prefix

        def normalize(text: str) -> str:
            # Library normalizers track per-byte alignments, too costly for just replacing spaces.
            text = pipeline.normalize_str(text) if steps else text
            return prefix + text.replace(" ", SPACE_MARKER) if text else ""

        return normalize

    def tokenizer(self, keep_prefix: bool = False) -> Tokenizer:
        """Return a tokenizer that encodes normalized strings and decodes ids to plain text.

        ``keep_prefix`` preserves the leading space so that segments can be decoded independently.
        """
        # Normalized text has no spaces, so a space prefix stops it from matching reserved pieces.
        tokens = [
            f" {piece}" if kind in (UNKNOWN, CONTROL, UNUSED) else piece
            for piece, kind in zip(self.pieces, self.kinds)
        ]
        unk_id = self.kinds.index(UNKNOWN)
        build_model = self._unigram if self.algorithm == UNIGRAM else self._bpe
        tokenizer = Tokenizer(build_model(tokens, unk_id))
        tokenizer.add_tokens(list(self.pieces_of(USER_DEFINED)))
        steps = [
            decoders.ByteFallback(),
            decoders.Fuse(),
            decoders.Replace(
                tokens[unk_id], _UNKNOWN_SURFACE.replace(" ", SPACE_MARKER)
            ),
            *(decoders.Replace(f" {piece}", "") for piece in self.pieces_of(CONTROL)),
            decoders.Replace(SPACE_MARKER, " "),
            decoders.Strip(" ", left=int(self.add_prefix and not keep_prefix)),
        ]
        tokenizer.decoder = decoders.Sequence(steps)
        return tokenizer

    def _unigram(self, tokens: list[str], unk_id: int) -> models.Model:
        """Build a unigram model, penalizing byte pieces so they aren't chosen for literal text."""
        min_score = min(self.scores)
        scores = [
            8 * min_score if kind == BYTE else score
            for score, kind in zip(self.scores, self.kinds)
        ]
        return models.Unigram(list(zip(tokens, scores)), unk_id, self.byte_fallback)

    def _bpe(self, tokens: list[str], unk_id: int) -> models.Model:
        """Build a BPE model, ranking all possible merges by the score of the merged piece.

        SentencePiece breaks ties left to right; preferring the longer left piece approximates this.
        """
        piece_scores = self.pieces_of(NORMAL)
        ranked_merges = sorted(
            (-score, -split_idx, piece[:split_idx], piece[split_idx:])
            for piece, score in piece_scores.items()
            for split_idx in range(1, len(piece))
            if piece[:split_idx] in piece_scores and piece[split_idx:] in piece_scores
        )
        return models.BPE(
            {token: token_id for token_id, token in enumerate(tokens)},
            [merge[2:] for merge in ranked_merges],
            unk_token=tokens[unk_id],
            fuse_unk=True,
            byte_fallback=self.byte_fallback,
        )


def parse_model(serialized: bytes) -> PieceModel:
    """Parse a serialized model, raising ``ValueError`` if it is malformed or unsupported."""
    fields = list(_iter_proto_fields(serialized))
    entries = [
        dict(_iter_proto_fields(value))
        for field_number, value in fields
        if field_number == _PIECES
    ]
    trainer_spec, normalizer_spec = (
        dict(_iter_proto_fields(dict(fields).get(field_number, b"")))
        for field_number in (_TRAINER_SPEC, _NORMALIZER_SPEC)
    )
    model = PieceModel(
        pieces=[entry[_PIECE].decode() for entry in entries],
        scores=[
            struct.unpack("<f", entry.get(_SCORE, bytes(4)))[0] for entry in entries
        ],
        kinds=[entry.get(_TYPE, NORMAL) for entry in entries],
        algorithm=trainer_spec.get(_MODEL_TYPE, UNIGRAM),
        byte_fallback=bool(trainer_spec.get(_BYTE_FALLBACK, False)),
        charsmap=normalizer_spec.get(_CHARSMAP, b""),
        add_prefix=bool(normalizer_spec.get(_ADD_DUMMY_PREFIX, True)),
        squeeze_spaces=bool(normalizer_spec.get(_REMOVE_EXTRA_WHITESPACES, True)),
    )
    if model.algorithm not in (UNIGRAM, BPE) or UNKNOWN not in model.kinds:
        raise ValueError("this is no unigram or BPE SentencePiece model")
    if trainer_spec.get(_WHITESPACE_AS_SUFFIX) or not normalizer_spec.get(
        _ESCAPE_WHITESPACES, True
    ):
        raise ValueError(
            f"only models that start words with {SPACE_MARKER} are supported"
        )
    return model


def disable_normalization(serialized: bytes) -> bytes:
    """Return the model with normalization off. Appended protobuf fields override earlier ones."""
    overrides = bytes(
        [
            _CHARSMAP << 3 | 2,
            0,
            _ADD_DUMMY_PREFIX << 3,
            0,
            _REMOVE_EXTRA_WHITESPACES << 3,
            0,
        ]
    )
    return serialized + bytes([_NORMALIZER_SPEC << 3 | 2, len(overrides)]) + overrides


def _iter_proto_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type not in (0, 1, 2, 5):
            raise ValueError("the model file is no protocol buffer")
        value, offset = (
            _read_varint(message, offset)
            if wire_type in (0, 2)
            else ({1: 8, 5: 4}[wire_type], offset)
        )
        if wire_type:
            value, offset = message[offset : offset + value], offset + value
        if offset > len(message):
            raise ValueError("the model file is cut short")
        yield field_number, value


def _read_varint(message: bytes, at: int) -> tuple[int, int]:
    value = 0
    for i, byte in enumerate(message[at : at + 10]):
        value |= (byte & 0x7F) << 7 * i
        if byte < 0x80:
            return value, at + i + 1
    raise ValueError("the model file is cut short")
