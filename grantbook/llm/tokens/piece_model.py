"""Parse a SentencePiece BPE model file into lookup arrays."""

from __future__ import annotations

import re
import struct
import sys
from collections.abc import Iterator
from io import BytesIO
from pathlib import Path

import numpy as np
from sentencepiece import SentencePieceProcessor

from grantbook.llm.tokens.merges import GAP
from grantbook.llm.tokens.pairs import PairTable

# The marker that SentencePiece substitutes for a space.
SPACE = "▁"

# Field numbers and enum values from the model's protobuf schema.
_PIECE, _TRAINER = 1, 2
_PIECE_TEXT, _PIECE_SCORE, _PIECE_TYPE = 1, 2, 3
_MODEL_TYPE, _BYTE_FALLBACK = 3, 35
_NORMAL, _USER_DEFINED, _UNUSED = 1, 4, 5
_BPE = 2


class PieceModel:
    """A model's symbols and merge rules. The SentencePiece library is used only for text normalisation.

    Raises ``ValueError`` unless the file contains a BPE model with byte fallback and no pieces that span words.
    """

    def __init__(self, path: str):
        serialized = Path(path).read_bytes()
        fields = list(_fields(serialized))
        trainer_spec = dict(_fields(dict(fields)[_TRAINER]))
        pieces = [
            dict(_fields(value))
            for field_number, value in fields
            if field_number == _PIECE
        ]
        if trainer_spec.get(_MODEL_TYPE) != _BPE or not trainer_spec.get(
            _BYTE_FALLBACK
        ):
            raise ValueError(f"{path} is not a BPE model with byte fallback")
        if any(piece.get(_PIECE_TYPE) in (_USER_DEFINED, _UNUSED) for piece in pieces):
            raise ValueError(f"{path} has user-defined or unused pieces")
        scores = {
            piece[_PIECE_TEXT].decode(): struct.unpack("<f", piece[_PIECE_SCORE])[0]
            for piece in pieces
            if piece.get(_PIECE_TYPE, _NORMAL) == _NORMAL
        }
        if any(
            re.search(f"[^{SPACE}]{SPACE}", piece) or not scores.keys() >= set(piece)
            for piece in scores
        ):
            raise ValueError(
                f"{path} has pieces that span words or hold unknown characters"
            )

        symbols = {piece: symbol for symbol, piece in enumerate(scores)}
        ranks = {
            score: rank
            for rank, score in enumerate(sorted(set(scores.values()), reverse=True))
        }
        # Two pieces merge if their concatenation is also a piece. Higher-scoring results merge first.
        self.pairs = PairTable(
            {
                (symbols[piece[:split_pos]], symbols[piece[split_pos:]]): (
                    ranks[score],
                    symbols[piece],
                )
                for piece, score in scores.items()
                for split_pos in range(1, len(piece))
                if piece[:split_pos] in symbols and piece[split_pos:] in symbols
            }
        )
        char_symbols = {
            ord(piece): symbol for piece, symbol in symbols.items() if len(piece) == 1
        }
        self.symbol_of_code_point = np.full(sys.maxunicode + 1, GAP, dtype=np.int32)
        self.symbol_of_code_point[list(char_symbols)] = list(char_symbols.values())
        self._processor = SentencePieceProcessor(model_proto=serialized)

    def normalise(self, text: str) -> str:
        return self._processor.normalize(text)


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
    stream = BytesIO(message)

    def read_varint() -> int:
        byte = stream.read(1)[0]
        return byte if byte < 128 else byte - 128 + (read_varint() << 7)

    while stream.tell() < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            yield field_number, stream.read(
                {1: 8, 5: 4}.get(wire_type) or read_varint()
            )
