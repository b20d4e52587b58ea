"""Byte-level BPE through sentencepiece, from a plain list of token ranks.

A rank file lists the tokens of a byte-level vocabulary in the order of their
merges. `sentencepiece_model` writes it as a sentencepiece BPE model: every
byte is mapped to one character, a token's score is its negative rank, and the
text is not normalised. The model merges the same pairs in the same order, so
the ids equal the ranks. Texts are cut by a split pattern first and each piece
is encoded alone; decoding joins the tokens' bytes.

A null text is encoded like an empty one, to no ids; null ids decode to no
bytes. Texts are encoded whole, whatever their length.
"""

from __future__ import annotations

import base64
import struct
from array import array
from collections.abc import Sequence
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Characters that stand for the bytes 0 to 255 inside the model.
BYTE_CHARACTERS = {byte: chr(0x100 + byte) for byte in range(256)}
CACHED_PIECES = 500_000
TEXTS_AT_ONCE = 64


def read_ranks(path: str) -> list[bytes]:
    """Tokens by rank, from lines of a base64 token and its rank."""
    with open(path, "rb") as lines:
        ranked = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    if sorted(ranked) != list(range(len(ranked))):
        raise ValueError("ranks must run from 0 without gaps")
    return [ranked[rank] for rank in range(len(ranked))]


def _number(field: int, value: int) -> bytes:
    return _varint(field << 3) + _varint(value)


def _varint(value: int) -> bytes:
    out = bytearray()
    while value > 127:
        out.append(value & 127 | 128)
        value >>= 7
    return bytes([*out, value])


def _message(field: int, body: bytes) -> bytes:
    return _varint(field << 3 | 2) + _varint(len(body)) + body


def _mapped(token: bytes) -> str:
    return token.decode("latin-1").translate(BYTE_CHARACTERS)


def sentencepiece_model(tokens: list[bytes]) -> bytes:
    """A serialised sentencepiece model with the ids of `tokens`, followed by the unknown piece it must have."""
    def piece(text: str, score: float, kind: int) -> bytes:
        score_field = _varint(2 << 3 | 5) + struct.pack("<f", score)
        return _message(1, _message(1, text.encode()) + score_field + _number(3, kind))

    normal, unknown, bpe = 1, 2, 2
    pieces = [piece(_mapped(token), -float(rank), normal) for rank, token in enumerate(tokens)]
    as_is = _message(1, b"identity") + _number(3, 0) + _number(4, 0) + _number(5, 0)
    return b"".join([*pieces, piece("<unk>", 0.0, unknown), _message(2, _number(3, bpe)), _message(3, as_is)])


class Codec:
    """Encodes and decodes with one vocabulary; a Python worker keeps its model and known pieces between tasks."""

    def __init__(self, tokens: Sequence[bytes], pattern: str = SPLIT_PATTERN):
        self.tokens, self.pattern = tuple(tokens), pattern

    def __reduce__(self) -> tuple:
        return _kept_codec, (self.tokens, self.pattern)

    @cached_property
    def _model(self) -> sentencepiece.SentencePieceProcessor:
        model = sentencepiece.SentencePieceProcessor()
        model.LoadFromSerializedProto(sentencepiece_model(self.tokens))
        return model

    @cached_property
    def _split(self):
        return regex.compile(self.pattern).findall

    @cached_property
    def _known(self) -> dict[str, bytes]:
        """Ids of pieces met before, as packed 32-bit integers, which join without touching each id."""
        return {}

    def packed_ids(self, texts: list[str]) -> list[bytes]:
        known = self._known
        split = [self._split(text) for text in texts]
        new = set().union(*split).difference(known)
        if len(known) + len(new) > CACHED_PIECES:
            known.clear()
            new = set().union(*split)
        pieces = list(new)
        encoded = self._model.encode([_mapped(piece.encode()) for piece in pieces], num_threads=1)
        known.update(zip(pieces, [array("i", ids).tobytes() for ids in encoded]))
        return [b"".join(map(known.__getitem__, pieces)) for pieces in split]

    def encode(self, text: Column) -> Column:
        """The ids of a text as an array of integers."""
        def of_texts(texts: pa.Array) -> pa.Array:
            parts: list[bytes] = []
            for at in range(0, len(texts), TEXTS_AT_ONCE):
                parts += self.packed_ids([text or "" for text in texts[at:at + TEXTS_AT_ONCE].to_pylist()])
            ends = np.cumsum([0, *map(len, parts)]) // 4
            ids = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(parts))])
            return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), ids)

        return F.arrow_udf(of_texts, "array<int>")(text)

    def decode(self, ids: Column) -> Column:
        """The bytes that ids stand for."""
        def of_ids(rows: pa.Array) -> pa.Array:
            token = self.tokens.__getitem__
            return pa.array([b"".join(map(token, row.values.to_numpy().tolist())) if row.is_valid else b""
                             for row in rows], pa.binary())

        return F.arrow_udf(of_ids, "binary")(ids)


@lru_cache(maxsize=2)
def _kept_codec(tokens: tuple[bytes, ...], pattern: str) -> Codec:
    return Codec(tokens, pattern)
