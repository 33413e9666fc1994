"""Byte-level BPE encoding and decoding with a sentencepiece model.

A vocabulary of byte strings with merge ranks becomes a sentencepiece BPE
model: each byte is written as one printable character, each piece is scored
by its negative rank, and texts are not normalized. The model is written
straight from the vocabulary; nothing is trained.
"""

from __future__ import annotations

import base64
import re
import struct
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

# How texts are cut before merging: letters, digits and other characters, each
# with one leading space, English contractions, and runs of white space.
SPLIT_PATTERN = (
    r" ?\p{L}+| ?\p{N}+|'s|'t|'re|'ve|'m|'ll|'d| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# The same for texts of ASCII characters, which most are: the standard library cuts them twice as fast.
ASCII_SPLIT_PATTERN = r" ?[A-Za-z]+| ?[0-9]+|'s|'t|'re|'ve|'m|'ll|'d| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+"
# Distinct pre-tokens remembered by one worker, about 200 bytes each.
CACHE_SIZE = 400_000
# Texts that are cut into words together.
TEXTS_AT_ONCE = 200

NORMAL, UNKNOWN, BPE = 1, 2, 2


def byte_characters() -> list[str]:
    """The printable character that stands for each byte value.

    Printable Latin-1 characters stand for themselves; the others take the
    code points from 256 on, in order.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


def read_vocabulary(path: str) -> list[bytes]:
    """Byte strings by rank from a file of ``base64 rank`` lines."""
    with open(path, "rb") as lines:
        ranked = [line.split() for line in lines if line.strip()]
    ranked.sort(key=lambda pair: int(pair[1]))
    if [int(rank) for _, rank in ranked] != list(range(len(ranked))):
        raise ValueError("ranks must run from 0 without gaps")
    return [base64.b64decode(token) for token, _ in ranked]


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 127:
        out.append(n & 127 | 128)
        n >>= 7
    return bytes([*out, n])


def _number(field: int, n: int) -> bytes:
    return _varint(field << 3) + _varint(n)


def _bytes(field: int, value: bytes) -> bytes:
    return _varint(field << 3 | 2) + _varint(len(value)) + value


def _piece(text: str, score: float, kind: int) -> bytes:
    return _bytes(1, _bytes(1, text.encode()) + _varint(2 << 3 | 5) + struct.pack("<f", score) + _number(3, kind))


def sentencepiece_model(vocabulary: list[bytes]) -> bytes:
    """Serialized sentencepiece BPE model whose piece ids are the ranks."""
    chars = byte_characters()
    pieces = [_piece("".join(chars[b] for b in token), -float(rank), NORMAL) for rank, token in enumerate(vocabulary)]
    pieces.append(_piece("<unk>", 0.0, UNKNOWN))
    trainer = _number(3, BPE) + _number(4, len(pieces)) + _number(40, len(vocabulary))
    normalizer = _bytes(1, b"identity") + _number(3, 0) + _number(4, 0) + _number(5, 0)
    return b"".join(pieces) + _bytes(2, trainer) + _bytes(3, normalizer)


class ByteBpe:
    """Encoder and decoder of one vocabulary inside a worker process."""

    def __init__(self, model: bytes):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        chars = byte_characters()
        values = {c: b for b, c in enumerate(chars)}
        size = self.processor.get_piece_size() - 1
        self.tokens = pa.array([bytes(values[c] for c in self.processor.id_to_piece(i)) for i in range(size)], pa.binary())
        self.latin = dict(enumerate(chars))
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.split_ascii = re.compile(ASCII_SPLIT_PATTERN, re.ASCII).findall
        self.known: dict[str, bytes] = {}
        pieces = [self.processor.id_to_piece(i) for i in range(size)]
        merged = self.processor.encode(pieces, num_threads=1)
        # Pieces that merging does not arrive at; alone, they still are one token.
        self.unmerged = {piece: [i] for i, (piece, ids) in enumerate(zip(pieces, merged)) if ids != [i]}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as packed 32-bit numbers; equal pre-tokens are merged once."""
        cut, known = [self.split_ascii(t) if t.isascii() else self.split(t) for t in texts], self.known
        new = list(set().union(*cut).difference(known))
        pieces = [part.encode().decode("latin-1").translate(self.latin) for part in new]
        for part, piece, ids in zip(new, pieces, self.processor.encode(pieces, num_threads=1)):
            known[part] = array("i", self.unmerged.get(piece, ids)).tobytes()
        packed = [b"".join(map(known.__getitem__, parts)) for parts in cut]
        if len(known) > CACHE_SIZE:
            known.clear()
        return packed

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The bytes of each list of ids; none for NULL."""
        ids = ids.fill_null([])
        tokens = self.tokens.take(ids.flatten())
        ends = np.frombuffer(tokens.buffers()[1], np.int32)[:len(tokens) + 1]
        starts = np.asarray(ids.offsets) - ids.offsets[0].as_py()
        return pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(ends[starts]), tokens.buffers()[2]])


@lru_cache(maxsize=2)
def _codec(model: bytes) -> ByteBpe:
    return ByteBpe(model)


def encoder(vocabulary_path: str):
    """A function from a text column to a column of token ids (array<int>).

    The vocabulary file is read here, once; tasks get the finished model.
    NULL and empty texts have no tokens. Strings that look like special
    tokens are ordinary text.
    """
    model = sentencepiece_model(read_vocabulary(vocabulary_path))

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        codec = _codec(model)
        packed = []
        for at in range(0, len(texts), TEXTS_AT_ONCE):
            packed += codec.encode([t or "" for t in texts.slice(at, TEXTS_AT_ONCE).to_pylist()])
        offsets = np.cumsum([0, *(len(p) // 4 for p in packed)], dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(packed), np.int32))

    return encode


def decoder(vocabulary_path: str):
    """A function from a column of token ids to the encoded bytes (binary).

    NULL and empty lists give no bytes.
    """
    model = sentencepiece_model(read_vocabulary(vocabulary_path))

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        return _codec(model).decode(ids)

    return decode
