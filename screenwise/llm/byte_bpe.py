"""Encode texts with a byte-level BPE vocabulary, and decode the ids again.

The vocabulary's ranks are serialised as a SentencePiece BPE model: every byte
of a piece becomes one printable character, a piece scores its negative rank
(so the lowest rank merges first), and normalisation is the identity. Each
match of the split pattern is encoded by itself. Ids are the ranks.

Encoded texts are packed as little-endian unsigned 32-bit integers, the layout
that training loaders map from disk.

Defined cases: a null text is an empty one and gives no ids; special-token
strings in a text are ordinary text; repeated rows are encoded alike; other
columns pass through, but for those that ``into`` names, which are replaced.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from screenwise.llm.text_arrays import slices

#: How a text is cut before merging: contractions, letters, digits, other signs, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Distinct pre-tokens whose ids a worker remembers before it starts over.
REMEMBERED = 200_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a ``.tiktoken`` file on the machine that starts the job."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}


def byte_characters() -> str:
    """One printable, distinct character for each of the 256 byte values."""
    plain = [b for b in range(256) if chr(b).isprintable() and not chr(b).isspace() and b != 0xAD]
    others = iter(range(256, 512))
    return "".join(chr(b) if b in plain else chr(next(others)) for b in range(256))


def _field(number: int, value: bytes | int | float) -> bytes:
    """One protocol buffer field: length-delimited bytes, a variable-length integer or a 32-bit float."""
    def varint(n: int) -> bytes:
        out = b""
        while n > 127:
            out, n = out + bytes([n & 127 | 128]), n >> 7
        return out + bytes([n])
    if isinstance(value, bytes):
        return varint(number << 3 | 2) + varint(len(value)) + value
    if isinstance(value, float):
        return varint(number << 3 | 5) + struct.pack("<f", value)
    return varint(number << 3) + varint(value)


def sentencepiece_model(ranks: dict[bytes, int]) -> bytes:
    """The vocabulary as a serialised SentencePiece BPE model whose piece ids are the ranks."""
    tokens = sorted(ranks, key=ranks.get)
    if [ranks[t] for t in tokens] != list(range(len(tokens))):
        raise ValueError("ranks must run from 0 without gaps")
    table = byte_characters()
    spell = lambda token: "".join(table[b] for b in token).encode()
    pieces = [_field(1, _field(1, spell(t)) + _field(2, -float(r)) + _field(3, 1)) for r, t in enumerate(tokens)]
    unknown = _field(1, _field(1, b"<unk>") + _field(2, 0.0) + _field(3, 2))
    trainer = _field(2, _field(3, 2) + _field(40, len(tokens)))  # a BPE model, and where <unk> lies
    identity = _field(3, _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0))
    return b"".join(pieces) + unknown + trainer + identity


class Codec:
    """Encoder and decoder of one worker."""

    def __init__(self, model: bytes):
        import regex
        import sentencepiece
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.split = regex.compile(SPLIT).findall
        table = byte_characters()
        self.spell = {b: table[b] for b in range(256)}
        back = {ord(c): b for b, c in enumerate(table)}
        count = self.processor.get_piece_size() - 1
        self.bytes_of = [self.processor.id_to_piece(i).translate(back).encode("latin-1") for i in range(count)]
        self.whole = {t: i for i, t in enumerate(self.bytes_of)}
        self.known: dict[str, bytes] = {}

    def _learn(self, tokens: list[str]) -> None:
        """Ids of pre-tokens not seen before; one that is a piece itself takes that piece's id."""
        raw = [t.encode() for t in tokens]
        merged = self.processor.encode([r.decode("latin-1").translate(self.spell) for r in raw], out_type=int, num_threads=1)
        for token, bytes_, ids in zip(tokens, raw, merged):
            one = self.whole.get(bytes_)
            self.known[token] = struct.pack(f"<{len(ids)}I", *ids) if one is None else struct.pack("<I", one)

    def encode(self, texts: list[str]) -> list[bytes]:
        if len(self.known) > REMEMBERED:
            self.known = {}
        cut = [self.split(t) for t in texts]
        new = set().union(*cut).difference(self.known)
        if new:
            self._learn(list(new))
        return [b"".join(map(self.known.__getitem__, tokens)) for tokens in cut]

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def _mapped(df: DataFrame, model: bytes, column: str, new: list[T.StructField], work) -> DataFrame:
    """Append columns that ``work(codec, slice)`` makes; each worker builds its codec once."""
    df = df.drop(*[f.name for f in new])
    shared = df.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(shared.value)
        for batch in batches:
            for part in slices(batch, column):
                made = work(codec, part)
                yield pa.RecordBatch.from_arrays([*part.columns, *made], names=[*part.schema.names, *[f.name for f in new]])

    return df.mapInArrow(run, T.StructType([*df.schema.fields, *new]))


def encode(docs: DataFrame, model: bytes, text_col: str = "text", into: tuple[str, str] = ("ids", "n_tokens")) -> DataFrame:
    """Append the packed ids of every text and their number."""
    def work(codec: Codec, part: pa.RecordBatch) -> list[pa.Array]:
        ids = codec.encode([t or "" for t in part.column(text_col).to_pylist()])
        return [pa.array(ids, pa.binary()), pa.array([len(i) // 4 for i in ids], pa.int64())]
    return _mapped(docs, model, text_col, [T.StructField(into[0], T.BinaryType()), T.StructField(into[1], T.LongType())], work)


def decode(encoded: DataFrame, model: bytes, ids_col: str = "ids", into: str = "decoded") -> DataFrame:
    """Append the bytes that packed ids stand for (null: none)."""
    def work(codec: Codec, part: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array([codec.decode(i or b"") for i in part.column(ids_col).to_pylist()], pa.binary())]
    return _mapped(encoded, model, ids_col, [T.StructField(into, T.BinaryType())], work)

