"""Byte-level BPE by a SentencePiece model written from the vocabulary.

A rank file lists byte strings with their merge ranks.  Each becomes a piece of
a SentencePiece BPE model, byte ``b`` written as the character U+0100 + b, with
the negative rank as its score, so the model merges in rank order.  The text is
left as it is (identity normalisation) and first cut by ``SPLIT``; each part is
encoded alone.  A part that is itself in the vocabulary is that one token.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .textbytes import chunks

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Distinct parts that a task remembers with their ids before it starts afresh.
REMEMBERED = 200_000


def read_ranks(spark: SparkSession, path: str) -> list[tuple[bytes, int]]:
    """``token, rank`` of a rank file: base64 and a number on each line.

    The file is a vocabulary of fixed size, read through Spark so that it may
    lie in any store; its rows are kept on the driver and sent to tasks.
    """
    lines = spark.read.text(path if "://" in path else f"file://{path}").collect()
    return [(base64.b64decode(a), int(b)) for a, b in (line[0].split() for line in lines if line[0])]


def _field(number: int, payload: bytes) -> bytes:
    size, n = b"", len(payload)
    while n > 127:
        size, n = size + bytes([n & 127 | 128]), n >> 7
    return bytes([number << 3 | 2]) + size + bytes([n]) + payload


def _characters(token: bytes) -> str:
    return "".join(chr(256 + b) for b in token)


def model_bytes(tokens: list[bytes]) -> bytes:
    """The SentencePiece model whose ids are the tokens' places in the list."""
    missing = 256 - len({t for t in tokens if len(t) == 1})
    if missing:
        raise ValueError(f"the vocabulary lacks {missing} single bytes")
    pieces = [_field(1, _field(1, _characters(t).encode()) + b"\x15" + struct.pack("<f", -i)) for i, t in enumerate(tokens)]
    unknown = _field(1, _field(1, b"<unk>") + b"\x18\x02")
    trainer = _field(2, b"\x18\x02")  # model type: BPE
    normalizer = _field(3, _field(1, b"identity") + b"\x18\x00\x20\x00\x28\x00")  # no added, removed or marked spaces
    return b"".join(pieces) + unknown + trainer + normalizer


class Coder(dict):
    """Encodes texts; maps each part met so far to its ids (little-endian, 32 bits)."""

    def __init__(self, ranks: list[tuple[bytes, int]]):
        super().__init__()
        ranks = sorted(ranks, key=lambda x: x[1])
        self.tokens = [t for t, _ in ranks]
        self.ids = np.array([i for _, i in ranks], np.uint32)
        self.whole = {t: i for t, i in ranks}
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model_bytes(self.tokens))
        self.split = regex.compile(SPLIT).findall

    def __missing__(self, part: str) -> bytes:
        raw = part.encode()
        if raw in self.whole:
            ids = np.array([self.whole[raw]], np.uint32)
        else:
            ids = self.ids[self.model.encode(_characters(raw))]
        if len(self) >= REMEMBERED:
            self.clear()
        self[part] = found = ids.astype("<u4").tobytes()
        return found

    def encode(self, text: str | None) -> bytes:
        return b"".join(map(self.__getitem__, self.split(text or "")))


def coded(texts: Iterator[pa.Array], ranks: list[tuple[bytes, int]]) -> Iterator[pa.Array]:
    """``ids, decoded`` of every text, in pieces of about a megabyte of text.

    Ids and decoded bytes take several times the room of their text, so a whole
    batch of long texts at once would fill an executor.
    """
    coder = Coder(ranks)
    token = {i: t for t, i in ranks}.__getitem__
    for batch in texts:
        for first, end, _, _ in chunks(batch):
            ids = [coder.encode(text.as_py()) for text in batch[first:end]]
            decoded = [b"".join(map(token, np.frombuffer(row, "<u4").tolist())) for row in ids]
            yield pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(decoded, pa.binary())], ["ids", "decoded"])


def encode(text: Column, ranks: list[tuple[bytes, int]]) -> Column:
    """``struct(ids, decoded)`` of a text column; null counts as empty.

    ``ids`` holds the token ids as little-endian unsigned 32-bit integers, the
    form in which training jobs read them, and ``decoded`` the bytes that these
    ids stand for.
    """
    shared = SparkSession.active().sparkContext.broadcast(ranks)

    def run(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from coded(texts, shared.value)

    return F.arrow_udf(run, "struct<ids: binary, decoded: binary>")(text)


def token_digests(docs: DataFrame, ranks: list[tuple[bytes, int]], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, n_tokens, ids_sha256, decoded_sha256`` of every document."""
    coded = docs.select(id_col, encode(F.col(text_col), ranks).alias("coded"))
    return coded.select(
        id_col,
        (F.octet_length("coded.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("coded.ids", 256).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )
