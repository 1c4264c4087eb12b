"""Byte-pair encoding by merge ranks, and decoding, in time linear in the text.

A text is split by a pattern, and each piece is encoded alone. Merging pairs
of bytes by rank gives the one sequence of tokens in which every two
neighbours are what merging their joined bytes gives. That sequence is found
from left to right: at each place the longest token is tried first, then
shorter ones, and where none goes with the token before, that one is taken
back. Places that turned out to be dead ends aren't tried again, and whether
two tokens go together is remembered, so no piece needs more than a few steps
for each of its bytes.

Defined results: a null or empty text has no ids; a piece that is a token as a
whole is that token; the strings of special tokens are ordinary text; equal
texts and repeated ids each give a row; other columns are ignored. A
vocabulary without one of the text's bytes is an error. Ranks must be as training
gives them: each token joins two that its bytes were encoded as before.
"""

from __future__ import annotations

import base64
import os
import struct
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chillcast.llm.packing import SPLIT_PATTERN
from chillcast.llm.tables import table

#: Pieces of up to so many characters are remembered, and so many of them.
SHORT, REMEMBERED = 64, 1 << 19


def merged(data: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    """The tokens of ``data``, by merging the pair of lowest rank until there is none."""
    parts = [data[i:i + 1] for i in range(len(data))]
    none = len(ranks)
    pairs = [ranks.get(data[i:i + 2], none) for i in range(len(data) - 1)]
    while pairs and (rank := min(pairs)) < none:
        k = pairs.index(rank)
        parts[k:k + 2] = [parts[k] + parts[k + 1]]
        del pairs[k]
        if k:
            pairs[k - 1] = ranks.get(parts[k - 1] + parts[k], none)
        if k < len(pairs):
            pairs[k] = ranks.get(parts[k] + parts[k + 1], none)
    return parts


class PieceIds(dict):
    """Maps a piece of text to its ids as little-endian 32-bit numbers, for all ranks from 0 up."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks
        self.tokens = dict(zip(ranks.values(), ranks))
        self.shorter = {i: next((ranks[t[:n]] for n in range(len(t) - 1, 0, -1) if t[:n] in ranks),
                                None) for t, i in ranks.items()}
        self.length = {i: len(t) for t, i in ranks.items()}
        # read backwards, the tokens that end at a place are those that start there
        self.backwards = ahocorasick.Automaton()
        for token, i in ranks.items():
            self.backwards.add_word(token[::-1].decode("latin-1"), (len(token), i))
        self.backwards.make_automaton()
        self.adjacent = lru_cache(maxsize=1 << 20)(self._adjacent)

    def _adjacent(self, left: int, right: int) -> bool:
        a, b = self.tokens[left], self.tokens[right]
        return a + b not in self.ranks and merged(a + b, self.ranks) == [a, b]

    def longest(self, data: bytes) -> list[int]:
        """The id of the longest token that starts at each byte."""
        size = len(data)
        found = [(0, -1)] * size
        for end, token in self.backwards.iter(data[::-1].decode("latin-1")):
            if token > found[end]:
                found[end] = token
        ids = [i for _, i in reversed(found)]
        if -1 in ids:
            raise ValueError(f"the vocabulary has no token for byte {data[ids.index(-1)]}")
        return ids

    def encode(self, data: bytes) -> list[int]:
        if data in self.ranks:
            return [self.ranks[data]]
        longest, size = self.longest(data), len(data)
        length, shorter, adjacent = self.length, self.shorter, self.adjacent
        dead: set[int] = set()
        found: list[int] = []
        at, token, last = 0, longest[0], None
        while True:
            end = at + length[token]
            if end not in dead and (last is None or adjacent(last, token)):
                found.append(token)
                if end == size:
                    return found
                at, token, last = end, longest[end], token
                continue
            token = shorter[token]
            while token is None:
                dead.add(at)
                token = found.pop()
                at -= length[token]
                token, last = shorter[token], found[-1] if found else None

    def __missing__(self, piece: str) -> bytes:
        ids = self.encode(piece.encode("utf-8"))
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(piece) <= SHORT:
            if len(self) >= REMEMBERED:
                self.clear()
            self[piece] = packed
        return packed


@lru_cache(maxsize=2)
def load_pieces(ranks_file: str) -> PieceIds:
    """From a file with a token in base 64 and its rank on each line."""
    with open(ranks_file, "rb") as f:
        return PieceIds({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)})


def encode_texts(docs: DataFrame, ranks_file: str, id_col: str = "doc_id", text_col: str = "text",
                 pattern: str = SPLIT_PATTERN) -> DataFrame:
    """The id and ``ids``, the text's token ids as little-endian 32-bit numbers, of every row."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, split = load_pieces(ranks_file), regex.compile(pattern).findall
        for batch in batches:
            ids = [b"".join(map(pieces.__getitem__, split(text.as_py() or "")))
                   for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())],
                                             names=[id_col, "ids"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(encode, f"`{id_col}` {kind}, ids binary")


def decode_ids(encoded: DataFrame, ranks_file: str, id_col: str = "doc_id") -> DataFrame:
    """``encoded`` (id and ``ids``) with ``decoded``, the bytes that the ids stand for."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = load_pieces(ranks_file).tokens.__getitem__
        for batch in batches:
            texts = [b"".join(map(token, np.frombuffer(ids.as_py() or b"", "<u4").tolist()))
                     for ids in batch.column(1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())],
                                             names=[id_col, "ids", "decoded"])

    kind = encoded.schema[id_col].dataType.simpleString()
    return encoded.select(id_col, "ids").mapInArrow(
        decode, f"`{id_col}` {kind}, ids binary, decoded binary")


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of what they decode to."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    encoded = encode_texts(table(spark, root, "documents"), ranks)
    return decode_ids(encoded, ranks).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
