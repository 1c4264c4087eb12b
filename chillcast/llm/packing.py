"""Packing documents into training sequences of equal length and similar cost.

Every document becomes its token ids and a closing id. Full stretches of
``max_tokens`` ids are sequences of their own. What remains of each document
is packed together with the remainders around it: in descending order of
cost, each goes to the cheapest sequence that still has room for it, where
the cost of a piece is linear in its length plus quadratic for attention.
Remainders that fit nowhere whole are cut to fill the gaps, so a batch of
remainders leaves less than one sequence of padding.

Packing happens inside the partitions of the input. Nothing is shuffled, and
a task holds the remainders of one batch at most.

Defined results: a null or empty text is its closing id alone; documents with
equal ids or texts are packed separately; an empty table gives no rows; other
columns of the input are ignored.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chillcast.llm.tables import table

#: How the byte-level vocabulary splits a text before merging.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")


def _byte_of_symbol() -> dict[str, int]:
    """Byte-level vocabularies write each byte as one printable character."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=2)
def load_encoder(tokenizer_file: str):
    """A function from text to its ids (uint32 array), as the tokenizer file defines them.

    The file's merges are ranked by id, so an encoder that merges by rank gives
    the ids of the file's own library in a fraction of the time.
    """
    import tiktoken

    with open(tokenizer_file, encoding="utf-8") as f:
        spec = json.load(f)
    special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
    to_byte = _byte_of_symbol()
    ranks = {bytes(to_byte[c] for c in token): i for token, i in spec["model"]["vocab"].items()
             if token not in special}
    fast = tiktoken.Encoding("from_file", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                             special_tokens=special)
    marks = set(special)

    def encode(text: str) -> np.ndarray:
        if any(m in text for m in marks):
            return np.array(fast.encode(text, allowed_special=marks), dtype=np.uint32)
        return np.asarray(fast.encode_to_numpy(text, disallowed_special=()), dtype=np.uint32)

    return encode


def assign(lengths: np.ndarray, max_tokens: int, linear: float, quadratic: float
           ) -> list[tuple[int, int, int, int, int]]:
    """Places remainders: (index, first id, length, sequence, offset) of every piece.

    As many sequences are opened as the ids need. Cuts happen only where a
    remainder fits into no sequence whole.
    """
    count = -(-int(lengths.sum()) // max_tokens)
    room, cost = np.full(count, max_tokens), np.zeros(count)
    placed, left = [], []

    def put(i: int, first: int, n: int, k: int) -> None:
        placed.append((i, first, n, k, int(max_tokens - room[k])))
        room[k] -= n
        cost[k] += linear * n + quadratic * n * n

    for i in np.argsort(-lengths, kind="stable"):
        n = int(lengths[i])
        k = int(np.argmin(np.where(room >= n, cost, np.inf)))
        if room[k] >= n:
            put(int(i), 0, n, k)
        else:
            left.append(int(i))
    for i in left:
        first, n = 0, int(lengths[i])
        while n:
            k = int(np.argmax(room))
            take = min(n, int(room[k]))
            put(i, first, take, k)
            first, n = first + take, n - take
    return placed


def pack_documents(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id",
                   text_col: str = "text", max_tokens: int = 1024, end_id: int = 0,
                   batch_tokens: int = 2_000_000, linear: float = 1.0,
                   quadratic: float = 1 / 1024, with_ids: bool = True) -> DataFrame:
    """One row per piece of a document, with its place in a sequence.

    Columns: the id, ``start`` (ids of the document before the piece),
    ``length``, ``ids_crc32`` (checksum of the ids as little-endian 32-bit
    numbers), ``doc_tokens``, ``sequence_id``, ``offset`` in that sequence and,
    unless ``with_ids`` is false, the ``ids`` themselves. ``batch_tokens``
    bounds how many remaining ids a task packs at once.
    """
    key = docs.schema[id_col].dataType.simpleString()
    schema = (f"`{id_col}` {key}, start long, length long, ids_crc32 long, doc_tokens long, "
              "sequence_id long, offset long" + ", ids array<int>" * with_ids)
    names = [part.split()[0].strip("`") for part in schema.split(", ")]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_encoder(tokenizer_file)
        sequence = TaskContext.get().partitionId() << 36
        rows: list[tuple] = []
        rest: list[tuple] = []
        waiting, held = 0, 0
        id_type = None

        def piece(doc, ids, start, total, seq, offset):
            rows.append((doc, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes()), total,
                         seq, offset) + ((ids.astype(np.int32),) if with_ids else ()))

        def flush_rest():
            nonlocal sequence
            if not rest:
                return
            lengths = np.array([len(ids) for _, ids, _, _ in rest])
            for i, first, n, k, offset in assign(lengths, max_tokens, linear, quadratic):
                doc, ids, start, total = rest[i]
                piece(doc, ids[first:first + n], start + first, total, sequence + k, offset)
            sequence += -(-int(lengths.sum()) // max_tokens)
            rest.clear()

        def out():
            columns = list(zip(*rows)) if rows else [()] * len(names)
            types = [id_type] + [pa.int64()] * 6 + [pa.list_(pa.int32())] * with_ids
            batch = pa.RecordBatch.from_arrays(
                [pa.array(list(c), type=t) for c, t in zip(columns, types)], names=names)
            rows.clear()
            return batch

        for batch in batches:
            id_type = batch.schema.field(0).type
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(encode(text.as_py() or ""), np.uint32(end_id))
                whole = len(ids) - len(ids) % max_tokens
                for start in range(0, whole, max_tokens):
                    piece(doc, ids[start:start + max_tokens], start, len(ids), sequence, 0)
                    sequence += 1
                if whole < len(ids):
                    rest.append((doc, ids[whole:].copy(), whole, len(ids)))
                    waiting += len(ids) - whole
                held += len(ids)
                if waiting >= batch_tokens:
                    flush_rest()
                    waiting = 0
                if held >= batch_tokens:
                    yield out()
                    held = 0
        if id_type is not None:
            flush_rest()
            yield out()

    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(pack, schema)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 1024 ids, one row per piece."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(table(spark, root, "documents"), tokenizer, with_ids=False)
