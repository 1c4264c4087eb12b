"""Documents that share most of their five-word shingles, joined through an LSH forest.

Every document gets MinHash signatures in several trees. In each tree the
signatures are sorted, so documents with a common beginning are neighbours, as
in a prefix trie. The beginning that must agree is shortened until a pair at
the threshold meets in some tree with the wanted recall. Documents that meet
are compared by their signatures, and those that may be alike form candidate
groups. Inside these, all pairs are verified on their complete shingle sets.

Defined results: words are compared in lower case and without punctuation; a
text of fewer than five words is one shingle; a text without words equals only
the same text; a null text is an empty one. Documents with equal shingle sets
count as linked and are verified once. Rows with equal ids are one document
with all their texts' links; null ids have no links. Other columns are ignored.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chillcast.llm.linking import candidate_groups, exact_links, neighbour_edges
from chillcast.llm.tables import checkpointed, table

WORD = re.compile(r"\w+")
TREES, DEEPEST = 20, 6
#: Odd multipliers and offsets of the hash functions, one for each level of each tree.
FACTORS, OFFSETS = (np.random.default_rng(11).integers(
    1, 1 << 63, (2, TREES * DEEPEST), dtype=np.uint64) | np.uint64(1))


def shingles(text: str, size: int = 5) -> np.ndarray:
    """Sorted 64-bit hashes of the text's distinct shingles."""
    digest = xxhash.xxh64_intdigest
    words = WORD.findall(text.lower())
    if len(words) < size:
        return np.array([digest(" ".join(words) or f"\0{text}")], dtype=np.uint64)
    hashes = np.fromiter(map(digest, words), dtype=np.uint64, count=len(words))
    mixed = np.zeros(len(words) - size + 1, dtype=np.uint64)
    for k in range(size):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + hashes[k:k + len(mixed)]
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def signature(found: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function, as 32-bit numbers (trees x levels)."""
    least = np.full(len(FACTORS), np.iinfo(np.uint64).max, dtype=np.uint64)
    for at in range(0, len(found), 2048):
        part = found[at:at + 2048, None] * FACTORS + OFFSETS
        least = np.minimum(least, part.min(axis=0))
    return (least >> np.uint64(32)).astype(">u4").reshape(TREES, DEEPEST)


def depth_for(threshold: float, recall: float) -> int:
    """The longest common beginning at which the forest still reaches the recall."""
    for depth in range(DEEPEST, 1, -1):
        if 1 - (1 - threshold ** depth) ** TREES >= recall:
            return depth
    return 1


def maybe_alike(threshold: float):
    """Whether signatures (a byte a hash) agree as often as alike documents nearly always do."""
    n = TREES * DEEPEST
    least = threshold - 5 * math.sqrt(threshold * (1 - threshold) / n)

    def alike(left: list[bytes], right: list[bytes]) -> np.ndarray:
        a, b = (np.frombuffer(b"".join(x), dtype=np.uint8).reshape(len(x), n)
                for x in (left, right))
        agree = np.empty((len(a), len(b)), dtype=bool)
        for at in range(0, len(a), 32):
            agree[at:at + 32] = (a[at:at + 32, None] == b[None]).mean(axis=2) >= least
        return agree
    return alike


def jaccard_alike(threshold: float):
    """Whether complete sets (sorted 64-bit hashes) are this similar."""
    def alike(left: list[bytes], right: list[bytes]) -> np.ndarray:
        sets = [np.frombuffer(x, dtype=np.uint64) for x in [*left, *right]]
        sizes = np.array([len(s) for s in sets])
        owner = np.repeat(np.arange(len(sets)), sizes)
        _, code, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        shared = seen[code] > 1  # others can't be in two sets
        owner, code = owner[shared], code[shared]
        order = np.argsort(code, kind="stable")
        owner, code = owner[order], np.unique(code[order], return_inverse=True)[1]
        common = np.zeros((len(left), len(right)), dtype=np.float32)
        width = 4096
        cuts = np.searchsorted(code, np.arange(0, (code[-1] if len(code) else -1) + 1 + width,
                                               width))
        for k in range(len(cuts) - 1):
            part = slice(cuts[k], cuts[k + 1])
            has = np.zeros((len(sets), width), dtype=np.float32)
            has[owner[part], code[part] - k * width] = 1
            common += has[:len(left)] @ has[len(left):].T
        total = sizes[:len(left), None] + sizes[None, len(left):]
        return common >= threshold * (total - common) - 1e-3
    return alike


def shingle_join(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 threshold: float = 0.8, recall: float = 0.9995, window: int = 512) -> DataFrame:
    """(id, links, root) of the documents that have at least one link.

    ``links`` counts the other documents with this Jaccard similarity or more;
    ``root`` is the smallest id connected by links.
    """
    depth = depth_for(threshold, recall)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(t.as_py() or "") for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([xxhash.xxh128_digest(s.tobytes()) for s in sets]),
                 pa.array([signature(s).tobytes() for s in sets])], names=["id", "same", "mins"])

    texts = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = checkpointed(texts.mapInArrow(sign, "id long, same binary, mins binary"))
    # documents with equal sets are one class, known by its smallest id
    classes = signed.groupBy("same").agg(F.min("id").alias("id"), F.count("*").alias("weight"),
                                         F.any_value("mins").alias("mins"))

    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            mins = np.frombuffer(b"".join(batch.column(1).to_pylist()), dtype=np.uint32).reshape(
                -1, TREES, DEEPEST)
            payload = pa.array([m.tobytes() for m in mins.view(np.uint8)[..., ::4]], pa.binary())
            for tree in range(TREES):
                start = np.ascontiguousarray(mins[:, tree, :depth])
                yield pa.RecordBatch.from_arrays([
                    pa.array([xxhash.xxh64_intdigest(s.tobytes(), tree) - (1 << 63)
                              for s in start], pa.int64()),
                    pa.array([m.tobytes() for m in mins[:, tree, depth:]], pa.binary()),
                    batch.column(0), payload], names=["group", "key", "id", "payload"])

    planted = classes.select("id", "mins").mapInArrow(
        plant, "group long, key binary, id long, payload binary")
    groups = candidate_groups(neighbour_edges(planted, maybe_alike(threshold), window))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = pa.array([shingles(t.as_py() or "").tobytes() for t in batch.column(4)],
                            pa.binary())
            yield pa.RecordBatch.from_arrays(batch.columns[:4] + [sets],
                                             names=["root", "id", "n", "weight", "payload"])

    weights = signed.groupBy("same").agg(F.min("id").alias("id"), F.count("*").alias("weight"))
    members = groups.join(weights, "id").join(texts, "id").select(
        "root", "id", "n", "weight", "text").mapInArrow(
        verify, "root long, id long, n long, weight long, payload binary")
    linked = exact_links(members, jaccard_alike(threshold))
    found = weights.join(linked, "id", "left").where("weight > 1 or links > 0").select(
        "same", F.coalesce("root", "id").alias("root"),
        (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("links"))
    return signed.select("id", "same").join(found, "same").groupBy("id").agg(
        F.max("links").alias("links"), F.min("root").alias("root"))


def joined_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its number of links and the group that they form."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    found = shingle_join(docs).withColumnRenamed("id", "doc_id")
    return docs.select("doc_id").join(found, "doc_id", "left").select(
        "doc_id", F.coalesce("root", "doc_id").alias("class_id"),
        F.coalesce("links", F.lit(0)).alias("n_links"))
