"""Near-duplicate fingerprints from the words that follow common words.

Common words (articles, pronouns, prepositions) are spread evenly over prose
but are rare in menus and tables. Each occurrence anchors a chain: the next
``CHAIN`` words that aren't common themselves. The set of chains, each hashed
to 32 bits, is the document's fingerprint; two documents are as alike as their
sets (Jaccard). A chain survives edits elsewhere in the text, and equal texts
have equal fingerprints. Where common words are missing (lists, tables, code,
other languages), words chosen by their own hash start chains too, at least
one in every ``2 * GAP`` words, so the chains cover every text to its end.

Sets of very different sizes can't be alike, so documents are compared only
within bands of set size, and only if they share a chain that is rare in both.

Defined results: a text's first words always count as anchored, so short texts
have chains too; a text without words is known by a hash of its characters; a
null text is an empty one; two empty texts are alike (1.0). Rows with equal or
null ids are compared as separate documents, in the order of their texts.
"""

from __future__ import annotations

import hashlib
import json
import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chillcast.llm.linking import candidate_groups, exact_links
from chillcast.llm.shingles import jaccard_alike
from chillcast.llm.tables import checkpointed, table

#: Common words of English, French, German and Spanish.
ANCHORS = frozenset("""
a an and are as at be but by for from had has have he her his in is it its not of on or she that
the their they this to was we were which will with you
au aux ce cette dans de des du elle en est et il la le les leur mais ne nous on ou par pas pour que
qui sa se ses son sont sur un une vous
als am auch auf aus bei das dem den der des die durch ein eine einem einen einer er es für hat ich
im ist mit nach nicht noch oder sich sie sind so und von vor war wie wird zu zum zur
al como con del el ella ellos entre era esta este fue ha hay las lo los más me muy no para pero por
se si sin sobre su sus una uno y ya
""".split())
#: Content words in a chain.
CHAIN = 2
#: Content words after a chain's start from which other words than common ones start the next.
GAP = 4
#: Letters of scripts without spaces between words (Thai to Khmer, Japanese, Chinese): each is a word.
UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\U00020000-\U0003ffff"
WORD = re.compile(rf"[{UNSPACED}]|[^\W{UNSPACED}]+")


def chains(text: str) -> np.ndarray:
    """The sorted hashes of the text's chains."""
    words = WORD.findall(text.lower())
    digest = xxhash.xxh32_intdigest
    content, anchored = [], [0]
    for word in words:
        if word in ANCHORS:
            anchored.append(len(content))
            continue
        gap = len(content) - anchored[-1]
        if gap >= 2 * GAP or gap >= GAP and digest(word) % GAP == 0:
            anchored.append(len(content))
        content.append(word)
    if not content:
        return np.array([digest(" ".join(words) or text)], dtype=np.uint32)
    found = {" ".join(content[k:k + CHAIN]) for k in anchored if k < len(content)}
    return np.unique(np.array([digest(c) for c in found], dtype=np.uint32))


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Jaccard similarity of two fingerprints."""
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return shared / (len(a) + len(b) - shared)


def as_text(fingerprint: np.ndarray) -> str:
    """Eight hexadecimal digits a chain."""
    return fingerprint.astype(">u4").tobytes().hex()


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and ``chains`` (sorted hashes) of every document."""
    key = docs.schema[id_col].dataType.simpleString()

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [chains(t.as_py() or "").astype(np.int64) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sets, type=pa.list_(pa.int64()))],
                names=[id_col, "chains"])

    return docs.select(id_col, text_col).mapInArrow(
        mark, f"`{id_col}` {key}, chains array<bigint>")


def near_documents(marked: DataFrame, id_col: str = "doc_id", at_least: float = 0.8) -> DataFrame:
    """(id, links, root) of the documents whose fingerprints are alike, but not equal, to others.

    ``marked`` comes from ``fingerprints``. Documents with equal fingerprints
    count once, by their smallest id. Two sets this alike lie in the same or
    the next band of set size, and share one of their rarest chains; documents
    that meet so form candidate groups, in which all pairs are compared.
    """
    sets = checkpointed(marked.groupBy("chains").agg(F.min(id_col).alias("id")).where(
        "id is not null").withColumn("n", F.size("chains")))
    # bands grow by 1 / at_least, so a set's partners are at most one band away
    listed = sets.select("id", "n", F.floor(F.log("n") / -math.log(at_least)).cast("int").alias(
        "band"), F.explode("chains").alias("chain"))
    rarity = listed.groupBy("chain").agg(F.count("*").alias("seen")).where("seen > 1")
    rank = Window.partitionBy("id").orderBy(F.coalesce("seen", F.lit(1)), "chain")
    rarest = listed.join(rarity, "chain", "left").withColumn("rank", F.row_number().over(rank)).where(
        F.col("rank") <= F.col("n") - F.ceil(at_least * F.col("n")) + 1).where("seen > 1")
    bands = rarest.select("id", "chain", F.explode(F.array("band", F.col("band") + 1)).alias("band"))
    first = bands.groupBy("chain", "band").agg(F.min("id").alias("b"))
    groups = candidate_groups(bands.join(first, ["chain", "band"]).select(F.col("id").alias("a"), "b"))

    def as_payload(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data = [np.array(c, dtype=np.uint64).tobytes() for c in batch.column(4).to_pylist()]
            yield pa.RecordBatch.from_arrays(batch.columns[:4] + [pa.array(data, pa.binary())],
                                             names=["root", "id", "n", "weight", "payload"])

    members = groups.join(sets.select("id", "chains"), "id").select(
        "root", "id", "n", F.lit(1).cast("long").alias("weight"), "chains").mapInArrow(
        as_payload, "root long, id long, n long, weight long, payload binary")
    return exact_links(members, jaccard_alike(at_least)).where("links > 0")


def in_order(docs: DataFrame, id_col: str, text_col: str, parts: int) -> DataFrame:
    """Rows (part, after, id, text): each part is a range of ids, to be read in order.

    A part ends with the first row of the next one (``after`` is 1), the last
    part with that of the first, so every row has its successor at hand. Only
    the borders of the parts pass through the driver.
    """
    ids = docs.select(F.col(id_col).alias("id"))
    cuts = [int(c) for c in sorted(set(ids.approxQuantile(
        "id", [k / parts for k in range(1, parts)], 0.2 / parts)))] if parts > 1 else []
    wide = max(1, math.isqrt(len(cuts)))
    steps = [cuts[k:k + wide] for k in range(0, len(cuts), wide)]

    def passed(borders: Column) -> Column:
        return F.size(F.filter(borders, lambda c: c <= F.col("id")))

    part = F.lit(0)
    if cuts:
        tops = F.from_json(F.lit(json.dumps([s[0] for s in steps])), "array<bigint>")
        below = F.from_json(F.lit(json.dumps(steps)), "array<array<bigint>>")
        step = passed(tops) - 1
        part = F.when(step >= 0, step * wide + passed(F.get(below, step))).otherwise(0)
    firsts = sorted((r.part, None if r.nulls else r.id) for r in ids.groupBy(
        part.alias("part")).agg(F.min("id").alias("id"), F.count_if(F.isnull("id")).alias("nulls")
                                ).collect())
    # the part before each part, where its first row is needed as well
    before = {str(p): firsts[k - 1][0] for k, (p, _) in enumerate(firsts)}
    first = {str(p): i for p, i in firsts}
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).withColumn(
        "part", part).withColumn("key", F.col("part").cast("string"))
    before = F.from_json(F.lit(json.dumps(before)), "map<string,int>")
    first = F.from_json(F.lit(json.dumps(first)), "map<string,bigint>")
    own = F.struct(F.col("part"), F.lit(0).alias("after"))
    other = F.struct(F.try_element_at(before, "key").alias("part"), F.lit(1).alias("after"))
    places = F.when(F.col("id").eqNullSafe(F.try_element_at(first, "key")), F.array(own, other)
                    ).otherwise(F.array(own))
    return rows.select(F.explode(places).alias("at"), "id", "text").select("at.*", "id", "text")


def compare_with_next(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
                      ) -> DataFrame:
    """Fingerprints of each text and of its edited form, and how alike they are.

    The edited form replaces the second half of the text (half the characters,
    rounded down) by as many characters from the start of the next document.
    """
    key = docs.schema[id_col].dataType.simpleString()
    schema = (f"`{id_col}` {key}, n_chars long, edited_sha256 string, fingerprint string, "
              "edited_fingerprint string, near_edited double, near_next double, n_chains long")
    names = [c.split()[0].strip("`") for c in schema.split(", ")]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            rows = []
            for part, after, doc, text in zip(*(c.to_pylist() for c in batch.columns[:3]),
                                              batch.column(3)):
                text = text.as_py() or ""
                own = chains(text)
                if last and last[0] == part and not last[1]:
                    _, _, before, old, marks = last
                    half = len(old) // 2
                    edited = old[:len(old) - half] + text[:half]
                    new = chains(edited)
                    rows.append((before, len(old), hashlib.sha256(
                        edited.encode("utf-8", "surrogatepass")).hexdigest(), as_text(marks),
                        as_text(new), likeness(marks, new), likeness(marks, own), len(marks)))
                last = (part, after, doc, text, own)
            if rows:
                types = [batch.schema.field(2).type, pa.int64()] + [pa.string()] * 3 + [
                    pa.float64()] * 2 + [pa.int64()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, type=t) for c, t in zip(zip(*rows), types)], names=names)

    parts = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (in_order(docs, id_col, text_col, parts).repartition("part")
            .sortWithinPartitions("part", "after", "id", "text").mapInArrow(compare, schema))


def edited_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fingerprint beside those of its edited text and its successor."""
    return compare_with_next(table(spark, root, "documents"))
