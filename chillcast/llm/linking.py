"""Groups of similar items: candidate neighbours, exact comparison, connected groups.

Items are first linked to neighbours in several sort orders; few rows are
compared that way, and what is linked forms candidate groups. All pairs inside
a candidate group are then compared exactly, in blocks that different tasks
handle, so a group of any size needs bounded memory. Pairs are counted where
they are compared and never become rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chillcast.llm.tables import checkpointed

#: Compares the payloads of two lists of items: a boolean matrix.
Alike = Callable[[list[bytes], list[bytes]], np.ndarray]


def connected(edges: DataFrame) -> DataFrame:
    """(id, root) of every item in ``edges`` (a, b); root is the smallest id it is connected to.

    Alternates between linking each item's larger neighbours, and its smaller
    ones, to its smallest neighbour. The number of rounds grows with the
    logarithm of the longest path.
    """
    edges = checkpointed(edges.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"),
                                                            F.col("m").alias("b"))
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b <> m").select(F.col("b").alias("a"),
                                                             F.col("m").alias("b"))
        edges = checkpointed(small.union(least).distinct())
        after = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("root")).union(
                edges.select("b", "b").distinct())
        before = after


def roots(alike: np.ndarray) -> np.ndarray:
    """For a symmetric boolean matrix, each item's first connected item."""
    root = np.full(len(alike), -1)
    for i in range(len(alike)):
        if root[i] >= 0:
            continue
        root[i] = i
        fresh = np.array([i])
        while len(fresh):
            fresh = np.flatnonzero(alike[fresh].any(axis=0) & (root < 0))
            root[fresh] = i
    return root


def neighbour_edges(items: DataFrame, alike: Alike, window: int = 512) -> DataFrame:
    """Edges (a, b) between items that are alike and close in the order of their keys.

    ``items``: group (long), key (binary), id (long), payload (binary). Rows are
    sorted by group and key over all tasks. Within a group each row is compared
    with at least ``window`` rows before it. Of the links found in a window
    those of a spanning forest are returned, fewer than it has rows.
    """
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, ids, data = np.array([], np.int64), np.array([], np.int64), []
        for batch in batches:
            group = np.append(group, batch.column(0).to_numpy())
            ids = np.append(ids, batch.column(1).to_numpy())
            data = data + batch.column(2).to_pylist()
            borders = np.flatnonzero(np.diff(group)) + 1
            starts, ends = np.append(0, borders), np.append(borders, len(group))
            found: list[tuple[np.ndarray, np.ndarray]] = []
            for k in np.flatnonzero(ends - starts > 1):
                first, end = int(starts[k]), int(ends[k])
                for at in range(first, end, window):
                    low, high = max(first, at - window), min(end, at + window)
                    near = alike(data[at:high], data[low:high])
                    full = np.zeros((high - low, high - low), dtype=bool)
                    full[at - low:] = near
                    full |= full.T
                    root = roots(full)
                    rest = np.flatnonzero(root != np.arange(len(root)))
                    found.append((ids[low + rest], ids[low + root[rest]]))
            if found:
                a, b = (np.concatenate(x) for x in zip(*found))
                yield pa.RecordBatch.from_pydict({"a": a, "b": b})
            keep = max(int(starts[-1]), len(group) - window) if len(group) else 0
            group, ids, data = group[keep:], ids[keep:], data[keep:]

    return (items.repartitionByRange("group", "key").sortWithinPartitions("group", "key", "id")
            .select("group", "id", "payload").mapInArrow(link, "a long, b long"))


def exact_links(members: DataFrame, alike: Alike, block: int = 1024) -> DataFrame:
    """Compares all pairs inside each group: (id, links, root) of its members.

    ``members``: root (long), id (long), n (items of the group), weight (long),
    payload (binary). A group is cut into blocks, and each pair of blocks is
    one unit of work. ``links`` sums the weights of the others that are alike;
    ``root`` is the smallest id that the item is connected to by such links.
    """
    parts = F.ceil(F.col("n") / block).cast("int")
    own = F.pmod(F.xxhash64("id"), parts).cast("int")
    dealt = members.withColumn("own", own).withColumn(
        "other", F.explode(F.sequence(F.lit(0), parts - 1))).select(
        "root", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
        "own", "id", "weight", "payload")

    def compare(rows: list[tuple]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        i, j = rows[0][1:3]
        left = [r for r in rows if r[3] == i]
        right = left if i == j else [r for r in rows if r[3] == j]
        near = alike([r[6] for r in left], [r[6] for r in right])
        weights = [np.array([r[5] for r in side], dtype=np.int64) for side in (left, right)]
        if i == j:
            np.fill_diagonal(near, False)
            items, full, links = left, near, near @ weights[0]
        else:
            items, n = left + right, len(left)
            full = np.zeros((len(items), len(items)), dtype=bool)
            full[:n, n:] = near
            full[n:, :n] = near.T
            links = np.append(near @ weights[1], near.T @ weights[0])
        ids = np.array([r[4] for r in items], dtype=np.int64)
        order = np.argsort(ids)
        root = roots(full[np.ix_(order, order)])
        return ids[order], links[order], ids[order][root]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unit: list[tuple] = []
        for batch in batches:
            done = []
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if unit and row[:3] != unit[0][:3]:
                    done.append(compare(unit))
                    unit = []
                unit.append(row)
            if done:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(c)) for c in zip(*done)], names=["a", "links", "b"])
        if unit:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in compare(unit)],
                                             names=["a", "links", "b"])

    found = checkpointed(dealt.repartition("root", "i", "j").sortWithinPartitions("root", "i", "j")
                         .mapInArrow(run, "a long, links long, b long"))
    counts = found.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    return counts.join(connected(found.select("a", "b")), "id", "left").select(
        "id", "links", F.coalesce("root", "id").alias("root"))


def candidate_groups(edges: DataFrame) -> DataFrame:
    """(id, root, n): the connected items, with the size of their group."""
    found = connected(edges)
    return found.join(found.groupBy("root").agg(F.count("*").alias("n")), "root")
