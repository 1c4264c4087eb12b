"""Hard negatives: for anchors and rows like them, rows of other labels that score close below.

Scores are inner products of whole numbers. Each task compares one chunk of the
rows with all anchors. Anchors come in blocks, each joined by a minimum spanning
tree of distances. A row's score with an anchor can differ from its score with
the anchor's parent in the tree by no more than the distance between the two
times the row's length, so the parent's scores bound the child's, and a child
is multiplied only with the rows that may come among its best. What the chunks
find is put together at the end.

Rows are compared twice: first with the anchors of their own label, which gives
the positives, then with those of other labels, within the range of scores that
each positive allows.

Defined results: rows without label or vector, or with a null or non-finite
component, take no part; equal scores are ordered by id; rows with equal ids are
one row; equal vectors are rows of their own; an empty vector counts as none; other
columns are ignored; vectors of different lengths in one table are an error, as
are components whose scores might need more than 63 bits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chillcast.llm.tables import checkpointed

#: Anchors in a spanning tree.
BLOCK = 128
#: Whole numbers up to this size are exact in double precision.
EXACT = 2.0 ** 53


def whole_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                  label_col: str = "label", scale: int = 256) -> DataFrame:
    """(id, label, vector) of the usable rows, with each component x as floor(scale * x)."""
    v = F.col(vector_col)
    sound = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & (F.size(v) > 0)
                         & sound).select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("string").alias("label"),
        F.transform(v, lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector"))


def spanning_tree(points: np.ndarray) -> list[tuple[int, int]]:
    """(point, parent) for all points, parents first and those with few descendants early.

    The parent of the first one is itself.
    """
    squares = (points * points).sum(axis=1)
    parent = np.zeros(len(points), dtype=int)
    gap = np.full(len(points), np.inf)
    joined, new = [], 0
    for _ in points:
        joined.append(new)
        gap[new] = -np.inf
        nearer = (away := squares + squares[new] - 2 * points @ points[new]) < gap
        gap[nearer], parent[nearer] = away[nearer], new
        if len(joined) < len(points):
            new = int(np.argmin(np.where(gap == -np.inf, np.inf, gap)))
    below, children = np.ones(len(points), dtype=int), [[] for _ in points]
    for p in reversed(joined[1:]):
        below[parent[p]] += below[p]
        children[parent[p]].append(p)
    order, todo = [], [0]
    while todo:
        order.append(p := todo.pop())
        todo += sorted(children[p], key=lambda c: -below[c])
    return [(p, int(parent[p])) for p in order]


def product(rows: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers, as such."""
    most = np.abs(rows).max(initial=0.0) * np.abs(anchor).max() * len(anchor)
    if most >= 2.0 ** 63:
        raise OverflowError("the vectors' components are too large for scores of 63 bits")
    if most < EXACT:
        return (rows @ anchor).astype(np.int64)
    return (rows.astype(np.int64) * anchor.astype(np.int64)).sum(axis=1)


def candidates(low: np.ndarray, high: np.ndarray, least: float, most: float, k: int) -> np.ndarray:
    """Rows whose score, known to be in [low, high], may be among the ``k`` best in [least, most]."""
    sure = low[(low >= least) & (high <= most)]
    enough = np.partition(sure, -k)[-k] if len(sure) >= k else least
    return (high >= max(least, enough)) & (low <= most)


#: The ranges (name, least, most) that an anchor's best rows are wanted in.
Ranges = list[tuple[int, float, float]]


def best_of_chunk(ids: np.ndarray, labels: np.ndarray, rows: np.ndarray, anchors: list[tuple],
                  same_label: bool, k: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(anchor, range, ids, scores): the first ``k`` rows in each range of each anchor.

    ``anchors``: (id, label, vector, ranges).
    """
    names, codes = np.unique(labels, return_inverse=True)
    code_of = {name: code for code, name in enumerate(names)}
    points = np.array([a[2] for a in anchors])
    length = np.sqrt((rows * rows).sum(axis=1))
    rounding = 1e-12 * np.sqrt((points * points).sum(axis=1)).max()
    bounds: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    tree = spanning_tree(points)
    waiting = np.bincount([parent for _, parent in tree], minlength=len(tree))
    for at, parent in tree:
        anchor, label, vector, ranges = anchors[at]
        fitting = np.flatnonzero(((codes == code_of.get(label, -1)) == same_label) & (ids != anchor))
        if at == parent:
            low = product(rows, vector).astype(float)
            high = low.copy()
            chosen = fitting
        else:
            slack = (np.linalg.norm(points[at] - points[parent]) * (1 + 1e-9) + rounding
                     ) * length + 1e-6
            low, high = bounds[parent][0] - slack, bounds[parent][1] + slack
            maybe = np.zeros(len(fitting), dtype=bool)
            for _, least, most in ranges:
                maybe |= candidates(low[fitting], high[fitting], least, most, k)
            chosen = fitting[maybe]
        scores = product(rows[chosen], vector)
        low[chosen] = high[chosen] = scores
        bounds[at] = low, high
        waiting[parent] -= 1
        for done in {at, parent}:
            if not waiting[done]:
                bounds.pop(done, None)
        for name, least, most in ranges:
            inside = np.flatnonzero((scores >= least) & (scores <= most))
            first = inside[np.lexsort((ids[chosen[inside]], -scores[inside]))[:k]]
            if len(first):
                yield anchor, name, ids[chosen[first]], scores[first]


def best_rows(rows: DataFrame, anchors: DataFrame, same_label: bool, k: int,
              chunk_rows: int) -> DataFrame:
    """(anchor, range, id, score, rank) of each anchor's first ``k`` rows in each of its ranges.

    ``anchors``: id, label, vector, ranges (name, least and most score).
    """
    spark = rows.sparkSession
    # each chunk gets a copy of the anchors, which are few: so few chunks, but one for each task
    chunks = max(spark.sparkContext.defaultParallelism, -(-rows.count() // chunk_rows))
    none = F.array().cast("array<struct<name:long,least:double,most:double>>")
    dealt = rows.select(F.pmod(F.xxhash64("id"), F.lit(chunks)).alias("chunk"), F.lit(0).alias("turn"),
                        "id", "label", "vector", none.alias("ranges")).union(
        anchors.select(F.explode(F.sequence(F.lit(0).cast("long"), F.lit(chunks - 1).cast("long"))),
                       F.lit(1), "id", "label", "vector", "ranges"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, held, block = None, [], []
        table = None

        def done() -> Iterator[pa.RecordBatch]:
            found = list(best_of_chunk(*table, block, same_label, k)) if len(table[0]) else []
            block.clear()
            if found:
                sizes = [len(f[2]) for f in found]
                yield pa.RecordBatch.from_pydict({
                    "anchor": np.repeat([f[0] for f in found], sizes),
                    "range": np.repeat([f[1] for f in found], sizes),
                    "id": np.concatenate([f[2] for f in found]),
                    "score": np.concatenate([f[3] for f in found])})

        for batch in batches:
            columns = [c.to_pylist() for c in batch.columns[:4]]
            vectors = batch.column(4)
            for n, (part, turn, i, label) in enumerate(zip(*columns)):
                if part != chunk:
                    if block:
                        yield from done()
                    chunk, held, table = part, [], None
                vector = vectors[n].values.to_numpy()
                if not turn:
                    held.append((i, label, vector))
                    continue
                if table is None:
                    size = len(held)
                    table = (np.array([h[0] for h in held], dtype=np.int64),
                             np.array([h[1] for h in held], dtype=object),
                             np.array([h[2] for h in held]).reshape(size, -1 if size else 0))
                    held = []
                block.append((i, label, vector, [
                    (r["name"], r["least"], r["most"]) for r in batch.column(5)[n].as_py()]))
                if len(block) == BLOCK:
                    yield from done()
        if block:
            yield from done()

    found = dealt.repartition(chunks, "chunk").sortWithinPartitions("chunk", "turn", "label").mapInArrow(
        compare, "anchor long, range long, id long, score long")
    order = Window.partitionBy("anchor", "range").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Callable[[Column], Column], positives: int = 5,
                   negatives: int = 10, least: int = 30, most: int = 90,
                   chunk_rows: int = 1 << 19) -> DataFrame:
    """(anchor, positive, rank, negative, positive_score, negative_score).

    ``vectors``: rows of ``whole_vectors``; ``is_anchor``: which ids are anchors. An anchor's
    positives are the ``positives`` rows of its label that score highest with it. For each, the
    first ``negatives`` rows of other labels follow whose score is from ``least`` to ``most``
    percent of the positive's.
    """
    rows = checkpointed(vectors.dropDuplicates(["id"]))
    anchors = rows.where(is_anchor(F.col("id")))
    everything = F.array(F.struct(F.lit(0).cast("long").alias("name"), F.lit(float("-inf")).alias(
        "least"), F.lit(float("inf")).alias("most")))
    near = checkpointed(best_rows(rows, anchors.withColumn("ranges", everything), True, positives,
                                  chunk_rows))
    # scores are whole numbers, so the limits are rounded to the whole numbers inside them
    ranges = near.groupBy(F.col("anchor").alias("id")).agg(F.collect_list(F.struct(
        F.col("id").alias("name"),
        F.ceil(F.col("score") * least / F.lit(100)).cast("double").alias("least"),
        F.floor(F.col("score") * most / F.lit(100)).cast("double").alias("most"))).alias("ranges"))
    found = best_rows(rows, anchors.join(ranges, "id"), False, negatives, chunk_rows)
    return found.join(near.select("anchor", F.col("id").alias("range"), F.col("score").alias(
        "positive_score")), ["anchor", "range"]).select(
        "anchor", F.col("range").alias("positive"), "rank", F.col("id").alias("negative"),
        "positive_score", F.col("score").alias("negative_score"))
