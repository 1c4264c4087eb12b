"""Near-duplicate embeddings, found in sorted random projections.

Each pass hashes every vector by the signs of random projections and sorts the
vectors of a label by the bits in order. Vectors with a small angle share long
beginnings, so they end up close to each other in some pass. Each vector is
compared with a bounded window of neighbours, and pairs above the threshold
are united over all passes. The number of passes follows from the size of the
largest label and the wanted recall. Inside the groups found this way all
pairs are then compared, so links are counted exactly.

Defined results: a vector that is null, zero or has a null or non-finite
component, or whose label is null, has no links; equal vectors link with each
other; repeated ids are one item; other columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chillcast.llm.linking import candidate_groups, exact_links, neighbour_edges
from chillcast.llm.tables import checkpointed, table

BITS = 64


def passes_needed(largest: int, window: int, threshold: float, recall: float) -> int:
    """Passes until a pair at the threshold has been neighbours with the given chance.

    Two vectors at an angle differ in a bit with chance angle / pi. Rows that
    share as many first bits as it takes to thin a label out to half a window
    are certain to be compared.
    """
    bits = max(0.0, math.log2(max(1.0, 2 * largest / window)))
    together = 0.95 * (1 - math.acos(threshold) / math.pi) ** bits
    return max(1, math.ceil(math.log(1 - recall) / math.log(1 - together)))


def cosine_alike(threshold: float):
    """Whether unit vectors in double precision have at least this cosine."""
    def alike(left: list[bytes], right: list[bytes]) -> np.ndarray:
        a, b = (np.frombuffer(b"".join(x), dtype=np.float64).reshape(len(x), -1)
                for x in (left, right))
        return a @ b.T >= threshold
    return alike


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                 label_col: str = "label", threshold: float = 0.93, window: int = 512,
                 recall: float = 0.9999, seed: int = 7) -> DataFrame:
    """(id, links, root) of the vectors that have at least one link."""
    v = F.col(vector_col)
    sound = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
                     ) & F.exists(v, lambda x: x != 0)
    usable = vectors.where(v.isNotNull() & F.col(label_col).isNotNull() & sound).select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"),
        v.cast("array<double>").alias("vector"))
    # equal vectors are compared once, by their smallest id
    classes = checkpointed(usable.where("id is not null").groupBy("label", "vector").agg(
        F.min("id").alias("id"), F.countDistinct("id").alias("weight")))
    largest = classes.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    passes = passes_needed(largest, window, threshold, recall)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes: dict[int, np.ndarray] = {}
        for batch in batches:
            groups, ids, vecs = (c.to_pylist() for c in batch.columns)
            sizes = np.array([len(x) for x in vecs])
            for size in np.unique(sizes):
                at = np.flatnonzero(sizes == size)
                x = np.array([vecs[i] for i in at])
                x /= np.abs(x).max(axis=1)[:, None]
                x /= np.linalg.norm(x, axis=1)[:, None]
                if size not in planes:
                    planes[size] = np.random.default_rng([seed, size]).standard_normal(
                        (size, passes * BITS))
                bits = np.packbits((x @ planes[size] > 0).reshape(len(at), passes, BITS), axis=2)
                data = [row.tobytes() for row in x]
                for p in range(passes):
                    yield pa.RecordBatch.from_pydict({
                        "turn": pa.array([p] * len(at), pa.int32()),
                        "group": pa.array([groups[i] for i in at], pa.int64()),
                        "key": pa.array([b.tobytes() for b in bits[:, p]], pa.binary()),
                        "id": pa.array([ids[i] for i in at], pa.int64()),
                        "payload": pa.array(data, pa.binary())})

    label = F.xxhash64("label", F.size("vector"))
    rows = classes.select(label.alias("group"), "id", "vector").mapInArrow(
        project, "turn int, group long, key binary, id long, payload binary")
    edges = neighbour_edges(rows.withColumn("group", F.xxhash64("group", "turn")),
                            cosine_alike(threshold), window)
    groups = candidate_groups(edges)

    def as_payload(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data = []
            for x in batch.column(4).to_pylist():
                y = np.array(x) / np.abs(x).max()
                data.append((y / np.linalg.norm(y)).tobytes())
            yield pa.RecordBatch.from_arrays(batch.columns[:4] + [pa.array(data, pa.binary())],
                                             names=["root", "id", "n", "weight", "payload"])

    members = groups.join(classes, "id").select("root", "id", "n", "weight", "vector").mapInArrow(
        as_payload, "root long, id long, n long, weight long, payload binary")
    linked = exact_links(members, cosine_alike(threshold))
    alone = classes.where("weight > 1").select("id").join(linked, "id", "anti").select(
        "id", F.lit(0).alias("links"), F.col("id").alias("root"))
    found = linked.union(alone).join(classes.select("id", "label", "vector", "weight"), "id")
    return usable.join(found.select("label", "vector", "root", (
        F.col("links") + F.col("weight") - 1).alias("links")), ["label", "vector"]).select(
        "id", "links", "root").distinct()


def linked_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every vector with its number of links, its group and whether it stays."""
    vectors = table(spark, root, "embeddings").select("vec_id", "embedding", "label")
    found = near_vectors(vectors).withColumnRenamed("id", "vec_id")
    return vectors.select("vec_id").join(found, "vec_id", "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).alias("n_links"),
        F.coalesce("root", "vec_id").alias("component_id"),
        (F.coalesce("root", "vec_id") == F.col("vec_id")).alias("kept"))
