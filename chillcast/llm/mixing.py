"""Mixing sources to target weights by entropy balancing.

Each source gets a target number of words. Of all ways to weigh its documents
that meet the target, the one with the largest entropy (taken by the word, so
that a document's length doesn't matter) gives each document the rate
``exp(dual)``, capped at the most copies allowed. The duals solve a convex
problem, one for each source; Newton's method finds them where the sources'
sums are. Rates are then rounded into whole copies: documents are lined up by
size and each size takes the whole numbers that the running sum of rates
passes. That keeps a source's words within about one document of its target.
Single copies that bring it closer are then added or taken back.

Everything runs as DataFrame operations. Only sums by source and size are
gathered, and equal sizes are spread over many keys, so neither a source nor a
size with a third of all rows ends up in one task.

Defined results: a null text has size 0; documents of size 0 are taken at their
source's rate and add nothing; null sources are one source, the last; equal
ids are told apart by nothing, so either may get the copy; other columns are
kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chillcast.llm.tables import checkpointed, table

WORD = r"[^\x20\x09-\x0D]+"
#: Single copies changed at most to bring a source closer to its target.
MENDS = 4
NEWTON_STEPS = 60

#: Parts that documents of equal source and size are dealt into. Which of them get one more copy
#: depends on it, so it is the same on every cluster.
SHARES = 1024


def word_count(text: Column) -> Column:
    """Runs of characters other than white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, most: float) -> DataFrame:
    """(source, source_size, target): all words shared by weight, up to ``most`` times a source.

    ``sizes``: source, source_size. Sources in code point order, null last,
    weigh 1, 2, 3, 1, ... What a full source can't take is shared by the others.
    """
    place = Window.orderBy(F.col("source").asc_nulls_last())
    weighed = sizes.withColumn("weight", (F.row_number().over(place) - 1) % 3 + 1)
    fill = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before = fill.rowsBetween(Window.unboundedPreceding, -1)
    rest = fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(1))
    # the words for a weight of one, if exactly the sources before this one are full
    level = (F.sum("source_size").over(everything) - most * F.coalesce(
        F.sum("source_size").over(before), F.lit(0))) / F.sum("weight").over(rest)
    leveled = weighed.withColumn("level", level).withColumn(
        "level", F.max(F.when(most * F.col("source_size") >= F.col("level") * F.col("weight"),
                              F.col("level"))).over(everything))
    return leveled.select("source", "source_size", F.least(
        most * F.col("source_size"), F.coalesce("level", F.lit(0.0)) * F.col("weight")).alias("target"))


def rate(size: Column, target: Column, most: float) -> Column:
    """exp(dual) for the dual at which ``size * exp(dual)`` meets the target."""
    def step(dual: Column, _: Column) -> Column:
        # the gradient over the curvature of size * exp(dual) - target * dual
        return dual - F.greatest(F.lit(-1.0), F.least(F.lit(1.0), 1 - target / size * F.exp(-dual)))

    dual = F.aggregate(F.sequence(F.lit(1), F.lit(NEWTON_STEPS)), F.lit(0.0), step)
    return F.when((size > 0) & (target > 0), F.least(F.lit(most), F.exp(dual))).otherwise(0.0)


def passed(n: Column, each: Column) -> Column:
    """Copies for ``n`` documents of a size: whole numbers passed by the running sum of rates."""
    upto = F.sum(n * each).over(Window.partitionBy("known", "named").orderBy("size"))
    return F.floor(upto + 0.5) - F.floor(upto - n * each + 0.5)


def mended(sizes: DataFrame, most: int) -> DataFrame:
    """Adds or takes back single copies, each time the one that brings a source closest."""
    source = Window.partitionBy("known", "named")
    for _ in range(MENDS):
        off = F.sum(F.col("size") * F.col("copies")).over(source) - F.col("target")
        step = F.when((F.col("off") > 0) & (F.col("copies") > 0), -1).when(
            (F.col("off") < 0) & (F.col("copies") < most * F.col("n")), 1)
        then = F.abs(F.col("off") + F.col("step") * F.col("size"))
        best = F.min(F.when(F.col("step").isNotNull() & (F.col("then") < F.abs("off")),
                            F.struct("then", "size"))).over(source)
        sizes = sizes.withColumn("off", off).withColumn("step", step).withColumn(
            "then", then).withColumn("best", best).withColumn("copies", F.col("copies") + F.when(
                F.col("best.size") == F.col("size"), F.col("step")).otherwise(0)).drop(
            "off", "step", "then", "best")
    return sizes


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        source_col: str = "source", most: int = 3) -> DataFrame:
    """``row`` (the document), ``size``, ``source_size``, ``target`` and ``copies``."""
    key = ["known", "named", "size"]
    rows = docs.select(
        F.struct("*").alias("row"), F.col(source_col).isNotNull().alias("known"),
        F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("named"),
        word_count(F.col(text_col)).alias("size"),
        F.pmod(F.xxhash64(F.col(id_col)), F.lit(SHARES)).alias("share"), F.col(id_col).alias("id"))
    cells = checkpointed(rows.groupBy(*key, "share").agg(F.count("*").alias("n")))
    sizes = cells.groupBy(*key).agg(F.sum("n").alias("n"))
    sources = source_targets(sizes.groupBy("known", "named").agg(
        F.sum(F.col("n") * F.col("size")).alias("source_size")).select(
        F.when(F.col("known"), F.col("named")).alias("source"), "source_size"), most).select(
        F.col("source").isNotNull().alias("known"), F.coalesce("source", F.lit("")).alias("named"),
        "source_size", "target", rate(F.col("source_size"), F.col("target"), most).alias("rate"))
    rounded = mended(sizes.join(sources, ["known", "named"]).withColumn(
        "copies", passed(F.col("n"), F.col("rate"))), most)
    in_size = Window.partitionBy(*key).orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    earlier = F.coalesce(F.sum("n").over(in_size), F.lit(0))
    placed = checkpointed(cells.withColumn("earlier", earlier).drop("n").join(rounded, key))
    turn = F.row_number().over(Window.partitionBy(*key, "share").orderBy("id"))
    upto = F.col("earlier") + F.col("turn")
    return rows.withColumn("turn", turn).join(placed, [*key, "share"]).select(
        "row", "size", "source_size", "target",
        (F.floor(upto * F.col("copies") / F.col("n")) - F.floor(
            (upto - 1) * F.col("copies") / F.col("n"))).cast("int").alias("copies"))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document the mix takes."""
    docs = table(spark, root, "documents").select("doc_id", "text", "source")
    return mix(docs).select("row.doc_id", "size", "source_size", "target",
                            (F.col("size") * F.col("copies")).alias("taken"))
