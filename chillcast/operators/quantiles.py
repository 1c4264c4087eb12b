"""Quantiles, fences and ranks.

Exact quantiles interpolate linearly between order statistics (position
(n - 1) * q, zero-based), as pandas does by default. They are read off the
sorted distinct values (see ``exact_quantiles``), so no task holds a whole
group, unlike in Spark's ``percentile`` aggregate, whose final merge keeps
every distinct value of a group. Each report also has an approximate form on
``percentile_approx``: one pass, bounded in size and in rank error
(1 / accuracy).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize
from .joins import checked_broadcast

# Sketch accuracy for approximate quantiles: rank error at most n / accuracy,
# well inside the 0.001 * n that the approximate reports promise.
APPROX_ACCURACY = 20000


def group_quantiles(df: DataFrame, value: str, groups: list[str], probs: list[float],
                    approx: bool = False) -> DataFrame:
    """Per group: n and the requested quantiles as columns q0, q1, ..."""
    v = F.col(value)
    if not approx:
        return exact_quantiles(df, value, groups, probs)
    return (df.filter(v.isNotNull()).groupBy(*groups)
            .agg(F.count(v).alias("n"), F.percentile_approx(v, probs, APPROX_ACCURACY).alias("_q"))
            .select(*groups, "n", *[F.col("_q")[k].cast("double").alias(f"q{k}")
                                    for k in range(len(probs))]))


def _ranked(df: DataFrame, order: list[str], weight: Column, groups: list[str]) -> DataFrame:
    """``df`` sorted by ``order`` over all tasks, with ``upto``: the running sum of ``weight``.

    Sums run within ``groups``, which ``order`` must start with. Each range of
    the sort sums its own rows; only one row per range and group is needed to
    carry the sums over, so no task holds a whole group.
    """
    ranges = materialize(df.withColumn("_w", weight).repartitionByRange(*order)
                         .sortWithinPartitions(*order)
                         .withColumn("_row", F.monotonically_increasing_id()))
    ranges = ranges.withColumn("_range", F.shiftright("_row", 33))
    sums = ranges.groupBy(*groups, "_range").agg(F.sum("_w").alias("_sum"))
    before = Window.partitionBy(*groups).orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = sums.select(*groups, "_range", F.coalesce(F.sum("_sum").over(before), F.lit(0))
                          .alias("_offset"))
    within = Window.partitionBy(*groups, "_range").orderBy("_row")
    return (ranges.withColumn("_upto", F.sum("_w").over(within))
            .join(checked_broadcast(offsets), [*groups, "_range"])
            .withColumn("upto", F.col("_offset") + F.col("_upto"))
            .drop("_row", "_range", "_offset", "_upto", "_w"))


def exact_quantiles(df: DataFrame, value: str, groups: list[str], probs: list[float]
                    ) -> DataFrame:
    """Exact linear-interpolation quantiles per group with bounded memory.

    Equal values are counted first. The distinct values are sorted by group and
    value over all tasks, and their running counts tell which of them hold the
    order statistics that a quantile lies between.
    """
    keys = groups or ["_all"]
    counts = (df.select(*(groups or [F.lit(0).alias("_all")]), F.col(value).alias("_v"))
              .filter(F.col("_v").isNotNull()).groupBy(*keys, "_v")
              .agg(F.count(F.lit(1)).alias("_count")))
    ranked = _ranked(counts, [*keys, "_v"], F.col("_count"), keys)
    sizes = ranked.groupBy(*keys).agg(F.max("upto").alias("n"))
    ranked = ranked.join(checked_broadcast(sizes), keys)
    picked = []
    for k, q in enumerate(probs):
        low = F.floor((F.col("n") - 1) * F.lit(float(q)))
        for name, rank in ((f"lo{k}", low), (f"hi{k}", F.least(low + 1, F.col("n") - 1))):
            holds = (rank < F.col("upto")) & (rank >= F.col("upto") - F.col("_count"))
            picked.append(F.max(F.when(holds, F.col("_v"))).cast("double").alias(name))
    found = ranked.groupBy(*keys, "n").agg(*picked)
    out = []
    for k, q in enumerate(probs):
        h = (F.col("n") - 1) * F.lit(float(q))
        out.append((F.col(f"lo{k}") + (h - F.floor(h)) * (F.col(f"hi{k}") - F.col(f"lo{k}")))
                   .alias(f"q{k}"))
    return found.select(*groups, "n", *out)


def fence_stats(df: DataFrame, value: str, groups: list[str], approx: bool = False,
                k: float = 1.5) -> DataFrame:
    """Per group: n, p25, median, p75, fences, whiskers and outlier count.

    Quartiles come from one aggregate; the per-group fences (one row per
    group) are joined back with a size-checked broadcast for a second,
    partially aggregated pass over the values.
    """
    q = (group_quantiles(df, value, groups, [0.25, 0.5, 0.75], approx)
         .withColumnsRenamed({"q0": "p25", "q1": "median", "q2": "p75"}))
    iqr = F.col("p75") - F.col("p25")
    q = q.withColumns({"lower": F.col("p25") - k * iqr, "upper": F.col("p75") + k * iqr})
    v = F.col(value)
    values = df.filter(v.isNotNull())
    if not groups:
        # One group: its fences are two numbers, applied as literals.
        row = q.first()
        if row is None:
            return q
        values = values.withColumns({"lower": F.lit(row["lower"]).cast("double"),
                                     "upper": F.lit(row["upper"]).cast("double")})
        known = [F.lit(row[c]).cast("long" if c == "n" else "double").alias(c)
                 for c in ("n", "p25", "median", "p75", "lower", "upper")]
        return values.agg(*_tail_aggs(v)).select(*known, "whisker_low", "whisker_high",
                                                 "outliers")
    joined = values.join(checked_broadcast(q.select(*groups, "lower", "upper")), groups)
    tails = joined.groupBy(*groups).agg(*_tail_aggs(v))
    return q.join(tails, groups)


def _tail_aggs(v: Column) -> list[Column]:
    return [
        F.min(F.when(v >= F.col("lower"), v)).alias("whisker_low"),
        F.max(F.when(v <= F.col("upper"), v)).alias("whisker_high"),
        F.count_if((v < F.col("lower")) | (v > F.col("upper"))).alias("outliers")]


def global_positions(df: DataFrame, value: str) -> DataFrame:
    """Number the rows 1..n by ascending value, distributed.

    Rows with equal values are spread by a hash of the whole row, so that many
    ties don't end up in one task.
    """
    rows = df.select(F.lit(0).alias("_all"), F.col(value).alias("value"),
                     F.xxhash64(*df.columns).alias("_tie"))
    ranked = _ranked(rows, ["_all", "value", "_tie"], F.lit(1).cast("long"), ["_all"])
    return ranked.select(F.col("upto").alias("i"), "value")
