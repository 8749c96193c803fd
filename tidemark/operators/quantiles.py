"""Exact order statistics and quantiles per group without sorting a whole group in one task.

Spark's exact ``percentile`` keeps every distinct value of a group in one buffer, and a window
``row_number`` sorts a whole group in one task; both break when one group holds a large share of
the rows. Here each order statistic is found in two passes:

1. one partial aggregate per group computes the row count and a quantile sketch
   (``percentile_approx``) on a fixed grid of fractions; the sketch's rank error is far below the
   grid step, so the sketch values on either side of the wanted rank bracket the answer;
2. one scan counts the rows below the bracket (a partial ``sum``) and reduces the rows inside it to
   distinct values with counts; only those -- a small fraction of the group -- are ordered.

Both passes are ordinary hash aggregates, so a hot group is spread across all map tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GRID = 200
ACCURACY = 50000


def _sketch(values: DataFrame, by: Sequence[str]) -> DataFrame:
    fractions = [i / GRID for i in range(GRID + 1)]
    return values.groupBy(*by).agg(F.count(F.lit(1)).alias("_n"),
                                   F.percentile_approx("_v", fractions, ACCURACY).alias("_q"))


def order_statistics(df: DataFrame, by: Sequence[str], value: str, ranks: DataFrame) -> DataFrame:
    """The ``r``-th smallest non-null ``value`` (1-based) per group, for each requested rank.

    ``ranks`` has the ``by`` columns, a ``stat`` identifier and the rank ``r``; it has a few rows
    per group, so it is joined by broadcast when small. Ranks outside 1..n give NULL. Returns
    ``by``, ``stat``, ``r`` and ``x``.
    """
    by = list(by)
    vals = df.select(*by, F.col(value).cast("double").alias("_v")).where(
        F.col("_v").isNotNull() & ~F.isnan("_v"))
    sk = _sketch(vals, by)
    pos = F.col("r").cast("double") / F.col("_n") * GRID
    lo_i = F.floor(pos).cast("int") - 1
    hi_i = F.ceil(pos).cast("int") + 1
    t = (ranks.select(*by, "stat", F.col("r").cast("long").alias("r")).join(sk, by)
         .where((F.col("r") >= 1) & (F.col("r") <= F.col("_n")))
         .select(*by, "stat", "r",
                 F.when(lo_i >= 1, F.element_at("_q", lo_i + 1)).alias("_lo"),
                 F.when(hi_i < GRID, F.element_at("_q", hi_i + 1)).alias("_hi")))
    below_lo = F.col("_lo").isNotNull() & (F.col("_v") < F.col("_lo"))
    inside = ~below_lo & (F.col("_hi").isNull() | (F.col("_v") <= F.col("_hi")))
    joined = vals.join(t, by)
    below = joined.groupBy(*by, "stat", "r").agg(F.sum(F.when(below_lo, 1).otherwise(0)).alias("_below"))
    bracket = joined.where(inside).groupBy(*by, "stat", "r", "_v").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*by, "stat").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = (bracket.join(below, [*by, "stat", "r"])
              .withColumn("_cum", F.col("_below") + F.sum("_c").over(w)))
    found = (ranked.where(F.col("_cum") >= F.col("r")).groupBy(*by, "stat", "r")
             .agg(F.min("_v").alias("x")))
    return ranks.select(*by, "stat", F.col("r").cast("long").alias("r")).join(found, [*by, "stat", "r"], "left")


def quantiles(df: DataFrame, by: Sequence[str], value: str, probs: dict[str, float],
              method: str = "linear") -> DataFrame:
    """Quantiles of ``value`` per group, one column per entry of ``probs`` plus ``n``.

    ``linear`` interpolates between the order statistics around (n - 1) p + 1 (the default of
    NumPy, pandas and DuckDB's ``quantile_cont``); ``nearest`` takes the ceil(p n)-th smallest
    value. Groups with no non-null value are absent.
    """
    by = list(by)
    vals = df.select(*by, F.col(value).cast("double").alias("_v")).where(
        F.col("_v").isNotNull() & ~F.isnan("_v"))
    counts = vals.groupBy(*by).agg(F.count(F.lit(1)).alias("n"))
    parts = []
    for name, p in probs.items():
        if method == "linear":
            h = (F.col("n") - 1) * F.lit(float(p)) + 1
            parts.append(counts.select(*by, F.lit(f"{name}|lo").alias("stat"), F.floor(h).alias("r")))
            parts.append(counts.select(*by, F.lit(f"{name}|hi").alias("stat"), F.ceil(h).alias("r")))
        else:
            parts.append(counts.select(*by, F.lit(f"{name}|lo").alias("stat"),
                                       F.greatest(F.ceil(F.round(F.col("n") * F.lit(float(p)), 9)), F.lit(1)).alias("r")))
    ranks = parts[0]
    for p in parts[1:]:
        ranks = ranks.unionByName(p)
    stats = order_statistics(vals, by, "_v", ranks)
    wide = stats.groupBy(*by).pivot("stat", [f"{n}|{s}" for n in probs for s in
                                              (("lo", "hi") if method == "linear" else ("lo",))]).agg(F.first("x"))
    out = counts.join(wide, by)
    cols = [*by, "n"]
    for name, p in probs.items():
        lo = F.col(f"`{name}|lo`")
        if method == "linear":
            hi = F.col(f"`{name}|hi`")
            h = (F.col("n") - 1) * F.lit(float(p)) + 1
            frac = h - F.floor(h)
            cols.append((lo + frac * (hi - lo)).alias(name))
        else:
            cols.append(lo.alias(name))
    return out.select(*cols)
