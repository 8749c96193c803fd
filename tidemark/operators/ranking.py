"""Rank statistics: graded NDCG, Kendall's tau-b and Spearman's rho without pair joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import work_dir


def ndcg_at(df: DataFrame, by: Sequence[str], score: str, relevance: str, key: str,
            ks: Sequence[int] = (10, 30)) -> DataFrame:
    """Graded NDCG per group: gain 2^rel - 1, discount log2(rank + 1), ties in score by ``key``.

    Both rankings are filtered to the largest k, which lets Spark keep only that many rows per
    group and map task before the shuffle (a window group limit), so a large group stays cheap.
    """
    by = list(by)
    top = max(ks)
    gain = F.pow(F.lit(2.0), F.col(relevance)) - 1
    w_model = Window.partitionBy(*by).orderBy(F.col(score).desc(), F.col(key))
    w_ideal = Window.partitionBy(*by).orderBy(F.col(relevance).desc(), F.col(key))
    model = (df.withColumn("_r", F.row_number().over(w_model)).where(F.col("_r") <= top)
             .select(*by, "_r", (gain / F.log2(F.col("_r") + 1)).alias("_g")))
    ideal = (df.withColumn("_r", F.row_number().over(w_ideal)).where(F.col("_r") <= top)
             .select(*by, "_r", (gain / F.log2(F.col("_r") + 1)).alias("_g")))
    groups = df.select(*by).distinct()
    kdf = df.sparkSession.createDataFrame([(int(k),) for k in ks], "k int")
    grid = groups.crossJoin(F.broadcast(kdf))

    def total(part: DataFrame, name: str) -> DataFrame:
        return (grid.join(part, by).where(F.col("_r") <= F.col("k")).groupBy(*by, "k")
                .agg(F.sum("_g").alias(name)))
    out = grid.join(total(model, "dcg"), [*by, "k"], "left").join(total(ideal, "idcg"), [*by, "k"], "left")
    out = (out.withColumn("dcg", F.coalesce("dcg", F.lit(0.0))).withColumn("idcg", F.coalesce("idcg", F.lit(0.0))))
    return out.withColumn("ndcg", F.when(F.col("idcg") != 0, F.col("dcg") / F.col("idcg")))


def kendall_tau_b(df: DataFrame, by: Sequence[str], x: str, y: str, levels: Sequence) -> DataFrame:
    """Kendall's tau-b of ``x`` against a ``y`` with a few known ``levels``, per group.

    For every row, the rows below and above it in ``x`` are counted per ``y`` level with running
    window counts, which gives each row's concordant minus discordant pairs; no pair is ever
    materialised, so the work is linear in rows times levels.
    """
    by = list(by)
    part = Window.partitionBy(*by)
    upto = part.orderBy(F.col(x)).rangeBetween(Window.unboundedPreceding, 0)
    same_x = Window.partitionBy(*by, x)
    s: Column = F.lit(0.0)
    d = df.select(*by, F.col(x).cast("double").alias(x), F.col(y).alias(y))
    for i, lv in enumerate(levels):
        is_l = F.when(F.col(y) == F.lit(lv), 1).otherwise(0)
        d = (d.withColumn(f"_le{i}", F.sum(is_l).over(upto))
             .withColumn(f"_eq{i}", F.sum(is_l).over(same_x))
             .withColumn(f"_t{i}", F.sum(is_l).over(part)))
        less = F.col(f"_le{i}") - F.col(f"_eq{i}")
        greater = F.col(f"_t{i}") - F.col(f"_le{i}")
        s = s + F.signum(F.col(y) - F.lit(lv)) * (less - greater)
    d = d.withColumn("_s", s).withColumn("_tx", F.count(F.lit(1)).over(same_x))
    d = d.withColumn("_ty", F.count(F.lit(1)).over(Window.partitionBy(*by, y)))
    agg = d.groupBy(*by).agg(F.sum("_s").alias("_S2"), F.count(F.lit(1)).alias("_n"),
                             F.sum(F.col("_tx") - 1).alias("_tx2"), F.sum(F.col("_ty") - 1).alias("_ty2"))
    n0 = F.col("_n") * (F.col("_n") - 1) / 2
    n1, n2 = F.col("_tx2") / 2, F.col("_ty2") / 2
    den = F.sqrt((n0 - n1) * (n0 - n2))
    return agg.select(*by, F.when(den > 0, (F.col("_S2") / 2) / den).alias("kendall_tau_b"))


def average_rank(df: DataFrame, by: Sequence[str], value: str, name: str) -> DataFrame:
    """Mid-rank of ``value`` within each group (ties share the mean of their positions).

    Without groups the ranks come from running counts over the distinct values in one global
    order (range-partitioned, see :func:`global_running_sum`), not from a single-task window.
    """
    by = list(by)
    if not by:
        counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("_eq"))
        cum = global_running_sum(counts, [F.col(value).asc_nulls_first()], ["_eq"], prefix="_le")
        ranks = cum.select(F.col(value).alias("_v"), (F.col("_le_eq") - (F.col("_eq") - 1) / 2.0).alias(name))
        return df.join(ranks, F.col(value).eqNullSafe(F.col("_v")), "left").drop("_v")
    w = (Window.partitionBy(*by) if by else Window.partitionBy(F.lit(1))).orderBy(F.col(value))
    upto = w.rangeBetween(Window.unboundedPreceding, 0)
    same = Window.partitionBy(*by, value)
    le = F.count(F.lit(1)).over(upto)
    eq = F.count(F.lit(1)).over(same)
    return df.withColumn(name, le - (eq - 1) / 2.0)


def global_row_number(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Exact row numbers 1..n in one global order without moving every row into one task.

    ``orderBy`` range-partitions and sorts the rows; each row records its partition and a
    monotonically increasing id (consecutive within a partition). The sorted rows are
    checkpointed so those values are fixed, partition sizes are counted (one row per partition)
    and turned into offsets, and each row's number is its partition offset plus its position in
    the partition. ``order`` must be a total order (end it with a key) for a deterministic result.
    """
    work_dir(df.sparkSession)
    s = (df.orderBy(*order).withColumn("_pid", F.spark_partition_id())
         .withColumn("_mid", F.monotonically_increasing_id()).checkpoint())
    counts = s.groupBy("_pid").agg(F.count(F.lit(1)).alias("_c"), F.min("_mid").alias("_m0"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_c").over(before), F.lit(0)))
    return (s.join(F.broadcast(offsets.select("_pid", "_off", "_m0")), "_pid")
            .withColumn(name, (F.col("_off") + F.col("_mid") - F.col("_m0") + 1).cast("int"))
            .drop("_pid", "_mid", "_off", "_m0"))


def global_running_sum(df: DataFrame, order: Sequence[Column], values: Sequence[str], prefix: str = "cum_") -> DataFrame:
    """Running sums of ``values`` in one global order (inclusive), without a single-task window.

    Like :func:`global_row_number`: a range-partitioned sort, a checkpoint, running sums within
    each partition and per-partition totals turned into offsets. ``order`` must be total.
    """
    work_dir(df.sparkSession)
    s = (df.orderBy(*order).withColumn("_pid", F.spark_partition_id())
         .withColumn("_mid", F.monotonically_increasing_id()).checkpoint())
    within = Window.partitionBy("_pid").orderBy("_mid").rowsBetween(Window.unboundedPreceding, 0)
    totals = s.groupBy("_pid").agg(*[F.sum(v).alias(f"_t_{v}") for v in values])
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_pid", *[F.coalesce(F.sum(f"_t_{v}").over(before), F.lit(0)).alias(f"_o_{v}")
                                      for v in values])
    out = s.join(F.broadcast(offsets), "_pid")
    for v in values:
        out = out.withColumn(f"{prefix}{v}", F.col(f"_o_{v}") + F.sum(v).over(within))
    return out.drop("_pid", "_mid", *[f"_o_{v}" for v in values])
