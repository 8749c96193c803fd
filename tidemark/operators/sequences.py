"""Previous values along a key's ordered sequence without one task per key.

A window partitioned by the key gathers every row of a key in one task, which breaks when one key
(one club in every league) holds a large share of the rows. Here rows are range-partitioned and
sorted on (key, order), so a hot key spans several partitions. Within each partition a window by
(partition, key) sees a bounded slice; what a slice needs from earlier slices of the same key --
the last row and the last n non-null values -- comes from a small per-slice summary carried
forward with a window over slices (at most one slice per partition).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import work_dir


def _last_n(arr: Column, n: int) -> Column:
    return F.slice(arr, F.greatest(F.size(arr) - n + 1, F.lit(1)), n)


def sequence_context(df: DataFrame, key: str, order: Sequence[str], lags: Sequence[str] = (),
                     tails: Sequence[str] = (), n: int = 5, partitions: int | None = None) -> DataFrame:
    """Add ``prev_<c>`` (value of the previous row of the same key) for each column in ``lags`` and
    ``tail_<c>`` (array of the last ``n`` non-null values of ``c`` in earlier rows of the key, oldest
    first) for each column in ``tails``. ``order`` must order the rows of a key totally."""
    spark = df.sparkSession
    work_dir(spark)
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    s = (df.repartitionByRange(parts, F.col(key), *[F.col(o) for o in order])
         .sortWithinPartitions(key, *order)
         .withColumn("_pid", F.spark_partition_id())
         .withColumn("_mid", F.monotonically_increasing_id())
         .checkpoint())
    w = Window.partitionBy("_pid", key).orderBy("_mid")
    upto = w.rowsBetween(Window.unboundedPreceding, -1)
    out = s
    summary_aggs = []
    if lags:
        last_row = F.struct(*[F.col(c).alias(c) for c in lags])
        summary_aggs.append(F.max_by(last_row, F.col("_mid")).alias("_last_row"))
        for c in lags:
            out = out.withColumn(f"_in_{c}", F.lag(c).over(w))
    for c in tails:
        nn = s.where(F.col(c).isNotNull()).withColumn(
            f"_t_{c}", F.collect_list(c).over(w.rowsBetween(-(n - 1), 0))).select("_mid", f"_t_{c}")
        out = out.join(nn, "_mid", "left").withColumn(f"_in_t_{c}", F.last(f"_t_{c}", ignorenulls=True).over(upto))
        summary_aggs.append(F.max_by(F.col(f"_t_{c}"), F.when(F.col(f"_t_{c}").isNotNull(), F.col("_mid")))
                            .alias(f"_tail_{c}"))
    summary = out.groupBy("_pid", key).agg(*summary_aggs)
    prior = Window.partitionBy(key).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    carry_cols = []
    if lags:
        carry_cols.append(F.last("_last_row", ignorenulls=True).over(prior).alias("_carry_row"))
    for c in tails:
        carry_cols.append(_last_n(F.flatten(F.collect_list(F.coalesce(f"_tail_{c}", F.array().cast(
            f"array<{df.schema[c].dataType.simpleString()}>"))).over(prior)), n).alias(f"_carry_{c}"))
    carry = summary.select("_pid", key, *carry_cols)
    out = out.join(carry, ["_pid", key], "left")
    for c in lags:
        out = out.withColumn(f"prev_{c}", F.when(F.col(f"_in_{c}").isNotNull() | (F.row_number().over(w) > 1),
                                                 F.col(f"_in_{c}")).otherwise(F.col(f"_carry_row.{c}")))
    for c in tails:
        empty = F.array().cast(f"array<{df.schema[c].dataType.simpleString()}>")
        both = F.concat(F.coalesce(F.col(f"_carry_{c}"), empty), F.coalesce(F.col(f"_in_t_{c}"), empty))
        out = out.withColumn(f"tail_{c}", _last_n(both, n))
    drop = [c for c in out.columns if c.startswith("_")]
    return out.drop(*drop)
