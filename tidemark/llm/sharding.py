"""Spread documents over shards of near-equal bytes by range partitioning on sampled splitters.

The sort key of a document joins a hash of its text (high half) with a hash of its id (low half),
so equal texts are neighbours. A size-weighted sample of keys gives splitters at even byte
quantiles; each range between two splitters then goes to the shard in which its middle falls by
exact byte totals. A splitter is moved to the edge of a group of equal texts, which keeps the group
in one range. Only when several splitters fall into one group, so that the group alone would
overfill its range, do they stay where they are and subdivide it by document.

Null texts count no bytes; rows that repeat exactly are spread like any others. An empty table
gives an empty result. Columns of the input with the names of the added columns are replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import work_dir

RANGES_PER_SHARD = 64
DRAWS_PER_RANGE = 4
ROWS_PER_CELL = 1_000_000
TEXT_HALF = -(1 << 32)
LARGEST = (1 << 63) - 1


def _sort_key(id_col: str, text: Column) -> Column:
    return F.xxhash64(text).bitwiseAND(F.lit(TEXT_HALF)).bitwiseOR(F.xxhash64(F.col(id_col)).bitwiseAND(F.lit(~TEXT_HALF)))


def sampled_splitters(keyed: DataFrame, total: int, ranges: int) -> list[int]:
    """Splitters of near-equal byte ranges, from a size-weighted sample of about four draws a range.

    A row of s bytes is drawn s / total * draws times on average, the fraction decided by a hash,
    so reruns draw the same sample. The sample's size depends on ``ranges`` alone.
    """
    draws = ranges * DRAWS_PER_RANGE
    chance = F.pmod(F.xxhash64(F.lit(5), F.col("_key")), F.lit(1 << 20)) / float(1 << 20)
    sample = (keyed.select("_key", F.floor(F.col("_size") * (draws / total) + chance).cast("int").alias("n"))
              .filter("n > 0").collect())
    drawn = sorted(k for row in sample for k in [row["_key"]] * row["n"])
    cuts = sorted(set(drawn[DRAWS_PER_RANGE::DRAWS_PER_RANGE]))
    groups = [k & TEXT_HALF for k in cuts]
    alone = [g not in groups[max(0, i - 1):i] + groups[i + 1:i + 2] for i, g in enumerate(groups)]
    return sorted({g if single else k for k, g, single in zip(cuts, groups, alone)})


def range_of(key: Column, splitters: list[int]) -> Column:
    """Number of splitters at or below the key, by binary search in an array."""
    steps = [1 << b for b in reversed(range(max(1, len(splitters).bit_length())))]
    padded = F.array(*[F.lit(s) for s in splitters + [LARGEST] * (2 * steps[0] - len(splitters))])
    return F.aggregate(F.array(*[F.lit(s) for s in steps]), F.lit(0),
                       lambda low, step: F.when(F.get(padded, low + step - 1) <= key, low + step).otherwise(low))


def shard_documents(docs: DataFrame, shards: int = 16, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents plus size, text_crc32, law ('bytes'), shard, slot and grown_shard (always null).

    ``slot`` numbers the documents of a shard from 0 without gaps, in key order within a range.
    """
    work_dir(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    added = ("size", "text_crc32", "law", "shard", "slot", "grown_shard")
    kept = [c for c in docs.columns if c.lower() not in added]
    keyed = docs.select(F.struct(F.lit(0).alias("none"), *[F.col(f"`{c}`") for c in kept]).alias("_row"), F.col(id_col).alias("_id"),
                        (F.octet_length(text).cast("long") + 1).alias("_size"), _sort_key(id_col, text).alias("_key"),
                        F.crc32(text.cast("binary")).alias("_crc"))
    total, rows = keyed.agg(F.sum("_size"), F.count("*")).first()
    splitters = sampled_splitters(keyed, total, shards * RANGES_PER_SHARD) if rows else []
    # a range is sorted in cells, so that no task sorts more than about a million rows at any scale
    cells = 1 + rows // (shards * RANGES_PER_SHARD * ROWS_PER_CELL)
    placed = keyed.withColumns({"_range": range_of(F.col("_key"), splitters),
                                "_cell": F.pmod(F.xxhash64(F.lit(7), F.col("_id")), F.lit(cells)).cast("int")})

    # at most ranges x cells rows from here to the join
    totals = placed.groupBy("_range", "_cell").agg(F.sum("_size").alias("bytes"), F.count("*").alias("rows"))
    order = Window.orderBy("_range")
    by_range = Window.partitionBy("_range")
    spans = totals.withColumn("range_bytes", F.sum("bytes").over(by_range))
    first = F.row_number().over(by_range.orderBy("_cell")) == 1
    middle = (F.sum(F.when(F.col("first"), F.col("range_bytes")).otherwise(0)).over(order) - F.col("range_bytes") / 2)
    shard = F.least(F.floor(middle * shards / F.lit(total or 1)), F.lit(shards - 1)).cast("int")
    spans = spans.withColumn("first", first).withColumn("_shard", shard)
    before = Window.partitionBy("_shard").orderBy("_range", "_cell").rowsBetween(Window.unboundedPreceding, -1)
    cells_at = spans.select("_range", "_cell", "_shard", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("_offset"))

    within = Window.partitionBy("_range", "_cell").orderBy("_key", "_id")
    return (placed.join(F.broadcast(cells_at) if cells == 1 else cells_at, ["_range", "_cell"])
            .withColumn("_slot", F.col("_offset") + F.row_number().over(within) - 1)
            .select(*[F.col("_row").getField(c).alias(c) for c in kept], F.col("_size").alias("size"),
                    F.col("_crc").alias("text_crc32"), F.lit("bytes").alias("law"),
                    F.col("_shard").alias("shard"), F.col("_slot").cast("long").alias("slot"),
                    F.lit(None).cast("int").alias("grown_shard")))


def document_shards(spark, data_dir: str) -> DataFrame:
    """The shard and slot of every document of a landed corpus."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return shard_documents(docs).drop("text")
