"""Mix document sources to target weights by cutting a random order at each source's word budget.

Every document gets a random key from a hash of its id and text. Within a source the keys define a
random order, and a source's budget is met by the documents that come first in it. The order is
never materialised for a whole source: word counts are summed per key range, prefix sums over the
ranges tell which range holds the cut, and only that range is sorted to find the exact cut key.
A source whose budget exceeds its size is repeated: whole epochs first, then the cut for the rest.

Null or empty texts count zero words and are never taken; a null source is a source of its own
(the last one); rows that repeat exactly share a key and, at the cut, share what is left of the
budget. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import work_dir

WORD = r"[^\x20\x09-\x0D]+"
KEY_RANGES_BITS = 12
BROADCAST_SOURCES = 100_000


def word_count(text: Column) -> Column:
    """Number of words, a word being a run of characters other than ASCII white space."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")


def _mix_key(id_col: str, text_col: str, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col))


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, max_epochs: float) -> DataFrame:
    """Add each source's ``target`` to a table of (source, source_size).

    Targets are proportional to the weights, which repeat over the sources in code-point order with
    null last, and add up to ``share`` of all words; no target exceeds ``max_epochs`` times its
    source. With caps c and weights w the targets are min(c, w * level). The level follows from the
    sources in order of c / w: filling the first k to their caps leaves the rest a common level,
    and the largest of these levels is the one that spends the whole budget.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    pick = (F.row_number().over(by_name) - 1) % len(weights)
    weighted = sizes.select("source", "source_size", F.get(F.array(*[F.lit(float(w)) for w in weights]), pick).alias("w"),
                            (F.col("source_size") * F.lit(float(max_epochs))).alias("cap"))
    order = Window.orderBy(F.col("cap") / F.col("w"), F.col("source").asc_nulls_last())
    filled = F.coalesce(F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("w").over(order.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    levels = (weighted.withColumn("words", F.sum("source_size").over(everything) * F.lit(float(share)))
              .withColumn("level", (F.col("words") - filled) / open_weight))
    return levels.select("source", "source_size",
                         F.least("cap", F.col("w") * F.max("level").over(everything)).alias("target"))


def mix_cuts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
             weights: Sequence[float] = (5, 2, 1), share: float = 1.5, max_epochs: float = 2.0,
             seed: int = 17) -> DataFrame:
    """One row per source: its size and target, whole epochs, and the key at which the last epoch is cut.

    ``cut_words`` is what each document with exactly the cut key still gives.
    """
    sized = docs.select(F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"),
                        _mix_key(id_col, text_col, seed).alias("key"))
    key_range = F.shiftright("key", 64 - KEY_RANGES_BITS)
    work_dir(docs.sparkSession)
    ranges = (sized.groupBy("source", key_range.alias("key_range")).agg(F.sum("size").alias("words"))).checkpoint()
    targets = source_targets(ranges.groupBy("source").agg(F.sum("words").alias("source_size")),
                             weights, share, max_epochs)
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.greatest("source_size", F.lit(1)))).otherwise(0)
    targets = (targets.withColumn("epochs", epochs.cast("long"))
               .withColumn("rest", budget - F.col("epochs") * F.col("source_size")).checkpoint())

    before = Window.partitionBy("source").orderBy("key_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.withColumn("start", F.coalesce(F.sum("words").over(before), F.lit(0)))
    same = F.col("t.source").eqNullSafe(F.col("r.source"))
    holding = (starts.alias("r").join(targets.alias("t"), same)
               .filter((F.col("rest") >= F.col("start")) & (F.col("rest") < F.col("start") + F.col("words")))
               .select("r.source", "r.key_range", "start", "rest"))
    inside = (sized.withColumn("key_range", key_range).alias("d")
              .join(_small(holding).alias("h"), F.col("d.source").eqNullSafe(F.col("h.source"))
                    & (F.col("d.key_range") == F.col("h.key_range")))
              .groupBy("d.source", "key", "start", "rest").agg(F.sum("size").alias("words"), F.count("*").alias("ties")))
    upto = Window.partitionBy("source").orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
    cuts = (inside.withColumn("start", F.col("start") + F.coalesce(F.sum("words").over(upto), F.lit(0)))
            .filter((F.col("rest") >= F.col("start")) & (F.col("rest") < F.col("start") + F.col("words")))
            .select("source", F.col("key").alias("cut_key"),
                    F.floor((F.col("rest") - F.col("start")) / F.col("ties")).alias("cut_words")))
    return (targets.alias("t").join(cuts.alias("c"), F.col("t.source").eqNullSafe(F.col("c.source")), "left")
            .select("t.source", "source_size", "target", "epochs", "cut_key", "cut_words").checkpoint())


def _small(per_source: DataFrame) -> DataFrame:
    """Broadcast a table of one row per source while the sources are few; else leave the join to Spark."""
    stored = per_source.checkpoint()
    return F.broadcast(stored) if stored.count() <= BROADCAST_SOURCES else stored


def _taken(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
           weights: Sequence[float] = (5, 2, 1), share: float = 1.5, max_epochs: float = 2.0, seed: int = 17) -> DataFrame:
    """Columns row, a struct of the document's own columns, and mix."""
    cuts = _small(mix_cuts(docs, id_col, text_col, source_col, weights, share, max_epochs, seed))
    cuts = cuts.select(F.struct(*cuts.columns).alias("cut"))
    sized = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(source_col).alias("own_source"),
                        word_count(F.col(text_col)).alias("size"), _mix_key(id_col, text_col, seed).alias("key"))
    last = (F.when(F.col("key") < F.col("cut.cut_key"), F.col("size"))
            .when(F.col("key") == F.col("cut.cut_key"), F.least("size", "cut.cut_words")).otherwise(0))
    mix = F.struct("size", "cut.source_size", "cut.target", (F.col("size") * F.col("cut.epochs") + last).alias("taken"))
    return sized.join(cuts, F.col("own_source").eqNullSafe(F.col("cut.source"))).select("row", mix.alias("mix"))


def with_taken_words(docs: DataFrame, **options) -> DataFrame:
    """The documents plus ``mix``: a struct of size, source_size, target and the words taken, repeats counted.

    Only the document at a source's cut is taken in part, so a source's taken words equal its
    rounded target (but for rows that repeat exactly at the cut). A column ``mix`` of the input is replaced.
    Options are those of :func:`mix_cuts`.
    """
    return _taken(docs, **options).select(*[F.col("row").getField(c).alias(c) for c in docs.columns if c.lower() != "mix"], "mix")


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus itself, in the columns of ``docs``: each document as often as the mix takes it.

    Texts stay whole: the document at a cut is repeated once more if at least half of it fits.
    """
    copies = F.when(F.col("mix.size") > 0, F.round(F.col("mix.taken") / F.greatest("mix.size", F.lit(1)))).otherwise(0)
    taken = _taken(docs, **options).select("row", copies.cast("int").alias("copies")).filter("copies > 0")
    repeated = taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return repeated.select(*[F.col("row").getField(c).alias(c) for c in docs.columns])


def mixed_word_budget(spark, data_dir: str) -> DataFrame:
    """How many words the mix takes from every document of a landed corpus."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return with_taken_words(docs).select("doc_id", "mix.*")
