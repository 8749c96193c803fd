"""Find near-duplicate documents by one-permutation MinHash and exact confirmation.

A document is the set of its distinct word shingles. Documents with equal sets form one class, so
groups of copies cost one row from then on. Each class gets a one-permutation sketch (one hash per
shingle, the smallest per bin), whose empty bins borrow from a full bin chosen by a fixed random
order per bin: optimal densification. Bands of bins give buckets. In a bucket, all members pair up
with its most central member only, so pairs grow with the members and not with their square. Central
is who shares buckets with most others: edited copies of a text are more like the text than like
each other. Each pair is confirmed on the full sets.

A star can miss a link between two members that are both unlike its centre. So in buckets whose
members are not all connected yet, the members of different components are compared by a bitmap
each: the bits in which two bitmaps differ are no more than the shingles in which the sets do. That
bound loses no link and takes a few machine instructions, and only pairs that pass it become rows
and are confirmed.

Comparing all members of a crowded bucket, such as pages made from one template, would grow with the
square of their number. Two sets that are alike enough must share one of their rarest shingles, so
members of crowded buckets meet under these instead: template pages share only the common ones.
Groups that are still large are compared in blocks, so no task holds a whole one.

Texts that are null or have no words have an empty set and are linked with nothing. Rows without an
id cannot be named: they are linked with nothing and always kept. Rows that repeat an id with equal
text are copies of each other with equal results. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.hashing import mixed, span_hashes, window_hashes, word_hashes
from tidemark.operators.ranking import global_row_number
from tidemark.session import work_dir

BANDS, ROWS = 24, 4
BINS = BANDS * ROWS
BITMAP_BITS = 1024
BROADCAST_IDS = 1_000_000
BLOCK = 400     # members of a bucket that one task compares with as many others; more make it crowded
# row i: the order in which bin i, when empty, looks for a full bin
_DONORS = np.argsort(np.random.default_rng(3).random((BINS, BINS)), axis=1)
_BAND = np.arange(BANDS, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93)


def shingle_set(text: bytes | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of all word shingles; a shorter text is one shingle; no words, none."""
    hashes = word_hashes((text or b"").lower())
    if 0 < len(hashes) < words:
        return span_hashes(hashes, np.array([0]), np.array([len(hashes)]))
    return np.unique(window_hashes(hashes, words))


def bucket_keys(shingles: np.ndarray) -> np.ndarray:
    """One key per band of the densified one-permutation sketch of a non-empty sorted shingle set."""
    # bins are ranges of the hash, so the first value in each bin is its smallest
    bins = ((shingles >> np.uint64(32)) * np.uint64(BINS) >> np.uint64(32)).astype(np.int64)
    first = np.flatnonzero(np.diff(bins, prepend=-1))
    sketch, full = np.zeros(BINS, np.uint64), np.zeros(BINS, bool)
    sketch[bins[first]], full[bins[first]] = shingles[first], True
    empty = np.flatnonzero(~full)
    donors = _DONORS[empty]
    sketch[empty] = sketch[donors[np.arange(len(empty)), full[donors].argmax(axis=1)]]
    key = _BAND
    for row in sketch.reshape(BANDS, ROWS).T:
        key = mixed(key + row)
    return key


def parity_bitmap(shingles: np.ndarray) -> np.ndarray:
    """Per bit, whether an odd number of shingles falls on it. One shingle more or less flips one bit."""
    counts = np.bincount((shingles % np.uint64(BITMAP_BITS)).astype(np.int64), minlength=BITMAP_BITS)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.int64)


def _sketches(words: int):
    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_a", pa.int64()), ("set_b", pa.int64()),
                        ("buckets", pa.list_(pa.int64())), ("bitmap", pa.list_(pa.int64()))])

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                s = shingle_set(text.as_py(), words)
                # two sums of differently mixed hashes name the set
                names = (int(mixed(s + np.uint64(k)).sum().astype(np.int64)) for k in (1, 2))
                rows.append((len(s), *names, bucket_keys(s).view(np.int64) if len(s) else np.empty(0, np.int64), parity_bitmap(s)))
            columns = [list(c) for c in zip(*rows)] or [[]] * 5
            yield pa.record_batch([batch.column("doc_id"), *(pa.array(c, f.type) for c, f in zip(columns, list(schema)[1:]))],
                                  schema=schema)

    return sketch


def _confirm(words: int, percent: int):
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centre, centre_set = None, None
        for batch in batches:
            linked = []
            for a, b, text_a, text_b in zip(*(batch.column(c) for c in ("a", "b", "text_a", "text_b"))):
                if centre != (a := a.as_py()):
                    centre, centre_set = a, shingle_set(text_a.as_py(), words)
                other = shingle_set(text_b.as_py(), words)
                shared = len(np.intersect1d(centre_set, other, assume_unique=True))
                if 100 * shared >= percent * (len(centre_set) + len(other) - shared):
                    linked.append((a, b.as_py()))
            yield pa.record_batch([pa.array([x[i] for x in linked], pa.int64()) for i in (0, 1)], schema=schema)

    return confirm


def _listed_shingles(words: int):
    schema = pa.schema([("id", pa.int64()), ("shingles", pa.list_(pa.int64()))])

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text.as_py(), words).view(np.int64) for text in batch.column("text")]
            yield pa.record_batch([batch.column("doc_id"), pa.array(sets, pa.list_(pa.int64()))], schema=schema)

    return listed


def _by_rare_shingles(texts: DataFrame, members: DataFrame, words: int, percent: int) -> DataFrame:
    """The members with their rarest shingles as buckets: any two that can be linked share one.

    A set of n shingles shares at least ``percent`` of them with any set that it is linked with. In an
    order that all sets follow, both then have a shared one among their first n - shared + 1. Shingles of
    more than ``BLOCK`` sets come last, the most frequent at the end.
    """
    listed = _texts_of(texts, members.select(F.col("id").alias("doc_id"))).mapInArrow(_listed_shingles(words), "id long, shingles array<long>").checkpoint()
    single = listed.select("id", F.explode("shingles").alias("shingle"))
    frequent = single.groupBy("shingle").agg(F.count("*").alias("sets")).filter(F.col("sets") > BLOCK).checkpoint()
    order = F.struct(F.coalesce("sets", F.lit(0)).alias("sets"), "shingle")
    ranked = single.join(frequent, "shingle", "left").groupBy("id").agg(F.sort_array(F.collect_list(order)).alias("order"))
    first = F.expr(f"slice(order.shingle, 1, size(order) - cast(ceil(size(order) * {percent} / 100) as int) + 1)")
    return ranked.select("id", F.explode(first).alias("bucket")).join(members, "id").select("bucket", "id", "n", "component")


def _across_components(members: DataFrame) -> DataFrame:
    """Members of the buckets that hold several components, with the number of ``members`` there."""
    several = (members.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("members"))
               .filter("low < high").select("bucket", "members"))
    return members.join(several, "bucket")


def _star_pairs(members: DataFrame, percent: int) -> DataFrame:
    """Pairs of each bucket's most central member with all others."""
    centres = members.groupBy("bucket").agg(F.min(F.struct("place", "id", "n")).alias("c"))
    alike = F.least("n", "c.n") * 100 >= F.greatest("n", "c.n") * percent
    return (members.join(centres, "bucket").filter((F.col("id") != F.col("c.id")) & alike)
            .select(F.col("c.id").alias("a"), F.col("id").alias("b")).distinct())


def _rest_pairs(members: DataFrame, percent: int) -> DataFrame:
    """Pairs within buckets, but across components, whose bitmaps leave room for a link."""
    blocks = members.groupBy("bucket").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    placed = members.join(blocks, "bucket").withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
    row = F.struct("id", "n", "component", "bitmap")
    left = placed.select("bucket", F.col("block").alias("i"), F.explode(F.expr("sequence(block, blocks - 1)")).alias("j"), row.alias("l"))
    right = placed.select("bucket", F.explode(F.expr("sequence(0, block)")).alias("i"), F.col("block").alias("j"), row.alias("r"))
    differ = " + ".join(f"bit_count(l.bitmap[{k}] ^ r.bitmap[{k}])" for k in range(BITMAP_BITS // 64))
    # sizes add up to the shared shingles twice and those that differ once
    possible = F.expr(f"""(i < j or l.id < r.id) and l.component != r.component
        and least(l.n, r.n) * 100 >= greatest(l.n, r.n) * {percent}
        and (l.n + r.n - ({differ})) * {100 + percent} >= (l.n + r.n) * {2 * percent}""")
    return (left.join(right, ["bucket", "i", "j"]).filter(possible)
            .select(F.least("l.id", "r.id").alias("a"), F.greatest("l.id", "r.id").alias("b")).distinct())


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                    percent: int = 80) -> DataFrame:
    """Per document: doc_id, n_shingles, component_id (smallest id reachable over links) and kept.

    Two documents are linked if they share ``percent`` of the union of their shingle sets or more.
    ``kept`` marks the document that stands for its component.
    """
    work_dir(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    sketches = texts.mapInArrow(_sketches(words), "doc_id long, n_shingles long, set_a long, set_b long, "
                                "buckets array<long>, bitmap array<long>")
    sketches = sketches.checkpoint()
    sets = ["n_shingles", "set_a", "set_b"]
    usable = sketches.filter("doc_id is not null and n_shingles > 0")
    classes = usable.groupBy(*sets).agg(F.min("doc_id").alias("id"))

    # buckets with a single class hold no pair; sketches of equal sets are equal, so one row speaks for the class
    members = (usable.join(classes, [*sets]).filter("doc_id = id").dropDuplicates(["id"])
               .select(F.explode("buckets").alias("bucket"), "id", F.col("n_shingles").alias("n")))
    shared = members.groupBy("bucket").agg(F.count("*").alias("members")).filter("members > 1")
    members = members.join(shared, "bucket").checkpoint()
    central = members.groupBy("id").agg(F.struct((-F.sum("members")).alias("others"), "id").alias("place"))
    members = members.drop("members").join(central, "id").checkpoint()

    links = _confirmed(texts, _star_pairs(members, percent).checkpoint(), words, percent).checkpoint()
    components = connected_components(links).withColumnRenamed("node", "id").checkpoint()
    members = members.drop("place").join(components, "id", "left").withColumn("component", F.coalesce("component", "id"))
    members = _across_components(members).checkpoint()
    crowded = members.filter(F.col("members") > BLOCK).select("id", "n", "component").distinct().checkpoint()
    if not crowded.isEmpty():
        rare = _across_components(_by_rare_shingles(texts, crowded, words, percent))
        members = members.filter(F.col("members") <= BLOCK).unionByName(rare).checkpoint()
    bitmaps = (usable.select(F.col("doc_id").alias("id"), "bitmap").join(members.select("id").distinct(), "id", "left_semi")
               .dropDuplicates(["id"]))
    rest = _confirmed(texts, _rest_pairs(members.join(bitmaps, "id"), percent).checkpoint(), words, percent)
    components = connected_components(links.unionByName(rest).checkpoint()).checkpoint()

    named = classes.join(components.withColumnRenamed("node", "id"), "id", "left")
    named = named.select(*sets, F.coalesce("component", "id").alias("component_id"))
    own = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return (sketches.drop("buckets", "bitmap").join(named, sets, "left")
            .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), own))
            .select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept")))


def _texts_of(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """One text per id in ``ids``; while these are few, the other texts are not shuffled."""
    known = F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids
    return texts.join(known, "doc_id", "left_semi").dropDuplicates(["doc_id"])


def _confirmed(texts: DataFrame, pairs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs that are linked, judged on the full shingle sets of both texts."""
    ids = pairs.select(F.col("a").alias("doc_id")).unionByName(pairs.select(F.col("b").alias("doc_id"))).distinct()
    needed = _texts_of(texts, ids.checkpoint()).checkpoint()
    return (pairs.join(needed.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
            .join(needed.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
            .select("a", "b", "text_a", "text_b").mapInArrow(_confirm(words, percent), "a long, b long"))


def _ids_by_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Columns row, doc_id and text, in which different texts never share an id.

    One of the texts of an id keeps it, the others get new ids above all others.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(id_col).cast("long").alias("doc_id"),
                       F.col(text_col).alias("text"), F.xxhash64(F.col(text_col)).alias("copy"))
    shared = (rows.filter("doc_id is not null").groupBy("doc_id").agg(F.min("copy").alias("own"), F.max("copy").alias("other"))
              .filter("own < other").select("doc_id", "own").checkpoint())
    if shared.isEmpty():
        return rows.drop("copy")
    others = rows.join(shared, "doc_id").filter("copy != own").select("doc_id", "copy").distinct()
    numbered = global_row_number(others, ["doc_id", "copy"], "number").checkpoint()
    highest = rows.agg(F.max("doc_id")).first()[0]
    return (rows.join(numbered, ["doc_id", "copy"], "left")
            .select("row", F.coalesce(F.lit(highest) + F.col("number"), F.col("doc_id")).alias("doc_id"), "text"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                         percent: int = 80) -> DataFrame:
    """The documents without those that another one stands for; of rows that repeat id and text, one stays.

    Different texts under one id are documents of their own.
    """
    rows = _ids_by_text(docs, id_col, text_col)
    found = near_duplicates(rows, "doc_id", "text", words, percent)
    flags = (found.filter("doc_id is not null").groupBy("doc_id")
             .agg(F.bool_and("kept").alias("kept"), (F.count("*") > 1).alias("repeated"))
             .filter("repeated or not kept")).checkpoint()
    # while the ids to drop are few, the texts stay where they are
    known = F.broadcast(flags) if flags.count() <= BROADCAST_IDS else flags
    stay, repeated = rows.join(known, "doc_id", "left_anti").select("row"), flags.filter("kept")
    if not repeated.isEmpty():
        stay = stay.unionByName(rows.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select("row"))
    return stay.select(*[F.col("row").getField(c).alias(c) for c in docs.columns])


def near_duplicate_documents(spark, data_dir: str) -> DataFrame:
    """Near-duplicate components of a landed corpus on shingles of four words."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), words=4)
