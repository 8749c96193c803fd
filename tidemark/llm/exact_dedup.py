"""Find documents with equal text by Grace hashing.

Texts are equal if they are identical once every run of ASCII white space is one space. They are
dealt into buckets by a hash, and each bucket is small enough for a hash table in memory that
compares complete texts (Python's dict, which uses open addressing). Buckets that turn out too large
are spilled and dealt again by another hash, until every bucket fits or holds a single text.

Each task first puts its own rows through such a table, so only one row per text, batch and task is
spilled. A text that a third of all documents share therefore costs no more than the others. What
stands for several documents carries their ids; these never move with the text.

Null texts count as empty, and empty texts equal each other. Of equal texts the row with the
smallest id stays, rows without an id last; of rows that repeat that id exactly one stays. An empty
table gives an empty result. Other columns may have any name.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.session import run_dir, work_dir

BUCKET_BYTES = 4 << 20      # text that one hash table holds
MATCHES = "record long, keeper long, keep_id long, group_size long"


def normalised(text: bytes | None) -> bytes:
    """The text with every run of ASCII white space as one space."""
    text = text or b""
    words = b" ".join(text.split())
    if not words:
        return text and b" "
    return b" " * text[:1].isspace() + words + b" " * text[-1:].isspace()


def _collapse(schema: pa.Schema):
    """One record per distinct text of a batch, with the ids of all rows that have it."""
    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        record = TaskContext.get().partitionId() << 32
        for batch in batches:
            rows: dict[bytes, list[int]] = {}
            for i, text in enumerate(batch.column("text")):
                rows.setdefault(normalised(text.as_py()), []).append(i)
            ids = batch.column("doc_id").to_pylist()
            groups = [sorted(g, key=lambda i: (ids[i] is None, ids[i])) if len(g) > 1 else g for g in rows.values()]
            first = pa.array([g[0] for g in groups], pa.int64())
            columns = [range(record, record + len(rows)), [xxhash.xxh3_64_intdigest(t) >> 1 for t in rows], [len(t) for t in rows],
                       [hashlib.sha256(t).hexdigest() for t in rows], [[ids[i] for i in g] for g in groups]]
            record += len(rows)
            yield pa.record_batch([*(pa.array(c, f.type) for c, f in zip(columns, schema)),
                                   batch.column("text").take(first), batch.column("row").take(first)],
                                  names=["record", "hash", "size", "sha256", "ids", "text", "row"])

    return collapse


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Match the records of each bucket, which come one bucket after the other, by complete texts."""
    def matches(table: dict[bytes, list[tuple]]) -> pa.RecordBatch:
        rows = []
        for group in table.values():
            _, keep_id, keeper = min((i is None, i, r) for r, i, _ in group)
            rows += [(r, keeper, keep_id, sum(n for *_, n in group)) for r, *_ in group]
        return pa.record_batch([pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [[]] * 4)],
                               names=["record", "keeper", "keep_id", "group_size"])

    bucket, table = None, {}
    for batch in batches:
        for at, record, keep_id, n, text in zip(*(batch.column(c) for c in ("bucket", "record", "least", "n", "text"))):
            if bucket != (at := at.as_py()):
                yield matches(table)
                bucket, table = at, {}
            table.setdefault(normalised(text.as_py()), []).append((record.as_py(), keep_id.as_py(), n.as_py()))
    yield matches(table)


def _matched(docs: DataFrame, id_col: str, text_col: str, row: F.Column, bucket_bytes: int) -> tuple[DataFrame, DataFrame]:
    """The spilled records, and for each the record that stays, its id and the size of the group."""
    spark = docs.sparkSession
    work_dir(spark)
    folder = run_dir(spark, "equal-texts")
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"), row.alias("row"))
    keys = pa.schema([("record", pa.int64()), ("hash", pa.int64()), ("size", pa.int64()), ("sha256", pa.string()), ("ids", pa.list_(pa.int64()))])
    types = T._parse_datatype_string("record long, hash long, size long, sha256 string, ids array<long>")
    rows.mapInArrow(_collapse(keys), T.StructType([*types, *rows.schema[1:]])).write.parquet(f"{folder}/0")
    records = left = spark.read.parquet(f"{folder}/0")
    level, matches = 0, []
    while True:
        # a text's copies take one place in the table
        texts = left.groupBy("hash").agg(F.max("size").alias("size"))
        total = texts.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
        bucket = F.pmod(F.xxhash64(F.lit(level), "hash"), F.lit(1 + 4 * total // bucket_bytes))
        large = (texts.groupBy(bucket.alias("bucket")).agg(F.sum("size").alias("size"), F.count("*").alias("texts"))
                 .filter((F.col("size") > bucket_bytes) & (F.col("texts") > 1)).select("bucket").checkpoint())
        dealt, over = left.withColumn("bucket", bucket), not large.isEmpty()
        fitting = dealt.join(large, "bucket", "left_anti") if over else dealt
        matches.append(fitting.select("bucket", "record", F.element_at("ids", 1).alias("least"), F.size("ids").cast("long").alias("n"), "text")
                       .repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_compare, MATCHES))
        if not over:
            break
        level += 1
        dealt.join(large, "bucket", "left_semi").drop("bucket").write.parquet(f"{folder}/{level}")
        left = spark.read.parquet(f"{folder}/{level}")
    found = matches[0]
    for more in matches[1:]:
        found = found.unionByName(more)
    return records, found


def equal_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Per row of ``docs``: doc_id, keep_id (id of the row that stays), group_size, kept and text_sha256."""
    records, matches = _matched(docs, id_col, text_col, F.struct(F.lit(0).alias("none")), bucket_bytes)
    rows = records.select("record", "sha256", F.posexplode("ids").alias("place", "doc_id"))
    return (rows.join(matches, "record")
            .select("doc_id", "keep_id", "group_size", ((F.col("record") == F.col("keeper")) & (F.col("place") == 0)).alias("kept"),
                    F.col("sha256").alias("text_sha256")))


def drop_equal_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """The rows of ``docs`` that stay, one for each distinct text, unchanged."""
    others = [c for c in docs.columns if c != text_col]
    records, matches = _matched(docs, id_col, text_col, F.struct(*(docs[c] for c in others)), bucket_bytes)
    stay = records.join(matches.filter("record = keeper"), "record", "left_semi")
    kind = docs.schema[text_col].dataType
    return stay.select(*(F.col("text").cast(kind).alias(c) if c == text_col else F.col("row").getField(c).alias(c) for c in docs.columns))


def documents_by_equal_text(spark, data_dir: str) -> DataFrame:
    """Which documents of a landed corpus have equal text, and which of them stay."""
    return equal_texts(spark.read.parquet(f"{data_dir}/documents.parquet"))
