"""Find passages of a fixed length that occur more than once in a corpus, without comparing all texts.

Every window (``length`` consecutive bytes or words) is filed under its anchor, the smallest hash
among the grams inside it. Equal windows have equal anchors, wherever they stand. Neighbouring
windows mostly share their anchor, so a text gives one row per run of windows, about two per window
length. Runs whose anchor occurs nowhere else are dropped. Runs with the same anchor and content
form one class, so a passage that a million documents share costs one comparison. What is left are
anchors with several contents; :func:`run_contents` fetches one content per class for those and
deals them into shards of bounded size, in which the exact comparison takes place.

An anchor with more distinct contents than one task should hold is split over parts. Each part then
also hands on its distinct windows, packed by digest, and :func:`merged_windows` finds by binary
search those that several parts have.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.hashing import byte_values, mixed, span_hashes, window_hashes, word_hashes
from tidemark.session import work_dir

SHARD_BYTES = 1 << 20
WIDE_BYTES = 1 << 22
NO_ID = -(1 << 63)
PLACE = ["doc", "copy", "first"]


class Unit(NamedTuple):
    """What a window is made of."""

    name: str
    length: int                                   # units in a window
    gram: int                                     # units in an anchor gram
    values: Callable[[bytes], np.ndarray]         # one hash per unit
    split: Callable[[bytes], bytes | list[bytes]]
    join: Callable[[list], bytes]


def byte_unit(length: int) -> Unit:
    return Unit("bytes", length, 16, byte_values, bytes, b"".join)


def word_unit(length: int) -> Unit:
    return Unit("words", length, 4, word_hashes, bytes.split, b" ".join)


def anchored_runs(values: np.ndarray, unit: Unit) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: anchor, content hash, first and last window, and whether
    the anchor gram occurs at several places in the run, so that windows may repeat inside it."""
    if len(values) < unit.length:
        return (np.empty(0, np.uint64),) * 2 + (np.empty(0, np.int64),) * 2 + (np.empty(0, bool),)
    grams = window_hashes(values, unit.gram)
    # a gram's place in the low half makes the leftmost of equal grams the smallest
    least = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    size, wanted = 1, unit.length - unit.gram + 1
    while size < wanted:
        step = min(size, wanted - size)
        least = np.minimum(least[:-step], least[step:])
        size += step
    place = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    anchors = grams[place]
    first = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]]))
    last = np.append(first[1:], len(anchors)) - 1
    return anchors[first], span_hashes(values, first, last + unit.length), first, last, place[first] != place[last]


def keyed_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Columns doc (the id, or the smallest number for null), copy (hash of the text) and text."""
    text = F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))
    return docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("doc"), F.xxhash64(text).alias("copy"),
                       text.alias("text"))


def _list_runs(unit: Unit):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [anchored_runs(unit.values(t.as_py()), unit) for t in batch.column("text")]
            sizes = [len(f[0]) for f in found]
            columns = [np.repeat(batch.column(c).to_numpy(), sizes) for c in ("doc", "copy")]
            columns += [np.concatenate(c) for c in zip(*found)] if found else [np.empty(0)] * 5
            kinds = (np.int64,) * 4 + (np.int32,) * 2 + (bool,)
            yield pa.record_batch([pa.array(c.view(k) if c.dtype == np.uint64 else c.astype(k)) for c, k in zip(columns, kinds)],
                                  names=["doc", "copy", "anchor", "body", "first", "last", "inner"])

    return run


def repeated_runs(texts: DataFrame, unit: Unit) -> DataFrame:
    """The runs whose anchor occurs more than once; ``compare`` marks anchors with several contents.

    Each row also has ``n``, how often its content occurs under its anchor, and ``origin``, the
    first place (doc, copy, first) where it does.
    """
    work_dir(texts.sparkSession)
    runs = texts.mapInArrow(_list_runs(unit), "doc long, copy long, anchor long, body long, first int, last int, inner boolean")
    # a run that may repeat inside itself counts as two contents
    low = F.when(F.col("inner"), F.lit(NO_ID)).otherwise(F.col("body"))
    anchors = (runs.groupBy("anchor").agg(F.count("*").alias("n"), F.min(low).alias("low"), F.max("body").alias("high"))
               .filter("n > 1 or low < high").select("anchor", F.expr("low < high").alias("compare")))
    shared = runs.drop("inner").join(anchors, "anchor").checkpoint()
    classes = shared.groupBy("anchor", "body").agg(F.count("*").alias("n"), F.min(F.struct(*PLACE)).alias("origin"))
    return shared.join(classes, ["anchor", "body"]).checkpoint()


def _fetch(unit: Unit):
    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, copy, text, wanted in zip(*(batch.column(c).to_pylist() for c in ("doc", "copy", "text", "wanted"))):
                parts = unit.split(text)
                for w in wanted:
                    piece = parts[w["first"]:w["last"] + unit.length]
                    rows.append({"doc": doc, "copy": copy, **w, "content": piece if isinstance(piece, bytes) else unit.join(piece)})
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema(
                [("doc", pa.int64()), ("copy", pa.int64()), ("first", pa.int32()), ("last", pa.int32()), ("shard", pa.int64()),
                 ("part", pa.int64()), ("parts", pa.int64()), ("content", pa.binary())]))

    return fetch


def run_contents(texts: DataFrame, runs: DataFrame, unit: Unit) -> DataFrame:
    """One content per class of the runs to compare, with the shard and part it is compared in."""
    sample = runs.filter("compare").filter(F.struct(*PLACE) == F.col("origin")).dropDuplicates(["anchor", "body"])
    units = F.col("last") - F.col("first") + unit.length
    size = units * (1 if unit.name == "bytes" else 6)
    total = sample.agg(F.coalesce(F.sum(size), F.lit(0))).first()[0]
    parts = (sample.groupBy("anchor").agg((F.floor(F.sum(size) / WIDE_BYTES) + 1).alias("parts")).filter("parts > 1"))
    placed = (sample.join(parts, "anchor", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
              .withColumn("part", F.when(F.col("parts") > 1, F.xxhash64("anchor", F.pmod("body", "parts"))).otherwise(0)))
    wanted = placed.groupBy("doc", "copy").agg(F.collect_list(F.struct(
        "first", "last", F.pmod("anchor", F.lit(1 + total // SHARD_BYTES)).alias("shard"), "part", "parts")).alias("wanted"))
    # rows that repeat exactly would fetch a content twice; one shuffle serves this and the comparison
    return (texts.join(wanted, ["doc", "copy"]).mapInArrow(
        _fetch(unit), "doc long, copy long, first int, last int, shard long, part long, parts long, content binary")
        .repartition("shard", "part").dropDuplicates(["shard", "part", *PLACE]))


def ranges(places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last of each run of consecutive numbers in a sorted array."""
    breaks = np.flatnonzero(np.diff(places) > 1)
    return places[np.concatenate([[0], breaks + 1]).astype(int)[:len(places)]], places[np.append(breaks, len(places) - 1)[:len(places)]]


def covered(length: int, spans: list[dict] | None, unit: Unit) -> np.ndarray:
    """Mask of the units covered by windows first..last of each span."""
    change = np.zeros(length + 1, np.int64)
    for span in spans or ():
        change[span["first"]] += 1
        change[span["last"] + unit.length] -= 1
    return np.cumsum(change[:-1]) > 0


def join_spans(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Every text with ``spans``, the array of its (first, last) window ranges, or null."""
    by_text = spans.groupBy("doc", "copy").agg(F.collect_set(F.struct("first", "last")).alias("spans"))
    return texts.join(by_text, ["doc", "copy"], "left")


MARKS = pa.schema([("doc", pa.int64()), ("copy", pa.int64()), ("first", pa.int32()), ("last", pa.int32()),
                   ("shard", pa.int64()), ("bucket", pa.int64()), ("windows", pa.binary())])
MARKS_SQL = "doc long, copy long, first int, last int, shard long, bucket long, windows binary"
_WINDOW = np.dtype([("digest", "S16"), ("doc", "i8"), ("copy", "i8"), ("first", "i4"), ("several", "?")])


def marks(spans: list[tuple], packed: list[tuple] = ()) -> pa.Table:
    """Ranges of repeated windows (doc, copy, first, last) and packed windows (shard, bucket, windows) in one table."""
    rows = [(*s, None, None, None) for s in spans] + [(None,) * 4 + p for p in packed]
    return pa.table([pa.array(c, f.type) for c, f in zip(zip(*rows), MARKS)], schema=MARKS) if rows else MARKS.empty_table()


def packed_windows(rows: list[dict], unit: Unit) -> list[tuple]:
    """The distinct windows of one part of an anchor, each with its first place, dealt into as many buckets as there are parts."""
    wide = [r for r in rows if r["parts"] > 1]
    if not wide:
        return []
    found = []
    for row in wide:
        values = unit.values(row["content"])
        lanes = [window_hashes(v, unit.length).astype(">u8") for v in (values, mixed(values))]
        windows = np.empty(len(lanes[0]), _WINDOW)
        windows["digest"] = np.column_stack(lanes).view("S16")[:, 0]
        windows["doc"], windows["copy"], windows["first"] = row["doc"], row["copy"], row["first"] + np.arange(len(windows))
        found.append(windows)
    windows = np.sort(np.concatenate(found), order=["digest", *PLACE])
    new = np.append(True, windows["digest"][1:] != windows["digest"][:-1])
    windows["several"] = ~np.append(new[1:], True)
    windows, parts = windows[new], max(r["parts"] for r in wide)
    bucket = np.frombuffer(windows["digest"].tobytes(), ">u8")[::2] % np.uint64(parts)
    return [(wide[0]["shard"], b, windows[bucket == b].tobytes()) for b in range(parts)]


def merged_windows(later_only: bool):
    """Among the packed windows of all parts, those that several parts have: all single ones, or all but the first."""
    def merge(table: pa.Table) -> pa.Table:
        windows = np.sort(np.frombuffer(b"".join(table["windows"].to_pylist()), _WINDOW), order=["digest", *PLACE])
        low, high = (np.searchsorted(windows["digest"], windows["digest"], side) for side in ("left", "right"))
        # places of a window that its own part has several times are known from there
        wanted = windows[np.arange(len(windows)) > low if later_only else (high - low > 1) & ~windows["several"]]
        return marks([(w["doc"], w["copy"], w["first"], w["first"]) for w in wanted])

    return merge


def compared_spans(contents: DataFrame, compare: Callable[[pa.Table], pa.Table], later_only: bool) -> DataFrame:
    """Ranges (doc, copy, first, last) of the windows that repeat within the contents, compared shard by shard."""
    compared = contents.groupBy("shard", "part").applyInArrow(compare, MARKS_SQL).checkpoint()
    across = compared.filter("windows is not null").groupBy("shard", "bucket").applyInArrow(merged_windows(later_only), MARKS_SQL)
    return compared.filter("windows is null").unionByName(across).select("doc", "copy", "first", "last")
