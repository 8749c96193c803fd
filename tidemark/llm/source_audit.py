"""Audit how the sources of a corpus differ in their words, language by language.

Words are found as pointers to their starts in the Arrow text buffer; no word is copied. A slice of
documents at a time, the pointers go through a multikey quicksort: sorted by eight characters, and only runs
that are still tied and not at their end by the next eight. Each run of equal words then gives how
often every source uses the word and in how many documents. Spark adds up the runs of all slices.

A language keeps the words that occur in enough of its documents. Shares of a word are smoothed
counts in parts per billion, in whole numbers throughout, so results are the same at any partitioning.
Sources are compared through sums per pair over blocks of words; no pairs of rows are made.

Null texts, languages and sources count as empty. Rows that repeat are documents of their own. A
source without words still takes part. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import work_dir

SLICE_BYTES = 4 << 20
BILLION = 1_000_000_000
BLOCK = 1 << 20     # shares that are compared at once
# each byte of a word in lower case (A-Z only); 0 where no word goes on
_LETTERS = np.where(np.arange(256) >= 128, np.arange(256), 0).astype(np.uint8)
_LETTERS[ord("a"):ord("z") + 1] = _LETTERS[ord("A"):ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)


def word_pointers(letters: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of each word; ``bounds`` are the starts of the documents, at which words end too."""
    inside = letters > 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    cuts = bounds[(bounds > 0) & (bounds < len(letters))]
    begins[cuts], ends[cuts - 1] = inside[cuts], inside[cuts - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1 - starts


def sort_pointers(letters: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pointers in order of their words, and for each whether its word differs from the one before."""
    padded = np.concatenate([letters, np.zeros(8, np.uint8)])
    windows = np.ndarray(len(letters) + 1, ">u8", padded, strides=(1,))
    order, new = np.arange(len(starts)), np.zeros(len(starts), bool)
    new[:1] = True
    places, run, depth = order.copy(), None, 0
    while len(places):
        pointers = order[places]
        left = np.minimum(lengths[pointers] - depth, 8)
        spare = (8 * (8 - left)).astype(np.uint64)
        keys = windows[starts[pointers] + depth].astype(np.uint64) >> spare << spare
        by_key = np.argsort(keys) if run is None else np.lexsort((keys, run))
        order[places], keys, left = pointers[by_key], keys[by_key], left[by_key]
        differs = np.concatenate([[True], keys[1:] != keys[:-1]])
        # runs keep their places, so a run begins where it did before or where the keys differ
        new[places] |= differs if run is None else differs | np.concatenate([[True], run[1:] != run[:-1]])
        starts_here = new[places]
        tied = left == 8
        tied &= ~(starts_here & np.append(starts_here[1:], True))
        run, places, depth = np.cumsum(starts_here)[tied], places[tied], depth + 8
    return order, new


def _slices(bounds: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of whole documents of about SLICE_BYTES each."""
    first = 0
    while first < len(bounds) - 1:
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + SLICE_BYTES, "right")) - 1)
        yield first, last
        first = last


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per slice of documents: lang, source, word, in how many documents (docs) and how often (n)."""
    for batch in batches:
        sides: dict[tuple[str, str], int] = {}
        side = np.array([sides.setdefault(s, len(sides)) for s in zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist())], np.int64)
        langs, sources = ([s[i] for s in sides] for i in (0, 1))
        text = batch.column("text")
        bounds = np.frombuffer(text.buffers()[1], np.int32)[text.offset:text.offset + len(text) + 1].astype(np.int64) if len(text) else np.zeros(1, int)
        body = np.frombuffer(text.buffers()[2] or b"", np.uint8)
        for first, last in _slices(bounds):
            letters, inner = _LETTERS[body[bounds[first]:bounds[last]]], bounds[first:last + 1] - bounds[first]
            starts, lengths = word_pointers(letters, inner[:-1])
            if not len(starts):
                continue
            order, new = sort_pointers(letters, starts, lengths)
            # documents are numbered by source, so those of one source stand together
            place = np.empty(last - first, np.int64)
            place[np.argsort(side[first:last], kind="stable")] = np.arange(last - first)
            doc = place[np.searchsorted(inner, starts[order], "right") - 1]
            seen, times = np.unique((np.cumsum(new) - 1) * len(place) + doc, return_counts=True)
            word, doc = np.divmod(seen, len(place))
            owner = np.sort(side[first:last])[doc]
            run = np.flatnonzero(np.concatenate([[True], (word[1:] != word[:-1]) | (owner[1:] != owner[:-1])]))
            # the words themselves are cut out of the buffer once per run
            example = order[new][word[run]]
            sizes = lengths[example]
            ends = np.concatenate([[0], np.cumsum(sizes)])
            flat = letters[np.repeat(starts[example] - ends[:-1], sizes) + np.arange(ends[-1])]
            words = pa.Array.from_buffers(pa.string(), len(run), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(flat)])
            owner = pa.array(owner[run])
            yield pa.record_batch([pa.array(langs, pa.string()).take(owner), pa.array(sources, pa.string()).take(owner), words,
                                   pa.array(np.diff(np.append(run, len(word)))), pa.array(np.add.reduceat(times, run))],
                                  names=["lang", "source", "word", "docs", "n"])


def _add_distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum, over the words of each batch, of the absolute difference in share between any two sources."""
    for batch in batches:
        langs, shares = np.array(batch.column("lang").to_pylist(), object), batch.column("shares")
        for lang in dict.fromkeys(langs):
            mine = shares.filter(pa.array(langs == lang))
            table = mine.flatten().to_numpy().reshape(len(mine), -1)
            count, rows = table.shape[1], max(1, BLOCK // table.shape[1])
            total = np.zeros((count, count), np.int64)
            for block in (table[i:i + rows] for i in range(0, len(table), rows)):
                for i in range(count):
                    total[i] += np.abs(block - block[:, i:i + 1]).sum(axis=0)
            one, other = np.nonzero(~np.eye(count, dtype=bool))
            yield pa.record_batch([pa.array([lang] * len(one), pa.string()), pa.array(one), pa.array(other), pa.array(total[one, other])],
                                  names=["lang", "one", "other", "value"])


def source_divergence(docs: DataFrame, min_docs: int = 30, top: int = 50, smoothing: int = 5, lang_col: str = "lang",
                      source_col: str = "source", text_col: str = "text") -> DataFrame:
    """Columns lang, source, part, item, value and rank (from 1 per source and part, by falling value).

    Part ``pair``: how far each other source of the language is, as the sum over all words of the
    differences in share. Part ``term``: the ``top`` words that the source uses more than its language does, and by how much.
    """
    def share(n: Column, total: Column, words: Column) -> Column:
        # decimals hold counts beyond the range of a long times a billion
        scaled = (n + smoothing).cast("decimal(20,0)") * F.lit(BILLION).cast("decimal(10,0)")
        return F.floor(F.call_function("div", scaled, (total + smoothing * words).cast("decimal(20,0)"))).cast("long") + 1

    work_dir(docs.sparkSession)
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(a) for c, a in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))))
    counts = (docs.mapInArrow(_count_words, "lang string, source string, word string, docs long, n long")
              .groupBy("lang", "source", "word").agg(F.sum("docs").alias("docs"), F.sum("n").alias("n")))
    words = (counts.groupBy("lang", "word").agg(F.sum("docs").alias("docs"), F.sum("n").alias("n"), F.collect_list(F.struct("source", "n")).alias("uses"))
             .filter(F.col("docs") >= min_docs).checkpoint())
    uses = words.select("lang", "word", F.col("n").alias("lang_n"), F.inline("uses"))
    totals = uses.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sides = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").na.fill(0, ["total"])
    langs = (sides.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("source", "total"))).alias("sides"), F.sum("total").alias("lang_total"))
             .join(words.groupBy("lang").agg(F.count("*").alias("words")), "lang", "left").na.fill(0, ["words"]).checkpoint())

    shares = (words.join(langs, "lang").withColumn("by_source", F.map_from_entries("uses"))
              .select("lang", F.transform("sides", lambda s: share(F.coalesce(F.element_at("by_source", s["source"]), F.lit(0)), s["total"], F.col("words"))).alias("shares")))
    # a word that nobody uses gives the sources of languages without words their distance of 0
    shares = shares.unionByName(langs.select("lang", F.transform("sides", lambda s: F.lit(0).cast("long")).alias("shares")))
    pairs = (shares.mapInArrow(_add_distances, "lang string, one long, other long, value long").groupBy("lang", "one", "other").agg(F.sum("value").alias("value"))
             .join(langs.select("lang", "sides"), "lang")
             .select("lang", F.expr("sides[one].source").alias("source"), F.lit("pair").alias("part"), F.expr("sides[other].source").alias("item"), "value"))
    terms = (uses.join(langs.select("lang", "lang_total", "words", F.inline("sides")), ["lang", "source"])
             .select("lang", "source", F.lit("term").alias("part"), F.col("word").alias("item"),
                     (share(F.col("n"), F.col("total"), F.col("words")) - share(F.col("lang_n"), F.col("lang_total"), F.col("words"))).alias("value"))
             .filter("value > 0"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    return pairs.select("*", rank).unionByName(terms.select("*", rank).filter(F.col("rank") <= top))


def divergence_of_sources(spark, data_dir: str) -> DataFrame:
    """How the sources of a landed corpus differ from each other, and by which words."""
    return source_divergence(spark.read.parquet(f"{data_dir}/documents.parquet"))
