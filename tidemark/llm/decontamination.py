"""Find benchmark passages in documents by counting shared q-grams and aligning what is left.

Texts are compared without regard to case, in any alphabet, and with runs of white space as one
space, byte by byte. A document holds an item if it holds a passage of at least 80 bytes of it,
wherever that starts and ends in the item, with at most one edit in 16 bytes. Of an item shorter
than that it must hold the whole.

A passage of 160 bytes or more can be cut into parts of 80 to 159 bytes, one of which has no more
edits for its length than the whole, so only such lengths matter. By the q-gram lemma, a region
within e edits of n bytes shares at least n - q + 1 - q * e q-grams with them, close to one diagonal,
and an exact run of at least (n - e) / (e + 1) bytes. Shared q-grams are counted per item and band
of diagonals; bands overlap by half, so no region falls between two. In bands that reach the bound,
every run that is long enough is extended to both sides, as far as each number of edits allows.

Items shorter than 24 bytes are ordinary phrases rather than evidence and match nothing, as do null
and empty texts. An empty benchmark or document table gives an empty result. Repeated rows are
judged alike. The benchmark is the query set: it is collected and sent out in blocks of bounded
size, and all documents are read against each block.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.hashing import byte_values, window_hashes

Q = 10
PASSAGE, SHORTEST = 80, 24
BYTES_PER_EDIT = 16
LONGEST = 2 * PASSAGE - 1
EDITS = LONGEST // BYTES_PER_EDIT
BLOCK_BYTES = 4_000_000
FILTER_BITS = 22
HITS_AT_ONCE = 4_000_000


class Index(NamedTuple):
    """Benchmark items and where each of their q-grams occurs."""

    ids: list[int]
    bodies: list[np.ndarray]
    needed: np.ndarray      # least number of q-grams that a passage of each item shares
    run: np.ndarray         # least length of its longest exact run
    seen: np.ndarray        # quick filter: is there a q-gram with these leading hash bits?
    grams: np.ndarray       # sorted distinct q-gram hashes
    first: np.ndarray       # postings of gram i are first[i]:first[i + 1]
    item_of: np.ndarray
    offset_of: np.ndarray


def without_case(text: Column) -> Column:
    """The text's bytes in upper case, which tells fewer letters apart than lower case: ß and ss are both SS."""
    return F.upper(text.cast("string")).cast("binary")


def comparable(text: bytes | None) -> bytes:
    return b" ".join((text or b"").split())


def _bounds(length: int) -> tuple[int, int]:
    """Least number of shared q-grams and least longest run of a passage of an item of this length."""
    sizes = range(PASSAGE, LONGEST + 1) if length >= PASSAGE else [length]
    edits = [(n, n // BYTES_PER_EDIT) for n in sizes]
    return min(n - Q + 1 - Q * e for n, e in edits), min(-(-(n - e) // (e + 1)) for n, e in edits)


def build_index(items: list[tuple[int, bytes]]) -> Index:
    kept = [(item, body) for item, text in items if len(body := comparable(text)) >= SHORTEST]
    hashes = [window_hashes(byte_values(body), Q) for _, body in kept]
    every = np.concatenate([np.empty(0, np.uint64), *hashes])
    order = np.argsort(every, kind="stable")
    grams, first = np.unique(every[order], return_index=True)
    seen = np.zeros(1 << FILTER_BITS, bool)
    seen[grams >> np.uint64(64 - FILTER_BITS)] = True
    sizes = np.array([len(h) for h in hashes], np.int64)
    offsets = np.concatenate([np.empty(0, np.int64), *(np.arange(n) for n in sizes)])
    bounds = np.array([_bounds(len(body)) for _, body in kept], np.int64).reshape(-1, 2)
    return Index([item for item, _ in kept], [np.frombuffer(body, np.uint8) for _, body in kept], bounds[:, 0], bounds[:, 1],
                 seen, grams, np.append(first, len(every)), np.repeat(np.arange(len(kept)), sizes)[order], offsets[order])


def _reach(item: np.ndarray, text: np.ndarray) -> np.ndarray:
    """How many leading bytes of the item match leading bytes of the text with 0, 1, ... EDITS edits."""
    item, room = item[:LONGEST], min(len(item), LONGEST)
    wide = np.full(LONGEST + 2 * EDITS + 1, -1, np.int64)
    part = text[:LONGEST + EDITS + 1]
    wide[EDITS:EDITS + len(part)] = part
    shifts, at = np.arange(2 * EDITS + 1), np.arange(room)
    # stop[d, i]: the first place from i on where item and text differ on diagonal d - EDITS
    stop = np.full((len(shifts), room + 1), room)
    stop[:, :room] = np.where(wide[shifts[:, None] + at] == item, room, at)
    stop = np.minimum.accumulate(stop[:, ::-1], axis=1)[:, ::-1]
    # far[d + 1]: bytes of the item used so far on diagonal d - EDITS; out of reach if negative
    far = np.full(len(shifts) + 2, -LONGEST)
    far[EDITS + 1] = stop[EDITS, 0]
    reach = [far.max()]
    for _ in range(EDITS):
        step = np.minimum(np.maximum(np.maximum(far[1:-1] + 1, far[:-2]), far[2:] + 1), room)
        far[1:-1] = np.where(step >= 0, stop[shifts, np.maximum(step, 0)], step)
        reach.append(far.max())
    return np.array(reach)


def _holds_passage(item: np.ndarray, text: np.ndarray, offset: int, at: int) -> bool:
    """Does a passage of the item that goes through ``offset`` stand in the text, through ``at``?"""
    before = _reach(item[:offset][::-1], text[:at][::-1])
    length = before[:, None] + _reach(item[offset:], text[at:])
    edits = np.add.outer(np.arange(EDITS + 1), np.arange(EDITS + 1))
    return bool(((length >= min(PASSAGE, len(item))) & (length >= BYTES_PER_EDIT * edits)).any())


def matching_items(text: bytes | None, index: Index) -> list[int]:
    """Ids of the benchmark items of which the text holds a passage, sorted."""
    body = comparable(text)
    hashes = window_hashes(byte_values(body), Q)
    at = np.flatnonzero(index.seen[hashes >> np.uint64(64 - FILTER_BITS)])
    if not len(at) or not len(index.grams):
        return []
    gram = np.minimum(np.searchsorted(index.grams, hashes[at]), len(index.grams) - 1)
    shared = index.grams[gram] == hashes[at]
    at, gram = at[shared], gram[shared]
    found: set[int] = set()
    _search(np.frombuffer(body, np.uint8), at, gram, index, found)
    return sorted({index.ids[i] for i in found})


def _search(text: np.ndarray, at: np.ndarray, gram: np.ndarray, index: Index, found: set[int]) -> None:
    """Add the items of which a passage shares the q-grams ``gram`` at the places ``at`` of the text."""
    counts = index.first[gram + 1] - index.first[gram]
    if counts.sum() > HITS_AT_ONCE and at[-1] - at[0] > 4 * LONGEST:
        # two halves that overlap by more than a passage
        middle = (at[0] + at[-1]) // 2
        for half in (at < middle + LONGEST + EDITS, at >= middle):
            if half.any():
                _search(text, at[half], gram[half], index, found)
        return
    posting = np.repeat(index.first[gram] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
    item, place = index.item_of[posting], np.repeat(at, counts)
    enough = np.bincount(item, minlength=len(index.ids)) >= index.needed
    for i in np.flatnonzero(enough):
        if i not in found:
            mine = item == i
            starts = _long_runs(place[mine], index.offset_of[posting[mine]], index.needed[i], index.run[i])
            if any(_holds_passage(index.bodies[i], text, offset, start) for start, offset in starts):
                found.add(i)


def _long_runs(place: np.ndarray, offset: np.ndarray, needed: int, shortest: int) -> list[tuple[int, int]]:
    """Text place and item offset of the exact runs, longest first, in bands with enough shared q-grams."""
    diagonal = place - offset
    band = diagonal // (EDITS + 1)
    # two neighbouring bands together hold all diagonals of a passage
    bands, counts = np.unique(np.concatenate([band, band - 1]), return_counts=True)
    full = bands[counts >= needed]
    kept = np.isin(band, full) | np.isin(band - 1, full)
    order = np.lexsort((place[kept], diagonal[kept]))
    place, diagonal = place[kept][order], diagonal[kept][order]
    first = np.flatnonzero(np.append(True, (np.diff(diagonal) != 0) | (np.diff(place) != 1))[:len(place)])
    length = np.diff(np.append(first, len(place))) + Q - 1
    runs = np.argsort(-length, kind="stable")[:np.count_nonzero(length >= shortest)]
    return [(int(place[j]), int(place[j] - diagonal[j])) for j in first[runs]]


def _looking_for(shared):
    @F.pandas_udf("array<long>")
    def look(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: matching_items(t, shared.value))

    return look


def benchmark_items(text: Column, benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text") -> Column:
    """Array of the ids of benchmark items found in ``text``; empty for a clean text."""
    spark = benchmark.sparkSession
    items = benchmark.select(F.col(id_col).cast("long").alias("id"), without_case(F.col(text_col)).alias("text")).dropna()
    total = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = 1 + total // BLOCK_BYTES
    found = []
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).orderBy("id", "text").collect()
        shared = spark.sparkContext.broadcast(build_index([(r["id"], bytes(r["text"])) for r in rows]))
        found.append(_looking_for(shared)(F.coalesce(without_case(text), F.lit(b""))))
    return F.array_sort(F.array_distinct(F.concat(*found)))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage."""
    return docs.filter(F.size(benchmark_items(F.col("text"), benchmark)) == 0)


def contaminated_documents(spark, data_dir: str) -> DataFrame:
    """One row (doc_id, item_id) for each benchmark item that a document of a landed corpus holds."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return docs.select("doc_id", F.explode(benchmark_items(F.col("text"), benchmark)).alias("item_id"))
