"""Remove byte passages that occur more than once, found with suffix arrays.

Candidate passages come in shards (see :mod:`tidemark.llm.repeats`). In each shard a suffix array is
built by Larsson and Sadakane's refinement: suffixes sorted by a prefix are sorted by one twice as
long through the ranks of their middles, and only groups that are still tied are touched again.
Kasai's scan then gives the common prefix of neighbours; a suffix that shares a whole window with a
neighbour is repeated. Passages too many for one shard are split, and their shards merged by binary
search over sorted windows.

Every occurrence is removed, the first one too. Null and empty texts have no bytes; rows that
repeat are copies of each other and lose every window; texts shorter than a window lose nothing.
An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.repeats import (NO_ID, Unit, byte_unit, compared_spans, covered, join_spans, keyed_texts, marks, packed_windows,
                                  ranges, repeated_runs, run_contents)


def suffix_array(codes: np.ndarray) -> np.ndarray:
    """Suffixes of ``codes``, numbers from 0 to 256, in order. A suffix sorts before its continuations."""
    # the first sort covers seven codes at once, of nine bits each
    keys, padded = np.zeros(len(codes), np.int64), np.concatenate([codes, np.full(7, -1)]) + 1
    for i in range(7):
        keys = keys << 9 | padded[i:i + len(codes)]
    order = np.argsort(keys)
    rank = np.empty(len(codes), np.int64)
    places, suffixes, keys, length = np.arange(len(codes)), order.copy(), keys[order], 7
    while True:
        new = np.concatenate([[True], keys[1:] != keys[:-1]])
        order[places] = suffixes
        rank[suffixes] = places[np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))]
        tied = ~(new & np.append(new[1:], True))
        if not tied.any():
            return order
        places, suffixes = places[tied], suffixes[tied]
        # groups keep their places, so sorting by (own rank, rank of the middle) sorts within groups
        middle = suffixes + length
        keys = rank[suffixes] * (len(codes) + 1) + np.where(middle < len(codes), rank[np.minimum(middle, len(codes) - 1)] + 1, 0)
        by_key = np.argsort(keys)
        suffixes, keys, length = suffixes[by_key], keys[by_key], 2 * length


def common_prefixes(body: np.ndarray, order: np.ndarray, starts: np.ndarray, ends: np.ndarray, most: int) -> np.ndarray:
    """Length, up to ``most``, that each suffix of the bytes ``body`` shares with the one before it in order.

    Kasai's scan: from one suffix to the next the shared length drops by one at most. It runs over
    all passages (starts, ends) side by side and compares eight bytes at once.
    """
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    before = order[place - 1]
    before[order[0]] = len(body)
    # suffixes end with their passage; the first one in order has nothing before it
    room = np.append(np.repeat(ends, ends - starts + 1) - np.arange(len(body)), 0)
    room = np.minimum(np.minimum(room[:-1], room[before]), most)
    eights = np.ndarray(len(body) + most + 1, "<u8", np.concatenate([body, np.zeros(most + 8, np.uint8)]), strides=(1,))
    # longest passages first, so that those still scanned are always the first ones
    by_length = np.argsort(starts - ends, kind="stable")
    starts, lengths = starts[by_length], (ends - starts)[by_length]
    going = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)), "left")
    shared, now = np.zeros(len(body), np.int64), np.zeros(len(starts), np.int64)
    for step, count in enumerate(going):
        at, now = starts[:count] + step, np.maximum(now[:count] - 1, 0)
        limit, other = room[at], before[at]
        growing = np.flatnonzero(now < limit)
        while len(growing):
            n = now[growing]
            differ = eights[at[growing] + n] ^ eights[other[growing] + n]
            # equal bytes are zeros below the lowest bit that is set
            equal = np.bitwise_count((differ & -differ) - np.uint64(1)) >> 3
            now[growing] = n = n + equal
            growing = growing[(equal == 8) & (n < limit[growing])]
        shared[at] = now = np.minimum(now, limit)
    return shared[order]


def repeated_windows(contents: list[bytes], length: int) -> list[np.ndarray]:
    """For each content the starts of its windows that also start elsewhere in the contents."""
    sizes = np.array([len(c) for c in contents])
    ends = np.cumsum(sizes + 1) - 1
    starts = ends - sizes
    body = np.frombuffer(b"\0".join(contents) + b"\0", np.uint8)
    codes = body.astype(np.int64) + 1
    codes[ends] = 0
    order = suffix_array(codes)
    long = common_prefixes(body, order, starts, ends, length) >= length
    repeated = np.zeros(len(codes), bool)
    repeated[order] = long | np.append(long[1:], False)
    # a window has to end inside its content
    return [np.flatnonzero(repeated[a:max(a, b - length + 1)]) for a, b in zip(starts, ends)]


def _compare(unit: Unit):
    def compare(table: pa.Table) -> pa.Table:
        rows, spans = table.to_pylist(), []
        for row, windows in zip(rows, repeated_windows([r["content"] for r in rows], unit.length)):
            if len(windows):
                spans += [(row["doc"], row["copy"], row["first"] + a, row["first"] + b) for a, b in zip(*map(np.ndarray.tolist, ranges(windows)))]
        return marks(spans, packed_windows(rows, unit))

    return compare


def _cut(unit: Unit):
    schema = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()),
                        ("kept_sha256", pa.string()), ("kept", pa.binary())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text, spans in zip(*(batch.column(c) for c in ("doc", "text", "spans"))):
                text, gone = text.as_py(), None
                gone = covered(len(text), spans.as_py(), unit)
                kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
                runs = int(np.count_nonzero(gone[1:] > gone[:-1]) + gone[:1].sum())
                doc = doc.as_py()
                rows.append((None if doc == NO_ID else doc, len(text), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest(), kept))
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)] if rows else schema.empty_table().columns, schema=schema)

    return cut


def remove_repeated_bytes(docs: DataFrame, length: int = 200, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: doc_id, n_bytes, n_removed, n_spans, kept_sha256 and kept, the bytes that are left.

    A byte goes if it lies in a string of ``length`` bytes that also starts anywhere else.
    """
    unit = byte_unit(length)
    texts = keyed_texts(docs, id_col, text_col)
    runs = repeated_runs(texts, unit)
    spans = (runs.filter("n > 1").select("doc", "copy", "first", "last")
             .unionByName(compared_spans(run_contents(texts, runs, unit), _compare(unit), later_only=False)))
    return join_spans(texts, spans).mapInArrow(
        _cut(unit), "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")


def documents_without_repeated_bytes(spark, data_dir: str) -> DataFrame:
    """What is left of every document of a landed corpus once repeated strings of 200 bytes are gone."""
    return remove_repeated_bytes(spark.read.parquet(f"{data_dir}/documents.parquet")).drop("kept")
