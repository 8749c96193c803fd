"""Remove word passages that occurred earlier in the corpus, located with Aho-Corasick automata.

Candidate passages come in shards (see :mod:`tidemark.llm.repeats`). In each shard the windows that
recur are confirmed by counting, compiled into one automaton over words, and every passage is
streamed through it to locate all their occurrences. The first occurrence in order of document id
and position stays, the others go.

Null and empty texts have no words. Documents without an id come first; rows that repeat exactly
share their places and are treated alike; rows that share an id but not the text are ordered by a
hash of the text. An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.repeats import (NO_ID, PLACE, Unit, compared_spans, covered, join_spans, keyed_texts, marks, packed_windows, ranges,
                                  repeated_runs, run_contents, word_unit)


def later_occurrences(passages: list[list[bytes]], length: int) -> list[list[int]]:
    """For each passage the starts of its windows that also start earlier in the passages."""
    letters: dict[bytes, str] = {}
    for passage in passages:
        for word in passage:
            # one character stands for each word; surrogates are no characters
            letters.setdefault(word, chr(len(letters) + (1 if len(letters) < 0xD000 else 0x1000)))
    lines = ["".join(map(letters.__getitem__, p)) for p in passages]
    counts = Counter(line[i:i + length] for line in lines for i in range(len(line) - length + 1))
    phrases = ahocorasick.Automaton()
    for number, phrase in enumerate(p for p, n in counts.items() if n > 1):
        phrases.add_word(phrase, number)
    if not len(phrases):
        return [[] for _ in lines]
    phrases.make_automaton()
    met, later = set(), []
    for line in lines:
        later.append([])
        for end, number in phrases.iter(line):
            if number in met:
                later[-1].append(end - length + 1)
            met.add(number)
    return later


def _compare(unit: Unit):
    def compare(table: pa.Table) -> pa.Table:
        rows = sorted(table.to_pylist(), key=lambda r: [r[c] for c in PLACE])
        spans = []
        for row, windows in zip(rows, later_occurrences([r["content"].split() for r in rows], unit.length)):
            if windows:
                spans += [(row["doc"], row["copy"], row["first"] + a, row["first"] + b) for a, b in zip(*map(np.ndarray.tolist, ranges(np.array(windows))))]
        return marks(spans, packed_windows(rows, unit))

    return compare


def _cut(unit: Unit):
    schema = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept_sha256", pa.string()),
                        ("kept", pa.binary())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text, spans in zip(*(batch.column(c) for c in ("doc", "text", "spans"))):
                words, doc = text.as_py().split(), doc.as_py()
                gone = covered(len(words), spans.as_py(), unit)
                kept = b" ".join(w for w, g in zip(words, gone.tolist()) if not g)
                rows.append((None if doc == NO_ID else doc, len(words), int(gone.sum()), hashlib.sha256(kept).hexdigest(), kept))
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)] if rows else schema.empty_table().columns, schema=schema)

    return cut


def remove_repeated_phrases(docs: DataFrame, length: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: doc_id, n_words, n_removed, kept_sha256 and kept, the words left, joined by a space.

    A word goes if it lies in a window of ``length`` words whose sequence also starts earlier.
    """
    unit = word_unit(length)
    texts = keyed_texts(docs, id_col, text_col)
    runs = repeated_runs(texts, unit)
    spans = (runs.filter(F.struct(*PLACE) != F.col("origin")).select("doc", "copy", "first", "last")
             .unionByName(compared_spans(run_contents(texts, runs, unit), _compare(unit), later_only=True)))
    return join_spans(texts, spans).mapInArrow(
        _cut(unit), "doc_id long, n_words long, n_removed long, kept_sha256 string, kept binary")


def documents_without_repeated_phrases(spark, data_dir: str) -> DataFrame:
    """What is left of every document of a landed corpus once later copies of 20-word passages are gone."""
    return remove_repeated_phrases(spark.read.parquet(f"{data_dir}/documents.parquet")).drop("kept")
