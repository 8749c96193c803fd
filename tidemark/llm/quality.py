"""Score document quality with a logistic regression on hashed word n-grams.

Features are hashed n-grams of up to three words in two views: the words themselves, and their
outlines (letter case, digits or punctuation at both ends, and whether a word repeats the one
before). Outlines let the model judge words it has never seen. Each view's counts are scaled to
unit length, so long texts don't outweigh short ones. The weights are learned by
follow-the-regularised-leader updates, which keep most of them at zero, and a score is a sparse dot
product through the logistic function.

Training takes at most ``max_rows`` labelled documents, picked by hash, in one task; scoring reads
every whole text. Null and empty texts have no features and get the score of the intercept. Null
labels are ignored and a document with several labels counts as its worst. Without labels every
score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.hashing import byte_values, mixed, span_hashes, window_hashes, word_spans

BUCKET_BITS = 18
MAX_TRAINING_ROWS = 12_000
EPOCHS = 2
ALPHA, BETA, L1, L2 = 0.3, 1.0, 0.02, 0.02
ACCEPT = 0.3

# outline classes: lower case (also any non-ASCII letter), upper case, digit, everything else by itself
_OUTLINE = np.arange(256, dtype=np.uint64)
_OUTLINE[[*range(97, 123), *range(128, 256)]] = 97
_OUTLINE[65:91] = 65
_OUTLINE[48:58] = 48


def features(text: bytes | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashed feature numbers and their values for one text."""
    body = text or b""
    starts, ends = word_spans(body)
    if not len(starts):
        return np.empty(0, np.int64), np.empty(0, np.float32)
    words = span_hashes(byte_values(body.lower()), starts, ends)
    outline = _OUTLINE[np.frombuffer(body, np.uint8)]
    outlines = np.zeros(len(starts), np.uint64)
    for at in (starts, np.minimum(starts + 1, ends - 1), np.maximum(ends - 2, starts), ends - 1):
        outlines = outlines * np.uint64(256) + outline[at]
    outlines[1:][words[1:] == words[:-1]] = 0
    found = []
    for view, lengths in ((words, (1, 2)), (mixed(outlines + np.uint64(1)), (1, 2, 3))):
        grams = np.concatenate([window_hashes(view, n) + np.uint64(n) for n in lengths])
        index, counts = np.unique(mixed(grams) >> np.uint64(64 - BUCKET_BITS), return_counts=True)
        found.append((index.astype(np.int64), (counts / np.sqrt((counts * counts).sum())).astype(np.float32)))
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def train(rows: list[tuple[np.ndarray, np.ndarray, int]]) -> np.ndarray:
    """Weights learned by follow-the-regularised-leader; the last one is the intercept."""
    size = (1 << BUCKET_BITS) + 1
    z, n = np.zeros(size), np.zeros(size)

    def weights(i):
        shrunk = np.sign(z[i]) * np.maximum(np.abs(z[i]) - L1, 0)
        return -shrunk / ((BETA + np.sqrt(n[i])) / ALPHA + L2)

    for _ in range(EPOCHS):
        for index, value, label in rows:
            index, value = np.append(index, size - 1), np.append(value, np.float32(1))
            w = weights(index)
            gradient = (_logistic(w @ value) - label) * value
            n_new = n[index] + gradient * gradient
            z[index] += gradient - (np.sqrt(n_new) - np.sqrt(n[index])) / ALPHA * w
            n[index] = n_new
    return weights(np.arange(size)).astype(np.float32)


def _logistic(x: float) -> float:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def fit_quality_model(docs: DataFrame, labels: DataFrame, label_col: str = "quality",
                      max_rows: int = MAX_TRAINING_ROWS) -> np.ndarray:
    """Train on up to ``max_rows`` of ``labels`` (doc_id and a 0/1 label), joined with their texts."""
    order = F.xxhash64(F.lit(23), F.col("doc_id"))
    sample = (labels.filter(F.col(label_col).isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id")
              .agg(F.min(label_col).cast("int").alias("label")).orderBy(order).limit(max_rows))
    rows = (docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(F.broadcast(sample), "doc_id")
            .repartition(1).sortWithinPartitions(order, F.xxhash64("text")).select("text", "label"))

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = [(*features(t.as_py()), y.as_py()) for b in batches for t, y in zip(b.column("text"), b.column("label"))]
        yield pa.record_batch([pa.array([train(examples).tobytes()])], names=["weights"])

    trained = rows.mapInArrow(fit, "weights binary").first()
    return np.frombuffer(trained["weights"], np.float32) if trained else np.zeros((1 << BUCKET_BITS) + 1, np.float32)


def quality_score(text: Column, weights: np.ndarray, spark) -> Column:
    """Score from 0 to 1; higher means the text is likelier of good quality."""
    shared = spark.sparkContext.broadcast(weights)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        w = shared.value

        def one(text):
            index, value = features(text)
            return float(_logistic(w[index] @ value + w[-1]))

        return texts.map(one).astype("float64")

    # the empty text stands for null: pandas would turn a null into NaN in some batches
    return score(F.coalesce(text.cast("binary"), F.lit(b"")))


def is_held_out(doc_id: Column) -> Column:
    """A fixed fifth of the documents whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(True))


def filter_quality(docs: DataFrame, labels: DataFrame, accept: float = ACCEPT) -> DataFrame:
    """The documents with a score of ``accept`` or more, in their own columns."""
    weights = fit_quality_model(docs, labels.filter(~is_held_out(F.col("doc_id"))))
    return docs.filter(quality_score(F.col("text"), weights, docs.sparkSession) >= accept)


def document_quality(spark, data_dir: str) -> DataFrame:
    """Quality score and decision for every document of a landed corpus."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").filter(~is_held_out(F.col("doc_id")))
    weights = fit_quality_model(docs, labels)
    scored = docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"),
                         quality_score(F.col("text"), weights, spark).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= ACCEPT).cast("int"))
