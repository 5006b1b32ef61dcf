"""A quality classifier: random-indexing word vectors, pooled per document, under a small network."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from weblens.llm.words import hash_runs, text_bytes, text_slices

#: Words share this many rows of vectors by their hash; a row has DIMENSIONS numbers.
ROWS, DIMENSIONS = 8192, 32
#: Places of a word's index vector that aren't 0.
SPOTS = 4
#: Labelled documents that the network learns from, at most.
TRAINING_ROWS = 20_000
#: Documents count as good from this score up.
THRESHOLD = 0.7

_KIND = np.zeros(256, dtype=np.uint8)  # 0 white space, 1 punctuation, 2 letters and digits
_KIND[33:] = 1
for _low, _high in ((b"0", b"9"), (b"A", b"Z"), (b"a", b"z"), (b"\x80", b"\xff")):
    _KIND[_low[0] : _high[0] + 1] = 2
_UPPER = np.isin(np.arange(256), np.arange(ord("A"), ord("Z") + 1))


def _index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Where each row's index vector isn't 0, and the signs there."""
    random = np.random.default_rng(7)
    return random.integers(0, DIMENSIONS, (ROWS, SPOTS)), random.choice(np.array([-1.0, 1.0], np.float32), (ROWS, SPOTS))


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row of vectors and shape (0 to 4) of each word or run of punctuation, and where each text's begin."""
    data, begins = text_bytes(texts)
    kind = _KIND[data]
    change = np.ones(len(data) + 1, dtype=bool)
    change[1:-1] = kind[1:] != kind[:-1]
    change[begins] = True
    edges = np.flatnonzero(change)
    starts, ends = edges[:-1], edges[1:]
    real = kind[starts] > 0
    starts, ends = starts[real], ends[real]
    capitals = np.concatenate([[0], np.cumsum(_UPPER[data])])
    capitals = capitals[ends] - capitals[starts]
    long = ends - starts > 1
    shape = np.where(kind[starts] == 1, np.where(long, 4, 3), np.where((capitals == ends - starts) & long, 2, capitals > 0))
    return (hash_runs(data, starts, ends) % np.uint64(ROWS)).astype(np.int64), shape, np.searchsorted(starts, begins)


def word_vectors(docs: DataFrame) -> np.ndarray:
    """A vector for each row of words: its own index vector plus those of all neighbours in ``docs``.

    Every task adds up its documents in a table of fixed size. The tables are
    summed in blocks, those of 64 neighbouring tasks first, then 64 such sums
    and so on; what reaches the driver is one such table.
    """
    spots, signs = _index_vectors()
    blocks = 16

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(ROWS * DIMENSIONS)
        for piece in text_slices(batches):
            rows, _, first = _tokens(piece.column("text"))
            if len(rows) < 2:
                continue
            together = np.ones(len(rows), dtype=bool)
            together[first[first < len(rows)]] = False  # the word before is another text's
            after = np.flatnonzero(together)
            word = np.concatenate([rows[after - 1], rows[after]])
            other = np.concatenate([rows[after], rows[after - 1]])
            total += np.bincount((word[:, None] * DIMENSIONS + spots[other]).ravel(), signs[other].ravel(), ROWS * DIMENSIONS)
        parts = total.reshape(blocks, -1)
        yield pa.RecordBatch.from_arrays([pa.array(range(blocks), pa.int32()), pa.array([p.tobytes() for p in parts])], names=["block", "sums"])

    def add(parts: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(p) for p in parts["sums"])
        return parts[["block", "task"]].iloc[:1].assign(sums=[total.tobytes()])

    found = docs.select("text").mapInArrow(gather, "block int, sums binary").withColumn("task", F.spark_partition_id())
    for _ in range(2):  # up to 64 ** 3 tasks no sum has more than 64 parts
        found = found.withColumn("task", F.shiftright("task", 6)).groupBy("block", "task").applyInPandas(add, "block int, task int, sums binary")
    found = found.groupBy("block").applyInPandas(add, "block int, task int, sums binary").collect()
    context = np.zeros((blocks, ROWS * DIMENSIONS // blocks))
    for row in found:
        context[row["block"]] = np.frombuffer(row["sums"])
    context = context.reshape(ROWS, DIMENSIONS)
    own = np.zeros((ROWS, DIMENSIONS))
    np.add.at(own, (np.arange(ROWS)[:, None], spots), signs / np.sqrt(SPOTS))
    return (own + context / np.maximum(np.linalg.norm(context, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def pooled(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """For each text the mean vector of its words, the shares of word shapes and of repeated words, and its length."""
    rows, shape, first = _tokens(texts)
    n = np.diff(first)
    some = np.flatnonzero(n)
    out = np.zeros((len(n), vectors.shape[1] + 7), dtype=np.float32)
    if len(some):
        again = np.zeros(len(rows), dtype=np.float32)
        again[1:] = rows[1:] == rows[:-1]
        again[first[some]] = 0
        each = np.column_stack([vectors[rows], np.eye(5, dtype=np.float32)[shape], again])
        out[some, :-1] = np.add.reduceat(each, first[some], axis=0) / n[some, None]
    out[:, -1] = np.log1p(n)
    return out


@dataclass
class QualityModel:
    """Word vectors, the two layers, and what scales the inputs and the output."""

    vectors: np.ndarray
    mean: np.ndarray
    spread: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.tanh((features - self.mean) / self.spread @ w1 + b1) @ w2 + b2

    def scores(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(pooled(texts, self.vectors)) / self.temperature, -50, 50)))


def train(features: np.ndarray, labels: np.ndarray, vectors: np.ndarray, hidden: int = 24, epochs: int = 60) -> QualityModel:
    """Train the network on four fifths of the rows and calibrate its temperature on the others.

    The temperature is the one that makes the labels of the others likeliest.
    Without rows of both classes the model gives everyone the share of good rows (1 without rows).
    """
    random = np.random.default_rng(11)
    width = vectors.shape[1] + 7
    if len(labels) < 10 or labels.min() == labels.max():
        share = np.clip(labels.mean() if len(labels) else 1.0, 1e-6, 1 - 1e-6)
        flat = [np.zeros((width, 1)), np.zeros(1), np.zeros(1), np.log(share / (1 - share))]
        return QualityModel(vectors, np.zeros(width), np.ones(width), flat)
    order = random.permutation(len(labels))
    features, labels = features[order].astype(np.float64), labels[order].astype(np.float64)
    mean, spread = features.mean(0), features.std(0) + 1e-6
    x = (features - mean) / spread
    split = len(x) * 4 // 5
    layers = [random.normal(0, width**-0.5, (width, hidden)), np.zeros(hidden), random.normal(0, hidden**-0.5, hidden), np.zeros(())]
    moments, squares, step = [np.zeros_like(p) for p in layers], [np.zeros_like(p) for p in layers], 0
    for _ in range(epochs):
        for rows in np.array_split(random.permutation(split), max(1, split // 256)):
            h = np.tanh(x[rows] @ layers[0] + layers[1])
            error = (1 / (1 + np.exp(-np.clip(h @ layers[2] + layers[3], -50, 50))) - labels[rows]) / len(rows)
            back = error[:, None] * layers[2] * (1 - h**2)
            step += 1
            for i, slope in enumerate((x[rows].T @ back + 1e-4 * layers[0], back.sum(0), h.T @ error + 1e-4 * layers[2], error.sum())):
                moments[i] = 0.9 * moments[i] + 0.1 * slope
                squares[i] = 0.999 * squares[i] + 0.001 * slope**2
                layers[i] = layers[i] - 0.005 * (moments[i] / (1 - 0.9**step)) / (np.sqrt(squares[i] / (1 - 0.999**step)) + 1e-8)
    model = QualityModel(vectors, mean, spread, layers)
    logits = model.logits(features[split:])
    cost = lambda t: np.logaddexp(0, np.where(labels[split:] > 0.5, -logits, logits) / t).mean()
    model.temperature = float(min(np.geomspace(0.25, 8, 41), key=cost))
    return model


def in_held_out_fold(doc_id: Column) -> Column:
    """Whether labels of this document are kept for testing; those of a null doc_id aren't."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def fit(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> QualityModel:
    """Fit word vectors on all of ``docs`` (doc_id, text) and the network on labelled ones.

    ``labels`` has doc_id and quality (1 good, 0 bad, null ignored). Rows of
    the held-out fold are never used. Of the others up to ``training_rows``
    are drawn by a hash of doc_id, which bounds the sample and makes it repeatable.
    """
    vectors = word_vectors(docs)
    drawn = (
        labels.where(F.col("quality").isNotNull() & ~in_held_out_fold(F.col("doc_id")))
        .select("doc_id", F.col("quality").cast("double").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_rows)
    )

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in text_slices(batches):
            rows = [f.tobytes() for f in pooled(piece.column("text"), vectors)]
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), piece.column("quality"), pa.array(rows, pa.binary())], names=["doc_id", "quality", "features"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = (
        docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")  # bounded by training_rows
        .select("doc_id", "quality", "text").mapInArrow(features, f"doc_id {kind}, quality double, features binary")
        .toPandas().sort_values("doc_id")
    )
    found = np.frombuffer(b"".join(rows["features"]), np.float32).reshape(len(rows), vectors.shape[1] + 7)
    return train(found, rows["quality"].to_numpy(float), vectors)


def _scores(batch: pa.RecordBatch, model: QualityModel) -> np.ndarray:
    texts = pa.RecordBatch.from_arrays([batch.column("text")], names=["text"])
    return np.concatenate([np.empty(0), *(model.scores(piece.column("text")) for piece in text_slices([texts]))])


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with column ``quality_score`` (0 to 1) of each whole text; null and empty texts have one too.

    A column of that name in ``docs`` is replaced.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(_scores(batch, model))], names=[*batch.schema.names, "quality_score"])

    docs = docs.drop("quality_score")
    return docs.mapInArrow(add, StructType([*docs.schema, StructField("quality_score", DoubleType())]))


def good_documents(docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that score at least ``threshold``, with all their columns and no others."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_scores(batch, model) >= threshold))

    return docs.mapInArrow(keep, docs.schema)


def documents_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of the ``documents`` of ``folder``: doc_id, held_out, score and predicted."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    model = fit(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    score_ = F.col("quality_score")
    return score(docs, model).select(
        "doc_id", in_held_out_fold(F.col("doc_id")).alias("held_out"), score_.alias("score"),
        (score_ >= THRESHOLD).cast("int").alias("predicted"),
    )
