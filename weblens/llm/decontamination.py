"""Benchmark items that leaked into documents, found by rare word runs and scored by alignment."""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weblens.llm.words import ngrams, text_slices, words_of
from weblens.sources.tables import fresh_folder

#: Words of a seed.
SEED_WORDS = 3
#: A copy is found if it keeps this part of the item's seeds, whatever else changed. Changing every
#: fourth word, which lowers the score to about THRESHOLD, keeps a quarter of them.
KEPT_PART = 1 / 8
#: Alignment score over the item's length from which a document counts as contaminated.
THRESHOLD = 0.5
#: Benchmark items searched for at once; more items take more passes over the documents.
BLOCK_ITEMS = 20_000


class _Items(NamedTuple):
    ids: list
    words: list[np.ndarray]  #: 32-bit hashes of each item's words
    grams: np.ndarray  #: all distinct seeds, ascending
    places: list[np.ndarray]  #: the number in ``grams`` of each item's seeds, in order


def _items(rows: list) -> _Items:
    words = words_of(pa.array([r["text"] or "" for r in rows], pa.string()))
    each = [words.hashes[a:b] for a, b in zip(words.first[:-1], words.first[1:])]
    own = [ngrams(w, SEED_WORDS) for w in each]
    grams = np.unique(np.concatenate([*own, np.empty(0, np.uint64)]))
    return _Items([r["item_id"] for r in rows], [w.astype(np.uint32) for w in each], grams, [np.searchsorted(grams, o) for o in own])


def align(item: np.ndarray, passage: np.ndarray) -> float:
    """Smith-Waterman score of two word sequences over the item's length: 1 for a whole copy.

    An equal word counts 1, another word, a missing or an additional one -1.
    """
    row, best = np.zeros(len(passage) + 1), 0.0
    steps = np.arange(len(passage) + 1)
    for word in item:
        new = np.zeros_like(row)
        new[1:] = np.maximum(row[:-1] + np.where(passage == word, 1.0, -1.0), row[1:] - 1)
        row = np.maximum(np.maximum.accumulate(np.maximum(new, 0) + steps) - steps, 0)  # words that only the passage has
        best = max(best, row.max())
    return best / len(item)


def _find_passages(docs: DataFrame, items: _Items) -> DataFrame:
    """The stretches of ``docs`` around seeds: doc_id, words (32-bit hashes), seeds (distinct numbers in ``grams``)."""
    margin = 2 * max(len(w) for w in items.words)
    grams = items.grams

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in text_slices(batches):
            words = words_of(piece.column("text"))
            found = ngrams(words.hashes, SEED_WORDS)
            number = np.minimum(np.searchsorted(grams, found), len(grams) - 1)
            at = np.flatnonzero(grams[number] == found)
            text = np.searchsorted(words.first, at, side="right") - 1
            inside = at + SEED_WORDS <= words.first[text + 1]
            at, text = at[inside], text[inside]
            if not len(at):
                continue
            cuts = np.flatnonzero((np.diff(text) != 0) | (np.diff(at) > margin)) + 1
            small = words.hashes.astype(np.uint32)
            rows = []
            for places in np.split(np.arange(len(at)), cuts):
                t = text[places[0]]
                low = max(words.first[t], at[places[0]] - margin)
                high = min(words.first[t + 1], at[places[-1]] + SEED_WORDS + margin)
                rows.append((t, small[low:high].tobytes(), np.unique(number[at[places]]).astype(np.int32)))
            owners, stretches, seeds = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id").take(pa.array(owners)), pa.array(stretches, pa.binary()), pa.array(seeds, pa.list_(pa.int32()))],
                names=["doc_id", "words", "seeds"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(find, f"doc_id {kind}, words binary, seeds array<int>")


class _Seeds(NamedTuple):
    rare: np.ndarray  #: whether a seed can start a comparison
    first: np.ndarray  #: where the items of each seed begin in ``items``, and the end
    items: np.ndarray
    least: np.ndarray  #: seeds that a copy of each item keeps at least


def _rare_seeds(items: _Items, documents: np.ndarray) -> _Seeds:
    """The seeds of all items; ``documents`` counts those that hold each.

    A copy keeps ``least`` of an item's seeds. So it has at least one of those
    that remain when the ``least - 1`` most common ones are left out.
    """
    own = [np.unique(places) for places in items.places]
    least = np.array([max(1, int(len(seeds) * KEPT_PART)) for seeds in own], np.int64)
    rare = np.zeros(len(items.grams), bool)
    for seeds, n in zip(own, least):
        rare[seeds[np.argsort(documents[seeds], kind="stable")][: len(seeds) - n + 1]] = True
    seed, item = np.concatenate(own), np.repeat(np.arange(len(own)), [len(seeds) for seeds in own])
    order = np.argsort(seed, kind="stable")
    return _Seeds(rare, np.searchsorted(seed[order], np.arange(len(items.grams) + 1)), item[order], least)


def _possible_items(found: np.ndarray, seeds: _Seeds) -> np.ndarray:
    """The items of which a passage with the seeds ``found`` may hold a copy."""
    if not seeds.rare[found].any():
        return np.empty(0, np.int64)
    items, shared = np.unique(np.concatenate([seeds.items[seeds.first[s] : seeds.first[s + 1]] for s in found]), return_counts=True)
    return items[shared >= seeds.least[items]]


def find_leaks(docs: DataFrame, benchmark: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds: doc_id, item_id, score.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text. Whole texts
    are searched in one pass for all seeds of the items; how many documents
    hold each seed then decides which of them are rare. Stretches that have a
    rare seed and KEPT_PART of the seeds of an item are aligned with it, and
    pairs that reach ``threshold`` are returned with their best score. Items of fewer than SEED_WORDS words, null
    and empty texts match nothing. Repeated rows give one pair; other columns
    are ignored.
    """
    spark = docs.sparkSession
    blocks = max(1, math.ceil(benchmark.count() / BLOCK_ITEMS))
    kinds = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, item_id {benchmark.schema['item_id'].dataType.simpleString()}, score double"
    leaks = spark.createDataFrame([], kinds)
    for block in range(blocks):
        rows = benchmark.select("item_id", "text").where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).distinct().collect()
        items = _items(rows)
        if len(items.grams):
            leaks = leaks.unionByName(_search(docs, items, threshold, kinds))
    return leaks


def _search(docs: DataFrame, items: _Items, threshold: float, kinds: str) -> DataFrame:
    spark = docs.sparkSession
    folder = fresh_folder(spark, "passages")
    _find_passages(docs, items).write.parquet(folder)
    passages = spark.read.parquet(folder)
    documents = np.zeros(len(items.grams), dtype=np.int64)  # as many as the block's items have words at most
    for seed, n in passages.select(F.explode("seeds").alias("seed")).groupBy("seed").count().collect():
        documents[seed] = n
    rare = _rare_seeds(items, documents)

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = []
            for doc_id, words, seeds in zip(frame["doc_id"], frame["words"], frame["seeds"]):
                passage = np.frombuffer(words, np.uint32)
                for item in _possible_items(seeds, rare):
                    value = align(items.words[item], passage)
                    if value >= threshold:
                        out.append((doc_id, items.ids[item], value))
            yield pd.DataFrame(out, columns=["doc_id", "item_id", "score"])

    return passages.mapInPandas(score, kinds).groupBy("doc_id", "item_id").agg(F.max("score").alias("score"))


def documents_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Items of ``benchmark`` that the ``documents`` of ``folder`` hold."""
    return find_leaks(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
