"""Documents with similar sets of word runs, found by MinHash banding."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weblens.llm.components import components
from weblens.llm.words import mix, shingles, text_slices, words_of
from weblens.sources.tables import fresh_folder

#: Words of a run, and the Jaccard similarity from which documents count as near copies.
WORDS, SIMILARITY = 5, 0.8
#: Part of the pairs at exactly that similarity that share a band; more similar ones do more often.
RECALL = 0.995
#: Documents whose sets one task compares with so many others at a time.
BLOCK = 256
#: Tasks that a group's documents are spread over when they learn how large the group is.
SALTS = 64


def bands_for(similarity: float, recall: float, hashes: int = 160) -> tuple[int, int]:
    """Bands and rows a band: the most selective choice of up to ``hashes`` hashes that reaches ``recall``."""
    best = (math.ceil(math.log(1 - recall) / math.log(1 - similarity)) if similarity < 1 else 1, 1)
    for rows in range(2, hashes + 1):
        shared = similarity**rows
        bands = math.ceil(math.log(1 - recall) / math.log(1 - shared)) if shared < 1 else 1
        if bands * rows > hashes:
            break
        best = (bands, rows)
    return best


def _band_hashes(values: np.ndarray, first: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """A hash of each band of each set's MinHash signature; sets mustn't be empty."""
    out = np.empty((len(first) - 1, bands), np.uint64)
    random = np.random.default_rng(5).integers(1, 2**63, (bands, rows), dtype=np.uint64) | np.uint64(1)
    for band in range(bands):
        total = np.full(len(first) - 1, band + 1, np.uint64)
        for factor in random[band]:
            scrambled = values * factor
            scrambled ^= scrambled >> np.uint64(32)
            total = mix(total ^ np.minimum.reduceat(scrambled, first[:-1]))
        out[:, band] = total
    return out


def sketches(docs: DataFrame, bands: int, rows: int, words: int = WORDS) -> DataFrame:
    """doc_id, same (a hash of the whole set of word runs) and bands of each document that has words."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in text_slices(batches):
            values, first = shingles(words_of(piece.column("text")), words)
            some = np.flatnonzero(np.diff(first))
            if not len(some):
                continue
            begins = np.append(first[some], len(values))
            sums = [np.add.reduceat(mix(values ^ np.uint64(k)), begins[:-1]).astype(np.int64) for k in (1, 2)]
            hashes = _band_hashes(values, begins, bands, rows).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id").take(pa.array(some)), *map(pa.array, sums),
                 pa.ListArray.from_arrays(pa.array(np.arange(0, hashes.size + 1, bands, dtype=np.int32)), pa.array(hashes.ravel()))],
                names=["doc_id", "same", "same2", "bands"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(sketch, f"doc_id {kind}, same bigint, same2 bigint, bands array<bigint>")


def _sets(docs: DataFrame, words: int) -> DataFrame:
    """doc_id and the set of word runs of each document."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in text_slices(batches):
            values, first = shingles(words_of(piece.column("text")), words)
            sets = pa.array([values[a:b].tobytes() for a, b in zip(first[:-1], first[1:])], pa.binary())
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), sets], names=["doc_id", "runs"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(collect, f"doc_id {kind}, runs binary")


def _shared(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all sets of ``left`` with all of ``right``."""
    values = np.concatenate([*left, *right])
    owner = np.repeat(np.arange(len(left) + len(right)), [len(s) for s in (*left, *right)])
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    new = np.append(True, values[1:] != values[:-1])
    number = np.cumsum(new) - 1
    often = np.bincount(number)[number] > 1  # what one set alone has isn't shared
    number, owner = np.unique(number[often], return_inverse=True)[1], owner[often]
    out = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, int(number.max(initial=-1)) + 1, 4096):  # bounds the table below
        a, b = np.searchsorted(number, [start, start + 4096])
        table = np.zeros((len(left) + len(right), 4096), np.float32)
        table[owner[a:b], number[a:b] - start] = 1
        out += table[: len(left)] @ table[len(left) :].T
    return out


def compare(members: pd.DataFrame, similarity: float) -> pd.DataFrame:
    """Links of the documents of block ``i`` with those of block ``j`` that share a band with them.

    One row a linked document: how many documents it is linked with (copies
    count each), and the smallest that it hangs together with by these links.
    """
    left = members[members["mine"] == members["i"]]
    right = members[members["mine"] == members["j"]]
    sets = [[np.frombuffer(r, np.uint64) for r in side["runs"]] for side in (left, right)]
    sizes = [np.array([len(s) for s in side]) for side in sets]
    bands = [np.stack(side["bands"].to_numpy()) for side in (left, right)]
    near = np.zeros((len(left), len(right)), bool)
    for band in range(bands[0].shape[1]):
        near |= bands[0][:, band, None] == bands[1][None, :, band]
    both = _shared(*sets)
    near &= both >= similarity * (sizes[0][:, None] + sizes[1][None, :] - both) - 1e-6
    ids = [side["doc_id"].to_numpy() for side in (left, right)]
    near &= ids[0][:, None] != ids[1][None, :]
    copies = [side["copies"].to_numpy() for side in (left, right)]
    roots = _roots(near, *ids)
    sides = [0] if members["i"].iloc[0] == members["j"].iloc[0] else [0, 1]
    links = [near @ copies[1], near.T @ copies[0]]
    return pd.concat([pd.DataFrame({"doc_id": ids[s], "links": links[s], "root": roots[s]})[links[s] > 0] for s in sides])


def _roots(near: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest document that each one hangs together with by the links ``near``."""
    rows, columns = np.nonzero(near)
    left, right = left.copy(), right.copy()
    while np.any(left[rows] != right[columns]):
        np.minimum.at(left, rows, right[columns])
        np.minimum.at(right, columns, left[rows])
    return left, right


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY, words: int = WORDS, recall: float = RECALL) -> DataFrame:
    """doc_id, class_id and n_links of each row of ``docs`` (doc_id, text).

    Two documents are linked if the Jaccard similarity of their sets of
    ``words``-word runs is at least ``similarity``; n_links counts the others
    that a document is linked with. Linked documents, directly or through
    others, form a class, named by its smallest doc_id. A text of fewer words
    is one run; a text without words (null or empty) is linked with none.
    Repeated rows of a doc_id are one document. Other columns are ignored.

    Documents with equal sets are compared once. Different ones meet if any of
    their bands is equal; groups that hang together by bands are cut into
    blocks, and tasks compare two blocks each on the full sets. So no group
    has to fit into a task, and no pairs are written out.
    """
    spark = docs.sparkSession
    folder = fresh_folder(spark, "near-duplicates")
    sketches(docs, *bands_for(similarity, recall), words).write.parquet(f"{folder}/sketches")
    sketched = spark.read.parquet(f"{folder}/sketches")
    key = ["same", "same2"]
    equal = sketched.groupBy(*key).agg(F.min("doc_id").alias("keep_id"), F.count_distinct("doc_id").alias("copies"))
    equal.write.parquet(f"{folder}/equal")
    equal = spark.read.parquet(f"{folder}/equal")
    kept = sketched.join(equal, [*key]).where("doc_id = keep_id").select("doc_id", "copies", "bands").dropDuplicates(["doc_id"])
    buckets = kept.select("doc_id", F.posexplode("bands").alias("band", "bucket"))
    least = buckets.groupBy("band", "bucket").agg(F.min("doc_id").alias("b"), F.max("doc_id").alias("most")).where("b < most")
    groups = components(buckets.join(least, ["band", "bucket"]).select(F.col("doc_id").alias("a"), "b"))
    salts = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")
    large = groups.groupBy("root").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")).where("blocks > 1").select("root", "blocks", salts)
    blocks = F.coalesce("blocks", F.lit(1))
    placed = (
        groups.withColumn("salt", F.pmod(F.hash("node"), F.lit(SALTS))).join(large, ["root", "salt"], "left")
        .select(F.col("node").alias("doc_id"), "root", blocks.alias("blocks"), F.pmod(F.xxhash64("node"), blocks).cast("int").alias("mine"))
    )
    placed = placed.join(kept, "doc_id")
    runs = _sets(docs.join(placed.select("doc_id"), "doc_id", "left_semi"), words).dropDuplicates(["doc_id"])
    pair = F.explode(F.expr("transform(sequence(0, blocks - 1), x -> struct(least(x, mine) AS i, greatest(x, mine) AS j))")).alias("pair")
    kind = docs.schema["doc_id"].dataType.simpleString()
    (
        placed.join(runs, "doc_id").select("doc_id", "root", "mine", "copies", "bands", "runs", pair)
        .select("*", "pair.i", "pair.j").drop("pair").groupBy("root", "i", "j")
        .applyInPandas(lambda members: compare(members, similarity), f"doc_id {kind}, links bigint, root {kind}")
        .write.parquet(f"{folder}/links")
    )
    found = spark.read.parquet(f"{folder}/links")
    classes = components(found.select(F.col("doc_id").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("doc_id").agg(F.sum("links").alias("links"))
    named = (
        equal.join(links.select(F.col("doc_id").alias("keep_id"), "links"), "keep_id", "left")
        .join(classes.select(F.col("node").alias("keep_id"), "root"), "keep_id", "left")
        .select(*key, F.coalesce("root", "keep_id").alias("class_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    )
    found = sketched.join(named, key).select(F.col("doc_id").alias("_id"), "class_id", "n_links").dropDuplicates(["_id"])
    return docs.select("doc_id").distinct().join(found, F.col("doc_id") == F.col("_id"), "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"))


def documents_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near copies among the ``documents`` of ``folder``."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
