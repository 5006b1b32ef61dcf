"""Vectors compressed to one byte for each of their parts.

A codebook for each part holds typical values of it, and a vector is kept as the
numbers of its parts' nearest entries. Components are integers with few distinct
values, so squared differences are not computed for each vector: a table holds
them for every distinct value of a dimension and every entry, and a part's
distances are sums of looked-up rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weblens.sources.tables import fresh_folder

PARTS, ENTRIES, ROUNDS = 16, 64, 2
#: Components are multiplied by SCALE and rounded down. Those beyond LARGEST count as it, so that errors fit 64 bits.
SCALE, LARGEST = 256, 1 << 26


def distances(values: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances of the rows of ``values`` to all ``entries``, both integer matrices of a part's dimensions."""
    total = np.zeros((len(values), len(entries)), np.int64)
    for column, entry in zip(values.T, entries.T):
        dictionary, code = np.unique(column, return_inverse=True)
        total += ((dictionary[:, None] - entry) ** 2)[code]
    return total


def encode(values: np.ndarray, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's nearest entry (the first of equally near ones) and squared error, part by part.

    ``codebook`` has an entry's values of all parts in a row.
    """
    codes, errors = np.empty((len(values), PARTS), np.int64), np.empty((len(values), PARTS), np.int64)
    for part, columns in enumerate(np.split(np.arange(values.shape[1]), PARTS)):
        found = distances(values[:, columns], codebook[:, columns])
        codes[:, part] = found.argmin(axis=1)
        errors[:, part] = found[np.arange(len(values)), codes[:, part]]
    return codes, errors


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("whole").flatten().to_numpy().astype(np.int64).reshape(batch.num_rows, -1)


def improve(vectors: DataFrame, codebook: np.ndarray) -> np.ndarray:
    """``codebook`` with each entry replaced by the mean, rounded down, of the parts that are nearest to it."""
    width = codebook.shape[1] // PARTS

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = np.zeros(codebook.shape, np.int64), np.zeros(codebook.shape, np.int64)
        for batch in batches:
            values = _matrix(batch)
            codes, _ = encode(values, codebook)
            for d in range(codebook.shape[1]):
                count[:, d] += np.bincount(codes[:, d // width], minlength=len(codebook))
                total[:, d] += np.bincount(codes[:, d // width], values[:, d], len(codebook)).astype(np.int64)
        entry, dimension = np.nonzero(count)
        yield pa.RecordBatch.from_arrays(
            [pa.array(a) for a in (entry, dimension, count[entry, dimension], total[entry, dimension])], names=["entry", "dimension", "n", "total"])

    sums = vectors.select("whole").mapInArrow(add_up, "entry long, dimension long, n long, total long")
    better = codebook.copy()
    for r in sums.groupBy("entry", "dimension").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).collect():  # the codebook's size at most
        better[r.entry, r.dimension] = r.total // r.n
    return better


def codebook_digest(codebook: np.ndarray) -> str:
    """SHA-256 of all values by part, entry and place in the part, joined by commas."""
    by_part = codebook.reshape(len(codebook), PARTS, codebook.shape[1] // PARTS).transpose(1, 0, 2)
    return sha256(",".join(map(str, by_part.ravel().tolist())).encode()).hexdigest()


def compress(embeddings: DataFrame) -> DataFrame:
    """Codes of all vectors of ``embeddings`` (vec_id, embedding, label).

    Columns: vec_id, code (two hexadecimal digits for each part), error (squared,
    over all parts), label_error (summed over the rows of equal label, nulls
    together), codebooks_sha256. The codebooks start from the vectors with the
    smallest ids and are improved ROUNDS times over all vectors.

    Rows without a vector, or with a null or non-finite component, are left out,
    and so are vectors of another length than most; that length must be a
    multiple of PARTS. Repeated rows all count. An empty table has no codes;
    other columns are ignored.
    """
    spark = embeddings.sparkSession
    folder = fresh_folder(spark, "vector-codes")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform("embedding", lambda x: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.floor(x.cast("double") * SCALE))).cast("int"))
    kept = embeddings.where(finite).select("vec_id", "label", F.size("embedding").alias("length"), scaled.alias("whole"))
    kept.write.parquet(f"{folder}/whole")
    vectors = spark.read.parquet(f"{folder}/whole")
    lengths = vectors.groupBy("length").count().orderBy(F.desc("count"), F.desc("length")).first()
    length = lengths.length if lengths else PARTS
    if length % PARTS or not length:
        raise ValueError(f"vectors of length {length} can't be cut into {PARTS} equal parts")
    vectors = vectors.where(F.col("length") == length)
    first = vectors.orderBy(F.asc_nulls_last("vec_id"), "whole").limit(ENTRIES).collect()
    codebook = np.array([r.whole for r in first], np.int64).reshape(len(first), length)
    for _ in range(ROUNDS if first else 0):
        codebook = improve(vectors, codebook)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, errors = encode(_matrix(batch), codebook)
            texts = [row.tobytes().hex() for row in codes.astype(np.uint8)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), pa.array(texts, pa.string()), pa.array(errors.sum(axis=1))], names=["vec_id", "label", "code", "error"])

    kinds = {f.name: f.dataType.simpleString() for f in vectors.schema}
    codes = vectors.select("vec_id", "label", "whole").mapInArrow(assign, f"vec_id {kinds['vec_id']}, label {kinds['label']}, code string, error long")
    codes.write.parquet(f"{folder}/codes")
    codes = spark.read.parquet(f"{folder}/codes")
    sums = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return codes.join(sums, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(codebook_digest(codebook)).alias("codebooks_sha256"))


def embeddings_compressed(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of the ``embeddings`` of ``folder``."""
    return compress(spark.read.parquet(f"{folder}/embeddings.parquet"))
