"""Exact deduplication through an extendible-hash index kept on shared files.

An index holds one entry per distinct text. Entries live in buckets named by
the leading bits of a 64-bit hash. A directory with a slot for each value of
these bits says which bucket a hash belongs to; it doubles until no bucket
holds too many entries. Rows are sent to the bucket that the directory names,
and are compared and looked up inside it.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weblens.sources.tables import fresh_folder

#: Entries a bucket may hold before it is split.
BUCKET_ROWS = 50_000
#: A directory of up to so many bits (2 million slots, about 100 MB) is sent to every executor.
SENT_BITS = 21


def collapsed_text(text: Column) -> Column:
    """``text`` with each run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _digest(text: Column) -> Column:
    # declared as never null: a join that had to look for nulls would hash every text twice
    return F.coalesce(F.unhex(F.sha2(text, 256)), F.lit(b"")).alias("digest")


def _slot(depth: int) -> Column:
    """The leading ``depth`` bits of the key."""
    return F.shiftrightunsigned("key", 64 - depth)


def directory(keys: DataFrame, bucket_rows: int = BUCKET_ROWS) -> tuple[DataFrame, int]:
    """The directory (slot, depth, bucket) for distinct ``keys`` (key), and the bits that name a slot.

    The directory doubles while a slot has more than ``bucket_rows`` keys. Each
    bucket has the fewest bits with which it fits, so one bucket can have many slots.
    """
    total = keys.count()
    bits = max(1, math.ceil(math.log2(max(1, total) / bucket_rows)))
    while True:
        slots = keys.groupBy(_slot(bits).alias("slot")).agg(F.count("*").alias("n"))
        if bits == 60 or (slots.agg(F.max("n")).first()[0] or 0) <= bucket_rows:  # 60 bits leave 16 keys a slot at most
            break
        bits += 1
    levels = slots.select("slot", "n", F.explode(F.sequence(F.lit(0), F.lit(bits))).alias("level"))
    prefix = F.expr(f"shiftright(slot, {bits} - level)")
    overfull = (
        levels.groupBy("level", prefix.alias("prefix")).agg(F.sum("n").alias("n"))
        .where((F.col("n") > bucket_rows) & (F.col("level") < bits)).drop("n")
    )
    depths = (
        levels.withColumn("prefix", prefix)
        .join(overfull.withColumn("split", F.lit(True)), ["level", "prefix"], "left")
        .groupBy("slot").agg(F.coalesce(F.max(F.when(F.col("split"), F.col("level") + 1)), F.lit(0)).alias("depth"))
    )
    bucket = F.expr(f"shiftleft(1L, depth) + shiftright(slot, {bits} - depth)")
    return depths.withColumn("bucket", bucket), bits


class TextIndex(NamedTuple):
    """Entries (bucket, key, digest, keep_id, group_size) and the directory (slot, bucket) that leads to them."""

    entries: DataFrame
    slots: DataFrame
    bits: int

    def addressed(self, rows: DataFrame) -> DataFrame:
        """``rows`` with the bucket that the directory names for their key."""
        return _addressed(rows, self.slots, self.bits)


def _addressed(rows: DataFrame, slots: DataFrame, bits: int) -> DataFrame:
    return rows.withColumn("slot", _slot(bits)).join(F.broadcast(slots) if bits <= SENT_BITS else slots, "slot").drop("slot")


def build_index(docs: DataFrame, folder: str, bucket_rows: int = BUCKET_ROWS) -> TextIndex:
    """Write the index of all texts of ``docs`` (doc_id, text) to ``folder`` and return it.

    Inside a bucket, rows join an entry only if their whole texts are equal
    byte for byte, so texts whose hashes collide become separate entries of one
    chain. Copies are combined in each task before they are sent, so a text
    with very many copies moves once per task. An entry has the smallest doc_id
    of its text (keep_id) and the number of its rows (group_size).
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", collapsed_text(F.col("text")).alias("text")).withColumn("key", F.xxhash64("text"))
    texts.select("key").distinct().write.parquet(f"{folder}/keys")
    slots, bits = directory(spark.read.parquet(f"{folder}/keys"), bucket_rows)
    slots.select("slot", "bucket").write.parquet(f"{folder}/directory")
    slots = spark.read.parquet(f"{folder}/directory")
    (
        _addressed(texts, slots, bits).groupBy("bucket", "key", "text")
        .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .select("bucket", "key", _digest(F.col("text")), "keep_id", "group_size")
        .repartition("bucket").sortWithinPartitions("bucket", "key")
        .write.parquet(f"{folder}/buckets")
    )
    return TextIndex(spark.read.parquet(f"{folder}/buckets"), slots, bits)


def look_up(docs: DataFrame, index: TextIndex) -> DataFrame:
    """Each row of ``docs`` with its entry: doc_id, keep_id, group_size, kept, text_sha256."""
    text = collapsed_text(F.col("text"))
    keys = index.addressed(docs.select("doc_id", F.xxhash64(text).alias("key"), _digest(text)))
    return keys.join(index.entries, ["bucket", "key", "digest"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def exact_duplicates(docs: DataFrame, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): which document its text is kept in.

    Texts are equal if they are the same after each run of ASCII white space
    became one space; a null text is an empty one. The smallest doc_id of equal
    texts stays. Rows that repeat a doc_id are all counted and all returned; a
    null doc_id never stays while another row has the text. Other columns are
    ignored. An empty table gives an empty result.
    """
    index = build_index(docs, fresh_folder(docs.sparkSession, "text-index"), bucket_rows)
    return look_up(docs, index)


def distinct_documents(docs: DataFrame, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns: exactly one for each distinct text.

    It is the row with the smallest doc_id. Where that doc_id is repeated with
    the same text, one of these rows stays; a doc_id repeated with another text
    is judged for each text by itself.
    """
    def named(doc_id: str) -> Column:
        return F.coalesce(F.col(doc_id).cast("string"), F.lit("")).alias("owner")

    index = build_index(docs, fresh_folder(docs.sparkSession, "text-index"), bucket_rows)
    text = collapsed_text(F.col("text"))
    rows = index.addressed(docs.select(F.struct("*").alias("document"), named("doc_id"), F.xxhash64(text).alias("key"), _digest(text)))
    key = ["bucket", "key", "digest", "owner"]
    entries = index.entries.select("bucket", "key", "digest", named("keep_id"))
    return rows.join(entries, key, "left_semi").dropDuplicates(key).select("document.*")


def documents_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Exact copies among the ``documents`` of ``folder``."""
    return exact_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
