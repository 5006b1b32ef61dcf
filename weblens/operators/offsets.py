"""Completeness of a topic: which offsets are there."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Offsets that are put in order together; only the ranges of these blocks are ordered as a whole.
BLOCK = 1_000_000


def _ranges(parts: DataFrame, *keys: str) -> DataFrame:
    """Joins ``parts`` (first_offset, last_offset) that follow each other without a gap, within equal ``keys``."""
    in_order = Window.partitionBy(*keys).orderBy("first_offset", "last_offset")
    begins = F.coalesce(F.col("first_offset") > F.lag("last_offset").over(in_order) + 1, F.lit(True))
    numbered = parts.withColumn("begins", begins.cast("int")).withColumn("range", F.sum("begins").over(in_order))
    return numbered.groupBy(*keys, "range").agg(F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset")).drop("range")


def offset_ranges(messages: DataFrame, block: int = BLOCK) -> DataFrame:
    """The unbroken offset ranges of each topic and partition, and how many offsets are missing before each.

    ``missing_before`` is null for a partition's first range. A message that was read twice counts once.
    """
    offsets = messages.select(
        "topic", "partition", F.floor(F.col("offset") / block).alias("block"), F.col("offset").alias("first_offset"), F.col("offset").alias("last_offset"))
    ranges = _ranges(_ranges(offsets, "topic", "partition", "block").drop("block"), "topic", "partition")
    before = F.lag("last_offset").over(Window.partitionBy("topic", "partition").orderBy("first_offset"))
    return ranges.select(
        "topic", "partition", "first_offset", "last_offset", (F.col("last_offset") - F.col("first_offset") + 1).alias("messages"),
        (F.col("first_offset") - before - 1).alias("missing_before"))
