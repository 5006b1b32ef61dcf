"""Stored per-batch windowed view counts.

Every micro-batch appends its updated (window, endpoint) counts with its
batch id under ``query_id=<id>/``. A retried batch appends identical rows,
and readers take each key's row of the highest batch id, so retries and
rewrites never change the answer. Compaction folds the stored rows to one
per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weblens import schema
from weblens.operators.views import compact_view_batches

COLUMNS = [f.name for f in schema.VIEW_BATCH.fields]


def read_view_batches(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schema.VIEW_BATCH).parquet(path).select(*COLUMNS)


def append_view_batch(views: DataFrame, path: str, query_id: str, batch_id: int) -> None:
    """Appends one micro-batch of (window_start, window_end, endpoint, view_count) rows."""
    rows = views.select(
        F.lit(query_id).alias("query_id"),
        F.lit(batch_id).cast("bigint").alias("batch_id"),
        "window_start",
        "window_end",
        "endpoint",
        "view_count",
    )
    rows.write.partitionBy("query_id").mode("append").parquet(path)


def write_view_batches(batches: DataFrame, path: str) -> None:
    """Replaces the stored rows of the query ids in ``batches``; other queries stay."""
    (
        batches.select(*COLUMNS)
        .write.partitionBy("query_id")
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .parquet(path)
    )


def compact_view_store(spark: SparkSession, path: str) -> DataFrame:
    """Replaces the stored rows with one row per key; returns the compacted rows.

    The compacted rows are checkpointed to the shared folder first, since a
    job cannot overwrite the folders it reads. Run it for queries that are
    not writing at the same time.
    """
    compacted = compact_view_batches(read_view_batches(spark, path)).checkpoint()
    write_view_batches(compacted, path)
    return compacted
