"""Endpoint views in event-time windows, and the stored per-batch view counts.

Windows are half-open, aligned to the epoch, and taken over ``event_time``
(the instant, offset applied); rows without an instant are skipped. With a
slide shorter than the size each row falls in size/slide windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VIEW_KEY = ["query_id", "window_start", "window_end", "endpoint"]


def windowed_endpoint_views(
    logs: DataFrame, size: str = "10 minutes", slide: str | None = "5 minutes", watermark: str | None = None
) -> DataFrame:
    """Requests of any status per endpoint and event-time window; tumbling when ``slide`` is None.

    On a stream, ``watermark`` bounds the state and the lateness accepted.
    """
    if watermark is not None:
        logs = logs.withWatermark("event_time", watermark)
    window = F.window("event_time", size, slide) if slide else F.window("event_time", size)
    return (
        logs.groupBy(window.alias("window"), "endpoint")
        .agg(F.count(F.lit(1)).alias("view_count"))
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "endpoint",
            "view_count",
        )
    )


def hourly_endpoint_views(logs: DataFrame) -> DataFrame:
    """Requests per endpoint per clock hour of event time."""
    return windowed_endpoint_views(logs, "1 hour", None)


def current_endpoint_views(batches: DataFrame) -> DataFrame:
    """The latest stored count per streaming query, window and endpoint.

    Within one query a higher batch id supersedes a lower one; rows repeated
    by a rewritten batch are identical, so whichever copy wins is the same.
    """
    return batches.groupBy(*VIEW_KEY).agg(F.max_by("view_count", "batch_id").alias("view_count"))


def compact_view_batches(batches: DataFrame) -> DataFrame:
    """One row per key: the row of its highest batch id, repeats collapsed.

    Compacting the output again changes nothing, and it yields the same
    current counts as the uncompacted rows.
    """
    latest = batches.groupBy(*VIEW_KEY).agg(F.max(F.struct("batch_id", "view_count")).alias("_latest"))
    return latest.select(
        "query_id",
        F.col("_latest.batch_id").alias("batch_id"),
        "window_start",
        "window_end",
        "endpoint",
        F.col("_latest.view_count").alias("view_count"),
    )
