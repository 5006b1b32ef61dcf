"""Checks and repairs of the date-partitioned request archive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weblens import schema
from weblens.functions.predicates import is_not_found


def archive_date_counts(archive: DataFrame) -> DataFrame:
    """Rows, distinct hosts, 404s and timed rows per ``log_date`` partition.

    Aggregated per (log_date, host) first, so distinct hosts need no second
    pass over the rows and busy hosts are combined map-side.
    """
    per_host = archive.groupBy("log_date", "host").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(is_not_found()).alias("not_found"),
        F.count("duration_ms").alias("timed"),
    )
    return per_host.groupBy("log_date").agg(
        F.sum("requests").alias("requests"),
        F.count("host").alias("hosts"),
        F.sum("not_found").alias("not_found"),
        F.sum("timed").alias("timed"),
    )


def archive_distinct_rows(archive: DataFrame) -> DataFrame:
    """One copy of each distinct archived row (nulls equal to nulls)."""
    return archive.select(*schema.ARCHIVE_COLUMNS).dropDuplicates()


def dates_with_repeats(archive: DataFrame) -> DataFrame:
    """The ``log_date`` values holding at least one exact repeat."""
    return (
        archive.groupBy(*schema.ARCHIVE_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select("log_date")
        .distinct()
    )


def replace_dates(archive: DataFrame, new_rows: DataFrame) -> DataFrame:
    """The archive as re-ingesting ``new_rows`` leaves it: every date they touch is replaced.

    A preview of ``weblens.sources.archive.replace_archive_dates``. The touched
    dates (at most one per day) are collected and filter the archive as an
    in-set predicate, which prunes its date partitions and needs no join.
    """
    touched = [r.log_date for r in new_rows.select("log_date").distinct().collect()]
    kept = archive.where(~F.col("log_date").isin(touched)) if touched else archive
    return new_rows.select(*schema.ARCHIVE_COLUMNS).unionByName(kept.select(*schema.ARCHIVE_COLUMNS))
