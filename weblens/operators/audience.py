"""Distinct hosts over any span of dates, from one stored sketch per date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Base-2 logarithm of a sketch's registers: 16 KB a date, and a standard error of 0.8 %.
REGISTERS = 14


def host_sketches(logs: DataFrame) -> DataFrame:
    """One mergeable summary of its distinct hosts for each ``log_date``."""
    return logs.groupBy("log_date").agg(F.hll_sketch_agg("host", REGISTERS).alias("sketch"))


def hosts_between(sketches: DataFrame, first: str, last: str) -> DataFrame:
    """Estimated distinct hosts from date ``first`` to ``last``, both included, in one row."""
    span = sketches.where(F.col("log_date").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    return span.agg(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("sketch")), F.lit(0).cast("bigint")).alias("hosts"))


def trailing_hosts(sketches: DataFrame, *days: int) -> DataFrame:
    """For each date, the estimated distinct hosts of the last so many ``days``, its own included.

    Columns: log_date and ``hosts_<n>_days`` for each number. Each date's sketch
    is handed to the dates whose span it lies in.
    """
    reached = F.explode(F.sequence("log_date", F.date_add("log_date", max(days) - 1))).alias("to_date")
    spans = sketches.select("log_date", "sketch", reached).join(sketches.select(F.col("log_date").alias("to_date")), "to_date", "left_semi")
    age = F.date_diff("to_date", "log_date")
    return spans.groupBy(F.col("to_date").alias("log_date")).agg(
        *(F.hll_sketch_estimate(F.hll_union_agg(F.when(age < n, F.col("sketch")))).alias(f"hosts_{n}_days") for n in days))
