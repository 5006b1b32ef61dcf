"""Request rates of single hosts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def peak_host_rates(logs: DataFrame, seconds: int = 60) -> DataFrame:
    """Each host's greatest number of requests within any ``seconds``, and when such a span first starts.

    Every row counts; requests without ``event_time`` are left out. A span
    includes its start and excludes its end.

    Requests of the same instant are added up first. Then each hour of a host is
    searched by itself, together with the start of the next hour, into which its
    last spans reach.
    """
    micros, hour = seconds * 1_000_000, max(3600, seconds) * 1_000_000
    instants = logs.where(F.col("event_time").isNotNull()).groupBy("host", F.unix_micros("event_time").alias("at")).agg(F.count(F.lit(1)).alias("n"))
    own = F.floor(F.col("at") / hour)
    reached = F.floor((F.col("at") - micros + 1) / hour)  # the hour of the earliest span that holds this instant
    hours = instants.select("host", "at", "n", own.alias("own"), F.explode(F.array_distinct(F.array(own, reached))).alias("hour"))
    span = Window.partitionBy("host", "hour").orderBy("at").rangeBetween(0, micros - 1)
    starts = hours.withColumn("peak", F.sum("n").over(span)).where("own = hour")
    best = F.max(F.struct("peak", (-F.col("at")).alias("earliness")))
    found = starts.groupBy("host").agg(F.sum("n").alias("requests"), best.alias("best"))
    return found.select("host", "requests", F.col("best.peak").alias("peak_requests"), F.timestamp_micros(-F.col("best.earliness")).alias("peak_start"))
