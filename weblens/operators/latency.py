"""Percentiles of processing times over any set of days or runs, from stored sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weblens.functions.predicates import is_failed

#: Size of a sketch. A percentile's rank is off by at most 1 % of all requests, nearly always by less than half of that.
SKETCH_SIZE = 800
PERCENTS = {"median_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}


def duration_sketches(logs: DataFrame, *keys: str) -> DataFrame:
    """A mergeable summary of the processing times for each value of ``keys``, failed requests (status 400 or above) apart.

    Requests without a processing time are left out. A sketch takes some 18 KB at most, however many requests it covers.
    """
    timed = logs.where(F.col("duration_ms").isNotNull())
    return timed.groupBy(*keys, is_failed().alias("failed")).agg(F.kll_sketch_agg_bigint("duration_ms", F.lit(SKETCH_SIZE)).alias("durations"))


def merged_durations(sketches: DataFrame, *keys: str) -> DataFrame:
    """Requests and their median, 95th and 99th percentile over all ``sketches`` of equal ``keys``."""
    merged = sketches.groupBy(*keys).agg(F.kll_merge_agg_bigint("durations").alias("durations"))
    found = merged.withColumn("at", F.kll_sketch_get_quantile_bigint("durations", F.array(*map(F.lit, PERCENTS.values()))))
    return found.select(
        *keys, F.kll_sketch_get_n_bigint("durations").alias("timed_requests"), *(F.col("at")[i].alias(name) for i, name in enumerate(PERCENTS)))
