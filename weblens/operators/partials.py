"""Mergeable report partials and their exact merge across runs.

Finished metrics (averages, distinct counts, cut-off lists) cannot be added
across runs. Instead every run stores three additive tables, and any report
over any set of runs is derived from their sums, with thresholds and limits
applied last:

==========================  =====================================  ===========================
table                       values                                 gives
==========================  =====================================  ===========================
host days                   requests, 404s per (log_date, host)    hosts, frequent hosts, 404 hosts
status hours                requests, size sum/min/max per         sizes, statuses, 404s by day
                            (log_date, hour, response_code)        and hour
endpoints                   requests, non-200s, 404s per endpoint  endpoint rankings
==========================  =====================================  ===========================

Stored partials are versioned by ``computed_at``: the latest version of a
run key replaces all earlier ones entirely.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weblens.functions.predicates import is_non_ok, is_not_found
from weblens.operators.topk import top_k


def _log_date(logs: DataFrame) -> Column:
    return F.col("log_date") if "log_date" in logs.columns else F.to_date("date_time").alias("log_date")


def host_day_partials(logs: DataFrame) -> DataFrame:
    """Requests and 404s per log_date and host."""
    return logs.groupBy(_log_date(logs), "host").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(is_not_found()).alias("not_found"),
    )


def status_hour_totals(logs: DataFrame) -> DataFrame:
    """Requests and size sum/min/max per log_date, wall-clock hour and status; the sum is a decimal, so it can't overflow."""
    return logs.groupBy(_log_date(logs), F.hour("date_time").alias("hour"), "response_code").agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum(F.col("content_size").cast("decimal(20,0)")).alias("size_sum"),
        F.min("content_size").alias("size_min"),
        F.max("content_size").alias("size_max"),
    )


def status_hour_partials(logs: DataFrame) -> DataFrame:
    """The status-hour totals with ``size_sum`` as a 64-bit number: sums beyond its range become the nearest one in it."""
    most = F.lit(2**63 - 1)
    return status_hour_totals(logs).withColumn("size_sum", F.greatest(-most, F.least(most, F.col("size_sum"))).cast("bigint"))


def endpoint_partials(logs: DataFrame) -> DataFrame:
    """All, non-200 and 404 requests per endpoint."""
    return logs.groupBy("endpoint").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(is_non_ok()).alias("non_ok"),
        F.count_if(is_not_found()).alias("not_found"),
    )


def latest_versions(runs: DataFrame) -> DataFrame:
    """The rows of each run key's latest ``computed_at``; earlier versions are dropped entirely.

    Spark broadcasts the latest versions, one row per run key, if their size allows.
    """
    latest = runs.groupBy("run_key").agg(F.max("computed_at").alias("computed_at"))
    return runs.join(latest, ["run_key", "computed_at"], "left_semi")


def latest_run_versions(status_hours: DataFrame) -> DataFrame:
    """Per run key: the kept version, how many versions exist, and the kept version's requests."""
    per_version = status_hours.groupBy("run_key", "computed_at").agg(F.sum("requests").alias("requests"))
    return per_version.groupBy("run_key").agg(
        F.max("computed_at").alias("computed_at"),
        F.count(F.lit(1)).alias("versions"),
        F.max_by("requests", "computed_at").alias("requests"),
    )


def reconcile_runs(parse_totals: DataFrame, host_days: DataFrame, status_hours: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Per run key, the parsed lines beside the requests that each partial table holds.

    Takes the latest versions of the four tables. ``mismatches`` counts the
    partial tables whose requests differ from the parsed lines; a table
    without the run has 0 requests. Runs that add up are listed too.
    """
    counts = ["parsed_lines", "rejected_lines", "host_requests", "status_requests", "endpoint_requests"]
    parts = [parse_totals.select("run_key", "parsed_lines", "rejected_lines")] + [
        table.select("run_key", F.col("requests").alias(name))
        for table, name in zip((host_days, status_hours, endpoints), counts[2:])
    ]
    every = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    sums = every.groupBy("run_key").agg(*(F.coalesce(F.sum(c), F.lit(0).cast("bigint")).alias(c) for c in counts))
    differ = [(F.col(c) != F.col("parsed_lines")).cast("int") for c in counts[2:]]
    return sums.withColumn("mismatches", differ[0] + differ[1] + differ[2])


def merge_status_hours(*totals: DataFrame) -> DataFrame:
    """Adds up status-hour totals of different requests, whatever runs or archives they come from."""
    parts = [
        t.select("log_date", "hour", "response_code", "requests", F.col("size_sum").cast("decimal(38,0)").alias("size_sum"), "size_min", "size_max")
        for t in totals
    ]
    return reduce(DataFrame.unionByName, parts).groupBy("log_date", "hour", "response_code").agg(
        F.sum("requests").alias("requests"),
        F.sum("size_sum").alias("size_sum"),
        F.min("size_min").alias("size_min"),
        F.max("size_max").alias("size_max"),
    )


# ---- merged metrics over the latest versions of all runs -------------------


def merged_content_size_stats(status_hours: DataFrame) -> DataFrame:
    """Exact size statistics across runs: summed sizes over summed requests, extreme extremes."""
    requests = F.sum("requests")
    return status_hours.agg(
        F.coalesce(requests, F.lit(0).cast("bigint")).alias("requests"),
        (F.sum(F.col("size_sum").cast("decimal(28,0)")) / requests).cast("double").alias("avg_size"),
        F.min("size_min").alias("min_size"),
        F.max("size_max").alias("max_size"),
    )


def merged_parse_counts(parse_totals: DataFrame) -> DataFrame:
    """Lines read, parsed and rejected, added over all runs; 0 without runs."""
    zero = F.lit(0).cast("bigint")
    return parse_totals.agg(*(F.coalesce(F.sum(c), zero).alias(c) for c in ("total_lines", "parsed_lines", "rejected_lines")))


def merged_status_counts(status_hours: DataFrame, limit: int = 100) -> DataFrame:
    counts = status_hours.groupBy("response_code").agg(F.sum("requests").alias("requests"))
    return counts.orderBy("response_code").limit(limit)


def merged_host_requests(host_days: DataFrame) -> DataFrame:
    return host_days.groupBy("host").agg(F.sum("requests").alias("requests"))


def merged_frequent_hosts(host_days: DataFrame, more_than: int = 10) -> DataFrame:
    """Hosts above the threshold after adding their requests over all runs."""
    return merged_host_requests(host_days).where(F.col("requests") > more_than)


def merged_unique_hosts(host_days: DataFrame) -> DataFrame:
    return host_days.agg(F.count_distinct("host").alias("hosts"))


def _host_day(host_days: DataFrame) -> DataFrame:
    """Requests per (day of month, host), hosts deduplicated across runs and months."""
    return host_days.groupBy(F.dayofmonth("log_date").alias("day"), "host").agg(F.sum("requests").alias("requests"))


def merged_daily_unique_hosts(host_days: DataFrame, limit: int = 30) -> DataFrame:
    per_day = _host_day(host_days).groupBy("day").agg(F.count(F.lit(1)).alias("hosts"))
    return per_day.orderBy("day").limit(limit)


def merged_daily_requests_per_host(host_days: DataFrame, limit: int = 30) -> DataFrame:
    per_day = _host_day(host_days).groupBy("day").agg(
        (F.sum("requests") / F.count(F.lit(1))).cast("double").alias("avg_requests")
    )
    return per_day.orderBy("day").limit(limit)


def merged_endpoint_counts(endpoints: DataFrame) -> DataFrame:
    return endpoints.groupBy("endpoint").agg(
        F.sum("requests").alias("requests"),
        F.sum("non_ok").alias("non_ok"),
        F.sum("not_found").alias("not_found"),
    )


def merged_top_error_endpoints(endpoints: DataFrame, k: int = 10) -> DataFrame:
    totals = endpoints.groupBy("endpoint").agg(F.sum("non_ok").alias("requests")).where(F.col("requests") > 0)
    return top_k(totals, "endpoint", k)


def merged_top_not_found_hosts(host_days: DataFrame, k: int = 25) -> DataFrame:
    totals = host_days.groupBy("host").agg(F.sum("not_found").alias("requests")).where(F.col("requests") > 0)
    return top_k(totals, "host", k)


def merged_not_found_by_hour(status_hours: DataFrame) -> DataFrame:
    return (
        status_hours.where(is_not_found())
        .groupBy("hour")
        .agg(F.sum("requests").alias("requests"))
        .where(F.col("requests") > 0)
        .orderBy("hour")
    )


def merged_not_found_by_day(host_days: DataFrame, limit: int = 100) -> DataFrame:
    per_day = (
        host_days.groupBy(F.dayofmonth("log_date").alias("day"))
        .agg(F.sum("not_found").alias("requests"))
        .where(F.col("requests") > 0)
    )
    return per_day.orderBy("day").limit(limit)
