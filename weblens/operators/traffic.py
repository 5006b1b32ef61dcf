"""Traffic and error aggregates over request records.

Each function takes a DataFrame with the request columns (parsed logs or the
archive) and returns a small aggregated DataFrame. Grouped counts use Spark's
partial (map-side) aggregation, so a host or endpoint that carries a large
share of all rows is combined inside each task before the shuffle. Distinct
host counts shuffle on (group, host) pairs, which are deduplicated map-side
first, so one busy host never lands whole in a single task.

"Day" follows the report's historical meaning, the day of the month of the
written wall clock, so equal days of different months merge; pass
``grain="date"`` for calendar dates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weblens.functions.predicates import is_failed, is_not_found

DAY_OF_MONTH = "day_of_month"
DATE = "date"


def _day(grain: str, ts: str = "date_time") -> Column:
    if grain == DAY_OF_MONTH:
        return F.dayofmonth(ts).alias("day")
    if grain == DATE:
        return F.to_date(ts).alias("day")
    raise ValueError(f"unknown grain {grain!r}; use {DAY_OF_MONTH!r} or {DATE!r}")


def _first(df: DataFrame, key: str, limit: int | None) -> DataFrame:
    ordered = df.orderBy(key)
    return ordered if limit is None else ordered.limit(limit)


def content_size_stats(logs: DataFrame) -> DataFrame:
    """Mean (double), minimum and maximum response size; all null without rows."""
    return logs.agg(
        F.avg("content_size").alias("avg_size"),
        F.min("content_size").alias("min_size"),
        F.max("content_size").alias("max_size"),
    )


def status_counts(logs: DataFrame, limit: int | None = 100) -> DataFrame:
    """Requests per status code, the ``limit`` smallest codes in ascending order."""
    counts = logs.groupBy("response_code").agg(F.count(F.lit(1)).alias("requests"))
    return _first(counts, "response_code", limit)


def host_counts(logs: DataFrame) -> DataFrame:
    """Requests per host text, compared exactly."""
    return logs.groupBy("host").agg(F.count(F.lit(1)).alias("requests"))


def frequent_hosts(logs: DataFrame, more_than: int = 10) -> DataFrame:
    """Hosts with strictly more than ``more_than`` requests; no limit."""
    return host_counts(logs).where(F.col("requests") > more_than)


def endpoint_counts(logs: DataFrame) -> DataFrame:
    """Requests per endpoint text over all statuses."""
    return logs.groupBy("endpoint").agg(F.count(F.lit(1)).alias("requests"))


def method_counts(logs: DataFrame) -> DataFrame:
    """Requests per method text; case matters."""
    return logs.groupBy("method").agg(F.count(F.lit(1)).alias("requests"))


def unique_hosts(logs: DataFrame) -> DataFrame:
    """Exact number of distinct hosts; 0 without rows."""
    return logs.agg(F.count_distinct("host").alias("hosts"))


def _host_days(logs: DataFrame, grain: str) -> DataFrame:
    """Requests per (day, host): the first of two aggregation levels, combined map-side."""
    return logs.groupBy(_day(grain), "host").agg(F.count(F.lit(1)).alias("requests"))


def daily_unique_hosts(logs: DataFrame, grain: str = DAY_OF_MONTH, limit: int | None = 30) -> DataFrame:
    """Distinct hosts per day, the ``limit`` first days ascending."""
    per_day = _host_days(logs, grain).groupBy("day").agg(F.count("host").alias("hosts"))
    return _first(per_day, "day", limit)


def daily_requests_per_host(logs: DataFrame, grain: str = DAY_OF_MONTH, limit: int | None = 30) -> DataFrame:
    """Requests divided by distinct hosts per day (true division), first days ascending."""
    per_day = _host_days(logs, grain).groupBy("day").agg(
        (F.sum("requests") / F.count("host")).cast("double").alias("avg_requests")
    )
    return _first(per_day, "day", limit)


def not_found_count(logs: DataFrame) -> DataFrame:
    """Number of 404 responses; 0 when there are none."""
    return logs.agg(F.count_if(is_not_found()).alias("requests"))


def not_found_by_day(logs: DataFrame, grain: str = DAY_OF_MONTH, limit: int | None = 100) -> DataFrame:
    """404 responses per day ascending; days without any are absent."""
    per_day = logs.where(is_not_found()).groupBy(_day(grain)).agg(F.count(F.lit(1)).alias("requests"))
    return _first(per_day, "day", limit)


def not_found_by_hour(logs: DataFrame) -> DataFrame:
    """404 responses per hour of day (0-23) over all days, ascending."""
    return (
        logs.where(is_not_found())
        .groupBy(F.hour("date_time").alias("hour"))
        .agg(F.count(F.lit(1)).alias("requests"))
        .orderBy("hour")
    )


def outcomes_by(logs: DataFrame, key: str, failed: Column | None = None) -> DataFrame:
    """Successful and failed requests per ``key``; failed defaults to status >= 400."""
    failed = is_failed() if failed is None else failed
    return logs.groupBy(key).agg(
        F.count_if(~failed).alias("successes"),
        F.count_if(failed).alias("failures"),
    )


def outcomes_by_host(logs: DataFrame, failed: Column | None = None) -> DataFrame:
    return outcomes_by(logs, "host", failed)


def outcomes_by_method(logs: DataFrame, failed: Column | None = None) -> DataFrame:
    return outcomes_by(logs, "method", failed)


def status_share(logs: DataFrame) -> DataFrame:
    """Requests and percentage of all responses per status code.

    The total comes from a window over the already-aggregated codes, which
    are few, so the single-partition window is small.
    """
    counts = logs.groupBy("response_code").agg(F.count(F.lit(1)).alias("requests"))
    total = F.sum("requests").over(Window.partitionBy())
    return counts.select(
        "response_code",
        "requests",
        (F.lit(100.0) * F.col("requests") / total).alias("pct"),
    )


def duration_stats(logs: DataFrame, which: Column) -> DataFrame:
    """Count, mean and total processing time of the rows ``which`` selects; null durations skipped."""
    timed = logs.where(which & F.col("duration_ms").isNotNull())
    return timed.agg(
        F.count(F.lit(1)).alias("timed_requests"),
        F.avg("duration_ms").alias("avg_ms"),
        F.sum("duration_ms").alias("total_ms"),
    )


def success_duration(logs: DataFrame, failed: Column | None = None) -> DataFrame:
    failed = is_failed() if failed is None else failed
    return duration_stats(logs, ~failed)


def failure_duration(logs: DataFrame, failed: Column | None = None) -> DataFrame:
    failed = is_failed() if failed is None else failed
    return duration_stats(logs, failed)


def endpoint_latency(logs: DataFrame) -> DataFrame:
    """Requests with a processing time per endpoint, and the median, 95th, 99th percentile and maximum of it.

    A percentile is the smallest time that at least so many percent of the
    endpoint's requests don't exceed, so it is always a time that occurs.
    Requests are first counted per endpoint and time; what is then sorted
    grows with an endpoint's distinct times, not with its requests.
    """
    times = logs.where(F.col("duration_ms").isNotNull()).groupBy("endpoint", "duration_ms").agg(F.count(F.lit(1)).alias("n"))
    of_endpoint = Window.partitionBy("endpoint")
    ranked = times.select(
        "endpoint", "duration_ms",
        F.sum("n").over(of_endpoint.orderBy("duration_ms")).alias("so_far"),
        F.sum("n").over(of_endpoint).alias("total"),
    )

    def percentile(percent: int, name: str) -> Column:
        return F.min(F.when(F.col("so_far") * 100 >= F.col("total") * percent, F.col("duration_ms"))).alias(name)

    return ranked.groupBy("endpoint").agg(
        F.max("total").alias("timed_requests"),
        percentile(50, "median_ms"), percentile(95, "p95_ms"), percentile(99, "p99_ms"),
        F.max("duration_ms").alias("max_ms"),
    )


def daily_requests_and_errors(logs: DataFrame, failed: Column | None = None) -> DataFrame:
    """Requests and failures per calendar date of the wall clock; the dashboard's line series."""
    failed = is_failed() if failed is None else failed
    return logs.groupBy(F.to_date("date_time").alias("date")).agg(
        F.count(F.lit(1)).alias("total_requests"),
        F.count_if(failed).alias("total_errors"),
    )


def approx_unique_hosts(logs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct hosts (relative standard deviation ``rsd``)."""
    return logs.agg(F.approx_count_distinct("host", rsd).alias("hosts"))


def approx_daily_unique_hosts(logs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct hosts per calendar date of the wall clock."""
    return logs.groupBy(F.to_date("date_time").alias("date")).agg(
        F.approx_count_distinct("host", rsd).alias("hosts")
    )


def error_counts(logs: DataFrame, *keys: Column) -> DataFrame:
    """Requests, failed ones (status 400 or above) and their share, for each value of ``keys``."""
    requests, errors = F.count(F.lit(1)), F.count_if(is_failed())
    return logs.groupBy(*keys).agg(requests.alias("requests"), errors.alias("errors"), (errors / requests).alias("error_rate"))


def error_rates_by_hour(logs: DataFrame) -> DataFrame:
    """The share of failed requests in each hour of day (by wall clock), over all dates: hour, usual_rate."""
    return error_counts(logs, F.hour("date_time").alias("hour")).select("hour", F.col("error_rate").alias("usual_rate"))
