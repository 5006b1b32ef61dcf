"""The nineteen-metric traffic and error report, as one long table.

``report(run_key, metric, item, position, long_value, double_value)`` holds
one row per scalar metric (``item`` null) and one row per entry of a listed
metric. ``position`` numbers the entries of ranked and first-n lists; it is
null elsewhere. Two of the lists (frequent hosts, endpoint counts) grow with
the data, which is why the report is a table and not a row of maps.

The report is derived from the additive partials of ``weblens.operators.partials``
grouped by ``run_key``, so the same code reports on one run or on any merge
of runs: merging is adding partials, and every threshold and limit is applied
after the merge.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weblens.functions.predicates import is_not_found
from weblens.operators import partials
from weblens.operators.topk import top_k_per_group

# Metric names, in report order, as dashboards know them.
REQUESTS = "num_requests"
PARSED_REQUESTS = "num_successful_requests"
REJECTED_REQUESTS = "num_failed_requests"
AVG_CONTENT_SIZE = "content_sizes_avg"
MIN_CONTENT_SIZE = "content_size_min"
MAX_CONTENT_SIZE = "content_size_max"
UNIQUE_HOSTS = "unique_host_count"
NOT_FOUND = "bad_records"
STATUS_COUNTS = "http_codes"
FREQUENT_HOSTS = "host_more_than_10"
ENDPOINT_COUNTS = "endpoints"
TOP_ERROR_ENDPOINTS = "top_ten_rrr_URLs"
DAILY_UNIQUE_HOSTS = "daily_hosts_list"
DAILY_REQUESTS_PER_HOST = "avg_daily_req_per_host_list"
NOT_FOUND_ENDPOINTS = "bad_unique_endpoints_pick_40"
TOP_NOT_FOUND_ENDPOINTS = "bad_endpoints_top_20"
TOP_NOT_FOUND_HOSTS = "err_hosts_top_25"
NOT_FOUND_BY_DAY = "err_by_date"
NOT_FOUND_BY_HOUR = "err_hour_list"

METRICS = (
    REQUESTS, PARSED_REQUESTS, REJECTED_REQUESTS, AVG_CONTENT_SIZE, MIN_CONTENT_SIZE,
    MAX_CONTENT_SIZE, UNIQUE_HOSTS, NOT_FOUND, STATUS_COUNTS, FREQUENT_HOSTS, ENDPOINT_COUNTS,
    TOP_ERROR_ENDPOINTS, DAILY_UNIQUE_HOSTS, DAILY_REQUESTS_PER_HOST, NOT_FOUND_ENDPOINTS,
    TOP_NOT_FOUND_ENDPOINTS, TOP_NOT_FOUND_HOSTS, NOT_FOUND_BY_DAY, NOT_FOUND_BY_HOUR,
)

RUN = "run_key"
_ENTRY_FIELDS = ("metric", "item", "position", "long_value", "double_value")
_ENTRY_TYPES = ("string", "string", "int", "bigint", "double")


def _entry(metric: str, item: str | None = None, position: str | None = None,
           long_value: str | None = None, double_value: str | None = None,
           when: str | None = None) -> str:
    """One report row as a SQL struct expression; null (and so not emitted) where ``when`` is false."""
    values = (f"'{metric}'", item, position, long_value, double_value)
    fields = ", ".join(
        f"'{n}', CAST({'NULL' if v is None else v} AS {t})" for v, n, t in zip(values, _ENTRY_FIELDS, _ENTRY_TYPES)
    )
    entry = f"named_struct({fields})"
    return entry if when is None else f"IF({when}, {entry}, NULL)"


def _emit(df: DataFrame, *entries: str) -> DataFrame:
    """Report rows for every non-null entry of every row of ``df``."""
    return df.selectExpr(RUN, f"inline(filter(array({', '.join(entries)}), e -> e IS NOT NULL))")


def report_from_partials(
    host_days: DataFrame,
    status_hours: DataFrame,
    endpoints: DataFrame,
    parse_totals: DataFrame | None = None,
    more_than: int = 10,
) -> DataFrame:
    """All nineteen metrics per ``run_key`` from partials that carry a ``run_key`` column.

    ``parse_totals(run_key, total_lines, parsed_lines, rejected_lines)`` gives the
    parse-outcome counts; without it the parsed count is the summed requests
    and the other two are left null. Each branch below reads one aggregate
    and emits every metric it determines, so the whole report is a handful
    of aggregations and a ranking for each cut-off list. With ``parse_totals``
    a run without any valid line has all eight scalar metrics too: counts are
    0 and sizes null.
    """
    col = F.col
    out: list[DataFrame] = []

    def every_run(df: DataFrame) -> DataFrame:
        """``df`` and a row without values for each run."""
        return df if parse_totals is None else df.unionByName(parse_totals.select(RUN), allowMissingColumns=True)

    # Run-level scalars from the status hours.
    sizes = every_run(status_hours.select(RUN, "response_code", "requests", "size_sum", "size_min", "size_max")).groupBy(RUN).agg(
        F.sum("requests").alias("requests"),
        (F.sum(F.col("size_sum").cast("decimal(28,0)")) / F.sum("requests")).cast("double").alias("avg"),
        F.min("size_min").alias("min"),
        F.max("size_max").alias("max"),
        F.sum(F.when(is_not_found(), col("requests")).otherwise(0)).alias("not_found"),
    )
    size_entries = [
        _entry(AVG_CONTENT_SIZE, double_value="`avg`"),
        _entry(MIN_CONTENT_SIZE, long_value="`min`"),
        _entry(MAX_CONTENT_SIZE, long_value="`max`"),
        _entry(NOT_FOUND, long_value="`not_found`"),
    ]
    if parse_totals is None:
        size_entries = [
            _entry(REQUESTS),
            _entry(PARSED_REQUESTS, long_value="`requests`"),
            _entry(REJECTED_REQUESTS),
        ] + size_entries
    else:
        out.append(_emit(
            parse_totals,
            _entry(REQUESTS, long_value="`total_lines`"),
            _entry(PARSED_REQUESTS, long_value="`parsed_lines`"),
            _entry(REJECTED_REQUESTS, long_value="`rejected_lines`"),
        ))
    out.append(_emit(sizes, *size_entries))

    # Status codes: the first 100 per run.
    statuses = top_k_per_group(
        status_hours.groupBy(RUN, "response_code").agg(F.sum("requests").alias("requests")),
        [RUN], "response_code", 100, value=None,
    )
    out.append(_emit(statuses, _entry(STATUS_COUNTS, item="`response_code`", long_value="`requests`")))

    # Hosts: the distinct count, the frequent ones, and the 404 ranking.
    hosts = host_days.groupBy(RUN, "host").agg(F.sum("requests").alias("requests"), F.sum("not_found").alias("not_found"))
    out.append(_emit(every_run(hosts.select(RUN, "host")).groupBy(RUN).agg(F.count("host").alias("n")), _entry(UNIQUE_HOSTS, long_value="`n`")))
    out.append(_emit(hosts, _entry(FREQUENT_HOSTS, item="`host`", long_value="`requests`",
                                   when=f"requests > {more_than}")))
    host_ranks = top_k_per_group(hosts.where("not_found > 0"), [RUN], "host", 25, "not_found")
    out.append(_emit(host_ranks, _entry(TOP_NOT_FOUND_HOSTS, item="`host`", position="`rank`", long_value="`not_found`")))

    # Endpoints: all counts, plus three rankings.
    per_endpoint = endpoints.groupBy(RUN, "endpoint").agg(
        F.sum("requests").alias("requests"), F.sum("non_ok").alias("non_ok"), F.sum("not_found").alias("not_found")
    )
    out.append(_emit(per_endpoint, _entry(ENDPOINT_COUNTS, item="`endpoint`", long_value="`requests`")))
    errors = top_k_per_group(per_endpoint.where("non_ok > 0"), [RUN], "endpoint", 10, "non_ok")
    out.append(_emit(errors, _entry(TOP_ERROR_ENDPOINTS, item="`endpoint`", position="`rank`", long_value="`non_ok`")))
    missing = per_endpoint.where("not_found > 0")
    first = top_k_per_group(missing, [RUN], "endpoint", 40, value=None)
    out.append(_emit(first, _entry(NOT_FOUND_ENDPOINTS, item="`endpoint`", position="`rank`")))
    most = top_k_per_group(missing, [RUN], "endpoint", 20, "not_found")
    out.append(_emit(most, _entry(TOP_NOT_FOUND_ENDPOINTS, item="`endpoint`", position="`rank`", long_value="`not_found`")))

    # Days of the month: distinct hosts and requests per host, the first 30.
    days = (
        host_days.groupBy(RUN, F.dayofmonth("log_date").alias("day"), "host")
        .agg(F.sum("requests").alias("requests"))
        .groupBy(RUN, "day")
        .agg(F.count(F.lit(1)).alias("hosts"), (F.sum("requests") / F.count(F.lit(1))).alias("avg"))
    )
    days = top_k_per_group(days, [RUN], "day", 30, value=None)
    out.append(_emit(days, _entry(DAILY_UNIQUE_HOSTS, item="`day`", long_value="`hosts`"),
                     _entry(DAILY_REQUESTS_PER_HOST, item="`day`", double_value="`avg`")))

    # 404s by day of the month (first 100) and by hour.
    by_day = (
        host_days.groupBy(RUN, F.dayofmonth("log_date").alias("day"))
        .agg(F.sum("not_found").alias("requests"))
        .where(col("requests") > 0)
    )
    by_day = top_k_per_group(by_day, [RUN], "day", 100, value=None)
    out.append(_emit(by_day, _entry(NOT_FOUND_BY_DAY, item="`day`", long_value="`requests`")))
    by_hour = status_hours.where(is_not_found()).groupBy(RUN, "hour").agg(F.sum("requests").alias("requests")).where(col("requests") > 0)
    out.append(_emit(by_hour, _entry(NOT_FOUND_BY_HOUR, item="`hour`", long_value="`requests`")))

    return reduce(DataFrame.unionByName, out)


def report_scalars(parsed: DataFrame) -> DataFrame:
    """The eight scalar metrics straight from parsed lines, in one row.

    Aggregated by host first (rejected lines form the null-host group), so the
    distinct host count needs no second pass and a busy host is combined
    map-side.
    """
    valid = F.col("is_valid")
    per_host = parsed.groupBy("host").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(valid).alias("parsed"),
        F.sum(F.col("content_size").cast("decimal(20,0)")).alias("size_sum"),
        F.count("content_size").alias("sizes"),
        F.min("content_size").alias("min_size"),
        F.max("content_size").alias("max_size"),
        F.count_if(valid & is_not_found()).alias("not_found"),
    )
    lines = F.coalesce(F.sum("lines"), F.lit(0).cast("bigint"))
    parsed_lines = F.coalesce(F.sum("parsed"), F.lit(0).cast("bigint"))
    return per_host.agg(
        lines.alias("num_requests"),
        parsed_lines.alias("num_parsed"),
        (lines - parsed_lines).alias("num_rejected"),
        (F.sum("size_sum") / F.sum("sizes")).cast("double").alias("avg_size"),
        F.min("min_size").alias("min_size"),
        F.max("max_size").alias("max_size"),
        F.count("host").alias("unique_hosts"),
        F.coalesce(F.sum("not_found"), F.lit(0).cast("bigint")).alias("not_found"),
    )


def summary_report(parsed: DataFrame, run_key: str) -> DataFrame:
    """The nineteen-metric report of parsed lines under ``run_key``, without storing anything.

    Computes the three partials and the parse totals from ``parsed`` and
    derives the report from them. The stored daily job
    (``weblens.plans.batch_jobs.run_daily_report``) computes the same in one
    aggregation and keeps the partials for later merges.
    """
    logs = parsed.where(F.col("is_valid"))

    def keyed(df: DataFrame) -> DataFrame:
        return df.withColumn(RUN, F.lit(run_key))

    totals = parsed.agg(
        F.count(F.lit(1)).alias("total_lines"),
        F.count_if(F.col("is_valid")).alias("parsed_lines"),
        F.count_if(~F.col("is_valid")).alias("rejected_lines"),
    )
    return report_from_partials(
        keyed(partials.host_day_partials(logs)),
        keyed(partials.status_hour_totals(logs)),
        keyed(partials.endpoint_partials(logs)),
        parse_totals=keyed(totals),
    )


def merge_runs(
    host_days: DataFrame,
    status_hours: DataFrame,
    endpoints: DataFrame,
    run_key: str,
    parse_totals: DataFrame | None = None,
) -> DataFrame:
    """One report over the latest version of every stored run, labelled ``run_key``.

    Runs are added as partials; thresholds and limits apply after the merge.
    ``parse_totals`` (stored per run version by the daily job) adds the
    parse-outcome counts; without it they are null.
    """

    def merged(df: DataFrame) -> DataFrame:
        return partials.latest_versions(df).withColumn(RUN, F.lit(run_key))

    totals = None
    if parse_totals is not None:
        totals = partials.merged_parse_counts(merged(parse_totals)).withColumn(RUN, F.lit(run_key))
    return report_from_partials(merged(host_days), merged(status_hours), merged(endpoints), parse_totals=totals)
