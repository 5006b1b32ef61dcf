"""Reports over the request archive (``archived_requests``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weblens import schema
from weblens.operators import archive as archive_ops
from weblens.operators import audience, latency, parsing, partials, rates, topk, traffic, views, visits
from weblens.sources.tables import fresh_folder, read_table

ARCHIVE = "archived_requests"


def archived_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, ARCHIVE).select(*schema.ARCHIVE_COLUMNS)


def content_size_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, minimum and maximum response size over all archived requests."""
    return traffic.content_size_stats(archived_requests(spark, tables_dir))


def status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per status code, first 100 codes ascending (the dashboard's bar dataset)."""
    return traffic.status_counts(archived_requests(spark, tables_dir))


def host_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per host or IP address."""
    return traffic.host_counts(archived_requests(spark, tables_dir))


def frequent_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hosts with strictly more than 10 requests."""
    return traffic.frequent_hosts(archived_requests(spark, tables_dir))


def endpoint_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per endpoint over all statuses."""
    return traffic.endpoint_counts(archived_requests(spark, tables_dir))


def method_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per HTTP method (the dashboard's method dataset)."""
    return traffic.method_counts(archived_requests(spark, tables_dir))


def unique_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact number of distinct hosts."""
    return traffic.unique_hosts(archived_requests(spark, tables_dir))


def daily_unique_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct hosts per day of month, first 30 days ascending."""
    return traffic.daily_unique_hosts(archived_requests(spark, tables_dir))


def daily_requests_per_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per distinct host for each day of month, first 30 days ascending."""
    return traffic.daily_requests_per_host(archived_requests(spark, tables_dir))


def not_found_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of 404 responses."""
    return traffic.not_found_count(archived_requests(spark, tables_dir))


def not_found_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """404 responses per day of month, ascending."""
    return traffic.not_found_by_day(archived_requests(spark, tables_dir))


def not_found_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """404 responses per hour of day, ascending."""
    return traffic.not_found_by_hour(archived_requests(spark, tables_dir))


def top_error_endpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 endpoints with the most non-200 responses."""
    return topk.top_error_endpoints(archived_requests(spark, tables_dir))


def not_found_endpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 40 distinct endpoints, ascending, that returned 404."""
    return topk.not_found_endpoints(archived_requests(spark, tables_dir))


def top_not_found_endpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 endpoints with the most 404 responses."""
    return topk.top_not_found_endpoints(archived_requests(spark, tables_dir))


def top_not_found_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 25 hosts with the most 404 responses."""
    return topk.top_not_found_hosts(archived_requests(spark, tables_dir))


def outcomes_by_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Successful (status below 400) and failed requests per host."""
    return traffic.outcomes_by_host(archived_requests(spark, tables_dir))


def outcomes_by_method(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Successful and failed requests per HTTP method."""
    return traffic.outcomes_by_method(archived_requests(spark, tables_dir))


def status_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percentage of all responses per status code."""
    return traffic.status_share(archived_requests(spark, tables_dir))


def success_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean and total processing time of successful requests."""
    return traffic.success_duration(archived_requests(spark, tables_dir))


def failure_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean and total processing time of failed requests."""
    return traffic.failure_duration(archived_requests(spark, tables_dir))


def daily_requests_and_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests and errors per calendar date (the dashboard's line chart)."""
    return traffic.daily_requests_and_errors(archived_requests(spark, tables_dir))


def approx_unique_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct hosts (HyperLogLog++, about 1% standard error)."""
    return traffic.approx_unique_hosts(archived_requests(spark, tables_dir))


def approx_daily_unique_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct hosts per calendar date."""
    return traffic.approx_daily_unique_hosts(archived_requests(spark, tables_dir))


def windowed_endpoint_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views per endpoint in 10-minute event-time windows sliding by 5 minutes."""
    return views.windowed_endpoint_views(archived_requests(spark, tables_dir))


def hourly_endpoint_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views per endpoint per clock hour of event time."""
    return views.hourly_endpoint_views(archived_requests(spark, tables_dir))


def archive_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four-column form: instant, method, status, size."""
    return parsing.archive_projection(archived_requests(spark, tables_dir))


def non_ok_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived requests with a status other than 200."""
    return parsing.non_ok_requests(archived_requests(spark, tables_dir))


def not_found_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived requests that returned 404."""
    return parsing.not_found_requests(archived_requests(spark, tables_dir))


def host_day_partials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mergeable requests and 404s per log_date and host."""
    return partials.host_day_partials(archived_requests(spark, tables_dir))


def status_hour_partials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mergeable requests and size sum/min/max per log_date, hour and status."""
    return partials.status_hour_partials(archived_requests(spark, tables_dir))


def endpoint_partials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mergeable all, non-200 and 404 requests per endpoint."""
    return partials.endpoint_partials(archived_requests(spark, tables_dir))


def archive_date_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct hosts, 404s and timed rows per date partition."""
    return archive_ops.archive_date_counts(archived_requests(spark, tables_dir))


def endpoint_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typical and worst processing times per endpoint, which an overall mean hides."""
    return traffic.endpoint_latency(archived_requests(spark, tables_dir))


def page_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How visitors move through the site: each endpoint's successors within a visit."""
    return visits.page_transitions(archived_requests(spark, tables_dir))


def peak_host_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each host's busiest 60 seconds, to find floods and choose a rate limit."""
    return rates.peak_host_rates(archived_requests(spark, tables_dir))


def trailing_unique_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct hosts of the 7 and 30 days up to each date, from sketches that are stored once per date."""
    store = fresh_folder(spark, "host-sketches")
    audience.host_sketches(archived_requests(spark, tables_dir)).write.parquet(store)
    return audience.trailing_hosts(spark.read.parquet(store), 7, 30)


def stored_duration_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typical and worst processing times of successful and failed requests over all dates, from sketches stored once per date."""
    store = fresh_folder(spark, "duration-sketches")
    latency.duration_sketches(archived_requests(spark, tables_dir), "log_date").write.parquet(store)
    return latency.merged_durations(spark.read.parquet(store), "failed")


def host_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits of each host, separated by 30 minutes without a request."""
    return visits.host_visits(archived_requests(spark, tables_dir))


# ---- DuckDB SQL stating what each query returns -----------------------------

CONTENT_SIZE_STATS_SQL = """
SELECT avg(content_size)::DOUBLE AS avg_size, min(content_size) AS min_size, max(content_size) AS max_size
FROM archived_requests
"""
STATUS_COUNTS_SQL = """
SELECT response_code, count(*) AS requests FROM archived_requests
GROUP BY response_code ORDER BY response_code LIMIT 100
"""
HOST_COUNTS_SQL = "SELECT host, count(*) AS requests FROM archived_requests GROUP BY host"
FREQUENT_HOSTS_SQL = "SELECT host, count(*) AS requests FROM archived_requests GROUP BY host HAVING count(*) > 10"
ENDPOINT_COUNTS_SQL = "SELECT endpoint, count(*) AS requests FROM archived_requests GROUP BY endpoint"
METHOD_COUNTS_SQL = "SELECT method, count(*) AS requests FROM archived_requests GROUP BY method"
UNIQUE_HOSTS_SQL = "SELECT count(DISTINCT host) AS hosts FROM archived_requests"
DAILY_UNIQUE_HOSTS_SQL = """
SELECT CAST(day(date_time) AS INTEGER) AS day, count(DISTINCT host) AS hosts FROM archived_requests
GROUP BY 1 ORDER BY 1 LIMIT 30
"""
DAILY_REQUESTS_PER_HOST_SQL = """
SELECT CAST(day(date_time) AS INTEGER) AS day, (count(*) / count(DISTINCT host))::DOUBLE AS avg_requests
FROM archived_requests GROUP BY 1 ORDER BY 1 LIMIT 30
"""
NOT_FOUND_COUNT_SQL = "SELECT count(*) FILTER (WHERE response_code = 404) AS requests FROM archived_requests"
NOT_FOUND_BY_DAY_SQL = """
SELECT CAST(day(date_time) AS INTEGER) AS day, count(*) AS requests FROM archived_requests
WHERE response_code = 404 GROUP BY 1 ORDER BY 1 LIMIT 100
"""
NOT_FOUND_BY_HOUR_SQL = """
SELECT CAST(hour(date_time) AS INTEGER) AS hour, count(*) AS requests FROM archived_requests
WHERE response_code = 404 GROUP BY 1 ORDER BY 1
"""


def _ranked_sql(key: str, where: str, k: int) -> str:
    return f"""
SELECT CAST(row_number() OVER (ORDER BY requests DESC, {key}) AS INTEGER) AS rank, {key}, requests
FROM (SELECT {key}, count(*) AS requests FROM archived_requests WHERE {where} GROUP BY {key})
ORDER BY requests DESC, {key} LIMIT {k}
"""


TOP_ERROR_ENDPOINTS_SQL = _ranked_sql("endpoint", "response_code <> 200", 10)
TOP_NOT_FOUND_ENDPOINTS_SQL = _ranked_sql("endpoint", "response_code = 404", 20)
TOP_NOT_FOUND_HOSTS_SQL = _ranked_sql("host", "response_code = 404", 25)
NOT_FOUND_ENDPOINTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY endpoint) AS INTEGER) AS position, endpoint
FROM (SELECT DISTINCT endpoint FROM archived_requests WHERE response_code = 404)
ORDER BY endpoint LIMIT 40
"""
OUTCOMES_BY_HOST_SQL = """
SELECT host, count(*) FILTER (WHERE response_code < 400) AS successes,
       count(*) FILTER (WHERE response_code >= 400) AS failures
FROM archived_requests GROUP BY host
"""
OUTCOMES_BY_METHOD_SQL = """
SELECT method, count(*) FILTER (WHERE response_code < 400) AS successes,
       count(*) FILTER (WHERE response_code >= 400) AS failures
FROM archived_requests GROUP BY method
"""
STATUS_SHARE_SQL = """
SELECT response_code, count(*) AS requests, (100.0 * count(*) / sum(count(*)) OVER ())::DOUBLE AS pct
FROM archived_requests GROUP BY response_code
"""


def _duration_sql(which: str) -> str:
    return f"""
SELECT count(*) AS timed_requests, avg(duration_ms)::DOUBLE AS avg_ms, CAST(sum(duration_ms) AS BIGINT) AS total_ms
FROM archived_requests WHERE {which} AND duration_ms IS NOT NULL
"""


SUCCESS_DURATION_SQL = _duration_sql("response_code < 400")
FAILURE_DURATION_SQL = _duration_sql("response_code >= 400")
DAILY_REQUESTS_AND_ERRORS_SQL = """
SELECT CAST(date_time AS DATE) AS date, count(*) AS total_requests,
       count(*) FILTER (WHERE response_code >= 400) AS total_errors
FROM archived_requests GROUP BY 1
"""


def sliding_views_sql(source: str, size_s: int, slide_s: int) -> str:
    """Views per endpoint and half-open epoch-aligned window over ``source`` (event_time, endpoint)."""
    return f"""
WITH b AS (
  SELECT endpoint, CAST(floor(epoch(event_time) / {slide_s}) AS BIGINT) * {slide_s} AS last_start, epoch(event_time) AS t
  FROM ({source}) WHERE event_time IS NOT NULL
),
w AS (
  SELECT endpoint, last_start - i * {slide_s} AS ws, t FROM b, range(0, {size_s // slide_s}) r(i)
)
SELECT to_timestamp(ws) AS window_start, to_timestamp(ws + {size_s}) AS window_end, endpoint, count(*) AS view_count
FROM w WHERE t >= ws AND t < ws + {size_s} GROUP BY ws, endpoint
"""


WINDOWED_ENDPOINT_VIEWS_SQL = sliding_views_sql("SELECT event_time, endpoint FROM archived_requests", 600, 300)
HOURLY_ENDPOINT_VIEWS_SQL = sliding_views_sql("SELECT event_time, endpoint FROM archived_requests", 3600, 3600)
ARCHIVE_PROJECTION_SQL = """
SELECT event_time AS datetime, method AS http_method, response_code AS status_code, content_size
FROM archived_requests
"""
ARCHIVE_COLUMNS_SQL = (
    "host, client_identd, user_id, date_time, method, endpoint, protocol, response_code, "
    "content_size, event_time, duration_ms, log_date"
)
NON_OK_REQUESTS_SQL = f"SELECT {ARCHIVE_COLUMNS_SQL} FROM archived_requests WHERE response_code <> 200"
NOT_FOUND_REQUESTS_SQL = f"SELECT {ARCHIVE_COLUMNS_SQL} FROM archived_requests WHERE response_code = 404"
HOST_DAY_PARTIALS_SQL = """
SELECT log_date, host, count(*) AS requests, count(*) FILTER (WHERE response_code = 404) AS not_found
FROM archived_requests GROUP BY log_date, host
"""
STATUS_HOUR_PARTIALS_SQL = """
SELECT log_date, CAST(hour(date_time) AS INTEGER) AS hour, response_code, count(*) AS requests,
       CAST(sum(content_size) AS BIGINT) AS size_sum, min(content_size) AS size_min, max(content_size) AS size_max
FROM archived_requests GROUP BY 1, 2, 3
"""
ENDPOINT_PARTIALS_SQL = """
SELECT endpoint, count(*) AS requests, count(*) FILTER (WHERE response_code <> 200) AS non_ok,
       count(*) FILTER (WHERE response_code = 404) AS not_found
FROM archived_requests GROUP BY endpoint
"""
ARCHIVE_DATE_COUNTS_SQL = """
SELECT log_date, count(*) AS requests, count(DISTINCT host) AS hosts,
       count(*) FILTER (WHERE response_code = 404) AS not_found, count(duration_ms) AS timed
FROM archived_requests GROUP BY log_date
"""
ARCHIVE_DISTINCT_ROWS_SQL = f"SELECT DISTINCT {ARCHIVE_COLUMNS_SQL} FROM archived_requests"
ENDPOINT_LATENCY_SQL = """
WITH r AS (SELECT endpoint, duration_ms, count(*) OVER (PARTITION BY endpoint) AS n,
                  row_number() OVER (PARTITION BY endpoint ORDER BY duration_ms) AS place
           FROM archived_requests WHERE duration_ms IS NOT NULL)
SELECT endpoint, count(*) AS timed_requests, min(duration_ms) FILTER (place * 100 >= n * 50) AS median_ms,
       min(duration_ms) FILTER (place * 100 >= n * 95) AS p95_ms, min(duration_ms) FILTER (place * 100 >= n * 99) AS p99_ms,
       max(duration_ms) AS max_ms
FROM r GROUP BY endpoint
"""
HOST_VISITS_SQL = """
WITH gaps AS (SELECT *, epoch_us(event_time) - lag(epoch_us(event_time)) OVER (PARTITION BY host ORDER BY event_time) AS gap
              FROM archived_requests WHERE event_time IS NOT NULL),
numbered AS (SELECT *, count(*) FILTER (gap IS NULL OR gap > 1800000000) OVER (PARTITION BY host ORDER BY event_time) AS visit FROM gaps),
ends AS (SELECT *, min(event_time) OVER v AS visit_start, max(event_time) OVER v AS visit_end
         FROM numbered WINDOW v AS (PARTITION BY host, visit))
SELECT host, visit_start, visit_end, count(*) AS requests, count(DISTINCT endpoint) AS endpoints,
       count(*) FILTER (response_code >= 400) AS errors, min(endpoint) FILTER (event_time = visit_start) AS entry_endpoint,
       min(endpoint) FILTER (event_time = visit_end) AS exit_endpoint
FROM ends GROUP BY host, visit_start, visit_end
"""
PAGE_TRANSITIONS_SQL = """
WITH steps AS (SELECT host, event_time, endpoint, lag(endpoint) OVER w AS from_endpoint, epoch_us(event_time) - lag(epoch_us(event_time)) OVER w AS gap
               FROM (SELECT DISTINCT * FROM archived_requests WHERE event_time IS NOT NULL) WINDOW w AS (PARTITION BY host ORDER BY event_time, endpoint))
SELECT from_endpoint, endpoint AS to_endpoint, count(*) AS transitions, count(DISTINCT host) AS hosts
FROM steps WHERE gap <= 1800000000 GROUP BY ALL
"""
PEAK_HOST_RATES_SQL = """
WITH counted AS (SELECT host, event_time, count(*) OVER (PARTITION BY host ORDER BY epoch_us(event_time) RANGE BETWEEN CURRENT ROW AND 59999999 FOLLOWING) AS n
                 FROM archived_requests WHERE event_time IS NOT NULL)
SELECT host, count(*) AS requests, max(n) AS peak_requests, arg_max(event_time, (n, -epoch_us(event_time))) AS peak_start
FROM counted GROUP BY host
"""
