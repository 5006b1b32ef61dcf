"""Every query with an exact answer against its DuckDB statement, on small and odd tables.

The DuckDB statements are written independently of the Spark code (a
different regex engine, plain SQL aggregates), so agreement checks both.
"""

from __future__ import annotations

import pytest

from tests.support import data_dir, diff, duck, spark_rows, sql_rows
from weblens.plans import archive_queries as A
from weblens.plans import file_deliveries, running_report
from weblens.plans import line_queries as L
from weblens.plans import live_queries as S
from weblens.plans import run_queries as R
from weblens.plans import view_queries as V

PAIRS = {
    "parse_log_lines": (L.parse_log_lines, L.PARSE_LOG_LINES_SQL),
    "valid_log_records": (L.valid_log_records, L.VALID_LOG_RECORDS_SQL),
    "rejected_log_lines": (L.rejected_log_lines, L.REJECTED_LOG_LINES_SQL),
    "parse_counts": (L.parse_counts, L.PARSE_COUNTS_SQL),
    "reject_reason_counts": (L.reject_reason_counts, L.REJECT_REASON_COUNTS_SQL),
    "reject_samples": (L.reject_samples, L.REJECT_SAMPLES_SQL),
    "extract_stream_fields": (L.extract_stream_fields, L.EXTRACT_STREAM_FIELDS_SQL),
    "decode_log_messages": (L.decode_log_messages, L.DECODE_LOG_MESSAGES_SQL),
    "lines_top_not_found_endpoints": (L.lines_top_not_found_endpoints, L.LINES_TOP_NOT_FOUND_ENDPOINTS_SQL),
    "report_scalars": (L.report_scalars, L.REPORT_SCALARS_SQL),
    "lines_daily_requests_and_errors": (L.lines_daily_requests_and_errors, L.LINES_DAILY_REQUESTS_AND_ERRORS_SQL),
    "lines_frequent_hosts": (L.lines_frequent_hosts, L.LINES_FREQUENT_HOSTS_SQL),
    "content_size_stats": (A.content_size_stats, A.CONTENT_SIZE_STATS_SQL),
    "status_counts": (A.status_counts, A.STATUS_COUNTS_SQL),
    "host_counts": (A.host_counts, A.HOST_COUNTS_SQL),
    "frequent_hosts": (A.frequent_hosts, A.FREQUENT_HOSTS_SQL),
    "endpoint_counts": (A.endpoint_counts, A.ENDPOINT_COUNTS_SQL),
    "method_counts": (A.method_counts, A.METHOD_COUNTS_SQL),
    "unique_hosts": (A.unique_hosts, A.UNIQUE_HOSTS_SQL),
    "daily_unique_hosts": (A.daily_unique_hosts, A.DAILY_UNIQUE_HOSTS_SQL),
    "daily_requests_per_host": (A.daily_requests_per_host, A.DAILY_REQUESTS_PER_HOST_SQL),
    "not_found_count": (A.not_found_count, A.NOT_FOUND_COUNT_SQL),
    "not_found_by_day": (A.not_found_by_day, A.NOT_FOUND_BY_DAY_SQL),
    "not_found_by_hour": (A.not_found_by_hour, A.NOT_FOUND_BY_HOUR_SQL),
    "top_error_endpoints": (A.top_error_endpoints, A.TOP_ERROR_ENDPOINTS_SQL),
    "not_found_endpoints": (A.not_found_endpoints, A.NOT_FOUND_ENDPOINTS_SQL),
    "top_not_found_endpoints": (A.top_not_found_endpoints, A.TOP_NOT_FOUND_ENDPOINTS_SQL),
    "top_not_found_hosts": (A.top_not_found_hosts, A.TOP_NOT_FOUND_HOSTS_SQL),
    "outcomes_by_host": (A.outcomes_by_host, A.OUTCOMES_BY_HOST_SQL),
    "outcomes_by_method": (A.outcomes_by_method, A.OUTCOMES_BY_METHOD_SQL),
    "status_share": (A.status_share, A.STATUS_SHARE_SQL),
    "success_duration": (A.success_duration, A.SUCCESS_DURATION_SQL),
    "failure_duration": (A.failure_duration, A.FAILURE_DURATION_SQL),
    "daily_requests_and_errors": (A.daily_requests_and_errors, A.DAILY_REQUESTS_AND_ERRORS_SQL),
    "windowed_endpoint_views": (A.windowed_endpoint_views, A.WINDOWED_ENDPOINT_VIEWS_SQL),
    "hourly_endpoint_views": (A.hourly_endpoint_views, A.HOURLY_ENDPOINT_VIEWS_SQL),
    "archive_projection": (A.archive_projection, A.ARCHIVE_PROJECTION_SQL),
    "non_ok_requests": (A.non_ok_requests, A.NON_OK_REQUESTS_SQL),
    "not_found_requests": (A.not_found_requests, A.NOT_FOUND_REQUESTS_SQL),
    "host_day_partials": (A.host_day_partials, A.HOST_DAY_PARTIALS_SQL),
    "status_hour_partials": (A.status_hour_partials, A.STATUS_HOUR_PARTIALS_SQL),
    "endpoint_partials": (A.endpoint_partials, A.ENDPOINT_PARTIALS_SQL),
    "archive_date_counts": (A.archive_date_counts, A.ARCHIVE_DATE_COUNTS_SQL),
    "endpoint_latency": (A.endpoint_latency, A.ENDPOINT_LATENCY_SQL),
    "host_visits": (A.host_visits, A.HOST_VISITS_SQL),
    "reconcile_runs": (R.reconcile_runs, R.RECONCILE_RUNS_SQL),
    "archive_status_hour_merge": (R.archive_status_hour_merge, R.ARCHIVE_STATUS_HOUR_MERGE_SQL),
    "merged_parse_counts": (R.merged_parse_counts, R.MERGED_PARSE_COUNTS_SQL),
    "changed_run_results": (R.changed_run_results, R.CHANGED_RUN_RESULTS_SQL),
    "latest_run_versions": (R.latest_run_versions, R.LATEST_RUN_VERSIONS_SQL),
    "upsert_run_host_days": (R.upsert_run_host_days, R.UPSERT_RUN_HOST_DAYS_SQL),
    "merged_content_size_stats": (R.merged_content_size_stats, R.MERGED_CONTENT_SIZE_STATS_SQL),
    "merged_status_counts": (R.merged_status_counts, R.MERGED_STATUS_COUNTS_SQL),
    "merged_frequent_hosts": (R.merged_frequent_hosts, R.MERGED_FREQUENT_HOSTS_SQL),
    "merged_unique_hosts": (R.merged_unique_hosts, R.MERGED_UNIQUE_HOSTS_SQL),
    "merged_daily_unique_hosts": (R.merged_daily_unique_hosts, R.MERGED_DAILY_UNIQUE_HOSTS_SQL),
    "merged_daily_requests_per_host": (R.merged_daily_requests_per_host, R.MERGED_DAILY_REQUESTS_PER_HOST_SQL),
    "merged_top_error_endpoints": (R.merged_top_error_endpoints, R.MERGED_TOP_ERROR_ENDPOINTS_SQL),
    "merged_top_not_found_hosts": (R.merged_top_not_found_hosts, R.MERGED_TOP_NOT_FOUND_HOSTS_SQL),
    "merged_not_found_by_hour": (R.merged_not_found_by_hour, R.MERGED_NOT_FOUND_BY_HOUR_SQL),
    "merged_endpoint_counts": (R.merged_endpoint_counts, R.MERGED_ENDPOINT_COUNTS_SQL),
    "merged_not_found_by_day": (R.merged_not_found_by_day, R.MERGED_NOT_FOUND_BY_DAY_SQL),
    "current_endpoint_views": (V.current_endpoint_views, V.CURRENT_ENDPOINT_VIEWS_SQL),
    "live_endpoint_views": (S.live_endpoint_views, S.LIVE_ENDPOINT_VIEWS_SQL),
    "stream_archive": (S.stream_archive, S.STREAM_ARCHIVE_SQL),
    "stream_quarantine": (S.stream_quarantine, S.STREAM_QUARANTINE_SQL),
    "stream_archive_by_arrival": (S.stream_archive_by_arrival, S.STREAM_ARCHIVE_BY_ARRIVAL_SQL),
    "stream_parse_counts": (S.stream_parse_counts, S.STREAM_PARSE_COUNTS_SQL),
    "live_host_visits": (S.live_host_visits, S.LIVE_HOST_VISITS_SQL),
    "archive_messages_once": (S.archive_messages_once, S.ARCHIVE_MESSAGES_ONCE_SQL),
    "live_error_rates": (S.live_error_rates, S.LIVE_ERROR_RATES_SQL),
    "topic_offset_ranges": (L.topic_offset_ranges, L.TOPIC_OFFSET_RANGES_SQL),
    "page_transitions": (A.page_transitions, A.PAGE_TRANSITIONS_SQL),
    "peak_host_rates": (A.peak_host_rates, A.PEAK_HOST_RATES_SQL),
    "corrected_log_files": (file_deliveries.corrected_log_files, file_deliveries.CORRECTED_LOG_FILES_SQL),
    "refresh_merged_report": (running_report.refresh_merged_report, running_report.REFRESH_MERGED_REPORT_SQL),
}

SCALES = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=SCALES)
def scale(request):
    return request.param


@pytest.fixture(scope="module")
def con(scale):
    return duck(data_dir(scale))


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_matches_sql(spark, scale, con, name):
    query, sql = PAIRS[name]
    problem = diff(spark_rows(query(spark, data_dir(scale))), sql_rows(con, sql))
    assert not problem, problem
