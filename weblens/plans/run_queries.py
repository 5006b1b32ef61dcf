"""Jobs over stored run partials: versions, exact merges, the merged report, storage, export."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weblens import schema
from weblens.operators import partials, report
from weblens.sources import results
from weblens.sources.tables import fresh_folder, read_table

HOST_DAYS = "run_host_days"
STATUS_HOURS = "run_status_hours"
ENDPOINTS = "run_endpoints"
PARSE_TOTALS = "run_parse_totals"
MERGED_RUN_KEY = "merged"


def _runs(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def _latest(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return partials.latest_versions(_runs(spark, tables_dir, name))


def latest_run_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run key: the kept (latest) version, the number of versions, the kept requests."""
    return partials.latest_run_versions(_runs(spark, tables_dir, STATUS_HOURS))


def upsert_run_host_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored host-day partials with each run key replaced by its latest version."""
    cols = [f.name for f in schema.RUN_HOST_DAYS.fields]
    return _latest(spark, tables_dir, HOST_DAYS).select(*cols)


def merged_content_size_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return partials.merged_content_size_stats(_latest(spark, tables_dir, STATUS_HOURS))


def merged_parse_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines read, parsed and rejected over all stored runs."""
    return partials.merged_parse_counts(_latest(spark, tables_dir, PARSE_TOTALS))


def reconcile_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each stored run's partial tables add up to the lines it parsed."""
    return partials.reconcile_runs(*(_latest(spark, tables_dir, name) for name in (PARSE_TOTALS, HOST_DAYS, STATUS_HOURS, ENDPOINTS)))


def archive_status_hour_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals per date, hour and status over the archive and all stored runs."""
    archived = partials.status_hour_totals(read_table(spark, tables_dir, "archived_requests"))
    return partials.merge_status_hours(archived, _latest(spark, tables_dir, STATUS_HOURS))


def merged_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return partials.merged_status_counts(_latest(spark, tables_dir, STATUS_HOURS))


def merged_frequent_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return partials.merged_frequent_hosts(_latest(spark, tables_dir, HOST_DAYS))


def merged_unique_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return partials.merged_unique_hosts(_latest(spark, tables_dir, HOST_DAYS))


def merged_daily_unique_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return partials.merged_daily_unique_hosts(_latest(spark, tables_dir, HOST_DAYS))


def merged_daily_requests_per_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    return partials.merged_daily_requests_per_host(_latest(spark, tables_dir, HOST_DAYS))


def merged_top_error_endpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return partials.merged_top_error_endpoints(_latest(spark, tables_dir, ENDPOINTS))


def merged_top_not_found_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return partials.merged_top_not_found_hosts(_latest(spark, tables_dir, HOST_DAYS))


def merged_not_found_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return partials.merged_not_found_by_hour(_latest(spark, tables_dir, STATUS_HOURS))


def merged_endpoint_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return partials.merged_endpoint_counts(_latest(spark, tables_dir, ENDPOINTS))


def merged_not_found_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return partials.merged_not_found_by_day(_latest(spark, tables_dir, HOST_DAYS))


def merged_report(spark: SparkSession, tables_dir: str, run_key: str = MERGED_RUN_KEY) -> DataFrame:
    """The nineteen-metric report over the latest version of every stored run.

    Parse-outcome counts are not among the stored partials, so the report's
    line and reject counts are null and its parsed count is the summed requests.
    """
    return report.merge_runs(
        _runs(spark, tables_dir, HOST_DAYS),
        _runs(spark, tables_dir, STATUS_HOURS),
        _runs(spark, tables_dir, ENDPOINTS),
        run_key,
    )


def run_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One report per stored run key, from that key's latest version."""
    return report.report_from_partials(
        _latest(spark, tables_dir, HOST_DAYS),
        _latest(spark, tables_dir, STATUS_HOURS),
        _latest(spark, tables_dir, ENDPOINTS),
    )


def store_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores every run's report under its run key and returns the stored table.

    Writing twice shows the replace semantics: the second write replaces the
    first for the same keys instead of adding to it.
    """
    folder = fresh_folder(spark, "reports")
    run_reports(spark, tables_dir).write.parquet(f"{folder}/computed")
    reports = spark.read.parquet(f"{folder}/computed")
    folder = f"{folder}/stored"
    results.write_report(reports, folder)
    results.write_report(reports, folder)
    return results.read_results(spark, folder).select(*[f.name for f in schema.REPORT.fields])


_KEYS = {
    HOST_DAYS: ["run_key", "computed_at", "log_date", "host"],
    STATUS_HOURS: ["run_key", "computed_at", "log_date", "hour", "response_code"],
    ENDPOINTS: ["run_key", "computed_at", "endpoint"],
}


def stored_result_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored partial row as (table, key, value-JSON)."""
    parts = []
    for name, keys in _KEYS.items():
        records = results.scan_results(_runs(spark, tables_dir, name), keys)
        parts.append(records.select(F.lit(name).alias("table"), "key", "value"))
    return reduce(DataFrame.unionByName, parts)


def export_stored_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exports every stored run result as JSON lines of (table, key, value) and returns them."""
    folder = fresh_folder(spark, "export")
    results.export_results(stored_result_records(spark, tables_dir), folder)
    return spark.read.schema("table string, key string, value string").json(folder)


def changed_run_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Endpoint records that differ between the first and the latest version of their run, for a service that has the first."""
    runs = _runs(spark, tables_dir, ENDPOINTS)
    first = runs.groupBy("run_key").agg(F.min("computed_at").alias("computed_at"))
    versions = (runs.join(first, ["run_key", "computed_at"], "left_semi"), partials.latest_versions(runs))
    return results.changed_records(*(
        results.scan_results(v.select("run_key", "endpoint", "requests", "non_ok", "not_found"), ["run_key", "endpoint"]) for v in versions))


# ---- DuckDB SQL stating what each query returns -----------------------------


def latest_sql(table: str) -> str:
    """Rows of the latest computed_at of each run key of ``table``."""
    return f"""
SELECT r.* FROM {table} r
JOIN (SELECT run_key, max(computed_at) AS computed_at FROM {table} GROUP BY run_key) m
  ON r.run_key = m.run_key AND r.computed_at = m.computed_at
"""


LATEST_RUN_VERSIONS_SQL = """
WITH v AS (SELECT run_key, computed_at, CAST(sum(requests) AS BIGINT) AS requests
           FROM run_status_hours GROUP BY run_key, computed_at)
SELECT run_key, max(computed_at) AS computed_at, count(*) AS versions, arg_max(requests, computed_at) AS requests
FROM v GROUP BY run_key
"""
UPSERT_RUN_HOST_DAYS_SQL = (
    f"SELECT run_key, computed_at, log_date, host, requests, not_found FROM ({latest_sql('run_host_days')})"
)
MERGED_CONTENT_SIZE_STATS_SQL = f"""
SELECT CAST(coalesce(sum(requests), 0) AS BIGINT) AS requests, (sum(size_sum) / sum(requests))::DOUBLE AS avg_size,
       min(size_min) AS min_size, max(size_max) AS max_size
FROM ({latest_sql('run_status_hours')})
"""
MERGED_STATUS_COUNTS_SQL = f"""
SELECT response_code, CAST(sum(requests) AS BIGINT) AS requests FROM ({latest_sql('run_status_hours')})
GROUP BY response_code ORDER BY response_code LIMIT 100
"""
MERGED_FREQUENT_HOSTS_SQL = f"""
SELECT host, CAST(sum(requests) AS BIGINT) AS requests FROM ({latest_sql('run_host_days')})
GROUP BY host HAVING sum(requests) > 10
"""
MERGED_UNIQUE_HOSTS_SQL = f"SELECT count(DISTINCT host) AS hosts FROM ({latest_sql('run_host_days')})"
MERGED_DAILY_UNIQUE_HOSTS_SQL = f"""
SELECT CAST(day(log_date) AS INTEGER) AS day, count(DISTINCT host) AS hosts FROM ({latest_sql('run_host_days')})
GROUP BY 1 ORDER BY 1 LIMIT 30
"""
MERGED_DAILY_REQUESTS_PER_HOST_SQL = f"""
SELECT CAST(day(log_date) AS INTEGER) AS day, (sum(requests) / count(DISTINCT host))::DOUBLE AS avg_requests
FROM ({latest_sql('run_host_days')}) GROUP BY 1 ORDER BY 1 LIMIT 30
"""


def _merged_ranked_sql(table: str, key: str, value: str, k: int) -> str:
    return f"""
SELECT CAST(row_number() OVER (ORDER BY requests DESC, {key}) AS INTEGER) AS rank, {key}, requests
FROM (SELECT {key}, CAST(sum({value}) AS BIGINT) AS requests FROM ({latest_sql(table)}) GROUP BY {key}
      HAVING sum({value}) > 0)
ORDER BY requests DESC, {key} LIMIT {k}
"""


MERGED_TOP_ERROR_ENDPOINTS_SQL = _merged_ranked_sql("run_endpoints", "endpoint", "non_ok", 10)
MERGED_TOP_NOT_FOUND_HOSTS_SQL = _merged_ranked_sql("run_host_days", "host", "not_found", 25)
MERGED_NOT_FOUND_BY_HOUR_SQL = f"""
SELECT hour, CAST(sum(requests) AS BIGINT) AS requests FROM ({latest_sql('run_status_hours')})
WHERE response_code = 404 GROUP BY hour HAVING sum(requests) > 0 ORDER BY hour
"""
MERGED_ENDPOINT_COUNTS_SQL = f"""
SELECT endpoint, CAST(sum(requests) AS BIGINT) AS requests, CAST(sum(non_ok) AS BIGINT) AS non_ok,
       CAST(sum(not_found) AS BIGINT) AS not_found
FROM ({latest_sql('run_endpoints')}) GROUP BY endpoint
"""
MERGED_NOT_FOUND_BY_DAY_SQL = f"""
SELECT CAST(day(log_date) AS INTEGER) AS day, CAST(sum(not_found) AS BIGINT) AS requests
FROM ({latest_sql('run_host_days')}) GROUP BY 1 HAVING sum(not_found) > 0 ORDER BY 1 LIMIT 100
"""

MERGED_PARSE_COUNTS_SQL = """
SELECT CAST(coalesce(sum(total_lines), 0) AS BIGINT) AS total_lines, CAST(coalesce(sum(parsed_lines), 0) AS BIGINT) AS parsed_lines,
       CAST(coalesce(sum(rejected_lines), 0) AS BIGINT) AS rejected_lines
FROM run_parse_totals AS r
WHERE computed_at = (SELECT max(computed_at) FROM run_parse_totals AS o WHERE o.run_key = r.run_key)
"""
RECONCILE_RUNS_SQL = f"""
WITH t AS (SELECT run_key, parsed_lines, rejected_lines FROM ({latest_sql('run_parse_totals')})),
h AS (SELECT run_key, sum(requests) AS n FROM ({latest_sql('run_host_days')}) GROUP BY run_key),
s AS (SELECT run_key, sum(requests) AS n FROM ({latest_sql('run_status_hours')}) GROUP BY run_key),
e AS (SELECT run_key, sum(requests) AS n FROM ({latest_sql('run_endpoints')}) GROUP BY run_key),
k AS (SELECT run_key FROM t UNION SELECT run_key FROM h UNION SELECT run_key FROM s UNION SELECT run_key FROM e),
j AS (SELECT k.run_key, coalesce(parsed_lines, 0) AS parsed_lines, coalesce(rejected_lines, 0) AS rejected_lines,
             CAST(coalesce(h.n, 0) AS BIGINT) AS hosts, CAST(coalesce(s.n, 0) AS BIGINT) AS statuses, CAST(coalesce(e.n, 0) AS BIGINT) AS endpoints
      FROM k LEFT JOIN t USING (run_key) LEFT JOIN h USING (run_key) LEFT JOIN s USING (run_key) LEFT JOIN e USING (run_key))
SELECT *, (hosts <> parsed_lines)::INT + (statuses <> parsed_lines)::INT + (endpoints <> parsed_lines)::INT AS mismatches FROM j
"""
ARCHIVE_STATUS_HOUR_MERGE_SQL = f"""
WITH every AS (
  SELECT log_date, CAST(hour(date_time) AS INTEGER) AS hour, response_code, 1 AS requests, content_size AS total, content_size AS least, content_size AS most
  FROM archived_requests
  UNION ALL
  SELECT log_date, hour, response_code, requests, size_sum, size_min, size_max FROM ({latest_sql('run_status_hours')}))
SELECT log_date, hour, response_code, CAST(sum(requests) AS BIGINT) AS requests, CAST(sum(total) AS DECIMAL(38,0)) AS size_sum,
       min(least) AS size_min, max(most) AS size_max
FROM every GROUP BY log_date, hour, response_code
"""
CHANGED_RUN_RESULTS_SQL = """
WITH ends AS (SELECT run_key, min(computed_at) AS first, max(computed_at) AS last FROM run_endpoints GROUP BY run_key),
records AS (SELECT computed_at = first AS is_old, computed_at = last AS is_new, run_key || '/' || endpoint AS key,
                   CAST(to_json({requests: requests, non_ok: non_ok, not_found: not_found}) AS VARCHAR) AS value
            FROM run_endpoints JOIN ends USING (run_key)),
o AS (SELECT * FROM records WHERE is_old), n AS (SELECT * FROM records WHERE is_new)
SELECT coalesce(o.key, n.key) AS key, CASE WHEN o.key IS NULL THEN 'added' WHEN n.key IS NULL THEN 'removed' ELSE 'changed' END AS change, n.value
FROM o FULL JOIN n ON o.key = n.key WHERE o.value IS DISTINCT FROM n.value
"""
