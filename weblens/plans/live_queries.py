"""Streaming jobs over the recorded topic (``log_messages``), drained with ``availableNow``.

Each job reads the topic table as a file stream, runs the same streaming
query a live deployment runs, waits until everything present has been
processed, and returns what its sink holds. Every run gets new output and
checkpoint folders under the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weblens.operators.traffic import error_rates_by_hour
from weblens.operators.views import current_endpoint_views
from weblens.plans.archive_queries import ARCHIVE_COLUMNS_SQL, archived_requests, sliding_views_sql
from weblens.plans.line_queries import DECODED_MESSAGES_SQL, parsed_lines_sql
from weblens.sources.archive import read_archive
from weblens.sources.logs import missing_partitions, read_log_stream
from weblens.sources.tables import fresh_folder, read_table, stream_table_source
from weblens.sources.views_store import read_view_batches
from weblens.streaming import live

MESSAGES = "log_messages"
DRAIN = {"availableNow": True}


def stream_session(spark: SparkSession) -> SparkSession:
    """A session for one streaming job: the caller's settings, state spread over every core.

    A stateful query keeps as many state partitions as shuffle partitions at
    its first start. This job sizes them to the cluster's parallelism in its
    own session, leaving the caller's session untouched.
    """
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if key.startswith("spark.sql.") and spark.conf.isModifiable(key):
            session.conf.set(key, value)
    session.conf.set("spark.sql.shuffle.partitions", str(spark.sparkContext.defaultParallelism))
    return session


def topic_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The recorded topic as a stream on all cores, read in a job session of its own."""
    session = stream_session(spark)
    path, options = stream_table_source(tables_dir, MESSAGES)
    partitions = missing_partitions(read_table(spark, tables_dir, MESSAGES))
    return read_log_stream(session, path, fmt="parquet", options=options, min_partitions=partitions)


def _drain(*queries) -> None:
    for q in queries:
        q.awaitTermination()


def live_endpoint_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live views per endpoint in 10-minute windows sliding by 5 minutes, as currently stored."""
    root = fresh_folder(spark, "live-views")
    _drain(live.endpoint_views_stream(topic_stream(spark, tables_dir), f"{root}/store", f"{root}/checkpoint", trigger=DRAIN))
    current = current_endpoint_views(read_view_batches(spark, f"{root}/store"))
    return current.select("window_start", "window_end", "endpoint", "view_count")


def stream_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archives valid topic records by log_date, rejects aside; returns the archive."""
    root = fresh_folder(spark, "stream-archive")
    _drain(
        live.archive_stream(
            topic_stream(spark, tables_dir),
            f"{root}/archive",
            f"{root}/checkpoint",
            quarantine_path=f"{root}/quarantine",
            trigger=DRAIN,
        )
    )
    return read_archive(spark, f"{root}/archive")


def stream_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages that cannot be decoded or parsed, with where they came from and why."""
    root = fresh_folder(spark, "stream-quarantine")
    _drain(live.quarantine_stream(topic_stream(spark, tables_dir), f"{root}/quarantine", f"{root}/checkpoint", trigger=DRAIN))
    return spark.read.parquet(f"{root}/quarantine").select("topic", "partition", "offset", "raw", "reason")


def stream_archive_by_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid topic records archived by the UTC date each message arrived."""
    root = fresh_folder(spark, "arrival-archive")
    _drain(live.archive_by_arrival_stream(topic_stream(spark, tables_dir), f"{root}/archive", f"{root}/checkpoint", trigger=DRAIN))
    return spark.read.schema(
        "host string, date_time timestamp_ntz, method string, endpoint string, "
        "response_code int, content_size bigint, arrival_date date"
    ).parquet(f"{root}/archive")


def stream_parse_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running counts of messages, parsed lines and rejects."""
    root = fresh_folder(spark, "parse-counts")
    _drain(live.parse_counts_stream(topic_stream(spark, tables_dir), f"{root}/totals", f"{root}/checkpoint", trigger=DRAIN))
    return spark.read.parquet(f"{root}/totals").select("messages", "parsed", "rejected")


def live_daily_unique_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming estimate of distinct hosts per wall-clock date."""
    root = fresh_folder(spark, "live-hosts")
    _drain(live.daily_unique_hosts_stream(topic_stream(spark, tables_dir), f"{root}/hosts", f"{root}/checkpoint", trigger=DRAIN))
    return spark.read.parquet(f"{root}/hosts").select("date", "hosts")


def finalized_endpoint_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Windows whose counts are final (the watermark passed their end), each written once."""
    root = fresh_folder(spark, "final-views")
    _drain(live.finalized_views_stream(topic_stream(spark, tables_dir), f"{root}/views", f"{root}/checkpoint", trigger=DRAIN))
    return spark.read.parquet(f"{root}/views").select("window_start", "window_end", "endpoint", "view_count")


def live_host_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each host's visits on the topic, as all messages make them up."""
    root = fresh_folder(spark, "live-visits")
    _drain(live.host_visits_stream(topic_stream(spark, tables_dir), f"{root}/slots", f"{root}/checkpoint", trigger=DRAIN))
    return live.current_host_visits(spark, f"{root}/slots")


def archive_messages_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archive of the topic's requests, each message in it once however often it was sent."""
    root = fresh_folder(spark, "archive-once")
    _drain(live.archive_once_stream(
        topic_stream(spark, tables_dir), f"{root}/archive", f"{root}/checkpoint", quarantine_path=f"{root}/quarantine", trigger=DRAIN))
    return read_archive(spark, f"{root}/archive")


def live_error_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each hour's error rate on the topic beside the archive's usual rate for that hour of day."""
    root = fresh_folder(spark, "error-rates")
    messages = topic_stream(spark, tables_dir)
    usual = error_rates_by_hour(archived_requests(messages.sparkSession, tables_dir))
    _drain(live.error_rates_stream(messages, usual, f"{root}/rates", f"{root}/checkpoint", trigger=DRAIN))
    return spark.read.parquet(f"{root}/rates").select("log_date", "hour", "requests", "errors", "error_rate", "usual_rate")


def live_busiest_endpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Endpoints with a thousandth or more of the topic's requests, or of its requests other than 200 or with 404."""
    root = fresh_folder(spark, "busiest-endpoints")
    _drain(live.busiest_endpoints_stream(topic_stream(spark, tables_dir), f"{root}/busiest", f"{root}/checkpoint", trigger=DRAIN))
    return spark.read.parquet(f"{root}/busiest").select("kind", "endpoint", "requests", "total")


# ---- DuckDB SQL stating what each query returns -----------------------------
# The streams drain the whole topic, so their final results equal these
# batch statements over all messages.

PARSED_MESSAGES_SQL = parsed_lines_sql(
    f'SELECT topic, "partition", "offset", "timestamp", line AS raw FROM ({DECODED_MESSAGES_SQL})',
    carry='topic, "partition", "offset", "timestamp",',
)
LIVE_ENDPOINT_VIEWS_SQL = sliding_views_sql(
    f"SELECT event_time, endpoint FROM ({PARSED_MESSAGES_SQL}) WHERE is_valid", 600, 300
)
STREAM_ARCHIVE_SQL = f"""
SELECT {ARCHIVE_COLUMNS_SQL.replace("log_date", "CAST(date_time AS DATE) AS log_date")}
FROM ({PARSED_MESSAGES_SQL}) WHERE is_valid
"""
STREAM_QUARANTINE_SQL = f"""
SELECT topic, "partition", "offset", raw, CASE WHEN raw IS NULL THEN 'decode' ELSE 'parse' END AS reason
FROM ({PARSED_MESSAGES_SQL}) WHERE NOT is_valid
"""
STREAM_ARCHIVE_BY_ARRIVAL_SQL = f"""
SELECT host, date_time, method, endpoint, response_code, content_size,
       CAST(timezone('UTC', "timestamp") AS DATE) AS arrival_date
FROM ({PARSED_MESSAGES_SQL}) WHERE is_valid
"""
STREAM_PARSE_COUNTS_SQL = f"""
SELECT count(*) AS messages, count(*) FILTER (WHERE is_valid) AS parsed, count(*) FILTER (WHERE NOT is_valid) AS rejected
FROM ({PARSED_MESSAGES_SQL})
"""
LIVE_HOST_VISITS_SQL = f"""
WITH requests AS (SELECT host, event_time, response_code FROM ({PARSED_MESSAGES_SQL}) WHERE is_valid AND event_time IS NOT NULL),
gaps AS (SELECT *, epoch_us(event_time) - lag(epoch_us(event_time)) OVER (PARTITION BY host ORDER BY event_time) AS gap FROM requests),
numbered AS (SELECT *, count(*) FILTER (gap IS NULL OR gap > 1800000000) OVER (PARTITION BY host ORDER BY event_time) AS visit FROM gaps)
SELECT host, min(event_time) AS visit_start, max(event_time) AS visit_end, count(*) AS requests, count(*) FILTER (response_code >= 400) AS errors
FROM numbered GROUP BY host, visit
"""
ARCHIVE_MESSAGES_ONCE_SQL = f"""
WITH once AS (SELECT value, min(("partition", "offset", topic)) AS place FROM log_messages GROUP BY value)
SELECT {ARCHIVE_COLUMNS_SQL.replace("log_date", "CAST(date_time AS DATE) AS log_date")}
FROM ({PARSED_MESSAGES_SQL}) AS m JOIN once ON place = (m."partition", m."offset", m.topic) WHERE is_valid
"""
LIVE_ERROR_RATES_SQL = f"""
WITH usual AS (SELECT hour(date_time) AS hour, count(*) FILTER (response_code >= 400) / count(*) AS usual_rate FROM archived_requests GROUP BY 1),
live AS (SELECT CAST(date_time AS DATE) AS log_date, hour(date_time) AS hour, count(*) AS requests, count(*) FILTER (response_code >= 400) AS errors
         FROM ({PARSED_MESSAGES_SQL}) WHERE is_valid GROUP BY 1, 2)
SELECT log_date, CAST(hour AS INTEGER) AS hour, requests, errors, errors / requests AS error_rate, usual_rate FROM live LEFT JOIN usual USING (hour)
"""
