"""Jobs over raw log lines (``log_lines``) and topic records (``log_messages``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weblens.operators import offsets, parsing, report, topk, traffic
from weblens.sources.logs import spread_lines
from weblens.sources.tables import fresh_folder, read_table

LINES = "log_lines"
MESSAGES = "log_messages"


def raw_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread_lines(read_table(spark, tables_dir, LINES))


def parsed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parsing.parse_logs(raw_lines(spark, tables_dir))


def valid_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parsing.valid_logs(parsed_lines(spark, tables_dir))


def parse_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line as a typed record with a validity flag and reject reason."""
    return parsed_lines(spark, tables_dir)


def valid_log_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lines that parse, as request records."""
    return valid_lines(spark, tables_dir)


def rejected_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes malformed lines with their reasons to a quarantine folder and returns them."""
    folder = fresh_folder(spark, "quarantine")
    parsing.rejected_logs(parsed_lines(spark, tables_dir)).write.parquet(folder)
    return spark.read.parquet(folder)


def reject_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per reject reason: its line count and the first five distinct rejected texts."""
    return parsing.reject_samples(parsed_lines(spark, tables_dir))


def parse_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All lines, parsed lines and rejected lines."""
    return parsing.parse_counts(parsed_lines(spark, tables_dir))


def reject_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected lines per reject reason."""
    return parsing.reject_reason_counts(parsed_lines(spark, tables_dir))


def extract_stream_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lenient per-field extraction used by live counts."""
    return parsing.extract_fields(raw_lines(spark, tables_dir))


def decode_log_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic message bytes as log line text."""
    return parsing.decode_messages(spread_lines(read_table(spark, tables_dir, MESSAGES)))


def topic_offset_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The unbroken offset ranges of the recorded topic and what is missing between them."""
    return offsets.offset_ranges(read_table(spark, tables_dir, MESSAGES))


def lines_top_not_found_endpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From raw lines: the 20 endpoints with the most 404s."""
    return topk.top_not_found_endpoints(valid_lines(spark, tables_dir))


def report_scalars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report's eight scalar metrics from raw lines, in one row."""
    return report.report_scalars(parsed_lines(spark, tables_dir))


def lines_daily_requests_and_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From raw lines: requests and errors per calendar date."""
    return traffic.daily_requests_and_errors(valid_lines(spark, tables_dir))


def lines_frequent_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From raw lines: hosts with more than 10 valid requests."""
    return traffic.frequent_hosts(valid_lines(spark, tables_dir))


# ---- DuckDB SQL stating what each query returns -----------------------------
# Written for DuckDB's RE2 engine, independently of the Spark expressions:
# Unicode whitespace and word characters are spelled out as classes.

_WS = r"[\t\n\x0B\f\r\x{85}\pZ]"
_NON_WS = r"[^\t\n\x0B\f\r\x{85}\pZ]"
_WORD = r"[\pL\pN\pM\pPc]"
CLF_LINE_RE2 = (
    rf"(?s)^({_NON_WS}+) ({_NON_WS}+) ({_NON_WS}+) "
    rf"\[(?:([0-9]{{2}})/({_WORD}{{3}})/([0-9]{{4}}):([0-9]{{2}}):([0-9]{{2}}):([0-9]{{2}})|[\pL\pN\pM\pPc:/]+)"
    rf"{_WS}([+-][0-9]{{4}})\] "
    rf'"({_NON_WS}+) ({_NON_WS}+){_WS}*({_NON_WS}*){_WS}*" '
    rf"([0-9]{{3}}) ({_NON_WS}+)(.*)$"
)
DIGITS_TAIL_RE2 = rf"^{_WS}+([0-9]{{1,18}}){_WS}*$"


def parsed_lines_sql(source: str, carry: str = "") -> str:
    """DuckDB SQL parsing ``source`` (a query with a ``raw`` column) into the parsed-line columns.

    ``carry`` lists columns of ``source`` to pass through in front, each followed by a comma.
    """
    return f"""
WITH src AS ({source}),
m AS (
  SELECT *, regexp_extract(raw, '{CLF_LINE_RE2}',
    ['host','identd','userid','dd','mon','yyyy','hh','mi','ss','off','method','endpoint','protocol','status','size','tail']) AS g
  FROM src
),
f AS (
  SELECT *, coalesce(g.host <> '', false) AS shaped,
    coalesce(list_position(['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'], g.mon), 0) AS mo,
    TRY_CAST(g.yyyy AS INTEGER) AS y, TRY_CAST(g.dd AS INTEGER) AS d, TRY_CAST(g.hh AS INTEGER) AS hh,
    TRY_CAST(g.mi AS INTEGER) AS mi, TRY_CAST(g.ss AS INTEGER) AS ss, TRY_CAST(g.off AS INTEGER) AS off
  FROM m
),
c AS (
  SELECT *,
    CASE WHEN shaped AND mo > 0 AND y >= 1 AND hh < 24 AND mi < 60 AND ss < 60 AND try(make_date(y, mo, d)) IS NOT NULL
         THEN make_timestamp(y, mo, d, hh, mi, ss) END AS wall,
    CASE WHEN g.size = '-' THEN 0::BIGINT
         WHEN regexp_full_match(g.size, '[+-]?[0-9]+') THEN TRY_CAST(g.size AS BIGINT) END AS size,
    sign(off) * ((abs(off) // 100) * 3600 + (abs(off) % 100) * 60) AS off_s
  FROM f
),
r AS (
  SELECT *, CASE WHEN NOT shaped THEN 'format' WHEN wall IS NULL THEN 'timestamp' WHEN size IS NULL THEN 'size' END AS reason
  FROM c
)
SELECT {carry} raw, reason IS NULL AS is_valid, reason AS reject_reason,
  CASE WHEN reason IS NULL THEN g.host END AS host,
  CASE WHEN reason IS NULL THEN g.identd END AS client_identd,
  CASE WHEN reason IS NULL THEN g.userid END AS user_id,
  CASE WHEN reason IS NULL THEN wall END AS date_time,
  CASE WHEN reason IS NULL THEN g.method END AS method,
  CASE WHEN reason IS NULL THEN g.endpoint END AS endpoint,
  CASE WHEN reason IS NULL THEN g.protocol END AS protocol,
  CASE WHEN reason IS NULL THEN TRY_CAST(g.status AS INTEGER) END AS response_code,
  CASE WHEN reason IS NULL THEN size END AS content_size,
  CASE WHEN reason IS NULL AND abs(off_s) <= 64800 THEN timezone('UTC', wall - to_seconds(off_s)) END AS event_time,
  CASE WHEN reason IS NULL THEN TRY_CAST(regexp_extract(g.tail, '{DIGITS_TAIL_RE2}', 1) AS BIGINT) END AS duration_ms
FROM r
"""


PARSE_LOG_LINES_SQL = parsed_lines_sql("SELECT value AS raw FROM log_lines")

_REQUEST_COLS = (
    "host, client_identd, user_id, date_time, method, endpoint, protocol, "
    "response_code, content_size, event_time, duration_ms"
)
VALID_LOG_RECORDS_SQL = f"SELECT {_REQUEST_COLS} FROM ({PARSE_LOG_LINES_SQL}) WHERE is_valid"

REJECTED_LOG_LINES_SQL = f"SELECT raw, reject_reason FROM ({PARSE_LOG_LINES_SQL}) WHERE NOT is_valid"

PARSE_COUNTS_SQL = f"""
SELECT count(*) AS total_lines, count(*) FILTER (WHERE is_valid) AS parsed_lines,
       count(*) FILTER (WHERE NOT is_valid) AS rejected_lines
FROM ({PARSE_LOG_LINES_SQL})
"""

REJECT_REASON_COUNTS_SQL = f"""
SELECT reject_reason, count(*) AS lines FROM ({PARSE_LOG_LINES_SQL}) WHERE NOT is_valid GROUP BY reject_reason
"""

REJECT_SAMPLES_SQL = f"""
WITH r AS (SELECT raw, reject_reason FROM ({PARSE_LOG_LINES_SQL}) WHERE NOT is_valid),
t AS (SELECT reject_reason, count(*) AS lines FROM r GROUP BY reject_reason),
k AS (SELECT reject_reason, raw, row_number() OVER (PARTITION BY reject_reason ORDER BY raw) AS position
      FROM (SELECT DISTINCT reject_reason, raw FROM r))
SELECT reject_reason, lines, CAST(position AS INTEGER) AS position, raw
FROM k JOIN t USING (reject_reason) WHERE position <= 5
"""

LINES_TOP_NOT_FOUND_ENDPOINTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY requests DESC, endpoint) AS INTEGER) AS rank, endpoint, requests
FROM (SELECT endpoint, count(*) AS requests FROM ({VALID_LOG_RECORDS_SQL}) WHERE response_code = 404 GROUP BY endpoint)
ORDER BY requests DESC, endpoint LIMIT 20
"""

REPORT_SCALARS_SQL = f"""
SELECT count(*) AS num_requests, count(*) FILTER (WHERE is_valid) AS num_parsed,
       count(*) FILTER (WHERE NOT is_valid) AS num_rejected,
       avg(content_size)::DOUBLE AS avg_size, min(content_size) AS min_size, max(content_size) AS max_size,
       count(DISTINCT host) AS unique_hosts, count(*) FILTER (WHERE is_valid AND response_code = 404) AS not_found
FROM ({PARSE_LOG_LINES_SQL})
"""

LINES_DAILY_REQUESTS_AND_ERRORS_SQL = f"""
SELECT CAST(date_time AS DATE) AS date, count(*) AS total_requests,
       count(*) FILTER (WHERE response_code >= 400) AS total_errors
FROM ({VALID_LOG_RECORDS_SQL}) GROUP BY 1
"""

LINES_FREQUENT_HOSTS_SQL = f"""
SELECT host, count(*) AS requests FROM ({VALID_LOG_RECORDS_SQL}) GROUP BY host HAVING count(*) > 10
"""

_ASCII_WS, _NON_ASCII_WS = r"[ \t\n\x0B\f\r]", r"[^ \t\n\x0B\f\r]"
EXTRACT_STREAM_FIELDS_SQL = rf"""
WITH x AS (
  SELECT regexp_extract(value, '^({_NON_ASCII_WS}+)', 1) AS host,
         regexp_extract(value, '(?s)^.*\[([0-9]{{2}}/[0-9A-Za-z_]{{3}}/[0-9]{{4}}:[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}} [+-][0-9]{{4}})\]', 1) AS date_time,
         regexp_extract(value, '"{_NON_ASCII_WS}+ ([^\n]*?) HTTP', 1) AS endpoint,
         TRY_CAST(regexp_extract(value, '{_ASCII_WS}([0-9]{{3}}){_ASCII_WS}', 1) AS INTEGER) AS response_code,
         TRY_CAST(regexp_extract(value, '{_ASCII_WS}([0-9]+)(?:\r\n|[\n\r\x{{85}}\x{{2028}}\x{{2029}}])?$', 1) AS BIGINT) AS content_size
  FROM log_lines
)
SELECT host, date_time, endpoint, response_code, content_size,
       split_part(date_time, ':', 1) AS date,
       CASE WHEN date_time = '' THEN '' ELSE split_part(date_time, ':', 2) END AS time
FROM x
"""

_JSON_STRING_RE2 = r'[ \t\n\r]*"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*"[ \t\n\r]*'
DECODED_MESSAGES_SQL = rf"""
WITH t AS (SELECT topic, "partition", "offset", "timestamp", try(decode(value)) AS text FROM log_messages)
SELECT topic, "partition", "offset", "timestamp",
       regexp_replace(CASE WHEN regexp_full_match(text, '{_JSON_STRING_RE2}') THEN json_extract_string(text::JSON, '$')
                           ELSE text END, '\r?\n$', '') AS line
FROM t
"""
DECODE_LOG_MESSAGES_SQL = f'SELECT topic, "partition", "offset", line FROM ({DECODED_MESSAGES_SQL})'
TOPIC_OFFSET_RANGES_SQL = """
WITH numbered AS (SELECT topic, "partition", "offset", "offset" - row_number() OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS range
                  FROM (SELECT DISTINCT topic, "partition", "offset" FROM log_messages)),
ranges AS (SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset, count(*) AS messages
           FROM numbered GROUP BY topic, "partition", range)
SELECT *, first_offset - lag(last_offset) OVER (PARTITION BY topic, "partition" ORDER BY first_offset) - 1 AS missing_before FROM ranges
"""
