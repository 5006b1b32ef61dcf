"""Fixed schemas of the tables the jobs read and write."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

# One parsed request, as the batch report and the archive use it.
REQUEST_FIELDS = [
    StructField("host", StringType()),
    StructField("client_identd", StringType()),
    StructField("user_id", StringType()),
    StructField("date_time", TimestampNTZType()),
    StructField("method", StringType()),
    StructField("endpoint", StringType()),
    StructField("protocol", StringType()),
    StructField("response_code", IntegerType()),
    StructField("content_size", LongType()),
    StructField("event_time", TimestampType()),
    StructField("duration_ms", LongType()),
]
REQUEST = StructType(REQUEST_FIELDS)
REQUEST_COLUMNS = [f.name for f in REQUEST_FIELDS]

# The archive adds the wall-clock date it is partitioned by.
ARCHIVE = StructType(REQUEST_FIELDS + [StructField("log_date", DateType())])
ARCHIVE_COLUMNS = [f.name for f in ARCHIVE.fields]

# Every raw line with its parse outcome.
PARSED = StructType(
    [
        StructField("raw", StringType()),
        StructField("is_valid", BooleanType()),
        StructField("reject_reason", StringType()),
    ]
    + REQUEST_FIELDS
)
PARSED_COLUMNS = [f.name for f in PARSED.fields]

# A message topic record, as Spark's Kafka source delivers it.
MESSAGE = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestamp_type", IntegerType()),
    ]
)

# Stored micro-batch output of the windowed endpoint counts.
VIEW_BATCH = StructType(
    [
        StructField("query_id", StringType()),
        StructField("batch_id", LongType()),
        StructField("window_start", TimestampType()),
        StructField("window_end", TimestampType()),
        StructField("endpoint", StringType()),
        StructField("view_count", LongType()),
    ]
)

# Stored report partials; one row per run version and grouping key.
RUN_HOST_DAYS = StructType(
    [
        StructField("run_key", StringType()),
        StructField("computed_at", TimestampType()),
        StructField("log_date", DateType()),
        StructField("host", StringType()),
        StructField("requests", LongType()),
        StructField("not_found", LongType()),
    ]
)
RUN_STATUS_HOURS = StructType(
    [
        StructField("run_key", StringType()),
        StructField("computed_at", TimestampType()),
        StructField("log_date", DateType()),
        StructField("hour", IntegerType()),
        StructField("response_code", IntegerType()),
        StructField("requests", LongType()),
        StructField("size_sum", LongType()),
        StructField("size_min", LongType()),
        StructField("size_max", LongType()),
    ]
)
RUN_ENDPOINTS = StructType(
    [
        StructField("run_key", StringType()),
        StructField("computed_at", TimestampType()),
        StructField("endpoint", StringType()),
        StructField("requests", LongType()),
        StructField("non_ok", LongType()),
        StructField("not_found", LongType()),
    ]
)

# The long report table: one row per metric, item and position.
REPORT = StructType(
    [
        StructField("run_key", StringType()),
        StructField("metric", StringType()),
        StructField("item", StringType()),
        StructField("position", IntegerType()),
        StructField("long_value", LongType()),
        StructField("double_value", DoubleType()),
    ]
)
