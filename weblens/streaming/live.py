"""Structured Streaming jobs that read log lines from a topic.

Every job decodes the message bytes (UTF-8, JSON-string quoting undone, one
line break removed), parses the line with the same expressions as the batch
jobs, and writes through a sink that survives restarts: either Spark's file
sink, whose commit log makes each micro-batch land exactly once, or a
``foreachBatch`` writer that is idempotent per batch id. Each query needs its
own checkpoint folder; restarting from it resumes where it stopped.

``trigger`` is passed to ``DataStreamWriter.trigger``, for example
``{"processingTime": "1 minute"}`` for a live feed or
``{"availableNow": True}`` to drain what is there and stop.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from weblens import schema
from weblens.functions.messages import message_line
from weblens.operators.parsing import parse_logs, with_log_date
from weblens.operators.traffic import error_counts
from weblens.operators.views import windowed_endpoint_views
from weblens.operators.visits import visit_slots, visits_of_slots
from weblens.sources.archive import write_archive_batch
from weblens.sources.logs import spread_lines
from weblens.sources.views_store import append_view_batch

COORDINATES = ("topic", "partition", "offset", "timestamp")
DECODE = "decode"
PARSE = "parse"

#: How many files a task may have open at once before it sorts its rows by folder.
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


def parsed_messages(messages: DataFrame) -> DataFrame:
    """Topic coordinates, the decoded ``raw`` line and its parse outcome, one row per message."""
    decoded = messages.select(*COORDINATES, message_line(F.col("value")).alias("line"))
    return parse_logs(decoded, "line", carry=COORDINATES)


def valid_message_records(parsed: DataFrame) -> DataFrame:
    """Archive records of the messages that parsed (redeliveries included)."""
    return with_log_date(parsed.where(F.col("is_valid"))).select(*schema.ARCHIVE_COLUMNS)


def quarantined_messages(parsed: DataFrame) -> DataFrame:
    """Messages that are not valid lines: coordinates, decoded text, 'decode' or 'parse'."""
    reason = F.when(F.col("raw").isNull(), F.lit(DECODE)).otherwise(F.lit(PARSE))
    return parsed.where(~F.col("is_valid")).select("topic", "partition", "offset", "raw", reason.alias("reason"))


def _start(writer, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def _file_sink(df: DataFrame, path: str, checkpoint: str, trigger: dict | None, partition_by: str | None = None):
    writer = df.writeStream.format("parquet").option("path", path).outputMode("append")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    return _start(writer, checkpoint, trigger)


def stream_query_id(spark: SparkSession, checkpoint: str) -> str:
    """The id Spark keeps in a checkpoint: stable across restarts, new for a new checkpoint."""
    text = spark.read.text(f"{checkpoint.rstrip('/')}/metadata").first()[0]
    return json.loads(text)["id"]


def archive_stream(
    messages: DataFrame,
    archive_path: str,
    checkpoint: str,
    quarantine_path: str | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Continuously archives valid records by ``log_date``; rejects go to ``quarantine_path`` if given.

    Each message is parsed once. A batch writes to folders of its own, named by
    the query and the batch: a retried batch replaces only itself, a restart
    resumes from the checkpoint, and other jobs can add to the same archive.
    """
    return store_parsed_stream(
        messages, parsed_messages, valid_message_records, quarantined_messages, archive_path, quarantine_path, checkpoint, trigger)


def _write_by_validity(parsed: DataFrame, path: str) -> None:
    """Writes valid and rejected lines to a folder each, both at once, so that no task sorts its rows for that."""
    conf = parsed.sparkSession.conf
    usual = conf.get(OPEN_FILES)
    conf.set(OPEN_FILES, "3")  # tasks begin to sort when they reach this number
    try:
        parsed.write.partitionBy("is_valid").parquet(path)
    finally:
        conf.set(OPEN_FILES, usual)


def store_parsed_stream(
    lines: DataFrame,
    parse: Callable[[DataFrame], DataFrame],
    records: Callable[[DataFrame], DataFrame],
    rejects: Callable[[DataFrame], DataFrame],
    archive_path: str,
    quarantine_path: str | None,
    checkpoint: str,
    trigger: dict | None = None,
    packed: bool = False,
) -> StreamingQuery:
    """Parses each batch on all cores, archives its ``records`` and sets its ``rejects`` aside.

    The parsed batch is written to a hidden folder of the archive and read from
    there, in parts of bounded size; the folder goes when the batch is stored.
    Valid and rejected lines lie in separate files there, so each is read once.
    ``packed`` says that the lines may come from compressed files.
    """

    def store(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        name = f"{stream_query_id(spark, checkpoint)}-{batch_id}"
        staged = f"{archive_path}/_batches/parsed-{uuid.uuid4().hex}"
        parsed = parse(spread_lines(batch, packed))
        try:
            _write_by_validity(parsed, staged)
            parsed = spark.read.schema(parsed.schema).parquet(staged)
            write_archive_batch(records(parsed), archive_path, name)
            if quarantine_path:
                rejects(parsed).write.mode("overwrite").parquet(f"{quarantine_path}/batch={name}")
        finally:
            folder = spark._jvm.org.apache.hadoop.fs.Path(staged)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)

    return _start(lines.writeStream.foreachBatch(store), checkpoint, trigger)


def quarantine_stream(messages: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Continuously sets aside messages that cannot be decoded or parsed."""
    return _file_sink(quarantined_messages(parsed_messages(messages)), path, checkpoint, trigger)


def arrival_records(parsed: DataFrame) -> DataFrame:
    """Valid records keyed by the UTC date the message arrived (the original writer's layout)."""
    arrival = F.date_from_unix_date(F.floor(F.unix_seconds("timestamp") / 86400).cast("int"))
    return parsed.where(F.col("is_valid")).select(
        "host", "date_time", "method", "endpoint", "response_code", "content_size", arrival.alias("arrival_date")
    )


def archive_by_arrival_stream(messages: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Archives valid records partitioned by arrival date rather than request date."""
    return _file_sink(arrival_records(parsed_messages(messages)), path, checkpoint, trigger, "arrival_date")


def _overwrite_each_batch(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def parse_counts_stream(messages: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Running totals of messages, parsed lines and rejects; the stored row is replaced each batch."""
    parsed = parsed_messages(messages)
    totals = parsed.agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("is_valid")).alias("parsed"),
        F.count_if(~F.col("is_valid")).alias("rejected"),
    )
    writer = totals.writeStream.outputMode("complete").foreachBatch(_overwrite_each_batch(path))
    return _start(writer, checkpoint, trigger)


def daily_unique_hosts_stream(
    messages: DataFrame, path: str, checkpoint: str, rsd: float = 0.01, trigger: dict | None = None
) -> StreamingQuery:
    """HyperLogLog++ estimates of distinct hosts per wall-clock date, kept current in ``path``.

    Streams cannot keep exact distinct counts cheaply; one sketch per date is
    a few kilobytes of state.
    """
    parsed = parsed_messages(messages).where(F.col("is_valid"))
    per_date = parsed.groupBy(F.to_date("date_time").alias("date")).agg(
        F.approx_count_distinct("host", rsd).alias("hosts")
    )
    writer = per_date.writeStream.outputMode("complete").foreachBatch(_overwrite_each_batch(path))
    return _start(writer, checkpoint, trigger)


def upsert_endpoint_views(views: DataFrame, store_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Stores a stream of windowed counts by window and endpoint; later updates replace earlier ones.

    Update mode emits each changed (window, endpoint) count per micro-batch;
    the rows are appended to ``store_path`` under the stream's query id with
    the batch id, and readers keep each key's row of the highest batch id
    (``weblens.operators.views.current_endpoint_views``). A retried batch
    appends identical rows, so it changes nothing.
    """
    spark = views.sparkSession
    holder: dict[str, str] = {}

    def upsert(batch: DataFrame, batch_id: int) -> None:
        if "id" not in holder:
            holder["id"] = stream_query_id(spark, checkpoint)
        append_view_batch(batch, store_path, holder["id"], batch_id)

    writer = views.writeStream.outputMode("update").foreachBatch(upsert)
    return _start(writer, checkpoint, trigger)


def endpoint_views_stream(
    messages: DataFrame,
    store_path: str,
    checkpoint: str,
    size: str = "10 minutes",
    slide: str = "5 minutes",
    watermark: str = "10 minutes",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Live views per endpoint and sliding event-time window, upserted by window and endpoint.

    The watermark bounds the state: rows later than it are not counted.
    """
    parsed = parsed_messages(messages).where(F.col("is_valid")).select("event_time", "endpoint")
    views = windowed_endpoint_views(parsed, size, slide, watermark)
    return upsert_endpoint_views(views, store_path, checkpoint, trigger)


def finalized_views_stream(
    messages: DataFrame,
    path: str,
    checkpoint: str,
    size: str = "10 minutes",
    slide: str = "5 minutes",
    watermark: str = "10 minutes",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Append-mode live views: each window's counts are written once, after the watermark passes its end."""
    parsed = parsed_messages(messages).where(F.col("is_valid")).select("event_time", "endpoint")
    views = windowed_endpoint_views(parsed, size, slide, watermark)
    return _file_sink(views, path, checkpoint, trigger)


def store_each_batch(rows: Callable[[DataFrame], DataFrame], path: str, checkpoint: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` writer that keeps ``rows`` of each batch in a folder of its own; a retried batch replaces itself."""

    def store(batch: DataFrame, batch_id: int) -> None:
        name = f"{stream_query_id(batch.sparkSession, checkpoint)}-{batch_id}"
        rows(batch).write.mode("overwrite").parquet(f"{path}/batch={name}")

    return store


def host_visits_stream(
    messages: DataFrame, store_path: str, checkpoint: str, pause_minutes: int = 30, trigger: dict | None = None
) -> StreamingQuery:
    """Follows each host's visits; read them with ``current_host_visits``.

    Each batch stores its partial visits, and reading joins those that belong
    together. So a request that comes late, however late, extends a visit or
    joins two that were reported apart, and the stream itself keeps no state.
    """
    def slots(batch: DataFrame) -> DataFrame:
        return visit_slots(parsed_messages(spread_lines(batch)).where("is_valid"), pause_minutes)

    return _start(messages.writeStream.foreachBatch(store_each_batch(slots, store_path, checkpoint)), checkpoint, trigger)


def current_host_visits(spark: SparkSession, store_path: str, pause_minutes: int = 30) -> DataFrame:
    """The visits as all requests so far make them up; ``pause_minutes`` is that of the stream."""
    slots = "host string, slot bigint, first timestamp, last timestamp, requests bigint, errors bigint"
    return visits_of_slots(spark.read.schema(slots).parquet(store_path).drop("batch"), pause_minutes)


def archive_once_stream(
    messages: DataFrame,
    archive_path: str,
    checkpoint: str,
    quarantine_path: str | None = None,
    remember: str | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Like ``archive_stream``, but messages with equal value bytes are one message.

    The stream's state holds a 32-byte digest of each message, across batches
    and restarts. It grows with the topic unless ``remember``, say "7 days",
    bounds it: then a message that is sent again later than that after its
    arrival is archived again, and messages that the topic hands over out of
    order by more than that are dropped. Use the RocksDB state store for large topics.
    """
    place = F.concat_ws("/", "topic", "partition", "offset")  # messages without a value are all kept, as rejects
    named = messages.withColumn("digest", F.coalesce(F.unhex(F.sha2("value", 256)), place.cast("binary")))
    if remember:
        once = named.withWatermark("timestamp", remember).dropDuplicatesWithinWatermark(["digest"])
    else:
        once = named.dropDuplicates(["digest"])
    return store_parsed_stream(
        once, parsed_messages, valid_message_records, quarantined_messages, archive_path, quarantine_path, checkpoint, trigger)


def error_rates_stream(messages: DataFrame, usual: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keeps each hour's error rate beside the ``usual`` one of that hour of day (``error_rates_by_hour``).

    The state is one row for each hour of wall-clock time; the table at ``path`` is replaced each batch.
    """
    valid = parsed_messages(messages).where("is_valid")
    hours = error_counts(valid, F.to_date("date_time").alias("log_date"), F.hour("date_time").alias("hour"))

    def compare(batch: DataFrame, batch_id: int) -> None:
        batch.join(F.broadcast(usual), "hour", "left").write.mode("overwrite").parquet(path)  # 24 rows

    return _start(hours.writeStream.outputMode("complete").foreachBatch(compare), checkpoint, trigger)


def busiest_endpoints_stream(
    messages: DataFrame, path: str, checkpoint: str, share: float = 0.001, trigger: dict | None = None
) -> StreamingQuery:
    """Keeps the endpoints with at least ``share`` of all requests, of those other than 200, and of those with 404.

    The state is one frequent-items sketch for each of these three kinds, whatever
    the number of endpoints. Every endpoint that reaches the share is in the table
    at ``path``, which is replaced each batch: kind, endpoint, requests (never too
    low, and too high by at most half the share) and total (exact, of the kind).
    """
    tracked = math.ceil(8 / share)  # a sketch of n items misses at most 3.5 / n of the total
    status = F.col("response_code")
    kinds = F.array_compact(F.array(F.lit("all"), F.when(status != 200, "not_ok"), F.when(status == 404, "not_found")))
    sketches = (
        parsed_messages(messages).where("is_valid").select("endpoint", F.explode(kinds).alias("kind")).groupBy("kind")
        .agg(F.call_function("approx_top_k", "endpoint", F.lit(math.ceil(2 / share)), F.lit(tracked)).alias("busiest"), F.count("*").alias("total"))
    )

    def store(batch: DataFrame, batch_id: int) -> None:
        found = batch.select("kind", F.inline("busiest").alias("endpoint", "requests"), "total")
        found.where(F.col("requests") >= share * F.col("total")).write.mode("overwrite").parquet(path)

    return _start(sketches.writeStream.outputMode("complete").foreachBatch(store), checkpoint, trigger)
