"""Parsing and record-level operators: lines in, typed records out.

All of them are stateless projections and filters, so they serve batch and
streaming DataFrames alike and never shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weblens import schema
from weblens.functions import clf, extract
from weblens.functions.messages import message_line
from weblens.functions.predicates import is_non_ok, is_not_found
from weblens.operators.topk import top_k_per_group

_TOKENS = "_clf"


def parse_logs(lines: DataFrame, column: str = "value", carry: tuple[str, ...] = ()) -> DataFrame:
    """Every line as a typed record with a validity flag and a reject reason; drops nothing.

    Valid rows carry all request fields; rejected rows carry only ``raw`` and
    ``reject_reason`` ('format', then 'timestamp', then 'size'). The line is
    matched once; every field is read from the captured groups. Columns named
    in ``carry`` (topic coordinates, say) pass through in front.
    """
    # The tokens come out of a one-row generator: filters on the parse
    # outcome stop above it instead of being pushed below the projection,
    # where they would run the line pattern again for every use of the tokens.
    line = F.col(column)
    staged = lines.select(
        F.inline(F.array(F.struct(*carry, line.alias("raw"), clf.clf_tokens(line).alias(_TOKENS))))
    )
    t = F.col(_TOKENS)
    # First the typed fields and the reason, each computed once per row ...
    typed = staged.select(
        *carry,
        "raw",
        t.getItem(clf.HOST).alias("host"),
        t.getItem(clf.IDENTD).alias("client_identd"),
        t.getItem(clf.USER).alias("user_id"),
        clf.wall_clock(t).alias("date_time"),
        t.getItem(clf.METHOD).alias("method"),
        t.getItem(clf.ENDPOINT).alias("endpoint"),
        t.getItem(clf.PROTOCOL).alias("protocol"),
        t.getItem(clf.STATUS).try_cast("int").alias("response_code"),
        clf.content_size(t.getItem(clf.SIZE_TOKEN)).alias("content_size"),
        clf.instant(t).alias("event_time"),
        clf.duration_ms(t).alias("duration_ms"),
        clf.has_clf_shape(t).alias("_shaped"),
    )
    reason = (
        F.when(~F.col("_shaped"), F.lit(clf.FORMAT))
        .when(F.col("date_time").isNull(), F.lit(clf.TIMESTAMP))
        .when(F.col("content_size").isNull(), F.lit(clf.SIZE))
    )
    with_reason = typed.withColumn("reject_reason", reason)
    # ... then rejected rows keep only their text and reason.
    valid = F.col("reject_reason").isNull()
    return with_reason.select(
        *carry,
        "raw",
        valid.alias("is_valid"),
        "reject_reason",
        *[F.when(valid, F.col(c)).alias(c) for c in schema.REQUEST_COLUMNS],
    )


def valid_logs(parsed: DataFrame) -> DataFrame:
    """The records that parsed, with the fixed request schema."""
    return parsed.where(F.col("is_valid")).select(*schema.REQUEST_COLUMNS)


def rejected_logs(parsed: DataFrame) -> DataFrame:
    """The original text of every line that did not parse, with the reason."""
    return parsed.where(~F.col("is_valid")).select("raw", "reject_reason")


def with_log_date(logs: DataFrame) -> DataFrame:
    """Adds the wall-clock date the archive is partitioned by."""
    return logs.withColumn("log_date", F.to_date("date_time"))


def archive_records(parsed: DataFrame) -> DataFrame:
    """Valid records in archive layout: the request fields plus ``log_date``."""
    return with_log_date(valid_logs(parsed)).select(*schema.ARCHIVE_COLUMNS)


def parse_counts(parsed: DataFrame) -> DataFrame:
    """One row: all lines, parsed lines, rejected lines (parse outcome, not HTTP status)."""
    return parsed.agg(
        F.count(F.lit(1)).alias("total_lines"),
        F.count_if(F.col("is_valid")).alias("parsed_lines"),
        F.count_if(~F.col("is_valid")).alias("rejected_lines"),
    )


def reject_reason_counts(parsed: DataFrame) -> DataFrame:
    """Rejected lines per reason, for monitoring input quality."""
    return (
        parsed.where(~F.col("is_valid"))
        .groupBy("reject_reason")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def reject_samples(parsed: DataFrame, n: int = 5) -> DataFrame:
    """Per reject reason: the rejected lines, and the first ``n`` distinct texts in code-point order.

    One row per reason and sample: ``lines`` is the reason's total, repeated
    on each of its samples; ``position`` numbers the samples from 1. Only
    the first ``n`` texts a task are shuffled, however many a reason has.
    """
    rejected = parsed.where(~F.col("is_valid")).groupBy("reject_reason", "raw").agg(F.count(F.lit(1)).alias("copies"))
    totals = rejected.groupBy("reject_reason").agg(F.sum("copies").alias("lines"))
    samples = top_k_per_group(rejected.select("reject_reason", "raw"), ["reject_reason"], "raw", n, value=None,
                              label="position")
    return samples.join(totals, "reject_reason").select("reject_reason", "lines", "position", "raw")


def decode_messages(messages: DataFrame, envelope: str = "json") -> DataFrame:
    """Topic records to log text: UTF-8, JSON-string quoting undone, one line break removed.

    ``line`` is null for tombstones and for bytes that are not UTF-8. With
    ``envelope="raw"`` values are taken as bare lines (no JSON unquoting).
    """
    line = message_line(F.col("value"), envelope)
    return messages.select("topic", "partition", "offset", line.alias("line"))


def extract_fields(lines: DataFrame, column: str = "value") -> DataFrame:
    """Lenient per-field extraction for live counts; damaged lines give partial rows."""
    line = F.col(column)
    date_time = extract.stream_date_time(line)
    return lines.select(
        extract.stream_host(line).alias("host"),
        date_time.alias("date_time"),
        extract.stream_endpoint(line).alias("endpoint"),
        extract.stream_status(line).alias("response_code"),
        extract.stream_size(line).alias("content_size"),
        extract.date_part(date_time).alias("date"),
        extract.hour_part(date_time).alias("time"),
    )


def archive_projection(logs: DataFrame) -> DataFrame:
    """The narrow four-column archive form: instant, method, status, size."""
    return logs.select(
        F.col("event_time").alias("datetime"),
        F.col("method").alias("http_method"),
        F.col("response_code").alias("status_code"),
        F.col("content_size"),
    )


def non_ok_requests(logs: DataFrame) -> DataFrame:
    """Requests whose status is anything but 200, other 2xx and 3xx included."""
    return logs.where(is_non_ok())


def not_found_requests(logs: DataFrame) -> DataFrame:
    """Requests that returned 404."""
    return logs.where(is_not_found())
