"""Streaming jobs: watermark and late data, restarts from a checkpoint, stream equals batch."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

from pyspark.sql import functions as F

from tests.support import data_dir
from weblens import schema
from weblens.operators import views
from weblens.plans import live_queries
from weblens.sources.archive import read_archive
from weblens.sources.logs import read_log_stream
from weblens.sources.views_store import read_view_batches
from weblens.streaming import live

DRAIN = {"availableNow": True}
DAY = dt.datetime(2024, 1, 1)


def _line(minute: int, endpoint: str) -> str:
    """A CLF line at 1 January 2024 00:00 UTC plus ``minute`` minutes."""
    t = DAY + dt.timedelta(minutes=minute)
    return f'10.0.0.1 - - [{t:%d/%b/%Y:%H:%M:%S} +0000] "GET {endpoint} HTTP/1.1" 200 10'


class Topic:
    """A folder of message files that a test appends to, one file per step."""

    def __init__(self, spark, root: str):
        self.spark, self.path, self.offset = spark, f"{root}/topic", 0

    def send(self, lines: list[str]) -> None:
        rows = []
        for line in lines:
            value = json.dumps(line + "\n").encode()
            rows.append((None, value, "weblog", 0, self.offset, DAY, 0))
            self.offset += 1
        self.spark.createDataFrame(rows, schema.MESSAGE).coalesce(1).write.mode("append").parquet(self.path)

    def stream(self):
        return read_log_stream(self.spark, self.path, fmt="parquet")


def _emitted(spark, store: str, batch_ids) -> set:
    batches = read_view_batches(spark, store).where(F.col("batch_id").isin(list(batch_ids)))
    return {(r.window_start.strftime("%H:%M"), r.endpoint, r.view_count) for r in batches.collect()}


def test_update_mode_with_late_data_and_restarts(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    topic, store, checkpoint = Topic(spark, root), f"{root}/store", f"{root}/checkpoint"
    steps = [
        ([(1, "/a"), (5, "/a"), (7, "/b")],
         {("23:55", "/a", 1), ("00:00", "/a", 2), ("00:00", "/b", 1), ("00:05", "/a", 1), ("00:05", "/b", 1)}),
        ([(4, "/a"), (40, "/b")],  # 00:04 is late but within the watermark
         {("23:55", "/a", 2), ("00:00", "/a", 3), ("00:35", "/b", 1), ("00:40", "/b", 1)}),
        ([(2, "/a"), (41, "/b")],  # 00:02 is behind the watermark and dropped
         {("00:35", "/b", 2), ("00:40", "/b", 2)}),
    ]
    seen: set[int] = set()
    for lines, expected in steps:
        topic.send([_line(m, e) for m, e in lines])
        live.endpoint_views_stream(topic.stream(), store, checkpoint, trigger=DRAIN).awaitTermination()
        ids = {r.batch_id for r in read_view_batches(spark, store).select("batch_id").distinct().collect()} - seen
        assert _emitted(spark, store, ids) == expected
        seen |= ids
    current = views.current_endpoint_views(read_view_batches(spark, store))
    assert current.select("query_id").distinct().count() == 1
    got = {(r.window_start.strftime("%H:%M"), r.endpoint, r.view_count) for r in current.collect()}
    assert ("00:00", "/a", 3) in got and ("00:40", "/b", 2) in got


def test_append_mode_emits_each_window_once(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    topic, out, checkpoint = Topic(spark, root), f"{root}/views", f"{root}/checkpoint"
    topic.send([_line(1, "/a"), _line(5, "/a"), _line(7, "/b")])
    live.finalized_views_stream(topic.stream(), out, checkpoint, trigger=DRAIN).awaitTermination()
    topic.send([_line(4, "/a"), _line(40, "/b")])
    live.finalized_views_stream(topic.stream(), out, checkpoint, trigger=DRAIN).awaitTermination()
    got = {(r.window_start.strftime("%H:%M"), r.endpoint, r.view_count) for r in spark.read.parquet(out).collect()}
    assert got == {("23:55", "/a", 2), ("00:00", "/a", 3), ("00:00", "/b", 1), ("00:05", "/a", 1), ("00:05", "/b", 1)}


def test_archive_stream_restarts_without_duplicates(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    topic = Topic(spark, root)
    # Made-up lines for the test: two valid requests and one broken line.
    topic.send([_line(1, "/a"), _line(2, "/b"), "not a log line"])
    args = (f"{root}/archive", f"{root}/cp", f"{root}/quarantine")
    live.archive_stream(topic.stream(), *args, trigger=DRAIN).awaitTermination()
    live.archive_stream(topic.stream(), *args, trigger=DRAIN).awaitTermination()  # nothing new: adds nothing
    topic.send([_line(3, "/c")])
    live.archive_stream(topic.stream(), *args, trigger=DRAIN).awaitTermination()
    archive = read_archive(spark, f"{root}/archive")
    assert sorted(r.endpoint for r in archive.collect()) == ["/a", "/b", "/c"]
    assert [r.log_date for r in archive.select("log_date").distinct().collect()] == [dt.date(2024, 1, 1)]
    quarantine = spark.read.parquet(f"{root}/quarantine").collect()
    assert [(r.raw, r.reason) for r in quarantine] == [("not a log line", "parse")]


def test_rejected_messages_are_read_without_the_valid_ones(spark):
    root, kinds = tempfile.mkdtemp(prefix="run-", dir="/tmp"), []

    def rejects(parsed):
        files = parsed.select("_metadata.file_path", "is_valid").groupBy("file_path")
        kinds.extend(r.kinds for r in files.agg(F.count_distinct("is_valid").alias("kinds")).collect())
        return live.quarantined_messages(parsed)

    topic = Topic(spark, root)
    topic.send(["not a log line" if n % 3 else _line(n, "/a") for n in range(96)])  # made up for the test
    live.store_parsed_stream(
        topic.stream(), live.parsed_messages, live.valid_message_records, rejects, f"{root}/archive", f"{root}/quarantine", f"{root}/cp", DRAIN
    ).awaitTermination()
    assert set(kinds) == {1}
    assert (read_archive(spark, f"{root}/archive").count(), spark.read.parquet(f"{root}/quarantine").count()) == (32, 64)


def test_live_counts_equal_batch_counts_over_the_whole_topic(spark):
    folder = data_dir("sf0.001")
    streamed = live_queries.live_endpoint_views(spark, folder)
    messages = spark.read.parquet(f"{folder}/log_messages.parquet")
    batch = views.windowed_endpoint_views(live.parsed_messages(messages).where("is_valid"))
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_parse_counts_stream_adds_up(spark):
    counts = live_queries.stream_parse_counts(spark, data_dir("odd")).first()
    total = spark.read.parquet(f"{data_dir('odd')}/log_messages.parquet").count()
    assert counts.messages == total == counts.parsed + counts.rejected


def test_running_totals_and_host_sketches_survive_restarts(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    topic = Topic(spark, root)
    counts, hosts = f"{root}/counts", f"{root}/hosts"
    # Made-up lines for the test: valid requests from changing hosts, and broken lines.
    batches = [
        [_line(1, "/a"), "broken", _line(2, "/b").replace("10.0.0.1", "10.0.0.2")],
        [_line(3, "/a").replace("10.0.0.1", "10.0.0.3"), "", _line(4, "/c")],
    ]
    for lines in batches:
        topic.send(lines)
        live.parse_counts_stream(topic.stream(), counts, f"{root}/cp-counts", trigger=DRAIN).awaitTermination()
        live.daily_unique_hosts_stream(topic.stream(), hosts, f"{root}/cp-hosts", trigger=DRAIN).awaitTermination()
    total = spark.read.parquet(counts).first()
    assert (total.messages, total.parsed, total.rejected) == (6, 4, 2)
    assert [(r.date, r.hosts) for r in spark.read.parquet(hosts).collect()] == [(dt.date(2024, 1, 1), 3)]
