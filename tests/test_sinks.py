"""Writers: replace-by-key, idempotent reruns, in-place repairs, the replay round trip."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile
import time

from pyspark.sql import functions as F

from tests.support import data_dir
from weblens import schema
from weblens.functions.messages import message_line
from weblens.operators import partials, report, views
from weblens.operators.archive import replace_dates
from weblens.operators.parsing import archive_records, parse_logs, rejected_logs
from weblens.plans import archive_queries, batch_jobs, view_queries
from weblens.sources import archive, logs, results, views_store


def _tmp() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _report(spark, key, value):
    return spark.createDataFrame([(key, "requests", None, None, value, None)], schema.REPORT)


def test_write_report_replaces_only_its_key(spark):
    path = f"{_tmp()}/reports"
    results.write_report(_report(spark, "daily/a", 1).unionByName(_report(spark, "daily/b", 2)), path)
    results.write_report(_report(spark, "daily/a", 10), path)
    results.write_report(_report(spark, "daily/a", 10), path)
    got = {(r.run_key, r.long_value) for r in results.read_results(spark, path).collect()}
    assert got == {("daily/a", 10), ("daily/b", 2)}


def test_a_stored_report_is_one_file_however_many_tasks_computed_it(spark):
    path = f"{_tmp()}/reports"
    rows = [(f"daily/{n % 3}", "endpoints", str(n), None, n, None) for n in range(60)]
    results.write_report(spark.createDataFrame(rows, schema.REPORT).repartition(12), path)
    stored = results.read_results(spark, path).select("run_key", "long_value", "_metadata.file_path")
    assert stored.count() == 60 and stored.select("run_key", "file_path").distinct().count() == 3


def test_scan_results_keys_every_row(spark):
    rows = results.scan_results(_report(spark, "daily/a", 1), ["run_key", "metric"]).collect()
    assert rows[0].key == "daily/a/requests"
    assert json.loads(rows[0].value)["long_value"] == 1


def test_retried_view_batches_do_not_change_counts_and_compaction_is_stable(spark):
    path = f"{_tmp()}/store"
    t0 = dt.datetime(2024, 1, 1, 0, 0)
    t1 = dt.datetime(2024, 1, 1, 0, 10)
    first = spark.createDataFrame([(t0, t1, "/a", 1), (t0, t1, "/b", 4)], "window_start timestamp, window_end timestamp, endpoint string, view_count bigint")
    second = spark.createDataFrame([(t0, t1, "/a", 3)], first.schema)
    views_store.append_view_batch(first, path, "q1", 0)
    views_store.append_view_batch(second, path, "q1", 1)
    views_store.append_view_batch(second, path, "q1", 1)  # a retried batch
    current = {(r.endpoint, r.view_count) for r in views.current_endpoint_views(views_store.read_view_batches(spark, path)).collect()}
    assert current == {("/a", 3), ("/b", 4)}
    views_store.compact_view_store(spark, path)
    once = sorted(tuple(r) for r in views_store.read_view_batches(spark, path).collect())
    views_store.compact_view_store(spark, path)
    twice = sorted(tuple(r) for r in views_store.read_view_batches(spark, path).collect())
    assert once == twice and len(once) == 2
    assert {(r[4], r[1], r[5]) for r in once} == {("/a", 1, 3), ("/b", 0, 4)}


def test_compacting_stored_batches_keeps_the_latest_counts(spark):
    folder = data_dir("odd")
    batches = view_queries.view_batches(spark, folder)
    compacted = views.compact_view_batches(batches)
    assert compacted.count() == compacted.select(*views.VIEW_KEY).distinct().count()
    before = views.current_endpoint_views(batches)
    after = views.current_endpoint_views(compacted)
    assert before.exceptAll(after).count() == 0 and after.exceptAll(before).count() == 0


def test_replace_dates_and_distinct_rewrite(spark):
    path = f"{_tmp()}/archive"
    stored = archive_queries.archived_requests(spark, data_dir("odd"))
    archive.append_archive(stored, path)
    dates = archive.rewrite_distinct_dates(spark, path)
    assert dates
    distinct = archive.read_archive(spark, path)
    assert distinct.count() == stored.distinct().count()
    assert archive.rewrite_distinct_dates(spark, path) == []
    one_day = distinct.where(F.col("log_date") == dates[0]).limit(3)
    kept_before = distinct.where(F.col("log_date") != dates[0]).count()
    archive.replace_archive_dates(one_day, path)
    after = archive.read_archive(spark, path)
    assert after.where(F.col("log_date") == dates[0]).count() == 3
    assert after.where(F.col("log_date") != dates[0]).count() == kept_before


def test_backfill_twice_adds_nothing_and_reads_gzip(spark):
    root = _tmp()
    lines = spark.read.parquet(f"{data_dir('sf0.001')}/log_lines.parquet")
    lines.write.text(f"{root}/logs/plain")
    lines.write.option("compression", "gzip").text(f"{root}/logs/gzip")
    for _ in range(2):
        batch_jobs.backfill_archive(spark, f"{root}/logs/*", f"{root}/archive", f"{root}/quarantine", f"{root}/cp")
    got = archive.read_archive(spark, f"{root}/archive")
    want = archive_records(parse_logs(lines.unionByName(lines)))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_lines_of_a_large_gzip_file_are_parsed_in_even_parts(spark, monkeypatch):
    root, largest = _tmp(), []
    text = F.concat(F.lit('h - - [01/Mar/2024:10:00:00 +0000] "GET /'), F.col("id"), F.lit(' HTTP/1.1" 200 5'))  # made up for the test
    spark.range(8000).coalesce(1).select(text).write.option("compression", "gzip").text(f"{root}/logs/large")
    spark.range(20).repartition(20).select(text).write.text(f"{root}/logs/small")

    def parse(lines):
        largest.append(lines.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0])
        return parse_logs(lines)

    monkeypatch.setattr(batch_jobs.parsing, "parse_logs", parse)
    spark.conf.set("spark.sql.files.openCostInBytes", str(128 << 20))  # a partition for each file
    try:
        batch_jobs.backfill_archive(spark, f"{root}/logs/*", f"{root}/archive", f"{root}/quarantine", f"{root}/cp")
    finally:
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert archive.read_archive(spark, f"{root}/archive").count() == 8020
    assert max(largest) < 1000
    assert not [name for name in os.listdir(f"{root}/archive/_batches") if name.startswith("parsed-")]


def test_publish_then_decode_gives_back_every_line(spark):
    lines = spark.read.parquet(f"{data_dir('odd')}/log_lines.parquet")
    messages = logs.log_messages(lines)
    decoded = messages.select(message_line(F.col("value")).alias("value"))
    back = messages.select(F.from_json(F.concat(F.lit("["), F.col("value").cast("string"), F.lit("]")), "array<string>")[0].alias("value"))
    assert back.exceptAll(lines).count() == 0 and lines.exceptAll(back).count() == 0
    # the decoder also strips one trailing line break, which raw lines never carry
    assert decoded.count() == lines.count()


def test_archive_logs_by_event_or_ingest_date(spark):
    logs = archive_queries.archived_requests(spark, data_dir("sf0.001")).drop("log_date")
    by_event, by_ingest = f"{_tmp()}/event", f"{_tmp()}/ingest"
    archive.archive_logs(logs, by_event)
    archive.archive_logs(logs, by_ingest, partition_by="ingest")
    event_dates = archive.read_archive(spark, by_event).select("log_date").distinct().count()
    assert event_dates == logs.select(F.to_date("date_time")).distinct().count()
    ingest = archive.read_archive(spark, by_ingest).select("log_date").distinct().collect()
    assert [r.log_date for r in ingest] == [dt.date.today()]


def test_rerunning_the_daily_job_replaces_its_run_only(spark):
    store = f"{_tmp()}/store"
    lines = spark.read.parquet(f"{data_dir('sf0.001')}/log_lines.parquet")
    batch_jobs.run_daily_report(spark, lines, "daily/other", store)
    first = batch_jobs.run_daily_report(spark, lines, "daily/a", store).count()
    second = batch_jobs.run_daily_report(spark, lines, "daily/a", store).count()
    assert first == second
    for name in (batch_jobs.HOST_DAYS, batch_jobs.STATUS_HOURS, batch_jobs.ENDPOINTS, batch_jobs.REJECTED):
        stored = spark.read.parquet(f"{store}/{name}")
        versions = stored.groupBy("run_key").agg(F.count_distinct("computed_at").alias("v")).collect()
        assert {(r.run_key, r.v) for r in versions} == {("daily/a", 1), ("daily/other", 1)}
    reports = spark.read.parquet(f"{store}/{batch_jobs.REPORTS}")
    assert reports.where(F.col("run_key") == "daily/a").count() == second
    assert reports.where(F.col("run_key") == "daily/other").count() == first


def test_replace_dates_preview_equals_the_reingest_job(spark):
    path = f"{_tmp()}/archive"
    stored = archive_queries.archived_requests(spark, data_dir("sf0.001"))
    archive.append_archive(stored, path)
    lines = spark.read.parquet(f"{data_dir('sf0.001')}/log_lines.parquet")
    preview = replace_dates(archive.read_archive(spark, path), archive_records(parse_logs(lines))).checkpoint()
    batch_jobs.reingest_dates(lines, path)
    after = archive.read_archive(spark, path)
    assert preview.exceptAll(after).count() == 0 and after.exceptAll(preview).count() == 0


def test_scan_results_keys_do_not_depend_on_the_session_time_zone(spark):
    rows = [("daily/a", dt.datetime(2024, 3, 2, 0, 31, 25), 5)]
    keys = []
    for zone in ("UTC", "America/New_York"):
        session = spark.newSession()
        session.conf.set("spark.sql.session.timeZone", zone)
        df = session.createDataFrame(rows, "run_key string, computed_at timestamp, requests bigint")
        keys.append(results.scan_results(df, ["run_key", "computed_at"]).first().key)
    assert keys[0] == keys[1] == "daily/a/2024-03-02T00:31:25.000000Z"


# Log lines below are made up for the tests.
def _line(day: int, endpoint: str, size: str = "5") -> str:
    return f'h{day} - - [{day:02d}/Mar/2024:10:00:00 +0000] "GET {endpoint} HTTP/1.1" 200 {size}'


def _backfill(spark, root: str, folder: str) -> None:
    batch_jobs.backfill_archive(spark, f"{root}/{folder}", f"{root}/archive", f"{root}/rejects", f"{root}/cp-{folder}")


def _log_file(path: str, *lines: str, days_old: int = 0) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as file:
        file.write("".join(f"{line}\n" for line in lines))
    then = time.time() - days_old * 86400
    os.utime(path, (then, then))


def _endpoints(spark, root: str) -> list[str]:
    return sorted(r.endpoint for r in archive.read_archive(spark, f"{root}/archive").collect())


def test_several_backfills_and_repairs_share_one_archive(spark):
    root = _tmp()
    _log_file(f"{root}/a/1.log", _line(1, "/a"), _line(2, "/b"), "junk")
    _log_file(f"{root}/b/1.log", _line(1, "/c"))
    _backfill(spark, root, "a")
    _backfill(spark, root, "b")
    _log_file(f"{root}/a/old.log", _line(1, "/old"), _line(1, "/old"), days_old=30)
    _backfill(spark, root, "a")
    _backfill(spark, root, "a")  # nothing new
    assert _endpoints(spark, root) == ["/a", "/b", "/c", "/old", "/old"]
    assert [r.raw for r in spark.read.parquet(f"{root}/rejects").collect()] == ["junk"]
    more = archive_records(parse_logs(spark.createDataFrame([(_line(2, "/d"),)], "value string")))
    archive.append_archive(more, f"{root}/archive")
    archive.rewrite_distinct_dates(spark, f"{root}/archive")
    assert _endpoints(spark, root) == ["/a", "/b", "/c", "/d", "/old"]
    batch_jobs.reingest_dates(spark.createDataFrame([(_line(1, "/new"),)], "value string"), f"{root}/archive")
    assert _endpoints(spark, root) == ["/b", "/d", "/new"]


def test_backfills_read_rejected_lines_without_the_valid_ones(spark, monkeypatch):
    root, kinds = _tmp(), []

    def rejects(parsed):
        files = parsed.select("_metadata.file_path", "is_valid").groupBy("file_path")
        kinds.extend(r.kinds for r in files.agg(F.count_distinct("is_valid").alias("kinds")).collect())
        return rejected_logs(parsed)

    monkeypatch.setattr(batch_jobs.parsing, "rejected_logs", rejects)
    _log_file(f"{root}/a/1.log", *["junk" if n % 3 else _line(1, "/a") for n in range(300)])
    _backfill(spark, root, "a")
    assert set(kinds) == {1}
    assert (len(_endpoints(spark, root)), spark.read.parquet(f"{root}/rejects").count()) == (100, 200)


def test_batches_of_one_kind_of_line_are_backfilled(spark):
    root = _tmp()
    for name, lines in {"valid": [_line(1, "/a"), _line(1, "/a")], "broken": ["junk", "junk", ""], "empty": []}.items():
        _log_file(f"{root}/{name}/1.log", *lines)
        _backfill(spark, root, name)
    assert _endpoints(spark, root) == ["/a", "/a"]
    assert sorted((r.raw, r.reject_reason) for r in spark.read.parquet(f"{root}/rejects").collect()) == [("", "format"), ("junk", "format"), ("junk", "format")]


def test_a_rerun_replaces_all_tables_of_its_run_and_keys_stay_text(spark):
    store = f"{_tmp()}/store"
    run = lambda key, *lines: batch_jobs.run_daily_report(spark, spark.createDataFrame([(x,) for x in lines], "value string"), key, store)
    for key in ("2024-03-05", "007", "7"):
        run(key, _line(1, "/a"), "junk")
    run("007", _line(1, "/a"))
    assert {r.run_key for r in results.read_results(spark, f"{store}/{batch_jobs.REJECTED}").collect()} == {"2024-03-05", "7"}
    run("7", "junk")
    hosts = results.read_results(spark, f"{store}/{batch_jobs.HOST_DAYS}")
    assert sorted(r.run_key for r in hosts.collect()) == ["007", "2024-03-05"]
    assert {r.run_key for r in results.read_results(spark, f"{store}/{batch_jobs.REPORTS}").collect()} == {"2024-03-05", "007", "7"}


def test_sizes_near_the_64_bit_limit_are_averaged(spark):
    most = 2**63 - 1
    lines = spark.createDataFrame([(_line(1, "/a", str(most)),)] * 2, "value string")
    parsed = parse_logs(lines)
    assert report.report_scalars(parsed).first().avg_size == float(most)
    store = f"{_tmp()}/store"
    stored = batch_jobs.run_daily_report(spark, lines, "big", store)
    assert float(most) in {r.double_value for r in stored.collect()}
    batch_jobs.run_daily_report(spark, spark.createDataFrame([(_line(1, "/a", "1"),)] * 2, "value string"), "small", store)
    tables = [results.read_results(spark, f"{store}/{name}") for name in (batch_jobs.HOST_DAYS, batch_jobs.STATUS_HOURS, batch_jobs.ENDPOINTS)]
    merged = {r.metric: r.double_value for r in report.merge_runs(*tables, "merged").collect()}
    assert merged[report.AVG_CONTENT_SIZE] == float(2**62)
    sizes = spark.createDataFrame([(1, most, most, most)] * 2, "requests bigint, size_sum bigint, size_min bigint, size_max bigint")
    assert partials.merged_content_size_stats(sizes).first().avg_size == float(most)


def test_published_lines_read_back_as_json_strings(spark):
    path = f"{_tmp()}/topic"
    logs.publish_log_lines(spark.createDataFrame([('a "b" \\ é',)], "value string"), path, fmt="parquet")
    assert [json.loads(bytes(r.value)) for r in spark.read.parquet(path).collect()] == ['a "b" \\ é']


def test_changes_turn_one_export_into_the_next(spark):
    frame = lambda *rows: spark.createDataFrame(rows, "key string, value string")
    before, after = frame(("a", "1"), ("b", "2"), ("c", "3")), frame(("a", "1"), ("b", "5"), ("d", "4"))
    changes = results.changed_records(before, after)
    assert {tuple(r) for r in changes.collect()} == {("b", "changed", "5"), ("c", "removed", None), ("d", "added", "4")}
    assert {tuple(r) for r in results.apply_changes(before, changes).collect()} == {tuple(r) for r in after.collect()}
    assert results.changed_records(after, after).count() == 0
