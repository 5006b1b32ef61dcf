"""Aggregates on small built inputs, their laws, and exact merging of run partials."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from tests.support import data_dir
from weblens import schema
from weblens.operators import parsing, partials, report, topk, traffic
from weblens.plans import archive_queries, batch_jobs, line_queries, run_queries

T0 = dt.datetime(2024, 1, 5, 10, 0)


def _logs(spark, rows):
    """rows: (host, date_time, status, size[, endpoint, duration])"""
    full = []
    for r in rows:
        host, when, status, size = r[:4]
        endpoint = r[4] if len(r) > 4 else "/"
        duration = r[5] if len(r) > 5 else None
        full.append((host, "-", "-", when, "GET", endpoint, "HTTP/1.1", status, size, None, duration, when.date()))
    return spark.createDataFrame(full, schema.ARCHIVE)


def test_threshold_is_strict(spark):
    rows = [("ten", T0, 200, 1)] * 10 + [("eleven", T0, 200, 1)] * 11
    got = traffic.frequent_hosts(_logs(spark, rows)).collect()
    assert [(r.host, r.requests) for r in got] == [("eleven", 11)]


def test_days_of_month_merge_unless_asked_for_dates(spark):
    rows = [("h", dt.datetime(2024, 1, 5), 200, 1), ("h", dt.datetime(2024, 2, 5), 200, 1)]
    logs = _logs(spark, rows)
    assert [tuple(r) for r in traffic.daily_unique_hosts(logs).collect()] == [(5, 1)]
    assert traffic.daily_unique_hosts(logs, grain="date").count() == 2


def test_requests_per_host_is_true_division(spark):
    rows = [("a", T0, 200, 1), ("a", T0, 200, 1), ("b", T0, 200, 1)]
    assert traffic.daily_requests_per_host(_logs(spark, rows)).first().avg_requests == 1.5


def test_empty_input(spark):
    logs = _logs(spark, []).where(F.lit(False))
    stats = traffic.content_size_stats(logs).first()
    assert (stats.avg_size, stats.min_size, stats.max_size) == (None, None, None)
    assert traffic.unique_hosts(logs).first().hosts == 0
    assert traffic.not_found_count(logs).first().requests == 0
    assert traffic.host_counts(logs).count() == 0
    assert traffic.success_duration(logs).first().timed_requests == 0
    lines = spark.createDataFrame([("corrupt line 1",), ("",)], "value string")
    scalars = report.report_scalars(parsing.parse_logs(lines)).first()
    assert (scalars.num_requests, scalars.num_parsed, scalars.unique_hosts, scalars.avg_size) == (2, 0, 0, None)


def test_durations_skip_nulls_and_never_use_sizes(spark):
    rows = [("a", T0, 200, 999, "/", 10), ("a", T0, 200, 999, "/", None), ("a", T0, 500, 999, "/", 30)]
    ok = traffic.success_duration(_logs(spark, rows)).first()
    bad = traffic.failure_duration(_logs(spark, rows)).first()
    assert (ok.timed_requests, ok.avg_ms, ok.total_ms) == (1, 10.0, 10)
    assert (bad.timed_requests, bad.total_ms) == (1, 30)


def test_top_k_breaks_ties_by_key_at_the_cut(spark):
    counts = spark.createDataFrame([("b", 5), ("a", 5), ("c", 5), ("d", 9)], "host string, requests bigint")
    got = [tuple(r) for r in topk.top_k(counts, "host", 3).collect()]
    assert got == [(1, "d", 9), (2, "a", 5), (3, "b", 5)]


def test_top_k_per_group_equals_a_global_ranking_per_group(spark):
    rows = [(g, f"k{i:03d}", (i * 7919 + g) % 13) for g in range(3) for i in range(300)]
    counts = spark.createDataFrame(rows, "g int, key string, requests bigint")
    got = {(r.g, r.rank, r.key, r.requests) for r in topk.top_k_per_group(counts, ["g"], "key", 7).collect()}
    want = set()
    for g in range(3):
        ranked = sorted([r for r in rows if r[0] == g], key=lambda r: (-r[2], r[1]))[:7]
        want |= {(g, i + 1, r[1], r[2]) for i, r in enumerate(ranked)}
    assert got == want


def test_report_laws(spark):
    folder = data_dir("sf0.001")
    archive = archive_queries.archived_requests(spark, folder)
    rows = archive.count()
    for counts in (traffic.status_counts(archive, limit=None), traffic.host_counts(archive),
                   traffic.endpoint_counts(archive), traffic.method_counts(archive)):
        assert counts.agg(F.sum("requests")).first()[0] == rows
    not_found = traffic.not_found_count(archive).first().requests
    assert traffic.not_found_by_hour(archive).agg(F.sum("requests")).first()[0] == not_found
    assert traffic.not_found_by_day(archive, limit=None).agg(F.sum("requests")).first()[0] == not_found
    assert abs(traffic.status_share(archive).agg(F.sum("pct")).first()[0] - 100.0) < 1e-9
    counts = line_queries.parse_counts(spark, folder).first()
    assert counts.total_lines == counts.parsed_lines + counts.rejected_lines


def _run(df, key, when):
    return df.withColumn("run_key", F.lit(key)).withColumn("computed_at", F.lit(when).cast("timestamp"))


def test_merging_runs_is_exact(spark):
    rows_a = [("h", T0, 200, 10), ("h", T0, 200, 20)]
    rows_b = [("h", T0, 404, 60)]
    sh = _run(partials.status_hour_partials(_logs(spark, rows_a)), "a", "2024-01-06").unionByName(
        _run(partials.status_hour_partials(_logs(spark, rows_b)), "b", "2024-01-06"))
    stats = partials.merged_content_size_stats(partials.latest_versions(sh)).first()
    assert (stats.requests, stats.avg_size, stats.min_size, stats.max_size) == (3, 30.0, 10, 60)
    hd = _run(partials.host_day_partials(_logs(spark, rows_a)), "a", "2024-01-06").unionByName(
        _run(partials.host_day_partials(_logs(spark, rows_b)), "b", "2024-01-06"))
    assert partials.merged_unique_hosts(partials.latest_versions(hd)).first().hosts == 1


def test_threshold_applies_after_merging(spark):
    six = [("h", T0, 200, 1)] * 6
    hd = _run(partials.host_day_partials(_logs(spark, six)), "a", "2024-01-06").unionByName(
        _run(partials.host_day_partials(_logs(spark, six)), "b", "2024-01-06"))
    got = partials.merged_frequent_hosts(partials.latest_versions(hd)).collect()
    assert [(r.host, r.requests) for r in got] == [("h", 12)]


def test_latest_version_replaces_a_run_entirely(spark):
    old = _run(partials.host_day_partials(_logs(spark, [("gone", T0, 200, 1)])), "a", "2024-01-06")
    new = _run(partials.host_day_partials(_logs(spark, [("kept", T0, 200, 1)])), "a", "2024-01-07")
    got = partials.latest_versions(old.unionByName(new)).select("host").collect()
    assert [r.host for r in got] == ["kept"]


def test_report_over_split_runs_equals_report_over_the_whole(spark):
    archive = archive_queries.archived_requests(spark, data_dir("sf0.001"))
    halves = archive.randomSplit([0.5, 0.5], seed=3)

    def tables(df, key, when):
        return (
            _run(partials.host_day_partials(df), key, when),
            _run(partials.status_hour_partials(df), key, when),
            _run(partials.endpoint_partials(df), key, when),
        )

    whole = [t.withColumn("run_key", F.lit("x")) for t in tables(archive, "whole", "2024-04-01")]
    split = [a.unionByName(b) for a, b in zip(tables(halves[0], "one", "2024-04-01"), tables(halves[1], "two", "2024-04-01"))]
    merged = [partials.latest_versions(t).withColumn("run_key", F.lit("x")) for t in split]

    def rows(ts):
        return sorted(tuple(r) for r in report.report_from_partials(*ts).collect())

    a, b = rows(whole), rows(merged)
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert x[:5] == y[:5]
        assert (x[5] is None and y[5] is None) or abs(x[5] - y[5]) < 1e-9
    assert {r[1] for r in a} == set(report.METRICS)


def test_approximate_hosts_are_within_five_percent(spark):
    for scale in ("sf0.01", "odd"):
        archive = archive_queries.archived_requests(spark, data_dir(scale))
        exact = traffic.unique_hosts(archive).first().hosts
        approx = traffic.approx_unique_hosts(archive).first().hosts
        assert abs(approx - exact) <= 0.05 * exact
        per_date = traffic.approx_daily_unique_hosts(archive).alias("a").join(
            traffic.daily_unique_hosts(archive, grain="date", limit=None).withColumnRenamed("day", "date").alias("e"),
            "date",
        )
        for r in per_date.select("date", F.col("a.hosts").alias("a"), F.col("e.hosts").alias("e")).collect():
            assert r.a >= 1 and abs(r.a - r.e) <= 0.05 * r.e


def test_merged_report_agrees_with_the_merged_queries(spark):
    folder = data_dir("sf0.01")
    rep = run_queries.merged_report(spark, folder).collect()

    def metric(name, pos=False, double=False):
        rows = [r for r in rep if r.metric == name]
        value = (lambda r: r.double_value) if double else (lambda r: r.long_value)
        return sorted(((r.position,) if pos else ()) + (r.item, value(r)) for r in rows)

    def query(fn, *cols):
        return sorted(tuple(str(r[c]) if i == (len(cols) - 2) and c in ("day", "hour", "response_code") else r[c]
                            for i, c in enumerate(cols)) for r in fn(spark, folder).collect())

    assert metric(report.STATUS_COUNTS) == query(run_queries.merged_status_counts, "response_code", "requests")
    assert metric(report.FREQUENT_HOSTS) == query(run_queries.merged_frequent_hosts, "host", "requests")
    assert metric(report.ENDPOINT_COUNTS) == query(run_queries.merged_endpoint_counts, "endpoint", "requests")
    assert metric(report.TOP_ERROR_ENDPOINTS, pos=True) == query(run_queries.merged_top_error_endpoints, "rank", "endpoint", "requests")
    assert metric(report.TOP_NOT_FOUND_HOSTS, pos=True) == query(run_queries.merged_top_not_found_hosts, "rank", "host", "requests")
    assert metric(report.DAILY_UNIQUE_HOSTS) == query(run_queries.merged_daily_unique_hosts, "day", "hosts")
    assert metric(report.NOT_FOUND_BY_HOUR) == query(run_queries.merged_not_found_by_hour, "hour", "requests")
    assert metric(report.UNIQUE_HOSTS) == [(None, run_queries.merged_unique_hosts(spark, folder).first().hosts)]
    stats = run_queries.merged_content_size_stats(spark, folder).first()
    assert metric(report.MIN_CONTENT_SIZE) == [(None, stats.min_size)]
    assert metric(report.MAX_CONTENT_SIZE) == [(None, stats.max_size)]
    avg = metric(report.AVG_CONTENT_SIZE, double=True)[0][1]
    assert abs(avg - stats.avg_size) < 1e-9
    per_host = {int(d): v for d, v in metric(report.DAILY_REQUESTS_PER_HOST, double=True)}
    for r in run_queries.merged_daily_requests_per_host(spark, folder).collect():
        assert abs(per_host[r.day] - r.avg_requests) < 1e-9
    assert len(metric(report.NOT_FOUND_ENDPOINTS, pos=True)) <= 40


def test_daily_job_report_agrees_with_the_line_scalars(spark):
    folder = data_dir("sf0.001")
    rep = {(r.metric, r.item): r for r in batch_jobs.daily_traffic_report(spark, folder).collect()}
    sc = line_queries.report_scalars(spark, folder).first()
    assert rep[(report.REQUESTS, None)].long_value == sc.num_requests
    assert rep[(report.PARSED_REQUESTS, None)].long_value == sc.num_parsed
    assert rep[(report.REJECTED_REQUESTS, None)].long_value == sc.num_rejected
    assert rep[(report.UNIQUE_HOSTS, None)].long_value == sc.unique_hosts
    assert rep[(report.NOT_FOUND, None)].long_value == sc.not_found
    assert rep[(report.MAX_CONTENT_SIZE, None)].long_value == sc.max_size
    assert abs(rep[(report.AVG_CONTENT_SIZE, None)].double_value - sc.avg_size) < 1e-9
    top = sorted((r.position, r.item, r.long_value) for (m, _), r in rep.items() if m == report.TOP_NOT_FOUND_ENDPOINTS)
    assert top == [tuple(r) for r in line_queries.lines_top_not_found_endpoints(spark, folder).collect()]


def test_daily_job_keeps_every_rejected_line(spark):
    folder = data_dir("odd")
    lines = spark.read.parquet(f"{folder}/log_lines.parquet")
    store = f"{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/store"
    batch_jobs.run_daily_report(spark, lines, "daily/test", store)
    stored = spark.read.parquet(f"{store}/{batch_jobs.REJECTED}")
    expanded = stored.select("raw", "reject_reason", F.expr("explode(array_repeat(1, CAST(lines AS INT)))"))
    direct = line_queries.rejected_log_lines(spark, folder)
    assert expanded.drop("col").exceptAll(direct).count() == 0 and direct.exceptAll(expanded.drop("col")).count() == 0


def test_run_reports_give_each_run_its_own_metrics(spark):
    folder = data_dir("sf0.01")
    rep = run_queries.run_reports(spark, folder)
    got = {(r.run_key, r.long_value) for r in rep.where(F.col("metric") == report.UNIQUE_HOSTS).collect()}
    latest = partials.latest_versions(spark.read.parquet(f"{folder}/run_host_days.parquet"))
    want = {(r.run_key, r.n) for r in latest.groupBy("run_key").agg(F.count_distinct("host").alias("n")).collect()}
    assert got == want
    ranks = rep.where(F.col("metric") == report.TOP_NOT_FOUND_HOSTS).groupBy("run_key").agg(
        F.max("position").alias("last"), F.count(F.lit(1)).alias("n"))
    assert all(r.last == r.n <= 25 for r in ranks.collect())


def test_summary_report_equals_the_stored_daily_report(spark):
    folder = data_dir("sf0.001")
    direct = report.summary_report(line_queries.parsed_lines(spark, folder), "daily/all")
    stored = batch_jobs.daily_traffic_report(spark, folder, run_key="daily/all")

    def rows(df):
        return sorted((r.metric, r.item or "", r.position or 0, r.long_value, round(r.double_value or 0.0, 9))
                      for r in df.collect())

    assert rows(direct) == rows(stored)


def test_latest_versions_drop_earlier_ones(spark):
    runs = spark.createDataFrame([("a", 1, 5), ("a", 2, 6), ("a", 2, 7), ("b", 1, 8)], "run_key string, computed_at int, n int")
    assert sorted(r.n for r in partials.latest_versions(runs).collect()) == [6, 7, 8]


def test_rankings_of_eligible_rows_equal_brute_force(spark):
    rows = [(g, f"k{i:03d}", (i * 31 + g) % 17, (i * 7) % 5) for g in range(3) for i in range(400)]
    df = spark.createDataFrame(rows, "g int, key string, a bigint, b bigint")
    ranked = {
        "by_a": topk.top_k_per_group(df.where("a > 0"), ["g"], "key", 7, "a").collect(),
        "first_b": topk.top_k_per_group(df.where("b > 0"), ["g"], "key", 5, None).collect(),
    }
    for name, col, value_index, k in (("by_a", "a", 2, 7), ("first_b", "b", None, 5)):
        have = {(r.g, r.key, r.rank) for r in ranked[name]}
        want = set()
        for g in range(3):
            eligible = [r for r in rows if r[0] == g and r[2 if col == "a" else 3] > 0]
            order = (lambda r: (-r[value_index], r[1])) if value_index is not None else (lambda r: r[1])
            want |= {(g, r[1], i + 1) for i, r in enumerate(sorted(eligible, key=order)[:k])}
        assert have == want, name


def test_merging_stored_daily_runs_gives_every_metric(spark):
    store = f"{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/store"
    lines = spark.read.parquet(f"{data_dir('sf0.001')}/log_lines.parquet")
    halves = lines.randomSplit([0.5, 0.5], seed=11)
    batch_jobs.run_daily_report(spark, halves[0], "daily/one", store)
    batch_jobs.run_daily_report(spark, halves[1], "daily/two", store)

    def stored(name):
        return spark.read.parquet(f"{store}/{name}")

    merged = report.merge_runs(stored(batch_jobs.HOST_DAYS), stored(batch_jobs.STATUS_HOURS),
                               stored(batch_jobs.ENDPOINTS), "both", parse_totals=stored(batch_jobs.PARSE_TOTALS))
    whole = report.summary_report(parsing.parse_logs(lines), "both")

    def rows(df):
        return sorted((r.metric, r.item or "", r.position or 0, r.long_value, round(r.double_value or 0.0, 9))
                      for r in df.collect())

    assert rows(merged) == rows(whole)
