"""Jobs without a fixed output, checked against exact or brute-force versions of the same data."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from tests.support import data_dir
from weblens.operators import traffic, views
from weblens.plans import live_queries, run_queries
from weblens.streaming import live


def test_store_report_holds_each_runs_report_once(spark):
    folder = data_dir("sf0.001")
    stored = run_queries.store_report(spark, folder)
    fresh = run_queries.run_reports(spark, folder)
    assert stored.exceptAll(fresh).count() == 0 and fresh.exceptAll(stored).count() == 0


def test_export_has_every_stored_row_once_with_its_cells(spark):
    folder = data_dir("odd")
    exported = run_queries.export_stored_results(spark, folder).collect()
    tables = ("run_host_days", "run_status_hours", "run_endpoints")
    assert len(exported) == sum(spark.read.parquet(f"{folder}/{t}.parquet").count() for t in tables)
    assert len({(r.table, r.key) for r in exported}) == len(exported)
    sample = [r for r in exported if r.table == "run_host_days"][0]
    cells = json.loads(sample.value)
    assert set(cells) == {"requests", "not_found"}
    assert sample.key.count("/") >= 3


def test_finalized_windows_equal_their_batch_counts(spark):
    folder = data_dir("sf0.001")
    final = live_queries.finalized_endpoint_views(spark, folder)
    messages = spark.read.parquet(f"{folder}/log_messages.parquet")
    batch = views.windowed_endpoint_views(live.parsed_messages(messages).where("is_valid"))
    assert final.count() > 0
    assert final.exceptAll(batch).count() == 0
    last_end = final.agg(F.max("window_end")).first()[0]
    missing = batch.where(F.col("window_end") <= last_end).exceptAll(final)
    assert missing.count() == 0


def test_live_distinct_hosts_are_within_five_percent(spark):
    folder = data_dir("odd")
    live_counts = {r.date: r.hosts for r in live_queries.live_daily_unique_hosts(spark, folder).collect()}
    messages = spark.read.parquet(f"{folder}/log_messages.parquet")
    valid = live.parsed_messages(messages).where("is_valid")
    exact = {r.day: r.hosts for r in traffic.daily_unique_hosts(valid, grain="date", limit=None).collect()}
    assert set(live_counts) == set(exact)
    for date, hosts in exact.items():
        assert abs(live_counts[date] - hosts) <= 0.05 * hosts
