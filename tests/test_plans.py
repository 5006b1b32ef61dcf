"""Physical plans: no Python evaluation, one pattern match per line, pushdown, top-k, pruning."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from tests.support import data_dir
from weblens.operators import parsing, topk
from weblens.plans import archive_queries, line_queries, run_queries
from weblens.plans.batch_jobs import partials_aggregate
from weblens.sources import archive


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_evaluation_in_any_batch_query(spark):
    folder = data_dir("sf0.001")
    frames = [
        line_queries.parse_log_lines(spark, folder),
        line_queries.report_scalars(spark, folder),
        line_queries.decode_log_messages(spark, folder),
        archive_queries.windowed_endpoint_views(spark, folder),
        archive_queries.top_not_found_hosts(spark, folder),
        run_queries.merged_report(spark, folder),
    ]
    for df in frames:
        plan = _plan(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan and "MapInPandas" not in plan


def test_each_line_is_matched_once(spark):
    parsed = line_queries.parsed_lines(spark, data_dir("sf0.001"))
    for df in (parsing.valid_logs(parsed), parsing.rejected_logs(parsed), parsing.parse_counts(parsed),
               parsing.reject_reason_counts(parsed)):
        assert _plan(df).count("regexp_replace") == 1


def test_status_filter_and_columns_reach_the_scan(spark):
    df = archive_queries.top_not_found_endpoints(spark, data_dir("sf0.001"))
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(response_code), EqualTo(response_code,404)]" in plan
    assert "ReadSchema: struct<endpoint:string,response_code:int>" in plan
    assert "TakeOrderedAndProject" in plan


def test_not_found_endpoints_use_top_k_not_a_full_sort(spark):
    plan = _plan(topk.not_found_endpoints(archive_queries.archived_requests(spark, data_dir("sf0.001"))))
    assert "TakeOrderedAndProject" in plan


def test_archive_reads_prune_date_partitions(spark):
    path = f"{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/archive"
    archive.append_archive(archive_queries.archived_requests(spark, data_dir("sf0.001")), path)
    df = archive.read_archive(spark, path).where(F.col("log_date") == "2024-02-10").select("host")
    plan = _plan(df)
    assert "PartitionFilters: [isnotnull(log_date" in plan and "log_date#" in plan
    assert df.count() == archive_queries.archived_requests(spark, data_dir("sf0.001")).where(
        F.col("log_date") == "2024-02-10").count()


def test_daily_aggregate_reads_and_matches_each_line_once(spark):
    lines = spark.read.parquet(f"{data_dir('sf0.001')}/log_lines.parquet")
    plan = _plan(partials_aggregate(parsing.parse_logs(lines), "daily/x"))
    assert plan.count("FileScan") == 1
    assert plan.count("regexp_replace") == 1
    assert plan.count("Expand") == 1
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_count" in plan


def test_page_transitions_shuffle_each_request_twice(spark):
    # Once to drop copies and once into clock slots; the slots' last requests and the two counts are smaller.
    plan = _plan(archive_queries.page_transitions(spark, data_dir("sf0.001")))
    assert plan.count("FileScan") == 2
    assert plan.count("Exchange hashpartitioning") == 5


def test_groups_are_limited_before_the_shuffle(spark):
    # Most keys belong to one group, spread over tasks by key: only the best of each task may move.
    counts = spark.range(1000).selectExpr("id DIV 900 AS g", "cast(id AS string) AS key", "id AS requests").repartition(8, "key")
    plan = _plan(topk.top_k_per_group(counts, ["g"], "key", 5))
    after, before = plan.index("Exchange hashpartitioning(g"), plan.rindex("WindowGroupLimit")
    assert after < before and "Partial" in plan[before : before + 200]
