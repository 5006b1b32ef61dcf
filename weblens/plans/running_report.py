"""The report over all stored runs, kept current by adding only what changed.

A store keeps running totals of the run partials, and which version of each run
they hold. A refresh adds the runs that are new; a run that was computed again
is taken out as it was and added as it is. So its cost grows with the runs that
changed and the keys of the totals, not with the runs of all time.

Totals lie in two slots, ``0`` and ``1``, written in turn; ``refreshes`` names the
last one that is complete. So a refresh that breaks off changes nothing.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weblens.operators.report import report_from_partials
from weblens.plans.run_queries import ENDPOINTS, HOST_DAYS, PARSE_TOTALS, STATUS_HOURS, latest_sql
from weblens.sources.tables import folder_exists, fresh_folder, read_table

SIZE_RANGES = "size_ranges"
RUN_KEY = "merged"
_VERSIONS = "source string, run_key string, computed_at timestamp"


class Total(NamedTuple):
    source: str  #: the run table that it adds up
    keys: dict[str, str]  #: by name, how they follow from the table's columns
    sums: dict[str, str]  #: columns that are added up, and their types


#: Days of equal number count as one in the report, whatever their month; the totals keep them as January's.
TOTALS = {
    PARSE_TOTALS: Total(PARSE_TOTALS, {}, {"total_lines": "bigint", "parsed_lines": "bigint", "rejected_lines": "bigint"}),
    STATUS_HOURS: Total(STATUS_HOURS, {"hour": "hour", "response_code": "response_code"}, {"requests": "bigint", "size_sum": "decimal(38,0)"}),
    HOST_DAYS: Total(HOST_DAYS, {"log_date": "make_date(2000, 1, day(log_date))", "host": "host"}, {"requests": "bigint", "not_found": "bigint"}),
    ENDPOINTS: Total(ENDPOINTS, {"endpoint": "endpoint"}, {"requests": "bigint", "non_ok": "bigint", "not_found": "bigint"}),
    # The least and greatest size of a run can't be subtracted, so the totals count the runs that have each range.
    SIZE_RANGES: Total(STATUS_HOURS, {"size_min": "size_min", "size_max": "size_max"}, {}),
}


def _last_refresh(spark: SparkSession, store: str) -> int:
    """The number of the last complete refresh, -1 without any."""
    if not folder_exists(spark, f"{store}/refreshes"):
        return -1
    return spark.read.schema("number int").parquet(f"{store}/refreshes").agg(F.max("number")).first()[0]


def _changes(runs: dict[str, DataFrame], held: DataFrame | None) -> DataFrame:
    """Versions to add (sign 1) and to take out (-1): source, run_key, computed_at, sign."""
    latest = reduce(DataFrame.unionByName, (
        df.groupBy("run_key").agg(F.max("computed_at").alias("computed_at")).withColumn("source", F.lit(name)) for name, df in runs.items()))
    if held is None:
        return latest.withColumn("sign", F.lit(1))
    newer = latest.join(held.withColumnRenamed("computed_at", "held_at"), ["source", "run_key"], "left").where("held_at IS NULL OR computed_at > held_at")
    versions = F.array(F.struct("computed_at", F.lit(1).alias("sign")), F.struct(F.col("held_at").alias("computed_at"), F.lit(-1).alias("sign")))
    return newer.select("source", "run_key", F.inline(versions)).where("computed_at IS NOT NULL")


def _contributions(rows: DataFrame, name: str) -> DataFrame:
    """What the rows of changed versions add to a total, or take from it; ``held`` counts rows."""
    total = TOTALS[name]
    if name == SIZE_RANGES:
        rows = rows.groupBy("run_key", "computed_at", "sign").agg(F.min("size_min").alias("size_min"), F.max("size_max").alias("size_max"))
    sums = [(F.col(c) * F.col("sign")).cast(kind).alias(c) for c, kind in total.sums.items()]
    return rows.select(*(F.expr(e).alias(k) for k, e in total.keys.items()), *sums, F.col("sign").cast("bigint").alias("held"))


def refresh_totals(runs: dict[str, DataFrame], store: str) -> int:
    """Brings the totals of ``store`` up to date with the stored ``runs``; returns how many run versions came or went.

    ``runs`` gives the four run tables by name. Each may hold versions in any
    order; of each run key only the latest one counts. Finding the changed runs
    reads the tables' keys only. Of the rest, their rows alone are read, which is
    also where a replaced version is taken out from, so it must still be there.
    """
    spark = runs[HOST_DAYS].sparkSession
    last = _last_refresh(spark, store)
    old, new = f"{store}/{last % 2}", f"{store}/{(last + 1) % 2}"
    held = spark.read.schema(_VERSIONS).parquet(f"{old}/versions") if last >= 0 else None
    staged = fresh_folder(spark, "run-changes")
    _changes(runs, held).write.parquet(staged)
    changes = spark.read.parquet(staged)
    count = changes.count()
    if not count and last >= 0:
        return 0

    def write(name: str) -> None:
        total = TOTALS[name]
        changed = changes.where(F.col("source") == total.source).drop("source")
        parts = _contributions(runs[total.source].join(changed, ["run_key", "computed_at"]), name)
        if last >= 0:
            parts = spark.read.parquet(f"{old}/{name}").unionByName(parts)
        added = parts.groupBy(*total.keys).agg(*(F.sum(c).cast(kind).alias(c) for c, kind in total.sums.items()), F.sum("held").alias("held"))
        added.where("held > 0").write.mode("overwrite").parquet(f"{new}/{name}")

    def write_versions() -> None:
        added = changes.where("sign = 1").drop("sign")
        kept = added if held is None else held.join(added, ["source", "run_key"], "left_anti").unionByName(added)
        kept.write.mode("overwrite").parquet(f"{new}/versions")

    with ThreadPoolExecutor(max_workers=len(TOTALS) + 1) as pool:
        for done in [pool.submit(write_versions), *(pool.submit(write, name) for name in TOTALS)]:
            done.result()
    spark.createDataFrame([(last + 1,)], "number int").write.mode("append").parquet(f"{store}/refreshes")
    return count


def running_report(spark: SparkSession, store: str) -> DataFrame:
    """The nineteen-metric report over all runs that the totals of ``store`` hold."""
    slot = f"{store}/{_last_refresh(spark, store) % 2}"
    totals = {name: spark.read.parquet(f"{slot}/{name}").withColumn("run_key", F.lit(RUN_KEY)) for name in TOTALS}
    ranges = totals[SIZE_RANGES].groupBy("run_key").agg(F.min("size_min").alias("size_min"), F.max("size_max").alias("size_max"))
    zero = F.lit(0).cast("bigint")
    lines = totals[PARSE_TOTALS].agg(
        F.lit(RUN_KEY).alias("run_key"), *(F.coalesce(F.sum(c), zero).alias(c) for c in TOTALS[PARSE_TOTALS].sums))
    return report_from_partials(totals[HOST_DAYS], totals[STATUS_HOURS].join(ranges, "run_key"), totals[ENDPOINTS], lines)


def refresh_merged_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report over all stored runs after three refreshes: with half of the run versions there, with all, and with nothing new."""
    store = fresh_folder(spark, "running-report")
    runs = {name: read_table(spark, tables_dir, name) for name in (PARSE_TOTALS, STATUS_HOURS, HOST_DAYS, ENDPOINTS)}
    early = F.xxhash64("run_key", "computed_at") % 2 == 0
    refresh_totals({name: df.where(early) for name, df in runs.items()}, store)
    for _ in range(2):
        refresh_totals(runs, store)
    return running_report(spark, store).select("metric", "item", "long_value", "double_value")


def _scalar(metric: str, value: str, source: str, double: bool = False) -> str:
    values = f"CAST(NULL AS BIGINT), CAST({value} AS DOUBLE)" if double else f"CAST({value} AS BIGINT), CAST(NULL AS DOUBLE)"
    return f"SELECT '{metric}' AS metric, CAST(NULL AS VARCHAR) AS item, {values} FROM {source}"


def _items(metric: str, key: str, value: str, source: str, rest: str = "", double: bool = False) -> str:
    number = f"CAST({value} AS {'DOUBLE' if double else 'BIGINT'})"
    values = f"NULL, {number}" if double else f"{number}, NULL"
    return f"SELECT * FROM (SELECT '{metric}', CAST({key} AS VARCHAR), {values} FROM {source} GROUP BY {key} {rest})"


#: The report over p (parse totals), s (status hours), h (host days) and e (endpoints), which a WITH clause before it defines.
REPORT_SQL = """r(metric, item, long_value, double_value) AS (""" + "\nUNION ALL ".join([
    _scalar("num_requests", "coalesce(sum(total_lines), 0)", "p"),
    _scalar("num_successful_requests", "coalesce(sum(parsed_lines), 0)", "p"),
    _scalar("num_failed_requests", "coalesce(sum(rejected_lines), 0)", "p"),
    _scalar("content_sizes_avg", "sum(size_sum) / sum(requests)", "s", double=True),
    _scalar("content_size_min", "min(size_min)", "s"),
    _scalar("content_size_max", "max(size_max)", "s"),
    _scalar("bad_records", "coalesce(sum(requests) FILTER (WHERE response_code = 404), 0)", "s"),
    _scalar("unique_host_count", "count(DISTINCT host)", "h"),
    _items("http_codes", "response_code", "sum(requests)", "s", "ORDER BY response_code LIMIT 100"),
    _items("err_hour_list", "hour", "sum(requests)", "(FROM s WHERE response_code = 404)", "HAVING sum(requests) > 0"),
    _items("endpoints", "endpoint", "sum(requests)", "e"),
    _items("top_ten_rrr_URLs", "endpoint", "sum(non_ok)", "e", "HAVING sum(non_ok) > 0 ORDER BY sum(non_ok) DESC, endpoint LIMIT 10"),
    _items("bad_endpoints_top_20", "endpoint", "sum(not_found)", "e", "HAVING sum(not_found) > 0 ORDER BY sum(not_found) DESC, endpoint LIMIT 20"),
    _items("bad_unique_endpoints_pick_40", "endpoint", "NULL", "e", "HAVING sum(not_found) > 0 ORDER BY endpoint LIMIT 40"),
    _items("host_more_than_10", "host", "sum(requests)", "h", "HAVING sum(requests) > 10"),
    _items("err_hosts_top_25", "host", "sum(not_found)", "h", "HAVING sum(not_found) > 0 ORDER BY sum(not_found) DESC, host LIMIT 25"),
    _items("err_by_date", "day(log_date)", "sum(not_found)", "h", "HAVING sum(not_found) > 0"),
    _items("daily_hosts_list", "day(log_date)", "count(DISTINCT host)", "h", "ORDER BY day(log_date) LIMIT 30"),
    _items("avg_daily_req_per_host_list", "day(log_date)", "sum(requests) / count(DISTINCT host)", "h", "ORDER BY day(log_date) LIMIT 30", double=True),
]) + ")\nSELECT * FROM r"
REFRESH_MERGED_REPORT_SQL = f"""
WITH p AS ({latest_sql(PARSE_TOTALS)}), s AS ({latest_sql(STATUS_HOURS)}), h AS ({latest_sql(HOST_DAYS)}), e AS ({latest_sql(ENDPOINTS)}),
{REPORT_SQL}"""
