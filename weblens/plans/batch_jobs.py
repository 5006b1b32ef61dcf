"""Batch jobs: the daily traffic report, archive backfill and re-ingest, replay publishing."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weblens import schema
from weblens.functions.predicates import is_non_ok, is_not_found
from weblens.operators import parsing, report
from weblens.sources import archive, logs, results
from weblens.sources.tables import fresh_folder, read_table
from weblens.streaming import live

LINES = "log_lines"

# Folder names of a results store.
HOST_DAYS = "host_days"
STATUS_HOURS = "status_hours"
ENDPOINTS = "endpoints"
PARSE_TOTALS = "parse_totals"
REJECTED = "rejected"
REPORTS = "reports"


def partials_aggregate(parsed: DataFrame, run_key: str) -> DataFrame:
    """The run's partials, rejected lines and outcome counts as one grouping-sets aggregation.

    One scan and one match of every line, one shuffle: rows of each grouping
    set are told apart by the ``_all_*`` grouping flags.
    """
    keyed = parsed.select(
        "reject_reason",
        F.when(~F.col("is_valid"), F.col("raw")).alias("raw"),
        F.to_date("date_time").alias("log_date"),
        F.hour("date_time").alias("hour"),
        "response_code",
        "host",
        "endpoint",
        "content_size",
    )
    sets = [["reject_reason", "raw"], ["log_date", "hour", "response_code"], ["log_date", "host"], ["endpoint"]]
    keys = ["reject_reason", "raw", "log_date", "hour", "response_code", "host", "endpoint"]
    return (
        keyed.groupingSets(sets, *keys)
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count("host").alias("requests"),
            F.sum(F.col("content_size").cast("decimal(20,0)")).alias("size_sum"),
            F.min("content_size").alias("size_min"),
            F.max("content_size").alias("size_max"),
            F.count_if(is_not_found()).alias("not_found"),
            F.count_if(is_non_ok()).alias("non_ok"),
            *[F.grouping(k).alias(f"_all_{k}") for k in ("raw", "hour", "host", "endpoint")],
        )
        .withColumn("run_key", F.lit(run_key))
        .withColumn("computed_at", F.current_timestamp())
    )


def run_partials(parsed: DataFrame, run_key: str) -> dict[str, DataFrame]:
    """The run's partial tables, parse totals and rejected lines from one aggregation.

    A single grouping-sets aggregation computes everything, so the lines are
    read and matched once: the three additive partials, and the rejected
    lines grouped by reason and text (repeats counted, never lost), from
    which the parse totals follow. The combined result is written to the
    shared folder as Parquet, and each table reads the columns it needs from there. Every table is stamped with the run
    key and the time it was computed.
    """
    spark = parsed.sparkSession
    folder = fresh_folder(spark, "run-partials")
    partials_aggregate(parsed, run_key).write.parquet(folder)
    combined = spark.read.parquet(folder)

    def grouped_by(col: str) -> DataFrame:
        return combined.where(F.col(f"_all_{col}") == 0)

    outcomes = grouped_by("raw")
    parsed_ok = F.col("reject_reason").isNull()
    zero = F.lit(0).cast("bigint")
    totals = outcomes.agg(  # one row even without any line
        F.lit(run_key).alias("run_key"),
        F.coalesce(F.max("computed_at"), F.current_timestamp()).alias("computed_at"),
        F.coalesce(F.sum("lines"), zero).alias("total_lines"),
        F.coalesce(F.sum(F.when(parsed_ok, F.col("lines"))), zero).alias("parsed_lines"),
        F.coalesce(F.sum(F.when(~parsed_ok, F.col("lines"))), zero).alias("rejected_lines"),
    )
    rejected = outcomes.where(F.col("reject_reason").isNotNull()).select(
        "run_key", "computed_at", "reject_reason", "raw", "lines"
    )
    status_hours = grouped_by("hour").where(F.col("requests") > 0)
    host_days = grouped_by("host").where(F.col("requests") > 0)
    endpoints = grouped_by("endpoint").where(F.col("requests") > 0)
    return {
        PARSE_TOTALS: totals,
        REJECTED: rejected,
        STATUS_HOURS: status_hours.select(*[f.name for f in schema.RUN_STATUS_HOURS.fields]),
        HOST_DAYS: host_days.select(*[f.name for f in schema.RUN_HOST_DAYS.fields]),
        ENDPOINTS: endpoints.select(*[f.name for f in schema.RUN_ENDPOINTS.fields]),
    }


def run_daily_report(spark: SparkSession, lines: DataFrame, run_key: str, store: str) -> DataFrame:
    """Parses a day's lines once and stores the run's partials, rejected lines and report.

    Everything goes under ``store`` (one folder per table, partitioned by run
    key), replacing any earlier result of the same run key; rejected lines
    land in ``<store>/rejected`` with their reason and repeat count. Returns
    the stored report.
    """
    tables = run_partials(parsing.parse_logs(lines), run_key)
    run_report = report.report_from_partials(
        tables[HOST_DAYS], tables[STATUS_HOURS], tables[ENDPOINTS], parse_totals=tables[PARSE_TOTALS]
    )
    writes = [(df, f"{store}/{name}") for name, df in [*tables.items(), (REPORTS, run_report)]]
    # Every table, the report included, reads the written aggregate;
    # submitting the writes together lets the scheduler run them side by side.
    with ThreadPoolExecutor(max_workers=len(writes)) as pool:
        for done in [pool.submit(results.write_run, df, path, run_key) for df, path in writes]:
            done.result()
    return results.read_results(spark, f"{store}/{REPORTS}").where(F.col("run_key") == run_key)


def read_daily_log_files(spark: SparkSession, path: str) -> DataFrame:
    """A day's log files (plain or gzip) as lines, spread over every core."""
    return logs.spread_lines(logs.read_log_text(spark, path))


def daily_traffic_report(spark: SparkSession, tables_dir: str, run_key: str = "daily/all") -> DataFrame:
    """The daily report job over the ``log_lines`` table, stored under a new results folder."""
    root = fresh_folder(spark, "daily-report")
    lines = logs.spread_lines(read_table(spark, tables_dir, LINES))
    stored = run_daily_report(spark, lines, run_key, f"{root}/store")
    return stored.select(*[f.name for f in schema.REPORT.fields])


def backfill_archive(
    spark: SparkSession, log_folder: str, archive_path: str, quarantine_path: str, checkpoint_root: str, files_per_batch: int | None = None
) -> None:
    """Appends the valid records of every new log file in ``log_folder`` to the archive.

    Runs as a drained file stream: the checkpoint remembers which files were
    ingested, so running the job again over the same files adds nothing, and
    new files are picked up by the next run, however old they are. Other jobs,
    backfills of other folders too, can fill the same archive. Rejected lines
    with their reasons go to ``quarantine_path``; each line is parsed once.
    A parsed batch lies beside the archive while it is stored: for a large
    backlog, set ``files_per_batch`` so that it fits there.
    """
    live.store_parsed_stream(
        logs.read_log_text_stream(spark, log_folder, files_per_batch),
        parsing.parse_logs, parsing.archive_records, parsing.rejected_logs, archive_path, quarantine_path, checkpoint_root,
        {"availableNow": True}, packed=True,
    ).awaitTermination()


def reingest_dates(lines: DataFrame, archive_path: str) -> None:
    """Re-ingests lines, replacing every archive date they touch and keeping all other dates."""
    archive.replace_archive_dates(parsing.archive_records(parsing.parse_logs(lines)), archive_path)


def publish_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replays the ``log_lines`` table as JSON-string messages and returns what was sent.

    Without a broker the messages go to a folder with the topic's columns;
    pass ``fmt="kafka"`` to ``weblens.sources.logs.publish_log_lines`` for a topic.
    """
    folder = fresh_folder(spark, "topic")
    logs.publish_log_lines(logs.spread_lines(read_table(spark, tables_dir, LINES)), folder, fmt="parquet")
    return spark.read.parquet(folder).select("key", "value")

