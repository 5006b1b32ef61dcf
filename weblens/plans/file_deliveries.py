"""An archive that knows which log file each row came from, so that a corrected file replaces itself.

Servers deliver a log file again under its old name after a broken transfer or a
wrong clock. Deliveries are taken in batches. Each date's folder has a folder for
each batch that has rows of it, however many files the batch takes. When a file is
replaced, the next batch takes over the other files' rows of the folders that held
it, and those are emptied.

A batch counts once the ledger has its deliveries; what a batch that broke off
has written is never read.

Layout of a ``store``: ``archive/log_date=.../batch=.../``, ``replaced/`` (folders
whose rows a batch took over), ``rejected/`` and ``ledger/``.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from weblens import schema
from weblens.operators.parsing import parse_logs
from weblens.plans.archive_queries import ARCHIVE_COLUMNS_SQL
from weblens.plans.line_queries import parsed_lines_sql
from weblens.sources.logs import spread_lines
from weblens.sources.tables import folder_exists, fresh_folder, read_table

FILE_LINES = "log_file_lines"
DELIVERY = ("file_name", "delivered_at")
COLUMNS = ["file_name", *schema.ARCHIVE_COLUMNS]
FOLDER = ["log_date", "batch"]

_LEDGER = "file_name string, delivered_at timestamp, batch string"
_REPLACED = "log_date date, batch string, replaced_by string"
_RECORDS = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.ARCHIVE.fields) + ", file_name string, batch string"


def _read(spark: SparkSession, path: str, columns: str) -> DataFrame:
    return spark.read.schema(columns).parquet(path) if folder_exists(spark, path) else spark.createDataFrame([], columns)


def read_ledger(spark: SparkSession, store: str) -> DataFrame:
    """Every delivery that was taken, with its batch."""
    return _read(spark, f"{store}/ledger", _LEDGER)


def _current_rows(spark: SparkSession, store: str) -> DataFrame:
    """The rows of all batches in the ledger, without the folders that a later one replaced."""
    batches = read_ledger(spark, store).select("batch").distinct()
    replaced = _read(spark, f"{store}/replaced", _REPLACED).join(batches.withColumnRenamed("batch", "replaced_by"), "replaced_by", "left_semi")
    rows = _read(spark, f"{store}/archive", _RECORDS).join(F.broadcast(batches), "batch", "left_semi")
    return rows.join(F.broadcast(replaced.select(*FOLDER)), FOLDER, "left_anti")  # days and batches at most


def read_file_archive(spark: SparkSession, store: str) -> DataFrame:
    """The archived requests of the latest deliveries, with their ``file_name``."""
    return _current_rows(spark, store).select(*COLUMNS)


def take_deliveries(lines: DataFrame, store: str) -> int:
    """Archives every file of ``lines`` (file_name, delivered_at, value) that is new or was delivered again.

    Only the latest delivery of a file counts, and it replaces the file's
    earlier rows on all dates, even if it holds no valid line; one that is
    older than what the store has is ignored. A null ``value`` is no line: it
    makes an empty delivery known. Rejected lines go to ``rejected`` with their
    delivery and reason. Returns how many files were taken; a rerun takes none.

    The deliveries are entered in the ledger after all their rows are written.
    Until then readers see the archive as it was, and a run that broke off is
    made up for by the next one.
    """
    spark = lines.sparkSession
    ledger = read_ledger(spark, store)
    taken = ledger.groupBy("file_name").agg(F.max("delivered_at").alias("taken_at"))
    latest = lines.groupBy("file_name").agg(F.max("delivered_at").alias("delivered_at"))
    staged = fresh_folder(spark, "deliveries")
    due = latest.join(taken, "file_name", "left").where("taken_at IS NULL OR delivered_at > taken_at").drop("taken_at")
    due.write.parquet(f"{staged}/due")
    due = spark.read.parquet(f"{staged}/due")
    files = due.count()
    if not files:
        return 0

    fresh = lines.where("value IS NOT NULL").join(due, list(DELIVERY)).select(*DELIVERY, "value")
    parsed = parse_logs(spread_lines(fresh), carry=DELIVERY).withColumn("log_date", F.to_date("date_time"))
    parsed.write.parquet(f"{staged}/parsed")
    parsed = spark.read.parquet(f"{staged}/parsed")
    earlier = ledger.select("batch").distinct().count()  # a batch that broke off had the same number
    parsed.where("NOT is_valid").select(*DELIVERY, "raw", "reject_reason").write.mode("overwrite").parquet(f"{store}/rejected/batch={earlier}")

    batch = uuid.uuid4().hex
    current = _current_rows(spark, store)
    old = current.join(due, "file_name", "left_semi").select(*FOLDER).distinct().collect()  # a few dates of corrected files
    rows = parsed.where("is_valid").select(*COLUMNS)
    if old:
        replaced = spark.createDataFrame(old, "log_date date, batch string")
        replaced.withColumn("replaced_by", F.lit(batch)).write.mode("append").parquet(f"{store}/replaced")
        others = current.join(F.broadcast(replaced), FOLDER, "left_semi").join(due, "file_name", "left_anti")
        rows = rows.unionByName(others.select(*COLUMNS))
    rows.withColumn("batch", F.lit(batch)).hint("rebalance", "log_date").write.partitionBy(*FOLDER).mode("append").parquet(f"{store}/archive")
    due.select(*DELIVERY, F.lit(batch).alias("batch")).write.mode("append").parquet(f"{store}/ledger")
    _clear_old_dates(spark, store, old)
    return files


def _clear_old_dates(spark: SparkSession, store: str, old: list[Row]) -> None:
    """Leaves no rows in the folders whose rows another batch took over."""
    nothing = spark.createDataFrame([], _RECORDS).drop(*FOLDER)
    with ThreadPoolExecutor(max_workers=8) as pool:  # one folder for each date and batch that was corrected
        list(pool.map(lambda r: nothing.write.mode("overwrite").parquet(f"{store}/archive/log_date={r.log_date}/batch={r.batch}"), old))


def corrected_log_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Takes the recorded deliveries as they came, each file's first ones before its second ones, then all again.

    Returns the archive that this leaves: the valid lines of each file's latest delivery.
    """
    store = fresh_folder(spark, "file-archive")
    lines = read_table(spark, tables_dir, FILE_LINES)
    turn = F.row_number().over(Window.partitionBy("file_name").orderBy("delivered_at")).alias("turn")
    turns = lines.select(*DELIVERY).distinct().select(*DELIVERY, turn)
    for n in range(1, (turns.agg(F.max("turn")).first()[0] or 0) + 1):
        take_deliveries(lines.join(turns.where(F.col("turn") == n), list(DELIVERY), "left_semi"), store)
    take_deliveries(lines, store)
    return read_file_archive(spark, store)


_LATEST_DELIVERIES_SQL = """
SELECT file_name, value AS raw FROM log_file_lines AS l
WHERE value IS NOT NULL AND delivered_at = (SELECT max(delivered_at) FROM log_file_lines AS o WHERE o.file_name = l.file_name)
"""
CORRECTED_LOG_FILES_SQL = f"""
SELECT file_name, {ARCHIVE_COLUMNS_SQL.replace("log_date", "CAST(date_time AS DATE) AS log_date")}
FROM ({parsed_lines_sql(_LATEST_DELIVERIES_SQL, carry="file_name,")}) WHERE is_valid
"""
