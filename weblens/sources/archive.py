"""The date-partitioned Parquet archive of request records.

Layout: ``<path>/log_date=YYYY-MM-DD/`` with the request columns, so readers
that filter on ``log_date`` touch only those folders. A date's folder holds
the files of batch jobs and a folder for each stream batch. Any number of
jobs can add to an archive; replacing a date replaces all of its folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weblens import schema
from weblens.operators.archive import archive_distinct_rows, dates_with_repeats
from weblens.sources.tables import fresh_folder


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The archive with its fixed schema (``log_date`` typed as a date)."""
    return spark.read.schema(schema.ARCHIVE).parquet(path)


def _writer(records: DataFrame):
    # Cluster rows of one date together so each task writes few date folders.
    return records.select(*schema.ARCHIVE_COLUMNS).sortWithinPartitions("log_date").write.partitionBy("log_date")


def append_archive(records: DataFrame, path: str) -> None:
    """Appends archive records (request columns plus ``log_date``)."""
    _writer(records).mode("append").parquet(path)


def write_archive_batch(records: DataFrame, path: str, batch: str) -> None:
    """Adds the records of one stream batch, in the folder ``batch`` of each date that they touch.

    One job writes all dates to a hidden folder of the archive; renaming its
    date folders then publishes them. ``batch`` names the stream and its
    batch, so a batch that is tried again publishes only what is still missing
    of it. Renaming is cheap on HDFS and the like; object stores copy.
    """
    staged = f"{path}/_batches/{batch}"
    _writer(records).mode("overwrite").parquet(staged)
    spark = records.sparkSession
    hadoop = spark._jvm.org.apache.hadoop.fs
    fs = hadoop.Path(path).getFileSystem(spark._jsc.hadoopConfiguration())
    for date in [f.getPath().getName() for f in fs.listStatus(hadoop.Path(staged)) if f.isDirectory()]:
        target = hadoop.Path(f"{path}/{date}/{batch}")
        if not fs.exists(target):
            fs.mkdirs(target.getParent())
            fs.rename(hadoop.Path(f"{staged}/{date}"), target)


def archive_logs(logs: DataFrame, path: str, partition_by: str = "event") -> None:
    """Appends request records to the archive, one folder per date.

    ``partition_by="event"`` files each record under the date of its written
    wall clock, so backfills land on the right day; ``"ingest"`` files it
    under today's date, as a writer keyed by arrival would.
    """
    if partition_by == "event":
        dated = logs.withColumn("log_date", F.to_date("date_time"))
    elif partition_by == "ingest":
        dated = logs.withColumn("log_date", F.current_date())
    else:
        raise ValueError(f"partition_by must be 'event' or 'ingest', not {partition_by!r}")
    append_archive(dated, path)


def replace_archive_dates(records: DataFrame, path: str) -> None:
    """Writes records, replacing exactly the ``log_date`` folders they contain; other dates stay."""
    _writer(records).mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)


def rewrite_distinct_dates(spark: SparkSession, path: str) -> list:
    """Removes exact repeats in place: only the dates that hold repeats are rewritten.

    The affected dates are found with one aggregation; they are at most one
    per day of the archive. Their deduplicated rows are checkpointed to the
    shared folder before the overwrite, because a job cannot overwrite the
    folders it is still reading. Returns the rewritten dates.
    """
    archive = read_archive(spark, path)
    dates = [r.log_date for r in dates_with_repeats(archive).collect()]
    if dates:
        affected = archive.where(F.col("log_date").isin(dates))
        distinct = archive_distinct_rows(affected).checkpoint()
        replace_archive_dates(distinct, path)
    return dates


def archive_files(spark: SparkSession, path: str) -> DataFrame:
    """How many files that hold rows, and how many bytes, each ``log_date`` of the archive has."""
    files = read_archive(spark, path).select("log_date", "_metadata.file_path", "_metadata.file_size").distinct()
    return files.groupBy("log_date").agg(F.count(F.lit(1)).alias("files"), F.sum("file_size").alias("bytes"))


def compact_archive(spark: SparkSession, path: str, file_bytes: int = 256 << 20) -> list:
    """Folds the small files of each date into files of about ``file_bytes``, changing no row.

    Only dates with more files than their size calls for are rewritten; they
    are returned, one per day at most. Their rows are first copied to the
    shared folder, since a job cannot overwrite what it reads, so they are
    never only in a half-written date folder. No other job may write to these
    dates meanwhile.
    """
    wanted = F.ceil(F.col("bytes") / file_bytes).cast("int")
    crowded = archive_files(spark, path).select("log_date", "files", wanted.alias("wanted")).where("files > wanted").collect()
    if not crowded:
        return []
    copy = fresh_folder(spark, "compaction")
    dates = [r.log_date for r in crowded]
    read_archive(spark, path).where(F.col("log_date").isin(dates)).write.parquet(copy)
    sizes = spark.createDataFrame([(r.log_date, r.wanted) for r in crowded], "log_date date, wanted int")
    part = F.pmod(F.xxhash64("host", "date_time", "endpoint", "event_time"), F.col("wanted"))
    rows = spark.read.schema(schema.ARCHIVE).parquet(copy).join(F.broadcast(sizes), "log_date")  # one row per day
    replace_archive_dates(rows.repartition(sum(r.wanted for r in crowded), "log_date", part), path)
    return dates
