"""Log text and topic sources, and the replay publisher."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weblens import schema
from weblens.functions.messages import json_string_bytes


def read_log_text(spark: SparkSession, path: str) -> DataFrame:
    """One row per line (``value``) from a log file or folder; ``.gz`` files are decompressed.

    Only ``\\n`` ends a line, so a carriage return stays part of its line as
    the server wrote it. Gzip files are not splittable: ingest many moderate
    files rather than one large one.
    """
    return spark.read.option("lineSep", "\n").text(path)


def read_log_files(spark: SparkSession, path: str) -> DataFrame:
    """Lines with the ``file_name`` and the time (``delivered_at``) of the file they are in; an empty file has one null line."""
    written = F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))  # Spark gives the name as in a URL
    lines = read_log_text(spark, path).select(
        F.url_decode(written).alias("file_name"), F.col("_metadata.file_modification_time").alias("delivered_at"), "value")
    empty = spark.createDataFrame(_empty_files(spark, path), "file_name string, millis bigint")
    return lines.unionByName(empty.select("file_name", F.timestamp_millis("millis").alias("delivered_at"), F.lit(None).cast("string").alias("value")))


def _empty_files(spark: SparkSession, path: str) -> list[tuple[str, int]]:
    """Name and modification time of the files without content, which Spark's readers skip."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    found = fs.globStatus(folder) or []
    files = [f for top in found for f in (fs.listStatus(top.getPath()) if top.isDirectory() else [top])]
    return [(f.getPath().getName(), f.getModificationTime()) for f in files if f.isFile() and not f.getLen() and f.getPath().getName()[0] not in "._"]


#: File streams skip files much older than the newest one; backfills bring such files.
ANY_AGE = "36500d"


def read_log_text_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Log files arriving in a folder, as a stream of lines; each file is read once, however old it is.

    Batches have as many partitions as their files give.
    """
    reader = spark.readStream.option("lineSep", "\n").option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(path)


def read_log_stream(
    spark: SparkSession,
    source: str,
    fmt: str = "kafka",
    options: dict[str, str] | None = None,
    min_partitions: int | None = None,
) -> DataFrame:
    """Topic records as a stream with Kafka's columns (``key``, ``value``, ``topic``, ...).

    With ``fmt="kafka"`` ``source`` is the topic, read from the earliest
    offset; pass ``kafka.bootstrap.servers`` in ``options``. Any other format
    reads a folder of files with the same columns, which is how recorded
    topics are replayed and tested. ``min_partitions`` makes Kafka split its
    offset ranges further, and deals out the records of files anew; without it
    batches have as many partitions as the source gives.
    """
    options = dict(options or {})
    if fmt == "kafka":
        options.setdefault("subscribe", source)
        options.setdefault("startingOffsets", "earliest")
        if min_partitions:
            options.setdefault("minPartitions", str(min_partitions))
        return spark.readStream.format("kafka").options(**options).load()
    options.setdefault("maxFileAge", ANY_AGE)
    records = spark.readStream.format(fmt).schema(schema.MESSAGE).options(**options).load(source)
    return records.repartition(min_partitions) if min_partitions else records


def log_messages(lines: DataFrame, column: str = "value") -> DataFrame:
    """Each line as a topic message: null key, the line as a UTF-8 JSON string value."""
    return lines.select(F.lit(None).cast("binary").alias("key"), json_string_bytes(F.col(column)).alias("value"))


def publish_log_lines(
    lines: DataFrame,
    sink: str,
    fmt: str = "kafka",
    options: dict[str, str] | None = None,
    column: str = "value",
) -> DataFrame:
    """Backfills lines to a topic, one JSON-string message per line, so streams can replay history.

    With ``fmt="kafka"`` ``sink`` is the topic; otherwise the messages are
    appended as files under the folder ``sink``. Returns the messages written.
    """
    messages = log_messages(lines, column)
    options = dict(options or {})
    if fmt == "kafka":
        options.setdefault("topic", sink)
        messages.write.format("kafka").options(**options).save()
    else:
        messages.write.format(fmt).options(**options).mode("append").save(sink)
    return messages


def missing_partitions(lines: DataFrame) -> int | None:
    """The cluster's cores if ``lines``, which is no stream, has fewer partitions than that; else None."""
    cores = lines.sparkSession.sparkContext.defaultParallelism
    return cores if lines.rdd.getNumPartitions() < cores else None


#: How many times larger than its gzip file a log's text may well be.
UNPACKED = 8


def spread_lines(lines: DataFrame, packed: bool = False) -> DataFrame:
    """Lines spread over every core when the input arrives in fewer partitions than that.

    Gzip files and single-row-group Parquet files cannot be split, so they
    arrive as a few large partitions while parsing is CPU-bound. A round-robin
    repartition costs one shuffle of the raw text and lets every core parse.
    Inputs that already have enough partitions, and streams, are returned
    unchanged.

    Spark deals out files by their size on disk. If some may be ``packed``,
    one partition can hold many times the text of another, so the lines are
    dealt out anew, into more partitions the more there were.
    """
    if lines.isStreaming:
        return lines
    if packed:
        return lines.repartition(max(lines.sparkSession.sparkContext.defaultParallelism, UNPACKED * lines.rdd.getNumPartitions()))
    cores = missing_partitions(lines)
    return lines.repartition(cores) if cores else lines
