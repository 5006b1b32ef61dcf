"""From raw documents to a training mix: quality, exact copies, near copies, benchmark leaks, mixing.

``run`` applies all stages to the documents of a folder. Each stage is written
as Parquet to the shared folder (spark.checkpoint.dir) and read again, so a
lost executor costs a part of one stage at most.

Every stage judges rows by their id and text together: a ``doc_id`` that is null
or stands for several texts is judged for each text by itself. A null text
counts as empty and stays unless the quality classifier rejects it. All columns
are kept as they are, whatever their names, and an empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weblens.llm import decontamination, exact_dedup, mixing, near_duplicates, quality
from weblens.sources.tables import fresh_folder


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, fitted on these documents and ``labels``, scores well."""
    model = quality.fit(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality.good_documents(docs, model)


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each distinct text."""
    return exact_dedup.distinct_documents(docs)


def _by_id_and_text(docs: DataFrame) -> DataFrame:
    """The rows as ``document``, their ``text``, and a ``doc_id`` that no two texts share; it ascends with numeric ids."""
    name = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    key = F.concat(F.lpad(name, F.greatest(F.length(name), F.lit(20)), F.lit("0")), F.lit(":"), F.hex(F.xxhash64("text")))
    return docs.select(F.struct("*").alias("document"), key.alias("doc_id"), "text")


def _without(rows: DataFrame, found: DataFrame) -> DataFrame:
    return rows.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select("document.*")


def keep_dissimilar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near copies."""
    rows = _by_id_and_text(docs)
    return _without(rows, near_duplicates.near_duplicates(rows.select("doc_id", "text")).where("doc_id <> class_id"))


def keep_clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of ``benchmark``."""
    rows = _by_id_and_text(docs)
    return _without(rows, decontamination.find_leaks(rows.select("doc_id", "text"), spark.read.parquet(f"{sf_dir}/benchmark.parquet")))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The reading plan over the documents that are left."""
    return mixing.mix_sources(docs)


STAGES = [
    ("quality", keep_good),
    ("exact copies", keep_distinct),
    ("near copies", keep_dissimilar),
    ("benchmark leaks", keep_clean),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of ``sf_dir``; returns the last one's result."""
    folder = fresh_folder(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
