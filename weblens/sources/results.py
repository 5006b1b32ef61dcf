"""Stored run results: report partials, reports, and their export.

Each table is Parquet partitioned by ``run_key``. Writing a run replaces that
run's folder only, so reruns are idempotent and other runs are untouched.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def _replace_runs(df: DataFrame, path: str) -> None:
    """Gathers each run's rows first, so that a run is one file, or several if it is large."""
    (
        df.hint("rebalance", "run_key")
        .write.partitionBy("run_key")
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .parquet(path)
    )


def write_run(df: DataFrame, path: str, run_key: str) -> None:
    """Stores one run's rows of a table, replacing all that the run had there, also if there are none now."""
    escaped = re.sub(r"[\x00-\x7f]", lambda c: c[0] if re.match(r"[\w. -]", c[0]) else f"%{ord(c[0]):02X}", run_key)
    df.drop("run_key").write.mode("overwrite").parquet(f"{path}/run_key={escaped}")


def write_report(report: DataFrame, path: str) -> None:
    """Stores reports under their run keys, replacing earlier reports of those keys only."""
    _replace_runs(report, path)


def write_partials(partials: DataFrame, path: str) -> None:
    """Stores one partial table (host days, status hours or endpoints) by run key."""
    _replace_runs(partials, path)


def read_results(spark: SparkSession, path: str) -> DataFrame:
    """A stored table; run keys are text, whatever they look like."""
    found = spark.read.parquet(path).schema
    text = StructType([StructField(f.name, StringType()) if f.name == "run_key" else f for f in found])
    return spark.read.schema(text).parquet(path)


def scan_results(results: DataFrame, key_columns: list[str]) -> DataFrame:
    """Every stored row as one keyed record: ``key`` joins the key columns with '/',
    ``value`` is a JSON object of the remaining cells."""
    cells = [c for c in results.columns if c not in key_columns]
    session_zone = results.sparkSession.conf.get("spark.sql.session.timeZone")
    types = dict(results.dtypes)

    def part(c: str):
        if types[c] == "timestamp":
            # Instants render as UTC, so keys do not depend on the session time zone.
            utc = F.to_utc_timestamp(F.col(c), session_zone)
            return F.date_format(utc, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
        return F.col(c).cast("string")

    key = F.concat_ws("/", *[part(c) for c in key_columns])
    return results.select(key.alias("key"), F.to_json(F.struct(*cells)).alias("value"))


def export_results(records: DataFrame, path: str) -> None:
    """Writes keyed records as JSON lines for the dashboard service."""
    records.write.mode("overwrite").json(path)


def changed_records(before: DataFrame, after: DataFrame) -> DataFrame:
    """What turns the records ``before`` into those ``after`` (both key, value): key, change and the new value.

    ``change`` is 'added', 'changed' or 'removed'; removed records have no value, equal ones are left out.
    """
    both = before.select("key", F.col("value").alias("old"), F.lit(True).alias("was")).join(
        after.select("key", "value", F.lit(True).alias("is")), "key", "full")
    change = (
        F.when(F.col("was").isNull(), F.lit("added")).when(F.col("is").isNull(), F.lit("removed"))
        .when(~F.col("old").eqNullSafe(F.col("value")), F.lit("changed"))
    )
    return both.select("key", change.alias("change"), "value").where("change IS NOT NULL")


def apply_changes(records: DataFrame, changes: DataFrame) -> DataFrame:
    """The ``records`` (key, value) after ``changes``, as a service that holds an older export would make them."""
    kept = records.select("key", "value").join(changes, "key", "left_anti")
    return kept.unionByName(changes.where("change <> 'removed'").select("key", "value"))
