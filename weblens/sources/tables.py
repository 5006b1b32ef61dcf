"""Reading named Parquet tables from a folder, and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` stored as ``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, schema: StructType | None = None) -> DataFrame:
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(folder, name))


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for lineage cuts and job outputs (``spark.checkpoint.dir``)."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared folder, named for its purpose."""
    return f"{shared_folder(spark)}/weblens/{purpose}-{uuid.uuid4().hex[:12]}"


def folder_exists(spark: SparkSession, path: str) -> bool:
    """Whether anything lies at ``path``, in whatever file system it names."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder)


def stream_table_source(folder: str, name: str) -> tuple[str, dict[str, str]]:
    """Path and options under which a file stream reads table ``name`` of ``folder``.

    File streams watch folders. A glob that matches only the table, with the
    folder as base path, reads it whether it is stored as a single file or as
    a folder of part files.
    """
    return f"{table_path(folder, name)}*", {"basePath": folder.rstrip("/")}
