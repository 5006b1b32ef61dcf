"""Numbering rows in order without sorting any group in a single task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: ``monotonically_increasing_id`` keeps the task's number above these bits.
TASK_BITS = 33


def number_rows(rows: DataFrame, folder: str, group: str, order: list[str]) -> DataFrame:
    """``rows`` with their ``rank`` (from 0) among the rows of equal ``group``, in the order of ``order``.

    Rows are dealt to tasks by ranges of ``group`` and ``order``, numbered
    throughout and written to ``folder``; how many rows of each group the tasks
    before hold, one number per task and group, then gives the ranks. So one
    group may hold most rows. Also adds ``group_rows`` and
    ``group_start``, a number that ascends with the groups. Nulls are a group of their own, the first.
    """
    by = [group, *order]
    (
        rows.repartitionByRange(*by).sortWithinPartitions(*by)
        .withColumn("_place", F.monotonically_increasing_id()).write.parquet(folder)
    )
    task = F.shiftright("_place", TASK_BITS)
    placed = rows.sparkSession.read.parquet(folder).withColumn("_task", task)
    held = placed.groupBy(group, "_task").agg(F.min("_place").alias("first"), F.count("*").alias("n"))
    every = Window.partitionBy(group)
    before = F.sum("n").over(every.orderBy("_task").rowsBetween(Window.unboundedPreceding, 0)) - F.col("n")
    shifts = held.select(
        F.col(group).alias("_group"), F.col("_task").alias("_of"), (before - F.col("first")).alias("_shift"),
        F.sum("n").over(every).alias("group_rows"), F.min("first").over(every).alias("group_start"),
    )
    same = F.col(group).eqNullSafe(F.col("_group")) & (F.col("_task") == F.col("_of"))
    return placed.join(shifts, same).withColumn("rank", F.col("_place") + F.col("_shift")).drop("_group", "_of", "_task", "_place", "_shift")
