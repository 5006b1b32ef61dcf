"""Top-k rankings with deterministic ties.

Ties in the ranked value are broken by the key ascending (Spark compares
strings by UTF-8 bytes, which is Unicode code-point order), including at the
cut-off, so results are reproducible.

A global top-k plans as ``TakeOrderedAndProject``: every task keeps its own
k best rows and one task merges them, so nothing larger than
k x partitions rows meets in one place. Ranks are numbered after the cut, over
at most k rows.

Per-group top-k (one ranking per run key, say) filters on a row number, for
which Spark keeps only the k best rows of each group in every task before it
shuffles. So a group holding a large share of all rows never meets in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weblens.functions.predicates import is_non_ok, is_not_found
from weblens.operators.traffic import endpoint_counts, host_counts


def _order(key: str, value: str | None) -> list[Column]:
    return [F.asc(key)] if value is None else [F.desc(value), F.asc(key)]


def top_k(counts: DataFrame, key: str, k: int, value: str | None = "requests", label: str = "rank") -> DataFrame:
    """The k rows with the highest ``value`` (or the k smallest keys when ``value`` is None)."""
    order = _order(key, value)
    best = counts.orderBy(*order).limit(k)
    ranked = F.row_number().over(Window.orderBy(*order)).cast("int").alias(label)
    cols = [key] if value is None else [key, value]
    return best.select(ranked, *cols)


def top_k_per_group(
    counts: DataFrame, group: list[str], key: str, k: int, value: str | None = "requests", label: str = "rank"
) -> DataFrame:
    """The k best rows of every group, with all their columns and their rank as ``label``."""
    place = F.row_number().over(Window.partitionBy(*group).orderBy(*_order(key, value)))
    return counts.withColumn(label, place).where(F.col(label) <= k)


def top_error_endpoints(logs: DataFrame, k: int = 10) -> DataFrame:
    """Endpoints with the most responses other than 200."""
    return top_k(endpoint_counts(logs.where(is_non_ok())), "endpoint", k)


def not_found_endpoints(logs: DataFrame, n: int = 40) -> DataFrame:
    """The first ``n`` distinct endpoints (ascending) that returned 404, numbered from 1."""
    distinct = logs.where(is_not_found()).select("endpoint").distinct()
    return top_k(distinct, "endpoint", n, value=None, label="position")


def top_not_found_endpoints(logs: DataFrame, k: int = 20) -> DataFrame:
    """Endpoints with the most 404 responses."""
    return top_k(endpoint_counts(logs.where(is_not_found())), "endpoint", k)


def top_not_found_hosts(logs: DataFrame, k: int = 25) -> DataFrame:
    """Hosts with the most 404 responses."""
    return top_k(host_counts(logs.where(is_not_found())), "host", k)
