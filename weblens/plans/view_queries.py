"""Jobs over stored windowed view counts (``endpoint_view_batches``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weblens import schema
from weblens.operators import views
from weblens.sources.tables import read_table

BATCHES = "endpoint_view_batches"


def view_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, BATCHES).select(*[f.name for f in schema.VIEW_BATCH.fields])


def current_endpoint_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest stored count per streaming query, window and endpoint."""
    return views.current_endpoint_views(view_batches(spark, tables_dir))


# ---- DuckDB SQL stating what each query returns -----------------------------

CURRENT_ENDPOINT_VIEWS_SQL = """
SELECT query_id, window_start, window_end, endpoint, arg_max(view_count, batch_id) AS view_count
FROM endpoint_view_batches GROUP BY query_id, window_start, window_end, endpoint
"""
COMPACT_VIEW_BATCHES_SQL = """
SELECT DISTINCT b.query_id, b.batch_id, b.window_start, b.window_end, b.endpoint, b.view_count
FROM endpoint_view_batches b
JOIN (SELECT query_id, window_start, window_end, endpoint, max(batch_id) AS batch_id
      FROM endpoint_view_batches GROUP BY ALL) m
  USING (query_id, window_start, window_end, endpoint, batch_id)
"""
