"""End-to-end jobs over a folder of tables, each a function of (spark, tables_dir).

A tables folder holds one Parquet table per name (``<name>.parquet``):
``log_lines`` (raw lines), ``log_messages`` (topic records),
``archived_requests`` (the archive), ``endpoint_view_batches`` (stored live
counts) and the stored run partials ``run_host_days``, ``run_status_hours``
and ``run_endpoints``. Jobs that write put their output in a new folder under
the session's ``spark.checkpoint.dir`` and return what they wrote.
"""
