"""Spark-native analytics for web-server access logs.

The package turns Common Log Format text (files or message topics) into typed
request records, sets malformed lines aside, reports on traffic, hosts,
endpoints, response sizes and errors, counts endpoint views in sliding
event-time windows, and keeps a date-partitioned Parquet archive whose report
partials merge exactly across runs.

Every operator is a plain ``DataFrame -> DataFrame`` function built from
built-in Spark SQL expressions, so the same code serves batch and streaming
input and compiles into whole-stage generated code.

Subpackages: ``functions`` (column expressions), ``operators`` (DataFrame
operators), ``sources`` (readers and writers), ``streaming`` (Structured
Streaming jobs) and ``plans`` (end-to-end jobs over a folder of tables).
"""
