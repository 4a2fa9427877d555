"""Predefined queries over a directory of the shop's Parquet tables.

Each query takes `(spark, data_dir)` and returns a DataFrame. Queries that write tables use a new
directory under `spark.checkpoint.dir`; to choose the output path, use `orderlake.jobs` directly.

Queries expressible in SQL have a matching `*_SQL` constant in the DuckDB dialect, which reads views
named after the input tables. The tests use it as an independent reference implementation.
"""
