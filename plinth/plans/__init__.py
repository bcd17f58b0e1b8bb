"""Runnable jobs: each is a function ``(spark, tables_dir) -> DataFrame``.

``tables_dir`` is a folder holding the input tables as ``<name>.parquet``.
"""
