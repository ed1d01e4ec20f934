"""Runnable jobs: each takes ``(spark, tables_dir)`` and returns a DataFrame.

A tables folder holds the landed feed tables as ``<name>.parquet``.
"""
