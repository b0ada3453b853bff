"""Runnable jobs: functions of ``(spark, tables_dir)`` returning a finished report.

``tables_dir`` holds one Parquet file per raw table (``<name>.parquet``).
"""
