"""Whole jobs over a folder of stored tables.

Every public ``*_job`` function takes ``(spark, tables_dir)`` where
``tables_dir`` holds the tables as ``<name>.parquet``, and returns a
DataFrame.  Jobs that must leave tables behind (zones, quarantine, reports,
models) write them below the session's shared checkpoint folder and return
the written result read back.
"""
