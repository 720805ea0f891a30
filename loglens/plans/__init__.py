"""Named reports, monitors and alerts, and entry points that run them over a data folder.

Each entry point takes ``(spark, data_dir)`` where ``data_dir`` holds the input
tables as ``<name>.parquet`` (see :mod:`loglens.sources.tables`), and returns a
DataFrame without running it.
"""
