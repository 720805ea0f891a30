"""Parquet tables of a data folder: one ``<name>.parquet`` per input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: The download log, typed as the CSV reader returns it.
DOWNLOAD_LOG = "download_log"
#: The download-log files as text lines (line_id, file_name, value).
DOWNLOAD_LINES = "download_lines"
#: Records of the access-log topic (offset, partition, kafka_ts, topic, key, value).
ACCESS_FEED = "access_feed"
#: Records of a second site's access-log topic, laid out alike.
ATTACK_FEED = "attack_feed"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder (a table written by Spark) rather than a single file."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()
