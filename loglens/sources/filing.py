"""Download-log sources: CSV files under the fixed schema, or their raw text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loglens.schemas import FILING_RAW_SCHEMA

#: CSV dialect shared by the log reader and every CSV this library writes:
#: quotes doubled inside quoted fields, surrounding spaces kept (addresses may
#: end in a space), times written in UTC.
CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "timeZone": "UTC",
}


def read_filing_csv(spark: SparkSession, path: str) -> DataFrame:
    """The download log from a folder (or glob) of CSV files.

    Columns bind by position to the declared 15-column schema; no schema is
    inferred. Each file's first line is a header and is skipped. Malformed lines
    are kept with null fields, which cleaning then drops.
    """
    return (
        spark.read.schema(FILING_RAW_SCHEMA)
        .options(**CSV_DIALECT)
        .option("header", "true")
        .option("enforceSchema", "true")
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def read_log_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every text line of the files under ``path`` as ``value``, without line endings."""
    return spark.read.option("recursiveFileLookup", "true").text(path)
