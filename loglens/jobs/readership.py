"""The readership job: CSV download log in, readers per day and filing out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loglens.operators.filing import clean_filing_log
from loglens.operators.readership import readership
from loglens.sinks.files import read_written_csv, write_report
from loglens.sources.filing import read_filing_csv


def run_readership(spark: SparkSession, src: str, out: str) -> DataFrame:
    """Read the CSV log under ``src``, write the readership to ``out`` (replaced), return it as written."""
    write_report(readership(clean_filing_log(read_filing_csv(spark, src))), out)
    return read_written_csv(spark, out, "day date, cik int, accession string, downloads bigint, readers bigint")
