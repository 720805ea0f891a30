"""The status-volume job: raw log files read as text, one formatted line per status class."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from loglens.operators.lines import ingest_filing_lines
from loglens.plans.volume import FIVE_FIELD_VISITOR, status_volume_report, volume_lines
from loglens.sinks.files import write_text
from loglens.sources.filing import read_log_lines


def run_status_volume(
    spark: SparkSession,
    src: str,
    out: str,
    collapse_empty: bool = False,
    visitor_cols: Sequence[str] = FIVE_FIELD_VISITOR,
) -> DataFrame:
    """Read every line under ``src``, write the class lines to ``out`` (replaced), return them as written."""
    records = ingest_filing_lines(read_log_lines(spark, src), collapse_empty=collapse_empty)
    write_text(volume_lines(status_volume_report(records, visitor_cols)), out)
    return spark.read.text(out)
