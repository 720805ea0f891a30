"""Jobs over attacks: access-log records in, incidents or the causes of error floods out."""

from __future__ import annotations

from pyspark.sql import DataFrame

from loglens.operators.access import parse_access_logs
from loglens.operators.alerts import attack_incidents
from loglens.operators.causes import flood_causes
from loglens.session import work_path
from loglens.sinks.files import read_written_csv, remove_path, write_report
from loglens.sources.access import message_lines


def run_incidents(records: DataFrame, out: str) -> DataFrame:
    """Write the incidents of a batch of topic records to ``out`` (replaced), return them as written."""
    write_report(attack_incidents(parse_access_logs(message_lines(records))), out)
    return read_written_csv(records.sparkSession, out, "message string, ip string, started timestamp, ended timestamp, alerts bigint, "
                                                       "peak_errors bigint, errors bigint, successes bigint")


def run_flood_causes(records: DataFrame, out: str) -> DataFrame:
    """Write what explains each error flood to ``out`` (replaced), return it as written.

    The records are parsed once, into Parquet under the shared checkpoint folder.
    """
    spark, parsed = records.sparkSession, work_path(records.sparkSession, "parsed")
    parse_access_logs(message_lines(records)).write.parquet(parsed)
    write_report(flood_causes(spark.read.parquet(parsed)), out)
    remove_path(spark, parsed)
    return read_written_csv(spark, out, "started timestamp, ended timestamp, method string, url string, agent string, ip string, errors bigint, successes bigint")
