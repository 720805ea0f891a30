"""The masking job: access-log records in, a log without client addresses out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.operators.access import parse_access_logs
from loglens.operators.masking import masked_address
from loglens.sinks.files import read_written_csv, write_report

MASKED_COLUMNS = ("partition int, offset bigint, ip string, ts timestamp, request string, status int, bytes bigint, "
                  "referer string, agent string")


def run_masking(records: DataFrame, key: bytes, out: str) -> DataFrame:
    """Write the parsed log with masked addresses to ``out`` (replaced), return it as written.

    Client and user names are left out. ``key`` is written nowhere; the same key masks
    later logs alike.
    """
    log = parse_access_logs(records, keep=("partition", "offset")).withColumn("ip", masked_address(F.col("ip"), key))
    write_report(log.drop("client", "remote_user"), out)
    return read_written_csv(records.sparkSession, out, MASKED_COLUMNS)
