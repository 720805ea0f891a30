"""Schemas of the inputs and outputs."""

from pyspark.sql.types import (
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

#: The download log as its CSV files are laid out: 15 positional columns.
FILING_RAW_SCHEMA = StructType(
    [
        StructField("ip", StringType()),
        StructField("date", StringType()),
        StructField("time", StringType()),
        StructField("zone", StringType()),
        StructField("cik", StringType()),
        StructField("accession", StringType()),
        StructField("extension", StringType()),
        StructField("code", FloatType()),
        StructField("size", DoubleType()),
        StructField("idx", FloatType()),
        StructField("noRefer", FloatType()),
        StructField("noAgent", FloatType()),
        StructField("find", FloatType()),
        StructField("crawler", FloatType()),
        StructField("browser", StringType()),
    ]
)

#: The typed download log every batch report reads.
FILING_SCHEMA = StructType(
    [
        StructField("ip", StringType()),
        StructField("ts", TimestampType()),
        StructField("cik", IntegerType()),
        StructField("accession", StringType()),
        StructField("extension", StringType()),
        StructField("status", IntegerType()),
        StructField("bytes", LongType()),
        StructField("idx", IntegerType()),
        StructField("no_refer", IntegerType()),
        StructField("no_agent", IntegerType()),
        StructField("find", IntegerType()),
        StructField("crawler", IntegerType()),
    ]
)

#: One parsed access-log line.
ACCESS_SCHEMA = StructType(
    [
        StructField("ip", StringType()),
        StructField("client", StringType()),
        StructField("remote_user", StringType()),
        StructField("ts", TimestampType()),
        StructField("request", StringType()),
        StructField("status", IntegerType()),
        StructField("bytes", LongType()),
        StructField("referer", StringType()),
        StructField("agent", StringType()),
    ]
)

#: Records of the access-log topic as stored in files (Kafka's record layout,
#: with the arrival time named ``kafka_ts``).
FEED_SCHEMA = StructType(
    [
        StructField("offset", LongType()),
        StructField("partition", IntegerType()),
        StructField("kafka_ts", TimestampType()),
        StructField("topic", StringType()),
        StructField("key", StringType()),
        StructField("value", StringType()),
    ]
)

#: A batch report row.
REPORT_SCHEMA = StructType(
    [
        StructField("label", StringType()),
        StructField("hits", LongType()),
        StructField("tx_amount", LongType()),
        StructField("avg_tx", DoubleType()),
        StructField("visitors", LongType()),
    ]
)

#: The compact form of a report: key, hits and visitors.
COMPACT_SCHEMA = StructType(
    [
        StructField("label", StringType()),
        StructField("hits", LongType()),
        StructField("visitors", LongType()),
    ]
)

#: The one-row site totals.
GENERAL_SCHEMA = StructType(
    [
        StructField(name, LongType())
        for name in ("hits", "tx_amount", "visitors", "with_referer", "not_found", "successful", "failed")
    ]
)

#: The download-log text lines (what ``spark.read.text`` returns, plus the file and position).
LINES_SCHEMA = StructType(
    [
        StructField("line_id", LongType()),
        StructField("file_name", StringType()),
        StructField("value", StringType()),
    ]
)

#: A window row of a traffic monitor.
WINDOWED_SCHEMA = StructType(
    [
        StructField("window_start", TimestampType()),
        StructField("window_end", TimestampType()),
        StructField("label", StringType()),
        StructField("hits", LongType()),
        StructField("tx_amount", LongType()),
        StructField("avg_tx", DoubleType()),
        StructField("visitors", LongType()),
    ]
)
