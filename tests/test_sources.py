"""Readers: the Kafka record projection and the landed topic files (records made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql.types import BinaryType, IntegerType, LongType, StringType, StructField, StructType, TimestampType

from loglens.operators.access import parse_access_logs
from loglens.sources.access import kafka_records, message_lines, read_feed_files
from loglens.streaming.jobs import access_feed_lines
from tests.rows import T0, access_line, feed_rows

# The columns Spark's Kafka source produces.
KAFKA_SCHEMA = StructType([
    StructField("key", BinaryType()), StructField("value", BinaryType()), StructField("topic", StringType()),
    StructField("partition", IntegerType()), StructField("offset", LongType()),
    StructField("timestamp", TimestampType()), StructField("timestampType", IntegerType()),
])


def test_kafka_rows_become_feed_records(spark):
    line = access_line()
    rows = [(b"edge-01", line.encode(), "web-access", 0, 5, T0, 0), (None, None, "web-access", 0, 6, T0, 0),
            (b"edge-02", "café /ü".encode(), "web-access", 1, 7, T0 + dt.timedelta(seconds=1), 0)]
    records = kafka_records(spark.createDataFrame(rows, KAFKA_SCHEMA))
    assert records.columns == ["offset", "partition", "kafka_ts", "topic", "key", "value"]
    values = [r.value for r in message_lines(records).collect()]
    assert values == [line, None, "café /ü"]
    assert parse_access_logs(message_lines(records)).count() == 1


def test_topic_lines_in_offset_order(spark, tmp_dir):
    lines = [access_line(when=T0 + dt.timedelta(seconds=i)) for i in range(30)] + ["", None]
    feed_rows(spark, lines).repartition(3).write.parquet(f"{tmp_dir}/access_feed.parquet")
    got = [r.value for r in access_feed_lines(spark, tmp_dir).collect()]
    assert got == lines


def test_feed_files_as_batch_and_stream_have_one_schema(spark, tmp_dir):
    feed_rows(spark, [access_line()]).write.parquet(f"{tmp_dir}/in/day=1")
    batch = read_feed_files(spark, f"{tmp_dir}/in")
    stream = read_feed_files(spark, f"{tmp_dir}/in", stream=True)
    assert batch.schema == stream.schema and batch.count() == 1
