"""The access-log topic, read from Kafka or from files holding its records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.schemas import FEED_SCHEMA


def read_access_topic(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str = "web-access",
    starting_offsets: str = "earliest",
    **options: str,
) -> DataFrame:
    """Subscribe to the topic as a stream; records keep Kafka's columns.

    The arrival time is renamed ``kafka_ts`` so the result has the same columns
    as :func:`read_feed_files`. Consumed offsets are tracked by the checkpoint of
    whatever query consumes this stream. Needs the Kafka connector on the classpath.
    """
    stream = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .options(**options)
        .load()
    )
    return kafka_records(stream)


def kafka_records(records: DataFrame) -> DataFrame:
    """Kafka source rows (binary key and value, ``timestamp``) in the feed's record layout."""
    return records.select(
        "offset",
        "partition",
        F.col("timestamp").alias("kafka_ts"),
        "topic",
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
    )


def read_feed_files(spark: SparkSession, path: str, stream: bool = False, glob: str | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Topic records landed as Parquet files, as a batch or as a file stream.

    Files are found in nested folders too; ``glob`` restricts which file names
    under ``path`` are read. A file stream records the files it has consumed in
    its query's checkpoint, so a restart continues after them.
    """
    reader = spark.readStream if stream else spark.read
    reader = reader.schema(FEED_SCHEMA).option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if stream and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def message_lines(records: DataFrame) -> DataFrame:
    """Each record's value as one text line; key, topic, partition and time are dropped."""
    return records.select(F.col("value").cast("string").alias("value"))
