"""Readership of filings: downloads by people rather than robots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def reader_rows(filing: DataFrame, robot_rows: int = 50) -> DataFrame:
    """Rows of a cleaned log that are successful downloads of documents by readers, with their UTC ``day``.

    An address with more than ``robot_rows`` rows of any kind on a day is a robot on that day.
    """
    filing = filing.withColumn("day", F.to_date("ts"))
    robots = filing.groupBy("ip", "day").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > robot_rows).select("ip", "day")
    return filing.where("status BETWEEN 200 AND 299 AND idx = 0 AND crawler = 0").join(robots, ["ip", "day"], "left_anti")


def readership(filing: DataFrame) -> DataFrame:
    """Per day and filing: downloads by readers, and distinct readers."""
    per_reader = reader_rows(filing).groupBy("day", "cik", "accession", "ip").agg(F.count(F.lit(1)).alias("n"))
    return per_reader.groupBy("day", "cik", "accession").agg(F.sum("n").alias("downloads"), F.count(F.lit(1)).alias("readers"))


def filer_peers(filing: DataFrame) -> DataFrame:
    """For every two filers read by one address on one day: shared reader-days, those of each, and their similarity.

    A reader-day has at most as many filers as a reader may have rows, so the pairs grow
    in proportion to the reader-days.
    """
    days = reader_rows(filing).where("cik IS NOT NULL").groupBy("ip", "day").agg(F.sort_array(F.collect_set("cik")).alias("ciks"))
    alone = days.select(F.explode("ciks").alias("cik")).groupBy("cik").agg(F.count(F.lit(1)).alias("readers"))
    pairs = days.select("ciks", F.posexplode("ciks").alias("at", "cik_a")).select(
        "cik_a", F.explode(F.slice("ciks", F.col("at") + 2, F.size("ciks"))).alias("cik_b"))
    shared = pairs.groupBy("cik_a", "cik_b").agg(F.count(F.lit(1)).alias("shared"))
    for side in ("a", "b"):
        shared = shared.join(alone.select(F.col("cik").alias(f"cik_{side}"), F.col("readers").alias(f"readers_{side}")), f"cik_{side}")
    return shared.select("cik_a", "cik_b", "shared", "readers_a", "readers_b", (
        F.col("shared") / (F.col("readers_a") + F.col("readers_b") - F.col("shared"))).alias("similarity"))
