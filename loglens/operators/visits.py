"""Visits: a visitor's requests joined until the visitor is idle for too long."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions.access_format import request_url
from loglens.functions.measures import as_bigint, exact_sum
from loglens.functions.status import is_error
from loglens.session import checkpoint_root

VISITOR = ("ip", "agent")


def running_breaks(pause: Column, idle_seconds: int, order) -> Column:
    """Running number of pauses longer than ``idle_seconds``; ``pause`` is null for a first row."""
    new = F.coalesce(pause > idle_seconds * 1_000_000, F.lit(False)).cast("int")
    return F.sum(new).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))


def visits(access: DataFrame, idle_seconds: int = 1800) -> DataFrame:
    """One row per visit of each (ip, agent): times, hits, bytes, errors, distinct URLs, first and last URL.

    A request more than ``idle_seconds`` after the visitor's previous one begins a new
    visit. ``access`` has parsed records with ``partition`` and ``offset``, which order
    requests of the same time. Requests of one visitor, time and URL are combined before
    the shuffle. Pauses are found within each visitor's hour first; then the few parts of
    visits that the hours have are joined. So a crawler that never stops costs a task no
    more than one hour of its requests.
    """
    checkpoint_root(access.sparkSession)
    place, part = F.struct("partition", "offset"), F.struct(*VISITOR, "_hour", "_n")
    moments = access.withColumn("url", request_url(F.col("request"))).groupBy(*VISITOR, "ts", "url").agg(
        F.count(F.lit(1)).alias("hits"), exact_sum("bytes").alias("bytes"), F.count_if(is_error(F.col("status"))).alias("errors"),
        F.min(place).alias("first"), F.max(place).alias("last")).withColumn("_hour", F.date_trunc("hour", "ts"))
    in_hour = Window.partitionBy(*VISITOR, "_hour").orderBy("ts", "first")
    pause = F.unix_micros("ts") - F.unix_micros(F.lag("ts").over(in_hour))
    moments = moments.withColumn("_pause", pause).withColumn("_n", running_breaks(F.col("_pause"), idle_seconds, in_hour)).drop("_pause").checkpoint()
    parts = moments.groupBy(*VISITOR, "_hour", "_n").agg(F.min("ts").alias("start"), F.max("ts").alias("end"))
    over_hours = Window.partitionBy(*VISITOR).orderBy("start")
    parts = parts.withColumn("_pause", F.unix_micros("start") - F.unix_micros(F.lag("end").over(over_hours)))
    parts = parts.select(part.alias("_part"), running_breaks(F.col("_pause"), idle_seconds, over_hours).alias("_visit"))
    with_url = F.col("url").isNotNull()
    return moments.withColumn("_part", part).join(parts, "_part").groupBy(*VISITOR, "_visit").agg(
        F.min("ts").alias("visit_start"), F.max("ts").alias("visit_end"), F.sum("hits").alias("hits"), as_bigint(exact_sum("bytes")).alias("tx_amount"),
        F.sum("errors").alias("errors"), F.count_distinct("url").alias("pages"),
        F.min(F.when(with_url, F.struct("ts", "first", "url"))).getField("url").alias("entry_url"),
        F.max(F.when(with_url, F.struct("ts", "last", "url"))).getField("url").alias("exit_url")).drop("_visit")
