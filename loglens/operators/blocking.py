"""The blacklist applied: requests that an address sends after a brute-force alert."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.operators.alerts import brute_force_alerts

#: Seconds for which an alert keeps its address on the list.
LISTED_SECONDS = 3600


def blocked_requests(log: DataFrame, listed_seconds: int = LISTED_SECONDS, slide: int = 10) -> DataFrame:
    """Requests of listed addresses, with ``listed_at``: the end of the address's latest alert until then.

    ``log`` has parsed records with ``partition`` and ``offset``. An address is listed from
    the end of each alerting window, included, until ``listed_seconds`` later, excluded; a
    null address is one of its own. Alerts end at multiples of ``slide``, so the list is
    spelled out per address and slide, and requests meet it in a plain equality join in
    which no address is a hot key. Batch only.
    """
    order = Window.partitionBy("ip").orderBy("end")
    alerts = brute_force_alerts(log, slide=slide).select("ip", F.unix_seconds("window_end").alias("end")).withColumn("next", F.lead("end").over(order))
    last = F.col("end") + listed_seconds - slide
    listed = alerts.select(F.col("ip").alias("listed_ip"), F.timestamp_seconds("end").alias("listed_at"), F.explode(F.sequence(
        "end", F.least(F.coalesce(F.col("next") - slide, last), last), F.lit(slide).cast("long"))).alias("listed_slide"))
    slide_of = F.floor(F.unix_seconds("ts") / slide) * slide
    return log.join(listed, F.col("ip").eqNullSafe(F.col("listed_ip")) & (slide_of == F.col("listed_slide"))).select(
        "partition", "offset", "ip", "ts", "request", "status", "bytes", "listed_at")
