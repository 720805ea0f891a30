"""Time arithmetic that does not depend on the session time zone.

Log times are UTC. Rendering with ``date_format`` would follow the session
zone, so text and hour buckets are derived from epoch seconds instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F



def utc_text(ts: Column) -> Column:
    """``ts`` written as ``yyyy-MM-dd HH:mm:ss`` in UTC."""
    secs = F.unix_seconds(ts)
    days = F.floor(secs / 86400).cast("int")
    of_day = secs - days.cast("long") * 86400

    def two(x: Column) -> Column:
        return F.lpad(x.cast("string"), 2, "0")

    return F.concat(
        F.date_add(F.lit("1970-01-01").cast("date"), days).cast("string"),
        F.lit(" "),
        two(F.floor(of_day / 3600)),
        F.lit(":"),
        two(F.floor(F.pmod(of_day, F.lit(3600)) / 60)),
        F.lit(":"),
        two(F.pmod(of_day, F.lit(60))),
    )


def hour_start(ts: Column) -> Column:
    """Start of the UTC clock hour holding ``ts``."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600).cast("long") * 3600)
