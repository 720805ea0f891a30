"""Address ranges that cause much traffic, each judged without the busy ranges inside it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions.measures import as_bigint, exact_sum
from loglens.session import checkpoint_root


def busy_ranges(logs: DataFrame, share: int = 1000) -> DataFrame:
    """Ranges whose own hits are at least one ``share``-th of all rows.

    The ranges of an address are its text and every non-empty beginning that ends before a
    dot. Starting with the longest, a range that is busy keeps its hits, and any other
    passes them on to the range around it; so hits count towards one busy range only, and
    there are at most ``share`` of them. Every level works on one row for each address or
    range, never on the log's rows.
    """
    checkpoint_root(logs.sparkSession)
    addresses = logs.groupBy("ip").agg(F.count(F.lit(1)).alias("hits"), exact_sum("bytes").alias("bytes")).where("ip is not null").withColumn(
        "parts", F.size(F.split("ip", r"\."))).checkpoint()
    total, longest = addresses.agg(F.sum("hits"), F.max("parts")).first()
    left = addresses.select(F.col("ip").alias("address_range"), "parts", F.col("hits").alias("own_hits"))
    busy = [left.limit(0).drop("parts")]
    for parts in range(longest or 0, 0, -1):
        here = left.where(F.col("parts") == parts).groupBy("address_range").agg(F.sum("own_hits").alias("own_hits")).checkpoint()
        busy.append(here.where(F.col("own_hits") * share >= total))
        around = here.where(F.col("own_hits") * share < total).select(
            F.regexp_replace("address_range", r"(^|\.)[^.]*\z", "").alias("address_range"), F.lit(parts - 1).alias("parts"), "own_hits")
        left = left.where(F.col("parts") < parts).union(around.where("address_range <> ''"))
    found = reduce(DataFrame.union, busy)
    # At most ``share`` rows, which the rule itself ensures.
    groups = F.split("ip", r"\.")
    ranges = F.transform(F.sequence(F.lit(1), F.col("parts")), lambda n: F.array_join(F.slice(groups, F.lit(1), n), "."))
    inside = addresses.select("hits", "bytes", F.explode(ranges).alias("address_range")).join(F.broadcast(found), "address_range")
    return inside.groupBy("address_range", "own_hits").agg(F.count(F.lit(1)).alias("addresses"), F.sum("hits").alias("hits"), as_bigint(
        exact_sum("bytes")).alias("tx_amount")).select("address_range", "addresses", "hits", "tx_amount", "own_hits")
