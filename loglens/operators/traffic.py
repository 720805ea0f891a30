"""The four traffic measures every report and monitor shares.

hits (rows), tx_amount (bytes sent), avg_tx (bytes per hit, two decimals) and
visitors (distinct visitor keys). Visitors are counted exactly with two
aggregation levels: first by (group keys + visitor columns), then by the group
keys alone. Both levels combine map-side before their shuffle, so a group holding
a third of all rows still leaves each map task as one partial row per distinct
visitor, and a null visitor column counts as a value (as the logs require). In most
logs nearly every row is a visitor of its own, so the first level's rows are kept narrow.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions.measures import as_bigint, avg_half_up, exact_sum, half_sums, joined_halves

#: Visitor identity in the download log: one address is one visitor per second and crawler flag.
FILING_VISITOR = ("ip", "ts", "crawler")

#: Visitor identity in the access log: an address and agent pair.
ACCESS_VISITOR = ("ip", "agent")


def _unique(names: Sequence[str]) -> list[str]:
    seen: list[str] = []
    for n in names:
        if n not in seen:
            seen.append(n)
    return seen


def traffic_by(
    logs: DataFrame,
    keys: Sequence[str],
    visitor_cols: Sequence[str] = FILING_VISITOR,
    bytes_col: str = "bytes",
    with_avg: bool = True,
    extra_sums: Sequence[str] = (),
) -> DataFrame:
    """Group ``logs`` by ``keys``: hits, tx_amount, [avg_tx,] visitors (exact).

    ``extra_sums`` are further integer columns summed per group. A ``tx_amount`` beyond a
    bigint is null, as its average is.
    """
    keys = list(keys)
    inner = _unique(keys + list(visitor_cols))
    upper, lower = half_sums(bytes_col)
    level1 = logs.groupBy(*inner).agg(
        F.count(F.lit(1)).alias("_hits"),
        upper.alias("_upper"),
        lower.alias("_lower"),
        *[F.sum(c).alias(f"_{c}") for c in extra_sums],
    )
    out = level1.groupBy(*keys).agg(
        F.sum("_hits").alias("hits"),
        as_bigint(exact_sum(joined_halves("_upper", "_lower"))).alias("tx_amount"),
        F.count(F.lit(1)).alias("visitors"),
        *[F.sum(f"_{c}").cast("long").alias(c) for c in extra_sums],
    )
    cols = [*keys, "hits", "tx_amount"]
    if with_avg:
        cols.append(avg_half_up(F.col("tx_amount"), F.col("hits")).alias("avg_tx"))
    return out.select(*cols, "visitors", *extra_sums)


#: log2 of the sketch size. 2**14 buckets give a relative standard error near
#: 0.7%, so a 5% miss is about seven standard errors away.
SKETCH_LG_K = 14


def visitor_hash(visitor_cols: Sequence[str]):
    """A 64-bit hash of the visitor columns (a null column is part of the identity)."""
    return F.xxhash64(*[F.col(c) for c in visitor_cols])


def traffic_by_approx(
    logs: DataFrame,
    keys: Sequence[str],
    visitor_cols: Sequence[str] = FILING_VISITOR,
    bytes_col: str = "bytes",
    lg_k: int = SKETCH_LG_K,
) -> DataFrame:
    """As :func:`traffic_by`, with visitors estimated by an HLL sketch in one aggregation.

    Hits and bytes stay exact. Small groups keep their sketch as a short list
    of hashes, so memory grows with the distinct count only up to the fixed
    sketch size. The estimate is capped at hits, since a group cannot have more
    visitors than rows.
    """
    keys = list(keys)
    out = logs.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("hits"),
        as_bigint(exact_sum(bytes_col)).alias("tx_amount"),
        F.hll_sketch_agg(visitor_hash(visitor_cols), lg_k).alias("_sk"),
    )
    return out.select(
        *keys,
        "hits",
        "tx_amount",
        avg_half_up(F.col("tx_amount"), F.col("hits")).alias("avg_tx"),
        F.least(F.hll_sketch_estimate("_sk"), F.col("hits")).alias("visitors"),
    )
