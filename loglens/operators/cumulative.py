"""Window traffic with visitors counted since the start (an incremental reduce with no filter).

An incrementally maintained window whose inverse function removes expired
hits and bytes, but whose keys are never filtered out, keeps every key it has
ever seen: idle keys show 0 hits, and visitors (distinct visitor keys) only
grow because they are counted over everything since the start. This module
gives those numbers for a batch of logs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions.measures import as_bigint, avg_half_up, exact_sum, half_sums, joined_halves
from loglens.operators.alerts import horizon
from loglens.operators.windows import check_window, pane_end
from loglens.operators.traffic import ACCESS_VISITOR


def cumulative_visitor_traffic(
    logs: DataFrame,
    key: Column,
    visitor_cols: Sequence[str] = ACCESS_VISITOR,
    size: int = 300,
    slide: int = 10,
    keep: Column | None = None,
    until: Column | None = None,
    time_col: str = "ts",
) -> DataFrame:
    """One row per key and slide ``t`` from the key's first slide up to ``until``.

    ``window_end = t``, ``window_start = t - size``; hits and tx_amount cover
    that window (0 when idle, with a null avg_tx); visitors counts distinct
    ``visitor_cols`` among the key's rows before ``t``. ``until`` defaults to
    the first slide after the latest row of ``logs`` (before ``keep`` applies).

    Only changes are shuffled: per key and pane, its hits and bytes and the
    visitors first seen in it. They are added at the pane's end, and hits and bytes
    are removed ``size`` later. Running sums of these events per key give the values,
    which stay constant until the key's next event, so each event row is expanded
    over the slides until the next one after the last shuffle. A key's window
    partition holds two events per pane it has rows in, however many rows that is.
    """
    check_window(size, slide)
    # Rows that are not counted are one group per pane, which only tells how far the log goes.
    counted = F.lit(True) if keep is None else F.coalesce(keep, F.lit(False))
    rows = logs.select(counted.alias("_k"), key.alias("label"), *visitor_cols, "bytes", pane_end(F.col(time_col), slide).alias("t"))
    rows = rows.select("t", F.when(F.col("_k"), F.col("t")).alias("_at"), *(F.when(F.col("_k"), F.col(c)).alias(c) for c in ("label", *visitor_cols, "bytes")))
    # One shuffle of the log gives both the traffic per key and pane and the first pane per key and
    # visitor. Visitors' columns are long texts; this way they move once per visitor, not with every pane.
    by_visitor, in_pane = F.col("_by_visitor"), ~F.col("_by_visitor")
    upper, lower = half_sums("bytes")
    grouped = rows.withColumn("_by_visitor", F.explode(F.array(F.lit(False), F.lit(True)))).groupBy(
        "label", "_by_visitor", F.when(in_pane, F.col("t")).alias("t"), *(F.when(by_visitor, F.col(c)).alias(f"_{c}") for c in visitor_cols)
    ).agg(F.min("_at").alias("_first"), F.count("_at").alias("h"), upper.alias("_upper"), lower.alias("_lower"))
    panes = grouped.groupBy("label", F.when(by_visitor, F.col("_first")).otherwise(F.col("t")).alias("t")).agg(
        *(F.sum(F.when(in_pane, F.col(c))).alias(c) for c in ("h", "_upper", "_lower")), F.count_if(by_visitor).alias("v"))
    if until is None:
        until = horizon(panes)
    # Dealt out by key before each pane becomes two events, so that half as many rows are moved.
    counted_panes = panes.where("h > 0").repartition("label").withColumn("b", joined_halves("_upper", "_lower"))
    two_events = F.array(
        F.struct("t", F.col("h").alias("dh"), F.col("b").alias("db"), F.col("v").alias("dv")),
        F.struct((F.col("t") + size).alias("t"), (-F.col("h")).alias("dh"), (-F.col("b")).alias("db"), F.lit(0).cast("long").alias("dv")),
    )
    order = Window.partitionBy("label").orderBy("t")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = counted_panes.select("label", F.inline(two_events)).select(
        "label",
        "t",
        F.sum("dh").over(so_far).cast("long").alias("hits"),
        as_bigint(exact_sum("db").over(so_far)).alias("tx_amount"),
        F.sum("dv").over(so_far).cast("long").alias("visitors"),
        F.lead("t").over(order).alias("next_t"),
    )
    # One pane may enter when another leaves: the later of the two events has the sums of both.
    running = running.where((F.col("t") <= until) & (F.col("next_t").isNull() | (F.col("next_t") > F.col("t"))))
    last = F.least(F.coalesce(F.col("next_t") - slide, until), until)
    # The average is worked out once for all slides up to the next event.
    slides = running.withColumn("avg_tx", avg_half_up(F.col("tx_amount"), F.col("hits"))).select(
        "label", F.explode(F.sequence("t", last, F.lit(slide).cast("long"))).alias("t"), "hits", "tx_amount", "avg_tx", "visitors"
    )
    return slides.select(
        F.timestamp_seconds(F.col("t") - size).alias("window_start"),
        F.timestamp_seconds(F.col("t")).alias("window_end"),
        "label",
        "hits",
        "tx_amount",
        "avg_tx",
        "visitors",
    )
