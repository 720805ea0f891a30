"""Sliding-window traffic measures for batch and streaming access logs.

Windows are ``[start, end)``, aligned to the epoch, ``size`` long and starting
every ``slide``. A row belongs to ``size / slide`` windows.

* Batches are computed from change events per key (a pane's hits enter and leave, a
  visitor's covered stretch starts and ends), so nothing is copied into every window.
* Streams assign each row to its windows, so that a late row still counts in those
  that are open; rows are combined per window before they are shuffled.

Both give the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions.measures import as_bigint, avg_half_up, exact_sum
from loglens.operators.access import still_advancing
from loglens.operators.traffic import ACCESS_VISITOR, SKETCH_LG_K, visitor_hash


def pane_end(ts: Column, slide: int) -> Column:
    """Epoch second of the first multiple of ``slide`` strictly after ``ts``: the end of its pane."""
    return (F.floor(F.unix_seconds(ts) / slide) + 1).cast("long") * slide


WINDOWED_COLUMNS = ("window_start", "window_end", "label", "hits", "tx_amount", "avg_tx", "visitors")


def _seconds(n: int) -> str:
    return f"{int(n)} seconds"


def check_window(size: int, slide: int) -> None:
    if size <= 0 or slide <= 0 or size % slide:
        raise ValueError(f"window size {size}s must be a positive multiple of the slide {slide}s")


def sliding_traffic(
    logs: DataFrame,
    key: Column,
    visitor_cols: Sequence[str] = ACCESS_VISITOR,
    size: int = 300,
    slide: int = 10,
    time_col: str = "ts",
    keep: Column | None = None,
    bytes_col: str = "bytes",
    extra_keys: Sequence[str] = (),
    busiest: int | None = None,
) -> DataFrame:
    """Per window and ``key``: hits, tx_amount, avg_tx and exact visitors.

    ``keep`` restricts the counted rows (for example to 404s). ``extra_keys``
    are further grouping columns, placed before ``label``. A streaming input
    must carry a watermark on ``time_col``. A ``tx_amount`` beyond a bigint is null,
    as its average is, in that window only.

    With ``busiest``, a batch may leave out rows that are not among so many busiest of their
    window (ties by label), which makes ranking them cheap; see :func:`loglens.operators.ranking.top_k`.

    A batch is computed from change events (see :func:`_sliding_by_events`);
    a stream by assigning rows to their windows (see :func:`_sliding_directly`).
    Both give the same rows.
    """
    check_window(size, slide)
    if logs.isStreaming:
        return _sliding_directly(logs, key, visitor_cols, size, slide, time_col, keep, bytes_col, extra_keys)
    if keep is not None:
        logs = logs.where(keep)
    return _sliding_by_events(logs, key, visitor_cols, size, slide, time_col, bytes_col, extra_keys, busiest)


def _sliding_by_events(
    logs: DataFrame,
    key: Column,
    visitor_cols: Sequence[str],
    size: int,
    slide: int,
    time_col: str,
    bytes_col: str,
    extra_keys: Sequence[str],
    busiest: int | None = None,
) -> DataFrame:
    """Sliding measures from change events, without copying rows into every window.

    With ``t`` a window's end (a multiple of ``slide``), a row lies in the
    windows ``t`` from its pane end ``p`` to ``p + size - slide``. So a pane's
    hits and bytes enter at ``p`` and leave at ``p + size``; a visitor's panes
    merge into covered stretches (a gap of more than ``size`` starts a new one),
    and each stretch adds 1 at its start and removes it ``size`` after its last
    pane. Running sums of the events per key give every window's values; they
    stay constant until the key's next event, so each stretch with hits is
    expanded over its windows only at the end.

    Every shuffle carries at most a few rows per distinct (key, visitor, pane),
    and the per-key running sums hold at most three events per pane of the time
    span, however many rows a key has.
    """
    keys = [*extra_keys, "label"]
    visitors = list(visitor_cols)
    rows = logs.select(*extra_keys, key.alias("label"), *visitors, F.col(bytes_col).alias("_b"),
                       pane_end(F.col(time_col), slide).alias("t"))
    per_visitor = rows.groupBy(*keys, *visitors, "t").agg(F.count(F.lit(1)).alias("_h"), exact_sum("_b").alias("_b"))
    visitor_order = Window.partitionBy(*keys, *visitors).orderBy("t")
    prev_t = F.lag("t").over(visitor_order)
    next_t = F.lead("t").over(visitor_order)
    marked = per_visitor.select(
        *keys, "t", "_h", "_b",
        (prev_t.isNull() | (F.col("t") - prev_t > size)).alias("_starts"),
        (next_t.isNull() | (next_t - F.col("t") > size)).alias("_ends"),
    )
    # Each (key, visitor, pane) row gives two events: entering at the pane end
    # and leaving one window later, with the visitor count changing where its
    # covered stretch starts or ends. One path, so the log is shuffled once.
    zero = F.lit(0).cast("long")
    two_events = F.array(
        F.struct(F.col("t").alias("t"), F.col("_h").alias("dh"), F.col("_b").alias("db"),
                 F.when(F.col("_starts"), F.lit(1).cast("long")).otherwise(zero).alias("dv")),
        F.struct((F.col("t") + size).alias("t"), (-F.col("_h")).alias("dh"), (-F.col("_b")).alias("db"),
                 F.when(F.col("_ends"), F.lit(-1).cast("long")).otherwise(zero).alias("dv")),
    )
    events = (
        marked.select(*keys, F.inline(two_events))
        .groupBy(*keys, "t")
        .agg(F.sum("dh").alias("dh"), exact_sum("db").alias("db"), F.sum("dv").alias("dv"))
    )
    key_order = Window.partitionBy(*keys).orderBy("t")
    so_far = key_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = events.select(
        *keys,
        "t",
        F.sum("dh").over(so_far).cast("long").alias("hits"),
        as_bigint(exact_sum("db").over(so_far)).alias("tx_amount"),
        F.sum("dv").over(so_far).cast("long").alias("visitors"),
        F.lead("t").over(key_order).alias("_next"),
    )
    # Every pane's hits leave again, so a stretch with hits always has a next event.
    busy = running.where(F.col("hits") > 0)
    if busiest is not None:
        # Stretches over the same windows keep their order in all of them, so the first ones are enough.
        rivals = Window.partitionBy(*extra_keys, "t", "_next").orderBy(F.col("hits").desc(), F.col("label").asc_nulls_first())
        busy = busy.withColumn("_place", F.row_number().over(rivals)).where(F.col("_place") <= busiest)
    slides = busy.select(
        *keys,
        F.explode(F.sequence("t", F.col("_next") - slide, F.lit(slide).cast("long"))).alias("t"),
        "hits",
        "tx_amount",
        "visitors",
    )
    return slides.select(
        *extra_keys,
        F.timestamp_seconds(F.col("t") - size).alias("window_start"),
        F.timestamp_seconds(F.col("t")).alias("window_end"),
        "label",
        "hits",
        "tx_amount",
        avg_half_up(F.col("tx_amount"), F.col("hits")).alias("avg_tx"),
        "visitors",
    )


def _sliding_directly(
    logs: DataFrame,
    key: Column,
    visitor_cols: Sequence[str],
    size: int,
    slide: int,
    time_col: str,
    keep: Column | None,
    bytes_col: str,
    extra_keys: Sequence[str],
) -> DataFrame:
    """Sliding measures by assigning each row to its windows (streams).

    A late row then counts in every window that is still open and is missing only
    from closed ones. Rows are combined per window, key and visitor, then visitors are
    counted per window and key; both are append-mode aggregations closed by the watermark.
    """
    if keep is not None:
        logs = logs.where(still_advancing(keep, time_col))
    keys = [*extra_keys, "label"]
    rows = logs.select(time_col, *extra_keys, key.alias("label"), *visitor_cols, F.col(bytes_col).alias("_b"))
    per_visitor = rows.groupBy(F.window(time_col, _seconds(size), _seconds(slide)).alias("_w"), *keys, *visitor_cols).agg(
        F.count(F.lit(1)).alias("_h"), exact_sum("_b").alias("_b")
    )
    out = per_visitor.groupBy("_w", *keys).agg(
        F.sum("_h").cast("long").alias("hits"),
        as_bigint(exact_sum("_b")).alias("tx_amount"),
        F.count(F.lit(1)).alias("visitors"),
    )
    return out.select(
        *extra_keys,
        F.col("_w.start").alias("window_start"),
        F.col("_w.end").alias("window_end"),
        "label",
        "hits",
        "tx_amount",
        avg_half_up(F.col("tx_amount"), F.col("hits")).alias("avg_tx"),
        "visitors",
    )


def sliding_traffic_approx(
    logs: DataFrame,
    key: Column,
    visitor_cols: Sequence[str] = ACCESS_VISITOR,
    size: int = 300,
    slide: int = 10,
    time_col: str = "ts",
    lg_k: int = SKETCH_LG_K,
    bytes_col: str = "bytes",
) -> DataFrame:
    """As :func:`sliding_traffic` with visitors estimated on a stream, whose state then does not grow with them.

    A stream keeps one HLL sketch per window and key; the estimate is capped at hits.
    A batch keeps no state, and its exact plan moves less data than sketches would, so
    there the visitors are counted exactly.
    """
    if not logs.isStreaming:
        return sliding_traffic(logs, key, visitor_cols, size, slide, time_col, bytes_col=bytes_col)
    check_window(size, slide)
    rows = logs.select(time_col, key.alias("label"), visitor_hash(visitor_cols).alias("_v"), F.col(bytes_col).alias("_b"))
    windows = rows.groupBy(F.window(time_col, _seconds(size), _seconds(slide)).alias("_w"), "label").agg(
        F.count(F.lit(1)).alias("hits"), as_bigint(exact_sum("_b")).alias("tx_amount"), F.hll_sketch_agg("_v", lg_k).alias("_sk")
    )
    return windows.select(
        F.col("_w.start").alias("window_start"),
        F.col("_w.end").alias("window_end"),
        "label",
        "hits",
        "tx_amount",
        avg_half_up(F.col("tx_amount"), F.col("hits")).alias("avg_tx"),
        F.least(F.hll_sketch_estimate("_sk"), F.col("hits")).alias("visitors"),
    )
