"""How visitors move between pages, and which pages matter most on their way."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions.access_format import request_url
from loglens.operators.visits import VISITOR, running_breaks
from loglens.session import checkpoint_root

#: Earlier steps that the next one is mixed from, and the round after which steps are no longer mixed.
MEMORY, MIXED_ROUNDS = 5, 60


def page_moves(access: DataFrame, idle_seconds: int = 1800) -> DataFrame:
    """(source, target, moves): how often visitors went from one page straight to another one.

    Pages are the URLs answered 200-399. A move joins two successive pages of a visit
    (see :func:`~loglens.operators.visits.visits`) that differ; other requests between them
    don't matter, though they keep the visit going. Pages that nobody left have a row
    without a target, and count 0 moves. ``access`` has ``partition`` and ``offset``.

    Requests are put in order within each visitor's hour. What is left for the visitor as
    a whole is one row for each stretch without a pause, so no task holds all requests
    of a crawler.
    """
    checkpoint_root(access.sparkSession)
    page = F.when(F.col("status").between(200, 399), request_url(F.col("request")))
    hour = Window.partitionBy(*VISITOR, "_hour").orderBy("ts", "partition", "offset")
    before = hour.rowsBetween(Window.unboundedPreceding, -1)
    rows = access.select(*VISITOR, "ts", "partition", "offset", page.alias("page"), F.date_trunc("hour", "ts").alias("_hour"))
    rows = rows.withColumn("_pause", F.unix_micros("ts") - F.unix_micros(F.lag("ts").over(hour)))
    rows = rows.withColumn("_n", running_breaks(F.col("_pause"), idle_seconds, hour))
    last = F.last(F.when(F.col("page").isNotNull(), F.struct("page", "_n")), ignorenulls=True).over(before)
    rows = rows.withColumn("_last", last).withColumn("source", F.when(F.col("_last._n") == F.col("_n"), F.col("_last.page")))
    rows = rows.select(*VISITOR, "_hour", "_n", "ts", "partition", "offset", "page", "source").checkpoint()

    seen, order = F.col("page").isNotNull(), F.struct("ts", "partition", "offset")
    parts = rows.groupBy(*VISITOR, "_hour", "_n").agg(
        F.min("ts").alias("start"), F.max("ts").alias("end"),
        F.min_by("page", F.when(seen, order)).alias("page"), F.max_by("page", F.when(seen, order)).alias("left"))
    by_visitor = Window.partitionBy(*VISITOR).orderBy("start", "_n")
    parts = parts.withColumn("_pause", F.unix_micros("start") - F.unix_micros(F.lag("end").over(by_visitor)))
    parts = parts.withColumn("_visit", running_breaks(F.col("_pause"), idle_seconds, by_visitor))
    earlier = Window.partitionBy(*VISITOR, "_visit").orderBy("start", "_n").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("page", F.last("left", ignorenulls=True).over(earlier).alias("source"))

    steps = rows.select("page", "source").union(parts).where(seen)
    moved = F.col("source") != F.col("page")
    ends = F.array(F.struct(F.col("page").alias("source"), F.lit(None).cast("string").alias("target"), F.lit(0).alias("n")),
                   F.when(moved, F.struct("source", F.col("page").alias("target"), F.lit(1).alias("n"))))
    return steps.select(F.inline(F.filter(ends, lambda e: e.isNotNull()))).groupBy("source", "target").agg(F.sum("n").alias("moves"))


def page_importance(moves: DataFrame, damping: float = 0.85, tolerance: float = 1e-7) -> DataFrame:
    """(url, moves_in, moves_out, importance): how much of their time visitors would spend on each page.

    ``moves`` is what :func:`page_moves` returns. A visitor follows the recorded moves with
    probability ``damping`` and otherwise, or where nobody moved on, starts anew at any page.
    Importance sums to 1, and each value is exact to a relative ``tolerance``.

    Every round moves the importance along all links once: a join and a sum, with one
    small row for each page. Plain rounds would be needed by the hundred. The next guess is
    therefore the mixture of the last few results whose errors cancel best (Anderson
    acceleration); the driver gets only the few sums that tell the weights. Should that not
    settle, plain rounds follow, which always do.
    """
    checkpoint_root(moves.sparkSession)
    moves = moves.checkpoint()
    left = moves.groupBy(F.col("source").alias("url")).agg(F.sum("moves").alias("moves_out"))
    reached = moves.where("target is not null").groupBy(F.col("target").alias("url")).agg(F.sum("moves").alias("moves_in"))
    pages = left.join(reached, "url", "left").select(F.monotonically_increasing_id().alias("id"), "url", F.coalesce("moves_in", F.lit(0)).alias("moves_in"), "moves_out").checkpoint()
    source, target = pages.select(F.col("id").alias("from"), F.col("url").alias("source"), "moves_out"), pages.select(F.col("id").alias("to"), F.col("url").alias("target"))
    links = moves.join(source, "source").join(target, "target").select("from", "to", (F.col("moves") / F.col("moves_out")).alias("share")).checkpoint()

    # Importance is counted in units of the average page's until the end.
    count, ended = pages.count(), F.col("moves_out") == 0
    state = pages.select("id", "moves_out", F.array().cast("array<double>").alias("results"), F.array().cast("array<double>").alias("errors"))
    guess, at_ends, rounds, settled = F.lit(1.0), float(pages.where(ended).count()), 0, count == 0
    while not settled:
        rounds, memory = rounds + 1, MEMORY if rounds < MIXED_ROUNDS else 1
        state = state.withColumn("guess", guess)
        arriving = links.join(state.select(F.col("id").alias("from"), "guess"), "from").groupBy(F.col("to").alias("id")).agg(F.sum(F.col("guess") * F.col("share")).alias("arriving"))
        result = 1 - damping + damping * (at_ends / count + F.coalesce("arriving", F.lit(0.0)))
        state = state.join(arriving, "id", "left").withColumn("result", result).select(
            "id", "moves_out", _newest("results", F.col("result"), memory), _newest("errors", F.col("result") - F.col("guess"), memory)).checkpoint()
        kept = range(min(rounds, memory))
        # No page may be off by more than this share of what every page has at least, or by more than rounding.
        close = F.abs(F.get("errors", 0)) <= tolerance * (1 - damping) + 1e-12 * F.get("results", 0)
        sums = state.agg(F.every(close), *[F.sum(F.when(ended, F.get("results", i)).otherwise(0.0)) for i in kept],
                         *[F.sum(F.get("errors", i) * F.get("errors", j)) for i in kept for j in kept]).first()
        settled, ends, products = sums[0], np.array(sums[1:1 + len(kept)]), np.array(sums[1 + len(kept):]).reshape(len(kept), -1)
        if not settled:
            weights = _cancelling(products)
            guess = sum((float(w) * F.get("results", i) for i, w in enumerate(weights)), F.lit(0.0))
            at_ends = float(weights @ ends)
    return pages.join(state.select("id", F.get("results", 0).alias("result")), "id").select("url", "moves_in", "moves_out", (F.col("result") / max(count, 1)).alias("importance"))


def _newest(name: str, value: Column, memory: int) -> Column:
    return F.slice(F.concat(F.array(value), F.col(name)), 1, memory).alias(name)


def _cancelling(products: np.ndarray) -> np.ndarray:
    """Weights with sum 1 that make the mixture of some error vectors shortest, from their inner products."""
    size = np.sqrt(np.maximum(np.diag(products), 1e-300))
    weights = np.linalg.lstsq(products / np.outer(size, size), 1 / size, rcond=1e-12)[0] / size
    return weights / weights.sum()
