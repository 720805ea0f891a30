"""Ranking within windows and top-k."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _by_hits(label: str, partition: list[str]) -> Window:
    return Window.partitionBy(*partition).orderBy(F.col("hits").desc(), F.col(label).asc_nulls_first())


def rank_by_hits(windowed: DataFrame, label: str = "label", partition: tuple[str, ...] = ("window_start",)) -> DataFrame:
    """Add ``rank``: position within each window by hits descending, ties by label, from 1."""
    rank = F.row_number().over(_by_hits(label, list(partition))).cast("int")
    return windowed.select("window_start", "window_end", rank.alias("rank"),
                           *[c for c in windowed.columns if c not in ("window_start", "window_end")])


def top_k(windowed: DataFrame, k: int = 15, label: str = "label", partition: tuple[str, ...] = ("window_start",)) -> DataFrame:
    """The ``k`` busiest rows of each window, ranked (planned as a window group limit)."""
    return rank_by_hits(windowed, label, partition).where(F.col("rank") <= k)


def top_overall(report: DataFrame, k: int = 15, label: str = "label") -> DataFrame:
    """The ``k`` rows with most hits overall, ties by label, with ``rank`` first.

    Planned as a take-ordered: each partition keeps its own ``k`` best rows and
    only those are merged, so the ranking never gathers the whole report in
    one task. The rank is then numbered over the ``k`` rows left.
    """
    order = [F.col("hits").desc(), F.col(label).asc_nulls_first()]
    best = report.orderBy(*order).limit(k)
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *report.columns)
