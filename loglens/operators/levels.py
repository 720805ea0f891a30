"""Times at which the load on a page changed to a new level."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def load_levels(logs: DataFrame, penalty: float = 12.0) -> DataFrame:
    """(url, started, ended, hits, per_minute): each URL's requests split into stretches of constant load.

    Requests are counted per minute first, so a task gets one row for each busy minute of a
    URL, however busy it is. The split minimises the sum of ``penalty - c * ln(c / m)``
    over stretches with ``c`` requests in ``m`` minutes (the likelihood of Poisson
    counts, and a price for each change). Only minutes where requests begin or pause
    can start a stretch. From the end backwards, every start keeps the best next one;
    a next start is dropped once a later look shows that it can never win again, so
    the work for a URL grows with its minutes times those of its longest steady stretch.
    """

    def split(minutes: np.ndarray, counts: np.ndarray) -> list[tuple[int, int, int]]:
        """(first minute, minute after the last, requests) of each stretch."""
        starts = np.unique(np.concatenate([minutes, minutes + 1]))
        before = np.concatenate([[0], np.cumsum(counts)])[np.searchsorted(minutes, starts)]
        end = len(starts) - 1
        cost, pieces, following = np.zeros(end + 1), np.zeros(end + 1, int), np.zeros(end + 1, int)
        open_ = np.array([end])
        for i in range(end - 1, -1, -1):
            hits, length = before[open_] - before[i], starts[open_] - starts[i]
            rest = cost[open_] - hits * np.log(np.maximum(hits, 1) / length)
            near = np.flatnonzero(rest <= rest.min() + 1e-6)
            # Equally good: the fewest stretches, then the earliest start.
            best = near[np.lexsort((open_[near], pieces[open_[near]]))[0]]
            cost[i], pieces[i], following[i] = rest[best] + penalty, pieces[open_[best]] + 1, open_[best]
            open_ = np.append(open_[rest <= cost[i] + 1e-6], i)
        at = [0]
        while at[-1] < end:
            at.append(int(following[at[-1]]))
        return [(int(starts[a]), int(starts[b]), int(before[b] - before[a])) for a, b in zip(at, at[1:])]

    def levels(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("minute")
        rows = split(series["minute"].to_numpy(), series["hits"].to_numpy())
        return pd.DataFrame({"url": series["url"].iloc[0], "first": [a for a, _, _ in rows], "until": [b for _, b, _ in rows], "hits": [c for _, _, c in rows]})

    minutes = logs.groupBy("url", F.floor(F.unix_seconds("ts") / 60).alias("minute")).agg(F.count(F.lit(1)).alias("hits"))
    found = minutes.groupBy("url").applyInPandas(levels, "url string, first bigint, until bigint, hits bigint")
    return found.select("url", F.timestamp_seconds(F.col("first") * 60).alias("started"), F.timestamp_seconds(F.col("until") * 60).alias("ended"), "hits",
                        (F.col("hits") / (F.col("until") - F.col("first"))).alias("per_minute"))
