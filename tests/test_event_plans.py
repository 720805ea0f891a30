"""The change-event plans of batch windows equal windowing every row directly.

Inputs are random but seeded, with gaps placed around the window size so that
visitor stretches merge and split at their boundaries. The rows are made up for
the tests.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from loglens.operators import alerts as al
from loglens.operators.cumulative import cumulative_visitor_traffic
from loglens.operators.windows import _sliding_by_events, _sliding_directly
from loglens.operators.summary import summary_rows
from loglens.operators.traffic import traffic_by
from loglens.schemas import ACCESS_SCHEMA
from tests.rows import T0

GAPS = [0, 1, 9, 10, 11, 289, 290, 291, 299, 300, 301, 309, 310, 311, 599, 600, 601, 1000]


def _random_logs(spark, seed: int, n: int = 400):
    rng = random.Random(seed)
    rows, clock = [], 0
    for _ in range(n):
        clock += rng.choice(GAPS) if rng.random() < 0.3 else rng.randint(0, 5)
        ip = rng.choice(["10.0.0.1", "10.0.0.2", None, "10.0.0.3"])
        status = rng.choice([200, 200, 404, 403, 500, 101])
        rows.append((ip, "-", "-", T0 + dt.timedelta(seconds=clock), f"GET /p/{rng.randint(0, 3)} HTTP/1.1",
                     status, rng.randint(0, 5000), "-", rng.choice(["a", "b"])))
    return spark.createDataFrame(rows, ACCESS_SCHEMA)


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("key,visitors", [("request", ("ip", "agent")), ("ip", ("agent",))])
def test_sliding_events_equal_direct_windows(spark, seed, key, visitors):
    logs = _random_logs(spark, seed)
    events = _sliding_by_events(logs, F.col(key), visitors, 300, 10, "ts", "bytes", ())
    direct = _sliding_directly(logs, F.col(key), visitors, 300, 10, "ts", None, "bytes", ())
    assert events.count() == direct.count()
    assert events.exceptAll(direct).count() == 0


@pytest.mark.parametrize("seed", [4, 5])
def test_brute_force_events_equal_direct_windows(spark, seed):
    logs = _random_logs(spark, seed, 600)
    for threshold in (0, 2, 5):
        events = al._errors_over_threshold(logs, threshold, 600, 10, "ts")
        direct = al.windowed_errors(logs, 600, 10, by_ip=True).where(F.col("errors") > threshold)
        assert events.count() == direct.count() > 0
        assert events.exceptAll(direct).count() == 0


def _brute_cumulative(rows, size=300, slide=10, key=4, keep=lambda row: True):
    """Per label (column ``key``) and slide, straight from the definition, in plain Python."""
    def secs(ts):
        return int((ts - dt.datetime(1970, 1, 1)).total_seconds())

    def first_slide_after(s):
        return (s // slide + 1) * slide

    until = first_slide_after(max(secs(r[3]) for r in rows))
    rows = [r for r in rows if keep(r)]
    out = set()
    for label in {r[key] for r in rows}:
        mine = [r for r in rows if r[key] == label]
        start = first_slide_after(min(secs(r[3]) for r in mine))
        for t in range(start, until + 1, slide):
            inside = [r for r in mine if t - size <= secs(r[3]) < t]
            hits, tx = len(inside), sum(r[6] for r in inside)
            visitors = len({(r[0], r[8]) for r in mine if secs(r[3]) < t})
            avg = None if hits == 0 else ((200 * tx + hits) // (2 * hits)) / 100
            out.add((t, label, hits, tx, avg, visitors))
    return out


def _cumulative(logs, key, **options):
    return sorted((
        (int((r.window_end - dt.datetime(1970, 1, 1)).total_seconds()), r.label, r.hits, r.tx_amount, r.avg_tx, r.visitors)
        for r in cumulative_visitor_traffic(logs, F.col(key), **options).collect()
    ), key=str)


@pytest.mark.parametrize("seed", [6, 7])
def test_cumulative_visitors_equal_brute_force(spark, seed):
    logs = _random_logs(spark, seed, 120)
    assert _cumulative(logs, "request") == sorted(_brute_cumulative([tuple(r) for r in logs.collect()]), key=str)


def test_cumulative_visitors_with_nulls_repeats_and_rows_not_counted(spark):
    logs = _random_logs(spark, 8, 120)
    logs = logs.union(logs.where("status = 404")).withColumn("agent", F.when(F.col("agent") == "a", "a"))
    got = _cumulative(logs, "ip", keep=F.when(F.col("status") != 500, F.col("status") >= 400))
    assert got == sorted(_brute_cumulative([tuple(r) for r in logs.collect()], key=0, keep=lambda r: r[5] in (403, 404)), key=str)
    assert _cumulative(logs, "ip", keep=F.lit(False)) == _cumulative(logs.limit(0), "ip") == []


#: Sizes that no server sends, made up for the test: one fits a long, two of the other do not.
ABSURD = [("/one", 999_999_999_999_999_999), ("/two", 9 * 10**18), ("/two", 9 * 10**18)]


def test_absurd_sizes_do_not_stop_reports_or_monitors(spark):
    rows = [("10.0.0.1", "-", "-", T0, url, 200, size, "-", "a") for url, size in ABSURD]
    # Long after the overflow the running sums are right again.
    rows.append(("10.0.0.1", "-", "-", T0 + dt.timedelta(hours=1), "/two", 200, 5, "-", "a"))
    logs = spark.createDataFrame(rows, ACCESS_SCHEMA)
    for plan in (_sliding_by_events, lambda *a: _sliding_directly(*a[:6], None, *a[6:])):
        got = {tuple(r) for r in plan(logs, F.col("request"), ("ip", "agent"), 300, 10, "ts", "bytes", ()).select(
            "label", "hits", "tx_amount", "avg_tx").distinct().collect()}
        assert got == {("/one", 1, 999_999_999_999_999_999, 1e18), ("/two", 2, None, None), ("/two", 1, 5, 5.0)}
    report = traffic_by(logs, ["request"], ("ip", "agent"))
    assert {r.request: r.tx_amount for r in report.collect()} == {"/one": 999_999_999_999_999_999, "/two": None}
    total = summary_rows(report.withColumnRenamed("request", "label"))
    assert [r.tx_amount for r in total.orderBy("_pos").collect()] == [999_999_999_999_999_999, 999_999_999_999_999_999, None]
