"""Sliding monitors and alerts on bursts built by the test."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from loglens.operators import alerts as al
from loglens.operators.cumulative import cumulative_visitor_traffic
from loglens.operators.ranking import top_k
from loglens.plans import access
from loglens.schemas import ACCESS_SCHEMA
from tests.rows import T0


def _rows(n, ip="203.0.113.1", url="/a", status=403, at=T0, agent="agent/1", bytes_=1000):
    return [(ip, "-", "-", at, f"GET {url} HTTP/1.1", status, bytes_, "-", agent) for _ in range(n)]


def _access(spark, rows):
    return spark.createDataFrame(rows, ACCESS_SCHEMA)


def test_bursts(spark):
    a = _rows(53, ip="203.0.113.1", url="/login", status=403)
    b = _rows(35, ip="203.0.113.2", url="/missing", status=404)
    only_a = _access(spark, a)
    assert [r.errors for r in al.dos_alerts(only_a).collect()] == [53] * 12
    assert [r.errors for r in al.brute_force_alerts(only_a).collect()] == [53] * 60
    assert access.not_found_monitor(only_a).count() == 0
    only_b = _access(spark, b)
    assert al.dos_alerts(only_b).count() == 0
    assert [r.errors for r in al.brute_force_alerts(only_b).collect()] == [35] * 60
    nf = access.not_found_monitor(only_b).collect()
    assert len(nf) == 30 and all((r.hits, r.visitors) == (35, 1) for r in nf)
    both = _access(spark, a + b)
    status = access.status_monitor(both).collect()
    assert len(status) == 30
    assert all((r.label, r.hits, r.visitors, r.tx_amount) == ("4xx Client error", 88, 2, 88000) for r in status)
    assert al.dos_alerts(both).count() == 12
    assert al.brute_force_alerts(both).count() == 120


def test_thresholds_are_strict(spark):
    assert al.dos_alerts(_access(spark, _rows(50))).count() == 0
    assert al.dos_alerts(_access(spark, _rows(51))).count() == 12
    assert al.brute_force_alerts(_access(spark, _rows(30))).count() == 0
    assert al.brute_force_alerts(_access(spark, _rows(31))).count() == 60


def test_only_errors_count(spark):
    rows = _rows(40, status=403) + _rows(40, status=101) + _rows(40, status=200)
    assert al.dos_alerts(_access(spark, rows)).count() == 0


def test_null_address_is_one_address(spark):
    rows = _rows(31, ip=None)
    alerts = al.brute_force_alerts(_access(spark, rows)).collect()
    assert len(alerts) == 60 and all(r.ip is None for r in alerts)
    assert al.ip_blacklist(al.brute_force_alerts(_access(spark, rows))).first().ip is None
    mon = access.ip_monitor(_access(spark, rows)).collect()
    assert len(mon) == 30 and all(r.label is None and r.visitors == 1 for r in mon)


def test_row_on_a_slide_boundary(spark):
    at = T0 + dt.timedelta(seconds=300)
    rows = access.status_monitor(_access(spark, _rows(1, at=at, status=200))).collect()
    starts = sorted(r.window_start for r in rows)
    assert starts[-1] == at and starts[0] == at - dt.timedelta(seconds=290)
    assert all(r.window_end > at for r in rows)


def test_cumulative_score_never_falls(spark):
    logs = _access(spark, _rows(16, status=403) + _rows(1, status=200, at=T0 + dt.timedelta(seconds=1500)))
    assert al.brute_force_alerts(logs).count() == 0
    rows = al.cumulative_error_alerts(logs).orderBy("window_end").collect()
    assert rows[0].window_end == T0 + dt.timedelta(seconds=610)
    assert rows[-1].window_end == T0 + dt.timedelta(seconds=1510)
    assert all(r.errors == 32 for r in rows)
    assert len(rows) == (1510 - 610) // 10 + 1


def test_cumulative_visitors_keep_idle_keys(spark):
    rows = _rows(1, status=200, agent="x") + _rows(1, status=200, agent="y", at=T0 + dt.timedelta(seconds=400))
    logs = _access(spark, rows)
    window_visitors = [r.visitors for r in access.url_monitor(logs).collect()]
    assert max(window_visitors) == 1
    cum = cumulative_visitor_traffic(logs, F.col("request")).orderBy("window_end").collect()
    assert cum[0].window_end == T0 + dt.timedelta(seconds=10)
    assert cum[-1].window_end == T0 + dt.timedelta(seconds=410) and cum[-1].visitors == 2
    idle = [r for r in cum if r.hits == 0]
    assert idle and all(r.avg_tx is None for r in idle)
    assert [r.visitors for r in cum] == sorted(r.visitors for r in cum)


def test_top_k_keeps_first_by_label_on_ties(spark):
    rows = [r for i in range(20) for r in _rows(1, url=f"/u{i:02d}", status=200)]
    top = top_k(access.url_monitor(_access(spark, rows)), 15)
    one = top.where(F.col("window_start") == T0).orderBy("rank").collect()
    assert [r.label for r in one] == [f"/u{i:02d}" for i in range(15)]
    assert [r.rank for r in one] == list(range(1, 16))


def test_ranking_expands_only_rows_that_can_be_ranked(spark):
    rows = [r for k in range(60) for r in _rows(1 + k % 3, ip=f"203.0.113.{k}", at=T0 + dt.timedelta(seconds=7 * (k % 5)))]
    every, few = access.ip_monitor(_access(spark, rows)), access.ip_monitor(_access(spark, rows), busiest=4)
    assert few.count() <= 4 * 30 * 4 < every.count() == 60 * 30
    assert sorted(map(tuple, top_k(few, 4).collect())) == sorted(map(tuple, top_k(every, 4).collect()))


def test_average_is_worked_out_before_idle_slides_are_filled_in(spark):
    plan = cumulative_visitor_traffic(_access(spark, _rows(3)), F.col("ip"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate explode(sequence(") < plan.index("AS avg_tx")


def test_cumulative_monitor_shuffles_three_times(spark):
    """The log by pane and by visitor, the panes to add their new visitors, and the panes by key."""
    traffic = cumulative_visitor_traffic(_access(spark, _rows(3)), F.col("ip"), visitor_cols=("agent",), until=F.lit(10**10))
    assert traffic._jdf.queryExecution().executedPlan().toString().count("Exchange") == 3
