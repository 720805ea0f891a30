"""Attack incidents from made-up log rows."""

from __future__ import annotations

import datetime as dt

from loglens.operators.alerts import attack_incidents


def test_runs_of_alerts_become_incidents(spark):
    start = dt.datetime(2025, 1, 1)
    rows = [(ip, start + dt.timedelta(seconds=s), status) for ip, s, status, n in [
        (None, 0, 404, 31), (None, 599, 200, 1), (None, 600, 200, 1), ("b", 5, 301, 2), (None, 5000, 500, 31), ("b", 9000, 404, 60)] for _ in range(n)]
    got = attack_incidents(spark.createDataFrame(rows, "ip string, ts timestamp, status int")).collect()
    found = {(r.message[:3], r.ip, int((r.started - start).total_seconds()), int((r.ended - start).total_seconds()), *r[4:]) for r in got}
    assert found == {("Bru", None, -590, 600, 60, 31, 31, 1), ("Bru", None, 4410, 5600, 60, 31, 31, 0), ("Bru", "b", 8410, 9600, 60, 60, 60, 0),
                     ("Dos", None, 8945, 9060, 12, 60, 60, 0)}
