"""Parsing of access-log lines, on hand-built lines.

The lines are made up for the tests; many are deliberately malformed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from loglens.functions.status import monitor_class
from loglens.operators.access import access_rejects, parse_access_logs, with_request_url
from tests.rows import T0, access_line, feed_rows, lines_df


def _parse(spark, lines, **kw):
    return parse_access_logs(lines_df(spark, lines), **kw).collect()


def test_offset_is_ignored_unless_applied(spark):
    with_off = access_line(offset="+0100")
    without = access_line(offset=None)
    a, b = _parse(spark, [with_off, without])
    assert a.ts == b.ts == T0
    shifted = _parse(spark, [with_off, without], apply_offset=True)
    assert sorted(r.ts for r in shifted) == [T0 - dt.timedelta(hours=1), T0]
    west = _parse(spark, [access_line(offset="-0500")], apply_offset=True)[0]
    assert west.ts == T0 + dt.timedelta(hours=5)
    assert _parse(spark, [access_line(offset="+01")], apply_offset=True) == []
    assert len(_parse(spark, [access_line(offset="+01")])) == 1


def test_invalid_times_are_dropped_without_error(spark):
    bad_day = access_line().replace("[01/Jan/2024", "[32/Jan/2024")
    nonsense = '10.0.0.7 - - [nonsense] "GET / HTTP/1.1" 200 5 "-" "a" "-"'
    assert _parse(spark, [bad_day, nonsense]) == []


def test_bytes_default_to_zero(spark):
    rows = _parse(spark, [access_line(size="-", status=304), access_line(size="12.5"), access_line(size="77")])
    assert sorted(r.bytes for r in rows) == [0, 0, 77]


def test_extra_field_is_required_unless_lenient(spark):
    line = access_line(extra=None)
    assert _parse(spark, [line]) == []
    assert len(_parse(spark, [line], strict=False)) == 1
    strict = _parse(spark, [access_line(extra='x" "y')])
    lenient = _parse(spark, [access_line(extra='x" "y')], strict=False)
    assert strict == lenient and len(strict) == 1


def test_addresses(spark):
    lines = [
        access_line(ip="2001:db8::1"),
        access_line(ip="host.example.com"),
        access_line(ip="999.1.1.1"),
        access_line(ip=""),
        "",
        access_line() + " trailing",
    ]
    rows = _parse(spark, lines)
    assert sorted((r.ip or "") for r in rows) == ["", "999.1.1.1"]
    assert any(r.ip is None for r in rows)


def test_quoted_fields_may_hold_spaces_and_quotes(spark):
    r = _parse(spark, [access_line(request="GET /a b HTTP/1.1", agent='Mozilla/5.0 (X11; "q")')])[0]
    assert r.request == "GET /a b HTTP/1.1" and r.agent == 'Mozilla/5.0 (X11; "q")'


def test_request_url(spark):
    lines = [access_line(request="-"), access_line(request="GET /a b HTTP/1.1"),
             access_line(request="GET /a?x=1 HTTP/1.1 "), access_line(request="GET  /a HTTP/1.1")]
    urls = [r.url for r in with_request_url(parse_access_logs(lines_df(spark, lines))).collect()]
    assert urls == ["/a?x=1"]


def test_status_101_is_a_server_error_class(spark):
    df = parse_access_logs(lines_df(spark, [access_line(status=101)]))
    assert df.select(monitor_class(F.col("status"))).first()[0] == "5xx Server error"


def test_rejects_and_records_account_for_every_message(spark):
    lines = [access_line(), access_line(extra=None), None, "", access_line().replace("01/Jan", "32/Jan"), access_line()]
    feed = feed_rows(spark, lines)
    rejects = access_rejects(feed).collect()
    assert sorted(r.offset for r in rejects) == [1, 2, 3, 4]
    parsed = parse_access_logs(feed.select("value")).count()
    assert parsed + len(rejects) == len(lines)
