"""Builders of small input tables for unit tests.

Every address, time, filing id and log line here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from loglens.schemas import FEED_SCHEMA, FILING_RAW_SCHEMA

# A typical download-log row; tests override single fields.
FILING_SAMPLE = {
    "ip": "10.0.7.abc", "date": "2024-01-01", "time": "00:00:00", "zone": "0.0", "cik": "1007.0",
    "accession": "0000000000-24-000002", "extension": ".txt", "code": 200.0, "size": 163.0, "idx": 0.0,
    "noRefer": 0.0, "noAgent": 0.0, "find": 7.0, "crawler": 0.0, "browser": None,
}


def filing_rows(spark, *overrides: dict):
    """A raw download log with one row per override of :data:`FILING_SAMPLE`."""
    rows = [tuple({**FILING_SAMPLE, **o}[f.name] for f in FILING_RAW_SCHEMA) for o in overrides]
    return spark.createDataFrame(rows, FILING_RAW_SCHEMA)


T0 = dt.datetime(2024, 1, 1)


def access_line(ip="10.0.0.7", when=T0, request="GET /p/4 HTTP/1.1", status=200, size="163",
                agent="agent/2", offset: str | None = "+0000", extra: str | None = "-") -> str:
    """One access-log line in the combined format with the trailing extra field."""
    stamp = when.strftime("%d/%b/%Y:%H:%M:%S") + (f" {offset}" if offset else "")
    line = f'{ip} - - [{stamp}] "{request}" {status} {size} "-" "{agent}"'
    return line + (f' "{extra}"' if extra is not None else "")


def lines_df(spark, lines):
    return spark.createDataFrame([(v,) for v in lines], "value string")


def feed_rows(spark, lines, start_offset: int = 0, arrival=None):
    """Topic records holding ``lines``, with increasing offsets and arrival times."""
    base = arrival or T0
    rows = [
        (start_offset + i, 0, base + dt.timedelta(seconds=i), "web-access", "edge-01", v)
        for i, v in enumerate(lines)
    ]
    return spark.createDataFrame(rows, FEED_SCHEMA)
