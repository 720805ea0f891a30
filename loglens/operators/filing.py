"""Cleaning of the download log into the typed log the reports read."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.functions.access_format import parse_utc

#: Layout of ``date`` and ``time`` joined by one space.
DATE_TIME_LAYOUT = "yyyy-MM-dd HH:mm:ss"

#: Columns that must be present (not null, not NaN, not empty text) for a row to be kept.
REQUIRED_TEXT = ("ip", "cik", "accession", "extension")
REQUIRED_NUMBERS = ("code", "size", "idx", "noRefer", "noAgent", "find", "crawler")

_EVENT_COLUMNS = ("ip", "ts", "cik", "accession", "extension", "code", "size", "idx",
                  "noRefer", "noAgent", "find", "crawler")


def event_time(date: Column, time: Column) -> Column:
    """``date`` and ``time`` read as one UTC time; null when either is null or invalid.

    The zone column is deliberately not applied: the log's times are already UTC.
    """
    return parse_utc(F.concat(date, F.lit(" "), time), DATE_TIME_LAYOUT)


def with_event_time(raw: DataFrame) -> DataFrame:
    """Replace ``date``, ``time``, ``zone`` and ``browser`` by one ``ts`` column; no row dropped."""
    return raw.select(*[event_time(F.col("date"), F.col("time")).alias("ts") if c == "ts" else F.col(c)
                        for c in _EVENT_COLUMNS])


def _fields_present() -> Column:
    checks = [F.col(c).isNotNull() & (F.col(c) != "") for c in REQUIRED_TEXT]
    checks += [F.col(c).isNotNull() & ~F.isnan(F.col(c)) for c in REQUIRED_NUMBERS]
    cond = checks[0]
    for c in checks[1:]:
        cond = cond & c
    return cond


def is_complete(ts: Column | None = None) -> Column:
    """True when every field a report may read is present: non-null, non-NaN, non-empty.

    Never null, so ``~is_complete()`` selects exactly the rows that are dropped.
    """
    ts = ts if ts is not None else F.col("ts")
    return F.coalesce(_fields_present() & ts.isNotNull(), F.lit(False))


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Keep rows of :func:`with_event_time` output whose fields are all present.

    Every column is checked, including ones no report reads; a null zone or
    browser never drops a row (they are gone by now). Repeats are all kept.

    The field checks are a plain filter, so their not-null parts reach the
    Parquet scan. The time check is made by a generator instead: a filter on
    ``ts`` would be pushed below the projection that parses it and parse every
    time twice.
    """
    present = df.where(_fields_present())
    row = F.struct(*[F.col(c) for c in df.columns])
    return present.select(F.inline(F.when(F.col("ts").isNotNull(), F.array(row))))


def _truncate(c: str, to: str) -> Column:
    return F.col(c).try_cast(to)


def clean_filing_log(raw: DataFrame) -> DataFrame:
    """The typed download log: event time, complete rows only, integer codes and flags.

    ``cik`` is read as a number and truncated (``'1007.0'`` and ``'1007'`` are
    1007); text that is not a number (``'x'``) gives a null filer and the row stays.
    ``bytes`` is a long, so sizes above 2**31 keep their value.
    """
    complete = drop_incomplete(with_event_time(raw))
    return complete.select(
        "ip",
        "ts",
        F.col("cik").try_cast("double").try_cast("int").alias("cik"),
        "accession",
        "extension",
        _truncate("code", "int").alias("status"),
        _truncate("size", "long").alias("bytes"),
        _truncate("idx", "int").alias("idx"),
        _truncate("noRefer", "int").alias("no_refer"),
        _truncate("noAgent", "int").alias("no_agent"),
        _truncate("find", "int").alias("find"),
        _truncate("crawler", "int").alias("crawler"),
    )


def filing_rejects(raw: DataFrame) -> DataFrame:
    """Rows of the raw log that :func:`clean_filing_log` drops, unchanged, repeats included."""
    return raw.where(~is_complete(event_time(F.col("date"), F.col("time"))))
