"""Loose ingest of download-log files read as plain text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Output columns: fields 1-6, 8 and 9 of a line.
LINE_COLUMNS = ("ip", "date", "time", "zone", "cik", "accession", "code", "size")


def ingest_filing_lines(lines: DataFrame, collapse_empty: bool = False, value_col: str = "value") -> DataFrame:
    """Comma fields of each text line, by position.

    Quotes mean nothing. Header lines (first field starting with ``ip``), blank
    lines, lines with fewer than nine fields and lines whose ninth field is not a
    decimal number (``NaN`` is; empty text and ``-`` are not) are dropped. Dates
    are not checked. With ``collapse_empty`` empty fields are removed before
    positions are counted, so later fields shift left (an empty size is then
    read from the index flag), as a tokeniser that skips empty tokens does.
    """
    fields = F.split(F.col(value_col), ",", -1)
    if collapse_empty:
        fields = F.filter(fields, lambda f: f != "")
    parsed = lines.select(fields.alias("f"))
    size = F.get(F.col("f"), 8).try_cast("double")
    keep = (
        (F.size("f") >= 9)
        & ~F.get(F.col("f"), 0).startswith("ip")
        & size.isNotNull()
    )
    positions = (0, 1, 2, 3, 4, 5, 7)
    return parsed.where(keep).select(
        *[F.get(F.col("f"), p).alias(name) for p, name in zip(positions, LINE_COLUMNS)],
        size.alias("size"),
    )
