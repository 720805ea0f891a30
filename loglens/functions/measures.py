"""Measures shared by every report and monitor."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Bytes in one MiB.
MIB = 1048576


def avg_half_up(total: Column, count: Column) -> Column:
    """``total / count`` rounded half away from zero to two decimals; null when count is 0.

    Worked in exact integer arithmetic: the whole part, plus the rest in hundredths
    rounded half up. So 201 bytes over 200 hits gives 1.01 where a double division
    (1.00499...) would round down. The two are joined as a decimal, so any total a long
    can hold has an average (as long as count stays below about 4.6e16); the result is
    the double nearest to it.
    """
    t, n = total.cast("long"), F.greatest(count.cast("long"), F.lit(1).cast("long"))
    rest = t % n
    hundredths = F.signum(rest).cast("long") * F.call_function("div", F.abs(rest) * 200 + n, n * 2)
    whole = F.call_function("div", t, n).cast("decimal(19,0)")
    return F.when(count > 0, (whole + hundredths.cast("decimal(3,0)") * F.lit(Decimal("0.01"))).cast("double"))


def exact_sum(column: str | Column) -> Column:
    """Sum of whole numbers as a decimal, which no number of rows overflows; see :func:`as_bigint`."""
    return F.sum((F.col(column) if isinstance(column, str) else column).cast("decimal(28,0)"))


def half_sums(column: str) -> tuple[Column, Column]:
    """Sums of the upper and lower 32 bits of whole numbers; see :func:`joined_halves`.

    As exact as :func:`exact_sum` for groups of up to 2**31 rows, in half the memory and with less to shuffle.
    """
    number = F.col(column).cast("long")
    return F.sum(F.shiftright(number, 32)), F.sum(number.bitwiseAND(F.lit(2**32 - 1)))


def joined_halves(upper: str, lower: str) -> Column:
    """The decimal total of two :func:`half_sums`."""
    return F.col(upper).cast("decimal(19,0)") * F.lit(Decimal(2**32)) + F.col(lower).cast("decimal(19,0)")


def as_bigint(total: Column) -> Column:
    """A decimal total as a bigint; null where it does not fit one (absurd sizes in the log)."""
    return total.try_cast("bigint")


def mib_rounded(total_bytes: Column) -> Column:
    """Bytes as MiB, rounded half-even to two decimals (NaN stays NaN)."""
    return F.bround(total_bytes / F.lit(float(MIB)), 2)


def mib_per_hit(total_bytes: Column, hits: Column) -> Column:
    """Unrounded MiB total divided by hits, rounded half-even to two decimals."""
    return F.bround(total_bytes / F.lit(float(MIB)) / hits, 2)


def document_label(cik: Column, accession: Column, extension: Column) -> Column:
    """``cik/accession/extension``; null when any part is null (a non-numeric filer id)."""
    return F.concat(cik.cast("string"), F.lit("/"), accession, F.lit("/"), extension)


def decimal_text(value: Column) -> Column:
    """A number as ``###.##`` text: half-even to two decimals, no grouping, no trailing zeros.

    NaN is written as the replacement character U+FFFD, as Java's decimal
    formatter historically printed it.
    """
    return F.when(F.isnan(value), F.lit("\ufffd")).otherwise(F.call_function("format_number", value, F.lit("###.##")))
