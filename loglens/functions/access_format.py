"""The access-log line format and the expressions that take it apart.

A line is Apache "combined" format followed by one more quoted field::

    IP CLIENT USER [TIME] "REQUEST" STATUS BYTES "REFERER" "AGENT" "EXTRA"

separated by single spaces, and the whole line must match. The address is four
dot-separated groups of one to three digits, or absent (the line then starts with
a space). Quoted fields are the shortest text that lets the whole line match, so
they may hold spaces and even quotes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field patterns of one line, in line order (Java regular expressions).
IP = r"(\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3})?"
TOKEN = r"(\S+)"
TIME = r"\[(.+?)\]"
QUOTED = r'"(.*?)"'
STATUS = r"(\d{3})"

#: Output fields, one per capture group, in group order. EXTRA is matched but not kept.
FIELDS = ("ip", "client", "remote_user", "time", "request", "status", "bytes", "referer", "agent")

_BODY = " ".join([IP, TOKEN, TOKEN, TIME, QUOTED, STATUS, TOKEN, QUOTED, QUOTED])

#: The whole-line pattern: the nine kept fields and the required EXTRA field.
LINE_PATTERN = "^" + _BODY + r' "(?:.*?)"\z'

#: The same with EXTRA optional, which also accepts standard combined-format lines.
LENIENT_LINE_PATTERN = "^" + _BODY + r'(?: "(?:.*?)")?\z'

#: Fields after the address with the form each has, in line order.
LATER_FIELDS = (("client", TOKEN), ("user", TOKEN), ("time", TIME), ("request", QUOTED), ("status", STATUS), ("bytes", TOKEN),
                ("referer", QUOTED), ("agent", QUOTED), ("extra", QUOTED))

#: Month-name timestamp layout of TIME.
TIME_LAYOUT = "dd/MMM/yyyy:HH:mm:ss"

#: A time-zone offset as written after TIME: a sign and four digits.
OFFSET_PATTERN = r"^[+-][0-9]{4}$"

# No field can hold a line feed (no part of the pattern matches one), so it can
# join the captured groups into one string. ``regexp_replace`` of the anchored
# pattern then yields every field from a single regex evaluation per line, and a
# line was matched exactly when the replacement changed it.
_JOINED_GROUPS = "\n".join(f"${i}" for i in range(1, len(FIELDS) + 1))


def joined_groups(line: Column, pattern: str = LINE_PATTERN) -> Column:
    """The captured fields joined by line feeds; the line itself, unchanged, when it does not match."""
    return F.regexp_replace(line, F.lit(pattern), F.lit(_JOINED_GROUPS))


def fields_of(line: Column, joined: Column) -> Column:
    """An array of the nine captured fields from :func:`joined_groups`, or null when unmatched."""
    return F.when(joined != line, F.split(joined, "\n", -1))


def reject_cause(line: Column) -> Column:
    """Where a rejected line leaves the form: the first field that no beginning of the line gets through.

    ``empty`` and ``ip`` come first; ``end`` means that more text follows the last field,
    and ``date`` that only the time is no valid one.
    """
    cause = F.when(F.coalesce(line, F.lit("")) == "", "empty").when(~line.rlike(f"^{IP} "), "ip")
    form = f"^{IP}"
    for name, field in LATER_FIELDS:
        form += f" {field}"
        cause = cause.when(~line.rlike(form), name)
    return cause.when(line.rlike(LINE_PATTERN), "date").otherwise("end")


def split_fields(line: Column, pattern: str = LINE_PATTERN) -> Column:
    """An array of the nine captured fields, or null when the line does not match."""
    return fields_of(line, joined_groups(line, pattern))


def parse_utc(text: Column, layout: str) -> Column:
    """Read ``text`` with ``layout`` as a UTC time, whatever the session zone; null if invalid."""
    return F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit(layout + " Z"))


def time_ignoring_offset(time_text: Column) -> Column:
    """TIME up to its first space read as UTC; anything after the space is ignored."""
    return parse_utc(F.substring_index(time_text, " ", 1), TIME_LAYOUT)


def time_applying_offset(time_text: Column) -> Column:
    """TIME read as local time minus the offset written after it, or as UTC without one.

    Null (the line is dropped) when the text after the first space is not a sign
    and four digits.
    """
    local = time_ignoring_offset(time_text)
    has_offset = F.instr(time_text, " ") > 0
    offset = F.substr(time_text, F.instr(time_text, " ") + 1)
    sign = F.when(F.substring(offset, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    seconds = sign * (
        F.substring(offset, 2, 2).cast("int") * 3600 + F.substring(offset, 4, 2).cast("int") * 60
    )
    shifted = F.timestamp_seconds(F.unix_seconds(local) - seconds)
    return (
        F.when(~has_offset, local)
        .when(offset.rlike(OFFSET_PATTERN), shifted)
    )


def bytes_or_zero(text: Column) -> Column:
    """BYTES as a long when it is an integer, else 0 (``-``, ``12.5``)."""
    return F.coalesce(F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("long")), F.lit(0).cast("long"))


def request_part(request: Column, index: int) -> Column:
    """Method (0), URL (1) or protocol (2) of a three-part request ``METHOD URL PROTOCOL``, else null.

    Trailing spaces are removed first; the request is then split at single
    spaces, so doubled spaces or a URL holding a space give more than three parts.
    """
    parts = F.split(F.rtrim(request), " ", -1)
    return F.when(F.size(parts) == 3, F.get(parts, index))


def request_url(request: Column) -> Column:
    """The URL of a three-part request, else null."""
    return request_part(request, 1)
