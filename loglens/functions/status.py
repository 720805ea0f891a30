"""Status-code classes.

Four labelling schemes exist because the reports, the site totals, the live
monitors and the text-volume job each spell their classes differently and put
odd codes (0, 1xx, 600 and above) in different places. Labels must be kept
exactly as written here.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Labels of the batch reports (numeric ranges; every other code is a server error).
REPORT_SUCCESS = "2xx Success"
REPORT_REDIRECT = "3xx Redirection"
REPORT_CLIENT = "4xx Client Errors"
REPORT_SERVER = "5xx Server Errors"

# The site-totals scheme adds a class for exactly 404.
GENERAL_NOT_FOUND = "404 Not Found"

# Labels of the live monitors.
MONITOR_SUCCESS = "2xx Success"
MONITOR_REDIRECT = "3xx Redirection"
MONITOR_CLIENT = "4xx Client error"
MONITOR_SERVER = "5xx Server error"

# Labels of the text-volume report, chosen by the first character of the code text.
VOLUME_LABELS = {
    "2": "2xx Success",
    "3": "3xx Redirection",
    "4": "4xx Client errors",
    "5": "5xx Server errors",
}

SCHEMES = ("report", "general", "monitor", "volume")


def _by_range(status: Column, success: str, redirect: str, client: str, server: str) -> Column:
    return (
        F.when(status.between(200, 299), F.lit(success))
        .when(status.between(300, 399), F.lit(redirect))
        .when(status.between(400, 499), F.lit(client))
        .otherwise(F.lit(server))
    )


def report_class(status: Column) -> Column:
    """Class used by the batch reports: 2xx, 3xx, 4xx by range, all else a server error."""
    return _by_range(status, REPORT_SUCCESS, REPORT_REDIRECT, REPORT_CLIENT, REPORT_SERVER)


def general_class(status: Column) -> Column:
    """Class used by the site totals: as :func:`report_class`, with 404 on its own."""
    return F.when(status == 404, F.lit(GENERAL_NOT_FOUND)).otherwise(report_class(status))


def report_code(status: Column) -> Column:
    """The first status of the :func:`report_class`: a number to group by, smaller than the label."""
    return F.when(status.between(200, 499), status - status % 100).otherwise(500)


def general_code(status: Column) -> Column:
    """As :func:`report_code` for :func:`general_class`."""
    return F.when(status == 404, 404).otherwise(report_code(status))


def monitor_class(status: Column) -> Column:
    """Class used by the live monitors (0, 1xx and 600+ count as server errors)."""
    return _by_range(status, MONITOR_SUCCESS, MONITOR_REDIRECT, MONITOR_CLIENT, MONITOR_SERVER)


def volume_class(code_text: Column) -> Column:
    """Class used by the text-volume report: by the code text's first character, else null."""
    first = F.substring(code_text, 1, 1)
    expr = F.lit(None).cast("string")
    for char, label in reversed(list(VOLUME_LABELS.items())):
        expr = F.when(first == F.lit(char), F.lit(label)).otherwise(expr)
    return expr


def status_class(status: Column, scheme: str) -> Column:
    """The class of an integer status under one of :data:`SCHEMES`."""
    if scheme == "report":
        return report_class(status)
    if scheme == "general":
        return general_class(status)
    if scheme == "monitor":
        return monitor_class(status)
    if scheme == "volume":
        return volume_class(status.cast("string"))
    raise ValueError(f"unknown status scheme {scheme!r}; expected one of {SCHEMES}")


def is_error(status: Column) -> Column:
    """Client or server error: 400-599. 1xx, 0 and 600+ are not errors."""
    return status.between(400, 599)
