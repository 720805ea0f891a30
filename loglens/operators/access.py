"""Parsing of access-log lines into typed records, and row filters over them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.functions import access_format as fmt
from loglens.functions.status import is_error

ACCESS_COLUMNS = ("ip", "client", "remote_user", "ts", "request", "status", "bytes", "referer", "agent")


def _parsed_columns(fields: Column, apply_offset: bool) -> list[Column]:
    def field(name: str) -> Column:
        return F.get(fields, fmt.FIELDS.index(name))

    time_text = field("time")
    ts = fmt.time_applying_offset(time_text) if apply_offset else fmt.time_ignoring_offset(time_text)
    return [
        F.nullif(field("ip"), F.lit("")).alias("ip"),
        field("client").alias("client"),
        field("remote_user").alias("remote_user"),
        ts.alias("ts"),
        field("request").alias("request"),
        field("status").cast("int").alias("status"),
        fmt.bytes_or_zero(field("bytes")).alias("bytes"),
        field("referer").alias("referer"),
        field("agent").alias("agent"),
    ]


def parse_access_logs(
    lines: DataFrame,
    strict: bool = True,
    apply_offset: bool = False,
    value_col: str = "value",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Typed access-log records from a batch or streaming DataFrame of raw lines.

    Lines that do not match the whole pattern, and lines whose time is invalid
    (day 32, unknown month), are dropped. ``strict=False`` also accepts lines
    without the trailing EXTRA field. The written offset is ignored unless
    ``apply_offset``; then ``ts`` is true UTC and a malformed offset drops the line.
    Columns named in ``keep`` (for example the arrival time) are carried along.
    """
    pattern = fmt.LINE_PATTERN if strict else fmt.LENIENT_LINE_PATTERN
    # The pattern is evaluated once per line. Unmatched lines are dropped by a
    # generator (an empty array) rather than a filter: a filter would be pushed
    # below the projection and evaluate the pattern again.
    joined = lines.select(*keep, F.col(value_col).alias("_v"), fmt.joined_groups(F.col(value_col), pattern).alias("_j"))
    fields = joined.select(*keep, fmt.fields_of(F.col("_v"), F.col("_j")).alias("_f"))
    record = F.struct(*_parsed_columns(F.col("_f"), apply_offset))
    parsed = fields.select(*keep, F.inline(F.when(F.col("_f").isNotNull(), F.array(record))))
    return parsed.where(F.col("ts").isNotNull())


def access_rejects(messages: DataFrame, value_col: str = "value", keep: Sequence[str] = ("partition", "offset")) -> DataFrame:
    """Messages whose line :func:`parse_access_logs` drops (null, unmatched or bad time).

    As in the parser, the pattern is evaluated once per message and the rows
    are selected by a generator, which the pattern cannot be pushed through.
    """
    joined = messages.select(*keep, F.col(value_col).alias("_v"), fmt.joined_groups(F.col(value_col)).alias("_j"))
    fields = joined.select(*keep, "_v", fmt.fields_of(F.col("_v"), F.col("_j")).alias("_f"))
    ts = fmt.time_ignoring_offset(F.get(F.col("_f"), fmt.FIELDS.index("time")))
    row = F.struct(*[F.col(c) for c in keep], F.col("_v").alias(value_col))
    return fields.select(F.inline(F.when(F.coalesce(ts.isNull(), F.lit(True)), F.array(row))))


def reject_causes(messages: DataFrame) -> DataFrame:
    """Rejected messages counted by their key and :func:`~loglens.functions.access_format.reject_cause`."""
    rejects = access_rejects(messages, keep=("key", "kafka_ts"))
    return rejects.groupBy("key", fmt.reject_cause(F.col("value")).alias("cause")).agg(
        F.count(F.lit(1)).alias("messages"), F.min("kafka_ts").alias("first_seen"), F.max("kafka_ts").alias("last_seen"))


def still_advancing(condition: Column, time_col: str = "ts") -> Column:
    """``condition`` as a filter that a stream applies after its watermark.

    A filter that does not name the event-time column is pushed below the watermark,
    and the rows it removes no longer advance event time.
    """
    return F.when(F.col(time_col).isNotNull(), condition)


def with_request_url(access: DataFrame) -> DataFrame:
    """Add ``url``, keeping only records whose request is exactly METHOD URL PROTOCOL."""
    return access.withColumn("url", fmt.request_url(F.col("request"))).where(still_advancing(F.col("url").isNotNull()))


def not_found(logs: DataFrame) -> DataFrame:
    """Rows answered 404."""
    return logs.where(F.col("status") == 404)


def errors_only(logs: DataFrame) -> DataFrame:
    """Rows answered with a client or server error (400-599)."""
    return logs.where(is_error(F.col("status")))
