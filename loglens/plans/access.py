"""Monitors and alerts over the access log.

The monitors give, per 5-minute window sliding by 10 seconds, hits, bytes,
bytes per hit and distinct visitors (address and agent pairs) by status class,
URL, address or missing URL. The alerts flag site-wide error floods and
per-address brute force. All of them take a parsed batch or stream (a stream
must carry a watermark on ``ts``); the ``*_ranked`` and ``top_*`` forms rank
rows within each window and need a batch (``foreachBatch`` on a stream).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.status import monitor_class
from loglens.operators import alerts as al
from loglens.operators.access import access_rejects, errors_only, parse_access_logs, reject_causes, with_request_url
from loglens.operators.cumulative import cumulative_visitor_traffic
from loglens.operators.levels import load_levels
from loglens.operators.moves import page_importance as importance_of_pages
from loglens.operators.moves import page_moves
from loglens.operators.ranking import rank_by_hits, top_k
from loglens.operators.visits import visits
from loglens.functions.access_format import request_url as fmt_url
from loglens.operators.windows import sliding_traffic, sliding_traffic_approx
from loglens.sources.access import message_lines
from loglens.sources.tables import ACCESS_FEED, read_table

#: Monitor names, in the order a monitor job starts them.
COMMON_MONITORS = ("status", "url", "ip", "not_found")


def _is_404():
    return F.col("status") == 404


def status_monitor(access: DataFrame, time_col: str = "ts") -> DataFrame:
    """Per window and monitor status class."""
    return sliding_traffic(access, monitor_class(F.col("status")), time_col=time_col)


def url_monitor(access: DataFrame, busiest: int | None = None) -> DataFrame:
    """Per window and URL, over records with a three-part request."""
    return sliding_traffic(with_request_url(access), F.col("url"), busiest=busiest)


def ip_monitor(access: DataFrame, busiest: int | None = None) -> DataFrame:
    """Per window and address (null address one group); visitors are distinct agents."""
    return sliding_traffic(access, F.col("ip"), visitor_cols=("agent",), busiest=busiest)


def not_found_monitor(access: DataFrame, busiest: int | None = None) -> DataFrame:
    """Per window and URL, 404 responses only; on a stream all rows still advance time."""
    return sliding_traffic(with_request_url(access), F.col("url"), keep=_is_404(), busiest=busiest)


def monitor(access: DataFrame, name: str) -> DataFrame:
    """The monitor called ``name`` (one of :data:`COMMON_MONITORS`)."""
    builders = {"status": status_monitor, "url": url_monitor, "ip": ip_monitor, "not_found": not_found_monitor}
    if name not in builders:
        raise ValueError(f"unknown monitor {name!r}; expected one of {', '.join(COMMON_MONITORS)}")
    return builders[name](access)


def common_monitors(access: DataFrame) -> DataFrame:
    """The four monitors' rows in one table, tagged by ``monitor``, from one pass over the log.

    Each record is given the (monitor, label) keys it counts under: its status
    class, its address, and its URL when it has one (also under the missing-URL
    monitor when answered 404). The address monitor's visitors (distinct agents
    per address) equal distinct (address, agent) pairs within one address, so
    all four share one visitor identity and one sliding aggregation. On a
    stream use :func:`monitor` per monitor, so each has its own output.
    """
    url = fmt_url(F.col("request"))
    tagged = F.filter(
        F.array(
            F.struct(F.lit("status").alias("monitor"), monitor_class(F.col("status")).alias("label")),
            F.when(url.isNotNull(), F.struct(F.lit("url").alias("monitor"), url.alias("label"))),
            F.struct(F.lit("ip").alias("monitor"), F.col("ip").alias("label")),
            F.when(url.isNotNull() & _is_404(), F.struct(F.lit("not_found").alias("monitor"), url.alias("label"))),
        ),
        lambda k: k.isNotNull(),
    )
    keyed = access.select("ts", "ip", "agent", "bytes", F.explode(tagged).alias("_k")).select(
        "ts", "ip", "agent", "bytes", F.col("_k.monitor").alias("monitor"), F.col("_k.label").alias("_label")
    )
    return sliding_traffic(keyed, F.col("_label"), extra_keys=("monitor",))


# Entry points over a data folder ------------------------------------------------


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ACCESS_FEED)


def _access(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = (), **kwargs) -> DataFrame:
    feed = _feed(spark, data_dir)
    lines = feed.select(*keep, "value") if keep else message_lines(feed)
    return parse_access_logs(lines, keep=keep, **kwargs)


def access_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed records of every topic message whose line matches the format."""
    return _access(spark, data_dir)


def access_parse_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`access_parse`, also accepting lines without the trailing extra field."""
    return _access(spark, data_dir, strict=False)


def access_parse_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`access_parse`, with the written zone offset applied (true UTC)."""
    return _access(spark, data_dir, apply_offset=True)


def access_parse_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition, offset and value of every message the parser rejects."""
    return access_rejects(_feed(spark, data_dir))


def access_reject_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why lines are rejected, by the server that sent them."""
    return reject_causes(_feed(spark, data_dir))


def access_request_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed records with a three-part request, plus their URL."""
    return with_request_url(_access(spark, data_dir))


def monitor_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sliding status-class monitor."""
    return status_monitor(_access(spark, data_dir))


def monitor_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sliding URL monitor."""
    return url_monitor(_access(spark, data_dir))


def monitor_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sliding address monitor."""
    return ip_monitor(_access(spark, data_dir))


def monitor_not_found(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sliding missing-page monitor."""
    return not_found_monitor(_access(spark, data_dir))


def monitor_status_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """The status monitor with each window's rows ranked busiest first."""
    return rank_by_hits(status_monitor(_access(spark, data_dir)))


def top_urls_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 busiest URLs of every window."""
    return top_k(url_monitor(_access(spark, data_dir), busiest=15), 15)


def top_ips_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 busiest addresses of every window."""
    return top_k(ip_monitor(_access(spark, data_dir), busiest=15), 15)


def top_not_found_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 most requested missing URLs of every window."""
    return top_k(not_found_monitor(_access(spark, data_dir), busiest=15), 15)


def monitor_status_arrival_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """The status monitor windowed by message arrival time instead of the logged time."""
    access = _access(spark, data_dir, keep=("kafka_ts",))
    return status_monitor(access, time_col="kafka_ts")


def monitor_url_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """URL monitor with estimated visitors."""
    return sliding_traffic_approx(with_request_url(_access(spark, data_dir)), F.col("url"))


def monitor_ip_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Address monitor with the number of agents estimated."""
    return sliding_traffic_approx(_access(spark, data_dir), F.col("ip"), visitor_cols=("agent",))


def monitor_job_common(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four monitors over the whole topic, tagged by monitor."""
    return common_monitors(_access(spark, data_dir))


def alert_dos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windows of 60 s (sliding by 5 s) with more than 50 errors site-wide."""
    return al.dos_alerts(_access(spark, data_dir))


def alert_dos_arrival_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flood alert windowed by message arrival time."""
    return al.dos_alerts(_access(spark, data_dir, keep=("kafka_ts",)), time_col="kafka_ts")


def alert_brute_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windows of 10 min (sliding by 10 s) with more than 30 errors from one address."""
    return al.brute_force_alerts(_access(spark, data_dir))


def ip_blacklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every address the brute-force alert flagged, with its first flagged window end."""
    return al.ip_blacklist(al.brute_force_alerts(_access(spark, data_dir)))


def alert_brute_force_cumulative(spark: SparkSession, data_dir: str) -> DataFrame:
    """The never-falling brute-force score of an incremental window that adds on expiry."""
    return al.cumulative_error_alerts(_access(spark, data_dir))


def cumulative_visitors_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status monitor with visitors counted since the start and idle classes kept."""
    return cumulative_visitor_traffic(_access(spark, data_dir), monitor_class(F.col("status")))


def cumulative_visitors_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """URL monitor with visitors counted since the start and idle URLs kept."""
    url = fmt_url(F.col("request"))
    return cumulative_visitor_traffic(_access(spark, data_dir), url, keep=url.isNotNull())


def cumulative_visitors_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Address monitor with agents counted since the start and idle addresses kept."""
    return cumulative_visitor_traffic(_access(spark, data_dir), F.col("ip"), visitor_cols=("agent",))


def cumulative_visitors_not_found(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing-page monitor with visitors counted since the start and idle URLs kept."""
    url = fmt_url(F.col("request"))
    return cumulative_visitor_traffic(_access(spark, data_dir), url, keep=url.isNotNull() & _is_404())


def access_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each visitor's requests joined into visits that end after 30 idle minutes."""
    return visits(_access(spark, data_dir, keep=("partition", "offset")))


def page_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page with the moves to and from it, and how important it is to visitors on their way."""
    return importance_of_pages(page_moves(_access(spark, data_dir, keep=("partition", "offset"))))


def url_load_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """When the load on each page changed, and how high it was in between."""
    return load_levels(with_request_url(_access(spark, data_dir)))


def access_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed records answered with a client or server error (400-599)."""
    return errors_only(_access(spark, data_dir))
