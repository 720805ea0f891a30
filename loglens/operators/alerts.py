"""Error alerts: site-wide floods and per-address brute force."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions.status import is_error
from loglens.operators.access import still_advancing
from loglens.operators.windows import _seconds, check_window, pane_end

#: Message of a denial-of-service alert.
DOS_MESSAGE = "Dos Attack!"
#: Message of a brute-force alert.
BRUTE_FORCE_MESSAGE = "Brute force attack!"


def windowed_errors(logs: DataFrame, size: int, slide: int, by_ip: bool, time_col: str = "ts") -> DataFrame:
    """Errors (status 400-599) per window, and per address when ``by_ip``.

    Only error rows are counted and kept as state, but on a stream all rows advance
    event time. A batch combines rows into slide-long panes before they are spread over
    windows; a stream assigns rows to their windows, so a late error still counts in
    every window that is open.
    """
    check_window(size, slide)
    keys = ["ip"] if by_ip else []
    width = size if logs.isStreaming else slide
    wins = logs.where(still_advancing(is_error(F.col("status")), time_col)).groupBy(
        F.window(time_col, _seconds(width), _seconds(slide)).alias("_w"), *keys).agg(F.count(F.lit(1)).alias("errors"))
    if not logs.isStreaming:
        wins = wins.groupBy(F.window("_w", _seconds(size), _seconds(slide)).alias("_w"), *keys).agg(
            F.sum("errors").cast("long").alias("errors")
        )
    return wins.select(F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"), *keys, "errors")


def dos_alerts(logs: DataFrame, threshold: int = 50, size: int = 60, slide: int = 5, time_col: str = "ts") -> DataFrame:
    """Every window in which the whole site answered more than ``threshold`` errors."""
    return (
        windowed_errors(logs, size, slide, by_ip=False, time_col=time_col)
        .where(F.col("errors") > threshold)
        .withColumn("message", F.lit(DOS_MESSAGE))
    )


def brute_force_alerts(
    logs: DataFrame, threshold: int = 30, size: int = 600, slide: int = 10, time_col: str = "ts"
) -> DataFrame:
    """Every window and address with more than ``threshold`` errors from that address.

    Rows with a null address form one address of their own. A stream counts each
    error in its windows; a batch uses :func:`_errors_over_threshold`.
    """
    if logs.isStreaming:
        alerts = windowed_errors(logs, size, slide, by_ip=True, time_col=time_col).where(F.col("errors") > threshold)
    else:
        alerts = _errors_over_threshold(logs, threshold, size, slide, time_col)
    return alerts.withColumn("message", F.lit(BRUTE_FORCE_MESSAGE))


def _errors_over_threshold(logs: DataFrame, threshold: int, size: int, slide: int, time_col: str) -> DataFrame:
    """Windows and addresses over ``threshold`` errors, from change events per address.

    An address's errors of one pane count in the windows ending from the pane's
    end to ``size - slide`` later: they enter at the pane end and leave ``size``
    after it. A running sum of these events per address gives the count of
    every window, constant until the next event, so only stretches over the
    threshold are expanded into windows. The per-address window function holds
    at most two events per pane in which the address erred.
    """
    check_window(size, slide)
    errs = logs.where(is_error(F.col("status"))).select("ip", pane_end(F.col(time_col), slide).alias("t"))
    per_pane = errs.groupBy("ip", "t").agg(F.count(F.lit(1)).alias("n"))
    events = (
        per_pane.unionByName(per_pane.select("ip", (F.col("t") + size).alias("t"), (-F.col("n")).alias("n")))
        .groupBy("ip", "t")
        .agg(F.sum("n").alias("n"))
    )
    order = Window.partitionBy("ip").orderBy("t")
    running = events.select(
        "ip",
        "t",
        F.sum("n").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("long").alias("errors"),
        F.lead("t").over(order).alias("next_t"),
    )
    # Every pane's errors leave again, so a stretch over the threshold always has a next event.
    over = running.where(F.col("errors") > threshold)
    slides = over.select(
        "ip", "errors", F.explode(F.sequence("t", F.col("next_t") - slide, F.lit(slide).cast("long"))).alias("t")
    )
    return slides.select(
        F.timestamp_seconds(F.col("t") - size).alias("window_start"),
        F.timestamp_seconds(F.col("t")).alias("window_end"),
        "ip",
        "errors",
    )


def incidents(logs: DataFrame, alerts: DataFrame, slide: int, by_ip: bool) -> DataFrame:
    """Longest runs of ``alerts`` with no window missing between them, and what ``logs`` answered meanwhile.

    Windows start every ``slide`` seconds. Requests are counted per pane of that length
    before they meet the incidents that cover the pane, which may be several. Batch only.
    """
    keys = ["ip"] if by_ip else []
    order = Window.partitionBy("message", *keys).orderBy("window_start")
    missing = F.unix_seconds("window_start") - F.unix_seconds(F.lag("window_start").over(order)) > slide
    runs = alerts.withColumn("_new", F.coalesce(missing, F.lit(False)).cast("int")).withColumn(
        "_run", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    runs = runs.groupBy("message", *keys, "_run").agg(
        F.min("window_start").alias("started"), F.max("window_end").alias("ended"), F.count(F.lit(1)).alias("alerts"),
        F.max("errors").alias("peak_errors"))
    if not by_ip:
        runs = runs.withColumn("ip", F.lit(None).cast("string"))
    columns = ["message", "ip", "started", "ended", "alerts", "peak_errors"]
    panes = logs.where(F.col("status").between(200, 599)).groupBy(*(F.col(k).alias("_ip") for k in keys), pane_end(F.col("ts"), slide).alias("_end")).agg(
        F.count_if(is_error(F.col("status"))).alias("errors"), F.count_if(F.col("status") < 400).alias("successes"))
    covered = F.sequence(F.unix_seconds("started") + slide, F.unix_seconds("ended"), F.lit(slide).cast("long"))
    same = F.col("_pane") == F.col("_end")
    return runs.select(*columns, F.explode(covered).alias("_pane")).join(
        panes, same & F.col("ip").eqNullSafe(F.col("_ip")) if by_ip else same).groupBy(*columns).agg(
        F.sum("errors").alias("errors"), F.sum("successes").alias("successes"))


def attack_incidents(logs: DataFrame) -> DataFrame:
    """Incidents of both alerts: floods of the whole site (null ``ip``) and brute force by address."""
    return incidents(logs, dos_alerts(logs), 5, by_ip=False).unionByName(incidents(logs, brute_force_alerts(logs), 10, by_ip=True))


def ip_blacklist(alerts: DataFrame) -> DataFrame:
    """Each address ever flagged by :func:`brute_force_alerts`, with its first window end."""
    return alerts.groupBy("ip").agg(F.min("window_end").alias("first_listed"))


def horizon(panes: DataFrame) -> Column:
    """The latest ``t`` of aggregated panes, as a scalar subquery.

    It reads every column, so Spark runs the same shuffle for it as for the panes
    themselves, and the log is read once.
    """
    return panes.agg(F.max(F.struct("t", *[c for c in panes.columns if c != "t"])).getField("t").alias("until")).scalar()


def cumulative_error_alerts(
    logs: DataFrame,
    threshold: int = 30,
    span: int = 600,
    slide: int = 10,
    until: Column | None = None,
    time_col: str = "ts",
) -> DataFrame:
    """The brute-force score of an incremental window whose inverse adds instead of subtracts.

    At every slide ``t`` an address scores its errors before ``t`` plus its
    errors before ``t - span``. The score never falls, so once over the
    threshold an address is reported at every slide up to ``until`` (by default
    the first slide after the latest row). Batch only.

    Each error pane contributes twice, at its end and ``span`` later; a running
    sum over these events per address gives the score, which is constant
    between events, so each event row is expanded over the slides until the next.
    """
    # Rows that are no errors are one group per pane: they count nothing but tell how far the log goes.
    rows = logs.select(is_error(F.col("status")).alias("_err"), "ip", pane_end(F.col(time_col), slide).alias("t"))
    counts = rows.groupBy(F.when(F.col("_err"), F.col("ip")).alias("ip"), "t").agg(F.count_if("_err").alias("n"))
    if until is None:
        until = horizon(counts)
    counts = counts.where("n > 0")
    events = (
        counts.unionByName(counts.select("ip", (F.col("t") + span).alias("t"), "n"))
        .groupBy("ip", "t")
        .agg(F.sum("n").alias("n"))
    )
    order = Window.partitionBy("ip").orderBy("t")
    scored = events.select(
        "ip",
        "t",
        F.sum("n").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("score"),
        F.lead("t").over(order).alias("next_t"),
    )
    live = scored.where((F.col("score") > threshold) & (F.col("t") <= until))
    last = F.least(F.coalesce(F.col("next_t") - slide, until), until)
    slides = live.select("ip", "score", F.explode(F.sequence(F.col("t"), last, F.lit(slide).cast("long"))).alias("t"))
    return slides.select(
        F.timestamp_seconds(F.col("t") - span).alias("window_start"),
        F.timestamp_seconds(F.col("t")).alias("window_end"),
        "ip",
        F.col("score").cast("long").alias("errors"),
        F.lit(BRUTE_FORCE_MESSAGE).alias("message"),
    )
