"""What the failed requests of an error flood have in common and successful requests lack."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.functions.access_format import request_part
from loglens.functions.status import is_error
from loglens.operators.alerts import DOS_MESSAGE, attack_incidents
from loglens.operators.windows import pane_end

#: Values that a cause can name, in the order of their bits.
NAMED = ("method", "url", "agent", "ip")


def _patterns(rows: DataFrame, *keep: str) -> DataFrame:
    """Each row once for every choice of its values that are not null; the others become null."""
    choice = F.explode(F.sequence(F.lit(1), F.lit(2 ** len(NAMED) - 1))).alias("chosen")
    named = [F.when(F.col("chosen").bitwiseAND(F.lit(1 << k)) != 0, F.col(c)).alias(c) for k, c in enumerate(NAMED)]
    present = sum((F.when(F.col(c).isNotNull(), 1 << k).otherwise(0) for k, c in enumerate(NAMED)), F.lit(0))
    rows = rows.select("*", present.alias("present"), choice).where(F.col("chosen").bitwiseAND(F.col("present")) == F.col("chosen"))
    return rows.select(*keep, "chosen", *named)


def flood_causes(logs: DataFrame, common: int = 5, times: int = 3, slide: int = 5) -> DataFrame:
    """The causes of each flood: started, ended, method, url, agent, ip, errors, successes.

    A cause matches at least one in ``common`` of the flood's errors, and its share of them
    is at least ``times`` its share of all successful requests; no part of it may do so
    already. Errors are first counted by their values and successes likewise, and only
    patterns common among a flood's errors (at most ``common`` for each choice of values)
    are looked up among the successes. All shares are compared in whole numbers.
    """
    floods = attack_incidents(logs).where(F.col("message") == DOS_MESSAGE).select("started", "ended")
    values = logs.where(F.col("status").between(200, 599)).select(
        request_part(F.col("request"), 0).alias("method"), request_part(F.col("request"), 1).alias("url"), "agent", "ip",
        is_error(F.col("status")).alias("failed"), pane_end(F.col("ts"), slide).alias("pane"))
    panes = F.explode(F.sequence(F.unix_seconds("started") + slide, F.unix_seconds("ended"), F.lit(slide).cast("long"))).alias("pane")
    errors = floods.select("started", "ended", panes).join(values.where("failed"), "pane").groupBy("started", "ended", *NAMED).agg(F.count(F.lit(1)).alias("n"))
    size = errors.groupBy("started").agg(F.sum("n").alias("all_errors"))
    frequent = _patterns(errors, "started", "ended", "n").groupBy("started", "ended", "chosen", *NAMED).agg(F.sum("n").alias("errors")).join(
        size, "started").where(F.col("errors") * common >= F.col("all_errors"))
    good = values.where("not failed").groupBy(*NAMED).agg(F.count(F.lit(1)).alias("n"))
    asked = frequent.select(F.struct("chosen", *NAMED).alias("pattern")).distinct()
    matched = _patterns(good, "n").select("n", F.struct("chosen", *NAMED).alias("pattern")).join(asked, "pattern").groupBy("pattern").agg(F.sum("n").alias("successes"))
    all_good = good.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("all_successes")).scalar()
    found = frequent.withColumn("pattern", F.struct("chosen", *NAMED)).join(matched, "pattern", "left").withColumn("successes", F.coalesce("successes", F.lit(0)))
    found = found.where(F.col("errors") * all_good >= times * F.col("successes") * F.col("all_errors"))
    # A flood has at most ``common`` patterns for each choice of values, so its list is short.
    both = F.struct("pattern", "errors", "successes")
    lists = found.groupBy("started", "ended").agg(F.collect_list(both).alias("causes"))
    least = F.filter("causes", lambda c: ~F.exists("causes", lambda d: _part_of(d["pattern"], c["pattern"])))
    return lists.select("started", "ended", F.explode(least).alias("cause")).select(
        "started", "ended", *(F.col(f"cause.pattern.{c}").alias(c) for c in NAMED), "cause.errors", "cause.successes")


def _part_of(part: Column, whole: Column) -> Column:
    """Whether a pattern gives only some of another one's values."""
    same = part["chosen"] != whole["chosen"]
    for c in NAMED:
        same = same & (part[c].isNull() | part[c].eqNullSafe(whole[c]))
    return same
