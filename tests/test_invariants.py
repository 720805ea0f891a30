"""Laws that hold across reports on the real tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from loglens.operators.filing import clean_filing_log, filing_rejects
from loglens.plans import access, downloads
from loglens.sources.tables import DOWNLOAD_LOG, read_table


def test_report_totals_agree(spark, data_root):
    d = f"{data_root}/sf0.01"
    clean = clean_filing_log(read_table(spark, d, DOWNLOAD_LOG))
    rows = clean.count()
    totals = set()
    for name in ("status", "ip", "doc", "datetime"):
        r = downloads.named_report(clean, name)
        totals.add(tuple(r.agg(F.sum("hits"), F.sum("tx_amount")).first()))
        assert r.where(F.col("visitors") > F.col("hits")).count() == 0
    assert len(totals) == 1 and next(iter(totals))[0] == rows
    g = downloads.general_report(clean).first()
    assert g.successful + g.failed == g.hits == rows
    assert g.not_found <= g.failed
    assert rows + filing_rejects(read_table(spark, d, DOWNLOAD_LOG)).count() == read_table(spark, d, DOWNLOAD_LOG).count()


def test_monitor_hits_agree_per_window(spark, data_root):
    d = f"{data_root}/sf0.01"
    by_status = access.monitor_status(spark, d).groupBy("window_start").agg(F.sum("hits").alias("a"))
    by_ip = access.monitor_ip(spark, d).groupBy("window_start").agg(F.sum("hits").alias("b"))
    joined = by_status.join(by_ip, "window_start", "full")
    assert joined.where(~F.col("a").eqNullSafe(F.col("b"))).count() == 0


def test_cumulative_visitors_never_fall(spark, data_root):
    d = f"{data_root}/sf0.01"
    from pyspark.sql import Window
    rows = access.cumulative_visitors_status(spark, d)
    w = Window.partitionBy("label").orderBy("window_end")
    falls = rows.select((F.col("visitors") - F.lag("visitors").over(w)).alias("change")).where(F.col("change") < 0)
    assert falls.count() == 0
