"""Cleaning of the download log and the batch reports, on hand-built rows."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from loglens.functions.status import general_class, general_code, report_class, report_code
from loglens.operators.filing import clean_filing_log, filing_rejects, with_event_time
from loglens.operators.summary import with_summary
from loglens.plans import downloads
from loglens.plans.volume import status_volume_report
from tests.rows import filing_rows


def test_optional_fields_do_not_drop_rows(spark):
    raw = filing_rows(spark, {"zone": ""}, {"browser": ""}, {"zone": None, "browser": None})
    assert clean_filing_log(raw).count() == 3


def test_missing_or_bad_fields_drop_rows(spark):
    raw = filing_rows(
        spark,
        {"ip": ""}, {"ip": None}, {"size": None}, {"size": float("nan")}, {"find": None},
        {"time": "bad"}, {"time": "24:00:07"}, {"time": "12:61:00"}, {"time": ""}, {"time": "7.5"},
        {"cik": ""}, {"extension": ""}, {"code": float("nan")}, {"date": None},
    )
    assert clean_filing_log(raw).count() == 0
    assert filing_rejects(raw).count() == 14


def test_event_time_keeps_every_row_and_ignores_zone(spark):
    raw = filing_rows(spark, {"time": "bad"}, {"zone": "5.0", "time": "13:14:15"})
    rows = with_event_time(raw).orderBy(F.col("ts").asc_nulls_first()).collect()
    assert rows[0].ts is None
    assert rows[1].ts.isoformat() == "2024-01-01T13:14:15"
    assert "zone" not in with_event_time(raw).columns


def test_filer_id_and_large_sizes(spark):
    raw = filing_rows(spark, {"cik": "1007.0"}, {"cik": "1007"}, {"cik": "x"}, {"size": 3_000_000_000.0})
    clean = clean_filing_log(raw)
    assert sorted(r.cik for r in clean.collect() if r.cik is not None) == [1007, 1007, 1007]
    assert clean.where(F.col("cik").isNull()).count() == 1
    assert clean.agg(F.max("bytes")).first()[0] == 3_000_000_000
    labels = [r.label for r in downloads.document_report(clean).collect()]
    assert None in labels and "1007/0000000000-24-000002/.txt" in labels


def test_clean_plus_rejects_is_everything(spark):
    raw = filing_rows(spark, {}, {"time": "bad"}, {"cik": "x"}, {"ip": None}, {})
    assert clean_filing_log(raw).count() + filing_rejects(raw).count() == raw.count()


def test_odd_statuses_are_server_errors_and_left_out_of_volume(spark):
    raw = filing_rows(spark, {"code": 0.0}, {"code": 101.0}, {"code": 600.0})
    clean = clean_filing_log(raw)
    assert [(r.label, r.hits) for r in downloads.status_report(clean).collect()] == [("5xx Server Errors", 3)]
    general = downloads.general_report(clean).first()
    assert (general.failed, general.successful) == (3, 0)
    records = clean.select(F.col("status").cast("string").alias("code"), "ip",
                           F.lit("d").alias("date"), F.lit("t").alias("time"), F.lit("z").alias("zone"),
                           F.col("cik").cast("string").alias("cik"), F.col("bytes").cast("double").alias("size"))
    assert status_volume_report(records).count() == 0


def test_visitor_is_address_second_and_crawler_flag(spark):
    same = filing_rows(spark, {}, {})
    r = downloads.status_report(clean_filing_log(same)).first()
    assert (r.hits, r.visitors) == (2, 1)
    crawler = filing_rows(spark, {}, {"crawler": 1.0})
    assert downloads.status_report(clean_filing_log(crawler)).first().visitors == 2


def test_visitors_are_summed_over_general_classes(spark):
    raw = filing_rows(spark, {"code": 403.0}, {"code": 404.0})
    clean = clean_filing_log(raw)
    assert downloads.status_report(clean).first().visitors == 1
    g = downloads.general_report(clean).first()
    assert (g.visitors, g.not_found, g.failed) == (2, 1, 2)


def test_codes_have_the_class_of_their_status(spark):
    df = spark.createDataFrame([(s,) for s in [None, -1, *range(0, 700)]], "s int")
    codes = df.select("s", report_code(df.s).alias("r"), general_code(df.s).alias("g"))
    wrong = codes.where((report_class(F.col("r")) != report_class(F.col("s"))) | (general_class(F.col("g")) != general_class(F.col("s"))))
    assert wrong.count() == 0
    assert codes.select("r").distinct().count() == 4 and codes.select("g").distinct().count() == 5


def test_general_report_is_zero_not_null(spark):
    only_ok = clean_filing_log(filing_rows(spark, {}, {"noRefer": 1.0}))
    g = downloads.general_report(only_ok).first()
    assert (g.hits, g.with_referer, g.not_found, g.successful, g.failed) == (2, 1, 0, 2, 0)
    empty = downloads.general_report(only_ok.where(F.lit(False))).first()
    assert tuple(empty) == (0, 0, 0, 0, 0, 0, 0)


def test_empty_report_has_three_null_summary_rows(spark):
    clean = clean_filing_log(filing_rows(spark, {}))
    rows = with_summary(downloads.not_found_report(clean)).collect()
    assert [r.label for r in rows] == ["Min", "Max", "Sum"]
    assert all(r.hits is None and r.visitors is None and r.avg_tx == 0.0 for r in rows)


def test_summary_order_and_ties_by_label(spark):
    raw = filing_rows(
        spark,
        {"ip": "b"}, {"ip": "a"}, {"ip": "c", "time": "00:00:01"}, {"ip": "c", "time": "00:00:02"}, {"ip": None},
    )
    rows = with_summary(downloads.ip_report(clean_filing_log(raw))).collect()
    assert [r.label for r in rows] == ["a", "b", "c", "Min", "Max", "Sum"]
    assert [(r.hits, r.visitors) for r in rows[3:]] == [(1, 1), (2, 2), (4, 4)]


def test_average_rounds_half_up_on_the_exact_quotient(spark):
    raw = filing_rows(spark, *[{"size": 2.0 if i == 0 else 1.0, "time": f"00:{i // 60:02d}:{i % 60:02d}"} for i in range(200)])
    r = downloads.status_report(clean_filing_log(raw)).first()
    assert (r.hits, r.tx_amount) == (200, 201)
    assert math.isclose(r.avg_tx, 1.01)


def test_document_label_and_datetime_label(spark):
    raw = filing_rows(spark, {"extension": "xsl/primary_doc.xml", "time": "23:59:59"})
    clean = clean_filing_log(raw)
    assert downloads.document_report(clean).first().label == "1007/0000000000-24-000002/xsl/primary_doc.xml"
    assert downloads.datetime_report(clean).first().label == "2024-01-01 23:59:59"


def test_datetime_label_does_not_follow_session_zone(spark):
    clean = clean_filing_log(filing_rows(spark, {"time": "05:06:07"}))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        label = downloads.datetime_report(clean).first().label
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert label == "2024-01-01 05:06:07"


def test_top_reports_rank_by_hits_then_label(spark):
    raw = filing_rows(spark, *[{"ip": f"ip{i:02d}", "time": f"00:00:{j:02d}"} for i in range(20) for j in range(1 + (i == 7))])
    top = downloads.top_addresses(clean_filing_log(raw)).orderBy("rank").collect()
    assert len(top) == 15
    assert top[0].ip == "ip07" and top[0].rank == 1 and top[0].hits == 2
    assert [r.ip for r in top[1:4]] == ["ip00", "ip01", "ip02"]
