"""Batch jobs from files to files."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from loglens.jobs.reports import run_all_reports, run_report, stored_by_visitor, write_named_report
from loglens.jobs.volume import run_status_volume
from loglens.operators.filing import clean_filing_log
from loglens.operators.summary import with_summary
from loglens.plans.downloads import REPORT_NAMES, named_report
from loglens.sources.filing import read_filing_csv, read_log_lines
from loglens.sources.tables import DOWNLOAD_LOG, read_table

# Log lines made up for the tests, some deliberately malformed.
HEADER = "ip,date,time,zone,cik,accession,extension,code,size,idx,norefer,noagent,find,crawler,browser"
ROWS = [
    "10.0.0.abc,2024-01-01,00:00:01,0.0,1007.0,0000000000-24-000002,.txt,200.0,100.0,0.0,0.0,0.0,7.0,0.0,",
    "10.0.0.abc,2024-01-01,00:00:01,0.0,1007.0,0000000000-24-000002,.txt,200.0,100.0,0.0,1.0,0.0,7.0,0.0,mac",
    "10.0.0.abd ,2024-01-01,00:00:02,,1008,0000000000-24-000003,-index.htm,404.0,50.0,1.0,0.0,0.0,7.0,1.0,",
    "10.0.0.abe,2024-01-01,bad,0.0,1007.0,0000000000-24-000002,.txt,200.0,100.0,0.0,0.0,0.0,7.0,0.0,",
    "10.0.0.abf,2024-01-01,00:00:03,0.0,x,0000000000-24-000004,.txt,500.0,3000000000.0,0.0,0.0,0.0,7.0,0.0,",
]


def _write_log(folder: str) -> str:
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/log20240101.csv", "w") as f:
        f.write("\n".join([HEADER, *ROWS[:3]]) + "\n")
    with open(f"{folder}/log20240102.csv", "w") as f:
        f.write("\n".join([HEADER, *ROWS[3:]]) + "\n")
    return folder


def test_csv_reader_binds_columns_by_position(spark, tmp_dir):
    raw = read_filing_csv(spark, _write_log(f"{tmp_dir}/in"))
    assert raw.count() == 5
    assert raw.where(F.col("ip") == "10.0.0.abd ").count() == 1  # trailing space kept
    clean = clean_filing_log(raw)
    assert clean.count() == 4
    assert clean.agg(F.max("bytes")).first()[0] == 3_000_000_000


def test_report_job_writes_summary_and_compact_report(spark, tmp_dir):
    src = _write_log(f"{tmp_dir}/in")
    out = f"{tmp_dir}/out"
    summary = run_report(spark, "status", src, out, merge=True)
    assert [f for f in os.listdir(f"{out}/summary") if f.startswith("part-")].__len__() == 1
    with open([f"{out}/summary/{f}" for f in os.listdir(f"{out}/summary") if f.startswith("part-")][0]) as f:
        lines = f.read().splitlines()
    assert lines[0] == "label,hits,tx_amount,avg_tx,visitors"
    assert [line.split(",")[0] for line in lines[1:]] == [
        "4xx Client Errors", "5xx Server Errors", "2xx Success", "Min", "Max", "Sum"]
    assert lines[-1] == "Sum,4,3000000250,0.0,3"
    report = spark.read.option("header", "true").csv(f"{out}/report")
    assert report.columns == ["label", "hits", "visitors"] and report.count() == 3
    assert summary.count() == 6


def test_general_job_writes_one_row_and_empty_summary(spark, tmp_dir):
    src = _write_log(f"{tmp_dir}/in")
    out = f"{tmp_dir}/out"
    row = run_report(spark, "general", src, out).first()
    assert (row.hits, row.not_found, row.successful, row.failed, row.with_referer) == (4, 1, 2, 2, 3)
    assert spark.read.option("header", "true").csv(f"{out}/summary").count() == 0


def test_unknown_report_fails_before_reading(spark, tmp_dir):
    with pytest.raises(ValueError):
        run_report(spark, "browsers", f"{tmp_dir}/missing", f"{tmp_dir}/out")


def test_all_reports(spark, tmp_dir):
    src = _write_log(f"{tmp_dir}/in")
    counts = {(r.report, r.output): r.rows for r in run_all_reports(spark, src, f"{tmp_dir}/out").collect()}
    assert sorted(os.listdir(f"{tmp_dir}/out")) == sorted(REPORT_NAMES)
    assert counts[("status", "summary")] == 6 and counts[("general", "report")] == 1
    assert counts[("doc", "report")] == 3 and counts[("not-found", "report")] == 1


def test_status_volume_job(spark, tmp_dir):
    src = _write_log(f"{tmp_dir}/in")
    lines = read_log_lines(spark, src)
    assert lines.count() == 7
    out = run_status_volume(spark, src, f"{tmp_dir}/out")
    got = sorted(r.value for r in out.collect())
    assert got[0].startswith("2xx Success\thits=3,visitors=2,txAmount=0,")
    assert any(v.startswith("5xx Server errors\thits=1,visitors=1,txAmount=2861.02,") for v in got)


@pytest.mark.parametrize("report", ["datetime", "doc"])
def test_rows_of_several_files_come_back_in_order(spark, sf0001, tmp_dir, report):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        filing = clean_filing_log(read_table(spark, sf0001, DOWNLOAD_LOG))
        got = write_named_report(filing, report, f"{tmp_dir}/out").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sum(name.startswith("part-") for name in os.listdir(f"{tmp_dir}/out/summary")) > 2
    assert got == with_summary(named_report(filing, report)).collect()


def test_reports_count_visitors_without_moving_the_log(spark, tmp_dir):
    clean = clean_filing_log(read_filing_csv(spark, _write_log(f"{tmp_dir}/in")))
    stored = stored_by_visitor(clean, "log_of_test", f"{tmp_dir}/log")
    try:
        for name in ("status", "ip", "doc", "datetime"):
            report = named_report(stored, name)
            assert report._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1, name
            assert sorted(map(str, report.collect())) == sorted(map(str, named_report(clean, name).collect()))
    finally:
        spark.sql("DROP TABLE log_of_test")
