"""Physical plans: everything stays in the JVM, scans read only what is needed."""

from __future__ import annotations

import re

import pytest

from loglens.plans import access, downloads, volume

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

LIBRARY_QUERIES = [
    downloads.filing_event_time, downloads.filing_complete_rows, downloads.filing_clean_rejects,
    downloads.status_classify, downloads.report_status_breakdown, downloads.report_status_approx,
    downloads.report_ip_approx, downloads.report_document_approx, downloads.report_filer,
    downloads.filing_traffic_hourly, downloads.top_documents_report, downloads.top_ips_report,
    downloads.top_not_found_documents_report, volume.status_volume, volume.status_volume_seven_field,
    volume.status_volume_collapsed, access.access_parse, access.access_parse_lenient, access.access_parse_offset,
    access.access_parse_rejects, access.access_request_url, access.monitor_status, access.monitor_url,
    access.monitor_ip, access.monitor_not_found, access.monitor_status_ranked, access.top_urls_window,
    access.top_ips_window, access.top_not_found_window, access.monitor_status_arrival_time,
    access.monitor_url_approx, access.monitor_ip_approx, access.monitor_job_common, access.alert_dos,
    access.alert_dos_arrival_time, access.alert_brute_force, access.ip_blacklist,
    access.alert_brute_force_cumulative, access.cumulative_visitors_status, access.cumulative_visitors_url,
    access.cumulative_visitors_ip, access.cumulative_visitors_not_found,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _final_plan(df) -> str:
    df.collect()
    return _plan(df)


@pytest.mark.parametrize("build", LIBRARY_QUERIES, ids=lambda f: f.__name__)
def test_no_python_evaluation(spark, sf0001, build):
    plan = _plan(build(spark, sf0001))
    assert not any(node in plan for node in PYTHON_NODES)


def test_access_queries_read_only_the_line(spark, sf0001):
    plan = _plan(access.monitor_url(spark, sf0001))
    assert re.findall(r"FileScan parquet \[([^\]]*)\]", plan) == ["value#0"] or "ReadSchema: struct<value:string>" in plan


def test_pattern_is_evaluated_once_per_line(spark, sf0001):
    assert _plan(access.access_parse(spark, sf0001)).count("regexp_replace") == 1
    assert _plan(access.access_parse_rejects(spark, sf0001)).count("regexp_replace") == 1


def test_event_time_is_parsed_once_per_row(spark, sf0001):
    assert _plan(downloads.report_filer(spark, sf0001)).count("gettimestamp") == 1


def test_report_scans_only_needed_columns(spark, sf0001):
    plan = _plan(downloads.report_status_breakdown(spark, sf0001))
    scanned = re.findall(r"FileScan parquet \[([^\]]*)\]", plan)[0]
    assert "browser" not in scanned and "zone" not in scanned
    assert "PushedFilters: [IsNotNull(ip)" in plan


def _executed(plan: str) -> str:
    """The final plans of a query and its subqueries, without the initial ones printed below each."""
    kept, initial = [], None
    for line in plan.split("\n"):
        depth = len(line) - len(line.lstrip(" :+-"))
        # A line without any indent continues a text with line feeds.
        initial = None if initial is not None and 0 < depth < initial else initial
        if "== Initial Plan ==" in line and initial is None:
            initial = depth
        if initial is None:
            kept.append(line)
    return "\n".join(kept)


def test_summary_reuses_the_report(spark, sf0001):
    plan = _final_plan(downloads.report_with_summary(spark, sf0001, "ip"))
    assert "ReusedExchange" in plan


def test_top_k_keeps_only_k_rows_per_partition(spark, sf0001):
    assert "WindowGroupLimit" in _plan(access.top_urls_window(spark, sf0001))
    assert "TakeOrderedAndProject" in _plan(downloads.top_ips_report(spark, sf0001))


def test_visitors_are_pre_aggregated_map_side(spark, sf0001):
    plan = _plan(downloads.report_filer(spark, sf0001))
    assert plan.count("HashAggregate") >= 4  # partial and final, at both levels


@pytest.mark.parametrize("build", [downloads.report_general, downloads.report_status], ids=lambda f: f.__name__)
def test_rows_per_visitor_are_narrow(spark, sf0001, build):
    per_visitor = [line for line in _plan(build(spark, sf0001)).split("\n") if "HashAggregate" in line][-1]
    assert "crawler" in per_visitor and "partial_sum" in per_visitor
    assert "label" not in per_visitor and "decimal" not in per_visitor


@pytest.mark.parametrize("build", [
    access.monitor_status, access.monitor_url, access.monitor_ip, access.monitor_not_found,
    access.monitor_job_common, access.top_urls_window, access.alert_dos, access.alert_brute_force,
    access.ip_blacklist, access.alert_brute_force_cumulative, access.cumulative_visitors_status,
    access.cumulative_visitors_url, access.cumulative_visitors_ip, access.cumulative_visitors_not_found,
], ids=lambda f: f.__name__)
def test_the_log_is_scanned_once(spark, sf0001, build):
    assert _executed(_final_plan(build(spark, sf0001))).count("FileScan parquet") == 1


@pytest.mark.parametrize("build", [
    downloads.report_general, downloads.report_status_breakdown, downloads.report_filer,
    lambda s, d: downloads.report_with_summary(s, d, "doc"),
], ids=["report_general", "report_status_breakdown", "report_filer", "report_with_summary"])
def test_download_log_is_scanned_once(spark, sf0001, build):
    final = _final_plan(build(spark, sf0001)).split("== Initial Plan ==")[0]
    assert final.count("FileScan parquet") == 1
