"""Every query with a SQL statement of its result gives the same rows as DuckDB.

Runs on the smallest scale and on the copy of the tables with nulls, repeated
rows and repeated keys.
"""

from __future__ import annotations

import pytest

from loglens.operators.filing import clean_filing_log
from loglens.operators.readership import readership
from loglens.plans import access, access_sql, downloads, downloads_sql, volume, volume_sql
from loglens.sources.tables import DOWNLOAD_LOG, read_table
from loglens.streaming import jobs as stream_jobs
from tests.compare import diff, duck


def _clean(spark, d):
    return clean_filing_log(read_table(spark, d, DOWNLOAD_LOG))


CASES = {
    "report_status_rows": (downloads.report_status, downloads_sql.STATUS_REPORT),
    "report_ip_rows": (downloads.report_ip, downloads_sql.IP_REPORT),
    "report_document_rows": (downloads.report_document, downloads_sql.DOCUMENT_REPORT),
    "report_datetime_rows": (downloads.report_datetime, downloads_sql.DATETIME_REPORT),
    "report_not_found_rows": (downloads.report_not_found, downloads_sql.NOT_FOUND_REPORT),
    "report_compact": (downloads.report_compact, downloads_sql.COMPACT_STATUS_REPORT),
    "filter_not_found": (downloads.filing_not_found, downloads_sql.NOT_FOUND_ROWS),
    "filter_errors": (access.access_errors, access_sql.ERROR_RECORDS),
    "filing_event_time": (downloads.filing_event_time, downloads_sql.LOG_WITH_EVENT_TIME),
    "filing_complete_rows": (downloads.filing_complete_rows, downloads_sql.COMPLETE_LOG_ROWS),
    "filing_clean": (_clean, downloads_sql.CLEAN_LOG),
    "filing_clean_rejects": (downloads.filing_clean_rejects, downloads_sql.REJECTED_LOG_ROWS),
    "status_classify": (downloads.status_classify, downloads_sql.STATUS_CLASSES),
    "report_status": (lambda s, d: downloads.report_with_summary(s, d, "status"), downloads_sql.STATUS_REPORT_WITH_SUMMARY),
    "report_ip": (lambda s, d: downloads.report_with_summary(s, d, "ip"), downloads_sql.IP_REPORT_WITH_SUMMARY),
    "report_document": (lambda s, d: downloads.report_with_summary(s, d, "doc"), downloads_sql.DOCUMENT_REPORT_WITH_SUMMARY),
    "report_datetime": (lambda s, d: downloads.report_with_summary(s, d, "datetime"), downloads_sql.DATETIME_REPORT_WITH_SUMMARY),
    "report_not_found": (lambda s, d: downloads.report_with_summary(s, d, "not-found"), downloads_sql.NOT_FOUND_REPORT_WITH_SUMMARY),
    "report_general": (lambda s, d: downloads.general_report(_clean(s, d)), downloads_sql.SITE_TOTALS),
    "report_status_breakdown": (downloads.report_status_breakdown, downloads_sql.STATUS_BREAKDOWN),
    "report_filer": (downloads.report_filer, downloads_sql.FILER_REPORT),
    "filing_traffic_hourly": (downloads.filing_traffic_hourly, downloads_sql.HOURLY_TRAFFIC),
    "top_documents": (downloads.top_documents_report, downloads_sql.TOP_DOCUMENTS),
    "top_ips": (downloads.top_ips_report, downloads_sql.TOP_ADDRESSES),
    "top_not_found_documents": (downloads.top_not_found_documents_report, downloads_sql.TOP_NOT_FOUND_DOCUMENTS),
    "status_volume_report": (volume.status_volume, volume_sql.STATUS_VOLUME),
    "status_volume_seven_field": (volume.status_volume_seven_field, volume_sql.STATUS_VOLUME_SEVEN_FIELD),
    "status_volume_collapsed": (volume.status_volume_collapsed, volume_sql.STATUS_VOLUME_COLLAPSED),
    "access_parse": (access.access_parse, access_sql.PARSED_ACCESS_LOG),
    "access_parse_lenient": (access.access_parse_lenient, access_sql.PARSED_ACCESS_LOG_LENIENT),
    "access_parse_offset": (access.access_parse_offset, access_sql.PARSED_ACCESS_LOG_OFFSET_APPLIED),
    "access_parse_rejects": (access.access_parse_rejects, access_sql.REJECTED_ACCESS_MESSAGES),
    "access_request_url": (access.access_request_url, access_sql.ACCESS_LOG_WITH_URL),
    "access_feed_lines": (stream_jobs.access_feed_lines, access_sql.TOPIC_LINES),
    "access_archive_job": (stream_jobs.access_archive_job, access_sql.PARSED_ACCESS_LOG),
    "monitor_status": (access.monitor_status, access_sql.STATUS_MONITOR),
    "monitor_url": (access.monitor_url, access_sql.URL_MONITOR),
    "monitor_ip": (access.monitor_ip, access_sql.IP_MONITOR),
    "monitor_not_found": (access.monitor_not_found, access_sql.NOT_FOUND_MONITOR),
    "monitor_status_ranked": (access.monitor_status_ranked, access_sql.STATUS_MONITOR_RANKED),
    "top_urls_window": (access.top_urls_window, access_sql.TOP_URLS_PER_WINDOW),
    "top_ips_window": (access.top_ips_window, access_sql.TOP_IPS_PER_WINDOW),
    "top_not_found_window": (access.top_not_found_window, access_sql.TOP_NOT_FOUND_PER_WINDOW),
    "monitor_status_arrival_time": (access.monitor_status_arrival_time, access_sql.STATUS_MONITOR_BY_ARRIVAL),
    "monitor_job_common": (access.monitor_job_common, access_sql.COMMON_MONITORS),
    "access_visits": (access.access_visits, access_sql.VISITS),
    "filing_readership": (lambda s, d: readership(_clean(s, d)), downloads_sql.FILING_READERSHIP),
    "filer_peers": (downloads.filer_peers_report, downloads_sql.FILER_PEERS),
    "alert_dos": (access.alert_dos, access_sql.DOS_ALERTS),
    "alert_dos_arrival_time": (access.alert_dos_arrival_time, access_sql.DOS_ALERTS_BY_ARRIVAL),
    "alert_brute_force": (access.alert_brute_force, access_sql.BRUTE_FORCE_ALERTS),
    "ip_blacklist": (access.ip_blacklist, access_sql.IP_BLACKLIST),
    "alert_brute_force_cumulative": (access.alert_brute_force_cumulative, access_sql.CUMULATIVE_BRUTE_FORCE_ALERTS),
    "cumulative_visitors_status": (access.cumulative_visitors_status, access_sql.CUMULATIVE_STATUS_MONITOR),
    "cumulative_visitors_url": (access.cumulative_visitors_url, access_sql.CUMULATIVE_URL_MONITOR),
    "cumulative_visitors_ip": (access.cumulative_visitors_ip, access_sql.CUMULATIVE_IP_MONITOR),
    "cumulative_visitors_not_found": (access.cumulative_visitors_not_found, access_sql.CUMULATIVE_NOT_FOUND_MONITOR),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, data_root, folder, name):
    build, sql = CASES[name]
    data_dir = f"{data_root}/{folder}"
    got = build(spark, data_dir).collect()
    want = duck(data_dir).execute(sql).fetchall()
    problem = diff(got, want)
    assert not problem, problem
