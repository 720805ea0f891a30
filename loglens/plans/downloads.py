"""Reports over the download log.

Every report shares the measures of :func:`loglens.operators.traffic.traffic_by`:
hits, bytes sent, bytes per hit and distinct visitors, where a visitor is one
(address, second, crawler flag).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.measures import as_bigint, document_label, exact_sum
from loglens.functions.status import general_class, general_code, monitor_class, report_class, report_code, volume_class
from loglens.functions.timefmt import hour_start, utc_text
from loglens.operators.access import not_found
from loglens.operators.filing import clean_filing_log, drop_incomplete, filing_rejects, with_event_time
from loglens.operators.ranking import top_overall
from loglens.operators.ranges import busy_ranges
from loglens.operators.readership import filer_peers
from loglens.operators.summary import compact, sort_report, with_summary
from loglens.operators.traffic import FILING_VISITOR, traffic_by, traffic_by_approx
from loglens.sources.tables import DOWNLOAD_LOG, read_table

#: Report names accepted by the batch report job, in the order they are listed.
REPORT_NAMES = ("status", "ip", "doc", "datetime", "not-found", "general")

_DOC_KEYS = ["cik", "accession", "extension"]


def _labelled(report: DataFrame, label) -> DataFrame:
    return report.select(label.alias("label"), "hits", "tx_amount", "avg_tx", "visitors")


def status_report(filing: DataFrame) -> DataFrame:
    """Per report status class: the four measures. Classes without rows are absent."""
    report = traffic_by(filing.withColumn("_code", report_code(F.col("status"))), ["_code"])
    return _labelled(report, report_class(F.col("_code")))


def ip_report(filing: DataFrame) -> DataFrame:
    """Per client address (exact text)."""
    return traffic_by(filing, ["ip"]).withColumnRenamed("ip", "label")


def document_report(filing: DataFrame) -> DataFrame:
    """Per document (cik, accession, extension), labelled ``cik/accession/extension``.

    The label is built after grouping; a null filer gives a null label, and each
    such document still has its own row.
    """
    report = traffic_by(filing, _DOC_KEYS)
    return _labelled(report, document_label(F.col("cik"), F.col("accession"), F.col("extension")))


def datetime_report(filing: DataFrame) -> DataFrame:
    """Per exact second, labelled ``yyyy-MM-dd HH:mm:ss``; no buckets, no empty seconds."""
    return _labelled(traffic_by(filing, ["ts"]), utc_text(F.col("ts")))


def not_found_report(filing: DataFrame) -> DataFrame:
    """The document report over 404 responses only."""
    return document_report(not_found(filing))


def status_breakdown(filing: DataFrame) -> DataFrame:
    """Per general class (404 on its own): hits, tx_amount, visitors and the no-referrer count."""
    keyed = filing.withColumn("_code", general_code(F.col("status")))
    report = traffic_by(keyed, ["_code"], with_avg=False, extra_sums=["no_refer"])
    return report.select(general_class(F.col("_code")).alias("label"), "hits", "tx_amount", "visitors", "no_refer")


def general_report(filing: DataFrame) -> DataFrame:
    """One row of site totals over :func:`status_breakdown`.

    visitors is the sum of the per-class distinct counts (so one visitor seen
    with a 403 and a 404 in one second counts twice); with_referer is hits minus
    the no-referrer count; successful is 2xx and 3xx, failed everything else.
    Every figure is 0 rather than null when nothing qualifies; bytes beyond a bigint are null.
    """
    b = status_breakdown(filing)
    label = F.col("label")
    ok = label.isin(report_class(F.lit(200)), report_class(F.lit(300)))

    def total(c) -> F.Column:
        return F.coalesce(F.sum(c), F.lit(0)).cast("long")

    totals = b.agg(
        total(F.col("hits")).alias("hits"),
        F.when(F.count_if(F.col("tx_amount").isNull()) == 0, as_bigint(F.coalesce(exact_sum("tx_amount"), F.lit(0)))).alias("tx_amount"),
        total(F.col("visitors")).alias("visitors"),
        total(F.col("no_refer")).alias("_no_refer"),
        total(F.when(label == general_class(F.lit(404)), F.col("hits"))).alias("not_found"),
        total(F.when(ok, F.col("hits"))).alias("successful"),
    )
    return totals.select(
        "hits",
        "tx_amount",
        "visitors",
        (F.col("hits") - F.col("_no_refer")).alias("with_referer"),
        "not_found",
        "successful",
        (F.col("hits") - F.col("successful")).alias("failed"),
    )


def named_report(filing: DataFrame, name: str) -> DataFrame:
    """The report called ``name`` (one of :data:`REPORT_NAMES`); unknown names fail."""
    builders = {
        "status": status_report,
        "ip": ip_report,
        "doc": document_report,
        "datetime": datetime_report,
        "not-found": not_found_report,
        "general": general_report,
    }
    if name not in builders:
        raise ValueError(f"unknown report {name!r}; expected one of {', '.join(REPORT_NAMES)}")
    return builders[name](filing)


def status_classes(filing: DataFrame) -> DataFrame:
    """Each distinct status with its label under all four schemes."""
    s = F.col("status")
    return filing.select("status").distinct().select(
        "status",
        report_class(s).alias("report_class"),
        general_class(s).alias("general_class"),
        monitor_class(s).alias("monitor_class"),
        volume_class(s.cast("string")).alias("volume_class"),
    )


def filer_report(filing: DataFrame) -> DataFrame:
    """Per filer id (one row for the null filer)."""
    return traffic_by(filing, ["cik"])


def hourly_traffic(filing: DataFrame) -> DataFrame:
    """Per UTC clock hour with rows."""
    return traffic_by(filing.withColumn("hour_start", hour_start(F.col("ts"))), ["hour_start"])


def top_documents(filing: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` most downloaded documents with a known filer, ranked by hits then label."""
    return top_overall(document_report(filing.where(F.col("cik").isNotNull())), k)


def top_not_found_documents(filing: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` documents most often answered 404."""
    return top_documents(not_found(filing), k)


def top_addresses(filing: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` busiest client addresses, ranked by hits then address."""
    return top_overall(traffic_by(filing, ["ip"]), k, label="ip")


# Entry points over a data folder ------------------------------------------------


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, DOWNLOAD_LOG)


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_filing_log(_raw(spark, data_dir))


def filer_peers_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filers whose filings one address downloaded on the same day."""
    return filer_peers(_clean(spark, data_dir))


def filing_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every download-log row with one UTC ``ts`` in place of date, time, zone and browser."""
    return with_event_time(_raw(spark, data_dir))


def filing_complete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Download-log rows with every field present, before any type conversion."""
    return drop_incomplete(with_event_time(_raw(spark, data_dir)))


def filing_clean_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The download-log rows cleaning drops, unchanged, so they can be inspected."""
    return filing_rejects(_raw(spark, data_dir))


def status_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each status of the cleaned log under the four labelling schemes."""
    return status_classes(_clean(spark, data_dir))


def report_status_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per general status class: hits, bytes, visitors, no-referrer count."""
    return status_breakdown(_clean(spark, data_dir))


def report_status_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status-class report with estimated visitors."""
    filing = _clean(spark, data_dir).withColumn("label", report_class(F.col("status")))
    return traffic_by_approx(filing, ["label"], FILING_VISITOR)


def report_ip_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-address report with estimated visitors."""
    filing = _clean(spark, data_dir).withColumn("label", F.col("ip"))
    return traffic_by_approx(filing, ["label"], FILING_VISITOR)


def report_document_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-document report with estimated visitors."""
    report = traffic_by_approx(_clean(spark, data_dir), _DOC_KEYS, FILING_VISITOR)
    return _labelled(report, document_label(F.col("cik"), F.col("accession"), F.col("extension")))


def report_filer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per filer id: the four measures, no summary rows."""
    return filer_report(_clean(spark, data_dir))


def filing_traffic_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC hour: the four measures."""
    return hourly_traffic(_clean(spark, data_dir))


def top_documents_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 most downloaded documents."""
    return top_documents(_clean(spark, data_dir))


def top_ips_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 busiest client addresses."""
    return top_addresses(_clean(spark, data_dir))


def top_not_found_documents_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 documents most often answered 404."""
    return top_not_found_documents(_clean(spark, data_dir))


def report_with_summary(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A named report of the cleaned log with its Min, Max and Sum rows, in output order."""
    return with_summary(named_report(_clean(spark, data_dir), name))


def report_rows(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A named report of the cleaned log: its rows only, in no particular order."""
    return named_report(_clean(spark, data_dir), name)


def report_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per report status class: hits, bytes, average bytes, visitors."""
    return report_rows(spark, data_dir, "status")


def report_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per client address."""
    return report_rows(spark, data_dir, "ip")


def report_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document."""
    return report_rows(spark, data_dir, "doc")


def report_datetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per exact second."""
    return report_rows(spark, data_dir, "datetime")


def report_not_found(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, 404 responses only."""
    return report_rows(spark, data_dir, "not-found")


def report_general(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one row of site totals."""
    return general_report(_clean(spark, data_dir))


def report_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The status report in compact form (label, hits, visitors), by hits ascending."""
    return compact(sort_report(status_report(_clean(spark, data_dir))))


def filing_not_found(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the cleaned log answered 404."""
    return not_found(_clean(spark, data_dir))


def busy_address_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Address ranges with a thousandth of the downloads or more, without the busy ranges inside them."""
    return busy_ranges(clean_filing_log(read_table(spark, data_dir, DOWNLOAD_LOG)))
