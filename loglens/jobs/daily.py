"""Daily reports of the download log, kept up to date as log files arrive.

A store has three folders: ``log`` with the cleaned rows of every load by day, ``reports``
with the finished reports by day, and ``loaded`` with the files loaded so far. A load reads
new files only, and computes the reports of the days they touch from the stored rows of
these days. Its last step adds its files to ``loaded``: a load that fails before is
ignored, and the next one takes its files again.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.measures import document_label
from loglens.functions.status import report_class
from loglens.functions.timefmt import utc_text
from loglens.operators.filing import clean_filing_log
from loglens.operators.traffic import traffic_by
from loglens.sources.filing import read_filing_csv
from loglens.sources.tables import is_directory

DOCUMENT = ("cik", "accession", "extension")


def daily_reports(filing: DataFrame) -> DataFrame:
    """(day, report, label, hits, tx_amount, avg_tx, visitors) of a cleaned log with its UTC ``day``.

    The reports are ``status``, ``ip``, ``doc``, ``datetime`` and ``not-found``. Each row is
    tagged with the groups it counts in, so one aggregation makes them all.
    """
    nothing, document = [F.lit(None).cast(filing.schema[c].dataType).alias(c) for c in DOCUMENT], [F.col(c) for c in DOCUMENT]

    def group(report: str, label=F.lit(None).cast("string"), of=nothing):
        return F.struct(F.lit(report).alias("report"), label.alias("label"), *of)

    groups = F.array(group("status", report_class(F.col("status"))), group("ip", F.col("ip")), group("datetime", utc_text(F.col("ts"))),
                     group("doc", of=document), F.when(F.col("status") == 404, group("not-found", of=document)))
    tagged = filing.select("day", F.col("ip").alias("_ip"), "ts", "crawler", "bytes", F.explode(F.array_compact(groups)).alias("g"))
    rows = traffic_by(tagged.select("day", "_ip", "ts", "crawler", "bytes", "g.*"), ["day", "report", "label", *DOCUMENT], ("_ip", "ts", "crawler"))
    return rows.select("day", "report", F.coalesce("label", F.when(F.col("report").isin("doc", "not-found"), document_label(*document))).alias("label"),
                       "hits", "tx_amount", "avg_tx", "visitors")


def load_files(spark: SparkSession, src: str | Sequence[str], store: str) -> DataFrame:
    """Load the CSV files under ``src`` that ``store`` does not have yet; returns all stored reports.

    Days that no new file touches stay as they are. Neither the order of the files nor
    how many are loaded at a time changes the result. One load at a time may run on a store.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(src).select("path")
    loads = spark.createDataFrame([], "path string, load string")
    if is_directory(spark, f"{store}/loaded"):
        loads = spark.read.parquet(f"{store}/loaded")
    new = [r.path for r in files.join(loads, "path", "left_anti").orderBy("path").collect()]
    if new:
        load = uuid.uuid4().hex
        rows = clean_filing_log(read_filing_csv(spark, new)).withColumns({"day": F.to_date("ts"), "load": F.lit(load)})
        rows.write.mode("append").partitionBy("load", "day").parquet(f"{store}/log")
        log = spark.read.parquet(f"{store}/log")
        days = [r.day for r in log.where(F.col("load") == load).select("day").distinct().collect()]
        counted = [load, *(r.load for r in loads.select("load").distinct().collect())]
        if days:
            touched = daily_reports(log.where(F.col("load").isin(counted) & F.col("day").isin(days)))
            touched.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(f"{store}/reports")
        spark.createDataFrame([(path, load) for path in new], "path string, load string").coalesce(1).write.mode("append").parquet(f"{store}/loaded")
    reports = "report string, label string, hits bigint, tx_amount bigint, avg_tx double, visitors bigint, day date"
    stored = spark.read.schema(reports).parquet(f"{store}/reports") if is_directory(spark, f"{store}/reports") else spark.createDataFrame([], reports)
    return stored.select("day", "report", "label", "hits", "tx_amount", "avg_tx", "visitors")
