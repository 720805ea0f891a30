"""The batch report job: CSV download log in, one report's two CSV outputs out.

For a report other than ``general`` the job writes

* ``<out>/summary``: the report rows by hits ascending (ties by label), then
  the ``Min``, ``Max`` and ``Sum`` rows;
* ``<out>/report``: label, hits and visitors of the report rows, same order.

For ``general`` it writes the one totals row to ``<out>/report`` and an empty
``<out>/summary``. Both folders are replaced; ``merge`` gives one file each.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators.filing import clean_filing_log
from loglens.operators.summary import append_summary, compact, sort_report
from loglens.plans.downloads import REPORT_NAMES, general_report, named_report
from loglens.schemas import COMPACT_SCHEMA, GENERAL_SCHEMA, REPORT_SCHEMA
from loglens.session import work_path
from loglens.sinks.files import read_written_csv, remove_path, write_report
from loglens.sources.filing import read_filing_csv


def check_report_name(report: str) -> None:
    if report not in REPORT_NAMES:
        raise ValueError(f"unknown report {report!r}; expected one of {', '.join(REPORT_NAMES)}")


def write_named_report(filing: DataFrame, report: str, out: str, merge: bool = False) -> DataFrame:
    """Compute ``report`` over a cleaned log, write its two folders, return the summary as written."""
    check_report_name(report)
    spark = filing.sparkSession
    if report == "general":
        write_report(general_report(filing), f"{out}/report", merge)
        write_report(spark.createDataFrame([], REPORT_SCHEMA), f"{out}/summary", merge)
        return read_written_csv(spark, f"{out}/report", GENERAL_SCHEMA)
    # The sorted report rows feed two outputs and the summary totals; keep them rather
    # than aggregating and sorting the log three times. Lost blocks are recomputed.
    rows = sort_report(named_report(filing, report)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_report(append_summary(rows), f"{out}/summary", merge)
        write_report(compact(rows), f"{out}/report", merge)
    finally:
        rows.unpersist()
    return read_written_csv(spark, f"{out}/summary", REPORT_SCHEMA, in_order=True)


def run_report(spark: SparkSession, report: str, src: str, out: str, merge: bool = False) -> DataFrame:
    """Read the CSV log under ``src``, clean it, write ``report`` under ``out``.

    Returns the summary rows as written (the totals row for ``general``).
    An unknown report name fails before anything is read.
    """
    check_report_name(report)
    return write_named_report(clean_filing_log(read_filing_csv(spark, src)), report, out, merge)


def stored_by_visitor(filing: DataFrame, table: str, path: str) -> DataFrame:
    """A cleaned log written under ``path`` as the new table ``table``, in buckets by address and second."""
    spark = filing.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    filing.repartition(buckets, "ip", "ts").write.bucketBy(buckets, "ip", "ts").option("path", path).format("parquet").saveAsTable(table)
    return spark.table(table)


def run_all_reports(spark: SparkSession, src: str, out: str, merge: bool = False) -> DataFrame:
    """Read and clean the log once, then write all six reports to ``<out>/<name>``.

    The cleaned log is written once as Parquet under the shared checkpoint
    folder, so every report reads only the columns it needs and a lost
    executor never forces the CSV to be parsed again. Its files are buckets by
    address and second: all rows of a visitor are in one of them, so no report
    has to shuffle the log again to count visitors. The reports run as
    concurrent jobs. Returns, per report and output folder, the number of rows
    written.
    """
    staging = work_path(spark, "cleaned-log")
    table = f"cleaned_log_{uuid.uuid4().hex}"
    try:
        filing = stored_by_visitor(clean_filing_log(read_filing_csv(spark, src)), table, staging)
        # The six reports are independent jobs; submitted together, the
        # scheduler overlaps one report's small final stages with another's scans.
        with ThreadPoolExecutor(max_workers=len(REPORT_NAMES)) as pool:
            futures = [pool.submit(write_named_report, filing, name, f"{out}/{name}", merge) for name in REPORT_NAMES]
            for future in futures:
                future.result()
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        remove_path(spark, staging)
    parts = []
    for name in REPORT_NAMES:
        for part, schema in (("summary", REPORT_SCHEMA), ("report", GENERAL_SCHEMA if name == "general" else COMPACT_SCHEMA)):
            folder = f"{out}/{name}/{part}"
            df = read_written_csv(spark, folder, schema)
            parts.append(df.agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("report"), F.lit(part).alias("output"), F.lit(folder).alias("path"), "rows"))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result
