"""Status volume of the download log read loosely as text lines.

Per status class (by the first character of the code text): hits, visitors,
and bytes sent in MiB, total and per hit. This is the cheap path for raw log
files: no CSV parsing, no date validation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.measures import decimal_text, mib_per_hit, mib_rounded
from loglens.functions.status import volume_class
from loglens.operators.lines import ingest_filing_lines
from loglens.sources.tables import DOWNLOAD_LINES, read_table

#: Visitor identity of the volume report: address, date, time, zone and filer texts.
FIVE_FIELD_VISITOR = ("ip", "date", "time", "zone", "cik")
#: The wider identity that also distinguishes code and size.
SEVEN_FIELD_VISITOR = ("ip", "date", "time", "zone", "cik", "code", "size")


def status_volume_report(records: DataFrame, visitor_cols: Sequence[str] = FIVE_FIELD_VISITOR) -> DataFrame:
    """Per class: hits, exact visitors over ``visitor_cols``, tx_mib and avg_tx_mib.

    Records whose code text starts with anything but 2-5 are left out. Both MiB
    figures are rounded half-even to two decimals after dividing the unrounded
    total; a NaN size makes them NaN. Visitors are counted with two aggregation
    levels (map-side combined), so a hot class does not gather its rows in one task.
    """
    labelled = records.withColumn("label", volume_class(F.col("code"))).where(F.col("label").isNotNull())
    inner = ["label", *[c for c in visitor_cols if c != "label"]]
    level1 = labelled.groupBy(*inner).agg(F.count(F.lit(1)).alias("_hits"), F.sum("size").alias("_tx"))
    out = level1.groupBy("label").agg(
        F.sum("_hits").alias("hits"), F.count(F.lit(1)).alias("visitors"), F.sum("_tx").alias("_tx")
    )
    return out.select(
        "label",
        "hits",
        "visitors",
        mib_rounded(F.col("_tx")).alias("tx_mib"),
        mib_per_hit(F.col("_tx"), F.col("hits")).alias("avg_tx_mib"),
    )


def volume_lines(volume: DataFrame) -> DataFrame:
    """One text line per class: label, a tab, then ``hits=..,visitors=..,txAmount=..,txAverageAmount=..``."""
    return volume.select(
        F.concat(
            F.col("label"),
            F.lit("\thits="),
            F.col("hits").cast("string"),
            F.lit(",visitors="),
            F.col("visitors").cast("string"),
            F.lit(",txAmount="),
            decimal_text(F.col("tx_mib")),
            F.lit(",txAverageAmount="),
            decimal_text(F.col("avg_tx_mib")),
        ).alias("value")
    )


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, DOWNLOAD_LINES).select("value")


def status_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status volume over positionally ingested lines."""
    return status_volume_report(ingest_filing_lines(_lines(spark, data_dir)))


def status_volume_seven_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status volume with visitors over seven fields (code and size too)."""
    return status_volume_report(ingest_filing_lines(_lines(spark, data_dir)), SEVEN_FIELD_VISITOR)


def status_volume_collapsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status volume over lines whose empty fields were skipped, shifting later fields left."""
    return status_volume_report(ingest_filing_lines(_lines(spark, data_dir), collapse_empty=True))
