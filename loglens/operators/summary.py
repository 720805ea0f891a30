"""Summary rows, ordering and the compact form of batch reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.functions.measures import as_bigint, exact_sum
from loglens.schemas import REPORT_SCHEMA

#: Labels of the summary rows, in output order.
SUMMARY_LABELS = ("Min", "Max", "Sum")

_MEASURES = ("hits", "tx_amount", "visitors")


def summary_rows(report: DataFrame) -> DataFrame:
    """Three rows ``Min``, ``Max``, ``Sum`` over a report's rows, with a ``_pos`` of 0, 1, 2.

    Each of hits, tx_amount and visitors is aggregated independently; avg_tx is
    0.0. One global aggregation (partial per partition, then a single tiny
    merge); an empty report gives the three rows with null measures. A sum that a bigint cannot
    hold, or over a row whose own total it cannot hold, is null.
    """
    def total(measure: str) -> Column:
        return F.when(F.count_if(F.col(measure).isNull()) == 0, as_bigint(exact_sum(measure)))

    funcs = {"Min": F.min, "Max": F.max, "Sum": total}
    totals = report.agg(*[funcs[s](m).cast("long").alias(f"{s}_{m}") for s in SUMMARY_LABELS for m in _MEASURES])
    rows = F.array(
        *[
            F.struct(
                F.lit(s).alias("label"),
                F.col(f"{s}_hits").alias("hits"),
                F.col(f"{s}_tx_amount").alias("tx_amount"),
                F.lit(0.0).alias("avg_tx"),
                F.col(f"{s}_visitors").alias("visitors"),
                F.lit(i).alias("_pos"),
            )
            for i, s in enumerate(SUMMARY_LABELS)
        ]
    )
    return totals.select(F.inline(rows))


def with_summary(report: DataFrame) -> DataFrame:
    """The report's rows by hits ascending (ties by label, nulls first), then Min, Max, Sum.

    The result is globally sorted, so writing it keeps that order across files.
    """
    body = report.select(*REPORT_SCHEMA.fieldNames()).withColumn("_section", F.lit(0)).withColumn("_pos", F.lit(0))
    tail = summary_rows(report).withColumn("_section", F.lit(1))
    return (
        body.unionByName(tail)
        .orderBy("_section", "_pos", F.col("hits").asc_nulls_first(), F.col("label").asc_nulls_first())
        .drop("_section", "_pos")
    )


def append_summary(ordered: DataFrame) -> DataFrame:
    """The Min, Max and Sum rows after the rows of a report that is already sorted, without sorting again."""
    return ordered.select(*REPORT_SCHEMA.fieldNames()).union(summary_rows(ordered).select(*REPORT_SCHEMA.fieldNames()))


def sort_report(report: DataFrame) -> DataFrame:
    """A report ordered by hits ascending, ties by label (nulls first)."""
    return report.orderBy(F.col("hits").asc_nulls_first(), F.col("label").asc_nulls_first())


def compact(report: DataFrame) -> DataFrame:
    """Key, hits and visitors only."""
    return report.select("label", "hits", "visitors")
