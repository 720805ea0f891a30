"""Estimated visitors stay within 5% of the exact count (1 below 20) and never exceed hits."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from loglens.operators.filing import clean_filing_log
from loglens.operators.traffic import traffic_by, traffic_by_approx
from loglens.operators.windows import sliding_traffic, sliding_traffic_approx
from loglens.plans import access
from loglens.sources.tables import DOWNLOAD_LOG, read_table


def _check(approx, exact, keys):
    j = approx.alias("a").join(exact.select(*keys, F.col("visitors").alias("exact")).alias("e"),
                               [F.col(f"a.{k}").eqNullSafe(F.col(f"e.{k}")) for k in keys], "full")
    off = F.abs(F.col("visitors") - F.col("exact"))
    bad = j.where(F.col("exact").isNull() | F.col("visitors").isNull() | (F.col("visitors") > F.col("hits"))
                  | F.when(F.col("exact") < 20, off > 1).otherwise(off > 0.05 * F.col("exact")))
    assert j.count() > 0
    assert bad.count() == 0


@pytest.mark.parametrize("keys", [["ip"], ["cik", "accession", "extension"], ["status"]])
def test_report_estimates(spark, data_root, keys):
    clean = clean_filing_log(read_table(spark, f"{data_root}/sf0.01", DOWNLOAD_LOG))
    _check(traffic_by_approx(clean, keys), traffic_by(clean, keys), keys)


def test_monitor_estimates(spark, data_root):
    parsed = access.access_request_url(spark, f"{data_root}/sf0.01")
    _check(sliding_traffic_approx(parsed, F.col("url")), sliding_traffic(parsed, F.col("url")),
           ["window_start", "label"])
    _check(sliding_traffic_approx(parsed, F.col("ip"), visitor_cols=("agent",)),
           sliding_traffic(parsed, F.col("ip"), visitor_cols=("agent",)), ["window_start", "label"])
