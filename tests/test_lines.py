"""Loose ingest of text lines and the status-volume report."""

from __future__ import annotations

import math

from loglens.operators.lines import ingest_filing_lines
from loglens.plans.volume import SEVEN_FIELD_VISITOR, status_volume_report, volume_lines
from tests.rows import lines_df

# Log lines made up for the tests, some deliberately malformed.
HEADER = "ip,date,time,zone,cik,accession,extension,code,size,idx,norefer,noagent,find,crawler,browser"
LINE = "1.2.3.abc,2025-06-02,24:00:07,0.0,1007.0,0000000000-24-000002,.txt,200.0,{size},1.0,0.0,0.0,7.0,0.0,"


def test_headers_blank_short_and_non_numeric_lines_are_dropped(spark):
    lines = [HEADER, "", "a,b,c", LINE.format(size=""), LINE.format(size="-"), LINE.format(size="NaN"),
             LINE.format(size="5.0")]
    rows = ingest_filing_lines(lines_df(spark, lines)).collect()
    assert len(rows) == 2
    assert rows[1].time == "24:00:07" and rows[1].code == "200.0" and rows[1].size == 5.0
    assert math.isnan(rows[0].size)


def test_collapsed_fields_shift_left(spark):
    rows = ingest_filing_lines(lines_df(spark, [LINE.format(size="")]), collapse_empty=True).collect()
    assert len(rows) == 1 and rows[0].size == 1.0  # taken from the index flag
    shifted = "1.2.3.abc,2025-06-02,00:00:01,,1007.0,0000000000-24-000002,.txt,200.0,5.0,1.0,0.0,0.0,7.0,0.0,"
    r = ingest_filing_lines(lines_df(spark, [shifted]), collapse_empty=True).first()
    assert (r.zone, r.cik, r.code, r.size) == ("1007.0", "0000000000-24-000002", "5.0", 1.0)


def test_quoted_comma_is_just_a_comma(spark):
    line = '1.2.3.abc,2025-06-02,00:00:01,0.0,1007.0,0000000000-24-000002,"a,b.htm",200.0,5.0,1.0,0.0,0.0,7.0,0.0,'
    r = ingest_filing_lines(lines_df(spark, [line])).first()
    assert r.code == "b.htm\"" and r.size == 200.0


def test_volume_visitors_and_text(spark):
    lines = [
        LINE.format(size="1048576.0"),
        LINE.format(size="1048576.0"),
        LINE.format(size="524288.0").replace(",200.0,", ",404.0,"),
        LINE.format(size="1.0").replace(",200.0,", ",101.0,"),
    ]
    records = ingest_filing_lines(lines_df(spark, lines))
    volume = {r.label: r for r in status_volume_report(records).collect()}
    assert set(volume) == {"2xx Success", "4xx Client errors"}
    ok = volume["2xx Success"]
    assert (ok.hits, ok.visitors, ok.tx_mib, ok.avg_tx_mib) == (2, 1, 2.0, 1.0)
    text = sorted(r.value for r in volume_lines(status_volume_report(records)).collect())
    assert text == ["2xx Success\thits=2,visitors=1,txAmount=2,txAverageAmount=1",
                    "4xx Client errors\thits=1,visitors=1,txAmount=0.5,txAverageAmount=0.5"]


def test_seven_field_visitors_tell_sizes_apart(spark):
    lines = [LINE.format(size="1.0"), LINE.format(size="2.0"), LINE.format(size="NaN"), LINE.format(size="NaN")]
    records = ingest_filing_lines(lines_df(spark, lines))
    assert status_volume_report(records).first().visitors == 1
    seven = status_volume_report(records, SEVEN_FIELD_VISITOR).first()
    assert seven.visitors == 3
    assert math.isnan(seven.tx_mib)


def test_number_text_format(spark):
    df = spark.createDataFrame(
        [("x", 1, 1, 13388795.21, 0.26), ("y", 1, 1, 0.0, 10.5), ("z", 1, 1, float("nan"), float("nan"))],
        "label string, hits long, visitors long, tx_mib double, avg_tx_mib double",
    )
    got = sorted(r.value for r in volume_lines(df).collect())
    assert got == [
        "x\thits=1,visitors=1,txAmount=13388795.21,txAverageAmount=0.26",
        "y\thits=1,visitors=1,txAmount=0,txAverageAmount=10.5",
        "z\thits=1,visitors=1,txAmount=\ufffd,txAverageAmount=\ufffd",
    ]
