"""The corpus pipeline on the odd tables: stages keep the columns, and their decisions hold in the end."""

from __future__ import annotations

import corpus_pipeline
from loglens.llm.leaks import benchmark_leaks
from loglens.llm.personal import find_personal
from loglens.llm.simhash import near_duplicates, one_of_each
from loglens.sources.tables import read_table


def test_stages(spark, data_root):
    folder = f"{data_root}/odd"
    documents = docs = read_table(spark, folder, "documents").cache()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder).cache()
        assert kept.schema.names == docs.schema.names and 0 < kept.count() <= docs.count()
        docs = kept
    assert docs.count() > 0.7 * documents.count()
    mixed = corpus_pipeline.STAGES[-1][1](spark, docs, folder).collect()
    assert {r.doc_id for r in mixed} <= {r.doc_id for r in docs.collect()}
    assert all(not [s for s in find_personal(r.text) if s[2] == "email"] for r in mixed)
    assert benchmark_leaks(docs, read_table(spark, folder, "benchmark")).count() == 0


def test_one_row_of_each_class_stays(spark):
    # Made-up rows: a repeated one, copies, null ids and null texts.
    rows = [(4, "a b c d", "x"), (4, "a b c d", "x"), (2, "a b c d", None), (7, None, "x"), (8, "", None), (None, "only here now", "x"),
            (None, "only here now", "x"), (None, "a b c d", "x"), (9, "quite another text", "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, fingerprint string")
    assert sorted(map(str, one_of_each(docs).collect())) == sorted(map(str, spark.createDataFrame(
        [rows[2], rows[3], rows[5], rows[8]], docs.schema).collect()))
    assert near_duplicates(docs).count() == len(rows) and one_of_each(docs.limit(0)).count() == 0
