"""How the sources of each language differ in their words.

Every task folds whole documents into stripes: for each term the number of documents that
have it and its occurrences in each source. A full table of stripes is passed on (a spill)
and started anew, and Spark merges the spills by key. So a frequent word costs one row for
each spill and source, however often it occurs. The merged stripes of the terms that
enough documents have give the divergences directly.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from loglens.session import checkpoint_root

#: ASCII letters in lower case, bytes of other characters as they are, anything else a space.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or 97 <= c <= 122 else 32 for c in range(256))
#: Terms and documents that a task folds before it passes its stripes on.
HELD, DOCS_HELD = 1 << 18, 1 << 20
#: Most sources of all languages whose totals are sent to every task; more are joined by a shuffle.
SENT = 100_000
#: A stripe has one number for each source: its occurrences, plus this for each document.
DOC = 1 << 42


def _folded(batches):
    """Stripes of (lang, source, text) rows as (lang, term, source, n), ``n`` as in ``DOC``."""
    stripes, terms_held, docs_held = defaultdict(dict), 0, 0
    for batch in batches:
        for lang, source, text in zip(*(c.to_pylist() for c in batch.columns)):
            terms = stripes[lang]
            terms_held -= len(terms)
            for term, n in Counter(text.translate(FOLD).split()).items():
                stripe = terms.get(term)
                if stripe is None:
                    terms[term] = {source: n + DOC}
                else:
                    stripe[source] = stripe.get(source, 0) + n + DOC
            terms_held, docs_held = terms_held + len(terms), docs_held + 1
            if terms_held >= HELD or docs_held >= DOCS_HELD:
                yield from _spilled(stripes)
                stripes, terms_held, docs_held = defaultdict(dict), 0, 0
    yield from _spilled(stripes)


def _spilled(stripes, rows: int = 1 << 16):
    for lang, terms in stripes.items():
        terms = iter(terms.items())
        while part := list(islice(terms, rows)):
            source = [s for _, stripe in part for s in stripe]
            term = pa.array([t for t, _ in part], pa.binary()).cast(pa.string()).take(pa.array(np.repeat(np.arange(len(part)), [len(s) for _, s in part])))
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(source), pa.string()), term, pa.array(source, pa.string()),
                                              pa.array([n for _, stripe in part for n in stripe.values()], pa.int64())], ["lang", "term", "source", "n"])


def scaled(count: np.ndarray, total: np.ndarray, unit_thousands: int = 3) -> np.ndarray:
    """floor(1000**3 * count / total) in whole numbers, by long division; exact for totals up to 9e15."""
    result = np.zeros_like(count)
    for _ in range(unit_thousands):
        count = count * 1000
        result = result * 1000 + count // total
        count = count % total
    return result


def _divergences(top: int, prior: int):
    """Task that turns merged stripes into partial sums of pairs of sources and the best terms of each source."""

    def per_task(batches):
        pairs = {}
        for batch in batches:
            stripes, langs, names = batch["stripe"], np.array(batch["lang"].to_pylist(), object), batch["term"]
            entries, sizes = stripes.flatten(), np.diff(stripes.offsets.to_numpy())
            source, n, row = np.array(entries.field("source").to_pylist(), object), entries.field("n").to_numpy(), np.repeat(np.arange(len(sizes)), sizes)
            out = []
            for lang in set(langs):
                rows = np.flatnonzero(langs == lang)
                groups, terms = batch["groups"][rows[0]].as_py(), batch["terms"][rows[0]].as_py()
                place, mine = {g["source"]: k for k, g in enumerate(groups)}, langs[row] == lang
                counts = np.zeros((len(rows), len(groups)), np.int64)
                counts[np.searchsorted(rows, row[mine]), [place[s] for s in source[mine]]] = n[mine]
                totals = np.array([g["total"] for g in groups], np.int64)
                share = 1 + scaled(counts + prior, totals + prior * terms)
                whole = 1 + scaled(counts.sum(axis=1) + prior, totals.sum() + prior * terms)
                if lang not in pairs:
                    pairs[lang] = (groups, np.zeros((len(groups), len(groups)), np.int64))
                for k in range(len(groups)):
                    pairs[lang][1][k] += np.abs(share - share[:, k:k + 1]).sum(axis=0)
                    above = np.flatnonzero((counts[:, k] > 0) & (share[:, k] > whole))
                    value = share[above, k] - whole[above]
                    # The best of this batch, and all that are as good as its last one.
                    above = above[value >= np.partition(value, -top)[-top]] if len(above) > top else above
                    out += [(lang, groups[k]["source"], "term", names[rows[i]].as_py(), int(share[i, k] - whole[i])) for i in above]
            yield _rows(out)
        for lang, (groups, value) in pairs.items():
            yield _rows([(lang, a["source"], "pair", b["source"], int(value[i, j])) for i, a in enumerate(groups)
                         for j, b in enumerate(groups) if i != j])

    return per_task


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * 5
    return pa.RecordBatch.from_arrays([*(pa.array(c, pa.string()) for c in columns[:4]), pa.array(columns[4], pa.int64())],
                                      ["lang", "source", "part", "item", "value"])


def source_divergence(docs: DataFrame, least: int = 30, top: int = 50, prior: int = 5) -> DataFrame:
    """(lang, source, part, item, value, rank) for each source of each language.

    Terms are runs of letters and non-ASCII characters, A-Z in lower case; each language
    keeps those that ``least`` of its documents have. A source gives a kept term the share
    1 + floor(10**9 * (count + prior) / (total + prior * kept terms)). Part ``pair`` has
    every other source of the language, with the summed differences of all shares; part
    ``term`` the ``top`` terms that the source has more often than its language, with
    the difference. Ranks go from the largest value, ties by item.

    Null texts, languages and sources are empty ones. Repeated rows count each time.
    Sources without terms take part; an empty table has no rows. The number of sources in
    a language is at most the square root of its result's rows, so a list of them is small.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    spilled = docs.withColumn("text", F.col("text").cast("binary")).mapInArrow(_folded, "lang string, term string, source string, n bigint")
    # One shuffle serves both steps; a frequent word has one row in it for each spill and source.
    merged = spilled.repartition("lang", "term").groupBy("lang", "term", "source").agg(
        F.sum(F.shiftright("n", DOC.bit_length() - 1)).alias("docs"), F.sum(F.col("n").bitwiseAND(F.lit(DOC - 1))).alias("n"))
    merged = merged.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("stripe"))
    kept = merged.where(F.col("docs") >= least).select("lang", "term", "stripe").checkpoint()
    totals = kept.select("lang", F.explode("stripe").alias("entry")).groupBy("lang", "entry.source").agg(F.sum("entry.n").alias("total"))
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").select(
        "lang", "source", F.coalesce("total", F.lit(0)).alias("total")).checkpoint()
    languages = groups.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("source", "total"))).alias("groups")).join(
        kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms")), "lang")
    languages = F.broadcast(languages) if groups.count() <= SENT else languages
    found = kept.join(languages, "lang").mapInArrow(_divergences(top, prior), "lang string, source string, part string, item string, value bigint")
    # Pairs of a language without kept terms differ by nothing.
    others = groups.select("lang", F.col("source").alias("item"))
    pairs = groups.join(others, "lang").where("source <> item").select("lang", "source", F.lit("pair").alias("part"), "item", F.lit(0).cast("bigint").alias("value"))
    values = found.union(pairs).groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    rank = F.row_number().over(W.partitionBy("lang", "source", "part").orderBy(F.col("value").desc(), "item"))
    return values.withColumn("rank", rank).where((F.col("part") == "pair") | (F.col("rank") <= top))
