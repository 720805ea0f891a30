"""How document filters overlap: what each one removes at every place of every order, and its fair share.

What a filter removes at some step depends only on which filters ran before it, not on
their order. So documents are tallied by the set of filters that they fail, and the
tallies give what each of the 2**n sets of filters (a coalition) removes together. Every
step of every order is then the difference of two coalitions. The Shapley values come from
the same table: they are the exact solution of a least-squares problem over the coalitions,
weighted by the Shapley kernel, whose values add up to what all filters remove.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import permutations
from math import comb, factorial

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.session import checkpoint_root

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def text_failures(text: Column, words: Column) -> list[Column]:
    """Whether a text (and its words) is short, repetitive, shouting or full of symbols."""
    size, letters = F.size(words).cast("bigint"), F.length(text).cast("bigint")
    return [size < 100, F.size(F.array_distinct(words)).cast("bigint") * 100 < size * 80,
            F.regexp_count(text, F.lit("[A-Z]")).cast("bigint") * 100 > letters * 10, text.rlike(r"[#$%&*|]")]


def failed_filters(docs: DataFrame) -> DataFrame:
    """(doc_id, part, failed) for each row: ``part`` is its ``lang``, bit k of ``failed`` tells that it fails filter k.

    The filters are those of :func:`text_failures` and, last, being the same text as a row
    with a smaller id. Copies are found by the SHA-256 of the text; no task gathers them.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    texts = docs.select("doc_id", F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part"), text.alias("text"),
                        F.array_remove(F.split(text, WHITE_SPACE), "").alias("words"))
    bits = sum((F.when(fails, 1 << k).otherwise(0) for k, fails in enumerate(text_failures(F.col("text"), F.col("words")))), F.lit(0))
    marked = texts.select("doc_id", "part", bits.alias("bits"), F.unhex(F.sha2("text", 256)).alias("same")).checkpoint()
    first = marked.where("doc_id is not null").groupBy("same").agg(F.min("doc_id").alias("first_id")).withColumnRenamed("same", "first_same")
    # Joined on the id too, so a text with a third of all rows is no hot key.
    marked = marked.join(first, (F.col("same") == F.col("first_same")) & (F.col("doc_id") == F.col("first_id")), "left")
    copy = F.col("doc_id").isNotNull() & F.col("first_id").isNull()
    return marked.select("doc_id", "part", (F.col("bits") + F.when(copy, 16).otherwise(0)).alias("failed"))


def shapley(removed: list[int], n: int) -> list[Fraction]:
    """Shapley value of each of ``n`` filters from what each coalition (a bit mask) removes.

    The normal equations of the kernel-weighted squares, with one multiplier for the sum of
    the values, are solved in fractions.
    """
    rows = [[Fraction(0)] * (n + 2) for _ in range(n + 1)]
    for coalition in range(1, 2 ** n - 1):
        size = coalition.bit_count()
        weight = Fraction(n - 1, comb(n, size) * size * (n - size))
        inside = [k for k in range(n) if coalition >> k & 1]
        for i in inside:
            rows[i][-1] += weight * removed[coalition]
            for j in inside:
                rows[i][j] += weight
    for k in range(n):
        rows[k][n] = rows[n][k] = Fraction(1)
    rows[n][-1] = Fraction(removed[-1])
    for k in range(n + 1):
        pivot = next(r for r in range(k, n + 1) if rows[r][k])
        rows[k], rows[pivot] = rows[pivot], rows[k]
        rows[k] = [x / rows[k][k] for x in rows[k]]
        for r in range(n + 1):
            if r != k and rows[r][k]:
                rows[r] = [x - rows[r][k] * y for x, y in zip(rows[r], rows[k])]
    return [row[-1] for row in rows[:n]]


def coalitions(failed: DataFrame, n: int, lost: list[str]) -> DataFrame:
    """(part, coalition, docs, removed, and ``lost`` columns): what each of the 2**n sets of filters removes of each part."""
    tallies = failed.groupBy("part", "failed").agg(F.count(F.lit(1)).alias("docs"), *(F.count_if(F.col(c)).alias(c) for c in lost))
    hit = F.col("failed").bitwiseAND(F.col("coalition")) != 0
    every = F.explode(F.sequence(F.lit(0), F.lit(2 ** n - 1))).alias("coalition")
    return tallies.select("*", every).groupBy("part", "coalition").agg(
        F.sum("docs").alias("docs"), *(F.sum(F.when(hit, F.col(of)).otherwise(0)).alias(c) for c, of in [("removed", "docs"), *((c, c) for c in lost)]))


def filter_steps(failed: DataFrame, names: str, lost: list[str]) -> DataFrame:
    """What each filter removes at each step of every order, for each part.

    ``failed`` has one row for each document: ``part``, ``failed`` (bit k: it fails the
    filter called ``names[k]``) and a boolean column for each of ``lost``. The result has
    part, filter_order, step (from 1) and these counts of documents: kept after the step,
    removed by it, redundant (fail its filter, removed earlier), unique_fails (fail no
    other filter), each of ``lost`` among those removed, and shapley (what its filter
    removes, summed over all orders). Parts without documents have no rows.
    """
    n = len(names)
    counts = ["kept", "removed", "redundant", "unique_fails", *lost, "shapley"]

    def steps(table: pd.DataFrame) -> pd.DataFrame:
        table = table.sort_values("coalition")
        docs, part, everything = int(table["docs"].iloc[0]), table["part"].iloc[0], 2 ** n - 1
        removed, *others = (table[c].tolist() for c in ["removed", *lost])
        shares = [int(share * factorial(n)) for share in shapley(removed, n)]
        rows = []
        for order in permutations(range(n)):
            before = 0
            for step, k in enumerate(order, 1):
                after = before | 1 << k
                here = removed[after] - removed[before]
                rows.append((part, "".join(names[i] for i in order), step, docs - removed[after], here, removed[1 << k] - here,
                             removed[everything] - removed[everything ^ 1 << k], *(o[after] - o[before] for o in others), shares[k]))
                before = after
        return pd.DataFrame(rows, columns=["part", "filter_order", "step", *counts])

    return coalitions(failed, n, lost).groupBy("part").applyInPandas(
        steps, "part string, filter_order string, step int, " + ", ".join(f"{c} bigint" for c in counts))


def audit_text_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """:func:`filter_steps` of five text filters over ``docs``, by language, with the good and toxic documents lost.

    A: under 100 words; B: under 80 different words in 100; C: over 10 capitals A-Z in 100
    characters; D: holds one of ``#$%&*|``; E: the same text as a row with a smaller id.
    Null texts are empty ones, a null language is the empty one. A row without an id is
    never a copy and has no label; rows with the same id are judged alone, and of
    repeated labels any 1 counts. Other columns are not read.
    """
    checkpoint_root(docs.sparkSession)
    known = labels.where("doc_id is not null").groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good_lost"), F.max(F.col("toxic") == 1).alias("toxic_lost"))
    return filter_steps(failed_filters(docs).join(known, "doc_id", "left"), "ABCDE", ["good_lost", "toxic_lost"])
