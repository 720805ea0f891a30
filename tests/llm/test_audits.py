"""Filter audit, source divergence and language shares against brute-force versions on small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from loglens.llm import divergence
from loglens.llm.divergence import source_divergence
from loglens.llm.filter_audit import audit_text_filters, shapley
from loglens.llm.languages import fit_languages, language_column
from loglens.llm.queries import predicted_languages
from loglens.sources.tables import read_table

SPACE = "[\x20\x09-\x0D]"


def audited(rows, labels):
    """Every order applied document by document."""
    parts, first = defaultdict(list), {}
    for doc_id, text, _ in rows:
        if doc_id is not None:
            first[text or ""] = min(first.get(text or "", doc_id), doc_id)
    for doc_id, text, lang in rows:
        text = text or ""
        words = re.findall("[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
                 "D": bool(re.search("[#$%&*|]", text)), "E": doc_id is not None and first[text] < doc_id}
        parts[lang or ""].append(({k for k, v in fails.items() if v}, *labels.get(doc_id, (0, 0))))
    out = {}
    for part, docs in parts.items():
        shares = Counter()
        for order in map("".join, permutations("ABCDE")):
            left = docs
            for step, name in enumerate(order, 1):
                gone = [d for d in left if name in d[0]]
                left = [d for d in left if name not in d[0]]
                shares[name] += len(gone)
                out[part, order, step] = [len(left), len(gone), sum(name in d[0] for d in docs) - len(gone), sum(d[0] == {name} for d in docs),
                                          sum(d[1] for d in gone), sum(d[2] for d in gone)]
        for (p, order, step), row in out.items():
            if p == part:
                row.append(shares[order[step - 1]])
    return {k: tuple(v) for k, v in out.items()}


def test_filter_steps_equal_applying_every_order(spark):
    rng = random.Random(3)
    pieces = ["one ", "Two ", "THREE\t", "f#ur ", "fünf\n", "word%d "]
    rows = [(k, "".join(p % k if "%" in p else p for p in rng.choices(pieces, k=rng.choice([3, 40, 99, 100, 150]))), rng.choice(["en", "de", None, ""]))
            for k in range(60)]
    rows += [(k, " ".join(f"w{i}" for i in range(120 + k % 2)), "en") for k in range(60, 70)] + [(70, None, "en"), (71, "", "en"), (None, "", "fr"), (5, "x", "en"), (5, "x", "en")]
    labels = {k: (k % 2, int(k % 5 == 0)) for k in range(0, 72, 3)}
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id bigint, text string, lang string, failed string")
    marks = spark.createDataFrame([(k, *v) for k, v in labels.items()] + [(None, 1, 1), (3, None, None)], "doc_id bigint, quality int, toxic int")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in audit_text_filters(docs, marks).collect()}
    assert got == audited(rows, labels) and len(got) == 600 * 4
    assert audit_text_filters(docs.limit(0), marks).count() == 0


@pytest.mark.parametrize("n", [1, 2, 3, 5])
def test_shapley_equals_the_mean_over_all_orders(n):
    rng = random.Random(n)
    removed = [0] + [rng.randrange(100) for _ in range(2 ** n - 1)]
    want, orders = [Fraction(0)] * n, list(permutations(range(n)))
    for order in orders:
        before = 0
        for k in order:
            want[k] += Fraction(removed[before | 1 << k] - removed[before], len(orders))
            before |= 1 << k
    assert shapley(removed, n) == want


def diverged(rows, least, top):
    """Shares and differences straight from their definition."""
    terms, docs = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in ((r[0] or "", r[1] or "", r[2] or "") for r in rows):
        found = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)]
        terms[lang, source].update(found)
        docs[lang].update(set(found))
    out = set()
    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= least]
        groups = {s: c for (lg, s), c in terms.items() if lg == lang}

        def shares(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10 ** 9 * (counts[t] + 5) // (total + 5 * len(kept)) for t in kept}

        whole = shares(sum(groups.values(), Counter()))
        each = {s: shares(c) for s, c in groups.items()}
        for s in groups:
            pairs = [(-sum(abs(each[s][t] - each[o][t]) for t in kept), o.encode()) for o in groups if o != s]
            best = [(whole[t] - each[s][t], t.encode()) for t in kept if groups[s][t] and each[s][t] > whole[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(best)[:top])):
                out |= {(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(items, 1)}
    return out


def test_divergence_equals_its_definition(spark, monkeypatch):
    monkeypatch.setattr(divergence, "HELD", 20)
    rng = random.Random(4)
    words = ["the", "The", "océan", "ÉTÉ", "a1b", "x-y", "日本", "zeta", "z", "#", "it's"]
    rows = [(rng.choice(["en", "fr", None]), rng.choice(["s1", "s2", "Ä", None]), " ".join(rng.choices(words, k=rng.randrange(12)))) for _ in range(300)]
    rows += [("de", "only", "rare words"), ("de", "other", None), ("de", "s1", ""), ("one", "alone", "x")] + [("en", "s1", "the the")] * 40
    docs = spark.createDataFrame([(*r, "x") for r in rows], "lang string, source string, text string, term string")
    got = {tuple(r) for r in source_divergence(docs, least=30, top=4).collect()}
    assert got == diverged(rows, 30, 4)
    assert source_divergence(docs.limit(0)).count() == 0


def test_shares_are_exact_for_huge_counts():
    counts, totals = np.array([7 * 10 ** 14 + 3, 0, 9 * 10 ** 15]), np.array([9 * 10 ** 15 - 1, 17, 9 * 10 ** 15])
    assert divergence.scaled(counts, totals).tolist() == [10 ** 9 * int(c) // int(t) for c, t in zip(counts, totals)]


@pytest.fixture(scope="module")
def tongues(spark):
    # Made-up texts of two invented languages.
    rng = np.random.default_rng(1)
    north, south = ["skarn", "fjelt", "hrud", "vintr", "skoll", "brakt"], ["oliva", "sereno", "luminosa", "casita", "arena", "mio"]
    rows = [(k, " ".join(rng.choice((north, south)[k % 2], 12)), ("nn", "ss")[k % 2]) for k in range(200)] + [(500, "x", None), (None, "arena", "nn")]
    return fit_languages(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"), parts=1000, part=999)


def test_mixed_texts_have_shares(spark, tongues):
    north, south = "skarn fjelt hrud vintr " * 30, "oliva sereno luminosa casita " * 10
    assert tongues.shares(north) == {"nn": 1.0} and tongues.shares(south.upper()) == {"ss": 1.0}
    both = tongues.shares(north + south)
    assert both == pytest.approx({"nn": 0.75, "ss": 0.25}, abs=0.02)
    assert tongues.shares(north * 3 + "oliva") == {"nn": 1.0}
    texts = spark.createDataFrame([(None,), ("",), ("12 ½ _!",), ("日本",), ("skarn " * 50_000,)], "text string")
    got = [tuple(r[0])[:2] for r in texts.select(language_column(texts.text, tongues)).collect()]
    assert got[:3] == [("und", 0.0)] * 3 and got[3][0] in ("nn", "ss") and got[4] == ("nn", 1.0)


def test_nothing_learned(spark):
    empty = spark.createDataFrame([], "doc_id bigint, text string, lang string")
    assert fit_languages(empty).shares("any text") == {}


def test_held_out_languages(spark, data_root):
    folder = f"{data_root}/sf0.01"
    rows = predicted_languages(spark, folder).join(read_table(spark, folder, "documents").select("doc_id", "lang"), "doc_id").where(
        F.col("held_out") & F.col("lang").isNotNull() & (F.col("lang_pred") != "und")).collect()
    assert len(rows) > 200 and np.mean([r.lang == r.lang_pred for r in rows]) > 0.97
