"""Classifiers and language models: accuracy on held-out labels, restored words, odd texts."""

from __future__ import annotations

from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from loglens.llm.domain import domain_losses
from loglens.llm.folds import held_out
from loglens.llm.quality import fit_quality, quality_column
from loglens.llm.queries import domain_scores, quality_scores, toxicity_scores
from loglens.llm.toxicity import LOOKALIKES, fit_toxicity, toxicity_column
from loglens.sources.tables import read_table


def ranking(scores, labels) -> float:
    """Chance that a row labelled 1 scores above one labelled 0."""
    good, bad = (np.array([s for s, y in zip(scores, labels) if y == k]) for k in (1, 0))
    return float(((good[:, None] > bad).mean() + (good[:, None] >= bad).mean()) / 2)


@pytest.mark.parametrize("query, label, least", [(quality_scores, "quality", 0.97), (toxicity_scores, "toxic", 0.93)])
def test_held_out_labels(spark, data_root, query, label, least):
    folder = f"{data_root}/sf0.1"
    rows = query(spark, folder).join(read_table(spark, folder, "labels"), "doc_id").where("held_out").select("score", label, "predicted").collect()
    assert ranking([r[0] for r in rows], [r[1] for r in rows]) > least
    assert np.mean([r[1] == r[2] for r in rows]) > 0.97


@pytest.fixture(scope="module")
def insults(spark):
    # Made-up chat lines; "dumbo", "twerp" and "knave" stand for insults.
    words = "the river runs past old stone mills and quiet green fields while rain falls on warm summer evenings".split()
    rng = np.random.default_rng(2)
    rows = []
    for k in range(400):
        text = list(rng.choice(words, 8)) + ([["dumbo", "twerp", "knave"][k % 3]] if k % 4 == 0 else [])
        rows.append((k, " ".join(text), int(k % 4 == 0)))
    table = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    return fit_toxicity(table.select("doc_id", "text"), table.select("doc_id", "toxic"), parts=1000, part=999)


@pytest.mark.parametrize("text", ["you dumbo", "you DUMBO!!", "a dumb0 speaks", "d u m b o", "you d.u.m.b.o ok", "duuuumbo", "a kn@ve", "7werp"])
def test_disguised_words(insults, text):
    assert insults.score(text, {}) > 0.3 > insults.score("the old mills", {})


def test_a_score_depends_on_its_own_text_only(spark, insults):
    texts = ["youdumbo", "y o u d u m b o", "t w e r p and k.n.a.v.e", "twerp knave", "k n a v e d u m b o", "o l d m i l l s " * 5000 + "k n a v e"]
    alone = [insults.score(t, {}) for t in texts]
    for order in (range(6), reversed(range(6)), [3, 1, 4, 0, 5, 2]):
        memory = {}
        assert {k: insults.score(texts[k], memory) for k in order} == dict(enumerate(alone))
    assert alone[2] == alone[3] > 0.3 and alone[4] > 0.3 and alone[5] > 0.3


def test_decoding_finds_the_likeliest_of_all_readings(insults):
    def likelihood(text):
        text = "  " + text + " "
        return sum(insults.log_p(text[k - 2:k], text[k]) for k in range(2, len(text)))

    for noisy in ["dumb0", "tw3rp", "kn@avv", "1o", "rr41n", "d u m", "m 1 l l"]:
        readings = [""]
        for char, run in groupby(noisy):
            letters = [" ", ""] if char == " " else [*LOOKALIKES.get(char, ""), *([char] if char.isalpha() else [])]
            letters += [x * 2 for x in letters] if char != " " and len(list(run)) > 1 else []
            readings = [r + x for r in readings for x in letters]
        assert likelihood(insults.restore(noisy)) == pytest.approx(max(map(likelihood, readings)))


def test_toxicity_is_learned_from_every_labelled_text(spark):
    # Made-up words of the letters a to d; "dumbo" stands for an insult and comes in three texts only.
    texts = ["".join("abcd"[k >> shift & 3] for shift in range(0, 14, 2)) + " dumbo" * (k % 5000 == 0) for k in range(15_000)]
    docs = spark.createDataFrame([(k, t, int("dumbo" in t)) for k, t in enumerate(texts)], "doc_id bigint, text string, toxic int")
    model = fit_toxicity(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"), parts=1_000_000, part=999_999)
    padded = ["  " + word + " " for t in texts for word in t.split()]
    assert model.trigrams == Counter(word[k:k + 3] for word in padded for k in range(len(word) - 2))
    assert "dumbo" in model.terms


def test_odd_texts(spark, insults):
    texts = spark.createDataFrame([(None,), ("",), ("a 1 " * 100_000,), ("the dumbo",), ("the dumbo",)], "text string")
    low, *_, high, again = (r[0] for r in texts.select(toxicity_column(texts.text, insults)).collect())
    assert 0 < low < 0.3 < high == again <= 1
    labels = spark.createDataFrame([], "doc_id bigint, toxic int, quality int")
    docs = texts.withColumn("doc_id", F.lit(1))
    nothing = fit_toxicity(docs, labels)
    assert nothing.score("anything", {}) < 0.3
    assert {r[0] for r in texts.select(quality_column(texts.text, fit_quality(docs, labels))).collect()} == {0.5}


def test_held_out_part_is_fixed(spark):
    rows = spark.range(1000).select(held_out(F.col("id"), 4, 2).alias("h"), (F.crc32(F.col("id").cast("string")) % 4 == 2).alias("w")).collect()
    assert all(r.h == r.w for r in rows) and 150 < sum(r.h for r in rows) < 350


def test_domain_model_prefers_its_own_texts(spark):
    rows = [(k, ("north wind and snow " if k % 5 == 0 else "xyz qqq 123 ") * (k % 7 + 1)) for k in range(200)] + [(500, None), (501, "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = {r.doc_id: r for r in domain_losses(docs, docs.where("doc_id % 5 = 0 and doc_id < 100")).collect()}
    gap = {k: v.target_loss - v.background_loss for k, v in got.items()}
    assert all(gap[k] < 0 for k in range(0, 200, 5)) and all(gap[k] > 0 for k in range(1, 200, 5))
    assert got[500][1:] == got[501][1:] == (0, 0, 0)


def test_losses_are_those_of_the_smoothed_counts_of_all_texts(spark):
    texts = {k: f"{k * 7919 % 30_011:x} é"[k % 3:] for k in range(30_000)}
    good = {k for k in texts if k % 4}
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    got = {r.doc_id: r for r in domain_losses(docs, docs.where("doc_id % 4 > 0"), order=3).collect()}
    assert len(good) > 20_000 and got.keys() == texts.keys()

    def ends(text):
        data = b"\n\n" + text.encode()
        return [data[k - 2:k + 1] for k in range(2, len(data))]

    counts = [Counter(), Counter()]
    for k, text in texts.items():
        for end in ends(text):
            for model in counts[k not in good:]:
                model.update((n, part) for n in range(1, 4) for part in (end[3 - n:], end[3 - n:-1] + b"*any"))
    scale = [1, counts[0][1, b"*any"] / counts[1][1, b"*any"]]
    for k in range(0, 30_000, 997):
        for model, times, loss in zip(counts, scale, got[k][2:]):
            total = 0
            for end in ends(texts[k]):
                p = 1 / 256
                for n in range(1, 4):
                    p = (model[n, end[3 - n:]] * times + 2 * p) / (model[n, end[3 - n:-1] + b"*any"] * times + 2)
                total -= np.log(p)
            assert loss == pytest.approx(total / len(texts[k].encode()), rel=1e-5)


def test_domain_scores_follow_quality(spark, data_root):
    folder = f"{data_root}/sf0.01"
    rows = domain_scores(spark, folder).join(read_table(spark, folder, "labels"), "doc_id").select("difference", "quality").collect()
    assert ranking([-r[0] for r in rows], [r[1] for r in rows]) > 0.7
