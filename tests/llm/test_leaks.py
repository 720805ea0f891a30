"""Benchmark passages with replaced words, and the guarantee of the masks."""

from __future__ import annotations

from itertools import combinations

from loglens.llm.leaks import EQUAL, MASKS, STRETCH, benchmark_leaks, without_leaks

ITEM = [f"word{k}" for k in range(30)]


def test_masks_hit_every_stretch_with_two_replaced_tokens():
    for wrong in combinations(range(STRETCH), STRETCH - EQUAL):
        assert any(not set(wrong) & {start + p for p in mask} for mask in MASKS for start in range(STRETCH - max(mask)))


def test_replaced_words_and_odd_rows(spark):
    every = [w if k % 6 else "other" for k, w in enumerate(ITEM)]
    third = [w if k % 3 else "other" for k, w in enumerate(ITEM)]
    rows = [(1, "Before, " + " ".join(ITEM).upper() + "! after"), (2, " ".join(every)), (3, " ".join(third)), (4, None), (5, ""),
            (6, " ".join(ITEM[:13])), (7, " ".join(ITEM[:12])), (9, " ".join(ITEM[:10])), (8, "x " * 70_000 + " ".join(ITEM[4:20])), (2, " ".join(every)), (None, " ".join(ITEM))]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id bigint, text string, item_id string")
    items = spark.createDataFrame([(10, " ".join(ITEM)), (11, None), (12, "too short"), (10, " ".join(ITEM))], "item_id bigint, text string")
    got = {(r.doc_id, r.item_id): r.equal_words for r in benchmark_leaks(docs, items).collect()}
    assert got == {(1, 10): 13, (2, 10): 11, (6, 10): 13, (7, 10): 12, (8, 10): 13, (None, 10): 13}
    kept = without_leaks(docs, items)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [3, 4, 5, 9]
    assert benchmark_leaks(docs, items.limit(0)).count() == benchmark_leaks(docs.limit(0), items).count() == 0


def test_other_scripts_and_punctuation(spark):
    # Made-up items: one in Japanese without spaces, one whose copy has typographic quotes and dashes.
    japanese = "これは試験のために作られた長い文章であり意味はありません"
    quoted = "«" + "» – «".join(ITEM[:15]) + "»…"
    docs = spark.createDataFrame([(1, "前文。" + japanese + "。後文"), (2, quoted), (3, "Élan " + " ".join(ITEM[:15]).upper() + "’s"), (4, "別の文章です" * 5)], "doc_id bigint, text string")
    items = spark.createDataFrame([(7, japanese), (8, " ".join(ITEM[:15]))], "item_id bigint, text string")
    assert {(r.doc_id, r.item_id) for r in benchmark_leaks(docs, items).collect()} == {(1, 7), (2, 8), (3, 8)}
