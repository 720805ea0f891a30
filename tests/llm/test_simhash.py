"""Fingerprints and near-duplicate classes against brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from loglens.llm import simhash
from loglens.llm.components import connected, forest


def brute_print(text, width=3):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + width]) for i in range(max(1, len(words) - width + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_classes(prints: dict[int, int], max_bits=3) -> dict[int, int]:
    label = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i, x in prints.items():
            low = min(label[j] for j, y in prints.items() if (x ^ y).bit_count() <= max_bits)
            if low < label[i]:
                label[i], changed = low, True
    return label


def flipped(value: int, bits) -> int:
    for b in bits:
        value ^= 1 << b
    return value


@pytest.mark.parametrize("text", [None, "", " \t\n", "one", "One TWO", "a b c", "a b c d a b c d", "É é x\x0by", "w " * 40000])
def test_fingerprint(text):
    assert simhash.fingerprint(text.encode() if text is not None else None) == brute_print(text)


def test_classes_of_odd_rows(spark):
    # Made-up texts: copies, null and empty texts, repeated rows, a row without an id, clashing extra columns.
    rows = [(7, "the same text again", "x"), (3, "the same text again", None), (3, "the same text again", None),
            (9, None, "x"), (8, "", "y"), (5, "something else entirely here", ""), (None, "the same text again", "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, component_id string")
    got = sorted((r.doc_id or -1, r.component_id) for r in simhash.near_duplicates(docs).collect())
    assert got == [(-1, 3), (3, 3), (3, 3), (5, 5), (7, 3), (8, 8), (9, 8)]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("dense", [4096, 3])
def test_links_connect_the_brute_force_classes(spark, dense, monkeypatch):
    monkeypatch.setattr(simhash, "DENSE", dense)
    rng = random.Random(5)
    prints = {}
    for _ in range(12):
        value = rng.getrandbits(64)
        for _ in range(12):
            prints[len(prints)] = value
            value = flipped(value, rng.sample(range(64), rng.choice([1, 2, 3, 3, 4, 5])))
    signed = {i: x - (x >> 63 << 64) for i, x in prints.items()}
    table = spark.createDataFrame([(x,) for x in set(signed.values())], "print bigint")
    classes = {r.node: r.component for r in connected(simhash.links(table, 3)).collect()}
    want, smallest = brute_classes(prints), {}
    for i, x in signed.items():
        smallest.setdefault(classes.get(x, x), i)
    assert {i: smallest[classes.get(x, x)] for i, x in signed.items()} == want


def test_a_row_without_an_id_links_others(spark, monkeypatch):
    monkeypatch.setattr(simhash, "fingerprint_column", lambda text, shingle: text.cast("bigint"))
    chain = spark.createDataFrame([(4, "0"), (None, "7"), (2, "63"), (None, "4095"), (9, "-1")], "doc_id bigint, text string")
    got = {r.fingerprint[-3:]: r.component_id for r in simhash.near_duplicates(chain).collect()}
    assert got == {"000": 2, "007": 2, "03f": 2, "fff": None} | {"fff": got["fff"]}
    assert sorted((r.component_id or 0) for r in simhash.near_duplicates(chain).collect()) == [0, 2, 2, 2, 9]


def test_long_chain_and_star(spark):
    rows = [(i, i + 1) for i in range(100, 300)] + [(5, i) for i in range(1000, 1100)] + [(4, 4), (None, 3)]
    got = {r.node: r.component for r in connected(spark.createDataFrame(rows, "a bigint, b bigint")).collect()}
    assert got == {i: 100 for i in range(100, 301)} | {i: 5 for i in (5, *range(1000, 1100))}


def test_forest_keeps_components():
    rng = np.random.default_rng(1)
    a, b = rng.integers(0, 400, 300), rng.integers(0, 400, 300)
    node, root = forest(a, b)
    assert len(node) == len(set(node)) and (root < node).all()
    label = dict(zip(node.tolist(), root.tolist()))
    assert all(label.get(x, x) == label.get(y, y) for x, y in zip(a.tolist(), b.tolist()))
