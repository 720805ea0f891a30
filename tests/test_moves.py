"""Moves between pages and the pages' importance. All visitors and pages are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from loglens.operators import moves as module
from loglens.operators.access import parse_access_logs
from loglens.operators.moves import page_importance, page_moves
from tests.rows import T0, access_line, feed_rows


def exact_importance(links: dict, pages: list) -> np.ndarray:
    """The equations solved directly."""
    at, chance = {p: k for k, p in enumerate(pages)}, np.zeros((len(pages), len(pages)))
    for (a, b), n in links.items():
        chance[at[b], at[a]] += n
    left = chance.sum(axis=0)
    chance = np.where(left > 0, chance / np.maximum(left, 1), 1 / len(pages))
    return np.linalg.solve(np.eye(len(pages)) - 0.85 * chance, np.full(len(pages), 0.15 / len(pages)))


def test_moves_equal_walking_through_each_visit(spark):
    rng = random.Random(12)
    lines, rows = [], []
    for ip in ["10.0.0.1", "10.0.0.2", ""]:
        now = T0 + dt.timedelta(hours=22)
        for _ in range(400):
            now += dt.timedelta(seconds=rng.choice([0, 0, 1, 600, 1200, 1799, 1800, 1801, 4000]))
            url, status = rng.choice(["/a", "/b", "/c?x=1", "/d", None, "/lost"]), rng.choice([200, 200, 304, 404, 503])
            status = 404 if url == "/lost" else status
            rows.append((ip, now, url, status))
    rng.shuffle(rows)
    lines = [access_line(ip=ip, when=when, request=f"GET {url} HTTP/1.1" if url else "-", status=status) for ip, when, url, status in rows]
    visitors = defaultdict(list)
    for place, (ip, when, url, status) in enumerate(rows):
        visitors[ip].append((when, place, url if url and status < 400 else None))
    want = Counter()
    for requests in visitors.values():
        before = page = None
        for when, _, url in sorted(requests, key=lambda r: r[:2]):
            if before and when - before > dt.timedelta(minutes=30):
                page = None
            if url and page and url != page:
                want[page, url] += 1
            before, page = when, url or page
    log = parse_access_logs(feed_rows(spark, lines + ["not a log line"]), keep=("partition", "offset"))
    got = {(r.source, r.target): r.moves for r in page_moves(log).collect()}
    pages = {url for _, _, url, status in rows if url and status < 400}
    assert got == {**want, **{(p, None): 0 for p in pages}} and len(want) > 8


def moves_table(spark, links: dict, pages: list):
    return spark.createDataFrame([(a, b, n) for (a, b), n in links.items()] + [(p, None, 0) for p in pages], "source string, target string, moves bigint")


@pytest.mark.parametrize("shape", ["random", "pairs", "hub", "no moves"])
def test_importance_solves_the_equations(spark, shape):
    rng, pages = random.Random(5), [f"/{k}" for k in range(40)]
    links = {"random": {(a, b): rng.randint(1, 9) for a in pages[:30] for b in rng.sample(pages, 3) if a != b},
             "pairs": {(pages[k], pages[k ^ 1]): 1 for k in range(38)} | {("/0", "/9"): 2},
             "hub": {(p, "/0"): 1000 for p in pages[1:]} | {("/0", "/1"): 1}, "no moves": {}}[shape]
    got = {r.url: r for r in page_importance(moves_table(spark, links, pages)).collect()}
    assert [got[p].importance for p in pages] == pytest.approx(exact_importance(links, pages), rel=1e-6)
    assert sum(r.importance for r in got.values()) == pytest.approx(1)
    assert all((got[p].moves_in, got[p].moves_out) == (sum(n for (_, b), n in links.items() if b == p), sum(n for (a, _), n in links.items() if a == p)) for p in pages)


def test_plain_rounds_settle_too(spark, monkeypatch):
    monkeypatch.setattr(module, "MIXED_ROUNDS", 3)
    links, pages = {("/a", "/b"): 1, ("/b", "/c"): 2, ("/c", "/a"): 1, ("/c", "/b"): 1, ("/d", "/a"): 5}, ["/a", "/b", "/c", "/d", "/e"]
    got = {r.url: r.importance for r in page_importance(moves_table(spark, links, pages), tolerance=0.01).collect()}
    assert [got[p] for p in pages] == pytest.approx(exact_importance(links, pages), rel=0.01)


def test_importance_of_an_empty_log(spark):
    log = parse_access_logs(feed_rows(spark, ["not a log line"]), keep=("partition", "offset"))
    assert page_importance(page_moves(log)).collect() == []
