"""Licence wording, and revisits against a direct search. All notices, addresses and headers are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from loglens.llm.licenses import TEMPLATES, find_notices, license_notices, ranked, templates
from loglens.llm.revisits import canonical_url, resolve_revisits

KNOWN = templates(TEMPLATES)


@pytest.mark.parametrize("name, text", TEMPLATES)
def test_every_template_is_found_in_a_text(name, text):
    found = find_notices(f"Some words before it.\n{text}.\nAnd more words, {text[:5]}", KNOWN)
    assert [(f["license"], f["differing_words"]) for f in found] == [(name, 0)]


@pytest.mark.parametrize("text", ["Licensed under the Apache License, Version 7.1.", "Licensed under CC BY 9.0", "a driving licence", "", None])
def test_other_wording_is_not(text):
    assert find_notices(text, KNOWN) == []


@pytest.mark.parametrize("text, names", [
    ("Licensed under the Apache License, Version 1.1.", ["Apache-1.1"]), ("Licensed under CC BY 3.0", ["CC-BY-3.0"]),
    ("# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU General Public License as published by"
     "\n# the Free Software Foundation, either version 3 of the License, or\n# any later version.", ["GPL-3.0-or-later"]),
    ("This work is licensed under a Creative Commons Attribution 4.0 International License.", ["CC-BY-4.0"]),
    ("Redistribution and use in source and binary forms, with or without\nmodification, are permitted", ["BSD-2-Clause"]),
    ("Redistribution and use in source and binary forms are permitted. Its name may not be used. Names of its contributors may be used to endorse or "
     "promote products derived from this software without specific prior written permission.", ["BSD-3-Clause"]),
    ("// SPDX-License-Identifier: MIT\nint x;", ["MIT"]),
    ("SPDX-License-Identifier: (GPL-2.0+ WITH Classpath-exception-2.0 OR Apache-2.0)", ["GPL-2.0-or-later", "Apache-2.0"]),
])
def test_usual_headers_and_identifiers(text, names):
    assert [f["license"] for f in find_notices(text, KNOWN)] == names


def test_every_notice_of_a_line_is_found():
    short = "Licensed under the MIT License or Licensed under the Apache License, Version 2.0"
    assert [f["license"] for f in find_notices(short, KNOWN)] == ["MIT", "Apache-2.0"]
    long = " and ".join([TEMPLATES[3][1], TEMPLATES[10][1], "words " * 200, TEMPLATES[3][1], TEMPLATES[0][1]])
    assert [f["license"] for f in find_notices(long, KNOWN)] == ["MIT", "MPL-2.0", "MIT", "Apache-2.0"]


def test_long_notice_with_a_changed_word(spark):
    text = "x " * 50_000 + "\n" + TEMPLATES[3][1].replace("documentation", "description")
    rows = license_notices(spark.createDataFrame([(1, text), (1, text), (2, None)], "doc_id bigint, text string")).collect()
    assert [(r.doc_id, r.license, r.differing_words) for r in rows] == [(1, "MIT", 1)] * 2


@pytest.mark.parametrize("url, want", [
    ("HTTP://Example.com:80#top", "http://example.com/"), ("https://a.com/B?utm_source=x&q=1#f", "https://a.com/B?q=1"),
    ("https://a.com/?utm_source=x", "https://a.com/"), ("https://a.com:8080/x?a=1&gclid=3", "https://a.com:8080/x?a=1"), (None, None)])
def test_canonical_url(spark, url, want):
    row = spark.createDataFrame([(url,)], "url string")
    assert row.select(canonical_url(row.url)).first()[0] == want


def test_revisits(spark):
    rng, start, rows = random.Random(2), dt.datetime(2025, 1, 1), []
    for k in range(400):
        status = rng.choice([200, 304, 304, 404])
        rows.append((k, rng.choice(["http://a.com/", "http://A.com/#x", "http://b.com/", None]), None if k % 50 == 0 else start + dt.timedelta(
            minutes=rng.randrange(3000)), status, rng.choice(["v1", "W/v1", "v2", None]), rng.choice(["then", None]), {
                "Server": f"s{k}", "Content-Length": str(k)}, f"body{k}" if status == 200 else None))
    rows.append(rows[1])
    table = spark.createDataFrame(rows, "record_id bigint, url string, time timestamp, status int, etag string, last_modified string, "
                                        "headers map<string,string>, payload string")

    def site(u):
        return u and u.lower().split("#")[0]

    def expected(r):
        earlier = [f for f in rows if f[3] == 200 and f[1] and site(f[1]) == site(r[1]) and f[2] and r[2] and f[2] < r[2]]
        if not earlier:
            return None, "missing", None
        f = max(earlier, key=lambda f: (f[2], f[0]))
        same = f[4][-2:] == r[4][-2:] if f[4] and r[4] else bool(f[5] and f[5] == r[5])
        return f[0], "resolved" if same else "changed", f"body{f[0]}" if same else None

    got = resolve_revisits(table.repartition(4)).collect()
    assert sorted((r.record_id, r.response_id, r.outcome, r.payload) for r in got) == sorted((r[0], *expected(r)) for r in rows if r[3] == 304)
    for r in got:
        if r.outcome == "resolved":
            assert r.headers == {"server": f"s{r.record_id}", "content-length": str(r.response_id)}
    assert resolve_revisits(table.limit(0)).count() == 0


@pytest.mark.parametrize("text, name", [
    ("GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007", "GPL-3.0-only"), ("Apache License\nVersion 2.0, January 2004", "Apache-2.0"),
    ("MIT License\n\nCopyright (c) 2020", "MIT"), ("License: MIT", "MIT")])
def test_first_lines_of_licence_files(text, name):
    assert [n["license"] for n in find_notices(text, templates(TEMPLATES))] == [name]


def test_every_template_saves_its_own_wording():
    known, words = templates(TEMPLATES), "rain falls on the old mill and the river runs past it".split()
    for template in known:
        assert template.name in {t.name for _, t in ranked([*words, *template.words, *words], known)}
