"""Personal data spans against plain regular expressions, and masking. All addresses and numbers are made up for the tests."""

from __future__ import annotations

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loglens.llm.personal import find_personal, luhn, mask, masked, personal_spans

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain(text):
    def good(kind, value):
        digits = re.sub(r"\D", "", value)
        return {"email": lambda: True, "ip": lambda: all(int(p.lstrip("0")[:4] or 0) < 256 for p in value.split(".")),
                "card": lambda: 14 <= len(digits) <= 19 and luhn(digits), "phone": lambda: 10 <= len(digits) <= 15}[kind]()

    order = list(PATTERNS)
    return sorted(((m.start(), m.end(), kind) for kind, p in PATTERNS.items() for m in re.finditer(p, text) if good(kind, m[0])),
                  key=lambda s: (s[0], order.index(s[2])))


@settings(max_examples=400, deadline=None)
@given(st.lists(st.sampled_from(["a", "é", "@", ".", "-", " ", "+", "(", "1", "25", "4111 1111 1111 1111", "10.0.0.7", "+1 (555) 010-9999",
                                 "x.y@b.org", "\n", "4111111111111111", "0" * 12, ".1.1.1", "9" * 40])).map("".join))
def test_basic_spans_are_those_of_the_patterns(text):
    assert [s for s in find_personal(text) if s[2] in PATTERNS] == plain(text)


@pytest.mark.parametrize("text, kind, value", [
    ("see https://bob:hunter2@host.example/x", "login", "bob:hunter2@host.example"),
    ('token = "04dbebab91ab85687d33"', "secret", "04dbebab91ab85687d33"),
    ("IBAN GB82 WEST 1234 5698 7654 32 ok", "account", "GB82 WEST 1234 5698 7654 32"),
    ("IBAN DE89370400440532013000 BIC COBADEFFXXX", "account", "DE89370400440532013000"),
    ("IBAN: DE89 3704 0044 0532 0130 00 BIC COBADEFFXXX", "account", "DE89 3704 0044 0532 0130 00"),
    ("Passport no. 123456789", "account", "123456789"),
    ("4111111111111111 5500005555555559", "account", "5500005555555559"),
])
def test_spans_from_cues(text, kind, value):
    assert (kind, value) in [(k, text[a:b]) for a, b, k in find_personal(text)]


def test_columns(spark):
    docs = spark.createDataFrame([(None,), ("",), ("ü mail a@b.com, 10.0.0.1!" * 2,), ("w " * 100_000 + "a@b.com",)], "text string")
    rows = docs.select("text", personal_spans(docs.text).alias("s"), masked(docs.text).alias("m")).collect()
    assert [len(r.s) for r in rows] == [0, 0, 4, 1]
    assert [r.m if r.text is None or len(r.text) < 99 else r.m[-9:] for r in rows] == [
        None, "", "ü mail [EMAIL], [IP]!" * 2, "w [EMAIL]"]


def test_runs_of_thousands_of_digits():
    text = "0" * 5000 + ".1.1.1 " + "9" * 5000 + ".1.1.1"
    assert find_personal(text) == [(0, 5006, "ip")]


def test_overlapping_spans_become_one():
    assert mask("abcdefgh", [(1, 5, "card"), (2, 7, "phone")]) == "a[CARD]h"
