"""Personal data in whole texts: found from anchors, read by small local parsers, checked, and masked.

An Aho-Corasick automaton passes over the text once and reports every at-sign, plus
sign, digit, address scheme and identifier word. Around each anchor a deterministic
parser reads the longest possible value and checks it (number ranges, digit counts,
check digits), so the cost of a text without anchors is one pass.
"""

from __future__ import annotations

import re

import ahocorasick
import pyarrow as pa
from pyspark.sql import functions as F

#: Kinds in the order in which spans with the same start are listed. The first four are always found; the
#: others are values that a login address, an identifier word or their own check digits give away.
KINDS = ["email", "ip", "card", "phone", "login", "account", "secret"]

LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
LOGIN = re.compile(r"://[^\s/@:]+:[^\s/@]+@[^\s/]+")
CARD_ALONE = re.compile(r"(?<![0-9])(?:[0-9]{14,19}|[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{2,4})(?![0-9])")
#: What may stand between an identifier word and its value, and the value itself.
ACCOUNT = re.compile(r"""(?:[ _-]?(?:no|nr|number|id))?\.?["']?[ \t]*[:=#]?[ \t]*["']?([A-Z]{0,2}[0-9][0-9A-Z]*(?:[ -][0-9A-Z]+)*)""")
SECRET = re.compile(r"""["']?[ \t]*[:=][ \t]*["']?([^\s"',;]{8,})""")
IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[0-9A-Z]){11,30}")
#: Characters of an account number by country.
IBAN_SIZES = {size[:2]: int(size[2:]) for size in (
    "AD24 AE23 AL28 AT20 AZ28 BA20 BE16 BG22 BH22 BI27 BR29 BY28 CH21 CR22 CY28 CZ24 DE22 DJ27 DK18 DO28 EE20 EG29 ES24 FI18 FK18 FO18 "
    "FR27 GB22 GE22 GI23 GL18 GR27 GT28 HR21 HU28 IE22 IL23 IQ23 IS26 IT27 JO30 KW30 KZ20 LB28 LC32 LI21 LT20 LU20 LV21 LY25 MC27 MD24 "
    "ME22 MK19 MN20 MR27 MT31 MU30 NI28 NL18 NO15 OM23 PK24 PL28 PS29 PT25 QA29 RO24 RS22 RU33 SA24 SC31 SD18 SE24 SI19 SK24 SM27 SO23 "
    "ST25 SV28 TL23 TN24 TR26 UA29 VA22 VG24 XK20 YE30").split()}
#: Words that announce an account or identity number, and those that announce a secret.
ACCOUNT_CUES = ["account", "passport", "ssn", "social security", "tax id", "customer"]
SECRET_CUES = ["token", "secret", "password", "passwd", "api_key", "apikey", "access_key"]


def _anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for word, kind in [("@", "email"), ("+", "phone"), ("://", "login"), *((str(d), "digit") for d in range(10)),
                       *((w, "account") for w in ACCOUNT_CUES), *((w, "secret") for w in SECRET_CUES), ("IBAN", "iban")]:
        for form in {word, word.upper(), word.capitalize()}:
            found.add_word(form, (kind, len(form)))
    found.make_automaton()
    return found


def luhn(digits: str) -> bool:
    twice = [2 * int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(t - 9 * (t > 9) for t in twice)) % 10 == 0


def iban(value: str) -> bool:
    value = value.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in value[4:] + value[:4])) % 97 == 1


def iban_end(value: str) -> int:
    """Length of the account number that ``value`` begins with, 0 if there is none.

    Capitals that follow the number are not part of it: its country tells where it ends,
    or for other countries the longest reading with right check digits.
    """
    ends = [k for k, c in enumerate(value, 1) if c != " "]
    size = IBAN_SIZES.get(value[:2])
    return next((ends[n - 1] for n in ([size] if size else range(len(ends), 14, -1)) if n <= len(ends) and iban(value[:ends[n - 1]])), 0)


def find_personal(text: str | None, anchors: ahocorasick.Automaton | None = None) -> list[tuple[int, int, str]]:
    """(start, end, kind) in code points, end exclusive, by start and then kind as in ``KINDS``.

    For email, ip, card and phone the spans are the leftmost non-overlapping ones of
    their pattern that pass its check: address parts at most 255, 14 to 19 card digits
    with a right check digit, 10 to 15 phone digits. A match that fails is dropped
    whole; a card inside a dropped run of digits is reported as an account. A null
    text has no spans.
    """
    if not text:
        return []
    spans, end, after_digit = set(), dict.fromkeys([*KINDS, "iban"], 0), -1
    for last, (kind, length) in (anchors or _anchors()).iter(text):
        at = last - length + 1
        if kind == "digit":
            if after_digit == at:
                after_digit = at + 1
                continue
            after_digit = at + 1
            if at >= end["ip"] and (m := IP.match(text, at)):
                end["ip"] = m.end()
                # Leading zeros go first: a part may have thousands of them, more than a number is read from.
                if all(len(p) < 4 and int(p or 0) < 256 for p in (part.lstrip("0") for part in m[0].split("."))):
                    spans.add((at, m.end(), "ip"))
            if at >= end["card"] and (m := CARD.match(text, at)):
                end["card"] = m.end()
                digits = re.sub("[ -]", "", m[0])
                if 14 <= len(digits) <= 19 and luhn(digits):
                    spans.add((at, m.end(), "card"))
                elif len(digits) > 14:
                    spans.update((at + c.start(), at + c.end(), "account") for c in CARD_ALONE.finditer(m[0])
                                 if luhn(re.sub("[ -]", "", c[0])))
        elif kind == "email" and (m := DOMAIN.match(text, at + 1)):
            start = at
            while start > end["email"] and text[start - 1] in LOCAL_CHARS:
                start -= 1
            if start < at:
                spans.add((start, m.end(), "email"))
                end["email"] = m.end()
        elif kind == "phone" and at >= end["phone"] and (m := PHONE.match(text, at)):
            end["phone"] = m.end()
            if 10 <= sum(map(str.isdigit, m[0])) <= 15:
                spans.add((at, m.end(), "phone"))
        elif kind == "login" and (m := LOGIN.match(text, at)):
            spans.add((at + 3, m.end(), "login"))
        elif kind == "iban" and (m := IBAN.search(text, last + 1, last + 48)) and (size := iban_end(m[0])):
            spans.add((m.start(), m.start() + size, "account"))
        elif kind == "account" and (m := ACCOUNT.match(text, last + 1)) and sum(map(str.isdigit, m[1])) >= 6:
            spans.add((*m.span(1), "account"))
        elif kind == "secret" and (m := SECRET.match(text, last + 1)):
            spans.add((*m.span(1), "secret"))
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))



def mask(text: str | None, spans: list[tuple[int, int, str]]) -> str | None:
    """The text with every span replaced by its kind in brackets; overlapping spans become one."""
    parts, done = [], 0
    for start, end, kind in spans:
        if start >= done:
            parts += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join([*parts, text[done:]]) if parts else text


def personal_spans(text):
    """Spans of a text column as an array of (kind, start, end)."""
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    @F.arrow_udf("array<struct<kind:string,start:bigint,end:bigint>>")
    def spans(texts: pa.Array) -> pa.Array:
        anchors = _anchors()
        return pa.array([[{"kind": k, "start": a, "end": b} for a, b, k in find_personal(t.as_py(), anchors)] for t in texts], kind)

    return spans(text.cast("string"))


def masked(text):
    """A text column with its personal data masked; null stays null."""

    @F.arrow_udf("string")
    def without(texts: pa.Array) -> pa.Array:
        anchors = _anchors()
        return pa.array([mask(t, find_personal(t, anchors)) for t in texts.to_pylist()], pa.string())

    return without(text.cast("string"))
