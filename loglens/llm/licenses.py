"""Licence notices in texts, recognised by conditional compression.

Around each cue a block of text is read, in lower case and without punctuation. It is
compressed once alone and once with each template as a raw dictionary; a template whose
words the block repeats saves some of it. All templates that save anything are ranked by
how much, and confirmed by their exact wording differences from the block. What lies
before and after a long match is searched again. Every match is reported that does not
overlap a better one.
"""

from __future__ import annotations

import re
from bisect import bisect
from dataclasses import dataclass
from difflib import SequenceMatcher

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Names that follow "under" or "under the" in a notice, by SPDX name.
NAMES = [
    ("MIT", ["MIT License", "MIT"]), ("ISC", ["ISC License"]), ("Zlib", ["zlib License"]), ("BSL-1.0", ["Boost Software License, Version 1.0"]),
    *((f"Apache-{v}", [f"Apache License, Version {v}", f"Apache License {v}", f"Apache {v}", f"Apache-{v}"]) for v in ("1.0", "1.1", "2.0")),
    *((f"BSD-{n}-Clause", [f"BSD {n}-Clause License", f"{n}-Clause BSD License", f"BSD-{n}-Clause"]) for n in (2, 3)),
    *((f"MPL-{v}", [f"Mozilla Public License, Version {v}", f"Mozilla Public License {v}", f"Mozilla Public License, v. {v}", f"MPL {v}"])
      for v in ("1.0", "1.1", "2.0")),
    *((f"EPL-{v}", [f"Eclipse Public License {v}", f"Eclipse Public License v{v}", f"Eclipse Public License, Version {v}"]) for v in ("1.0", "2.0")),
    *((f"{short}-{v if '.' in v else v + '.0'}-{kind}", [f"GNU {full}General Public License, version {v}{end}", f"GNU {full}General Public License v{v}{end}",
                                                         f"GNU {short} v{v}{end}", f"{short}v{v}{end}", f"{short} v{v}{end}"])
      for short, full, versions in (("GPL", "", "123"), ("LGPL", "Lesser ", ("2.1", "3")), ("AGPL", "Affero ", "3")) for v in versions
      for kind, end in (("only", ""), ("or-later", " or later"), ("or-later", " or any later version"))),
]
CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}


def _creative_commons():
    for short, full in CREATIVE_COMMONS.items():
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            full = full if version == "4.0" else full.replace("NoDerivatives", "NoDerivs")
            where = "International" if version == "4.0" else "Unported" if version == "3.0" else "Generic"
            for text in (f"CC BY{short[2:]} {version}", f"CC-{short}-{version}", f"a Creative Commons {full} {version} {where} License",
                         f"the Creative Commons {full} {version} {where} License", f"a Creative Commons {full} {version} License",
                         f"the Creative Commons {full} {version} License", f"the Creative Commons {full} License, Version {version}"):
                yield f"CC-{short}-{version}", f"under {text}"


def _gnu_headers():
    start = "is free software: you can redistribute it and/or modify it under the terms of the GNU"
    for name, full, versions in (("GPL", "", "123"), ("LGPL", "Lesser ", ("2.1", "3")), ("LGPL", "Library ", "2"), ("AGPL", "Affero ", "3")):
        for version in versions:
            spdx = f"{name}-{version if '.' in version else version + '.0'}"
            yield f"{spdx}-or-later", (f"{start} {full}General Public License as published by the Free Software Foundation, either version {version} "
                                       "of the License, or (at your option) any later version")
            yield f"{spdx}-only", f"{start} {full}General Public License version {version} as published by the Free Software Foundation"


#: A notice text that has this sentence after its conditions is the longer of the two BSD licences.
NO_ENDORSEMENT = ("BSD-3-Clause", "may be used to endorse or promote products derived from this software without specific prior written permission")
#: Usual wording of licence notices, by SPDX name.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files, to deal in the Software without restriction"),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License"),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License"),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2"),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3"),
    ("LGPL-3.0-only", "This work is licensed under the GNU Lesser General Public License, version 3"),
    ("AGPL-3.0-only", "This work is licensed under the GNU Affero General Public License, version 3"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("CC0-1.0", "Released into the public domain under CC0 1.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0"),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms"),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
                     "following conditions are met"),
    NO_ENDORSEMENT,
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    # First lines of licence files.
    ("GPL-2.0-only", "GNU General Public License Version 2, June 1991"),
    ("GPL-3.0-only", "GNU General Public License Version 3, 29 June 2007"),
    ("LGPL-2.1-only", "GNU Lesser General Public License Version 2.1, February 1999"),
    ("LGPL-3.0-only", "GNU Lesser General Public License Version 3, 29 June 2007"),
    ("AGPL-3.0-only", "GNU Affero General Public License Version 3, 19 November 2007"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("MPL-2.0", "Mozilla Public License Version 2.0 1. Definitions"),
    ("BSL-1.0", "Boost Software License - Version 1.0 - August 17th, 2003"),
    ("MIT", "The MIT License (MIT)"),
    *((name, f"{title} License Copyright") for name, title in (("MIT", "MIT"), ("ISC", "ISC"), ("BSD-2-Clause", "BSD 2-Clause"), ("BSD-3-Clause", "BSD 3-Clause"))),
    *_gnu_headers(),
    *_creative_commons(),
    *((name, f"License: {text}") for name, texts in NAMES for text in texts),
    *((name, f"under {the}{text}") for name, texts in NAMES for text in texts for the in ("the ", "")),
]
SPDX_NAMES = {name.lower(): name for name, _ in TEMPLATES}
#: Words around which a text is searched.
CUES = re.compile(r"licen[sc]|hereby granted|permission is hereby|public domain|source code form|binary forms|endorse or promote|"
                  r"under (?:the )?(?:CC|MIT|Apache|BSD|MPL|GNU|[AL]?GPL)\b|under (?:the )?[AL]?GPLv", re.IGNORECASE)
#: An identifier line names its licences itself, one or several.
SPDX_ID = r"[A-Za-z0-9](?:[\w.+-]*[\w+])?"
SPDX_LINE = re.compile(rf"SPDX-License-Identifier:[ \t]*\(*{SPDX_ID}\)*(?:[ \t]+(?:OR|AND|WITH)[ \t]+\(*{SPDX_ID}\)*)*", re.IGNORECASE)
SPDX_NAME = re.compile(rf"(?:(:|\bOR|\bAND)[ \t]+|(:))\(*({SPDX_ID})", re.IGNORECASE)
WORD = re.compile(r"[^\W_]+(?:[.-][^\W_]+)*")
#: Share of words that may differ (none in short notices).
DIFFERING = 0.1


@dataclass
class Template:
    name: str
    words: list[str]
    packer: zstandard.ZstdCompressor
    size: int


def templates(notices: list[tuple[str, str]]) -> list[Template]:
    def made(name: str, text: str) -> Template:
        words = WORD.findall(text.lower())
        known = zstandard.ZstdCompressionDict(f" {' '.join(words)} ".encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        return Template(name, words, zstandard.ZstdCompressor(level=3, dict_data=known), len(text))

    return [made(name, text) for name, text in notices if WORD.search(text)]


def differences(template: list[str], words: list[str]) -> tuple[int, int, int]:
    """(differing words, first, last word of the block that the template covers), around their longest common run."""
    run, slack = SequenceMatcher(None, template, words, autojunk=False).find_longest_match(), int(DIFFERING * len(template))
    at = max(0, run.b - run.a - slack)
    part = words[at:max(0, run.b - run.a + len(template) + slack)]
    same = [m for m in SequenceMatcher(None, template, part, autojunk=False).get_matching_blocks() if m.size]
    # A chance match at an end does not count if more words lie between it and the rest than it has.
    while len(same) > 1 and same[1].b - same[0].b - same[0].size > same[0].size:
        del same[0]
    while len(same) > 1 and same[-1].b - same[-2].b - same[-2].size > same[-1].size:
        del same[-1]
    if not same:
        return len(template), 0, 0
    first, last, equal = same[0].b, same[-1].b + same[-1].size, sum(m.size for m in same)
    return max(len(template), last - first) - equal, at + first, at + last


def ranked(words: list[str], known: list[Template]) -> list[tuple[float, Template]]:
    """(share saved, template) of all templates that save some of the words, most first."""
    data = f" {' '.join(words)} ".encode()
    alone = len(zstandard.ZstdCompressor(level=3).compress(data))
    saved = [(alone - len(t.packer.compress(data))) / alone for t in known]
    return [(saved[k], known[k]) for k in sorted(range(len(known)), key=lambda k: (-saved[k], k)) if saved[k] > 0]


def matches(block: str, known: list[Template]):
    """(differing words, start, end, licence, share saved) of all templates that the block holds, overlapping ones too."""
    spots = list(WORD.finditer(block))
    words = [m[0].lower() for m in spots]
    line, present, best = f" {' '.join(words)} ", set(words), None
    for gain, template in ranked(words, known):
        most = int(DIFFERING * len(template.words))
        if not most:
            phrase, at = f" {' '.join(template.words)} ", -1
            while (at := line.find(phrase, at + 1)) >= 0:
                first = line.count(" ", 0, at)
                yield 0, spots[first].start(), spots[first + len(template.words) - 1].end(), template.name, gain
        elif sum(w not in present for w in template.words) <= most:
            wrong, first, last = differences(template.words, words)
            numbers = {w for w in template.words if any(map(str.isdigit, w))}
            if wrong <= most and numbers <= set(words[first:last]):
                best = min(best or (len(words),), (wrong, first - last, spots[first].start(), spots[last - 1].end(), template.name, gain))
    if best:
        wrong, _, start, end, name, gain = best
        yield wrong, start, end, name, gain
        long = [t for t in known if DIFFERING * len(t.words) >= 1]
        yield from matches(block[:start], long)
        yield from ((w, end + a, end + b, n, g) for w, a, b, n, g in matches(block[end:], long))


def identifiers(text: str):
    """(start, end, licence) of each licence named in an SPDX identifier line; the first one's span has the line's start."""
    for line in SPDX_LINE.finditer(text):
        for m in SPDX_NAME.finditer(line[0]):
            name = re.sub(r"\+$", "-or-later", m[3])
            name += "-only" if re.fullmatch(r"[AL]?GPL-[0-9.]+", name, re.IGNORECASE) else ""
            yield line.start() + (0 if ":" in m[0] else m.start(3)), line.start() + m.end(), SPDX_NAMES.get(name.lower(), name)


def find_notices(text: str | None, known: list[Template]) -> list[dict]:
    """Notices by position: licence, start and end in code points, share saved by the template, differing words.

    Of overlapping matches the one with the fewest differing words counts, then the longest.
    """
    text, found = text or "", {}
    cues = list(CUES.finditer(text))
    reach = 50 + max((t.size for t in known), default=0) if cues else 0
    for cue in cues:
        # Whole words only, so that the block's ends make no new ones.
        start, end = max(0, cue.start() - reach), min(len(text), cue.end() + reach)
        while 0 < start < cue.start() and not text[start - 1].isspace():
            start += 1
        while cue.end() < end < len(text) and not text[end].isspace():
            end -= 1
        for wrong, a, b, name, gain in matches(text[start:end], known):
            found.setdefault((wrong, a - b, start + a, start + b, name), gain)
    for start, end, name in identifiers(text):
        found[0, start - end, start, end, name] = 1.0
    starts, kept = [], {}
    for (wrong, _, start, end, name), gain in sorted(found.items()):
        k = bisect(starts, start)
        if (k == 0 or kept[starts[k - 1]]["end"] <= start) and (k == len(starts) or end <= starts[k]):
            starts.insert(k, start)
            kept[start] = {"license": name, "start": start, "end": end, "saved": gain, "differing_words": wrong}
    notices = []
    for notice in (kept[k] for k in starts):
        last = notices[-1] if notices else {"license": ""}
        if last["license"] == "BSD-2-Clause" and text.startswith("Redistribution", last["start"]) and notice["start"] - last["end"] < 2000 and (
                notice["license"] == NO_ENDORSEMENT[0] and "endorse" in text[notice["start"]:notice["end"]]):
            last |= {"license": notice["license"], "end": notice["end"], "differing_words": last["differing_words"] + notice["differing_words"]}
        else:
            notices.append(notice)
    return notices


def license_notices(docs: DataFrame, notices: list[tuple[str, str]] | None = None) -> DataFrame:
    """(doc_id, license, start, end, saved, differing_words): one row for each notice in each row of ``docs``.

    A notice with under ten words must have the template's exact words, a longer one
    nine of ten; version numbers must always agree. Case and punctuation do not count.
    SPDX identifier lines name their licences, which save all of the line.
    Null and empty texts have no notices; repeated rows repeat theirs.
    """
    kind = pa.list_(pa.struct([("license", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("saved", pa.float64()),
                               ("differing_words", pa.int64())]))
    wanted = TEMPLATES if notices is None else notices

    @F.arrow_udf("array<struct<license:string,start:bigint,end:bigint,saved:double,differing_words:bigint>>")
    def found(texts: pa.Array) -> pa.Array:
        known = templates(wanted)
        return pa.array([find_notices(t.as_py(), known) for t in texts], kind)

    return docs.select("doc_id", F.explode(found(F.col("text").cast("string"))).alias("notice")).select("doc_id", "notice.*")
