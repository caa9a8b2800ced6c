"""Licence notices in texts, found by patience alignment with templates.

Where a text has enough of a template's words close together, the two are aligned: words that occur once in both are
anchors, the longest run of anchors in the same order holds, and the gaps between them
are aligned in the same way. The share of the template's words that find a partner is its coverage.
Words that tell a licence from others must all align. Short declarations, as "licensed under" and a name, are
found by the names of licences and their versions.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import common

_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
    "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
    "documentation and/or other materials provided with the distribution."
)
_NO_ENDORSEMENT = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to {endorse or promote} products derived from this "
    "software without specific prior written permission."
)
_ANY_PURPOSE = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
_NC, _SA, _ND = ("NonCommercial", "Non-Commercial"), ("ShareAlike", "Share Alike"), ("NoDerivatives", "NoDerivs", "No Derivatives", "No Derivs")
_CREATIVE_COMMONS = (
    ("BY", ["Attribution"]),
    ("BY-SA", [f"Attribution {x}" for x in _SA]),
    ("BY-ND", [f"Attribution {x}" for x in _ND]),
    ("BY-NC", [f"Attribution {x}" for x in _NC]),
    ("BY-NC-SA", [f"Attribution {x} {y}" for x in _NC for y in _SA]),
    ("BY-NC-ND", [f"Attribution {x} {y}" for x in _NC for y in _ND]),
)
_CC_TAILS = ("{v}", "{v} License", "License {v}", "{v} International", "{v} International License", "{v} Unported", "{v} Unported License")

# Wordings by which texts commonly declare their licence. What stands in braces tells it from others: it must align without a gap.
NOTICES = [
    ("Apache-2.0", "Licensed under the {Apache} License, Version {2.0}."),
    (
        "Apache-2.0",
        'Licensed under the {Apache} License, Version {2.0} (the "License"); you may not use this file except in compliance with the License. '
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in "
        'writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, '
        "either express or implied. See the License for the specific language governing permissions and limitations under the License.",
    ),
    ("MIT", "Released under the {MIT} License."),
    ("MIT", "Licensed under the {MIT} License."),
    (
        "MIT",
        'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), '
        "to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, "
        "sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following {conditions}:",
    ),
    ("GPL-3.0", "This work is licensed under the {GNU General} Public License, version {3}."),
    *(
        (
            f"{short}-{version}",
            f"This program is free software: you can redistribute it and/or modify it under the terms of the {{{name}}} Public License as published by "
            f"the Free Software Foundation, either {{version {written} of}} the License, or (at your option) any later version.",
        )
        for short, name, versions in (
            ("GPL", "GNU General", (("2.0", "2"), ("3.0", "3"))),
            ("LGPL", "GNU Lesser General", (("2.1", "2.1"), ("3.0", "3"))),
            ("LGPL", "GNU Library General", (("2.0", "2"),)),
            ("AGPL", "GNU Affero General", (("3.0", "3"),)),
        )
        for version, written in versions
    ),
    ("CC-BY-NC-4.0", "Licensed under {CC BY-NC 4.0}."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons {Attribution 4.0} International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons {Attribution-ShareAlike 4.0} International License."),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the {Mozilla} Public License, v. {2.0}. If a copy of the MPL was not distributed with this file, "
        "You can obtain one at http://mozilla.org/MPL/2.0/.",
    ),
    (
        "MPL-1.1",
        'The contents of this file are subject to the {Mozilla} Public License Version {1.1} (the "License"); you may not use this file except in compliance '
        "with the License. You may obtain a copy of the License at http://www.mozilla.org/MPL/",
    ),
    ("BSD-2-Clause", _BSD),
    ("BSD-3-Clause", f"{_BSD} 3. {_NO_ENDORSEMENT}"),
    (
        "BSD-4-Clause",
        f"{_BSD} 3. All {{advertising materials}} mentioning features or use of this software must display the following acknowledgement: "
        f"This product includes software developed by the organization. 4. {_NO_ENDORSEMENT}",
    ),
    ("0BSD", _ANY_PURPOSE),
    ("ISC", f"{_ANY_PURPOSE}, {{provided}} that the above copyright notice and this permission notice appear in all copies."),
    (
        "BSL-1.0",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation "
        'covered by this license (the "Software") to use, reproduce, display, distribute, execute, and transmit the Software, and to prepare '
        "{derivative works} of the Software, and to permit third-parties to whom the Software is furnished to do so",
    ),
    (
        "Zlib",
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it "
        "freely, subject to the following restrictions:",
    ),
    (
        "Unlicense",
        "This is free and unencumbered software released into the {public domain}. Anyone is free to copy, modify, publish, use, compile, sell, or "
        "distribute this software, either in source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means.",
    ),
]

# Names of licences; {v} is the version. A name without one stands for the family, as in "the BSD License".
_GNU = (" General Public License {v}", " General Public License ({s}) {v}", " GPL {v}")
FAMILIES = [
    ("Apache", ("Apache License {v}", "Apache Software License {v}", "Apache {v}", "Apache {v} License", "ASL {v}"), "1.0 1.1 2.0"),
    ("MIT", ("MIT License", "MIT", "Expat License", "MIT/Expat License"), ""),
    ("MIT-0", ("MIT-0", "MIT No Attribution License", "MIT No Attribution"), ""),
    ("BSD", ("BSD License", "BSD", "BSD-style License"), ""),
    ("0BSD", ("0BSD", "Zero-Clause BSD License", "BSD Zero Clause License"), ""),
    *(
        (f"BSD-{n}-Clause", [f"{x}{tail}" for name in names for x in (f"{n}-clause BSD", f"{word}-clause BSD", f"BSD {n}-clause", f"{name} BSD") for tail in ("", " License")], "")
        for n, word, names in ((2, "two", ("Simplified",)), (3, "three", ("New", "Modified", "Revised")), (4, "four", ("Original",)))
    ),
    ("GPL", ("GPL {v}", "GPL{v}", "{v} of the GNU General Public License", *(f"GNU{x}".replace("{s}", "GPL") for x in _GNU)), "1.0 2.0 3.0"),
    ("LGPL", ("LGPL {v}", "LGPL{v}", "GNU LGPL {v}", "{v} of the GNU Lesser General Public License", *(f"GNU {k}{x}".replace("{s}", "LGPL") for k in ("Lesser", "Library") for x in _GNU)), "2.0 2.1 3.0"),
    ("AGPL", ("AGPL {v}", "AGPL{v}", "GNU AGPL {v}", "{v} of the GNU Affero General Public License", *(f"GNU Affero{x}".replace("{s}", "AGPL") for x in _GNU)), "3.0"),
    ("GFDL", ("GFDL {v}", "GNU FDL {v}", "GNU Free Documentation License {v}"), "1.1 1.2 1.3"),
    ("MPL", ("MPL {v}", "Mozilla Public License {v}", "Mozilla Public License (MPL) {v}"), "1.0 1.1 2.0"),
    ("EPL", ("EPL {v}", "Eclipse Public License {v}", "Eclipse Public License (EPL) {v}"), "1.0 2.0"),
    ("CDDL", ("CDDL {v}", "Common Development and Distribution License {v}", "Common Development and Distribution License (CDDL) {v}"), "1.0 1.1"),
    ("EUPL", ("EUPL {v}", "European Union Public License {v}"), "1.0 1.1 1.2"),
    ("BSL", ("Boost Software License {v}",), "1.0"),
    ("Artistic", ("Artistic License {v}",), "1.0 2.0"),
    ("OFL", ("SIL Open Font License {v}", "Open Font License {v}", "OFL {v}"), "1.0 1.1"),
    ("ODbL", ("Open Database License {v}", "ODbL {v}"), "1.0"),
    ("ISC", ("ISC License", "ISC"), ""),
    ("Zlib", ("zlib License", "zlib"), ""),
    ("Unlicense", ("Unlicense",), ""),
    ("CC0", ("CC0 {v}", "CC0 {v} Universal", "CC0 {v} Universal License", "Creative Commons Zero {v}", "Creative Commons CC0 {v}", "Creative Commons CC0 {v} Universal License"), "1.0"),
    *(
        (f"CC-{short}", [f"{name} {tail}" for name in (f"CC {short}", f"Creative Commons {short}", *(f"Creative Commons {x}" for x in full)) for tail in _CC_TAILS], "1.0 2.0 2.5 3.0 4.0")
        for short, full in _CREATIVE_COMMONS
    ),
]

# What stands before the name of a licence in a declaration.
LEADS = [
    *(f"{verb} under{the}" for verb in ("licensed", "released", "distributed", "available", "published", "provided", "shared", "modify it") for the in ("", " the", " a", " an", " the terms of the", " either")),
    *(f"this {work} is licensed under{the}" for work in ("work", "project", "software") for the in ("", " the", " a", " an")),
    "SPDX License Identifier",
    "License",
]


def named() -> Iterator[tuple[str, str]]:
    """Licences and the names that texts give them."""
    for family, forms, versions in FAMILIES:
        for form in forms:
            if not form.startswith("{v}"):
                yield family, form.replace("{v}", "")
            for version in versions.split() if "{v}" in form else ():
                # Version 2.0 is also written as 2.
                for number in {version, version.removesuffix(".0")}:
                    for written in (f"version {number}",) if form.startswith("{v}") else (number, f"v{number}", f"v. {number}", f"version {number}"):
                        yield f"{family}-{version}", form.replace("{v}", written)


def in_order(numbers: list[int]) -> list[int]:
    """Indexes of a longest increasing subsequence, by piles as in the card game patience."""
    tops: list[int] = []
    piles: list[int] = []
    below: list[int] = []
    for k, n in enumerate(numbers):
        pile = bisect_left(tops, n)
        below.append(piles[pile - 1] if pile else -1)
        tops[pile:], piles[pile:] = [n, *tops[pile + 1 :]], [k, *piles[pile + 1 :]]
    out, k = [], piles[-1] if piles else -1
    while k >= 0:
        out.append(k)
        k = below[k]
    return out[::-1]


def align(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """Pairs of positions in ``a`` and ``b`` that hold equal words, in the order of both."""
    pairs, todo = [], [(0, len(a), 0, len(b))]
    while todo:
        i, m, j, n = todo.pop()
        while i < m and j < n and a[i] == b[j]:
            pairs.append((i, j))
            i, j = i + 1, j + 1
        while i < m and j < n and a[m - 1] == b[n - 1]:
            m, n = m - 1, n - 1
            pairs.append((m, n))
        once = Counter(a[i:m]), Counter(b[j:n])
        place = {w: k for k, w in enumerate(a[i:m], i)}
        anchors = [(place[w], k) for k, w in enumerate(b[j:n], j) if once[1][w] == 1 and once[0][w] == 1]
        anchors = [anchors[k] for k in in_order([p for p, _ in anchors])]
        if anchors:
            pairs += anchors
            for (p, q), (r, s) in zip([(i - 1, j - 1), *anchors], [*anchors, (m, n)]):
                todo.append((p + 1, r, q + 1, s))
    return sorted(pairs)


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    ends, word, distinct = common.words_of(texts)
    return ends, word, pc.replace_substring(distinct, "licenc", "licens")  # both spellings count


class Templates:
    """Templates, names of licences and what leads up to them, as numbers of words."""

    def __init__(self, notices: list[tuple[str, str]]):
        self.names = [name for name, _ in notices]
        licenses, names = zip(*named())
        # Every second piece is one that stood in braces.
        pieces = [re.split("[{}]", text) for _, text in notices]
        ends, word, distinct = _words(pa.array([*(p for x in pieces for p in x), *names, *LEADS], pa.string()))
        self.vocabulary = distinct.unique()
        word = pc.index_in(distinct, self.vocabulary).to_numpy()[word]
        texts = np.split(word, ends[:-1])
        self.words, self.marks = [], []
        for piece in pieces:
            own, texts = texts[: len(piece)], texts[len(piece) :]
            place = np.cumsum([0, *map(len, own)]).tolist()
            self.words.append(np.concatenate(own))
            self.marks.append([(place[k], place[k + 1] - 1) for k in range(1, len(own), 2)])
        self.named = {tuple(t.tolist()): name for t, name in zip(texts, licenses)}
        self.leads = [t.tolist() for t in texts[len(names) :]]
        self.begins = np.zeros(len(self.vocabulary) + 1, bool)
        self.begins[[name[0] for name in self.named]] = True
        self.longest = max(map(len, self.named))

    def declared(self, word: np.ndarray, ends: np.ndarray, share: float) -> Iterator[tuple[int, dict]]:
        """Names of licences with a lead before them, each with the number of its text."""
        done = 0
        for at in np.flatnonzero(self.begins[word]).tolist():
            if at < done:
                continue
            text = int(np.searchsorted(ends, at, "right"))
            start = int(ends[text - 1]) if text else 0
            after = tuple(word[at : min(at + self.longest, ends[text])].tolist())
            n = next((n for n in range(len(after), 0, -1) if after[:n] in self.named), 0)
            for lead in self.leads if n else ():
                low = max(start, at - len(lead) - len(lead) // 4)
                pairs = align(word[low:at].tolist(), lead)
                if len(pairs) >= share * len(lead):
                    done = at + n
                    yield text, _notice(self.named[after[:n]], len(pairs) + n, len(lead) + n, low + pairs[0][0] - start, done - 1 - start)

    def find(self, texts: pa.Array, share: float) -> list[list[dict]]:
        """Notices in each text, in order; of those that overlap, the one with the most words."""
        ends, word, distinct = _words(texts)
        word = pc.index_in(distinct, self.vocabulary).fill_null(len(self.vocabulary)).to_numpy()[word]
        out: list[list[dict]] = [[] for _ in range(len(ends))]
        for text, notice in self.declared(word, ends, share):
            out[text].append(notice)
        for name, template, marks in zip(self.names, self.words, self.marks):
            own = np.zeros(len(self.vocabulary) + 1, np.int64)
            own[template] = 1
            span, need = len(template) + len(template) // 4, share * len(template)
            total = np.concatenate([[0], np.cumsum(own[word]), np.zeros(span, int)])
            total[len(word) + 1 :] = total[len(word)]
            count = total[span:] - total[:-span]
            done = 0
            for at in np.flatnonzero((count[: len(word)] >= need) & (own[word] > 0)).tolist():
                if at < done:
                    continue
                text = int(np.searchsorted(ends, at, "right"))
                pairs = align(word[at : min(at + span, ends[text])].tolist(), template.tolist())
                if pairs:  # once more from the first match on, where the whole notice fits
                    at += pairs[0][0]
                    pairs = align(word[at : min(at + span, ends[text])].tolist(), template.tolist())
                place = {b: a for a, b in pairs}
                if len(pairs) >= need and all(place.get(j, -1) - place.get(i, -1) == j - i and all(k in place for k in range(i, j + 1)) for i, j in marks):
                    done = at + pairs[-1][0] + 1
                    start = int(ends[text - 1]) if text else 0
                    out[text].append(_notice(name, len(pairs), len(template), at + pairs[0][0] - start, done - 1 - start))
        return [_apart(found) for found in out]


def _notice(name: str, aligned: int, words: int, first: int, last: int) -> dict:
    return {"license": name, "coverage": aligned / words, "first_word": first, "last_word": last, "aligned": aligned}


def _apart(found: list[dict]) -> list[dict]:
    kept: list[dict] = []
    for x in sorted(found, key=lambda x: (x["first_word"] - x["last_word"], -x["aligned"], -x["coverage"], x["license"])):
        if all(x["last_word"] < y["first_word"] or x["first_word"] > y["last_word"] for y in kept):
            kept.append(x)
    return sorted(kept, key=lambda x: x["first_word"])


def notices(text: Column, templates: list[tuple[str, str]] = NOTICES, share: float = 0.8) -> Column:
    """Licence notices in each whole text: an array of (license, coverage, first_word, last_word).

    A notice counts when at least ``share`` of a template's words align with the text, and all that tell the licence from
    others. A licence named without its version is reported by its family, as GPL or BSD. Case and punctuation don't
    count. Words are numbered from 0. Null texts have no notices.
    """
    known = Templates(templates)

    @F.arrow_udf("array<struct<license: string, coverage: double, first_word: bigint, last_word: bigint>>")
    def of(texts: pa.Array) -> pa.Array:
        kind = pa.struct([("license", pa.string()), ("coverage", pa.float64()), ("first_word", pa.int64()), ("last_word", pa.int64())])
        return pa.array([x for k in range(0, len(texts), 500) for x in known.find(texts[k : k + 500], share)], pa.list_(kind))

    return of(text)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """A row for each licence notice in the documents, with its place in the text."""
    docs = common.read(spark, data_dir, "documents")
    return docs.select("doc_id", F.explode(notices(F.col("text"))).alias("notice")).select("doc_id", "notice.*")
