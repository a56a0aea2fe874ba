"""License scan by patience alignment of texts with license templates.

Words that stand once in both a stretch of text and a template are anchors.
The longest increasing run of anchors is kept, and the gaps between them are
aligned the same way, down to gaps without anchors, where equal words at the
edges still count.  A license is found where the aligned words cover enough
of its template and include those that tell it from other licenses: its name,
variant and version.

A text can hold several licenses, and one license several times; each is a
row of its own.  Null texts, empty texts and texts without a license give no
rows.  Repeated rows are reported once each; an empty table gives an empty
result.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from chunkclust.llm.text import documents, slices

_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
        "conditions are met: Redistributions of source code must retain the above copyright notice, this list of conditions and the "
        "following disclaimer")
_BSD_BINARY = ("Redistributions in {binary} form must reproduce the above copyright notice, this list of conditions and the following "
               "disclaimer in the documentation and/or other materials provided with the distribution")
#: Public license notices, by SPDX identifier where there is one.  Words in ``{}`` tell a license from others and have to be found.
TEMPLATES = {
    "Apache-2.0": ["Licensed under the {Apache} License, Version {2.0}.",
                   "Licensed under the {Apache} License, Version {2.0} (the \"License\"); you may not use this file except in compliance with "
                   "the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by "
                   "applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, "
                   "WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."],
    "MIT": ["Released under the {MIT} License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
            "files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, "
            "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the "
            "Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice "
            "shall be included in all copies or substantial portions of the Software."],
    "BSD": ["Released under the {BSD} License.", _BSD + "."],
    "BSD-2-Clause": ["Released under the {BSD} {2-Clause} License.", "Released under the {BSD-2-Clause} License.", f"{_BSD}. {_BSD_BINARY}."],
    "BSD-3-Clause": ["Released under the {BSD} {3-Clause} License.", "Released under the {BSD-3-Clause} License.",
                     f"{_BSD}. {_BSD_BINARY}. {{Neither}} the name of the copyright holder nor the names of its contributors may be used to "
                     "{endorse} or promote products derived from this software without specific prior written permission."],
    "ISC": ["Released under the {ISC} License.",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided "
            "that the above copyright notice and this permission notice appear in all copies."],
    "Zlib": ["Released under the {zlib} License."],
    "BSL-1.0": ["Distributed under the {Boost} Software License, Version {1.0}."],
    "Unlicense": ["This is free and {unencumbered} software released into the public domain."],
    "CC0-1.0": ["Licensed under {CC0} {1.0}."],
    "all-rights-reserved": ["All rights reserved."],
}
for _id, _words in (("Apache-2.0", "{Apache} License"), ("MPL-2.0", "{Mozilla} Public License"), ("EPL-2.0", "{Eclipse} Public License"),
                    ("GPL-2.0", "{GNU} {General} Public License"), ("GPL-3.0", "{GNU} {General} Public License"),
                    ("LGPL-2.0", "{GNU} {Library} General Public License"), ("LGPL-2.1", "{GNU} {Lesser} General Public License"),
                    ("LGPL-3.0", "{GNU} {Lesser} General Public License"), ("AGPL-3.0", "{GNU} {Affero} General Public License")):
    _full = _id.rpartition("-")[2]
    for _version in {_full, _full.removesuffix(".0")}:
        TEMPLATES.setdefault(_id, []).extend([
            f"Licensed under the {_words}, Version {{{_version}}}.", f"Released under the {_words} {{{_version}}}.",
            f"This work is licensed under the {_words}, version {{{_version}}}."])
        if "GNU" in _words:
            TEMPLATES[_id].append(
                f"This program is free software: you can redistribute it and/or modify it under the terms of the {_words} as published by "
                f"the Free Software Foundation, either version {{{_version}}} of the License, or (at your option) any later version.")
TEMPLATES["MPL-2.0"].append("This Source Code Form is subject to the terms of the {Mozilla} Public License, v. {2.0}.")
for _id, _words in (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"),
                    ("BY-NC", "Attribution-NonCommercial"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")):
    for _version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
        TEMPLATES[f"CC-{_id}-{_version}"] = [
            f"Licensed under {{CC}} {{{_id}}} {{{_version}}}.",
            f"This work is licensed under a Creative Commons {{{_words}}} {{{_version}}} International License."]

_WORD = re.compile(r"[A-Za-z0-9]+(?:[.-][A-Za-z0-9]+)*")
Match = tuple[int, int]


def split_words(text: str) -> tuple[list[str], list[tuple[int, int]]]:
    found = list(_WORD.finditer(text))
    return [m[0].lower() for m in found], [m.span() for m in found]


def increasing_run(pairs: list[Match]) -> list[Match]:
    """The longest run of (text, template) places that increases in both; ``pairs`` come in text order."""
    tops: list[int] = []
    ends: list[int] = []
    back: list[int] = []
    for i, (_, y) in enumerate(pairs):
        pile = bisect_left(tops, y)
        tops[pile:pile + 1], ends[pile:pile + 1] = [y], [i]
        back.append(ends[pile - 1] if pile else -1)
    out, i = [], ends[-1] if ends else -1
    while i >= 0:
        out.append(pairs[i])
        i = back[i]
    return out[::-1]


def patience_align(text: list[str], template: list[str]) -> list[Match]:
    """Aligned (text, template) word places, in order."""
    out, todo = [], [(0, len(text), 0, len(template))]
    while todo:
        a, b, c, d = todo.pop()
        while a < b and c < d and text[a] == template[c]:
            out.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == template[d - 1]:
            b, d = b - 1, d - 1
            out.append((b, d))
        once = Counter(template[c:d])
        place = {template[j]: j for j in range(c, d) if once[template[j]] == 1}
        seen = Counter(w for w in text[a:b] if w in place)
        anchors = increasing_run([(i, place[text[i]]) for i in range(a, b) if seen[text[i]] == 1])
        if anchors:
            out += anchors
            edges = [(a - 1, c - 1), *anchors, (b, d)]
            todo += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(edges, edges[1:]) if k > i + 1 and m > j + 1]
    return sorted(out)


def trim(match: list[Match], apart: int = 3) -> list[Match]:
    """Drops single words at both ends that stand more than ``apart`` extra words from the rest."""
    def far(i: int) -> bool:
        return len(match) > 2 and (match[i + 1][0] - match[i][0]) - (match[i + 1][1] - match[i][1]) > apart
    return match[far(0):len(match) - far(len(match) - 2)]


def signal_words(template: list[str], coverage: float) -> dict[str, list[int]]:
    """Words, with their places, of which any sufficient match has one: more than a match may lack, longest first."""
    may_lack = len(template) - -(-round(coverage * 1000) * len(template) // 1000)
    out: dict[str, list[int]] = {}
    for word in sorted(set(template), key=lambda w: (-len(w), w)):
        if sum(map(len, out.values())) <= may_lack:
            out[word] = [i for i, w in enumerate(template) if w == word]
    return out


def prepared(name: str, notice: str, coverage: float) -> tuple:
    """A template for ``find_licenses``: name, words, signal words, and the places of the words in ``{}``."""
    words, spans = split_words(notice)
    needed = [i for i, (a, _) in enumerate(spans) if notice[a - 1:a] == "{"]
    # Every match has all needed words, so one that is rare in other texts is signal enough.
    rare = max((words[i] for i in needed if len(words[i]) > 3 or not words[i].isalpha()), key=len, default=None)
    signals = {rare: [i for i, w in enumerate(words) if w == rare]} if rare else signal_words(words, coverage)
    return name, words, signals, *needed


def find_licenses(text: str, templates: list[tuple], coverage: float) -> list[tuple[str, float, int, int]]:
    """(license, coverage, start, end) of every license in a text, in text order; of overlapping ones the longest match stays."""
    words, spans = split_words(text)
    places: dict[str, list[int]] = {}
    for i, word in enumerate(words):
        places.setdefault(word, []).append(i)
    found = []
    for name, template, signals, *needed in templates:
        if any(template[i] not in places for i in needed):
            continue
        slack, done = 2 + len(template) // 4, 0
        for i, place in sorted((i, place) for word, at in signals.items() for i in places.get(word, ()) for place in at):
            # Where the template would lie if this were its word; a little more on both sides for edits.
            a, b = max(done, i - place - slack), min(len(words), i - place + len(template) + slack)
            match = trim(patience_align(words[a:b], template)) if i >= done else []
            if match and len(match) >= coverage * len(template) and {j for _, j in match}.issuperset(needed):
                first, done = a + match[0][0], a + match[-1][0] + 1
                found.append((len(match), name, len(match) / len(template), spans[first][0], spans[done - 1][1]))
    out: list[tuple[str, float, int, int]] = []
    for _, name, share, start, end in sorted(found, key=lambda f: (-f[0], -f[2], f[3], f[1])):
        if all(end <= s or e <= start for _, _, s, e in out):
            out.append((name, share, start, end))
    return sorted(out, key=lambda f: f[2])


def scan_licenses(docs: DataFrame, templates: dict[str, list[str]] = TEMPLATES, coverage: float = 0.8) -> DataFrame:
    """(doc_id, license, coverage, start, end) of every license in (doc_id, text) rows; offsets count code points."""
    ready = [prepared(name, notice, coverage) for name, notices in templates.items() for notice in notices if split_words(notice)[0]]
    signals = "|".join(sorted({re.escape(w) for _, _, s, *_ in ready for w in s}))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                # Only texts with a signal word can hold a license.
                part = part.filter(pc.fill_null(pc.match_substring_regex(part.column("text"), rf"(?i)\b(?:{signals})\b"), False))
                found = [(i, *f) for i, text in enumerate(part.column("text").to_pylist()) for f in find_licenses(text, ready, coverage)]
                rows, name, share, start, end = zip(*found) if found else [()] * 5
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(name, pa.string()), pa.array(share, pa.float64()),
                     pa.array(start, pa.int64()), pa.array(end, pa.int64())], ["doc_id", "license", "coverage", "start", "end"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id {kind}, license string, coverage double, start long, end long")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses found in every document."""
    return scan_licenses(documents(spark, folder, "doc_id", "text"))
