"""Find license notices by patience alignment with known templates.

Near a word that is typical of a template, the text is aligned with the template: words that occur
once in both are anchors, the longest series of anchors in the same order is kept, and the gaps
between them are aligned in the same way. The share of the template's words that find a partner is
its coverage, so reworded and interrupted notices are still found. Related licenses differ in a few
words only, so a notice must also have the name and version of its license in one piece.
"""

from __future__ import annotations

import math
import pkgutil
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandgap.llm.tables import id_and_text, read_table, slices

MIN_COVERAGE = 0.8
#: Templates with more words than this are looked for by the words a stretch of text shares with them.
LONG_TEMPLATE = 100
#: Notices by which texts declare their license, and opening sentences of licenses.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "MIT": "Released under the MIT License",
    "MIT-0": "Released under the MIT No Attribution License",
    "MIT-text": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
    'associated documentation files (the "Software"), to deal in the Software without restriction',
    "BSD": "Released under the BSD License",
    "BSD-2-Clause": "Released under the BSD 2-Clause License",
    "BSD-3-Clause": "Released under the BSD 3-Clause License",
    "BSD-text": "Redistribution and use in source and binary forms, with or without modification, are permitted "
    "provided that the following conditions are met",
    "ISC": "Released under the ISC License",
    "Zlib": "Released under the zlib License",
    "BSL-1.0": "Distributed under the Boost Software License, Version 1.0",
    "MPL-1.1": "The contents of this file are subject to the Mozilla Public License Version 1.1",
    "MPL-2.0": "Licensed under the Mozilla Public License, version 2.0",
    "MPL-2.0-header": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "EPL-1.0": "Licensed under the Eclipse Public License, version 1.0",
    "EPL-2.0": "Licensed under the Eclipse Public License, version 2.0",
    "CC0-1.0": "Licensed under CC0 1.0",
    "Unlicense": "This is free and unencumbered software released into the public domain",
}
#: Phrases that tell a license from its relatives. A notice must hold each of them unbroken, and
#: none of those after an exclamation mark may begin in it. Bars part other wordings of a phrase.
NAMES = {
    "Apache-2.0": ["Apache", "2.0"],
    "MIT": ["MIT", "!MIT No Attribution"],
    "MIT-0": ["MIT No Attribution"],
    "BSD": ["BSD", "!BSD 2 Clause|BSD 3 Clause|BSD 4 Clause|Clause BSD"],
    "BSD-2-Clause": ["BSD 2 Clause|2 Clause BSD"],
    "BSD-3-Clause": ["BSD 3 Clause|3 Clause BSD"],
    "ISC": ["ISC"],
    "Zlib": ["zlib"],
    "BSL-1.0": ["Boost", "1.0"],
    "MPL-1.1": ["Mozilla", "1.1"],
    "MPL-2.0": ["Mozilla", "2.0"],
    "MPL-2.0-header": ["Mozilla", "2.0"],
    "EPL-1.0": ["Eclipse", "1.0"],
    "EPL-2.0": ["Eclipse", "2.0"],
    "CC0-1.0": ["CC0 1.0"],
    "Unlicense": ["unencumbered"],
    "Apache-2.0-full": ["Apache License Version 2.0"],
    "Artistic-1.0-full": ["Artistic License"],
    "BSD-2-Clause-full": ["!neither the name"],
    "BSD-3-Clause-full": ["neither the name", "!all advertising materials"],
    "CC0-1.0-full": ["CC0 1.0"],
    "GFDL-1.2-full": ["GNU Free Documentation License Version 1.2"],
    "GFDL-1.3-full": ["GNU Free Documentation License Version 1.3"],
    "GPL-1.0-full": ["GNU General Public License Version 1"],
    "GPL-2.0-full": ["GNU General Public License Version 2"],
    "GPL-3.0-full": ["GNU General Public License Version 3"],
    "ISC-full": ["provided that the above copyright notice"],
    "LGPL-2.0-full": ["GNU Library General Public License Version 2"],
    "LGPL-2.1-full": ["GNU Lesser General Public License Version 2.1"],
    "LGPL-3.0-full": ["GNU Lesser General Public License Version 3"],
    "MIT-full": ["the above copyright notice and this permission notice"],
    "MPL-1.1-full": ["Mozilla Public License Version 1.1"],
    "MPL-2.0-full": ["Mozilla Public License Version 2.0"],
}
for _name, _title, _version in (
    ("GPL-1.0", "GNU General Public License", "1"),
    ("GPL-2.0", "GNU General Public License", "2"),
    ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.0", "GNU Library General Public License", "2"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"),
    ("AGPL-3.0", "GNU Affero General Public License", "3"),
):
    NOTICES[_name] = f"This work is licensed under the {_title}, version {_version}"
    NOTICES[f"{_name}-short"] = f"Licensed under the {_title} v{_version}"
    NOTICES[f"{_name}-header"] = (
        f"you can redistribute it and/or modify it under the terms of the {_title} as published by the "
        f"Free Software Foundation; either version {_version} of the License, or (at your option) any later version"
    )
    NAMES[_name] = NAMES[f"{_name}-header"] = [_title, f"version {_version}|or {_version}"]
    NAMES[f"{_name}-short"] = [_title, f"v{_version}"]
for _form, _title in (
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
):
    for _version in ("2.0", "2.5", "3.0", "4.0"):
        NOTICES[f"CC-{_form}-{_version}"] = f"Licensed under CC {_form} {_version}"
        NAMES[f"CC-{_form}-{_version}"] = [f"CC {_form} {_version}"]
        NOTICES[f"CC-{_form}-{_version}-header"] = f"licensed under a Creative Commons {_title} {_version} License"
        NAMES[f"CC-{_form}-{_version}-header"] = [f"Creative Commons {_title} {_version}"]

#: Licenses by the identifiers that source files and package descriptions name them with.
IDENTIFIERS = """
    0BSD AGPL-3.0 Apache-2.0 BSD-2-Clause BSD-3-Clause BSL-1.0 CC-BY-4.0 CC-BY-SA-4.0 CC0-1.0 EPL-2.0 GPL-2.0 GPL-3.0
    ISC LGPL-2.1 LGPL-3.0 MIT MIT-0 MPL-2.0 Unlicense Zlib
""".split()
for _name in IDENTIFIERS:
    _others = ["!MIT 0"] if _name == "MIT" else []
    for _form, _words in (("tag", "SPDX-License-Identifier"), ("line", "License")):
        NOTICES[f"{_name}-{_form}"] = f"{_words}: {_name}"
        NAMES[f"{_name}-{_form}"] = [f"{_words} {_name}", *_others]
for _name, _words in (
    ("GPL-2.0", "GPLv2"),
    ("GPL-3.0", "GPLv3"),
    ("LGPL-2.1", "LGPLv2.1"),
    ("LGPL-3.0", "LGPLv3"),
    ("AGPL-3.0", "AGPLv3"),
    ("MIT", "MIT License"),
    ("ISC", "ISC License"),
    ("BSD-2-Clause", "BSD 2-Clause License"),
    ("BSD-3-Clause", "BSD 3-Clause License"),
    ("Apache-2.0", "Apache License, Version 2.0"),
):
    NOTICES[f"{_name}-title"] = _words
    NAMES[f"{_name}-title"] = [_words]
#: What follows a license's name in the names of its templates.
FORMS = re.compile("-(?:full|header|line|short|tag|text|title)$")

#: The notices, and the full texts of licenses from the folder beside this module.
TEMPLATES = NOTICES | {
    name: pkgutil.get_data(__package__, f"license_texts/{name.removesuffix('-full')}.txt").decode()
    for name in NAMES
    if name.endswith("-full")
}

_WORD = re.compile(r"[^\W_]+")


def _longest_rising(values: list[int]) -> list[int]:
    """Positions of a longest strictly rising series."""
    tails: list[int] = []
    ends: list[int] = []
    before: list[int] = []
    for i, value in enumerate(values):
        at = bisect_left(tails, value)
        tails[at : at + 1] = [value]
        ends[at : at + 1] = [i]
        before.append(ends[at - 1] if at else -1)
    series, i = [], ends[-1] if ends else -1
    while i >= 0:
        series.append(i)
        i = before[i]
    return series[::-1]


def align(text: list[str], template: list[str]) -> list[int]:
    """Positions in ``text`` of the words aligned with a word of ``template``."""
    matched, gaps = [], [(0, len(text), 0, len(template))]
    while gaps:
        a, a_end, b, b_end = gaps.pop()
        while a < a_end and b < b_end and text[a] == template[b]:
            matched.append(a)
            a, b = a + 1, b + 1
        while a < a_end and b < b_end and text[a_end - 1] == template[b_end - 1]:
            a_end, b_end = a_end - 1, b_end - 1
            matched.append(a_end)
        counts, known = Counter(text[a:a_end]), Counter(template[b:b_end])
        places = {template[i]: i for i in range(b, b_end) if known[template[i]] == 1}
        anchors = [(i, places[text[i]]) for i in range(a, a_end) if counts[text[i]] == 1 and text[i] in places]
        kept = [anchors[i] for i in _longest_rising([place for _, place in anchors])]
        if kept:
            matched += [i for i, _ in kept]
            edges = [(a - 1, b - 1), *kept, (a_end, b_end)]
            gaps += [(i + 1, i_end, j + 1, j_end) for (i, j), (i_end, j_end) in zip(edges, edges[1:])]
    return sorted(matched)


def _phrase(wordings: str) -> re.Pattern:
    """Finds a phrase whatever marks stand between its words; 2 does not stand for 2.1."""
    either = "|".join(r"[\W_]+".join(_WORD.findall(wording)) for wording in wordings.split("|"))
    return re.compile(rf"(?<![^\W_])(?:{either})(?![^\W_]|\.[0-9]*[1-9])", re.IGNORECASE)


class Template:
    """A notice and its telling words: every text that covers enough of it has one of them."""

    def __init__(self, name: str, text: str, min_coverage: float, phrases: Iterable[str] = ()):
        self.name, self.words = name, _WORD.findall(text.lower())
        self.counts = Counter(self.words)
        self.needed = max(1, math.ceil(min_coverage * len(self.words)))
        self.present = [_phrase(phrase) for phrase in phrases if phrase[0] != "!"]
        self.absent = [_phrase(phrase[1:]) for phrase in phrases if phrase[0] == "!"]
        self.own = {word for phrase in phrases if not {"!", "|"} & set(phrase) for word in _WORD.findall(phrase.lower())}
        self.telling: dict[str, list[int]] = defaultdict(list)
        left = len(self.words)
        for word in sorted(self.counts, key=lambda word: (-len(word), word)):
            if left < self.needed:
                break
            self.telling[word] = [i for i, other in enumerate(self.words) if other == word]
            left -= len(self.telling[word])

    def _match(self, text: str, spans: list[tuple[int, int]], words: list[str], low: int, high: int) -> tuple[float, int, int] | None:
        """Coverage, first and last word of the notice among the words from ``low`` to ``high``."""
        low = max(0, low)
        matched = align(words[low:high], self.words)
        if len(matched) < self.needed:
            return None
        first, last = low + matched[0], low + matched[-1]
        start, end = spans[first][0], spans[last][1]

        for phrase in self.present:
            if (found := phrase.search(text, start, end + 8)) is None or found.end() > end:
                return None
        for phrase in self.absent:
            if (found := phrase.search(text, start, end + 80)) is not None and found.start() < end:
                return None
        return len(matched) / len(self.words), first, last

    def find(self, text: str, spans: list[tuple[int, int]], words: list[str], places: dict[str, list[int]]) -> Iterator[tuple[float, int, int]]:
        """Coverage, first and last word of notices in a text; the best of those that overlap."""
        if len(words) < self.needed or not self.own <= places.keys():
            return
        if sum(min(n, len(places.get(word, ()))) for word, n in self.counts.items()) < self.needed:
            return
        if len(self.words) > LONG_TEMPLATE:
            yield from self._find_long(text, spans, words)
            return
        slack, size, found = len(self.words) // 4, len(self.words), set()
        for start in {place - i for word, at in self.telling.items() for place in places.get(word, ()) for i in at}:
            hit = self._match(text, spans, words, start, start + size) or self._match(text, spans, words, start - slack, start + size + slack)
            if hit:
                found.add(hit)
        taken: list[tuple[int, int]] = []
        for coverage, first, last in sorted(found, key=lambda hit: (-hit[0], hit[2] - hit[1], hit[1])):
            if all(last < a or first > b for a, b in taken):
                taken.append((first, last))
                yield coverage, first, last

    def _find_long(self, text: str, spans: list[tuple[int, int]], words: list[str]) -> Iterator[tuple[float, int, int]]:
        """Align only where a window of the text shares enough words with the template, best first."""
        slack = len(self.words) // 4
        width, n_shared = len(self.words) + slack, 0
        seen: Counter[str] = Counter()
        shared = np.zeros(len(words) + width, np.int64)
        for end in range(len(shared)):
            if end < len(words):
                seen[words[end]] += 1
                n_shared += seen[words[end]] <= self.counts[words[end]]
            if end >= width:
                n_shared -= seen[words[end - width]] <= self.counts[words[end - width]]
                seen[words[end - width]] -= 1
            shared[end] = n_shared
        while shared[end := int(shared.argmax())] >= self.needed:
            hit = self._match(text, spans, words, end - width + 1, end + 1)
            if hit:
                shared[hit[1] : hit[2] + width] = 0
                yield hit
            else:
                shared[max(0, end - slack // 2) : end + slack // 2 + 1] = 0


def find_licenses(docs: DataFrame, templates: dict[str, str] = TEMPLATES, min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """``doc_id, licenses`` for every row of ``docs`` (``doc_id``, ``text``).

    ``licenses`` lists name, coverage, start and end of each notice that covers at least
    ``min_coverage`` of a template, by start; positions are in characters, end exclusive. Case and
    marks do not count. Templates named in ``NAMES`` also need the phrases listed there. A notice
    inside a longer one of the same license is not listed. A null or empty text has none. Repeated
    rows get a row each; an empty table gives none.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = [Template(name, text, min_coverage, NAMES.get(name, ())) for name, text in sorted(templates.items())]
        telling = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for word in {word for template in known for word in template.telling}:
            telling.add_word(word)
        telling.make_automaton()
        for batch in slices(batches):
            found = [list(scan(text or "", known, telling)) for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, kind)], ["doc_id", "licenses"])

    def scan(text: str, known: list[Template], telling: ahocorasick.Automaton) -> Iterator[dict]:
        if not known or next(telling.iter(text.lower()), None) is None:
            return
        spans = [match.span() for match in _WORD.finditer(text)]
        words = [text[a:b].lower() for a, b in spans]
        places = defaultdict(list)
        for i, word in enumerate(words):
            places[word].append(i)
        hits = [(spans[a][0], spans[b][1], t.name, coverage) for t in known for coverage, a, b in t.find(text, spans, words, places)]
        for start, end, name, coverage in sorted(hits):
            license_name = FORMS.sub("", name)
            if any(a <= start and end <= b and b - a > end - start and FORMS.sub("", other) == license_name for a, b, other, _ in hits):
                continue
            yield {"name": name, "coverage": coverage, "start": start, "end": end}

    kind = pa.list_(pa.struct([("name", pa.string()), ("coverage", pa.float64()), ("start", pa.int32()), ("end", pa.int32())]))
    return id_and_text(docs).mapInArrow(run, "doc_id long, licenses array<struct<name:string,coverage:double,start:int,end:int>>")


def licensed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The license notices of every document of the corpus."""
    found = find_licenses(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.size("licenses").cast("long").alias("n_notices"), "licenses")
