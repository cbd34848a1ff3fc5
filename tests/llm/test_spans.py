"""Personal data, license notices and document fingerprints."""

from __future__ import annotations

import hashlib
import math
import re
import tracemalloc

import numpy as np

from demandgap.llm import licenses, personal_data, sketches

#: Made up for the test: no address, card or number here belongs to anyone.
PERSONAL = [
    "write to ann.b@mail.example.com or 10.0.0.255 now",
    "call +1 (212) 555-0100 today, card 4111 1111 1111 1111 or 4111111111111112",
    "999.1.1.1 a@b @c.d x@y.z.w a@b@c.de 1.2.3.4.5.6.7.8 +12 +1234567890123456",
    "é@ü.com ü.a@b-c.d- 00000000000000 1-2 3",
    "@" * 200 + "a" * 5000 + "@x.y",
]


def test_patterns_equal_their_rules():
    rules = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def valid(kind, text):
        digits = re.sub("[^0-9]", "", text)
        doubled = "".join(str(int(d) * (1 + i % 2)) if int(d) * (1 + i % 2) < 10 else str(int(d) * 2 - 9) for i, d in enumerate(digits[::-1]))
        return {
            "email": True,
            "ip": kind == "ip" and all(int(part) <= 255 for part in text.split(".")),
            "card": 13 <= len(digits) <= 19 and sum(map(int, doubled)) % 10 == 0,
            "phone": 9 <= len(digits) <= 15,
        }[kind]

    for text in PERSONAL:
        expected = [(kind, *m.span()) for kind, rule in rules.items() for m in re.finditer(rule, text) if valid(kind, m[0])]
        assert personal_data.pattern_spans(text)[0] == expected


def test_random_field_separates_what_patterns_run_together(spark):
    """Cards and phone numbers side by side defeat the patterns; the trained field finds both."""
    rows = []
    for i in range(60):
        phone, card = f"+1 ({200 + i}) 555-{1000 + i}", "4111111111111111"
        rows += [f"call {phone} now", f"card {card} here", f"host 10.1.{i}.7 up", f"mail a{i}.b@c{i}.example.com ok", f"room {i} free", f"id 4111{i:012d}x"]
    joined = "both +1 (212) 555-0100 4111111111111111 end"
    docs = spark.createDataFrame([*enumerate(rows), (900, joined), (901, None), (902, "")], "doc_id long, text string")
    found = {r.doc_id: r for r in personal_data.find_personal_data(docs, personal_data.train_field(docs)).collect()}
    assert found[900].base == []
    assert [(s.kind, joined[s.start : s.end]) for s in found[900].spans] == [("card", "4111111111111111"), ("phone", "+1 (212) 555-0100")]
    assert found[901].spans == found[902].spans == []
    assert all(row.base == row.spans for doc_id, row in found.items() if doc_id < 900)
    assert personal_data.find_personal_data(docs.limit(0), personal_data.train_field(docs.limit(0))).count() == 0


def segmentations(n_tokens, spans, at=0):
    """Every way to choose spans that do not overlap, by their numbers and kinds."""
    if at == n_tokens:
        yield []
        return
    yield from segmentations(n_tokens, spans, at + 1)
    for i, (first, last) in enumerate(spans):
        if first == at:
            for rest in segmentations(n_tokens, spans, last):
                yield from ([(i, kind), *rest] for kind in range(len(personal_data.KINDS)))


def test_segmentation_and_marginals_equal_enumeration(monkeypatch):
    """Made-up stretches, random weights: every segmentation is tried."""
    chance = np.random.default_rng(4)
    for block_tokens in (1, 2, 1000):
        monkeypatch.setattr(personal_data, "BLOCK_TOKENS", block_tokens)
        for text in ("1.2", "a@b 12", "+1 23", "x1-2y", "12 34 5", "(1) 2"):
            lattice = personal_data.Lattice(text)
            names = {name: i for i, name in enumerate(sorted({name for found in lattice.features for name in found}))}
            field = personal_data.SpanField(names, chance.normal(size=(len(names), 4)))
            scores = field.scores(lattice.features)
            tried = {tuple(way): sum(scores[i, kind] for i, kind in way) for way in segmentations(lattice.n_tokens, lattice.spans)}
            best = max(tried, key=tried.get)
            assert field.best(text) == [(personal_data.KINDS[kind], *(lattice.edges[edge] for edge in lattice.spans[i])) for i, kind in best]
            expected, total = np.zeros_like(scores), sum(map(math.exp, tried.values()))
            for way, score in tried.items():
                for i, kind in way:
                    expected[i, kind] += math.exp(score) / total
            assert np.allclose(personal_data._marginals(lattice, scores), expected)


def test_very_long_numbers_and_number_tables():
    """A part of 5,000 digits is an address part like any other; a long table takes little memory."""
    assert personal_data.pattern_spans("0" * 5000 + ".1.1.1")[0][0] == ("ip", 0, 5006)
    assert personal_data.pattern_spans("9" * 5000 + ".1.1.1")[0] == []
    field = personal_data.SpanField({"digits 4": 0}, np.ones((1, 4)))
    table = " ".join(f"{i % 9000 + 1000}" for i in range(40_000))
    tracemalloc.start()
    assert len(field.best(table)) == 40_000
    assert tracemalloc.get_traced_memory()[1] < 30 << 20
    tracemalloc.stop()


def test_registered_personal_data_columns(spark, tmp_path):
    texts = [*PERSONAL[:4], None, "", "nothing here"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    for row in personal_data.documents_with_personal_data(spark, str(tmp_path)).collect():
        base = personal_data.pattern_spans(texts[row.doc_id] or "")[0]
        listed = ",".join(f"{kind}:{start}:{end}" for kind, start, end in base)
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(kind == span[0] for span in base) for kind in personal_data.KINDS]
        assert row.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert set(filter(None, listed.split(","))) <= set(row.spans.split(",")) and row.n_spans == len(list(filter(None, row.spans.split(","))))


def test_license_notices_are_found_reworded_and_repeated(spark):
    mit = licenses.TEMPLATES["MIT"]
    gpl = "This fine work is licensed under the terms of the GNU General Public License, version 3"
    rows = [f"Intro.\n{mit}.\n{mit}.\nEnd", gpl, "Released the MIT", "", None, "the license under the sun", mit.upper().replace(" ", "\n")]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    found = {r.doc_id: [(x.name, x.coverage, rows[r.doc_id][x.start : x.end]) for x in r.licenses] for r in licenses.find_licenses(docs).collect()}
    assert found[0] == [("MIT", 1.0, mit)] * 2
    assert found[1][0][:2] == ("GPL-3.0", 1.0)
    assert found[6][0][:2] == ("MIT", 1.0)
    assert found[2] == found[3] == found[4] == found[5] == []
    assert licenses.find_licenses(docs.limit(0)).count() == 0


def test_related_licenses_are_told_apart(spark):
    gpl = "This work is licensed under the GNU General Public License, version"
    cases = {
        "Released under the BSD License": ["BSD"],
        "Released under the BSD 3-Clause License": ["BSD-3-Clause"],
        "Licensed under CC BY 4.0": ["CC-BY-4.0"],
        "Licensed under CC BY-NC 4.0": ["CC-BY-NC-4.0"],
        "Licensed under CC BY-NC-SA 3.0": ["CC-BY-NC-SA-3.0"],
        f"{gpl} 2. 3 people wrote it": ["GPL-2.0"],
        f"{gpl} 2 or version 3": ["GPL-2.0", "GPL-3.0"],
        gpl.replace("General", "Lesser General") + " 2.1": ["LGPL-2.1"],
        gpl.replace("General", "Affero General") + " 3": ["AGPL-3.0"],
        f"{gpl} 9": [],
        "# SPDX-License-Identifier: MIT": ["MIT-tag"],
        "// SPDX-License-Identifier: GPL-2.0-only": ["GPL-2.0-tag"],
        "SPDX-License-Identifier: MIT-0": ["MIT-0-tag"],
        "License: Apache-2.0": ["Apache-2.0-line"],
        "License: GPLv3": ["GPL-3.0-title"],
        "This is LGPLv2.1 code": ["LGPL-2.1-title"],
        "MIT License\n\nCopyright (c) 2020 Nobody": ["MIT-title"],
        "The license of MIT graduates": [],
    }
    docs = spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")
    found = {r.doc_id: sorted(x.name for x in r.licenses) for r in licenses.find_licenses(docs).collect()}
    assert [found[i] for i in range(len(cases))] == list(cases.values())


def test_registered_license_columns_equal_trying_every_template(spark, tmp_path):
    """Without the search for telling words first: each template against each text."""
    texts = [*list(licenses.NOTICES.values())[::7], "no notice under the sun", None, f"x {licenses.NOTICES['ISC']} y {licenses.NOTICES['Zlib']}"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    known = [licenses.Template(name, text, licenses.MIN_COVERAGE, licenses.NAMES.get(name, ())) for name, text in licenses.TEMPLATES.items()]
    for row in licenses.licensed_documents(spark, str(tmp_path)).collect():
        words = [match.span() for match in re.finditer(r"[^\W_]+", texts[row.doc_id] or "")]
        plain = [texts[row.doc_id][a:b].lower() for a, b in words]
        places = {word: [i for i, other in enumerate(plain) if other == word] for word in plain}
        found = {licenses.FORMS.sub("", template.name) for template in known if list(template.find(texts[row.doc_id] or "", words, plain, places))}
        assert row.n_notices == len(row.licenses) >= len(found)
        assert {licenses.FORMS.sub("", notice.name) for notice in row.licenses} == found


def test_full_license_texts_are_found_by_name(spark):
    full = {name: text for name, text in licenses.TEMPLATES.items() if name.endswith("-full")}
    affero = full["GPL-3.0-full"].replace("GNU GENERAL PUBLIC", "GNU AFFERO GENERAL PUBLIC")
    texts = [*full.values(), f"Made-up start. {full['MIT-full']}\n{full['MIT-full']}", affero]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = licenses.find_licenses(docs, full).collect()
    found = {r.doc_id: [(x.name, x.coverage) for x in r.licenses] for r in rows}
    assert [found[i] for i in range(len(texts))] == [*([(name, 1.0)] for name in full), [("MIT-full", 1.0)] * 2, []]


def test_recovered_differences_equal_set_differences():
    chance = np.random.default_rng(1)
    digests = chance.integers(1, 2**63, 3000).astype(np.uint64)
    left, right = [], []
    for n in (0, 1, 5, 40, 400, 2000):
        start = int(chance.integers(0, 500))
        left.append(digests[:n])
        right.append(digests[start : start + n // 2 + 3])
    only_left, only_right = sketches.differences(left, right)
    assert only_left.tolist() == [len(np.setdiff1d(a, b)) for a, b in zip(left, right)]
    assert only_right.tolist() == [len(np.setdiff1d(b, a)) for a, b in zip(left, right)]


def test_published_fingerprints_tell_all_differences(spark):
    """Made-up texts of up to 900 sentences, nearly all of them different in the next text."""
    texts = [" ".join(f"Sentence {i * n % 1009} of some." for i in range(n)) for n in (0, 1, 12, 40, 41, 300, 900)]
    rows = sketches.compare_edited(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    prints = {row.doc_id: row.fingerprint for row in rows}
    for i, left in enumerate(texts):
        for j, right in enumerate(texts):
            own, other = sketches.passages(left), sketches.passages(right)
            only_left, only_right = sketches.compare_fingerprints(prints[i], prints[j])
            assert only_left.tolist() == np.setdiff1d(own, other).tolist()
            assert only_right.tolist() == np.setdiff1d(other, own).tolist()
    for row in rows:
        only_left, only_right = sketches.compare_fingerprints(row.fingerprint, row.edited_fingerprint)
        either = len(sketches.passages(texts[row.doc_id])) + len(only_right)
        assert row.near_edited == ((either - len(only_left) - len(only_right)) / either if either else 1)


def test_fingerprints_of_edited_texts(docs, no_docs):
    rows = sorted((-row.doc_id, row.text or "") for row in docs.collect())
    expected = []
    for (key, text), (_, after) in zip(rows, rows[1:] + rows[:1]):
        half = len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        expected.append((-key, len(text), hashlib.sha256(edited.encode()).hexdigest()))
    found = sketches.compare_edited(docs).collect()
    assert sorted((r.doc_id, r.n_chars, r.edited_sha256) for r in found) == sorted(expected)
    texts = {-key: text for key, text in rows}
    prints = {}
    for row in found:
        assert 0 <= row.near_next <= 1
        assert prints.setdefault(texts[row.doc_id], row.fingerprint) == row.fingerprint
        if texts[row.doc_id].count("\n") > 4:
            assert row.near_edited > 0
    assert len(set(prints.values())) == len(prints)
    assert sketches.compare_edited(no_docs).count() == 0


def test_each_text_meets_its_next_one(spark):
    """Ids beyond the whole numbers a double holds, and as many rows without an id."""
    texts = [f"{i:03}{i * 37 % 101:03}" for i in range(160)]
    ids = [2**62 + 999_983 * i if i < 80 else None for i in range(160)]
    found = sketches.compare_edited(spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string")).collect()
    known = {hashlib.sha256((left[:3] + right[:3]).encode()).hexdigest(): (i, j) for i, left in enumerate(texts) for j, right in enumerate(texts)}
    following = dict(known[row.edited_sha256] for row in found)
    assert len(found) == len(following) == 160
    order = [79]
    while following[order[-1]] != 79:
        order.append(following[order[-1]])
    assert order[:80] == list(range(79, -1, -1))
    assert sorted(order[80:]) == list(range(80, 160))
