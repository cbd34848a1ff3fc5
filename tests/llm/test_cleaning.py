"""Near duplicates, common lines, benchmark passages, toxicity: against plain readings of the rules."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from demandgap.llm import line_dedup, simhash, toxicity
from demandgap.llm.components import components


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]), 42) for i in range(max(1, len(words) - 3))]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(prints: dict[int, int], max_bits: int) -> dict[int, int]:
    group = {key: key for key in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= max_bits and group[a] > group[b]:
                    group[a], changed = group[b], True
    return group


def test_near_duplicates_equal_all_pairs(docs):
    rows = docs.select("doc_id", "text").collect()
    prints = {row.doc_id: plain_fingerprint(row.text) for row in rows}
    groups = plain_groups(prints, 4)
    found = simhash.near_duplicates(docs).collect()
    assert len(found) == len(rows)
    assert {(r.doc_id, r.fingerprint, r.component_id) for r in found} == {(k, f"{p:016x}", groups[k]) for k, p in prints.items()}


@pytest.mark.parametrize("max_bits", [0, 1, 3, 4, 6])
@pytest.mark.parametrize("block_rows", [simhash.BLOCK_ROWS, 40])
def test_links_connect_what_all_pairs_connect(spark, monkeypatch, max_bits, block_rows):
    """Made-up fingerprints: far ones, chains of close ones, and a dense group cut into blocks."""
    monkeypatch.setattr(simhash, "BLOCK_ROWS", block_rows)
    chance = np.random.default_rng(max_bits)
    dense = {0xABCDEF0123456789 ^ (1 << int(a)) ^ (1 << int(b)) for a, b in chance.integers(0, 64, (150, 2))}
    far = {int(x) for x in chance.integers(0, 2**63, 60)}
    near = {x ^ sum(1 << int(b) for b in chance.choice(64, 1 + i % 6, replace=False)) for i, x in enumerate(far)}
    prints = dict(enumerate(sorted(dense | far | near)))
    signed = [(bits - (bits >> 63 << 64), node) for node, bits in prints.items()]
    if max_bits == 0:
        assert not any((a ^ b) == 0 for i, a in prints.items() for j, b in prints.items() if i < j)
        return
    links = simhash.link_fingerprints(spark.createDataFrame(signed, "bits long, node long"), max_bits)
    found = {row.node: row.component for row in components(links).collect()}
    assert {node: found.get(node, node) for node in prints} == plain_groups(prints, max_bits)


def test_components_of_a_long_path_and_a_star(spark):
    path = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(1000, 1100)]
    found = {r.node: r.component for r in components(spark.createDataFrame(path + star + path[:3], "a long, b long")).collect()}
    assert found == {i: 100 for i in range(100, 161)} | {i: 7 for i in [7, *range(1000, 1100)]}


@pytest.mark.parametrize(("min_docs", "min_chars", "shards"), [(2, 1, 64), (3, 5, 64), (2, 1, 1)])
def test_common_lines_are_dropped(docs, monkeypatch, min_docs, min_chars, shards):
    monkeypatch.setattr(line_dedup, "SHARD_LINES", 10)
    monkeypatch.setattr(line_dedup, "SHARDS_PER_PASS", shards)

    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip("\x20\x09\x0a\x0b\x0c\x0d"))

    texts = [(row.doc_id, row.text or "") for row in docs.collect()]
    counts = Counter(k for _, text in texts for k in {key(line) for line in text.split("\n")})
    expected = []
    for doc_id, text in texts:
        lines = text.split("\n")
        kept = [line for line in lines if len(key(line)) < min_chars or counts[key(line)] < min_docs]
        expected.append((doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)))
    found = [tuple(row) for row in line_dedup.drop_common_lines(docs, min_docs, min_chars).collect()]
    assert sorted(found) == sorted(expected)
    assert any(row[3] for row in expected)


def test_line_index_gives_each_line_its_count():
    digest = line_dedup.digests([str(i).encode() for i in range(5000)])
    index = line_dedup.LineIndex.build(digest[:3000], np.arange(1, 3001))
    again = line_dedup.LineIndex.unpack(*index.pack())
    assert again.count(digest).tolist() == [*range(1, 3001), *[0] * 2000]
    assert sorted(index.counts.tolist()) == list(range(1, 3001))


def test_toxicity_is_learned_outside_the_test_fold(spark, prose):
    """Made-up rude words mark the toxic texts; the held-out ones must be told apart."""
    rows = []
    for i in range(800):
        toxic = i % 4 == 0
        text = prose[i % 60] + (" " + ("grumblefax", "snortwick")[i // 4 % 2] + " " + prose[(i + 7) % 60] if toxic else "")
        rows.append((i, text, int(toxic)))
    docs = spark.createDataFrame([*rows, (900, None, 0), (901, "", 0)], "doc_id long, text string, score int")
    labels = docs.selectExpr("doc_id", "score as toxic").union(spark.createDataFrame([(902, None)], "doc_id long, toxic int"))
    model = toxicity.train_classifier(docs, labels)
    scored = toxicity.score_toxicity(docs, model).where(toxicity.held_out()).collect()
    truth = {i: toxic for i, _, toxic in rows} | {900: 0, 901: 0}
    assert len(scored) > 100
    assert all(0 <= row.score <= 1 for row in scored)
    assert np.mean([(row.score >= 0.5) == truth[row.doc_id] for row in scored]) > 0.97


def test_toxicity_without_labels_is_the_same_for_all(docs, no_docs):
    model = toxicity.train_classifier(docs, no_docs.selectExpr("doc_id", "score as toxic"))
    assert len({row.score for row in toxicity.score_toxicity(docs, model).collect()}) == 1
