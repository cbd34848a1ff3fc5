"""What the corpus jobs return, column by column, against plain readings of made-up tables."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from demandgap.llm import line_dedup, simhash, token_store, toxicity
from demandgap.llm.vocabulary import load_tokenizer, vocabulary_path
from tests.llm.test_cleaning import plain_fingerprint, plain_groups


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def corpus(spark, docs, prose, tmp_path_factory):
    """A folder with documents, benchmark items and labels, and the documents' texts by id."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = {row.doc_id: row.text for row in docs.collect()}
    rows |= {20_000 + i: f"{text}\nShared footer {i}\nAll share this. " for i, text in enumerate(prose[:12])}
    rows[30_000] = f"{prose[3]} {prose[4]}"
    spark.createDataFrame(list(rows.items()), "doc_id long, text string").repartition(3).write.parquet(f"{folder}/documents.parquet")
    items = [(7, prose[3]), (12, prose[4][:150]), (3, "one"), (4, None)]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    labels = [(doc_id, int(doc_id % 2)) for doc_id in rows] + [(0, 1)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder, rows, items


def test_near_duplicate_groups(spark, corpus):
    folder, texts, _ = corpus
    prints = {doc_id: plain_fingerprint(text) for doc_id, text in texts.items()}
    groups = plain_groups(prints, 4)
    found = {tuple(row)[:3] for row in simhash.near_duplicate_groups(spark, folder).select("doc_id", "fingerprint", "component_id").collect()}
    assert found == {(doc_id, f"{bits:016x}", groups[doc_id]) for doc_id, bits in prints.items()}


def test_documents_without_common_lines(spark, corpus):
    folder, texts, _ = corpus

    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip("\x20\x09\x0a\x0b\x0c\x0d"))

    counts = Counter(line for text in texts.values() for line in {key(line) for line in (text or "").split("\n")})
    expected = set()
    for doc_id, text in texts.items():
        lines = (text or "").split("\n")
        kept = [line for line in lines if not key(line) or counts[key(line)] < 10]
        expected.add((doc_id, len(lines), len(lines) - len(kept), sha256("\n".join(kept))))
    assert {tuple(row) for row in line_dedup.without_common_lines(spark, folder).collect()} == expected
    assert sum(row[2] for row in expected) == 12


def test_stored_tokens(spark, corpus):
    folder, texts, _ = corpus
    plain, expected, start = load_tokenizer(vocabulary_path(token_store.VOCABULARY)), set(), 0
    for doc_id, text in sorted(texts.items()):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 2]
        expected.add((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert {tuple(row) for row in token_store.stored_tokens(spark, folder).collect()} == expected


def plain_score(model: toxicity.Classifier, text: str | None) -> float:
    """The score from each n-gram hashed by itself."""
    text, found = (text or "").lower(), set()
    for width in toxicity.ORDERS:
        for i in range(len(text) - width + 1):
            hashed = 0
            for letter in text[i : i + width]:
                hashed = (hashed * 0x01000193 + ord(letter)) % 2**32
            found.add(((hashed ^ hashed >> 15) * 0x9E3779B1 % 2**32) >> 32 - toxicity.TABLE_BITS)
    total = sum(float(model.weights[ngram]) for ngram in found) + model.intercept
    return 1 / (1 + math.exp(-max(-50, min(50, total))))


def test_toxic_documents(spark, corpus):
    folder, texts, _ = corpus
    tables = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    model = toxicity.train_classifier(*tables)
    assert (model.weights != 0).any()
    found = toxicity.toxic_documents(spark, folder).collect()
    assert {row.doc_id for row in found} == set(texts)
    for row in found:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        assert row.predicted == (row.score >= 0.5)
        if len(texts[row.doc_id] or "") < 5000:
            assert row.score == pytest.approx(plain_score(model, texts[row.doc_id]), abs=1e-4)
