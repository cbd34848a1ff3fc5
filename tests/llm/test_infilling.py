"""Fill-in-middle examples against plain string work, and back to the exact text."""

from __future__ import annotations

import hashlib

import pytest

from demandgap.llm import infilling
from demandgap.llm.infilling import PieceTable


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_example(doc_id, text):
    """The example by slicing strings."""
    key = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    one, two, three, four = (int(key[i : i + 8], 16) for i in (0, 8, 16, 24))
    start, end = sorted([one % (len(text) + 1), two % (len(text) + 1)])
    prefix, middle, suffix = text[:start], text[start:end], text[end:]
    if text == "" or "<P>" in text or "<S>" in text or "<M>" in text or three % 100 >= 90:
        return "plain", None, None, text
    if four % 100 < 20:
        return "spm", start, end - start, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return "psm", start, end - start, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_examples_equal_slicing_and_restore_the_text(spark, docs, prose, no_docs):
    odd = ["a<P>b", "<S", "<M>", "<P", ">", "😀é" * 40, "x", "<P<S<M"] * 30
    texts = {row.doc_id: row.text or "" for row in docs.collect()} | {10_000 + i: text for i, text in enumerate(odd)}
    added = spark.createDataFrame([(10_000 + i, text, None, None) for i, text in enumerate(odd)], docs.schema)
    rows = infilling.fill_in_middle(docs.union(added)).withColumn("text", infilling.restored()("example", "form")).collect()
    assert len(rows) == docs.count() + len(odd)
    for row in rows:
        expected = plain_example(row.doc_id, texts[row.doc_id])
        assert (row.form, row.prefix_chars, row.middle_chars, row.example) == expected
        assert (row.n, row.text, row.example_sha256) == (len(texts[row.doc_id]), texts[row.doc_id], sha256(row.example))
    assert {row.form for row in rows} == {"plain", "psm", "spm"}
    assert infilling.fill_in_middle(no_docs).count() == 0


def test_registered_columns(spark, docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = infilling.infilling_examples(spark, str(tmp_path)).collect()
    expected = []
    for row in docs.collect():
        form, prefix, middle, example = plain_example(row.doc_id, row.text or "")
        expected.append((row.doc_id, len(row.text or ""), form, prefix, middle, sha256(example), sha256(row.text or "")))
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, expected))


def test_a_missing_id_is_cut_as_if_empty(spark):
    row = infilling.fill_in_middle(spark.createDataFrame([(None, "some text")], "doc_id long, text string")).first()
    assert (row.form, row.prefix_chars, row.middle_chars, row.example) == plain_example("", "some text")


@pytest.mark.parametrize("places", [(0,), (3,), (6,), (2, 2), (0, 6), (1, 3, 5), (3, 3, 3)])
def test_cutting_keeps_the_text(places):
    table = PieceTable([("abcdef", 1, 4), ("xyz", 0, 3)])
    cut = table.cut(*places)
    assert cut.text() == table.text() == "bcdxyz"
    assert len(cut.pieces) == len(table.pieces) + len(places)
    order = tuple(reversed(range(len(cut.pieces))))
    assert cut.arranged(order).arranged(infilling.inverse(order)).pieces == cut.pieces
    assert cut.sha256() == sha256("bcdxyz")
