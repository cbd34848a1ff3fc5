"""The Merkle manifest against trees built node by node."""

from __future__ import annotations

import re
import zlib
from hashlib import sha256

import pytest

from demandgap.llm import manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def plain_leaf(doc_id, source, lang, n_chars, text):
    values = [None if value is None else str(value) for value in (doc_id, source, lang, n_chars, text)]
    return digest(*("-" if value is None else f"{len(value.encode())}:{value}" for value in values))


def plain_tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The top node, and for each leaf its siblings before and after it, level by level."""
    paths, under = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        parents, covered = [], []
        for start in range(0, len(nodes), 16):
            run = nodes[start : start + 16]
            for slot in range(len(run)):
                for leaf in under[start + slot]:
                    paths[leaf].append(("".join(run[:slot]), "".join(run[slot + 1 :])))
            parents.append(digest(*run))
            covered.append([leaf for leaves in under[start : start + 16] for leaf in leaves])
        nodes, under = parents, covered
    return nodes[0], paths


def expected(rows):
    """The registered columns, by plain reading."""
    sources = sorted({row[3] for row in rows}, key=lambda source: (source is not None, (source or "").encode()))
    trees = {}
    for source in sources:
        mine = sorted((row for row in rows if row[3] == source), key=lambda r: (r[0] is not None, r[0] or 0, plain_leaf(r[0], r[3], r[2], r[4], r[1])))
        trees[source] = mine, *plain_tree([plain_leaf(r[0], r[3], r[2], r[4], r[1]) for r in mine])
    root, tops = plain_tree([trees[source][1] for source in sources])
    for source, above in zip(sources, tops):
        mine, subroot, paths = trees[source]
        for (doc_id, text, lang, _, n_chars), path in zip(mine, paths):
            leaf = folded = plain_leaf(doc_id, source, lang, n_chars, text)
            if doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 == 0 and text is not None:
                folded = plain_leaf(doc_id, source, lang, n_chars, re.sub("[A-Z]", lambda m: m[0].lower(), text))
            for before, after in path + above:
                folded = digest(before, folded, after)
            proof = digest(*(before + after for before, after in path + above))
            yield doc_id, leaf, subroot, root, proof, folded, folded == root


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 2, None: 1}, {"a": 17, "b": 16, "é": 1, "": 3, None: 5}, {"big": 4200, "c": 257, "d": 256}, {f"s{i}": 1 + i % 3 for i in range(300)}])
def test_manifest_equals_trees_built_node_by_node(spark, tmp_path, sizes):
    rows, at = [], 0
    for source, n in sizes.items():
        for i in range(n):
            text = None if i % 11 == 3 else "" if i % 11 == 5 else f"Text {i} É"
            rows.append((at * 7919 % 100_003, text, "en" if i % 2 else None, source, None if text is None else len(text)))
            at += 1
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    found = [tuple(row) for row in manifest.verified_manifest(spark, str(tmp_path)).collect()]
    assert sorted(found) == sorted(expected(rows))


def test_repeated_rows_missing_ids_and_no_rows(spark, tmp_path):
    rows = [(1, "a", "en", "s", 1)] * 20 + [(None, text, None, "s", 1) for text in ("x", None, "x")] + [(2, "B", "en", "s", 1)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    found = [tuple(row) for row in manifest.verified_manifest(spark, str(tmp_path)).collect()]
    assert sorted(map(repr, found)) == sorted(map(repr, expected(rows)))
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/none/documents.parquet")
    assert manifest.verified_manifest(spark, f"{tmp_path}/none").count() == 0
