"""Rows for the corpus tests, all made up for them."""

from __future__ import annotations

import os
import random
from pathlib import Path

import pytest

# Spark's Python workers import the library from the same folder as the tests do.
ROOT = str(Path(__file__).parents[2])
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [ROOT, os.environ.get("PYTHONPATH")]))

SCHEMA = "doc_id long, text string, fingerprint string, score int"


@pytest.fixture(scope="session")
def prose() -> list[str]:
    """Made-up texts, a third of them copies with one word changed, and some odd ones."""
    chance = random.Random(7)
    words = ["".join(chance.choices("abdeilmnorstéü", k=chance.randint(2, 7))) for _ in range(300)]
    texts = []
    for _ in range(60):
        lines = [" ".join(chance.choices(words, k=chance.randint(3, 14))).capitalize() + "." for _ in range(chance.randint(1, 12))]
        texts.append("\n".join(lines))
    for text in texts[:20]:
        parts = text.split(" ")
        parts[chance.randrange(len(parts))] = "changed"
        texts.append(" ".join(parts))
    return texts + ["", " \n\t", "one", "one", "word " * 30_000, "x" * 50_000, "a  b c\r\n\x0bd ", "1.2.3.4 5"]


@pytest.fixture(scope="session")
def docs(spark, prose):
    """The texts with a null one, a repeated id and columns whose names results also use."""
    rows = [(3 * i, text, "f", i) for i, text in enumerate(prose)]
    return spark.createDataFrame([*rows, (5000, None, None, None), (3, prose[1], "f", 1)], SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
