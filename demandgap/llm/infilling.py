"""Turn documents into fill-in-middle training examples with piece tables.

A document is a short list of pieces, each a range of an unchanging buffer: the document's text, or
the marks that tell a model which part it is reading. Cutting a document splits a piece in two, an
arrangement puts the pieces in another order, and its inverse puts them back. No text is copied
until an example is written, and digests read the pieces one after the other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandgap.llm.tables import id_and_text, read_table, slices

PREFIX, SUFFIX, MIDDLE = MARKS = ("<P>", "<S>", "<M>")
PLAIN, PSM, SPM = "plain", "psm", "spm"
#: Documents in a hundred that stay plain, and cut ones in a hundred that start with their suffix.
PLAIN_PERCENT = 10
SPM_PERCENT = 20
#: Chooses the cuts; another seed cuts the same corpus elsewhere.
SEED = "1"
#: Characters of a piece that a digest encodes at a time.
CHUNK = 1 << 20

#: For each form, the parts of the document (0 prefix, 1 middle, 2 suffix) in the order they are written.
ORDERS = {PLAIN: (0,), PSM: (0, 2, 1), SPM: (2, 0, 1)}
MARK_OF_PART = (PREFIX, MIDDLE, SUFFIX)

Piece = tuple[str, int, int]


class PieceTable:
    """A text as pieces (buffer, start, end) of buffers that never change."""

    def __init__(self, pieces: Iterable[Piece]):
        self.pieces = list(pieces)

    @classmethod
    def of(cls, text: str) -> PieceTable:
        return cls([(text, 0, len(text))])

    def cut(self, *places: int) -> PieceTable:
        """The same text with a piece boundary at each of the rising ``places``, in characters.

        A place at an existing boundary makes an empty piece, so n places in one piece always make
        n more.
        """
        found, at, left = [], 0, list(places)
        for buffer, start, end in self.pieces:
            while left and left[0] - at <= end - start:
                middle = start + left.pop(0) - at
                found.append((buffer, start, middle))
                at, start = at + middle - start, middle
            found.append((buffer, start, end))
            at += end - start
        return PieceTable(found)

    def arranged(self, order: Iterable[int]) -> PieceTable:
        """The pieces in another order, given by their numbers."""
        return PieceTable(self.pieces[i] for i in order)

    def text(self) -> str:
        return "".join(buffer[start:end] for buffer, start, end in self.pieces)

    def sha256(self) -> str:
        """Digest of the text in UTF-8, read piece by piece."""
        digest = hashlib.sha256()
        for buffer, start, end in self.pieces:
            for at in range(start, end, CHUNK):
                digest.update(buffer[at : min(end, at + CHUNK)].encode())
        return digest.hexdigest()


def inverse(order: tuple[int, ...]) -> list[int]:
    """The order that undoes ``order``."""
    return sorted(range(len(order)), key=order.__getitem__)


def arrange(parts: PieceTable, form: str) -> PieceTable:
    """The example of a form: a document's prefix, middle and suffix, each behind its mark."""
    if form == PLAIN:
        return parts
    marks = [PieceTable.of(mark).pieces[0] for mark in MARK_OF_PART]
    marked = PieceTable(piece for pair in zip(marks, parts.pieces) for piece in pair)
    return marked.arranged(i for part in ORDERS[form] for i in (2 * part, 2 * part + 1))


def restore(example: str, form: str) -> PieceTable:
    """The document that an example was made from, found by the marks in it."""
    if form == PLAIN:
        return PieceTable.of(example)
    order, ranges, at = ORDERS[form], [], 0
    for part, following in zip(order, (*order[1:], None)):
        start = at + len(MARK_OF_PART[part])
        at = len(example) if following is None else example.index(MARK_OF_PART[following], start)
        ranges.append((example, start, at))
    return PieceTable(ranges).arranged(inverse(order))


def choose_cuts(doc_id: int | None, text: str, seed: str = SEED) -> tuple[str, int, int]:
    """The form of a document's example, and where its middle starts and ends.

    They follow from the seed and the id alone, so every run makes the same examples. A text that
    is empty or holds a mark itself stays plain.
    """
    key = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    one, two, plain, spm = (int.from_bytes(key[i : i + 4]) for i in range(0, 16, 4))
    start, end = sorted((one % (len(text) + 1), two % (len(text) + 1)))
    if not text or plain % 100 >= 100 - PLAIN_PERCENT or any(mark in text for mark in MARKS):
        return PLAIN, 0, len(text)
    return SPM if spm % 100 < SPM_PERCENT else PSM, start, end


def fill_in_middle(docs: DataFrame, seed: str = SEED) -> DataFrame:
    """``doc_id, n, form, prefix_chars, middle_chars, example, example_sha256`` for every row of ``docs``.

    ``n`` counts the characters of ``text``; ``example`` is what a model is trained on. The lengths
    of prefix and middle are null in plain examples. A null text is empty, and empty texts are
    plain. Repeated rows get equal examples, rows without a ``doc_id`` are cut as if it were empty,
    and an empty table gives no rows.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                text = text or ""
                form, start, end = choose_cuts(doc_id, text, seed)
                parts = PieceTable.of(text)
                example = arrange(parts if form == PLAIN else parts.cut(start, end), form)
                lengths = (None, None) if form == PLAIN else (start, end - start)
                rows.append((doc_id, len(text), form, *lengths, example.text(), example.sha256()))
            columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "form", "prefix_chars", "middle_chars", "example", "example_sha256"])

    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string()]
    schema = "doc_id long, n long, form string, prefix_chars long, middle_chars long, example string, example_sha256 string"
    return id_and_text(docs).mapInArrow(run, schema)


def restored(what: str = "text"):
    """A column function of an example and its form: the original ``text``, or its ``sha256``."""

    @F.arrow_udf("string")
    def rebuild(examples: pa.Array, forms: pa.Array) -> pa.Array:
        tables = (restore(example.as_py(), form.as_py()) for example, form in zip(examples, forms))
        return pa.array([getattr(table, what)() for table in tables], pa.string())

    return rebuild


def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fill-in-middle example and the text rebuilt from it, as digests."""
    examples = fill_in_middle(read_table(spark, data_dir, "documents"))
    return examples.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.col("example_sha256").alias("output_sha256"),
        restored("sha256")("example", "form").alias("restored_sha256"),
    )
