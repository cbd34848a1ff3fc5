"""Document fingerprints whose difference tells which passages differ.

A fingerprint is an invertible Bloom lookup table over the digests of a text's passages. Each
passage is added to three cells, and a cell holds a count, the digests combined by exclusive or,
and a check value. Subtracting one table from another leaves only the passages that differ. Cells
with a single passage give its digest away; taking it out of its other cells frees more. If some
cells stay locked, the tables were too small for the difference, and larger ones are tried.

A published fingerprint is large enough to give away all of its own passages. So any two of them
can be compared, however much the texts differ and whatever their lengths.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandgap.llm.tables import id_and_text, read_table, slices

#: Cells of the smallest fingerprint; a multiple of the number of cells a passage is added to.
CELLS = 15
HASHES = 3
#: How much larger the tables are after a failure.
GROWTH = 4
#: Published fingerprints have one of a series of sizes, each larger than the last by this factor,
#: and at least so many cells for each passage.
SIZE_STEP = 1.2
CELLS_PER_PASSAGE = 1.3
#: Passages are sentences or lines; longer ones are cut.
PASSAGE = re.compile(r"[^.!?\n]{1,300}[.!?\n]*|[.!?\n]+")


def passages(text: str) -> np.ndarray:
    """Digests of a text's passages; a repeated passage gets a digest for each repeat."""
    digests = []
    for part, n in Counter(PASSAGE.findall(text)).items():
        digests.append(xxhash.xxh3_64_intdigest(part))
        digests += [xxhash.xxh3_64_intdigest(part.encode() + i.to_bytes(8, "little"), 1) for i in range(1, n)]
    return np.unique(np.array(digests, np.uint64))


def _mix(values: np.ndarray, seed: int) -> np.ndarray:
    mixed = (values ^ np.uint64(seed * 0x9E3779B97F4A7C15 % 2**64)) * np.uint64(0xD6E8FEB86659FD93)
    mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ mixed >> np.uint64(32)


class Tables:
    """One lookup table for each document of a slice, all with the same number of cells."""

    def __init__(self, n_docs: int, cells: int):
        self.cells = cells
        self.count = np.zeros(n_docs * cells, np.int32)
        self.digest = np.zeros(n_docs * cells, np.uint64)
        self.check = np.zeros(n_docs * cells, np.uint64)

    def add(self, docs: np.ndarray, digests: np.ndarray, signs: np.ndarray | int = 1) -> None:
        part = self.cells // HASHES
        for i in range(HASHES):
            cell = docs * self.cells + i * part + (_mix(digests, i + 1) % np.uint64(part)).astype(np.int64)
            np.add.at(self.count, cell, signs)
            np.bitwise_xor.at(self.digest, cell, digests)
            np.bitwise_xor.at(self.check, cell, _mix(digests, 0))

    def minus(self, other: Tables) -> Tables:
        left = Tables(0, self.cells)
        left.count, left.digest, left.check = self.count - other.count, self.digest ^ other.digest, self.check ^ other.check
        return left

    def peel(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Document, digest and sign of each passage recovered, and which documents gave all."""
        found = []
        while True:
            single = np.flatnonzero(np.abs(self.count) == 1)
            single = single[self.check[single] == _mix(self.digest[single], 0)]
            if not len(single):
                break
            once = np.unique(self.digest[single] ^ _mix((single // self.cells).astype(np.uint64), 1), return_index=True)[1]
            docs, digests, signs = single[once] // self.cells, self.digest[single[once]], self.count[single[once]]
            self.add(docs, digests, -signs)
            found.append((docs, digests, signs))
        locked = (self.count != 0) | (self.digest != 0)
        complete = ~locked.reshape(-1, self.cells).any(1)
        columns = [np.concatenate(x) for x in zip(*found)] if found else [np.empty(0, np.int64)] * 3
        return *columns, complete

    def text(self) -> list[str]:
        """Each table in base 64: all counts, then all digests, then all check values."""
        arrays = [x.reshape(-1, self.cells) for x in (self.count.astype("<i4"), self.digest.astype("<u8"), self.check.astype("<u8"))]
        return [base64.b64encode(b"".join(x.tobytes() for x in rows)).decode() for rows in zip(*arrays)]


    @classmethod
    def read(cls, text: str) -> Tables:
        """The table that ``text`` wrote."""
        data = base64.b64decode(text)
        table = cls(0, len(data) // 20)
        table.count = np.frombuffer(data, "<i4", table.cells).astype(np.int32)
        table.digest, table.check = np.frombuffer(data, "<u8", offset=4 * table.cells).astype(np.uint64).reshape(2, -1)
        return table


def _tables(digests: list[np.ndarray], cells: int) -> Tables:
    tables = Tables(len(digests), cells)
    if digests:
        tables.add(np.repeat(np.arange(len(digests)), list(map(len, digests))), np.concatenate(digests))
    return tables


def fingerprints(digests: list[np.ndarray], cells: int = CELLS) -> list[str]:
    """A table for each passage list, of the first size from ``cells`` on that gives all passages away."""
    found, rest = [""] * len(digests), np.arange(len(digests))
    lengths = np.array(list(map(len, digests)), np.int64)
    while len(rest):
        fits = lengths[rest] * CELLS_PER_PASSAGE <= cells
        tried = rest[fits]
        if len(tried):
            tables = _tables([digests[i] for i in tried], cells)
            texts = tables.text()
            complete = tables.peel()[3]
            for i in np.flatnonzero(complete):
                found[tried[i]] = texts[i]
            rest = np.r_[rest[~fits], tried[~complete]]
        cells = HASHES * (int(cells * SIZE_STEP) // HASHES + 1)
    return found


def compare_fingerprints(left: str, right: str) -> tuple[np.ndarray, np.ndarray]:
    """Digests of the passages that only the left and only the right of two published fingerprints has."""
    one, other = Tables.read(left), Tables.read(right)
    if one.cells == other.cells:
        _, digests, signs, complete = one.minus(other).peel()
        if complete[0]:
            return np.sort(digests[signs == 1]), np.sort(digests[signs == -1])
    own, others = one.peel()[1], other.peel()[1]
    return np.setdiff1d(own, others), np.setdiff1d(others, own)


def differences(left: list[np.ndarray], right: list[np.ndarray], cells: int = CELLS) -> tuple[np.ndarray, np.ndarray]:
    """For each pair of passage lists, how many digests only the left and only the right has."""
    only, rest = np.zeros((2, len(left)), np.int64), np.arange(len(left))
    while len(rest):
        docs, _, signs, complete = _tables([left[i] for i in rest], cells).minus(_tables([right[i] for i in rest], cells)).peel()
        for side, sign in enumerate((1, -1)):
            only[side, rest] = np.bincount(docs[signs == sign].astype(np.int64), minlength=len(rest))
        rest, cells = rest[~complete], cells * GROWTH
    return only[0], only[1]


def likeness(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Passages that both texts of a pair have, as a share of those that either has."""
    only_left, only_right = differences(left, right)
    either = np.array(list(map(len, left))) + only_right
    return np.where(either > 0, (either - only_left - only_right) / np.maximum(either, 1), 1.0)


def with_next_text(docs: DataFrame) -> DataFrame:
    """Rows of ``docs`` in ranges of ids, each range followed by the row that comes after it.

    ``area, after, doc_id, text``: in an area, rows are in descending order of ``doc_id``, and
    those marked ``after`` follow its last row. The first row of all follows the last. So every
    text and its next one meet in a task without one task seeing all rows. Rows without a
    ``doc_id`` are spread over areas of their own by a hash of their text, which is also their order.
    """
    spark = docs.sparkSession
    rows = id_and_text(docs).withColumn("text", F.coalesce("text", F.lit("")))
    n_areas = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = [(i + 1) / n_areas for i in range(n_areas)]
    splits = np.array(rows.agg(F.percentile_approx("doc_id", shares, 100 * n_areas)).first()[0] or [], np.int64)

    @F.arrow_udf("int")
    def range_of(ids: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(splits, ids.fill_null(0).to_numpy()), pa.int32())

    key = F.coalesce("doc_id", F.xxhash64("text"))
    unnamed = (-1 - F.pmod(F.xxhash64("text"), F.lit(n_areas))).cast("int")
    rows = rows.select("*", key.alias("key"), F.when(F.col("doc_id").isNull(), unnamed).otherwise(range_of("doc_id")).alias("area"))
    firsts = sorted(tuple(row) for row in rows.groupBy("area").agg(F.max("key")).collect())
    above = [area for area, _ in firsts[1:] + firsts[:1]]
    edges = spark.createDataFrame([(*first, area) for first, area in zip(firsts, above)], "area int, key long, follows int")
    here = F.struct(F.col("area").alias("area"), F.lit(False).alias("after"))
    there = F.struct(F.col("follows").alias("area"), F.lit(True).alias("after"))
    return (
        rows.join(F.broadcast(edges), ["area", "key"], "left")
        .select("doc_id", "text", "key", F.explode(F.when(F.col("follows").isNull(), F.array(here)).otherwise(F.array(here, there))).alias("to"))
        .select("to.area", "to.after", "doc_id", "text", "key")
        .repartition("area")
        .sortWithinPartitions("area", "after", F.desc("key"), "text")
        .drop("key")
    )


def compare_edited(docs: DataFrame, cells: int = CELLS) -> DataFrame:
    """Fingerprint every row of ``docs`` (``doc_id``, ``text``), its edited text, and compare them.

    The edited text has its last half replaced by the start of the next document's, in descending
    ``doc_id`` order; the last document is followed by the first. ``near_edited`` and ``near_next``
    are the shares of passages in common with the edited text and with the next document. A null
    text is empty, two empty texts are alike, and equal texts have equal fingerprints, which
    ``compare_fingerprints`` reads. Rows that repeat a ``doc_id`` follow each other in order of
    text, rows without one come last, and an empty table gives no rows.
    """

    def pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[list, list, list]]:
        waiting = None
        for batch in slices(batches):
            ids, texts, following = [], [], []
            for area, after, doc_id, text in zip(*(column.to_pylist() for column in batch.columns)):
                if waiting and waiting[0] == area:
                    ids.append(waiting[1])
                    texts.append(waiting[2])
                    following.append(text)
                waiting = None if after else (area, doc_id, text)
            if ids:
                yield ids, texts, following

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts, following in pairs(batches):
            edited = [text[: len(text) - len(text) // 2] + other[: len(text) // 2] for text, other in zip(texts, following)]
            own, changed, after = ([passages(text) for text in group] for group in (texts, edited, following))
            columns = {
                "doc_id": pa.array(ids, pa.int64()),
                "n_chars": pa.array(map(len, texts), pa.int64()),
                "edited_sha256": [hashlib.sha256(text.encode()).hexdigest() for text in edited],
                "fingerprint": fingerprints(own, cells),
                "edited_fingerprint": fingerprints(changed, cells),
                "near_edited": likeness(own, changed),
                "near_next": likeness(own, after),
            }
            yield pa.RecordBatch.from_pydict(columns)

    schema = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return with_next_text(docs).mapInArrow(run, schema)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and its edited text, and how alike they are."""
    return compare_edited(read_table(spark, data_dir, "documents"))
