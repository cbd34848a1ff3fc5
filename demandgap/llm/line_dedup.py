"""Drop lines that many documents share, by probing a minimal perfect hash of the common lines.

The first pass counts in how many documents each distinct line occurs. The digests of the lines
found in enough documents are dealt into shards, and each shard gets a minimal perfect hash: a
function that gives every one of its lines its own slot in two plain arrays, the line's fingerprint
and its document count. The second pass reads the documents again and looks their lines up in those
arrays. Lines are never joined, so a line that half of all documents contain costs no more than
any other.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandgap.llm.tables import id_and_text, parts, read_table, slices
from demandgap.session import keep, pin

MIN_DOCS = 10
MIN_CHARS = 1
#: Lines in a shard, on average.
SHARD_LINES = 100_000
#: Shards a task holds at once, about 12 bytes a line. More shards are probed in further passes.
SHARDS_PER_PASS = 64
#: Bits of a level of the hash function for each line that reaches it.
SLOTS_PER_LINE = 1.5


def line_keys(text: str | None) -> list[bytes]:
    """Each line's key: white space stripped at both ends, A-Z lower-cased."""
    return [line.strip() for line in (text or "").encode().lower().split(b"\n")]


def digests(keys: list[bytes]) -> np.ndarray:
    """128-bit digests as two columns: one places a line, the other recognises it."""
    return np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, keys)), ">u8").reshape(-1, 2).astype(np.uint64)


def _slots(digest: np.ndarray, level: int, size: int) -> np.ndarray:
    mixed = (digest[:, 0] ^ digest[:, 1] * np.uint64(2 * level + 1)) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed ^ mixed >> np.uint64(32)) % np.uint64(size)


class LineIndex:
    """A minimal perfect hash over distinct digests, with a fingerprint and a count for each.

    A level is an array of bits. A line takes the bit it hashes to if no other line does, and
    moves to the next level if one does. A line's slot is the number of bits set before its own.
    """

    def __init__(self, levels: list[np.ndarray], fingerprints: np.ndarray, counts: np.ndarray):
        self.levels, self.fingerprints, self.counts = levels, fingerprints, counts
        ends = np.cumsum([0, *(int(level.sum()) for level in levels)])
        self.before = [np.cumsum(level, dtype=np.uint32) - level + ends[i] for i, level in enumerate(levels)]

    @classmethod
    def build(cls, digest: np.ndarray, counts: np.ndarray) -> LineIndex:
        levels, order, rest = [], [], np.arange(len(digest))
        while len(rest):
            size = int(SLOTS_PER_LINE * len(rest)) + 1
            slot = _slots(digest[rest], len(levels), size)
            alone = np.bincount(slot.astype(np.int64), minlength=size) == 1
            placed = alone[slot]
            order.append(rest[placed][np.argsort(slot[placed])])
            levels.append(alone)
            rest = rest[~placed]
        rows = np.concatenate(order) if order else rest
        return cls(levels, digest[rows, 1], counts[rows].astype(np.uint32))

    def count(self, digest: np.ndarray) -> np.ndarray:
        """Documents that contain each line; 0 for lines that are not in the index."""
        found, rest = np.zeros(len(digest), np.int64), np.arange(len(digest))
        for i, level in enumerate(self.levels):
            slot = _slots(digest[rest], i, len(level))
            here = level[slot]
            at = self.before[i][slot[here]]
            same = self.fingerprints[at] == digest[rest[here], 1]
            found[rest[here][same]] = self.counts[at[same]]
            rest = rest[~here]
        return found

    def pack(self) -> list[bytes]:
        sizes = np.array([len(level) for level in self.levels], np.int64)
        bits = [np.packbits(level).tobytes() for level in self.levels]
        return [sizes.tobytes(), b"".join(bits), self.fingerprints.tobytes(), self.counts.tobytes()]

    @classmethod
    def unpack(cls, sizes: bytes, bits: bytes, fingerprints: bytes, counts: bytes) -> LineIndex:
        levels, at = [], 0
        for size in np.frombuffer(sizes, np.int64):
            packed = np.frombuffer(bits, np.uint8, (size + 7) // 8, at)
            levels.append(np.unpackbits(packed, count=size).astype(bool))
            at += len(packed)
        return cls(levels, np.frombuffer(fingerprints, np.uint64), np.frombuffer(counts, np.uint32))


def common_lines(docs: DataFrame, min_docs: int = MIN_DOCS, min_chars: int = MIN_CHARS) -> DataFrame:
    """``place, mark, n_docs``: digests of the lines found in at least ``min_docs`` rows of ``docs``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            lines = [
                key
                for text in batch["text"].to_pylist()
                for key in set(line_keys(text))
                if len(key) >= min_chars and (min_chars <= 1 or len(key.decode()) >= min_chars)
            ]
            found, n = np.unique(digests(lines), axis=0, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (*found.view(np.int64).T, n)], ["place", "mark", "n_docs"])

    counted = id_and_text(docs).select("text").mapInArrow(run, "place long, mark long, n_docs long")
    return counted.groupBy("place", "mark").agg(F.sum("n_docs").alias("n_docs")).where(F.col("n_docs") >= min_docs)


def build_index(lines: DataFrame, n_lines: int) -> DataFrame:
    """One row for each shard of ``common_lines``: the packed arrays of its ``LineIndex``."""

    def build(rows: pa.Table) -> pa.Table:
        digest = np.stack([rows[c].to_numpy().view(np.uint64) for c in ("place", "mark")], axis=1)
        packed = LineIndex.build(digest, rows["n_docs"].to_numpy()).pack()
        columns = [pa.array([rows["shard"][0].as_py()], pa.int32()), *(pa.array([x], pa.binary()) for x in packed)]
        return pa.table(columns, names=["shard", "sizes", "bits", "fingerprints", "counts"])

    shards = F.lit(max(1, -(-n_lines // SHARD_LINES)))
    return (
        lines.withColumn("shard", F.pmod("place", shards).cast("int"))
        .groupBy("shard")
        .applyInArrow(build, "shard int, sizes binary, bits binary, fingerprints binary, counts binary")
    )


def droppers(docs: DataFrame, min_docs: int = MIN_DOCS, min_chars: int = MIN_CHARS) -> Iterator:
    """Column functions of a text that each drop a part of the lines common in ``docs``, usually all.

    They return a struct: the other lines joined by newlines as ``text``, ``n_lines`` before
    dropping, and ``n_dropped``. Each holds up to ``SHARDS_PER_PASS`` shards of the index.
    """
    lines = keep(common_lines(docs, max(1, min_docs), max(1, min_chars)), "common-lines")
    n_lines = lines.count()
    n_shards = max(1, -(-n_lines // SHARD_LINES))
    index = keep(build_index(lines, n_lines), "line-index")
    for first in range(0, n_shards, SHARDS_PER_PASS):
        shards = index.where((F.col("shard") >= first) & (F.col("shard") < first + SHARDS_PER_PASS)).collect()
        packed = {row[0]: tuple(map(bytes, row[1:])) for row in shards}
        yield _dropper(docs.sparkSession.sparkContext.broadcast(packed), n_shards)


def _dropper(packed: Broadcast, n_shards: int):
    @F.arrow_udf("struct<text:string,n_lines:long,n_dropped:long>")
    def drop(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        shards = {shard: LineIndex.unpack(*arrays) for shard, arrays in packed.value.items()}
        for array in texts:
            found = [row for part in parts(array) for row in _drop(part.to_pylist(), shards, n_shards)]
            columns = zip(*found) if found else ((), (), ())
            types = {"text": pa.string(), "n_lines": pa.int64(), "n_dropped": pa.int64()}
            yield pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types.values())], list(types))

    return drop


def _drop(texts: list[str | None], shards: dict[int, LineIndex], n_shards: int) -> Iterator[tuple[str, int, int]]:
    keys = [line_keys(text) for text in texts]
    digest = digests([key for lines in keys for key in lines])
    common = np.zeros(len(digest), bool)
    place = digest[:, 0].view(np.int64) % n_shards
    for shard, index in shards.items():
        mine = np.flatnonzero(place == shard)
        common[mine] = index.count(digest[mine]) > 0
    at = 0
    for text, lines in zip(texts, keys):
        gone, at = common[at : at + len(lines)], at + len(lines)
        if gone.any():
            text = "\n".join(line for line, drop in zip(text.split("\n"), gone) if not drop)
        yield text or "", len(lines), int(gone.sum())


def drop_common_lines(docs: DataFrame, min_docs: int = MIN_DOCS, min_chars: int = MIN_CHARS) -> DataFrame:
    """``doc_id, text, n_lines, n_dropped`` for every row of ``docs`` (``doc_id``, ``text``).

    Lines are split at newlines. Those whose key (see ``line_keys``) has at least ``min_chars``
    characters and occurs in at least ``min_docs`` rows are dropped from every document; a line
    repeated within one document counts once. ``text`` holds the other lines unchanged, joined by
    newlines, and is empty if none is left. A null or empty text is one empty line, which is never
    dropped. An empty table gives no rows.
    """
    result = None
    for drop in droppers(docs, min_docs, min_chars):
        if result is None:
            result = id_and_text(docs).select("doc_id", drop("text").alias("kept"))
        else:
            again = pin(result).select("doc_id", "kept", drop("kept.text").alias("again"))
            counts = F.col("kept.n_lines").alias("n_lines"), (F.col("kept.n_dropped") + F.col("again.n_dropped")).alias("n_dropped")
            result = again.select("doc_id", F.struct("again.text", *counts).alias("kept"))
    return result.select("doc_id", "kept.*")


def without_common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What dropping the corpus's common lines leaves of every document, as a digest of its text."""
    kept = drop_common_lines(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.encode("text", "UTF-8"), 256).alias("kept_sha256"))
