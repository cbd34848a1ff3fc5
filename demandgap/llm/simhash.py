"""Near-duplicate documents: SimHash fingerprints that differ in a few bits.

A document's fingerprint holds, for each of 64 bits, the majority of its shingles' hashes.
Documents whose fingerprints differ in at most ``max_bits`` bits are linked, and linked documents
form groups.

Finding links without comparing all pairs uses a ring of segments. The fingerprint is cut into
``max_bits + 1`` segments. If two fingerprints differ in at most ``max_bits`` bits in total, then
somewhere on the ring starts a chain whose first segment is equal, and whose first 2, 3, ...
segments together differ in no more than their share of the bits. So fingerprints meet under keys
made of two neighbouring segments: the first as it is, the second as it is or with one bit flipped.
Longer chains are tested next, and only survivors get the full bit count.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandgap.llm.components import components
from demandgap.llm.tables import id_and_text, read_table, slices
from demandgap.session import keep

SHINGLE_WORDS = 4
MAX_BITS = 4
BITS = 64
HASH_SEED = 42
#: Fingerprints under one key that a single task compares; larger keys are dealt out in blocks.
BLOCK_ROWS = 20_000
#: Up to this many fingerprints under a key are compared by shifting arrays, more by flood fill.
SHORT_RUN = 32


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Majority bits over the hashes of all shingles, repeats included; 0 for a text without words."""
    words = (text or "").encode().lower().split()
    starts = range(max(1, len(words) - shingle_words + 1)) if words else range(0)
    counts = np.zeros(BITS, np.int64)
    for low in range(0, len(starts), 1 << 16):
        hashes = np.fromiter(
            (xxhash.xxh64_intdigest(b" ".join(words[i : i + shingle_words]), HASH_SEED) for i in starts[low : low + (1 << 16)]),
            np.uint64,
        )
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(starts), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, bits``: the fingerprint of every whole text, as a signed long."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [fingerprint(text, shingle_words) for text in batch["text"].to_pylist()]
            bits = np.array(found, np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(bits)], ["doc_id", "bits"])

    return id_and_text(docs).mapInArrow(run, "doc_id long, bits long")


class Ring:
    """The segments of a fingerprint, the keys of chains of two, and the budgets of longer chains."""

    def __init__(self, max_bits: int):
        self.max_bits = max_bits
        self.segments = max_bits + 1
        edges = [BITS * i // self.segments for i in range(self.segments + 1)]
        self.widths = [high - low for low, high in zip(edges, edges[1:])]
        self.shifts = np.array(edges[:-1], np.uint64)
        self.masks = np.array([2**width - 1 for width in self.widths], np.uint64)

    def keys(self, bits: np.ndarray, start: int, flips: bool) -> list[np.ndarray]:
        """Keys of the chain of segments ``start`` and the next; with ``flips`` also those one bit off.

        Keys are mixed to 58 bits above the number of the start. A chance collision only adds a
        candidate, which the bit count rejects.
        """
        after = (start + 1) % self.segments
        first = bits >> self.shifts[start] & self.masks[start]
        second = bits >> self.shifts[after] & self.masks[after]
        masks = [0, *(1 << bit for bit in range(self.widths[after]))] if flips else [0]
        mixed = [(first * np.uint64(0x9E3779B97F4A7C15) ^ (second ^ np.uint64(m))) * np.uint64(0xD6E8FEB86659FD93) for m in masks]
        return [(x ^ x >> np.uint64(32)) << np.uint64(6) | np.uint64(start) for x in mixed]

    def linked(self, a: np.ndarray, b: np.ndarray, start: np.ndarray) -> np.ndarray:
        """Positions of the pairs that keep every chain budget from ``start`` on, then the total one."""
        differ = a ^ b
        alive, used = np.arange(len(differ)), np.zeros(len(differ), np.int64)
        for length in range(1, self.segments):
            at = (start[alive] + length - 1) % self.segments
            used = used + np.bitwise_count(differ[alive] >> self.shifts[at] & self.masks[at])
            fits = used <= length * self.max_bits // self.segments
            alive, used = alive[fits], used[fits]
        return alive[np.bitwise_count(differ[alive]) <= self.max_bits]


def _flood(ring: Ring, bits: np.ndarray, nodes: np.ndarray, start: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that join the same fingerprints as all linked pairs would, at most one for each."""
    links, rest = [], np.arange(len(bits))
    while len(rest):
        root, reached, rest = rest[0], [rest[0]], rest[1:]
        while reached and len(rest):
            node = reached.pop()
            found = ring.linked(bits[rest], bits[node], np.full(len(rest), start))
            if len(found):
                links.append((nodes[rest[found]], np.full(len(found), nodes[root])))
                reached.extend(rest[found])
                rest = np.delete(rest, found)
    return links


def _links_of_runs(ring: Ring, keys: np.ndarray, bits: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links among rows with equal keys; ``keys`` is sorted."""
    edges = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1], True])
    lengths = np.diff(edges)
    starts = (keys & np.uint64(63)).astype(np.int64)
    links = []
    for at in np.flatnonzero(lengths > SHORT_RUN):
        run = slice(edges[at], edges[at + 1])
        links += _flood(ring, bits[run], nodes[run], int(starts[edges[at]]))
    to_end = np.repeat(np.where(lengths > SHORT_RUN, 0, edges[1:]), lengths) - np.arange(len(keys))
    for step in range(1, SHORT_RUN):
        low = np.flatnonzero(to_end > step)
        if not len(low):
            break
        found = low[ring.linked(bits[low], bits[low + step], starts[low])]
        links.append((nodes[found], nodes[found + step]))
    if not links:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    a, b = (np.concatenate(side) for side in zip(*links))
    return a[a != b], b[a != b]


def link_fingerprints(nodes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``a, b``: links that connect the same ``node``s as all pairs within ``max_bits`` bits.

    ``nodes`` has ``bits, node``, each fingerprint once. Dense groups get a tree of links, not all
    pairs. A key that holds more than ``BLOCK_ROWS`` fingerprints is cut into blocks, and each pair
    of blocks is compared by itself, so no task receives a whole large group.
    """
    ring = Ring(max_bits)

    def keys(starts_of_row: bool, flips: bool):
        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                bits = batch["bits"].to_numpy().view(np.uint64)
                value = batch["node"].to_numpy()
                for start in range(ring.segments):
                    mine = batch["start"].to_numpy() == start if starts_of_row else slice(None)
                    for key in ring.keys(bits[mine], start, flips):
                        columns = [key.view(np.int64), bits[mine].view(np.int64), value[mine]]
                        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "bits", "node"])

        return run

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] | None = None
        for batch in batches:
            now = [batch[c].to_numpy() for c in ("key", "part", "bits", "node")]
            held = now if held is None else [np.concatenate(x) for x in zip(held, now)]
            changes = np.flatnonzero((held[0][1:] != held[0][:-1]) | (held[1][1:] != held[1][:-1]))
            if len(changes):
                done = changes[-1] + 1
                yield from links([x[:done] for x in held])
                held = [x[done:] for x in held]
        if held is not None:
            yield from links(held)

    def links(rows: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        key, part, bits, node = rows
        for value in np.unique(part):
            mine = part == value
            a, b = _links_of_runs(ring, key[mine].view(np.uint64), bits[mine].view(np.uint64), node[mine])
            if len(a):
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    schema = "key long, bits long, node long"
    own = nodes.mapInArrow(keys(False, flips=False), schema)
    crowded = own.groupBy("key").agg(F.count("*").alias("node"), F.min("bits").alias("bits")).where(F.col("node") > BLOCK_ROWS)
    crowded = crowded.withColumn("start", F.col("key").bitwiseAND(63)).mapInArrow(keys(True, flips=True), schema)
    blocks = keep(crowded.groupBy("key").agg(F.ceil(F.sum("node") / BLOCK_ROWS).cast("int").alias("blocks")), "simhash-blocks")

    block = F.pmod(F.xxhash64("bits"), F.col("blocks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda i: F.least(i, block) * F.col("blocks") + F.greatest(i, block))
    return (
        nodes.mapInArrow(keys(False, flips=True), schema)
        .join(blocks, "key", "left")
        .select("key", "bits", "node", F.explode(F.when(F.col("blocks").isNull(), F.array(F.lit(0))).otherwise(pairs)).alias("part"))
        .repartition("key", "part")
        .sortWithinPartitions("key", "part")
        .mapInArrow(compare, "a long, b long")
        .distinct()
    )


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs`` (``doc_id``, ``text``).

    ``fingerprint`` is 16 hexadecimal digits; ``component_id`` is the smallest ``doc_id`` reachable
    over links, the document's own included. A null or empty text has fingerprint zero and is
    linked like any other. Rows that repeat a ``doc_id`` each get a row. A row without a ``doc_id``
    gets the group of its equal fingerprints and links no others. An empty table gives no rows.

    Equal fingerprints are one node from the start, so thousands of copies cost one comparison.
    """
    prints = keep(fingerprints(docs, shingle_words), "simhash-fingerprints")
    nodes = keep(prints.groupBy("bits").agg(F.min("doc_id").alias("node")), "simhash-nodes")
    grouped = nodes
    if max_bits > 0:
        found = components(link_fingerprints(nodes.where("node is not null"), max_bits))
        grouped = nodes.join(found, "node", "left")
    else:
        grouped = nodes.withColumn("component", F.col("node"))
    grouped = grouped.select("bits", F.coalesce("component", "node").alias("component_id"))
    return prints.join(grouped, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document of the corpus."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
