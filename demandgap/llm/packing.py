"""Pack tokenised documents into as few training sequences as possible.

A corpus has many documents but few distinct lengths, at most one for each token of a sequence.
So packing works on the number of pieces of each length, which has the same size for any corpus.
The plan says which pieces of a length go where, by their number among pieces of that length.

The plan first fixes sets that provably dominate all others (Martello and Toth's reduction): if a
piece and a partner leave no room that any other choice could use better, they share a sequence in
some best packing. What remains is packed by best fit, longest pieces first.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandgap.llm.tables import id_and_text, read_table, slices
from demandgap.llm.vocabulary import RankEncoder, vocabulary_path
from demandgap.session import keep

SEQUENCE_TOKENS = 1024
END_ID = 2
RANKS = "byte_bpe_50k.tiktoken"
TOKENIZER = "byte_bpe_50k.json"


class Plan:
    """Where the pieces of each length go. ``moves`` has rows of length, first piece, number of
    pieces, first sequence, offset: consecutive pieces go to consecutive sequences."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.capacity = capacity
        self.left = {length: n for length, n in counts.items() if n > 0}
        self.used: dict[int, int] = defaultdict(int)
        self.moves: list[tuple[int, int, int, int, int]] = []
        self.n_sequences = 0
        self._reduce()
        self._best_fit()

    def _put(self, length: int, n: int, sequence: int, offset: int) -> None:
        self.moves.append((length, self.used[length], n, sequence, offset))
        self.used[length] += n
        self.left[length] -= n
        if not self.left[length]:
            del self.left[length]

    def _partner(self, length: int, lengths: list[int]) -> int | None:
        """The dominating partner of a piece: 0 if nothing fits beside it, None if there is none.

        The longest piece that fits dominates if no two others that fit together are longer. It
        is enough to look at pairs when no three fit.
        """
        room = self.capacity - length
        copies = self.left
        others = [x for x in lengths if x <= room and copies[x] > (x == length)]
        if not others:
            return 0
        longest = others[0]
        if longest == room:
            return longest
        smallest = [x for x in reversed(others) for _ in range(min(3, copies[x] - (x == length)))][:3]
        if len(smallest) > 2 and sum(smallest) <= room:
            return None
        low = len(others) - 1
        for i, one in enumerate(others):
            while low >= 0 and one + others[low] <= room:
                low -= 1
            fits = others[max(low + 1, i) :]
            if fits and fits[0] == one and copies[one] - (one == length) < 2:
                fits = fits[1:]
            if fits and one + fits[0] > longest:
                return None
        return longest

    def _reduce(self) -> None:
        changed = True
        while changed:
            changed = False
            for length in sorted(self.left, reverse=True):
                while length in self.left:
                    partner = self._partner(length, sorted(self.left, reverse=True))
                    if partner is None:
                        break
                    changed = True
                    if not partner:
                        n = self.left[length] if 2 * length > self.capacity else 1
                        self._put(length, n, self.n_sequences, 0)
                    else:
                        n = self.left[length] // 2 if partner == length else min(self.left[length], self.left[partner])
                        self._put(length, n, self.n_sequences, 0)
                        self._put(partner, n, self.n_sequences, length)
                    self.n_sequences += n

    def _best_fit(self) -> None:
        """Longest pieces first, each into the fullest open sequence with room for it.

        Open sequences are kept by the room they have, as ranges of sequences filled alike.
        """
        open_at: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for length in sorted(self.left, reverse=True):
            for room in sorted(room for room in open_at if room >= length):
                ranges, open_at[room] = open_at[room], []
                for first, n in ranges:
                    self._fill(open_at, length, room, first, n)
            if left := self.left.get(length, 0):
                each = self.capacity // length
                first, self.n_sequences = self.n_sequences, self.n_sequences + -(-left // each)
                self._fill(open_at, length, self.capacity, first, self.n_sequences - first)

    def _fill(self, open_at: dict[int, list[tuple[int, int]]], length: int, room: int, first: int, n: int) -> None:
        """Fill ``n`` sequences one after the other with as many pieces as fit into each."""
        each, left = room // length, self.left.get(length, 0)
        full, rest = min(n, left // each), left % each if left // each < n else 0
        for filled, start, some in ((each, first, full), (rest, first + full, 1 if rest else 0)):
            if some:
                for i in range(filled):
                    self._put(length, some, start, self.capacity - room + i * length)
                open_at[room - filled * length].append((start, some))
        if unused := n - full - (1 if rest else 0):
            open_at[room].append((first + n - unused, unused))


def token_pieces(docs: DataFrame, ranks: str, tokenizer: str, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """The pieces of every document, numbered within their task and length.

    A document longer than ``capacity`` is cut into pieces of that length; only its first piece
    may be shorter.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = RankEncoder(ranks, tokenizer), TaskContext.get().partitionId()
        numbers: dict[int, int] = defaultdict(int)
        for batch in slices(batches):
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                ids = np.append(encoder.encode(text or ""), end_id).astype("<u4")
                cuts = [0, *range(len(ids) % capacity or min(capacity, len(ids)), len(ids) + 1, capacity)]
                for piece, (start, end) in enumerate(zip(cuts, cuts[1:])):
                    length = end - start
                    rows.append((doc_id, piece, start, length, zlib.crc32(ids[start:end].tobytes()), task, numbers[length]))
                    numbers[length] += 1
            columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32", "task", "number"])

    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
    return id_and_text(docs).mapInArrow(run, "doc_id long, piece int, start long, length long, ids_crc32 long, task int, number long")


def pack_documents(docs: DataFrame, ranks: str, tokenizer: str, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """One row for each piece of every row of ``docs`` (``doc_id``, ``text``), and its place.

    ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``: the piece starts at token
    ``start`` of its document and at ``offset`` of its sequence, and sequences have no gaps. A null
    or empty text is the end id alone. Rows that repeat a ``doc_id`` are packed each. An empty
    table gives no rows.

    Only the number of pieces of each length comes to the driver, at most ``capacity`` rows.
    """
    pieces = keep(token_pieces(docs, ranks, tokenizer, capacity, end_id), "token-pieces")
    by_task = pieces.groupBy("task", "length").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    firsts = by_task.select("task", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    plan = Plan(dict(tuple(row) for row in pieces.groupBy("length").count().collect()), capacity)
    moves = np.array(sorted(plan.moves), np.int64).reshape(-1, 5)
    sent = docs.sparkSession.sparkContext.broadcast(moves)

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length, first, _, sequence, offset = sent.value.T
        edges = np.searchsorted(length, np.arange(capacity + 2))
        for batch in batches:
            lengths, numbers = batch["length"].to_numpy(), batch["number"].to_numpy()
            at = np.empty(len(lengths), np.int64)
            for value in np.unique(lengths):
                mine, low, high = lengths == value, edges[value], edges[value + 1]
                at[mine] = low + np.searchsorted(first[low:high], numbers[mine], "right") - 1
            columns = {name: batch[name] for name in ("doc_id", "piece", "start", "length", "ids_crc32")}
            columns |= {"sequence_id": pa.array(sequence[at] + numbers - first[at]), "offset": pa.array(offset[at])}
            yield pa.RecordBatch.from_pydict(columns)

    numbered = pieces.join(firsts, ["task", "length"]).withColumn("number", F.col("first") + F.col("number")).drop("first", "task")
    return numbered.mapInArrow(place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every piece of the corpus in training sequences."""
    return pack_documents(read_table(spark, data_dir, "documents"), vocabulary_path(RANKS), vocabulary_path(TOKENIZER))
