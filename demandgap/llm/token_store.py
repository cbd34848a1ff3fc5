"""Token ids of a corpus as one long sequence, with Elias-Fano coded document boundaries.

The store is a Parquet table, so any storage that Spark reaches can hold it. Each row is a segment:
the ids of some consecutive documents, one after the other, and where each document ends. Segments
follow each other in ascending ``doc_id`` order.

Boundaries are a rising sequence of numbers. Elias-Fano coding splits each into low bits, stored as
they are, and high bits, stored as gaps in unary. That takes about two bits more for each document
than the low bits alone. Offsets are found by selecting the i-th one bit.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandgap.llm.tables import id_and_text, read_table, slices
from demandgap.llm.vocabulary import vocabulary_path, word_encoder
from demandgap.session import keep, table_path

END_ID = 2
VOCABULARY = "word_bpe_49k.json"
SEGMENT_SCHEMA = "segment long, doc_ids array<long>, n_tokens long, id_bytes int, ids binary, bounds binary"
#: One bits between two remembered positions of the select structure.
SELECT_STEP = 256


class Boundaries:
    """A rising sequence of non-negative numbers in Elias-Fano code, with random access."""

    HEADER = struct.Struct("<QB")

    def __init__(self, data: bytes):
        self.length, self.low_bits = self.HEADER.unpack_from(data)
        low_bytes = (self.length * self.low_bits + 7) // 8
        self.low = np.frombuffer(data, np.uint8, low_bytes, self.HEADER.size)
        self.high = np.frombuffer(data, np.uint8, offset=self.HEADER.size + low_bytes)
        ones = np.cumsum(np.bitwise_count(self.high), dtype=np.int64)
        self.bytes_of_step = np.searchsorted(ones, np.arange(0, self.length, SELECT_STEP), "right")
        self.ones_before = np.r_[0, ones][self.bytes_of_step]

    @classmethod
    def encode(cls, values: np.ndarray) -> bytes:
        values = np.asarray(values, np.int64)
        n = len(values)
        low_bits = max(0, int(values[-1]) // n).bit_length() - 1 if n else 0
        low_bits = max(0, low_bits)
        low = values[:, None] >> np.arange(low_bits) & 1
        high = np.zeros((int(values[-1]) >> low_bits) + n if n else 0, np.uint8)
        high[(values >> low_bits) + np.arange(n)] = 1
        packed = np.packbits(low.astype(np.uint8).ravel(), bitorder="little"), np.packbits(high, bitorder="little")
        return cls.HEADER.pack(n, low_bits) + packed[0].tobytes() + packed[1].tobytes()

    def __len__(self) -> int:
        return self.length

    def __getitem__(self, i: int) -> int:
        """The i-th number, from the nearest remembered position on."""
        at, left = int(self.bytes_of_step[i // SELECT_STEP]), i - int(self.ones_before[i // SELECT_STEP])
        while left >= (here := int(self.high[at]).bit_count()):
            at, left = at + 1, left - here
        byte = int(self.high[at])
        for _ in range(left):
            byte &= byte - 1
        high = 8 * at + (byte & -byte).bit_length() - 1 - i
        first = i * self.low_bits
        chunk = int.from_bytes(self.low[first // 8 : (first + self.low_bits + 7) // 8].tobytes(), "little")
        return high << self.low_bits | chunk >> first % 8 & (1 << self.low_bits) - 1


def write_tokens(docs: DataFrame, path: str, vocabulary: str, end_id: int = END_ID) -> None:
    """Encode every row of ``docs`` (``doc_id``, ``text``) and write the store to ``path``.

    Documents are in ascending ``doc_id`` order; ``end_id`` closes each. A null or empty text is
    the end id alone. Rows that repeat a ``doc_id`` stand side by side, in no set order, and rows
    without one come first. An empty table makes an empty store. ``path`` must not exist yet.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(vocabulary)
        segment = TaskContext.get().partitionId() << 32
        for batch in slices(batches):
            ids, n_ids = encoder.encode(batch["text"])
            ends = np.cumsum(n_ids)
            whole = np.insert(ids, ends, end_id)
            row = {
                "segment": [segment],
                "doc_ids": [batch["doc_id"].to_pylist()],
                "n_tokens": [len(whole)],
                "id_bytes": pa.array([encoder.dtype.itemsize], pa.int32()),
                "ids": pa.array([whole.tobytes()], pa.binary()),
                "bounds": [Boundaries.encode(ends + np.arange(1, len(ends) + 1))],
            }
            row["doc_ids"] = pa.array(row["doc_ids"], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_pydict(row)
            segment += 1

    ordered = id_and_text(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(run, SEGMENT_SCHEMA).write.option("compression", "zstd").parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of every document of the store.

    ``start`` counts the ids of all documents before it; ``ids`` are little-endian unsigned 32-bit
    integers.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for segment, doc_ids, id_bytes, ids, bounds in zip(*(batch[c] for c in ("segment", "doc_ids", "id_bytes", "ids", "bounds"))):
                ids = np.frombuffer(ids.as_buffer(), f"<u{id_bytes.as_py()}").astype("<u4")
                bounds = Boundaries(bounds.as_py())
                ends = np.fromiter(map(bounds.__getitem__, range(len(bounds))), np.int64, len(bounds))
                starts = np.r_[0, ends[:-1]]
                columns = {
                    "segment": pa.array(np.full(len(ends), segment.as_py())),
                    "doc_id": doc_ids.values,
                    "at": pa.array(starts),
                    "n_tokens": pa.array(ends - starts),
                    "ids": pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()),
                }
                yield pa.RecordBatch.from_pydict(columns)

    store = spark.read.schema(SEGMENT_SCHEMA).parquet(path)
    before = Window.orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    starts = keep(store.select("segment", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("first")), "segment-starts")
    documents = store.mapInArrow(run, "segment long, doc_id long, at long, n_tokens long, ids binary")
    return documents.join(starts, "segment").select("doc_id", (F.col("first") + F.col("at")).alias("start"), "n_tokens", "ids")


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus's token store, read it back, and return each document's place and checksum."""
    path = table_path(spark, f"tokens-{uuid.uuid4().hex}")
    write_tokens(read_table(spark, data_dir, "documents"), path, vocabulary_path(VOCABULARY))
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
