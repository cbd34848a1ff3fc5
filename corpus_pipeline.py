"""From raw documents to training sequences: the corpus pipeline, stage by stage.

Each stage is a function of the session, the documents its predecessor kept, and the folder with
the corpus's other tables. It returns documents in the same form, and the last one returns the
places of their pieces in training sequences.

A null in ``lang``, ``source`` or ``n_chars`` changes no decision, further columns pass through, and
an empty table stays empty.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandgap.llm import decontaminate, line_dedup, packing, simhash, toxicity
from demandgap.llm.tables import read_table
from demandgap.llm.vocabulary import vocabulary_path
from demandgap.session import pin, table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that the toxicity classifier does not reject.

    A null or empty text has the score of a text without any clue, and goes only where most labelled
    texts are toxic. Repeated rows have the same text and score, so they stay or go together.
    """
    score = toxicity.scorer(spark, toxicity.train_classifier(docs, read_table(spark, data_dir, "labels")))
    return docs.where(score("text") < 0.5)


def drop_common_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take the lines that many documents share out of every text.

    No row goes. A text that loses all its lines is empty, as a null text is from here on. Repeated
    rows count as a document each.
    """
    for number, drop in enumerate(line_dedup.droppers(docs)):
        docs = (pin(docs) if number else docs).withColumn("text", drop("text")["text"])
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates.

    Rows that repeat a ``doc_id`` stay or go together, and rows without one stay. Empty texts are
    near duplicates of each other.
    """
    groups = simhash.near_duplicates(docs, simhash.SHINGLE_WORDS, simhash.MAX_BITS)
    return docs.join(groups.where("doc_id != component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents without benchmark passages.

    Empty texts have none and stay. Repeated rows stay or go together.
    """
    for number, scan in enumerate(decontaminate.scanners(spark, read_table(spark, data_dir, "benchmark"))):
        docs = (pin(docs) if number else docs).where(F.size(scan("text")["hits"]) == 0)
    return docs


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into training sequences.

    An empty text is an end token alone. Repeated rows are packed each.
    """
    return packing.pack_documents(docs, vocabulary_path(packing.RANKS), vocabulary_path(packing.TOKENIZER))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_common_lines),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the corpus, each written to the shared folder and read again by the next."""
    docs = read_table(spark, data_dir, "documents")
    folder = table_path(spark, f"corpus-{uuid.uuid4().hex}")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
