"""Score texts for toxicity with a linear classifier over character n-grams.

Features are the distinct character n-grams of a text, hashed into a table. Each is scaled by its
naive Bayes log-count ratio, which says how much more often toxic texts contain it than others do.
Logistic regression then learns the weights. Few n-grams tell the two kinds of text apart, so only
those with the clearest ratios are kept, and scoring a text is one pass over its characters.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandgap.llm.tables import id_and_text, parts, read_table, slices
from demandgap.session import keep

#: Characters in an n-gram.
ORDERS = (4, 5, 6)
TABLE_BITS = 20
#: Labelled texts that the classifier is trained on, at most so many of each class.
TEXTS_PER_CLASS = 1_500
#: N-grams with a weight.
FEATURES = 4_000
#: Texts of the training sample that must hold an n-gram for it to count.
MIN_TEXTS = 4
STEPS = 300
PENALTY = 1e-4
FOLDS = 5


def ngrams(texts: list[str | None]) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
    """For each length of n-gram: the hashed n-gram at every character of all texts put together,
    the length, and where each text ends."""
    lowered = [(text or "").lower() for text in texts]
    characters = np.frombuffer("".join(lowered).encode("utf-32-le"), np.uint32)
    ends = np.cumsum([len(text) for text in lowered])
    hashed = characters.copy()
    for width in range(2, max(ORDERS) + 1):
        hashed = hashed[:-1] * np.uint32(0x01000193) + characters[width - 1 :] if len(hashed) else hashed
        if width in ORDERS:
            yield (hashed ^ hashed >> np.uint32(15)) * np.uint32(0x9E3779B1) >> np.uint32(32 - TABLE_BITS), width, ends


def features(texts: list[str | None], wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs of text number and hashed n-gram, of the ``wanted`` n-grams if given.

    N-grams that reach into the next text are left out.
    """
    pairs = [np.empty(0, np.int64)]
    for hashed, width, ends in ngrams(texts):
        at = np.arange(len(hashed)) if wanted is None else np.flatnonzero(wanted[hashed])
        text = np.searchsorted(ends, at, "right")
        inside = at + width <= ends[text] if len(at) else at.astype(bool)
        pairs.append(np.unique(text[inside] << TABLE_BITS | hashed[at[inside]]))
    found = np.unique(np.concatenate(pairs))
    return found >> TABLE_BITS, found & (1 << TABLE_BITS) - 1


@dataclass
class Classifier:
    """Weights of the n-grams, their log-count ratios included, and the intercept."""

    weights: np.ndarray
    intercept: float

    def score(self, texts: list[str | None]) -> np.ndarray:
        text, ngram = features(texts, self.weights != 0)
        total = np.bincount(text, self.weights[ngram], minlength=len(texts)) + self.intercept
        return 1 / (1 + np.exp(-np.clip(total, -50, 50)))


def _regress(text, ngram, ratios, toxic, importance, intercept) -> tuple[np.ndarray, float]:
    """Logistic regression on the scaled features, by gradient steps of adapted size (Adam)."""
    names, column = np.unique(ngram, return_inverse=True)
    scale, state = ratios[names], np.zeros((2, len(names) + 1))
    weights = np.r_[np.zeros(len(names)), intercept]
    for step in range(1, STEPS + 1):
        total = np.bincount(text, (weights[:-1] * scale)[column], minlength=len(toxic)) + weights[-1]
        error = importance * (1 / (1 + np.exp(-np.clip(total, -50, 50))) - toxic)
        gradient = np.r_[np.bincount(column, error[text], minlength=len(names)) * scale + PENALTY * weights[:-1], error.sum()]
        state[0] = 0.9 * state[0] + 0.1 * gradient
        state[1] = 0.99 * state[1] + 0.01 * gradient**2
        weights -= 0.02 * (state[0] / (1 - 0.9**step)) / (np.sqrt(state[1] / (1 - 0.99**step)) + 1e-8)
    out = np.zeros(len(ratios))
    out[names] = weights[:-1]
    return out, float(weights[-1])


def count_ngrams(sample: DataFrame, label_of: dict[int, int]) -> np.ndarray:
    """In how many texts of each class every hashed n-gram occurs.

    Tasks count their own texts, so what the driver gets is bounded by the size of the table.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 1 << TABLE_BITS), np.int64)
        for batch in slices(batches, 4 << 20):
            label = np.array([label_of[doc_id] for doc_id in batch["doc_id"].to_pylist()])
            text, ngram = features(batch["text"].to_pylist())
            for side in (0, 1):
                counts[side] += np.bincount(ngram[label[text] == side], minlength=1 << TABLE_BITS)
        found = np.flatnonzero(counts.any(0))
        yield pa.RecordBatch.from_pydict({"ngram": found, "others": counts[0][found], "toxic": counts[1][found]})

    sums = sample.mapInArrow(run, "ngram long, others long, toxic long").groupBy("ngram").agg(F.sum("others"), F.sum("toxic")).toArrow()
    counts = np.zeros((2, 1 << TABLE_BITS))
    counts[:, sums[0].to_numpy()] = sums[1].to_numpy(), sums[2].to_numpy()
    return counts


def clearest_ngrams(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The log-count ratio of every n-gram, and which ones tell the classes apart best."""
    shares = (counts + 1) / (counts.sum(1, keepdims=True) + counts.shape[1])
    ratios = np.log(shares[1] / shares[0])
    clear = np.abs(ratios) * np.sqrt(counts.sum(0)) * (counts.sum(0) >= MIN_TEXTS)
    best = np.argsort(-clear, kind="stable")[:FEATURES]
    return ratios, best[clear[best] > 0]


def ngrams_of_texts(sample: DataFrame, chosen: np.ndarray) -> list[tuple[int, list[int]]]:
    """The ``chosen`` n-grams that each text of the sample holds, by ``doc_id``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.zeros(1 << TABLE_BITS, bool)
        wanted[chosen] = True
        for batch in slices(batches, 4 << 20):
            text, ngram = features(batch["text"].to_pylist(), wanted)
            ends = np.searchsorted(text, np.arange(len(batch) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "ngrams": pa.ListArray.from_arrays(ends, ngram.astype(np.int64))})

    return sorted(tuple(row) for row in sample.mapInArrow(run, "doc_id long, ngrams array<long>").collect())


def train_classifier(docs: DataFrame, labels: DataFrame, texts_per_class: int = TEXTS_PER_CLASS) -> Classifier:
    """Fit on the rows of ``docs`` that ``labels`` (``doc_id``, ``toxic``) marks 0 or 1.

    At most ``texts_per_class`` texts of each class are learned from, chosen by a hash of their
    id. Each then stands for its share of the class. Rows of the held-out fold, null labels and
    null texts are never learned from; an id marked both ways counts as toxic. With one class
    only, every score is that class's share.

    Ids are chosen before texts are read, so only the chosen texts leave their files. Tasks turn
    them into n-grams; the driver gets at most ``FEATURES`` numbers for each, however long it is.
    """
    marked = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic"))
    marked = marked.where(F.col("toxic").isin(0, 1) & ~held_out()).join(id_and_text(docs).where("text is not null").select("doc_id"), "doc_id", "left_semi")
    marked = marked.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    totals = dict(tuple(row) for row in marked.groupBy("toxic").count().collect())
    share = (totals.get(1, 0) + 1) / (sum(totals.values()) + 2)
    intercept = float(np.log(share / (1 - share)))
    if len(totals) < 2:
        return Classifier(np.zeros(1 << TABLE_BITS, np.float32), intercept)
    label_of: dict[int, int] = {}
    for label in totals:
        chosen = marked.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(texts_per_class)
        label_of |= {row.doc_id: label for row in chosen.collect()}
    sample = keep(id_and_text(docs).where(F.col("doc_id").isin(list(label_of)) & F.col("text").isNotNull()), "toxicity-sample")
    ratios, best = clearest_ngrams(count_ngrams(sample, label_of))
    found = ngrams_of_texts(sample, best)
    toxic = np.array([label_of[doc_id] for doc_id, _ in found], np.int64)
    importance = np.array([totals[label] for label in toxic], float) / np.bincount(toxic)[toxic]
    text = np.repeat(np.arange(len(found)), [len(held) for _, held in found])
    ngram = np.array([n for _, held in found for n in held], np.int64)
    weights, intercept = _regress(text, ngram, ratios, toxic, importance / importance.sum(), intercept)
    return Classifier((weights * ratios).astype(np.float32), intercept)


def held_out():
    """The fold that is kept for testing: one document in ``FOLDS``, by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0


def scorer(spark: SparkSession, classifier: Classifier):
    """The classifier as a column function of a text; higher is more toxic."""
    sent = spark.sparkContext.broadcast((classifier.weights, classifier.intercept))

    @F.arrow_udf("double")
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = Classifier(*sent.value)
        for array in texts:
            yield pa.array(np.concatenate([np.empty(0), *(model.score(part.to_pylist()) for part in parts(array, 4 << 20))]))

    return score


def score_toxicity(docs: DataFrame, classifier: Classifier) -> DataFrame:
    """``doc_id, score`` for every row of ``docs`` (``doc_id``, ``text``).

    A null or empty text has no n-grams and gets the score of the intercept. Repeated rows get a
    row each, and an empty table gives none.
    """
    return id_and_text(docs).select("doc_id", scorer(docs.sparkSession, classifier)("text").alias("score"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a classifier trained on the labelled ones outside the test fold."""
    docs = read_table(spark, data_dir, "documents")
    scores = score_toxicity(docs, train_classifier(docs, read_table(spark, data_dir, "labels")))
    return scores.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
