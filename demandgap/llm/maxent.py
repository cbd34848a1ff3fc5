"""Score texts with a maximum-entropy language model that learns from the whole corpus.

The probability of a word is a product of three factors: of its class, of its group within the class,
and of the word within the group. The first two are softmaxes over 16 outcomes each, whatever the
vocabulary's size. Their features are the groups of the words before: as n-grams, and with words
skipped. A feature's weights are found by hashing it into a table of fixed size. The third factor is
the word's share of its group's words in the corpus.

Every word is counted in all documents that are learned from. Each slice of documents then receives
the counts of its own words only, by a join, so no task needs the whole vocabulary. Training goes in
rounds. In each, tasks take gradient steps on their documents from the same weights, and the weights
that come out are averaged, each by how often a task used it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandgap.llm.tables import id_and_text, read_table, slices
from demandgap.session import keep

#: Classes, and groups in each class. A group's number fits one byte.
WIDTH = 16
N_GROUPS = WIDTH**2
#: The most frequent words are groups of their own; all others are grouped by their last letters.
FREQUENT_WORDS = 128
LAST_LETTERS = 2
#: Closes every text and is scored like a word. No word is empty.
END = ""
#: Words before the scored one that features look at.
REACH = 3
TABLE_BITS = 16
#: Each document is learned from once, in one of so many rounds.
ROUNDS = 4
#: Words in a gradient step.
STEP_WORDS = 1 << 16
#: A weight moves by its mean error, as if it had been used so many times more without error.
CAUTION = 20
SLICE_BYTES = 16 << 20

_NUMBERED = "slice long, doc_ids array<long>, held_out array<boolean>, n_tokens array<int>, codes binary, words array<string>, counts array<int>"
_GROUPED = "doc_ids array<long>, held_out array<boolean>, n_tokens array<int>, n_known array<int>, base array<double>, member array<double>, groups binary"
_SCORED = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"


def _pack(numbers: np.ndarray) -> bytes:
    return pa.compress(numbers.tobytes(), "zstd", asbytes=True)


def _unpack(data: bytes, n: int, dtype: str) -> np.ndarray:
    return np.frombuffer(pa.decompress(data, n * np.dtype(dtype).itemsize, "zstd", asbytes=True), dtype)


def _row(**columns) -> pa.RecordBatch:
    """A batch of one row; arrays are list values."""
    lists = {name: value if isinstance(value, pa.Array) else pa.array(value) for name, value in columns.items() if not isinstance(value, (bytes, int))}
    arrays = {name: pa.ListArray.from_arrays(pa.array([0, len(value)], pa.int32()), value) for name, value in lists.items()}
    return pa.RecordBatch.from_pydict({name: arrays.get(name) if name in arrays else pa.array([value]) for name, value in columns.items()})


def number_words(docs: DataFrame, held_out: Column) -> DataFrame:
    """One row for each slice of documents: its distinct words, and its texts as numbers of them.

    Words are separated by ASCII white space, A-Z lower-cased. ``counts`` says how often each occurs
    in documents that are learned from.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in slices(batches, SLICE_BYTES):
            words = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(batch["text"], "")))
            coded = words.flatten().dictionary_encode()
            codes, distinct = coded.indices.to_numpy(), coded.dictionary
            # White space at the ends of a text leaves empty words, whose place the end takes.
            end = pc.index(distinct, END).as_py()
            if end < 0:
                end, distinct = len(distinct), pa.concat_arrays([distinct, pa.array([END], distinct.type)])
            text = np.repeat(np.arange(len(words)), pc.list_value_length(words).to_numpy())
            n_words = np.bincount(text[codes != end], minlength=len(words))
            codes = np.insert(codes[codes != end], np.cumsum(n_words), end).astype(np.uint32)
            learned = np.repeat(~batch["held_out"].to_numpy(zero_copy_only=False), n_words + 1)
            counts = np.bincount(codes[learned], minlength=len(distinct)).astype(np.int32)
            n_tokens = (n_words + 1).astype(np.int32)
            yield _row(slice=number, doc_ids=batch["doc_id"], held_out=batch["held_out"], n_tokens=n_tokens, codes=_pack(codes), words=distinct, counts=counts)
            number += 1

    rows = id_and_text(docs).withColumn("held_out", F.coalesce(held_out, F.lit(False)))
    return rows.mapInArrow(run, _NUMBERED)


def group_words(counts: DataFrame) -> DataFrame:
    """Add ``group`` to ``counts`` (``word, n``): a frequent word's own, or that of its last letters.

    Groups are in the order of their last letters, so words that end alike share a class. At most
    ``N_GROUPS`` spellings come to the driver and go to the tasks.
    """
    spark, last = counts.sparkSession, F.right("word", F.lit(LAST_LETTERS))
    frequent = counts.where((F.col("word") != END) & (F.col("n") > 0)).orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS - 1)
    own = [END, *(row.word for row in frequent.collect())]
    others = counts.where(~F.col("word").isin(own)).groupBy(last.alias("letters")).agg(F.sum("n").alias("n"))
    letters = [row.letters for row in others.orderBy(F.desc("n"), "letters").limit(N_GROUPS - 1 - len(own)).collect()]
    spellings = sorted([(word, True) for word in own] + [(part, False) for part in letters], key=lambda x: (x[0][-LAST_LETTERS:][::-1], x))
    numbered = [(text, whole, group) for group, (text, whole) in enumerate(spellings)]
    table = spark.createDataFrame(numbered, "spelling string, whole boolean, group int")
    words = table.where("whole").select(F.col("spelling").alias("word"), F.col("group").alias("own"))
    endings = table.where("not whole").select(F.col("spelling").alias("letters"), F.col("group").alias("shared"))
    found = counts.withColumn("letters", last).join(F.broadcast(words), "word", "left").join(F.broadcast(endings), "letters", "left")
    return found.select("word", "n", F.coalesce("own", "shared", F.lit(N_GROUPS - 1)).alias("group"), F.col("own").isNotNull().alias("alone"))


class Model:
    """The two softmaxes: ``prior`` holds the outcomes' log shares, ``weights`` what features add.

    Row 0 of ``prior`` is for the classes, row 1 + c for the groups of class c.
    """

    def __init__(self, sizes: np.ndarray, end_group: int, weights: np.ndarray | None = None):
        self.sizes, self.end_group = sizes, end_group
        groups = sizes.reshape(WIDTH, WIDTH)
        classes = groups.sum(1, keepdims=True)
        with np.errstate(divide="ignore"):
            self.prior = np.log(np.r_[classes.T / max(1, sizes.sum()), groups / np.maximum(classes, 1)]).astype(np.float32)
        self.weights = np.zeros((1 << TABLE_BITS, WIDTH), np.float32) if weights is None else weights
        self.used = np.zeros(len(self.weights))

    def features(self, groups: np.ndarray, n_tokens: np.ndarray) -> list[np.ndarray]:
        """What comes before each word, as numbers: two n-grams and two single words further back.

        Before a text's first word there are ends.
        """
        text = np.repeat(np.arange(1, len(n_tokens) + 1), n_tokens)
        at = np.arange(len(groups)) + REACH * text
        padded = np.full(len(groups) + REACH * len(n_tokens), self.end_group, np.uint32)
        padded[at] = groups
        one, two, three = (padded[at - i] for i in range(1, REACH + 1))
        return [one, (1 << 16) + (two << 8) + one, (2 << 16) + two, (3 << 16) + three]

    def _softmax(self, features: list[np.ndarray], given: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
        """The features' rows in the table, and the probability of each outcome."""
        rows, scores = [], self.prior[given]
        for feature in features:
            mixed = (feature * np.uint32(31) + given.astype(np.uint32)) * np.uint32(0x9E3779B1)
            mixed = (mixed ^ mixed >> np.uint32(15)) * np.uint32(0x85EBCA6B)
            rows.append((mixed >> np.uint32(32 - TABLE_BITS)).astype(np.uint16))
            scores += self.weights[rows[-1]]
        np.exp(scores, out=scores)
        return rows, scores / scores.sum(1, keepdims=True)

    def _step(self, rows: list[np.ndarray], error: np.ndarray) -> None:
        """Move the weights of each row used against its mean error."""
        for row in rows:
            order = np.argsort(row, kind="stable")
            ordered = row[order]
            first = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]])
            times = np.diff(np.r_[first, len(row)])
            self.weights[ordered[first]] -= np.add.reduceat(error[order], first) / (times + CAUTION).astype(np.float32)[:, None]
            self.used[ordered[first]] += times

    def run(self, groups: np.ndarray, n_tokens: np.ndarray, learn: bool = False) -> np.ndarray:
        """Natural log probability of each word's group; with ``learn``, also step after each batch."""
        features, found = self.features(groups, n_tokens), np.empty(len(groups), np.float32)
        for start in range(0, len(groups), STEP_WORDS):
            part = slice(start, start + STEP_WORDS)
            here, wanted = [feature[part] for feature in features], groups[part].astype(np.int64)
            each, found[part] = np.arange(len(wanted)), 0
            for given, outcome in ((np.zeros_like(wanted), wanted // WIDTH), (1 + wanted // WIDTH, wanted % WIDTH)):
                rows, shares = self._softmax(here, given)
                found[part] += np.log(shares[each, outcome])
                if learn:
                    shares[each, outcome] -= 1
                    self._step(rows, shares)
        return found


def _look_up(numbered: DataFrame, words: DataFrame, sizes: np.ndarray, n_tokens: int, n_words: int) -> DataFrame:
    """Give each slice the counts and groups of its words, and add up what depends on them alone."""

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        row = left.to_batches()[0]
        lengths = row["n_tokens"].values.to_numpy()
        codes = _unpack(row["codes"][0].as_py(), int(lengths.sum()), "u4")
        count, group = np.zeros((2, len(right)), np.int64)
        code = right["code"].to_numpy()
        count[code], group[code] = right["n"].to_numpy(), right["group"].to_numpy()
        first = np.cumsum(lengths) - lengths
        base = np.log10((count + 1) / (n_tokens + n_words + 1))
        member = np.log10((count + 1) / sizes[group])
        known, base, member = (np.add.reduceat(value[codes], first) for value in ((count > 0).astype(np.int32), base, member))
        kept = {name: row[name].values for name in ("doc_ids", "held_out", "n_tokens")}
        return pa.Table.from_batches([_row(**kept, n_known=known.astype(np.int32), base=base, member=member, groups=_pack(group.astype(np.uint8)[codes]))])

    entries = _entries(numbered).select("slice", "code", "word").join(words, "word").select(F.col("slice").alias("of_slice"), "code", "n", "group")
    texts = numbered.select("slice", "doc_ids", "held_out", "n_tokens", "codes")
    return texts.groupBy("slice").cogroup(entries.groupBy("of_slice")).applyInArrow(run, _GROUPED)


def _entries(numbered: DataFrame) -> DataFrame:
    codes = F.sequence(F.lit(0), F.size("words") - 1).alias("code")
    return numbered.select("slice", F.inline(F.arrays_zip(codes, F.col("words").alias("word"), F.col("counts").alias("n"))))


def _texts(batch: pa.RecordBatch) -> Iterator[tuple[dict[str, pa.Array], np.ndarray, np.ndarray]]:
    """Each slice's columns, the lengths of its texts, and their groups one after the other."""
    for i in range(len(batch)):
        columns = {name: batch[name][i].values for name in ("doc_ids", "held_out", "n_tokens", "n_known", "base", "member")}
        lengths = columns["n_tokens"].to_numpy()
        yield columns, lengths, _unpack(batch["groups"][i].as_py(), int(lengths.sum()), "u1")


def train(texts: DataFrame, model: Model, rounds: int = ROUNDS) -> Model:
    """Learn from all ``texts`` that are not held out; the weights, of fixed size, pass the driver."""
    spark = texts.sparkSession
    columns = [f"w{i}" for i in range(WIDTH)]
    for number in range(rounds):
        sent = spark.sparkContext.broadcast((model.sizes, model.end_group, model.weights))

        def learn(batches: Iterable[pa.RecordBatch], turn: int = number, sent=sent) -> Iterator[pa.RecordBatch]:
            sizes, end_group, weights = sent.value
            mine = Model(sizes, end_group, weights.copy())
            for batch in batches:
                for found, lengths, groups in _texts(batch):
                    chosen = (np.arange(len(lengths)) % rounds == turn) & ~found["held_out"].to_numpy(zero_copy_only=False)
                    mine.run(groups[np.repeat(chosen, lengths)], lengths[chosen], learn=True)
            row = np.flatnonzero(mine.used)
            weighted = mine.weights[row] * mine.used[row, None]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (row, mine.used[row], *weighted.T)], ["row", "used", *columns])

        steps = texts.mapInArrow(learn, "row long, used double, " + ", ".join(f"{name} double" for name in columns))
        summed = steps.groupBy("row").agg(*[F.sum(name).alias(name) for name in ("used", *columns)]).toArrow()
        weights, used = model.weights.copy(), summed["used"].to_numpy()
        weights[summed["row"].to_numpy()] = np.stack([summed[name].to_numpy() for name in columns], axis=1).reshape(-1, WIDTH) / used[:, None]
        model = Model(model.sizes, model.end_group, weights)
        sent.unpersist()
    return model


def score_texts(docs: DataFrame, held_out: Column, rounds: int = ROUNDS) -> DataFrame:
    """``doc_id, held_out, n_tokens, n_known, base_score, score, train_tokens`` for every row of ``docs``.

    The model learns from the rows of ``docs`` (``doc_id``, ``text``) that ``held_out``, a condition
    on these two columns, does not pick. Scores are log10 probabilities of the whole text, its end
    included: ``score`` by the model, ``base_score`` by how often each word occurs in the
    ``train_tokens`` words learned from, of which ``n_known`` counts those that do occur. An unknown
    word counts as one more word of its group. A null or empty text is its end alone. Rows for which
    ``held_out`` is null are learned from. Repeated rows count, and are scored, each. An empty table
    gives no rows.
    """
    numbered = keep(number_words(docs, held_out), "numbered-texts")
    counts = keep(_entries(numbered).groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    words = group_words(counts)
    totals = words.groupBy("group").agg(F.sum("n").alias("tokens"), F.count_if(F.col("n") > 0).alias("words"), F.bool_or("alone").alias("alone"), F.min("word").alias("first"))
    sizes, end_group, n_tokens, n_words = np.zeros(N_GROUPS), 0, 0, 0
    for row in totals.collect():
        # A frequent word has its group to itself; the others share theirs with unknown words.
        sizes[row.group] = row.tokens + 1 if row.alone else row.tokens + row.words + 1
        end_group = row.group if row.alone and row.first == END else end_group
        n_tokens, n_words = n_tokens + row.tokens, n_words + row.words
    texts = keep(_look_up(numbered, words, sizes, n_tokens, n_words), "grouped-texts")
    model = train(texts, Model(sizes, end_group), rounds)
    sent = docs.sparkSession.sparkContext.broadcast((model.sizes, model.end_group, model.weights))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trained = Model(*sent.value)
        for batch in batches:
            for found, lengths, groups in _texts(batch):
                logs = trained.run(groups, lengths).astype(float) / np.log(10)
                score = np.add.reduceat(logs, np.cumsum(lengths) - lengths) + found["member"].to_numpy()
                columns = [found["doc_ids"], found["held_out"], found["n_tokens"].cast("int64"), found["n_known"].cast("int64"), found["base"], pa.array(score)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "held_out", "n_tokens", "n_known", "base_score", "score"])

    return texts.mapInArrow(run, _SCORED).withColumn("train_tokens", F.lit(n_tokens).cast("long"))


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document, by a model that learns from six of seven."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    found = score_texts(read_table(spark, data_dir, "documents"), held_out)
    return found.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
