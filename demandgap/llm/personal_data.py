"""Find personal data: fixed patterns first, then a semi-Markov random field for what they miss.

The patterns find e-mail addresses, IP addresses, card numbers and phone numbers where they stand
alone. Where several stand side by side, or in another notation, a pattern runs across them and
fails. There a semi-Markov conditional random field takes over: it scores whole candidate spans by
features of the span, and picks the boundaries and kinds that together score best. It is trained on
spans that the patterns found in the same corpus.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandgap.llm.tables import id_and_text, read_table, slices

KINDS = ("email", "ip", "card", "phone")
#: Tokens in a candidate span, at most.
SPAN_TOKENS = 18
#: Digits in a span without an @, at most: a card number's.
SPAN_DIGITS = 19
#: Tokens whose candidate spans are scored together, so that long stretches take little memory.
BLOCK_TOKENS = 1000
#: Distinct notations that the random field is trained on, and the characters of a stretch to learn from, at most.
TRAINING_STRETCHES = 300
TRAINING_CHARS = 200
STEPS = 60
PENALTY = 0.01

Span = tuple[str, int, int]

_SIGNAL = re.compile(r"[0-9@]")
_WORD = re.compile(r"\S+")
_TOKEN = re.compile(r"[^\W_]+|.", re.DOTALL)
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]")


def passes_luhn(digits: str) -> bool:
    total = sum(int(d) for d in digits[-1::-2]) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """From each @ outwards, so that long texts without one cost nothing."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            free = domain.end()
            yield start, free
        at = text.find("@", max(at + 1, free))


def _valid(kind: str, found: str) -> bool:
    if kind == "ip":
        parts = [part.lstrip("0") for part in found.split(".")]
        return all(len(part) <= 3 and int(part or 0) <= 255 for part in parts)
    digits = _NOT_DIGIT.sub("", found)
    return 13 <= len(digits) <= 19 and passes_luhn(digits) if kind == "card" else 9 <= len(digits) <= 15


def pattern_spans(text: str) -> tuple[list[Span], list[Span]]:
    """Spans the patterns find, by kind and start; and matches that failed their kind's check."""
    if not _SIGNAL.search(text):
        return [], []
    spans, failed = [("email", *span) for span in _emails(text)], []
    for kind, pattern in (("ip", _IP), ("card", _CARD), ("phone", _PHONE)):
        for match in pattern.finditer(text):
            (spans if _valid(kind, match[0]) else failed).append((kind, *match.span()))
    return spans, failed


def stretches(text: str) -> Iterator[tuple[int, int]]:
    """Unbroken series of words with a digit or an @, each one space from the next."""
    start = end = -1
    for word in _WORD.finditer(text):
        if _SIGNAL.search(word[0]):
            if end < 0 or word.start() != end + 1 or text[end] != " ":
                if end >= 0:
                    yield start, end
                start = word.start()
            end = word.end()
    if end >= 0:
        yield start, end


def _shape(text: str) -> str:
    """The notation: each run of letters as one a, digits as 0."""
    return re.sub(r"[^\W\d_]+", "a", re.sub(r"[0-9]", "0", text))


def span_features(text: str, start: int, end: int) -> list[str]:
    """What the whole span looks like, and what it touches."""
    span = text[start:end]
    digits = _NOT_DIGIT.sub("", span)
    parts = span.split(".")
    found = [
        f"digits {min(len(digits), 20)}",
        f"at {span.count('@')}",
        f"first {_shape(span[0])}",
        f"marks {''.join(sorted(set(re.sub(r'[^\W_]', '', span))))}",
        f"address {len(parts) == 4 and all(p.isdecimal() and len(p) <= 3 and int(p) <= 255 for p in parts)}",
        f"card {13 <= len(digits) <= 19 and passes_luhn(digits)} {span[0] == '+'}",
        f"touches {_shape(text[start - 1 : start])}|{_shape(text[end : end + 1])}",
    ]
    if "@" not in span:
        found.append(f"shape {_shape(span)}")
    else:
        found.append(f"mail {_DOMAIN.search(span) is not None and ' ' not in span}")
    return found


def token_edges(text: str) -> array:
    """Where each token of a stretch starts, and its end. Tokens are runs of letters and digits, or single marks."""
    return array("q", [*(match.start() for match in _TOKEN.finditer(text)), len(text)])


def candidate_spans(text: str, edges: Sequence[int], starts: Iterable[int]) -> Iterator[tuple[int, int]]:
    """Spans of whole tokens that may be personal data, by first token and the one after the last."""
    has_at = "@" in text
    for first in starts:
        if not (text[edges[first]].isalnum() or text[edges[first]] in "+("):
            continue
        signal, n_digits = False, 0
        for last in range(first, min(len(edges) - 1, first + SPAN_TOKENS)):
            piece = text[edges[last] : edges[last + 1]]
            signal = signal or bool(_SIGNAL.search(piece))
            n_digits += len(_NOT_DIGIT.sub("", piece))
            if n_digits > SPAN_DIGITS and not has_at:
                break
            if signal and piece[-1].isalnum():
                yield first, last + 1


class Lattice:
    """All candidate spans of a stretch, with their features."""

    def __init__(self, text: str):
        self.text, self.edges = text, token_edges(text)
        self.n_tokens = len(self.edges) - 1
        self.spans = list(candidate_spans(text, self.edges, range(self.n_tokens)))
        self.features = [span_features(text, self.edges[a], self.edges[b]) for a, b in self.spans]


class SpanField:
    """The semi-Markov random field. A token outside all spans scores zero."""

    def __init__(self, names: dict[str, int], weights: np.ndarray):
        self.names, self.weights = names, weights

    def scores(self, features: list[list[str]]) -> np.ndarray:
        """Score of every candidate span as each kind; unseen features count as nothing."""
        rows = [[self.names[name] for name in found if name in self.names] for found in features]
        return np.array([self.weights[row].sum(0) for row in rows]).reshape(-1, len(KINDS))

    def best(self, text: str) -> list[Span]:
        """The best segmentation of a stretch, by dynamic programming over its tokens.

        Candidate spans are made and scored a block of tokens at a time. What is kept for each token
        is a score and how the best segmentation up to it ends.
        """
        edges = token_edges(text)
        n_tokens = len(edges) - 1
        best = array("d", [0.0]) + array("d", [-np.inf]) * n_tokens
        length, kind = bytearray(n_tokens + 1), bytearray(n_tokens + 1)
        for low in range(0, n_tokens, BLOCK_TOKENS):
            block = range(low, min(n_tokens, low + BLOCK_TOKENS))
            spans = list(candidate_spans(text, edges, block))
            scores = self.scores([span_features(text, edges[a], edges[b]) for a, b in spans])
            kinds, at = scores.argmax(1) if spans else (), 0
            for first in block:
                if best[first] >= best[first + 1]:
                    best[first + 1], length[first + 1] = best[first], 0
                while at < len(spans) and spans[at][0] == first:
                    end = spans[at][1]
                    if (total := best[first] + scores[at, kinds[at]]) > best[end]:
                        best[end], length[end], kind[end] = total, end - first, kinds[at]
                    at += 1
        found, end = [], n_tokens
        while end > 0:
            if length[end]:
                found.append((KINDS[kind[end]], edges[end - length[end]], edges[end]))
            end -= length[end] or 1
        return found[::-1]

    @classmethod
    def fit(cls, examples: list[tuple[str, list[Span]]]) -> SpanField:
        """Maximise the likelihood of the labelled spans; gradients come from both directions."""
        lattices = [Lattice(text) for text, _ in examples]
        names = {name: i for i, name in enumerate(sorted({n for x in lattices for f in x.features for n in f}))}
        field = cls(names, np.zeros((len(names), len(KINDS))))
        state = np.zeros((2, *field.weights.shape))
        rows = [[[names[n] for n in f] for f in lattice.features] for lattice in lattices]
        for step in range(1, STEPS + 1):
            gradient = PENALTY * field.weights
            for lattice, row, (_, labelled) in zip(lattices, rows, examples):
                if not row:
                    continue
                error = _marginals(lattice, field.weights[np.array(row)].sum(1))
                places = {(lattice.edges[a], lattice.edges[b]): i for i, (a, b) in enumerate(lattice.spans)}
                for kind, start, end in labelled:
                    if (start, end) in places:
                        error[places[start, end], KINDS.index(kind)] -= 1
                np.add.at(gradient, np.array(row), error[:, None, :])
            state[0] = 0.9 * state[0] + 0.1 * gradient
            state[1] = 0.99 * state[1] + 0.01 * gradient**2
            field.weights -= 0.1 * (state[0] / (1 - 0.9**step)) / (np.sqrt(state[1] / (1 - 0.99**step)) + 1e-8)
        return field


def _marginals(lattice: Lattice, scores: np.ndarray) -> np.ndarray:
    """Probability that each candidate span is in the segmentation, as each kind."""
    total = np.logaddexp.reduce(scores, axis=1)
    before, after = np.full(lattice.n_tokens + 1, -np.inf), np.full(lattice.n_tokens + 1, -np.inf)
    before[0] = after[-1] = 0
    first, last = np.array(lattice.spans).T
    for end in range(1, lattice.n_tokens + 1):
        mine = last == end
        before[end] = np.logaddexp.reduce(np.r_[before[end - 1], before[first[mine]] + total[mine]])
    for start in range(lattice.n_tokens - 1, -1, -1):
        mine = first == start
        after[start] = np.logaddexp.reduce(np.r_[after[start + 1], after[last[mine]] + total[mine]])
    return np.exp(scores + (before[first] + after[last] - before[-1])[:, None])


def train_field(docs: DataFrame, n_stretches: int = TRAINING_STRETCHES) -> SpanField:
    """Train on the ``n_stretches`` commonest notations in ``docs``, one example of each.

    Stretches where a pattern matched but failed are left out, as what they hold is unknown, except
    a lone number of card length that is none, and so are those longer than ``TRAINING_CHARS``, as a cut
    could part a span. Phone numbers are also shown without their country
    code, and examples in pairs, one space apart.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = {}
            for text in batch["text"].to_pylist():
                for start, end in stretches(text) if text and _SIGNAL.search(text) else ():
                    if end - start > TRAINING_CHARS:
                        continue
                    part = text[start:end]
                    spans, failed = pattern_spans(part)
                    unclear = any(len(_NOT_DIGIT.sub("", part[a:b])) > (19 if kind == "card" else 15) for kind, a, b in failed if kind != "ip")
                    overlap = any(a[1] < b[2] and b[1] < a[2] for i, a in enumerate(spans) for b in spans[:i])
                    if not unclear and not overlap:
                        label = ",".join(f"{kind}:{a}:{b}" for kind, a, b in spans)
                        key = _shape(part) + "|" + ",".join(kind for kind, _, _ in spans)
                        n = found[key][2] + 1 if key in found else 1
                        found[key] = min(found.get(key, (part, label))[:2], (part, label)) + (n,)
            rows = [(key, *value) for key, value in found.items()]
            columns = [pa.array([row[i] for row in rows], kind) for i, kind in enumerate((pa.string(), pa.string(), pa.string(), pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["notation", "part", "spans", "n"])

    notations = id_and_text(docs).select("text").mapInArrow(run, "notation string, part string, spans string, n long")
    common = notations.groupBy("notation").agg(F.min(F.struct("part", "spans")).alias("example"), F.sum("n").alias("n"))
    examples = []
    for row in common.orderBy(F.desc("n"), "notation").limit(n_stretches).collect():
        spans = [(kind, int(a), int(b)) for kind, a, b in (x.split(":") for x in row.example.spans.split(",") if x)]
        examples.append((row.example.part, spans))
    national = []
    for text, spans in examples:
        for kind, start, end in spans:
            if kind == "phone" and " " in text[start:end]:
                number = text[start:end].partition(" ")[2]
                national.append((number, [("phone", 0, len(number))]))
    labelled = [example for example in examples if example[1]]
    pairs = [
        (f"{a} {b}", [*left, *((kind, start + len(a) + 1, end + len(a) + 1) for kind, start, end in right)])
        for step in (1, 2, 3)
        for (a, left), (b, right) in zip(labelled, labelled[step:] + labelled[:step])
    ]
    return SpanField.fit(examples + national + pairs[:n_stretches])


def find_personal_data(docs: DataFrame, field: SpanField) -> DataFrame:
    """``doc_id, base, spans`` for every row of ``docs`` (``doc_id``, ``text``).

    Both columns list structs of kind, start and end, in characters, end exclusive, by kind and
    then start. ``base`` has what the patterns find; ``spans`` adds what the random field finds
    between them. A null or empty text has none. Repeated rows get a row each; an empty table
    gives none.
    """
    sent = docs.sparkSession.sparkContext.broadcast((field.names, field.weights))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = SpanField(*sent.value)
        for batch in slices(batches):
            base, spans = [], []
            for text in batch["text"].to_pylist():
                found, failed = pattern_spans(text or "")
                more = [span for span in _between(text, found, model)] if found or failed or _SIGNAL.search(text or "") else []
                base.append([dict(zip(("kind", "start", "end"), span)) for span in found])
                every = sorted(found + more, key=lambda span: (KINDS.index(span[0]), span[1]))
                spans.append([dict(zip(("kind", "start", "end"), span)) for span in every])
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(base, kind), pa.array(spans, kind)], ["doc_id", "base", "spans"])

    span = "array<struct<kind:string,start:int,end:int>>"
    return id_and_text(docs).mapInArrow(run, f"doc_id long, base {span}, spans {span}")


def _between(text: str, found: list[Span], model: SpanField) -> Iterator[Span]:
    """Spans of the random field that touch none of the patterns' spans."""
    taken = sorted((start, end) for _, start, end in found)
    at = 0
    for start, end in stretches(text):
        while at < len(taken) and taken[at][1] <= start:
            at += 1
        inside = []
        for i in range(at, len(taken)):
            if taken[i][0] >= end:
                break
            inside.append(taken[i])
        edges = [start, *(edge for span in inside for edge in span), end]
        if any(_SIGNAL.search(text, a, b) for a, b in zip(edges[::2], edges[1::2])):
            for kind, a, b in model.best(text[start:end]):
                if not any(a + start < stop and first < b + start for first, stop in inside):
                    yield kind, a + start, b + start


def _count(kind: str):
    return F.size(F.filter("base", lambda span: span["kind"] == kind)).cast("long")


def _listed(spans: str):
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def documents_with_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """The personal data of every document of the corpus, and how much of each kind."""
    docs = read_table(spark, data_dir, "documents")
    found = find_personal_data(docs, train_field(docs))
    counts = [_count(kind).alias(f"n_{kind}") for kind in KINDS]
    digest = F.sha2(F.encode(_listed("base"), "UTF-8"), 256).alias("base_sha256")
    return found.select("doc_id", *counts, digest, _listed("spans").alias("spans"), F.size("spans").cast("long").alias("n_spans"))
