"""Count tokens under a unigram model, sharing the work between words with a common beginning.

The best way to cut a word into pieces is found by dynamic programming from its first character on.
Words that begin alike have the same scores up to where they part. So the distinct words of a slice
of documents go into a trie, each node is scored once, level by level, and a word's token count is
read off the node where it ends.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandgap.llm.tables import id_and_text, read_table, slices
from demandgap.llm.vocabulary import vocabulary_path

PIECES = "piece_bpe_32k.model"
#: Stands for the space before a word.
WORD_START = "▁"
#: Words from this many characters on are scored by themselves: alone in the trie, they would cost a
#: whole level for each character.
LONG_WORD = 400
_BASE = np.uint64(0x9E3779B97F4A7C15)


class UnigramModel:
    """Piece scores. A vocabulary file lists merged pieces from frequent to rare, so a piece's
    probability is taken as one over its rank (Zipf's law). A character that is no piece costs a
    token for each of its UTF-8 bytes, at the score of the rarest piece."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        normal = [i for i in range(len(model)) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        total = np.log(np.arange(1, len(normal) + 1)).max() + np.log(np.log(len(normal)) + 0.5772)
        self.scores = {model.id_to_piece(i): -float(np.log(rank)) - total for rank, i in enumerate(normal, 1)}
        self.rarest = min(self.scores.values())
        self.longest = max(map(len, self.scores))
        self.by_length = []
        for length in range(1, self.longest + 1):
            pieces = [piece for piece in self.scores if len(piece) == length]
            hashes = np.zeros(len(pieces), np.uint64)
            letters = np.array([list(map(ord, piece)) for piece in pieces], np.uint64).reshape(-1, length)
            for column in letters.T:
                hashes = (hashes + column) * _BASE
            order = np.argsort(hashes)
            self.by_length.append((hashes[order], np.array([self.scores[piece] for piece in pieces])[order]))

    def count(self, words: list[str]) -> np.ndarray:
        """Tokens of each distinct word, by the best-scoring cut, the fewest tokens at a tie."""
        lengths = np.array(list(map(len, words)), np.int64)
        long = np.flatnonzero(lengths >= LONG_WORD)
        if len(long):
            short, counts = np.flatnonzero(lengths < LONG_WORD), np.zeros(len(words), np.int64)
            counts[short] = self.count([words[i] for i in short])
            counts[long] = [self._count_long(words[i]) for i in long]
            return counts
        letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.uint64)
        starts, counts = np.cumsum(lengths) - lengths, np.zeros(len(words), np.int64)
        alive, node = np.flatnonzero(lengths > 0), np.zeros(int((lengths > 0).sum()), np.int64)
        best, tokens = np.zeros((1, 1)), np.zeros((1, 1), np.int64)
        hashes = np.zeros((1, 1), np.uint64)
        depth = 0
        while len(alive):
            letter = letters[starts[alive] + depth]
            keys, node = np.unique(node.astype(np.uint64) << np.uint64(21) | letter, return_inverse=True)
            parent, letter = (keys >> np.uint64(21)).astype(np.int64), keys & np.uint64((1 << 21) - 1)
            best, tokens, hashes = self._extend(best[parent], tokens[parent], hashes[parent], letter)
            depth += 1
            ends = lengths[alive] == depth
            counts[alive[ends]] = tokens[node[ends], 0]
            alive, node = alive[~ends], node[~ends]
        return counts

    def _count_long(self, word: str) -> int:
        """The same for one word, with the scores of the last places only."""
        best = [(0.0, 0)]
        for end, letter in enumerate(word, 1):
            n_bytes = len(letter.encode())
            cuts = [(best[-1][0] + self.rarest * n_bytes, best[-1][1] - n_bytes)]
            for length in range(1, min(len(best), self.longest) + 1):
                if (score := self.scores.get(word[end - length : end])) is not None:
                    cuts.append((best[-length][0] + score, best[-length][1] - 1))
            best = [*best[1 - self.longest :], max(cuts)]
        return -best[-1][1]

    def _extend(self, best: np.ndarray, tokens: np.ndarray, hashes: np.ndarray, letter: np.ndarray):
        """Score the nodes of one level. Column i of ``best`` and ``tokens`` belongs to the ancestor
        i levels above the parent; column i of ``hashes`` to the i last characters."""
        n_bytes = 1 + sum((letter >= limit).astype(np.int64) for limit in (0x80, 0x800, 0x10000))
        score, count = best[:, 0] + self.rarest * n_bytes, tokens[:, 0] + n_bytes
        hashes = (hashes + letter[:, None]) * _BASE
        for i in range(hashes.shape[1]):
            known, scores = self.by_length[i]
            at = np.minimum(np.searchsorted(known, hashes[:, i]), max(0, len(known) - 1))
            found = np.flatnonzero(known[at] == hashes[:, i]) if len(known) else at[:0]
            total, n = best[found, i] + scores[at[found]], tokens[found, i] + 1
            better = (total > score[found]) | ((total == score[found]) & (n < count[found]))
            score[found[better]], count[found[better]] = total[better], n[better]
        keep = self.longest - 1
        zero = np.zeros((len(letter), 1), np.uint64)
        return np.c_[score, best[:, :keep]], np.c_[count, tokens[:, :keep]], np.c_[zero, hashes[:, :keep]]


def count_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id, n_words, n_tokens`` for every row of ``docs`` (``doc_id``, ``text``).

    Words are what ASCII white space separates, and each is counted with the mark of the space
    before it. A null or empty text has none. Repeated rows get a row each; an empty table gives
    none.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = UnigramModel(vocabulary)
        for batch in slices(batches):
            words = pc.ascii_split_whitespace(pc.fill_null(batch["text"], ""))
            coded = words.flatten().dictionary_encode()
            distinct = coded.dictionary.to_pylist()
            counts = model.count([WORD_START + word for word in distinct]) * np.array([word != "" for word in distinct], bool)
            code = coded.indices.to_numpy()
            ends = np.cumsum(np.r_[0, pc.list_value_length(words).to_numpy()])
            columns = [batch["doc_id"]]
            for values in (np.array([word != "" for word in distinct], np.int64), counts):
                columns.append(pa.array(np.diff(np.r_[0, np.cumsum(values[code])][ends])))
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_tokens"])

    return id_and_text(docs).mapInArrow(run, "doc_id long, n_words long, n_tokens long")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, and how many words and characters a token covers."""
    docs = read_table(spark, data_dir, "documents")
    return count_tokens(docs, vocabulary_path(PIECES)).withColumn("tokens_per_word", F.try_divide("n_tokens", "n_words"))
